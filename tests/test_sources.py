"""Record-level rules of the feed, message, advisory and GeoJSON decoders.

All inputs below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from aerofence.functions.text import parse_json

T0 = dt.datetime(2025, 6, 14, 6, 0, 0, 123456)


def _responses(spark, bodies, status=200):
    rows = [(i, T0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, http_status int, body string")


def _attempts(spark, texts):
    rows = [("r1", i + 1, T0 + dt.timedelta(minutes=i), [{"text": t} for t in parts])
            for i, parts in enumerate(texts)]
    return spark.createDataFrame(rows, "refresh_id string, attempt int, requested_at timestamp, "
                                       "blocks array<struct<text:string>>")


def _docs(spark, features):
    body = json.dumps({"type": "FeatureCollection", "features": features})
    return spark.createDataFrame([(1, T0, body), (2, T0, body[:50])], "doc_id bigint, fetched_at timestamp, body string")


def test_json_must_be_one_value_alone(spark):
    # Made-up texts, some of them broken on purpose.
    texts = {
        '{"a":1}\n': True, ' {"a":1,"a":2}': True, "[1]": True, "7": True, "null": True,
        '{"a":1} x': False, '{"a":1}] x': False, '{"a":1}} x': False, '{"a":1},{"b":2}': False, '{"a":1},"b":2': False,
        "[{}] see note [1]": False, "": False, "{": False, "{'a':1}": False,
    }
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = {r.t: r.ok for r in rows.select("t", parse_json(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == texts | {None: False}
