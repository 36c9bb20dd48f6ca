"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(folder, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def multiset(rows):
    out = {}
    for r in rows:
        key = tuple(_norm(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same(spark_rows, duck_rows):
    a, b = multiset([tuple(r) for r in spark_rows]), multiset(duck_rows)
    only_spark = {k: v for k, v in a.items() if b.get(k) != v}
    only_duck = {k: v for k, v in b.items() if a.get(k) != v}
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
