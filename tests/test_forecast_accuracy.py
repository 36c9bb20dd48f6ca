"""Outcomes of entry forecasts, against a plain loop over made-up forecasts, entries and reports."""

import collections
import datetime as dt
import random

import pytest

from aerofence.operators.forecast_accuracy import forecast_accuracy
from aerofence.sources.tables import SCHEMAS

START = dt.datetime(2025, 6, 14, 22, tzinfo=dt.timezone.utc)


def minute(m):
    return START + dt.timedelta(minutes=m)


@pytest.mark.parametrize("slack", [0, 5, 90])
def test_outcomes_equal_a_plain_loop(spark, slack):
    rng = random.Random(slack)
    planes, zones = ["a", "b", "c", ""], ["X", "Y", "x"]
    forecasts = [(rng.choice(planes), rng.choice(zones), rng.randrange(240), float(rng.randrange(100))) for _ in range(150)]
    entries = sorted({(rng.choice(planes[:3]), rng.choice([*zones, "quiet"]), rng.randrange(300)) for _ in range(40)})
    reports = [(rng.choice(planes), rng.randrange(400), rng.choice([500.0, 30000.0])) for _ in range(40)]

    first = {}
    for plane, zone, made, minutes in forecasts:
        if plane:
            first[plane, zone, made] = min(minutes, first.get((plane, zone, made), minutes))
    wanted, announced = collections.defaultdict(collections.Counter), set()
    for (plane, zone, made), minutes in first.items():
        due, end = made + minutes, made + minutes + slack
        hits = {e for e in entries if e[:2] == (plane, zone) and made < e[2] <= end}
        seen = any(p == plane and due <= at <= end and altitude > 1000 for p, at, altitude in reports)
        announced |= hits
        wanted[zone]["confirmed" if hits else "false_alarms" if seen else "unseen"] += 1
        wanted[zone]["forecasts"] += 1
    for e in entries:
        wanted[e[1]]["entries"] += 1
        wanted[e[1]]["unannounced"] += e not in announced

    found = forecast_accuracy(
        spark.createDataFrame([(p, z, minute(m), t) for p, z, m, t in forecasts], "icao24 string, restricted_zone string, created_at timestamp, minutes double"),
        spark.createDataFrame([(p, z, minute(m)) for p, z, m in entries], "icao24 string, restricted_zone string, entered_at timestamp"),
        spark.createDataFrame([(p, None, 0.0, 0.0, alt, 0.0, 400.0, None, None, minute(m)) for p, m, alt in reports], SCHEMAS["flights"]),
        dt.timedelta(minutes=slack))
    names = ["forecasts", "confirmed", "unseen", "false_alarms", "entries", "unannounced"]
    assert {r.restricted_zone: [r[n] for n in names] for r in found.collect()} == {z: [c[n] for n in names] for z, c in wanted.items()}
