"""Classification thresholds and the worst-zone pick."""

import datetime as dt

from pyspark.sql import functions as F

from aerofence.functions import classify
from aerofence.operators import risk


def _one(spark, expr, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_flight_phase(spark):
    assert _one(spark, classify.flight_phase, [500.0, 500.1, -500.0, -500.1, None]) == [
        "CRUISING", "CLIMBING", "CRUISING", "DESCENDING", "CRUISING"]


def test_speed_category(spark):
    assert _one(spark, classify.speed_category, [100.0, 300.0, 500.0, 500.1]) == [
        "SLOW", "LOW SPEED", "CRUISE SPEED", "HIGH SPEED"]


def test_altitude_category(spark):
    assert _one(spark, classify.altitude_category, [10000.0, 20000.0, 35000.0, 35000.1]) == [
        "VERY LOW", "LOW ALTITUDE", "MID ALTITUDE", "HIGH ALTITUDE"]


def test_heading_direction(spark):
    assert _one(spark, classify.heading_direction, [0.0, 45.0, 135.0, 225.0, 315.0, 360.0, 361.0]) == [
        "NORTH", "NORTH", "EAST", "SOUTH", "NORTH", "NORTH", None]


def test_status_and_score(spark):
    rows = [(0.0, "CLOSED"), (0.0, "HIGH RISK"), (0.0, "RESTRICTED"), (0.0, "closed"),
            (69.0, "CLOSED"), (69.0, None), (69.1, "CLOSED"), (138.0, "RESTRICTED"), (150.0, "CLOSED")]
    df = spark.createDataFrame(rows, "m double, s string")
    got = df.select(classify.zone_status(F.col("m")).alias("st"),
                    classify.risk_score(F.col("m"), F.col("s")).alias("sc")).collect()
    assert [(r.st, r.sc) for r in got] == [
        ("INSIDE", 10), ("INSIDE", 7), ("INSIDE", 5), ("INSIDE", 3), ("NEAR", 7), ("NEAR", 2),
        ("APPROACHING", 2), ("APPROACHING", 2), (None, 2)]


def test_labels(spark):
    assert _one(spark, classify.risk_label, [10, 8, 7, 5, 3, 2], "long") == [
        classify.LABEL_CRITICAL, classify.LABEL_CRITICAL, classify.LABEL_HIGH, classify.LABEL_HIGH,
        classify.LABEL_MEDIUM, classify.LABEL_LOW]


def test_airborne_and_recent_thresholds(spark):
    as_of = dt.datetime(2024, 1, 31, 0, 0, 0)
    base = ("abc", "X", 10.0, 10.0, 2000.0, 90.0, 100.0, 0.0, "t")
    rows = [
        base[:4] + (1000.0,) + base[5:] + (as_of,),
        base[:4] + (1000.1,) + base[5:] + (as_of,),
        base[:6] + (50.0,) + base[7:] + (as_of,),
        base + (as_of - dt.timedelta(seconds=120),),
        base + (as_of - dt.timedelta(seconds=121),),
        base + (as_of + dt.timedelta(seconds=10),),
        base[:2] + (float("nan"),) + base[3:] + (as_of,),
        base[:2] + (95.0,) + base[3:] + (as_of,),
    ]
    schema = ("icao24 string, callsign string, latitude double, longitude double, altitude double, "
              "heading double, velocity double, vertical_rate double, timestamp string, created_at timestamp")
    df = spark.createDataFrame(rows, schema)
    kept = risk.recent(risk.airborne(df), as_of).collect()
    assert len(kept) == 3  # 1000.1 ft, age 120 s and age -10 s


def test_worst_zone_pick(spark):
    """Inside RESTRICTED (5) loses to near CLOSED (7); between two 7s the nearer wins; two
    CLOSED zones at 0 go to the smaller box."""
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "RESTRICTED-zone", "RESTRICTED", 0.0, 4.0, 5),
        ("a", "CLOSED-zone", "CLOSED", 20.0, 9.0, 7),
        ("b", "HIGH-zone", "HIGH RISK", 0.0, 9.0, 7),
        ("b", "CLOSED-zone", "CLOSED", 30.0, 1.0, 7),
        ("c", "big", "CLOSED", 0.0, 50.0, 10),
        ("c", "small", "CLOSED", 0.0, 5.0, 10),
    ]
    df = spark.createDataFrame(
        [(i, "cs", 1.0, 2.0, t, z, s, "r", m, a, sc) for i, z, s, m, a, sc in rows],
        "icao24 string, callsign string, latitude double, longitude double, created_at timestamp, "
        "restricted_zone string, severity string, reason string, miles_from_zone double, "
        "zone_area double, risk_score long")
    got = {r.icao24: r.restricted_zone for r in risk.worst_per_aircraft(df).collect()}
    assert got == {"a": "CLOSED-zone", "b": "HIGH-zone", "c": "small"}
