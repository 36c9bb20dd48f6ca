"""Dashboard panels: rounding, ordering and counting rules. The rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from aerofence.operators import dashboard

T = dt.datetime(2025, 6, 14, 12, 0, 0)
SNAPSHOT = ("icao24 string, callsign string, restricted_zone string, zone_status string, "
            "miles_from_zone double, altitude double, velocity double, risk_score long, "
            "risk_label string, flight_phase string, snapshot_time timestamp")


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT)


def test_alert_feed_rounds_half_away_from_zero_after_ordering(spark):
    rows = [
        ("a", "A", "Z1", "NEAR", 68.5, 1000.5, 250.5, 7, "H", "CRUISING", T),
        ("b", "B", "Z1", "NEAR", 68.4, 999.4, 100.0, 7, "H", "CRUISING", T),
        ("c", "C", "Z2", "INSIDE", 0.0, 30000.0, 400.0, 10, "C", "CLIMBING", T),
    ]
    got = dashboard.alert_feed(_snapshot(spark, rows).withColumn("severity", F.upper("restricted_zone"))).collect()
    assert [r.ICAO24 for r in got] == ["c", "b", "a"]
    assert [(r.Miles, r.Altitude, r.Speed) for r in got] == [(0, 30000, 400), (68, 999, 100), (69, 1001, 251)]
    assert [r.Severity for r in got] == ["Z2", "Z1", "Z1"]


def test_counts_and_top_zones(spark):
    rows = [
        ("", "X", "Z1", "INSIDE", 0.0, 1.0, 1.0, 10, "C", "CRUISING", T),
        ("", "Y", "Z2", "INSIDE", 0.0, 1.0, 1.0, 10, "C", "CRUISING", T),
        ("a", "A", "Z2", "INSIDE", 0.0, 1.0, 1.0, 5, "H", "CLIMBING", T),
        ("b", "B", "Z3", None, 150.0, 1.0, 1.0, 2, "L", "CRUISING", T),
    ]
    snap = _snapshot(spark, rows)
    assert dashboard.total_flights(snap).first().value == 3  # '' is one aircraft
    assert dashboard.inside_closed(snap).first().value == 1
    assert dashboard.active_conflict_zones(snap).first().value == 2
    assert [(r.Zone, r.Flights) for r in dashboard.top_zones(snap).collect()] == [("Z2", 2), ("Z1", 1)]
    status = {r.Status: r.Flights for r in dashboard.status_breakdown(snap).collect()}
    assert status == {"INSIDE": 2, None: 1}
    empty = snap.where("risk_score = 7")
    assert dashboard.near_closed_or_inside_high_risk(empty).first().value == 0


def test_airspace_reference_orders_unknown_severities_first(spark):
    zones = spark.createDataFrame(
        [("B", "RESTRICTED"), ("A", "CLOSED"), ("C", "Closed"), ("D", None), ("E", "HIGH RISK")],
        "country string, severity string").selectExpr(
        "country", "severity", "'r' AS reason", "DATE'2024-01-01' AS since", "TIMESTAMP'2025-06-14 05:00:00' AS updated_at")
    got = [r.Country for r in dashboard.airspace_reference(zones).collect()]
    assert got[:2] == ["C", "D"] and got[2:] == ["A", "E", "B"]
