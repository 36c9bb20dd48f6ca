"""Snapshot publishing and zone refresh: versions, purges, empty versions, refusals.

The positions and advisory answers below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerofence import jobs
from aerofence.operators import dashboard
from aerofence.plans import publish
from aerofence.plans.catalog import KEPT_VERSIONS, Catalog

T1 = dt.datetime(2025, 6, 14, 11, 0, 0)
T2 = T1 + dt.timedelta(seconds=30)
FLIGHTS = ("icao24 string, callsign string, latitude double, longitude double, altitude double, "
           "heading double, velocity double, vertical_rate double, timestamp string, created_at timestamp")


def _zone_table(spark):
    return spark.createDataFrame(
        [("Alpha", "r", 0.0, 10.0, 0.0, 10.0, "CLOSED", dt.date(2024, 1, 1), T1)],
        "country string, reason string, min_lat double, max_lat double, min_lon double, max_lon double, "
        "severity string, since date, updated_at timestamp")


def _no_borders(spark):
    return spark.createDataFrame([], "country_name string, natural_earth_name string, iso_a3 string, "
                                     "border array<array<array<struct<lon:double,lat:double>>>>")


def test_empty_snapshot_replaces_previous_one(spark):
    catalog = jobs.new_catalog(spark, "publish-test")
    zones, borders = _zone_table(spark), _no_borders(spark)
    inside = spark.createDataFrame([("a1", "X", 5.0, 5.0, 30000.0, 90.0, 400.0, 0.0, "t", T1)], FLIGHTS)
    catalog.append_flights(inside)
    first = publish.publish_snapshot(catalog, zones, borders).collect()
    assert [(r.icao24, r.zone_status, r.risk_score) for r in first] == [("a1", "INSIDE", 10)]

    far = spark.createDataFrame([("b2", "Y", 60.0, 100.0, 30000.0, 90.0, 400.0, 0.0, "t", T2)], FLIGHTS)
    catalog.append_flights(far)
    second = publish.publish_snapshot(catalog, zones, borders)
    assert second.count() == 0
    versions = catalog.table("snapshot_versions").orderBy("version").collect()
    assert [(v.version, v.rows) for v in versions] == [(0, 1), (1, 0)]
    # The superseded batch left the stored flights table.
    assert [r.icao24 for r in catalog.flights().collect()] == ["b2"]


def test_view_follows_the_tables(spark):
    catalog = jobs.new_catalog(spark, "view-test")
    catalog.commit_zones(_zone_table(spark))
    view = catalog.register_views("followed_risk")

    def found():
        return [(r.icao24, r.restricted_zone) for r in spark.sql(f"SELECT * FROM {view}").collect()]

    assert found() == []
    for name, time in (("a1", T1), ("b2", T1 + dt.timedelta(hours=1))):
        catalog.append_flights(spark.createDataFrame([(name, "X", 5.0, 5.0, 30000.0, 90.0, 400.0, 0.0, "t", time)], FLIGHTS))
        assert found() == [(name, "Alpha")]
    catalog.commit_zones(_zone_table(spark).withColumn("country", F.lit("Beta")))
    assert found() == [("b2", "Beta")]
    # Another session sees the same, and what it writes shows here.
    other = spark.newSession()
    assert [r.icao24 for r in other.sql(f"SELECT * FROM {view}").collect()] == ["b2"]
    later = other.createDataFrame([("c3", "X", 5.0, 5.0, 30000.0, 90.0, 400.0, 0.0, "t", T1 + dt.timedelta(hours=2))], FLIGHTS)
    Catalog(other, catalog.location, catalog.database).append_flights(later)
    assert found() == [("c3", "Beta")]


def test_old_versions_are_retired_and_panels_read_the_latest(spark):
    catalog = jobs.new_catalog(spark, "versions-test")
    for i in range(KEPT_VERSIONS + 3):
        catalog.commit_version("restricted_airspace", "zone_versions", _zone_table(spark).withColumn("country", F.lit(f"Z{i}")))
    assert {int(p["version"]) for p in catalog.partitions("restricted_airspace")} == set(range(3, KEPT_VERSIONS + 3))
    latest = dashboard.latest_snapshot(catalog.table("restricted_airspace"), catalog.table("zone_versions"))
    assert [r.country for r in latest.collect()] == [f"Z{KEPT_VERSIONS + 2}"]


def _answers(spark, texts):
    rows = [(f"r{i}", 1, T1 + dt.timedelta(days=i), [{"text": t}]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "refresh_id string, attempt int, requested_at timestamp, "
                                       "blocks array<struct<text:string>>")


def _gazetteer(spark):
    return spark.createDataFrame([("Alpha", 0.0, 10.0, 0.0, 10.0)],
                                 "country string, min_lat double, max_lat double, min_lon double, max_lon double")


def test_expire_drops_day_partitions(spark, sf001):
    catalog = jobs.new_catalog(spark, "expire-test")
    old = spark.createDataFrame([("c3", "Z", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "t", T1 - dt.timedelta(days=3))], FLIGHTS)
    new = spark.createDataFrame([("d4", "W", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "t", T1)], FLIGHTS)
    catalog.append_flights(old.unionByName(new))
    dropped = publish.expire_days(catalog)
    assert dropped == 1
    assert [r.icao24 for r in catalog.flights().collect()] == ["d4"]
