"""Forecast entries into zones, and snapshots replayed from captured sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from aerofence.functions import sphere
from aerofence.operators import risk
from aerofence.sources.tables import SCHEMAS, Tables

NOON = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)


def test_forecast_of_made_up_flights(spark):
    zones = spark.createDataFrame([("Boxland", None, 10.0, 12.0, 20.0, 22.0, "CLOSED", None, NOON)], SCHEMAS["restricted_airspace"])
    # Towards the zone, along its edge, away from it, past it, inside it, and too far away.
    cases = [("to", 9.0, 21.0, 0.0), ("edge", 9.0, 20.0, 0.0), ("away", 9.0, 21.0, 180.0), ("past", 9.0, 19.5, 0.0), ("in", 11.0, 21.0, 0.0),
             ("west", 11.0, 23.0, 270.0)]
    rows = [(name, None, lat, lon, 30000.0, heading, 400.0, 0.0, None, NOON) for name, lat, lon, heading in cases]
    flights = spark.createDataFrame(rows + rows[:1], SCHEMAS["flights"])
    found = {r.icao24: r for r in risk.incursion_forecast(flights, zones, spark.createDataFrame([], SCHEMAS["country_borders"])).collect()}
    assert set(found) == {"to", "edge", "west"}
    degree = sphere.MILES_PER_RADIAN * 3.141592653589793 / 180
    # The great circle between two corners runs a little north of their latitude.
    assert found["to"].entry_latitude == pytest.approx(10.0015, abs=3e-4) and found["to"].entry_longitude == pytest.approx(21.0)
    assert found["edge"].entry_miles == pytest.approx(degree) and found["edge"].entry_latitude == pytest.approx(10.0)
    assert found["west"].entry_longitude == pytest.approx(22.0, abs=1e-3)
    assert found["edge"].minutes == pytest.approx(degree / sphere.MILES_PER_METRE / 1852 / 400 * 60)


def test_forecast_entries_lie_on_the_first_boundary_met(spark, data_dir):
    """Just before its entry an aircraft is outside the zone, and at it the zone is at most a tenth of a mile away."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    forecast = risk.incursion_forecast(t.flights, t.restricted_airspace, t.country_borders).where("entry_miles > 1") \
        .withColumn("id", F.monotonically_increasing_id().cast("string")).checkpoint()

    def zones_at(share):
        """The zones' distances from the point that lies ``share`` of the way to the entry."""
        angle = F.col("entry_miles") * share / sphere.MILES_PER_RADIAN
        p = sphere.unit_vector(F.col("longitude"), F.col("latitude"))
        d = sphere.course_vector(F.col("longitude"), F.col("latitude"), F.col("heading"))
        x, y, z = (a * F.cos(angle) + b * F.sin(angle) for a, b in zip(p, d))
        moved = forecast.select(F.col("id").alias("icao24"), "callsign", F.degrees(F.asin(z)).alias("latitude"), F.degrees(F.atan2(y, x)).alias("longitude"),
                                F.lit(30000.0).alias("altitude"), "heading", "velocity", F.lit(0.0).alias("vertical_rate"), "created_at")
        near = risk.zone_distance(moved, t.restricted_airspace, t.country_borders, recent_only=False)
        return {(r.icao24, r.restricted_zone): r.miles for r in near.groupBy("icao24", "restricted_zone").agg(F.min("dist_miles").alias("miles")).collect()}

    wanted = {(r.id, r.restricted_zone): r.entry_miles for r in forecast.select("id", "restricted_zone", "entry_miles").collect()}
    at, halfway = zones_at(1.0), zones_at(0.5)
    assert wanted and all(at[key] <= 0.1 for key in wanted)
    assert all(0 < halfway[key] <= miles / 2 + 0.1 for key, miles in wanted.items())
