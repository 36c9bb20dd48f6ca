"""Geofencing every report: the bucketed search against a full scan of each border."""

from pyspark.sql import functions as F

from aerofence.operators import geofence
from aerofence.operators.geometry_index import CROSS, edge_struct, flat_edges, measure
from aerofence.operators.zones import border_key
from aerofence.sources.tables import Tables
from tests.oracle import assert_same


def test_reports_in_borders_matches_full_scan(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    # A fixed eighth of the reports keeps the all-pairs check small.
    flights = t.flights.where(F.pmod(F.xxhash64("icao24", "created_at", "latitude"), F.lit(8)) == 0)
    got = geofence.reports_in_borders(flights, t.country_borders)

    rows = border_key(t.country_borders).where(F.col("border").isNotNull())
    whole = flat_edges(rows, key="border_key", geometry="border").groupBy("border_key").agg(
        F.collect_list(edge_struct(CROSS)).alias("all"))
    names = rows.select("border_key", "country_name", "iso_a3")
    reports = flights.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude")
        & ~F.isnan("longitude") & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    carry = ["icao24", "callsign", "created_at", "latitude", "longitude", "country_name", "iso_a3"]
    pairs = reports.crossJoin(F.broadcast(names)).withColumn("_rid", F.monotonically_increasing_id()).cache()
    edged = pairs.select("_rid", "latitude", "longitude", "border_key").join(F.broadcast(whole), "border_key")
    inside = measure(edged, ["all"]).where("_inside").select("_rid")
    brute = pairs.join(inside, "_rid", "left_semi").select(*carry)
    assert_same(got.collect(), [tuple(r) for r in brute.collect()])
