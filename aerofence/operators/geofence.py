"""Geofencing every position report against every region border.

Borders are indexed once: a cover of cells tells for most of a border's area that everything
there is inside, and crossing buckets (edges per longitude strip) serve the cells along the
boundary. A report looks up its cell; only where a boundary passes nearby does it go through the exact
spherical containment test with the edges of its strip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence.operators.broadcast import MAX_BROADCAST_ROWS, materialize
from aerofence.operators.geometry_index import cell_cover, chunk_table, cover_cell, crossing_buckets, measure, strip_of
from aerofence.operators.reference import cached
from aerofence.operators.zones import border_key


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def border_index(borders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cell cover and the crossing buckets of every border row with a border.

    The cover has ``border_key, cell, whole`` and the border row's ``country_name`` and ``iso_a3``. Equal
    border rows share a key and are counted once per row through ``copies``. Either table is
    marked for broadcasting if it is small enough.
    """
    def build():
        rows = border_key(borders).where(F.col("border").isNotNull())
        names = rows.groupBy("border_key").agg(
            F.first("country_name").alias("country_name"), F.first("iso_a3").alias("iso_a3"),
            F.count(F.lit(1)).alias("copies"))
        chunks = materialize(chunk_table(rows.dropDuplicates(["border_key"]), key="border_key", geometry="border"))
        buckets = materialize(crossing_buckets(chunks, "border_key"))
        cover = materialize(cell_cover(chunks, buckets, "border_key").join(names, "border_key"))
        edges = buckets.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("n")).first()["n"]
        return (F.broadcast(cover) if cover.count() <= MAX_BROADCAST_ROWS else cover,
                F.broadcast(buckets) if edges <= MAX_BROADCAST_ROWS else buckets)

    return cached("border_index", [borders], (), build)


def reports_in_borders(flights: DataFrame, borders: DataFrame) -> DataFrame:
    """One row per report and border row that contains it (boundary excluded).

    Every report with a valid position counts, repeated rows included.
    """
    cover, buckets = border_index(borders)
    reports = flights.where(
        _valid("latitude") & _valid("longitude") & F.col("latitude").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    ).select("icao24", "callsign", "created_at", "latitude", "longitude", strip_of(F.col("longitude")).alias("_strip"),
             cover_cell(F.col("latitude"), F.col("longitude")).alias("cell"), F.monotonically_increasing_id().alias("_report"))
    columns = ("icao24", "callsign", "created_at", "latitude", "longitude", "country_name", "iso_a3")
    known = reports.join(cover.where("whole"), "cell").select("copies", *columns)
    edges = buckets.select(F.col("border_key").alias("_key"), F.col("strip").alias("_key_strip"), "edges")
    near = reports.join(cover.where("not whole"), "cell").join(
        edges, (F.col("border_key") == F.col("_key")) & (F.col("_strip") == F.col("_key_strip")))
    tested = measure(near, ["edges"], keep=("_report", "border_key", "copies", *columns)).where("_inside").select("copies", *columns)
    inside = known.unionByName(tested)
    return inside.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")
