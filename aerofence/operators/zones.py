"""Zone geometry and the padded-box band join of positions to zones.

Zones are a small reference table (one row per advisory). Each zone row is matched to its
region borders by lower-cased name; a zone without a border, or matched to a row whose
border is null, falls back to its box ring (SW, SE, NE, NW). The band join (a point inside
the zone box grown by ``pad_deg`` on each side, bounds inclusive, no wrap at 180) is an
equi-join on grid cells followed by an exact re-check, so a position probes a hash table
instead of testing every zone.

Border geometry is indexed once per distinct border row (keyed by a content hash, see
``geometry_index``) and attached to the candidate pairs by broadcast joins on the point's
strip and cell, so each pair carries only the few edges near it. Repeated zone rows or
border rows simply repeat their pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.operators.broadcast import MAX_BROADCAST_ROWS, materialize
from aerofence.operators.reference import cached
from aerofence.operators.geometry_index import (
    CELL_DEG as REACH_CELL_DEG, CROSS, EDGE_TYPE, NEAR, box_ring, cell_of, chunk_table,
    crossing_buckets, edge_struct, flat_edges, measure, reach_buckets, strip_of,
)

ZONE_COLUMNS = ["country", "reason", "min_lat", "max_lat", "min_lon", "max_lon", "severity",
                "since", "updated_at"]
CELL_DEG = 2.0


def border_key(border_rows: DataFrame) -> DataFrame:
    """Add ``border_key``, a content hash of a border row (equal rows share a key)."""
    return border_rows.withColumn(
        "border_key", F.xxhash64("country_name", "natural_earth_name", "iso_a3", "border"))


def zone_border_rows(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """One row per zone row and matching border row (lower-cased names, untrimmed); a zone
    without a match gives one row. Adds ``zone_area``, ``has_border`` and ``border_key``
    (null when the zone falls back to its box)."""
    z = zones.select(*ZONE_COLUMNS)
    b = border_key(borders).select(
        F.col("country_name").alias("_b_name"),
        F.when(F.col("border").isNotNull(), F.col("border_key")).alias("border_key"),
    )
    joined = z.join(F.broadcast(b), F.lower(z["country"]) == F.lower(b["_b_name"]), "left")
    return joined.select(
        *ZONE_COLUMNS,
        ((F.col("max_lat") - F.col("min_lat")) * (F.col("max_lon") - F.col("min_lon"))).alias("zone_area"),
        F.col("border_key").isNotNull().alias("has_border"),
        "border_key",
    )


def matched_borders(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """The border rows that some zone names, one row per distinct content."""
    names = zones.select(F.lower("country").alias("_name")).distinct()
    rows = border_key(borders).where(F.col("border").isNotNull())
    rows = rows.join(F.broadcast(names), F.lower(rows["country_name"]) == names["_name"], "left_semi")
    return rows.dropDuplicates(["border_key"])


def box_key() -> Column:
    return F.xxhash64("min_lon", "min_lat", "max_lon", "max_lat")


def box_edges(rows: DataFrame) -> DataFrame:
    """``box_key, box_cross, box_near``: the four great-circle edges of every distinct zone
    box ring (SW, SE, NE, NW), for the containment test and for the distance. Built on the
    reference side, so positions never build geometry."""
    boxes = rows.select(box_key().alias("box_key"), "min_lon", "min_lat", "max_lon", "max_lat").dropDuplicates(
        ["box_key"]).select(
        "box_key", box_ring(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat")).alias("box"))
    return flat_edges(boxes, key="box_key", geometry="box").groupBy("box_key").agg(
        F.collect_list(edge_struct(CROSS)).alias("box_cross"),
        F.collect_list(edge_struct(NEAR)).alias("box_near"))


def _cell(lat, lon, cell_deg: float):
    lat_i = F.floor((lat + F.lit(90.0)) / F.lit(cell_deg))
    lon_i = F.floor((lon + F.lit(180.0)) / F.lit(cell_deg))
    return lat_i * F.lit(1_000_000) + lon_i


def _cell_ranges(pad_deg: float, cell_deg: float):
    lat_lo = F.floor((F.col("min_lat") - pad_deg + 90.0) / cell_deg)
    lat_hi = F.floor((F.col("max_lat") + pad_deg + 90.0) / cell_deg)
    lon_lo = F.floor((F.col("min_lon") - pad_deg + 180.0) / cell_deg)
    lon_hi = F.floor((F.col("max_lon") + pad_deg + 180.0) / cell_deg)
    return lat_lo, lat_hi, lon_lo, lon_hi


def zone_cells(zone_rows: DataFrame, pad_deg: float = 2.0, cell_deg: float = CELL_DEG) -> DataFrame:
    """Explode each padded zone box into the grid cells it touches (one row per cell)."""
    lat_lo, lat_hi, lon_lo, lon_hi = _cell_ranges(pad_deg, cell_deg)
    return (
        zone_rows.where(lat_lo <= lat_hi)
        .withColumn("_lat_i", F.explode(F.sequence(lat_lo, lat_hi)))
        .withColumn("_lon_i", F.explode(F.sequence(lon_lo, lon_hi)))
        .withColumn("_cell", F.col("_lat_i") * F.lit(1_000_000) + F.col("_lon_i"))
        .drop("_lat_i", "_lon_i")
    )


def zone_pairs(points: DataFrame, zones: DataFrame, borders: DataFrame, pad_deg: float = 2.0,
               cell_deg: float = CELL_DEG, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Pair every point with every zone row and matching border row whose padded box holds
    it (bounds inclusive, no wrap at 180), adding ``zone_row``, ``has_border``, ``border_key`` and
    ``box_key``. The zone's own columns are added later by :func:`with_zone_columns`.

    A point falls in exactly one cell, so the cell equi-join (broadcast cell table) yields
    no duplicate pairs; the band test is then applied exactly.
    """
    rows = zone_reference(zones, borders)[0]
    box = ["min_lat", "max_lat", "min_lon", "max_lon"]
    cells = zone_cells(rows.select("zone_row", "has_border", "border_key", "box_key", *box), pad_deg, cell_deg)
    n_cells = cached("zone_cells_size", [zones, borders], (pad_deg, cell_deg),
                     lambda: _cell_count(rows, pad_deg, cell_deg))
    if n_cells <= MAX_BROADCAST_ROWS:
        cells = F.broadcast(cells)
    keyed = points.withColumn("_pcell", _cell(F.col(lat), F.col(lon), cell_deg))
    in_band = (
        F.col(lat).between(F.col("min_lat") - pad_deg, F.col("max_lat") + pad_deg)
        & F.col(lon).between(F.col("min_lon") - pad_deg, F.col("max_lon") + pad_deg)
    )
    return keyed.join(cells, keyed["_pcell"] == cells["_cell"]).where(in_band).drop("_pcell", "_cell", *box)


def with_zone_columns(pairs: DataFrame, zones: DataFrame, borders: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the ``zone_row`` of every pair by ``columns`` of that zone row."""
    rows = zone_reference(zones, borders)[0].select("zone_row", *columns)
    count = cached("zone_rows_size", [zones, borders], (), rows.count)
    return pairs.join(F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows, "zone_row").drop("zone_row")


def pair_geometry(pairs: DataFrame, zones: DataFrame, borders: DataFrame, reach: float | None,
                  lat: str = "latitude", lon: str = "longitude", **more) -> DataFrame:
    """``pairs`` with containment and nearest-edge angle: ``_inside, _angle``, and what ``more``
    asks of :func:`measure`.

    ``pairs`` needs the point, ``has_border``, ``border_key`` and ``box_key``, of which the two
    keys are dropped. Each pair takes the border's crossing bucket for its longitude strip and,
    with ``reach``, the border's reach bucket for its cell (broadcast hash joins, sizes
    checked); without a border it takes the box ring's edges. Without ``reach`` a border
    pair gets no measured edges (containment only). The pair's columns travel through the one
    aggregation, so nothing is joined back.
    """
    _, chunks, boxes = zone_reference(zones, borders)
    sizes = cached("zone_bucket_sizes", [zones, borders], (reach,),
                   lambda: _bucket_sizes(chunks, reach))
    crossing = cached("zone_crossing_buckets", [zones, borders], (),
                      lambda: materialize(crossing_buckets(chunks, "border_key"))).select(
        F.col("border_key").alias("_ck"), F.col("strip").alias("_cs"), F.col("edges").alias("_cross"))
    if sizes["crossing"] <= MAX_BROADCAST_ROWS:
        crossing = F.broadcast(crossing)
    keep = ("_pair", *[c for c in pairs.columns if c not in ("border_key", "box_key")])
    # The number tells repeated pairs apart.
    ids = pairs.withColumn("_pair", F.monotonically_increasing_id()).withColumn(
        "_strip", strip_of(F.col(lon))).withColumn("_ncell", cell_of(F.col(lat), F.col(lon)))
    ids = ids.join(crossing, (F.col("border_key") == F.col("_ck")) & (F.col("_strip") == F.col("_cs")), "left")
    ids = ids.join(F.broadcast(boxes), "box_key", "left")
    edge_array = f"array<{EDGE_TYPE}>"
    cross = F.when(F.col("has_border"), F.col("_cross")).otherwise(F.col("box_cross")).cast(edge_array)
    if reach is None:
        near = F.when(~F.col("has_border"), F.col("box_near")).cast(edge_array)
    else:
        buckets = cached("zone_reach_buckets", [zones, borders], (reach,),
                         lambda: materialize(reach_buckets(chunks, "border_key", reach))).select(
            F.col("border_key").alias("_nk"), F.col("cell").alias("_nc"), F.col("edges").alias("_near"))
        if sizes["near"] <= MAX_BROADCAST_ROWS:
            buckets = F.broadcast(buckets)
        ids = ids.join(buckets, (F.col("border_key") == F.col("_nk")) & (F.col("_ncell") == F.col("_nc")), "left")
        near = F.when(F.col("has_border"), F.col("_near")).otherwise(F.col("box_near")).cast(edge_array)
    edged = ids.select(*keep, cross.alias("_cross_edges"), near.alias("_near_edges"))
    return measure(edged, ["_cross_edges", "_near_edges"], lon=lon, lat=lat, keep=keep, **more).drop("_pair")


def zone_reference(zones: DataFrame, borders: DataFrame):
    """Materialized zone rows (numbered, with ``box_key``), border edge chunks and box edges, reused
    across jobs while the zone and border inputs are unchanged."""

    def build():
        rows = materialize(zone_border_rows(zones, borders).withColumn("box_key", box_key())
                           .withColumn("zone_row", F.monotonically_increasing_id()))
        chunks = materialize(chunk_table(matched_borders(zones, borders), key="border_key",
                                         geometry="border"))
        return rows, chunks, materialize(box_edges(rows))

    return cached("zone_reference", [zones, borders], (), build)


def _cell_count(rows: DataFrame, pad_deg: float, cell_deg: float) -> int:
    lat_lo, lat_hi, lon_lo, lon_hi = _cell_ranges(pad_deg, cell_deg)
    n_cells = F.coalesce(F.sum(F.greatest(lat_hi - lat_lo + 1, F.lit(0))
                               * F.greatest(lon_hi - lon_lo + 1, F.lit(0))), F.lit(0))
    return int(rows.agg(n_cells.alias("n")).first()["n"])


def _bucket_sizes(chunks: DataFrame, reach: float | None) -> dict:
    """Upper estimates of the edges held by the crossing and reach bucket tables."""
    edges = F.size("edges")
    spread = F.lit(1.0) if reach is None else F.lit(2 * math.degrees(reach) / REACH_CELL_DEG + 2)
    near = (F.floor((F.col("lat_hi") - F.col("lat_lo")) / REACH_CELL_DEG) + spread) * F.when(
        F.col("cos_max") > 0.05, (F.col("lon_span") / REACH_CELL_DEG + spread / F.col("cos_max"))
    ).otherwise(F.lit(360.0 / REACH_CELL_DEG))
    sizes = chunks.agg(
        F.coalesce(F.sum(edges * F.lit(2.0)), F.lit(0)).alias("crossing"),
        F.coalesce(F.sum(edges * near), F.lit(0)).alias("near"),
    ).first()
    return {k: float(sizes[k]) for k in ("crossing", "near")}


def border_coverage(zones: DataFrame, borders: DataFrame) -> DataFrame:
    """Per zone row (repeats kept): how many border rows with a border match its name
    after lower-casing both sides (no trimming), and whether it falls back to its box."""
    counts = borders.where(F.col("border").isNotNull()).groupBy(
        F.lower("country_name").alias("_name")).agg(F.count(F.lit(1)).alias("_n"))
    joined = zones.join(F.broadcast(counts), F.lower(zones["country"]) == counts["_name"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("country", "severity", n.alias("border_rows"), (n == 0).alias("uses_box"))


# Reference SQL (DuckDB dialect) over tables or views ``restricted_airspace`` and
# ``country_borders``.
BORDER_COVERAGE_SQL = """
SELECT z.country, z.severity, count(b.country_name) AS border_rows,
       count(b.country_name) = 0 AS uses_box
FROM (SELECT *, row_number() OVER () AS zone_row FROM restricted_airspace) z
LEFT JOIN country_borders b
  ON lower(b.country_name) = lower(z.country) AND b.border IS NOT NULL
GROUP BY z.zone_row, z.country, z.severity
"""
