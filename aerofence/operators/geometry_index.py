"""Bucketed edge index over polygon geometries, and per-point containment and distance.

Every edge of a ring is a great-circle arc with precomputed unit vectors, unit normal and
latitude bounds (widened by half the edge length to cover the bow of the arc). Edges are
grouped into chunks of consecutive edges with a conservative box, then bucketed two ways
so that a point only meets a small number of nearby edges:

* **crossing buckets**, keyed by ``(key, strip)`` (narrow longitude strips): the edges
  whose longitude span overlaps the strip. A ray due north from a point can only cross
  edges in the point's strip, so containment needs just that bucket.
* **reach buckets**, keyed by ``(key, cell)`` (latitude/longitude cells): the edges of the
  chunks that can lie within the search reach of some point of the cell. The distance to
  the nearest edge, whenever it is within the reach, is found in the point's cell bucket.

Where many points are only tested for containment, a **cell cover** spares most of them the
edges: it lists the cells wholly inside a geometry and those that its boundary may touch.

The index is built from reference data of bounded size (region borders) with flat
DataFrame operations, and joined to positions by broadcast after a size check. The per
point work (:func:`measure`) explodes the point's bucket edges into rows, evaluates them
with generated code and folds them with one hash aggregation per point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.functions import sphere

CHUNK_EDGES = 16
STRIP_DEG = 0.25
CELL_DEG = 2.0
COVER_DEG = 0.25


def box_ring(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """A zone box as a one-polygon, one-ring geometry: SW, SE, NE, NW, SW."""

    def vertex(lon, lat):
        return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))

    ring = F.array(
        vertex(min_lon, min_lat), vertex(max_lon, min_lat), vertex(max_lon, max_lat),
        vertex(min_lon, max_lat), vertex(min_lon, min_lat),
    )
    return F.array(F.array(ring))


def geometry_edges(geoms: DataFrame, key: str, geometry: str) -> DataFrame:
    """One row per edge of every ring: ``key, poly, ring, idx, alon, alat, blon, blat``.

    Vertices with a null or NaN coordinate are skipped; a ring needs two valid vertices.
    """
    valid = ("filter(verts, v -> v IS NOT NULL AND v.lon IS NOT NULL AND v.lat IS NOT NULL "
             "AND NOT isnan(v.lon) AND NOT isnan(v.lat))")
    pairs = ("zip_with(slice(verts, 1, size(verts) - 1), slice(verts, 2, size(verts) - 1), "
             "(a, b) -> named_struct('a', a, 'b', b))")
    rings = (
        geoms.select(key, F.posexplode(geometry).alias("poly", "rings"))
        .select(key, "poly", F.posexplode("rings").alias("ring", "verts"))
        .select(key, "poly", "ring", F.expr(valid).alias("verts"))
        .where(F.size("verts") >= 2)
    )
    edges = rings.select(key, "poly", "ring", F.posexplode(F.expr(pairs)).alias("idx", "e"))
    return edges.select(
        key, "poly", "ring", "idx",
        F.col("e.a.lon").alias("alon"), F.col("e.a.lat").alias("alat"),
        F.col("e.b.lon").alias("blon"), F.col("e.b.lat").alias("blat"),
    )


EDGE_TYPE = (
    "struct<kind:int,alon:double,blon:double,ax:double,ay:double,az:double,bx:double,by:double,"
    "bz:double,nx:double,ny:double,nz:double,ok:boolean,poly:int,lat_lo:double,lat_hi:double>"
)
# Edge roles inside bucket arrays: tested against the point's north ray, measured, or marking a
# ring whose smaller side holds the north or the south pole.
CROSS, NEAR, NORTH_CAP, SOUTH_CAP = 0, 1, 2, 3


def edge_struct(kind: int) -> Column:
    """The unified edge struct from flat edge columns, tagged with its role."""
    return F.struct(
        F.lit(kind).alias("kind"), "alon", "blon", "ax", "ay", "az", "bx", "by", "bz", "nx", "ny",
        "nz", "ok", "poly", F.col("lat_lo_e").alias("lat_lo"), F.col("lat_hi_e").alias("lat_hi"),
    ).cast(EDGE_TYPE)


def flat_edges(geoms: DataFrame, key: str = "geom_id", geometry: str = "geometry",
               chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """One row per edge with its unit vectors, unit normal, latitude bounds (widened by half
    the edge length, a bound on the bow of the arc) and short-way longitude step.
    Zero-length edges have ``ok`` false and a zero normal. The arithmetic is staged over
    named columns so that each value is computed once."""
    edges = geometry_edges(geoms, key, geometry)
    ids = [key, "poly", "ring", "idx", "alon", "alat", "blon", "blat"]
    vec = edges.select(*ids, *[F.expr(e) for e in (
        "cos(radians(alat)) * cos(radians(alon)) AS ax", "cos(radians(alat)) * sin(radians(alon)) AS ay",
        "sin(radians(alat)) AS az", "cos(radians(blat)) * cos(radians(blon)) AS bx",
        "cos(radians(blat)) * sin(radians(blon)) AS by", "sin(radians(blat)) AS bz")])
    vec = vec.select("*", *[F.expr(e) for e in (
        "ay * bz - az * by AS cx", "az * bx - ax * bz AS cy", "ax * by - ay * bx AS cz",
        "ax * bx + ay * by + az * bz AS dot")])
    vec = vec.select("*", F.expr("sqrt(cx * cx + cy * cy + cz * cz) AS len"))
    vec = vec.select("*", F.expr("len > 0.000000000000001D AS ok"))
    return vec.select(*ids, "ax", "ay", "az", "bx", "by", "bz", "ok", *[F.expr(e) for e in (
        "CASE WHEN ok THEN cx / len ELSE 0D END AS nx", "CASE WHEN ok THEN cy / len ELSE 0D END AS ny",
        "CASE WHEN ok THEN cz / len ELSE 0D END AS nz",
        f"CAST(idx / {int(chunk_edges)} AS INT) AS chunk",
        "pmod(blon - alon + 180D, 360D) - 180D AS dlon",
        "greatest(least(alat, blat) - degrees(atan2(len, dot)) / 2D, -90D) AS lat_lo_e",
        "least(greatest(alat, blat) + degrees(atan2(len, dot)) / 2D, 90D) AS lat_hi_e")])


def chunk_table(geoms: DataFrame, key: str = "geom_id", geometry: str = "geometry",
                chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """One row per chunk of consecutive edges: its box (``lat_lo, lat_hi, lon_lo,
    lon_span, cos_max``) and its ``edges`` (unified edge structs)."""
    flat = flat_edges(geoms, key, geometry, chunk_edges)
    chunks = flat.groupBy(key, "poly", "ring", "chunk").agg(
        F.min("lat_lo_e").alias("lat_lo"),
        F.max("lat_hi_e").alias("lat_hi"),
        F.min_by("alon", "idx").alias("start"),
        F.sort_array(F.collect_list(F.struct("idx", "dlon"))).alias("steps"),
        F.collect_list(edge_struct(CROSS)).alias("edges"),
    )
    # Unwrap longitudes along the chunk: the first vertex plus the running sum of the
    # short-way longitude steps, so a chunk across the antimeridian has one interval.
    walk = F.expr("aggregate(steps, named_struct('cur', start, 'lo', start, 'hi', start), "
                  "(acc, s) -> named_struct('cur', acc.cur + s.dlon, 'lo', least(acc.lo, acc.cur + s.dlon), "
                  "'hi', greatest(acc.hi, acc.cur + s.dlon)))")
    chunks = chunks.withColumn("_walk", walk)
    return chunks.select(
        key, "poly", "ring", "chunk", "lat_lo", "lat_hi",
        F.expr("pmod(_walk.lo + 180D, 360D) - 180D AS lon_lo"),
        F.expr("least(_walk.hi - _walk.lo, 360D) AS lon_span"),
        F.expr("cos(radians(greatest(abs(lat_lo), abs(lat_hi)))) AS cos_max"),
        "edges",
    )


def strip_of(lon: Column, strip_deg: float = STRIP_DEG) -> Column:
    """Index of the longitude strip holding ``lon`` (wrapped, so -180 and 180 agree)."""
    n = int(round(360.0 / strip_deg))
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(strip_deg)), F.lit(n)).cast("int")


def cell_of(lat: Column, lon: Column, cell_deg: float = CELL_DEG) -> Column:
    """Index of the latitude/longitude cell holding a point."""
    n = int(round(360.0 / cell_deg))
    lat_i = F.floor((F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0)) + 90.0) / cell_deg)
    lon_i = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)), F.lit(n))
    return (lat_i * F.lit(n) + lon_i).cast("long")


def _lon_indexes(lo: Column, hi: Column, width: float) -> Column:
    """Wrapped strip indexes covering the unwrapped interval [lo, hi]."""
    n = int(round(360.0 / width))
    first = F.floor((lo + F.lit(180.0)) / F.lit(width))
    last = F.floor((hi + F.lit(180.0)) / F.lit(width))
    last = F.least(last, first + F.lit(n - 1))
    return F.transform(F.sequence(first, last), lambda i: F.pmod(i, F.lit(n)).cast("int"))


def _with_kind(e: Column, kind: int) -> Column:
    return e.withField("kind", F.lit(kind))


_LON_STEP = "pmod(e.blon - e.alon + 180D, 360D) - 180D"


def polar_caps(edges: DataFrame, key: str, strip_deg: float = STRIP_DEG) -> DataFrame:
    """``key, strip, e``: marks in each strip for rings whose smaller side holds a pole.

    The integral of ``1 - sin(latitude)`` over longitude along a ring is the area north of it, a full
    turn of it being half the sphere. A ring around a pole turns once through all
    longitudes; its mark names the pole on its smaller side. Any other ring encloses that area; if it is more
    than half the sphere, the smaller side is the outer one, with both poles.
    """
    step = F.expr(_LON_STEP)
    rings = edges.groupBy(key, "poly", "ring").agg(
        F.sum(step).alias("turn"), F.sum(step * (1 - (F.col("e.az") + F.col("e.bz")) / 2)).alias("area"), F.first("e").alias("e"))
    around, small = F.abs("turn") > 180, F.abs("area") < 360
    mark = F.col("e").withField("kind", F.when(around & ~small, SOUTH_CAP).otherwise(NORTH_CAP)).withField(
        "lat_lo", F.when(around & small, 90.0).otherwise(-90.0)).withField("lat_hi", F.when(around & ~small, -90.0).otherwise(90.0))
    strips = F.sequence(F.lit(0), F.lit(int(round(360.0 / strip_deg)) - 1))
    return rings.where(around | ~small).select(key, F.explode(strips).alias("strip"), mark.alias("e"))


def crossing_buckets(chunks: DataFrame, key: str, strip_deg: float = STRIP_DEG) -> DataFrame:
    """``(key, strip, lat_lo, lat_hi, edges)``: the edges whose longitude span overlaps each
    narrow longitude strip. A ray due north from a point can only cross edges of its own
    strip. A point inside the geometry has boundary both north and south of it along its
    meridian, so it lies between the bucket's ``lat_lo`` and ``lat_hi``. Around a pole the
    bounds reach up to it."""
    edges = chunks.select(key, "poly", "ring", F.explode("edges").alias("e")).withColumn("e", _with_kind(F.col("e"), CROSS))
    dlon = F.expr(_LON_STEP)
    lo = F.col("e.alon") + F.least(dlon, F.lit(0.0))
    strips = _lon_indexes(lo, lo + F.abs(dlon), strip_deg)
    return (
        edges.select(key, F.explode(F.array_distinct(strips)).alias("strip"), "e")
        .union(polar_caps(edges, key, strip_deg))
        .groupBy(key, "strip")
        .agg(F.min("e.lat_lo").alias("lat_lo"), F.max("e.lat_hi").alias("lat_hi"),
             F.collect_list("e").alias("edges"))
    )


def reach_buckets(chunks: DataFrame, key: str, reach: float, cell_deg: float = CELL_DEG) -> DataFrame:
    """``(key, cell, edges)``: for each cell, the edges of every chunk that may lie within
    ``reach`` radians of some point of the cell (latitude widened by the reach, longitude
    by the reach divided by the cosine of the chunk's largest latitude)."""
    reach_deg = math.degrees(reach)
    sin_reach = math.sin(reach)
    n = int(round(360.0 / cell_deg))
    lon_reach = F.when(F.col("cos_max") <= F.lit(sin_reach), F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.lit(sin_reach) / F.col("cos_max"))))
    lat_lo = F.greatest(F.col("lat_lo") - F.lit(reach_deg), F.lit(-90.0))
    lat_hi = F.least(F.col("lat_hi") + F.lit(reach_deg), F.lit(90.0))
    lat_cells = F.sequence(F.floor((lat_lo + 90.0) / cell_deg), F.floor((lat_hi + 90.0) / cell_deg))
    lon_cells = _lon_indexes(F.col("lon_lo") - lon_reach,
                             F.col("lon_lo") + F.col("lon_span") + lon_reach, cell_deg)
    return (
        chunks.select(key, F.explode(lat_cells).alias("lat_i"),
                      F.array_distinct(lon_cells).alias("lon_cells"), "edges")
        .select(key, F.explode("lon_cells").alias("lon_i"), "lat_i", "edges")
        .select(key, (F.col("lat_i") * F.lit(n) + F.col("lon_i")).cast("long").alias("cell"),
                F.explode("edges").alias("e"))
        .groupBy(key, "cell")
        .agg(F.collect_list(_with_kind(F.col("e"), NEAR)).alias("edges"))
    )


def _cover_rows(lat: Column) -> Column:
    """Index of the cover's latitude row holding ``lat``; the last one includes the pole."""
    return F.least(F.floor((lat + 90.0) / COVER_DEG), F.lit(int(180 / COVER_DEG) - 1)).cast("int")


def cover_cell(lat: Column, lon: Column) -> Column:
    """The cover's cell of a point: its latitude row and longitude column in one number."""
    return _cover_rows(lat) * 10_000 + strip_of(lon, COVER_DEG)


def cell_cover(chunks: DataFrame, buckets: DataFrame, key: str) -> DataFrame:
    """``(key, cell, whole)``: the cells that hold points of each geometry.

    A cell that no edge's box meets lies on one side of the boundary, so its centre decides
    for all of it: ``whole`` cells need no further test. The others that may hold points of the geometry are listed
    with ``whole`` false. ``buckets`` are the crossing buckets of ``chunks``.
    """
    e, step = F.col("e"), F.expr(_LON_STEP)
    west = e["alon"] + F.least(step, F.lit(0.0))
    edges = chunks.select(key, F.explode("edges").alias("e")).select(
        key, F.explode(F.array_distinct(_lon_indexes(west, west + F.abs(step), COVER_DEG))).alias("column"),
        _cover_rows(e["lat_lo"]).alias("low"), _cover_rows(e["lat_hi"]).alias("high"))
    touched = edges.select(key, "column", F.explode(F.sequence("low", "high")).alias("row")).distinct()
    spans = buckets.groupBy(key, F.floor(F.col("strip") * STRIP_DEG / COVER_DEG).cast("int").alias("column")).agg(
        _cover_rows(F.min("lat_lo")).alias("low"), _cover_rows(F.max("lat_hi")).alias("high"))
    free = spans.select(key, "column", F.explode(F.sequence("low", "high")).alias("row")).join(touched, [key, "column", "row"], "left_anti")
    centres = free.select(key, (F.col("row") * 10_000 + F.col("column")).alias("cell"),
                          ((F.col("row") + 0.5) * COVER_DEG - 90).alias("_clat"), ((F.col("column") + 0.5) * COVER_DEG - 180).alias("_clon"))
    tested = centres.withColumn("strip", strip_of(F.col("_clon"))).join(buckets.select(key, "strip", "edges"), [key, "strip"])
    whole = measure(tested, ["edges"], lon="_clon", lat="_clat", keep=(key, "cell")).where("_inside")
    return whole.select(key, "cell", F.lit(True).alias("whole")).union(
        touched.select(key, F.col("row") * 10_000 + F.col("column"), F.lit(False)))


# ---------------------------------------------------------------- per-point evaluation
def _dot(p, e: Column, v: str) -> Column:
    return p[0] * e[f"{v}x"] + p[1] * e[f"{v}y"] + p[2] * e[f"{v}z"]


def crossing_code(e: Column, p, plon: Column, plat: Column) -> Column:
    """The code of the polygon of crossing edge ``e`` when it crosses the point's north ray, else 0.

    The ray crosses when the edge's longitude span contains the point's longitude
    (half-open test, wrapped, so a ray through a vertex counts once) and the point lies on
    the side of the edge's great circle away from the north pole. Codes are 64-bit hashes that
    differ for every polygon. XOR-ing those of all crossings cancels polygons crossed an even
    number of times, so what remains is not 0 exactly when the point is inside a polygon (holes
    outside, boundary outside). The count tells whether a ring lies between the point and the
    north pole, so a ring that holds the pole adds one."""
    d1 = F.pmod(e["alon"] - plon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    d2 = F.pmod(e["blon"] - plon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    crosses = ((e["kind"] == CROSS) & (plat <= e["lat_hi"]) & ((d1 > 0) != (d2 > 0))
               & (F.abs(d1 - d2) < 180.0) & (_dot(p, e, "n") * e["nz"] < 0))
    return F.when(crosses | (e["kind"] == NORTH_CAP), F.xxhash64(e["poly"])).otherwise(F.lit(0).cast("long"))


def _edge_distances(e: Column, p) -> tuple[Column, Column, Column, Column]:
    """Whether the foot of the perpendicular lies on edge ``e``, and the squared chords from
    the point to that foot and to both end points.

    The foot is on the arc when ``p.u > 0`` and ``p.w > 0`` with ``u = n x a``, ``w = b x n``.
    The angle to the great circle has sine ``s = |p.n|``, so its squared chord is
    ``2 s^2 / (1 + sqrt(1 - s^2))`` (free of cancellation). Squared chords order like angles."""
    ax, ay, az = e["ax"], e["ay"], e["az"]
    bx, by, bz = e["bx"], e["by"], e["bz"]
    nx, ny, nz = e["nx"], e["ny"], e["nz"]
    pu = p[0] * (ny * az - nz * ay) + p[1] * (nz * ax - nx * az) + p[2] * (nx * ay - ny * ax)
    pw = p[0] * (by * nz - bz * ny) + p[1] * (bz * nx - bx * nz) + p[2] * (bx * ny - by * nx)
    s = _dot(p, e, "n")
    s2 = s * s
    to_foot = F.lit(2.0) * s2 / (F.lit(1.0) + F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - s2)))
    to_a = (p[0] - ax) * (p[0] - ax) + (p[1] - ay) * (p[1] - ay) + (p[2] - az) * (p[2] - az)
    to_b = (p[0] - bx) * (p[0] - bx) + (p[1] - by) * (p[1] - by) + (p[2] - bz) * (p[2] - bz)
    return e["ok"] & (pu > 0) & (pw > 0), to_foot, to_a, to_b


def chord2(e: Column, p) -> Column:
    """Squared chord from the point to the arc of measured edge ``e`` (null for others)."""
    on_arc, to_foot, to_a, to_b = _edge_distances(e, p)
    return F.when(e["kind"] == NEAR, F.when(on_arc, to_foot).otherwise(F.least(to_a, to_b)))


def nearest_point(e: Column, p) -> Column:
    """The point of measured edge ``e`` nearest to ``p`` as ``struct<c2, lat, lon>`` (null for
    other edges), ordered by distance, then latitude, then longitude. ``c2`` is rounded to a few
    millimetres, so that equally near points tie."""
    on_arc, to_foot, to_a, to_b = _edge_distances(e, p)

    def at(c2: Column, x: Column, y: Column, z: Column) -> Column:
        return F.struct(F.round(c2, 16).alias("c2"), F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias("lat"),
                        F.degrees(F.atan2(y, x)).alias("lon"))

    s = _dot(p, e, "n")
    foot = at(to_foot, p[0] - s * e["nx"], p[1] - s * e["ny"], p[2] - s * e["nz"])
    end = F.least(at(to_a, e["ax"], e["ay"], e["az"]), at(to_b, e["bx"], e["by"], e["bz"]))
    return F.when(e["kind"] == NEAR, F.when(on_arc, foot).otherwise(end))


def met_at(e: Column, p, d) -> Column:
    """The angle along the great circle from ``p`` in direction ``d`` at which it meets measured edge ``e``.

    Null where it does not do so within half the circle. Both end points belong to an edge."""
    angle = F.pmod(F.atan2(-_dot(p, e, "n"), _dot(d, e, "n")), F.lit(math.pi))
    x = [p[i] * F.cos(angle) + d[i] * F.sin(angle) for i in range(3)]
    a, b, n = (tuple(e[f"{v}{axis}"] for axis in "xyz") for v in "abn")
    on_arc = (sphere.dot(x, sphere.cross(n, a)) >= -1e-12) & (sphere.dot(x, sphere.cross(b, n)) >= -1e-12)
    return F.when((e["kind"] == NEAR) & e["ok"] & on_arc, angle)


def chord2_to_angle(c2: Column) -> Column:
    """Central angle (radians) of a squared chord; null stays null."""
    return F.when(c2.isNotNull(), F.lit(2.0) * F.asin(F.least(F.lit(1.0), F.sqrt(c2) / 2.0)))


def measure(rows: DataFrame, edge_arrays: list[str], lon: str = "longitude", lat: str = "latitude",
            keep: tuple[str, ...] = ("_rid",), nearest: bool = False, course: str | None = None) -> DataFrame:
    """Containment and nearest-edge angle per row: the columns ``keep``, ``_inside``, ``_angle``, and
    with ``nearest`` also ``_nearest``, the nearest boundary point (see :func:`nearest_point`), with
    ``course``, a column of headings, ``_ahead``: the angle to the first edge met on that course.

    The columns ``keep`` together identify a row. Each row's edges are exploded into rows and
    tested with generated code; one aggregation per row XORs the crossings and takes the
    smallest squared chord. All exploded rows of an input row come from the same task, so the
    hash aggregation combines them before its shuffle and one row per input row is exchanged.
    ``_angle`` (radians) is null when the row has no measured edge.
    """
    plon, plat = F.col("_lon"), F.col("_lat")
    empty = F.array().cast(f"array<{EDGE_TYPE}>")
    arrays = [F.coalesce(F.col(a).cast(f"array<{EDGE_TYPE}>"), empty) for a in edge_arrays]
    vec = rows.select(*keep, F.col(lon).alias("_lon"), F.col(lat).alias("_lat"),
                      *[c.alias(f"_p{i}") for i, c in enumerate(sphere.unit_vector(F.col(lon), F.col(lat)))],
                      *([c.alias(f"_d{i}") for i, c in enumerate(sphere.course_vector(F.col(lon), F.col(lat), F.col(course)))]
                        if course else []),
                      F.explode_outer(F.concat(*arrays)).alias("_e"))
    pv = (F.col("_p0"), F.col("_p1"), F.col("_p2"))
    e = F.col("_e")
    per_edge = vec.select(*keep, crossing_code(e, pv, plon, plat).alias("_crossed"), chord2(e, pv).alias("_c2"),
                          *([nearest_point(e, pv).alias("_nearest")] if nearest else []),
                          *([met_at(e, pv, [F.col(f"_d{i}") for i in range(3)]).alias("_ahead")] if course else []))
    more = ["_nearest"] * nearest + ["_ahead"] * bool(course)
    agg = per_edge.groupBy(*keep).agg(F.bit_xor("_crossed").alias("_crossed"), F.min("_c2").alias("_c2"),
                                      *[F.min(c).alias(c) for c in more])
    return agg.select(*keep, F.coalesce(F.col("_crossed") != 0, F.lit(False)).alias("_inside"),
                      chord2_to_angle(F.col("_c2")).alias("_angle"), *more)
