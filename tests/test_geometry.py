"""Spherical containment and distance against closed-form values and brute force."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerofence.functions import sphere
from aerofence.operators.geometry_index import (
    CROSS, NEAR, cell_of, chunk_table, crossing_buckets, edge_struct, flat_edges, measure,
    reach_buckets, strip_of,
)

SCHEMA = "geom_id string, geometry array<array<array<struct<lon:double,lat:double>>>>"


def square(lon0, lat0, lon1, lat1):
    return [[[(lon0, lat0), (lon1, lat0), (lon1, lat1), (lon0, lat1), (lon0, lat0)]]]


SHAPES = {
    "sq": square(0, 0, 10, 10),
    "sq50": square(0, 50, 10, 60),
    "tri": [[[(20, 0), (30, 0), (20, 10), (20, 0)]]],
    "hole": [[[(40, 0), (50, 0), (50, 10), (40, 10), (40, 0)],
              [(44, 4), (46, 4), (46, 6), (44, 6), (44, 4)]]],
    "sq170": square(170, 0, 180, 10),
    "wrap": [[[(175, -5), (-175, -5), (-175, 5), (175, 5), (175, -5)]]],
}

# (shape, lon, lat, inside, miles before rounding) on a sphere of 6,371,010 m.
CASES = [
    ("sq", 5, 5, True, 0), ("sq", 5, -0.0005, False, 0.035), ("sq", 5, -0.001, False, 0.069),
    ("sq", 5, -0.999, False, 69.024), ("sq", 5, -1, False, 69.093),
    ("sq", 5, -1.997, False, 137.980), ("sq", 5, -2, False, 138.187),
    ("sq", -2, -2, False, 195.406), ("sq", 5, 10.02, True, 0), ("sq", 5, 10.1, False, 4.324),
    ("sq50", 12.5, 55, False, 99.055), ("sq50", 5, 50.05, False, 3.975),
    ("tri", 22, 2, True, 0), ("tri", 25.5, 5.5, False, 45.954), ("tri", 29, 9, False, 386.531),
    ("hole", 42, 2, True, 0), ("hole", 45, 5, False, 68.830),
    ("sq170", -179.5, 5, False, 34.415), ("wrap", 180, 0, True, 0), ("wrap", 0, 0, False, 11948.560),
]


def _geoms(spark, shapes):
    rows = [(k, [[[{"lon": float(a), "lat": float(b)} for a, b in ring] for ring in poly] for poly in v])
            for k, v in shapes.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _all_edges(geoms, key):
    return flat_edges(geoms, key=key, geometry="geometry" if key == "geom_id" else "border").groupBy(key).agg(
        F.collect_list(edge_struct(CROSS)).alias("all_cross"), F.collect_list(edge_struct(NEAR)).alias("all_near"))


def _evaluate(spark, shapes, points, chunk_edges=16, reach_miles=138.0):
    geoms = _geoms(spark, shapes)
    chunks = chunk_table(geoms, chunk_edges=chunk_edges)
    reach = sphere.reach_radians(reach_miles)
    cross = crossing_buckets(chunks, "geom_id").select(
        "geom_id", F.col("strip").alias("s"), F.col("edges").alias("cc"))
    near = reach_buckets(chunks, "geom_id", reach).select(
        "geom_id", F.col("cell").alias("c"), F.col("edges").alias("nc"))
    pts = spark.createDataFrame(points, "geom_id string, lon double, lat double")
    pts = pts.withColumn("s", strip_of(F.col("lon"))).withColumn("c", cell_of(F.col("lat"), F.col("lon")))
    joined = (pts.join(cross, ["geom_id", "s"], "left").join(near, ["geom_id", "c"], "left")
              .join(_all_edges(geoms, "geom_id"), "geom_id"))
    joined = joined.withColumn("_rid", F.monotonically_increasing_id()).cache()
    fast = measure(joined, ["cc", "nc"], lon="lon", lat="lat").select(
        "_rid", F.col("_inside").alias("inside"), (F.col("_angle") * sphere.MILES_PER_RADIAN).alias("reach_miles"))
    slow = measure(joined, ["all_cross", "all_near"], lon="lon", lat="lat").select(
        "_rid", F.col("_inside").alias("inside_all"), (F.col("_angle") * sphere.MILES_PER_RADIAN).alias("miles"))
    out = joined.select("_rid", "geom_id", "lon", "lat").join(fast, "_rid").join(slow, "_rid").collect()
    joined.unpersist()
    return out


def test_fixture_cases(spark):
    points = [(s, float(lon), float(lat)) for s, lon, lat, _, _ in CASES]
    got = {(r.geom_id, r.lon, r.lat): r for r in _evaluate(spark, SHAPES, points)}
    for shape, lon, lat, inside, miles in CASES:
        r = got[(shape, float(lon), float(lat))]
        assert r.inside == inside, (shape, lon, lat)
        if not inside:
            assert abs(r.miles - miles) < 0.0015, (shape, lon, lat, r.miles)
            if miles <= 138.05:
                assert abs(r.reach_miles - miles) < 0.0015


def test_wide_rings_hold_their_smaller_side(spark):
    """A ring around all but a strip at the 180th meridian and the caps: the strip and the caps are inside."""
    along = range(-170, 171, 10)
    ring = [(lon, -80) for lon in along] + [(170, lat) for lat in range(-70, 81, 10)] + [(lon, 80) for lon in reversed(along[:-1])] \
        + [(-170, lat) for lat in range(70, -81, -10)]
    points = [("wide", 0.0, 0.0), ("wide", 165.0, 50.0), ("wide", 175.0, 0.0), ("wide", -175.0, -60.0), ("wide", 30.0, 85.0), ("wide", 30.0, -85.0)]
    for shape in (ring, ring[::-1]):
        got = {(r.lon, r.lat): r.inside for r in _evaluate(spark, {"wide": [[shape]]}, points)}
        assert got == {(0.0, 0.0): False, (165.0, 50.0): False, (175.0, 0.0): True, (-175.0, -60.0): True, (30.0, 85.0): True, (30.0, -85.0): True}


def test_one_degree_of_latitude(spark):
    r = _evaluate(spark, {"sq": square(0, 0, 10, 10)}, [("sq", 5.0, -1.0)])[0]
    assert abs(r.miles - math.radians(1) * sphere.MILES_PER_RADIAN) < 1e-6


@settings(max_examples=8, deadline=None)
@given(
    lon0=st.floats(-170, 150), lat0=st.floats(-60, 50),
    w=st.floats(1, 15), h=st.floats(1, 15), start=st.integers(0, 3), reverse=st.booleans(),
    plon=st.floats(-3, 18), plat=st.floats(-3, 18),
)
def test_ring_order_and_buckets_do_not_matter(spark, lon0, lat0, w, h, start, reverse, plon, plat):
    corners = [(lon0, lat0), (lon0 + w, lat0), (lon0 + w, lat0 + h), (lon0, lat0 + h)]
    ring = corners[start:] + corners[:start]
    if reverse:
        ring = ring[::-1]
    shapes = {"a": [[corners + [corners[0]]]], "b": [[ring + [ring[0]]]]}
    p = (lon0 + plon, lat0 + plat)
    rows = {r.geom_id: r for r in _evaluate(spark, shapes, [("a",) + p, ("b",) + p], chunk_edges=1)}
    assert rows["a"].inside == rows["b"].inside
    assert abs(rows["a"].miles - rows["b"].miles) < 1e-6
    for r in rows.values():
        assert r.inside == r.inside_all
        # The bucketed search agrees with the full search whenever the edge is in reach.
        if r.miles <= 138.0:
            assert r.reach_miles is not None and abs(r.reach_miles - r.miles) < 1e-6


def test_dense_sampling_bounds_distance(spark):
    """The distance to an edge is never more than the distance to sampled edge points."""
    shapes = {"tri": [[[(20, 0), (30, 0), (20, 10), (20, 0)]]]}
    r = _evaluate(spark, shapes, [("tri", 27.0, 7.0)])[0]
    a, b = (30.0, 0.0), (20.0, 10.0)

    def vec(lon, lat):
        lo, la = math.radians(lon), math.radians(lat)
        return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))

    va, vb, p = vec(*a), vec(*b), vec(27.0, 7.0)
    best = float("inf")
    for i in range(2001):
        t = i / 2000
        q = [va[k] * (1 - t) + vb[k] * t for k in range(3)]
        n = math.sqrt(sum(c * c for c in q))
        q = [c / n for c in q]
        dot = max(-1.0, min(1.0, sum(p[k] * q[k] for k in range(3))))
        best = min(best, math.acos(dot) * sphere.MILES_PER_RADIAN)
    assert r.miles <= best + 1e-6
    assert best - r.miles < 0.01


def test_bucketed_search_matches_brute_force_on_borders(spark, data_dir):
    """Every airborne report near a zone: containment and distance from the point's buckets
    equal those over every edge of the border whenever the distance is within the reach."""
    from aerofence.operators import risk
    from aerofence.operators.zones import matched_borders
    from aerofence.sources.tables import Tables

    from aerofence.operators.zones import pair_geometry

    t = Tables(spark, f"{data_dir}/sf0.001")
    reach = sphere.reach_radians(138)
    pairs = risk._zone_pairs(risk.airborne(t.flights), t.restricted_airspace, t.country_borders, 2.0) \
        .where("has_border").withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    fast = pair_geometry(pairs, t.restricted_airspace, t.country_borders, reach).select(
        "_rid", "_inside", (F.col("_angle") * sphere.MILES_PER_RADIAN).alias("fast"))
    whole = _all_edges(matched_borders(t.restricted_airspace, t.country_borders), "border_key")
    slow = measure(pairs.join(whole, "border_key"), ["all_cross", "all_near"]).select(
        "_rid", F.col("_inside").alias("inside_all"), (F.col("_angle") * sphere.MILES_PER_RADIAN).alias("slow"))
    got = fast.join(slow, "_rid").collect()
    assert got
    for r in got:
        assert r._inside == r.inside_all
        if r.slow <= 138.05:
            assert r.fast is not None and abs(r.fast - r.slow) < 1e-7, (r.fast, r.slow)
        else:
            assert r.fast is None or r.fast > 138.05


def test_closest_point_and_point_distance(spark):
    geoms = _geoms(spark, {"sq": square(0, 0, 10, 10)})
    pts = spark.createDataFrame([("sq", 5.0, -1.0), ("sq", -1.0, -1.0)], "geom_id string, lon double, lat double")
    placed = pts.join(_all_edges(geoms, "geom_id"), "geom_id").withColumn("_rid", F.monotonically_increasing_id()).cache()
    found = measure(placed, ["all_near"], lon="lon", lat="lat", nearest=True)
    rows = placed.join(found, "_rid").select("lon", "lat", F.col("_nearest").alias("q")).select(
        "lon", "lat", "q",
        sphere.point_distance_miles(F.col("lon"), F.col("lat"), F.col("q.lon"), F.col("q.lat")).alias("d"),
    ).collect()
    got = {(r.lon, r.lat): r for r in rows}
    below = got[(5.0, -1.0)]
    assert abs(below.q.lon - 5.0) < 1e-9 and abs(below.q.lat - 0.0) < 1e-3
    assert below.d == 69.1
    corner = got[(-1.0, -1.0)]
    assert abs(corner.q.lon) < 1e-9 and abs(corner.q.lat) < 1e-9
