"""Physical plan shape of the risk view: broadcast joins, no Cartesian product, no Python,
a partial top-1 before the shuffle of positions, and pushed-down scan filters."""

from aerofence.operators import risk
from aerofence.sources.tables import Tables


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_flight_risk_plan(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(risk.flight_risk(t.flights, t.restricted_airspace, t.country_borders))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WindowGroupLimit" in plan


def test_pair_building_plan(spark, sf001):
    """The recent-report scan pushes the time filter to Parquet, reads only needed columns,
    and meets the zones through a broadcast hash join (no shuffle of positions)."""
    t = Tables(spark, sf001)
    as_of = risk.latest_created_at(t.flights)
    reports = risk.recent(risk.airborne(t.flights), as_of)
    plan = _plan(risk._zone_pairs(reports, t.restricted_airspace, t.country_borders, 2.0))
    assert "GreaterThanOrEqual(created_at," in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    scans = [line for line in plan.splitlines() if "flights.parquet" in line]
    assert scans and all("timestamp:string" not in line for line in scans)


def test_geometry_plan(spark, sf001):
    """Edges are exploded and tested in generated code; no higher-order lambda per edge."""
    from aerofence.functions import sphere
    from aerofence.operators.zones import pair_geometry

    t = Tables(spark, sf001)
    pairs = risk._zone_pairs(risk.airborne(t.flights), t.restricted_airspace, t.country_borders, 2.0)
    plan = _plan(pair_geometry(pairs, t.restricted_airspace, t.country_borders, sphere.reach_radians(138)))
    assert "Generate explode" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
