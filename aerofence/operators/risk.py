"""The risk view: candidate pairs, distance to zones, classification and worst zone per aircraft.

Plan shape, per call::

    flights --filter(recent, airborne)--> grid band join (broadcast cells)
            --> join zone index (broadcast, size-checked) --> edge tests, one row per pair
            --> classify --> one row per aircraft (partial top-1 before the shuffle)

Pairs are shuffled twice: once by all their columns, after their edge tests were folded in
their own task, and once by aircraft. Spark's window group limit keeps at most one row per
aircraft and map task before the latter, so a single address holding a large share of all
rows (the empty address) cannot overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofence.functions import classify, sphere
from aerofence.operators.zones import pair_geometry, with_zone_columns, zone_pairs
from aerofence.schemas import FLIGHT_COLUMNS, RISK_COLUMNS

# Report columns carried by a measured pair (the producer's time text is not needed).
PAIR_REPORT_COLUMNS = [c for c in FLIGHT_COLUMNS if c != "timestamp"]

PAD_DEG = 2.0
MAX_MILES = 138.0
NEAR_MILES = 69.0
LOOKBACK = dt.timedelta(minutes=2)
MIN_ALTITUDE_FT = 1000
MIN_VELOCITY_KT = 50


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def latest_created_at(flights: DataFrame):
    """The maximum ``created_at`` of ``flights`` (one scalar), or None for an empty table."""
    return flights.agg(F.max("created_at").alias("t")).first()["t"]


def airborne(flights: DataFrame, min_altitude: float = MIN_ALTITUDE_FT,
             min_velocity: float = MIN_VELOCITY_KT) -> DataFrame:
    """Reports with usable coordinates and motion, above the altitude and speed floors.

    NaN counts as missing, and a latitude beyond +/-90 degrees is not a position.
    """
    return flights.where(
        _valid("latitude") & _valid("longitude") & _valid("altitude") & _valid("velocity")
        & _valid("heading") & (F.abs(F.col("latitude")) <= 90)
        & (F.col("altitude") > min_altitude) & (F.col("velocity") > min_velocity)
    )


def recent(flights: DataFrame, as_of, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Reports stamped no earlier than ``as_of - lookback``; there is no upper bound. ``as_of``
    is a time or a column expression."""
    return flights.where(F.col("created_at") >= F.lit(as_of) - F.lit(lookback))


ZONE_PAIR_COLUMNS = ["country", "severity", "reason", "zone_area"]


def _zone_pairs(reports: DataFrame, zones: DataFrame, borders: DataFrame,
                pad_deg: float) -> DataFrame:
    """Reports paired with zones in band (narrow: no geometry)."""
    return zone_pairs(reports.select(*PAIR_REPORT_COLUMNS), zones, borders, pad_deg=pad_deg)


def _measured(reports: DataFrame, zones: DataFrame, borders: DataFrame, pad_deg: float,
              reach: float | None, **more) -> DataFrame:
    """Reports paired with zones, with ``_inside``, ``_angle`` and what ``more`` asks of ``measure``."""
    pairs = pair_geometry(_zone_pairs(reports, zones, borders, pad_deg), zones, borders, reach, **more)
    return with_zone_columns(pairs, zones, borders, ZONE_PAIR_COLUMNS)


def _reports(flights: DataFrame, as_of, recent_only: bool) -> DataFrame:
    reports = airborne(flights)
    if not recent_only:
        return reports
    if as_of is None:
        as_of = latest_created_at(flights)
    return reports.where(F.lit(False)) if as_of is None else recent(reports, as_of)


def _output(measured: DataFrame, dist) -> DataFrame:
    return measured.select(
        *PAIR_REPORT_COLUMNS,
        F.col("country").alias("restricted_zone"), "severity", "reason", "zone_area",
        "has_border", dist.alias("dist_miles"),
    )


def zone_distance(flights: DataFrame, zones: DataFrame, borders: DataFrame, as_of=None,
                  pad_deg: float = PAD_DEG, max_miles: float | None = MAX_MILES,
                  recent_only: bool = True) -> DataFrame:
    """Pair recent airborne reports with zones whose padded box holds them, with distance.

    ``dist_miles`` is 0 inside the zone's border (or box ring without a border), else the
    great-circle distance to its nearest edge in miles, rounded half up to 0.1. Pairs
    farther than ``max_miles`` are dropped. With ``recent_only`` false, every airborne
    report counts (used to score each micro-batch of a history at its own time).
    """
    reach = None if max_miles is None else sphere.reach_radians(max_miles)
    return with_distance(_measured(_reports(flights, as_of, recent_only), zones, borders, pad_deg, reach), max_miles)


def with_distance(measured: DataFrame, max_miles: float | None) -> DataFrame:
    """Measured pairs with ``dist_miles``, without those farther than ``max_miles``."""
    out = _output(measured, F.when(F.col("_inside"), F.lit(0.0)).otherwise(sphere.miles(F.col("_angle"))))
    return out if max_miles is None else out.where(F.col("dist_miles") <= max_miles)


def closest_points(flights: DataFrame, zones: DataFrame, borders: DataFrame, as_of=None,
                   pad_deg: float = PAD_DEG, max_miles: float = MAX_MILES) -> DataFrame:
    """The pairs of :func:`zone_distance` with the point of the zone nearest to the report.

    That is the report's own position inside the zone, else a point anywhere on an edge of
    the border or box; of equally near ones that with the smallest latitude, then longitude.
    """
    measured = _measured(_reports(flights, as_of, True), zones, borders, pad_deg, sphere.reach_radians(max_miles), nearest=True)
    inside = F.col("_inside")
    return measured.select(
        "icao24", "callsign", "latitude", "longitude", "created_at", F.col("country").alias("restricted_zone"), "severity",
        "has_border", F.when(inside, F.lit(0.0)).otherwise(sphere.miles(F.col("_angle"))).alias("dist_miles"),
        F.when(inside, F.col("latitude")).otherwise(F.col("_nearest.lat")).alias("closest_latitude"),
        F.when(inside, F.col("longitude")).otherwise(F.col("_nearest.lon")).alias("closest_longitude"),
    ).where(F.col("dist_miles") <= max_miles)


METRES_PER_NAUTICAL_MILE = 1852.0


def incursion_forecast(flights: DataFrame, zones: DataFrame, borders: DataFrame, pad_deg: float = PAD_DEG,
                       max_miles: float = MAX_MILES) -> DataFrame:
    """Where and when aircraft will enter the zones near them if they hold course and speed.

    Covers every micro-batch of ``flights``. One row per distinct report and zone name and severity whose border (or box,
    without one) the report's great circle meets within ``max_miles``; the first edge met on any of the zone's borders
    counts. Aircraft already inside, to a tenth of a mile, are left out.
    """
    reports = _reports(flights, None, False).where(F.col("created_at").isNotNull())
    measured = _measured(reports, zones, borders, pad_deg, sphere.reach_radians(max_miles), course="heading")
    dist = F.when(F.col("_inside"), F.lit(0.0)).otherwise(sphere.miles(F.col("_angle")))
    key = ["icao24", "callsign", "latitude", "longitude", "heading", "velocity", "created_at", "restricted_zone", "severity"]
    first = measured.withColumns({"restricted_zone": F.col("country"), "dist": dist}).groupBy(*key).agg(
        F.min("dist").alias("dist"), F.min("_ahead").alias("ahead"))
    miles, ahead = F.col("ahead") * sphere.MILES_PER_RADIAN, F.col("ahead")
    p = sphere.unit_vector(F.col("longitude"), F.col("latitude"))
    d = sphere.course_vector(F.col("longitude"), F.col("latitude"), F.col("heading"))
    x, y, z = (a * F.cos(ahead) + b * F.sin(ahead) for a, b in zip(p, d))
    knots_to_miles = METRES_PER_NAUTICAL_MILE * sphere.MILES_PER_METRE
    return first.where((F.col("dist") > 0) & (miles <= max_miles)).select(
        *key, F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias("entry_latitude"), F.degrees(F.atan2(y, x)).alias("entry_longitude"),
        miles.alias("entry_miles"), (miles / (F.col("velocity") * knots_to_miles) * 60).alias("minutes"))


def zone_containment(flights: DataFrame, zones: DataFrame, borders: DataFrame, as_of=None,
                     pad_deg: float = PAD_DEG, recent_only: bool = True) -> DataFrame:
    """The older distance rule: inside a border is 0, outside a border is dropped, and a zone
    without a border keeps its rounded box distance with no cutoff."""
    measured = _measured(_reports(flights, as_of, recent_only), zones, borders, pad_deg, None)
    box_dist = F.when(F.col("_inside"), F.lit(0.0)).otherwise(sphere.miles(F.col("_angle")))
    dist = F.when(F.col("has_border"), F.when(F.col("_inside"), F.lit(0.0))).otherwise(box_dist)
    return _output(measured, dist).where(F.col("dist_miles").isNotNull())


def classify_pairs(pairs: DataFrame, near: float = NEAR_MILES,
                   approaching: float = MAX_MILES) -> DataFrame:
    """Add status, score and flight categories to measured pairs."""
    miles = F.col("dist_miles")
    return pairs.select(
        *PAIR_REPORT_COLUMNS, "restricted_zone", "severity", "reason", "zone_area",
        miles.alias("miles_from_zone"),
        classify.zone_status(miles, near, approaching).alias("zone_status"),
        classify.flight_phase(F.col("vertical_rate")).alias("flight_phase"),
        classify.risk_score(miles, F.col("severity"), near).alias("risk_score"),
        classify.speed_category(F.col("velocity")).alias("speed_category"),
        classify.altitude_category(F.col("altitude")).alias("altitude_category"),
        classify.heading_direction(F.col("heading")).alias("heading_direction"),
    )


def worst_order() -> list[Column]:
    """Sort order that puts an aircraft's worst pair first."""
    return [
        F.col("risk_score").desc(), F.col("miles_from_zone").asc(), F.col("zone_area").asc(),
        F.col("created_at").desc_nulls_last(), F.col("restricted_zone").asc_nulls_first(),
        F.col("severity").asc_nulls_first(), F.col("reason").asc_nulls_first(),
        F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first(),
        F.col("callsign").asc_nulls_first(),
    ]


def worst_per_aircraft(scored: DataFrame, keys: tuple[str, ...] = ("icao24",)) -> DataFrame:
    """Keep one row per aircraft (per ``keys``): highest score, then nearest, smallest zone,
    latest report, then the zone, position and (if there) motion columns as a deterministic tie-break.

    ``row_number() = 1`` lets Spark insert a partial window group limit before the
    shuffle, so every map task forwards at most one row per key.
    """
    motion = [F.col(c).asc_nulls_first() for c in ("altitude", "heading", "velocity", "vertical_rate") if c in scored.columns]
    w = Window.partitionBy(*keys).orderBy(*worst_order(), *motion)
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def finish(worst: DataFrame) -> DataFrame:
    """Attach the label and project the twenty view columns."""
    return worst.withColumn("risk_label", classify.risk_label(F.col("risk_score"))).select(
        *RISK_COLUMNS
    )


def flight_risk(flights: DataFrame, zones: DataFrame, borders: DataFrame, as_of=None,
                pad_deg: float = PAD_DEG, max_miles: float = MAX_MILES,
                near: float = NEAR_MILES) -> DataFrame:
    """The current risk view: per aircraft near restricted airspace, its worst zone."""
    pairs = zone_distance(flights, zones, borders, as_of, pad_deg, max_miles)
    return finish(worst_per_aircraft(classify_pairs(pairs, near, max_miles)))


def flight_risk_containment(flights: DataFrame, zones: DataFrame, borders: DataFrame,
                            as_of=None, pad_deg: float = PAD_DEG,
                            near: float = NEAR_MILES, approaching: float = MAX_MILES) -> DataFrame:
    """The older risk view: aircraft outside an existing border are excluded, box
    distances have no cutoff, and a status beyond ``approaching`` miles is null."""
    pairs = zone_containment(flights, zones, borders, as_of, pad_deg)
    return finish(worst_per_aircraft(classify_pairs(pairs, near, approaching)))


def rule_differences(current: DataFrame, older: DataFrame) -> DataFrame:
    """Aircraft whose worst zone, score or distance differ between two risk views.

    An aircraft present in only one view counts as different; the other side is null.
    Both inputs hold one row per aircraft, so the full outer join is one-to-one.
    """
    a = current.select("icao24", F.col("restricted_zone").alias("current_zone"),
                       F.col("risk_score").alias("current_score"),
                       F.col("miles_from_zone").alias("current_miles"))
    b = older.select("icao24", F.col("restricted_zone").alias("older_zone"),
                     F.col("risk_score").alias("older_score"),
                     F.col("miles_from_zone").alias("older_miles"))
    same = (
        F.col("current_zone").eqNullSafe(F.col("older_zone"))
        & F.col("current_score").eqNullSafe(F.col("older_score"))
        & F.col("current_miles").eqNullSafe(F.col("older_miles"))
    )
    return a.join(b, "icao24", "full_outer").where(~same).select(
        "icao24", "current_zone", "current_score", "current_miles",
        "older_zone", "older_score", "older_miles",
    )
