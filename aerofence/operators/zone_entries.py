"""Zone entries: when an identified aircraft appears inside a zone that it was not inside before.

Each micro-batch becomes one observation per aircraft: the zones near it and how far each is.
An entry compares an observation with the aircraft's previous one, which only counts if it is
recent. So a stream needs no more of the past than that time span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofence.functions import classify
from aerofence.operators import risk

ABSENT_AFTER = dt.timedelta(minutes=30)


def observations(flights: DataFrame, zones: DataFrame, borders: DataFrame) -> DataFrame:
    """``icao24, created_at, zones`` per identified airborne aircraft and micro-batch.

    ``zones`` lists each zone in range once, with the least distance to it and the highest risk
    score of its inside reports; it is empty away from all zones. The empty address stands
    for many aircraft and is left out.
    """
    reports = flights.where((F.col("icao24") != "") & F.col("created_at").isNotNull())
    miles = F.col("dist_miles")
    near = risk.zone_distance(reports, zones, borders, recent_only=False).groupBy("icao24", "created_at", "restricted_zone").agg(
        F.min(miles).alias("miles"),
        F.max(F.when(miles == 0, classify.risk_score(miles, F.col("severity"), risk.NEAR_MILES))).cast("long").alias("score"))
    zone = F.struct(F.col("restricted_zone").alias("name"), "miles", "score")
    near = near.select("icao24", "created_at", zone.alias("zone"))
    seen = risk.airborne(reports).select("icao24", "created_at", F.lit(None).cast(near.schema["zone"].dataType).alias("zone")).distinct()
    return near.union(seen).groupBy("icao24", "created_at").agg(F.collect_list("zone").alias("zones"))


def entries(observed: DataFrame, absent_after: dt.timedelta = ABSENT_AFTER) -> DataFrame:
    """One row per aircraft, zone and time at which it is inside and was not before.

    ``previous_status`` is its status towards the zone at its previous observation: null if that
    was out of range or longer ago than ``absent_after``.
    """
    before = F.lag(F.struct("created_at", "zones")).over(Window.partitionBy("icao24").orderBy("created_at"))
    recent = F.col("before.created_at") >= F.col("created_at") - F.lit(absent_after)
    inside = observed.withColumn("before", before).select(
        "icao24", "created_at", F.when(recent, F.col("before.zones")).alias("before"), F.explode("zones").alias("zone")).where("zone.miles = 0")
    same = F.expr("filter(before, z -> z.name <=> zone.name)")
    previous = inside.withColumn("previous", F.get(same, F.lit(0))["miles"])
    return previous.where("previous IS NULL OR previous > 0").select(
        "icao24", F.col("zone.name").alias("restricted_zone"), F.col("created_at").alias("entered_at"),
        F.when(F.col("previous").isNotNull(), classify.zone_status(F.col("previous"), risk.NEAR_MILES, risk.MAX_MILES)).alias("previous_status"),
        F.col("zone.score").alias("risk_score"))
