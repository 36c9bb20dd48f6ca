"""How well forecasts of zone entries came true, zone by zone.

Forecasts, entries and reports meet by aircraft and a short span of time, so no join holds an
aircraft's whole history at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofence.operators import risk
from aerofence.operators.broadcast import materialize

SLACK = dt.timedelta(minutes=5)
_HOUR = 3_600_000_000


def _spans(start: Column, end: Column, length: int) -> Column:
    """One row for each span of ``length`` microseconds that start to end touches."""
    return F.explode(F.sequence(F.floor(start / length), F.floor(end / length)))


def forecast_accuracy(forecasts: DataFrame, entries: DataFrame, flights: DataFrame, slack: dt.timedelta = SLACK) -> DataFrame:
    """Per ``restricted_zone``: forecasts by outcome, entries, and how many of them came unannounced.

    A forecast is confirmed if its aircraft enters the zone after the forecast and at most
    ``slack`` after the time it gave. Otherwise it is unseen if the aircraft sent no airborne report in the
    ``slack`` after that time, else a false alarm. Several forecasts of one aircraft, zone
    and time are one, the earliest. The empty address stands for many aircraft and is left out.
    """
    late = slack // dt.timedelta(microseconds=1)
    key, entry = ["icao24", "restricted_zone", "made"], ["icao24", "restricted_zone", "entered"]
    due = F.col("made") + F.col("minutes") * 60e6
    made = materialize(forecasts.where("icao24 != ''").groupBy("icao24", "restricted_zone", F.unix_micros("created_at").alias("made"))
                       .agg(F.min("minutes").alias("minutes")).select(*key, due.alias("due"), (due + late).alias("end")))
    entered = materialize(entries.where("icao24 != ''").select("icao24", "restricted_zone", F.unix_micros("entered_at").alias("entered")))

    hits = made.withColumn("hour", _spans(F.col("made"), F.col("end"), _HOUR)) \
        .join(entered.withColumn("hour", F.floor(F.col("entered") / _HOUR)), ["icao24", "restricted_zone", "hour"]) \
        .where("entered > made AND entered <= end")
    hits = materialize(hits.select(*key, "entered"))

    span = max(late, 60_000_000)
    reports = risk.airborne(flights).where("icao24 != ''").select("icao24", F.unix_micros("created_at").alias("sent")).distinct()
    missed = made.join(hits, key, "left_anti")
    seen = missed.withColumn("span", _spans(F.col("due"), F.col("end"), span)) \
        .join(reports.withColumn("span", F.floor(F.col("sent") / span)), ["icao24", "span"]).where("sent BETWEEN due AND end")

    def outcome(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("restricted_zone", F.lit(name).alias("outcome"))

    outcomes = outcome(hits.select(*key).distinct(), "confirmed") \
        .union(outcome(missed.join(seen, key, "left_anti"), "unseen")) \
        .union(outcome(seen.select(*key).distinct(), "false_alarms")) \
        .union(outcome(entered, "entries")) \
        .union(outcome(entered.join(hits, entry, "left_anti"), "unannounced"))

    def count(*names: str) -> Column:
        return F.count_if(F.col("outcome").isin(*names))

    return outcomes.groupBy("restricted_zone").agg(
        count("confirmed", "unseen", "false_alarms").alias("forecasts"),
        *[count(name).alias(name) for name in ("confirmed", "unseen", "false_alarms", "entries", "unannounced")])
