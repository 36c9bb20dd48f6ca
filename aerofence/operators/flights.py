"""Maintenance of the landed position table: purge, expiry, de-duplication, last report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofence.schemas import FLIGHT_COLUMNS, POSITION_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def keep_latest_batch(flights: DataFrame) -> DataFrame:
    """Rows stamped with the table's latest ``created_at``, plus rows without a stamp.

    The maximum is a one-row aggregate joined back by broadcast, so the plan needs no
    driver round trip and no shuffle of the table itself.
    """
    latest = flights.agg(F.max("created_at").alias("_latest"))
    joined = flights.join(F.broadcast(latest), how="cross")
    return joined.where(
        (F.col("created_at") == F.col("_latest")) | F.col("created_at").isNull()
    ).select(*flights.columns)


def expire_partitions(flights: DataFrame, as_of=None, keep_days: int = 1) -> DataFrame:
    """Drop rows whose UTC day ended more than ``keep_days`` days before ``as_of``.

    A row of day D survives while ``as_of`` is before midnight at the start of
    D + keep_days + 1. Rows without ``created_at`` are kept.
    """
    if as_of is None:
        as_of = flights.agg(F.max("created_at").alias("t")).first()["t"]
    if as_of is None:
        return flights
    day = utc_date(F.col("created_at"))
    expiry = F.date_add(day, keep_days + 1)
    as_of_date = F.lit(utc_date_of(as_of))
    # as_of < midnight(expiry)  <=>  date(as_of) < expiry
    return flights.where(F.col("created_at").isNull() | (as_of_date < expiry))


def utc_date_of(ts) -> dt.date:
    if ts.tzinfo is None:
        # Spark returns naive local datetimes; interpret them in the local zone.
        ts = ts.astimezone()
    return ts.astimezone(dt.timezone.utc).date()


def deduplicate(flights: DataFrame) -> DataFrame:
    """One row per distinct report (the nine message values), stamped with the earliest
    ``created_at`` among its copies.

    Grouping treats null as equal to null and NaN as equal to NaN. The aggregation is
    partial on the map side, so a report repeated many times is combined before the
    shuffle.
    """
    return flights.groupBy(*POSITION_COLUMNS).agg(F.min("created_at").alias("created_at")).select(
        *FLIGHT_COLUMNS
    )


def last_report(flights: DataFrame) -> DataFrame:
    """The latest row of every identified aircraft (the empty address is left out).

    Ties on ``created_at`` go to the latest ``timestamp`` text (nulls last), then latitude,
    longitude, callsign and the motion values ascending with nulls first. ``row_number() = 1`` gets a partial
    top-1 before the shuffle.
    """
    order = [
        F.col("created_at").desc_nulls_last(), F.col("timestamp").desc_nulls_last(),
        F.col("latitude").asc_nulls_first(), F.col("longitude").asc_nulls_first(),
        F.col("callsign").asc_nulls_first(),
        # Rows still tied differ only in motion values; order them too, so the pick is
        # deterministic.
        F.col("altitude").asc_nulls_first(), F.col("heading").asc_nulls_first(),
        F.col("velocity").asc_nulls_first(), F.col("vertical_rate").asc_nulls_first(),
    ]
    w = Window.partitionBy("icao24").orderBy(*order)
    return (
        flights.where(F.col("icao24") != "")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*FLIGHT_COLUMNS)
    )


# Reference SQL (DuckDB dialect) for the same results, over a table or view ``flights``.
LAST_REPORT_SQL = """
SELECT icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate,
       "timestamp", created_at
FROM flights
WHERE icao24 <> ''
QUALIFY row_number() OVER (
    PARTITION BY icao24
    ORDER BY created_at DESC NULLS LAST, "timestamp" DESC NULLS LAST,
             latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, callsign ASC NULLS FIRST,
             altitude ASC NULLS FIRST, heading ASC NULLS FIRST, velocity ASC NULLS FIRST,
             vertical_rate ASC NULLS FIRST) = 1
"""

DEDUPLICATE_SQL = """
SELECT icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate,
       "timestamp", min(created_at) AS created_at
FROM flights
GROUP BY icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate,
         "timestamp"
"""

KEEP_LATEST_BATCH_SQL = """
SELECT * FROM flights
WHERE created_at = (SELECT max(created_at) FROM flights) OR created_at IS NULL
"""

EXPIRE_PARTITIONS_SQL = """
SELECT * FROM flights
WHERE created_at IS NULL
   OR (SELECT max(created_at) FROM flights)
      < CAST(CAST(timezone('UTC', created_at) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
"""
