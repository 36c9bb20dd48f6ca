"""Tracks of identified aircraft: consecutive reports joined into segments.

Gaps show as long ``seconds``, impossible jumps as large ``knots``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofence.functions import sphere
from aerofence.operators.flights import deduplicate

METRES_PER_NAUTICAL_MILE = 1852.0
PRODUCER_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00\z"


def report_time() -> Column:
    """The producer's time if it is a valid UTC time, else the processing time."""
    sent = F.when(F.col("timestamp").rlike(PRODUCER_TIME), F.col("timestamp").try_cast("timestamp"))
    return F.coalesce(sent, F.col("created_at"))


def track_points(flights: DataFrame) -> DataFrame:
    """``icao24, time, latitude, longitude``: each place and time of an aircraft once.

    The empty address stands for many aircraft and is left out, as are positions off the globe.
    """
    reports = flights.where(
        (F.col("icao24") != "") & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return deduplicate(reports).select("icao24", report_time().alias("time"), "latitude", "longitude").distinct()


def track_segments(flights: DataFrame) -> DataFrame:
    """One row per point of an aircraft and the next one, however long the gap.

    Points are ordered within one UTC day of one aircraft, which the polling interval bounds.
    Segments from day to day come from each day's first and last point, so no task needs an
    aircraft's whole history.
    """
    point = F.struct("time", "latitude", "longitude")
    points = track_points(flights).select(
        "icao24", F.floor(F.unix_micros("time") / F.lit(86_400_000_000)).alias("day"), point.alias("from"))
    within = points.withColumn("to", F.lead("from").over(Window.partitionBy("icao24", "day").orderBy("from")))
    days = points.groupBy("icao24", "day").agg(F.min("from").alias("first"), F.max("from").alias("from"))
    across = days.withColumn("to", F.lead("first").over(Window.partitionBy("icao24").orderBy("day")))
    pairs = within.select("icao24", "from", "to").union(across.select("icao24", "from", "to")).where("to IS NOT NULL")
    seconds = (F.unix_micros("to.time") - F.unix_micros("from.time")) / F.lit(1e6)
    angle = sphere.angle_between(sphere.unit_vector(F.col("from.longitude"), F.col("from.latitude")),
                                 sphere.unit_vector(F.col("to.longitude"), F.col("to.latitude")))
    ends = [F.col(f"{end}.{name}").alias(f"{end}_{name}") for end in ("from", "to") for name in ("time", "latitude", "longitude")]
    metres = F.col("_angle") * F.lit(sphere.EARTH_RADIUS_M)
    hours = F.col("seconds") / F.lit(3600.0)
    return pairs.select("icao24", *ends, seconds.alias("seconds"), angle.alias("_angle")).select(
        "icao24", "from_time", "from_latitude", "from_longitude", "to_time", "to_latitude", "to_longitude", "seconds",
        (metres * F.lit(sphere.MILES_PER_METRE)).alias("miles"),
        F.when(F.col("seconds") > 0, metres / F.lit(METRES_PER_NAUTICAL_MILE) / hours).alias("knots"))


# Reference SQL (DuckDB dialect) for track_segments over a table or view ``flights``.
TRACK_SEGMENTS_SQL = """
WITH reports AS (
  SELECT icao24, latitude, longitude, "timestamp" AS sent, min(created_at) AS created_at
  FROM flights
  WHERE icao24 <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY icao24, callsign, latitude, longitude, altitude, heading, velocity, vertical_rate, "timestamp"
), points AS (
  SELECT DISTINCT icao24, latitude, longitude, coalesce(
    CASE WHEN regexp_full_match(sent, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d(\\.\\d{1,6})?\\+00:00')
         THEN try_cast(sent AS TIMESTAMPTZ) END, created_at) AS moment
  FROM reports
), pairs AS (
  SELECT icao24, moment AS from_time, latitude AS from_latitude, longitude AS from_longitude,
         lead(moment) OVER track AS to_time, lead(latitude) OVER track AS to_latitude, lead(longitude) OVER track AS to_longitude
  FROM points WINDOW track AS (PARTITION BY icao24 ORDER BY moment, latitude, longitude)
), measured AS (
  SELECT *, (epoch_us(to_time) - epoch_us(from_time)) / 1e6 AS seconds,
         2 * 6371010.0 * asin(sqrt(pow(sin(radians(to_latitude - from_latitude) / 2), 2)
           + cos(radians(from_latitude)) * cos(radians(to_latitude)) * pow(sin(radians(to_longitude - from_longitude) / 2), 2))) AS metres
  FROM pairs WHERE to_time IS NOT NULL
)
SELECT icao24, from_time, from_latitude, from_longitude, to_time, to_latitude, to_longitude, seconds,
       metres * 0.000621371 AS miles, CASE WHEN seconds > 0 THEN metres / 1852 / (seconds / 3600) END AS knots
FROM measured
"""
