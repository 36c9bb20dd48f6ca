"""Dashboard panels over the risk snapshot and the zone table.

Each panel is a function from DataFrame to DataFrame. Distinct counts are exact and, being
global or grouped by a small key, run as partial plus final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of the newest of the committed ``versions`` in a table that keeps several.

    The version is a scalar subquery, looked up whenever the result is read. As the table is
    partitioned by it, only that version's files are opened.
    """
    return snapshots.where(F.col("version") == versions.agg(F.max("version")).scalar()).drop("version")


def _count_value(df: DataFrame, expr) -> DataFrame:
    return df.agg(F.count_distinct(expr).cast("long").alias("value"))


def total_flights(snapshot: DataFrame) -> DataFrame:
    """Distinct aircraft in the snapshot."""
    return _count_value(snapshot, F.col("icao24"))


def restricted_zones_active(zones: DataFrame) -> DataFrame:
    """Distinct region names in the zone table, compared exactly."""
    return _count_value(zones, F.col("country"))


def active_conflict_zones(snapshot: DataFrame) -> DataFrame:
    """Distinct zones with at least one aircraft inside."""
    return _count_value(snapshot.where(F.col("zone_status") == "INSIDE"), F.col("restricted_zone"))


def aircraft_with_score(snapshot: DataFrame, score: int) -> DataFrame:
    """Distinct aircraft with the given risk score."""
    return _count_value(snapshot.where(F.col("risk_score") == score), F.col("icao24"))


def inside_closed(snapshot: DataFrame) -> DataFrame:
    return aircraft_with_score(snapshot, 10)


def near_closed_or_inside_high_risk(snapshot: DataFrame) -> DataFrame:
    return aircraft_with_score(snapshot, 7)


def near_high_risk_or_inside_restricted(snapshot: DataFrame) -> DataFrame:
    return aircraft_with_score(snapshot, 5)


def top_zones(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with most distinct aircraft inside; ties by zone name."""
    return (
        snapshot.where(F.col("zone_status") == "INSIDE")
        .groupBy(F.col("restricted_zone").alias("Zone"))
        .agg(F.count_distinct("icao24").cast("long").alias("Flights"))
        .orderBy(F.col("Flights").desc(), F.col("Zone").asc_nulls_first())
        .limit(k)
    )


def phase_breakdown(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy(F.col("flight_phase").alias("Phase")).agg(
        F.count_distinct("icao24").cast("long").alias("Flights")
    )


def status_breakdown(snapshot: DataFrame) -> DataFrame:
    """Distinct aircraft per status, largest first; a null status is its own group."""
    return (
        snapshot.groupBy(F.col("zone_status").alias("Status"))
        .agg(F.count_distinct("icao24").cast("long").alias("Flights"))
        .orderBy(F.col("Flights").desc(), F.col("Status").asc_nulls_first())
    )


def geomap(snapshot: DataFrame) -> DataFrame:
    """Map layer: one point per aircraft with display names, highest score first."""
    return snapshot.select(
        F.col("latitude"), F.col("longitude"),
        F.col("icao24").alias("ICAO24"), F.col("callsign").alias("Callsign"),
        F.col("restricted_zone").alias("Zone"), F.col("severity").alias("Severity"),
        F.col("zone_status").alias("Status"), F.col("miles_from_zone").alias("Miles"),
        F.col("risk_score").alias("Risk Score"), F.col("risk_label").alias("Risk"),
        F.col("altitude").alias("Altitude"), F.col("velocity").alias("Speed"),
        F.col("flight_phase").alias("Phase"), F.col("heading_direction").alias("Direction"), F.col("heading").alias("Heading"),
    ).orderBy(F.col("Risk Score").desc())


def alert_feed(snapshot: DataFrame) -> DataFrame:
    """Alert table: highest score first, then nearest; distances and speeds as integers
    rounded half away from zero (rounding happens before the integer cast)."""
    ordered = snapshot.orderBy(F.col("risk_score").desc(), F.col("miles_from_zone").asc())
    return ordered.select(
        F.col("risk_label").alias("Risk"), F.col("callsign").alias("Callsign"),
        F.col("icao24").alias("ICAO24"), F.col("restricted_zone").alias("Zone"),
        F.col("zone_status").alias("Status"),
        F.round("miles_from_zone").cast("long").alias("Miles"),
        F.round("altitude").cast("long").alias("Altitude"),
        F.round("velocity").cast("long").alias("Speed"),
        F.col("flight_phase").alias("Phase"), F.col("snapshot_time").alias("Last Seen"),
        F.col("severity").alias("Severity"),
    )


def airspace_reference(zones: DataFrame) -> DataFrame:
    """Zone list ordered CLOSED, HIGH RISK, RESTRICTED; other severities sort first."""
    rank = (
        F.when(F.col("severity") == "CLOSED", 1)
        .when(F.col("severity") == "HIGH RISK", 2)
        .when(F.col("severity") == "RESTRICTED", 3)
    )
    return zones.orderBy(rank.asc_nulls_first(), F.col("country")).select(
        F.col("country").alias("Country"), F.col("severity").alias("Severity"),
        F.col("reason").alias("Reason"), F.col("since").alias("Since"),
        F.col("updated_at").alias("Last Updated"),
    )


# Reference SQL (DuckDB dialect) over a table or view ``restricted_airspace``.
RESTRICTED_ZONES_ACTIVE_SQL = """
SELECT count(DISTINCT country) AS value FROM restricted_airspace
"""
