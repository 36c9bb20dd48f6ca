"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler or a notebook calls. Each reads the tables it needs
from ``folder`` (Parquet, one per table name), runs the library operators and returns the
result DataFrame. Jobs that write (snapshots, purges, table loads) keep their tables in a
fresh folder below the session's shared storage folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofence.operators import (conflicts, dashboard, flights as flight_ops, forecast_accuracy, geofence, history, risk, tracks,
                                 zone_entries, zone_periods)
from aerofence.operators import zones as zones_ops
from aerofence.operators.reference import cached
from aerofence.plans import publish, refresh
from aerofence.plans.catalog import Catalog
from aerofence.session import new_subdir
from aerofence.sources import advisories, feed, geojson, messages
from aerofence.sources.tables import SCHEMAS, Tables, table_path
from aerofence.streaming import ingest


def _risk_inputs(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t.flights, t.restricted_airspace, t.country_borders


def new_catalog(spark: SparkSession, name: str) -> Catalog:
    """A catalog database in a new folder below the shared folder (one per job run)."""
    location = new_subdir(spark, name)
    database = "af_" + location.rstrip("/").rsplit("/", 1)[-1].replace("-", "_").lower()
    catalog = Catalog(spark, f"{location}/warehouse", database)
    catalog.register_tables()
    return catalog


# ---------------------------------------------------------------- risk view
def zone_distance(spark: SparkSession, folder: str) -> DataFrame:
    return risk.zone_distance(*_risk_inputs(spark, folder))


def zone_closest_point(spark: SparkSession, folder: str) -> DataFrame:
    return risk.closest_points(*_risk_inputs(spark, folder))


def flight_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.flight_risk(*_risk_inputs(spark, folder))


def flight_risk_containment(spark: SparkSession, folder: str) -> DataFrame:
    return risk.flight_risk_containment(*_risk_inputs(spark, folder))


def zone_incursion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return risk.incursion_forecast(*_risk_inputs(spark, folder))


def incursion_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts made from every micro-batch, held against the entries that followed."""
    flights, zones, borders = _risk_inputs(spark, folder)
    entries = zone_entries.entries(zone_entries.observations(flights, zones, borders))
    return forecast_accuracy.forecast_accuracy(risk.incursion_forecast(flights, zones, borders), entries, flights)


def risk_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    flights, zones, borders = _risk_inputs(spark, folder)
    as_of = risk.latest_created_at(flights)
    return risk.rule_differences(
        risk.flight_risk(flights, zones, borders, as_of),
        risk.flight_risk_containment(flights, zones, borders, as_of),
    )


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The published snapshot of the latest batch, which the dashboard panels read.

    It is published once per state of the input tables; panels only read its committed rows."""
    flights, zones, borders = _risk_inputs(spark, folder)

    def published() -> Catalog:
        catalog, as_of = new_catalog(spark, "dashboard"), risk.latest_created_at(flights)
        if as_of is not None:
            publish.commit_snapshot(catalog, publish.latest_batch_risk(flights, zones, borders, as_of), as_of)
        return catalog

    return publish.read_snapshot(cached("published_snapshot", [flights, zones, borders], (), published))


def risk_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load flights into a managed table, purge it to the latest batch and publish."""
    flights, zones, borders = _risk_inputs(spark, folder)
    catalog = new_catalog(spark, "snapshot")
    catalog.append_flights(flights)
    return publish.publish_snapshot(catalog, zones, borders)


# ---------------------------------------------------------------- dashboard
def total_flights(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.total_flights(latest_snapshot(spark, folder))


def restricted_zones_active(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.restricted_zones_active(Tables(spark, folder).restricted_airspace)


def active_conflict_zones(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.active_conflict_zones(latest_snapshot(spark, folder))


def inside_closed_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.inside_closed(latest_snapshot(spark, folder))


def near_closed_or_inside_high_risk_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.near_closed_or_inside_high_risk(latest_snapshot(spark, folder))


def near_high_risk_or_inside_restricted_count(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.near_high_risk_or_inside_restricted(latest_snapshot(spark, folder))


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_zones(latest_snapshot(spark, folder))


def phase_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.phase_breakdown(latest_snapshot(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.status_breakdown(latest_snapshot(spark, folder))


def geomap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.geomap(latest_snapshot(spark, folder))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.alert_feed(latest_snapshot(spark, folder))


def airspace_reference(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.airspace_reference(Tables(spark, folder).restricted_airspace)


# ---------------------------------------------------------------- history
def risk_snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every batch's snapshot and store it partitioned by snapshot date."""
    path = new_subdir(spark, "backfill") + "/flight_risk_snapshot"
    return publish.backfill_snapshots(*_risk_inputs(spark, folder), path=path)


def risk_replay_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One risk snapshot per poll of the feed, from captured responses, advisory answers and border files alone.

    Each poll is scored against the zones in force at its time. Zones and borders are written
    to the shared folder first, as the daily loads do."""
    t, path = Tables(spark, folder), new_subdir(spark, "replay")
    polled = ingest.feed_records_batch(t.feed_responses).withColumn("created_at", F.col("timestamp").cast("timestamp"))
    flights, zones = history.zones_in_force(polled, advisories.zone_history(t.advisory_responses, t.gazetteer))
    zones.write.parquet(f"{path}/zones")
    geojson.densify(border_load(spark, folder)).write.parquet(f"{path}/borders")
    return history.replayed_snapshots(flights, spark.read.parquet(f"{path}/zones"), spark.read.parquet(f"{path}/borders"))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return history.stored_snapshots(*_risk_inputs(spark, folder))


def risk_counts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    flights, zones, borders = _risk_inputs(spark, folder)
    return history.counts_per_batch(flights, history.stored_snapshots(flights, zones, borders))


def zone_exposure_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return history.exposure_by_hour(_snapshots(spark, folder))


def aircraft_zone_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return history.zone_dwell(_snapshots(spark, folder))


def zone_traffic_approx(spark: SparkSession, folder: str) -> DataFrame:
    return history.zone_traffic_approx(_snapshots(spark, folder))


def airline_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return history.airline_exposure(Tables(spark, folder).flights, _snapshots(spark, folder))


def reports_in_borders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return geofence.reports_in_borders(t.flights, t.country_borders)


# ---------------------------------------------------------------- flights table
def aircraft_last_report(spark: SparkSession, folder: str) -> DataFrame:
    return flight_ops.last_report(Tables(spark, folder).flights)


def aircraft_track_segments(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.track_segments(Tables(spark, folder).flights)


def traffic_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return conflicts.traffic_conflicts(Tables(spark, folder).flights)


def flights_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    return flight_ops.deduplicate(Tables(spark, folder).flights)


def flights_keep_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load flights into a managed table, drop superseded batch partitions, read back."""
    catalog = new_catalog(spark, "purge")
    catalog.append_flights(Tables(spark, folder).flights)
    publish.purge_to_latest_batch(catalog)
    return catalog.flights()


def flights_expire_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load flights into a managed table, drop expired day partitions, read back."""
    catalog = new_catalog(spark, "expire")
    catalog.append_flights(Tables(spark, folder).flights)
    publish.expire_days(catalog)
    return catalog.flights()


# ---------------------------------------------------------------- ingest
def feed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_positions(Tables(spark, folder).feed_responses)


def feed_positions_extended(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_positions_extended(Tables(spark, folder).feed_responses)


def feed_response_quality(spark: SparkSession, folder: str) -> DataFrame:
    return feed.response_quality(Tables(spark, folder).feed_responses)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected messages to the quarantine table of a fresh catalog; return them."""
    catalog = new_catalog(spark, "quarantine")
    decoded = messages.decode(messages.distinct_messages(Tables(spark, folder).position_messages))
    catalog.replace_batch("message_quarantine", messages.quarantine(decoded), 0)
    return catalog.batches("message_quarantine")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed messages into a fresh flights table; return the accepted rows."""
    catalog = new_catalog(spark, "ingest")
    source = ingest.read_stream(spark, table_path(folder, "position_messages"),
                                ingest.MESSAGE_SOURCE_SCHEMA)
    _run(ingest.stream_ingest(catalog, source, f"{catalog.location}/_checkpoints/ingest"))
    return catalog.batches("position_log")


def feed_to_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the captured responses into a fresh flights table; return the rows written."""
    catalog = new_catalog(spark, "feed")
    source = ingest.read_stream(spark, table_path(folder, "feed_responses"), ingest.FEED_SOURCE_SCHEMA)
    _run(ingest.feed_to_flights(catalog, source, f"{catalog.location}/_checkpoints/feed"))
    return catalog.batches("feed_log")


def feed_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the captured responses as JSON messages to a folder; return the messages."""
    base = new_subdir(spark, "publish")
    source = ingest.read_stream(spark, table_path(folder, "feed_responses"), ingest.FEED_SOURCE_SCHEMA)
    _run(ingest.feed_publish(source, f"{base}/_checkpoint", sink_path=f"{base}/messages"))
    return spark.read.schema("response_id bigint, position int, value string").parquet(f"{base}/messages")


def _live_catalog(spark: SparkSession, folder: str, name: str) -> Catalog:
    t = Tables(spark, folder)
    catalog = new_catalog(spark, name)
    catalog.commit_zones(t.restricted_airspace)
    catalog.replace_borders(t.country_borders)
    return catalog


def stream_risk_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live job over the landed messages; return the published snapshot."""
    catalog = _live_catalog(spark, folder, "live")
    source = ingest.read_stream(spark, table_path(folder, "position_messages"),
                                ingest.MESSAGE_SOURCE_SCHEMA)
    _run(ingest.stream_risk_snapshot(catalog, source, f"{catalog.location}/_checkpoints/live"))
    return publish.read_snapshot(catalog)


def zone_entry_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the flights past the zones; return an alert per aircraft that enters one."""
    catalog = _live_catalog(spark, folder, "entries")
    source = ingest.read_stream(spark, table_path(folder, "flights"), SCHEMAS["flights"])
    _run(ingest.zone_entry_alerts(catalog, source, f"{catalog.location}/_checkpoints/entries"))
    return catalog.batches("zone_entries")


# ---------------------------------------------------------------- reference data
def zone_refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return advisories.zone_history(t.advisory_responses, t.gazetteer)


def zone_refresh(spark: SparkSession, folder: str, allow_empty: bool = False) -> DataFrame:
    """Replace the zone table of a fresh catalog with the latest accepted refresh and return its
    rows: none if it resolved no region, which leaves the table as it is unless ``allow_empty``."""
    t = Tables(spark, folder)
    catalog = new_catalog(spark, "zones")
    try:
        return refresh.refresh_zones(catalog, t.advisory_responses, t.gazetteer, allow_empty)
    except refresh.EmptyRefreshError:
        return advisories.latest_refresh(t.advisory_responses, t.gazetteer)


def advisory_refresh_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return advisories.refresh_status(t.advisory_responses, t.gazetteer)


def zone_severity_periods(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return zone_periods.severity_periods(advisories.zone_history(t.advisory_responses, t.gazetteer))


def advisory_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return advisories.judged_attempts(Tables(spark, folder).advisory_responses).select(
        "refresh_id", "attempt", "usable", "elements", "accepted")


def advisory_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return advisories.unmatched(t.advisory_responses, t.gazetteer)


def border_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the GeoJSON documents into the polygon and border tables of a fresh catalog."""
    t = Tables(spark, folder)
    catalog = new_catalog(spark, "borders")
    refresh.load_borders(catalog, t.border_documents, t.name_overrides, t.region_aliases)
    return catalog.table("country_borders")


def borders_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return geojson.repair_report(geojson.polygons(t.border_documents, t.name_overrides))


def borders_densify(spark: SparkSession, folder: str) -> DataFrame:
    return geojson.densify(Tables(spark, folder).country_borders)


def zone_border_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return zones_ops.border_coverage(t.restricted_airspace, t.country_borders)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.load_counts(Tables(spark, folder))


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the tables in a fresh catalog, load the given ones, store the risk view and
    return its rows queried through SQL."""
    t = Tables(spark, folder)
    catalog = new_catalog(spark, "sql")
    catalog.append_flights(t.flights)
    catalog.commit_zones(t.restricted_airspace)
    catalog.replace_borders(t.country_borders)
    view = catalog.register_views()
    return spark.sql(f"SELECT * FROM {view}")
