"""Publishing the live risk snapshot and maintaining the flights table.

``publish_snapshot`` is what the live job runs after each append: purge flights down to the
latest micro-batch, score it, and commit the result as a new snapshot version (possibly
empty). ``backfill_snapshots`` rebuilds the snapshots of a whole history in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofence import schemas
from aerofence.operators import dashboard, history, risk
from aerofence.operators.flights import utc_date, utc_date_of
from aerofence.plans.catalog import NO_VALUE, Catalog


def purge_to_latest_batch(catalog: Catalog) -> int:
    """Drop every flights partition whose rows all predate the latest ``created_at``.

    Partitions hold one stamp each, so this is the row rule "keep the latest stamp
    and rows without a stamp" applied to whole files. Only the catalog's list of partitions is
    read. Returns the partitions dropped.
    """
    stamped = [p for p in catalog.partitions("flights") if p["stamp"] != NO_VALUE]
    latest = max((int(p["stamp"]) for p in stamped), default=None)
    return catalog.drop_partitions("flights", [p for p in stamped if int(p["stamp"]) < latest])


def expire_days(catalog: Catalog, as_of=None, keep_days: int = 1) -> int:
    """Drop day partitions of flights one day after their UTC day ends; returns the partitions dropped."""
    as_of = as_of or catalog.latest_stamp()
    if as_of is None:
        return 0
    first_kept = utc_date_of(as_of) - dt.timedelta(days=keep_days)
    # Dates in ISO form order like text.
    return catalog.drop_partitions("flights", [
        p for p in catalog.partitions("flights") if p["ingest_date"] != NO_VALUE and p["ingest_date"] < first_kept.isoformat()])


def commit_snapshot(catalog: Catalog, snapshot: DataFrame, snapshot_time) -> int:
    """Write ``snapshot`` as a new version and commit it; returns the version number."""
    rows = snapshot.select(*[c.name for c in schemas.SNAPSHOT.fields])
    return catalog.commit_version("flight_risk_snapshot", "snapshot_versions", rows, snapshot_time)


def read_snapshot(catalog: Catalog) -> DataFrame:
    """Rows of the newest committed snapshot version (empty if none was published)."""
    return dashboard.latest_snapshot(catalog.table("flight_risk_snapshot"), catalog.table("snapshot_versions"))


def latest_batch_risk(flights: DataFrame, zones: DataFrame, borders: DataFrame,
                      as_of=None) -> DataFrame:
    """The snapshot rows for the latest micro-batch of ``flights``, without side effects."""
    from aerofence.operators.flights import keep_latest_batch

    if as_of is None:
        as_of = risk.latest_created_at(flights)
    batch = keep_latest_batch(flights)
    scored = risk.flight_risk(batch, zones, borders, as_of=as_of)
    return scored.withColumn("snapshot_time", F.lit(as_of).cast("timestamp"))


def publish_snapshot(catalog: Catalog, zones: DataFrame, borders: DataFrame,
                     as_of=None) -> DataFrame:
    """Purge, score and commit a new snapshot version; returns the committed rows.

    Nobody at risk still commits a version, with zero rows, replacing the previous one.
    """
    purge_to_latest_batch(catalog)
    flights = catalog.flights()
    if as_of is None:
        as_of = catalog.latest_stamp()
    if as_of is None:
        return read_snapshot(catalog)
    snapshot = latest_batch_risk(flights, zones, borders, as_of)
    commit_snapshot(catalog, snapshot, as_of)
    return read_snapshot(catalog)


def backfill_snapshots(flights: DataFrame, zones: DataFrame, borders: DataFrame,
                       path: str) -> DataFrame:
    """Write the per-batch snapshots of a history to ``path``, partitioned by snapshot
    date, and return them read back from storage (which also cuts the lineage)."""
    snaps = history.stored_snapshots(flights, zones, borders)
    # No repartition by date: one date may hold most rows, and each task writing the files
    # of the dates it holds keeps the write spread over all tasks.
    (snaps.withColumn("snapshot_date", utc_date(F.col("snapshot_time")))
     .write.mode("errorifexists").partitionBy("snapshot_date").parquet(path))
    columns = ["snapshot_time"] + schemas.RISK_COLUMNS
    return flights.sparkSession.read.parquet(path).select(*columns)
