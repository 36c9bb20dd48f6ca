"""The stored tables, kept as managed tables of one catalog database.

Layout
------
``flights``                 positions, partitioned by ``ingest_date`` (UTC), ``stream``, ``batch`` and
                            ``stamp``, their ``created_at`` in microseconds
``restricted_airspace``     zones, partitioned by ``version``; readers see the latest version
``zone_versions``           one row per committed zone version (the commit marker)
``country_polygons``        GeoJSON text per feature
``country_borders``         parsed borders
``flight_risk_snapshot``    snapshots, partitioned by ``version``
``snapshot_versions``       one row per committed snapshot version (the commit marker)
``scored_flights``          rows of the risk view, partitioned by ``version`` (once it is registered)
``scored_versions``         one row per committed version of them (the commit marker)
``flight_risk_analytics``   stored view of the latest of these versions, for SQL in any session

Versioned tables are written as a new partition first and committed by appending one row
to their marker table; readers pick the newest committed version, so they switch to a new
version at once and never see a half-written one. A version may hold zero rows.

Deleting data (purging superseded batches, expiring days, retiring old versions) is done
with ``ALTER TABLE ... DROP PARTITION``: Spark's catalog removes the files of a managed
table, so the jobs never delete paths themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofence import schemas

# The stamp makes the catalog's list of partitions tell how old each is, so purges read no rows.
FLIGHTS_PARTITIONS = ("ingest_date", "stream", "batch", "stamp")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Tables without partitions, whose files another session may have replaced.
REPLACED_TABLES = ("country_polygons", "country_borders")
# Committed versions of a table that stay readable.
KEPT_VERSIONS = 20
# The partition ``stream`` of rows that no stream wrote.
BULK = "bulk"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _marker(time: str) -> T.StructType:
    """The columns of a table of committed versions.

    Such tables are partitioned, though small: sessions remember the files of other tables, and would
    miss what another session commits."""
    return T.StructType([T.StructField(time, T.TimestampType()), T.StructField("rows", T.LongType()),
                         T.StructField("version", T.LongType())])


class Catalog:
    """Managed tables of database ``database`` stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str = "aerofence"):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # ------------------------------------------------------------------ creation
    def register_tables(self) -> None:
        """Create the database and all tables if absent (idempotent)."""
        s = self.spark
        s.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        flights = T.StructType(schemas.FLIGHTS.fields + [
            T.StructField("ingest_date", T.DateType()), T.StructField("stream", T.StringType()),
            T.StructField("batch", T.LongType()), T.StructField("stamp", T.LongType())])
        self._create("flights", flights, FLIGHTS_PARTITIONS)
        zones = T.StructType(schemas.ZONES.fields + [T.StructField("version", T.LongType())])
        self._create("restricted_airspace", zones, ("version",))
        self._create("zone_versions", _marker("committed_at"), ("version",))
        self._create("country_polygons", T.StructType(
            [T.StructField(f.name, f.dataType) for f in schemas.POLYGONS.fields]), ())
        self._create("country_borders", schemas.BORDERS, ())
        snap = T.StructType(schemas.SNAPSHOT.fields + [T.StructField("version", T.LongType())])
        self._create("flight_risk_snapshot", snap, ("version",))
        self._create("snapshot_versions", _marker("snapshot_time"), ("version",))

    def _create(self, table: str, schema: T.StructType, partitions: tuple[str, ...]) -> None:
        part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{part}"
        )

    def table(self, table: str) -> DataFrame:
        if table in REPLACED_TABLES:
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    # ------------------------------------------------------------------ flights
    def flights(self) -> DataFrame:
        return self.table("flights").select(*schemas.FLIGHT_COLUMNS)

    def append_flights(self, rows: DataFrame, batch: int | None = None, stream: str = BULK) -> None:
        """Append positions. ``batch`` is the micro-batch id of a streaming write; when given,
        partitions of that batch of the same ``stream`` are dropped first, so a replayed micro-batch
        replaces its earlier attempt instead of appending twice. Without it, each
        ``created_at`` is a batch."""
        from aerofence.operators.flights import utc_date

        if batch is not None:
            self.drop_partitions("flights", self.partitions("flights", stream=stream, batch=batch))
            batch_col = F.lit(batch).cast("long")
        else:
            batch_col = F.lit(0).cast("long")
        out = rows.select(*schemas.FLIGHT_COLUMNS, utc_date(F.col("created_at")).alias("ingest_date"),
                          F.lit(stream).alias("stream"), batch_col.alias("batch"), F.unix_micros("created_at").alias("stamp"))
        if batch is None:
            # A bulk load spans many batches: let adaptive execution rebalance rows by
            # partition (splitting a skewed batch, merging small ones) so each batch
            # directory gets few files.
            out = out.hint("rebalance", "ingest_date", "stamp")
        out.write.insertInto(self.name("flights"))
        self._score_view()

    def partitions(self, table: str, **spec) -> list[dict[str, str]]:
        """The partitions of ``table`` as the catalog lists them, or those with the values in ``spec``."""
        clause = _partition_clause(spec) if spec else ""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)} {clause}").collect()
        return [dict(part.split("=", 1) for part in row[0].split("/")) for row in rows]

    def drop_partitions(self, table: str, found: list[dict[str, str]]) -> int:
        """Drop partitions that :meth:`partitions` listed, in one catalog operation."""
        if found:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(map(_partition_clause, found))}")
        return len(found)

    def latest_stamp(self) -> dt.datetime | None:
        """The latest ``created_at`` of the stored flights, from the list of partitions."""
        stamps = [int(p["stamp"]) for p in self.partitions("flights") if p["stamp"] != NO_VALUE]
        return EPOCH + dt.timedelta(microseconds=max(stamps)) if stamps else None

    def replace_batch(self, table: str, rows: DataFrame, batch: int, stream: str = BULK, within: tuple[str, ...] = ()) -> None:
        """Write ``rows`` as the partition ``stream, batch`` of ``table`` (created on first use),
        replacing what an earlier attempt of the same micro-batch wrote.

        The columns ``within`` partition the table first; they come last in ``rows``."""
        out = rows.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch).cast("long"))
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            self._create(table, out.schema, (*within, "stream", "batch"))
        else:
            self.drop_partitions(table, self.partitions(table, stream=stream, batch=batch))
        out.write.insertInto(self.name(table))

    def batches(self, table: str) -> DataFrame:
        """The rows written by :meth:`replace_batch`, without their partition columns."""
        return self.table(table).drop("stream", "batch", "stamp")

    # ------------------------------------------------------------------ zones
    def commit_zones(self, zones: DataFrame) -> int:
        """Write ``zones`` as a new zone version and commit it; returns the version."""
        version = self.commit_version("restricted_airspace", "zone_versions",
                                      zones.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ZONES.fields]))
        self._score_view()
        return version

    def current_zones(self) -> DataFrame:
        """Zone rows of the newest committed version (none before the first commit)."""
        version = self.current_version("zone_versions")
        zones = self.table("restricted_airspace")
        if version is None:
            return zones.where(F.lit(False)).drop("version")
        return zones.where(F.col("version") == F.lit(version)).drop("version")

    def replace_borders(self, borders: DataFrame) -> None:
        """Replace the borders table (a managed overwrite)."""
        borders.select(*[F.col(f.name).cast(f.dataType) for f in schemas.BORDERS.fields]).write.mode(
            "overwrite").insertInto(self.name("country_borders"))
        self._score_view()

    def register_views(self, view: str = "flight_risk_analytics") -> str:
        """Store the risk view in the database and return its full name.

        It holds the risk of the stored flights at their latest ``created_at``. From now on every
        change of flights, zones or borders through any catalog of the database scores them anew, so that
        queries in all sessions see it, and none has to measure distances itself."""
        scored = T.StructType(schemas.RISK.fields + [T.StructField("version", T.LongType())])
        self._create("scored_flights", scored, ("version",))
        self._create("scored_versions", _marker("committed_at"), ("version",))
        self._score_view()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS SELECT {', '.join(schemas.RISK_COLUMNS)} FROM "
                       f"{self.name('scored_flights')} WHERE version = (SELECT max(version) FROM {self.name('scored_versions')})")
        return self.name(view)

    def _score_view(self) -> None:
        """Score the stored tables for the risk view, if it is registered."""
        from aerofence.operators import risk

        if not self.spark.catalog.tableExists(f"{self.database}.scored_versions"):
            return
        as_of = self.latest_stamp()
        flights = self.flights().where(F.lit(as_of is not None))
        self.commit_version("scored_flights", "scored_versions",
                            risk.flight_risk(flights, self.current_zones(), self.table("country_borders"), as_of=as_of))

    # ------------------------------------------------------------------ versions
    def commit_version(self, table: str, marker: str, rows: DataFrame, time: dt.datetime | None = None) -> int:
        """Write ``rows`` as a new version of ``table``, then commit it by a row of ``marker``.

        ``time`` is stored with the marker, by default the current time. Versions so old that no reader
        uses them any more are dropped. Returns the version."""
        version = self.next_version(marker)
        # Besides old versions, rows of an attempt that stopped before its marker.
        self.drop_partitions(table, [p for p in self.partitions(table)
                                     if not version - KEPT_VERSIONS < int(p["version"]) < version])
        rows.withColumn("version", F.lit(version).cast("long")).write.insertInto(self.name(table))
        count = self.table(table).where(F.col("version") == version).count()
        self.spark.createDataFrame([(time or dt.datetime.now(dt.timezone.utc), count, version)],
                                   "time timestamp, rows long, version long").write.insertInto(self.name(marker))
        return version

    def next_version(self, marker: str) -> int:
        latest = self.table(marker).agg(F.max("version").alias("v")).first()["v"]
        return 0 if latest is None else latest + 1

    def current_version(self, marker: str):
        return self.table(marker).agg(F.max("version").alias("v")).first()["v"]


def _partition_clause(spec: dict) -> str:
    """A partition in SQL; values are given as they are or as the catalog writes them."""
    def literal(key: str, value) -> str:
        if value is None or value == NO_VALUE:
            return "NULL"
        return f"DATE'{value}'" if key.endswith("_date") else f"'{value}'" if key == "stream" else str(value)

    return f"PARTITION ({', '.join(f'{k}={literal(k, v)}' for k, v in spec.items())})"
