"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flights", "position_messages", "feed_responses", "advisory_responses", "gazetteer",
    "restricted_airspace", "country_borders", "border_documents", "name_overrides",
    "region_aliases",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Declared schemas of the project's tables. Reading with a declared schema skips footer
# sampling at planning time and pins the types the jobs rely on.
SCHEMAS = {
    "flights": "icao24 string, callsign string, latitude double, longitude double, altitude double, "
               "heading double, velocity double, vertical_rate double, timestamp string, "
               "created_at timestamp",
    "position_messages": "msg_partition int, msg_offset bigint, msg_time timestamp, value string",
    "feed_responses": "response_id bigint, fetched_at timestamp, http_status int, body string",
    "advisory_responses": "refresh_id string, attempt int, requested_at timestamp, "
                          "blocks array<struct<text:string>>",
    "gazetteer": "country string, min_lat double, max_lat double, min_lon double, max_lon double",
    "restricted_airspace": "country string, reason string, min_lat double, max_lat double, "
                           "min_lon double, max_lon double, severity string, since date, "
                           "updated_at timestamp",
    "country_borders": "country_name string, natural_earth_name string, iso_a3 string, "
                       "border array<array<array<struct<lon:double,lat:double>>>>",
    "border_documents": "doc_id bigint, fetched_at timestamp, body string",
    "name_overrides": "natural_earth_name string, country_name string",
    "region_aliases": "alias_name string, source_name string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` (a Parquet file or directory named ``<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).flights``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Sessions built elsewhere reject JSON objects that repeat a key unless told otherwise.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
