"""Column-level schemas of the stored tables and of decoded messages."""

from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
BORDER = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))

# The nine fields of one position message, all nullable.
POSITION_FIELDS = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.DoubleType()),
    ("heading", T.DoubleType()),
    ("velocity", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("timestamp", T.StringType()),
]
POSITION_MESSAGE = T.StructType([T.StructField(n, t) for n, t in POSITION_FIELDS])
POSITION_COLUMNS = [n for n, _ in POSITION_FIELDS]

FLIGHTS = T.StructType(POSITION_MESSAGE.fields + [T.StructField("created_at", T.TimestampType())])
FLIGHT_COLUMNS = POSITION_COLUMNS + ["created_at"]

ZONES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("since", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

POLYGONS = T.StructType([
    T.StructField("country_name", T.StringType(), False),
    T.StructField("natural_earth_name", T.StringType()),
    T.StructField("iso_a3", T.StringType()),
    T.StructField("geometry_geojson", T.StringType(), False),
])

BORDERS = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("natural_earth_name", T.StringType()),
    T.StructField("iso_a3", T.StringType()),
    T.StructField("border", BORDER),
])

RISK_COLUMNS = [
    "icao24", "callsign", "latitude", "longitude", "altitude", "heading", "velocity",
    "vertical_rate", "created_at", "restricted_zone", "severity", "reason", "miles_from_zone",
    "zone_status", "flight_phase", "risk_score", "speed_category", "altitude_category",
    "heading_direction", "risk_label",
]

RISK = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("restricted_zone", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("miles_from_zone", T.DoubleType()),
    T.StructField("zone_status", T.StringType()),
    T.StructField("flight_phase", T.StringType()),
    T.StructField("risk_score", T.LongType()),
    T.StructField("speed_category", T.StringType()),
    T.StructField("altitude_category", T.StringType()),
    T.StructField("heading_direction", T.StringType()),
    T.StructField("risk_label", T.StringType()),
])

SNAPSHOT = T.StructType(RISK.fields + [T.StructField("snapshot_time", T.TimestampType())])
