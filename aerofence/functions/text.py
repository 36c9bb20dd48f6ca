"""Text and JSON helpers as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space property
# plus the ASCII information separators U+001C to U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def ustrip_sql(c: str) -> str:
    return f"regexp_replace({c}, '{_STRIP.replace(chr(92), chr(92) * 2)}', '')"


def iso_utc(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC.

    Built from epoch microseconds, so the session time zone does not matter.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    of_day = micros - day * F.lit(86_400_000_000)
    date = F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd")
    hh = F.lpad(F.floor(of_day / F.lit(3_600_000_000)).cast("string"), 2, "0")
    mm = F.lpad(F.floor((of_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("string"), 2, "0")
    ss = F.lpad(F.floor((of_day % F.lit(60_000_000)) / F.lit(1_000_000)).cast("string"), 2, "0")
    us = F.lpad((of_day % F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(date, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), us,
                    F.lit("+00:00"))


def computed_once(value: Column) -> Column:
    """``value`` as a generated column, for use in ``select`` or ``withColumn``.

    Spark puts the expression behind an ordinary column into every filter and column that
    uses it. It does not look behind a generator, so an expensive value is computed once a row.
    """
    return F.explode_outer(F.array(value))


def parse_json(text: Column) -> Column:
    """The text as VARIANT if it is exactly one JSON value, else null.

    ``try_parse_json`` ignores what follows the first value. Inside an array only ``,`` or
    ``]`` may follow a value, inside an object only ``}`` or a comma and a key, so text that
    parses in both places holds one value and nothing else.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


# Text up to a bare NaN: anything but quotes and N, whole strings, or another N.
_TO_NAN = r'\G((?:[^"N]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN))*+)NaN'


def nan_as_null(text: Column) -> Column:
    """JSON text with each bare ``NaN`` literal replaced by ``null``; strings stay as they are."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, "(?s)" + _TO_NAN, "$1null")).otherwise(text)


def json_type_sql(v: str) -> str:
    """SQL: the JSON type name of a variant value (STRING, BIGINT, DOUBLE, OBJECT<...>...)."""
    return f"schema_of_variant({v})"


def is_number_sql(v: str) -> str:
    t = json_type_sql(v)
    return (f"({t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
            f"OR {t} LIKE 'DECIMAL%')")


def field_sql(obj: str, name: str) -> str:
    """SQL: field ``name`` of a variant object as a variant (null when absent)."""
    return f"try_variant_get({obj}, '$.{name}', 'variant')"


def number_field_sql(obj: str, name: str) -> str:
    """SQL: a numeric field as double; any other JSON type (or absence) gives null."""
    f = field_sql(obj, name)
    return f"CASE WHEN {is_number_sql(f)} THEN variant_get({f}, '$', 'double') END"


def string_field_sql(obj: str, name: str) -> str:
    """SQL: a string field; any other JSON type (or absence) gives null."""
    f = field_sql(obj, name)
    return f"CASE WHEN {json_type_sql(f)} = 'STRING' THEN variant_get({f}, '$', 'string') END"
