"""Formatting and parsing for the display format used in published readings and alert messages."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    java_method,
    length,
    lit,
    nullif,
    regexp_extract,
    when,
)

from gaugeline.functions.columns import ColumnOrName, as_column
from gaugeline.functions.parsing import DECIMAL, INTEGER

# The published message format; the placeholders are sensor id, timestamp and temperature.
DISPLAY_FORMAT = "SensorReading{sensorId='%s', timestamp=%s, temp=%s}"
NULL_LITERAL = "null"

_LITERAL_PARTS = DISPLAY_FORMAT.split("%s")
_FIELD_PATTERNS = ("(.*)", f"({NULL_LITERAL}|{INTEGER})", f"({NULL_LITERAL}|{DECIMAL})")
_DISPLAY_PATTERN = rf"(?s)\A{re.escape(DISPLAY_FORMAT) % _FIELD_PATTERNS}\z"
_NUMBER_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"
_SAFE_LENGTH = 16


def format_double(value: ColumnOrName) -> Column:
    """Format a double as the shortest string that round-trips, such as ``36.0``, ``4.0E-4`` or ``NaN``.

    Before Java 19, casting to string emits extra digits for some values (2e23 as 1.9999999999999998E23).
    Jackson's number writer, which ships with Spark, is consistent across JVMs. It is only called for long
    strings or scientific notation, since no two decimals of up to 15 digits map to the same normal double.
    """
    value = as_column(value)
    shortest_str = java_method(lit(_NUMBER_WRITER), lit("toString"), value, lit(True))
    cast_str = value.cast("string")
    return when(
        (length(cast_str) > _SAFE_LENGTH) | cast_str.contains("E"), shortest_str
    ).otherwise(cast_str)


def format_reading(
    sensor_id: ColumnOrName = "sensor_id",
    ts: ColumnOrName = "ts",
    temperature: ColumnOrName = "temperature",
) -> Column:
    """Render a reading in display format. Null fields appear as ``null``, so the result is never null."""
    fields = [
        as_column(sensor_id),
        as_column(ts).cast("string"),
        format_double(temperature),
    ]
    parts = [lit(_LITERAL_PARTS[0])]
    for field, literal in zip(fields, _LITERAL_PARTS[1:]):
        parts += [coalesce(field, lit(NULL_LITERAL)), lit(literal)]
    return concat(*parts)


def is_display_format(text: ColumnOrName) -> Column:
    """Check whether ``text`` fully matches the display format. Never returns null."""
    ts = regexp_extract(text, _DISPLAY_PATTERN, 2)
    is_valid_ts = ts.eqNullSafe(NULL_LITERAL) | ts.try_cast("bigint").isNotNull()
    return (ts != "") & is_valid_ts


def parse_display_fields(text: ColumnOrName) -> dict[str, Column]:
    """Parse typed fields from a string that satisfies :func:`is_display_format`."""
    sensor_id, ts, temperature = (
        nullif(regexp_extract(text, _DISPLAY_PATTERN, group_index), lit(NULL_LITERAL))
        for group_index in (1, 2, 3)
    )
    return {
        "sensor_id": sensor_id,
        "ts": ts.try_cast("bigint"),
        "temperature": temperature.try_cast("double"),
    }
