"""Strict parsers for numbers and sensor reading lines.

Spark's casts also accept padding, ``nan``, ``inf`` and type suffixes, so input is validated with
a regex and the cast is only used for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from gaugeline.functions.columns import ColumnOrName, as_column

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|Infinity)"
PADDED_DECIMAL = rf"\s*+{DECIMAL}\s*+"

# The placeholder is for the ts pattern. Integers of up to 18 digits always fit in 64 bits.
_READING_LINE = rf"\A[^,]*+,%s,{PADDED_DECIMAL}(?:,|\z)"
_SHORT_INTEGER = r"[+-]?[0-9]{1,18}+"
_NUMBER_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "double": PADDED_DECIMAL}


def to_number(text: ColumnOrName, number_type: str) -> Column:
    """Parse ``text`` as an ``int``, ``bigint`` or ``double``; return null if it is malformed or overflows."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_NUMBER_PATTERNS[number_type]}\z"), text.try_cast(number_type)
    )


def is_reading_line(line: ColumnOrName) -> Column:
    """Check whether ``line`` matches ``id,ts,temperature``, with optional trailing fields. Never returns null."""
    line = as_column(line)
    matches_bigint_ts = (
        line.rlike(_READING_LINE % INTEGER)
        & _extract_field(line, 2).try_cast("bigint").isNotNull()
    )
    return line.isNotNull() & (
        line.rlike(_READING_LINE % _SHORT_INTEGER) | matches_bigint_ts
    )


def parse_reading_fields(line: ColumnOrName) -> dict[str, Column]:
    """Parse typed fields from a line that satisfies :func:`is_reading_line`."""
    return {
        "sensor_id": substring_index(line, ",", 1),
        "ts": _extract_field(line, 2).try_cast("bigint"),
        "temperature": _extract_field(line, 3).try_cast("double"),
    }


def _extract_field(line: ColumnOrName, position: int) -> Column:
    return substring_index(substring_index(line, ",", position), ",", -1)
