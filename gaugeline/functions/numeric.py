"""Comparison and rounding helpers that handle NaN, infinities and negative numbers correctly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    nanvl,
    pmod,
)

from gaugeline.functions.columns import ColumnOrName, as_column

INFINITY = float("inf")

_DAY = 86_400


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite. Also false for NaN, which Spark sorts above infinity."""
    return F.abs(value) < INFINITY


def difference_exceeds(
    value: ColumnOrName, other: ColumnOrName, threshold: Column | float
) -> Column:
    """Check whether the absolute difference of two values is strictly greater than ``threshold``.

    Returns false for a null or NaN difference, even though Spark evaluates ``NaN > x`` as true.
    """
    abs_diff = nanvl(F.abs(as_column(value) - as_column(other)), lit(None))
    return coalesce(abs_diff > threshold, lit(False))


def floor_to(value: ColumnOrName, step: int, offset: int = 0) -> Column:
    """Round the integer ``value`` down to the nearest ``offset + k * step``."""
    value = as_column(value)
    return value - pmod(value - offset if offset else value, lit(step))


def integer_divide(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", as_column(value), lit(divisor))


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        integer_divide(floor_to(epoch_seconds, _DAY), _DAY).cast("int")
    )
