"""Range bucketing of rows using a limited number of sorted boundaries.

Boundaries pass through Python as JSON strings. This preserves any orderable type exactly and lets
a whole array of them be sent back to the JVM in one call.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    expr,
    from_json,
    greatest,
    lit,
    pmod,
    rand,
    to_json,
)
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import ArrayType, DataType

from gaugeline.plans.sizing import estimated_rows

JSON_NULL = "null"
MAX_BOUNDING_RANGES = 64

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_OVERSAMPLING = 4
_SEED = 1


def collect_sorted_rows(limited_df: DataFrame) -> list[tuple[str, ...]]:
    """Collect sorted rows as tuples of JSON strings. ``limited_df`` must end in a ``limit``."""
    json_columns = [
        to_json(array(name), _JSON_TIMESTAMP_OPTIONS) for name in limited_df.columns
    ]
    rows = limited_df.orderBy(*limited_df.columns).select(*json_columns).collect()
    return [tuple(json_array[1:-1] for json_array in row) for row in rows]


def collect_sorted_sample(df: DataFrame, size: int) -> list[tuple[str, ...]]:
    """Collect a uniform sample of at most ``size`` rows, in the format of :func:`collect_sorted_rows`.

    The sampling fraction is derived from the size estimate. Rows are counted only if the resulting
    sample is far too small.
    """

    def take_sample(fraction: float) -> list[tuple[str, ...]]:
        return collect_sorted_rows(
            df.sample(min(fraction, 1.0), _SEED).orderBy(rand(_SEED)).limit(size)
        )

    estimated_fraction = size * _OVERSAMPLING / max(estimated_rows(df), 1)
    sample = take_sample(estimated_fraction)
    if estimated_fraction < 1 and len(sample) < size // 4:
        sample = take_sample(size / max(df.count(), 1))
    return sample


def bucket_index(
    value: Column, boundaries: Sequence[str], data_type: DataType
) -> Column:
    """Return the number of distinct values in the sorted ``boundaries`` below ``value``, or 0 for null."""
    distinct_boundaries = [
        boundary for boundary in dict.fromkeys(boundaries) if boundary != JSON_NULL
    ]
    # Spark has this binary search for its pandas API but does not expose it in SQL. For a missing
    # value it returns the bitwise complement of the insertion point.
    index = InternalFunction.array_binary_search(
        array_literal(distinct_boundaries, data_type), value
    )
    return greatest(index, bitwise_not(index), lit(0))


def is_in_sorted(value: Column, values: Sequence[str], data_type: DataType) -> Column:
    """Check whether ``value`` is in the sorted ``values`` using binary search."""
    return (
        InternalFunction.array_binary_search(array_literal(values, data_type), value)
        >= 0
    )


def array_literal(values: Iterable[str], data_type: DataType) -> Column:
    """Build an array literal from JSON strings."""
    return from_json(
        lit(f"[{','.join(values)}]"), ArrayType(data_type), _JSON_TIMESTAMP_OPTIONS
    )


def build_range_predicate(
    df: DataFrame, columns: Sequence[str], bucket: Column
) -> Column:
    """Build a min/max predicate that matches a superset of the values in ``df``'s integer ``columns``.

    It has one set of ranges per ``bucket``, up to a fixed limit, and can be pushed down to a Parquet
    scan to skip row groups that an incremental batch cannot affect.
    """
    min_max_exprs = [agg_func(name) for name in columns for agg_func in (F.min, F.max)]
    bucket_bounds = (
        df.groupBy(pmod(bucket, lit(MAX_BOUNDING_RANGES))).agg(*min_max_exprs).collect()
    )
    template = " AND ".join(f"{name} >= %dL AND {name} <= %dL" for name in columns)
    return expr(
        " OR ".join(template % tuple(bounds[1:]) for bounds in bucket_bounds) or "false"
    )
