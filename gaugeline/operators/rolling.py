"""Running aggregates: one result per row, computed over the key's rows up to and including that row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.numeric import integer_divide
from gaugeline.operators.scan import PrefixScan
from gaugeline.plans.hot_keys import HotKeys
from gaugeline.plans.lookups import join_lookup, get_max_group_rows

CHUNK_COL = "_chunk"


def count_scan(key: ColumnNames, order: ColumnNames, name: str = "n") -> PrefixScan:
    """Build a prefix scan that assigns 1-based row numbers within each key."""
    return PrefixScan(key, order, so_far={name: M.count()})


def running_count(
    df: DataFrame, key: ColumnNames, order: ColumnNames, name: str = "n"
) -> DataFrame:
    """Add a 1-based row number within each key, or across all rows if there is no key."""
    return count_scan(key, order, name).apply(df)


def with_chunk_id(df: DataFrame, key: ColumnNames, order: ColumnNames) -> DataFrame:
    """Add a 0-based ``CHUNK_COL`` that splits each key's rows into consecutive chunks that fit in an array."""
    return running_count(df, key, order, CHUNK_COL).withColumn(
        CHUNK_COL, integer_divide(col(CHUNK_COL) - 1, get_max_group_rows(df))
    )


def partition_running_count(
    log_df: DataFrame,
    partition: ColumnNames = ("topic", "partition_id"),
    order: ColumnNames = "seq",
) -> DataFrame:
    """Add a running record count per log partition. The final counts sum to the total row count."""
    return running_count(log_df, partition, order)


def rolling_sum(
    df: DataFrame, key: ColumnNames, value: str, order: ColumnNames
) -> DataFrame:
    """Replace ``value`` with its running sum, taking the other fields from the key's first row."""
    return _rolling_agg_with_first_row(df, key, value, order, M.total(value))


def rolling_max(
    df: DataFrame, key: ColumnNames, value: str, order: ColumnNames
) -> DataFrame:
    """Replace ``value`` with its running maximum, taking the other fields from the key's first row."""
    return _rolling_agg_with_first_row(df, key, value, order, M.max_measure(value))


def rolling_max_by(
    df: DataFrame, key: ColumnNames, value: str, order: ColumnNames
) -> DataFrame:
    """Replace each row's fields with those of the row that holds the running maximum of ``value``.

    Ties resolve to the earliest row. The ``order`` columns are left unchanged.
    """
    fields = _fields(df, key, order)
    max_row_df = PrefixScan(
        key, order, so_far={"_row": M.max_by_measure(value, order, fields)}
    ).apply(df)
    return _unpack_row_struct(max_row_df, fields)


def rolling_with_ties(
    df: DataFrame, key: ColumnNames, order: ColumnNames, measures: M.Measures
) -> DataFrame:
    """Add running ``measures`` per key, including all rows that tie with the current row on ``order``."""
    hot_keys = HotKeys.find(df, key, order)
    if not hot_keys.has_heavy_ties:
        return PrefixScan(key, order, so_far=measures, with_ties=True).apply(
            df, hot=hot_keys
        )
    # Tied rows would all be shuffled to one task, so pre-aggregate them and join the results back.
    join_keys = [*as_name_list(key), *as_name_list(order)]
    preaggregated_df = df.groupBy(*join_keys).agg(*M.aggregate_columns(measures))
    return join_lookup(
        df,
        PrefixScan(key, order, so_far=M.merged(measures)).apply(
            preaggregated_df, hot=hot_keys
        ),
        join_keys,
    )


def _rolling_agg_with_first_row(
    df: DataFrame, key: ColumnNames, value: str, order: ColumnNames, measure: M.Measure
) -> DataFrame:
    other_fields = [name for name in _fields(df, key, order) if name != value]
    measures = {value: measure, "_row": M.earliest(struct(*other_fields))}
    return _unpack_row_struct(
        PrefixScan(key, order, so_far=measures).apply(df), other_fields
    )


def _fields(df: DataFrame, key: ColumnNames, order: ColumnNames) -> list[str]:
    return [
        name
        for name in df.columns
        if name not in {*as_name_list(key), *as_name_list(order)}
    ]


def _unpack_row_struct(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.withColumns({name: col("_row")[name] for name in fields}).drop("_row")
