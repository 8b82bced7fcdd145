"""Count-based sliding and tumbling windows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    lit,
    reverse,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.numeric import integer_divide
from gaugeline.functions.text import ordered_list
from gaugeline.operators.rolling import count_scan
from gaugeline.operators.scan import PrefixScan
from gaugeline.plans.hot_keys import RANGE, HotKeys
from gaugeline.plans.sorting import ordered_window

ORDINAL_COLUMN = "_ordinal"

_SKIPPED_COLUMN = "_skipped"

Aggregates = Mapping[str, Column]


@dataclass(frozen=True)
class CountWindows:
    """Windows over the last ``size`` rows of each key, firing every ``slide`` rows.

    The first windows contain fewer rows if ``slide`` is less than ``size``. A window is not emitted
    until its last row has arrived. Without a key, rows are counted across the whole input.
    """

    key: ColumnNames
    order: ColumnNames
    size: int
    slide: int

    def __post_init__(self):
        if self.size < 1 or self.slide < 1:
            raise ValueError("size and slide must be at least 1")

    @property
    def numbering(self) -> PrefixScan:
        return count_scan(self.key, self.order, ORDINAL_COLUMN)

    @property
    def reach_back(self) -> int:
        """The number of lookback rows needed before a range of rows. At least one, to carry over the row count."""
        return max(self.size - 1, 1)

    def aggregate(self, df: DataFrame, aggregates: Aggregates) -> DataFrame:
        """Aggregate each window, returning the key, a 1-based ``window_no`` and the ``aggregates``.

        Hot keys are split into ranges, each prefixed with copies of the rows just before it. Rows are
        shuffled once, and each window is aggregated in the task that numbered its last row.
        """
        hot_keys = HotKeys.find(df, self.key, self.order)
        if not hot_keys:
            return self.aggregate_numbered(
                self.numbering.apply(df, hot=hot_keys), aggregates, lit(True)
            )
        partition_cols = [*as_name_list(self.key), RANGE]
        rows = hot_keys.with_range(df)
        rows = rows.unionByName(
            self._lead_ins(rows.filter(hot_keys.contains_row)), allowMissingColumns=True
        )
        rows, window = ordered_window(
            rows.repartition(*partition_cols), partition_cols, self.order
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbered = rows.withColumn(
            ORDINAL_COLUMN,
            row_number().over(window)
            + zeroifnull(F.max(_SKIPPED_COLUMN).over(running_window)),
        )
        return self.aggregate_numbered(
            numbered, aggregates, col(_SKIPPED_COLUMN).isNull(), within=RANGE
        )

    def aggregate_numbered(
        self,
        numbered: DataFrame,
        aggregates: Aggregates,
        may_fire: Column,
        within: ColumnNames = None,
    ) -> DataFrame:
        """Aggregate rows that already have an ordinal, emitting windows whose last row satisfies ``may_fire``."""
        ordinal = col(ORDINAL_COLUMN)
        window_no = col("window_no")
        max_windows_per_row = -(-self.size // self.slide)
        window_rows = (
            numbered.withColumn(
                "window_no", explode(sequence(lit(1), lit(max_windows_per_row)))
            )
            .withColumn(
                "window_no", integer_divide(ordinal - 1, self.slide) + window_no
            )
            .filter(window_no * self.slide - self.size < ordinal)
        )
        fired = bool_or((ordinal == window_no * self.slide) & may_fire).alias("_fired")
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        windows = window_rows.groupBy(
            *as_name_list(self.key), *as_name_list(within), window_no
        ).agg(fired, *agg_exprs)
        return windows.filter("_fired").drop("_fired", *as_name_list(within))

    def _lead_ins(self, hot_rows: DataFrame) -> DataFrame:
        """Return each range's lookback rows, with the number of rows preceding them in ``_SKIPPED_COLUMN``."""
        keys = as_name_list(self.key)
        group_cols = [*keys, RANGE]
        row_struct = struct(*(name for name in hot_rows.columns if name != RANGE))
        row_counts = hot_rows.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
        tails = last_rows(
            hot_rows, group_cols, self.order, self.reach_back
        ).unionByName(row_counts, allowMissingColumns=True)
        tail = array_compact(
            ordered_list(when(col("_rows").isNull(), row_struct), self.order)
        )
        ranges = tails.groupBy(*group_cols).agg(
            F.sum("_rows").alias("_rows"), tail.alias("_tail")
        )
        range_window = Window.partitionBy(*keys).orderBy(RANGE)
        preceding_tails = flatten(
            collect_list("_tail").over(range_window.rowsBetween(-self.reach_back, -1))
        )
        preceding_count = F.sum("_rows").over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        lookback_rows = F.slice(reverse(preceding_tails), 1, self.reach_back)
        with_lookback = ranges.select(
            RANGE, preceding_count.alias("_rows"), lookback_rows.alias("_tail")
        )
        return with_lookback.select(
            RANGE,
            (col("_rows") - F.size("_tail")).alias(_SKIPPED_COLUMN),
            inline("_tail"),
        )


def last_rows(
    df: DataFrame, key: ColumnNames, order: ColumnNames, count: int
) -> DataFrame:
    """Return the last ``count`` rows for each key. Spark applies the limit before the shuffle."""
    latest_first = [desc(name) for name in as_name_list(order)]
    if not key:
        return df.orderBy(*latest_first).limit(count)
    recency_rank = row_number().over(
        Window.partitionBy(*as_name_list(key)).orderBy(*latest_first)
    )
    return df.withColumn("_age", recency_rank).filter(col("_age") <= count).drop("_age")


def sliding_count_window(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    size: int,
    slide: int,
    aggregates: Aggregates,
) -> DataFrame:
    """Aggregate each key's last ``size`` rows at every ``slide``-th row."""
    return CountWindows(key, order, size, slide).aggregate(df, aggregates)


def tumbling_count_window(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    size: int,
    aggregates: Aggregates,
) -> DataFrame:
    """Aggregate each key's rows in complete, non-overlapping windows of ``size`` rows."""
    return CountWindows(key, order, size, size).aggregate(df, aggregates)


def global_count_window(
    df: DataFrame, order: ColumnNames, size: int, aggregates: Aggregates
) -> DataFrame:
    """Aggregate all rows in complete, non-overlapping windows of ``size`` rows, regardless of key."""
    return CountWindows(None, order, size, size).aggregate(df, aggregates)
