"""Session windows: groups of a key's rows separated by more than an inactivity gap.

Spark's ``session_window`` sorts all rows of a key in one task. For batch input, sessions are instead
built in three bounded steps: aggregate rows into gap-sized buckets, merge the buckets within each
time block, then merge only the sessions at block boundaries across blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeline.functions import measures as M
from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)
from gaugeline.functions.numeric import floor_to
from gaugeline.operators.time_windows import is_timestamp
from gaugeline.plans.sizing import is_small
from gaugeline.plans.sorting import GROUP_HASH, ordered_window

START, END = "session_start", "session_end"
GAPS_PER_BLOCK = 4096
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class SessionWindows:
    """Session windows over an integer ``time``, with ``gap`` in the same unit.

    Rows exactly ``gap`` apart belong to the same session. A session starts at its first row and
    ends ``gap`` after its last row.
    """

    key: ColumnNames
    time: ColumnOrName
    gap: int
    measures: M.Measures

    def __post_init__(self):
        if self.gap < 1:
            raise ValueError("gap must be positive")

    def find(self, df: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """Sessionize ``df`` and merge the result with the ``earlier`` sessions, which its rows may extend.

        A row must not be more than ``gap`` older than the last row of its key in ``earlier``.
        """
        keys = as_name_list(self.key)
        time = as_column(self.time)
        bounds = [F.min(time).alias(START), (F.max(time) + self.gap).alias(END)]
        buckets = df.filter(time.isNotNull()).groupBy(
            *keys, floor_to(time, self.gap).alias("_cell")
        )
        spans = buckets.agg(*bounds, *M.aggregate_columns(self.measures)).drop("_cell")
        if earlier is not None:
            spans = spans.unionByName(earlier)
        if is_small(df):
            return self._merge(spans, lit(0))

        block_size = self.gap * GAPS_PER_BLOCK
        block_sessions_df = self._merge(
            spans, floor_to(col(END) - self.gap, block_size)
        )
        block = floor_to(END, block_size)
        is_inside_block = floor_to(col(START) - self.gap, block_size) == block
        return self._merge(block_sessions_df, when(is_inside_block, block))

    def _merge(self, spans: DataFrame, partition_expr: Column) -> DataFrame:
        group_cols = [*as_name_list(self.key), "_region"]
        spans, window = ordered_window(
            spans.withColumn("_region", partition_expr), group_cols, START
        )
        prev_max_end = F.max(END).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans.withColumn("_opens", col(START) > prev_max_end)
        numbered_df = flagged_df.withColumn("_number", count_if("_opens").over(window))
        bounds = [F.min(START).alias(START), F.max(END).alias(END)]
        merged_df = numbered_df.groupBy(GROUP_HASH, *group_cols, "_number").agg(
            *bounds, *M.aggregate_columns(M.merged(self.measures))
        )
        return merged_df.drop(GROUP_HASH, "_region", "_number")


def session_summary(
    df: DataFrame, key: ColumnNames, time: str, gap: int, measures: M.Measures
) -> DataFrame:
    """Return the key, ``session_start``, ``session_end`` and ``measures`` of each session.

    ``gap`` is in seconds. ``time`` is a timestamp or epoch seconds, and the bounds have the same type.
    For streaming input, ``time`` must be a timestamp with a watermark.
    """
    if df.isStreaming:
        grouped = df.groupBy(*as_name_list(key), session_window(time, f"{gap} seconds"))
        bounds = [
            col("session_window.start").alias(START),
            col("session_window.end").alias(END),
        ]
        return grouped.agg(*M.aggregate_columns(measures)).select(
            *as_name_list(key), *bounds, *measures
        )
    if not is_timestamp(df, time):
        return SessionWindows(key, time, gap, measures).find(df)
    sessions_df = SessionWindows(
        key, unix_micros(time), gap * MICROS_PER_SECOND, measures
    ).find(df)
    return sessions_df.withColumns(
        {bound: timestamp_micros(bound) for bound in (START, END)}
    )
