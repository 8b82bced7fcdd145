"""Tumbling and sliding time windows.

``time`` names a column of timestamps or epoch seconds. Results include the key, plus ``window_start``
and ``window_end`` in epoch seconds. Empty windows produce no output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    current_timestamp,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.types import TimestampType

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnOrName, ColumnNames, as_name_list
from gaugeline.functions.numeric import floor_to
from gaugeline.functions.text import ordered_concat
from gaugeline.operators.rolling import CHUNK_COL, with_chunk_id
from gaugeline.plans.sizing import repartition_for_expansion
from gaugeline.plans.sorting import ordered_window

WINDOW_BOUND_COLS = ["window_start", "window_end"]
PANE, BLOCK = "_pane", "_block"
WINDOW_LENGTHS_PER_BLOCK = 16


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of ``size`` seconds that start every ``slide`` seconds.

    Windows are aligned to the epoch plus ``offset``. Omit ``slide`` for tumbling windows.
    """

    size: int
    slide: int | None = None
    offset: int = 0

    def __post_init__(self):
        if not 0 < self.step <= self.size:
            raise ValueError("size must be positive, and slide between 1 and size")

    @property
    def step(self) -> int:
        return self.size if self.slide is None else self.slide

    @property
    def overlap(self) -> bool:
        return self.step < self.size

    def assign(self, df: DataFrame, time: str) -> DataFrame:
        """Emit each row once per window that contains it, adding the window bounds."""
        df, time_seconds = df.filter(col(time).isNotNull()), epoch_seconds(df, time)
        start = floor_to(time_seconds, self.step, self.offset)
        if self.overlap:
            start_offsets = explode(expr(f"sequence(0, {self.size - 1}, {self.step})"))
            df = df.select("*", start.alias("_latest")).withColumn(
                "_back", start_offsets
            )
            start = col("_latest") - col("_back")
        df = df.withColumns({"window_start": start, "window_end": start + self.size})
        if self.size % self.step:
            df = df.filter(time_seconds < col("window_end"))
        return df.drop("_latest", "_back")


@dataclass(frozen=True)
class Panes:
    """Pane-based aggregation that shares partial results between overlapping windows.

    A *pane* is a time interval that crosses no window boundary, and a *block* is a group of
    consecutive windows. Panes are shuffled by key and block before being exploded into windows.
    This avoids shuffling a copy per window and partitions long-lived keys by time.
    """

    windows: TimeWindows
    key: ColumnNames

    @property
    def length(self) -> int:
        return math.gcd(self.windows.size, self.windows.step)

    @property
    def block_key(self) -> list[str]:
        return [*as_name_list(self.key), BLOCK]

    def with_pane(self, df: DataFrame, time: str) -> DataFrame:
        """Drop rows with a null ``time`` and add the pane start time as ``PANE``."""
        pane = floor_to(epoch_seconds(df, time), self.length, self.windows.offset)
        return df.filter(col(time).isNotNull()).withColumn(PANE, pane)

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK``. Rows near the start of a block are also replicated to the previous block."""
        first_block = self._block_of(col(PANE) - (self.windows.size - 1))
        current_block = self._block_of(PANE)
        return df.withColumn(
            BLOCK,
            explode(
                when(
                    first_block < current_block, array(first_block, current_block)
                ).otherwise(array(current_block))
            ),
        )

    def assign(self, block_df: DataFrame) -> DataFrame:
        """Emit each row once per window in its block that contains it."""
        return self._in_own_block(self.windows.assign(block_df, PANE))

    def combine(self, pane_df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Aggregate one row per key and pane into one row per key and window."""
        windowed_df = self.assign(
            repartition_for_expansion(self.with_blocks(pane_df), self.block_key)
        )
        return (
            windowed_df.groupBy(*self.block_key, *WINDOW_BOUND_COLS)
            .agg(*aggregates)
            .drop(BLOCK)
        )

    def collect(self, block_df: DataFrame, column: str) -> DataFrame:
        """Return one row per key and window, collecting the panes' ``column`` values into an array.

        Each window is emitted by its last pane, which collects the values of the preceding panes.
        This is about three times as fast as a ``collect_list`` per window.
        """
        size = self.windows.size
        step = self.windows.step
        offset = self.windows.offset
        pane_df, window_spec = ordered_window(block_df, self.block_key, PANE)
        lookback_frame = window_spec.rowsBetween(
            1 - size // self.length, Window.currentRow
        )
        pane, start = col(PANE), col("window_start")
        lookback_df = pane_df.select(
            *self.block_key,
            floor_to(pane - size + step, step, offset).alias("_first"),
            least(pane, lead(pane).over(window_spec) - size).alias("_last"),
            collect_list(struct(pane, column)).over(lookback_frame).alias("_recent"),
        )
        window_starts = explode(sequence("_first", "_last", lit(step)))
        windowed_df = lookback_df.filter("_first <= _last").withColumn(
            "window_start", window_starts
        )
        window_values = F.filter("_recent", lambda entry: entry[PANE] >= start)[column]
        return self._in_own_block(windowed_df).select(
            *as_name_list(self.key),
            start,
            (start + size).alias("window_end"),
            window_values.alias(column),
        )

    def _block_of(self, time_seconds: ColumnOrName) -> Column:
        return floor_to(time_seconds, self.windows.size * WINDOW_LENGTHS_PER_BLOCK)

    def _in_own_block(self, windowed_df: DataFrame) -> DataFrame:
        return windowed_df.filter(self._block_of("window_start") == col(BLOCK))


def epoch_seconds(df: DataFrame, time: str) -> Column:
    """Convert the ``time`` column to whole epoch seconds, rounding down."""
    return unix_seconds(time) if is_timestamp(df, time) else floor(time)


def is_timestamp(df: DataFrame, time: str) -> bool:
    return isinstance(df.schema[time].dataType, TimestampType)


def with_timestamp(
    df: DataFrame, epoch_col: str | None = None, name: str = "time"
) -> DataFrame:
    """Add a timestamp: event time from ``epoch_col`` (in seconds) if given, otherwise processing time."""
    return df.withColumn(
        name, timestamp_seconds(epoch_col) if epoch_col else current_timestamp()
    )


def aggregate_time_windows(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    measures: M.Measures,
) -> DataFrame:
    """Compute ``measures`` for each key and window.

    For streaming input, ``time`` must be a timestamp. If it has a watermark, windows are emitted
    and their state is evicted as they close.
    """
    keys = as_name_list(key)
    aggregates = M.aggregate_columns(measures)
    if df.isStreaming:
        durations = (windows.size, windows.step, windows.offset % windows.step)
        grouped = df.groupBy(*keys, window(time, *[f"{n} seconds" for n in durations]))
        bounds = [
            unix_seconds(name.replace("_", ".")).alias(name)
            for name in WINDOW_BOUND_COLS
        ]
        return grouped.agg(*aggregates).select(*keys, *bounds, *measures)
    if not windows.overlap:
        return (
            windows.assign(df, time).groupBy(*keys, *WINDOW_BOUND_COLS).agg(*aggregates)
        )
    panes = Panes(windows, keys)
    partial_agg_df = panes.with_pane(df, time).groupBy(*keys, PANE).agg(*aggregates)
    return panes.combine(partial_agg_df, M.aggregate_columns(M.merged(measures)))


def tumbling_max(
    df: DataFrame, key: ColumnNames, time: str, values: ColumnNames, size: int
) -> DataFrame:
    """Compute the maximum of each column in ``values`` independently, per tumbling window."""
    return sliding_max(df, key, time, values, size, size)


def sliding_max(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    values: ColumnNames,
    size: int,
    slide: int,
) -> DataFrame:
    """Compute ``max_<value>`` for each column in ``values`` independently, per sliding window."""
    measures = {f"max_{name}": M.max_measure(name) for name in as_name_list(values)}
    return aggregate_time_windows(df, key, time, TimeWindows(size, slide), measures)


def sliding_seeded_max(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    values: ColumnNames,
    size: int,
    slide: int,
    seed: int = 0,
) -> DataFrame:
    """Like :func:`sliding_max`, with ``seed`` as the initial value of every maximum."""
    max_cols = [f"max_{name}" for name in as_name_list(values)]
    seeded_cols = {name: greatest(lit(seed), name) for name in max_cols}
    return sliding_max(df, key, time, values, size, slide).withColumns(seeded_cols)


def sliding_summary(
    df: DataFrame, key: str, time: str, values: ColumnNames, size: int, slide: int
) -> DataFrame:
    """Return zero-seeded window maxima with ``window_end_ms`` and a ``label`` such as ``s7#(s7)``."""
    label = concat(key, lit("#("), key, lit(")"))
    max_df = sliding_seeded_max(df, key, time, values, size, slide)
    return max_df.withColumns(
        {"window_end_ms": col("window_end") * 1000, "label": label}
    )


def window_average(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    value: str,
    size: int,
    slide: int | None = None,
) -> DataFrame:
    """Compute the non-null count ``n`` and the mean ``mean_<value>`` per window."""
    measures = {"n": M.count(col(value).isNotNull()), "_sum": M.total(value)}
    totals_df = aggregate_time_windows(
        df, key, time, TimeWindows(size, slide), measures
    )
    return totals_df.withColumn(f"mean_{value}", try_divide("_sum", "n")).drop("_sum")


def explode_sliding_windows(
    df: DataFrame, time: str, size: int, slide: int
) -> DataFrame:
    """Emit each row once per window that contains it. Requires no shuffle or streaming state."""
    return TimeWindows(size, slide).assign(df, time)


def top_row_per_window(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    value: str,
    order: ColumnNames,
) -> DataFrame:
    """Return the row with the largest ``value`` per key and window. Ties resolve to the earliest row."""
    keys = as_name_list(key)
    fields = [name for name in df.columns if name not in keys]
    max_row_df = aggregate_time_windows(
        df, keys, time, windows, {"_row": M.max_by_measure(value, order, fields)}
    )
    return max_row_df.select(
        *keys, *WINDOW_BOUND_COLS, *[f"_row.{name}" for name in fields]
    )


def offset_tumbling_concat(
    df: DataFrame,
    time: str,
    order: ColumnNames,
    text: str,
    last_cols: ColumnNames,
    size: int,
    offset: int,
) -> DataFrame:
    """Concatenate ``text`` in order per unkeyed, offset tumbling window, taking ``last_cols`` from the last row."""
    windowed_df = TimeWindows(size, offset=offset).assign(df, time)
    return concat_in_order(windowed_df, WINDOW_BOUND_COLS, order, text, last_cols)


def concat_in_order(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    text: str,
    last_cols: ColumnNames,
) -> DataFrame:
    """Concatenate ``text`` in order per key, taking ``order`` and ``last_cols`` from the key's last row.

    The output keeps the input column names, so results can be concatenated again. Large keys are
    concatenated per chunk first, so only the partial results are shuffled to a single task.
    """
    keys = as_name_list(key)
    retained_cols = [*as_name_list(order), *as_name_list(last_cols)]

    def concat_groups(input_df: DataFrame, group_cols: list[str]) -> DataFrame:
        last_row = F.max(struct(*retained_cols)).alias("_last")
        concatenated_df = input_df.groupBy(*group_cols).agg(
            ordered_concat(text, order).alias(text), last_row
        )
        return concatenated_df.select(*keys, text, "_last.*")

    return concat_groups(
        concat_groups(with_chunk_id(df, keys, order), [*keys, CHUNK_COL]), keys
    )
