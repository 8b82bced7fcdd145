"""Streaming time windows whose results are independent of micro-batch boundaries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnOrName, ColumnNames, as_name_list
from gaugeline.functions.numeric import floor_to, integer_divide
from gaugeline.operators.folds import STATES_COLUMN, Rules, fold_groups
from gaugeline.operators.lateness import is_window_expired, with_window_close_order
from gaugeline.operators.time_windows import (
    WINDOW_BOUND_COLS,
    TimeWindows,
    epoch_seconds,
    aggregate_time_windows,
)
from gaugeline.operators.watermarks import (
    WATERMARK_COL,
    active_partition_watermarks,
    bounded_watermark,
    min_partition_watermark,
    with_watermark,
)
from gaugeline.operators.window_functions import WindowLogic, apply_logic
from gaugeline.plans.ranges import build_range_predicate
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.streaming.batches import Batch

_REACH, _SECOND = "_reach", "_second"
_SECONDS_PER_HOUR = 3600


def count_by_event_time_incremental(
    batch: Batch,
    time: str,
    order: str,
    size: int,
    delay: int,
    partition: str | None = None,
    n_partitions: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Count rows per event-time window, updating the watermark on every row.

    Returns the windows that the batch updated or closed, with ``n`` and ``is_final``, and the late
    rows. With ``partition``, the watermark is the minimum across all ``n_partitions`` source partitions.

    The state holds each partition's open windows, with their counts and watermarks.
    A partition's maximum event time always falls in an open window, so no other state is needed.
    """
    state = batch.state
    partition_cols = as_name_list(partition)
    # Only the last window end reached matters, and flooring to it reduces the number of watermark updates.
    rows = batch.held_rows.withColumn(_REACH, floor_to(col(time) - delay, size))
    if partition:
        rows = min_partition_watermark(
            rows, partition, n_partitions, _REACH, order, 0, state, batch.hold
        )
    else:
        rows = bounded_watermark(rows, _REACH, order, 0, state)
    rows = TimeWindows(size).assign(rows, time)

    measures = {
        "n": M.count(),
        _REACH: M.max_measure(_REACH),
        "_changed": M.max_measure(lit(True)),
    }
    counts = rows.filter(~is_window_expired()).withColumns(
        M.partial_aggregates(measures)
    )
    if state is not None:
        counts = counts.unionByName(state, allowMissingColumns=True)
    counts = batch.hold(
        counts.groupBy(*partition_cols, *WINDOW_BOUND_COLS).agg(
            *M.aggregate_columns(M.merged(measures))
        )
    )

    progress = counts.groupBy(*partition_cols).agg(F.max(_REACH).alias(_REACH))
    n_seen_partitions, watermark = progress.agg(count(_REACH), F.min(_REACH)).first()
    is_final = (
        col("window_end") <= watermark
        if n_seen_partitions >= max(n_partitions, 1)
        else lit(False)
    )
    batch.carry(counts.filter(~is_final).drop("_changed"))
    if partition:
        counts = counts.groupBy(*WINDOW_BOUND_COLS).agg(
            *M.aggregate_columns(M.merged(measures))
        )
    updates = counts.filter(is_final | col("_changed")).select(
        *WINDOW_BOUND_COLS, "n", is_final.alias("is_final")
    )
    return updates, rows.filter(is_window_expired()).select(*batch.rows.columns)


def count_with_idle_timeout_incremental(
    batch: Batch,
    time: str,
    arrival: str,
    order: str,
    size: int,
    delay: int,
    partition: str,
    idle_timeout: int,
) -> DataFrame:
    """Return the event-time windows closed by this batch, with ``n`` and the ``order`` of the row that closed each.

    A window is finalized once every active partition is ``delay`` seconds past its end. A partition is idle
    while its latest ``arrival`` lags the newest by more than ``idle_timeout`` seconds. Partitions need not
    be known in advance. The state holds each partition's progress, the open windows and the watermark.
    """
    rows = batch.held_rows.withColumn(_REACH, floor_to(col(time) - delay, size))
    partition_step = batch.step("partitions", rows)
    progress_aggs = [F.max(name).alias(name) for name in (_REACH, arrival)]
    batch_progress = batch.hold(rows.groupBy(partition).agg(*progress_aggs))
    prior_progress = partition_step.state or batch_progress.limit(0)
    partition_step.carry(
        batch_progress.unionByName(prior_progress)
        .groupBy(partition)
        .agg(*progress_aggs)
    )
    seed = (
        prior_progress.unionByName(
            batch_progress.select(partition), allowMissingColumns=True
        )
        .groupBy(partition)
        .agg(*progress_aggs)
    )
    batch_watermarks = batch.store(
        active_partition_watermarks(
            rows, partition, _REACH, arrival, order, idle_timeout, seed, batch.hold
        )
    )

    # The state row with no window stores the previous watermark, and sorts before all of this batch's watermarks.
    state = batch.state
    all_watermarks = (
        batch_watermarks
        if state is None
        else batch_watermarks.unionByName(
            state.select(_REACH), allowMissingColumns=True
        )
    )
    on_time_rows = (
        TimeWindows(size)
        .assign(with_watermark(rows, all_watermarks, _REACH, order, 0), time)
        .filter(~is_window_expired())
    )
    counts = on_time_rows.select(*WINDOW_BOUND_COLS, lit(1).alias("n"))
    if state is not None:
        counts = counts.unionByName(state.filter("n IS NOT NULL").drop(_REACH))
    counts = batch.hold(counts.groupBy(*WINDOW_BOUND_COLS).agg(F.sum("n").alias("n")))
    watermark = all_watermarks.agg(F.max(_REACH).alias(_REACH))
    open_windows = counts.filter(col("window_end") > watermark.scalar())
    batch.carry(open_windows.unionByName(watermark, allowMissingColumns=True))
    return with_window_close_order(counts, batch_watermarks, _REACH, order).select(
        *WINDOW_BOUND_COLS, "n", order
    )


def aggregate_windows_incremental(
    batch: Batch,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    measures: M.Measures,
) -> DataFrame:
    """Compute ``measures`` for the windows that close in this batch. Rows must arrive in ascending ``time``.

    The state holds the partial aggregates of the open windows.
    """
    partial_aggs = aggregate_time_windows(batch.held_rows, key, time, windows, measures)
    if batch.state is not None:
        partial_aggs = partial_aggs.unionByName(batch.state).groupBy(
            *as_name_list(key), *WINDOW_BOUND_COLS
        )
        partial_aggs = partial_aggs.agg(*M.aggregate_columns(M.merged(measures)))
    return _close_windows(
        batch, batch.hold(partial_aggs), _latest(batch.held_rows, time)
    )


def fold_windows_incremental(
    batch: Batch,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    tie_break: ColumnNames,
    value: ColumnOrName,
    rules: Rules,
) -> DataFrame:
    """Return the results of order-dependent ``rules`` for the windows that close in this batch.

    Rows must arrive in ascending ``time``. The state holds each open window's fold state rather than its rows.
    """
    if batch.is_last:
        # The end-of-input batch has no rows, and the state already holds each open window's current results.
        return _close_windows(batch, batch.state, lit(None)).drop(STATES_COLUMN)
    window_rows = windows.assign(batch.held_rows, time)
    group = [*as_name_list(key), *WINDOW_BOUND_COLS]
    folded = fold_groups(
        window_rows, group, [time, *as_name_list(tie_break)], value, rules, batch.state
    )
    return _close_windows(
        batch, batch.hold(folded), _latest(batch.held_rows, time)
    ).drop(STATES_COLUMN)


def window_apply_incremental(
    batch: Batch,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    logic: WindowLogic,
    schema: str,
    order: str | None = None,
    delay: int = 0,
) -> DataFrame:
    """Apply ``logic`` to the full contents of each window closed by this batch, as ``window_apply`` does on a table.

    A window closes at the first row that is ``delay`` seconds past its end. Pass the arrival ``order``
    if it differs from ``time`` order; rows that arrive after their window has closed are then dropped.
    The state holds the rows of the open windows, which always include the latest row.
    """
    rows = batch.held_rows.withColumn(_SECOND, epoch_seconds(batch.rows, time))
    buffered_rows = batch.state
    if order:
        prior_max_time = buffered_rows and buffered_rows.agg(
            F.max(_SECOND).alias(_SECOND)
        )
        window_rows = windows.assign(
            bounded_watermark(rows, _SECOND, order, delay, prior_max_time), _SECOND
        )
        window_rows = window_rows.filter(~is_window_expired()).drop(WATERMARK_COL)
    else:
        window_rows = windows.assign(rows, _SECOND)
    window_rows = batch.hold(
        window_rows if buffered_rows is None else window_rows.unionByName(buffered_rows)
    )
    closed_window_rows = _close_windows(
        batch, window_rows, _latest(window_rows, _SECOND) - delay
    )
    return apply_logic(closed_window_rows.drop(_SECOND), key, logic, schema)


def upsert_windows(
    batch: Batch,
    table: KeyedTable,
    updates: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the windows affected by this batch, without dropping late rows.

    ``updates`` holds the batch's rows in the table's schema. ``merge`` reduces them, together with the existing
    rows in the same time ranges, to one row per key. Only those time ranges are read from the table.
    """
    if batch.number > 0:
        range_predicate = build_range_predicate(
            batch.rows,
            ["window_start"],
            bucket=integer_divide("window_start", _SECONDS_PER_HOUR),
        )
        existing_rows = table.read(before=batch.number).filter(range_predicate)
        updates = updates.unionByName(existing_rows, allowMissingColumns=True)
    batch.upsert(merge(updates), table)


def _latest(rows: DataFrame, time: str) -> Column:
    return lit(rows.agg(F.max(epoch_seconds(rows, time))).first()[0]).cast("bigint")


def _close_windows(batch: Batch, windowed: DataFrame, watermark: Column) -> DataFrame:
    """Return rows of windows ending by ``watermark`` (epoch seconds), or all at end of input. Save the rest as state."""
    has_ended = (
        lit(True)
        if batch.is_last
        else coalesce(col("window_end") <= watermark, lit(False))
    )
    batch.carry(windowed.filter(~has_ended))
    return windowed.filter(has_ended)
