"""User-defined logic over time windows: folds, accumulators and full-window functions.

The user's logic is applied to every window regardless of size. See ``streaming.windowed`` for the streaming versions.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    flatten,
    inline,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)
from gaugeline.functions.text import ordered_list
from gaugeline.operators.folds import STATES_COLUMN, Reduction, Rules, fold_groups
from gaugeline.operators.rolling import CHUNK_COL, with_chunk_id
from gaugeline.operators.time_windows import WINDOW_BOUND_COLS, PANE, Panes, TimeWindows
from gaugeline.plans.lookups import split_oversized_groups
from gaugeline.plans.sizing import repartition_for_expansion
from gaugeline.plans.sorting import GROUP_HASH

AccumulatorFunc = Callable[[Column, Column], Column]
WindowLogic = Callable[[DataFrame, list[str]], DataFrame]

_STATE, _MEMBERS = "_state", "_members"


@dataclass(frozen=True, eq=False)
class Accumulator:
    """A custom aggregate: ``start`` is the initial state, ``add`` updates it and ``finish`` returns the result struct.

    The functions build Column expressions, so they run in the JVM. ``merge`` combines the states of an earlier
    and a later chunk of values, so arrays do not need to grow much beyond ``spark.gaugeline.maxGroupRows``.
    Set ``any_order`` if the result is order-independent, so overlapping windows can share partial aggregates.
    For states that cannot be merged, use :func:`window_fold`.
    """

    start: Column
    add: AccumulatorFunc
    finish: Callable[[Column], Column]
    merge: AccumulatorFunc
    any_order: bool = False


def window_aggregate(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    order: ColumnNames,
    value: ColumnOrName,
    accumulator: Accumulator,
) -> DataFrame:
    """Aggregate ``value`` over each window with ``accumulator``, in ascending ``order``."""
    keys = as_name_list(key)
    panes = Panes(windows, key)
    df = _ensure_batch_df(df).withColumn(_MEMBERS, as_column(value))
    if windows.overlap and accumulator.any_order:
        block_df = panes.with_blocks(panes.with_pane(df, time))
        state_df = panes.collect(
            _accumulate(block_df, panes.block_key, [PANE], order, accumulator), _STATE
        )
        state_df = state_df.withColumn(
            _STATE, aggregate(_STATE, accumulator.start, accumulator.merge)
        )
    else:
        state_df = _accumulate(
            windows.assign(df, time),
            [*keys, *WINDOW_BOUND_COLS],
            [],
            order,
            accumulator,
        )
    result_df = state_df.withColumn(_STATE, accumulator.finish(col(_STATE)))
    return result_df.select(*keys, *WINDOW_BOUND_COLS, f"{_STATE}.*")


def window_fold(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    order: ColumnNames,
    value: ColumnOrName,
    rules: Rules,
) -> DataFrame:
    """Fold ``value`` over each window with order-dependent Python ``rules``, in ascending ``order``."""
    return fold_groups(
        windows.assign(_ensure_batch_df(df), time),
        [*as_name_list(key), *WINDOW_BOUND_COLS],
        order,
        value,
        rules,
    ).drop(STATES_COLUMN)


def window_reduce(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    order: ColumnNames,
    value: str,
    combine: Callable,
) -> DataFrame:
    """Reduce ``value`` over each window into ``folded``, applying ``combine`` in order from the first value."""
    reduction = Reduction(combine, f"folded {df.schema[value].dataType.simpleString()}")
    return window_fold(df, key, time, windows, order, value, [reduction])


def window_apply(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    logic: WindowLogic,
    schema: str,
) -> DataFrame:
    """Apply ``logic(windowed_df, group_cols)`` to the full contents of all windows.

    ``windowed_df`` has each row once per window that contains it, and ``group_cols`` lists the key and window
    bound columns. ``logic`` returns any number of rows per window, with ``group_cols`` and the fields of ``schema``.
    Because it uses DataFrame operations, a window does not need to fit in one task.
    """
    return apply_logic(windows.assign(_ensure_batch_df(df), time), key, logic, schema)


def apply_logic(
    windowed_df: DataFrame, key: ColumnNames, logic: WindowLogic, schema: str
) -> DataFrame:
    """Like :func:`window_apply`, for rows that already have window bounds."""
    group_cols = [*as_name_list(key), *WINDOW_BOUND_COLS]
    return logic(windowed_df, group_cols).select(*group_cols, *_cast_to_schema(schema))


def window_apply_arrays(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    value: ColumnOrName,
    logic: Callable[[Column, Column], Column],
    schema: str,
) -> DataFrame:
    """Evaluate the expression ``logic(window, values)`` for every window. Each window must fit in executor memory.

    ``window`` is a struct of the key and window bounds, and ``values`` is an unsorted array. ``logic``
    returns an array of structs matching ``schema``, one per output row.
    """
    group_cols = [*as_name_list(key), *WINDOW_BOUND_COLS]
    panes = Panes(windows, key)
    block_df = panes.with_blocks(panes.with_pane(_ensure_batch_df(df), time))
    pane_values_df = _collect_members(
        block_df, panes.block_key, [PANE], collect_list(value)
    )
    window_values_df = panes.collect(pane_values_df, _MEMBERS).withColumn(
        _MEMBERS, flatten(_MEMBERS)
    )
    return window_values_df.select(
        *group_cols, inline(logic(struct(*group_cols), col(_MEMBERS)))
    ).select(*group_cols, *_cast_to_schema(schema))


def window_apply_pandas(
    df: DataFrame,
    key: ColumnNames,
    time: str,
    windows: TimeWindows,
    logic: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``logic((*key, window_start, window_end), pdf)`` with a pandas DataFrame for every window.

    Use this for logic that cannot be written as Column expressions. Each window must fit in worker memory.
    """
    return (
        windows.assign(df, time)
        .groupBy(*as_name_list(key), *WINDOW_BOUND_COLS)
        .applyInPandas(logic, schema)
    )


def _ensure_batch_df(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        raise TypeError(
            "a stream needs state between batches: use gaugeline.streaming.windowed"
        )
    return df


def _cast_to_schema(schema: str) -> list[Column]:
    return [
        col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]


def _collect_members(
    df: DataFrame,
    partition_cols: list[str],
    subgroup_cols: list[str],
    collect_expr: Column,
) -> DataFrame:
    """Collect one array per group. Shuffle first, since map-side collection would not reduce the data size."""
    shuffled_df = repartition_for_expansion(df, partition_cols)
    grouped = shuffled_df.groupBy(
        xxhash64(*partition_cols).alias(GROUP_HASH), *partition_cols, *subgroup_cols
    )
    return grouped.agg(collect_expr.alias(_MEMBERS)).drop(GROUP_HASH)


def _accumulate(
    df: DataFrame,
    partition_cols: list[str],
    subgroup_cols: list[str],
    order: ColumnNames,
    accumulator: Accumulator,
) -> DataFrame:
    """Compute each group's final state, shuffling by ``partition_cols`` and further grouping by ``subgroup_cols``."""
    group_cols = [*partition_cols, *subgroup_cols]
    ordered_values = ordered_list(_MEMBERS, order)
    state = aggregate(_MEMBERS, accumulator.start, accumulator.add).alias(_STATE)
    within_limit_df, oversized_df = split_oversized_groups(
        df.select(*group_cols, *as_name_list(order), _MEMBERS), partition_cols
    )
    state_df = _collect_members(
        within_limit_df, partition_cols, subgroup_cols, ordered_values
    ).select(*group_cols, state)
    if oversized_df is None:
        return state_df
    if subgroup_cols:
        return state_df.union(
            _accumulate(oversized_df, group_cols, [], order, accumulator)
        )

    chunks_df = (
        with_chunk_id(oversized_df, group_cols, order)
        .groupBy(*group_cols, CHUNK_COL)
        .agg(ordered_values.alias(_MEMBERS))
    )
    merged_state = aggregate(
        ordered_list(_STATE, CHUNK_COL), accumulator.start, accumulator.merge
    )
    return state_df.union(
        chunks_df.select(*group_cols, CHUNK_COL, state)
        .groupBy(*group_cols)
        .agg(merged_state)
    )
