"""Per-row watermarks: the watermark in effect when each row arrived.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. These watermarks are updated on every row and give the same result for any batching.
``time`` names a column of whole epoch seconds, and ``order`` a single column with unique values.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType

from gaugeline.functions import measures as M
from gaugeline.functions.numeric import floor_to
from gaugeline.operators.scan import PrefixScan
from gaugeline.plans.hot_keys import HotKeys
from gaugeline.plans.lookups import join_lookup, get_max_group_rows
from gaugeline.plans.ranges import (
    JSON_NULL,
    array_literal,
    is_in_sorted,
    bucket_index,
    collect_sorted_rows,
)
from gaugeline.plans.sizing import reusable

WATERMARK_COL = "watermark"

_SLOT_COL = "_slot"
_SLOTS_PER_IDLE_TIMEOUT = 4
_MICROS_PER_SECOND = 1_000_000


def bounded_watermark(
    df: DataFrame, time: str, order: str, delay: int, state_df: DataFrame | None = None
) -> DataFrame:
    """Add ``watermark``: the maximum ``time`` of preceding rows minus ``delay``, or null if there are none.

    ``state_df`` holds the ``time`` values observed before any row of ``df``.
    """
    return with_watermark(
        df, _first_arrivals(df, [time], order, state_df), time, order, delay
    )


def min_partition_watermark(
    df: DataFrame,
    partition: str,
    num_partitions: int,
    time: str,
    order: str,
    delay: int,
    state_df: DataFrame | None = None,
    materialize: Callable[[DataFrame], DataFrame] = reusable,
) -> DataFrame:
    """Add ``watermark``: the minimum of the per-partition watermarks.

    It is null until ``num_partitions`` distinct partitions have delivered a row, so a partition that
    starts late or stalls keeps windows open instead of having its rows dropped. ``state_df`` holds
    the ``partition`` and ``time`` values observed before any row of ``df``. ``materialize`` stores
    intermediate results that are read more than once.
    """
    arrivals_df = materialize(_first_arrivals(df, [partition, time], order, state_df))
    progress_df = arrivals_df.groupBy(partition).agg(F.max(time).alias(time))
    num_started, slowest_time = progress_df.agg(count("*"), F.min(time)).first()
    if num_started > num_partitions:
        raise ValueError(
            f"expected {num_partitions} partitions, but {num_started} have delivered rows"
        )
    if num_started < num_partitions or slowest_time is None:
        return df.withColumn(WATERMARK_COL, lit(None).cast("bigint"))

    # The minimum across partitions reaches time t at the last row whose partition's previous maximum was below t.
    arrivals_df = PrefixScan(
        partition, order, before={"_was_at": M.max_measure(time)}
    ).apply(arrivals_df)
    transitions_df = arrivals_df.groupBy(col("_was_at").alias(time)).agg(
        F.max(order).alias("_left_at")
    )
    final_time_df = df.sparkSession.range(slowest_time, slowest_time + 1).toDF(time)
    candidates_df = materialize(
        transitions_df.unionByName(final_time_df, allowMissingColumns=True)
    )
    updates_df = PrefixScan(
        None, time, before={order: M.max_measure("_left_at")}
    ).apply(candidates_df)
    return with_watermark(
        df, updates_df.filter(col(time) <= slowest_time), time, order, delay
    )


def active_partition_watermarks(
    df: DataFrame,
    partition: str,
    time: str,
    arrival: str,
    order: str,
    idle_timeout: int,
    progress_df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = reusable,
) -> DataFrame:
    """Return each ``time`` reached by all active partitions, with the ``order`` of the row where that first happened.

    A partition is active from its first row, as long as its latest ``arrival`` lags every other partition's by
    at most ``idle_timeout`` seconds. ``progress_df`` has one row per partition seen previously or in ``df``, with
    its maximum ``time`` and ``arrival`` before ``df``. Partition IDs are collected to the driver, and each adds two
    running maxima, computed only over rows that can advance a partition's ``time`` or change the active set.
    ``materialize`` stores intermediate results that are read more than once.
    """
    partition_ids = [
        partition_id for (partition_id,) in progress_df.select(partition).collect()
    ]
    idle_micros = round(idle_timeout * _MICROS_PER_SECOND)
    events_df, state_df = (
        input_df.withColumn(arrival, unix_micros(arrival))
        for input_df in (df, progress_df)
    )
    rounded_df = _round_arrivals(
        events_df, partition, arrival, order, idle_micros, state_df, materialize
    )
    event_times_df = _first_arrivals(events_df, [partition, time], order, None)
    arrivals_df = _first_arrivals(rounded_df, [partition, arrival], order, None)
    updates_df = materialize(
        event_times_df.unionByName(arrivals_df, allowMissingColumns=True).unionByName(
            state_df, allowMissingColumns=True
        )
    )
    max_measures = {
        f"_{name}_{index}": M.max_measure(
            when(col(partition) == partition_id, col(name))
        )
        for index, partition_id in enumerate(partition_ids or [None])
        for name in (time, arrival)
    }
    scan = PrefixScan(
        None,
        order,
        so_far={"_clock": M.max_measure(arrival), **max_measures},
        with_ties=True,
    )
    idle_cutoff = col("_clock") - idle_micros
    max_cols = list(max_measures)
    active_times = [
        when(col(arrival_col) >= idle_cutoff, col(time_col))
        for time_col, arrival_col in zip(max_cols[::2], max_cols[1::2])
    ]
    scanned_df = scan.apply(updates_df, hot=HotKeys.find(df, None, order)).filter(
        col(order).isNotNull()
    )
    return scanned_df.groupBy(array_min(array(*active_times)).alias(time)).agg(
        F.min(order).alias(order)
    )


def partition_progress(
    df: DataFrame, partition: str, time: str, delay: int
) -> DataFrame:
    """Return each partition's ``watermark`` and the ``cutoff`` up to which windows are safe to emit.

    ``seconds_behind`` is the lag behind the fastest partition. ``is_straggler`` flags the slowest partitions.
    """
    watermark = col(WATERMARK_COL)
    progress_df = reusable(
        df.groupBy(partition).agg((F.max(time) - delay).alias(WATERMARK_COL))
    )
    watermark_bounds = progress_df.agg(
        array(F.min(watermark), F.max(watermark))
    ).scalar()
    cutoff = col("_extremes")[0]
    max_watermark = col("_extremes")[1]
    return progress_df.withColumn("_extremes", watermark_bounds).select(
        partition,
        watermark,
        cutoff.alias("cutoff"),
        (max_watermark - watermark).alias("seconds_behind"),
        (watermark == cutoff).alias("is_straggler"),
    )


def _first_arrivals(
    df: DataFrame, group_cols: list[str], order: str, state_df: DataFrame | None
) -> DataFrame:
    """Return the earliest ``order`` for each group. Only these rows can advance a watermark."""
    arrivals_df = df.groupBy(*group_cols).agg(F.min(order).alias(order))
    if state_df is None:
        return arrivals_df
    return arrivals_df.unionByName(
        state_df.select(*group_cols), allowMissingColumns=True
    )


def _round_arrivals(
    df: DataFrame,
    partition: str,
    arrival: str,
    order: str,
    idle_micros: int,
    state_df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Round ``arrival`` (in microseconds) wherever this does not change which partitions are active after any row.

    Values are floored to slots whose length divides the idle timeout. This can mask an idle partition only when
    its slot is exactly one idle timeout behind the latest slot, so rows in such slot pairs keep their exact values.
    """
    slot_length = (
        math.gcd(idle_micros, idle_micros // _SLOTS_PER_IDLE_TIMEOUT)
        or _MICROS_PER_SECOND
    )
    df, state_df = (
        input_df.withColumn(_SLOT_COL, floor_to(arrival, slot_length))
        for input_df in (df, state_df)
    )
    slots_df = materialize(
        _first_arrivals(df, [partition, _SLOT_COL], order, state_df).filter(
            col(_SLOT_COL).isNotNull()
        )
    )
    ambiguous_df = _find_ambiguous_slots(slots_df, partition, order, idle_micros)
    max_rows = get_max_group_rows(df)
    collected_slots = [
        slot for (slot,) in collect_sorted_rows(ambiguous_df.limit(max_rows + 1))
    ]
    if len(collected_slots) > max_rows:
        df = join_lookup(
            df,
            ambiguous_df.distinct().withColumn("_is_exact", lit(True)),
            _SLOT_COL,
            "left",
        )
    else:
        df = df.withColumn(
            "_is_exact", is_in_sorted(col(_SLOT_COL), collected_slots, LongType())
        )
    rounded_arrival = when(col("_is_exact"), col(arrival)).otherwise(col(_SLOT_COL))
    return df.withColumn(arrival, rounded_arrival).drop(_SLOT_COL, "_is_exact")


def _find_ambiguous_slots(
    slots_df: DataFrame, partition: str, order: str, idle_micros: int
) -> DataFrame:
    """Return both slots of each pair, one idle timeout apart, where the later began while a partition was still in the earlier."""
    descending_scan = PrefixScan(
        partition, "_depth", before={"_left_at": M.min_measure(order)}
    )
    slot = col(_SLOT_COL)
    transitions_df = descending_scan.apply(slots_df.withColumn("_depth", -slot))
    earlier_df = transitions_df.select(
        (slot + idle_micros).alias(_SLOT_COL),
        "_left_at",
        isnull("_left_at").alias("_never_left"),
    )
    later_df = slots_df.select(_SLOT_COL, order, isnull(order).alias("_carried_over"))
    has_lagging_partition = F.min(order).isNotNull() & (
        bool_or("_never_left") | (F.max("_left_at") >= F.min(order))
    )
    slot_pairs = earlier_df.unionByName(later_df, allowMissingColumns=True).groupBy(
        _SLOT_COL
    )
    ambiguous_df = slot_pairs.agg(
        (has_lagging_partition | bool_or("_carried_over")).alias("_is_undecided")
    ).filter("_is_undecided")
    return ambiguous_df.select(
        explode(array(slot - idle_micros, slot)).alias(_SLOT_COL)
    )


def with_watermark(
    df: DataFrame, updates_df: DataFrame, time: str, order: str, delay: int
) -> DataFrame:
    """Add ``watermark``: the maximum ``time`` in ``updates_df`` preceding each row, minus ``delay``.

    There is about one update per second of event time. Up to the group row limit, updates are inlined as an
    array literal and looked up without a shuffle. Above it, rows and updates are unioned and scanned together.
    """
    updates_df = updates_df.select(
        order, (col(time) - delay).cast("bigint").alias("_mark")
    )
    updates_df = updates_df.filter("_mark IS NOT NULL")
    max_rows = get_max_group_rows(df)
    collected_updates = collect_sorted_rows(updates_df.limit(max_rows + 1))
    if len(collected_updates) > max_rows:
        combined_df = df.unionByName(updates_df, allowMissingColumns=True)
        scan = PrefixScan(
            None, [order, "_mark"], before={WATERMARK_COL: M.max_measure("_mark")}
        )
        return scan.apply(combined_df).filter("_mark IS NULL").drop("_mark")

    watermark_by_position = {JSON_NULL: JSON_NULL}
    max_watermark = -math.inf
    for position, watermark in collected_updates:
        if int(watermark) > max_watermark:
            watermark_by_position[position], max_watermark = watermark, int(watermark)
    watermark_index = bucket_index(
        col(order), list(watermark_by_position), df.schema[order].dataType
    )
    return df.withColumn(
        WATERMARK_COL,
        get(array_literal(watermark_by_position.values(), LongType()), watermark_index),
    )
