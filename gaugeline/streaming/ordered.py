"""Order-sensitive streaming operators.

Each takes a micro-batch, maintains its own state and returns the batch's results. As long as the
batches respect the operator's ordering, the results are independent of batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, unix_micros

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.numeric import floor_to
from gaugeline.operators.count_windows import (
    ORDINAL_COLUMN,
    Aggregates,
    CountWindows,
    last_rows,
)
from gaugeline.operators.rolling import count_scan
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.sessions import END, MICROS_PER_SECOND, SessionWindows
from gaugeline.operators.watermarks import WATERMARK_COL, bounded_watermark
from gaugeline.plans.hot_keys import HotKeys
from gaugeline.streaming.batches import Batch


def scan_incremental(
    batch: Batch,
    scan: PrefixScan,
    get_initial_state: Callable[[], DataFrame] | None = None,
    from_results: bool = False,
    store_seed: bool = False,
) -> DataFrame:
    """Add the measures of ``scan`` to the batch's rows. The state has one row per key; only the batch's keys are updated.

    ``get_initial_state`` supplies the initial state and is called only in the first batch.
    ``from_results`` saves each key's last result as its state instead of re-aggregating in arbitrary
    order, as required for floating-point sums. Use it for scans that have only ``so_far`` measures.
    ``store_seed`` materializes the state of the batch's keys to shared storage instead of repeating the
    lookup on each use. This helps when the input has a long lineage.
    """
    keys = as_name_list(scan.key)
    rows = batch.held_rows
    schema = scan.final_values(rows).schema.toNullable().toDDL()
    seed = batch.keyed_state(keys, schema) if keys else batch.state
    if seed is None and get_initial_state:
        seed = get_initial_state()
    if seed is not None and store_seed:
        seed = batch.store(seed)
    results = scan.apply(rows, seed)
    if from_results:
        results = batch.hold(results)
        final_values = results.groupBy(*keys).agg(
            *M.aggregate_columns(
                {name: M.latest(name) for name in scan.so_far}, scan.order
            )
        )
    else:
        final_values = scan.final_values(rows, seed)
    if keys:
        batch.carry_changes(keys, schema, final_values)
    else:
        batch.carry(final_values)
    return results


def sort_by_event_time_incremental(
    batch: Batch, time: str, order: str, delay: int
) -> tuple[DataFrame, DataFrame]:
    """Buffer rows to restore event-time order. Return the rows the watermark has reached, and the late rows.

    A row is late if its ``time`` is more than ``delay`` behind the maximum seen before it. The state holds
    the buffered rows, plus one row with a null ``order`` that stores the maximum event time. Both outputs
    are filtered from one cached DataFrame, so each row's watermark is looked up only once.
    """
    state, event_time = batch.state, col(time)
    rows = bounded_watermark(
        batch.held_rows, time, order, delay, state and state.filter(col(order).isNull())
    )
    if state is not None:
        rows = rows.unionByName(state, allowMissingColumns=True)
    is_late = coalesce(event_time < col(WATERMARK_COL), lit(False))
    rows = batch.hold(rows.withColumn("_is_late", is_late).drop(WATERMARK_COL))
    on_time_rows = rows.filter("NOT _is_late").drop("_is_late")
    (max_time,) = on_time_rows.agg(F.max(time)).first()
    is_ready = (
        lit(True)
        if batch.is_last or max_time is None
        else event_time <= max_time - delay
    )
    data_rows = on_time_rows.filter(col(order).isNotNull())
    max_time_row = on_time_rows.sparkSession.range(1, numPartitions=1).select(
        lit(max_time).cast("bigint").alias(time)
    )
    batch.carry(
        data_rows.filter(~is_ready).unionByName(max_time_row, allowMissingColumns=True)
    )
    return data_rows.filter(is_ready), rows.filter("_is_late").drop("_is_late")


def aggregate_count_windows_incremental(
    batch: Batch, windows: CountWindows, aggregates: Aggregates
) -> DataFrame:
    """Aggregate the count windows completed by this batch. The state holds each key's trailing rows."""
    keys = as_name_list(windows.key)
    trailing_rows = batch.state
    seed = (
        None
        if trailing_rows is None
        else trailing_rows.groupBy(*keys).agg(
            F.max(ORDINAL_COLUMN).alias(ORDINAL_COLUMN)
        )
    )
    numbered = batch.hold(windows.numbering.apply(batch.held_rows, seed)).withColumn(
        "_new", lit(True)
    )
    if trailing_rows is not None:
        numbered = numbered.unionByName(trailing_rows.withColumn("_new", lit(False)))
    batch.carry(
        last_rows(numbered.drop("_new"), keys, ORDINAL_COLUMN, windows.reach_back)
    )
    return windows.aggregate_numbered(numbered, aggregates, may_fire=col("_new"))


def count_with_ttl_incremental(
    batch: Batch, key: ColumnNames, time: str, tie_break: ColumnNames, ttl_seconds: int
) -> DataFrame:
    """Add a running count ``n`` per key that resets after a period of inactivity.

    Rows are ordered by the timestamp ``time``. A key that has been inactive for more than ``ttl_seconds``
    restarts at 1, and its state is evicted as soon as stream time passes the TTL.

    A gap that long cannot fall within one time bucket of ``ttl_seconds``, so resets are computed on a
    small table of buckets, and the rows are then numbered within their bucket.
    """
    keys = as_name_list(key)
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    micros = unix_micros(time)
    rows = batch.rows.withColumn("_cell", floor_to(micros, ttl_micros))
    bucket_aggs = [
        F.min(micros).alias("_first"),
        F.max(micros).alias("_last"),
        count("*").alias("_rows"),
    ]
    buckets = batch.hold(rows.groupBy(*keys, "_cell").agg(*bucket_aggs))

    (max_time,) = buckets.agg(F.max("_last")).first()
    hot_keys = HotKeys.find(buckets, keys, "_cell")
    total_scan = PrefixScan(
        keys,
        "_cell",
        so_far={"n": M.total("_rows")},
        before={"_heard": M.max_measure("_last")},
    )
    expired_count = expr(f"if(_first - _heard > {ttl_micros}, n - _rows, 0)")
    expiry_scan = PrefixScan(
        keys, "_cell", so_far={"_forgotten": M.max_measure(expired_count)}
    )
    buckets = expiry_scan.apply(
        total_scan.apply(buckets, batch.state, hot_keys), hot=hot_keys
    )

    states = buckets.selectExpr(*keys, "n - _forgotten AS n", "_last AS _heard")
    if batch.state is not None:
        states = states.unionByName(batch.state)
    unexpired_states = (
        states.filter(col("_heard") >= max_time - ttl_micros)
        if max_time is not None
        else states
    )
    latest_states = unexpired_states.groupBy(*keys).agg(
        F.max(struct("_heard", "n")).alias("_state")
    )
    batch.carry(latest_states.select(*keys, "_state.*"))

    bucket_offsets = buckets.selectExpr(*keys, "_cell", "n - _forgotten - _rows AS n")
    numbering = count_scan([*keys, "_cell"], [time, *as_name_list(tie_break)])
    return numbering.apply(rows, bucket_offsets).drop("_cell")


def sessionize_incremental(batch: Batch, sessions: SessionWindows) -> DataFrame:
    """Return the sessions closed by stream time, or all of them at end of input. The state holds the open sessions."""
    all_sessions = batch.hold(sessions.find(batch.held_rows, batch.state))
    has_ended = (
        lit(True)
        if batch.is_last
        else col(END) < all_sessions.agg(F.max(END) - sessions.gap).scalar()
    )
    batch.carry(all_sessions.filter(~has_ended))
    return all_sessions.filter(has_ended)
