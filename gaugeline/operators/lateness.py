"""Late data handling for watermarked event-time windows.

Windows are tumbling, last ``size`` seconds and are shared by all keys. A window closes when the
watermark reaches its end, and accepts rows until the watermark advances another ``lateness`` seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from gaugeline.functions import measures as M
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.time_windows import WINDOW_BOUND_COLS, TimeWindows
from gaugeline.operators.watermarks import WATERMARK_COL, bounded_watermark
from gaugeline.plans.sizing import materialize


def is_window_expired(lateness: int = 0) -> Column:
    """Check whether the row's watermark has reached the end of its window plus ``lateness``."""
    return coalesce(col("window_end") + lateness <= col(WATERMARK_COL), lit(False))


def flag_late(
    df: DataFrame,
    time_col: str,
    order: str,
    size: int,
    delay: int,
    lateness: int = 0,
    watermark_state: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``watermark``, window bounds and ``is_late`` flag.

    A row behind the watermark is not late while its window is open.
    """
    windowed = TimeWindows(size).assign(
        bounded_watermark(df, time_col, order, delay, watermark_state), time_col
    )
    return windowed.withColumn("is_late", is_window_expired(lateness))


def drop_late(
    df: DataFrame, time_col: str, order: str, size: int, delay: int, lateness: int = 0
) -> DataFrame:
    """Drop the rows that arrived too late for their window."""
    return (
        flag_late(df, time_col, order, size, delay, lateness)
        .filter("NOT is_late")
        .select(*df.columns)
    )


def filter_late_records(
    df: DataFrame, time_col: str, order: str, size: int, delay: int, lateness: int = 0
) -> DataFrame:
    """Return only the late rows, with their ``watermark`` and window bounds."""
    return (
        flag_late(df, time_col, order, size, delay, lateness)
        .filter("is_late")
        .drop("is_late")
    )


def event_time_counts(
    df: DataFrame, time_col: str, order: str, size: int, delay: int
) -> DataFrame:
    """Compute ``n_on_time`` and ``n_late`` for every window, whether closed or still open."""
    is_late = col("is_late")
    counts = [count_if(~is_late).alias("n_on_time"), count_if(is_late).alias("n_late")]
    return (
        flag_late(df, time_col, order, size, delay)
        .groupBy(*WINDOW_BOUND_COLS)
        .agg(*counts)
    )


def counts_with_lateness(
    df: DataFrame, time_col: str, order: str, size: int, delay: int, lateness: int
) -> DataFrame:
    """Return every count ``n`` that the windows emit, with the ``order`` of the triggering row.

    A non-empty window emits once when it closes. Each row accepted after that emits an updated
    count, marked ``is_update``.
    """
    accepted = flag_late(df, time_col, order, size, delay, lateness).filter(
        "NOT is_late"
    )
    candidate_watermark = col(time_col) - delay
    advances_watermark = coalesce(candidate_watermark > col(WATERMARK_COL), lit(True))
    # Pre-aggregate rows that neither update a closed window nor advance the watermark; only their count is needed.
    events = accepted.groupBy(
        *WINDOW_BOUND_COLS,
        is_window_expired().alias("is_update"),
        when(is_window_expired() | advances_watermark, col(order)).alias(order),
        when(advances_watermark, candidate_watermark).alias("_lifted"),
    )
    events = materialize(events.agg(count("*").alias("n")))

    on_time_counts = (
        events.filter("NOT is_update")
        .groupBy(*WINDOW_BOUND_COLS)
        .agg(F.sum("n").alias("n"))
    )
    update_scan = PrefixScan(WINDOW_BOUND_COLS, order, so_far={"n": M.total("n")})
    updates = update_scan.apply(events.filter("is_update"), seed=on_time_counts)
    closed_windows = with_window_close_order(
        on_time_counts, events.filter("_lifted IS NOT NULL"), "_lifted", order
    )
    columns = [*WINDOW_BOUND_COLS, order, "n", "is_update"]
    initial_results = closed_windows.withColumn("is_update", lit(False))
    return initial_results.select(*columns).union(updates.select(*columns))


def evaluate_watermark_delays(
    df: DataFrame, time_col: str, order: str, size: int, delays: Sequence[int]
) -> DataFrame:
    """Count the rows that each candidate watermark delay would drop, in a single pass.

    Returns one row per ``delay_seconds``, with ``n_readings``, ``n_dropped`` and ``n_windows_hit``.
    """
    dropped_count_cols = {delay: f"_dropped_{i}" for i, delay in enumerate(delays)}
    per_window = (
        flag_late(df, time_col, order, size, delay=0)
        .groupBy("window_end")
        .agg(
            count("*").alias("n"),
            *[
                count_if(is_window_expired(delay)).alias(name)
                for delay, name in dropped_count_cols.items()
            ],
        )
    )
    delay_metrics = [
        struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("n")).alias("n_readings"),
            zeroifnull(F.sum(name)).alias("n_dropped"),
            count_if(col(name) > 0).alias("n_windows_hit"),
        )
        for delay, name in dropped_count_cols.items()
    ]
    return per_window.agg(array(*delay_metrics).alias("_outcomes")).select(
        inline("_outcomes")
    )


def with_window_close_order(
    windows: DataFrame, watermark_updates: DataFrame, watermark_col: str, order: str
) -> DataFrame:
    """Return the closed windows, each with the ``order`` of the first watermark update to reach its end."""
    window_rows = windows.withColumn("_depth", -col("window_end"))
    watermark_rows = watermark_updates.select(
        (-col(watermark_col)).alias("_depth"), col(order).alias("_at")
    )
    descending_scan = PrefixScan(
        None, ["_depth", "window_end"], so_far={order: M.min_measure("_at")}
    )
    scanned = descending_scan.apply(
        window_rows.unionByName(watermark_rows, allowMissingColumns=True)
    )
    return scanned.dropna(subset=["window_end", order])
