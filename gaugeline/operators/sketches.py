"""Approximate aggregates using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from gaugeline.functions.columns import ColumnOrName
from gaugeline.operators.time_windows import WINDOW_BOUND_COLS, PANE, Panes, TimeWindows
from gaugeline.plans.sizing import shuffle_partitions


def approx_distinct_per_window(
    df: DataFrame,
    time: str,
    windows: TimeWindows,
    value: str,
    name: str,
    precision: int = 14,
) -> DataFrame:
    """Return the exact non-null count ``n`` and the approximate distinct count for each window.

    The standard error is ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(value), precision).alias("_sketch")
    panes = Panes(windows, key=None)
    pane_df = panes.with_pane(df.filter(col(value).isNotNull()), time)
    partial_agg_df = pane_df.groupBy(PANE).agg(count("*").alias("n"), sketch)
    distinct_count = hll_sketch_estimate(hll_union_agg("_sketch"))
    return panes.combine(
        partial_agg_df, [F.sum("n").alias("n"), distinct_count.alias(name)]
    )


def approx_quantiles_per_window(
    df: DataFrame,
    time: str,
    windows: TimeWindows,
    value: ColumnOrName,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact non-null count ``n`` and one column per named quantile for each window.

    Each estimate is a value from the window, within ``rank_error * n`` of the target rank.
    """
    estimates = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped = windows.assign(df, time).groupBy(*WINDOW_BOUND_COLS)
    summary_df = grouped.agg(count(value).alias("n"), estimates.alias("_estimates"))
    quantile_cols = [
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select(*WINDOW_BOUND_COLS, "n", *quantile_cols)


def approx_frequent_items(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return all values with a relative frequency of at least ``share``, and none below ``share / 2``.

    The error in ``n_estimate`` is less than ``share / 4`` of the row count. Each task builds one
    frequent-items sketch, and the sketches are merged in two stages.
    """
    max_items_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    merge_bucket = pmod(
        spark_partition_id(), lit(min(shuffle_partitions(df.sparkSession), 256))
    )
    sketch = call_function(
        "approx_top_k_accumulate", col(column), lit(max_items_tracked)
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items_tracked}), {top_k}) AS _top"
    return (
        df.withColumn("_merger", merge_bucket)
        .groupBy("_merger")
        .agg(sketch.alias("_sketch"), count("*").alias("_rows"))
        .groupBy(lit("no input gives no group"))
        .agg(expr(top_k_expr), F.sum("_rows").alias("_rows"))
        .select("_rows", inline("_top").alias(column, "n_estimate"))
        .filter(col("n_estimate") >= col("_rows") * (0.75 * share))
        .drop("_rows")
    )
