"""Robust per-key statistics: exact medians and sigma-clipped baselines.

Values must be finite. Multi-pass algorithms first aggregate the input into value counts, which
greatly reduces the size of sensor data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.operators.scan import PrefixScan
from gaugeline.plans.lookups import join_lookup, split_oversized_groups
from gaugeline.plans.sizing import (
    materialize,
    reusable,
    shuffle_by,
    required_task_count,
)
from gaugeline.plans.sorting import ordered_window


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    n = F.size(values)
    return sorted_values[shiftright(n - 1, 1)] / 2 + sorted_values[shiftright(n, 1)] / 2


def exact_median(df: DataFrame, key: ColumnNames, value: str) -> DataFrame:
    """Compute ``n`` and the exact ``median_<value>`` per key by ranking. Null values are ignored.

    Values are shuffled once and ranked within each partition. Only keys with more than
    ``spark.gaugeline.maxGroupRows`` values are ranked across tasks, which takes several shuffles.
    """
    keys = as_name_list(key)
    non_null_df = df.filter(col(value).isNotNull()).select(*keys, value)
    small_groups, oversized_groups = split_oversized_groups(non_null_df, keys)
    medians = _partition_local_median(
        shuffle_by(small_groups, keys, required_task_count(non_null_df)), keys, value
    )
    return (
        medians
        if oversized_groups is None
        else medians.unionByName(_distributed_median(oversized_groups, keys, value))
    )


def sigma_clipped_baseline(
    df: DataFrame,
    key: ColumnNames,
    value: str,
    n_sigma: float = 3.0,
    tolerance: float = 1e-6,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each key's sigma-clipped mean (``baseline``) and population standard deviation (``deviation``).

    Each pass permanently discards values more than ``n_sigma`` standard deviations plus
    ``tolerance`` from the mean of the remaining values. ``n_kept`` and ``n_discarded`` are the
    resulting row counts. Keys whose distinct values fit in an array run all passes in one
    expression; larger keys take one distributed job per pass.
    """
    keys = as_name_list(key)
    counts = reusable(_value_counts(df, keys, value)).withColumn(
        "_value", col(value).cast("double")
    )

    def is_inlier(x: Column, stats: Column) -> Column:
        return F.abs(x - stats["mean"]) <= sqrt(stats["variance"]) * n_sigma + tolerance

    small_groups, oversized_groups = split_oversized_groups(counts, keys)
    results = _sigma_clip_arrays(small_groups, keys, is_inlier, max_passes)
    if oversized_groups is not None:
        results = results.unionByName(
            _sigma_clip_distributed(oversized_groups, keys, is_inlier, max_passes)
        )
    return results.selectExpr(
        *keys,
        "_stats.n AS n_kept",
        "_all - _stats.n AS n_discarded",
        "_stats.mean AS baseline",
        "sqrt(_stats.variance) AS deviation",
    )


def _value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    non_null_df = df.filter(col(value).isNotNull())
    return non_null_df.groupBy(*keys, value).agg(count("*").alias("_copies"))


def _partition_local_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, matching the groupBy in _value_counts.
    rows, value_window = ordered_window(
        df.withColumn(value, col(value) + 0), keys, value
    )
    ranked = rows.select(
        *keys,
        value,
        row_number().over(value_window).alias("_rank"),
        lead(value).over(value_window).alias("_next"),
        count("*")
        .over(
            value_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("n"),
    )
    upper_median = when(col("n") % 2 == 0, col("_next")).otherwise(col(value))
    median = col(value) / 2 + upper_median / 2
    return ranked.filter("_rank = (n + 1) div 2").select(
        *keys, "n", median.alias(f"median_{value}")
    )


def _distributed_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    counts = materialize(_value_counts(df, keys, value))
    ranked = PrefixScan(keys, value, so_far={"_through": M.total("_copies")}).apply(
        counts
    )
    ranked = join_lookup(
        ranked, counts.groupBy(*keys).agg(F.sum("_copies").alias("n")), keys
    )
    middle_rows = ranked.filter("2 * (_through - _copies) <= n AND n <= 2 * _through")
    median = F.min(value) / 2 + F.max(value) / 2
    return middle_rows.groupBy(*keys, "n").agg(median.alias(f"median_{value}"))


def _sigma_clip_arrays(
    counts: DataFrame, keys: list[str], is_inlier, max_passes: int
) -> DataFrame:
    def build_state(inliers: Column, converged: Column) -> Column:
        stats = _weighted_array_stats(inliers)
        return struct(
            inliers.alias("kept"), stats.alias("stats"), converged.alias("settled")
        )

    def clip_once(state: Column, _: Column) -> Column:
        filtered = F.filter(
            state["kept"], lambda entry: is_inlier(entry["_value"], state["stats"])
        )
        previous_size = F.size(state["kept"])
        next_state = _bind(
            filtered,
            lambda inliers: build_state(inliers, F.size(inliers) == previous_size),
        )
        return when(state["settled"], state).otherwise(next_state)

    entries = collect_list(struct("_value", "_copies")).alias("_entries")
    initial_state = build_state(col("_entries"), lit(False))
    final_state = aggregate(array_repeat(lit(0), max_passes), initial_state, clip_once)
    grouped = counts.groupBy(*keys).agg(entries, F.sum("_copies").alias("_all"))
    return grouped.select(*keys, "_all", final_state["stats"].alias("_stats"))


def _weighted_array_stats(entries: Column) -> Column:
    def weighted_sum(func) -> Column:
        return aggregate(
            entries,
            lit(0.0),
            lambda acc, entry: acc + entry["_copies"] * func(entry["_value"]),
        )

    def build_stats(n: Column, mean: Column) -> Column:
        variance = weighted_sum(lambda x: F.pow(x - mean, 2)) / n
        return struct(
            n.cast("bigint").alias("n"), mean.alias("mean"), variance.alias("variance")
        )

    def compute_stats(n: Column) -> Column:
        return _bind(weighted_sum(lambda x: x) / n, lambda mean: build_stats(n, mean))

    return _bind(weighted_sum(lambda _: 1), compute_stats)


def _bind(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def _sigma_clip_distributed(
    counts: DataFrame, keys: list[str], is_inlier, max_passes: int
) -> DataFrame:
    def compute_stats(df: DataFrame) -> DataFrame:
        means = df.groupBy(*keys).agg(
            expr("sum(_value * _copies) / sum(_copies) AS mean")
        )
        variance = "sum(pow(_value - mean, 2) * _copies) / sum(_copies) AS variance"
        stats = expr(
            f"struct(sum(_copies) AS n, max(mean) AS mean, {variance}) AS _stats"
        )
        return materialize(join_lookup(df, means, keys).groupBy(*keys).agg(stats))

    inliers = all_counts = materialize(counts)
    stats, size = compute_stats(inliers), inliers.count()
    for _ in range(max_passes):
        filtered = join_lookup(inliers, stats, keys).filter(
            is_inlier(col("_value"), col("_stats"))
        )
        inliers = materialize(filtered.drop("_stats"))
        size, previous_size = inliers.count(), size
        if size == previous_size:
            break
        stats = compute_stats(inliers)
    return join_lookup(
        stats, all_counts.groupBy(*keys).agg(F.sum("_copies").alias("_all")), keys
    )
