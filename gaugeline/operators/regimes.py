"""One-dimensional k-means clustering with a verified approximation bound.

Spark aggregates the values into histogram bins, and dynamic programming finds the optimal clustering
of the bins. The bins are refined until the binning error is provably negligible. At that point the
number of bins is at most on the order of the cube root of the row count.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, rint, var_pop, when

FIRST_GRID_CELLS = 1024

# Let W be the within-bin squared error and C the optimal error of clustering the bin means. The
# result has error W + C, and no clustering has less than (sqrt(C) - sqrt(W)) ** 2. At this ratio of
# W to C, the error is within a factor of 1.11 of that lower bound.
CELL_ERROR_RATIO = 1 / 400


def cluster_by_value(df: DataFrame, value: str, groups: int) -> DataFrame:
    """Add the cluster number ``group_no`` (from 1, by ascending value) and the cluster mean ``centre``.

    Produces ``groups`` non-overlapping clusters, or one per distinct value if there are fewer.
    Values must be finite. ``df`` is scanned several times, so it should be persisted.
    """
    value_col = col(value)
    min_value, max_value = df.agg(F.min(value_col), F.max(value_col)).first()
    cluster_id = lit(1)
    centroid = value_col.cast("double")
    if min_value != max_value:
        clusters = _find_optimal_clusters(
            df, value, groups, max_value / 2 - min_value / 2
        )
        centroid = lit(clusters[0][1])
        for i, (lower_bound, mean) in enumerate(clusters[1:], start=2):
            cluster_id = when(value_col >= lower_bound, i).otherwise(cluster_id)
            centroid = when(value_col >= lower_bound, mean).otherwise(centroid)
    return df.withColumns({"group_no": cluster_id, "centre": centroid})


def _find_optimal_clusters(
    df: DataFrame, value: str, groups: int, half_span: float
) -> list[tuple[float, float]]:
    """Return the minimum value and the mean of each cluster."""
    bin_width = half_span / (FIRST_GRID_CELLS // 2)
    while True:
        mins, maxs, weights, means, variances = _compute_bin_stats(df, value, bin_width)
        starts, error = _find_optimal_splits(means, weights, min(groups, len(means)))
        max_span = (maxs - mins).max()
        next_width = max_span / max(FIRST_GRID_CELLS // len(means), 2)
        if (
            not 0 < next_width < bin_width
            or weights @ variances < CELL_ERROR_RATIO * error
        ):
            break
        bin_width = next_width
    return [
        (
            float(mins[start]),
            float(np.average(means[start:end], weights=weights[start:end])),
        )
        for start, end in zip(starts, [*starts[1:], len(means)])
    ]


def _compute_bin_stats(df: DataFrame, value: str, bin_width: float) -> np.ndarray:
    """Return the minimum, maximum, count, mean and variance of the non-empty bins, in ascending order."""
    stats = [agg_func(value) for agg_func in (F.min, F.max, count, avg, var_pop)]
    bins = df.groupBy(rint(col(value) / float(bin_width)).alias("_cell")).agg(*stats)
    return np.array(sorted(bins.drop("_cell").collect()), dtype=float).T


def _find_optimal_splits(
    points: np.ndarray, weights: np.ndarray, groups: int
) -> tuple[list[int], float]:
    """Return the start index of each cluster of sorted points, and the minimum weighted squared error."""
    n = len(points)
    min_error = np.full((groups + 1, n + 1), np.inf)
    min_error[0, 0] = 0.0
    last_start = np.zeros((groups + 1, n + 1), dtype=int)
    for end in range(1, n + 1):
        # Measure distances from the cluster's last point so that a distant outlier causes no precision loss.
        distance = (points[:end] - points[end - 1])[::-1]
        weight = weights[:end][::-1]
        with np.errstate(over="ignore", invalid="ignore"):
            moment = np.cumsum(weight * distance)
            error = np.cumsum(weight * distance**2) - moment**2 / np.cumsum(weight)
        error = np.fmin(np.abs(error[::-1]), np.finfo(float).max / (groups + 1))
        total_errors = min_error[:-1, :end] + error
        last_start[1:, end], min_error[1:, end] = total_errors.argmin(
            axis=1
        ), total_errors.min(axis=1)
    starts = [n]
    for cluster in range(groups, 0, -1):
        starts.insert(0, int(last_start[cluster, starts[0]]))
    return starts[:-1], float(min_error[groups, n])
