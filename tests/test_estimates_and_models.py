"""Check results with no exact SQL equivalent against brute-force references and error bounds."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations, pairwise

import pytest

from gaugeline.operators import regimes
from gaugeline.operators.forecasting import fit_next_value
from gaugeline.operators.levels import sigma_clipped_baseline, exact_median
from gaugeline.operators.sketches import (
    approx_distinct_per_window,
    approx_frequent_items,
)
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.queries import lateness, models, windows, words
from gaugeline.queries import sql_parts as sql
from tests import by_hand
from tests.comparing import assert_same_rows, to_tuples, run_sql
from tests.made_up import make_shuffled_df


@pytest.fixture(params=["stored_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def make_keyed_df(spark, values_by_key):
    rows = [
        (key, seq, float(x))
        for key, values in values_by_key.items()
        for seq, x in enumerate(values)
    ]
    return make_shuffled_df(spark, rows, "key STRING, seq BIGINT, x DOUBLE")


def test_active_sensor_estimates_are_close_to_exact_counts(spark, tables):
    windowed_sql = sql.arrival_windows(
        "(FROM readings WHERE sensor_id IS NOT NULL)", 20, 10
    )
    statement = f"SELECT window_start, window_end, count(*), count(DISTINCT sensor_id) FROM {windowed_sql} GROUP BY ALL"
    estimates = sorted(to_tuples(windows.approx_active_sensors(spark, tables)))
    for estimate, exact in zip(
        estimates, sorted(run_sql(statement, tables)[1]), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] >= 1 and abs(estimate[3] - exact[3]) <= 0.05 * exact[3] + 2


def test_distinct_estimates_stay_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr("id", "id % 4 AS second")
    for _, _, n, estimate in to_tuples(
        approx_distinct_per_window(df, "second", TimeWindows(2, 1), "id", "ids")
    ):
        assert estimate == pytest.approx(n, rel=0.03)


def test_delay_quantiles_are_within_rank_tolerance(spark, tables):
    delay_sql = "floor(epoch_us(arrival_time) / 1000)::BIGINT - ts * 1000"
    windowed_sql = sql.arrival_windows(sql.VALID_TS_READINGS, 60, 60)
    statement = f"SELECT window_start, list_sort(list({delay_sql})) FROM {windowed_sql} GROUP BY 1"
    delays_by_minute = dict(run_sql(statement, tables)[1])
    for minute, n, *estimates in to_tuples(
        lateness.approx_delay_quantiles(spark, tables)
    ):
        delays = delays_by_minute.pop(minute)
        tolerance = 0.005 * n + 1
        assert n == len(delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in delays
            assert (
                bisect_left(delays, estimate) + 1 - tolerance
                <= quantile * n
                <= bisect_right(delays, estimate) + tolerance
            )
    assert not delays_by_minute


def assert_finds_frequent(estimates, counts: Counter, min_support: float):
    estimates = dict(to_tuples(estimates))
    min_count = min_support * counts.total()
    assert {value for value, n in counts.items() if n >= min_count} <= set(estimates)
    for value, estimate in estimates.items():
        assert (
            counts[value] >= min_count / 2
            and abs(estimate - counts[value]) <= min_count / 4
        )


def test_finds_all_frequent_words(spark, tables):
    counts = Counter(dict(run_sql(words.BATCH_WORD_COUNT_SQL, tables)[1]))
    assert_finds_frequent(words.approx_frequent_words(spark, tables), counts, 0.002)


def test_finds_frequent_items_when_cardinality_exceeds_sketch_size(spark):
    rng = random.Random(5)
    values = [int(rng.paretovariate(0.08)) % 10**9 for _ in range(100_000)]
    estimates = approx_frequent_items(
        make_shuffled_df(spark, zip(values), "x BIGINT"), "x", share=0.02
    )
    assert_finds_frequent(estimates, Counter(values), 0.02)


def test_medians_are_exact(spark, any_layout):
    rng = random.Random(6)
    values = {
        str(n): [rng.randrange(9) for _ in range(n)] for n in (1, 2, 3, 4, 10, 11)
    }
    values[None] = [rng.random() for _ in range(300)]
    expected = [
        (key, len(numbers), float(statistics.median(numbers)))
        for key, numbers in values.items()
    ]
    assert_same_rows(exact_median(make_keyed_df(spark, values), "key", "x"), expected)


def test_sigma_clipping_iterates_until_convergence_or_max_passes(spark, any_layout):
    rng = random.Random(7)
    values = {
        "single": [5.0],
        "stuck": [0.1] * 30,
        "spiky": [rng.gauss(20, 1) for _ in range(50)] + [90, -999],
        "endless": [0.0] * 40 + [10.0**power for power in range(12)],
    }
    expected = []
    for key, inliers in values.items():
        for _ in range(3):
            mean, stddev = statistics.fmean(inliers), statistics.pstdev(inliers)
            inliers = [x for x in inliers if abs(x - mean) <= 3 * stddev + 1e-6]
        expected.append(
            (
                key,
                len(inliers),
                len(values[key]) - len(inliers),
                statistics.fmean(inliers),
                statistics.pstdev(inliers),
            )
        )
    assert_same_rows(
        sigma_clipped_baseline(make_keyed_df(spark, values), "key", "x", max_passes=3),
        expected,
    )


def test_autoregressive_model_matches_known_coefficients_and_holdout_error(
    spark, any_layout
):
    rng, noisy = random.Random(8), [20.0]
    for _ in range(2000):
        noisy.append(4 + 0.8 * noisy[-1] + rng.gauss(0, 0.5))
    noisy[1000] = 500.0
    df = make_keyed_df(spark, {"noisy": noisy, "stuck": [3] * 50, "short": range(13)})
    (model,) = fit_next_value(df, "key", "x", "seq").collect()
    assert (model.key, model.n_train, model.n_test) == ("noisy", 1598, 400)
    assert model.slope == pytest.approx(
        0.8, abs=0.05
    ) and model.intercept == pytest.approx(4, abs=1)
    assert model.test_error == pytest.approx(0.4, abs=0.05)


def squared_error(groups) -> float:
    return sum(statistics.pvariance(group) * len(group) for group in groups)


def validate_and_group(rows) -> list[list[float]]:
    """Validate ``(value, group_no, centre)`` cluster assignments and return each cluster's values."""
    groups = sorted(by_hand.group_by(rows, lambda row: row[1:]).items())
    values = [[row[0] for row in members] for _, members in groups]
    assert [group_no for (group_no, _), _ in groups] == list(range(1, len(groups) + 1))
    assert [centroid for (_, centroid), _ in groups] == pytest.approx(
        list(map(statistics.fmean, values))
    )
    assert all(max(lower) < min(upper) for lower, upper in pairwise(values))
    assert len(groups) == min(5, len({row[0] for row in rows}))
    return values


@pytest.mark.parametrize("outliers", [[], [-999.0, 16777215.0], [1e9, 1e30, -1e100]])
def test_clustering_is_near_optimal_with_extreme_outliers(spark, monkeypatch, outliers):
    monkeypatch.setattr(regimes, "FIRST_GRID_CELLS", 16)
    rng = random.Random(9)
    values = sorted(
        [rng.gauss(rng.choice([-20, 4, 21]), 2) for _ in range(16)] + outliers
    )
    splits = (
        pairwise([0, *cuts, len(values)])
        for cuts in combinations(range(1, len(values)), 4)
    )
    min_error = min(
        squared_error(values[start:end] for start, end in split) for split in splits
    )
    clustered = regimes.cluster_by_value(
        make_shuffled_df(spark, zip(values), "x DOUBLE"), "x", 5
    )
    assert squared_error(validate_and_group(to_tuples(clustered))) <= 1.12 * min_error


@pytest.mark.parametrize("values", [[], [3.0, 3.0], [-0.0, 0.0, 1e-9, 7.0, 7.0]])
def test_low_cardinality_input_gets_one_cluster_per_value(spark, values):
    clustered = to_tuples(
        regimes.cluster_by_value(
            make_shuffled_df(spark, zip(values), "x DOUBLE"), "x", 5
        )
    )
    assert (
        len(clustered) == len(values)
        and squared_error(validate_and_group(clustered)) == 0
    )


def least_squared_error(values: list[float], groups: int) -> float:
    ordered = sorted(values)
    min_errors = [0.0] + [math.inf] * len(ordered)
    for _ in range(groups):
        next_errors = list(min_errors)
        for start in range(len(ordered)):
            total = sum_squares = 0.0
            for n, value in enumerate(ordered[start:], 1):
                total = total + value - ordered[start]
                sum_squares = sum_squares + (value - ordered[start]) ** 2
                next_errors[start + n] = min(
                    next_errors[start + n],
                    min_errors[start] + sum_squares - total**2 / n,
                )
        min_errors = next_errors
    return min_errors[-1]


def test_sensors_are_clustered_by_median(spark, tables):
    clustered = to_tuples(models.sensor_regime_groups(spark, tables))
    medians = run_sql(
        f"SELECT sensor_id, median(temperature) FROM {sql.FINITE_READINGS} GROUP BY 1",
        tables,
    )[1]
    assert_same_rows([row[:2] for row in clustered], medians)
    error = squared_error(validate_and_group([row[1:] for row in clustered]))
    assert (
        error
        <= 1.12 * least_squared_error([row[1] for row in clustered], groups=5) + 1e-6
    )
