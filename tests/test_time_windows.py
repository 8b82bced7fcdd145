import random
import statistics
from functools import partial, reduce

import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    session_window,
    struct,
    transform,
    unix_seconds,
)

from gaugeline.functions import measures as M
from gaugeline.operators import sessions, time_windows
from gaugeline.operators.folds import STATES_COLUMN, Fold, Reduction, fold_groups
from gaugeline.operators.levels import array_median, exact_median
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.operators.window_functions import (
    Accumulator,
    window_aggregate,
    window_apply,
    window_apply_arrays,
    window_apply_pandas,
    window_fold,
    window_reduce,
)
from gaugeline.sources.tables import SCHEMAS
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, to_tuples
from tests.made_up import at, make_shuffled_df

ROWS = by_hand.filter_finite(made_up.readings(400, start=-100))


def _append(text, more):
    return concat(text, more)


@pytest.fixture
def readings(spark):
    return make_shuffled_df(spark, ROWS, SCHEMAS["readings"])


@pytest.mark.parametrize(
    "shape", [(20, 20, 0), (10, 10, 2), (10, 2, 0), (6, 4, 1), (2, 1, 0)]
)
def test_time_window_aggregates_match_reference(readings, shape):
    measures = {"n": M.count(), "top": M.max_measure("temperature")}
    result = time_windows.aggregate_time_windows(
        readings, "sensor_id", "arrival_time", TimeWindows(*shape), measures
    )
    windows = by_hand.group_by_arrival_window(ROWS, *shape)
    assert_same_rows(
        result,
        [
            (*window, len(rows), max(row[3] for row in rows))
            for window, rows in windows.items()
        ],
    )


def test_row_is_assigned_to_every_overlapping_window(spark):
    exploded_df = time_windows.explode_sliding_windows(
        make_shuffled_df(spark, [(199,), (None,)], "ts BIGINT"), "ts", 10, 2
    )
    assert_same_rows(
        exploded_df, [(199, start, start + 10) for start in (190, 192, 194, 196, 198)]
    )


def test_negative_max_is_clamped_to_zero_only_with_initial_value(spark):
    df = make_shuffled_df(
        spark, [(1, "s", 9, -5.0, at(1)), (2, "s", 7, -3.0, at(2))], SCHEMAS["readings"]
    )
    args = df, "sensor_id", "arrival_time", ["ts", "temperature"], 20
    assert to_tuples(time_windows.tumbling_max(*args)) == [("s", 0, 20, 9, -3.0)]
    assert to_tuples(time_windows.sliding_summary(*args, 20)) == [
        ("s", 0, 20, 9, 0.0, 20_000, "s#(s)")
    ]


def test_offset_windows_concatenate_strings_in_order(readings, any_layout):
    result = time_windows.offset_tumbling_concat(
        readings, "arrival_time", "seq", "sensor_id", "ts", 200, 2
    )
    windows = by_hand.group_by(
        ROWS, lambda row: int((row[4].timestamp() - 2) // 200) * 200 + 2
    )
    expected = [
        (start, start + 200, "".join(row[1] for row in rows), rows[-1][0], rows[-1][2])
        for start, rows in windows.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("shape", [(0, None), (5, 0), (5, 6)])
def test_rejects_invalid_window_size_or_slide(shape):
    with pytest.raises(ValueError, match="size must be positive"):
        TimeWindows(*shape)


@pytest.mark.parametrize("gaps_per_block", [1, 4, 4096])
def test_sessions_merge_across_time_buckets_and_blocks(
    spark, monkeypatch, gaps_per_block
):
    monkeypatch.setattr(sessions, "GAPS_PER_BLOCK", gaps_per_block)
    rng = random.Random(3)
    timestamps = {
        key: [rng.randrange(-900, 900) for _ in range(n)]
        for key, n in [("a", 600), ("b", 200), (None, 50)]
    }
    timestamps["edge"] = [100, 110, 121]
    df = make_shuffled_df(
        spark,
        [(key, ts) for key in timestamps for ts in timestamps[key]],
        "key STRING, ts BIGINT",
    )
    expected = [
        (key, session[0], session[-1] + 10, len(session))
        for key in timestamps
        for session in by_hand.sessions(timestamps[key], 10)
    ]
    assert_same_rows(
        sessions.session_summary(df, "key", "ts", 10, {"n": M.count()}), expected
    )


def test_timestamp_sessions_match_native_session_window(readings):
    expected_df = readings.groupBy(
        "sensor_id", session_window("arrival_time", "2 seconds")
    ).count()
    result = sessions.session_summary(
        readings, "sensor_id", "arrival_time", 2, {"n": M.count()}
    )
    assert_same_rows(
        result, expected_df.select("sensor_id", "session_window.*", "count")
    )


def test_fold_requires_neither_commutativity_nor_merge_function(
    readings, any_layout, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def combine(acc, value):
        return value - acc * 0.9

    result = window_reduce(
        readings,
        "sensor_id",
        "arrival_time",
        TimeWindows(60, 30),
        "seq",
        "temperature",
        combine,
    )
    windows = by_hand.group_by_arrival_window(ROWS, 60, 30)
    assert max(map(len, windows.values())) > 16
    assert_same_rows(
        result,
        [
            (*key, reduce(combine, [row[3] for row in rows]))
            for key, rows in windows.items()
        ],
    )


@pytest.mark.parametrize("n_rows", [3, 300_000])
def test_fold_overflow_is_consistent_across_input_sizes(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id AS seq", "0 AS ts", "if(id < 2, 1.7e308D, 20D) AS value"
    )
    result = window_reduce(
        df,
        None,
        "ts",
        TimeWindows(20),
        "seq",
        "value",
        lambda acc, value: (acc + value) / 2,
    )
    assert to_tuples(result) == [(0, 20, made_up.INF)]


def test_fold_resumes_from_null_and_nested_states(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    collect_fold = Fold(
        ([],),
        lambda state, value: ([*state[0], value],),
        tuple,
        "seen ARRAY<INT>",
        "seen ARRAY<INT>",
    )
    args = (
        "key",
        "seq",
        "value",
        [Reduction(lambda first, _: first, "first INT"), collect_fold],
    )
    schema = "key STRING, seq INT, value INT"
    state_df = fold_groups(
        make_shuffled_df(spark, [(None, 1, None), ("a", 2, 5), ("b", 3, 6)], schema),
        *args,
    )
    next_batch_df = make_shuffled_df(
        spark, [(None, 4, 7), ("a", 5, 8), ("a", 5, 8), ("", 6, 9)], schema
    )
    expected = [
        (None, None, [None, 7]),
        ("a", 5, [5, 8, 8]),
        ("b", 6, [6]),
        ("", 9, [9]),
    ]
    assert_same_rows(
        fold_groups(next_batch_df, *args, state_df).drop(STATES_COLUMN), expected
    )
    assert_same_rows(fold_groups(next_batch_df.limit(0), *args, state_df), state_df)


@pytest.mark.parametrize("kind", ["serial", "merged"])
def test_accumulator_processes_rows_in_order(readings, any_layout, kind):
    args = (
        readings,
        "sensor_id",
        "arrival_time",
        TimeWindows(40, 20),
        "seq",
        col("seq").cast("string"),
    )
    if kind == "merged":
        accumulator = Accumulator(
            lit(""), _append, lambda state: struct(state.alias("trail")), merge=_append
        )
        result = window_aggregate(*args, accumulator)
    else:
        result = window_fold(
            *args,
            [
                Fold(
                    ("",),
                    lambda state, seq: (state[0] + seq,),
                    tuple,
                    "s STRING",
                    "trail STRING",
                )
            ],
        )
    windows = by_hand.group_by_arrival_window(ROWS, 40, 20)
    assert_same_rows(
        result,
        [(*key, "".join(str(row[0]) for row in rows)) for key, rows in windows.items()],
    )


def test_window_apply_works_without_grouping_key(readings, any_layout):
    def compute_median(_, values):
        return array(struct(array_median(values).alias("median_temperature")))

    args = (readings, None, "arrival_time", TimeWindows(10, 5))
    schema = "median_temperature DOUBLE"
    windows = by_hand.group_by_arrival_window(
        [(row[0], None, *row[2:]) for row in ROWS], 10, 5
    )
    expected = [
        (*key[1:], statistics.median(row[3] for row in rows))
        for key, rows in windows.items()
    ]
    assert_same_rows(
        window_apply(*args, partial(exact_median, value="temperature"), schema),
        expected,
    )
    assert_same_rows(
        window_apply_arrays(*args, "temperature", compute_median, schema), expected
    )


def test_window_apply_arrays_passes_window_bounds_and_emits_multiple_rows(readings):
    def compute_remaining_seconds(window, arrival_times):
        return transform(
            arrival_times, lambda ts: struct((window["window_end"] - ts).alias("left"))
        )

    arrival_seconds = unix_seconds("arrival_time")
    result = window_apply_arrays(
        readings,
        "sensor_id",
        "arrival_time",
        TimeWindows(7),
        arrival_seconds,
        compute_remaining_seconds,
        "left INT",
    )
    windows = by_hand.group_by_arrival_window(ROWS, 7, 7)
    expected = [
        (*key, key[2] - int(row[4].timestamp() // 1))
        for key, rows in windows.items()
        for row in rows
    ]
    assert_same_rows(result, expected)


def test_window_apply_pandas_applies_function_per_window(readings):
    def count_rows(window, pdf):
        return pd.DataFrame([(*window, len(pdf))])

    schema = "sensor_id STRING, window_start BIGINT, window_end BIGINT, n BIGINT"
    result = window_apply_pandas(
        readings, "sensor_id", "arrival_time", TimeWindows(200, 100), count_rows, schema
    )
    assert_same_rows(
        result,
        [
            (*key, len(rows))
            for key, rows in by_hand.group_by_arrival_window(ROWS, 200, 100).items()
        ],
    )
