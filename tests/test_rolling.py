from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from gaugeline.functions import measures as M
from gaugeline.functions.text import ordered_list
from gaugeline.operators import rolling
from gaugeline.operators.alerts import jump_alerts
from gaugeline.operators.count_windows import CountWindows
from gaugeline.operators.scan import PrefixScan
from gaugeline.sources.tables import READING_SCHEMA
from tests import by_hand, made_up
from tests.comparing import assert_same_rows
from tests.made_up import INF, NAN, make_shuffled_df

SCHEMA = f"seq BIGINT, {READING_SCHEMA}"
ROWS = [row[:4] for row in made_up.readings(400)]
COMPLETE_ROWS = by_hand.complete(ROWS)
ROWS_BY_SENSOR = by_hand.group_by(COMPLETE_ROWS, lambda row: row[1])


def sensor_row_prefixes():
    return (rows[: i + 1] for rows in ROWS_BY_SENSOR.values() for i in range(len(rows)))


def hottest(rows):
    return max(rows, key=lambda row: by_hand.nan_last_key(row[3]))


def test_rolling_sum_and_max_keep_other_columns_from_first_row(spark, any_layout):
    args = (
        make_shuffled_df(spark, COMPLETE_ROWS, SCHEMA),
        "sensor_id",
        "temperature",
        "seq",
    )
    sums = [
        (*rows[-1][:2], rows[0][2], sum(row[3] for row in rows))
        for rows in sensor_row_prefixes()
    ]
    assert_same_rows(rolling.rolling_sum(*args), sums)
    maxima = [
        (*rows[-1][:2], rows[0][2], hottest(rows)[3]) for rows in sensor_row_prefixes()
    ]
    assert_same_rows(rolling.rolling_max(*args), maxima)


def test_rolling_max_by_keeps_earliest_row_with_max_value(spark, any_layout):
    result = rolling.rolling_max_by(
        make_shuffled_df(spark, COMPLETE_ROWS, SCHEMA),
        "sensor_id",
        "temperature",
        "seq",
    )
    assert_same_rows(
        result, [(rows[-1][0], *hottest(rows)[1:]) for rows in sensor_row_prefixes()]
    )


@pytest.mark.parametrize("key", ["sensor_id", None])
def test_seeded_scan_resumes_from_previous_final_values(spark, any_layout, key):
    scan = PrefixScan(
        key,
        "seq",
        so_far={"n": M.count(), "first": M.earliest("ts")},
        before={"last": M.latest("ts")},
    )
    first, empty, second, third = (
        make_shuffled_df(spark, rows, SCHEMA)
        for rows in (ROWS[:90], [], ROWS[90:95], ROWS[95:])
    )
    seed = scan.final_values(second, scan.final_values(empty, scan.final_values(first)))
    expected = []
    for row in ROWS[95:]:
        preceding_rows = [
            other
            for other in ROWS
            if other[0] < row[0] and (key is None or other[1] == row[1])
        ]
        timestamps = [other[2] for other in preceding_rows if other[2] is not None]
        expected.append(
            (
                *row,
                len(preceding_rows) + 1,
                [*timestamps, row[2]][0],
                [None, *timestamps][-1],
            )
        )
    assert_same_rows(scan.apply(third, seed), expected)


@pytest.mark.parametrize(
    "order",
    ["struct(ts, seq)", f"lpad(seq + {2**41}, 20, '0')", "timestamp_micros(seq)"],
)
def test_order_column_accepts_any_orderable_type(spark, spread_out, order):
    df = make_shuffled_df(spark, COMPLETE_ROWS, SCHEMA).withColumn("place", expr(order))
    sorted_rows = sorted(
        COMPLETE_ROWS, key=lambda row: (row[2], row[0]) if "struct" in order else row[0]
    )
    numbered_df = rolling.running_count(df, None, "place").select("seq", "n")
    assert_same_rows(numbered_df, [(row[0], n) for n, row in enumerate(sorted_rows, 1)])


@pytest.mark.parametrize("copies", [2, 150])
def test_tied_rows_get_same_running_aggregates(spark, any_layout, copies):
    rows = [(None, i // copies, float(i % 7)) for i in range(300)] + [("b", 0, NAN)]
    measures = {"n": M.count(), "total": M.total("temperature")}
    expected = []
    for row in rows:
        frame_values = [
            other[2] for other in rows if other[0] == row[0] and other[1] <= row[1]
        ]
        expected.append((*row, len(frame_values), sum(frame_values)))
    assert_same_rows(
        rolling.rolling_with_ties(
            make_shuffled_df(spark, rows, READING_SCHEMA), "sensor_id", "ts", measures
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("temperatures", "alerting"),
    [
        ([20.0, 30.0, 40.5, 30.0, 30.0], [2, 3]),
        ([20.0, NAN, 50.0, 70.0], [3]),
        ([20.0, INF, INF, -INF], [1, 3]),
        ([20.0, None, 31.0], [2]),
    ],
)
def test_jump_must_strictly_exceed_threshold(spark, temperatures, alerting):
    df = make_shuffled_df(
        spark, [(seq, "s", 0, value) for seq, value in enumerate(temperatures)], SCHEMA
    )
    assert_same_rows(jump_alerts(df).select("seq"), [(seq,) for seq in alerting])


def test_jumps_are_detected_per_sensor(spark, any_layout):
    pairs = [pair for rows in ROWS_BY_SENSOR.values() for pair in pairwise(rows)]
    expected = [
        (*row, previous[3])
        for previous, row in pairs
        if abs(row[3] - previous[3]) > 2.5
    ]
    assert_same_rows(
        jump_alerts(make_shuffled_df(spark, COMPLETE_ROWS, SCHEMA), threshold=2.5),
        expected,
    )


@pytest.mark.parametrize(
    ("key", "size", "slide"),
    [("sensor_id", 5, 2), ("sensor_id", 2, 5), ("sensor_id", 1, 1), (None, 3, 3)],
)
def test_count_windows_fire_at_every_slide(spark, any_layout, key, size, slide):
    groups = by_hand.group_by(ROWS, lambda row: (row[1],) if key else ())
    expected = [
        (*group_key, end // slide, [row[0] for row in rows[max(end - size, 0) : end]])
        for group_key, rows in groups.items()
        for end in range(slide, len(rows) + 1, slide)
    ]
    windows = CountWindows(key, "seq", size, slide)
    assert_same_rows(
        windows.aggregate(
            make_shuffled_df(spark, ROWS, SCHEMA),
            {"members": ordered_list("seq", "seq")},
        ),
        expected,
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="at least 1"):
        CountWindows("key", "seq", 0, 1)
    with pytest.raises(ValueError, match="take an order"):
        M.latest("ts").of_group()
    with pytest.raises(TypeError, match="streaming.ordered"):
        rolling.running_count(spark.readStream.format("rate").load(), None, "value")
