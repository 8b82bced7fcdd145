import random

import pytest

from gaugeline.operators import lateness, watermarks
from tests import by_hand, made_up
from tests.comparing import assert_same_rows
from tests.made_up import at, make_shuffled_df

SCHEMA = "seq BIGINT, partition_id BIGINT, ts BIGINT"
ROWS = [
    (seq, random.Random(seq).randrange(3 if index > 60 else 2), ts)
    for index, (seq, _, ts, _, _) in enumerate(by_hand.timed(made_up.readings(400)))
]


def in_order(spark, *timestamps):
    return make_shuffled_df(
        spark, [(seq, seq % 2, ts) for seq, ts in enumerate(timestamps)], SCHEMA
    )


def test_row_is_late_only_after_its_window_closes(spark):
    args = in_order(spark, 199, 212, 198, 197, 201), "ts", "seq", 5, 10
    assert_same_rows(
        lateness.filter_late_records(*args).select("ts", "watermark"),
        [(198, 202), (197, 202)],
    )
    assert_same_rows(lateness.drop_late(*args).select("ts"), [(199,), (212,), (201,)])
    assert lateness.filter_late_records(*args, lateness=5).isEmpty()
    assert_same_rows(
        lateness.event_time_counts(*args),
        [(195, 200, 1, 2), (200, 205, 1, 0), (210, 215, 1, 0)],
    )


@pytest.mark.parametrize("seen", [0, 150])
def test_watermark_tracks_max_previous_event_time(spark, any_layout, seen):
    previous_df = make_shuffled_df(spark, ROWS[:seen], SCHEMA) if seen else None
    result = watermarks.bounded_watermark(
        make_shuffled_df(spark, ROWS[seen:], SCHEMA), "ts", "seq", 10, previous_df
    )
    watermark_by_seq = by_hand.compute_watermarks(
        [(seq, 0, ts) for seq, _, ts in ROWS], 10
    )
    assert_same_rows(result, [(*row, watermark_by_seq[row[0]]) for row in ROWS[seen:]])


@pytest.mark.parametrize("seen", [0, 30, 150])
def test_slowest_partition_determines_watermark(spark, any_layout, seen):
    df = make_shuffled_df(spark, ROWS[seen:], SCHEMA)
    previous_df = make_shuffled_df(spark, ROWS[:seen], SCHEMA) if seen else None
    result = watermarks.min_partition_watermark(
        df, "partition_id", 3, "ts", "seq", 10, previous_df
    )
    watermark_by_seq = by_hand.compute_watermarks(ROWS, 10, partitions=3)
    assert_same_rows(result, [(*row, watermark_by_seq[row[0]]) for row in ROWS[seen:]])


def test_empty_partition_blocks_watermark_and_extra_partition_raises(spark):
    df = in_order(spark, 100, 200, 300)
    result = watermarks.min_partition_watermark(df, "partition_id", 3, "ts", "seq", 10)
    assert result.filter("watermark IS NOT NULL").isEmpty()
    with pytest.raises(ValueError, match="expected 1 partitions, but 2"):
        watermarks.min_partition_watermark(df, "partition_id", 1, "ts", "seq", 10)


def test_partition_progress_flags_straggler(spark):
    progress = watermarks.partition_progress(
        in_order(spark, 199, 209, 230, 210), "partition_id", "ts", 10
    )
    assert_same_rows(progress, [(0, 220, 200, 0, False), (1, 200, 200, 20, True)])


@pytest.mark.parametrize("settings", [(5, 10, 5), (3, 0, 20)])
def test_windows_emit_on_close_and_on_each_late_update(spark, any_layout, settings):
    expected = by_hand.emitted_counts([(seq, ts) for seq, _, ts in ROWS], *settings)
    assert {row[-1] for row in expected} == {False, True}
    assert_same_rows(
        lateness.counts_with_lateness(
            make_shuffled_df(spark, ROWS, SCHEMA), "ts", "seq", *settings
        ),
        expected,
    )


def test_delay_sweep_returns_one_row_per_delay_even_for_empty_input(spark):
    sweep = lateness.evaluate_watermark_delays(
        in_order(spark, 199, 212, 198, 197, 201), "ts", "seq", 5, [0, 10, 13]
    )
    assert_same_rows(sweep, [(0, 5, 3, 2), (10, 5, 2, 1), (13, 5, 0, 0)])
    assert_same_rows(
        lateness.evaluate_watermark_delays(in_order(spark), "ts", "seq", 5, [0, 10]),
        [(0, 0, 0, 0), (10, 0, 0, 0)],
    )


@pytest.mark.parametrize("idle", [0, 3, 20])
def test_idle_partitions_are_detected_at_exact_row(spark, any_layout, idle):
    rng, clock, rows = random.Random(idle), -30.0, []
    for seq in range(1500):
        clock += rng.choices([0, 0.125, 0.5, idle, 45], [30, 90, 30, 1, 0.3])[0]
        partition = rng.choices([0, 1, 2, 3, None], [60, 20, 2, 0.7, 1])[0]
        lag = rng.choices([0, 1.25, idle, idle + 0.125], [20, 2, 2, 2])[0]
        values = seq - 40 * (partition or 0) - rng.randrange(9), clock - lag
        row = (
            seq,
            partition,
            *(None if rng.random() < 0.02 else value for value in values),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    progress = [
        (0, -5, -26.375),
        (1, -70, -26.5 - idle),
        (2, None, None),
        (3, -200, -27),
        (None, None, None),
    ]

    def make_arrival_df(rows, schema):
        return make_shuffled_df(
            spark,
            [(*row[:-1], None if row[-1] is None else at(row[-1])) for row in rows],
            schema,
        )

    df = make_arrival_df(rows, f"{SCHEMA}, arrival TIMESTAMP")
    progress_df = make_arrival_df(
        progress, "partition_id BIGINT, ts BIGINT, arrival TIMESTAMP"
    )
    result = watermarks.active_partition_watermarks(
        df, "partition_id", "ts", "arrival", "seq", idle, progress_df
    )
    assert_same_rows(result, by_hand.active_partition_levels(rows, idle, progress))
