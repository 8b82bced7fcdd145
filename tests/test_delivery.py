import random
from itertools import pairwise

from gaugeline.operators import delivery
from gaugeline.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.made_up import LONG_MAX, at, make_shuffled_df


def make_log_df(spark, offsets_by_partition):
    rows = [
        (
            seq * 100 + partition,
            "t",
            partition,
            offset,
            None if seq == 1 else b"%d" % seq,
            at(0),
        )
        for partition, offsets in offsets_by_partition.items()
        for seq, offset in enumerate(offsets)
    ]
    return make_shuffled_df(spark, rows, SCHEMAS["topic_records"])


def test_deduplication_keeps_first_delivery_even_with_null_payload(spark):
    records = delivery.drop_redelivered(make_log_df(spark, {0: [0, 1, 1, 4]}))
    assert_same_rows(
        records.select("log_offset", "payload", "deliveries"),
        [(0, b"0", 1), (1, None, 2), (4, b"3", 1)],
    )


def test_offset_gaps_and_delivery_audit_match_input_offsets(spark, any_layout):
    rng = random.Random(4)
    offsets_by_partition = {
        0: [0, 1, 1, 4],
        1: [rng.randrange(-200, 200) for _ in range(500)],
        2: [*range(60, 200), 255, 256, 320, 10**12],
        3: [LONG_MAX, LONG_MAX - 2],
    }
    log = make_log_df(spark, offsets_by_partition)
    gaps = [
        ("t", partition, low + 1, high - 1, high - low - 1)
        for partition, offsets in offsets_by_partition.items()
        for low, high in pairwise(sorted(offsets))
        if high - low > 1
    ]
    assert_same_rows(delivery.find_offset_gaps(log), gaps)
    audit = [
        (
            "t",
            partition,
            len(offsets),
            len(set(offsets)),
            len(offsets) - len(set(offsets)),
            min(offsets),
            max(offsets),
        )
        + (
            sum(gap[4] for gap in gaps if gap[1] == partition),
            sum(b <= a for a, b in pairwise(offsets)),
        )
        for partition, offsets in offsets_by_partition.items()
    ]
    assert_same_rows(delivery.delivery_audit(log), audit)


def test_stored_offsets_are_flagged_as_redelivered(spark, any_layout):
    stored_runs = delivery.offset_runs(
        make_log_df(spark, {0: [0, 1, 2, 90], 1: [5], 64: [1]})
    )
    flagged = delivery.flag_redelivered(
        make_log_df(spark, {0: [2, 3, 3], 1: [2], 64: [1, 7]}), stored_runs
    )
    new_records = flagged.filter("NOT is_redelivered")
    assert_same_rows(
        new_records.select("partition_id", "log_offset"), [(0, 3), (1, 2), (64, 7)]
    )


def test_offset_runs_merge_across_blocks_and_batches(spark, any_layout):
    previous_runs = delivery.offset_runs(
        make_log_df(spark, {0: [*range(-5, 200), *range(201, 300), 500], 1: [LONG_MAX]})
    )
    runs = delivery.offset_runs(
        make_log_df(spark, {0: [-5, 7, 200, 301, 499], 1: [0]}), previous_runs
    ).drop("topic")
    assert_same_rows(
        runs,
        [
            (0, -5, 299),
            (0, 301, 301),
            (0, 499, 500),
            (1, 0, 0),
            (1, LONG_MAX, LONG_MAX),
        ],
    )


def test_uses_latest_commit_even_after_offset_reset(spark, any_layout):
    history = [
        ("g", "t", 0, 9, at(1)),
        ("g", "t", 0, 2, at(2)),
        ("g", "t", 0, 3, at(2)),
        ("g", "t", 0, None, at(3)),
        ("ahead", "t", 1, 99, at(1)),
        ("failing", "t", 0, None, at(1)),
    ]
    commits = make_shuffled_df(spark, history * 2, SCHEMAS["offset_commits"])
    log = make_log_df(spark, {0: [2, 3, 4, 4], 1: [7]})
    lag = delivery.consumer_lag(commits, log).drop("topic")
    assert_same_rows(
        lag,
        [
            ("g", 0, 3, 5, 2),
            ("g", 1, None, 8, 0),
            ("ahead", 0, None, 5, 0),
            ("ahead", 1, 99, 8, 0),
        ],
    )
    pending = delivery.unconsumed_records(log, delivery.latest_commits(commits))
    assert_same_rows(
        pending.select("group_name", "log_offset"), [("g", 3), ("g", 4), ("g", 4)]
    )
