"""Tests for physical plans: shuffles, broadcasts, pushdown and hot-key skew handling."""

import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    median,
    sequence,
    spark_partition_id,
)

from gaugeline.operators.folds import STATES_COLUMN, fold_groups
from gaugeline.operators.levels import exact_median
from gaugeline.operators.reports import sensor_health
from gaugeline.operators.rolling import running_count
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.watermarks import active_partition_watermarks
from gaugeline.plans.hot_keys import RANGE, HotKeys
from gaugeline.plans.lookups import (
    MAX_GROUP_ROWS_KEY,
    join_lookup,
    split_oversized_groups,
)
from gaugeline.plans.ranges import build_range_predicate, collect_sorted_sample
from gaugeline.plans.sizing import SMALL_INPUT_ROWS_KEY, TASK_ROWS_KEY, estimated_rows
from gaugeline.queries import (
    alerts,
    custom_windows,
    delivery,
    lateness,
    sensors,
    windows,
)
from gaugeline.streaming.batches import Batch
from gaugeline.streaming.carried import CarriedState
from gaugeline.streaming.keyed import KeyedLogic, keyed_process
from tests.comparing import assert_same_rows

NUM_ROWS = 240_000
DELTA_ENCODING_OPTIONS = {
    "use_dictionary": False,
    "column_encoding": "DELTA_BINARY_PACKED",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def max_partition_fraction(df) -> float:
    sizes = [
        n
        for _, n in df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark, spread_out, configure):
    """Skewed data: one key has a third of the rows and a constant ``ts``. ``seq`` is sparse and highly non-uniform."""
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "if(id % 3 = 0, 7, id) AS ts",
        "id * id * id AS seq",
    )


@pytest.mark.parametrize(
    ("key", "order"), [("key", "seq"), ("key", ["ts", "seq"]), (None, "seq")]
)
def test_running_count_splits_hot_key_across_tasks(skewed, key, order):
    assert max_partition_fraction(running_count(skewed, key, order)) < 0.12


@pytest.mark.parametrize("n_rows", [NUM_ROWS // 4, NUM_ROWS])
def test_prefix_scan_bounds_task_size_as_input_grows(
    spark, spread_out, configure, n_rows
):
    configure({TASK_ROWS_KEY: "5000"})
    df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id AS seq"
    )
    assert max_partition_fraction(running_count(df, "key", "seq")) * n_rows < 2 * 5000


def test_sensor_health_bounds_task_size_and_finds_duplicates_across_tasks(
    spark, spread_out, configure
):
    configure({TASK_ROWS_KEY: "1000"})
    sensor = "if(id % 2 = 0, 'hot', string(id % 400)) AS sensor_id"
    temperature = "array(0D, double('NaN'), NULL, double('-0.0'), double('NaN'))[int(id div 4000)] AS temperature"
    health = sensor_health(
        spark.range(20_000).selectExpr(
            "id AS seq", sensor, "id % 4000 AS ts", temperature
        )
    )
    assert (
        len(re.findall(r", 20\), REPARTITION_BY_NUM", get_physical_plan(health))) == 2
    )
    other_sensors = [(str(number), 50, 10, 20, 20, 3, 0) for number in range(1, 400, 2)]
    assert_same_rows(health, [("hot", 10_000, 2000, 4000, 4000, 3, 0), *other_sensors])


def test_only_hot_keys_are_split_into_ranges(skewed):
    ranged_df = HotKeys.find(skewed, "key", "seq").with_range(skewed)
    assert [
        row.key
        for row in ranged_df.where(col(RANGE) > 0).select("key").distinct().collect()
    ] == [-1]
    assert not HotKeys.find(skewed.where("key >= 0"), "key", "seq")


def test_hot_key_range_count_is_proportional_to_row_count(skewed):
    df = skewed.withColumn(
        "key", expr("CASE WHEN seq < 1e14 THEN 0 ELSE pmod(hash(seq), 10) + 1 END")
    )
    range_sizes = (
        HotKeys.find(df, "key", "seq").with_range(df).groupBy("key", RANGE).count()
    )
    assert range_sizes.count() < 3 * 16 * 16
    assert range_sizes.agg(F.max("count")).first()[0] < 3 * NUM_ROWS / (16 * 16)


def test_forgetful_logic_splits_hot_key_even_if_another_never_converges(skewed, output):
    def emit_task_ids(state, rows):
        is_counting_key = rows["key"][0].as_py() == -2
        state = (
            (
                (state or (0,))[0] + rows.num_rows
                if is_counting_key
                else rows["seq"][-1].as_py()
            ),
        )
        return state, [
            (key, TaskContext.get().taskAttemptId()) for key in rows["key"].to_pylist()
        ]

    def process_batch(batch):
        logic = KeyedLogic(
            emit_task_ids, "n BIGINT", "key BIGINT, task BIGINT", forgetful=True
        )
        results = keyed_process(batch, "key", "seq", logic)
        tasks_per_key = dict(
            results.where("key < 0")
            .groupBy("key")
            .agg(count_distinct("task"))
            .collect()
        )
        assert (
            results.count() == NUM_ROWS
            and tasks_per_key[-1] > 5
            and tasks_per_key[-2] == 1
        )

    df = skewed.withColumn("key", expr("if(key % 5 = 1, -2, key)"))
    Batch(df, 0, CarriedState(output)).run(process_batch)


@pytest.mark.parametrize("spike_every", [70_001, 10**9])
def test_deadband_filter_splits_stable_hot_key_and_reads_it_at_most_twice(
    spark, skewed, output, spike_every
):
    rows_read = spark.sparkContext.accumulator(0)
    max_rows_per_task = NUM_ROWS // 3

    def instrumented_step(state, rows):
        rows_read.add(rows.num_rows)
        task = TaskContext.get()
        rows_by_attempt = vars(task).setdefault("rows_by_attempt", Counter())
        rows_by_attempt[task.taskAttemptId()] += rows.num_rows
        assert rows_by_attempt[task.taskAttemptId()] < max_rows_per_task
        return sensors.report_far_moves(state, rows)

    def process_batch(batch):
        reports = keyed_process(
            batch,
            "sensor_id",
            "seq",
            replace(sensors.DEADBAND_FILTER, step=instrumented_step),
        )
        spikes = range(spike_every, NUM_ROWS, spike_every)
        seqs = [0, *(spike + offset for spike in spikes for offset in (0, 1))]
        assert_same_rows(
            reports["seq", "n_suppressed"],
            [(b, b - a - 1) for a, b in pairwise([-1, *seqs])],
        )

    temperature = (
        f"if(id > 0 AND id % {spike_every} = 0, 90D, 20D + id % 7) AS temperature"
    )
    readings = spark.range(NUM_ROWS).selectExpr(
        "id AS seq", "'s' AS sensor_id", temperature
    )
    Batch(readings, 0, CarriedState(output)).run(process_batch)
    assert rows_read.value <= 2 * NUM_ROWS


@pytest.mark.parametrize("copies", [1, 12])
def test_hot_key_is_split_regardless_of_compression_ratio(spark, tmp_path, copies):
    path = str(tmp_path / "stuck sensor.parquet")
    pq.write_table(
        pa.table({"seq": np.arange(1_200_000 // copies)}),
        path,
        **DELTA_ENCODING_OPTIONS,
    )
    df = spark.read.parquet(path).withColumn("key", lit("stuck"))
    if copies > 1:
        df = df.withColumn("copy", explode(sequence(lit(1), lit(copies))))
    assert estimated_rows(df) < 20_000
    assert len(HotKeys.find(df, "key", "seq").cuts) > 100


def test_medium_input_is_not_over_partitioned(skewed, configure):
    configure({SMALL_INPUT_ROWS_KEY: "200000", "spark.sql.shuffle.partitions": "2000"})
    hot_keys = HotKeys.find(skewed, "key", "seq")
    assert len(hot_keys.strides) == 1 and 16 < len(hot_keys.cuts) < 200


def test_sample_size_stays_within_bounds_despite_wrong_row_estimate(skewed):
    assert len(collect_sorted_sample(skewed, 100)) == 100
    assert (
        50
        <= len(collect_sorted_sample(skewed.where("ts < 300 AND key >= 0"), 100))
        <= 100
    )


def test_lookup_is_broadcast_only_below_threshold(skewed, configure):
    lookup_df = skewed.groupBy("key").count()
    salted_df = join_lookup(skewed, lookup_df, "key")
    assert (
        "Broadcast" not in get_physical_plan(salted_df)
        and salted_df.count() == NUM_ROWS
    )
    assert max_partition_fraction(salted_df) < 0.15
    configure({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed, lookup_df, "key")
    )


def test_oversized_groups_are_separated(skewed, configure):
    configure({MAX_GROUP_ROWS_KEY: "10000"})
    regular_df, oversized_df = split_oversized_groups(skewed, "key")
    assert (regular_df.count(), oversized_df.count()) == (
        NUM_ROWS * 2 // 3,
        NUM_ROWS // 3,
    )
    assert split_oversized_groups(regular_df, "key")[1] is None


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (alerts.jump_alerts, 1),
        (windows.tumbling_max, 1),
        (windows.sliding_average, 2),
        (windows.sliding_count_total, 1),
        (custom_windows.custom_window_accumulator, 1),
        (delivery.drop_redelivered, 1),
        (lateness.late_readings, 0),
    ],
)
def test_queries_stay_in_jvm_and_within_shuffle_limit(
    spark, stored_tables, query, most_shuffles
):
    result = query(spark, stored_tables)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(result),
    )
    assert count_shuffles(result) <= most_shuffles


def test_fold_shuffles_once_at_any_input_size(spark, stored_tables, any_layout):
    assert count_shuffles(custom_windows.custom_window_fold(spark, stored_tables)) == 1


def test_fold_does_not_pass_state_struct_to_python(spark):
    args = (
        spark.range(4).selectExpr("id % 2 AS key", "id AS seq", "double(id) AS value"),
        "key",
        "seq",
        "value",
    )
    states = fold_groups(*args, [custom_windows.MAX_STEP_FOLD])
    resumed = fold_groups(*args, [custom_windows.MAX_STEP_FOLD], states)
    udf_inputs = re.findall(r"MapInArrow fold\((.*?)\)", get_physical_plan(resumed))
    assert len(udf_inputs) == 2 and not any(
        STATES_COLUMN in columns for columns in udf_inputs
    )


def test_window_medians_shuffle_once_without_materializing(spark, stored_tables):
    result = custom_windows.custom_whole_window(spark, stored_tables)
    assert count_shuffles(result) == 1
    assert all("readings.parquet" in file for file in result.inputFiles())


def test_median_partition_count_scales_with_row_count(skewed, configure):
    configure({TASK_ROWS_KEY: "4000", MAX_GROUP_ROWS_KEY: "10000"})
    assert (
        exact_median(skewed.where("key >= 0"), "key", "ts").rdd.getNumPartitions()
        >= NUM_ROWS * 2 // 3 // 4000
    )


def test_distributed_median_is_used_only_for_oversized_groups(spark, skewed, configure):
    configure({MAX_GROUP_ROWS_KEY: "10000"})
    medians = exact_median(skewed, "key", "ts")
    assert_same_rows(medians, skewed.groupBy("key").agg(count("*"), median("ts")))
    assert_same_rows(
        spark.read.parquet(*medians.inputFiles()).select("key").distinct(), [(-1,)]
    )


@pytest.mark.parametrize(
    ("query", "most_scans", "most_shuffles"),
    [
        (alerts.jump_alerts, 2, 3),
        (windows.sliding_count_total, 3, 5),
        (windows.tumbling_count_window, 3, 5),
    ],
)
def test_distributed_plans_shuffle_rows_once_and_otherwise_only_aggregates(
    spark, stored_tables, spread_out, query, most_scans, most_shuffles
):
    result = query(spark, stored_tables)
    assert (
        "REPARTITION_BY_COL"
        in re.search(r"\bExchange .*", get_physical_plan(result))[0]
    )
    assert (
        1 < get_physical_plan(result).count("FileScan") <= most_scans
        and count_shuffles(result) <= most_shuffles
    )


def test_range_predicate_selects_only_affected_ranges_and_is_pushed_down(
    spark, configure, output
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    spark.range(-1000, 1000).write.parquet(output)
    incremental_df = spark.range(-1000, 1000).where("id IN (-995, -993, 900)")
    stored_df = spark.read.parquet(output).where(
        build_range_predicate(incremental_df, ["id"], expr("id div 100"))
    )
    assert sorted(row.id for row in stored_df.collect()) == [-995, -994, -993, 900]
    assert "GreaterThanOrEqual(id,-995)" in get_physical_plan(stored_df)


def test_filters_and_projections_are_pushed_down(spark, stored_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(alerts.jump_alerts(spark, stored_tables))
    assert "PushedFilters: [IsNotNull(sensor_id)" in plan and "arrival_time" not in plan
    assert "payload" not in get_physical_plan(
        delivery.delivery_audit(spark, stored_tables)
    )


def test_idle_partition_scan_size_is_independent_of_event_rate(spark, monkeypatch):
    original_apply = PrefixScan.apply
    rows_scanned = Counter()

    def counting_apply(scan, df, **options):
        rows_scanned[rows_per_second] += df.count()
        return original_apply(scan, df, **options)

    monkeypatch.setattr(PrefixScan, "apply", counting_apply)
    progress = spark.range(2).selectExpr(
        "id AS part", "0L AS ts", "timestamp_micros(0) AS arrival"
    )
    for rows_per_second in (10, 100):
        arrival = f"timestamp_micros(id * {1_000_000 // rows_per_second}) AS arrival"
        df = spark.range(60 * rows_per_second, 360 * rows_per_second)
        df = df.selectExpr(
            "id AS seq", "id % 2 AS part", f"id div {rows_per_second} AS ts", arrival
        )
        active_partition_watermarks(df, "part", "ts", "arrival", "seq", 20, progress)
    assert rows_scanned[100] == rows_scanned[10] < 1000
