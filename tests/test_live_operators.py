"""Check that streaming operators match batch results, emit as early as possible and evict closed windows."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from gaugeline.jobs import archive, feeds, fleet, topics
from gaugeline.operators.folds import Reduction
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.operators.window_functions import window_apply, window_fold
from gaugeline.queries import custom_windows, files, sensors
from gaugeline.queries import feeds as feed_queries
from gaugeline.queries import topics as topic_queries
from gaugeline.queries.custom_windows import (
    TOP_SENSORS_SCHEMA,
    MAX_STEP_FOLD,
    halfway,
    three_hottest_sensors,
)
from gaugeline.sources.lines import BYTE_ORDER_MARK, LineSource
from gaugeline.sources.sinks import QUARANTINE_LABEL, label_path, read_output
from gaugeline.sources.tables import SCHEMAS, read_table, stream_table
from gaugeline.streaming import batches
from tests import by_hand, made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import at, make_shuffled_df, write_landing_batches, write_tables
from tests.streams import (
    RESTART_OPTIONS,
    make_arrival_readings,
    read_final_state,
    pieces,
    records,
    make_topic,
)

READINGS = made_up.readings(200)
READINGS_BY_ARRIVAL = sorted(READINGS, key=lambda row: (row[4], row[0]))


def assert_output_matches(spark, output, statement, folder, **tables):
    columns, expected = run_sql(statement, write_tables(folder, tables))
    assert expected
    assert_same_rows(spark.read.parquet(output).select(*columns), expected)


def test_outages_are_reported_once_across_crashes(spark, tmp_path, output, crashes):
    readings = sorted(made_up.readings(700), key=lambda row: row[4])
    for rows in [*pieces(readings[:400]), readings[400:]]:
        fleet.alert_on_outages(
            spark,
            write_landing_batches(tmp_path / "in", "readings", rows),
            output,
            options=RESTART_OPTIONS,
        )
    assert_output_matches(
        spark, output, sensors.STREAM_OUTAGE_ALERTS_SQL, tmp_path, readings=readings
    )


def test_outage_is_reported_just_after_deadline_while_sensor_is_offline(
    spark, tmp_path, output
):
    for rows, expected in [
        (make_arrival_readings(("a", 1), ("b", 61)), []),
        (make_arrival_readings(("b", 61.000001)), [("a", 61_000_000)]),
    ]:
        fleet.alert_on_outages(
            spark, write_landing_batches(tmp_path / "in", "readings", rows), output
        )
        assert_same_rows(
            spark.read.parquet(output).select("sensor_id", "deadline_us"), expected
        )


def test_sliding_maxima_are_emitted_on_window_close(spark, tmp_path, output, crashes):
    lines = sorted(made_up.lines(200, seed=1), key=lambda row: row[1])
    source = LineSource(
        write_landing_batches(tmp_path / "in", "feed_lines", *pieces(lines)),
        files_per_batch=1,
    )
    feeds.track_sliding_maxima(spark, source, output, options=RESTART_OPTIONS)
    is_closed = col("window_end") <= lines[-1][1].timestamp()
    assert spark.read.parquet(output).filter(~is_closed).isEmpty()
    assert read_final_state(spark, output).filter(is_closed).isEmpty()
    feeds.track_sliding_maxima(spark, source, output, end_of_input=True)
    assert_output_matches(
        spark, output, feed_queries.FEED_SLIDING_MAX_SQL, tmp_path, feed_lines=lines
    )


def test_interrupted_end_of_input_flush_completes_before_new_input(
    spark, tmp_path, output, monkeypatch
):
    def crash_after_output_write(_, writes):
        writes[-1]()
        raise RuntimeError("made-up crash")

    source = LineSource(
        write_landing_batches(tmp_path / "in", "feed_lines", [(1, at(1), "s,1,1")])
    )
    feeds.track_sliding_maxima(spark, source, output, 10, 10)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(batches, "run_together", crash_after_output_write)
        feeds.track_sliding_maxima(spark, source, output, 10, 10, end_of_input=True)
    write_landing_batches(tmp_path / "in", "feed_lines", [(2, at(50), "s,2,2")])
    feeds.track_sliding_maxima(spark, source, output, 10, 10)
    assert_same_rows(
        spark.read.parquet(output).select("window_start", "max_ts"), [(0, 1)]
    )


@pytest.mark.parametrize("key", ["sensor_id", None])
def test_streaming_folds_match_batch_results(spark, tmp_path, output, crashes, key):
    folds = (Reduction(halfway), MAX_STEP_FOLD)
    input_batches = pieces(READINGS_BY_ARRIVAL)
    for rows in input_batches:
        source = write_landing_batches(tmp_path / "in", "readings", rows)
        fleet.fold_windows(
            spark,
            source,
            output,
            *folds,
            20,
            10,
            not key,
            rows is input_batches[-1],
            RESTART_OPTIONS,
        )
    readings_df = make_shuffled_df(
        spark, by_hand.filter_finite(READINGS), SCHEMAS["readings"]
    )
    expected = window_fold(
        readings_df,
        key,
        "arrival_time",
        TimeWindows(20, 10),
        ["arrival_time", "seq"],
        "temperature",
        folds,
    )
    assert_same_rows(spark.read.parquet(output).drop("batch"), expected)
    assert read_final_state(spark, output).isEmpty()


def test_end_of_input_does_not_recompute_window_folds(spark, tmp_path, output, held):
    rows_with_nulls = [
        (1, None, 0, 5.0, at(1)),
        (2, "s", 0, None, at(1)),
        (3, "s", 0, 5.0, None),
    ]
    rows = [
        *rows_with_nulls,
        (4, "s", 0, 10.0, at(2)),
        *[(5, "s", 0, 20.0, at(3))] * 2,
        (6, "", 0, 7.0, at(4)),
    ]
    args = (
        spark,
        write_landing_batches(tmp_path / "in", "readings", rows),
        output,
        Reduction(halfway),
        MAX_STEP_FOLD,
    )
    fleet.fold_windows(*args)
    held.clear()
    fleet.fold_windows(*args, end_of_input=True)
    assert not held
    expected = [("s", 0, 20, 17.5, 3, 10.0), ("", 0, 20, 7.0, 1, 0.0)]
    assert_same_rows(spark.read.parquet(output).drop("batch"), expected)

    for next_batch in ([], [(7, "s", 0, 1.0, at(5))]):
        write_landing_batches(tmp_path / "in", "readings", next_batch)
        fleet.fold_windows(*args, end_of_input=True)
    assert_same_rows(
        spark.read.parquet(output).drop("batch"), [*expected, ("s", 0, 20, 1.0, 1, 0.0)]
    )


def test_custom_event_time_windows_close_once_across_crashes(
    spark, tmp_path, output, crashes
):
    for rows in pieces(READINGS):
        source = write_landing_batches(tmp_path / "in", "readings", rows)
        fleet.run_window_logic(
            spark,
            source,
            output,
            three_hottest_sensors,
            TOP_SENSORS_SCHEMA,
            options=RESTART_OPTIONS,
        )
    assert_output_matches(
        spark,
        output,
        custom_windows.STREAM_CUSTOM_WHOLE_WINDOW_SQL,
        tmp_path,
        readings=READINGS,
    )
    assert (
        read_final_state(spark, output)
        .selectExpr("min(window_end) + 10 > max(ts)")
        .first()[0]
    )


def test_custom_sliding_arrival_windows_per_sensor_match_batch_results(
    spark, tmp_path, output
):
    def get_distinct_temperatures(window_df, group_cols):
        return window_df.select(*group_cols, "temperature").distinct()

    func_and_schema = get_distinct_temperatures, "temperature DOUBLE"
    for start in (0, 70, 140):
        source = write_landing_batches(
            tmp_path / "in", "readings", READINGS_BY_ARRIVAL[start : start + 70]
        )
        settings = {
            "per_sensor": True,
            "by_arrival": True,
            "end_of_input": start == 140,
        }
        fleet.run_window_logic(
            spark, source, output, *func_and_schema, size=10, slide=4, **settings
        )
    readings_df = make_shuffled_df(
        spark, by_hand.filter_finite(READINGS), SCHEMAS["readings"]
    )
    expected = window_apply(
        readings_df, "sensor_id", "arrival_time", TimeWindows(10, 4), *func_and_schema
    )
    assert_same_rows(spark.read.parquet(output).drop("batch"), expected)
    with pytest.raises(TypeError, match="streaming.windowed"):
        window_apply(
            stream_table(spark, source, "readings"),
            None,
            "ts",
            TimeWindows(5),
            *func_and_schema,
        )


def test_running_maxima_are_unaffected_by_file_boundaries_or_crashes(
    spark, tmp_path, output, crashes
):
    lines = [
        (seq, "f", line)
        for seq, _, line in made_up.lines(200, seed=2)
        if not line.startswith(BYTE_ORDER_MARK)
    ]
    (tmp_path / "in").mkdir()
    for file_index, rows in enumerate(pieces(lines)):
        (tmp_path / "in" / f"{file_index}.txt").write_text(
            "".join(f"{line}\n" for _, _, line in rows)
        )
        archive.running_maxima(
            spark, LineSource(str(tmp_path / "in"), "text"), output, RESTART_OPTIONS
        )
    assert_output_matches(
        spark, output, files.STREAM_ROLLING_MAXIMA_SQL, tmp_path, file_lines=lines
    )


def test_idle_partition_holds_back_watermark_after_resuming(spark, tmp_path, output):
    events = [
        (0, 1, 0),
        (1, 30, 1),
        (1, 2, 5),
        (1, 3, 5.000001),
        (0, 4, 6),
        (2, 99, 7),
        (1, 99, 8),
        (0, 45, 9),
    ]
    log = [
        (seq, "test", partition, seq, b"s,%d,1" % ts, at(second))
        for seq, (partition, ts, second) in enumerate(events)
    ]
    topics.count_windows_past_idle(
        spark, make_topic(tmp_path / "log", log[:4], log[4:]), output, idle=5
    )
    assert_same_rows(
        spark.read.parquet(output)["window_start", "n", "closed_seq"],
        [(0, 3, 3), (30, 1, 7)],
    )


def test_event_time_alerts_are_published_once_across_crashes(
    spark, tmp_path, output, crashes
):
    log = made_up.log(250, seed=2)
    topic = make_topic(tmp_path / "log", *pieces(log))
    alerts_topic = replace(topic, location=str(tmp_path / "alerts"), name="alerts")
    topics.alert_in_event_time(
        spark, topic, alerts_topic, output, end_of_input=True, options=RESTART_OPTIONS
    )
    _, outcomes = run_sql(
        topic_queries.TOPIC_EVENT_TIME_ALERTING_SQL,
        write_tables(tmp_path, {"topic_records": log}),
    )
    labels = {"invalid": QUARANTINE_LABEL, "alert": "judged", "normal": "judged"}
    expected = [(row[0], labels.get(row[1], row[1]), row[5]) for row in outcomes]
    assert_same_rows(
        read_output(
            spark, output, "seq BIGINT, label STRING, previous_temperature DOUBLE"
        ),
        expected,
    )
    ordered_alert_seqs = [
        seq
        for _, seq in sorted((row[3], row[0]) for row in outcomes if row[1] == "alert")
    ]
    published = read_table(spark, alerts_topic.location, "topic_records")
    assert_same_rows(
        published.select("log_offset", "seq"), enumerate(ordered_alert_seqs)
    )


def test_reading_is_evaluated_as_soon_as_watermark_reaches_it(spark, tmp_path, output):
    topic = make_topic(
        tmp_path / "log",
        records(b"s,101,40", b"s,100,20", b"junk", b"s,102,0", b"t,111,0", b"s,100,9"),
    )
    topics.alert_in_event_time(spark, topic, replace(topic, name="alerts"), output)
    log = read_table(spark, topic.location, "topic_records")
    assert log.filter("topic = 'test'").count() == 6
    alert = b"SensorReading{sensorId='s', timestamp=101, temp=40.0}"
    assert_same_rows(log.filter("topic = 'alerts'").select("payload"), [(alert,)])
    quarantined = read_output(
        spark, label_path(output, QUARANTINE_LABEL), "log_offset BIGINT, payload BINARY"
    )
    assert_same_rows(quarantined, [(2, b"junk")])
    assert_same_rows(
        read_output(spark, label_path(output, "late"), "ts BIGINT, temperature DOUBLE"),
        [(100, 9.0)],
    )


def test_alerting_avoids_redundant_caching_and_sensor_lookups(
    spark, tmp_path, output, held
):
    log = records(*(b"s,%d,1" % ts for ts in range(200)))
    topic = make_topic(tmp_path / "log", log[:100], log[100:])
    topics.alert_in_event_time(spark, topic, replace(topic, name="alerts"), output)
    # Both batches are cached at four stages: raw, parsed, flagged for lateness and evaluated for alerts.
    assert sum(row_count >= 90 for row_count, _ in held) == 2 * 4
    assert not any("LeftSemi" in plan for _, plan in held)


def test_alerting_preserves_state_across_edge_case_rows_and_end_of_input(
    spark, tmp_path, output
):
    # The corrupted payloads are synthetic test data.
    initial_records = records(None, b"", b"s,-1,5", b",100,1", b"s,50,1")
    later_records = records(b",101,30", first=5)
    for input_batches in (
        [[], initial_records + initial_records[3:4]],
        [initial_records[:1] + later_records],
    ):
        topic = make_topic(tmp_path / "log", *input_batches)
        alerts_topic = replace(topic, location=str(tmp_path / "alerts"), name="alerts")
        topics.alert_in_event_time(
            spark, topic, alerts_topic, output, end_of_input=True
        )
    expected = [
        (0, QUARANTINE_LABEL, None, None),
        (1, QUARANTINE_LABEL, b"", None),
        (2, QUARANTINE_LABEL, b"s,-1,5", None),
        (3, "judged", None, False),
        (4, "late", None, None),
        (3, "redelivered", None, None),
        (0, "redelivered", None, None),
        (5, "judged", None, True),
    ]
    assert_same_rows(
        read_output(
            spark, output, "seq BIGINT, label STRING, payload BINARY, is_alert BOOLEAN"
        ),
        expected,
    )
