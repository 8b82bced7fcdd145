"""Tests for streaming jobs across micro-batches, restarts and crash recovery."""

import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugeline.functions import measures as M
from gaugeline.jobs import archive, feeds, fleet, landed_log, topics
from gaugeline.operators.sessions import session_summary
from gaugeline.plans.sizing import estimated_rows
from gaugeline.queries import feeds as feed_queries
from gaugeline.queries import lateness, sensors
from gaugeline.queries import sql_parts as sql
from gaugeline.queries import topics as topic_queries
from gaugeline.sources import storage
from gaugeline.sources.lines import LineSource
from gaugeline.sources.sinks import QUARANTINE_LABEL, label_path, read_output
from gaugeline.sources.tables import SCHEMAS, load_table, stream_table
from gaugeline.sources.topics import Topic
from gaugeline.streaming import batches, runner
from gaugeline.streaming.carried import CarriedState
from gaugeline.streaming.keyed import KeyedLogic, keyed_process
from gaugeline.streaming.replay import replay
from gaugeline.streaming.runner import RunOptions, append_stream
from tests import by_hand, made_up
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.made_up import at, make_shuffled_df, write_landing_batches, write_tables
from tests.streams import (
    RESTART_OPTIONS,
    make_arrival_readings,
    read_final_state,
    pieces,
    records,
    list_state_folders,
    make_topic,
)

READINGS = made_up.readings(300)
LOG = made_up.log(300, seed=1)


@pytest.mark.parametrize(
    ("job", "settings", "statement"),
    [
        (topics.alert_on_jumps, {}, topic_queries.TOPIC_JUMP_ALERTS_SQL),
        (topics.number_readings, {}, topic_queries.TOPIC_SENSOR_RUNNING_COUNT_SQL),
        (topics.pair_records, {}, topic_queries.TOPIC_RECORD_PAIRS_SQL),
        (topics.relay_once, {}, topic_queries.TOPIC_RELAY_ONCE_SQL),
        (topics.count_event_windows, {}, topic_queries.TOPIC_WATERMARK_COUNTS_SQL),
        (
            topics.count_event_windows,
            {"partitions": 3},
            topic_queries.TOPIC_PARTITION_WATERMARK_COUNTS_SQL,
        ),
        (
            topics.count_windows_past_idle,
            {},
            topic_queries.TOPIC_IDLE_PARTITION_COUNTS_SQL,
        ),
    ],
    ids=[
        "alerts",
        "numbers",
        "pairs",
        "relay",
        "windows",
        "partition_windows",
        "idle_partitions",
    ],
)
def test_topic_jobs_write_output_exactly_once(
    spark, tmp_path, output, crashes, job, settings, statement
):
    job(
        spark,
        make_topic(tmp_path / "log", *pieces(LOG)),
        output,
        options=RESTART_OPTIONS,
        **settings,
    )
    columns, expected = run_sql(
        statement, write_tables(tmp_path, {"topic_records": LOG})
    )
    assert_same_rows(spark.read.parquet(output).select(*columns), expected)


def test_count_records_resumes_without_rereading_input(
    spark, tmp_path, output, crashes, configure
):
    topic = make_topic(tmp_path / "log", records(b"a", None), records(b"", first=2))
    topics.count_records(spark, topic, output, RESTART_OPTIONS)
    (tmp_path / "log" / "0.parquet").write_text(
        "made-up damage, which shows if the file is read again"
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    topics.count_records(
        spark, make_topic(tmp_path / "log", records(b"c", first=3)), output
    )
    assert_same_rows(
        spark.read.parquet(output).select("batch", "n"), [(0, 2), (1, 3), (2, 4)]
    )


def test_sensor_state_upsert_is_idempotent(spark, tmp_path, output, crashes):
    for rows in pieces(READINGS):
        fleet.keep_sensor_state(
            spark,
            write_landing_batches(tmp_path / "in", "readings", rows),
            output,
            RESTART_OPTIONS,
        )
    tables = write_tables(tmp_path, {"readings": READINGS})
    assert_matches_sql(
        fleet.sensor_state_table(spark, output).read(),
        sensors.STREAM_SENSOR_STATE_UPSERT_SQL,
        tables,
    )


def test_late_readings_go_to_side_output_exactly_once(spark, tmp_path, output, crashes):
    for rows in pieces(READINGS):
        fleet.keep_window_counts(
            spark,
            write_landing_batches(tmp_path / "in", "readings", rows),
            output,
            options=RESTART_OPTIONS,
        )
    counts_df = fleet.window_counts_table(spark, output).read()
    tables = write_tables(tmp_path, {"readings": READINGS})
    assert_matches_sql(counts_df, lateness.STREAM_LATE_COUNT_UPSERT_SQL, tables)
    late_df = read_output(spark, label_path(output, "late"), "seq BIGINT")
    assert (
        assert_matches_sql(
            late_df, f"SELECT seq FROM ({lateness.LATE_READINGS_SQL})", tables
        )
        > 0
    )
    assert (
        read_final_state(spark, output).count()
        == counts_df.filter("NOT is_final").count()
    )


def test_repeated_load_deduplicates_by_partition_and_offset(
    spark, tmp_path, output, crashes
):
    first_batch = records(b"s,86400,1.5", b"junk", b"s,-1,1")
    second_batch = [
        (7, "test", 0, 0, b"s,0,9", at(0)),
        (8, "test", 0, 1, b"s,0,9", at(0)),
        *records(b"s,1,2", first=9),
    ]
    topic = make_topic(tmp_path / "log", first_batch, second_batch)
    landed_log.load_readings_table(spark, topic, output, RESTART_OPTIONS)
    landed_log.load_readings_table(
        spark, topic, output, RunOptions(checkpoint=str(tmp_path / "anew"))
    )
    expected = [
        (0, 0, "s", 86400, 1.5, at(86400).date()),
        (0, 9, "s", 1, 2.0, at(0).date()),
    ]
    assert_same_rows(landed_log.readings_table(spark, output), expected)
    assert_same_rows(
        spark.read.parquet(label_path(output, QUARANTINE_LABEL)),
        [(0, 1, b"junk"), (0, 2, b"s,-1,1")],
    )
    assert Path(label_path(output, "readings"), "event_date=1970-01-02").is_dir()


def test_backfill_upserts_idempotently(spark, tmp_path, output):
    rows = [(seq, "s", ts, 1.0, at(0)) for seq, ts in enumerate([199, 212, 198, 100])]
    source = write_landing_batches(tmp_path / "in", "readings", rows)
    table = fleet.published_counts_table(spark, output)
    fleet.publish_counts(spark, source, output)
    assert_same_rows(table.read(), [(195, 200, 1, 0, 1), (210, 215, 1, 0, 1)])
    for _ in range(2):
        fleet.backfill_counts(spark, source, output)
        assert_same_rows(
            table.read(),
            [(100, 105, 0, 1, 1), (195, 200, 1, 1, 2), (210, 215, 1, 0, 1)],
        )


def test_strict_run_retries_three_times_with_five_second_delay(
    spark, tmp_path, output, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(runner, "sleep", retry_delays.append)
    topic = make_topic(tmp_path / "log", records(b"1"), records(b"x", b"3", first=1))
    with pytest.raises(StreamingQueryException, match="malformed input: x"):
        topics.ingest_integers(spark, topic, output, strict=True)
    assert retry_delays == [5.0] * 3
    topics.ingest_integers(spark, topic, output)
    assert_same_rows(
        read_output(spark, label_path(output, "integers"), "n INT"), [(1,), (3,)]
    )
    quarantined_df = read_output(
        spark, label_path(output, QUARANTINE_LABEL), "log_offset BIGINT, payload BINARY"
    )
    assert_same_rows(quarantined_df, [(1, b"x")])


def test_subscription_starts_at_latest_offset_by_default(spark, tmp_path, output):
    for offset, payload in enumerate([b"before", b"after", b"later"]):
        log_dir = write_landing_batches(
            tmp_path / "log", "topic_records", records(payload, first=offset)
        )
        topics.land_values(spark, Topic(log_dir, "test", group="g"), output)
    assert_same_rows(spark.read.parquet(output), [(1, "after"), (2, "later")])


def test_position_windows_larger_than_one_fill_only_on_redelivery(
    spark, tmp_path, output
):
    topic = make_topic(
        tmp_path / "log", records(b"a", b"b"), [(5, "test", 0, 1, b"c#d", at(0))]
    )
    topics.position_windows(spark, topic, output, size=2)
    expected_text = (
        "partition: 0, offset: 1 value: b|||partition: 0, offset: 1 value: c|||"
    )
    assert_same_rows(spark.read.parquet(output).drop("batch"), [(5, expected_text)])


def test_run_deletes_only_its_own_superseded_state_versions(spark, tmp_path, output):
    topics.pair_records(spark, make_topic(tmp_path / "log", records(b"a")), output)
    topics.pair_records(
        spark,
        make_topic(tmp_path / "log", *[records(b"a", first=n) for n in range(1, 4)]),
        output,
    )
    assert [folder.name for folder in list_state_folders(output)] == ["0", "3"]


def test_stop_before_commit_retains_state_for_batch_retry(
    spark, tmp_path, output, monkeypatch
):
    def run_and_delete_last_commit(*args):
        runner.run_stream(*args)
        Path(output, "_checkpoint", "commits", "1").unlink()

    topic = make_topic(tmp_path / "log", records(b"a"), records(b"b", first=1))
    with monkeypatch.context() as patch:
        patch.setattr(batches, "run_stream", run_and_delete_last_commit)
        topics.pair_records(spark, topic, output)
    topics.pair_records(spark, topic, output)
    assert_same_rows(spark.read.parquet(output).select("pair_no"), [(1,)])


def test_batch_saves_state_only_for_updated_words(spark, tmp_path, output):
    lines = [
        [(1, at(0), " ".join(f"w{i}" for i in range(5000)))],
        [(2, at(0), "w7")],
        [(3, at(0), "w7 w8")],
    ]
    feeds.count_words_live(
        spark,
        LineSource(
            write_landing_batches(tmp_path / "in", "text_lines", *lines),
            files_per_batch=1,
        ),
        output,
    )
    assert_same_rows(
        spark.read.parquet(output).filter("seq > 1")["word", "n"],
        [("w7", 2), ("w7", 3), ("w8", 2)],
    )
    assert [
        spark.read.parquet(str(folder)).count() for folder in list_state_folders(output)
    ] == [5000, 1, 2]


def test_state_deltas_are_deleted_only_after_snapshot_commit(spark, output):
    state = CarriedState(output)
    table = replace(state.table(spark, "id", "id BIGINT"), compact_every=2)
    retained_counts = []
    for version in range(4):
        state.save_changes(table, spark.range(version, version + 1), version)
        retained_counts.append(len(list(Path(output).iterdir())))
    assert retained_counts == [1, 2, 3, 2] and table.read().count() == 4


def test_running_total_resumes_from_last_emitted_value(spark, tmp_path, output):
    lines = [
        (seq, "f", f"s,{seq},{value}")
        for seq, value in enumerate(["-1e308", "1e308", "1e308", "0"])
    ]
    source = LineSource(
        write_landing_batches(tmp_path / "in", "file_lines", lines[2::-1], lines[3:]),
        files_per_batch=1,
    )
    archive.running_totals(spark, source, output)
    totals_df = read_output(
        spark, label_path(output, "sum"), "seq BIGINT, total DOUBLE"
    )
    assert_same_rows(totals_df, enumerate([-1e308, 0.0, 1e308, 1e308]))
    keyed_df = read_output(
        spark, label_path(output, "keyBy"), "ts BIGINT, temperature DOUBLE"
    )
    assert_same_rows(keyed_df, enumerate([-1e308, 1e308, 1e308, 0.0]))


@pytest.mark.parametrize("job", [topics.relay_once, topics.land_values])
def test_rejects_new_checkpoint_for_existing_output(spark, tmp_path, output, job):
    topic = make_topic(tmp_path / "log", records(b"a"))
    job(spark, topic, output)
    with pytest.raises(FileExistsError, match="another checkpoint"):
        job(spark, topic, output, RunOptions(checkpoint=str(tmp_path / "anew")))


@pytest.mark.parametrize("job", [topics.relay_once, landed_log.load_readings_table])
def test_deduplicates_redeliveries_without_reading_output(spark, tmp_path, output, job):
    def ingest_offsets(first_seq, *offsets):
        rows = [
            (seq, "test", 0, offset, b"s,1,1", at(0))
            for seq, offset in enumerate(offsets, first_seq)
        ]
        job(spark, make_topic(tmp_path / "log", rows), output)
        return {
            file
            for folder in Path(output).glob("[!_]*")
            for file in folder.rglob("*.parquet")
        }

    existing_files = ingest_offsets(0, *range(100), *range(101, 200))
    for file in existing_files:
        file.write_text("made-up damage, which shows if the file is read again")
    new_files = ingest_offsets(1000, 0, 100, 199, 200, 100) - existing_files
    assert_same_rows(
        spark.read.schema("log_offset BIGINT").parquet(*map(str, new_files)),
        [(100,), (200,)],
    )


def test_batch_of_unknown_size_is_counted_once_and_unpersisted(spark, output):
    df = spark.createDataFrame([(1,), (2,)], "n INT")
    row_estimates = []
    batches.Batch(df, 0, CarriedState(output)).run(
        lambda batch: row_estimates.append(estimated_rows(batch.held_rows))
    )
    assert row_estimates == [2] and not df.storageLevel.useMemory


def test_materialized_dataframe_is_deleted_on_batch_failure(
    spark, tmp_path, output, monkeypatch
):
    def store_and_fail(batch):
        assert_same_rows(
            batch.step("inner", batch.rows).store(batch.rows), [(0,), (1,)]
        )
        assert list(shared_dir.iterdir())
        raise RuntimeError("made-up crash")

    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(batches.storage, "shared_root", lambda _: str(shared_dir))
    with pytest.raises(RuntimeError, match="made-up crash"):
        batches.Batch(spark.range(2), 0, CarriedState(output)).run(store_and_fail)
    assert not list(shared_dir.iterdir())


def test_history_is_read_only_on_first_start(spark, tmp_path, output):
    history = [(2, "f", "a,1,20"), (1, "f", "a,1,50"), (3, "f", "b,1,0")]
    history_source = LineSource(
        write_landing_batches(tmp_path / "archive", "file_lines", history)
    )
    feed_dir = write_landing_batches(
        tmp_path / "feed", "feed_lines", [(1, at(0), "a,1,50")]
    )
    feeds.alert_from_history(spark, history_source, LineSource(feed_dir), output)
    write_landing_batches(
        tmp_path / "feed", "feed_lines", [(2, at(0), "a,1,20"), (3, at(0), "b,1,20")]
    )
    feeds.alert_from_history(
        spark, LineSource(str(tmp_path / "missing")), LineSource(feed_dir), output
    )
    alerts_df = spark.read.parquet(output).select(
        "seq", "previous_temperature", "from_history"
    )
    assert_same_rows(alerts_df, [(1, 20.0, True), (2, 50.0, False), (3, 0.0, True)])


def test_very_late_line_updates_its_window(spark, tmp_path):
    lines = [[(1, at(3), "a,1,1")], [(2, at(5000), "b,2,2")], [(3, at(4), "a,1,1")]]
    feed = LineSource(
        write_landing_batches(tmp_path / "feed", "feed_lines", *lines),
        files_per_batch=1,
    )
    words_path = str(tmp_path / "words")
    ids_path = str(tmp_path / "ids")
    feeds.count_words_per_window(spark, feed, words_path)
    assert_same_rows(
        feeds.window_words_table(spark, words_path).read(),
        [(0, 20, "a,1,1", 2), (5000, 5020, "b,2,2", 1)],
    )
    feeds.concat_window_ids(spark, feed, ids_path)
    assert_same_rows(
        feeds.window_ids_table(spark, ids_path).read(),
        [(2, 12, "aa", 1, 1.0), (4992, 5002, "b", 2, 2.0)],
    )


def test_idle_sensor_state_expires_only_after_one_minute_ttl(spark, tmp_path, output):
    for rows, retained_sensors in [
        (make_arrival_readings(("a", 0), ("b", 1), ("c", 61)), ["b", "c"]),
        (
            [
                (10**9, "b", 0, 1.0, at(61)),
                *make_arrival_readings(("a", 62), ("c", 121.000001)),
            ],
            ["a", "c"],
        ),
    ]:
        fleet.count_with_expiry(
            spark, write_landing_batches(tmp_path / "in", "readings", rows), output
        )
        assert_same_rows(
            read_final_state(spark, output).select("sensor_id"), zip(retained_sensors)
        )
    counts_df = spark.read.parquet(output).select("sensor_id", "n")
    assert_same_rows(
        counts_df, [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 1), ("c", 1)]
    )


def test_session_is_emitted_once_on_close_or_end_of_input(spark, tmp_path, output):
    def run_job(rows, end_of_input):
        fleet.detect_sessions(
            spark,
            write_landing_batches(tmp_path / "in", "readings", rows),
            output,
            end_of_input=end_of_input,
        )
        return spark.read.parquet(output).selectExpr(
            "sensor_id", "start_us div 1000000", "n"
        )

    assert_same_rows(
        run_job(make_arrival_readings(("a", 0), ("b", 1), ("c", 11)), False),
        [("a", 0, 1)],
    )
    assert_same_rows(
        run_job(make_arrival_readings(("b", 11)), True),
        [("a", 0, 1), ("b", 1, 2), ("c", 11, 1)],
    )
    assert_same_rows(
        run_job(make_arrival_readings(("c", 12)), True),
        [("a", 0, 1), ("b", 1, 2), ("c", 11, 1), ("c", 12, 1)],
    )


def test_session_summary_accepts_watermarked_stream(spark, tmp_path, output):
    source = write_landing_batches(
        tmp_path / "in",
        "readings",
        make_arrival_readings(("a", 1), ("a", 11), ("a", 22), ("b", 99)),
    )
    stream_df = stream_table(spark, source, "readings").withWatermark(
        "arrival_time", "1 second"
    )
    append_stream(
        session_summary(stream_df, "sensor_id", "arrival_time", 10, {"n": M.count()}),
        output,
        RunOptions(),
    )
    assert_same_rows(
        spark.read.parquet(output), [("a", at(1), at(21), 2), ("a", at(22), at(32), 1)]
    )


def expected_change_reports(readings):
    reports = []
    for rows in by_hand.group_by(
        by_hand.filter_finite(readings), lambda row: row[1]
    ).values():
        last_report_idx = None
        for idx, (seq, sensor, _, temperature, _) in enumerate(rows):
            if (
                last_report_idx is None
                or abs(temperature - rows[last_report_idx][3]) > 10
            ):
                reports.append(
                    (
                        seq,
                        sensor,
                        temperature,
                        0 if last_report_idx is None else idx - last_report_idx - 1,
                    )
                )
                last_report_idx = idx
    return reports


@pytest.mark.parametrize("tables", ["stored_tables", "awkward_tables"])
def test_custom_state_persists_across_ranges_arrow_batches_and_restarts(
    spark, request, configure, any_layout, tables
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    data_dir = request.getfixturevalue(tables)
    expected = expected_change_reports(
        to_tuples(load_table(spark, data_dir, "readings"))
    )
    assert_same_rows(sensors.stream_custom_state(spark, data_dir), expected)


@pytest.mark.parametrize("wrongly_forgetful", [False, True])
def test_keyed_process_counts_and_clears_state_by_composite_key(
    spark, tmp_path, output, spread_out, wrongly_forgetful
):
    def emit_every_third_row(state, rows):
        prev_count = (state or (0,))[0]
        output_rows = [
            (seq,)
            for row_num, seq in enumerate(rows["seq"].to_pylist(), prev_count + 1)
            if row_num % 3 == 0
        ]
        remainder = (prev_count + rows.num_rows) % 3
        return (remainder,) if remainder else None, output_rows

    def process_batch(batch):
        logic = KeyedLogic(
            emit_every_third_row, "n INT", "seq BIGINT", wrongly_forgetful
        )
        batch.append(keyed_process(batch, ["sensor_id", "warm"], "seq", logic), output)

    source = write_landing_batches(
        tmp_path / "in", "readings", READINGS[:100], READINGS[100:]
    )
    stream_df = stream_table(spark, source, "readings", 1).withColumn(
        "warm", col("temperature").between(22, 99)
    )
    batches.run_batches(stream_df, process_batch, output, RunOptions())
    groups = by_hand.group_by(
        READINGS, lambda row: (row[1], None if row[3] is None else 22 <= row[3] <= 99)
    ).values()
    assert_same_rows(
        read_output(spark, output, "seq BIGINT"),
        [row[:1] for rows in groups for row in rows[2::3]],
    )
    assert read_final_state(spark, output).count() == sum(
        len(rows) % 3 > 0 for rows in groups
    )


@pytest.mark.parametrize("tables", ["stored_tables", "awkward_tables"])
def test_sensor_windows_count_at_least_on_time_readings(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = by_hand.timed(to_tuples(load_table(spark, data_dir, "readings")))
    on_time_counts, total_counts, max_ts = Counter(), Counter(), 0
    for _, sensor, ts, _, _ in readings:
        window = sensor, ts - ts % 5, ts - ts % 5 + 5
        total_counts[window] += 1
        on_time_counts[window] += max_ts < window[2] + 10
        max_ts = max(max_ts, ts)
    closed = {window for window in total_counts if window[2] + 10 <= max_ts}
    rows = to_tuples(lateness.stream_sensor_event_windows(spark, data_dir))
    counts = {row[:3]: row[3] for row in rows}
    assert (
        len(counts) == len(rows)
        and {window for window in closed if on_time_counts[window]}
        <= set(counts)
        <= closed
    )
    assert all(
        max(on_time_counts[window], 1) <= n <= total_counts[window]
        for window, n in counts.items()
    )


def test_wall_clock_windows_include_all_readings_and_close_before_write(
    spark, awkward_tables
):
    start_time = time.time()
    windows_df = feed_queries.live_wall_clock_windows(spark, awkward_tables)
    assert windows_df.filter(
        ~col("window_end").between(start_time, time.time())
    ).isEmpty()
    summary_df = windows_df.groupBy("sensor_id").agg(
        F.sum("n"), F.max("max_ts"), F.max("max_temperature")
    )
    statement = f"SELECT sensor_id, count(*), max(ts), max(temperature) FROM {sql.parse_valid_lines('feed_lines')} GROUP BY 1"
    assert_same_rows(summary_df, run_sql(statement, awkward_tables)[1])


def test_later_arrivals_are_assigned_to_later_wall_clock_windows(
    spark, tmp_path, output
):
    for seq, line in enumerate(["s,1,5", "s,2,3"]):
        feeds.wall_clock_maxima(
            spark,
            LineSource(
                write_landing_batches(
                    tmp_path / "in", "feed_lines", [(seq, at(0), line)]
                )
            ),
            output,
            2,
            1,
        )
    windows_df = (
        spark.read.parquet(output)
        .orderBy("window_start")
        .select("n", "max_ts", "max_temperature")
    )
    assert to_tuples(windows_df) == [(1, 1, 5.0)] * 2 + [(1, 2, 3.0)] * 2


def test_replay_writes_all_rows_in_order_and_deletes_landing_dir(spark):
    df = make_shuffled_df(spark, READINGS, SCHEMAS["readings"])
    snapshots = []
    for landing in replay(df, "arrival_time", increments=4):
        landed_df = spark.read.parquet(landing.path, recursiveFileLookup=True)
        snapshots.append(
            (landing.is_complete, sorted(to_tuples(landed_df.select("arrival_time"))))
        )
    expected_times = sorted(row[4:] for row in READINGS)
    assert [is_complete for is_complete, _ in snapshots] == [False, False, False, True]
    assert [len(times) for _, times in snapshots] == pytest.approx(
        [75, 150, 225, 300], abs=5
    )
    assert (
        all(times == expected_times[: len(times)] for _, times in snapshots)
        and snapshots[-1][1] == expected_times
    )
    assert not storage.exists(spark, landing.path)
