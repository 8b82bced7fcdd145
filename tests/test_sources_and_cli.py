import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from gaugeline import cli
from gaugeline.jobs import archive, feeds, fleet, landed_log, topics
from gaugeline.operators.alerts import jump_alerts
from gaugeline.operators.delivery import find_offset_gaps
from gaugeline.operators.ingest import parse_log_readings
from gaugeline.operators.lateness import filter_late_records
from gaugeline.queries.sensors import readings_keyed_by_sensor
from gaugeline.sources import storage
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.sources.lines import BYTE_ORDER_MARK, LineSource, read_lines, write_lines
from gaugeline.sources.sinks import label_path, read_output, write_once
from gaugeline.sources.tables import READING_SCHEMA, load_table, read_table
from gaugeline.sources.topics import Topic, from_kafka_records
from gaugeline.streaming.runner import RunOptions, append_stream
from tests import made_up
from tests.comparing import assert_same_rows, to_tuples
from tests.made_up import at, make_shuffled_df, write_landing_batches
from tests.streams import records


def write_text_files(directory: Path, *contents: bytes) -> str:
    directory.mkdir(exist_ok=True)
    for content in contents:
        file_index = len(list(directory.iterdir()))
        (directory / f"{9 - file_index}.txt").write_bytes(content)
        os.utime(
            directory / f"{9 - file_index}.txt", (1e9 + file_index, 1e9 + file_index)
        )
    return str(directory)


def to_fahrenheit(reading):
    return reading.withField("temperature", reading["temperature"] * 1.8 + 32)


def test_lines_round_trip_through_text_files(spark, output):
    lines = [(line,) for line in [*made_up.EDGE_CASE_LINES, *[BYTE_ORDER_MARK] * 60]]
    write_lines(make_shuffled_df(spark, lines, "line STRING"), output)
    assert_same_rows(read_lines(spark, output), lines)


def test_text_lines_are_ordered_by_file_mtime_and_position(
    spark, tmp_path, output, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4"})
    source = LineSource(
        write_text_files(tmp_path / "in", b"a\r\nb\r\n\r\na\r\n", b"", b"a\nb"),
        "text",
        files_per_batch=2,
    )
    assert [row.line for row in source.read(spark).orderBy("seq").collect()] == [
        "a",
        "b",
        "",
        "a",
        "a",
        "b",
    ]
    feeds.count_words_live(spark, source, output)
    counts = to_tuples(spark.read.parquet(output).orderBy("seq").select("word", "n"))
    assert counts == [("a", 1), ("b", 1), ("", 1), ("a", 2), ("a", 3), ("b", 2)]


def test_large_text_file_is_streamed_by_multiple_tasks_in_line_order(
    spark, tmp_path, output, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        }
    )
    lines = [str(number) for number in range(20_000)]
    source = LineSource(
        write_text_files(tmp_path / "in", "\n".join(lines).encode()), "text"
    )
    append_stream(
        source.stream(spark).withColumn("task", spark_partition_id()),
        output,
        RunOptions(),
    )
    streamed, tasks = zip(
        *to_tuples(spark.read.parquet(output).orderBy("seq").select("line", "task"))
    )
    assert list(streamed) == lines and len(set(tasks)) > 4


def test_ingest_keeps_raw_copy_maps_readings_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    source = write_text_files(tmp_path / "in", b"s,1,100\nbad\n")
    cli.main(
        [
            "ingest-files",
            "--source",
            source,
            "--output",
            output,
            "--mapping",
            f"{__name__}:to_fahrenheit",
        ],
        spark,
    )
    assert_same_rows(
        read_output(spark, output, "label STRING, line STRING, temperature DOUBLE"),
        [
            ("source", "s,1,100", None),
            ("source", "bad", None),
            ("map", "s,1,100", 212.0),
            ("quarantine", "bad", None),
        ],
    )
    with pytest.raises(FileExistsError, match="already exists"):
        archive.ingest_files(spark, source, output)
    with pytest.raises((PySparkException, Py4JJavaError), match="malformed input: bad"):
        archive.ingest_files(spark, source, str(tmp_path / "strict"), strict=True)
    assert not list((tmp_path / "strict").glob("label=*"))


def test_split_and_merge_applies_mapping_per_branch(spark, tmp_path, output):
    archive.split_and_merge(
        spark,
        write_text_files(tmp_path / "in", b"sensor_1,1,0\nsensor_10,1,0"),
        output,
        to_fahrenheit,
    )
    assert_same_rows(
        spark.read.parquet(output),
        [("red", "sensor_1", 1, 32.0), ("black", "sensor_10", 1, 0.0)],
    )


def test_one_malformed_line_quarantines_entire_file(spark, tmp_path, output):
    archive.load_valid_files(
        spark,
        LineSource(
            write_text_files(tmp_path / "in", b"a,1,1\nb,2,2", b"c,3,3\n\n"), "text"
        ),
        output,
    )
    assert_same_rows(
        read_output(spark, label_path(output, "readings"), READING_SCHEMA),
        [("a", 1, 1.0), ("b", 2, 2.0)],
    )
    assert_same_rows(
        read_output(spark, label_path(output, "quarantine"), "line STRING"),
        [("c,3,3",), ("",)],
    )
    assert_same_rows(
        read_output(spark, label_path(output, "report"), "first_invalid_line BIGINT"),
        [(None,), (2,)],
    )


def test_published_readings_round_trip(spark, tmp_path, output):
    feed = write_landing_batches(
        tmp_path / "feed",
        "feed_lines",
        [(1, at(0), "\xe9,+01,4e-4"), (2, at(0), "junk")],
    )
    log = str(tmp_path / "log")
    cli.main(
        [
            "publish-readings",
            "--source-location",
            feed,
            "--topic-location",
            log,
            "--topic-name",
            "sensor",
        ],
        spark,
    )
    landed_log.read_back_published(spark, log, "sensor", output)
    assert_same_rows(
        read_output(spark, output, f"label STRING, {READING_SCHEMA}"),
        [("readings", "\xe9", 1, 0.0004)],
    )


def test_plain_text_files_are_published_with_consecutive_offsets(
    spark, tmp_path, output
):
    topic = Topic(str(tmp_path / "log"), "sensor", start="earliest")
    for content in (b"a,1,1\njunk\nb,2,2", b"c,3,3"):
        feeds.publish_readings(
            spark, LineSource(write_text_files(tmp_path / "in", content), "text"), topic
        )
    topics.land_positions(spark, topic, output)
    expected = [
        f"0,{n},SensorReading{{sensorId='{'abc'[n]}', timestamp={n + 1}, temp={n + 1}.0}}"
        for n in range(3)
    ]
    assert_same_rows(spark.read.parquet(output).select("line"), zip(expected))


def test_topics_sharing_log_directory_stay_readable_without_offset_gaps(
    spark, tmp_path, output
):
    log = write_landing_batches(tmp_path / "log", "topic_records", records(b"a", b"b"))
    feed = write_landing_batches(
        tmp_path / "feed",
        "feed_lines",
        [(7, at(0), "s,1,1"), (157, at(0), "s,2,2")],
        [(900, at(0), "s,3,3")],
    )
    for name in ("sensor", "_copy/of it"):
        feeds.publish_readings(
            spark, LineSource(feed, files_per_batch=1), Topic(log, name)
        )
    records_df = read_table(spark, log, "topic_records")
    assert_same_rows(
        records_df.groupBy("topic").count(),
        [("test", 2), ("sensor", 3), ("_copy/of it", 3)],
    )
    assert find_offset_gaps(records_df).isEmpty()
    topics.land_values(spark, Topic(log, "test", start="earliest"), output)
    assert_same_rows(spark.read.parquet(output), [(0, "a"), (1, "b")])


def test_shard_depends_only_on_sensor_id(spark, awkward_tables, output):
    sharded = readings_keyed_by_sensor(spark, awkward_tables)
    assert_same_rows(
        sharded.drop("shard"),
        load_table(spark, awkward_tables, "readings").drop("arrival_time"),
    )
    assignments = set(to_tuples(sharded.select("sensor_id", "shard")))
    fleet.shard_readings(
        spark,
        [(0, sensor_id, None, None, None) for sensor_id, _ in assignments],
        output,
    )
    assert_same_rows(
        spark.read.parquet(output).select("sensor_id", "shard"), assignments
    )


def test_cli_discovers_jobs_and_applies_argument_defaults():
    parser = cli.build_parser()
    args = parser.parse_args(
        [
            "ingest-integers",
            "--topic-location",
            "l",
            "--topic-name",
            "n",
            "--output",
            "o",
        ]
    )
    assert (args.restarts, args.topic_start, args.strict) == (3, "latest", False)
    assert {"count-words", "alert-on-jumps", "copy-table", "run-sensor-logic"} <= set(
        cli.discover_jobs()
    )
    assert "readings-table" not in cli.discover_jobs()


def test_kafka_consumer_options_include_group_id_and_starting_offsets():
    assert Topic(
        "kafka://one.example:9092", "sensor", group="g", batch_limit=5
    ).consumer_options() == {
        "kafka.bootstrap.servers": "one.example:9092",
        "subscribe": "sensor",
        "startingOffsets": "latest",
        "kafka.group.id": "g",
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_records_work_with_ordered_operators(spark, any_layout):
    schema = (
        "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [
        (b"s,99,20", "t", 1, 0, at(1)),
        (b"s,300,25", "t", 0, 5, at(1.000002)),
        (b"s,98,40", "t", 0, 6, at(1.000002)),
    ]
    readings = parse_log_readings(
        from_kafka_records(make_shuffled_df(spark, rows, schema))
    )
    assert to_tuples(
        jump_alerts(readings).select("log_offset", "previous_temperature")
    ) == [(6, 25.0)]
    assert to_tuples(
        filter_late_records(readings, "ts", "seq", 5, 10).select(
            "log_offset", "watermark"
        )
    ) == [(6, 290)]


def test_non_monotonic_kafka_timestamps_do_not_reorder_partition(
    spark, tmp_path, output, monkeypatch
):
    schema = (
        "value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    rows = [
        (b"s,1,20", "t", 0, 0, at(10)),
        (b"s,1,28", "t", 0, 1, at(9)),
        (b"s,1,36", "t", 0, 2, at(11)),
    ]
    make_shuffled_df(
        spark, [*rows, (b"s,1,50", "t", 1, 0, at(12))], schema
    ).write.parquet(str(tmp_path / "broker"))
    stream_df = from_kafka_records(
        spark.readStream.schema(schema).parquet(str(tmp_path / "broker"))
    )
    monkeypatch.setattr(Topic, "subscribe", lambda *_: stream_df)
    topics.alert_on_jumps(spark, Topic("kafka://made-up.example:9092", "t"), output)
    assert_same_rows(
        spark.read.parquet(output).select("previous_temperature", "temperature"),
        [(36.0, 50.0)],
    )


@pytest.fixture
def database(spark) -> str:
    """Return the JDBC URL of an embedded, in-memory Derby database. No server is required."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def test_copy_table_handles_empty_jdbc_table(spark, database, output):
    make_shuffled_df(spark, [], "NUM BIGINT").write.jdbc(database, "numbers")
    cli.main(
        f"copy-table --url {database} --table numbers --column num --ranges 2 --output {output}".split(),
        spark,
    )
    assert spark.read.parquet(output).isEmpty()


def test_write_once_is_atomic_and_idempotent(spark, output):
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_once(
            spark.range(9).filter("assert_true(id < 8) IS NULL"), f"{output}/part"
        )
    assert read_output(spark, output, "id BIGINT").isEmpty()
    assert [write_once(spark.range(n), f"{output}/part") for n in (1, 5)] == [
        True,
        False,
    ]
    assert spark.read.parquet(f"{output}/part").count() == 1


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, output):
    table = KeyedTable(spark, output, "key", "key STRING, n BIGINT", compact_every=2)
    assert table.read().isEmpty()
    for version, rows in enumerate(
        [[("a", 0), (None, 0)], [("b", 1)], [(None, 2)], [("a", 3)]]
    ):
        assert table.upsert(make_shuffled_df(spark, rows, table.schema), version)
    assert not table.upsert(make_shuffled_df(spark, [("a", 99)], table.schema), 1)
    assert_same_rows(table.read(), [("a", 3), ("b", 1), (None, 2)])
    assert_same_rows(table.read(before=2), [("a", 0), ("b", 1), (None, 0)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_shared_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.new_shared_path(configured_session, "work").startswith(
        "hdfs:///shared/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_shared_path(make_cluster_session({}), "work")
