"""Streaming jobs that process live text feeds from a landing directory."""

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gaugeline.functions import measures as M
from gaugeline.operators import mapping, time_windows
from gaugeline.operators.alerts import JUMP_THRESHOLD, JumpRule
from gaugeline.operators.count_windows import CountWindows
from gaugeline.operators.ingest import (
    READING_FIELDS,
    complete,
    format_readings,
    parse_line_readings,
    parse_readings,
)
from gaugeline.operators.mapping import BatchMapping, Parameter, Resource
from gaugeline.operators.rolling import count_scan
from gaugeline.operators.routing import co_map
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.time_windows import WINDOW_BOUND_COLS, TimeWindows
from gaugeline.operators.words import tokenize
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.sources.lines import LineSource
from gaugeline.sources.tables import stream_table
from gaugeline.sources.topics import Topic
from gaugeline.streaming.batches import Batch, run_batches
from gaugeline.streaming.logs import publish
from gaugeline.streaming.ordered import (
    aggregate_count_windows_incremental,
    scan_incremental,
)
from gaugeline.streaming.runner import AVAILABLE_NOW, RunOptions, append_stream
from gaugeline.streaming.windowed import aggregate_windows_incremental, upsert_windows


def count_words_live(
    spark: SparkSession,
    source: LineSource,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append a row for each word occurrence in a text feed, with the word's running count."""
    words = tokenize(source.stream(spark).select("seq", "line"))
    scan = count_scan("word", ["seq", "pos"])
    run_batches(
        words,
        lambda batch: batch.append(scan_incremental(batch, scan), output),
        output,
        options,
    )


def window_words_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`count_words_per_window`."""
    schema = "window_start BIGINT, window_end BIGINT, word STRING, n BIGINT"
    return KeyedTable(spark, path, ["window_start", "word"], schema)


def count_words_per_window(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 20,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Upsert a text feed's word counts per arrival-time window. Late data is never dropped."""
    table = window_words_table(spark, output)

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*WINDOW_BOUND_COLS, "word").agg(
            F.sum("n").alias("n")
        )

    def process_batch(batch: Batch) -> None:
        upsert_windows(
            batch, table, tokenize(batch.rows).withColumn("n", lit(1)), sum_counts
        )

    lines = (
        TimeWindows(size)
        .assign(source.stream(spark), "arrival_time")
        .select(*WINDOW_BOUND_COLS, "line")
    )
    run_batches(lines, process_batch, output, options)


def publish_readings(
    spark: SparkSession,
    source: LineSource,
    topic: Topic,
    partition: int = 0,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Publish each valid line of a feed to a topic, as a reading in display format.

    For a file-backed topic, each producer must use a different ``partition``.
    """
    if topic.servers and not options.checkpoint:
        raise ValueError("publishing to a broker needs a checkpoint folder")
    messages = format_readings(parse_readings(source.stream(spark)), "message").select(
        "seq", "arrival_time", "message"
    )
    job_dir = options.checkpoint if topic.servers else topic.partition_folder(partition)
    run_batches(
        messages,
        lambda batch: publish(batch, topic, "seq", partition),
        job_dir,
        options,
    )


def map_with_resource(
    spark: SparkSession,
    source: LineSource,
    output: str,
    open_resource: Callable[[], Resource],
    map_batch: Callable[[pa.RecordBatch, Resource], pa.RecordBatch],
    close_resource: Callable[[Resource], object],
    schema: str | None = None,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Map a feed's readings with a resource that each task opens once and always closes."""
    readings = parse_line_readings(source.stream(spark))
    mapped = mapping.map_with_resource(
        readings, open_resource, map_batch, close_resource, schema or readings.schema
    )
    append_stream(mapped, output, options)


def map_with_parameter(
    spark: SparkSession,
    source: LineSource,
    output: str,
    set_up: Callable[[Parameter], BatchMapping],
    parameter: Parameter,
    schema: str | None = None,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Map a feed's readings with a function that is initialized once per job from a parameter."""
    readings = parse_line_readings(source.stream(spark))
    mapped = mapping.map_with_params(
        readings, set_up, parameter, schema or readings.schema
    )
    append_stream(mapped, output, options)


def list_window_members(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 10,
    slide: int = 2,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append each reading of a feed once for every sliding arrival-time window that contains it."""
    readings = parse_readings(source.stream(spark))
    windowed = time_windows.explode_sliding_windows(
        readings, "arrival_time", size, slide
    )
    append_stream(
        windowed.select("seq", *WINDOW_BOUND_COLS, *READING_FIELDS), output, options
    )


def track_sliding_maxima(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 20,
    slide: int = 10,
    end_of_input: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append each sensor's maximum timestamp and temperature as each sliding arrival-time window closes.

    If ``end_of_input`` is set, windows that are still open when the run stops are also flushed.
    """
    measures = {
        "max_ts": M.max_measure("ts"),
        "max_temperature": M.max_measure("temperature"),
    }

    def process_batch(batch: Batch) -> None:
        batch.append(
            aggregate_windows_incremental(
                batch, "sensor_id", "arrival_time", TimeWindows(size, slide), measures
            ),
            output,
        )

    readings = parse_readings(source.stream(spark)).select(
        "arrival_time", *READING_FIELDS
    )
    run_batches(readings, process_batch, output, options, end_of_input=end_of_input)


def window_ids_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`concat_window_ids`."""
    schema = "window_start BIGINT, window_end BIGINT, sensor_ids STRING, ts BIGINT, temperature DOUBLE"
    return KeyedTable(spark, path, "window_start", schema)


def concat_window_ids(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 10,
    offset: int = 2,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Upsert the sensor ids, concatenated in order, and the last reading of each offset arrival-time window."""
    table = window_ids_table(spark, output)

    def concat_ids(df: DataFrame) -> DataFrame:
        # Existing table rows have a null seq, so they sort before the new readings.
        last_value_cols = ["ts", "temperature"]
        return time_windows.concat_in_order(
            df, WINDOW_BOUND_COLS, "seq", "sensor_ids", last_value_cols
        ).drop("seq")

    def process_batch(batch: Batch) -> None:
        upsert_windows(batch, table, batch.held_rows, concat_ids)

    windowed = TimeWindows(size, offset=offset).assign(
        parse_readings(source.stream(spark)), "arrival_time"
    )
    updates = windowed.selectExpr(
        *WINDOW_BOUND_COLS, "seq", "sensor_id AS sensor_ids", "ts", "temperature"
    )
    run_batches(updates, process_batch, output, options)


def summarise_last_readings(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 5,
    slide: int = 2,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append the row count and ``seq`` range of each sliding count window, per sensor."""
    windows = CountWindows("sensor_id", "seq", size, slide)
    aggregates = {"seq": F.max("seq"), "n": count("*"), "first_seq": F.min("seq")}

    def process_batch(batch: Batch) -> None:
        batch.append(
            aggregate_count_windows_incremental(batch, windows, aggregates), output
        )

    run_batches(
        parse_line_readings(source.stream(spark)).select("seq", "sensor_id"),
        process_batch,
        output,
        options,
    )


def merge_feeds(
    spark: SparkSession,
    typed: str,
    text: LineSource,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Union a stream of typed readings with a timestamped text feed, tagging each row with its ``origin``."""
    merged = co_map(
        stream_table(spark, typed, "readings"),
        text.stream(spark),
        lambda readings: complete(readings).selectExpr(
            "'typed' AS origin", "seq", *READING_FIELDS
        ),
        lambda lines: parse_line_readings(lines).withColumn("origin", lit("text")),
    )
    append_stream(merged, output, options)


def alert_from_history(
    spark: SparkSession,
    archive: LineSource,
    source: LineSource,
    output: str,
    threshold: float = JUMP_THRESHOLD,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append a feed's jump alerts, bootstrapping state from each sensor's last archived reading.

    The archive is only read on the first run. ``from_history`` flags alerts raised against an archived reading.
    """
    rule = JumpRule(threshold=threshold)
    scan = PrefixScan(
        rule.key,
        rule.order,
        before={**rule.scan.before, "from_history": M.latest("_old")},
    )

    def load_initial_state() -> DataFrame:
        return scan.final_values(
            parse_line_readings(archive.read(spark)).withColumn("_old", lit(True))
        )

    def process_batch(batch: Batch) -> None:
        alerts = scan_incremental(batch, scan, load_initial_state).filter(rule.is_alert)
        batch.append(alerts.drop("_old"), output)

    live_readings = parse_line_readings(source.stream(spark)).withColumn(
        "_old", lit(False)
    )
    run_batches(live_readings, process_batch, output, options)


def wall_clock_maxima(
    spark: SparkSession,
    source: LineSource,
    output: str,
    size: int = 20,
    slide: int | None = None,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Window a feed by processing time and append each sensor's maxima as windows close.

    A heartbeat row is added to every micro-batch, so windows close even when the feed is idle. A run
    that stops after consuming the available input first waits for its last window to close.
    """
    heartbeats = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    events = parse_line_readings(source.stream(spark)).unionByName(
        heartbeats.load().select(), allowMissingColumns=True
    )
    watermarked = time_windows.with_timestamp(events, name="clock").withWatermark(
        "clock", "0 seconds"
    )
    measures = {
        "n": M.count(col("sensor_id").isNotNull()),
        "max_ts": M.max_measure("ts"),
        "max_temperature": M.max_measure("temperature"),
    }
    maxima = time_windows.aggregate_time_windows(
        watermarked, "sensor_id", "clock", TimeWindows(size, slide), measures
    )
    append_stream(maxima.filter("n > 0"), output, options)
    if not options.interval:
        time.sleep(size - time.time() % (slide or size))
        append_stream(maxima.filter("n > 0"), output, options)
