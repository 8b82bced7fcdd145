"""Jobs over typed readings. ``source`` is a Parquet directory with the ``readings`` schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, unix_micros

from gaugeline.functions import measures as M
from gaugeline.operators.folds import Fold, Reduction
from gaugeline.operators.ingest import (
    READING_FIELDS,
    complete,
    filter_finite_readings,
    timed,
)
from gaugeline.operators.lateness import event_time_counts, flag_late
from gaugeline.operators.routing import with_shard
from gaugeline.operators.sessions import END, MICROS_PER_SECOND, START, SessionWindows
from gaugeline.operators.time_windows import (
    WINDOW_BOUND_COLS,
    TimeWindows,
    aggregate_time_windows,
    with_timestamp,
)
from gaugeline.operators.window_functions import WindowLogic
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.sources.sinks import label_path, write_labelled
from gaugeline.sources.tables import from_records, read_table, stream_table
from gaugeline.streaming.batches import Batch, run_batches
from gaugeline.streaming.keyed import KeyedLogic, keyed_process
from gaugeline.streaming.ordered import (
    count_with_ttl_incremental,
    sessionize_incremental,
)
from gaugeline.streaming.runner import AVAILABLE_NOW, RunOptions, append_stream
from gaugeline.streaming.windowed import (
    count_by_event_time_incremental,
    window_apply_incremental,
    fold_windows_incremental,
)


def shard_readings(
    spark: SparkSession, source: str | Iterable, output: str, shards: int = 8
) -> None:
    """Write readings from a directory or an in-memory iterable, sharded by sensor ID.

    Every task writes to all shards, so a hot sensor produces a large shard but no straggler task.
    """
    is_path = isinstance(source, str)
    readings = (
        read_table(spark, source, "readings")
        if is_path
        else from_records(spark, source)
    )
    sharded = with_shard(readings.select("seq", *READING_FIELDS), "sensor_id", shards)
    sharded.write.parquet(output, partitionBy="shard")


def sensor_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`keep_sensor_state`."""
    schema = (
        "sensor_id STRING, n BIGINT, total DOUBLE, first_ts BIGINT, max_temperature DOUBLE, "
        "hottest_ts BIGINT, last_seq BIGINT, last_temperature DOUBLE"
    )
    return KeyedTable(spark, path, "sensor_id", schema)


def keep_sensor_state(
    spark: SparkSession, source: str, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Upsert each sensor's count, temperature sum, and hottest and latest readings into a table."""
    table = sensor_state_table(spark, output)
    max_reading = M.max_by_measure("temperature", "seq", "ts")
    updates = (
        filter_finite_readings(_stream_readings(spark, source))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n"),
            F.sum("temperature").alias("total"),
            min_by("ts", "seq").alias("first_ts"),
            max_reading.of_group()["temperature"].alias("max_temperature"),
            max_reading.of_group()["ts"].alias("hottest_ts"),
            F.max("seq").alias("last_seq"),
            max_by("temperature", "seq").alias("last_temperature"),
        )
    )
    run_batches(
        updates,
        lambda batch: batch.upsert(batch.rows, table),
        output,
        options,
        "update",
    )


def window_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`keep_window_counts`."""
    schema = "window_start BIGINT, window_end BIGINT, n BIGINT, is_final BOOLEAN"
    return KeyedTable(spark, label_path(output, "counts"), "window_start", schema)


def keep_window_counts(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 5,
    delay: int = 10,
    lateness: int = 5,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Maintain a table of event-time window ``counts`` that late readings can still update.

    Readings beyond the allowed ``lateness`` go to the output labelled ``late``.
    """
    table = window_counts_table(spark, output)

    def process_batch(batch: Batch) -> None:
        counts, late_readings = count_by_event_time_incremental(
            batch, "ts", "seq", size, delay + lateness
        )
        batch.upsert(counts, table)
        batch.append(late_readings, label_path(output, "late"))

    run_batches(timed(_stream_readings(spark, source)), process_batch, output, options)


def count_sensor_windows(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 5,
    delay: int = 10,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append each sensor's count per event-time window once Spark's built-in watermark closes it.

    That watermark only advances between micro-batches, so a late reading may still be counted.
    """
    readings = with_timestamp(
        timed(_stream_readings(spark, source)), "ts", "event_time"
    )
    watermarked = readings.withWatermark("event_time", f"{delay} seconds")
    counts = aggregate_time_windows(
        watermarked, "sensor_id", "event_time", TimeWindows(size), {"n": M.count()}
    )
    append_stream(counts, output, options)


def detect_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = 10,
    end_of_input: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append each sensor's sessions, closing a session after ``gap`` seconds of inactivity.

    With ``end_of_input``, sessions still open when the run stops are also closed and written.
    """
    arrival_us = unix_micros("arrival_time")
    sessions = SessionWindows(
        "sensor_id", arrival_us, gap * MICROS_PER_SECOND, {"n": M.count()}
    )
    column_renames = {START: "start_us", END: "end_us"}

    def process_batch(batch: Batch) -> None:
        batch.append(
            sessionize_incremental(batch, sessions).withColumnsRenamed(column_renames),
            output,
        )

    readings = complete(_stream_readings(spark, source)).select(
        "sensor_id", "arrival_time"
    )
    run_batches(readings, process_batch, output, options, end_of_input=end_of_input)


def alert_on_outages(
    spark: SparkSession,
    source: str,
    output: str,
    silence: int = 60,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append an alert as soon as a sensor has been inactive for more than ``silence`` seconds.

    Inactivity is measured against the latest arrival time across all sensors, so job downtime
    and slow runs do not trigger alerts.
    """
    gap_us = silence * MICROS_PER_SECOND
    last_row = M.max_measure(struct("last_seen_us", "last_seq"))
    sessions = SessionWindows("sensor_id", "last_seen_us", gap_us, {"last": last_row})

    def process_batch(batch: Batch) -> None:
        closed_sessions = sessionize_incremental(batch, sessions)
        batch.append(
            closed_sessions.select(
                "sensor_id", "last.*", closed_sessions[END].alias("deadline_us")
            ),
            output,
        )

    heartbeats = _stream_readings(spark, source).filter("sensor_id IS NOT NULL")
    heartbeats = heartbeats.selectExpr(
        "sensor_id", "seq AS last_seq", "unix_micros(arrival_time) AS last_seen_us"
    )
    run_batches(heartbeats, process_batch, output, options)


def fold_windows(
    spark: SparkSession,
    source: str,
    output: str,
    reduction: Reduction,
    accumulator: Fold,
    size: int = 20,
    slide: int | None = None,
    fleet_wide: bool = False,
    end_of_input: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Apply user-defined, order-dependent aggregations to each sensor's temperatures per arrival-time window.

    Results are appended as windows close. With ``fleet_wide``, windows span all sensors. With
    ``end_of_input``, windows still open when the run stops are also written.
    """
    key = None if fleet_wide else "sensor_id"
    windows = TimeWindows(size, slide)
    folds = [reduction, accumulator]

    def process_batch(batch: Batch) -> None:
        batch.append(
            fold_windows_incremental(
                batch, key, "arrival_time", windows, "seq", "temperature", folds
            ),
            output,
        )

    run_batches(
        filter_finite_readings(_stream_readings(spark, source)).drop("ts"),
        process_batch,
        output,
        options,
        end_of_input=end_of_input,
    )


def run_window_logic(
    spark: SparkSession,
    source: str,
    output: str,
    logic: WindowLogic,
    schema: str,
    size: int = 5,
    slide: int | None = None,
    delay: int = 10,
    per_sensor: bool = False,
    by_arrival: bool = False,
    end_of_input: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Apply user-defined ``logic`` to all finite readings in each window as it closes, and append the result.

    Event-time windows close ``delay`` seconds after their end; arrival-time windows (``by_arrival``) close
    at their end. With ``end_of_input``, windows still open when the run stops are also closed.
    """
    key = "sensor_id" if per_sensor else None
    readings = filter_finite_readings(_stream_readings(spark, source))
    time_col, watermark_args = (
        ("arrival_time", ()) if by_arrival else ("ts", ("seq", delay))
    )

    def process_batch(batch: Batch) -> None:
        batch.append(
            window_apply_incremental(
                batch,
                key,
                time_col,
                TimeWindows(size, slide),
                logic,
                schema,
                *watermark_args,
            ),
            output,
        )

    run_batches(
        readings if by_arrival else timed(readings),
        process_batch,
        output,
        options,
        end_of_input=end_of_input,
    )


def count_with_expiry(
    spark: SparkSession,
    source: str,
    output: str,
    silence: int = 60,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append each sensor's running count, expiring its state after ``silence`` seconds of inactivity."""

    def process_batch(batch: Batch) -> None:
        counts = count_with_ttl_incremental(
            batch, "sensor_id", "arrival_time", "seq", silence
        )
        batch.append(counts.drop("arrival_time"), output)

    readings = complete(_stream_readings(spark, source)).select(
        "seq", "sensor_id", "arrival_time"
    )
    run_batches(readings, process_batch, output, options)


def run_sensor_logic(
    spark: SparkSession,
    source: str,
    output: str,
    logic: KeyedLogic,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Apply user-defined stateful Python logic to each sensor's finite readings, in arrival order."""

    def process_batch(batch: Batch) -> None:
        batch.append(keyed_process(batch, "sensor_id", "seq", logic), output)

    run_batches(
        filter_finite_readings(_stream_readings(spark, source)).select(
            "seq", *READING_FIELDS
        ),
        process_batch,
        output,
        options,
    )


def trace_watermark(
    spark: SparkSession, source: str, output: str, size: int = 5, delay: int = 10
) -> None:
    """Annotate stored readings with the watermark at arrival, and split them into ``on_time`` and ``late``."""
    flagged = flag_late(
        timed(read_table(spark, source, "readings")), "ts", "seq", size, delay
    )
    flagged = flagged.withColumn("event_time_ms", col("ts") * 1000).drop("window_start")
    write_labelled(
        {"on_time": flagged.filter("NOT is_late"), "late": flagged.filter("is_late")},
        output,
    )


def published_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`publish_counts` and :func:`backfill_counts`."""
    schema = "window_start BIGINT, window_end BIGINT, n_on_time BIGINT, n_late BIGINT, n BIGINT"
    return KeyedTable(spark, path, "window_start", schema)


def publish_counts(
    spark: SparkSession, source: str, output: str, size: int = 5, delay: int = 10
) -> None:
    """Upsert the number of on-time readings per event-time window into the published counts table."""
    on_time_counts = _event_time_counts(spark, source, size, delay).filter(
        "n_on_time > 0"
    )
    updates = on_time_counts.selectExpr(
        *WINDOW_BOUND_COLS, "n_on_time", "0L AS n_late", "n_on_time AS n"
    )
    published_counts_table(spark, output).upsert(updates)


def backfill_counts(
    spark: SparkSession, source: str, output: str, size: int = 5, delay: int = 10
) -> None:
    """Merge the readings that were dropped as late into the published window counts.

    Late counts are overwritten rather than incremented, so the backfill is idempotent.
    """
    table = published_counts_table(spark, output)
    late_counts = (
        _event_time_counts(spark, source, size, delay)
        .filter("n_late > 0")
        .drop("n_on_time")
    )
    merged = late_counts.join(
        table.read().select(*WINDOW_BOUND_COLS, "n_on_time"), WINDOW_BOUND_COLS, "left"
    ).fillna(0)
    table.upsert(merged.withColumn("n", expr("n_on_time + n_late")))


def _stream_readings(spark: SparkSession, source: str) -> DataFrame:
    return stream_table(spark, source, "readings")


def _event_time_counts(
    spark: SparkSession, source: str, size: int, delay: int
) -> DataFrame:
    return event_time_counts(
        timed(read_table(spark, source, "readings")), "ts", "seq", size, delay
    )
