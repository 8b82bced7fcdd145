"""Streaming jobs that subscribe to a message topic."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from gaugeline.functions import measures as M
from gaugeline.functions.text import ordered_concat
from gaugeline.operators import ingest
from gaugeline.operators.alerts import JUMP_THRESHOLD, JumpRule
from gaugeline.operators.count_windows import CountWindows
from gaugeline.operators.delivery import POSITION_KEY, align_seq_with_offsets
from gaugeline.operators.ingest import READING_FIELDS
from gaugeline.operators.rolling import count_scan
from gaugeline.operators.scan import PrefixScan
from gaugeline.sources.sinks import QUARANTINE_LABEL, label_path
from gaugeline.sources.topics import Topic
from gaugeline.streaming.batches import Batch, run_batches
from gaugeline.streaming.logs import flag_redeliveries_incremental, publish
from gaugeline.streaming.ordered import (
    aggregate_count_windows_incremental,
    sort_by_event_time_incremental,
    scan_incremental,
)
from gaugeline.streaming.runner import (
    AVAILABLE_NOW,
    RunOptions,
    append_stream,
    bind_output_to_checkpoint,
)
from gaugeline.streaming.windowed import (
    count_with_idle_timeout_incremental,
    count_by_event_time_incremental,
)

RELAYED_SCHEMA = "partition_id BIGINT, log_offset BIGINT, message STRING"
MEMBER_TERMINATOR = "|||"
DEFAULT_RESTART_OPTIONS = RunOptions(restarts=3, restart_delay=5.0)


def land_values(
    spark: SparkSession, topic: Topic, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Write a topic's payloads as text."""
    messages = ingest.extract_kafka_values(_subscribe(spark, topic, output, options))
    append_stream(messages.select("seq", "message"), output, options)


def land_positions(
    spark: SparkSession,
    topic: Topic,
    output: str,
    style: str = "compact",
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Write a topic's payloads with their source partition and offset."""
    lines = ingest.format_kafka_records(
        _subscribe(spark, topic, output, options), style
    )
    append_stream(
        lines.select("seq", "partition_id", "log_offset", "line"), output, options
    )


def relay_once(
    spark: SparkSession, topic: Topic, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Relay each record of a topic exactly once, dropping redeliveries no matter how late they arrive."""

    def process_batch(batch: Batch) -> None:
        messages = ingest.with_message(
            flag_redeliveries_incremental(batch).filter("NOT is_redelivered")
        )
        batch.append(messages.select("partition_id", "log_offset", "message"), output)

    log = _subscribe(spark, topic, output, options)
    run_batches(
        log.select("seq", *POSITION_KEY, "payload"), process_batch, output, options
    )


def position_windows(
    spark: SparkSession,
    topic: Topic,
    output: str,
    size: int = 1,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append count windows keyed by log position, each as text.

    A window of size 1 completes immediately and needs no state. Larger windows fill only through redeliveries.
    """
    envelopes = _parse_envelopes(_subscribe(spark, topic, output, options))
    text = concat("position", "body", lit(MEMBER_TERMINATOR))
    if size == 1:
        append_stream(
            envelopes.select("seq", text.alias("window_text")), output, options
        )
        return
    windows = CountWindows("position", "seq", size, size)
    aggregates = {"seq": F.max("seq"), "window_text": ordered_concat(text, "seq")}

    def process_batch(batch: Batch) -> None:
        batch.append(
            aggregate_count_windows_incremental(batch, windows, aggregates).select(
                *aggregates
            ),
            output,
        )

    run_batches(
        envelopes.select("seq", "position", "body"), process_batch, output, options
    )


def pair_records(
    spark: SparkSession,
    topic: Topic,
    output: str,
    keyed_by_body: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Group all of a topic's records into consecutive pairs, and append each pair as text.

    Each record's text starts with its key: its position, or its body if ``keyed_by_body`` is set.
    Keys do not affect the pairing.
    """
    text = concat("body", "position") if keyed_by_body else concat("position", "body")
    scan = PrefixScan(
        None, "seq", so_far={"number": M.count()}, before={"earlier": M.latest("text")}
    )

    def process_batch(batch: Batch) -> None:
        pairs = scan_incremental(batch, scan).filter("number % 2 = 0")
        batch.append(
            pairs.selectExpr(
                "number div 2 AS pair_no", "earlier || text AS window_text"
            ),
            output,
        )

    records = _parse_envelopes(_subscribe(spark, topic, output, options)).select(
        "seq", text.alias("text")
    )
    run_batches(records, _with_offset_ordering(topic, process_batch), output, options)


def ingest_integers(
    spark: SparkSession,
    topic: Topic,
    output: str,
    strict: bool = False,
    options: RunOptions = DEFAULT_RESTART_OPTIONS,
) -> None:
    """Parse a topic of 32-bit integers into the output labelled ``integers``.

    Invalid records are quarantined with their position, or fail the run if ``strict`` is set.
    """

    def process_batch_permissive(batch: Batch) -> None:
        valid = batch.rows.filter("is_valid")
        invalid = batch.rows.filter("NOT is_valid")
        batch.append(valid.select("seq", "n"), label_path(output, "integers"))
        batch.append(
            invalid.select("seq", *POSITION_KEY, "payload"),
            label_path(output, QUARANTINE_LABEL),
        )

    def process_batch_strict(batch: Batch) -> None:
        batch.append(batch.rows.select("seq", "n"), label_path(output, "integers"))

    messages = ingest.with_message(_subscribe(spark, topic, output, options))
    parsed = ingest.parse_ints(messages, "fail" if strict else "flag", "message")
    run_batches(
        parsed,
        process_batch_strict if strict else process_batch_permissive,
        output,
        options,
    )


def count_event_windows(
    spark: SparkSession,
    topic: Topic,
    output: str,
    size: int = 5,
    delay: int = 10,
    partitions: int | None = None,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append the number of readings in each event-time window once, when the window closes.

    A window closes at the first reading ``delay`` seconds past its end. If ``partitions`` (the number
    of partitions with readings) is set, it stays open until each partition has delivered such a reading.
    If the set of active partitions changes over time, use :func:`count_windows_past_idle`.
    """
    partition_args = () if partitions is None else ("partition_id", partitions)

    def process_batch(batch: Batch) -> None:
        counts, _ = count_by_event_time_incremental(
            batch, "ts", "seq", size, delay, *partition_args
        )
        batch.append(counts.filter("is_final").drop("is_final"), output)

    readings = ingest.parse_log_readings(_subscribe(spark, topic, output, options))
    valid_readings = readings.filter(ingest.has_valid_event_time()).select(
        "seq", "partition_id", "ts"
    )
    run_batches(
        valid_readings, _with_offset_ordering(topic, process_batch), output, options
    )


def count_windows_past_idle(
    spark: SparkSession,
    topic: Topic,
    output: str,
    size: int = 5,
    delay: int = 10,
    idle: int = 20,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append event-time window counts using the minimum watermark across non-idle partitions.

    A partition is idle while its latest arrival is more than ``idle`` seconds behind the latest overall.
    New and reactivated partitions are picked up while the job runs. ``closed_seq`` is the ``seq`` of
    the reading that closed the window.
    """

    def process_batch(batch: Batch) -> None:
        closed_windows = count_with_idle_timeout_incremental(
            batch, "ts", "arrival_time", "seq", size, delay, "partition_id", idle
        )
        batch.append(closed_windows.withColumnRenamed("seq", "closed_seq"), output)

    readings = ingest.parse_log_readings(
        _subscribe(spark, topic, output, options)
    ).filter(ingest.has_valid_event_time())
    run_batches(
        readings.select("seq", "partition_id", "ts", "arrival_time"),
        _with_offset_ordering(topic, process_batch),
        output,
        options,
    )


def number_readings(
    spark: SparkSession,
    topic: Topic,
    output: str,
    key: str = "sensor_id",
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Assign 1-based row numbers to a topic's readings per ``sensor_id`` or ``partition_id``."""
    readings = ingest.parse_log_readings(
        _subscribe(spark, topic, output, options)
    ).select("seq", key)

    def process_batch(batch: Batch) -> None:
        batch.append(scan_incremental(batch, count_scan(key, "seq")), output)

    run_batches(readings, _with_offset_ordering(topic, process_batch), output, options)


def alert_on_jumps(
    spark: SparkSession,
    topic: Topic,
    output: str,
    threshold: float = JUMP_THRESHOLD,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Append an alert whenever a sensor's temperature on a topic jumps by more than ``threshold``."""
    rule = JumpRule(threshold=threshold)

    def process_batch(batch: Batch) -> None:
        alerts = scan_incremental(batch, rule.scan).filter(rule.is_alert)
        batch.append(ingest.format_readings(alerts, "alert"), output)

    readings = ingest.parse_log_readings(_subscribe(spark, topic, output, options))
    run_batches(
        readings.select("seq", *READING_FIELDS),
        _with_offset_ordering(topic, process_batch),
        output,
        options,
    )


def alert_in_event_time(
    spark: SparkSession,
    topic: Topic,
    alerts: Topic,
    output: str,
    threshold: float = JUMP_THRESHOLD,
    delay: int = 10,
    end_of_input: bool = False,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Detect a topic's temperature jumps in event-time order, and publish each once to the ``alerts`` topic.

    Every delivery also goes to one labelled output: ``redelivered``, ``quarantine``, ``late`` (more than
    ``delay`` seconds behind) or ``judged``. A reading is evaluated as soon as no on-time reading can precede it.
    With ``end_of_input``, readings still buffered when the run stops are also evaluated.
    """
    rule = JumpRule(order=["ts", "seq"], threshold=threshold)
    is_valid_reading = col("is_valid") & ingest.has_valid_event_time()

    def process_batch(batch: Batch) -> None:
        parsed = ingest.parse_log_readings(flag_redeliveries_incremental(batch), "flag")
        # Only quarantined records still need the raw payload.
        records = batch.hold(
            parsed.withColumn("payload", when(~is_valid_reading, col("payload")))
        )
        new_records = records.filter("NOT is_redelivered")
        readings = new_records.filter(is_valid_reading).select(
            "seq", "arrival_time", *READING_FIELDS
        )
        ready, late = sort_by_event_time_incremental(
            batch.step("waiting", readings, is_held=True), "ts", "seq", delay
        )
        with_previous = scan_incremental(
            batch.step("previous", ready, is_held=True), rule.scan, store_seed=True
        )
        evaluated = batch.hold(with_previous.withColumn("is_alert", rule.is_alert))
        outputs = {
            "redelivered": records.filter("is_redelivered").select(
                "seq", *POSITION_KEY
            ),
            QUARANTINE_LABEL: new_records.filter(~is_valid_reading).select(
                "seq", *POSITION_KEY, "payload"
            ),
            "late": late,
            "judged": evaluated,
        }
        for label, df in outputs.items():
            batch.append(df, label_path(output, label))
        messages = ingest.format_readings(evaluated.filter("is_alert"), "message")
        publish(batch.step("published", messages), alerts, rule.order)

    if not alerts.servers:
        bind_output_to_checkpoint(
            spark, alerts.partition_folder(0), options.checkpoint_for(output)
        )
    log = _subscribe(spark, topic, output, options)
    run_batches(
        log,
        _with_offset_ordering(topic, process_batch),
        output,
        options,
        end_of_input=end_of_input,
    )


def count_records(
    spark: SparkSession, topic: Topic, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Count a topic's deliveries, appending the running total after each micro-batch.

    The counter is kept in Spark's state store and checkpointed together with the source offsets.
    """
    total = _subscribe(spark, topic, output, options).agg(count("*").alias("n"))
    run_batches(
        total,
        lambda batch: batch.append(batch.rows, output),
        output,
        options,
        "complete",
    )


def _subscribe(
    spark: SparkSession, topic: Topic, output: str, options: RunOptions
) -> DataFrame:
    return topic.subscribe(spark, options.checkpoint_for(output))


def _with_offset_ordering(
    topic: Topic, handler: Callable[[Batch], None]
) -> Callable[[Batch], None]:
    """Wrap ``handler`` so that it receives rows whose ``seq`` follows offset order.

    File-backed topics need no wrapper, because their ``seq`` is already the true delivery order.
    """
    if not topic.servers:
        return handler
    return lambda batch: handler(
        replace(batch, rows=align_seq_with_offsets(batch.held_rows))
    )


def _parse_envelopes(log: DataFrame) -> DataFrame:
    return ingest.split_envelope(ingest.format_kafka_records(log, "envelope"))
