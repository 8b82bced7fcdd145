"""Jobs over a message log that a consumer has landed in Parquet."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, when

from gaugeline.functions.numeric import utc_date
from gaugeline.operators import delivery, ingest
from gaugeline.operators.delivery import POSITION_KEY
from gaugeline.operators.ingest import READING_FIELDS
from gaugeline.sources import storage
from gaugeline.sources.sinks import (
    QUARANTINE_LABEL,
    label_path,
    read_output,
    run_together,
    write_labelled,
    write_once,
)
from gaugeline.sources.tables import READING_SCHEMA, read_table, stream_table
from gaugeline.sources.topics import Topic
from gaugeline.streaming.batches import Batch, run_batches
from gaugeline.streaming.runner import AVAILABLE_NOW, RunOptions, append_stream

STORED_POSITION_SCHEMA = "partition_id BIGINT, log_offset BIGINT"
SAFE_NAME_PATTERN = r"\A[a-z][a-z0-9._-]{0,99}\z"


def read_back_published(spark: SparkSession, log: str, topic: str, output: str) -> None:
    """Parse a topic's display-format messages into typed ``readings``, and quarantine invalid records."""
    records = read_table(spark, log, "topic_records").filter(col("topic") == topic)
    parsed = ingest.parse_display_readings(
        ingest.with_message(records), "flag", "message"
    )
    outputs = {
        "readings": parsed.filter("is_valid").select("seq", *READING_FIELDS),
        QUARANTINE_LABEL: parsed.filter("NOT is_valid").select(
            "seq", *POSITION_KEY, "payload"
        ),
    }
    write_labelled(outputs, output)


def readings_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`load_readings_table`."""
    schema = f"{STORED_POSITION_SCHEMA}, {READING_SCHEMA}, event_date DATE"
    return read_output(spark, label_path(output, "readings"), schema)


def load_readings_table(
    spark: SparkSession, topic: Topic, output: str, options: RunOptions = AVAILABLE_NOW
) -> None:
    """Incrementally load a topic into a ``readings`` table partitioned by event date.

    Records that fail to parse or lack a valid event time are quarantined. The table tracks its loaded
    offset ranges, and each micro-batch is deduplicated against those ranges without scanning the stored
    rows. Loading is therefore idempotent under redeliveries and reruns, even from a new checkpoint.
    """
    loads_dir = f"{output}/_loads"
    position_cols = ["partition_id", "log_offset"]
    is_valid_reading = col("is_valid") & ingest.has_valid_event_time()

    def finalize_load(load_id: int) -> None:
        for label in ("readings", QUARANTINE_LABEL):
            storage.move_files(
                spark, f"{loads_dir}/{load_id}/{label}", label_path(output, label)
            )

    def process_batch(batch: Batch) -> None:
        last_load_id = storage.max_numbered_entry(spark, loads_dir) or 0
        finalize_load(last_load_id)
        loaded_ranges = (
            batch.rows.sparkSession.read.parquet(f"{loads_dir}/{last_load_id}/runs")
            if last_load_id
            else None
        )
        new_records = delivery.flag_redelivered(batch.held_rows, loaded_ranges).filter(
            "NOT is_redelivered"
        )
        records = batch.hold(ingest.parse_log_readings(new_records, "flag"))
        readings = records.filter(is_valid_reading).select(
            *position_cols, *READING_FIELDS, utc_date("ts").alias("event_date")
        )
        writers = {
            "readings": readings.write.partitionBy("event_date"),
            QUARANTINE_LABEL: records.filter(~is_valid_reading)
            .select(*position_cols, "payload")
            .write,
            "runs": delivery.offset_runs(batch.held_rows, loaded_ranges).write,
        }

        def commit() -> None:
            """Commit the rows and their offsets with a single rename. The subsequent file moves are resumable."""
            staging_dir = f"{loads_dir}/unfinished-{uuid.uuid4().hex}"
            run_together(
                spark,
                [
                    partial(writer.parquet, f"{staging_dir}/{name}")
                    for name, writer in writers.items()
                ],
            )
            storage.rename(spark, staging_dir, f"{loads_dir}/{last_load_id + 1}")
            finalize_load(last_load_id + 1)

        batch.also(commit)

    checkpoint = options.checkpoint_for(output)
    log = topic.subscribe(spark, checkpoint).select("seq", *POSITION_KEY, "payload")
    run_batches(log, process_batch, checkpoint, replace(options, checkpoint=checkpoint))


def resume_groups(
    spark: SparkSession,
    commits: str,
    log: str,
    output: str,
    options: RunOptions = AVAILABLE_NOW,
) -> None:
    """Deliver records to each consumer group, starting from its committed offsets.

    The offsets are snapshotted on the first run. Each group gets its own ``consumer`` partition
    directory, which is named by a hash if the group name is not a safe directory name.
    """
    offsets_path = f"{options.checkpoint_for(output)}/positions"
    committed_offsets = delivery.latest_commits(
        read_table(spark, commits, "offset_commits")
    )
    write_once(committed_offsets, offsets_path)
    committed_offsets = spark.read.schema(committed_offsets.schema).parquet(
        offsets_path
    )

    pending = delivery.unconsumed_records(
        stream_table(spark, log, "topic_records"), committed_offsets
    )
    group = col("group_name")
    partition_col = (
        when(group.rlike(SAFE_NAME_PATTERN), group)
        .otherwise(sha2(group, 256))
        .alias("consumer")
    )
    delivered = ingest.with_message(pending).select(
        group, "seq", *POSITION_KEY, "message", partition_col
    )
    append_stream(delivered, output, options, partition_by="consumer")
