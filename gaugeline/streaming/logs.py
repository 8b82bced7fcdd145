"""Detect redelivered log records and publish to a topic from within a micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gaugeline.functions.columns import ColumnNames
from gaugeline.operators import delivery
from gaugeline.operators.rolling import count_scan
from gaugeline.plans.sizing import capped_row_upper_bound
from gaugeline.sources.topics import Topic
from gaugeline.streaming.batches import Batch
from gaugeline.streaming.ordered import scan_incremental


def flag_redeliveries_incremental(batch: Batch) -> DataFrame:
    """Add ``is_redelivered`` to the batch's deliveries, with no time limit on duplicate detection.

    The state holds the contiguous offset ranges seen so far, so it grows with the log's gaps, not its record count.
    """
    if batch.is_last:
        # The end-of-input batch has no deliveries, so the offset ranges are unchanged.
        batch.carry(batch.state)
        return batch.rows.withColumn("is_redelivered", lit(False))
    batch.carry(delivery.offset_runs(batch.held_rows, batch.state))
    return delivery.flag_redelivered(batch.held_rows, batch.state)


def publish(batch: Batch, topic: Topic, order: ColumnNames, partition: int = 0) -> None:
    """Publish the ``message`` of each of the batch's rows as a keyless UTF-8 record.

    File-backed topics are written exactly once, with consecutive offsets by ``order``. No other job may
    write to the same ``partition``. Broker delivery is at least once: a failure may cause duplicates.
    """
    if topic.servers:
        batch.also(lambda: topic.send(batch.rows))
        return
    numbered = scan_incremental(batch, count_scan(None, order, "_published"))
    # An empty file would still trigger the log's subscribers, which may include this job.
    if capped_row_upper_bound(batch.held_rows, 1):
        batch.append(
            topic.as_records(numbered, partition, col("_published") - 1),
            topic.partition_folder(partition),
        )
