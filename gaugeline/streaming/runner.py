"""Start, await and restart streaming queries."""

import logging
import uuid
from dataclasses import dataclass
from time import sleep

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.sources import storage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Trigger, checkpoint and restart options for a streaming job.

    Without a trigger ``interval`` such as ``"10 seconds"``, the job stops after processing all available
    input, and the next run resumes from there. ``checkpoint`` defaults to a subdirectory of the output.
    A failed run is restarted up to ``restarts`` times, ``restart_delay`` seconds apart.
    """

    checkpoint: str | None = None
    interval: str | None = None
    restarts: int = 0
    restart_delay: float = 5.0

    def checkpoint_for(self, output: str) -> str:
        return self.checkpoint or f"{output}/_checkpoint"


AVAILABLE_NOW = RunOptions()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, options: RunOptions
) -> None:
    """Run a streaming query until it terminates. Each restart resumes from the checkpoint."""
    bind_output_to_checkpoint(spark, output, options.checkpoint_for(output))
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", options.checkpoint_for(output)
    ).trigger(**trigger)
    for restarts_left in range(options.restarts, -1, -1):
        query = writer.start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if not restarts_left:
                raise
            logger.warning(
                "stream to %s failed; %d restarts left", output, restarts_left
            )
        finally:
            query.stop()
        sleep(options.restart_delay)


def append_stream(
    stream: DataFrame,
    output: str,
    options: RunOptions,
    partition_by: ColumnNames = None,
) -> None:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", output)
    run_stream(
        stream.sparkSession,
        writer.partitionBy(*as_name_list(partition_by)),
        output,
        options,
    )


def bind_output_to_checkpoint(
    spark: SparkSession, output: str, checkpoint: str
) -> None:
    """Bind an output to one checkpoint. A new one would restart batch IDs at 0 and skip batches as already written."""
    checkpoint_ids, writer_ids = (
        storage.list_child_names(spark, path)
        for path in (f"{checkpoint}/identity", f"{output}/_writer")
    )
    if writer_ids and writer_ids != checkpoint_ids:
        raise FileExistsError(
            f"{output} was written from another checkpoint; restore that or choose a new output"
        )
    if not writer_ids:
        checkpoint_id = checkpoint_ids[0] if checkpoint_ids else uuid.uuid4().hex
        storage.make_folder(spark, f"{checkpoint}/identity/{checkpoint_id}")
        storage.make_folder(spark, f"{output}/_writer/{checkpoint_id}")
