"""Replay historical data through the same jobs that process live streams."""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugeline.plans.ranges import bucket_index, collect_sorted_sample
from gaugeline.plans.sizing import estimated_rows
from gaugeline.sources import storage
from gaugeline.sources.lines import write_lines
from gaugeline.sources.sinks import TEMP_WRITE_OPTIONS

MIN_INCREMENTS, MAX_INCREMENTS = 2, 4096
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 10_000_000
SAMPLES_PER_INCREMENT = 128
# Spark pads the numbers in file names to five digits.
MAX_NUMBERED_FILES = 100_000


class LandingStatus(NamedTuple):
    """The landing directory, and whether it has received the last increment."""

    path: str
    is_complete: bool


def replay(
    table: DataFrame, order: str, increments: int | None = None
) -> Iterator[LandingStatus]:
    """Replay a table into a landing directory in ascending ``order``, yielding after each increment.

    Run a streaming job on the directory after each yield: it processes the new increment as one micro-batch,
    stops, and resumes from its checkpoint for the next. By default an increment is about one wave
    of tasks. The table is copied once, without a shuffle, and the copy is removed at the end.
    """
    spark = table.sparkSession
    rows_per_core = estimated_rows(table) / spark.sparkContext.defaultParallelism
    if increments is None:
        increments = _clamp(
            rows_per_core / MAX_ROWS_PER_TASK, MIN_INCREMENTS, MAX_INCREMENTS
        )
    sample = collect_sorted_sample(
        table.select(order), increments * SAMPLES_PER_INCREMENT
    )
    boundaries = [
        sample[len(sample) * i // increments][0] for i in range(1, increments) if sample
    ]
    bucketed = table.withColumn(
        "increment",
        bucket_index(table[order], boundaries, table.schema[order].dataType),
    )
    # Only some tasks write a given increment, so cap the file size to give every core a file to read.
    rows_per_file = _clamp(
        rows_per_core / increments, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )

    with storage.scratch_folder(spark, "replay") as scratch_dir:
        staging_dir = f"{scratch_dir}/waiting"
        landing_dir = storage.make_folder(spark, f"{scratch_dir}/landing")
        writer = bucketed.write.options(
            maxRecordsPerFile=rows_per_file, **TEMP_WRITE_OPTIONS
        )
        writer.parquet(staging_dir, partitionBy="increment")
        for index in range(increments):
            if storage.exists(spark, source := f"{staging_dir}/increment={index}"):
                storage.rename(spark, source, f"{landing_dir}/{index}")
            yield LandingStatus(landing_dir, is_complete=index == increments - 1)


def replay_as_text(
    table: DataFrame, order: str, increments: int | None = None
) -> Iterator[LandingStatus]:
    """Like :func:`replay`, but write the ``line`` column as plain text files whose names sort by ``order``."""
    spark = table.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = estimated_rows(table)
    increments = increments or _clamp(
        n_rows / n_cores / MAX_ROWS_PER_TASK, MIN_INCREMENTS, MAX_INCREMENTS
    )
    n_files = _clamp(
        n_rows / MIN_ROWS_PER_TASK,
        increments,
        min(n_cores * increments, MAX_NUMBERED_FILES),
    )

    with storage.scratch_folder(spark, "replay") as scratch_dir:
        staging_dir = f"{scratch_dir}/waiting"
        landing_dir = storage.make_folder(spark, f"{scratch_dir}/landing")
        write_lines(
            table.repartitionByRange(n_files, order).sortWithinPartitions(order),
            staging_dir,
        )
        files = [
            name
            for name in storage.list_child_names(spark, staging_dir)
            if name.startswith("part-")
        ]
        for index in range(increments):
            for name in files[
                len(files)
                * index
                // increments : len(files)
                * (index + 1)
                // increments
            ]:
                storage.rename(spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}")
            yield LandingStatus(landing_dir, is_complete=index == increments - 1)


def _clamp(value: float, lower_bound: int, upper_bound: int) -> int:
    return min(max(math.ceil(value), lower_bound), upper_bound)
