"""Helpers for feeding synthetic rows to streaming jobs and inspecting their checkpointed state."""

from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.topics import Topic
from gaugeline.streaming.runner import RunOptions
from tests.made_up import at, write_landing_batches

RESTART_OPTIONS = RunOptions(restarts=9, restart_delay=0)


def pieces(rows: list) -> list[list]:
    """Split rows into uneven batches, including a single-row batch and an empty batch."""
    return [rows[start:end] for start, end in pairwise([0, 31, 32, 32, len(rows)])]


def make_topic(folder: Path, *record_batches: list) -> Topic:
    return Topic(
        write_landing_batches(folder, "topic_records", *record_batches),
        "test",
        start="earliest",
        batch_limit=1,
    )


def records(*payloads: bytes | None, first: int = 0) -> list[tuple]:
    return [
        (offset, "test", 0, offset, payload, at(0))
        for offset, payload in enumerate(payloads, first)
    ]


def make_arrival_readings(*sensor_arrivals: tuple[str, float]) -> list[tuple]:
    return [
        (int(second * 1e6), sensor, 0, 1.0, at(second))
        for sensor, second in sensor_arrivals
    ]


def list_state_folders(output: str) -> list[Path]:
    """List the checkpointed state folders, oldest first."""
    folders = Path(output, "_checkpoint", "carried").glob("[0-9]*")
    return sorted(
        folders, key=lambda folder: (int(folder.name.partition("-")[0]), folder.name)
    )


def read_final_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the state saved by the last batch."""
    return spark.read.parquet(str(list_state_folders(output)[-1]))
