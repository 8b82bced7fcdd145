"""Input and output locations for running a job on a stored table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import CODEGEN_CACHE_SETTINGS, using_settings
from gaugeline.sources.lines import LineSource, write_lines
from gaugeline.sources.storage import scratch_folder, new_shared_path
from gaugeline.sources.tables import load_table, table_path
from gaugeline.sources.topics import Topic
from gaugeline.streaming.replay import LandingStatus, replay, replay_as_text

READINGS_TOPIC = "test"
PUBLISHED_TOPIC = "sensor"
INTEGERS_TOPIC = "counter"


def new_output_dir(spark: SparkSession) -> str:
    """Return a new output directory in shared storage. It is not cleaned up because the query result reads from it."""
    return new_shared_path(spark, "output")


@contextmanager
def as_text_files(spark: SparkSession, data_dir: str, table: str) -> Iterator[str]:
    """Write a stored table's lines as text files and yield their temporary directory."""
    with scratch_folder(spark, "text") as temp_dir:
        write_lines(load_table(spark, data_dir, table), f"{temp_dir}/files")
        yield f"{temp_dir}/files"


def stored_lines(data_dir: str, table: str) -> LineSource:
    return LineSource(table_path(data_dir, table))


def stored_topic(data_dir: str, topic_name: str) -> Topic:
    """Return a topic that reads the stored log from the earliest offset."""
    return Topic(table_path(data_dir, "topic_records"), topic_name, start="earliest")


def replay_table(
    spark: SparkSession, data_dir: str, table: str, order: str = "seq"
) -> Iterator[LandingStatus]:
    """Replay a stored table incrementally, for jobs that maintain state across batches."""
    return _replay(load_table(spark, data_dir, table), order)


def replay_text_files(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[LineSource]:
    """Replay a stored table's lines in order as text files, yielding a source after each increment."""
    with using_settings(spark, CODEGEN_CACHE_SETTINGS):
        for landing in replay_as_text(load_table(spark, data_dir, table), "seq"):
            yield LineSource(landing.path, "text", by_name=True)


def replay_log(
    spark: SparkSession, data_dir: str, topic_name: str = READINGS_TOPIC
) -> Iterator[LandingStatus]:
    """Replay one topic's records from the stored log incrementally."""
    log = load_table(spark, data_dir, "topic_records")
    return _replay(log.filter(log["topic"] == topic_name), "seq")


def replay_topic(
    spark: SparkSession, data_dir: str, topic_name: str = READINGS_TOPIC
) -> Iterator[Topic]:
    """Replay a topic from the stored log, yielding a ``Topic`` after each increment."""
    for landing in replay_log(spark, data_dir, topic_name):
        yield Topic(landing.path, topic_name, start="earliest")


def _replay(table: DataFrame, order: str) -> Iterator[LandingStatus]:
    with using_settings(table.sparkSession, CODEGEN_CACHE_SETTINGS):
        yield from replay(table, order)
