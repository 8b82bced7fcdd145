"""Readers for the sensor fleet's Parquet tables. Schemas are declared, never inferred."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.storage import is_file

READING_SCHEMA = "sensor_id STRING, ts BIGINT, temperature DOUBLE"

SCHEMAS = {
    "readings": f"seq BIGINT, {READING_SCHEMA}, arrival_time TIMESTAMP",
    "file_lines": "seq BIGINT, file_name STRING, line STRING",
    "feed_lines": "seq BIGINT, arrival_time TIMESTAMP, line STRING",
    "text_lines": "seq BIGINT, arrival_time TIMESTAMP, line STRING",
    "topic_records": (
        "seq BIGINT, topic STRING, partition_id BIGINT, log_offset BIGINT, payload BINARY, "
        "arrival_time TIMESTAMP"
    ),
    "offset_commits": (
        "group_name STRING, topic STRING, partition_id BIGINT, next_offset BIGINT, "
        "commit_time TIMESTAMP"
    ),
    "number_series": "num BIGINT",
    "events": "event_id BIGINT, user_id BIGINT, event_type STRING, value DOUBLE",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the named table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table), table)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, oldest first, using the schema of ``table``."""
    return stream_parquet(spark, path, SCHEMAS[table], files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or file. Spark accepts a single file only as a glob pattern."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)


def from_records(
    spark: SparkSession, records: Iterable, schema: str = SCHEMAS["readings"]
) -> DataFrame:
    """Create a DataFrame from in-memory records (tuples, dicts or Rows), validated against ``schema``."""
    return spark.createDataFrame(list(records), schema)
