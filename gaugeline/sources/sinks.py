"""Parquet sinks that never overwrite or delete existing data."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline.sources import storage

QUARANTINE_LABEL = "quarantine"

# For short-lived, rarely read files: disabling dictionary encoding makes writes about a third faster.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def label_path(output_dir: str, label: str) -> str:
    """Return the partition path for ``label``. Spark discovers it as a ``label`` partition column."""
    return f"{output_dir}/label={label}"


def write_labelled(outputs: Mapping[str, DataFrame], output_dir: str) -> None:
    """Write the DataFrames to their label partitions concurrently, publishing only after all writes succeed."""
    spark = next(iter(outputs.values())).sparkSession
    paths = [label_path(output_dir, label) for label in outputs]
    for path in paths:
        if storage.exists(spark, path):
            raise FileExistsError(f"{path} already exists")
    staging_paths = run_together(
        spark, [partial(_write_to_staging, df, output_dir) for df in outputs.values()]
    )
    for staging_path, path in zip(staging_paths, paths):
        storage.rename(spark, staging_path, path)


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` idempotently. Return True if written, or False if ``path`` already exists.

    Files are staged in a hidden sibling folder that is then renamed, so ``path`` never contains
    partial output. The file system must support atomic folder renames.
    """
    if storage.exists(df.sparkSession, path):
        return False
    storage.rename(
        df.sparkSession, _write_to_staging(df, posixpath.dirname(path)), path
    )
    return True


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a job's output. The result is empty if no files exist yet."""
    struct_type = StructType.fromDDL(schema)
    paths = [path] if storage.exists(spark, path) else []
    return spark.read.schema(struct_type).parquet(*paths).select(*struct_type.names)


def run_together(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]


def _write_to_staging(df: DataFrame, parent: str) -> str:
    staging_path = posixpath.join(parent, f"_unfinished-{uuid.uuid4().hex}")
    df.write.parquet(staging_path)
    return staging_path
