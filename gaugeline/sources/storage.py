"""Utilities for the cluster's shared file system."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def max_numbered_entry(spark: SparkSession, path: str) -> int | None:
    """Return the largest numeric entry name in a folder, or None if there is none."""
    return max(
        map(int, filter(str.isdigit, list_child_names(spark, path))), default=None
    )


def count_parquet_rows(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    jvm, (_, hadoop_path) = spark._jvm, _resolve_path(spark, unquote(uri))
    input_file_class = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    input_file = input_file_class.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        return reader.getRecordCount()


def make_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, preserving the partition layout. Safe to resume."""
    for name in list_child_names(spark, source):
        if "=" in name:
            move_files(spark, f"{source}/{name}", f"{target}/{name}")
        elif not name.startswith(("_", ".")):
            rename(spark, f"{source}/{name}", f"{make_folder(spark, target)}/{name}")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    path = make_folder(spark, new_shared_path(spark, purpose))
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared temporary folder and delete it when the context exits."""
    path = make_folder(spark, new_shared_path(spark, purpose))
    try:
        yield path
    finally:
        delete_temp_folder(spark, path)


def delete_temp_folder(spark: SparkSession, own_folder: str) -> None:
    """Delete a temporary folder created by this process. Never use on inputs, outputs or earlier runs' data."""
    file_system, hadoop_path = _resolve_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_fallback_folder()


@cache
def _local_fallback_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gaugeline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
