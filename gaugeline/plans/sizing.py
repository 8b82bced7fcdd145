"""DataFrame size estimation, and size-based partitioning and materialization."""

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import using_settings
from gaugeline.sources.sinks import TEMP_WRITE_OPTIONS
from gaugeline.sources.storage import (
    count_parquet_rows,
    shared_root,
    create_temp_folder,
)

SMALL_INPUT_ROWS_KEY = "spark.gaugeline.smallInputRows"
DEFAULT_SMALL_INPUT_ROWS = 400_000
TASK_ROWS_KEY = "spark.gaugeline.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_ROW_OVERHEAD_BYTES = 8
_TYPICAL_COMPRESSION = 5
_TASKS_PER_SMALL_INPUT = 8
_MAX_FOOTERS = 32
_NON_EXPANDING_PLAN_NODES = {
    "Project",
    "Filter",
    "Aggregate",
    "Window",
    "Sort",
    "RepartitionByExpression",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_UPPER_BOUND_ATTR = "_gaugeline_most_rows"


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate without running a job. It is very large if the size is unknown."""
    return int(_get_plan_stats(df).sizeInBytes())


def estimated_rows(df: DataFrame) -> float:
    """Return Catalyst's row count if available, otherwise approximate it from the size estimate."""
    row_count = _get_plan_stats(df).rowCount()
    if row_count.isDefined():
        return int(row_count.get())
    row_bytes = (
        _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    ) / _TYPICAL_COMPRESSION
    return estimated_bytes(df) / row_bytes


def capped_row_upper_bound(df: DataFrame, threshold: float) -> float:
    """Return the estimated row count if it reaches ``threshold``, otherwise a guaranteed upper bound.

    An estimate from compressed bytes can be too low by any factor, so a low one is never trusted.
    Parquet footers give the bound when the plan cannot add rows. Otherwise the rows are counted.
    """
    estimate = estimated_rows(df)
    return estimate if estimate >= threshold else _get_row_upper_bound(df)


def is_small(df: DataFrame, share: float = 1) -> bool:
    """Return whether ``df`` is provably small enough to ignore skew. ``share`` scales the row threshold."""
    limit = _small_input_rows(df) * share
    return limit > 0 and capped_row_upper_bound(df, limit) < limit


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= limit


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def effective_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count for ``df``, reduced to avoid undersized partitions."""
    target_rows = _small_input_rows(df) / _TASKS_PER_SMALL_INPUT
    num_partitions = shuffle_partitions(df.sparkSession)
    return (
        min(
            num_partitions,
            int(capped_row_upper_bound(df, target_rows * num_partitions) / target_rows)
            + 1,
        )
        if target_rows
        else num_partitions
    )


def required_task_count(df: DataFrame) -> int | None:
    """Return the number of tasks needed to limit each to about ``spark.gaugeline.taskRows`` rows.

    Return None if one task per core is enough.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(
        _get_row_upper_bound(df)
        / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    )
    return (
        num_tasks
        if num_tasks
        > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def shuffle_by(
    df: DataFrame, columns: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Repartition before a step that buffers rows in memory, using ``num_tasks`` from :func:`required_task_count`.

    Adaptive query execution sizes tasks by compressed bytes, which are a poor predictor of memory usage.
    """
    return (
        df.repartition(num_tasks, *columns) if num_tasks else df.repartition(*columns)
    )


def repartition_for_expansion(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition before a step that multiplies the row count.

    The partition count is fixed because adaptive query execution would coalesce based on pre-expansion sizes.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    if _is_estimated_small(df):
        num_partitions = min(
            num_partitions, df.sparkSession.sparkContext.defaultParallelism
        )
    return df.repartition(num_partitions, *columns)


def materialize(
    df: DataFrame, folder: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it survives executor loss and has a known size.

    ``options`` are Parquet write options. ``folder`` defaults to an application-scoped temporary folder.
    """
    spark = df.sparkSession
    path = f"{folder or create_temp_folder(spark, 'intermediate')}/{uuid.uuid4().hex}"
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**TEMP_WRITE_OPTIONS | dict(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reusable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small enough that recomputing it is cheaper.

    Fails on a cluster without shared storage regardless of input size, so small test runs expose the problem.
    """
    shared_root(df.sparkSession)
    return df if _is_estimated_small(df) else materialize(df)


def _get_row_upper_bound(df: DataFrame) -> int:
    # Cache on the DataFrame: this module may be serialized with a task, and weak references cannot be pickled.
    if _ROW_UPPER_BOUND_ATTR not in vars(df):
        vars(df)[_ROW_UPPER_BOUND_ATTR] = _compute_row_upper_bound(df)
    return vars(df)[_ROW_UPPER_BOUND_ATTR]


def _compute_row_upper_bound(df: DataFrame) -> int:
    if _get_plan_stats(df).rowCount().isDefined():
        return int(_get_plan_stats(df).rowCount().get())
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _NON_EXPANDING_PLAN_NODES:
        node = node.child()
    if node.stats().rowCount().isDefined():
        return int(node.stats().rowCount().get())
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    if is_parquet and len(files := df.inputFiles()) <= _MAX_FOOTERS:
        return sum(count_parquet_rows(df.sparkSession, file) for file in files)
    return df.count()


def _is_estimated_small(df: DataFrame) -> bool:
    """Estimate whether ``df`` is small without running a job. Use only when either outcome keeps all cores busy."""
    return estimated_rows(df) <= _small_input_rows(df)


def _small_input_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_INPUT_ROWS_KEY, str(DEFAULT_SMALL_INPUT_ROWS))
    )


def _get_plan_stats(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan().stats()
