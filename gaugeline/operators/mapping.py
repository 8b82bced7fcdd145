"""Apply user-defined Python functions to rows, for logic that Column expressions cannot express.

Functions receive Arrow record batches, which unlike pandas distinguish NaN from null and preserve
64-bit integer precision. Batch and streaming DataFrames are handled the same way, with no shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Schema = StructType | str
BatchMapping = Callable[[pa.RecordBatch], pa.RecordBatch]
Resource = TypeVar("Resource")
Parameter = TypeVar("Parameter")


def flat_map_rows(df: DataFrame, mapper: BatchMapping, schema: Schema) -> DataFrame:
    """Map each batch to any number of rows of ``schema``."""
    return df.mapInArrow(lambda batches: map(mapper, batches), schema)


def map_rows(df: DataFrame, mapper: BatchMapping, schema: Schema) -> DataFrame:
    """Map each row to exactly one row of ``schema``."""
    return flat_map_rows(df, _enforce_row_count(mapper), schema)


def map_with_params(
    df: DataFrame,
    mapper_factory: Callable[[Parameter], BatchMapping],
    parameter: Parameter,
    schema: Schema,
) -> DataFrame:
    """Map rows with ``mapper_factory(parameter)``, which is built once on the driver and sent to the tasks."""
    return map_rows(df, mapper_factory(parameter), schema)


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], Resource],
    mapper: Callable[[pa.RecordBatch, Resource], pa.RecordBatch],
    close_resource: Callable[[Resource], object],
    schema: Schema,
) -> DataFrame:
    """Map rows using a per-task resource, such as a connection.

    Each task opens the resource before its first row and closes it after its last row or on
    failure. No resource is opened for an empty partition.
    """
    checked_mapper = _enforce_row_count(mapper)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        resource = open_resource()
        try:
            for batch in chain([first_batch], batches):
                yield checked_mapper(batch, resource)
        finally:
            close_resource(resource)

    return df.mapInArrow(map_partition, schema)


def _enforce_row_count(
    mapper: Callable[..., pa.RecordBatch],
) -> Callable[..., pa.RecordBatch]:
    def wrapper(batch: pa.RecordBatch, *args) -> pa.RecordBatch:
        mapped = mapper(batch, *args)
        if mapped.num_rows != batch.num_rows:
            raise ValueError(
                f"a mapping turned {batch.num_rows} rows into {mapped.num_rows}"
            )
        return mapped

    return wrapper
