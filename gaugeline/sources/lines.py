"""Line-oriented text I/O for plain files, sockets and a receiver's Parquet landing folder."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from gaugeline.sources.tables import stream_parquet

NUMBERED_LINE_SCHEMA = (
    "seq BIGINT, file_name STRING, arrival_time TIMESTAMP, line STRING"
)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROWS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files into a ``line`` column. Row order is not guaranteed."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def stream_lines(
    spark: SparkSession, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Return an unordered stream with a single ``line`` column.

    Use the ``text`` format with a ``path``, or ``socket`` with a ``host`` and ``port`` for experiments.
    A socket source cannot be replayed after a failure.
    """
    lines = spark.readStream.format(source_format).options(**options).load()
    return lines.select(col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new folder of text files that round-trips unchanged.

    Readers strip a byte-order mark (BOM) at the start of a file, so an extra BOM is prepended when
    a file's first line starts with one.
    """
    line = col("line")
    is_first_line = (
        monotonically_increasing_id().bitwiseAND(_ROWS_PER_PARTITION - 1) == 0
    )
    bom_prefix = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    # The explode forces the prefix to be evaluated in the tasks, even for in-memory rows.
    exploded_df = lines.select(explode(array(line)).alias("line"))
    exploded_df.select(concat(bom_prefix, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


@dataclass(frozen=True)
class LineSource:
    """A source of lines with their arrival order: ``seq``, ``file_name``, ``arrival_time`` and ``line``.

    In ``parquet`` format, the receiver supplies the metadata; missing columns are null.
    In ``text`` format, the arrival time is the file's modification time, and ``seq`` is a struct that
    sorts by that time, the file path and the position in the file. Set ``by_name`` to sort files by path
    alone when they are written concurrently and named in order. Large files are split across tasks.
    """

    location: str
    format: str = "parquet"
    files_per_batch: int | None = None
    by_name: bool = False

    def __post_init__(self):
        if self.format not in ("parquet", "text"):
            raise ValueError(f"format must be 'parquet' or 'text', not {self.format!r}")

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        if self.format == "parquet":
            return reader.schema(NUMBERED_LINE_SCHEMA).parquet(self.location)
        return self._stamp(reader.text(self.location), monotonically_increasing_id())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines from files as they arrive."""
        if self.format == "parquet":
            return stream_parquet(
                spark, self.location, NUMBERED_LINE_SCHEMA, self.files_per_batch
            )
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Streaming queries do not support monotonically_increasing_id, so number the rows with a UDF.
        # Only one boolean per row is sent to Python, not the line itself.
        row_number_udf = arrow_udf(_generate_row_numbers, "bigint").asNondeterministic()
        return self._stamp(reader.text(self.location), row_number_udf(lit(True)))

    def _stamp(self, text_df: DataFrame, row_number: Column) -> DataFrame:
        modification_time = col("_metadata.file_modification_time")
        path = col("_metadata.file_path")
        file_sort_keys = [path] if self.by_name else [modification_time, path]
        return text_df.select(
            struct(
                *file_sort_keys, "_metadata.file_block_start", row_number.alias("row")
            ).alias("seq"),
            path.alias("file_name"),
            modification_time.alias("arrival_time"),
            col("value").alias("line"),
        )


def _generate_row_numbers(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    offset = 0
    for chunk in chunks:
        yield pa.array(np.arange(offset, offset + len(chunk)))
        offset += len(chunk)
