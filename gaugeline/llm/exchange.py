"""Request/reply shuffle of arrays between blocks, with one row per (sender, receiver) pair.

Shuffling billions of small entries as individual rows is too expensive, so each block sends one row
of list columns to each receiver. Replies align with requests by position, so they need no join key.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from gaugeline.llm.batches import to_list_array, lengths_to_offsets

ADDRESS_SCHEMA = "receiver BIGINT, sender BIGINT"

# Parquet options for multi-megabyte rows: keep row groups small to limit reader memory.
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def build_requests(
    sender: int, receivers: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group entries by ``receivers`` into one request row per receiver."""
    order = np.argsort(downcast_integers(receivers), kind="stable")
    unique_receivers, sizes = np.unique(receivers[order], return_counts=True)
    return replies(
        sender,
        unique_receivers,
        sizes,
        **{name: values[order] for name, values in columns.items()},
    )


def replies(
    sender: int, receivers: np.ndarray, sizes: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message per receiver by splitting each column into consecutive slices of the given ``sizes``."""
    offsets = lengths_to_offsets(sizes)
    address = {
        "receiver": receivers.astype(np.int64),
        "sender": np.full(len(receivers), sender),
    }
    return pa.table(
        address
        | {name: to_list_array(offsets, values) for name, values in columns.items()}
    )


def flatten_list_column(messages: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single array, preserving row order."""
    return pc.list_flatten(messages[column]).to_numpy()


def list_lengths(messages: pa.Table, column: str) -> np.ndarray:
    return pc.list_value_length(messages[column]).to_numpy()


def gather_replies(
    messages: pa.Table, column: str, receivers: np.ndarray
) -> np.ndarray:
    """Return the reply values in the original order of the entries sent to ``receivers``."""
    values = flatten_list_column(messages.sort_by("sender"), column)
    ordered = np.empty_like(values)
    ordered[np.argsort(downcast_integers(receivers), kind="stable")] = values
    return ordered


def map_blocks(
    blocks: DataFrame,
    build_messages: Callable[[pa.Table], pa.Table],
    payload_schema: str,
) -> DataFrame:
    """Apply ``build_messages`` to each stored block, passed as a single-row table, and return the messages."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from build_messages(pa.table(batch.slice(i, 1))).to_batches()

    return blocks.mapInArrow(map_batches, f"{ADDRESS_SCHEMA}, {payload_schema}")


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after splitting them into byte planes."""
    values = downcast_integers(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return bytes([values.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def decompress_integers(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.decompress(memoryview(compressed)[1:]), np.uint8
    ).reshape(compressed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()
