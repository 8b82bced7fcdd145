"""Utilities for processing text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.llm.expressions import text_or_empty

SLICE_BYTES = 2 << 20

T = TypeVar("T")


def map_texts(
    df: DataFrame,
    text_col: str,
    keep_cols: ColumnNames,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole texts, returning ``keep_cols`` plus the computed columns in ``schema``.

    Null texts are passed to ``func`` as empty strings. A computed column replaces a passthrough
    column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_names = [
        name
        for name in as_name_list(keep_cols)
        if name.lower() not in computed_schema.names
    ]
    output_names = [*passthrough_names, *computed_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", slice_bytes):
            yield pa.record_batch(
                [*batch.columns[1:], *func(batch["text"])], names=output_names
            )

    passthrough_cols = [
        df[name].alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    ]
    output_schema = StructType(
        [*df.select(*passthrough_names).schema, *computed_schema]
    )
    return df.select(
        text_or_empty(text_col).alias("text"), *passthrough_cols
    ).mapInArrow(map_batches, output_schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices of at most ``max_bytes`` of text plus one row."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[text_col]).to_numpy() + 1, dtype=np.int64
        )
        n_slices = -(-end_offsets[-1] // max_bytes)
        boundaries = np.unique(
            np.searchsorted(
                end_offsets,
                np.arange(n_slices + 1) * end_offsets[-1] // n_slices,
                side="right",
            )
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory until they exit.
            pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that evaluates ``factory(*args)`` once per Python worker and caches the result across tasks."""
    # A broadcast alone would pickle classes by name, which executors without this package cannot resolve.
    broadcast = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(partial(factory, *args))}
    )

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_or_create


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Equivalent to ``to_pylist``, but several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
