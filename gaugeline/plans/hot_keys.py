"""Range partitioning of hot keys, to mitigate data skew while preserving row order.

Sampling detects the keys that would overload a shuffle partition and picks range boundaries on their
order columns. The sample only affects partitioning: results are the same for any boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, get, lit, struct, when, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructType

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.plans.ranges import array_literal, bucket_index, collect_sorted_sample
from gaugeline.plans.sizing import is_small, effective_partition_count

RANGE = "_range"
SAMPLES_PER_PARTITION = 256
MAX_SAMPLE_SIZE = 2**20
MAX_RANGES = 2**16


@dataclass(frozen=True)
class HotKeys:
    """A DataFrame's hot keys and their range boundaries. Falsy if there are no hot keys.

    All hot keys share the boundaries in ``cuts``. ``strides`` maps each key hash to the number of
    adjacent ranges that can be merged for that key without producing an oversized range.
    """

    keys: Sequence[str] = ()
    strides: Mapping[int, int] = field(default_factory=dict)
    order: StructType | None = None
    cuts: Sequence[tuple[str, ...]] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: ColumnNames,
        order: ColumnNames = None,
        ranges_per_partition: int = 16,
        tasks: int | None = None,
    ) -> "HotKeys":
        """Find the keys with more than half the rows of an average shuffle partition.

        There can be at most two per partition. Without ``key``, the whole DataFrame is one hot key.
        Pass ``tasks`` if the target partition count may exceed the session's shuffle partition count.
        """
        keys = as_name_list(key)
        order = as_name_list(order)
        if is_small(df, share=1 if keys else 1 / 3):
            return cls()
        num_partitions = max(effective_partition_count(df), tasks or 1)
        hashed_df = df.select(*order, _key_hash(keys).alias("_hash"))
        sample = collect_sorted_sample(
            hashed_df, min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLE_SIZE)
        )
        key_counts = Counter(row[-1] for row in sample)
        hot_rows = [
            row
            for row in sample
            if 2 * num_partitions * key_counts[row[-1]] > len(sample)
        ]

        step = max(
            len(sample) // min(num_partitions * ranges_per_partition, MAX_RANGES), 1
        )
        ranges_by_key = defaultdict(list)
        for index, row in enumerate(hot_rows):
            ranges_by_key[int(row[-1])].append(index // step)
        strides = {
            key_hash: _min_range_gap(range_ids[::step])
            for key_hash, range_ids in sorted(ranges_by_key.items())
        }
        return cls(
            keys,
            strides,
            hashed_df.schema[:-1],
            [row[:-1] for row in hot_rows[step::step]],
        )

    def __bool__(self) -> bool:
        return bool(self.strides)

    @cached_property
    def contains_row(self) -> Column:
        return _key_hash(self.keys).isin(list(self.strides))

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with equal order values, which cannot be split across ranges, fill a whole range."""
        return len(set(self.cuts)) < len(self.cuts)

    def among(self, df: DataFrame) -> "HotKeys":
        """Return a copy restricted to the hot keys present in ``df``, with the same ranges."""
        present_hashes = (
            df.filter(self.contains_row)
            .select(_key_hash(self.keys))
            .distinct()
            .collect()
        )
        return replace(
            self,
            strides={
                key_hash: self.strides[key_hash]
                for (key_hash,) in sorted(present_hashes)
            },
        )

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add the ``RANGE`` column: 0 for non-hot keys, increasing from 1 in sort order for hot keys."""
        return df.withColumn(RANGE, self._range if self else lit(0))

    @cached_property
    def _range(self) -> Column:
        rank = self._rank_among_cuts()
        if max(self.strides.values()) > 1:
            key_index = bucket_index(
                _key_hash(self.keys), list(map(str, self.strides)), LongType()
            )
            stride = get(
                array_literal(map(str, self.strides.values()), IntegerType()), key_index
            )
            rank = call_function("div", rank, stride).cast("int")
        return when(self.contains_row, rank + 1).otherwise(0)

    def _rank_among_cuts(self) -> Column:
        leading_values = [boundary[0] for boundary in self.cuts]
        if len(set(leading_values)) == len(set(self.cuts)):
            return bucket_index(
                col(self.order[0].name), leading_values, self.order[0].dataType
            )
        # Searching only the first column is much faster, but here it does not distinguish the boundaries.
        template = "{" + ",".join(f'"{name}":%s' for name in self.order.names) + "}"
        return bucket_index(
            struct(*self.order.names),
            [template % boundary for boundary in self.cuts],
            self.order,
        )


def _min_range_gap(range_ids: Sequence[int]) -> int:
    return max(
        min(
            (current - previous for previous, current in pairwise(range_ids)), default=1
        ),
        1,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)
