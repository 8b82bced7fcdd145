"""Exact set membership from a cascade of Bloom filters, as a Column expression.

The first filter contains the member keys. The second contains the first filter's false positives
from a known universe, the third contains the members that are false positives of the second, and
so on until none remain (Larisch et al., 2017). A key is a member if it passes an odd number of
filters before one rejects it. The result is exact for every key in the universe, takes a few bytes
per member, and needs no join at lookup time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from gaugeline.llm.expressions import nested_literal
from gaugeline.plans.sizing import materialize

MAX_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: Sequence[int]

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, bits_per_key: int, seed: int
    ) -> "BloomFilter":
        """Build the filter with an aggregation. Only the size-checked bit array is collected to the driver."""
        n_words = n_keys * bits_per_key // 64 + 1
        n_hashes = max(round(0.69 * bits_per_key), 1)
        if 64 * n_words > MAX_FILTER_BITS:
            raise ValueError(
                f"{n_keys} keys need more than {MAX_FILTER_BITS} bits; split them"
            )
        bits = keys.select(
            explode(_bit_positions(col("key"), seed, n_hashes, n_words)).alias("bit")
        )
        masks = bits.groupBy(shiftright("bit", 6)).agg(
            bit_or(expr("shiftleft(1L, int(bit % 64))"))
        )
        nonzero_words = dict(masks.collect())
        return cls(seed, n_hashes, [nonzero_words.get(i, 0) for i in range(n_words)])

    def may_hold(self, key: Column) -> Column:
        words = nested_literal(self.words, "ARRAY<BIGINT>")
        positions = _bit_positions(key, self.seed, self.n_hashes, len(self.words))
        return forall(
            positions, lambda bit: getbit(words[shiftright(bit, 6)], bit % 64) == 1
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: int = 10
    ) -> "BloomCascade":
        """Build a cascade that separates ``members`` from all other keys in ``universe``. Both need a ``key`` column.

        The universe is scanned once, and only the keys that pass the first filter are shuffled. Null
        keys are never members, and duplicate keys count once.
        """
        included = materialize(members.select("key").dropna().distinct())
        excluded = universe.select("key").dropna()
        levels = []
        while n_keys := included.count():
            levels.append(
                BloomFilter.build(included, n_keys, bits_per_key, seed=len(levels))
            )
            false_positives = excluded.filter(levels[-1].may_hold(col("key")))
            if len(levels) == 1:
                false_positives = _set_difference(false_positives, included)
            included, excluded = materialize(false_positives), included
        return cls(levels)

    def holds(self, key: Column) -> Column:
        is_member = when(key.isNull(), False)
        for n_passed, level in enumerate(self.levels):
            is_member = is_member.when(~level.may_hold(key), n_passed % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def bloom_prefilter(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """Drop most rows whose ``key_col`` is not in ``keys``, to reduce the shuffle in a later join.

    The filter size is capped. If there are too many keys for it to be selective, ``df`` is returned unchanged.
    """
    n_keys = max(keys.count(), 1)
    bits_per_key = min(MAX_FILTER_BITS // 2 // n_keys, 8)
    if bits_per_key < 2:
        return df
    bloom_filter = BloomFilter.build(keys.toDF("key"), n_keys, bits_per_key, seed=0)
    return df.filter(bloom_filter.may_hold(col(key_col).cast(keys.schema[0].dataType)))


def _bit_positions(key: Column, seed: int, n_hashes: int, n_words: int) -> Column:
    hashes = (xxhash64(lit(seed * n_hashes + i), key) for i in range(n_hashes))
    return array(*(pmod(hashed, lit(64 * n_words)).cast("int") for hashed in hashes))


def _set_difference(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Compute a set difference with a single aggregation.

    An anti-join would be pushed below the aggregation and shuffle every row of a hot key.
    """
    combined = keys.withColumn("is_other", lit(False)).unionByName(
        other_keys.withColumn("is_other", lit(True))
    )
    return (
        combined.groupBy("key")
        .agg(F.max("is_other").alias("is_other"))
        .filter(~col("is_other"))
        .select("key")
    )
