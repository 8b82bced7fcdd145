"""Skew-aware lookup joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.plans.hot_keys import HotKeys
from gaugeline.plans.sizing import (
    fits_broadcast,
    is_small,
    materialize,
    shuffle_partitions,
)

MAX_GROUP_ROWS_KEY = "spark.gaugeline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
STREAM_SALT_BUCKETS = 32

_SAMPLES_AT_LIMIT = 100


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` (``inner`` or ``left``) using null-safe key equality.

    ``lookup_df`` is broadcast if its estimated size or, failing that, its materialized size allows.
    Otherwise a shuffle join is used, salting hot keys and replicating only their lookup rows.
    """
    keys = as_name_list(key)
    if not fits_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), keys, how)
    if df.isStreaming:
        is_hot = lit(True)
        num_salts = STREAM_SALT_BUCKETS
        salt_hash = xxhash64(*df.columns)
    elif hot_keys := HotKeys.find(df, keys):
        # Exact duplicates have the same hash, so include the input partition ID to spread them out.
        salt_hash = xxhash64(spark_partition_id(), *df.columns)
        is_hot = hot_keys.contains_row
        num_salts = shuffle_partitions(df.sparkSession)
    else:
        return _null_safe_join(df, lookup_df, keys, how)
    return _salted_join(
        df, lookup_df, keys, how, when(is_hot, num_salts).otherwise(1), salt_hash
    )


def get_max_group_rows(df: DataFrame) -> int:
    """Return the approximate limit on rows per group that may be collected into an array."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )


def split_oversized_groups(
    df: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in an array and oversized groups (None if there are none).

    Group sizes are estimated by sampling at a rate that yields 100 rows for a group at the limit.
    The probability of missing a group twice that size is below 1e-14.
    """
    if is_small(df):
        return df, None
    keys = as_name_list(key)
    limit = get_max_group_rows(df)
    fraction = min(_SAMPLES_AT_LIMIT / limit, 1.0)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, 1)
        .groupBy(*keys)
        .agg(count("*").alias("_drawn"))
    )
    oversized_groups = materialize(
        sample_counts.filter(col("_drawn") > limit * fraction)
    )
    if oversized_groups.isEmpty():
        return df, None
    flagged_df = join_lookup(df, oversized_groups, keys, "left")
    within_limit = col("_drawn").isNull()
    return flagged_df.filter(within_limit).drop("_drawn"), flagged_df.filter(
        ~within_limit
    ).drop("_drawn")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    num_salts: Column,
    salt_hash: Column,
) -> DataFrame:
    salted_df = df.withColumn("_salt", pmod(salt_hash, num_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return _null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_aliases = {name: f"_fact_{name}" for name in keys}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
