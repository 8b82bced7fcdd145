"""Operators that project, tag, route and union rows. Only ``key_by`` requires a shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)

TagRules = Sequence[tuple[Column, Sequence[str]]]
StructMapping = Callable[[Column], Column]


def unchanged(row: Column) -> Column:
    """Return ``row`` as is. This is the identity mapping for :func:`map_fields`."""
    return row


def project(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select the given expressions, aliased to their keyword names."""
    return df.select(*[as_column(value).alias(name) for name, value in columns.items()])


def map_fields(
    df: DataFrame, fields: ColumnNames, mapping: StructMapping, keep: ColumnNames = None
) -> DataFrame:
    """Apply ``mapping`` to a struct of ``fields`` and select the ``keep`` columns plus the resulting fields."""
    mapped_df = df.withColumn("_mapped", mapping(struct(*as_name_list(fields))))
    return mapped_df.select(*as_name_list(keep), "_mapped.*")


def flat_project(
    df: DataFrame, struct_array: Column, keep: ColumnNames = None
) -> DataFrame:
    """Explode ``struct_array`` into one row per struct, retaining the ``keep`` columns."""
    return df.select(*as_name_list(keep), inline(struct_array))


def co_map(
    left: DataFrame,
    right: DataFrame,
    map_left: Callable[[DataFrame], DataFrame],
    map_right: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each input to a common schema and union the results, keeping duplicates."""
    return map_left(left).unionByName(map_right(right))


def tag_rows(df: DataFrame, rules: TagRules, default: Sequence[str] = ()) -> DataFrame:
    """Add ``tags`` from the first matching ``(condition, tags)`` rule, or ``default`` if none matches."""
    tags = _tag_array(default)
    for condition, rule_tags in reversed(rules):
        tags = when(condition, _tag_array(rule_tags)).otherwise(tags)
    return df.withColumn("tags", tags)


def tag_watched_sensor(
    readings_df: DataFrame, sensor_id: str = "sensor_1"
) -> DataFrame:
    """Apply the standard sensor tags: red and blue for ``sensor_id``, black for all others."""
    return tag_rows(
        readings_df, [(col("sensor_id") == sensor_id, ["red", "blue"])], ["black"]
    )


def filter_by_tags(tagged_df: DataFrame, *tags: str) -> DataFrame:
    """Return the rows that have any of ``tags``. A row matching several tags appears once."""
    return tagged_df.filter(_has_any_tag(tags))


def route(tagged_df: DataFrame, outputs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Emit each row once per output that matches any of its tags, with the output name in ``label``.

    All outputs are computed in a single pass over the input.
    """
    labels = array(
        *[when(_has_any_tag(tags), label) for label, tags in outputs.items()]
    )
    return (
        tagged_df.withColumn("label", explode(labels))
        .filter("label IS NOT NULL")
        .drop("tags")
    )


def key_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys``, for per-partition code that needs each key's rows co-located.

    The keyed operators do not need this: they take a ``key`` and split hot keys across partitions.
    """
    return df.repartition(*keys)


def with_shard(df: DataFrame, key: ColumnNames, num_shards: int) -> DataFrame:
    """Add ``shard``, a deterministic hash bucket of the key from 0 to ``num_shards - 1``."""
    return df.withColumn(
        "shard", pmod(xxhash64(*as_name_list(key)), lit(num_shards)).cast("int")
    )


def _tag_array(tags: Sequence[str]) -> Column:
    return lit(list(tags)).cast("array<string>")


def _has_any_tag(tags: Sequence[str]) -> Column:
    return arrays_overlap("tags", _tag_array(tags))
