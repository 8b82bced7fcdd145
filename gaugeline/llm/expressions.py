"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
)

from gaugeline.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with the empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, preventing the optimiser from inlining them into later filters and lambdas."""
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [
        df[f"`{name}`"] for name in df.columns if name.lower() not in columns
    ]
    return df.select(*passthrough_cols, inline(array(struct_col)))


def isolate_columns(
    df: DataFrame, *working_cols: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Select ``working_cols`` along with the columns of ``df``, which are aliased to avoid name collisions.

    Returns the DataFrame and a mapping from each original column name to the expression that restores it.
    """
    aliases = {name: f"given_{i}" for i, name in enumerate(df.columns)}
    aliased_df = df.select(
        *working_cols,
        *(df[f"`{name}`"].alias(alias) for name, alias in aliases.items()),
    )
    return aliased_df, {name: col(alias).alias(name) for name, alias in aliases.items()}


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array without nulls in O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(items: Column) -> Column:
        last_level = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), items, scan_step)

    return let(values, scan)
