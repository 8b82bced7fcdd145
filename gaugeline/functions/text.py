"""Column expressions for splitting and concatenating strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    lit,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)


def split_fields(text: ColumnOrName, separator: str) -> Column:
    """Split on the ``separator`` character, dropping trailing empty fields.

    A string containing only separators yields an empty array, but an empty string yields one empty field.
    """
    text = as_column(text)
    trimmed = rtrim(text, lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(
        split(trimmed, re.escape(separator))
    )


def ordered_list(value: ColumnOrName, order_by: ColumnNames) -> Column:
    """Collect a group's values into an array, sorted by the ``order_by`` columns."""
    entries = collect_list(
        struct(*as_name_list(order_by), as_column(value).alias("_member"))
    )
    return sort_array(entries)["_member"]


def ordered_concat(text: ColumnOrName, order_by: ColumnNames) -> Column:
    """Concatenate a group's strings without a separator, sorted by the ``order_by`` columns."""
    return array_join(ordered_list(text, order_by), "")
