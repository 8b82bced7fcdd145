"""Helpers for normalizing column arguments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnNames = str | Sequence[str] | None
ColumnOrName = Column | str


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize a column name, a sequence of names or ``None`` to a list."""
    return [names] if isinstance(names, str) else list(names or ())


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def as_sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine the given columns into a single sort key."""
    return as_column(columns[0]) if len(columns) == 1 else struct(*columns)
