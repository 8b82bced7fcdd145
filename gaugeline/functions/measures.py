"""Mergeable aggregates that support partial aggregation.

Applying a measure to its own partial results gives the result over all rows. This lets an
operator pre-aggregate panes, spread a hot key over many tasks, and resume from the
previous micro-batch. Null values are ignored, as in Spark's built-in aggregates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnan,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
    as_sort_key,
)


@dataclass(frozen=True, eq=False)
class Measure:
    """A per-row input expression and the aggregate function that combines its values.

    ``pick`` is set for order-dependent measures: it selects the result from an unsorted group by sort key.
    """

    value: Column
    combine: Callable[[Column], Column]
    pick: Callable[[Column, Column], Column] | None = None

    def of_group(self, order_by: ColumnNames = None) -> Column:
        if self.pick is None:
            return self.combine(self.value)
        if not order_by:
            raise ValueError(
                "'earliest' and 'latest' work only in operators that take an order"
            )
        return self.pick(
            self.value,
            when(self.value.isNotNull(), as_sort_key(as_name_list(order_by))),
        )

    def of_frame(self, window_spec: WindowSpec) -> Column:
        return self.combine(self.value).over(window_spec)


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those that satisfy ``condition``."""
    indicator = lit(1) if condition is None else coalesce(condition, lit(False))
    return Measure(indicator.cast("bigint"), F.sum)


def total(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.sum)


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.max)


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min)


def earliest(value: ColumnOrName) -> Measure:
    return Measure(
        as_column(value), lambda values: first(values, ignorenulls=True), min_by
    )


def latest(value: ColumnOrName) -> Measure:
    return Measure(
        as_column(value), lambda values: last(values, ignorenulls=True), max_by
    )


def max_by_measure(
    value: str, order_by: ColumnNames, fields: ColumnNames = None
) -> Measure:
    """Select a struct of ``order_by``, ``value`` and ``fields`` from the row with the largest ``value``.

    NaN ranks above all other values, and ties resolve to the earliest row.
    """
    value_col = col(value)
    field_names = dict.fromkeys([*as_name_list(order_by), value, *as_name_list(fields)])
    sort_keys = [
        (~isnan(value_col)).alias("_is_number"),
        (-value_col).alias("_negated"),
    ]
    return min_measure(when(value_col.isNotNull(), struct(*sort_keys, *field_names)))


def partial_aggregates(measures: Measures) -> dict[str, Column]:
    """Return each measure's partial aggregate for a single row."""
    return {name: measure.value for name, measure in measures.items()}


def merged(measures: Measures) -> dict[str, Measure]:
    """Return measures that merge partial aggregates stored in columns named after each measure."""
    return {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }


def aggregate_columns(measures: Measures, order_by: ColumnNames = None) -> list[Column]:
    """Convert measures to aliased expressions for ``groupBy(...).agg``."""
    return [
        measure.of_group(order_by).alias(name) for name, measure in measures.items()
    ]
