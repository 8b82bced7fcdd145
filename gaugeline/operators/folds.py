"""Order-dependent, user-defined Python aggregations over the values of each group.

These aggregations cannot be parallelized within a group. Spark sorts the values and streams them
through each rule in constant memory, so groups of any size use the same code path.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeline.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_name_list,
)
from gaugeline.plans.sizing import repartition_for_expansion

STATES_COLUMN = "_states"

_MEMBER, _IS_STATE = "_member", "_is_state"


@dataclass(frozen=True)
class Fold:
    """A left fold with initial state ``start``, update function ``add`` and finalizer ``finish``.

    States are tuples matching ``state_schema``, and results are tuples matching ``schema``.
    """

    start: tuple
    add: Callable[[tuple, Any], tuple]
    finish: Callable[[tuple], tuple]
    state_schema: str
    schema: str

    def extend(self, state: tuple | None, values: list) -> tuple:
        return reduce(self.add, values, tuple(self.start) if state is None else state)


@dataclass(frozen=True)
class Reduction:
    """A left fold seeded with the first value. ``combine`` does not need to be commutative or associative."""

    combine: Callable[[Any, Any], Any]
    schema: str = "folded DOUBLE"

    @property
    def state_schema(self) -> str:
        return self.schema

    def extend(self, state: tuple | None, values: list) -> tuple:
        return (reduce(self.combine, values, *state or ()),)

    def finish(self, state: tuple) -> tuple:
        return state


Rules = Sequence[Fold | Reduction]


def fold_groups(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value_col: ColumnOrName,
    rules: Rules,
    states: DataFrame | None = None,
) -> DataFrame:
    """Apply all ``rules`` to ``value_col`` in ascending ``order``, returning one row per group of ``keys``.

    To resume in a later call, pass the output's key columns and ``STATES_COLUMN`` as ``states``.
    """
    keys, order = as_name_list(keys), as_name_list(order)
    state_type = StructType.fromDDL(
        ", ".join(
            f"rule_{i} STRUCT<{rule.state_schema}>" for i, rule in enumerate(rules)
        )
    )
    result_schema = StructType.fromDDL(", ".join(rule.schema for rule in rules))
    schema = StructType(
        [
            *df.select(*keys).schema.toNullable().add(STATES_COLUMN, state_type),
            *result_schema,
        ]
    )
    arrow_type = to_arrow_type(schema)
    # Every data row is sent to Python with a null state, which is much cheaper as flat columns than as a struct.
    state_fields = [
        {f"_{rule.name}_{name}": (rule.name, name) for name in rule.dataType.names}
        for rule in (state_type if states is not None else [])
    ]

    def finalize_group(key: tuple, rule_states: list) -> tuple:
        return (
            *key,
            tuple(rule_states),
            *(
                value
                for rule, state in zip(rules, rule_states)
                for value in rule.finish(state)
            ),
        )

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, rule_states = None, []
        for batch in batches:
            values, output_rows = to_python_list(batch[_MEMBER]), []
            is_state = to_python_list(batch[_IS_STATE])
            for key, start, end in iter_key_runs(batch, keys):
                if key != current_key:
                    output_rows += (
                        [finalize_group(current_key, rule_states)]
                        if rule_states
                        else []
                    )
                    current_key, rule_states = key, [None] * len(rules)
                if is_state[start]:
                    rule_states = [
                        tuple(batch[alias][start].as_py() for alias in fields)
                        for fields in state_fields
                    ]
                    start += 1
                rule_states = [
                    rule.extend(state, values[start:end])
                    for rule, state in zip(rules, rule_states)
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))
        if rule_states:
            yield pa.RecordBatch.from_struct_array(
                pa.array([finalize_group(current_key, rule_states)], arrow_type)
            )

    df = df.select(
        *keys,
        *order,
        as_column(value_col).alias(_MEMBER),
        lit(None).cast(state_type).alias(STATES_COLUMN),
    )
    if states is not None:
        # A state row has null order columns, so it sorts before its group's data rows.
        df = df.unionByName(
            states.select(*keys, STATES_COLUMN), allowMissingColumns=True
        )
    sorted_df = repartition_for_expansion(df, keys).sortWithinPartitions(
        xxhash64(*keys), *keys, *order
    )
    state_cols = [
        col(STATES_COLUMN)[rule][name].alias(alias)
        for fields in state_fields
        for alias, (rule, name) in fields.items()
    ]
    return sorted_df.select(
        *keys, _MEMBER, col(STATES_COLUMN).isNotNull().alias(_IS_STATE), *state_cols
    ).mapInArrow(fold_partition, schema)


def iter_key_runs(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, int, int]]:
    """Yield ``(key, start, end)`` for each run of consecutive rows with equal ``keys``."""
    codes = [
        batch[name].dictionary_encode(null_encoding="encode").indices for name in keys
    ]
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    key_values = zip(*(to_python_list(batch[name].take(starts)) for name in keys))
    for key, (start, end) in zip(
        key_values, pairwise([*starts.tolist(), batch.num_rows])
    ):
        yield key, start, end


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array like ``to_pylist``, using a much faster NumPy path when it is lossless."""
    type_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_string,
    )
    if values.null_count or not any(is_type(values.type) for is_type in type_checks):
        return values.to_pylist()
    return values.to_numpy(zero_copy_only=False).tolist()
