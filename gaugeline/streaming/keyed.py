"""User-defined stateful Python processing for each key of a stream.

``applyInPandasWithState`` passes a key's rows unsorted, so order-dependent logic would have to buffer
all of them in memory. Here Spark sorts them, and the logic receives at most one Arrow batch at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, expr, lit, max_by, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.operators.folds import iter_key_runs
from gaugeline.plans.hot_keys import RANGE, HotKeys
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize
from gaugeline.streaming.batches import Batch

MAX_SPECULATION_ROUNDS = 4

_RESULT = "_result"
_BEGAN = "_began"
_STATE = "_state"
_SUMMARY = "_summary"


@dataclass(frozen=True)
class KeyedLogic:
    """Defines ``step(state, rows) -> (state, results)``, called on consecutive chunks of one key's rows.

    The state is a tuple matching ``state_schema``. It is initially None, and returning None clears it.
    The results are tuples matching ``schema``. A step may be re-executed, so it must have no side effects.

    ``forgetful`` declares that the state after many rows rarely depends on the start state, except where
    ``skip`` can derive it. This allows hot keys to be split across tasks. Setting it incorrectly affects
    performance but not results. ``skip(state, summary)`` derives the state after a range of rows from
    the SQL aggregates in ``summary`` over that range, or returns None if they do not determine it.
    """

    step: Callable[[tuple | None, pa.RecordBatch], tuple[tuple | None, Iterable[tuple]]]
    state_schema: str
    schema: str
    forgetful: bool = False
    summary: str = "count(*)"
    skip: Callable[[tuple, tuple], tuple | None] | None = None


def keyed_process(
    batch: Batch, key: ColumnNames, order: ColumnNames, logic: KeyedLogic
) -> DataFrame:
    """Apply ``logic`` to each key's rows in ascending ``order`` and return the results.

    If ``logic.forgetful`` is set, the ranges of a hot key run in parallel from speculative start states,
    and mispredicted ranges are rerun. A key has converged once each range's start state matches the
    previous range's end state. Every other key is processed by a single task per batch, in constant memory.
    """
    keys = as_name_list(key)
    rows = batch.held_rows
    prior_state = batch.state
    if prior_state is None:
        prior_state = rows.select(
            *keys, lit(None).cast(StructType.fromDDL(logic.state_schema)).alias(_STATE)
        ).limit(0)
    prior_state = prior_state.withColumn(RANGE, lit(0))
    group = [*keys, RANGE]

    def run_ranges(ranges: DataFrame, states: DataFrame) -> DataFrame:
        return batch.hold(
            _run_groups(ranges, states, group, as_name_list(order), logic)
        )

    # Use a few long ranges, so that end states are less likely to depend on start states.
    hot_keys = (
        HotKeys.find(rows, keys, order, ranges_per_partition=4)
        if logic.forgetful
        else HotKeys()
    )
    is_sequential = lit(True)
    converged_outcomes = []
    if hot_keys:
        ranges = hot_keys.with_range(rows.where(hot_keys.contains_row))
        summaries = batch.hold(
            ranges.groupBy(*group).agg(expr(f"struct({logic.summary})").alias(_SUMMARY))
        )
        range_metadata = summaries.unionByName(
            prior_state.where(hot_keys.contains_row), allowMissingColumns=True
        )
        speculative_outcomes, mismatches = _run_speculatively(
            ranges, range_metadata, keys, logic, run_ranges
        )
        is_unconverged = hot_keys.among(mismatches).contains_row
        is_sequential = ~hot_keys.contains_row | is_unconverged
        converged_outcomes = [speculative_outcomes.where(~is_unconverged)]
    sequential_outcomes = run_ranges(
        rows.where(is_sequential).withColumn(RANGE, lit(0)),
        prior_state.where(is_sequential),
    )

    outcomes = reduce(DataFrame.unionByName, converged_outcomes, sequential_outcomes)
    states = (
        outcomes.where(col(_RESULT).isNull())
        .groupBy(*keys)
        .agg(max_by(_STATE, RANGE).alias(_STATE))
    )
    batch.carry(states.where(col(_STATE).isNotNull()))
    return outcomes.where(col(_RESULT).isNotNull()).select(f"{_RESULT}.*")


def _run_speculatively(
    ranges: DataFrame,
    range_metadata: DataFrame,
    keys: list[str],
    logic: KeyedLogic,
    run_ranges: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Run the ranges speculatively and return their latest outcomes and any remaining start state mismatches."""
    group = [*keys, RANGE]
    outcomes = run_ranges(ranges, range_metadata.select(*group, _STATE).limit(0))
    for rounds_left in reversed(range(MAX_SPECULATION_ROUNDS)):
        mismatches = materialize(
            _find_start_state_mismatches(outcomes, range_metadata, keys, logic.skip)
        )
        if not rounds_left or mismatches.isEmpty():
            break
        retry_groups = mismatches.select(*group, lit(True).alias("_again"))
        retained_outcomes = (
            join_lookup(outcomes, retry_groups, group, "left")
            .where("_again IS NULL")
            .drop("_again")
        )
        start_states = mismatches.where(col(_STATE).isNotNull())
        outcomes = retained_outcomes.unionByName(
            run_ranges(
                join_lookup(ranges, retry_groups, group).drop("_again"), start_states
            )
        )
    return outcomes, mismatches


def _find_start_state_mismatches(
    outcomes: DataFrame,
    range_metadata: DataFrame,
    keys: list[str],
    skip: Callable | None,
) -> DataFrame:
    """Return the ranges that need a different start state, checking each key's bounded set of ranges in order."""
    schema = outcomes.select(*keys, RANGE, _STATE).schema
    arrow_schema = to_arrow_schema(schema)

    def find_key_mismatches(key_ranges: pa.Table) -> pa.Table:
        expected_state, mismatches = None, []
        for row in key_ranges.sort_by(RANGE).to_pylist():
            start_state, end_state, summary = (
                row[name] and tuple(row[name].values())
                for name in (_BEGAN, _STATE, _SUMMARY)
            )
            # Compare by repr so that NaN values in the states are treated as equal.
            if repr(start_state) != repr(expected_state):
                mismatches.append(row | {_STATE: expected_state})
                end_state = (
                    skip
                    and expected_state
                    and skip(expected_state, summary)
                    or end_state
                )
            expected_state = end_state
        return pa.Table.from_pylist(mismatches, arrow_schema)

    metadata_rows = outcomes.where(col(_RESULT).isNull()).unionByName(
        range_metadata, allowMissingColumns=True
    )
    non_null_aggs = [
        any_value(name, ignoreNulls=True).alias(name)
        for name in (_BEGAN, _STATE, _SUMMARY)
    ]
    range_states = metadata_rows.groupBy(*keys, RANGE).agg(*non_null_aggs)
    return range_states.groupBy(*keys).applyInArrow(find_key_mismatches, schema)


def _run_groups(
    rows: DataFrame,
    states: DataFrame,
    group: list[str],
    order: list[str],
    logic: KeyedLogic,
) -> DataFrame:
    """Run ``logic`` on each group, returning one row per result plus one with the group's start and end state."""
    state_type = StructType.fromDDL(logic.state_schema)
    result_type = StructType.fromDDL(logic.schema)
    outcome_type = rows.select(*group).schema.toNullable()
    outcome_type = (
        outcome_type.add(_RESULT, result_type)
        .add(_BEGAN, state_type)
        .add(_STATE, state_type)
    )
    # A state row has null order columns, so it sorts before its group's data rows.
    rows_and_states = rows.unionByName(states, allowMissingColumns=True).repartition(
        *group
    )
    sorted_rows = rows_and_states.sortWithinPartitions(xxhash64(*group), *group, *order)
    return sorted_rows.mapInArrow(
        partial(_run_sorted, logic.step, group, to_arrow_type(outcome_type)),
        outcome_type,
    )


def _run_sorted(
    step: Callable,
    group: list[str],
    outcome_type: pa.StructType,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(outcomes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(outcomes, outcome_type))

    current_key = start_state = state = None
    for chunk in chunks:
        rows, outcomes = chunk.drop_columns([RANGE, _STATE]), []
        for key, start, end in iter_key_runs(chunk, group):
            if key != current_key:
                if current_key:
                    outcomes.append((*current_key, None, start_state, state))
                current_key, start_state = key, None
                if (prior_state := chunk[_STATE][start].as_py()) is not None:
                    start_state = tuple(prior_state.values())
                    start = start + 1
                state = start_state
            if start < end:
                state, results = step(state, rows.slice(start, end - start))
                outcomes.extend(
                    (*current_key, result, None, None) for result in results
                )
        yield to_record_batch(outcomes)
    if current_key:
        yield to_record_batch([(*current_key, None, start_state, state)])
