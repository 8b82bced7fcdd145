"""Micro-batch jobs with multiple outputs and a state table persisted between batches.

Spark's per-key state functions send all of a key's rows to one Python task. Storing state in a
table instead lets a batch use the DataFrame operators, which run in the JVM and split hot keys.

Writes are idempotent and keyed by batch ID, and each batch reads only state written by earlier
batches. When Spark retries a batch after a failure, no rows are lost or duplicated.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from gaugeline.functions.columns import ColumnNames
from gaugeline.plans.sizing import materialize
from gaugeline.session import using_settings
from gaugeline.sources import storage
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.sources.sinks import run_together, write_once
from gaugeline.streaming.carried import CarriedState
from gaugeline.streaming.runner import RunOptions, run_stream

_END_SUFFIX = "-end"
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@dataclass
class Batch:
    """A micro-batch whose writes are queued and then run concurrently after the handler returns.

    End of input is signalled by an extra empty batch that has ``is_last`` set and shares the previous
    batch's ID. If more input arrives later, the next batch has ``follows_end`` set.
    """

    rows: DataFrame
    number: int
    carried: CarriedState
    is_last: bool = False
    follows_end: bool = False
    is_held: bool = False
    _writes: list[Callable[[], bool | None]] = field(default_factory=list)
    _until_end: ExitStack = field(default_factory=ExitStack)

    @property
    def name(self) -> str:
        return f"{self.number}{_END_SUFFIX * self.is_last}"

    @cached_property
    def state(self) -> DataFrame | None:
        """The state the previous batch saved with :meth:`carry`, or None for the first batch."""
        previous_name = (
            str(self.number)
            if self.is_last
            else f"{self.number - 1}{_END_SUFFIX * self.follows_end}"
        )
        return (
            self.carried.load(self.rows.sparkSession, previous_name)
            if self._version
            else None
        )

    @cached_property
    def held_rows(self) -> DataFrame:
        """The cached rows, parsed once and with a known row count, for operators that read them repeatedly."""
        return self.rows if self.is_held else self.hold(self.rows)

    def step(self, name: str, rows: DataFrame, is_held: bool = False) -> "Batch":
        """Return a copy of this batch with new ``rows`` and separate state, for chaining stateful operators.

        Set ``is_held`` if the rows are simply selected from a cached DataFrame, to avoid caching them twice.
        """
        return replace(
            self, rows=rows, carried=self.carried.part(name), is_held=is_held
        )

    def carry(self, state: DataFrame) -> None:
        """Queue a write of ``state`` to the stream's checkpoint for the next batch to read."""
        self._writes.append(partial(self.carried.save, state, self.name))

    def keyed_state(self, key: ColumnNames, schema: str) -> DataFrame | None:
        """Return the latest state saved by :meth:`carry_changes` for this batch's keys, or None for the first batch."""
        table = self.carried.table(self.rows.sparkSession, key, schema)
        return (
            table.read(before=self._version, keys=self.held_rows)
            if self._version
            else None
        )

    def carry_changes(self, key: ColumnNames, schema: str, changes: DataFrame) -> None:
        """Queue a state upsert with one row per changed key. Other keys keep their existing state."""
        table = self.carried.table(self.rows.sparkSession, key, schema)
        self._writes.append(
            partial(self.carried.save_changes, table, changes, self._version)
        )

    def append(self, rows: DataFrame, output: str) -> None:
        """Queue an append of ``rows`` to the Parquet folder ``output``."""
        self._writes.append(partial(write_once, rows, f"{output}/batch={self.name}"))

    def upsert(self, changes: DataFrame, table: KeyedTable) -> None:
        """Queue an upsert into ``table``, using the batch ID as the table version."""
        self._writes.append(partial(table.upsert, changes, self.number))

    def also(self, write_fn: Callable[[], None]) -> None:
        """Queue a custom write, which must be idempotent."""
        self._writes.append(write_fn)

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by multiple writes until the batch ends.

        It is evaluated eagerly so that the writes do not each recompute it and its row count is known.
        """
        with using_settings(df.sparkSession, _CACHE_COALESCE_SETTINGS):
            self._until_end.callback(df.persist().unpersist)
        _force_evaluation(df)
        return df.select("*")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in shared storage until the batch ends.

        This truncates its lineage to a file scan, whereas a cached DataFrame's full plan is repeated at each use.
        """
        return materialize(
            df,
            self._until_end.enter_context(
                storage.scratch_folder(df.sparkSession, "batch")
            ),
        )

    def run(self, handler: Callable[["Batch"], None]) -> None:
        with self._until_end:
            handler(self)
            write_results = run_together(self.rows.sparkSession, self._writes)
            if all(result is False for result in write_results):
                # A retry skipped every write, but upstream state is saved only if the rows are consumed.
                _force_evaluation(self.rows)

    @property
    def _version(self) -> int:
        return 2 * self.number + self.is_last


def run_batches(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    output: str,
    options: RunOptions,
    mode: str = "append",
    end_of_input: bool = False,
) -> None:
    """Call ``handler`` for each micro-batch of ``stream``, plus a final empty batch if ``end_of_input`` is set.

    Parse and project before this call: column pruning does not cross the ``foreachBatch`` boundary.
    """
    spark = stream.sparkSession
    checkpoint = options.checkpoint_for(output)
    state_store = CarriedState(f"{checkpoint}/carried")
    marker_dir = f"{checkpoint}/ends"

    def process_batch(df: DataFrame, batch_id: int) -> None:
        Batch(
            df,
            batch_id,
            state_store,
            follows_end=storage.exists(spark, f"{marker_dir}/{batch_id - 1}"),
        ).run(handler)

    def run_final_batch(batch_id: int) -> None:
        in_progress_marker = storage.make_folder(
            spark, f"{marker_dir}/{batch_id}-begun"
        )
        Batch(
            spark.read.schema(stream.schema).parquet(),
            batch_id,
            state_store,
            is_last=True,
        ).run(handler)
        storage.rename(spark, in_progress_marker, f"{marker_dir}/{batch_id}")

    def get_last_batch_id(log_name: str) -> int | None:
        return storage.max_numbered_entry(spark, f"{checkpoint}/{log_name}")

    if storage.exists(spark, marker_dir) and storage.exists(
        spark, f"{marker_dir}/{get_last_batch_id('commits')}-begun"
    ):
        run_final_batch(get_last_batch_id("commits"))
    run_stream(
        spark,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        options,
    )
    # A stream stopped mid-batch will retry that batch from the previous batch's state.
    if (
        last_committed_id := get_last_batch_id("commits")
    ) is None or last_committed_id != get_last_batch_id("offsets"):
        return
    if end_of_input and not storage.exists(spark, f"{marker_dir}/{last_committed_id}"):
        run_final_batch(last_committed_id)
    state_store.expire(spark)


def _force_evaluation(df: DataFrame) -> None:
    df.select().write.format("noop").mode("append").save()
