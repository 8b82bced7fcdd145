"""Job state persisted between micro-batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.columns import ColumnNames
from gaugeline.sources import storage
from gaugeline.sources.keyed_table import KeyedTable
from gaugeline.sources.sinks import write_once


class CarriedState:
    """A Parquet state store under ``root`` in the job's checkpoint, with a snapshot or changed keys per batch.

    A running job deletes only the superseded folders that it wrote itself. A batch can be retried
    until Spark commits it, so the state it read is retained until then.
    """

    def __init__(self, root: str):
        self._root = root
        self._parts: dict[str, CarriedState] = {}
        self._written_here: set[str] = set()
        self._current: set[str] = set()

    def part(self, name: str) -> "CarriedState":
        """Get or create the state store for a named stateful step of the job."""
        return self._parts.setdefault(name, CarriedState(f"{self._root}/{name}"))

    def load(self, spark: SparkSession, batch_name: str) -> DataFrame:
        return spark.read.parquet(f"{self._root}/{batch_name}")

    def save(self, state: DataFrame, batch_name: str) -> bool:
        """Write a batch's full state snapshot. Return False if an earlier attempt already wrote it."""
        folder = f"{self._root}/{batch_name}"
        return write_once(state, folder) and self._move_on(
            state.sparkSession, folder, [folder]
        )

    def table(self, spark: SparkSession, key: ColumnNames, schema: str) -> KeyedTable:
        return KeyedTable(spark, self._root, key, schema)

    def save_changes(self, table: KeyedTable, changes: DataFrame, version: int) -> bool:
        """Upsert a batch's state changes. Return False if an earlier attempt already applied them."""
        if not table.upsert(changes, version):
            return False
        folders = table.folders()
        return self._move_on(table.spark, folders[version], folders.values())

    def expire(self, spark: SparkSession) -> None:
        """Delete superseded state written by this run. Call only after the last batch is committed."""
        for state_store in (self, *self._parts.values()):
            state_store._expire_own(spark)

    def _move_on(
        self, spark: SparkSession, new_folder: str, current_folders: Iterable[str]
    ) -> bool:
        self._expire_own(spark)
        self._written_here.add(new_folder)
        self._current = set(current_folders)
        return True

    def _expire_own(self, spark: SparkSession) -> None:
        for folder in self._written_here - self._current:
            storage.delete_temp_folder(spark, folder)
        self._written_here &= self._current
