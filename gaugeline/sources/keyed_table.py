"""A versioned Parquet table that supports upserts and exposes the latest row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.sources.sinks import write_once
from gaugeline.sources.storage import list_child_names

_VERSION_COLUMN = "_version"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert adds a versioned folder of changes, and reads take the latest per key.

    Once there are ``compact_every`` folders, the next upsert compacts the table into a full snapshot,
    which bounds read amplification. Folders older than the latest snapshot are history and may be expired.
    """

    spark: SparkSession
    path: str
    key: ColumnNames
    schema: str
    compact_every: int = 16

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally using only versions earlier than ``before``.

        If ``keys`` is given, rows are filtered to the keys in that DataFrame before the deduplication sort.
        """
        return self._newest_rows(self.folders(before), keys=keys)

    def upsert(self, changes: DataFrame, version: int | None = None) -> bool:
        """Insert or replace the rows in ``changes``, which must have at most one row per key.

        ``version`` defaults to the next version. If the table is already at or past that version,
        skip the write and return False.
        """
        folders = self.folders()
        next_version = max(folders, default=-1) + 1
        version = next_version if version is None else version
        if version < next_version:
            return False
        df = changes
        kind = _CHANGES
        version_col = lit(version).cast("bigint")
        if len(folders) >= self.compact_every:
            df = self._newest_rows(
                folders, changes.withColumn(_VERSION_COLUMN, version_col)
            )
            kind = _SNAPSHOT
        return write_once(
            df.withColumn(_VERSION_COLUMN, version_col),
            f"{self.path}/{version:012d}-{kind}",
        )

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Return folder paths keyed by version, starting from the latest snapshot."""
        folders = {}
        for name in list_child_names(self.spark, self.path):
            version, _, kind = name.partition("-")
            if version.isdigit() and (before is None or int(version) < before):
                if kind == _SNAPSHOT:
                    folders.clear()
                folders[int(version)] = f"{self.path}/{name}"
        return folders

    def _newest_rows(
        self,
        folders: dict[int, str],
        changes: DataFrame | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, {_VERSION_COLUMN} BIGINT").parquet(
            *folders.values()
        )
        if keys is not None:
            keys_df = keys.select(*as_name_list(self.key)).distinct()
            df = df.join(
                keys_df,
                [df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns],
                "left_semi",
            )
        if changes is not None:
            df = df.unionByName(changes)
        elif len(folders) <= 1:
            return df.drop(_VERSION_COLUMN)
        latest_first = Window.partitionBy(*as_name_list(self.key)).orderBy(
            desc(_VERSION_COLUMN)
        )
        ranked_df = df.withColumn(_VERSION_COLUMN, row_number().over(latest_first))
        return ranked_df.filter(col(_VERSION_COLUMN) == 1).drop(_VERSION_COLUMN)
