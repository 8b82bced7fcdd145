"""Per-key running aggregates, on which all order-sensitive operators are built.

A plain window would sort all rows of a hot key in one task. To avoid this skew, hot keys are
range-partitioned by their order columns. Each range is aggregated map-side, the aggregates of all
preceding ranges are merged into one *prefix* row, and the window runs per range with that row
prepended. The input rows are shuffled only once. A stream resumes from its previous micro-batch
in the same way, using the stored state as the prefix row.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import lit

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.measures import (
    Measures,
    aggregate_columns,
    partial_aggregates,
    merged,
)
from gaugeline.plans.hot_keys import RANGE, HotKeys
from gaugeline.plans.sizing import shuffle_by, required_task_count
from gaugeline.plans.sorting import GROUP_HASH, ordered_window

_IS_ROW_COL = "_is_row"


@dataclass(frozen=True)
class PrefixScan:
    """Running measures per key in ascending ``order``, or across all rows if there is no key.

    ``so_far`` measures include the current row and ``before`` measures exclude it. Each measure
    produces a column of the same name. Rows that tie on ``order`` are processed in arbitrary
    order, unless ``with_ties`` is set, in which case ``so_far`` measures include all tied rows.
    """

    key: ColumnNames
    order: ColumnNames
    so_far: Measures = field(default_factory=dict)
    before: Measures = field(default_factory=dict)
    with_ties: bool = False

    @property
    def measures(self) -> Measures:
        return {**self.so_far, **self.before}

    def apply(
        self, df: DataFrame, seed: DataFrame | None = None, hot: HotKeys | None = None
    ) -> DataFrame:
        """Add the measures to every row.

        ``seed`` holds the :meth:`final_values` of the rows preceding ``df``. Pass ``hot`` to reuse
        one hot-key sample across scans with the same key and order. ``df`` is then neither
        sampled nor counted, and Spark chooses the number of tasks.
        """
        return self.apply_by_range(df, seed, hot)[0].drop(RANGE, GROUP_HASH)

    def apply_by_range(
        self, df: DataFrame, seed: DataFrame | None = None, hot: HotKeys | None = None
    ) -> tuple[DataFrame, WindowSpec]:
        """Like :meth:`apply`, but keep ``RANGE`` and also return the window spec over each key's range.

        Other window functions can reuse this spec without an extra shuffle or sort.
        """
        if df.isStreaming:
            raise TypeError(
                "a stream needs state between batches: use gaugeline.streaming.ordered"
            )
        group_cols = as_name_list(self.key)
        order_cols = as_name_list(self.order)
        num_tasks = None
        if hot is None:
            num_tasks = required_task_count(df)
            hot = HotKeys.find(df, group_cols, order_cols, tasks=num_tasks)
        scan_df = df.withColumns(partial_aggregates(self.measures))
        prefix_df = seed
        if hot:
            prefix_df = self._lead_ins(scan_df, seed, hot)
            group_cols.append(RANGE)
        scan_df = hot.with_range(scan_df)
        if prefix_df is not None:
            scan_df = scan_df.withColumn(_IS_ROW_COL, lit(True)).unionByName(
                prefix_df, allowMissingColumns=True
            )
            order_cols.append(_IS_ROW_COL)

        # Partition by the group columns only, so a later aggregation by key can reuse the partitioning.
        scan_df, window = ordered_window(
            shuffle_by(scan_df, group_cols, num_tasks) if group_cols else scan_df,
            group_cols,
            order_cols,
        )
        frame_between = window.rangeBetween if self.with_ties else window.rowsBetween
        inclusive_frame = frame_between(Window.unboundedPreceding, Window.currentRow)
        exclusive_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        measure_cols = {
            name: m.of_frame(inclusive_frame) for name, m in merged(self.so_far).items()
        }
        measure_cols |= {
            name: m.of_frame(exclusive_frame) for name, m in merged(self.before).items()
        }
        scan_df = scan_df.withColumns(measure_cols)
        if prefix_df is not None:
            scan_df = scan_df.filter(_IS_ROW_COL).drop(_IS_ROW_COL)
        return scan_df, window.orderBy(*as_name_list(self.order))

    def final_values(self, df: DataFrame, seed: DataFrame | None = None) -> DataFrame:
        """Return one row per key, with each measure aggregated over ``seed`` followed by all of ``df``."""
        keys = as_name_list(self.key)
        order_cols = as_name_list(self.order)
        aggregated_df = df.groupBy(*keys).agg(
            *aggregate_columns(self.measures, order_cols)
        )
        if seed is None:
            return aggregated_df
        combined_df = seed.withColumn(RANGE, lit(0)).unionByName(
            aggregated_df.withColumn(RANGE, lit(1))
        )
        return combined_df.groupBy(*keys).agg(
            *aggregate_columns(merged(self.measures), RANGE)
        )

    def _lead_ins(
        self, df: DataFrame, seed: DataFrame | None, hot: HotKeys
    ) -> DataFrame:
        keys = as_name_list(self.key)
        measures = merged(self.measures)
        grouped = hot.with_range(df.filter(hot.contains_row)).groupBy(*keys, RANGE)
        range_agg_df = grouped.agg(*aggregate_columns(measures, self.order))
        if seed is not None:
            seed = seed.withColumn(RANGE, lit(0))
            range_agg_df = range_agg_df.unionByName(seed.filter(hot.contains_row))
        preceding_ranges = (
            Window.partitionBy(*keys)
            .orderBy(RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_df = range_agg_df.withColumns(
            {name: m.of_frame(preceding_ranges) for name, m in measures.items()}
        )
        return prefix_df if seed is None else prefix_df.unionByName(seed)
