"""Jump alerts: values that differ sharply from the previous value for the same key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gaugeline.functions import measures as M
from gaugeline.functions.columns import ColumnNames
from gaugeline.functions.numeric import difference_exceeds
from gaugeline.operators.scan import PrefixScan

JUMP_THRESHOLD = 10.0


@dataclass(frozen=True)
class JumpRule:
    """A rule that alerts when ``value`` differs from the previous value by strictly more than ``threshold``.

    A key's first row and a NaN difference never trigger an alert. Every non-null value becomes the new
    previous value, even if it is NaN or triggered an alert. The same rule works for batch and streaming.
    """

    key: ColumnNames = "sensor_id"
    value: str = "temperature"
    order: ColumnNames = "seq"
    threshold: float | Column = JUMP_THRESHOLD

    @property
    def previous(self) -> str:
        """The name of the column that :attr:`scan` adds."""
        return f"previous_{self.value}"

    @property
    def scan(self) -> PrefixScan:
        return PrefixScan(
            self.key, self.order, before={self.previous: M.latest(self.value)}
        )

    @property
    def is_alert(self) -> Column:
        return difference_exceeds(self.value, self.previous, self.threshold)

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the previous value and an ``is_alert`` flag to every row."""
        return self.scan.apply(df).withColumn("is_alert", self.is_alert)


def jump_alerts(
    df: DataFrame,
    key: ColumnNames = "sensor_id",
    value: str = "temperature",
    order: ColumnNames = "seq",
    threshold: float | Column = JUMP_THRESHOLD,
) -> DataFrame:
    """Return the rows that trigger a :class:`JumpRule` alert, with a ``previous_<value>`` column."""
    rule = JumpRule(key, value, order, threshold)
    return rule.scan.apply(df).filter(rule.is_alert)
