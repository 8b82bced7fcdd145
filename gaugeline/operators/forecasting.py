"""Per-key first-order autoregression, AR(1): predict each value from the previous one."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope

from gaugeline.functions.columns import ColumnNames, as_name_list
from gaugeline.functions.numeric import integer_divide
from gaugeline.operators.alerts import JUMP_THRESHOLD, JumpRule
from gaugeline.plans.hot_keys import RANGE
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import materialize


def fit_next_value(
    df: DataFrame,
    key: ColumnNames,
    value: str,
    order: str,
    max_step: float = JUMP_THRESHOLD,
    train_fraction: Fraction = Fraction(4, 5),
    min_train_size: int = 10,
) -> DataFrame:
    """Fit ``value = intercept + slope * previous`` per key and evaluate it on the key's later rows.

    Each finite value is paired with the previous one, excluding jumps above ``max_step``. The first
    ``train_fraction`` of the pairs (``n_train``) are fitted by least squares, and ``test_error``
    is the mean absolute error on the rest (``n_test``). Keys with fewer than ``min_train_size``
    training pairs, or with a constant predictor in the training set, are omitted.
    """
    keys = as_name_list(key)
    rule = JumpRule(key, value, order, max_step)
    x, y = col(rule.previous), col(value)
    rows, range_window = rule.scan.apply_by_range(df.select(*keys, order, value))
    row_number = F.row_number().over(range_window).alias("_place")
    pairs = materialize(
        rows.filter(F.abs(y - x) <= max_step).select(*keys, RANGE, row_number, x, y)
    )
    pairs = join_lookup(
        pairs, _training_quotas(pairs, keys, train_fraction), [*keys, RANGE]
    )

    coefficients = [
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
    ]
    models = (
        pairs.filter("_place <= _quota")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_train"),
            *coefficients,
            (F.min(x) < F.max(x)).alias("_varies")
        )
        .filter(col("_varies") & (col("n_train") >= min_train_size))
    )
    abs_error = F.abs(y - (col("intercept") + col("slope") * x))
    return (
        join_lookup(pairs.filter("_place > _quota"), models, keys)
        .groupBy(*keys, "n_train", "slope", "intercept")
        .agg(count("*").alias("n_test"), avg(abs_error).alias("test_error"))
        .select(*keys, "n_train", "n_test", "slope", "intercept", "test_error")
    )


def _training_quotas(
    pairs: DataFrame, keys: list[str], train_fraction: Fraction
) -> DataFrame:
    """Return the number of training pairs each key still needs at the start of each range."""
    range_sizes = pairs.groupBy(*keys, RANGE).agg(count("*").alias("_pairs"))
    key_window = Window.partitionBy(*keys)
    train_size = integer_divide(
        F.sum("_pairs").over(key_window) * train_fraction.numerator,
        train_fraction.denominator,
    )
    preceding_count = F.sum("_pairs").over(key_window.orderBy(RANGE)) - col("_pairs")
    return range_sizes.select(
        *keys, RANGE, (train_size - preceding_count).alias("_quota")
    )
