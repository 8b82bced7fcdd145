"""Queries that apply user-defined window functions to the ``readings`` table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import count, greatest, least, lit, row_number, struct

from gaugeline.functions import measures as M
from gaugeline.jobs import fleet
from gaugeline.operators.folds import Fold, Reduction
from gaugeline.operators.ingest import filter_finite_readings
from gaugeline.operators.levels import exact_median
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.operators.window_functions import (
    Accumulator,
    window_aggregate,
    window_apply,
    window_reduce,
)
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import new_output_dir, replay_table
from gaugeline.sources.sinks import read_output
from gaugeline.sources.tables import load_table

TOP_SENSORS_SCHEMA = (
    "place INT, seq BIGINT, sensor_id STRING, temperature DOUBLE, n BIGINT"
)

_WINDOW_SCHEMA = "window_start BIGINT, window_end BIGINT"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_readings(load_table(spark, data_dir, "readings"))


def custom_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each sensor's temperature (alpha = 0.5) within 20-second windows."""
    return window_reduce(
        _load_readings(spark, data_dir),
        key="sensor_id",
        time="arrival_time",
        windows=TimeWindows(20),
        order="seq",
        value="temperature",
        combine=halfway,
    )


def halfway(folded: float, temperature: float) -> float:
    return (folded + temperature) / 2


CUSTOM_WINDOW_FOLD_SQL = f"""
    SELECT sensor_id, window_start, window_end,
           list_reduce(list(temperature ORDER BY seq), lambda folded, next: (folded + next) / 2) AS folded
    FROM {sql.arrival_windows(sql.FINITE_READINGS, 20, 20)} GROUP BY sensor_id, window_start, window_end"""


def custom_window_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count and temperature range over 20-second windows sliding every 2 seconds."""

    def build_state(n: Column, min_value: Column, max_value: Column) -> Column:
        return struct(
            n.alias("n"), min_value.alias("lowest"), max_value.alias("highest")
        )

    def update_state(
        state: Column, n: Column | int, min_value: Column, max_value: Column
    ) -> Column:
        return build_state(
            state["n"] + n,
            least(state["lowest"], min_value),
            greatest(state["highest"], max_value),
        )

    null_double = lit(None).cast("double")
    spread_accumulator = Accumulator(
        start=build_state(lit(0).cast("bigint"), null_double, null_double),
        add=lambda state, temperature: update_state(state, 1, temperature, temperature),
        merge=lambda state, other: update_state(
            state, other["n"], other["lowest"], other["highest"]
        ),
        finish=lambda state: struct(
            state["n"].alias("n"), (state["highest"] - state["lowest"]).alias("spread")
        ),
        any_order=True,
    )
    readings = _load_readings(spark, data_dir)
    return window_aggregate(
        readings,
        "sensor_id",
        "arrival_time",
        TimeWindows(20, 2),
        "seq",
        "temperature",
        spread_accumulator,
    )


CUSTOM_WINDOW_ACCUMULATOR_SQL = f"""
    SELECT sensor_id, window_start, window_end, count(*) AS n,
           max(temperature) - min(temperature) AS spread
    FROM {sql.arrival_windows(sql.FINITE_READINGS, 20, 2)} GROUP BY ALL"""


def custom_whole_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact median temperature over 10-second windows sliding every 2 seconds."""
    return window_apply(
        _load_readings(spark, data_dir),
        key="sensor_id",
        time="arrival_time",
        windows=TimeWindows(10, 2),
        logic=lambda members, group: exact_median(members, group, "temperature"),
        schema="n BIGINT, median_temperature DOUBLE",
    )


CUSTOM_WHOLE_WINDOW_SQL = f"""
    SELECT sensor_id, window_start, window_end, count(*) AS n,
           median(temperature) AS median_temperature
    FROM {sql.arrival_windows(sql.FINITE_READINGS, 10, 2)} GROUP BY ALL"""


def stream_custom_window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each sensor's smoothed temperature, count and largest step per 20-second window (10-second slide)."""
    output_dir = new_output_dir(spark)
    aggregations = (Reduction(halfway), MAX_STEP_FOLD)
    for landing in replay_table(spark, data_dir, "readings", order="arrival_time"):
        fleet.fold_windows(
            spark,
            landing.path,
            output_dir,
            *aggregations,
            size=20,
            slide=10,
            end_of_input=landing.is_complete,
        )
    return read_output(
        spark,
        output_dir,
        f"sensor_id STRING, {_WINDOW_SCHEMA}, folded DOUBLE, {MAX_STEP_FOLD.schema}",
    )


def _update_step_state(state: tuple, temperature: float) -> tuple:
    n, largest_step, previous = state
    return (
        n + 1,
        max(largest_step, abs(temperature - previous)) if n else 0.0,
        temperature,
    )


MAX_STEP_FOLD = Fold(
    start=(0, 0.0, None),
    add=_update_step_state,
    finish=lambda state: state[:2],
    state_schema="n BIGINT, largest_step DOUBLE, previous DOUBLE",
    schema="n BIGINT, largest_step DOUBLE",
)

STREAM_CUSTOM_WINDOW_FOLD_SQL = f"""
    SELECT sensor_id, window_start, window_end,
           list_reduce(members, lambda folded, next: (folded + next) / 2) AS folded, len(members) AS n,
           coalesce(list_max([abs(members[i + 1] - members[i]) FOR i IN range(1, n)]), 0.0) AS largest_step
    FROM (SELECT sensor_id, window_start, window_end, list(temperature ORDER BY arrival_time, seq) AS members
          FROM {sql.arrival_windows(sql.FINITE_READINGS, 20, 10)} GROUP BY ALL)"""


def stream_custom_whole_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three hottest sensors in each five-second event-time window as it closes."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings"):
        fleet.run_window_logic(
            spark,
            landing.path,
            output_dir,
            three_hottest_sensors,
            TOP_SENSORS_SCHEMA,
            size=5,
            delay=10,
        )
    return read_output(spark, output_dir, f"{_WINDOW_SCHEMA}, {TOP_SENSORS_SCHEMA}")


def three_hottest_sensors(members: DataFrame, group: list[str]) -> DataFrame:
    """Return each window's top three sensors by maximum temperature, breaking ties by lowest ``seq``."""
    hottest_reading = M.max_by_measure("temperature", "seq").of_group().alias("hottest")
    sensor_maxima = members.groupBy(*dict.fromkeys([*group, "sensor_id"])).agg(
        hottest_reading
    )
    rank = row_number().over(Window.partitionBy(*group).orderBy("hottest"))
    top_sensors = sensor_maxima.withColumn("place", rank).filter("place <= 3")
    window_counts = members.groupBy(*group).agg(count("*").alias("n"))
    return top_sensors.join(window_counts, group).select(
        "*", "hottest.seq", "hottest.temperature"
    )


STREAM_CUSTOM_WHOLE_WINDOW_SQL = f"""
    WITH traced AS {sql.with_watermark(sql.FINITE_READINGS)},
    hottest AS (
        SELECT *, count(*) OVER (PARTITION BY window_start) AS n FROM traced
        WHERE (watermark IS NULL OR window_end > watermark) AND window_end + 10 <= (SELECT max(ts) FROM traced)
        QUALIFY row_number() OVER (PARTITION BY window_start, sensor_id ORDER BY temperature DESC, seq) = 1)
    SELECT window_start, window_end,
           (row_number() OVER (PARTITION BY window_start ORDER BY temperature DESC, seq))::INTEGER AS place,
           seq, sensor_id, temperature, n
    FROM hottest QUALIFY place <= 3"""
