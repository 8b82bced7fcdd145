"""Running counts, sums and maxima over stored tables, with one result per input row."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions import measures as M
from gaugeline.operators import rolling
from gaugeline.operators.ingest import READING_FIELDS, complete
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.tables import load_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete(load_table(spark, data_dir, "readings")).select(
        "seq", *READING_FIELDS
    )


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running temperature sum, keeping the ``ts`` of its first reading."""
    return rolling.rolling_sum(
        _load_readings(spark, data_dir), "sensor_id", "temperature", "seq"
    )


ROLLING_SUM_SQL = f"""
    SELECT seq, sensor_id, first(ts) OVER so_far AS ts, sum(temperature) OVER so_far AS temperature
    FROM {sql.COMPLETE_READINGS} WINDOW so_far AS {sql.SENSOR_WINDOW_SPEC}"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running maximum temperature, keeping the ``ts`` of its first reading."""
    return rolling.rolling_max(
        _load_readings(spark, data_dir), "sensor_id", "temperature", "seq"
    )


ROLLING_MAX_SQL = f"""
    SELECT seq, sensor_id, first(ts) OVER so_far AS ts, max(temperature) OVER so_far AS temperature
    FROM {sql.COMPLETE_READINGS} WINDOW so_far AS {sql.SENSOR_WINDOW_SPEC}"""


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row, return the sensor's highest-temperature reading so far, keeping the earliest on ties."""
    return rolling.rolling_max_by(
        _load_readings(spark, data_dir), "sensor_id", "temperature", "seq"
    )


ROLLING_MAX_BY_SQL = f"""
    SELECT seq, sensor_id, first(ts) OVER (PARTITION BY sensor_id, highest ORDER BY seq) AS ts,
           highest AS temperature
    FROM (SELECT *, max(temperature) OVER {sql.SENSOR_WINDOW_SPEC} AS highest FROM {sql.COMPLETE_READINGS})"""


def partition_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of stored log records per topic and partition, including redeliveries."""
    log = load_table(spark, data_dir, "topic_records").select(
        "seq", "topic", "partition_id"
    )
    return rolling.partition_running_count(log)


PARTITION_RUNNING_COUNT_SQL = """
    SELECT seq, topic, partition_id, row_number() OVER (PARTITION BY topic, partition_id ORDER BY seq) AS n
    FROM topic_records"""


def composite_key_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and maximum of ``events`` by composite key, allowing ties in the sort order."""
    events = load_table(spark, data_dir, "events").filter("value IS NOT NULL")
    measures = {"n": M.count(), "max_value": M.max_measure("value")}
    return rolling.rolling_with_ties(
        events, ["user_id", "event_type"], "event_id", measures
    ).drop("value")


COMPOSITE_KEY_ROLLING_SQL = """
    SELECT event_id, user_id, event_type, count(*) OVER so_far AS n, max(value) OVER so_far AS max_value
    FROM events WHERE value IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id, event_type ORDER BY event_id)"""
