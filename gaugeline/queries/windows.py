"""Time, session and count window queries over the ``readings`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_millis

from gaugeline.functions import measures as M
from gaugeline.operators import count_windows, sessions, time_windows
from gaugeline.operators.ingest import (
    READING_FIELDS,
    complete,
    filter_finite_readings,
    timed,
)
from gaugeline.operators.sketches import approx_distinct_per_window
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.tables import load_table

_SENSOR_MAX_KWARGS = {
    "key": "sensor_id",
    "time": "arrival_time",
    "values": ["ts", "temperature"],
}


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")


def tumbling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum timestamp and temperature per 20-second tumbling arrival-time window."""
    return time_windows.tumbling_max(
        complete(_load_readings(spark, data_dir)), **_SENSOR_MAX_KWARGS, size=20
    )


TUMBLING_MAX_SQL = f"""
    SELECT sensor_id, window_start, window_end, max(ts) AS max_ts, max(temperature) AS max_temperature
    FROM {sql.arrival_windows(sql.COMPLETE_READINGS, 20, 20)} GROUP BY ALL"""


def sliding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum timestamp and temperature per 20-second window, sliding every 10 seconds."""
    readings = complete(_load_readings(spark, data_dir))
    return time_windows.sliding_max(readings, **_SENSOR_MAX_KWARGS, size=20, slide=10)


SLIDING_MAX_SQL = f"""
    SELECT sensor_id, window_start, window_end, max(ts) AS max_ts, max(temperature) AS max_temperature
    FROM {sql.arrival_windows(sql.COMPLETE_READINGS, 20, 10)} GROUP BY ALL"""


def sliding_seeded_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maxima, floored at zero, per 20-second window, sliding every 2 seconds."""
    readings = complete(_load_readings(spark, data_dir))
    return time_windows.sliding_seeded_max(
        readings, **_SENSOR_MAX_KWARGS, size=20, slide=2
    )


SLIDING_SEEDED_MAX_SQL = f"""
    SELECT sensor_id, window_start, window_end, greatest(max(ts), 0) AS max_ts,
           greatest(max(temperature), 0.0) AS max_temperature
    FROM {sql.arrival_windows(sql.COMPLETE_READINGS, 20, 2)} GROUP BY ALL"""


def sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's readings per 10-second window, sliding every 2 seconds.

    Each row contains the window end, a label and the maxima, floored at zero.
    """
    readings = complete(_load_readings(spark, data_dir))
    summary = time_windows.sliding_summary(
        readings, **_SENSOR_MAX_KWARGS, size=10, slide=2
    )
    return summary.select(
        "sensor_id", "window_end_ms", "label", "max_ts", "max_temperature"
    )


SLIDING_SUMMARY_SQL = f"""
    SELECT sensor_id, window_end * 1000 AS window_end_ms,
           sensor_id || '#(' || sensor_id || ')' AS label,
           greatest(max(ts), 0) AS max_ts, greatest(max(temperature), 0.0) AS max_temperature
    FROM {sql.arrival_windows(sql.COMPLETE_READINGS, 10, 2)} GROUP BY ALL"""


def sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean temperature per 20-second window, sliding every 2 seconds."""
    readings = filter_finite_readings(_load_readings(spark, data_dir))
    return time_windows.window_average(
        readings, "sensor_id", "arrival_time", "temperature", size=20, slide=2
    )


SLIDING_AVERAGE_SQL = f"""
    SELECT sensor_id, window_start, window_end, count(*) AS n, avg(temperature) AS mean_temperature
    FROM {sql.arrival_windows(sql.FINITE_READINGS, 20, 2)} GROUP BY ALL"""


def hottest_reading_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest reading across all sensors in each 5-second event-time window."""
    readings = timed(filter_finite_readings(_load_readings(spark, data_dir))).select(
        "seq", *READING_FIELDS
    )
    return time_windows.top_row_per_window(
        readings, None, "ts", TimeWindows(5), "temperature", "seq"
    )


HOTTEST_READING_PER_WINDOW_SQL = f"""
    SELECT {sql.EVENT_WINDOW}, seq, sensor_id, ts, temperature FROM {sql.FINITE_READINGS} WHERE {sql.VALID_TS_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY ts // 5 ORDER BY temperature DESC, seq) = 1"""


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sensor count per 20-second window, sliding every 10 seconds, to detect outages."""
    return approx_distinct_per_window(
        _load_readings(spark, data_dir),
        "arrival_time",
        TimeWindows(20, 10),
        "sensor_id",
        "active_sensors",
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's event-time sessions, split on gaps longer than 10 seconds."""
    measures = {"n": M.count(), "max_temperature": M.max_measure("temperature")}
    return sessions.session_summary(
        timed(_load_readings(spark, data_dir)), "sensor_id", "ts", 10, measures
    )


SESSION_SUMMARY_SQL = f"""
    WITH marked AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > 10 AS opens
        FROM {sql.VALID_TS_READINGS})
    SELECT sensor_id, min(ts) AS session_start, max(ts) + 10 AS session_end, count(*) AS n,
           max(temperature) AS max_temperature
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY ts) AS session_no
          FROM marked)
    GROUP BY sensor_id, session_no"""


def tumbling_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sensor's temperatures over tumbling windows of five readings."""
    aggregations = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "total": F.sum("temperature"),
    }
    readings = complete(_load_readings(spark, data_dir))
    return count_windows.tumbling_count_window(
        readings, "sensor_id", "seq", 5, aggregations
    )


TUMBLING_COUNT_WINDOW_SQL = f"""
    SELECT sensor_id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(temperature) AS total
    FROM (SELECT *, (row_number() OVER {sql.SENSOR_WINDOW_SPEC} + 4) // 5 AS window_no FROM {sql.COMPLETE_READINGS})
    GROUP BY ALL HAVING count(*) = 5"""


def sliding_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the temperatures of each sensor's last five readings, sliding every two readings."""
    aggregations = {"seq": F.max("seq"), "n": count("*"), "total": F.sum("temperature")}
    readings = complete(_load_readings(spark, data_dir))
    windows = count_windows.sliding_count_window(
        readings, "sensor_id", "seq", 5, 2, aggregations
    )
    return windows.select("seq", "sensor_id", "n", "total")


SLIDING_COUNT_TOTAL_SQL = f"""
    SELECT seq, sensor_id, count(*) OVER last_five AS n, sum(temperature) OVER last_five AS total
    FROM {sql.COMPLETE_READINGS}
    WINDOW last_five AS (PARTITION BY sensor_id ORDER BY seq ROWS 4 PRECEDING)
    QUALIFY row_number() OVER {sql.SENSOR_WINDOW_SPEC} % 2 = 0"""


def global_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival-time span of each tumbling window of 100 readings across all sensors."""
    arrival_ms = unix_millis("arrival_time")
    aggregations = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "span_ms": F.max(arrival_ms) - F.min(arrival_ms),
    }
    return count_windows.global_count_window(
        _load_readings(spark, data_dir), "seq", 100, aggregations
    )


GLOBAL_COUNT_WINDOW_SQL = """
    SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq, max(arrival) - min(arrival) AS span_ms
    FROM (SELECT seq, floor(epoch_us(arrival_time) / 1000)::BIGINT AS arrival,
                 (row_number() OVER (ORDER BY seq) + 99) // 100 AS window_no FROM readings)
    GROUP BY window_no HAVING count(*) = 100"""
