"""Alerts and reports for temperature jumps of more than ten degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.operators import alerts, reports
from gaugeline.operators.ingest import READING_FIELDS, complete, filter_finite_readings
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import READINGS_TOPIC
from gaugeline.sources.tables import load_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "readings")


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that differ from their sensor's previous reading by more than ten degrees."""
    return alerts.jump_alerts(
        complete(_load_readings(spark, data_dir)).select("seq", *READING_FIELDS)
    )


JUMP_ALERTS_SQL = f"""
    SELECT seq, sensor_id, ts, temperature, previous_temperature
    FROM {sql.with_alerts(sql.COMPLETE_READINGS)} WHERE is_alert"""


def alert_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which alerts are caused or masked by out-of-order readings."""
    return reports.alert_order_audit(complete(_load_readings(spark, data_dir)))


ALERT_ORDER_AUDIT_SQL = f"""
    SELECT seq, sensor_id, arrived.is_alert AS by_arrival, timed.is_alert AS by_event_time
    FROM {sql.with_alerts(sql.COMPLETE_READINGS)} arrived
    JOIN {sql.with_alerts(sql.COMPLETE_READINGS, "ts, seq")} timed USING (seq, sensor_id)
    WHERE by_arrival OR by_event_time"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts at most ten seconds apart, so a spike and its recovery count as one episode."""
    return reports.alert_episodes(complete(_load_readings(spark, data_dir)), gap=10)


ALERT_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, arrival_time - lag(arrival_time) OVER (PARTITION BY sensor_id ORDER BY arrival_time)
                  > INTERVAL 10 SECONDS AS opens
        FROM {sql.with_alerts(sql.COMPLETE_READINGS)} WHERE is_alert)
    SELECT sensor_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_alerts,
           max(jump) AS largest_jump
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY arrival_time)
                    AS episode FROM marked)
    GROUP BY sensor_id, episode"""


def redelivery_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's alerts with and without redelivered records to measure the impact of restarts."""
    records = load_table(spark, data_dir, "topic_records").filter(
        col("topic") == READINGS_TOPIC
    )
    return reports.redelivery_alert_audit(records)


REDELIVERY_ALERT_AUDIT_SQL = f"""
    WITH log AS {sql.topic(READINGS_TOPIC)}
    SELECT sensor_id, count(*) FILTER (NOT once) AS alerts_delivered, count(*) FILTER (once) AS alerts_once
    FROM (SELECT sensor_id, false AS once FROM {sql.with_alerts(sql.parse_valid_lines("log"))} WHERE is_alert
          UNION ALL SELECT sensor_id, true
          FROM {sql.with_alerts(sql.parse_valid_lines(sql.deduplicate_deliveries("log")))} WHERE is_alert)
    GROUP BY sensor_id"""


def tag_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, maximum temperature and alerts per routing tag in 20-second arrival-time windows."""
    return reports.tag_window_summary(
        filter_finite_readings(_load_readings(spark, data_dir)), size=20
    )


TAG_WINDOW_SUMMARY_SQL = f"""
    SELECT tag, window_start, window_end, count(*) AS n, count(DISTINCT sensor_id) AS n_sensors,
           count(*) FILTER (is_alert) AS n_alerts, max(temperature) AS max_temperature
    FROM (SELECT *, unnest(if(sensor_id = 'sensor_1', ['red', 'blue'], ['black'])) AS tag
          FROM {sql.arrival_windows(sql.with_alerts(sql.FINITE_READINGS), 20, 20)})
    GROUP BY ALL"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, out-of-order and alerting readings per sensor to identify faulty sensors."""
    return reports.sensor_health(_load_readings(spark, data_dir))


SENSOR_HEALTH_REPORT_SQL = f"""
    WITH judged AS (
        SELECT seq, is_alert, NOT isfinite(temperature) AS not_finite,
               ts < lag(ts) OVER {sql.SENSOR_WINDOW_SPEC} AS out_of_order,
               row_number() OVER (PARTITION BY sensor_id, ts, temperature ORDER BY seq) > 1 AS repeated
        FROM {sql.with_alerts(sql.COMPLETE_READINGS)})
    SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (is_alert IS NULL) AS n_incomplete,
           count(*) FILTER (not_finite) AS n_not_finite, count(*) FILTER (repeated) AS n_repeated,
           count(*) FILTER (out_of_order) AS n_out_of_order, count(*) FILTER (is_alert) AS n_alerts
    FROM readings LEFT JOIN judged USING (seq) WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""
