"""Audit and load queries for the message log stored in ``topic_records`` and ``offset_commits``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import landed_log, stored
from gaugeline.operators import delivery
from gaugeline.operators.delivery import POSITION_KEY
from gaugeline.operators.ingest import READING_FIELDS
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import (
    PUBLISHED_TOPIC,
    READINGS_TOPIC,
    new_output_dir,
    replay_topic,
)
from gaugeline.sources.sinks import label_path, read_output
from gaugeline.sources.tables import READING_SCHEMA, load_table, table_path

_LATEST_COMMITS_SQL = """(
    SELECT group_name, topic, partition_id,
           first(next_offset ORDER BY commit_time DESC, next_offset DESC) AS committed_offset
    FROM offset_commits WHERE next_offset IS NOT NULL GROUP BY ALL)"""


def _load_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "topic_records")


def drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log records, returning each record's first delivery and its delivery count."""
    return delivery.drop_redelivered(
        _load_topic_records(spark, data_dir).select(*POSITION_KEY, "seq", "payload")
    )


DROP_REDELIVERED_SQL = """
    SELECT topic, partition_id, log_offset, min(seq) AS seq, first(payload ORDER BY seq) AS payload,
           count(*) AS deliveries
    FROM topic_records GROUP BY topic, partition_id, log_offset"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log, which may indicate data loss."""
    return delivery.find_offset_gaps(_load_topic_records(spark, data_dir))


OFFSET_GAPS_SQL = """
    SELECT topic, partition_id, reached + 1 AS first_missing, log_offset - 1 AS last_missing,
           log_offset - reached - 1 AS n_missing
    FROM (SELECT *, lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset)
                    AS reached FROM topic_records)
    WHERE log_offset > reached + 1"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, missing records and offset rewinds per log partition."""
    return delivery.delivery_audit(_load_topic_records(spark, data_dir))


DELIVERY_AUDIT_SQL = """
    SELECT topic, partition_id, count(*) AS deliveries, count(DISTINCT log_offset) AS records,
           deliveries - records AS redelivered, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset, last_offset - first_offset + 1 - records AS missing,
           count(*) FILTER (log_offset <= previous) AS rewinds
    FROM (SELECT *, lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY seq) AS previous
          FROM topic_records)
    GROUP BY topic, partition_id"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each consumer group's committed offset and each partition's end offset."""
    return delivery.consumer_lag(
        load_table(spark, data_dir, "offset_commits"),
        _load_topic_records(spark, data_dir),
    )


CONSUMER_LAG_SQL = f"""
    WITH standing AS {_LATEST_COMMITS_SQL}
    SELECT group_name, topic, partition_id, committed_offset, end_offset,
           greatest(coalesce(end_offset - committed_offset, 0), 0) AS offsets_behind
    FROM (SELECT DISTINCT group_name, topic FROM standing)
    JOIN (SELECT topic, partition_id, max(log_offset) + 1 AS end_offset
          FROM topic_records GROUP BY ALL) USING (topic)
    LEFT JOIN standing USING (group_name, topic, partition_id)"""


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and return its unconsumed records."""
    output_dir = new_output_dir(spark)
    commits_path = table_path(data_dir, "offset_commits")
    log_path = table_path(data_dir, "topic_records")
    landed_log.resume_groups(spark, commits_path, log_path, output_dir)
    schema = (
        "group_name STRING, seq BIGINT, topic STRING, partition_id BIGINT, log_offset BIGINT, "
        "message STRING"
    )
    return read_output(spark, output_dir, schema)


RESUME_FROM_COMMITS_SQL = f"""
    SELECT group_name, seq, topic, partition_id, log_offset, {sql.DECODED_PAYLOAD} AS message
    FROM topic_records JOIN {_LATEST_COMMITS_SQL} USING (topic, partition_id)
    WHERE log_offset >= committed_offset"""


def read_back_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published display-format messages into typed readings, flagging invalid messages."""
    output_dir = new_output_dir(spark)
    log_path = table_path(data_dir, "topic_records")
    landed_log.read_back_published(spark, log_path, PUBLISHED_TOPIC, output_dir)
    output_df = read_output(
        spark, output_dir, f"label STRING, seq BIGINT, {READING_SCHEMA}"
    )
    return output_df.selectExpr(
        "seq", "label = 'readings' AS is_valid", *READING_FIELDS
    )


READ_BACK_PUBLISHED_SQL = rf"""
    SELECT seq, coalesce(slot.ts = 'null' OR try_cast(slot.ts AS BIGINT) IS NOT NULL, false) AS is_valid,
           if(is_valid, nullif(slot.id, 'null'), NULL) AS sensor_id, try_cast(slot.ts AS BIGINT) AS ts,
           if(is_valid, try_cast(slot.number AS DOUBLE), NULL) AS temperature
    FROM (SELECT seq, regexp_extract(line,
              '(?s)^SensorReading\{{sensorId=''(.*)'', timestamp=(null|{sql.INTEGER_PATTERN}), '
              || 'temp=(null|{sql.DECIMAL_PATTERN})\}}$', ['id', 'ts', 'number']) AS slot
          FROM {sql.topic(PUBLISHED_TOPIC)})"""


def log_to_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the readings topic into a deduplicated table with an ``event_date`` column."""
    output_dir = new_output_dir(spark)
    for topic in replay_topic(spark, data_dir):
        landed_log.load_readings_table(spark, topic, output_dir)
    return landed_log.readings_table(spark, output_dir)


LOG_TO_READINGS_TABLE_SQL = f"""
    SELECT partition_id, log_offset, sensor_id, ts, temperature,
           DATE '1970-01-01' + (ts // 86400)::INTEGER AS event_date
    FROM {sql.parse_valid_lines(sql.deduplicate_deliveries(sql.topic(READINGS_TOPIC)))} WHERE {sql.VALID_TS_PREDICATE}"""


def log_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings topic's audit, alerts, windows and sessions, and return each sensor's daily report."""
    output_dir = new_output_dir(spark)
    stored.report_on_log(
        spark, table_path(data_dir, "topic_records"), READINGS_TOPIC, output_dir
    )
    schema = "sensor_id STRING, event_date DATE, n BIGINT, n_alerts BIGINT, n_sessions BIGINT, peak_n BIGINT"
    return read_output(spark, label_path(output_dir, "daily"), schema)


LOG_DAILY_REPORT_SQL = f"""
    WITH used AS (SELECT * FROM {sql.parse_valid_lines(sql.deduplicate_deliveries(sql.topic(READINGS_TOPIC)))} WHERE {sql.VALID_TS_PREDICATE})
    SELECT sensor_id, DATE '1970-01-01' + (ts // 86400)::INTEGER AS event_date, count(*) AS n,
           count(*) FILTER (is_alert) AS n_alerts, count(*) FILTER (opens) AS n_sessions, max(in_window) AS peak_n
    FROM (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > 10, true) AS opens,
                 count(*) OVER (PARTITION BY sensor_id, ts // 5) AS in_window
          FROM {sql.with_alerts("used")})
    GROUP BY sensor_id, event_date"""
