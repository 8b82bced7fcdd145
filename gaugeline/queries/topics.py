"""Queries that run streaming jobs on the topics stored in ``topic_records``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from gaugeline.jobs import topics
from gaugeline.operators.ingest import (
    READING_FIELDS,
    has_valid_event_time,
    parse_log_readings,
)
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import (
    INTEGERS_TOPIC,
    PUBLISHED_TOPIC,
    READINGS_TOPIC,
    new_output_dir,
    replay_log,
    replay_topic,
    stored_topic,
)
from gaugeline.sources.sinks import QUARANTINE_LABEL, read_output
from gaugeline.sources.tables import READING_SCHEMA, load_table
from gaugeline.sources.topics import Topic

_WINDOW_COUNT_SCHEMA = "window_start BIGINT, window_end BIGINT, n BIGINT"
_PAIR_SCHEMA = "pair_no BIGINT, window_text STRING"

_READINGS_SQL = sql.parse_valid_lines(sql.topic(READINGS_TOPIC))
_ENVELOPES_SQL = f"""(
    SELECT seq, (row_number() OVER (ORDER BY seq) + 1) // 2 AS pair_no,
           'partition: ' || partition_id || ', offset: ' || log_offset AS place,
           ' value: ' || split_part(line, '#', 1) AS body
    FROM {sql.topic(READINGS_TOPIC)} WHERE payload IS NOT NULL)"""


def _run_job_with_replay(
    job: Callable[..., None],
    spark: SparkSession,
    data_dir: str,
    schema: str,
    **job_kwargs,
) -> DataFrame:
    """Run a stateful job on the readings topic, stopping and resuming it at every increment."""
    output = new_output_dir(spark)
    for topic in replay_topic(spark, data_dir):
        job(spark, topic, output, **job_kwargs)
    return read_output(spark, output, schema)


def topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the published readings topic and write its payloads as text."""
    output = new_output_dir(spark)
    topics.land_values(spark, stored_topic(data_dir, PUBLISHED_TOPIC), output)
    return read_output(spark, output, "seq BIGINT, message STRING")


TOPIC_VALUES_SQL = f"""
    SELECT seq, line AS message FROM {sql.topic(PUBLISHED_TOPIC)} WHERE payload IS NOT NULL"""


def topic_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each published reading with its source partition and offset."""
    output = new_output_dir(spark)
    topics.land_positions(spark, stored_topic(data_dir, PUBLISHED_TOPIC), output)
    return read_output(
        spark, output, "seq BIGINT, partition_id BIGINT, log_offset BIGINT, line STRING"
    )


TOPIC_POSITIONS_SQL = f"""
    SELECT seq, partition_id, log_offset, partition_id || ',' || log_offset || ',' || line AS line
    FROM {sql.topic(PUBLISHED_TOPIC)} WHERE payload IS NOT NULL"""


def topic_relay_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay each record of the readings topic exactly once, despite redeliveries and restarts."""
    return _run_job_with_replay(
        topics.relay_once, spark, data_dir, topics.RELAYED_SCHEMA
    )


TOPIC_RELAY_ONCE_SQL = f"""
    SELECT partition_id, log_offset, line AS message
    FROM {sql.deduplicate_deliveries(sql.topic(READINGS_TOPIC))}"""


def topic_position_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit count-based windows of one record as text, keyed by partition and offset."""
    output = new_output_dir(spark)
    topics.position_windows(
        spark, stored_topic(data_dir, READINGS_TOPIC), output, size=1
    )
    return read_output(spark, output, "seq BIGINT, window_text STRING")


TOPIC_POSITION_WINDOWS_SQL = (
    f"SELECT seq, place || body || '|||' AS window_text FROM {_ENVELOPES_SQL}"
)


def topic_record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive records from the readings topic into pairs and format each pair as text."""
    return _run_job_with_replay(topics.pair_records, spark, data_dir, _PAIR_SCHEMA)


TOPIC_RECORD_PAIRS_SQL = f"""
    SELECT pair_no, string_agg(place || body, '' ORDER BY seq) AS window_text
    FROM {_ENVELOPES_SQL} GROUP BY pair_no HAVING count(*) = 2"""


def topic_record_pairs_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive records keyed by message body. The windows are global, not partitioned by key."""
    return _run_job_with_replay(
        topics.pair_records, spark, data_dir, _PAIR_SCHEMA, keyed_by_body=True
    )


TOPIC_RECORD_PAIRS_KEYED_SQL = f"""
    SELECT pair_no, string_agg(body || place, '' ORDER BY seq) AS window_text
    FROM {_ENVELOPES_SQL} GROUP BY pair_no HAVING count(*) = 2"""


def topic_integer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integers topic and return each record's value, flagging quarantined records as invalid."""
    output = new_output_dir(spark)
    topics.ingest_integers(spark, stored_topic(data_dir, INTEGERS_TOPIC), output)
    output_df = read_output(spark, output, "label STRING, seq BIGINT, n INT")
    return output_df.selectExpr("seq", "label = 'integers' AS is_valid", "n")


TOPIC_INTEGER_INGEST_SQL = f"""
    SELECT seq, n IS NOT NULL AS is_valid, n
    FROM (SELECT seq, try_cast(regexp_extract(line, '^{sql.INTEGER_PATTERN}$') AS INTEGER) AS n
          FROM {sql.topic(INTEGERS_TOPIC)})"""


def topic_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per closed five-second event-time window, with a ten-second watermark delay."""
    return _run_job_with_replay(
        topics.count_event_windows, spark, data_dir, _WINDOW_COUNT_SCHEMA
    )


TOPIC_WATERMARK_COUNTS_SQL = f"""
    WITH traced AS {sql.with_watermark(_READINGS_SQL)}
    SELECT window_start, window_end, count(*) AS n FROM traced
    WHERE (watermark IS NULL OR window_end > watermark)
      AND window_end + 10 <= (SELECT max(ts) FROM traced)
    GROUP BY ALL"""


def topic_partition_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per event-time window, closing it once every log partition's watermark reaches its end."""
    log = load_table(spark, data_dir, "topic_records").filter(
        col("topic") == READINGS_TOPIC
    )
    n_partitions = (
        parse_log_readings(log)
        .filter(has_valid_event_time())
        .select("partition_id")
        .distinct()
        .count()
    )
    return _run_job_with_replay(
        topics.count_event_windows,
        spark,
        data_dir,
        _WINDOW_COUNT_SCHEMA,
        partitions=n_partitions,
    )


TOPIC_PARTITION_WATERMARK_COUNTS_SQL = f"""
    WITH used AS MATERIALIZED (
        SELECT seq, partition_id, ts, {sql.EVENT_WINDOW} FROM {_READINGS_SQL} WHERE {sql.VALID_TS_PREDICATE}),
    passed AS (
        SELECT ends.window_end, partition_id, min(seq) AS seq
        FROM (SELECT DISTINCT window_end FROM used) ends JOIN used ON ts >= ends.window_end + 10
        GROUP BY ALL),
    closed AS (
        SELECT window_end, max(seq) AS closed_at FROM passed GROUP BY window_end
        HAVING count(*) = (SELECT count(DISTINCT partition_id) FROM used))
    SELECT window_start, window_end, count(*) AS n
    FROM used JOIN closed USING (window_end) WHERE seq < closed_at GROUP BY ALL"""


def topic_idle_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per window using the minimum partition watermark, with a 20-second idle partition timeout."""
    schema = f"{_WINDOW_COUNT_SCHEMA}, closed_seq BIGINT"
    return _run_job_with_replay(
        topics.count_windows_past_idle, spark, data_dir, schema, idle=20
    )


TOPIC_IDLE_PARTITION_COUNTS_SQL = f"""
    WITH used AS MATERIALIZED (
        SELECT seq, partition_id, {sql.EVENT_WINDOW}, max(ts) OVER own AS reached,
               max(arrival_time) OVER own AS heard, max(arrival_time) OVER (ORDER BY seq) AS clock
        FROM {_READINGS_SQL} WHERE {sql.VALID_TS_PREDICATE} WINDOW own AS (PARTITION BY partition_id ORDER BY seq)),
    levels AS (
        SELECT now.seq, min(latest.reached) AS slowest
        FROM (SELECT seq, clock, unnest((SELECT list(DISTINCT partition_id) FROM used)) AS lane FROM used) now
        ASOF JOIN used latest ON lane = latest.partition_id AND now.seq >= latest.seq
        WHERE latest.heard >= now.clock - INTERVAL 20 SECONDS GROUP BY now.seq),
    closed AS (
        SELECT window_end, min(seq) AS closed_seq
        FROM (SELECT DISTINCT window_end FROM used)
        JOIN (SELECT slowest, min(seq) AS seq FROM levels GROUP BY slowest) ON slowest >= window_end + 10
        GROUP BY window_end)
    SELECT window_start, window_end, count(*) AS n, closed_seq
    FROM used JOIN closed USING (window_end) WHERE seq <= closed_seq GROUP BY ALL"""


def topic_sensor_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of the topic's readings per sensor, in arrival order."""
    schema = "seq BIGINT, sensor_id STRING, n BIGINT"
    return _run_job_with_replay(
        topics.number_readings, spark, data_dir, schema, key="sensor_id"
    )


TOPIC_SENSOR_RUNNING_COUNT_SQL = f"""
    SELECT seq, sensor_id, row_number() OVER {sql.SENSOR_WINDOW_SPEC} AS n FROM {_READINGS_SQL}"""


def topic_partition_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of the topic's readings per log partition, in arrival order."""
    schema = "seq BIGINT, partition_id BIGINT, n BIGINT"
    return _run_job_with_replay(
        topics.number_readings, spark, data_dir, schema, key="partition_id"
    )


TOPIC_PARTITION_RUNNING_COUNT_SQL = f"""
    SELECT seq, partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY seq) AS n
    FROM {_READINGS_SQL}"""


def topic_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert whenever a sensor's temperature on the topic jumps by more than ten degrees."""
    schema = "seq BIGINT, sensor_id STRING, temperature DOUBLE, previous_temperature DOUBLE, alert STRING"
    return _run_job_with_replay(topics.alert_on_jumps, spark, data_dir, schema)


TOPIC_JUMP_ALERTS_SQL = f"""
    SELECT seq, sensor_id, temperature, previous_temperature, display AS alert
    FROM {sql.with_display(sql.with_alerts(_READINGS_SQL))} WHERE is_alert"""


def topic_event_time_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process readings in event-time order, publish alerts to a topic, and return each input record's outcome."""
    output = new_output_dir(spark)
    alerts_topic = Topic(new_output_dir(spark), "alerts")
    for landing in replay_log(spark, data_dir):
        readings_topic = Topic(landing.path, READINGS_TOPIC, start="earliest")
        topics.alert_in_event_time(
            spark,
            readings_topic,
            alerts_topic,
            output,
            end_of_input=landing.is_complete,
        )
    schema = f"label STRING, seq BIGINT, {READING_SCHEMA}, previous_temperature DOUBLE, is_alert BOOLEAN"
    label = col("label")
    outcome = (
        when(col("is_alert"), "alert")
        .when(label == "judged", "normal")
        .when(label == QUARANTINE_LABEL, "invalid")
    )
    fields = [
        when(label == "judged", col(name)).alias(name)
        for name in (*READING_FIELDS, "previous_temperature")
    ]
    return read_output(spark, output, schema).select(
        "seq", outcome.otherwise(label).alias("outcome"), *fields
    )


TOPIC_EVENT_TIME_ALERTING_SQL = f"""
    WITH screened AS (
        SELECT *, CASE WHEN seq > min(seq) OVER (PARTITION BY partition_id, log_offset) THEN 'redelivered'
                       WHEN NOT (is_valid AND {sql.VALID_TS_PREDICATE}) THEN 'invalid' END AS fault
        FROM {sql.parse_lines_with_validity(sql.topic(READINGS_TOPIC))}),
    sorted_out AS (
        SELECT *, max(ts) FILTER (fault IS NULL) OVER (ORDER BY seq) AS reached,
               coalesce(fault, if(ts < reached - 10, 'late', NULL)) AS outcome
        FROM screened),
    accepted AS (SELECT * FROM sorted_out WHERE outcome IS NULL)
    SELECT seq, if(is_alert, 'alert', 'normal') AS outcome, sensor_id, ts, temperature, previous_temperature
    FROM {sql.with_alerts("accepted", "ts, seq")}
    UNION ALL BY NAME SELECT seq, outcome FROM sorted_out WHERE outcome IS NOT NULL"""


def topic_resumable_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all topic records, including redeliveries, preserving the count across job restarts."""
    totals = _run_job_with_replay(topics.count_records, spark, data_dir, "n BIGINT")
    return totals.agg(zeroifnull(F.max("n")).alias("n"))


TOPIC_RESUMABLE_COUNT_SQL = f"SELECT count(*) AS n FROM {sql.topic(READINGS_TOPIC)}"
