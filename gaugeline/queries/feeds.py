"""Queries that run streaming jobs on the text feed stored in ``feed_lines``."""

import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import feeds
from gaugeline.operators.ingest import with_message
from gaugeline.operators.mapping import BatchMapping
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import (
    PUBLISHED_TOPIC,
    new_output_dir,
    replay_table,
    stored_lines,
)
from gaugeline.sources.lines import LineSource
from gaugeline.sources.sinks import read_output
from gaugeline.sources.tables import READING_SCHEMA, SCHEMAS, table_path
from gaugeline.sources.topics import Topic

_READINGS_SQL = sql.parse_valid_lines("feed_lines")
_SEQ_READING_SCHEMA = f"seq BIGINT, {READING_SCHEMA}"
_WINDOW_SCHEMA = "window_start BIGINT, window_end BIGINT"


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each reading from a streaming feed to a topic in display format."""
    topic = Topic(new_output_dir(spark), PUBLISHED_TOPIC)
    feeds.publish_readings(spark, stored_lines(data_dir, "feed_lines"), topic)
    records = read_output(spark, topic.partition_folder(0), SCHEMAS["topic_records"])
    return with_message(records).select("seq", "topic", "message")


PUBLISH_READINGS_SQL = f"""
    SELECT seq, 'sensor' AS topic, display AS message FROM {sql.with_display(_READINGS_SQL)}"""


def feed_map_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map a streaming feed using a managed resource (an audit log), leaving the readings unchanged."""
    output_dir = new_output_dir(spark)
    feed = stored_lines(data_dir, "feed_lines")
    feeds.map_with_resource(
        spark, feed, output_dir, io.StringIO, _log_readings, io.StringIO.close
    )
    return read_output(spark, output_dir, _SEQ_READING_SCHEMA)


def _log_readings(readings: pa.RecordBatch, log: io.TextIOBase) -> pa.RecordBatch:
    log.write(f"{readings.num_rows} readings\n")
    return readings


FEED_MAP_WITH_RESOURCE_SQL = (
    f"SELECT seq, sensor_id, ts, temperature FROM {_READINGS_SQL}"
)


def feed_map_with_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``setting`` column to a streaming feed using a parameterized mapper that is initialized once."""
    output_dir = new_output_dir(spark)
    schema = f"{_SEQ_READING_SCHEMA}, setting STRING"
    feed = stored_lines(data_dir, "feed_lines")
    feeds.map_with_parameter(
        spark, feed, output_dir, _add_setting, "test-property", schema
    )
    return read_output(spark, output_dir, schema)


def _add_setting(setting: str) -> BatchMapping:
    return lambda readings: readings.append_column(
        "setting", pa.repeat(setting, readings.num_rows)
    )


FEED_MAP_WITH_PARAMETER_SQL = f"""
    SELECT seq, sensor_id, ts, temperature, 'test-property' AS setting FROM {_READINGS_SQL}"""


def feed_sliding_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading once per 10-second arrival-time window (2-second slide) that contains it."""
    output_dir = new_output_dir(spark)
    feeds.list_window_members(
        spark, stored_lines(data_dir, "feed_lines"), output_dir, size=10, slide=2
    )
    return read_output(
        spark, output_dir, f"seq BIGINT, {_WINDOW_SCHEMA}, {READING_SCHEMA}"
    )


FEED_SLIDING_MEMBERS_SQL = f"""
    SELECT seq, window_start, window_end, sensor_id, ts, temperature
    FROM {sql.arrival_windows(_READINGS_SQL, 10, 2)}"""


def feed_sliding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's maximum timestamp and temperature as each 20-second window (10-second slide) closes."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "feed_lines", order="arrival_time"):
        feeds.track_sliding_maxima(
            spark,
            LineSource(landing.path),
            output_dir,
            20,
            10,
            end_of_input=landing.is_complete,
        )
    return read_output(
        spark,
        output_dir,
        f"sensor_id STRING, {_WINDOW_SCHEMA}, max_ts BIGINT, max_temperature DOUBLE",
    )


FEED_SLIDING_MAX_SQL = f"""
    SELECT sensor_id, window_start, window_end, max(ts) AS max_ts, max(temperature) AS max_temperature
    FROM {sql.arrival_windows(_READINGS_SQL, 20, 10)} GROUP BY ALL"""


def feed_offset_window_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor IDs concatenated in order and the last reading per 10-second window (2-second offset)."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "feed_lines"):
        feeds.concat_window_ids(
            spark, LineSource(landing.path), output_dir, size=10, offset=2
        )
    return feeds.window_ids_table(spark, output_dir).read()


FEED_OFFSET_WINDOW_CONCAT_SQL = f"""
    SELECT window_start, window_start + 10 AS window_end,
           string_agg(sensor_id, '' ORDER BY seq) AS sensor_ids,
           arg_max(ts, seq) AS ts, arg_max(temperature, seq) AS temperature
    FROM (SELECT *, floor(({sql.ARRIVAL_SECOND} - 2) / 10)::BIGINT * 10 + 2 AS window_start
          FROM {_READINGS_SQL})
    GROUP BY window_start"""


def feed_sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ``seq`` range of each sensor's sliding count windows (size 5, slide 2)."""
    output_dir = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "feed_lines"):
        feeds.summarise_last_readings(
            spark, LineSource(landing.path), output_dir, size=5, slide=2
        )
    return read_output(
        spark, output_dir, "seq BIGINT, sensor_id STRING, n BIGINT, first_seq BIGINT"
    )


FEED_SLIDING_COUNT_WINDOW_SQL = f"""
    SELECT seq, sensor_id, count(*) OVER last_five AS n, min(seq) OVER last_five AS first_seq
    FROM {_READINGS_SQL}
    WINDOW last_five AS (PARTITION BY sensor_id ORDER BY seq ROWS 4 PRECEDING)
    QUALIFY row_number() OVER {sql.SENSOR_WINDOW_SPEC} % 2 = 0"""


def merge_unlike_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed stream and the text stream into one stream of readings."""
    output_dir = new_output_dir(spark)
    feeds.merge_feeds(
        spark,
        table_path(data_dir, "readings"),
        stored_lines(data_dir, "feed_lines"),
        output_dir,
    )
    return read_output(spark, output_dir, f"origin STRING, {_SEQ_READING_SCHEMA}")


MERGE_UNLIKE_FEEDS_SQL = f"""
    SELECT 'typed' AS origin, seq, sensor_id, ts, temperature FROM {sql.COMPLETE_READINGS}
    UNION ALL SELECT 'text', seq, sensor_id, ts, temperature FROM {_READINGS_SQL}"""


def stream_alerts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream jump alerts with state bootstrapped from history, so a sensor's first live reading can trigger one."""
    output_dir = new_output_dir(spark)
    history = stored_lines(data_dir, "file_lines")
    for landing in replay_table(spark, data_dir, "feed_lines"):
        feeds.alert_from_history(spark, history, LineSource(landing.path), output_dir)
    schema = (
        "seq BIGINT, sensor_id STRING, temperature DOUBLE, previous_temperature DOUBLE, "
        "from_history BOOLEAN"
    )
    return read_output(spark, output_dir, schema)


STREAM_ALERTS_FROM_HISTORY_SQL = f"""
    WITH both_feeds AS (
        SELECT false AS live, seq, sensor_id, temperature FROM {sql.parse_valid_lines("file_lines")}
        UNION ALL SELECT true, seq, sensor_id, temperature FROM {_READINGS_SQL})
    SELECT seq, sensor_id, temperature, previous_temperature,
           NOT lag(live) OVER (PARTITION BY sensor_id ORDER BY live, seq) AS from_history
    FROM {sql.with_alerts("both_feeds", "live, seq")} QUALIFY live AND is_alert"""


def live_wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count and maxima over one-second processing-time windows.

    Which windows appear depends on when the job runs. Every valid reading falls in exactly one window.
    """
    output_dir = new_output_dir(spark)
    feeds.wall_clock_maxima(
        spark, stored_lines(data_dir, "feed_lines"), output_dir, size=1
    )
    schema = f"sensor_id STRING, {_WINDOW_SCHEMA}, n BIGINT, max_ts BIGINT, max_temperature DOUBLE"
    return read_output(spark, output_dir, schema)
