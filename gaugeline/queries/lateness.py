"""Watermark and late-data queries using five-second event-time windows and a ten-second watermark delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from gaugeline.jobs import fleet
from gaugeline.operators import lateness, watermarks
from gaugeline.operators.ingest import (
    READING_FIELDS,
    has_valid_event_time,
    parse_log_readings,
    timed,
)
from gaugeline.operators.sketches import approx_quantiles_per_window
from gaugeline.operators.time_windows import TimeWindows
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import READINGS_TOPIC, new_output_dir, replay_table
from gaugeline.sources.sinks import read_output
from gaugeline.sources.tables import load_table, table_path

SIZE, DELAY, LATENESS = 5, 10, 5
CANDIDATE_DELAYS = [0, 5, 10, 20, 30, 60, 300]

_WATERMARKED_SQL = sql.with_watermark(sql.COMPLETE_READINGS)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(load_table(spark, data_dir, "readings"))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event time, the watermark on arrival, and whether its window had closed."""
    output = new_output_dir(spark)
    fleet.trace_watermark(spark, table_path(data_dir, "readings"), output, SIZE, DELAY)
    schema = "seq BIGINT, event_time_ms BIGINT, watermark BIGINT, window_end BIGINT, is_late BOOLEAN"
    return read_output(spark, output, schema)


WATERMARK_TRACE_SQL = f"""
    SELECT seq, ts * 1000 AS event_time_ms, watermark, window_end,
           coalesce(window_end <= watermark, false) AS is_late
    FROM {_WATERMARKED_SQL}"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived after their window's five seconds of allowed lateness."""
    late_df = lateness.filter_late_records(
        _load_readings(spark, data_dir), "ts", "seq", SIZE, DELAY, LATENESS
    )
    return late_df.select("seq", *READING_FIELDS, "window_end", "watermark")


LATE_READINGS_SQL = f"""
    SELECT seq, sensor_id, ts, temperature, window_end, watermark
    FROM {_WATERMARKED_SQL} WHERE window_end + 5 <= watermark"""


def counts_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every emitted window count, including updates within five seconds of allowed lateness."""
    readings = _load_readings(spark, data_dir)
    return lateness.counts_with_lateness(readings, "ts", "seq", SIZE, DELAY, LATENESS)


COUNTS_WITH_LATENESS_SQL = f"""
    WITH accepted AS MATERIALIZED (
        SELECT *, coalesce(window_end <= watermark, false) AS is_update,
               row_number() OVER (PARTITION BY window_start ORDER BY seq) AS n
        FROM {_WATERMARKED_SQL} WHERE watermark IS NULL OR watermark < window_end + 5),
    on_time AS (
        SELECT window_start, window_end, count(*) AS n FROM accepted WHERE NOT is_update GROUP BY ALL),
    lifts AS (SELECT seq, ts - 10 AS lifted FROM accepted WHERE watermark IS NULL OR ts - 10 > watermark)
    SELECT window_start, window_end, min(seq) AS seq, n, false AS is_update
    FROM on_time JOIN lifts ON lifted >= window_end GROUP BY ALL
    UNION ALL SELECT window_start, window_end, seq, n, true FROM accepted WHERE is_update"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped readings and affected windows for each candidate watermark delay."""
    return lateness.evaluate_watermark_delays(
        _load_readings(spark, data_dir), "ts", "seq", SIZE, CANDIDATE_DELAYS
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
    SELECT delay_seconds, count(seq) AS n_readings,
           count(*) FILTER (window_end <= watermark - delay_seconds) AS n_dropped,
           count(DISTINCT window_end) FILTER (window_end <= watermark - delay_seconds) AS n_windows_hit
    FROM unnest({CANDIDATE_DELAYS}) delays(delay_seconds)
    LEFT JOIN {sql.with_watermark(sql.COMPLETE_READINGS, delay=0)} ON true
    GROUP BY delay_seconds"""


def window_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the on-time window counts, then backfill them with the readings dropped as late."""
    output = new_output_dir(spark)
    readings_path = table_path(data_dir, "readings")
    fleet.publish_counts(spark, readings_path, output, SIZE, DELAY)
    fleet.backfill_counts(spark, readings_path, output, SIZE, DELAY)
    return fleet.published_counts_table(spark, output).read()


WINDOW_COUNT_BACKFILL_SQL = f"""
    SELECT window_start, window_end,
           count(*) FILTER (watermark IS NULL OR window_end > watermark) AS n_on_time,
           count(*) FILTER (window_end <= watermark) AS n_late, count(*) AS n
    FROM {_WATERMARKED_SQL} GROUP BY ALL"""


def stream_late_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming window counts into a table, including updates within the allowed lateness."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings"):
        fleet.keep_window_counts(spark, landing.path, output, SIZE, DELAY, LATENESS)
    return fleet.window_counts_table(spark, output).read()


STREAM_LATE_COUNT_UPSERT_SQL = f"""
    WITH traced AS {_WATERMARKED_SQL}
    SELECT window_start, window_end, count(*) AS n,
           window_end + 15 <= (SELECT max(ts) FROM traced) AS is_final
    FROM traced WHERE watermark IS NULL OR window_end + 5 > watermark
    GROUP BY window_start, window_end"""


def stream_sensor_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per sensor and closed event-time window, using bounded streaming state."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings"):
        fleet.count_sensor_windows(spark, landing.path, output, SIZE, DELAY)
    schema = "sensor_id STRING, window_start BIGINT, window_end BIGINT, n BIGINT"
    return read_output(spark, output, schema)


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's watermark and lag, the stragglers, and the safe cutoff (minimum watermark)."""
    log = load_table(spark, data_dir, "topic_records").filter(
        col("topic") == READINGS_TOPIC
    )
    readings = parse_log_readings(log).filter(has_valid_event_time())
    return watermarks.partition_progress(readings, "partition_id", "ts", DELAY)


PARTITION_PROGRESS_SQL = f"""
    SELECT partition_id, watermark, min(watermark) OVER () AS cutoff,
           max(watermark) OVER () - watermark AS seconds_behind, watermark = cutoff AS is_straggler
    FROM (SELECT partition_id, max(ts) - 10 AS watermark
          FROM {sql.parse_valid_lines(sql.topic(READINGS_TOPIC))} WHERE {sql.VALID_TS_PREDICATE} GROUP BY partition_id)"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute arrival delay quantiles in milliseconds, for tuning the watermark delay."""
    delay_ms = unix_millis("arrival_time") - col("ts") * 1000
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles_df = approx_quantiles_per_window(
        _load_readings(spark, data_dir),
        "arrival_time",
        TimeWindows(60),
        delay_ms,
        quantiles,
    )
    return quantiles_df.select(
        col("window_start").alias("minute_start"), "n", *quantiles
    )
