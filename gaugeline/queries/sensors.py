"""Per-sensor sharding, formatting, outage detection and stateful streaming over the stored ``readings``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import fleet
from gaugeline.operators import ingest, reports
from gaugeline.operators.alerts import JUMP_THRESHOLD
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import new_output_dir, replay_table
from gaugeline.sources.sinks import read_output
from gaugeline.sources.tables import READING_SCHEMA, load_table, table_path
from gaugeline.streaming.keyed import KeyedLogic

_SEARCH_CHUNK_SIZE = 512


def readings_keyed_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all readings to eight shards, partitioned by sensor."""
    output = new_output_dir(spark)
    fleet.shard_readings(spark, table_path(data_dir, "readings"), output, shards=8)
    return read_output(spark, output, f"seq BIGINT, {READING_SCHEMA}, shard INT")


def format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all readings, including incomplete ones, as they appear in alerts and published messages."""
    return ingest.format_readings(load_table(spark, data_dir, "readings")).select(
        "seq", "display"
    )


FORMAT_READINGS_SQL = f"SELECT seq, display FROM {sql.with_display('readings')}"


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each gap of more than a minute between a sensor's arrivals."""
    return reports.sensor_outages(load_table(spark, data_dir, "readings"), silence=60)


SENSOR_OUTAGES_SQL = """
    SELECT sensor_id, epoch_us(lag(arrival_time) OVER (PARTITION BY sensor_id ORDER BY arrival_time)) AS last_heard_us,
           epoch_us(arrival_time) AS heard_again_us
    FROM readings WHERE sensor_id IS NOT NULL QUALIFY heard_again_us - last_heard_us > 60000000"""


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a streaming alert when a sensor is inactive for over a minute, without waiting for its next reading."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings", order="arrival_time"):
        fleet.alert_on_outages(spark, landing.path, output, silence=60)
    return read_output(
        spark,
        output,
        "sensor_id STRING, last_seq BIGINT, last_seen_us BIGINT, deadline_us BIGINT",
    )


STREAM_OUTAGE_ALERTS_SQL = """
    SELECT sensor_id, seq AS last_seq, epoch_us(arrival_time) AS last_seen_us, last_seen_us + 60000000 AS deadline_us
    FROM readings WHERE sensor_id IS NOT NULL
    QUALIFY deadline_us < coalesce(lead(last_seen_us) OVER (PARTITION BY sensor_id ORDER BY arrival_time, seq),
                                   max(last_seen_us) OVER ())"""


def stream_sensor_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's count, total, and highest-temperature and latest readings from a stream into a table."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings"):
        fleet.keep_sensor_state(spark, landing.path, output)
    return fleet.sensor_state_table(spark, output).read()


STREAM_SENSOR_STATE_UPSERT_SQL = f"""
    SELECT sensor_id, count(*) AS n, sum(temperature) AS total, arg_min(ts, seq) AS first_ts,
           max(temperature) AS max_temperature, first(ts ORDER BY temperature DESC, seq) AS hottest_ts,
           max(seq) AS last_seq, arg_max(temperature, seq) AS last_temperature
    FROM {sql.FINITE_READINGS} GROUP BY sensor_id"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's streaming readings with a ten-second inactivity gap."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings", order="arrival_time"):
        fleet.detect_sessions(
            spark, landing.path, output, gap=10, end_of_input=landing.is_complete
        )
    return read_output(
        spark, output, "sensor_id STRING, start_us BIGINT, end_us BIGINT, n BIGINT"
    )


def _build_sessions_sql(gap_seconds: int) -> str:
    """Build SQL that assigns each complete reading an arrival-time session number, ``burst``."""
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY arrival_time) AS burst
        FROM (SELECT *, arrival_time - lag(arrival_time) OVER (PARTITION BY sensor_id ORDER BY arrival_time)
                        > INTERVAL {gap_seconds} SECONDS AS opens FROM {sql.COMPLETE_READINGS}))"""


STREAM_SESSIONS_SQL = f"""
    SELECT sensor_id, epoch_us(min(arrival_time)) AS start_us,
           epoch_us(max(arrival_time)) + 10000000 AS end_us, count(*) AS n
    FROM {_build_sessions_sql(10)} GROUP BY sensor_id, burst"""


def stream_count_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count per sensor, expiring its state after a minute of inactivity."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings", order="arrival_time"):
        fleet.count_with_expiry(spark, landing.path, output, silence=60)
    return read_output(spark, output, "seq BIGINT, sensor_id STRING, n BIGINT")


STREAM_COUNT_WITH_EXPIRY_SQL = f"""
    SELECT seq, sensor_id,
           row_number() OVER (PARTITION BY sensor_id, burst ORDER BY arrival_time, seq) AS n
    FROM {_build_sessions_sql(60)}"""


def stream_custom_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stateful Python deadband filter per sensor, suppressing readings near the last reported value."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "readings"):
        fleet.run_sensor_logic(spark, landing.path, output, DEADBAND_FILTER)
    return read_output(spark, output, DEADBAND_FILTER.schema)


def report_far_moves(
    state: tuple | None, readings: pa.RecordBatch
) -> tuple[tuple, list[tuple]]:
    """Emit the first reading, then any that differ from the last reported value by more than ``JUMP_THRESHOLD``."""
    last_reported, n_suppressed = state or (np.inf, 0)
    sensor_id = readings["sensor_id"][0].as_py()
    seq = readings["seq"].to_numpy()
    temperatures = readings["temperature"].to_numpy()
    offset = 0
    output_rows = []
    while len(chunk := temperatures[offset : offset + _SEARCH_CHUNK_SIZE]):
        exceeds_threshold = np.abs(chunk - last_reported) > JUMP_THRESHOLD
        n_skipped = (
            int(exceeds_threshold.argmax()) if exceeds_threshold.any() else len(chunk)
        )
        offset = offset + n_skipped
        n_suppressed = n_suppressed + n_skipped
        if n_skipped < len(chunk):
            last_reported = float(chunk[n_skipped])
            output_rows.append((seq[offset], sensor_id, last_reported, n_suppressed))
            offset, n_suppressed = offset + 1, 0
    return (last_reported, n_suppressed), output_rows


def skip_calm_stretch(state: tuple, summary: tuple) -> tuple | None:
    """Add the summarized readings to the suppressed count if all are within the deadband, otherwise return None."""
    (last_reported, n_suppressed), (n, *extremes) = state, summary
    within_deadband = all(
        abs(temperature - last_reported) <= JUMP_THRESHOLD for temperature in extremes
    )
    return (last_reported, n_suppressed + n) if within_deadband else None


DEADBAND_FILTER = KeyedLogic(
    report_far_moves,
    state_schema="reported DOUBLE, suppressed BIGINT",
    schema="seq BIGINT, sensor_id STRING, temperature DOUBLE, n_suppressed BIGINT",
    # A spike is emitted regardless of prior state and resets it, so later output is independent of earlier readings.
    forgetful=True,
    summary="count(*), min(temperature), max(temperature)",
    skip=skip_calm_stretch,
)
