"""Ingestion, routing and rolling aggregation queries over the archived sensor files in ``file_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.jobs import archive
from gaugeline.operators.ingest import READING_FIELDS
from gaugeline.queries import sql_parts as sql
from gaugeline.queries.locations import (
    as_text_files,
    new_output_dir,
    replay_table,
    replay_text_files,
    stored_lines,
)
from gaugeline.sources.lines import LineSource
from gaugeline.sources.sinks import label_path, read_output
from gaugeline.sources.tables import READING_SCHEMA

_READINGS_SQL = sql.parse_valid_lines("file_lines")


def sensor_file_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of sensor text files to a labelled output without parsing them."""
    output = new_output_dir(spark)
    with as_text_files(spark, data_dir, "file_lines") as input_dir:
        archive.copy_files(spark, input_dir, output)
    return read_output(spark, output, "label STRING, line STRING")


SENSOR_FILE_COPY_SQL = "SELECT 'source' AS label, line FROM file_lines"


def sensor_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sensor text files and return each line with a validity flag and typed reading fields."""
    output = new_output_dir(spark)
    with as_text_files(spark, data_dir, "file_lines") as input_dir:
        archive.ingest_files(spark, input_dir, output)
    output_df = read_output(
        spark, output, f"label STRING, line STRING, {READING_SCHEMA}"
    )
    is_valid = (col("label") == "map").alias("is_valid")
    return output_df.filter("label != 'source'").select(
        "line", is_valid, *READING_FIELDS
    )


SENSOR_FILE_INGEST_SQL = f"""
    SELECT line, is_valid, if(is_valid, sensor_id, NULL) AS sensor_id, if(is_valid, ts, NULL) AS ts,
           if(is_valid, temperature, NULL) AS temperature
    FROM {sql.parse_lines_with_validity("file_lines")}"""


def sensor_temperature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``(sensor_id, temperature)`` pairs from sensor text files."""
    output = new_output_dir(spark)
    with as_text_files(spark, data_dir, "file_lines") as input_dir:
        archive.extract_temperatures(spark, input_dir, output)
    return read_output(
        spark, label_path(output, "collector"), "sensor_id STRING, temperature DOUBLE"
    )


SENSOR_TEMPERATURE_PAIRS_SQL = f"SELECT sensor_id, temperature FROM {_READINGS_SQL}"


def route_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag readings by sensor and route them to four outputs, identified by ``label``."""
    output = new_output_dir(spark)
    with as_text_files(spark, data_dir, "file_lines") as input_dir:
        archive.route_readings(spark, input_dir, output)
    return read_output(spark, output, f"label STRING, {READING_SCHEMA}")


ROUTE_BY_TAGS_SQL = f"""
    SELECT unnest(if(sensor_id = 'sensor_1', ['red&black', 'red&blue', 'red'], ['red&black', 'black']))
           AS label, sensor_id, ts, temperature
    FROM {_READINGS_SQL}"""


def split_and_reconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into ``red`` and ``black`` branches, transform each, and union the results."""
    output = new_output_dir(spark)
    with as_text_files(spark, data_dir, "file_lines") as input_dir:
        archive.split_and_merge(spark, input_dir, output)
    return read_output(spark, output, f"branch STRING, {READING_SCHEMA}")


SPLIT_AND_RECONNECT_SQL = f"""
    SELECT if(sensor_id = 'sensor_1', 'red', 'black') AS branch, sensor_id, ts, temperature
    FROM {_READINGS_SQL}"""


def keyed_rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and emit the per-sensor running temperature sum for each reading."""
    output = new_output_dir(spark)
    for landing in replay_table(spark, data_dir, "file_lines"):
        archive.running_totals(spark, LineSource(landing.path), output)
    schema = "seq BIGINT, sensor_id STRING, first_ts BIGINT, total DOUBLE"
    return read_output(spark, label_path(output, "sum"), schema)


KEYED_ROLLING_SUM_SQL = f"""
    SELECT seq, sensor_id, first(ts) OVER so_far AS first_ts, sum(temperature) OVER so_far AS total
    FROM {_READINGS_SQL} WINDOW so_far AS {sql.SENSOR_WINDOW_SPEC}"""


def rolling_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running temperature sum, max and max-by, identified by ``label``."""
    output = new_output_dir(spark)
    archive.roll_up(spark, stored_lines(data_dir, "file_lines"), output)
    return read_output(spark, output, f"label STRING, seq BIGINT, {READING_SCHEMA}")


ROLLING_AGGREGATES_SQL = f"""
    WITH rolled AS (
        SELECT seq, sensor_id, ts, first(ts) OVER so_far AS first_ts,
               sum(temperature) OVER so_far AS total, max(temperature) OVER so_far AS highest
        FROM {_READINGS_SQL} WINDOW so_far AS {sql.SENSOR_WINDOW_SPEC})
    SELECT 'sum' AS label, seq, sensor_id, first_ts AS ts, total AS temperature FROM rolled
    UNION ALL SELECT 'max', seq, sensor_id, first_ts, highest FROM rolled
    UNION ALL SELECT 'maxBy', seq, sensor_id,
        first(ts) OVER (PARTITION BY sensor_id, highest ORDER BY seq), highest FROM rolled"""


def stream_rolling_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text files in line order and emit each sensor's running max and max-by, identified by ``label``."""
    output = new_output_dir(spark)
    for source in replay_text_files(spark, data_dir, "file_lines"):
        archive.running_maxima(spark, source, output)
    return read_output(
        spark,
        output,
        "label STRING, sensor_id STRING, n BIGINT, ts BIGINT, temperature DOUBLE",
    )


STREAM_ROLLING_MAXIMA_SQL = f"""
    SELECT label, sensor_id, row_number() OVER (PARTITION BY label, sensor_id ORDER BY seq) AS n, ts, temperature
    FROM ({ROLLING_AGGREGATES_SQL}) WHERE label != 'sum'
"""


def validate_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files in which every line parses, and return a per-file validation report."""
    output = new_output_dir(spark)
    archive.load_valid_files(spark, stored_lines(data_dir, "file_lines"), output)
    schema = (
        "file_name STRING, n_lines BIGINT, n_invalid BIGINT, first_invalid_line BIGINT, "
        "accepted BOOLEAN"
    )
    return read_output(spark, label_path(output, "report"), schema)


VALIDATE_SENSOR_FILES_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_invalid,
           min(place) FILTER (NOT is_valid) AS first_invalid_line, bool_and(is_valid) AS accepted
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS place
          FROM {sql.parse_lines_with_validity("file_lines")})
    GROUP BY file_name"""
