"""Parse raw lines and log records into typed rows, and format rows as text.

The parsers handle malformed input according to ``on_error``: ``drop`` the row, ``flag`` it with
``is_valid`` false and null fields, or ``fail`` the job.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    when,
)

from gaugeline.functions import display, parsing, records
from gaugeline.functions.numeric import is_finite

READING_FIELDS = ["sensor_id", "ts", "temperature"]
LAST_EVENT_SECOND = 2**32 - 1


def parse_readings(
    lines: DataFrame, on_error: str = "drop", column: str = "line"
) -> DataFrame:
    """Add ``sensor_id``, ``ts`` and ``temperature`` parsed from ``id,ts,temperature`` lines."""
    is_valid = parsing.is_reading_line(column)
    fields = parsing.parse_reading_fields(column)
    return _parse(lines, column, is_valid, fields, on_error)


def parse_display_readings(
    lines: DataFrame, on_error: str = "drop", column: str = "line"
) -> DataFrame:
    """Add ``sensor_id``, ``ts`` and ``temperature`` parsed from readings in display format."""
    is_valid = display.is_display_format(column)
    fields = display.parse_display_fields(column)
    return _parse(lines, column, is_valid, fields, on_error)


def parse_ints(
    lines: DataFrame, on_error: str = "drop", column: str = "line"
) -> DataFrame:
    """Add ``n`` parsed from lines that contain only a 32-bit integer."""
    number = parsing.to_number(column, "int")
    return _parse(lines, column, number.isNotNull(), {"n": number}, on_error)


def format_readings(readings: DataFrame, output_col: str = "display") -> DataFrame:
    """Add ``output_col`` with each reading in display format."""
    return readings.withColumn(output_col, display.format_reading())


def with_message(log: DataFrame) -> DataFrame:
    """Decode each record's payload into a ``message`` string, which is null for a null payload."""
    return log.withColumn("message", records.decode_payload())


def extract_kafka_values(log: DataFrame) -> DataFrame:
    """Drop records with a null payload and decode the remaining payloads into ``message``."""
    return with_message(log.filter(col("payload").isNotNull()))


def format_kafka_records(log: DataFrame, style: str = "compact") -> DataFrame:
    """Drop records with a null payload and add a ``line`` with the formatted position and payload."""
    return log.filter(col("payload").isNotNull()).withColumn(
        "line", records.format_record(style)
    )


def split_envelope(df: DataFrame, column: str = "line") -> DataFrame:
    """Add ``position`` and ``body`` parsed from lines in the ``envelope`` style."""
    return df.withColumns(records.parse_envelope_fields(column))


def parse_line_readings(lines: DataFrame) -> DataFrame:
    """Parse the valid lines and return only ``seq`` and the reading fields."""
    return parse_readings(lines).select("seq", *READING_FIELDS)


def parse_log_readings(log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse the payloads of log records as reading lines."""
    # The other fields of a valid line are ASCII, so only sensor_id can contain invalid UTF-8.
    readings = parse_readings(
        log.withColumn("_raw", col("payload").cast("string")), on_error, "_raw"
    )
    return readings.withColumn("sensor_id", make_valid_utf8("sensor_id")).drop("_raw")


def complete(readings: DataFrame) -> DataFrame:
    """Return the readings with non-null ``sensor_id``, ``ts`` and ``temperature``."""
    return readings.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in READING_FIELDS)
    )


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Return the complete readings whose temperature is neither NaN nor infinite."""
    return complete(readings).filter(is_finite("temperature"))


def has_valid_event_time() -> Column:
    """Check that ``ts`` is in the valid range for epoch seconds.

    A single timestamp in milliseconds would advance the watermark and close every window.
    """
    return col("ts").between(0, LAST_EVENT_SECOND)


def timed(readings: DataFrame) -> DataFrame:
    """Return the complete readings whose ``ts`` is a valid event time."""
    return complete(readings).filter(has_valid_event_time())


def _parse(
    lines: DataFrame,
    column: str,
    is_valid: Column,
    fields: Mapping[str, Column],
    on_error: str,
) -> DataFrame:
    if on_error == "drop":
        return lines.filter(is_valid).withColumns(fields)
    if on_error == "fail":
        error_message = concat(
            lit("malformed input: "), coalesce(column, lit("<null>"))
        )
        valid_or_raise = when(is_valid, True).otherwise(raise_error(error_message))
        return lines.filter(valid_or_raise).withColumns(fields)
    if on_error == "flag":
        fields_or_null = {
            name: when(col("is_valid"), value) for name, value in fields.items()
        }
        return lines.withColumn("is_valid", is_valid).withColumns(fields_or_null)
    raise ValueError(f"on_error must be 'drop', 'flag' or 'fail', not {on_error!r}")
