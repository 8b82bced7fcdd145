"""Column expressions for the payloads and positions of message-log records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, substring_index

from gaugeline.functions.columns import ColumnOrName, as_column

# The two text formats of a record; the placeholders are partition, offset and payload.
POSITION_STYLES = {
    "compact": "%s,%s,%s",
    "envelope": "partition: %s, offset: %s# value: %s",
}
ENVELOPE_SEPARATOR = "#"


def decode_payload(payload: ColumnOrName = "payload") -> Column:
    """Decode UTF-8 bytes to a string, replacing malformed bytes with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def encode_payload(text: ColumnOrName) -> Column:
    """Encode a string as UTF-8 bytes."""
    return as_column(text).cast("binary")


def format_record(style: str) -> Column:
    """Format a record's partition, offset and payload as a string; return null if the payload is null."""
    fields = [col("partition_id"), col("log_offset"), decode_payload()]
    parts = []
    for literal, field in zip(POSITION_STYLES[style].split("%s"), fields):
        parts += [lit(literal), field.cast("string")]
    return concat(*parts)


def parse_envelope_fields(line: ColumnOrName) -> dict[str, Column]:
    """Parse an envelope line into ``position`` and ``body``. The body is truncated at its first ``#``."""
    position_and_body = substring_index(line, ENVELOPE_SEPARATOR, 2)
    return {
        "position": substring_index(line, ENVELOPE_SEPARATOR, 1),
        "body": substring_index(position_and_body, ENVELOPE_SEPARATOR, -1),
    }
