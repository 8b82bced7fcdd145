"""DuckDB SQL fragments shared by the queries. Each table is available as a view of the same name."""

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = (
    r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
)
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"

COMPLETE_READINGS = """(SELECT * FROM readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)"""
FINITE_READINGS = f"(SELECT * FROM {COMPLETE_READINGS} WHERE isfinite(temperature))"
VALID_TS_PREDICATE = "ts BETWEEN 0 AND 4294967295"
VALID_TS_READINGS = f"(SELECT * FROM {COMPLETE_READINGS} WHERE {VALID_TS_PREDICATE})"

SENSOR_WINDOW_SPEC = "(PARTITION BY sensor_id ORDER BY seq)"
ARRIVAL_SECOND = "epoch(date_trunc('second', arrival_time))::BIGINT"
EVENT_WINDOW = "ts - ts % 5 AS window_start, ts - ts % 5 + 5 AS window_end"

# Match one hex-encoded UTF-8 character, falling back to its longest valid prefix or a single byte.
_UTF8_CONTINUATION_PATTERN = "(?:[89AB].)"
_UTF8_CHAR_PATTERN = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_PATTERN}?|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}?"
    f"|(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{{0,2}}|.."
)
DECODED_PAYLOAD = f"""coalesce(try(decode(payload)), list_aggregate(
    [coalesce(try(decode(unhex(piece))), chr(65533))
     FOR piece IN regexp_extract_all(hex(payload), '{_UTF8_CHAR_PATTERN}')], 'string_agg', ''))"""

WORDS = """(SELECT seq, arrival_time, unnest(range(len(words)))::INTEGER AS pos, unnest(words) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words FROM text_lines
          WHERE NOT regexp_full_match(line, ' +')))"""


def topic(topic_name: str) -> str:
    """Build SQL that selects a topic's records with the decoded payload as ``line``."""
    return f"(SELECT *, {DECODED_PAYLOAD} AS line FROM topic_records WHERE topic = '{topic_name}')"


def deduplicate_deliveries(log_sql: str) -> str:
    return f"""(SELECT * FROM {log_sql}
        QUALIFY row_number() OVER (PARTITION BY topic, partition_id, log_offset ORDER BY seq) = 1)"""


def parse_lines_with_validity(lines_sql: str) -> str:
    """Build SQL that parses all lines and adds ``is_valid``. Reading fields are meaningful only for valid rows."""
    return f"""(SELECT *, split_part(line, ',', 1) AS sensor_id,
        try_cast(regexp_extract(split_part(line, ',', 2), '^{INTEGER_PATTERN}$') AS BIGINT) AS ts,
        try_cast(regexp_extract(split_part(line, ',', 3), '^{WHITESPACE_PATTERN}({DECIMAL_PATTERN}){WHITESPACE_PATTERN}$', 1)
                 AS DOUBLE) AS temperature,
        ts IS NOT NULL AND temperature IS NOT NULL AS is_valid
        FROM {lines_sql})"""


def parse_valid_lines(lines_sql: str) -> str:
    return f"(SELECT * FROM {parse_lines_with_validity(lines_sql)} WHERE is_valid)"


def arrival_windows(source_sql: str, size: int, slide: int) -> str:
    """Build SQL that emits each row once per arrival-time window containing it."""
    return f"""(SELECT rows.*, floor({ARRIVAL_SECOND} / {slide})::BIGINT * {slide} - back AS window_start,
        window_start + {size} AS window_end FROM {source_sql} rows, range(0, {size}, {slide}) steps(back))"""


def with_alerts(readings_sql: str, order_by: str = "seq") -> str:
    """Build SQL that adds ``previous_temperature``, the absolute change ``jump`` and ``is_alert`` to readings."""
    return f"""(SELECT *, abs(temperature - previous_temperature) AS jump,
        coalesce(jump > 10.0 AND NOT isnan(jump), false) AS is_alert
        FROM (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY {order_by})
                        AS previous_temperature FROM {readings_sql}))"""


def with_watermark(readings_sql: str, delay: int = 10) -> str:
    """Build SQL that adds each reading's five-second event-time window and the watermark on arrival."""
    return f"""(SELECT *, {EVENT_WINDOW},
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay}
        AS watermark FROM {readings_sql} WHERE {VALID_TS_PREDICATE})"""


def with_display(readings_sql: str) -> str:
    """Build SQL that adds a formatted ``display`` string to each reading."""
    return f"""(SELECT *, abs(temperature)::VARCHAR AS plain,
        trim(replace(split_part(plain, 'e', 1), '.', ''), '0') AS digits,
        CASE WHEN plain LIKE '%e%' THEN split_part(plain, 'e', 2)::INTEGER
             WHEN plain LIKE '0.%' THEN len(ltrim(plain, '0.')) - len(plain) + 1
             ELSE instr(plain, '.') - 2 END AS exponent,
        CASE WHEN temperature IS NULL THEN 'null'
             WHEN isnan(temperature) THEN 'NaN'
             WHEN isinf(temperature) THEN if(temperature < 0, '-Infinity', 'Infinity')
             WHEN temperature = 0 OR exponent BETWEEN -3 AND 6 THEN temperature::VARCHAR
             ELSE concat(if(temperature < 0, '-', ''), digits[1], '.',
                         if(len(digits) > 1, digits[2:], '0'), 'E', exponent) END AS number,
        concat('SensorReading{{sensorId=''', coalesce(sensor_id, 'null'), ''', timestamp=',
               coalesce(ts::VARCHAR, 'null'), ', temp=', number, '}}') AS display
        FROM {readings_sql})"""
