import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from gaugeline.functions.display import format_double
from gaugeline.functions.parsing import to_number
from gaugeline.functions.records import decode_payload
from gaugeline.functions.text import split_fields
from gaugeline.operators import ingest, words
from gaugeline.sources.tables import READING_SCHEMA, SCHEMAS
from tests import made_up
from tests.comparing import assert_same_rows, to_tuples
from tests.made_up import INF, LONG_MAX, NAN, at, make_shuffled_df


def test_split_drops_only_trailing_empty_fields(spark):
    cases = {" a  b  ": ["", "a", "", "b"], "": [""], "  ": [], "a\tb\n": ["a\tb\n"]}
    df = make_shuffled_df(spark, [(text,) for text in cases], "text STRING")
    assert dict(to_tuples(df.select("text", split_fields("text", " ")))) == cases


def test_split_treats_separator_as_literal(spark):
    df = make_shuffled_df(spark, [("a.b..",)], "text STRING")
    assert to_tuples(df.select(split_fields("text", "."))) == [(["a", "b"],)]


def test_word_counts_preserve_case_and_punctuation(spark):
    lines_df = make_shuffled_df(
        spark, [(1, "to be"), (2, "To be, to")], "seq BIGINT, line STRING"
    )
    assert dict(to_tuples(words.word_count(lines_df))) == {
        "to": 2,
        "To": 1,
        "be": 1,
        "be,": 1,
    }
    assert (2, 2, "to", 2) in to_tuples(words.running_word_count(lines_df, "seq"))


def test_parse_readings_accepts_only_well_formed_lines(spark):
    lines_df = make_shuffled_df(
        spark, [(line,) for line in [*made_up.EDGE_CASE_LINES, None]], "line STRING"
    )
    valid_rows = [
        (",1,2", "", 1, 2.0),
        ("s,1,2.0,extra", "s", 1, 2.0),
        ("s,+007,\t.5 ", "s", 7, 0.5),
        ("s,-1,215e-1", "s", -1, 21.5),
        ("s,1,21.", "s", 1, 21.0),
        ("s,1,-NaN", "s", 1, NAN),
        ("s,1,+Infinity", "s", 1, INF),
        ("s,1,1e999", "s", 1, INF),
        ("s,9223372036854775807,2e23", "s", LONG_MAX, 2e23),
        ("\N{BYTE ORDER MARK}s,1,2", "\N{BYTE ORDER MARK}s", 1, 2.0),
        ("a#b,1,2,#c", "a#b", 1, 2.0),
    ]
    assert_same_rows(ingest.parse_readings(lines_df), valid_rows)
    invalid_lines = {*made_up.EDGE_CASE_LINES, None} - {row[0] for row in valid_rows}
    flagged_df = ingest.parse_readings(lines_df, "flag").filter("NOT is_valid")
    assert_same_rows(
        flagged_df, [(line, False, None, None, None) for line in invalid_lines]
    )


def test_strict_parsing_fails_even_when_no_field_is_used(spark):
    lines_df = make_shuffled_df(spark, [("s,1,2.0",), ("s,x,2.0",)], "line STRING")
    with pytest.raises(SparkRuntimeException, match="malformed input: s,x,2.0"):
        ingest.parse_readings(lines_df, "fail").count()
    with pytest.raises(ValueError, match="on_error"):
        ingest.parse_readings(lines_df, "ignore")


def test_parse_ints_accepts_only_plain_32_bit_integers(spark):
    lines_df = make_shuffled_df(
        spark, [(text,) for text in [*made_up.INTEGER_TEXTS, "", None]], "line STRING"
    )
    assert_same_rows(
        ingest.parse_ints(lines_df).select("n"),
        [(1,), (-2,), (3,), (2**31 - 1,), (-(2**31),)],
    )


def test_to_number_allows_whitespace_and_rejects_malformed_doubles(spark):
    df = make_shuffled_df(
        spark, [(" 1e2\t",), ("inf",), ("1f",), (".",)], "text STRING"
    )
    assert_same_rows(
        df.select(to_number("text", "double")), [(100.0,), (None,), (None,), (None,)]
    )


def format_shortest_double(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_format_double_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    values += [
        36.0,
        -0.0,
        0.001,
        4e-4,
        9999999.0,
        1e7,
        2e23,
        1e23,
        2.82879384806159e17,
        0.1 + 0.2,
    ]
    df = make_shuffled_df(
        spark, [(value,) for value in values if math.isfinite(value)], "x DOUBLE"
    )
    for value, text in to_tuples(df.select("x", format_double("x"))):
        assert text == format_shortest_double(value)


def test_display_format_renders_nulls_as_text(spark):
    readings_df = make_shuffled_df(
        spark,
        [("s1", 1547718199, 31.8), (None, None, None), ("it's", -1, -INF)],
        READING_SCHEMA,
    )
    assert {row[-1] for row in to_tuples(ingest.format_readings(readings_df))} == {
        "SensorReading{sensorId='s1', timestamp=1547718199, temp=31.8}",
        "SensorReading{sensorId='null', timestamp=null, temp=null}",
        "SensorReading{sensorId='it's', timestamp=-1, temp=-Infinity}",
    }


def test_display_format_round_trips(spark):
    rows = [row[1:4] for row in made_up.readings(500) if row[1] != "null"]
    formatted_df = ingest.format_readings(
        make_shuffled_df(spark, rows, READING_SCHEMA), "line"
    ).select("line")
    parsed_rows = to_tuples(
        ingest.parse_display_readings(formatted_df, "fail").drop("line")
    )
    assert sorted(map(repr, parsed_rows)) == sorted(map(repr, rows))


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(2)
    alphabet = b"A\x80\xbf\xc0\xc2\xe0\xed\xa0\x9f\xf0\xf4\x90\xff"
    payloads = [
        (bytes(rng.choices(alphabet, k=rng.randrange(7))),) for _ in range(3000)
    ]
    for payload, text in to_tuples(
        make_shuffled_df(spark, payloads, "payload BINARY").select(
            "payload", decode_payload()
        )
    ):
        assert text == payload.decode(errors="replace")


def test_delimiter_after_invalid_utf8_is_preserved(spark):
    sensor_ids = [b"\xe2", b"a\xf0\x9f", b"\xed\xa0\x80", b"\xff\xc3\xa9"]
    log_df = make_shuffled_df(
        spark,
        [(sensor + b",1,2,\xe2",) for sensor in sensor_ids] + [(b"s,1,2\xe2",)],
        "payload BINARY",
    )
    expected = [(sensor.decode(errors="replace"), 1, 2.0) for sensor in sensor_ids]
    assert_same_rows(ingest.parse_log_readings(log_df).drop("payload"), expected)


def test_formatted_records_include_partition_and_offset(spark):
    log_df = make_shuffled_df(
        spark,
        [(1, "t", 0, 7, b"b#x", at(0)), (2, "t", 0, 8, None, at(0))],
        SCHEMAS["topic_records"],
    )
    assert to_tuples(ingest.format_kafka_records(log_df).select("line")) == [
        ("0,7,b#x",)
    ]
    envelopes_df = ingest.split_envelope(
        ingest.format_kafka_records(log_df, "envelope")
    )
    assert to_tuples(envelopes_df.select("line", "position", "body")) == [
        ("partition: 0, offset: 7# value: b#x", "partition: 0, offset: 7", " value: b")
    ]
