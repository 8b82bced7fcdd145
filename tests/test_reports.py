"""Test reports and side outputs on small synthetic datasets against hand-computed results."""

from datetime import date
from pathlib import Path

import pytest

from gaugeline import cli
from gaugeline.jobs import archive, fleet, landed_log, stored
from gaugeline.queries import alerts, models, sensors, topics, windows
from gaugeline.sources.sinks import label_path, read_output
from gaugeline.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.made_up import NAN, at, write_tables

READINGS = [
    (1, "sensor_1", 100, 20.0, at(0)),
    (2, "sensor_1", 102, 36.0, at(1)),
    (3, "sensor_1", 101, 28.0, at(1)),
    (4, "sensor_1", 103, 25.0, at(11)),
    (5, "b", 104, 36.0, at(11)),
    (6, "b", 130, 0.0, at(21)),
    (7, "b", 104, 36.0, at(31)),
    (8, "b", 131, 16.0, at(100)),
    (9, "b", None, 99.0, at(160)),
    (10, "b", 132, NAN, at(161)),
]
LOG = [
    (1, "test", 0, 7, b"s,86398,20", at(0)),
    (2, "test", 0, 8, b"s,86399,40#x", at(0)),
    (3, "test", 1, 0, b"s,86399,35", at(0)),
    (4, "test", 0, 7, b"s,86398,20", at(0)),
    (5, "test", 1, 3, b"s,86405,5", at(0)),
    (6, "test", 1, 4, None, at(0)),
]
COMMITS = [("early", "test", 1, 0, at(0)), ("later", "test", 1, 4, at(0))]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    steady_rows = [
        (seq, "steady", 0, 20.0 + 3 * (seq == 30), at(0)) for seq in range(20, 40)
    ]
    fleet_tables = {
        "readings": READINGS,
        "topic_records": LOG,
        "offset_commits": COMMITS,
    }
    return {
        "fleet": write_tables(tmp_path_factory.mktemp("fleet"), fleet_tables),
        "steady": write_tables(
            tmp_path_factory.mktemp("steady"), {"readings": READINGS + steady_rows}
        ),
    }


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            alerts.alert_order_audit,
            [
                (2, "sensor_1", True, False),
                (4, "sensor_1", False, True),
                (7, "b", True, False),
            ]
            + [(6, "b", True, True), (8, "b", True, True)],
        ),
        (
            alerts.alert_episodes,
            [("sensor_1", 2, 2, 1, 16.0), ("b", 6, 7, 2, 36.0), ("b", 8, 8, 1, 20.0)],
        ),
        (alerts.redelivery_alert_audit, [("s", 3, 2)]),
        (
            alerts.tag_window_summary,
            [
                ("red", 0, 20, 4, 1, 1, 36.0),
                ("blue", 0, 20, 4, 1, 1, 36.0),
                ("black", 0, 20, 1, 1, 0, 36.0),
            ]
            + [("black", 20, 40, 2, 1, 2, 36.0), ("black", 100, 120, 1, 1, 1, 16.0)],
        ),
        (
            alerts.sensor_health_report,
            [("sensor_1", 4, 0, 0, 0, 1, 1), ("b", 6, 1, 1, 1, 1, 3)],
        ),
        (sensors.sensor_outages, [("b", 31_000_000, 100_000_000)]),
        (
            windows.hottest_reading_per_window,
            [(100, 105, 2, "sensor_1", 102, 36.0), (130, 135, 8, "b", 131, 16.0)],
        ),
        (
            topics.topic_record_pairs_keyed,
            [
                (
                    1,
                    " value: s,86398,20partition: 0, offset: 7 value: s,86399,40partition: 0, offset: 8",
                ),
                (
                    2,
                    " value: s,86399,35partition: 1, offset: 0 value: s,86398,20partition: 0, offset: 7",
                ),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_returns_expected_rows(spark, tables, query, expected):
    assert_same_rows(query(spark, tables["fleet"]), expected)


def test_sliding_average_computes_count_and_mean_per_window(spark, tables):
    averages = windows.sliding_average(spark, tables["fleet"]).filter(
        "sensor_id = 'sensor_1'"
    )
    window_stats = [
        (range(-18, -8, 2), 3, 28.0),
        (range(-8, 2, 2), 4, 27.25),
        (range(2, 12, 2), 1, 25.0),
    ]
    expected = [
        (start, n, mean) for starts, n, mean in window_stats for start in starts
    ]
    assert_same_rows(averages.select("window_start", "n", "mean_temperature"), expected)


def test_adaptive_threshold_flags_small_jump_only_for_steady_sensor(spark, tables):
    alerts_df = models.adaptive_jump_alerts(spark, tables["steady"]).select(
        "seq", "threshold"
    )
    assert_same_rows(alerts_df, [(30, 2.0), (31, 2.0)])


def test_log_report_command_writes_all_outputs(spark, tables, output):
    log_path = table_path(tables["fleet"], "topic_records")
    cli.main(
        ["report-on-log", "--log", log_path, "--topic", "test", "--output", output],
        spark,
    )
    expected = {
        "audit": [("test", 0, 3, 2, 1, 7, 8, 0, 1), ("test", 1, 3, 3, 0, 0, 4, 2, 0)],
        "alerts": [(3, "s", 86399, 35.0, 20.0), (5, "s", 86405, 5.0, 35.0)],
        "windows": [("s", 86395, 86400, 2), ("s", 86405, 86410, 1)],
        "sessions": [("s", 86398, 86415, 3)],
        "daily": [
            ("s", date(1970, 1, 1), 2, 1, 1, 2),
            ("s", date(1970, 1, 2), 1, 1, 0, 1),
        ],
    }
    for label, rows in expected.items():
        assert_same_rows(spark.read.parquet(label_path(output, label)), rows)


def test_log_report_writes_only_requested_outputs(spark, tables, output):
    log_path = table_path(tables["fleet"], "topic_records")
    with pytest.raises(ValueError, match="no output labelled weekly"):
        stored.report_on_log(spark, log_path, "test", output, "audit,weekly")
    stored.report_on_log(spark, log_path, "test", output, "sessions")
    assert [directory.name for directory in Path(output).iterdir()] == [
        "label=sessions"
    ]


@pytest.mark.parametrize(
    ("command", "table", "column", "expected"),
    [
        ("find-jumps --threshold 25 --source", "readings", "seq", [6, 7]),
        (
            "summarise-windows --size 100 --by-event-time --source",
            "readings",
            "n",
            [4, 5],
        ),
        ("summarise-sessions --source", "readings", "session_start", [100, 104, 130]),
        ("audit-deliveries --log", "topic_records", "n_missing", [2, None, None]),
    ],
)
def test_table_operators_run_as_cli_commands(
    spark, tables, output, command, table, column, expected
):
    cli.main(
        [*command.split(), table_path(tables["fleet"], table), "--output", output],
        spark,
    )
    assert_same_rows(read_output(spark, output, f"{column} BIGINT"), zip(expected))


def test_trace_watermark_splits_late_and_on_time_readings(spark, tables, output):
    fleet.trace_watermark(spark, table_path(tables["fleet"], "readings"), output)
    expected = [("late", 7), *(("on_time", seq) for seq in (1, 2, 3, 4, 5, 6, 8, 10))]
    assert_same_rows(read_output(spark, output, "label STRING, seq BIGINT"), expected)


def test_resume_groups_partitions_output_by_consumer_group(spark, tables, output):
    commits_path, log_path = (
        table_path(tables["fleet"], name)
        for name in ("offset_commits", "topic_records")
    )
    landed_log.resume_groups(spark, commits_path, log_path, output)
    for group, expected in (("early", [3, 5, 6]), ("later", [6])):
        assert_same_rows(
            spark.read.parquet(f"{output}/consumer={group}").select("seq"),
            zip(expected),
        )


def test_extract_temperatures_preserves_raw_lines(spark, tmp_path, output):
    (tmp_path / "lines.txt").write_text("s,1,2\nbad\n")
    archive.extract_temperatures(spark, str(tmp_path / "lines.txt"), output)
    expected = [
        ("source", "s,1,2", None),
        ("source", "bad", None),
        ("collector", None, 2.0),
    ]
    assert_same_rows(
        read_output(spark, output, "label STRING, line STRING, temperature DOUBLE"),
        expected,
    )
