"""Batch jobs that run the table operators on Parquet directories with the ``readings`` or ``topic_records`` schema."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions import measures as M
from gaugeline.operators import delivery, ingest, reports
from gaugeline.operators.alerts import JUMP_THRESHOLD, jump_alerts
from gaugeline.operators.ingest import READING_FIELDS
from gaugeline.operators.sessions import session_summary
from gaugeline.operators.time_windows import TimeWindows, aggregate_time_windows
from gaugeline.plans.sizing import materialize
from gaugeline.sources.sinks import run_together, write_labelled
from gaugeline.sources.tables import read_table


def find_jumps(
    spark: SparkSession, source: str, output: str, threshold: float = JUMP_THRESHOLD
) -> None:
    """Write the stored readings that differ from their sensor's previous temperature by more than ``threshold``."""
    jump_alerts(_load_readings(spark, source), threshold=threshold).write.parquet(
        output
    )


def summarise_windows(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 20,
    slide: int | None = None,
    by_event_time: bool = False,
) -> None:
    """Write each sensor's count and min/max temperature per arrival-time or event-time window."""
    readings = _load_readings(spark, source)
    readings, time_col = (
        (ingest.timed(readings), "ts") if by_event_time else (readings, "arrival_time")
    )
    aggregate_time_windows(
        readings, "sensor_id", time_col, TimeWindows(size, slide), _extremes()
    ).write.parquet(output)


def summarise_sessions(
    spark: SparkSession, source: str, output: str, gap: int = 10
) -> None:
    """Write each sensor's event-time sessions with their count and min/max temperature."""
    session_summary(
        ingest.timed(_load_readings(spark, source)), "sensor_id", "ts", gap, _extremes()
    ).write.parquet(output)


def audit_deliveries(spark: SparkSession, log: str, output: str) -> None:
    """Write each log partition's duplicate and missing record counts to ``audit``, and its offset gaps to ``gaps``."""
    records = read_table(spark, log, "topic_records")
    write_labelled(
        {
            "audit": delivery.delivery_audit(records),
            "gaps": delivery.find_offset_gaps(records),
        },
        output,
    )


def report_on_log(
    spark: SparkSession,
    log: str,
    topic: str,
    output: str,
    labels: str = "audit,alerts,windows,sessions,daily",
    threshold: float = JUMP_THRESHOLD,
    size: int = 5,
    gap: int = 10,
) -> None:
    """Write the delivery audit, jump alerts, window counts, sessions and daily report for a stored topic.

    ``labels`` is a comma-separated list of outputs to write. All outputs except the audit use the first
    delivery of each record, if it is a reading with a valid event time. The log is parsed only once.
    """
    records = read_table(spark, log, "topic_records").filter(col("topic") == topic)
    requested_labels = labels.split(",")

    @cache
    def get_readings() -> DataFrame:
        deduplicated = delivery.drop_redelivered(
            records.select(*delivery.POSITION_KEY, "seq", "payload")
        )
        return materialize(
            ingest.parse_log_readings(deduplicated)
            .filter(ingest.has_valid_event_time())
            .select("seq", *READING_FIELDS)
        )

    builders = {
        "alerts": lambda: jump_alerts(get_readings(), threshold=threshold),
        "windows": lambda: aggregate_time_windows(
            get_readings(), "sensor_id", "ts", TimeWindows(size), {"n": M.count()}
        ),
        "sessions": lambda: session_summary(
            get_readings(), "sensor_id", "ts", gap, {"n": M.count()}
        ),
    }
    if unknown := set(requested_labels) - {"audit", "daily", *builders}:
        raise ValueError(f"there is no output labelled {', '.join(sorted(unknown))}")
    outputs = {
        label: build()
        for label, build in builders.items()
        if label in requested_labels or "daily" in requested_labels
    }
    if "daily" in requested_labels:
        materialized = run_together(
            spark, [lambda df=df: materialize(df) for df in outputs.values()]
        )
        outputs = dict(
            zip(outputs, materialized), daily=reports.daily_report(*materialized)
        )
    if "audit" in requested_labels:
        outputs["audit"] = delivery.delivery_audit(records)
    write_labelled({label: outputs[label] for label in requested_labels}, output)


def _load_readings(spark: SparkSession, source: str) -> DataFrame:
    return ingest.complete(read_table(spark, source, "readings"))


def _extremes() -> M.Measures:
    return {
        "n": M.count(),
        "min_temperature": M.min_measure("temperature"),
        "max_temperature": M.max_measure("temperature"),
    }
