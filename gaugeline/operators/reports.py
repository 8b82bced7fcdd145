"""Fleet reports that combine jump alerts with sessions, baselines, tags and delivery records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from gaugeline.functions import measures as M
from gaugeline.functions.numeric import difference_exceeds, is_finite, utc_date
from gaugeline.operators.alerts import JUMP_THRESHOLD, JumpRule, jump_alerts
from gaugeline.operators.delivery import POSITION_KEY
from gaugeline.operators.ingest import parse_log_readings
from gaugeline.operators.levels import sigma_clipped_baseline
from gaugeline.operators.routing import tag_watched_sensor
from gaugeline.operators.scan import PrefixScan
from gaugeline.operators.sessions import (
    END,
    MICROS_PER_SECOND,
    START,
    SessionWindows,
    session_summary,
)
from gaugeline.operators.time_windows import (
    WINDOW_BOUND_COLS,
    TimeWindows,
    aggregate_time_windows,
)
from gaugeline.plans.hot_keys import RANGE
from gaugeline.plans.lookups import join_lookup
from gaugeline.plans.sizing import reusable, shuffle_by, required_task_count
from gaugeline.plans.sorting import ordered_window


def alert_episodes(
    readings: DataFrame, gap: int, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Sessionize each sensor's alerts into incidents, merging alerts that arrived at most ``gap`` seconds apart."""
    measures = {
        "first_seq": M.min_measure("seq"),
        "last_seq": M.max_measure("seq"),
        "n_alerts": M.count(),
        "largest_jump": M.max_measure(expr("abs(temperature - previous_temperature)")),
    }
    alerts = jump_alerts(readings, threshold=threshold)
    episodes = session_summary(alerts, "sensor_id", "arrival_time", gap, measures)
    return episodes.select("sensor_id", *measures)


def alert_order_audit(
    readings: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return the readings that trigger an alert in arrival order, event-time order or both."""
    by_arrival, by_event_time = (
        jump_alerts(readings, order=order, threshold=threshold).select(
            "seq", "sensor_id", lit(is_event_time).alias("_timed")
        )
        for order, is_event_time in (("seq", False), (["ts", "seq"], True))
    )
    alert_flags = [
        bool_or(~col("_timed")).alias("by_arrival"),
        bool_or("_timed").alias("by_event_time"),
    ]
    return by_arrival.union(by_event_time).groupBy("seq", "sensor_id").agg(*alert_flags)


def redelivery_alert_audit(
    log: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Count each sensor's alerts before and after deduplicating redelivered records."""
    deliveries = log.groupBy(*POSITION_KEY).agg(
        F.min("seq").alias("_first"), count("*").alias("_times")
    )
    joined = join_lookup(log, deliveries.filter("_times > 1"), POSITION_KEY, "left")
    deduped_temperature = expr(
        "if(_first IS NULL OR seq = _first, temperature, NULL) AS once"
    )
    readings = reusable(
        parse_log_readings(joined).select(
            "seq", "sensor_id", "temperature", deduped_temperature
        )
    )

    value_cols = {"alerts_delivered": "temperature", "alerts_once": "once"}
    scan = PrefixScan(
        "sensor_id",
        "seq",
        before={f"_{value}": M.latest(value) for value in value_cols.values()},
    )
    counts = [
        count_if(difference_exceeds(value, f"_{value}", threshold)).alias(name)
        for name, value in value_cols.items()
    ]
    return (
        scan.apply(readings)
        .groupBy("sensor_id")
        .agg(*counts)
        .filter("alerts_delivered + alerts_once > 0")
    )


def tag_window_summary(
    readings: DataFrame, size: int, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Compute reading, sensor and alert counts and the maximum temperature per routing tag and arrival window."""
    measures = {
        "n": M.count(),
        "n_alerts": M.count(col("is_alert")),
        "max_temperature": M.max_measure("temperature"),
    }
    flagged = JumpRule(threshold=threshold).flag(readings)
    per_sensor = aggregate_time_windows(
        flagged, "sensor_id", "arrival_time", TimeWindows(size), measures
    )
    return (
        tag_watched_sensor(per_sensor)
        .withColumn("tag", explode("tags"))
        .groupBy("tag", *WINDOW_BOUND_COLS)
        .agg(count("*").alias("n_sensors"), *M.aggregate_columns(M.merged(measures)))
        .select(
            "tag", *WINDOW_BOUND_COLS, "n", "n_sensors", "n_alerts", "max_temperature"
        )
    )


def sensor_health(readings: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Count each sensor's incomplete, non-finite, duplicate and out-of-order readings and its jump alerts.

    Each reading is compared with the sensor's previous complete reading. It is a duplicate if any
    earlier reading has the same ``ts`` and temperature.
    """
    ts = col("ts")
    temperature = col("temperature")
    is_complete = ts.isNotNull() & temperature.isNotNull()
    rows = readings.filter("sensor_id IS NOT NULL").withColumns(
        {"ts": when(is_complete, ts), "temperature": when(is_complete, temperature)}
    )
    previous_values = {"_ts": M.latest(ts), "_temperature": M.latest(temperature)}
    measures = {
        "n_rows": M.count(),
        "n_incomplete": M.count(~is_complete),
        "n_not_finite": M.count(~is_finite(temperature)),
        "n_out_of_order": M.count(ts < col("_ts")),
        "n_alerts": M.count(difference_exceeds(temperature, "_temperature", threshold)),
    }
    scanned, _ = PrefixScan("sensor_id", "seq", before=previous_values).apply_by_range(
        rows
    )
    scanned, dedup_window = ordered_window(
        scanned, ["sensor_id", RANGE, "ts", "temperature"], "seq"
    )
    # Only sensors split into ranges can have duplicates across tasks, so only those are grouped by reading.
    partial_aggs = (
        scanned.withColumn(
            "_is_first", is_complete & (row_number().over(dedup_window) == 1)
        )
        .groupBy(
            "sensor_id",
            RANGE,
            when(col(RANGE) > 0, struct(ts, temperature)).alias("_reading"),
        )
        .agg(count_if("_is_first").alias("_distinct"), *M.aggregate_columns(measures))
    )
    if task_count := required_task_count(rows):
        partial_aggs = shuffle_by(partial_aggs, ["sensor_id", "_reading"], task_count)
    measure_names = list(measures)
    totals = M.aggregate_columns(M.merged(measures))
    return (
        partial_aggs.groupBy("sensor_id", "_reading")
        .agg(F.max("_distinct").alias("_distinct"), *totals)
        .groupBy("sensor_id")
        .agg(expr("sum(n_rows - n_incomplete - _distinct) AS n_repeated"), *totals)
        .select("sensor_id", *measure_names[:3], "n_repeated", *measure_names[3:])
    )


def adaptive_jump_alerts(
    readings: DataFrame, deviations: float, least: float
) -> DataFrame:
    """Return jump alerts for finite readings using a per-sensor ``threshold``.

    The threshold is ``deviations`` times the sensor's sigma-clipped standard deviation, with a
    minimum of ``least``. For example, a freezer sensor can alert on a change that is normal for an oven.
    """
    threshold = greatest(col("deviation") * deviations, lit(least)).alias("threshold")
    thresholds = sigma_clipped_baseline(readings, "sensor_id", "temperature").select(
        "sensor_id", threshold
    )
    candidates = jump_alerts(readings, threshold=least)
    return join_lookup(candidates, thresholds, "sensor_id").filter(
        JumpRule(threshold=col("threshold")).is_alert
    )


def sensor_outages(readings: DataFrame, silence: int) -> DataFrame:
    """Find gaps of more than ``silence`` seconds between consecutive arrivals from each sensor."""
    sensor_readings = readings.filter("sensor_id IS NOT NULL")
    gap_us = silence * MICROS_PER_SECOND
    sessions = reusable(
        SessionWindows("sensor_id", unix_micros("arrival_time"), gap_us, {}).find(
            sensor_readings
        )
    )
    scan = PrefixScan(
        "sensor_id", START, before={"last_heard_us": M.max_measure(col(END) - gap_us)}
    )
    outages = scan.apply(sessions).filter("last_heard_us IS NOT NULL")
    return outages.select(
        "sensor_id", "last_heard_us", col(START).alias("heard_again_us")
    )


def daily_report(
    alerts: DataFrame, windows: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Summarize readings, alerts, sessions started and the peak window count per sensor and UTC date.

    All inputs use event time. ``windows`` holds tumbling windows with a count ``n``, each assigned to its start date.
    """

    def select_with_date(df: DataFrame, time_col: str, *exprs: str) -> DataFrame:
        return df.select(
            "sensor_id", utc_date(time_col).alias("event_date"), *map(expr, exprs)
        )

    counts = select_with_date(
        windows, "window_start", "n", "0 AS alerts", "0 AS sessions"
    )
    counts = counts.union(select_with_date(alerts, "ts", "0", "1", "0")).union(
        select_with_date(sessions, START, "0", "0", "1")
    )
    return counts.groupBy("sensor_id", "event_date").agg(
        F.sum("n").alias("n"),
        F.sum("alerts").alias("n_alerts"),
        F.sum("sessions").alias("n_sessions"),
        F.max("n").alias("peak_n"),
    )
