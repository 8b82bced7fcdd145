"""Per-sensor baselines and statistical models fitted to the stored ``readings``."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import reports
from gaugeline.operators.forecasting import fit_next_value
from gaugeline.operators.ingest import filter_finite_readings
from gaugeline.operators.levels import sigma_clipped_baseline, exact_median
from gaugeline.operators.regimes import cluster_by_value
from gaugeline.plans.sizing import materialize
from gaugeline.queries import sql_parts as sql
from gaugeline.sources.tables import load_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_readings(load_table(spark, data_dir, "readings"))


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation after up to ten iterations of three-sigma clipping."""
    return sigma_clipped_baseline(
        _load_readings(spark, data_dir), "sensor_id", "temperature"
    )


def _build_sigma_clip_sql(readings_sql: str, iterations: int) -> str:
    for _ in range(iterations):
        readings_sql = f"""(SELECT * FROM {readings_sql} WINDOW sensor AS (PARTITION BY sensor_id)
            QUALIFY abs(temperature - avg(temperature) OVER sensor)
                    <= 3 * stddev_pop(temperature) OVER sensor + 0.000001)"""
    return readings_sql


CLIPPED_SENSOR_BASELINE_SQL = f"""
    WITH used AS (
        SELECT sensor_id, temperature, count(*) OVER (PARTITION BY sensor_id) AS n FROM {sql.FINITE_READINGS})
    SELECT sensor_id, count(*) AS n_kept, n - count(*) AS n_discarded, avg(temperature) AS baseline,
           stddev_pop(temperature) AS deviation
    FROM {_build_sigma_clip_sql("used", 10)} GROUP BY sensor_id, n"""


def adaptive_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on jumps that exceed both two degrees and six times the sensor's sigma-clipped standard deviation."""
    readings = _load_readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    return reports.adaptive_jump_alerts(readings, deviations=6.0, least=2.0)


ADAPTIVE_JUMP_ALERTS_SQL = f"""
    SELECT seq, sensor_id, temperature, previous_temperature, greatest(6 * deviation, 2.0) AS threshold
    FROM {sql.with_alerts(sql.FINITE_READINGS)} JOIN ({CLIPPED_SENSOR_BASELINE_SQL}) USING (sensor_id)
    WHERE jump > threshold"""


def next_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 linear regression of temperature per sensor, holding out its last 20% for testing."""
    return fit_next_value(
        _load_readings(spark, data_dir), "sensor_id", "temperature", "seq"
    )


NEXT_TEMPERATURE_MODEL_SQL = f"""
    WITH pairs AS (
        SELECT sensor_id, previous_temperature AS x, temperature AS y,
               row_number() OVER {sql.SENSOR_WINDOW_SPEC} <= count(*) OVER (PARTITION BY sensor_id) * 4 // 5
               AS trains
        FROM {sql.with_alerts(sql.FINITE_READINGS)} WHERE jump <= 10.0),
    models AS (
        SELECT sensor_id, count(*) AS n_train, regr_slope(y, x) AS slope,
               regr_intercept(y, x) AS intercept
        FROM pairs WHERE trains GROUP BY sensor_id HAVING count(*) >= 10 AND min(x) < max(x))
    SELECT sensor_id, n_train, count(*) AS n_test, slope, intercept,
           avg(abs(y - intercept - slope * x)) AS test_error
    FROM pairs JOIN models USING (sensor_id) WHERE NOT trains GROUP BY ALL"""


def sensor_regime_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into five groups by median temperature, to tag them without ID-based rules."""
    medians = exact_median(
        _load_readings(spark, data_dir), "sensor_id", "temperature"
    ).drop("n")
    return cluster_by_value(materialize(medians), "median_temperature", groups=5)
