"""Detect vibration anomalies against a fleet-wide baseline or a rolling per-pump baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import is_finite, null_non_finite
from fieldmarts.operators.running import max_fold, min_fold, moments_fold
from fieldmarts.operators.statistics import Z_TOLERANCE, SummaryStats, spread
from fieldmarts.operators.time_joins import aggregate_trailing_window
from fieldmarts.schemas import PUMP_SENSORS
from fieldmarts.sources.tables import Source, read_table

VIBRATION = "vibration_mm_s"
ALARM_Z_THRESHOLD = 2.5
BASELINE_HOURS = 168
MIN_BASELINE_READINGS = 12


def compute_fleet_baseline(readings: DataFrame) -> SummaryStats:
    """Compute the mean and standard deviation of vibration across all pumps."""
    return spread(readings, VIBRATION)


def with_alarm(
    readings: DataFrame,
    baseline: SummaryStats | None = None,
    threshold: float = ALARM_Z_THRESHOLD,
) -> DataFrame:
    """Add `vibration_z` and `is_anomaly` relative to `baseline`, which is computed from `readings` if omitted."""
    baseline = baseline or compute_fleet_baseline(readings)
    return null_non_finite(readings).withColumns(
        {
            "vibration_z": baseline.z(VIBRATION),
            "is_anomaly": baseline.exceeds(VIBRATION, threshold),
        }
    )


def detect_local_anomalies(
    readings: DataFrame,
    baseline_hours: int = BASELINE_HOURS,
    min_readings: int = MIN_BASELINE_READINGS,
    threshold: float = ALARM_Z_THRESHOLD,
) -> DataFrame:
    """Return readings whose absolute z-score against their pump's trailing window exceeds `threshold`."""
    valid_readings = readings.where(is_finite(VIBRATION)).select(
        "id", "pump_id", "ts", VIBRATION
    )
    aggregates = {
        "baseline": moments_fold(VIBRATION),
        "lowest": min_fold(VIBRATION),
        "highest": max_fold(VIBRATION),
    }
    count, mean, sum_sq_dev = (
        F.col("baseline")[name] for name in ("count", "mean", "squares")
    )
    local_z = F.try_divide(
        F.col(VIBRATION) - mean, F.sqrt(F.try_divide(sum_sq_dev, count - 1))
    )
    return (
        aggregate_trailing_window(
            valid_readings,
            valid_readings,
            "pump_id",
            "ts",
            baseline_hours,
            aggregates,
            include_end=False,
        )
        .where((count >= min_readings) & (F.col("lowest") < F.col("highest")))
        .withColumns(
            {"baseline_readings": count, "baseline_mean": mean, "local_z": local_z}
        )
        .drop(*aggregates)
        .where(F.abs("local_z") > threshold + Z_TOLERANCE)
    )


def pump_baseline_anomalies(
    spark: SparkSession, source: Source, baseline_hours: int = BASELINE_HOURS
) -> DataFrame:
    """Detect per-pump vibration anomalies, which the fleet-wide alarm misses on low-vibration pumps."""
    return detect_local_anomalies(
        read_table(spark, source, PUMP_SENSORS), baseline_hours
    )
