"""Analyze pump failure precursors and evaluate how well the vibration alarm detects them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import flag, is_finite, null_non_finite
from fieldmarts.functions.temporal import hours, hours_between
from fieldmarts.operators.running import min_fold, sum_fold
from fieldmarts.operators.time_joins import aggregate_trailing_window
from fieldmarts.plans.pumps.alarms import VIBRATION, compute_fleet_baseline, with_alarm
from fieldmarts.plans.pumps.failures import (
    FAILURE_LABEL,
    HORIZON_HOURS,
    read_pump_tables,
    with_failure_label,
)
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source

THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
PROFILE_STEP_HOURS = 4

# Maps each pump measure to the profile column that holds its mean.
PROFILE_MEANS = {
    "vibration_mm_s": "avg_vibration",
    "temperature_c": "avg_temperature",
    "current_a": "avg_current",
    "rpm": "avg_rpm",
}


def find_precursor_readings(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Materialize the readings within the horizon before any failure of their pump, usually a small subset."""
    return materialize(
        with_failure_label(readings, failures)
        .where(F.col(FAILURE_LABEL) == 1)
        .drop(FAILURE_LABEL)
    )


def compute_warning_lead_times(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Count readings and alarms in the 48 hours before each failure and compute the first alarm's lead time."""
    precursors = find_precursor_readings(
        with_alarm(readings).select("id", "pump_id", "ts", "is_anomaly"), failures
    )
    failure_events = failures.select(
        "failure_id", "pump_id", F.col("failure_ts").alias("ts")
    )
    aggregates = {
        "readings": sum_fold(F.lit(1)),
        "alarms": sum_fold(flag(F.col("is_anomaly"))),
        "first_alarm_ts": min_fold("ts").where(F.col("is_anomaly")),
    }
    return aggregate_trailing_window(
        failure_events, precursors, "pump_id", "ts", HORIZON_HOURS, aggregates
    ).select(
        "failure_id",
        "pump_id",
        F.col("ts").alias("failure_ts"),
        F.zeroifnull("readings").alias("readings"),
        F.zeroifnull("alarms").alias("alarms"),
        "first_alarm_ts",
        hours_between("first_alarm_ts", "ts").alias("lead_hours"),
    )


def sweep_thresholds(
    readings: DataFrame, failures: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the alarm's confusion matrix, precision and recall at each threshold in a single aggregation."""
    valid_readings = readings.where(is_finite(VIBRATION)).select(
        "pump_id", "ts", VIBRATION
    )
    baseline = compute_fleet_baseline(valid_readings)
    is_positive = F.col(FAILURE_LABEL) == 1
    confusion_matrices = []
    for threshold in thresholds:
        is_alarm = baseline.exceeds(VIBRATION, threshold)
        confusion_matrices.append(
            F.struct(
                F.lit(float(threshold)).alias("threshold"),
                F.count_if(is_alarm & is_positive).alias("true_alarms"),
                F.count_if(is_alarm & ~is_positive).alias("false_alarms"),
                F.count_if(~is_alarm & is_positive).alias("missed"),
                F.count_if(~is_alarm & ~is_positive).alias("quiet"),
            )
        )
    true_positives = F.col("true_alarms")
    return (
        with_failure_label(valid_readings, failures)
        .agg(F.array(*confusion_matrices).alias("matrices"))
        .select(F.inline("matrices"))
        .withColumn(
            "alarm_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "alarm_recall",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )


def compute_failure_profiles(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Average each measure by failure type and four-hour window before the failure.

    Each window ends a multiple of four hours before the failure, so a trailing-window aggregation gives its sums
    without generating reading-failure pairs. The last window covers only the instant exactly 48 hours before.
    """
    precursors = find_precursor_readings(
        null_non_finite(readings).drop("well_id"), failures
    )
    sum_inputs = {"pairs": F.lit(1)}
    for name in PROFILE_MEANS:
        sum_inputs[f"sum_{name}"] = F.col(name)
        sum_inputs[f"count_{name}"] = flag(F.col(name).isNotNull())

    def build_window_ends(lead_hours: Sequence[int]) -> DataFrame:
        exploded = failures.withColumn(
            "hours_before", F.explode(F.lit(list(lead_hours)))
        )
        end_ts = F.col("failure_ts") - hours(F.col("hours_before"))
        return exploded.select(
            "failure_id", "failure_type", "hours_before", "pump_id", end_ts.alias("ts")
        )

    window_totals = aggregate_trailing_window(
        build_window_ends(range(0, HORIZON_HOURS, PROFILE_STEP_HOURS)),
        precursors,
        "pump_id",
        "ts",
        PROFILE_STEP_HOURS,
        {name: sum_fold(expr) for name, expr in sum_inputs.items()},
        include_start=False,
    )
    timestamp_totals = precursors.groupBy("pump_id", "ts").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_inputs.items()]
    )
    boundaries = build_window_ends([HORIZON_HOURS]).drop("failure_id")
    boundary_totals = (
        boundaries.groupBy(boundaries.columns)
        .agg(F.count("*").alias("failures"))
        .join(timestamp_totals, ["pump_id", "ts"])
    )

    def sum_weighted_by_failures(name: str) -> Column:
        return F.sum(F.col(name) * F.col("failures"))

    return (
        window_totals.where(F.col("pairs") > 0)
        .withColumn("failures", F.lit(1))
        .drop("failure_id")
        .unionByName(boundary_totals)
        .groupBy("failure_type", "hours_before")
        .agg(
            sum_weighted_by_failures("pairs").alias("pairs"),
            F.sum("failures").alias("failures"),
            *[
                F.try_divide(
                    sum_weighted_by_failures(f"sum_{name}"),
                    sum_weighted_by_failures(f"count_{name}"),
                ).alias(mean_col)
                for name, mean_col in PROFILE_MEANS.items()
            ],
        )
    )


def failure_warning_lead(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the vibration alarm fired before each failure, and its lead time in hours."""
    return compute_warning_lead_times(*read_pump_tables(spark, source))


def alarm_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Report the trade-off between false alarms and missed failures across alarm thresholds."""
    return sweep_thresholds(*read_pump_tables(spark, source))


def pre_failure_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report trends in the four pump measures over the 48 hours before a failure, by failure type."""
    return compute_failure_profiles(*read_pump_tables(spark, source))
