"""Join pump readings to pump failures and derive failure labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import flag
from fieldmarts.functions.temporal import hours, hours_between, period_number
from fieldmarts.operators.fan_out import fan_out_join
from fieldmarts.operators.time_joins import asof_join
from fieldmarts.plans.pumps.alarms import with_alarm
from fieldmarts.schemas import PUMP_FAILURES, PUMP_SENSORS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

HORIZON_HOURS = 48
FAILURE_LABEL = "failed_within_48h"


def within_horizon(hours_to_failure: Column) -> Column:
    """Return 1 if the failure is 0 to 48 hours away (inclusive), otherwise 0, including for null input."""
    return flag(hours_to_failure.between(0, HORIZON_HOURS))


def readings_by_failure(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Build the failure mart by adding the alarm flag to readings and joining them to their pump's failures."""
    return join_with_failures(with_alarm(readings), failures)


def join_with_failures(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Left join each reading to every failure of its pump, regardless of when the failure occurred."""
    return fan_out_join(
        readings, failures.select("pump_id", "failure_ts"), ["pump_id"], "left"
    ).select(
        *readings.columns,
        "failure_ts",
        hours_between("ts", "failure_ts").alias("hours_to_failure"),
    )


def split_failure_mart(failure_mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recover the flagged readings and failures from the mart. Duplicates are combined before any shuffle."""
    readings = materialize(
        failure_mart.drop("failure_ts", "hours_to_failure").distinct()
    )
    pair_counts = (
        failure_mart.dropna(subset="failure_ts")
        .groupBy("pump_id", "failure_ts")
        .agg(F.count("*").alias("pairs"))
    )
    times_logged = (F.col("pairs") / F.col("count")).cast("int")
    failures = pair_counts.join(readings.groupBy("pump_id").count(), "pump_id").select(
        "pump_id",
        F.explode(F.array_repeat("failure_ts", times_logged)).alias("failure_ts"),
    )
    return readings, materialize(failures)


def nearest_failures(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per reading with the hours since its pump's previous failure and until the next one."""
    failure_events = failures.select(
        "pump_id", F.col("failure_ts").alias("ts"), "failure_id"
    )
    reading_keys = readings.select("id", "pump_id", "ts")
    hours_to_failure = hours_between("ts", "next.ts")
    return asof_join(
        reading_keys,
        failure_events,
        "pump_id",
        "ts",
        previous="last",
        following="next",
        same_time="following",
    ).select(
        *reading_keys.columns,
        F.col("next.failure_id").alias("next_failure_id"),
        hours_to_failure.alias("hours_to_failure"),
        hours_between("last.ts", "ts").alias("hours_since_failure"),
        within_horizon(hours_to_failure).alias(FAILURE_LABEL),
    )


def with_failure_label(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Add only the 48-hour failure label, without sorting the readings.

    Time is split into 48-hour buckets, so each reading needs one lookup. The label is 1 if the last failure in
    the reading's bucket is at or after the reading, or the first failure in the next bucket is within 48 hours.
    """
    failure_bucket = period_number("failure_ts", HORIZON_HOURS)
    failure_ts = F.col("failure_ts")
    failure_lookup = materialize(
        failures.withColumn("is_next", F.explode(F.lit([False, True])))
        .groupBy(
            "pump_id", (failure_bucket - F.col("is_next").cast("int")).alias("period")
        )
        .agg(
            F.max(F.when(~F.col("is_next"), failure_ts)).alias("last_of_own"),
            F.min(F.when(F.col("is_next"), failure_ts)).alias("first_of_next"),
        )
    )
    fails_within_horizon = (F.col("last_of_own") >= F.col("ts")) | (
        F.col("first_of_next") <= F.col("ts") + hours(HORIZON_HOURS)
    )
    return (
        readings.withColumn("period", period_number("ts", HORIZON_HOURS))
        .join(failure_lookup, ["pump_id", "period"], "left")
        .select(*readings.columns, flag(fails_within_horizon).alias(FAILURE_LABEL))
    )


def read_pump_tables(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the pump sensor and pump failure tables."""
    return read_table(spark, source, PUMP_SENSORS), read_table(
        spark, source, PUMP_FAILURES
    )


def mart_failures(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the pump readings with their vibration alarm flag and the hours to each failure."""
    failure_mart = readings_by_failure(*read_pump_tables(spark, source))
    return Workspace(spark, target).marts.publish("mart_failures", failure_mart)


def next_failure_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each reading with its pump's next failure, returning exactly one row per reading."""
    return nearest_failures(*read_pump_tables(spark, source))
