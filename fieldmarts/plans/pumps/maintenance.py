"""Pump reliability metrics: failure frequency, survival and repair times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.functions.temporal import hours_between
from fieldmarts.operators.frames import union_all
from fieldmarts.operators.time_joins import asof_join
from fieldmarts.plans.pumps.failures import read_pump_tables
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source


def compute_reliability(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute each pump's reading count, distinct failure count, MTBF and most frequent failure cause."""
    failure_count = F.count_distinct("failure_ts")
    reading_counts = readings.groupBy("pump_id").agg(F.count("*").alias("readings"))
    failure_stats = failures.groupBy("pump_id").agg(
        failure_count.alias("failures"),
        F.max("failure_ts").alias("last_failure_ts"),
        F.try_divide(
            hours_between(F.min("failure_ts"), F.max("failure_ts")), failure_count - 1
        ).alias("mtbf_hours"),
    )
    main_causes = (
        failures.where(F.col("failure_type").isNotNull())
        .groupBy("pump_id", "failure_type")
        .agg(failure_count.alias("times"))
        .groupBy("pump_id")
        .agg(
            F.min(F.struct(-F.col("times"), "failure_type"))["failure_type"].alias(
                "main_cause"
            )
        )
    )
    failure_summary = failure_stats.join(main_causes, "pump_id", "left")
    return reading_counts.join(failure_summary, "pump_id", "full").fillna(
        0, ["readings", "failures"]
    )


def compute_repair_times(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute the time from each failure to its restart, the pump's first later reading with positive RPM.

    The restart is null unless the pump also had positive RPM at or before the failure, since otherwise
    it would only mark the start of the pump's readings.
    """
    restart_ts = F.when(F.col("before").isNotNull(), F.col("after.ts"))
    failure_events = failures.select(
        "failure_id", "pump_id", "failure_type", F.col("failure_ts").alias("ts")
    )
    operating_readings = readings.where(finite("rpm") > 0).select("pump_id", "ts", "id")
    return asof_join(
        failure_events,
        operating_readings,
        "pump_id",
        "ts",
        previous="before",
        following="after",
    ).select(
        "failure_id",
        "pump_id",
        "failure_type",
        F.col("ts").alias("failure_ts"),
        restart_ts.alias("restart_ts"),
        hours_between("ts", restart_ts).alias("repair_hours"),
    )


def compute_survival_durations(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute whole days from each distinct failure to the next (`failed`) or the pump's last reading (censored)."""
    run_starts = failures.select("pump_id", F.col("failure_ts").alias("ts")).distinct()
    last_failure = F.max(F.when(F.col("failed"), F.col("ts")))
    failure_events = run_starts.withColumn("failed", F.lit(True))
    censoring_events = (
        union_all([readings.select("pump_id", "ts"), failure_events])
        .groupBy("pump_id")
        .agg(F.max("ts").alias("ts"), last_failure.alias("last_failure"))
        .where(F.col("ts") > F.col("last_failure"))
        .select("pump_id", "ts", F.lit(False).alias("failed"))
    )
    run_ends = materialize(union_all([failure_events, censoring_events]))
    runs = asof_join(
        run_ends.where("failed").drop("failed"),
        run_ends,
        "pump_id",
        "ts",
        following="end",
    )
    return runs.where(F.col("end").isNotNull()).select(
        F.floor(hours_between("ts", "end.ts") / 24).cast("int").alias("run_days"),
        "end.failed",
    )


def estimate_survival_curve(durations: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve. The unpartitioned windows process only one row per duration in days."""
    event_counts = durations.groupBy("run_days").agg(
        F.count("*").alias("ended"), F.count_if("failed").alias("failures")
    )
    return event_counts.withColumn(
        "at_risk", F.sum("ended").over(Window.orderBy(F.desc("run_days")))
    ).select(
        "run_days",
        "at_risk",
        "failures",
        (F.col("ended") - F.col("failures")).alias("censored"),
        F.product(1 - F.col("failures") / F.col("at_risk"))
        .over(Window.orderBy("run_days"))
        .alias("survival"),
    )


def pump_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Report each pump's failure count, mean time between failures and most frequent failure cause."""
    return compute_reliability(*read_pump_tables(spark, source))


def pump_repair_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report the downtime after each failure, accurate to within the reporting interval."""
    return compute_repair_times(*read_pump_tables(spark, source))


def pump_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a repaired pump's survival probability by day, treating ongoing runs as right-censored."""
    return estimate_survival_curve(
        compute_survival_durations(*read_pump_tables(spark, source))
    )
