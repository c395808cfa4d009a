"""Hourly time series per well: a regular grid, downtime episodes and reporting gaps.

Readings are pre-aggregated to one row per well and clock hour, so downstream window functions see
at most 24 rows per well and day regardless of reporting frequency. The grid skips that shuffle for
wells that already report roughly hourly.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.functions.temporal import (
    hour_number,
    hour_number_of,
    hour_start,
    hours,
    hours_between,
    local_time,
)
from fieldmarts.operators.frames import union_all
from fieldmarts.schemas import ACTIVE, TELEMETRY, WELLS
from fieldmarts.sources.tables import Source, read_table

GRID_START = datetime(2025, 3, 18)
GRID_END = datetime(2025, 4, 1)
ROWS_PER_TASK = 250_000
WELL_BUCKETS = 4096


def by_well_hour(telemetry: DataFrame) -> GroupedData:
    return telemetry.where(F.col("well_id").isNotNull()).groupBy(
        "well_id", hour_number("ts").alias("hour")
    )


def build_hourly_grid(
    wells: DataFrame, telemetry: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build one row per well in `wells` and hour in [`start`, `end`), forward-filling missing flow.

    Each well gets a sentinel row in the hour before `start`, and every row is exploded to cover the
    empty hours after it. The full grid is therefore generated last and never shuffled.

    The hourly averages and the forward fill share one shuffle and sort by well. Only wells that report
    several times an hour are pre-aggregated, to prevent partition skew.
    """
    start_hour = hour_number_of(start)
    end_hour = hour_number_of(end)
    readings = telemetry.where(
        (F.col("ts") >= local_time(start)) & (F.col("ts") < local_time(end))
    )
    num_partitions, is_frequent = _shuffle_plan(readings)
    flow = finite("flow_rate_tpd")
    aggregated = by_well_hour(readings.where(is_frequent)).agg(
        F.count("*").alias("readings"), F.avg(flow).alias("flow")
    )
    unaggregated = readings.where(F.col("well_id").isNotNull() & ~is_frequent).select(
        "well_id",
        hour_number("ts").alias("hour"),
        F.lit(1).alias("readings"),
        flow.alias("flow"),
    )
    sentinels = wells.select("well_id", F.lit(start_hour - 1).alias("hour"))
    well_window = Window.partitionBy("well_id").orderBy("hour")
    running_window = well_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hour_window = well_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_observed_hour = F.col("slot") == F.col("hour")
    return (
        union_all([aggregated, unaggregated, sentinels])
        .repartition(num_partitions, "well_id")
        .withColumns(
            {
                "has_marker": F.first("hour").over(running_window) < start_hour,
                "next_hour": F.lead("hour", default=end_hour).over(well_window),
                "readings": F.sum("readings").over(hour_window),
                "avg_flow": F.avg("flow").over(hour_window),
            }
        )
        .where(F.col("has_marker") & (F.col("next_hour") > F.col("hour")))
        .withColumn(
            "carried_flow", F.last("avg_flow", ignorenulls=True).over(running_window)
        )
        .withColumn("slot", F.explode(F.sequence("hour", F.col("next_hour") - 1)))
        .where(F.col("slot") >= start_hour)
        .select(
            "well_id",
            hour_start("slot").alias("hour_start"),
            F.when(is_observed_hour, F.col("readings")).otherwise(0).alias("readings"),
            F.when(is_observed_hour, F.col("avg_flow")).alias("avg_flow"),
            "carried_flow",
        )
    )


def stoppages(telemetry: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with downtime, using each hour's maximum to avoid double-counting resends."""
    downtime = by_well_hour(telemetry.where(F.col("downtime_min") > 0)).agg(
        F.max("downtime_min").alias("minutes")
    )
    # Gaps and islands: hour minus row number stays constant until an hour is skipped.
    run_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("well_id").orderBy("hour")
    )
    return (
        downtime.withColumn("run", run_id)
        .groupBy("well_id", "run")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").alias("down_hours"),
            F.sum("minutes").alias("downtime_min"),
        )
        .drop("run")
    )


def find_reading_gaps(telemetry: DataFrame) -> DataFrame:
    """Find gaps of over an hour between consecutive readings. Such gaps always cross a clock-hour boundary."""
    hourly_bounds = by_well_hour(telemetry).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    gap_start = F.lag("last_ts").over(Window.partitionBy("well_id").orderBy("hour"))
    return (
        hourly_bounds.select("well_id", gap_start.alias("gap_start"), "gap_end")
        .where(F.col("gap_end") > F.col("gap_start") + hours(1))
        .withColumn("gap_hours", hours_between("gap_start", "gap_end"))
    )


def telemetry_hourly_grid(
    spark: SparkSession,
    source: Source,
    start: datetime = GRID_START,
    end: datetime = GRID_END,
) -> DataFrame:
    """Resample each active well's flow to an hourly grid, forward-filling hours without data."""
    active_wells = read_table(spark, source, WELLS).where(F.col("status") == ACTIVE)
    return build_hourly_grid(
        active_wells, read_table(spark, source, TELEMETRY), start, end
    )


def downtime_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each well's downtime episodes with their hour range and total downtime minutes."""
    return stoppages(read_table(spark, source, TELEMETRY))


def telemetry_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods in which a well sent no readings for more than an hour."""
    return find_reading_gaps(read_table(spark, source, TELEMETRY))


def _shuffle_plan(telemetry: DataFrame) -> tuple[int, Column]:
    """Return the partition count for the shuffle by well and a predicate for readings to pre-aggregate by hour.

    Pre-aggregation adds a shuffle, so it only pays off above two readings an hour. Frequency is estimated over a
    fixed number of hash buckets, regardless of well count. The estimates affect only the plan, never the result.
    """
    bucket = F.pmod(F.xxhash64("well_id"), WELL_BUCKETS)
    span_hours = hour_number(F.max("ts")) - hour_number(F.min("ts")) + 1
    well_hours = F.approx_count_distinct("well_id", rsd=0.15) * span_hours
    bucket_stats = (
        telemetry.where(F.col("well_id").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("readings"), well_hours.alias("hours"))
        .collect()
    )
    frequent_buckets = {
        row.bucket for row in bucket_stats if row.readings > 2 * row.hours
    }
    num_rows = sum(
        row.hours if row.bucket in frequent_buckets else row.readings
        for row in bucket_stats
    )
    num_partitions = max(
        telemetry.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_TASK),
    )
    return num_partitions, (
        F.lit(True)
        if len(frequent_buckets) == len(bucket_stats)
        else bucket.isin(frequent_buckets)
    )
