"""Compute pump availability (uptime as a share of service time) from the pump register and repair log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.temporal import hours_between, local_time
from fieldmarts.operators.running import with_running_aggregates, sum_fold
from fieldmarts.schemas import PUMP_REPAIRS, PUMPS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table

PERIOD_START = datetime(2025, 1, 1)
PERIOD_END = datetime(2025, 4, 1)


def compute_service_intervals(
    pumps: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Clip each pump's service interval to the period. A null install or retirement time is treated as unbounded."""
    service_start = F.greatest("installed_ts", local_time(start))
    service_end = F.least("retired_ts", local_time(end))
    return pumps.select(
        "pump_id", "well_id", service_start.alias("since"), service_end.alias("until")
    ).where("since < until")


def compute_repair_downtime(
    service_intervals: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Compute each pump's stoppage count and downtime hours within its service interval.

    Overlapping, adjacent and duplicate repairs merge into one stoppage; repairs with a null timestamp are ignored.
    A stoppage starts when the running count of open repairs rises above zero and ends when it returns to zero.
    """
    valid_repairs = repairs.where("started_ts < finished_ts").join(
        service_intervals, "pump_id"
    )
    valid_repairs = valid_repairs.where("started_ts < until AND since < finished_ts")
    bounds = F.stack(
        F.lit(2),
        F.greatest("started_ts", "since"),
        F.lit(1),
        F.least("finished_ts", "until"),
        F.lit(-1),
    )
    grouped_deltas = valid_repairs.select(
        "pump_id", "since", bounds.alias("ts", "step")
    ).groupBy("pump_id", "since", "ts")
    running_counts = with_running_aggregates(
        materialize(grouped_deltas.agg(F.sum("step").alias("step"))),
        ["pump_id"],
        ["ts"],
        {"open": sum_fold("step")},
    )
    boundary_sign = F.signum(F.col("open") - F.col("step")) - F.signum("open")
    return running_counts.groupBy("pump_id").agg(
        F.count_if(boundary_sign > 0).alias("stoppages"),
        F.sum(boundary_sign * hours_between("since", "ts")).alias("repair_hours"),
    )


def pump_availability(
    spark: SparkSession,
    source: Source,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Compute the fraction of each registered pump's service time in the period not spent under repair."""
    service_intervals = compute_service_intervals(
        read_table(spark, source, PUMPS), start, end
    )
    service_hours = hours_between("since", "until")
    repair_hours = F.zeroifnull("repair_hours")
    return service_intervals.join(
        compute_repair_downtime(
            service_intervals, read_table(spark, source, PUMP_REPAIRS)
        ),
        "pump_id",
        "left",
    ).select(
        "pump_id",
        "well_id",
        service_hours.alias("service_hours"),
        F.zeroifnull("stoppages").alias("stoppages"),
        repair_hours.alias("repair_hours"),
        (1 - repair_hours / service_hours).alias("availability"),
    )
