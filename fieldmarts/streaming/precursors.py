"""Incremental join of pump failures with the readings that preceded them.

Either side may be arbitrarily late, so a Spark stream-stream join would have to keep every
reading in its state store indefinitely. Instead, both sides are stored in date-partitioned tables,
and each micro-batch is joined only with the partitions within its time horizon.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.functions.temporal import hours, hours_between
from fieldmarts.operators.fan_out import fan_out_join
from fieldmarts.operators.frames import union_all
from fieldmarts.plans.pumps.failures import HORIZON_HOURS
from fieldmarts.schemas import PUMP_FAILURES, PUMP_MEASURES, PUMP_SENSORS
from fieldmarts.session import run_in_parallel
from fieldmarts.sources.files import Location
from fieldmarts.sources.lake import partition_date_expr, collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import CATCH_UP, Pace, Stream

PRECURSORS_TABLE = "failure_precursors"

_READING_COLUMNS = ("id", "pump_id", "ts", *PUMP_MEASURES)
_FAILURE_COLUMNS = ("failure_id", "pump_id", "failure_ts")
_HORIZON_DAYS = math.ceil(HORIZON_HOURS / 24)


def precursor_pairs(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Join each failure to its pump's readings from the preceding 48 hours. The day is part of the join key."""
    lookback_start = F.col("failure_ts") - hours(HORIZON_HOURS)
    failure_days = failures.withColumn(
        "day",
        F.explode(
            F.sequence(lookback_start.cast("date"), partition_date_expr(PUMP_FAILURES))
        ),
    )
    return (
        fan_out_join(
            readings.withColumn("day", partition_date_expr(PUMP_SENSORS)),
            failure_days,
            ["pump_id", "day"],
            "inner",
        )
        .where(F.col("ts").between(lookback_start, F.col("failure_ts")))
        .select(
            "failure_id",
            F.col("id").alias("reading_id"),
            "pump_id",
            "failure_ts",
            "ts",
            hours_between("ts", "failure_ts").alias("hours_to_failure"),
            *[finite(name).alias(name) for name in PUMP_MEASURES],
        )
    )


def add_events(release: Release, events: DataFrame) -> None:
    """Store a batch of readings and failures, and append the newly matched pairs.

    New readings are joined with both new and stored failures, and stored readings with new failures.
    """
    events = materialize(events)
    readings = events.where(F.col("failure_id").isNull()).select(*_READING_COLUMNS)
    failures = events.where(F.col("failure_id").isNotNull()).select(*_FAILURE_COLUMNS)
    if PRECURSORS_TABLE in release:
        stored_failures = release.read(
            PUMP_FAILURES.name,
            _expand_days_by_horizon(collect_distinct_days(readings, "ts"), 1),
        )
        stored_readings = release.read(
            PUMP_SENSORS.name,
            _expand_days_by_horizon(collect_distinct_days(failures, "failure_ts"), -1),
        )
        pairs = precursor_pairs(
            readings, failures.unionByName(stored_failures)
        ).unionByName(precursor_pairs(stored_readings, failures))
    else:
        pairs = precursor_pairs(readings, failures)
    run_in_parallel(
        events.sparkSession,
        lambda: release.append_partitions(
            PRECURSORS_TABLE, pairs, partition_date_expr(PUMP_FAILURES)
        ),
        lambda: release.append_partitions(
            PUMP_SENSORS.name, readings, partition_date_expr(PUMP_SENSORS)
        ),
        lambda: release.append_partitions(
            PUMP_FAILURES.name, failures, partition_date_expr(PUMP_FAILURES)
        ),
    )


def stream_failure_precursors(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Store the readings from the 48 hours before each failure as new training examples for the risk model."""
    stream = Stream(spark, "failure_precursors", source, target, pace)
    readings = stream.arriving(PUMP_SENSORS)
    failures = stream.arriving(PUMP_FAILURES)
    events = union_all(
        [readings.select(*_READING_COLUMNS), failures.select(*_FAILURE_COLUMNS)]
    )
    return stream.maintain(events, add_events).read(PRECURSORS_TABLE)


def _expand_days_by_horizon(days: Iterable[date], direction: int) -> set[date]:
    return {
        day + timedelta(days=direction * offset)
        for day in days
        for offset in range(_HORIZON_DAYS + 1)
    }
