"""Apply calibration offsets to stored pump readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, null_non_finite
from fieldmarts.operators.time_joins import covering_totals
from fieldmarts.schemas import PUMP_SENSORS, SENSOR_ADJUSTMENTS
from fieldmarts.sources.lake import partition_date_expr, collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_inbox, read_table
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target, Workspace

LEDGER = "applied_adjustments"

# Maps each measure column to its calibration offset column.
OFFSETS = {
    "vibration_mm_s": "vibration_offset",
    "temperature_c": "temperature_offset",
    "current_a": "current_offset",
}


def split_by_adjustment_range(
    readings: DataFrame, adjustments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those inside and outside the overall time range of their well's adjustments."""
    ranges = adjustments.where(F.col("start_ts") < F.col("end_ts")).groupBy(
        F.col("well_id").alias("adjusted_well")
    )
    ranges = materialize(
        ranges.agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    )
    in_range = F.expr("well_id = adjusted_well AND start_ts <= ts AND ts < end_ts")
    return readings.join(ranges, in_range, "left_semi"), readings.join(
        ranges, in_range, "left_anti"
    )


def apply_offsets(readings: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Add to each reading the offsets of all adjustments that cover its well and timestamp.

    The `adjustments` column counts the applied adjustments and is incremented if it already exists. Only
    readings in range (see `split_by_adjustment_range`) go through the sort needed to match adjustments.
    """
    if "adjustments" not in readings.columns:
        readings = readings.withColumn("adjustments", F.lit(0).cast("bigint"))
    candidates, unaffected = split_by_adjustment_range(
        null_non_finite(readings), adjustments
    )
    offset_exprs = {offset: finite(offset) for offset in OFFSETS.values()}
    matched = covering_totals(
        materialize(candidates),
        adjustments,
        "well_id",
        "ts",
        "start_ts",
        "end_ts",
        offset_exprs,
        "matches",
    )
    adjusted_cols = {
        name: F.col(name) + F.col(delta_col)
        for name, delta_col in {**OFFSETS, "adjustments": "matches"}.items()
    }
    return unaffected.unionByName(
        matched.withColumns(adjusted_cols).select(readings.columns)
    )


def apply_pending_adjustments(
    release: Release, readings: DataFrame, adjustments: DataFrame
) -> None:
    """Incrementally update the stored readings with new source readings and adjustments.

    Adjustments not yet in the ledger are applied to stored readings, rewriting only the date partitions they
    can affect. New readings get every adjustment in the ledger. The table and ledger are published together,
    so no adjustment is applied twice.
    """
    table_name = PUMP_SENSORS.name
    partition_date = partition_date_expr(PUMP_SENSORS)
    pending = release.unseen(LEDGER, adjustments, SENSOR_ADJUSTMENTS.key)
    new_readings = release.unseen(table_name, readings, PUMP_SENSORS.key)
    if table_name in release and (
        affected_days := collect_distinct_days(
            split_by_adjustment_range(release.read(table_name), pending)[0], "ts"
        )
    ):
        release.replace_partitions(
            table_name,
            apply_offsets(release.read(table_name, affected_days), pending),
            partition_date,
        )
    release.append(LEDGER, pending)
    release.append_partitions(
        table_name, apply_offsets(new_readings, release.read(LEDGER)), partition_date
    )


def adjust_readings(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply each requested calibration adjustment exactly once to a stored copy of the pump readings."""
    with Workspace(spark, target).tables.release() as release:
        apply_pending_adjustments(
            release,
            read_table(spark, source, PUMP_SENSORS),
            read_inbox(spark, source, SENSOR_ADJUSTMENTS),
        )
    return release.read(PUMP_SENSORS.name)
