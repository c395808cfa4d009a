"""Views of the pump readings for monitoring and diagnosis."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.functions.temporal import (
    hour_number,
    hour_number_of,
    hour_start,
    local_time,
)
from fieldmarts.operators.ranking import first_per_group, with_row_number
from fieldmarts.operators.time_joins import asof_join
from fieldmarts.plans.pumps.alarms import VIBRATION, with_alarm
from fieldmarts.schemas import ACTIVE, PUMP_SENSORS, TELEMETRY, WELLS
from fieldmarts.sources.tables import Source, read_table

REPORTING_INTERVAL_HOURS = 4
MAIN_PUMP_PREFIX = "P-"
COVERAGE_START = datetime(2025, 3, 1)
COVERAGE_END = datetime(2025, 4, 1)

_SLOTS_PER_WORD = 62


def get_latest_pump_readings(
    readings: DataFrame, count: int, *extra_cols: str
) -> DataFrame:
    """Return each pump's latest `count` readings, including `extra_cols`, numbered from oldest to newest."""
    latest = first_per_group(readings, ["pump_id"], [F.desc("ts"), F.desc("id")], count)
    reading_number = F.row_number().over(
        Window.partitionBy("pump_id").orderBy("ts", "id")
    )
    return latest.select(
        "pump_id",
        reading_number.alias("reading_number"),
        "id",
        "ts",
        VIBRATION,
        "temperature_c",
        *extra_cols,
    )


def find_busiest_pump(readings: DataFrame) -> str | None:
    top_row = (
        readings.groupBy("pump_id").count().orderBy(F.desc("count"), "pump_id").first()
    )
    return top_row and top_row.pump_id


def build_vibration_series(readings: DataFrame, pump_id: str | None) -> DataFrame:
    """Return one pump's readings in time order. Rows are numbered in parallel because the series can be large."""
    pump_readings = readings.where(F.col("pump_id") == pump_id).select(
        "id", "pump_id", "ts", finite(VIBRATION).alias(VIBRATION)
    )
    numbered = with_row_number(pump_readings, ["ts", "id"], "point_number")
    return numbered.select("point_number", *pump_readings.columns).orderBy(
        "point_number"
    )


def compute_slot_coverage(
    wells: DataFrame, readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the reporting slots in [`start`, `end`) that have a reading from each well's main pump.

    Each pump's slots are packed into a few integer bitmasks, so each task shuffles one row per pump.
    """
    first_hour = hour_number_of(start)
    num_slots = math.ceil((hour_number_of(end) - first_hour) / REPORTING_INTERVAL_HOURS)
    mask_offsets = {
        f"slots_from_{offset}": offset
        for offset in range(0, num_slots, _SLOTS_PER_WORD)
    }
    slot = F.col("slot")
    bit_index = slot % _SLOTS_PER_WORD
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    coverage_masks = (
        readings.where(
            (F.col("ts") >= local_time(start)) & (F.col("ts") < local_time(end))
        )
        .withColumn(
            "slot", F.floor((hour_number("ts") - first_hour) / REPORTING_INTERVAL_HOURS)
        )
        .groupBy("pump_id")
        .agg(
            *[
                F.bit_or(F.when(slot - bit_index == offset, slot_bit)).alias(mask_col)
                for mask_col, offset in mask_offsets.items()
            ]
        )
    )
    first_gaps = []
    for mask_col, offset in mask_offsets.items():
        # Count the trailing ones: adding 1 flips them and the lowest zero bit.
        trailing_ones = F.bit_count(F.col(mask_col).bitwiseXOR(F.col(mask_col) + 1)) - 1
        first_gaps.append(
            F.when(
                trailing_ones < min(_SLOTS_PER_WORD, num_slots - offset),
                offset + trailing_ones,
            )
        )
    covered_slots = sum(F.bit_count(mask_col) for mask_col in mask_offsets).cast(
        "bigint"
    )
    return (
        wells.select(
            "well_id", F.concat(F.lit(MAIN_PUMP_PREFIX), "well_id").alias("pump_id")
        )
        .join(coverage_masks, "pump_id", "left")
        .fillna(0, list(mask_offsets))
        .select(
            "well_id",
            "pump_id",
            covered_slots.alias("covered_slots"),
            (num_slots - covered_slots).alias("missing_slots"),
            hour_start(
                first_hour + F.coalesce(*first_gaps) * REPORTING_INTERVAL_HOURS
            ).alias("first_missing_slot"),
        )
    )


def with_well_conditions(readings: DataFrame, telemetry: DataFrame) -> DataFrame:
    """As-of join each pump reading to its well's latest gauge reading, with no staleness limit."""
    pump_readings = readings.select(
        "id", "pump_id", "well_id", "ts", finite(VIBRATION).alias(VIBRATION)
    )
    gauge_cols = ("flow_rate_tpd", "pressure_bar")
    gauge_readings = telemetry.select("well_id", "ts", "id", *gauge_cols)
    return asof_join(
        pump_readings, gauge_readings, "well_id", "ts", previous="gauge"
    ).select(
        *pump_readings.columns,
        F.col("gauge.id").alias("telemetry_id"),
        F.col("gauge.ts").alias("telemetry_ts"),
        *[finite(f"gauge.{name}").alias(name) for name in gauge_cols],
    )


def latest_readings(
    spark: SparkSession, source: Source, count: int = 10, pump_id: str | None = None
) -> DataFrame:
    """Return the latest readings and their vibration alarm flags for one or all pumps, numbered oldest first."""
    latest = get_latest_pump_readings(
        with_alarm(read_table(spark, source, PUMP_SENSORS)), count, "is_anomaly"
    )
    return latest if pump_id is None else latest.where(F.col("pump_id") == pump_id)


def pump_vibration_series(
    spark: SparkSession, source: Source, pump_id: str | None = None
) -> DataFrame:
    """Return one pump's vibration time series, defaulting to the pump with the most readings."""
    readings = read_table(spark, source, PUMP_SENSORS)
    return build_vibration_series(
        readings, find_busiest_pump(readings) if pump_id is None else pump_id
    )


def pump_coverage(
    spark: SparkSession,
    source: Source,
    start: datetime = COVERAGE_START,
    end: datetime = COVERAGE_END,
) -> DataFrame:
    """Check that the main pump of every active well reported in each four-hour slot of a period."""
    active_wells = read_table(spark, source, WELLS).where(F.col("status") == ACTIVE)
    return compute_slot_coverage(
        active_wells, read_table(spark, source, PUMP_SENSORS), start, end
    )


def pump_well_context(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich pump readings with well flow and pressure to distinguish pump faults from well conditions."""
    return with_well_conditions(
        read_table(spark, source, PUMP_SENSORS), read_table(spark, source, TELEMETRY)
    )
