"""Clean raw gauge readings for the marts: imputation, outlier removal and deduplication."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, null_non_finite
from fieldmarts.operators.cleaning import (
    OUTLIER_LIMIT,
    drop_outliers,
    fill_missing,
    fill_with_medians,
)
from fieldmarts.operators.statistics import (
    SummaryStats,
    compute_distributions,
    compute_medians,
)
from fieldmarts.schemas import GAUGE_MEASURES, TELEMETRY
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

FLOW = "flow_rate_tpd"
MEDIAN_RANK_ERROR = 0.001
READINGS_PER_TASK = 250_000

# Release metadata key for the cleaning statistics used to build the flow dataset or flow forest model.
CLEANING = "telemetry_cleaning"


@dataclass(frozen=True)
class CleaningStats:
    """Statistics used to clean telemetry: per-measure medians and summary statistics of the imputed flow."""

    fills: dict[str, float | None]
    flow: SummaryStats

    @classmethod
    def of(
        cls, telemetry: DataFrame, measures: Sequence[str] = GAUGE_MEASURES
    ) -> CleaningStats:
        distributions = compute_distributions(telemetry, measures)
        medians = compute_medians(telemetry, distributions)
        return cls(medians, distributions[FLOW].spread_when_filled(medians[FLOW]))

    @classmethod
    def from_mark(cls, metadata: Mapping | None) -> CleaningStats | None:
        return metadata and cls(metadata["fills"], SummaryStats(**metadata["flow"]))


def clean_readings(
    telemetry: DataFrame,
    measures: Sequence[str] = GAUGE_MEASURES,
    max_z_score: float = OUTLIER_LIMIT,
    cleaning: CleaningStats | None = None,
) -> DataFrame:
    """Impute missing measures with exact medians and missing downtime with 0, then drop flow outliers.

    `filled_values` counts the imputed columns in each row. `measures` must include the flow; unlisted
    gauge measures are dropped without computing their medians. Statistics are computed from
    `telemetry` unless precomputed ones are passed as `cleaning`.
    """
    columns = [*measures, "downtime_min"]
    selected = telemetry.drop(*set(GAUGE_MEASURES).difference(measures))
    finite_count = sum(finite(name).isNotNull().cast("int") for name in columns)
    with_counts = selected.withColumn("_present", finite_count)
    if cleaning:
        imputed = fill_missing(with_counts, cleaning.fills)
        stats = {FLOW: cleaning.flow}
    else:
        imputed, stats = fill_with_medians(with_counts, measures)
    imputed = fill_missing(imputed, {"downtime_min": 0})
    with_fill_counts = imputed.withColumn(
        "filled_values", finite_count - F.col("_present")
    ).drop("_present")
    return drop_outliers(with_fill_counts, FLOW, max_z_score, stats[FLOW])


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Keep the latest row (highest ID) per well and timestamp, with the group's row count as `versions`.

    Rows with a null well ID are also grouped by their own ID, which preserves them all and avoids skew.
    Most groups have one row, so task memory grows with partition size. The input is therefore
    repartitioned before aggregation, with the partition count scaled to the row count.
    """
    parallelism = telemetry.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(telemetry.count() / READINGS_PER_TASK))
    value_columns = [
        name for name in telemetry.columns if name not in ("id", "well_id", "ts")
    ]
    return (
        null_non_finite(telemetry)
        .withColumn(
            "_owner",
            F.when(F.col("well_id").isNull(), F.col("id")).otherwise(F.hash("well_id")),
        )
        .repartition(num_partitions, "well_id", "ts", "_owner")
        .groupBy("well_id", "ts", "_owner")
        .agg(
            F.max("id").alias("id"),
            *[F.max_by(name, "id").alias(name) for name in value_columns],
            F.count("*").alias("versions"),
        )
        .select(*telemetry.columns, "versions")
    )


def fill_with_approx_medians(
    telemetry: DataFrame, rank_error: float = MEDIAN_RANK_ERROR
) -> DataFrame:
    """Impute missing measures with approximate medians. `filled` maps each row's imputed columns to their values."""
    medians = compute_medians(
        telemetry, compute_distributions(telemetry, GAUGE_MEASURES), rank_error
    )
    entries = [
        F.when(
            finite(name).isNull() & F.lit(median is not None),
            F.struct(F.lit(name), F.lit(median or 0.0)),
        )
        for name, median in medians.items()
    ]
    with_fill_map = telemetry.withColumn(
        "filled", F.map_from_entries(F.array_compact(F.array(*entries)))
    )
    return fill_missing(with_fill_map, medians)


def clean_telemetry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned readings used by the well marts, with the number of imputed values per row."""
    return clean_readings(read_table(spark, source, TELEMETRY))


def drop_resent_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate resent readings, keeping the latest version of each."""
    return deduplicate_readings(read_table(spark, source, TELEMETRY))


def approx_median_imputation(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    rank_error: float = MEDIAN_RANK_ERROR,
) -> DataFrame:
    """Publish `telemetry_filled`, imputed with approximate medians, and return one row per imputed value."""
    imputed = fill_with_approx_medians(read_table(spark, source, TELEMETRY), rank_error)
    published = Workspace(spark, target).tables.publish("telemetry_filled", imputed)
    return published.select(
        "id", F.explode("filled").alias("column_name", "filled_value")
    )
