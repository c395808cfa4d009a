"""Build daily features, ranked well KPIs and the flow training set from cleaned readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, deterministic_mean
from fieldmarts.functions.temporal import percent_of_day
from fieldmarts.operators.ranking import with_average_rank
from fieldmarts.plans.telemetry.cleaning import CLEANING, CleaningStats, clean_readings
from fieldmarts.schemas import GAUGE_MEASURES, TELEMETRY, WELL_TARGETS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

# Output column name for each gauge measure's daily mean.
DAILY_MEANS = {
    "flow_rate_tpd": "avg_flow",
    "pressure_bar": "avg_pressure",
    "temperature_c": "avg_temperature",
    "power_kw": "avg_power",
}

KPI_MEASURES = ("flow_rate_tpd", "pressure_bar", "temperature_c")


def aggregate_daily_readings(
    telemetry: DataFrame,
    measures: Sequence[str] = GAUGE_MEASURES,
    cleaning: CleaningStats | None = None,
) -> DataFrame:
    """Aggregate cleaned readings per well and calendar day: row count, means of `measures` and total downtime."""
    return (
        clean_readings(telemetry, measures, cleaning=cleaning)
        .where(F.col("well_id").isNotNull())
        .groupBy("well_id", F.col("ts").cast("date").alias("feature_date"))
        .agg(
            F.count("*").alias("readings"),
            *[deterministic_mean(name).alias(DAILY_MEANS[name]) for name in measures],
            F.sum("downtime_min").alias("downtime_min"),
        )
    )


def build_daily_features(
    telemetry: DataFrame,
    measures: Sequence[str] = GAUGE_MEASURES,
    cleaning: CleaningStats | None = None,
) -> DataFrame:
    """Return the means and downtime from `aggregate_daily_readings`, plus downtime as a percentage of the day."""
    daily_aggregates = aggregate_daily_readings(telemetry, measures, cleaning).drop(
        "readings"
    )
    return daily_aggregates.withColumn("downtime_pct", percent_of_day("downtime_min"))


def compute_well_kpis(daily_features: DataFrame) -> DataFrame:
    """Average daily features per well and rank by flow. Days are weighted equally regardless of reading count."""
    well_means = daily_features.groupBy("well_id").agg(
        deterministic_mean("avg_flow").alias("avg_flow_tpd"),
        F.avg("avg_pressure").alias("avg_pressure_bar"),
        F.avg("avg_temperature").alias("avg_temperature_c"),
        F.avg("downtime_pct").alias("downtime_pct"),
    )
    return with_average_rank(materialize(well_means), "avg_flow_tpd", "rank_flow")


def with_targets(daily_features: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the daily features to the measured flow labels on well and date."""
    labels = targets.withColumn("feature_date", F.col("target_date"))
    return daily_features.join(labels, ["well_id", "feature_date"]).select(
        *daily_features.columns,
        "id",
        "target_date",
        finite("daily_flow_tpd").alias("daily_flow_tpd"),
    )


def read_well_kpis(spark: SparkSession, source: Source) -> DataFrame:
    return compute_well_kpis(
        build_daily_features(read_table(spark, source, TELEMETRY), KPI_MEASURES)
    )


def read_flow_dataset(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, CleaningStats]:
    """Return the flow models' training set and the statistics used to clean its telemetry."""
    telemetry = read_table(spark, source, TELEMETRY)
    stats = CleaningStats.of(telemetry)
    return (
        with_targets(
            build_daily_features(telemetry, cleaning=stats),
            read_table(spark, source, WELL_TARGETS),
        ),
        stats,
    )


def daily_telemetry(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned daily means and downtime per well, including days without a measured flow label."""
    return build_daily_features(read_table(spark, source, TELEMETRY))


def mart_well_kpi(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish each well's mean flow, pressure, temperature and downtime percentage, ranked by flow."""
    return Workspace(spark, target).marts.publish(
        "mart_well_kpi", read_well_kpis(spark, source)
    )


def mart_ml_dataset(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the flow models' training set: daily features with the same day's measured flow."""
    dataset, stats = read_flow_dataset(spark, source)
    with Workspace(spark, target).marts.release() as release:
        release.replace("mart_ml_dataset", dataset)
        release.marks[CLEANING] = asdict(stats)
    return release.read("mart_ml_dataset")
