"""Production data cleaning and daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.operators.cleaning import OUTLIER_LIMIT, drop_outliers, fill_missing
from fieldmarts.operators.statistics import spread
from fieldmarts.schemas import PRODUCTION, PRODUCTION_AMOUNTS
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace, read_published_mart

PREVIEW_DAYS = 5


def fill_amounts(production: DataFrame) -> DataFrame:
    return fill_missing(production, dict.fromkeys(PRODUCTION_AMOUNTS, 0.0))


def clean_production(
    production: DataFrame, z_threshold: float = OUTLIER_LIMIT
) -> DataFrame:
    """Fill missing amounts with 0, then drop rows where oil is an outlier, including their water and gas."""
    return drop_outliers(fill_amounts(production), "oil_tons", z_threshold)


def compute_daily_totals(production: DataFrame) -> DataFrame:
    """Clean the production data and sum oil and water per day across all wells."""
    return (
        clean_production(production)
        .groupBy("prod_date")
        .agg(
            F.sum("oil_tons").alias("total_oil_tons"),
            F.sum("water_tons").alias("total_water_tons"),
        )
    )


def find_outlier_reports(
    production: DataFrame, z_threshold: float = OUTLIER_LIMIT
) -> DataFrame:
    """Return exactly the rows that `clean_production` drops, with their z-scores."""
    filled = fill_amounts(
        production.withColumn("oil_was_missing", finite("oil_tons").isNull())
    )
    stats = spread(filled, "oil_tons")
    return filled.where(stats.exceeds("oil_tons", z_threshold)).select(
        "id",
        "well_id",
        "prod_date",
        "oil_tons",
        "water_tons",
        stats.z("oil_tons").alias("oil_z"),
        "oil_was_missing",
    )


def numbered_days(totals: DataFrame) -> DataFrame:
    """Sort and number the daily totals by date. An unpartitioned window is safe with only one row per day."""
    day_number = F.row_number().over(Window.orderBy("prod_date")).cast("bigint")
    return totals.select(day_number.alias("day_number"), "*").orderBy("prod_date")


def earliest_days(totals: DataFrame, days: int = PREVIEW_DAYS) -> DataFrame:
    return totals.orderBy("prod_date").limit(days)


def mart_production(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the daily oil and water totals across all wells."""
    totals = compute_daily_totals(read_table(spark, source, PRODUCTION))
    return Workspace(spark, target).marts.publish("mart_production", totals)


def production_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """List the outlier reports excluded from the totals, for manual review."""
    return find_outlier_reports(read_table(spark, source, PRODUCTION))


def production_trend(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return cleaned daily totals in date order for the line chart, using the target's mart if available."""
    return numbered_days(_read_or_compute_totals(spark, source, target))


def production_preview(
    spark: SparkSession, source: Source, target: Target = None, days: int = PREVIEW_DAYS
) -> DataFrame:
    """Return cleaned totals for the earliest days, using the target's mart if available."""
    return earliest_days(_read_or_compute_totals(spark, source, target), days)


def _read_or_compute_totals(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    return read_published_mart(
        spark, target, "mart_production"
    ) or compute_daily_totals(read_table(spark, source, PRODUCTION))
