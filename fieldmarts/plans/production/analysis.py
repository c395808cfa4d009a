"""Production analysis by field and well, and reconciliation against meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.operators.frames import subtotals, union_all
from fieldmarts.plans.production.totals import clean_production
from fieldmarts.schemas import PRODUCTION, PRODUCTION_AMOUNTS, TELEMETRY, WELLS
from fieldmarts.sources.tables import Source, read_table


def rollup_field_totals(cleaned_production: DataFrame, wells: DataFrame) -> DataFrame:
    """Roll up production by field and month, with field subtotals and a grand total.

    Rows are pre-aggregated by well and month so that a hot well doesn't skew the join.
    """
    sum_exprs = [F.sum(name).alias(name) for name in PRODUCTION_AMOUNTS]
    monthly = cleaned_production.groupBy(
        "well_id", F.trunc("prod_date", "month").alias("month_start")
    ).agg(*sum_exprs)
    return subtotals(
        monthly.join(wells.select("well_id", "field_name"), "well_id", "left"),
        ["field_name", "month_start"],
        ["field_month", "field", "total"],
        F.count_distinct("well_id").alias("well_count"),
        *sum_exprs,
    ).withColumn(
        "water_cut", F.try_divide("water_tons", F.col("oil_tons") + F.col("water_tons"))
    )


def compute_rolling_oil(cleaned_production: DataFrame) -> DataFrame:
    """Compute daily oil production per well, with a seven-calendar-day moving average and a running total."""
    daily = (
        cleaned_production.dropna(subset="well_id")
        .groupBy("well_id", "prod_date")
        .agg(F.sum("oil_tons").alias("oil_tons"))
    )
    well_window = Window.partitionBy("well_id").orderBy("day")
    window_7d = well_window.rangeBetween(-6, Window.currentRow)
    return daily.withColumn("day", F.unix_date("prod_date")).select(
        *daily.columns,
        F.avg("oil_tons").over(window_7d).alias("avg_7d_tons"),
        F.count("*").over(window_7d).cast("int").alias("days_in_window"),
        F.sum("oil_tons").over(well_window).alias("cumulative_tons"),
    )


def fit_decline_curves(cleaned_production: DataFrame) -> DataFrame:
    """Fit a log-linear least-squares regression of oil production over time per well, in one aggregation."""
    day = F.unix_date("prod_date")
    log_oil = F.log("oil_tons")
    slope = F.regr_slope(log_oil, day)
    return (
        cleaned_production.where(F.col("well_id").isNotNull() & (F.col("oil_tons") > 0))
        .groupBy("well_id")
        .agg(
            F.count("*").alias("points"),
            F.min("prod_date").alias("first_date"),
            F.max("prod_date").alias("last_date"),
            F.exp(F.avg(log_oil) - slope * (F.avg(day) - F.min(day))).alias(
                "initial_tons"
            ),
            (0.0 - slope).alias("daily_decline"),
        )
        .where(F.col("first_date") < F.col("last_date"))
        .drop("last_date")
    )


def reconcile_production(production: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compare reported oil with metered flow per well and day, using a union and one aggregation instead of a join."""
    reports = production.select(
        "well_id",
        F.col("prod_date").alias("flow_date"),
        finite("oil_tons").alias("oil"),
        F.lit(True).alias("reported"),
    )
    readings = telemetry.select(
        "well_id",
        F.col("ts").cast("date").alias("flow_date"),
        finite("flow_rate_tpd").alias("flow"),
        F.lit(False).alias("reported"),
    )
    coverage = (
        F.when(F.bool_and("reported"), "report_only")
        .when(F.bool_or("reported"), "both")
        .otherwise("meter_only")
    )
    return (
        union_all([reports, readings])
        .dropna(subset="well_id")
        .groupBy("well_id", "flow_date")
        .agg(
            F.sum("oil").alias("reported_tons"),
            F.avg("flow").alias("metered_tpd"),
            F.try_divide(F.sum("oil"), F.avg("flow")).alias("report_ratio"),
            coverage.alias("coverage"),
        )
    )


def field_production_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly oil, water, gas and water cut per field, with subtotals and a grand total."""
    cleaned_production = clean_production(read_table(spark, source, PRODUCTION))
    return rollup_field_totals(cleaned_production, read_table(spark, source, WELLS))


def well_rolling_production(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily oil production per well, with a seven-day moving average and a running total."""
    return compute_rolling_oil(clean_production(read_table(spark, source, PRODUCTION)))


def well_decline_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the daily exponential decline rate of each well's oil production."""
    return fit_decline_curves(clean_production(read_table(spark, source, PRODUCTION)))


def production_meter_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile production reports with meter readings, using raw data to expose invalid and missing days."""
    return reconcile_production(
        read_table(spark, source, PRODUCTION), read_table(spark, source, TELEMETRY)
    )
