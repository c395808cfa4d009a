"""Estimate the normal operating ranges of the gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite
from fieldmarts.operators.cleaning import OUTLIER_LIMIT
from fieldmarts.operators.clipping import clip_until_stable
from fieldmarts.operators.frames import merge_group_key
from fieldmarts.schemas import GAUGE_MEASURES, TELEMETRY
from fieldmarts.session import create_small_dataframe
from fieldmarts.sources.tables import Source, read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.0003 at 99% confidence; the documented bound is 0.001.
SKETCH_SIZE = 10_000


def compute_daily_quantiles(telemetry: DataFrame) -> DataFrame:
    """Compute approximate quantiles per day and measure, shuffling bounded-size sketches instead of rows."""
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite(name)).alias("size"),
            F.kll_sketch_agg_double(finite(name), SKETCH_SIZE).alias("sketch"),
        )
        for name in GAUGE_MEASURES
    ]
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), F.lit(list(QUANTILES.values()))
    )
    return (
        telemetry.withColumn("bundle", merge_group_key())
        .groupBy(F.col("ts").cast("date").alias("reading_date"), "bundle")
        .agg(F.array(*sketches).alias("sketches"))
        .select("reading_date", F.inline("sketches"))
        .where(F.col("size") > 0)
        .groupBy("reading_date", "column_name")
        .agg(F.sum("size").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def compute_inlier_ranges(
    telemetry: DataFrame, max_z_score: float = OUTLIER_LIMIT
) -> DataFrame:
    """Sigma-clip each measure until no outliers remain and return summary statistics of the inliers."""
    rows = [
        (
            name,
            clipped.passes,
            clipped.spread.count,
            clipped.original_count - clipped.spread.count,
            clipped.spread.mean,
            clipped.spread.stddev,
            clipped.low,
            clipped.high,
        )
        for name, clipped in clip_until_stable(
            telemetry, GAUGE_MEASURES, max_z_score
        ).items()
    ]
    return create_small_dataframe(
        telemetry.sparkSession,
        rows,
        "column_name string, rounds int, kept_values bigint, dropped_values bigint, "
        "mean_value double, stddev_value double, min_value double, max_value double",
    )


def approx_sensor_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily quantiles for each gauge measure, within a rank error of 0.001."""
    return compute_daily_quantiles(read_table(spark, source, TELEMETRY))


def repeated_outlier_clipping(spark: SparkSession, source: Source) -> DataFrame:
    """Return robust ranges for the gauge measures, even when extreme outliers mask smaller ones."""
    return compute_inlier_ranges(read_table(spark, source, TELEMETRY))
