"""Well performance reports for the dashboard."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import clamp, double, finite_or, deterministic_mean
from fieldmarts.functions.temporal import MINUTES_PER_DAY
from fieldmarts.operators.cleaning import OUTLIER_LIMIT
from fieldmarts.operators.ranking import descending, with_row_number
from fieldmarts.plans.production.totals import clean_production
from fieldmarts.plans.telemetry.cleaning import FLOW, CleaningStats, clean_readings
from fieldmarts.plans.telemetry.timeline import by_well_hour
from fieldmarts.plans.wells.performance import (
    build_daily_features,
    read_well_kpis,
    with_targets,
)
from fieldmarts.schemas import PRODUCTION, TELEMETRY, WELL_TARGETS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, read_published_mart

TOP_WELLS = 10
HEATMAP_BINS = 10


def compute_well_flows(telemetry: DataFrame) -> DataFrame:
    """Compute mean daily flow per well, for reports that don't need the other KPIs or the rank."""
    return (
        build_daily_features(telemetry, [FLOW])
        .groupBy("well_id")
        .agg(deterministic_mean("avg_flow").alias("avg_flow_tpd"))
    )


def flow_ranking_order() -> list[Column]:
    """Return the ranking sort order: flow descending, nulls last, with ties broken by well ID."""
    return [*descending("avg_flow_tpd"), F.col("well_id")]


def leaderboard(kpis: DataFrame) -> DataFrame:
    return (
        with_row_number(kpis, flow_ranking_order(), "place")
        .select("place", *kpis.columns)
        .orderBy("place")
    )


def leaders(kpis: DataFrame, count: int = TOP_WELLS) -> DataFrame:
    """Return the top wells by flow. Each task takes a local top N, so the window sees only `count` rows."""
    row_number = (
        F.row_number().over(Window.orderBy(flow_ranking_order())).cast("bigint")
    )
    return (
        kpis.orderBy(flow_ranking_order())
        .limit(count)
        .select(row_number.alias("place"), "well_id", "avg_flow_tpd")
    )


def extremes(kpis: DataFrame) -> DataFrame:
    """Return a single row with the highest- and lowest-ranked wells, ignoring those with null flow."""
    sort_key = F.struct(
        (-F.col("avg_flow_tpd")).alias("order"), "well_id", "avg_flow_tpd"
    )
    best_and_worst = {"best": F.min(sort_key), "worst": F.max(sort_key)}
    return kpis.where(F.col("avg_flow_tpd").isNotNull()).select(
        [
            column
            for label, well in best_and_worst.items()
            for column in (
                well["well_id"].alias(f"{label}_well_id"),
                well["avg_flow_tpd"].alias(f"{label}_flow_tpd"),
            )
        ]
    )


def heatmap(dataset: DataFrame, bins: int = HEATMAP_BINS) -> DataFrame:
    """Count well-days in a 2D histogram of daily pressure and flow, using equal-width bins."""
    points = dataset.select(
        F.col("avg_pressure").alias("pressure"), F.col("avg_flow").alias("flow")
    ).dropna()
    bounds = points.select(
        [F.struct(F.min(axis), F.max(axis)) for axis in points.columns]
    ).collect()[0]
    bin_numbers, lower_edges = {}, {}
    for axis, (low, high) in zip(points.columns, bounds):
        if low == high:
            bin_numbers[f"{axis}_bin"], lower_edges[f"{axis}_from"] = F.lit(1), double(
                low
            )
        else:
            bin_number = F.width_bucket(axis, F.lit(low), F.lit(high), bins)
            bin_numbers[f"{axis}_bin"] = F.least(bin_number, F.lit(bins)).cast("int")
            lower_edges[f"{axis}_from"] = low + (F.col(f"{axis}_bin") - 1) * (
                (high - low) / bins
            )
    bin_counts = (
        points.withColumns(bin_numbers)
        .groupBy(*bin_numbers)
        .agg(F.count("*").alias("well_days"))
    )
    return bin_counts.withColumns(lower_edges).select(
        *bin_numbers, *lower_edges, "well_days"
    )


def compute_daily_cycles(cleaned_readings: DataFrame) -> DataFrame:
    """Compute the amplitude of each well's 24-hour flow cycle.

    The sine and cosine coefficients are derived from covariances, so a single pass is enough.
    """
    angle = 2 * math.pi * F.hour("ts") / 24
    amplitude = 2 * F.hypot(
        F.covar_pop(FLOW, F.sin(angle)), F.covar_pop(FLOW, F.cos(angle))
    )
    return (
        cleaned_readings.where(F.col("well_id").isNotNull())
        .groupBy("well_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg(FLOW).alias("mean_flow"),
            F.round(amplitude, 2).alias("amplitude_tpd"),
        )
    )


def compute_downtime_losses(telemetry: DataFrame, production: DataFrame) -> DataFrame:
    """Estimate each well's deferred production as its downtime multiplied by its running flow rate.

    Hourly downtime is the maximum reported in that hour, capped at 60 minutes, so duplicate readings aren't
    double-counted. Readings with an outlier flow still count towards downtime.

    The running flow rate is the first available of the following, as recorded in `rate_source`:

    - metered: the well's mean cleaned flow over hours without downtime.
    - reported: the well's mean oil production over days with positive production.
    - fleet: the mean of all metered wells, for a well with no observed production.
    """
    stats = CleaningStats.of(telemetry, [FLOW])
    flow = finite_or(FLOW, stats.fills[FLOW])
    hourly = by_well_hour(telemetry).agg(
        clamp(F.max("downtime_min"), F.lit(0), F.lit(60)).alias("minutes"),
        F.avg(F.when(~stats.flow.exceeds(flow, OUTLIER_LIMIT), flow)).alias(FLOW),
    )
    wells = hourly.groupBy("well_id").agg(
        F.sum("minutes").alias("minutes"),
        F.avg(F.when(F.col("minutes") == 0, F.col(FLOW))).alias("metered"),
    )
    wells = materialize(wells)
    wells = wells.withColumn("fleet", double(wells.agg(F.avg("metered")).first()[0]))
    producing_days = clean_production(production).where(F.col("oil_tons") > 0)
    rate_columns = ("metered", "reported", "fleet")
    return wells.join(
        producing_days.groupBy("well_id").agg(F.avg("oil_tons").alias("reported")),
        "well_id",
        "left",
    ).select(
        "well_id",
        (F.col("minutes") / 60).alias("downtime_hours"),
        F.coalesce(*rate_columns).alias("running_flow_tpd"),
        (F.coalesce(*rate_columns) * F.col("minutes") / MINUTES_PER_DAY).alias(
            "deferred_tons"
        ),
        F.coalesce(*[F.when(F.isnotnull(name), name) for name in rate_columns]).alias(
            "rate_source"
        ),
    )


def well_leaderboard(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return all well KPIs in deterministic order, highest flow first, using the target's mart if available."""
    return leaderboard(
        read_published_mart(spark, target, "mart_well_kpi")
        or materialize(read_well_kpis(spark, source))
    )


def top_wells(
    spark: SparkSession, source: Source, target: Target = None, count: int = TOP_WELLS
) -> DataFrame:
    """Return the wells with the highest mean daily flow, using the target's mart if available."""
    return leaders(_read_or_compute_flows(spark, source, target), count)


def best_worst_well(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the best and worst wells by mean daily flow, using the target's mart if available."""
    return extremes(_read_or_compute_flows(spark, source, target))


def pressure_flow_heatmap(
    spark: SparkSession, source: Source, target: Target = None, bins: int = HEATMAP_BINS
) -> DataFrame:
    """Build a heatmap of daily pressure against flow in the ML dataset, using the target's mart if available."""
    if mart := read_published_mart(spark, target, "mart_ml_dataset"):
        return heatmap(mart, bins)
    daily_features = build_daily_features(
        read_table(spark, source, TELEMETRY), [FLOW, "pressure_bar"]
    )
    dataset = with_targets(daily_features, read_table(spark, source, WELL_TARGETS))
    return heatmap(materialize(dataset.select("avg_pressure", "avg_flow")), bins)


def well_daily_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much each well's flow varies with the time of day."""
    return compute_daily_cycles(
        clean_readings(read_table(spark, source, TELEMETRY), [FLOW])
    )


def deferred_production(spark: SparkSession, source: Source) -> DataFrame:
    """Report the tons lost to downtime per well, to help prioritize maintenance crews."""
    return compute_downtime_losses(
        read_table(spark, source, TELEMETRY), read_table(spark, source, PRODUCTION)
    )


def _read_or_compute_flows(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    return read_published_mart(spark, target, "mart_well_kpi") or compute_well_flows(
        read_table(spark, source, TELEMETRY)
    )
