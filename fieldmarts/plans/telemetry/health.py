"""Telemetry health checks: gauge faults, distribution drift and feed latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import finite, is_finite
from fieldmarts.functions.temporal import hours_between
from fieldmarts.operators.ranking import group_quantiles
from fieldmarts.operators.statistics import compute_distributions, find_values_at_ranks
from fieldmarts.plans.telemetry.feed import parse_messages
from fieldmarts.schemas import GAUGE_MEASURES, TELEMETRY, TELEMETRY_FEED
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table

MIN_DAILY_READINGS = 12
DRIFT_BINS = 10
LATE_HOURS = 1


def detect_gauge_faults(
    telemetry: DataFrame, min_readings: int = MIN_DAILY_READINGS
) -> DataFrame:
    """Find runs of days when a well reported but a gauge had no values ('dead') or a constant value ('stuck').

    A constant zero isn't a fault, since it is expected for a shut-in well.
    """

    def classify_fault(name: str) -> Column:
        value = finite(name)
        is_dead = (F.count("*") >= min_readings) & (F.count(value) == 0)
        is_stuck = (
            (F.count(value) >= min_readings)
            & (F.min(value) == F.max(value))
            & (F.max(value) != 0)
        )
        fault = F.when(is_dead, "dead").when(is_stuck, "stuck")
        return F.struct(F.lit(name).alias("column_name"), fault.alias("fault"))

    group_keys = ["well_id", "column_name", "fault"]
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy(group_keys).orderBy("day")
    )
    return (
        telemetry.where(F.col("well_id").isNotNull())
        .groupBy("well_id", F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.array(*map(classify_fault, GAUGE_MEASURES)).alias("verdicts"),
        )
        .select("well_id", "day", "readings", F.inline("verdicts"))
        .where(F.col("fault").isNotNull())
        .withColumn("run", run_id)
        .groupBy(*group_keys, "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("readings").alias("readings"),
        )
        .drop("run")
    )


def compute_daily_drift(telemetry: DataFrame, num_bins: int = DRIFT_BINS) -> DataFrame:
    """Compute the population stability index (PSI) per day and measure against the whole table.

    Bin edges are the table's exact quantiles (deciles by default). A pseudocount of 0.5 is added to
    every bin so that an empty bin doesn't make the index infinite.
    """
    distributions = compute_distributions(telemetry, GAUGE_MEASURES)
    ranks = {
        name: [
            (dist.count - 1) * k // num_bins for k in range(1, num_bins) if dist.count
        ]
        for name, dist in distributions.items()
    }
    bin_edges = find_values_at_ranks(
        telemetry,
        distributions,
        [(name, rank) for name in ranks for rank in ranks[name]],
    )

    def assign_bin(name: str) -> Column:
        bin_index = sum(
            (F.col(name) > bin_edges[name, rank]).cast("int") for rank in ranks[name]
        )
        return F.when(is_finite(name), bin_index).alias(name)

    bin_counts = [
        F.count_if(F.col("bin") == k).alias(f"in_{k}") for k in range(num_bins)
    ]
    daily_counts = (
        telemetry.select(
            F.col("ts").cast("date").alias("reading_date"),
            *map(assign_bin, GAUGE_MEASURES),
        )
        .unpivot("reading_date", list(GAUGE_MEASURES), "column_name", "bin")
        .groupBy("reading_date", "column_name")
        .agg(F.count("bin").alias("value_count"), *bin_counts)
        .where(F.col("value_count") > 0)
    )
    window = Window.partitionBy("column_name")

    def compute_psi_term(column: str) -> Column:
        actual = (F.col(column) + 0.5) / (F.col("value_count") + num_bins / 2)
        expected = (F.sum(column).over(window) + 0.5) / (
            F.sum("value_count").over(window) + num_bins / 2
        )
        return (actual - expected) * F.log(actual / expected)

    psi = sum(compute_psi_term(f"in_{k}") for k in range(num_bins))
    return daily_counts.select(
        "reading_date", "column_name", "value_count", psi.alias("stability_index")
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute event-to-arrival latency statistics per received date for distinct, well-formed messages."""
    lag_hours = F.when(F.col("reason").isNull(), hours_between("ts", "received_at"))
    lag_counts = materialize(
        parse_messages(feed.distinct())
        .groupBy(
            F.col("received_at").cast("date").alias("received_date"),
            lag_hours.alias("lag"),
        )
        .count()
    ).where(F.col("lag").isNotNull())
    totals = lag_counts.groupBy("received_date").agg(
        F.sum("count").alias("messages"),
        F.sum(F.when(F.col("lag") > LATE_HOURS, F.col("count")).otherwise(0)).alias(
            "late_messages"
        ),
    )
    quantiles = {"median_lag_hours": 0.5, "p99_lag_hours": 0.99, "max_lag_hours": 1.0}
    return totals.join(
        group_quantiles(lag_counts, ["received_date"], "lag", quantiles),
        "received_date",
    )


def gauge_faults(
    spark: SparkSession, source: Source, min_readings: int = MIN_DAILY_READINGS
) -> DataFrame:
    """Find dead and stuck gauges, which median imputation would otherwise hide in the marts."""
    return detect_gauge_faults(read_table(spark, source, TELEMETRY), min_readings)


def telemetry_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily distribution drift per measure. Retrain the flow models if the PSI exceeds 0.25."""
    return compute_daily_drift(read_table(spark, source, TELEMETRY))


def feed_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Report gauge message latency, which indicates when a day's data can be considered complete."""
    return compute_arrival_delays(read_table(spark, source, TELEMETRY_FEED))
