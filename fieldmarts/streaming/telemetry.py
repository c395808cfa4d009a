"""Streaming jobs that ingest telemetry messages and aggregate telemetry readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import null_non_finite, sum_or_zero
from fieldmarts.functions.temporal import percent_of_day
from fieldmarts.plans.telemetry.feed import ingest_messages, read_ingested_messages
from fieldmarts.plans.wells.performance import DAILY_MEANS
from fieldmarts.schemas import TELEMETRY, TELEMETRY_FEED, WELLS
from fieldmarts.sources.files import Location
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import CATCH_UP, Pace, Stream

DAILY_TELEMETRY = "daily_telemetry"

_WELL_DAY_KEYS = ("well_id", "feature_date")
_SUM_COUNT_COLUMNS = [
    f"{stat}_{name}" for name in DAILY_MEANS for stat in ("sum", "count")
]
_ADDITIVE_COLUMNS = ["readings", "downtime_min", *_SUM_COUNT_COLUMNS]


def add_readings(release: Release, readings: DataFrame) -> None:
    """Merge readings into each well's daily aggregates, storing sums and counts to update the means incrementally."""
    batch_aggregates = (
        null_non_finite(readings.where(F.col("well_id").isNotNull()))
        .groupBy("well_id", F.col("ts").cast("date").alias("feature_date"))
        .agg(
            F.count("*").alias("readings"),
            sum_or_zero("downtime_min").alias("downtime_min"),
            *[F.sum(name).alias(f"sum_{name}") for name in DAILY_MEANS],
            *[F.count(name).alias(f"count_{name}") for name in DAILY_MEANS],
        )
    )

    def merge_aggregates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS]
        return _with_means(
            existing.unionByName(updates).groupBy(*_WELL_DAY_KEYS).agg(*sum_exprs)
        )

    release.merge(
        DAILY_TELEMETRY,
        _with_means(batch_aggregates),
        F.col("feature_date"),
        merge_aggregates,
    )


def stream_daily_telemetry(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Update each well's uncleaned daily means and downtime as readings arrive."""
    stream = Stream(spark, "daily_telemetry", source, target, pace)
    return (
        stream.maintain(stream.arriving(TELEMETRY), add_readings)
        .read(DAILY_TELEMETRY)
        .drop(*_SUM_COUNT_COLUMNS)
    )


def stream_feed_to_lake(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest each telemetry message exactly once into its date partition or quarantine, and summarize both."""
    stream = Stream(spark, "feed_to_lake", source, target, pace)
    lake = stream.workspace.feed
    feed = stream.arriving(TELEMETRY_FEED)
    stream.for_each_batch(
        feed, lambda batch: ingest_messages(batch, stream.standing(WELLS), lake)
    )
    return (
        read_ingested_messages(spark, lake)
        .groupBy("outcome", F.col("ts").cast("date").alias("partition_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count("flow_rate_tpd").alias("flow_values"),
            F.count("downtime_min").alias("downtime_values"),
            sum_or_zero("downtime_min").alias("downtime_min"),
        )
    )


def _with_means(aggregates: DataFrame) -> DataFrame:
    return aggregates.select(
        *_WELL_DAY_KEYS,
        "readings",
        *[
            F.try_divide(f"sum_{name}", f"count_{name}").alias(mean_col)
            for name, mean_col in DAILY_MEANS.items()
        ],
        "downtime_min",
        percent_of_day("downtime_min").alias("downtime_pct"),
        *_SUM_COUNT_COLUMNS,
    )
