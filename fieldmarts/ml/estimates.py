"""Estimate flow from incoming gauge messages before measured flow is available."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_finite
from fieldmarts.ml.flow import (
    FLOW,
    FOREST,
    FOREST_MODEL,
    load_training_data,
    save_forest,
    split_examples,
)
from fieldmarts.ml.regression import predict
from fieldmarts.ml.store import load_model
from fieldmarts.plans.telemetry.cleaning import CLEANING, CleaningStats
from fieldmarts.plans.telemetry.feed import FIELDS, validate_messages
from fieldmarts.plans.wells.performance import aggregate_daily_readings
from fieldmarts.schemas import TELEMETRY, TELEMETRY_FEED, WELLS
from fieldmarts.sources.lake import partition_date_expr, collect_distinct_days
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

ESTIMATES = "flow_estimates"
WELL_DAY = ["well_id", "feature_date"]


def readings_for_affected_days(new_df: DataFrame, telemetry_df: DataFrame) -> DataFrame:
    """Union the new readings with existing telemetry for the same well-days."""
    day = partition_date_expr(TELEMETRY).alias("feature_date")
    existing_df = telemetry_df.select(*FIELDS, day).where(
        F.col("feature_date").isin(collect_distinct_days(new_df, "ts"))
    )
    existing_df = existing_df.join(
        new_df.select("well_id", day).distinct(), WELL_DAY, "left_semi"
    )
    return new_df.select(FIELDS).unionByName(existing_df.select(FIELDS))


def estimate_flow(
    model: PipelineModel, cleaning_stats: CleaningStats, readings_df: DataFrame
) -> DataFrame:
    """Return features and estimated flow per well-day, cleaning the readings with training-time statistics."""
    scored_df = predict(
        model, aggregate_daily_readings(readings_df, cleaning=cleaning_stats), FLOW
    )
    return scored_df.withColumn(
        FLOW.prediction, F.when(all_finite(FLOW.features), F.col(FLOW.prediction))
    )


def score_new_well_days(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Compute and upsert flow estimates for every well-day with readings in the feed.

    Uses the saved forest and its cleaning statistics, fitting both first if they are missing.
    """
    workspace = Workspace(spark, target)
    feed_df, wells_df, telemetry_df = (
        read_table(spark, source, table) for table in (TELEMETRY_FEED, WELLS, TELEMETRY)
    )
    with workspace.models.release() as models:
        if not models.marks.get(CLEANING):
            dataset_df, cleaning_stats = load_training_data(spark, source)
            save_forest(split_examples(dataset_df), cleaning_stats, models, FOREST)
    new_df = materialize(
        validate_messages(feed_df, wells_df)
        .where("reason IS NULL AND well_id IS NOT NULL")
        .select(FIELDS)
    )
    model = load_model(models, FOREST_MODEL)
    cleaning_stats = CleaningStats.from_mark(models.marks[CLEANING])
    estimates_df = materialize(
        estimate_flow(
            model, cleaning_stats, readings_for_affected_days(new_df, telemetry_df)
        )
    )
    with workspace.tables.release() as release:
        release.upsert(ESTIMATES, estimates_df, WELL_DAY, F.col("feature_date"))
    return estimates_df
