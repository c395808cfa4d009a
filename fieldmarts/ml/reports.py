"""Dashboard views over the prediction marts.

Each view reads the mart published under `target`, and trains its model only if the mart doesn't exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import bounded_mean
from fieldmarts.ml import failure, flow
from fieldmarts.operators.ranking import first_per_group
from fieldmarts.plans.pumps.failures import FAILURE_LABEL
from fieldmarts.plans.pumps.readings import get_latest_pump_readings
from fieldmarts.sources.tables import Source
from fieldmarts.sources.workspace import Target, read_published_mart

_PUBLISHERS = {
    flow.PREDICTIONS: flow.mart_flow_predictions,
    failure.PREDICTIONS: failure.mart_failure_predictions,
}


def flow_series(predictions: DataFrame) -> DataFrame:
    # Including well_id in the sort key lets a single date span multiple partitions.
    return predictions.orderBy("feature_date", "well_id").select(
        "feature_date",
        F.col("daily_flow_tpd").alias("actual"),
        F.col("predicted_flow").alias("predicted"),
        "prediction_error",
    )


def daily_errors(predictions: DataFrame) -> DataFrame:
    return (
        predictions.where(F.col("daily_flow_tpd").isNotNull())
        .groupBy("feature_date")
        .agg(
            F.count("*").alias("well_days"),
            F.avg("daily_flow_tpd").alias("avg_actual"),
            F.avg("predicted_flow").alias("avg_predicted"),
            F.avg("prediction_error").alias("avg_error"),
            F.avg(F.abs("prediction_error")).alias("mae"),
        )
    )


def risk_series(predictions: DataFrame) -> DataFrame:
    # All pumps report at the same timestamps, so include id in the sort key to avoid partition skew.
    return predictions.orderBy("ts", "id").select(
        "ts",
        "pump_id",
        "vibration_mm_s",
        "temperature_c",
        "is_anomaly_iso",
        "risk_score",
    )


def risk_by_pump(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("pump_id").agg(
        F.count("*").alias("scored_rows"),
        F.sum(FAILURE_LABEL).alias("labelled_rows"),
        bounded_mean("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
    )


def latest_predictions(predictions: DataFrame, count: int) -> DataFrame:
    """Return each pump's latest readings, dropping older rows before the shuffle and deduplicating after it."""
    prediction_cols = ("is_anomaly_iso", "risk_score")
    readings = predictions.select(
        "pump_id", "id", "ts", "vibration_mm_s", "temperature_c", *prediction_cols
    )
    # Sorting by a hash is faster than sorting by pump IDs, which tend to share a prefix.
    hashed = readings.withColumn("_pump", F.xxhash64("pump_id"))
    latest = first_per_group(
        hashed,
        ["_pump", "pump_id"],
        [F.desc("ts"), F.desc("id")],
        count,
        with_ties=True,
    )
    return get_latest_pump_readings(latest.distinct(), count, *prediction_cols)


def actual_vs_predicted(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return actual and predicted flow for every well-day, ordered by date."""
    return flow_series(_load_or_publish_mart(spark, source, target, flow.PREDICTIONS))


def prediction_error_trend(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return the flow model's daily bias and mean absolute error, for drift monitoring."""
    return daily_errors(_load_or_publish_mart(spark, source, target, flow.PREDICTIONS))


def anomaly_timeline(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return pump readings in time order with their isolation forest anomaly flag and failure risk."""
    return risk_series(
        _load_or_publish_mart(spark, source, target, failure.PREDICTIONS)
    )


def pump_risk_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Return each pump's mean and maximum failure risk, for prioritizing maintenance."""
    return risk_by_pump(
        _load_or_publish_mart(spark, source, target, failure.PREDICTIONS)
    )


def latest_scored_readings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    count: int = 10,
    pump_id: str | None = None,
) -> DataFrame:
    """Return the latest scored readings for one or all pumps, oldest first, with anomaly flag and risk score."""
    mart = _load_or_publish_mart(spark, source, target, failure.PREDICTIONS)
    return latest_predictions(
        mart if pump_id is None else mart.where(F.col("pump_id") == pump_id), count
    )


def _load_or_publish_mart(
    spark: SparkSession, source: Source, target: Target, name: str
) -> DataFrame:
    return read_published_mart(spark, target, name) or _PUBLISHERS[name](
        spark, source, target
    )
