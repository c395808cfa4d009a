"""Streaming jobs for the latest pump state and failure risk scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_finite, null_non_finite
from fieldmarts.functions.temporal import hours
from fieldmarts.ml.failure import RISK, RISK_MODEL, fit_risk_model
from fieldmarts.ml.forest import predict_in_batches
from fieldmarts.ml.regression import predict
from fieldmarts.ml.store import load_model, save_model
from fieldmarts.plans.pumps.failures import read_pump_tables
from fieldmarts.plans.pumps.readings import REPORTING_INTERVAL_HOURS
from fieldmarts.schemas import PUMP_MEASURES, PUMP_SENSORS
from fieldmarts.sources.files import Location
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target
from fieldmarts.streaming.runner import (
    CATCH_UP,
    Pace,
    Stream,
    read_latest_rows,
    upsert_changes,
)

PUMP_STATE_TABLE = "pump_state"


def get_latest_state(readings: DataFrame) -> DataFrame:
    """Return each pump's latest reading, ordered by timestamp then ID, and its reading count."""
    latest = F.max(F.struct("ts", "id", *PUMP_MEASURES)).alias("latest")
    return (
        null_non_finite(readings)
        .groupBy("pump_id")
        .agg(latest, F.count("*").alias("readings"))
        .select(
            "pump_id",
            F.col("latest.id").alias("last_id"),
            F.col("latest.ts").alias("last_ts"),
            *[f"latest.{name}" for name in PUMP_MEASURES],
            "readings",
        )
    )


def flag_silent_pumps(pump_state: DataFrame) -> DataFrame:
    """Flag pumps whose last reading lags the fleet's latest by more than the reporting interval.

    The flag is computed at read time, because a silent pump sends no row that could trigger an update.
    """
    fleet_max_ts = pump_state.agg(F.max("last_ts")).scalar()
    return pump_state.withColumn(
        "is_silent", F.col("last_ts") + hours(REPORTING_INTERVAL_HOURS) < fleet_max_ts
    )


def score_readings(
    model: PipelineModel, readings: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Score each reading in a batch or streaming DataFrame. The risk is null unless all measures are finite.

    If `model_path` points to the saved model, rows are scored in batches, with identical results.
    """
    is_complete = F.coalesce(all_finite(PUMP_MEASURES), F.lit(False))
    risk = F.when(is_complete, F.col(RISK.prediction)).alias(RISK.prediction)
    scored = (
        predict_in_batches(model, model_path, readings, RISK)
        if model_path
        else predict(model, readings, RISK)
    )
    return scored.select("id", "pump_id", "ts", is_complete.alias("is_scored"), risk)


def stream_pump_state(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain a table of each pump's latest reading, and flag pumps that have stopped reporting."""
    stream = Stream(spark, "pump_state", source, target, pace)

    def upsert_batch(release: Release, changes: DataFrame) -> None:
        upsert_changes(release, PUMP_STATE_TABLE, changes, ["pump_id"])

    snapshot = stream.maintain(
        get_latest_state(stream.arriving(PUMP_SENSORS)), upsert_batch, mode="update"
    )
    return flag_silent_pumps(read_latest_rows(snapshot, PUMP_STATE_TABLE, ["pump_id"]))


def stream_risk_scoring(
    spark: SparkSession, source: Location, target: Target = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append a failure risk score for each new reading using the saved model, training one first if none exists."""
    stream = Stream(spark, "risk_scoring", source, target, pace)
    with stream.workspace.models.release() as models:
        if RISK_MODEL not in models:
            save_model(
                models, RISK_MODEL, fit_risk_model(*read_pump_tables(spark, source))
            )
    scores = score_readings(
        load_model(models, RISK_MODEL),
        stream.arriving(PUMP_SENSORS),
        models.location(RISK_MODEL),
    )
    return stream.append(scores, "scores")
