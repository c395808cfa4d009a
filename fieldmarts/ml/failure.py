"""Anomaly detection and failure risk prediction for pump readings."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_finite, flag
from fieldmarts.functions.temporal import local_time
from fieldmarts.ml.forest import ForestSize, fit_forest, predict_in_batches
from fieldmarts.ml.isolation import SCORE, calibrate, grow_forest
from fieldmarts.ml.regression import Problem
from fieldmarts.ml.store import save_model, update_metrics, write_report
from fieldmarts.operators.fan_out import with_hash_join_hint
from fieldmarts.operators.running import with_running_aggregates, sum_fold
from fieldmarts.plans.pumps.alarms import with_alarm
from fieldmarts.plans.pumps.failures import (
    FAILURE_LABEL,
    HORIZON_HOURS,
    join_with_failures,
    read_pump_tables,
    with_failure_label,
    within_horizon,
)
from fieldmarts.schemas import PUMP_MEASURES, PUMP_SENSORS
from fieldmarts.session import run_in_parallel
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target, Workspace

RISK = Problem(
    features=PUMP_MEASURES,
    label=FAILURE_LABEL,
    prediction="risk_score",
    key=("id", "failure_ts"),
)
# Failure signals sit in the extreme tails of the measures, so fine bins are needed to resolve them.
FOREST = ForestSize(trees=50, bins=256)
BACKTEST_CUTOFF = datetime(2025, 3, 22)

RISK_MODEL = "failure_risk"
ISOLATION_MODEL = "isolation_forest"
READING_ISOLATION_MODEL = "reading_isolation_forest"
PREDICTIONS = "mart_failure_predictions"
REPORT_SECTION = "failure_detection"


def labelled_pairs(readings_df: DataFrame, failures_df: DataFrame) -> DataFrame:
    """Join each reading to every failure of its pump and label whether that failure is within the horizon."""
    return join_with_failures(readings_df, failures_df).withColumn(
        FAILURE_LABEL, within_horizon(F.col("hours_to_failure"))
    )


def fit_risk_model(
    readings_df: DataFrame, failures_df: DataFrame, size: ForestSize = FOREST
) -> PipelineModel:
    """Fit a random forest on the labelled reading-failure pairs whose four measures are all finite."""
    return fit_forest(
        labelled_pairs(readings_df.where(all_finite(PUMP_MEASURES)), failures_df),
        RISK,
        size,
    )


def train_failure_models(
    flagged_df: DataFrame,
    failures_df: DataFrame,
    models: Release,
    marts: Release,
    size: ForestSize = FOREST,
) -> dict:
    """Fit and save the risk model and isolation forest, and publish their in-sample predictions.

    Predictions depend only on the reading, so each reading is scored once before the join with failures.
    """
    spark = flagged_df.sparkSession
    readings_df = flagged_df.where(all_finite(PUMP_MEASURES))
    weighted_df = readings_df.join(
        with_hash_join_hint(
            failures_df.groupBy("pump_id").count(), failures_df.count()
        ),
        "pump_id",
        "left",
    )
    weighted_df = weighted_df.select(
        *readings_df.columns, F.coalesce("count", F.lit(1)).cast("int").alias("copies")
    )

    def fit_and_save_risk_model() -> PipelineModel:
        model = fit_risk_model(readings_df, failures_df, size)
        save_model(models, RISK_MODEL, model)
        return model

    risk_model, (isolation_model, scored_df) = run_in_parallel(
        spark,
        fit_and_save_risk_model,
        lambda: calibrate(
            grow_forest(readings_df, PUMP_MEASURES, ["id"]),
            weighted_df,
            copies="copies",
        ),
    )
    is_outlier = flag(isolation_model.is_outlier(F.col(SCORE)))
    prediction_cols = [
        (1 - 2 * is_outlier).alias("anomaly_score"),
        is_outlier.alias("is_anomaly_iso"),
        RISK.prediction,
    ]
    pairs_df = labelled_pairs(
        predict_in_batches(risk_model, models.location(RISK_MODEL), scored_df, RISK),
        failures_df,
    )
    failure_cols = ["failure_ts", "hours_to_failure", FAILURE_LABEL]
    run_in_parallel(
        spark,
        lambda: marts.replace(
            PREDICTIONS,
            pairs_df.select(*readings_df.columns, *failure_cols, *prediction_cols),
        ),
        lambda: isolation_model.save(spark, models.reserve(ISOLATION_MODEL)),
    )
    return anomaly_metrics(marts.read(PREDICTIONS))


def anomaly_metrics(predictions_df: DataFrame) -> dict:
    metrics_df = predictions_df.agg(
        F.avg("is_anomaly_iso").alias("anomaly_rate"), F.count("*").alias("samples")
    )
    return metrics_df.collect()[0].asDict()


def area_under_roc(scored_df: DataFrame, problem: Problem) -> float | None:
    """Compute the exact ROC AUC: the probability that a positive outscores a negative, with ties counting as half."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_df = scored_df.groupBy(problem.prediction).agg(
        F.count_if(F.col(problem.label) == 1).cast("double").alias("positives"),
        F.count_if(F.col(problem.label) == 0).cast("double").alias("negatives"),
    )
    cumulative_df = with_running_aggregates(
        materialize(counts_df),
        [],
        [problem.prediction],
        forward={"negatives_upto": sum_fold(negatives)},
    )
    u_statistic = F.sum(positives * (F.col("negatives_upto") - negatives / 2))
    return cumulative_df.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).collect()[0][0]


def backtest_risk(
    readings_df: DataFrame,
    failures_df: DataFrame,
    cutoff: datetime,
    size: ForestSize = FOREST,
) -> DataFrame:
    """Score readings from `cutoff` onward with a forest trained only on labels known by then."""
    problem = replace(RISK, key=("id",))
    examples_df = materialize(
        with_failure_label(
            readings_df.where(all_finite(PUMP_MEASURES)).drop("well_id"), failures_df
        )
    )
    train_df = examples_df.where(
        F.col("ts") < local_time(cutoff - timedelta(hours=HORIZON_HOURS))
    )
    test_df = examples_df.where(F.col("ts") >= local_time(cutoff))
    scored_df = predict_in_batches(
        fit_forest(train_df, problem, size), None, test_df, problem
    )
    return scored_df.select("id", "pump_id", "ts", FAILURE_LABEL, RISK.prediction)


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed failure rates in equal-width risk bins."""
    bin_index = F.least(F.floor(F.col(RISK.prediction) * num_bins), F.lit(num_bins - 1))
    return (
        scored_df.where(F.col(RISK.prediction).isNotNull())
        .groupBy((bin_index / num_bins).alias("risk_from"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(RISK.prediction).alias("avg_risk"),
            F.avg(FAILURE_LABEL).alias("failure_share"),
        )
    )


def mart_failure_predictions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    size: ForestSize = FOREST,
) -> DataFrame:
    """Publish each complete pump reading with its 48-hour failure label, anomaly flag and risk score.

    Risk scores are in-sample; see `failure_risk_backtest` for out-of-sample performance.
    """
    workspace = Workspace(spark, target)
    readings_df, failures_df = read_pump_tables(spark, source)
    with workspace.marts.release() as marts, workspace.models.release() as models:
        metrics = train_failure_models(
            with_alarm(readings_df), failures_df, models, marts, size
        )
        update_metrics(models, {REPORT_SECTION: metrics})
    return marts.read(PREDICTIONS)


def isolation_scores(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Fit and save an isolation forest, and return anomaly scores for the complete pump readings."""
    complete_df = (
        read_table(spark, source, PUMP_SENSORS)
        .where(all_finite(PUMP_MEASURES))
        .drop("well_id")
    )
    forest, scored_df = calibrate(
        grow_forest(complete_df, PUMP_MEASURES, ["id"]), complete_df
    )
    with Workspace(spark, target).models.release() as models:
        forest.save(spark, models.reserve(READING_ISOLATION_MODEL))
    return scored_df.select(
        "id",
        "pump_id",
        "ts",
        SCORE,
        flag(forest.is_outlier(F.col(SCORE))).alias("is_anomaly_iso"),
    )


def failure_risk_backtest(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    cutoff: datetime = BACKTEST_CUTOFF,
) -> DataFrame:
    """Backtest the risk model on readings from `cutoff` onward and write its ROC AUC to a report."""
    scored_df = materialize(backtest_risk(*read_pump_tables(spark, source), cutoff))
    with Workspace(spark, target).models.release() as models:
        report = {
            "cutoff": cutoff.isoformat(),
            "roc_auc": area_under_roc(scored_df, RISK),
        }
        write_report(models, "failure_risk_backtest", report)
    return scored_df


def failure_risk_calibration(
    spark: SparkSession, source: Source, cutoff: datetime = BACKTEST_CUTOFF
) -> DataFrame:
    """Measure how well risk scores are calibrated as probabilities on held-out readings."""
    return calibration(backtest_risk(*read_pump_tables(spark, source), cutoff))
