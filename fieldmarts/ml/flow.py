"""Estimate a well's daily flow from same-day pressure, temperature, power and downtime."""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.ml.forest import ForestSize, fit_forest, predict_in_batches
from fieldmarts.ml.regression import Problem, error_metrics, fit_linear, predict
from fieldmarts.ml.store import load_model, save_model, update_metrics
from fieldmarts.operators.sampling import group_folds, with_holdout
from fieldmarts.plans.telemetry.cleaning import CLEANING, CleaningStats
from fieldmarts.plans.wells.performance import read_flow_dataset
from fieldmarts.session import map_in_parallel, run_in_parallel, create_small_dataframe
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source
from fieldmarts.sources.warehouse import Release
from fieldmarts.sources.workspace import Target, Workspace

FLOW = Problem(
    features=("avg_pressure", "avg_temperature", "avg_power", "downtime_min"),
    label="daily_flow_tpd",
    prediction="predicted_flow",
    key=("id",),
)
FOREST = ForestSize(trees=100)
TEST_SHARE = Fraction(1, 5)

FOREST_MODEL = "flow_random_forest"
LINEAR_MODEL = "flow_linear_regression"
PREDICTIONS = "mart_flow_predictions"
REPORT_SECTION = "flow_forecast"

CANDIDATE_FORESTS = (
    ForestSize(trees=10, depth=4),
    ForestSize(trees=30, depth=6),
    FOREST,
)


def split_examples(dataset_df: DataFrame) -> DataFrame:
    """Drop incomplete well-days and flag exactly 20% of the rest (rounded up) as `is_test`."""
    return with_holdout(
        dataset_df.dropna(subset=[*FLOW.features, FLOW.label]),
        "id",
        TEST_SHARE,
        "is_test",
    )


def with_prediction(model: PipelineModel, well_days_df: DataFrame) -> DataFrame:
    return _with_error(predict(model, well_days_df, FLOW))


def load_training_data(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, CleaningStats]:
    """Return the materialized flow dataset and the statistics used to clean it."""
    dataset_df, cleaning_stats = read_flow_dataset(spark, source)
    return materialize(dataset_df), cleaning_stats


def save_forest(
    examples_df: DataFrame,
    cleaning_stats: CleaningStats | None,
    models: Release,
    size: ForestSize,
) -> None:
    """Fit the forest on the training split and save it with the cleaning statistics, if available."""
    save_model(
        models,
        FOREST_MODEL,
        fit_forest(examples_df.where(~F.col("is_test")), FLOW, size),
    )
    models.marks[CLEANING] = cleaning_stats and asdict(cleaning_stats)


def train_forest(
    dataset_df: DataFrame,
    cleaning_stats: CleaningStats | None,
    examples_df: DataFrame,
    models: Release,
    marts: Release,
    size: ForestSize = FOREST,
) -> dict:
    """Fit and save the forest, score the full dataset with the saved model, and return holdout metrics."""
    save_forest(examples_df, cleaning_stats, models, size)
    model = load_model(models, FOREST_MODEL)
    complete_df = dataset_df.dropna(subset=list(FLOW.features))
    scored_df = _with_error(
        predict_in_batches(model, models.location(FOREST_MODEL), complete_df, FLOW)
    )
    columns = [
        "well_id",
        "feature_date",
        FLOW.label,
        FLOW.prediction,
        "prediction_error",
    ]
    _, metrics = run_in_parallel(
        dataset_df.sparkSession,
        lambda: marts.replace(PREDICTIONS, scored_df.select(columns)),
        lambda: _holdout_metrics(model, examples_df, models.location(FOREST_MODEL)),
    )
    return metrics


def train_linear(examples_df: DataFrame, models: Release) -> dict:
    """Fit and save the linear baseline, and return its holdout metrics."""
    model = fit_linear(examples_df.where(~F.col("is_test")), FLOW)
    save_model(models, LINEAR_MODEL, model)
    return {"linear_regression": _holdout_metrics(model, examples_df)}


def cross_validate(
    dataset_df: DataFrame, forest_sizes: Sequence[ForestSize], num_folds: int
) -> DataFrame:
    """Cross-validate the linear model and each forest with folds grouped by well, sorted by mean RMSE.

    Days from the same well are correlated, so a row-level split would leak and favour the larger forests.
    """
    spark = dataset_df.sparkSession
    examples_df = dataset_df.dropna(subset=[*FLOW.features, FLOW.label])
    fold_filters = group_folds(examples_df, "well_id", num_folds)

    def evaluate_candidate(size: ForestSize | None) -> tuple:
        def evaluate_fold(fold_filter: Column) -> dict:
            split_df = examples_df.withColumn("is_test", fold_filter)
            train_df = split_df.where(~F.col("is_test"))
            return _holdout_metrics(
                (
                    fit_forest(train_df, FLOW, size)
                    if size
                    else fit_linear(train_df, FLOW)
                ),
                split_df,
            )

        fold_metrics = map_in_parallel(spark, evaluate_fold, fold_filters)
        mae, rmse = (
            [metrics[name] for metrics in fold_metrics] for name in ("mae", "rmse")
        )
        model_spec = (
            ("RandomForest", size.trees, size.depth)
            if size
            else ("LinearRegression", None, None)
        )
        return (
            *model_spec,
            len(fold_filters),
            statistics.fmean(mae),
            statistics.stdev(rmse),
            statistics.fmean(rmse),
        )

    candidates = [None, *forest_sizes] if len(fold_filters) > 1 else []
    ranking = sorted(
        map_in_parallel(spark, evaluate_candidate, candidates), key=lambda row: row[-1]
    )
    return create_small_dataframe(
        spark,
        [(*row, rank == 0) for rank, row in enumerate(ranking)],
        "model string, trees int, max_depth int, folds int, "
        "mean_mae double, rmse_stddev double, mean_rmse double, is_best boolean",
    )


def train_test_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return the train/test assignment of each well-day used by the flow models."""
    return split_examples(_dataset(spark, source)).select(
        "id", "well_id", "feature_date", "is_test"
    )


def mart_flow_predictions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    size: ForestSize = FOREST,
) -> DataFrame:
    """Train the flow forest and publish its prediction and error for every well-day."""
    workspace, (dataset_df, cleaning_stats) = Workspace(
        spark, target
    ), load_training_data(spark, source)
    with workspace.marts.release() as marts, workspace.models.release() as models:
        metrics = train_forest(
            dataset_df, cleaning_stats, split_examples(dataset_df), models, marts, size
        )
        update_metrics(models, {REPORT_SECTION: metrics})
    return marts.read(PREDICTIONS)


def flow_linear_regression(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Train the linear baseline for flow and score every complete well-day with the saved model."""
    examples_df = split_examples(_dataset(spark, source))
    with Workspace(spark, target).models.release() as models:
        update_metrics(models, {REPORT_SECTION: train_linear(examples_df, models)})
    return with_prediction(load_model(models, LINEAR_MODEL), examples_df).select(
        "id",
        "well_id",
        "feature_date",
        FLOW.label,
        "is_test",
        FLOW.prediction,
        "prediction_error",
    )


def flow_holdout_residuals(
    spark: SparkSession, source: Source, size: ForestSize = FOREST
) -> DataFrame:
    """Return the flow forest's holdout residuals alongside the features for error analysis."""
    examples_df = split_examples(_dataset(spark, source))
    model = fit_forest(examples_df.where(~F.col("is_test")), FLOW, size)
    return with_prediction(model, examples_df.where("is_test")).select(
        "id",
        *FLOW.features,
        F.col(FLOW.label).alias("actual"),
        F.col(FLOW.prediction).alias("predicted"),
        F.col("prediction_error").alias("error"),
        F.lit("RandomForest").alias("model"),
    )


def flow_model_tuning(
    spark: SparkSession,
    source: Source,
    forest_sizes: Sequence[ForestSize] = CANDIDATE_FORESTS,
    num_folds: int = 3,
) -> DataFrame:
    """Compare the linear model with forests of several sizes using cross-validation grouped by well."""
    return cross_validate(_dataset(spark, source), forest_sizes, num_folds)


def _dataset(spark: SparkSession, source: Source) -> DataFrame:
    return load_training_data(spark, source)[0]


def _with_error(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "prediction_error", F.col(FLOW.label) - F.col(FLOW.prediction)
    )


def _holdout_metrics(
    model: PipelineModel, examples_df: DataFrame, model_folder: str | None = None
) -> dict:
    return error_metrics(
        predict_in_batches(model, model_folder, examples_df.where("is_test"), FLOW),
        FLOW,
    )
