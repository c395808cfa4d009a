"""Shared regression utilities and the linear regression model."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.operators.statistics import SummaryStats, compute_summary_stats

log = logging.getLogger(__name__)

FEATURES = "features"

# A standard deviation this small relative to the mean is rounding error, so the feature is treated as constant.
_ROUNDING_NOISE = 1e-12


@dataclass(frozen=True)
class Problem:
    """Columns of a regression task. `features` are numeric, `categories` are strings, and `key` identifies a row."""

    features: tuple[str, ...]
    label: str
    prediction: str
    key: tuple[str, ...]
    categories: tuple[str, ...] = ()


def fit_linear(train_df: DataFrame, problem: Problem) -> PipelineModel:
    """Fit an ordinary least squares model with an intercept.

    Features are centred inside the pipeline. This does not affect predictions, but keeps the normal
    equations well conditioned when a feature has a large mean and low variance.
    """
    feature_stats = compute_summary_stats(train_df, problem.features)
    if not any(stats.count for stats in feature_stats.values()):
        return null_prediction_model(problem)
    centring_exprs = {
        f"_centred_{name}": _centring_sql(name, stats)
        for name, stats in feature_stats.items()
    }
    stages = [
        derived_columns(centring_exprs),
        VectorAssembler(inputCols=list(centring_exprs), outputCol=FEATURES),
    ]
    # The tolerance only matters for collinear features, where Spark falls back to an iterative solver.
    estimator = LinearRegression(
        labelCol=problem.label,
        predictionCol=problem.prediction,
        solver="normal",
        tol=1e-15,
        maxIter=1000,
    )
    return PipelineModel(
        [*stages, estimator.fit(PipelineModel(stages).transform(train_df))]
    )


def predict(model: PipelineModel, df: DataFrame, problem: Problem) -> DataFrame:
    """Add the prediction column to `df`, dropping the model's intermediate columns."""
    return model.transform(df).select(*df.columns, problem.prediction)


def error_metrics(scored_df: DataFrame, problem: Problem) -> dict[str, float | None]:
    """Compute MAE and RMSE over the labelled rows."""
    error = F.col(problem.label) - F.col(problem.prediction)
    metrics_df = scored_df.agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return metrics_df.collect()[0].asDict()


def derived_columns(expressions: dict[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns defined by SQL expressions."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def sql_double(value: float) -> str:
    return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"


def _centring_sql(name: str, stats: SummaryStats) -> str:
    has_variance = stats.varies and stats.stddev > abs(stats.mean) * _ROUNDING_NOISE
    return f"{name} - ({sql_double(stats.mean)})" if has_variance else sql_double(0)


def null_prediction_model(problem: Problem) -> PipelineModel:
    log.warning(
        "There are no examples to learn %s from; its predictions will be null",
        problem.label,
    )
    return PipelineModel(
        [derived_columns({problem.prediction: "CAST(NULL AS DOUBLE)"})]
    )
