import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from fieldmarts.ml import flow
from fieldmarts.ml.forest import ForestSize, fit_forest
from fieldmarts.ml.regression import error_metrics, predict
from fieldmarts.operators.sampling import group_folds


def test_batch_scored_cross_validation_matches_row_by_row_rmse(spark, monkeypatch):
    features = [
        f"sin(id * {step}) AS {name}" for step, name in enumerate(flow.FLOW.features, 1)
    ]
    daily_df = spark.range(200).selectExpr(
        "id", "STRING(id % 8) AS well_id", *features, "exp(sin(id)) AS daily_flow_tpd"
    )
    size, fold_rmses = ForestSize(2, 2), []
    for in_fold in group_folds(daily_df, "well_id", 2):
        model = fit_forest(daily_df.where(~in_fold), flow.FLOW, size)
        fold_rmses.append(
            error_metrics(
                predict(model, daily_df.where(in_fold), flow.FLOW), flow.FLOW
            )["rmse"]
        )
    monkeypatch.setattr(RandomForestRegressionModel, "transform", None)
    (forest_metrics,) = (
        flow.cross_validate(daily_df, [size], 2)
        .where("model = 'RandomForest'")
        .collect()
    )
    assert forest_metrics.mean_rmse == pytest.approx(sum(fold_rmses) / 2, rel=1e-12)
