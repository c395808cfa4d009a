import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from fieldmarts import jobs
from fieldmarts.ml import routing
from fieldmarts.ml.failure import BACKTEST_CUTOFF, backtest_risk
from fieldmarts.ml.forest import ForestSize, fit_forest, predict_in_batches
from fieldmarts.ml.regression import Problem, predict
from fieldmarts.plans.pumps.failures import read_pump_tables


@pytest.fixture
def no_row_by_row_scoring(monkeypatch):
    monkeypatch.setattr(RandomForestRegressionModel, "transform", None)


@pytest.mark.parametrize("count", [0, 1, 64, 333])
def test_batch_routing_matches_row_by_row_traversal(monkeypatch, count):
    monkeypatch.setattr(routing, "BITS_AT_ONCE", 100_000)
    rng = np.random.default_rng(3)
    features = rng.choice([*range(9), np.nan, np.inf, -np.inf], (3, count))

    def build_random_tree(depth):
        splits, leaves, queue = {}, {}, [1]
        for node in queue:
            if node < 2 ** depth and (node < 4 or rng.random() < 0.9):
                splits[node] = int(rng.integers(3)), float(rng.integers(9))
                queue += [2 * node, 2 * node + 1]
            else:
                leaves[node] = rng.normal()
        return splits, leaves

    def predict_row(row, splits, leaves):
        node = 1
        while node in splits:
            node = 2 * node + int(row[splits[node][0]] > splits[node][1])
        return leaves[node]

    trees = [build_random_tree(depth) for depth in (0, 1, 5, 11)]
    expected = [
        np.mean([predict_row(row, *tree) for tree in trees]) for row in features.T
    ]
    assert list(routing.Ensemble(trees).mean(features)) == pytest.approx(
        expected, abs=1e-14
    )


def test_batch_predictions_match_model_with_missing_values_and_unseen_categories(
    spark, tmp_path
):
    problem = Problem(
        features=("a", "b"),
        categories=("kind",),
        label="y",
        prediction="p",
        key=("id",),
    )
    df = spark.range(900).selectExpr(
        "id",
        "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN DOUBLE('NaN') WHEN 2 THEN DOUBLE('inf') ELSE sin(id) END AS a",
        "INT(id % 11) AS b",
        "IF(id < 800, nullif(STRING(id % 3), '0'), 'unseen') AS kind",
        "sin(id) + id % 11 / 5 + id % 3 AS y",
    )
    model = fit_forest(df.where("id < 800"), problem, ForestSize(7, 6))
    model_path = str(tmp_path / "model")
    model.save(model_path)
    actual_df = predict_in_batches(model, model_path, df, problem)
    expected_df = predict(model, df, problem)
    assert actual_df.dtypes == expected_df.dtypes
    assert dict(actual_df.select("id", "p").collect()) == dict(
        expected_df.select("id", "p").collect()
    )


def test_failure_mart_uses_batch_scoring(spark, tiny, no_row_by_row_scoring):
    assert (
        jobs.mart_failure_predictions(spark, tiny, size=ForestSize(2, 2))
        .where("risk_score > 0")
        .count()
    )


def test_streaming_job_uses_batch_scoring(spark, tiny, tmp_path, no_row_by_row_scoring):
    mart_df = jobs.mart_failure_predictions(spark, tiny, tmp_path, ForestSize(2, 2))
    scored_df = jobs.stream_risk_scoring(spark, tiny, tmp_path).where("is_scored")
    assert dict(scored_df.select("id", "risk_score").collect()) == dict(
        mart_df.select("id", "risk_score").collect()
    )


def test_backtest_uses_batch_scoring(spark, tiny, no_row_by_row_scoring):
    scored_df = backtest_risk(
        *read_pump_tables(spark, tiny), BACKTEST_CUTOFF, ForestSize(2, 2)
    )
    assert (
        scored_df.where("risk_score BETWEEN 0 AND 1").count() == scored_df.count() > 0
    )
