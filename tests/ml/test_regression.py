import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldmarts.ml.forest import ForestSize, fit_forest
from fieldmarts.ml.regression import Problem, error_metrics, fit_linear, predict
from tests.support import assert_rows_equal

PROBLEM = Problem(features=("a", "b", "c"), label="y", prediction="p", key=("id",))
SMALL_FOREST = ForestSize(trees=5, depth=4)


@pytest.fixture(scope="module")
def examples(spark):
    noise = {name: F.hash("id", F.lit(name)) / 2**31 for name in ("a", "b", "c", "e")}
    return (
        spark.range(400)
        .withColumns(noise)
        .withColumn("y", 50 + 3 * F.col("a") - F.col("b") + F.col("e"))
    )


def test_forest_is_independent_of_partitioning(examples):
    first_model, second_model = (
        fit_forest(df, PROBLEM, SMALL_FOREST)
        for df in (examples, examples.repartition(3, "a"))
    )
    assert_rows_equal(
        predict(first_model, examples, PROBLEM),
        predict(second_model, examples, PROBLEM),
    )


def test_missing_values_are_imputed_with_exact_training_median(spark):
    value = F.when(F.col("id") < 30_000, F.pow("id", 2))
    train_df = spark.range(31_000).withColumns(
        {"a": value, "b": value / 2, "c": F.lit(np.nan), "y": F.col("id") / 10}
    )
    test_df = spark.range(1).withColumns(
        {"a": F.lit(None).cast("double"), "b": F.lit(np.inf), "c": F.lit(np.nan)}
    )
    median = (14_999**2 + 15_000**2) / 2
    assert list(
        fit_forest(train_df, PROBLEM, SMALL_FOREST).transform(test_df).first().features
    ) == [median, median / 2, 0]


def test_all_duplicate_rows_contribute_to_fit(spark):
    parity = (F.col("id") % 2).cast("double")
    train_df = spark.range(200_000).withColumns(
        {**dict.fromkeys("abc", parity), "y": 10 * parity + F.col("id") % 5}
    )
    scored_df = predict(
        fit_forest(train_df, PROBLEM, SMALL_FOREST), train_df.where("id < 2"), PROBLEM
    )
    assert dict(scored_df.select("a", "p").collect()) == pytest.approx(
        {0.0: 2.0, 1.0: 12.0}, abs=0.01
    )


def test_constant_label_is_predicted_exactly(examples):
    train_df = examples.withColumn("y", F.lit(0.1))
    assert {
        row.p
        for row in predict(
            fit_forest(train_df, PROBLEM, SMALL_FOREST), train_df, PROBLEM
        ).collect()
    } == {0.1}


@pytest.mark.parametrize("count", [1, 2, 3])
def test_forest_predictions_stay_within_label_range_on_tiny_datasets(examples, count):
    train_df = examples.where(F.col("id") < count)
    scored_pdf = predict(
        fit_forest(train_df, PROBLEM, ForestSize(50, 3)), train_df, PROBLEM
    ).toPandas()
    assert scored_pdf.p.between(scored_pdf.y.min(), scored_pdf.y.max()).all()


DEGENERATE_CASES = {
    "constant": lambda df: df.withColumn("c", F.lit(47.3)),
    "all constant": lambda df: df.withColumns(dict.fromkeys("abc", F.lit(0.1))),
    "copy": lambda df: df.withColumn("c", F.col("a")),
    "sum": lambda df: df.withColumn("c", 0.1 * F.col("a") + 0.7 * F.col("b") + 1000),
    "large and narrow": lambda df: df.withColumn("a", 1e7 + F.col("a")),
    "constant label": lambda df: df.withColumn("y", F.lit(47.3)),
    "fewer rows than features": lambda df: df.where("id < 2"),
    "one row": lambda df: df.where("id < 1"),
}


@pytest.mark.parametrize("change", DEGENERATE_CASES.values(), ids=DEGENERATE_CASES)
def test_least_squares_handles_degenerate_input(examples, change):
    scored_pdf = predict(
        fit_linear(change(examples), PROBLEM), change(examples), PROBLEM
    ).toPandas()
    features = scored_pdf[list(PROBLEM.features)]
    design = (features - features.iloc[0]).assign(one=1).to_numpy()
    assert list(scored_pdf.p) == pytest.approx(
        design @ np.linalg.lstsq(design, scored_pdf.y, rcond=1e-9)[0], abs=1e-5
    )


def test_empty_training_set_yields_null_metrics(examples):
    for model in (
        fit_forest(examples.limit(0), PROBLEM, SMALL_FOREST),
        fit_linear(examples.limit(0), PROBLEM),
    ):
        assert error_metrics(predict(model, examples, PROBLEM), PROBLEM) == {
            "mae": None,
            "rmse": None,
        }
