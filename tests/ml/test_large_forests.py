import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from fieldmarts.ml import binned_forest, forest
from fieldmarts.ml.binned_forest import Bins, bin_edges, bootstrap_counts, grow_trees
from fieldmarts.ml.forest import ForestSize, fit_forest
from fieldmarts.ml.regression import Problem, predict
from tests.support import assert_rows_equal


def test_large_dataset_fits_without_caching_and_model_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "MAX_CACHED_EXAMPLES", 100)
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    problem = Problem(
        features=("a", "b"),
        categories=("kind",),
        label="y",
        prediction="p",
        key=("id",),
    )
    df = spark.range(3000).selectExpr(
        "id",
        "1e7 + id % 7 AS a",
        "DOUBLE(NULL) AS b",
        "IF(id % 3 > 0, STRING(id % 3), NULL) AS kind",
    )
    df = df.withColumn(
        "y", F.expr("IF(a > 1e7 + 4, 5D, 1D) + IF(kind IS NULL, 0.1D, 0D)")
    )
    fit_forest(df, problem, ForestSize(3, 4)).save(str(tmp_path / "model"))
    scored_df = predict(PipelineModel.load(str(tmp_path / "model")), df, problem)
    assert_rows_equal(scored_df.select("id", "p"), df.select("id", "y"))


def test_large_dataset_is_evaluated_only_once(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_CACHED_EXAMPLES", 100)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: call_count.add(1) is None, "boolean")
    df = (
        spark.range(200, numPartitions=1)
        .where(counting_udf("id"))
        .selectExpr("id", "id % 7 AS a", "id % 2 AS y")
    )
    fit_forest(
        df,
        Problem(features=("a",), label="y", prediction="p", key=("id",)),
        ForestSize(1, 1),
    )
    assert call_count.value == 200


def test_every_split_is_optimal_for_bootstrap_sample(spark):
    rng = np.random.default_rng(1)
    row_hashes = rng.integers(-(2**63), 2**63 - 1, 600)
    features = rng.integers(8, size=(2, 600)).astype(float)
    labels = features[0] * features[1] + rng.normal(size=600)
    df = spark.createDataFrame(
        pa.table({"lot": row_hashes, "y": labels, "a": features[0], "b": features[1]})
    )
    bins = Bins([], [np.arange(7) + 0.5] * 2)

    def assert_optimal_splits(node, indices, depth):
        assert (node.weight, node.mean) == pytest.approx(
            (len(indices), labels[indices].mean())
        )
        splits = [
            column[indices] <= value
            for column in features
            for value in np.unique(column[indices])[:-1]
        ]
        impurities = [
            sum(labels[indices[mask]].var() * mask.mean() for mask in (split, ~split))
            for split in splits
        ]
        assert bool(node.children) == bool(depth and splits)
        if node.children:
            assert node.gain == pytest.approx(labels[indices].var() - min(impurities))
            feature, threshold = bins.threshold(node.slot)
            is_left = features[feature, indices] <= threshold
            for child, mask in zip(node.children, (is_left, ~is_left)):
                assert_optimal_splits(child, indices[mask], depth - 1)

    for tree_index, root in enumerate(grow_trees(df, bins, trees=2, depth=6)):
        assert_optimal_splits(
            root, np.repeat(np.arange(600), bootstrap_counts(row_hashes, tree_index)), 6
        )


def test_bins_are_equal_frequency_or_one_per_distinct_value(spark):
    df = spark.range(1000).selectExpr(
        "IF(id < 999, id, 1e300) AS many", "DOUBLE(least(id, 2)) AS few"
    )
    assert bin_edges(df, ["many", "few"], 4) == [[249.5, 499.5, 749.5], [0.5, 1.5]]


def test_trees_draw_independent_poisson_counts():
    row_hashes = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 200_000)
    counts = np.array(
        [bootstrap_counts(row_hashes, tree_index) for tree_index in range(20)]
    )
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(counts) == pytest.approx(np.eye(20), abs=0.02)


def test_blocks_respect_size_limit_and_contain_each_row_once(monkeypatch):
    monkeypatch.setattr(binned_forest, "ROWS_AT_ONCE", 10)
    monkeypatch.setattr(binned_forest, "ROWS_PER_BLOCK", 30)
    batches = pa.table(dict.fromkeys("abc", np.arange(303))).to_batches(5)
    blocks = [
        np.concatenate([codes[0] for *_, codes in block])
        for block in binned_forest._blocks(batches)
    ]
    assert max(map(len, blocks)) == 30 and list(np.concatenate(blocks)) == list(
        range(303)
    )


def test_levels_below_root_aggregate_at_most_half_of_rows(spark, monkeypatch):
    node_ids_by_level = []
    original_route = binned_forest.Route

    def spy_on_route(node_ids, splits):
        node_ids_by_level.append(node_ids)
        return original_route(node_ids, splits)

    monkeypatch.setattr(binned_forest, "Route", spy_on_route)
    df = spark.range(4000).selectExpr(
        "xxhash64(id) AS lot", "pow(id % 16, 2) AS y", "DOUBLE(id % 16) AS a"
    )
    (root,) = grow_trees(df, Bins([], [np.arange(15) + 0.5]), trees=1, depth=3)

    def get_node(node_id):
        return root if node_id == 1 else get_node(node_id // 2).children[node_id % 2]

    assert [len(node_ids) for node_ids in node_ids_by_level] == [1, 1, 2]
    assert all(
        sum(get_node(node_id).weight for node_id in node_ids) <= root.weight / 2
        for node_ids in node_ids_by_level[1:]
    )


def test_extreme_label_does_not_corrupt_sibling_means(spark):
    df = spark.range(2000).selectExpr(
        "xxhash64(id) AS lot",
        "IF(id < 20, 1e30, 1 + id % 2) AS y",
        "DOUBLE(id >= 20) AS a",
        "DOUBLE(id % 2) AS b",
    )
    (root,) = grow_trees(df, Bins([], [[0.5], [0.5]]), trees=1, depth=2)
    assert [leaf.mean for leaf in root.children[1].children] == [1, 2]
