"""Random forest regression trained on all rows, with imputation and encoding saved in the same pipeline."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.ml.binned_forest import Bins, Node, bin_edges, grow_trees
from fieldmarts.ml.cells import fixed_layout
from fieldmarts.ml.encoding import MAX_CATEGORIES, OneHot
from fieldmarts.ml.regression import (
    FEATURES,
    Problem,
    derived_columns,
    predict,
    sql_double,
    null_prediction_model,
)
from fieldmarts.ml.routing import Ensemble
from fieldmarts.operators.sampling import SEED, lot
from fieldmarts.operators.statistics import compute_distributions, compute_medians
from fieldmarts.session import create_small_dataframe
from fieldmarts.sources import files
from fieldmarts.sources.scratch import materialize, new_scratch_folder, scratch_scope

# Spark ML caches several hundred bytes per example. Larger datasets are read from storage on every pass instead.
MAX_CACHED_EXAMPLES = 500_000

_SAVED_NODE = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


@dataclass(frozen=True)
class ForestSize:
    """Forest hyperparameters: number of trees, maximum depth and bins per numeric feature.

    Each value of a categorical feature adds a column to every tree node's statistics, so a feature with more
    than `max_categories` values is rejected. Increase executor memory when raising that limit.
    """

    trees: int
    depth: int = 8
    bins: int = 64
    max_categories: int = MAX_CATEGORIES


def fit_forest(
    examples: DataFrame, problem: Problem, size: ForestSize
) -> PipelineModel:
    """Fit a pipeline of encoding stages and a random forest that considers every feature at every split.

    The model can score any row: missing numeric values are imputed with the exact training median, and unseen
    categories encode as all zeros. Training is deterministic regardless of input partitioning.

    Above `MAX_CACHED_EXAMPLES`, `binned_forest` trains the trees with the same hyperparameters, still on all examples.
    """
    estimator = RandomForestRegressor(
        labelCol=problem.label,
        predictionCol="_tree_mean",
        numTrees=size.trees,
        maxDepth=size.depth,
        maxBins=size.bins,
        featureSubsetStrategy="all",
        seed=SEED,
    )
    numeric_cols = [*problem.features, problem.label]
    input_df = examples.select(
        *problem.key,
        *problem.categories,
        *[examples[name].cast("double") for name in numeric_cols],
    )
    with _prepare_examples(input_df, problem) as (train_df, is_cached):
        distributions = compute_distributions(train_df, numeric_cols)
        label_buckets = distributions.pop(problem.label).buckets
        if not label_buckets:
            return null_prediction_model(problem)
        categories = [
            OneHot.learn(train_df, column, size.max_categories)
            for column in problem.categories
        ]
        encoding_stages = _encoding_stages(
            compute_medians(train_df, distributions), categories
        )
        encoded_df = PipelineModel(encoding_stages).transform(train_df)
        if is_cached:
            forest = estimator.fit(encoded_df)
        else:
            label_offset = max(label_buckets, key=lambda bucket: bucket.size).low
            forest = _fit_from_storage(
                estimator, encoded_df, problem, categories, label_offset
            )
    # Clamp predictions, since rounding error can push a mean of labels outside the label range.
    clamp_sql = f"least(greatest(_tree_mean, {sql_double(label_buckets[0].low)}), {sql_double(label_buckets[-1].high)})"
    return PipelineModel(
        [*encoding_stages, forest, derived_columns({problem.prediction: clamp_sql})]
    )


def predict_in_batches(
    model: PipelineModel, folder: str | None, df: DataFrame, problem: Problem
) -> DataFrame:
    """Score `df` in vectorized Arrow batches with the forest saved in `folder`, matching the output of `predict`.

    Spark ML only exposes its trees in saved models, so without a `folder` they are first written to a scratch folder.
    """
    if not any(
        isinstance(stage, RandomForestRegressionModel) for stage in model.stages
    ):
        return predict(model, df, problem)
    imputer, *_, assembler, forest, clamp_stage = model.stages
    ensemble = _load_trees(
        df.sparkSession, _forest_folder(df.sparkSession, forest, folder)
    )
    categories = [OneHot.of(model, column) for column in problem.categories]
    cardinalities = [len(encoder.tokens) for encoder in categories]

    @F.arrow_udf("double")
    def tree_mean(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        indicators = [
            mask
            for indices, n in zip(values, cardinalities)
            for mask in indices == np.arange(n)[:, None]
        ]
        return pa.array(ensemble.mean([*indicators, *values[len(cardinalities) :]]))

    input_cols = [
        *(encoder.slot() for encoder in categories),
        *assembler.getInputCols()[len(categories) :],
    ]
    scored_df = imputer.transform(df).withColumn(
        forest.getPredictionCol(), tree_mean(*input_cols)
    )
    return clamp_stage.transform(scored_df).select(*df.columns, problem.prediction)


def _forest_folder(
    spark: SparkSession, forest: RandomForestRegressionModel, model_folder: str | None
) -> str:
    if model_folder is None:
        folder = new_scratch_folder(spark)
        forest.save(folder)
        return folder
    stages_folder = files.join(model_folder, "stages")
    (stage_name,) = (
        name
        for name in files.list_names(spark, stages_folder)
        if name.endswith(forest.uid)
    )
    return files.join(stages_folder, stage_name)


def _load_trees(spark: SparkSession, folder: str) -> Ensemble:
    nodes_df = (
        spark.read.schema(_SAVED_NODE)
        .parquet(files.join(folder, "data"))
        .select("treeID", "nodeData.*")
    )
    rows = (
        nodes_df.select(
            "treeID", "id", "prediction", "leftChild", "rightChild", "split.*"
        )
        .toArrow()
        .to_pylist()
    )
    nodes = {(row["treeID"], row["id"]): row for row in rows}
    trees = []
    for tree_id in sorted({row["treeID"] for row in rows}):
        splits = {}
        leaves = {}
        queue = [(1, nodes[tree_id, 0])]
        for heap_index, node in queue:
            if node["leftChild"] < 0:
                leaves[heap_index] = node["prediction"]
            else:
                splits[heap_index] = (
                    node["featureIndex"],
                    node["leftCategoriesOrThreshold"][0],
                )
                queue += enumerate(
                    [
                        nodes[tree_id, node["leftChild"]],
                        nodes[tree_id, node["rightChild"]],
                    ],
                    2 * heap_index,
                )
        trees.append((splits, leaves))
    return Ensemble(trees)


@contextmanager
def _prepare_examples(
    examples: DataFrame, problem: Problem
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield the examples prepared for repeated passes, and whether they are small enough to cache.

    Larger datasets are materialized with a `_lot` sampling hash in place of their key, so identical rows are
    sampled together. Rows are counted after materializing to avoid computing a large dataset twice.
    """
    with scratch_scope(examples.sparkSession):
        row_hash = lot(F.struct(*examples.columns)).alias("_lot")
        materialized_df = materialize(
            examples.select(
                row_hash, *problem.categories, *problem.features, problem.label
            )
        )
        if materialized_df.count() > MAX_CACHED_EXAMPLES:
            yield materialized_df, False
        else:
            with fixed_layout(examples, problem.key) as cached_df:
                yield cached_df, True


def _fit_from_storage(
    estimator: RandomForestRegressor,
    encoded_df: DataFrame,
    problem: Problem,
    categories: list[OneHot],
    origin: float,
) -> RandomForestRegressionModel:
    """The estimator's forest. Labels are summed from `origin`, so that large and narrow ones keep their precision."""
    numeric_cols = [f"_{name}_filled" for name in problem.features]
    bins = Bins(
        [len(encoder.tokens) for encoder in categories],
        bin_edges(encoded_df, numeric_cols, estimator.getMaxBins()),
    )
    category_cols = [encoder.slot().alias(encoder.column) for encoder in categories]
    train_df = encoded_df.select(
        "_lot",
        (F.col(problem.label) - origin).alias(problem.label),
        *category_cols,
        *numeric_cols,
    )
    roots = grow_trees(train_df, bins, estimator.getNumTrees(), estimator.getMaxDepth())
    return _as_model(encoded_df.sparkSession, estimator, roots, bins, origin)


def _as_model(
    spark: SparkSession,
    estimator: RandomForestRegressor,
    roots: list[Node],
    bins: Bins,
    origin: float,
) -> RandomForestRegressionModel:
    """Write the trees in Spark ML's model format and load them back as a forest.

    Spark ML only accepts prebuilt trees as a saved model. Node impurity is NaN because sums of squares are not tracked.
    """

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        body = {"uid": estimator.uid, "paramMap": params, "defaultParamMap": {}}
        return json.dumps(
            {
                **header,
                **body,
                "numFeatures": sum(bins.categories) + len(bins.edges),
                **extra,
            }
        )

    def flatten_tree(root: Node) -> Iterator[tuple]:
        queue = [root]
        for node_id, node in enumerate(queue):
            mean = node.mean + origin
            node_stats = (
                node_id,
                mean,
                math.nan,
                [node.weight, node.weight * mean, math.nan],
                round(node.weight),
            )
            if node.children:
                feature, threshold = bins.threshold(node.slot)
                yield *node_stats, node.gain, len(queue), len(queue) + 1, (
                    feature,
                    [threshold],
                    -1,
                )
                queue.extend(node.children)
            else:
                yield *node_stats, -1.0, -1, -1, (-1, [], -1)

    folder = new_scratch_folder(spark)
    nodes = [
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in flatten_tree(root)
    ]
    trees = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for tree_id in range(len(roots))
    ]
    tables = {
        "data": (nodes, _SAVED_NODE),
        "treesMetadata": (trees, "treeID int, metadata string, weights double"),
    }
    for name, table in tables.items():
        create_small_dataframe(spark, *table).coalesce(1).write.parquet(
            files.join(folder, name)
        )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel", params, numTrees=len(roots)
    )
    files.create_text(
        spark, files.join(folder, "metadata", "part-00000"), forest_metadata
    )
    return RandomForestRegressionModel.load(folder)


def _encoding_stages(
    fill_values: dict[str, float | None], categories: list[OneHot]
) -> list[Transformer]:
    impute_exprs = {
        f"_{name}_filled": f"IF(abs({name}) < {sql_double(math.inf)}, {name}, {sql_double(fill_value or 0)})"
        for name, fill_value in fill_values.items()
    }
    return [
        derived_columns(
            impute_exprs | {encoder.words: encoder.words_sql for encoder in categories}
        ),
        *[encoder.vectorizer() for encoder in categories],
        VectorAssembler(
            inputCols=[*(encoder.vector for encoder in categories), *impute_exprs],
            outputCol=FEATURES,
        ),
    ]
