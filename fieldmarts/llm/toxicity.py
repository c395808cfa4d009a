"""Toxicity classification with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each category has a sparse logistic regression model. Its inputs are binary word and stem features, plus the
predicted probabilities of the preceding categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.batches import Tokens, map_text_batches, vocabulary_indices
from fieldmarts.llm.columns import or_empty
from fieldmarts.llm.frames import training_sample, unique_column_name
from fieldmarts.llm.logistic import SparseColumns, fit_logistic, sigmoid
from fieldmarts.operators.sampling import SEED, lot
from fieldmarts.sources.scratch import materialize, scratch_scope

# Prefixes of these lengths serve as stems, so inflected forms of a word share features.
STEM_LENGTHS = (4, 5, 6)
# A model uses a feature only if it is associated with the label at about p < 0.001 on that model's training data.
MIN_CHI_SQUARE = 11.0

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. `weights` has one row per category: feature weights, category weights, then the intercept."""

    categories: tuple[str, ...]
    features: pa.Array
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return a list of category probabilities for each text."""
        present = present_features(Tokens.of_words(texts), self.features)
        text_indices = pc.list_parent_indices(present).to_numpy()
        feature_indices = present.values.to_numpy()
        probs = np.zeros((len(texts), len(self.categories)))
        for label_idx, weights in enumerate(self.weights):
            word_logits = np.bincount(
                text_indices, weights[feature_indices], minlength=len(texts)
            )
            probs[:, label_idx] = sigmoid(
                word_logits + probs @ weights[len(self.features) : -1] + weights[-1]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.categories), probs.ravel()
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_features: int = 20_000,
    num_folds: int = 3,
    penalty: float = 1.0,
    seed: int = SEED,
) -> ClassifierChain:
    """Fit one classifier per category, in order. `labels` has `doc_id` and a 0/1 or boolean column per category.

    The chain is trained on a random sample of at most `max_examples` labelled documents. Spark selects the top
    `max_features` features by chi-square score, and only their presence indicators are collected to the driver.

    A null label excludes the document from that category's training, and conflicting labels resolve to 1. Texts
    are deduplicated to prevent leakage between folds. Null texts are treated as empty, and null ids never match.
    A category without any labels gets a probability of 0.5.
    """
    if num_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds")

    def max_labels(columns: Sequence[Column]) -> Column:
        return F.array(*map(F.max, columns)).alias("labels")

    labelled = labels.groupBy("doc_id").agg(
        max_labels([F.col(name).cast("boolean").cast("double") for name in categories])
    )
    labelled = labelled.where(F.exists("labels", lambda label: label.isNotNull()))
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    with scratch_scope(docs.sparkSession):
        sample = training_sample(
            materialize(labelled), ["doc_id", "labels"], max_examples, seed
        )
        examples = docs.select("doc_id", or_empty("text").alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        examples = examples.groupBy("text").agg(
            max_labels([F.col("labels")[i] for i in range(len(categories))])
        )
        examples = materialize(examples.withColumn("lot", lot("text", seed)))
        examples = examples.withColumn("fold", F.pmod("lot", F.lit(num_folds)))
        features = _select_features(examples, len(categories), num_folds, max_features)
        feature_indices = map_text_batches(
            lambda texts: present_features(Tokens.of_words(texts), features),
            "array<int>",
        )
        table = materialize(
            examples.select("lot", "fold", "labels", feature_indices.alias("slots"))
        )
        table = table.orderBy("lot").limit(max_examples).toArrow()

    feature_matrix = SparseColumns.of_lists(
        table["slots"].combine_chunks(), len(features)
    )
    targets = (
        table["labels"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(categories))
    )
    weights, _ = fit_links(feature_matrix, targets, table["fold"].to_numpy(), penalty)
    is_used = weights[:, : len(features)].any(axis=0)
    return ClassifierChain(
        tuple(categories),
        features.filter(is_used),
        np.delete(weights, np.flatnonzero(~is_used), 1),
    )


def classify_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 1 / 3
) -> DataFrame:
    """For each category, add `<category>_probability` and a `<category>` flag set when it exceeds the threshold.

    The default threshold treats a false negative as twice as costly as a false positive.

    Each row is scored independently on its full text, without a shuffle, so duplicates are preserved and empty
    input gives empty output. A null or empty text is scored like any text with none of the model's features.

    Other columns pass through unchanged, unless an output column of the same name overwrites them.
    """
    temp_col = unique_column_name(docs, "_chances")
    output_cols = {}
    for i, category in enumerate(chain.categories):
        output_cols |= {
            category: F.col(temp_col)[i] > threshold,
            f"{category}_probability": F.col(temp_col)[i],
        }
    return (
        docs.withColumn(
            temp_col, map_text_batches(chain.probabilities, "array<double>")
        )
        .withColumns(output_cols)
        .drop(temp_col)
    )


def fit_links(
    feature_matrix: SparseColumns,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the chain's classifiers and return their weights and out-of-fold probabilities. Missing targets are NaN.

    Later classifiers would give too much weight to the in-sample predictions of earlier ones, so they are
    trained on out-of-fold predictions instead.
    """
    num_labels = targets.shape[1]
    weights = np.zeros((num_labels, feature_matrix.width + num_labels + 1))
    oof_probs = np.zeros(targets.shape)
    for label_idx, target in enumerate(targets.T):
        inputs = feature_matrix.beside(
            np.column_stack([oof_probs, np.ones(len(target))])
        )
        is_labelled = ~np.isnan(target)
        weights[label_idx] = _fit_link(
            feature_matrix, inputs, target, is_labelled, penalty
        )
        for fold in np.unique(fold_ids) if label_idx + 1 < num_labels else ():
            held_out = fold_ids == fold
            fold_weights = _fit_link(
                feature_matrix, inputs, target, is_labelled & ~held_out, penalty
            )
            oof_probs[held_out, label_idx] = sigmoid(inputs.times(fold_weights))[
                held_out
            ]
    return weights, oof_probs[:, :-1]


def present_features(tokens: Tokens, features: pa.Array) -> pa.ListArray:
    """Return the sorted indices of the features present in each text."""
    keys = []
    text_indices = tokens.owners
    width = max(len(features), 1)
    forms = _tokens_and_stems(tokens.distinct)
    for feature_indices in vocabulary_indices(
        pa.concat_arrays(forms), features
    ).reshape(len(forms), -1):
        matches = np.flatnonzero((feature_indices >= 0).take(tokens.codes))
        keys.append(
            text_indices[matches] * width + feature_indices[tokens.codes[matches]]
        )
    keys = np.sort(np.concatenate(keys))
    text_indices, feature_indices = np.divmod(
        keys[np.diff(keys, prepend=-1) > 0], width
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(tokens.bounds))),
        feature_indices.astype(np.int32),
    )


def _tokens_and_stems(tokens: pa.Array) -> list[pa.Array]:
    """Return the tokens and their hyphen-suffixed stems. Tokens shorter than the stem length are left unchanged."""
    lengths = pc.utf8_length(tokens)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens, 0, length), "-", ""
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, tokens)

    return [tokens, *map(extract_stems, STEM_LENGTHS)]


def _all_features(texts: pa.Array) -> pa.Array:
    tokens = Tokens.of_words(texts)
    features = pa.concat_arrays(_tokens_and_stems(tokens.distinct)).unique()
    present = present_features(tokens, features)
    return pa.ListArray.from_arrays(present.offsets, features.take(present.values))


def _chi_square(
    positive_freq: Counts, doc_freq: Counts, positives: float, total: float
) -> Counts:
    """Compute chi-square for a feature present in `doc_freq` examples, of which `positive_freq` are positive."""
    deviation = positive_freq * total - doc_freq * positives
    return (
        total
        * deviation
        * deviation
        / (doc_freq * (total - doc_freq) * positives * (total - positives) + 1e-9)
    )


def _select_features(
    examples: DataFrame, num_labels: int, num_folds: int, limit: int
) -> pa.Array:
    """Select features significant for any label, on all data or with one fold held out, by descending chi-square."""
    count_exprs = [
        F.count_if(
            (F.col("fold") == fold) & (F.col("labels")[label_idx] >= min_label)
        ).alias(f"{kind}_{label_idx}_{fold}")
        for kind, min_label in (("known", 0), ("positive", 1))
        for label_idx in range(num_labels)
        for fold in range(num_folds)
    ]
    totals = examples.agg(*count_exprs).first()

    def score_features(label_idx: int, held_out_fold: int | None) -> Column:
        count_cols = [
            [
                f"{kind}_{label_idx}_{fold}"
                for fold in range(num_folds)
                if fold != held_out_fold
            ]
            for kind in ("positive", "known")
        ]
        feature_counts = [sum(map(F.col, names)) for names in count_cols]
        return _chi_square(
            *feature_counts,
            *[float(sum(totals[name] for name in names)) for names in count_cols],
        )

    max_score = F.greatest(
        *[
            score_features(i, fold)
            for i in range(num_labels)
            for fold in (None, *range(num_folds))
        ]
    )
    exploded = examples.select(
        "fold",
        "labels",
        F.explode(map_text_batches(_all_features, "array<string>")).alias("feature"),
    )
    scored = (
        exploded.groupBy("feature")
        .agg(*count_exprs)
        .select("feature", max_score.alias("strength"))
    )
    selected = (
        scored.where(F.col("strength") >= MIN_CHI_SQUARE)
        .orderBy(F.desc("strength"), "feature")
        .limit(limit)
    )
    return pa.array([row.feature for row in selected.collect()], pa.string())


def _fit_link(
    feature_matrix: SparseColumns,
    inputs: SparseColumns,
    target: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit one classifier. Larger absolute log-count ratios get smaller penalties (after Wang and Manning, 2012)."""
    sample_weights = train_mask.astype(float)
    positive = (train_mask & (target == 1)).astype(float)
    positive_freq = feature_matrix.sums(positive)
    doc_freq = feature_matrix.sums(sample_weights)
    is_significant = (
        _chi_square(positive_freq, doc_freq, positive.sum(), sample_weights.sum())
        >= MIN_CHI_SQUARE
    )
    prior = (positive.sum() + 1) / (sample_weights.sum() + 2)
    log_ratios = np.log(
        (positive_freq / prior + 2) / ((doc_freq - positive_freq) / (1 - prior) + 2)
    )
    penalties = np.full(inputs.width, penalty)
    penalties[: feature_matrix.width] = np.inf
    penalties[np.flatnonzero(is_significant)] = penalty / np.abs(
        log_ratios[is_significant]
    )
    penalties[-1] = 0.0
    return fit_logistic(inputs, positive, sample_weights, penalties)
