"""Tests for the toxicity classifier chain. All offensive words and labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldmarts.llm import jobs
from fieldmarts.llm.logistic import RIDGE, SparseColumns, fit_logistic, sigmoid
from fieldmarts.llm.toxicity import classify_toxicity, fit_chain, fit_links
from fieldmarts.session import create_small_dataframe
from tests.llm.corpus import (
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    collect_without_conflicts,
)

CATEGORIES = ["insult", "threat", "abuse"]
STEMS = {"insult": "grobbl", "threat": "zarnak"}


def generate_labeled_comments(seed, count):
    """Yield (text, category flags) pairs. The abuse flag is set when both insult and threat are set."""
    rng = random.Random(seed)
    benign_words = generate_random_text("harmless", 200).split()
    for _ in range(count):
        flags = [rng.random() < 0.3 for _ in STEMS]
        toxic_words = [
            stem + generate_random_text(rng.random(), 1)[:3]
            for stem, flag in zip(STEMS.values(), flags)
            if flag
        ]
        yield " ".join(rng.sample(benign_words, 15) + toxic_words) + "!", [
            *flags,
            all(flags),
        ]


@pytest.fixture(scope="module")
def chain(spark):
    examples = list(generate_labeled_comments(1, 600))
    labels = [
        (n, insult, threat if n % 5 else None, abuse)
        for n, (_, (insult, threat, abuse)) in enumerate(examples)
    ]
    labels += [
        labels[0],
        (None, True, True, True),
        (777777, True, True, True),
        (9000, False, None, None),
    ]
    labels = create_small_dataframe(
        spark, labels, "doc_id long, insult boolean, threat boolean, abuse boolean"
    )
    docs_df = make_dataframe(
        spark,
        [*make_document_rows(text for text, _ in examples), *make_edge_case_rows()],
    )
    return fit_chain(
        with_conflicting_columns(docs_df, "labels", "insult"),
        with_conflicting_columns(labels, "text"),
        CATEGORIES,
    )


def test_classifies_unseen_inflections(chain):
    texts, labels = zip(*generate_labeled_comments(2, 200))
    predicted = np.array(chain.probabilities(pa.array(texts)).to_pylist()) > 0.5
    assert (predicted == np.array(labels)).mean(axis=0).min() > 0.98


def test_edge_case_rows_produce_no_false_positives(spark, chain):
    rows = [
        *make_edge_case_rows(),
        {"doc_id": 1, "text": generate_random_text("long", 20_000) + " GROBBLE."},
    ]
    predictions = collect_without_conflicts(
        classify_toxicity(
            with_conflicting_columns(make_dataframe(spark, rows), "abuse"), chain
        )
    )
    assert len(predictions) == len(rows)
    assert [
        (row["doc_id"], category)
        for row in predictions
        for category in CATEGORIES
        if row[category]
    ] == [(1, "insult")]


def test_classifier_with_few_labels_uses_upstream_predictions():
    row_ids = np.arange(1200)
    is_toxic = row_ids % 2 == 0
    features = SparseColumns.of_lists(
        pa.array([[i // 2 % 20] if i % 2 == 0 else [] for i in row_ids.tolist()]), 20
    )
    targets = np.column_stack([is_toxic, np.where(row_ids < 80, is_toxic, np.nan)])
    weights, _ = fit_links(features, targets, row_ids % 3, penalty=1.0)
    assert not weights[0, 20:22].any() and not weights[1, :20].any()
    assert weights[1, 20] > 4


def test_chained_predictions_are_out_of_fold():
    row_ids = np.arange(300)
    is_toxic = row_ids % 10 == 0
    features = SparseColumns.of_lists(
        pa.array([[i % 3] if i % 10 == 0 else [] for i in row_ids.tolist()]), 3
    )
    weights, oof_predictions = fit_links(
        features,
        np.column_stack([is_toxic, is_toxic]).astype(float),
        row_ids % 3,
        penalty=1.0,
    )
    assert weights[0, :3].min() > 3
    assert oof_predictions[is_toxic].max() < 0.1


def test_logistic_fit_satisfies_kkt_conditions():
    rng = np.random.default_rng(3)
    dense = np.column_stack(
        [rng.random((400, 6)) < 0.2, rng.normal(size=400), np.ones(400)]
    )
    target = rng.random(400) < sigmoid(dense @ [3, -2, 0, 0, 0, 0, 1, -1])
    features = SparseColumns.of_lists(
        pa.array([[]] * 400, pa.list_(pa.int32())), 0
    ).beside(dense)
    penalties = np.array([5.0] * 7 + [0.0])
    weights = fit_logistic(
        features, target, np.ones(400), penalties, max_sweeps=200, tolerance=1e-8
    )
    gradient = dense.T @ (sigmoid(dense @ weights) - target) + RIDGE * weights
    assert (
        0 < np.count_nonzero(weights) < 8
        and (np.abs(gradient) <= penalties + 1e-4).all()
    )
    assert gradient[weights != 0] == pytest.approx(
        -(penalties * np.sign(weights))[weights != 0], abs=1e-4
    )


def test_holdout_accuracy_precision_and_recall_on_sample_corpus(spark, ordinary):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, ordinary, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_chain(docs_df, labels_df.where(~is_held_out), ["quality", "toxic"])
    holdout_df = labels_df.where(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    predictions = (
        classify_toxicity(docs_df.join(holdout_df, "doc_id"), model)
        .select("toxic", "truth")
        .toPandas()
    )
    assert (predictions.toxic == predictions.truth).mean() > 0.9
    assert (
        predictions.truth[predictions.toxic].mean() > 0.9
        and predictions.toxic[predictions.truth].mean() > 0.5
    )
