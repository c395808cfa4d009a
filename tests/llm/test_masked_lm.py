import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldmarts.llm import masked_lm
from fieldmarts.llm.masked_lm import (
    END_OF_TOKEN,
    TrainingConfig,
    assign_random_keys,
    fit_masked_model,
    score_documents,
)
from fieldmarts.llm.token_hashes import token_hashes
from fieldmarts.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    with_conflicting_columns,
    collect_without_conflicts,
)

NETWORK = WindowNetwork(reach=2, embedding_size=8, hidden_size=16, classes=5)
TRAINING = TrainingConfig(rounds=2, min_shards=2, mask_rate=1.0, batch_size=64)


def generate_cyclic_text(rng, length=40):
    """Return words that cycle through a 20-word vocabulary from a random offset."""
    start = rng.randrange(20)
    return [f"w{(start + step) % 20}" for step in range(length)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    return make_dataframe(
        spark,
        make_document_rows(
            [
                *(" ".join(generate_cyclic_text(rng)) for _ in range(300)),
                "a b c d e f g g",
                None,
                "",
            ]
        ),
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_masked_model(docs, NETWORK, TRAINING)


@pytest.fixture
def weights():
    size = len(NETWORK.initial_weights(np.ones(1), np.random.default_rng(0)))
    return np.random.default_rng(1).normal(0, 0.5, size)


def compute_reference_log_probability(layers, ids, position):
    context_ids = [
        ids[i] if 0 <= i < len(ids) else NETWORK.edge
        for i in range(position - 2, position + 3)
        if i != position
    ]
    hidden = np.tanh(
        layers.hidden @ layers.embedding[context_ids].ravel() + layers.hidden_bias[:, 0]
    )
    class_id, member_id = divmod(ids[position], NETWORK.classes)
    class_scores = np.exp(layers.classes @ hidden + layers.class_bias[:, 0])
    member_scores = np.exp(
        layers.members[class_id] @ hidden + layers.member_bias[class_id, :, 0]
    )
    return math.log(
        class_scores[class_id]
        / class_scores.sum()
        * member_scores[member_id]
        / member_scores.sum()
    )


def test_masked_token_probabilities_sum_to_one_without_target_leakage(weights):
    ids = np.array([[3, 7, masked_id, 11] for masked_id in range(NETWORK.edge)])
    padded_ids, positions = NETWORK.lay_out(ids.ravel(), np.full(len(ids), 4))
    assert np.exp(
        NETWORK.log_probabilities(weights, padded_ids, positions[2::4])
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(weights):
    padded_ids, positions = NETWORK.lay_out(
        np.random.default_rng(2).integers(NETWORK.edge, size=60), np.array([1, 0, 59])
    )
    gradient = NETWORK.gradient(weights, padded_ids, positions)
    for index in range(0, len(weights), 7):
        perturbation = 1e-6 * (np.arange(len(weights)) == index)
        log_prob_minus, log_prob_plus = (
            NETWORK.log_probabilities(
                weights + sign * perturbation, padded_ids, positions
            ).mean()
            for sign in (-1, 1)
        )
        assert gradient[index] == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-6
        )


@pytest.mark.parametrize("shift", [-200, 200])
def test_probabilities_and_gradient_are_stable_for_extreme_logits(weights, shift):
    padded_ids, positions = NETWORK.lay_out(
        np.arange(NETWORK.edge), np.array([NETWORK.edge])
    )
    shifted_weights = weights.astype(np.float32)
    NETWORK.layers(shifted_weights).class_bias[:] += shift
    NETWORK.layers(shifted_weights).member_bias[3] += shift
    for method in (NETWORK.log_probabilities, NETWORK.gradient):
        assert method(shifted_weights, padded_ids, positions) == pytest.approx(
            method(weights, padded_ids, positions), abs=1e-3
        )


def test_training_matches_reference_adam_when_batches_lack_classes(weights):
    padded_ids, positions = NETWORK.lay_out(
        np.random.default_rng(2).integers(NETWORK.edge, size=90), np.array([90])
    )
    batches = np.split(positions, [3, 60, 62, 80])
    expected = weights
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(batches, start=1):
        gradient = NETWORK.gradient(expected, padded_ids, batch)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        expected = expected - 0.02 * math.sqrt(1 - 0.999**step) / (
            1 - 0.9**step
        ) * first_moment / (np.sqrt(second_moment) + 1e-6)
    assert NETWORK.train(weights, padded_ids, batches, 0.02) == pytest.approx(
        expected, abs=1e-10
    )


def test_training_matches_reference_adam_over_many_steps(weights):
    padded_ids, positions = NETWORK.lay_out(
        np.random.default_rng(2).integers(NETWORK.edge, size=6000), np.array([6000])
    )
    batches = np.split(positions, 1500)
    expected = weights
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(batches, start=1):
        gradient = NETWORK.gradient(expected, padded_ids, batch)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        expected = expected - 0.001 * math.sqrt(1 - 0.999**step) / (
            1 - 0.9**step
        ) * first_moment / (np.sqrt(second_moment) + 1e-6)
    assert NETWORK.train(weights, padded_ids, batches, 0.001) == pytest.approx(
        expected, abs=1e-10
    )


def test_large_imbalanced_batch_matches_per_example_results(weights):
    rng = np.random.default_rng(4)
    ids = rng.integers(np.where(rng.random(1300) < 0.5, NETWORK.classes, NETWORK.edge))
    padded_ids, positions = NETWORK.lay_out(ids, np.array([len(ids)]))
    expected_log_probs = [
        compute_reference_log_probability(NETWORK.layers(weights), ids, position)
        for position in range(len(ids))
    ]
    assert NETWORK.log_probabilities(weights, padded_ids, positions) == pytest.approx(
        expected_log_probs, abs=1e-10
    )
    per_example_gradients = [
        NETWORK.gradient(weights, padded_ids, position)
        for position in positions[:, None]
    ]
    assert NETWORK.gradient(weights, padded_ids, positions) == pytest.approx(
        np.mean(per_example_gradients, axis=0), abs=1e-10
    )


def test_training_reuses_buffers_after_first_step():
    network = WindowNetwork()
    rng = np.random.default_rng(3)
    peak_bytes = []
    weights = network.initial_weights(np.ones(1), rng)
    padded_ids, positions = network.lay_out(
        rng.integers(network.edge, size=6144), np.array([6144])
    )

    def iter_traced_batches():
        for batch in np.split(positions, 3):
            tracemalloc.start()
            try:
                yield batch
                peak_bytes.append(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

    network.train(weights, padded_ids, iter_traced_batches(), 0.02)
    assert max(peak_bytes[1:]) < weights.nbytes


def test_unseen_ordered_texts_score_higher_than_shuffled_texts(model):
    rng = random.Random(6)
    ordered = [generate_cyclic_text(rng, 33) for _ in range(20)]
    shuffled = [rng.sample(words, len(words)) for words in ordered]
    scores = (
        model.score(pa.array(map(" ".join, ordered + shuffled)))
        .field("log_likelihood")
        .to_numpy()
        / 33
    )
    assert scores[:20].min() > -0.5 and scores[20:].max() < -math.log(10)


def test_score_sums_all_tokens_using_counts_and_spelling_prior_for_rare_words(
    spark, model
):
    def get_bucket(word):
        return int(np.uint64(xxh64_intdigest(word.encode(), 42)).view(np.int64)) % 25

    def compute_in_bucket_log_prob(word):
        bucket_words = [
            tail_word for tail_word in "ef" if get_bucket(tail_word) == get_bucket(word)
        ]
        spelling_prob = math.exp(model.spelling[[*word.encode(), END_OF_TOKEN]].sum())
        prior = (
            (len(bucket_words) + 1)
            * spelling_prob
            / (spelling_prob + (1 - spelling_prob) / 25)
        )
        return math.log(
            (bucket_words.count(word) + prior) / (2 * len(bucket_words) + 1)
        )

    words = ["w3", "w4", "zé", "w6", "?!", "g", "e", "f", "e"]
    vocabulary = model.vocabulary.to_pylist()
    assert vocabulary[20:] == ["g", "a", "b", "c", "d"]
    ids = [
        vocabulary.index(word) if word in vocabulary else 25 + get_bucket(word)
        for word in words
    ]
    network_log_prob = sum(
        compute_reference_log_probability(NETWORK.layers(model.weights), ids, position)
        for position in range(9)
    )
    tail_log_prob = sum(
        compute_in_bucket_log_prob(word) for word in words if word not in vocabulary
    )
    scored_df = score_documents(
        make_dataframe(
            spark, make_document_rows(["w1 w2", "W3 w4\nZÉ w6?!g e f E", "w9"]) * 2
        ),
        model,
    )
    scores = [
        (row.n_tokens, row.log_likelihood)
        for row in scored_df.where("doc_id = 1").collect()
    ]
    assert (
        scores == [(9, pytest.approx(network_log_prob + tail_log_prob, rel=1e-4))] * 2
    )


def test_tail_word_scores_depend_on_frequency_and_context(spark):
    common_text = " ".join(f"w{i}" for i in range(25))
    texts = [*[common_text] * 200, *["stone garden", "river bridge"] * 90, "tones"]
    model = fit_masked_model(
        make_dataframe(spark, make_document_rows(texts)), NETWORK, TRAINING
    )
    eval_texts = [
        "stone garden",
        "tones garden",
        "etnos garden",
        "river bridge",
        "stone bridge",
        "river garden",
    ]
    scores = {
        row.text: row.log_likelihood
        for row in score_documents(
            make_dataframe(spark, make_document_rows(eval_texts)), model
        ).collect()
    }
    assert (
        scores["stone garden"] > scores["tones garden"] + 1 > scores["etnos garden"] + 2
    )
    assert (
        scores["stone garden"] + scores["river bridge"]
        > scores["stone bridge"] + scores["river garden"] + 1
    )
    assert sorted(row.uses for row in model.tail_counts.collect()) == [
        1,
        90,
        90,
        90,
        90,
    ]


def test_only_uncached_tail_words_require_join_and_scores_are_unchanged(
    spark, monkeypatch
):
    monkeypatch.setattr(masked_lm, "COUNTS_AT_HAND", 2)
    common_text = " ".join(f"w{i}" for i in range(25))
    docs = make_dataframe(
        spark,
        make_document_rows(
            [*[common_text] * 5, "stone river stone bridge river stone"]
        ),
    )
    model = fit_masked_model(docs, NETWORK, TRAINING)
    eval_text = "w1 stone river bridge stone bridge unseen"
    (uncached_words,) = model.score(pa.array([eval_text])).field("tail").to_pylist()
    assert [word["times"] for word in uncached_words] == [2, 1]
    score_with_cache, score_without_cache = (
        score_documents(
            make_dataframe(spark, make_document_rows([eval_text])), model_variant
        )
        .first()
        .log_likelihood
        for model_variant in (model, replace(model, at_hand=model.at_hand[:, :0]))
    )
    assert score_with_cache == pytest.approx(score_without_cache, rel=1e-12)


def test_every_position_is_a_training_target_by_default(spark):
    # Each word is the context of a single position, so its embedding is updated only if that position is trained.
    docs = make_dataframe(spark, make_document_rows(f"a{i} b{i}" for i in range(12)))
    config = TrainingConfig(rounds=1, min_shards=1, batch_size=1)
    initial_embeddings = NETWORK.layers(
        NETWORK.initial_weights(np.ones(1), np.random.default_rng(config.seed))
    ).embedding
    trained_embeddings = NETWORK.layers(
        fit_masked_model(docs, NETWORK, config).weights
    ).embedding
    # The output weights are initialized to zero, so the first step updates no embeddings.
    assert (trained_embeddings != initial_embeddings)[:24].any(axis=1).sum() == 23


def test_extra_training_rounds_do_not_rescan_input(spark):
    def count_reads(rounds):
        counter = spark.sparkContext.accumulator(0)
        text_udf = F.udf(
            lambda doc_id: counter.add(1) or f"w{doc_id} w{doc_id + 1}", "string"
        )
        docs = spark.range(20, numPartitions=1).select(
            F.col("id").alias("doc_id"), text_udf("id").alias("text")
        )
        fit_masked_model(docs, NETWORK, replace(TRAINING, rounds=rounds))
        return counter.value

    assert count_reads(3) == count_reads(1)


def test_task_aggregates_token_counts_in_bounded_memory(monkeypatch):
    def collect_token_counts():
        batches = [pa.record_batch({"text": [text]}) for text in ("a b a", "", "B c")]
        return [
            tuple(row.values())
            for batch in masked_lm._count_tokens(batches)
            for row in batch.to_pylist()
        ]

    assert collect_token_counts() == [("a", 2), ("b", 2), ("c", 1)]
    monkeypatch.setattr(masked_lm, "COUNTED_BYTES_AT_ONCE", 0)
    assert collect_token_counts() == [("a", 2), ("b", 1), ("b", 1), ("c", 1)]


def test_token_hashes_match_spark_xxhash64_across_lengths(spark):
    rng = random.Random(7)
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("abc\0", "zé語")
        for length in range(70)
    ]
    expected_df = spark.createDataFrame(pa.table({"token": tokens})).select(
        F.xxhash64("token")
    )
    assert token_hashes(pa.array(["skipped", *tokens])[1:]).tolist() == [
        row[0] for row in expected_df.collect()
    ]
    assert token_hashes(pa.array([], pa.string())).tolist() == []


def test_model_is_independent_of_partitioning(docs, model):
    refitted_model = fit_masked_model(
        with_conflicting_columns(docs.repartition(2, "text"), "shard"),
        NETWORK,
        TRAINING,
    )
    assert np.allclose(refitted_model.weights, model.weights, atol=1e-5)


def test_edge_case_rows_get_well_defined_scores(spark, model):
    scored_rows = collect_without_conflicts(
        score_documents(
            with_conflicting_columns(
                make_dataframe(spark, make_edge_case_rows()), "n_tokens"
            ),
            model,
        )
    )
    assert sorted(row["n_tokens"] for row in scored_rows) == [
        0,
        0,
        0,
        0,
        1,
        2,
        6,
        60,
        60,
        60,
        60,
        20_000,
    ]
    for row in scored_rows:
        if row["n_tokens"]:
            assert row["perplexity"] == pytest.approx(
                math.exp(-row["log_likelihood"] / row["n_tokens"])
            )
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


def test_duplicate_rows_get_distinct_random_keys_independent_of_partitioning(spark):
    rows = [
        *[{"doc_id": None, "text": "again and again"}] * 600,
        *make_document_rows(["again and again"] * 5),
        *make_edge_case_rows(),
    ]
    docs = make_dataframe(spark, rows)
    baseline, coalesced = (
        {row.lot: row.text for row in assign_random_keys(df, 1).collect()}
        for df in (docs, docs.coalesce(1))
    )
    assert baseline == coalesced
    assert sorted(map(str, baseline.values())) == sorted(
        str(row["text"]) for row in rows
    )
