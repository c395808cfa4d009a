"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked language model scoring", 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fieldmarts.llm.batches import (
    Tokens,
    map_text_batches,
    vocabulary_indices,
    iter_slices,
    text_bytes,
)
from fieldmarts.llm.columns import or_empty
from fieldmarts.llm.frames import (
    join_document_results,
    document_key,
    lookup,
    with_group_index,
)
from fieldmarts.llm.shipping import ship_package
from fieldmarts.llm.token_hashes import token_hashes
from fieldmarts.llm.window_network import WindowNetwork
from fieldmarts.operators.sampling import SEED, lot
from fieldmarts.session import run_in_parallel
from fieldmarts.sources.scratch import materialize, scratch_scope

END_OF_TOKEN = 256
WEIGHTS_PER_ROW = 32
COUNTS_AT_HAND = 262_144
COUNTED_BYTES_AT_ONCE = 8 << 20
SCORE_TYPE = "n_tokens long, log_likelihood double, tail array<struct<word long, times int, prior float>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one epoch of training by iterative parameter mixing (McDonald, Hall and Mann, 2010).

    Each document is randomly assigned to one round, and within it to a shard of about `tokens_per_shard` tokens.
    Each shard trains the current weights to predict all of its tokens, and the averaged weights initialise the
    next round. A context window excludes its target token, so a `mask_rate` below 1 only subsamples the examples.
    """

    rounds: int = 4
    tokens_per_shard: int = 2_000_000
    min_shards: int = 4
    mask_rate: float = 1.0
    batch_size: int = 2048
    learning_rate: float = 0.02
    seed: int = SEED


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A language model covering all corpus tokens. `vocabulary` holds the most frequent, indexed by network id.

    The remaining tokens form the tail. Each is hashed to a bucket, which has its own id as context and as target,
    and its probability within the bucket is based on its count (Witten and Bell, "The zero-frequency problem", 1991):

        P(token | bucket) = (uses + novelty * P(spelling | bucket)) / (bucket_uses + novelty)

    A bucket's `novelty` is its distinct token count plus one. `tail_counts` has one row (word, uses) per tail token,
    keyed by hash. It grows with the corpus, so it stays a DataFrame and is None in the model sent to tasks.
    Tasks use `at_hand`, a cache of its most frequent rows as [sorted hashes, counts], to avoid most join lookups.
    """

    network: WindowNetwork
    vocabulary: pa.Array
    spelling: np.ndarray
    weights: np.ndarray
    bucket_uses: np.ndarray
    novelty: np.ndarray
    tail_counts: DataFrame | None = None
    at_hand: np.ndarray = field(default_factory=lambda: np.empty((2, 0), np.int64))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Pack each text's token ids into one binary value to avoid per-token overhead in Spark."""
        tokens = Tokens.of_words(texts)
        ids = (
            self._identify(tokens.distinct)[0]
            .astype(self.network.id_type)
            .take(tokens.codes)
        )
        offsets = (tokens.bounds * ids.itemsize).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a `SCORE_TYPE` per text. The caller must add times * log(uses + exp(prior)) for each `tail` word."""
        tokens = Tokens.of_words(texts)
        ids, hashes = self._identify(tokens.distinct)
        buckets = hashes % self.network.hashed_ids
        is_tail = ids >= self.network.common_ids
        log_priors = (
            np.log(self.novelty).take(buckets) + self._spell(tokens.distinct)
        ).astype(np.float32)
        cached_counts = self._uses_at_hand(hashes)
        in_bucket_probs = np.where(
            cached_counts > 0, cached_counts + np.exp(log_priors, dtype=np.float64), 1.0
        )
        in_bucket_probs /= (self.bucket_uses + self.novelty).take(buckets)
        scores = np.where(is_tail, np.log(in_bucket_probs), 0.0).take(tokens.codes)
        sequence, positions = self.network.lay_out(
            ids.take(tokens.codes), tokens.lengths
        )
        scores += self.network.log_probabilities(self.weights, sequence, positions)
        text_indices = tokens.owners
        totals = np.bincount(text_indices, scores, minlength=len(texts)).astype(
            np.float64
        )

        pairs = (text_indices << 32 | tokens.codes)[
            (is_tail & (cached_counts == 0)).take(tokens.codes)
        ]
        pairs, occurrences = np.unique(pairs, return_counts=True)
        text_indices, codes = np.divmod(pairs, 1 << 32)
        fields = [
            hashes.take(codes),
            occurrences.astype(np.int32),
            log_priors.take(codes),
        ]
        words = pa.StructArray.from_arrays(fields, ["word", "times", "prior"])
        tail = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), words
        )
        return pa.StructArray.from_arrays(
            [tokens.lengths, totals, tail], ["n_tokens", "log_likelihood", "tail"]
        )

    def _identify(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's network id and hash."""
        hashes = token_hashes(tokens)
        vocab_ids = vocabulary_indices(tokens, self.vocabulary)
        ids = np.where(
            vocab_ids >= 0,
            vocab_ids,
            self.network.common_ids + hashes % self.network.hashed_ids,
        )
        return ids.astype(np.int32), hashes

    def _uses_at_hand(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cached count, or 0 if it must be looked up in `tail_counts`."""
        (words, counts), result = self.at_hand, np.zeros(len(hashes), np.int64)
        if len(words):
            order = np.argsort(hashes)
            positions = words.searchsorted(sorted_hashes := hashes.take(order))
            result[order] = counts.take(positions, mode="clip") * (
                words.take(positions, mode="clip") == sorted_hashes
            )
        return result

    def _spell(self, tokens: pa.Array) -> np.ndarray:
        """Return byte-level log P(spelling | bucket), assuming other spellings are spread evenly across buckets."""
        data, offsets = text_bytes(tokens)
        log_probs = (
            np.add.reduceat(self.spelling.take(data), offsets[:-1])
            + self.spelling[END_OF_TOKEN]
        )
        probs = np.exp(log_probs)
        return log_probs - np.log(probs + (1 - probs) / self.network.hashed_ids)


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    config: TrainingConfig = TrainingConfig(),
) -> MaskedLanguageModel:
    """Count the tokens of all documents, then train the network on all documents.

    Spark sums the counts and averages the weights. The full token counts stay in a materialized table; only the
    most frequent tokens, per-bucket and per-byte sums, and one weight vector per round are collected. The model is
    independent of file layout and partitioning. Null and empty texts contribute nothing, and duplicate rows are each
    counted. If the corpus has no tokens, all ids are equally likely.
    """
    ship_package()
    spark = docs.sparkSession
    counts = docs.select(or_empty("text")).mapInArrow(
        _count_tokens, "token string, uses long"
    )
    counts = materialize(counts.groupBy("token").agg(F.sum("uses").alias("uses")))
    bytes_df = (
        counts.select("token")
        .mapInArrow(_count_bytes, "byte long, uses long")
        .groupBy("byte")
        .sum("uses")
    )
    top_tokens, byte_counts = run_in_parallel(
        spark,
        lambda: _top_tokens(counts, network.common_ids, "token").collect(),
        lambda: dict(bytes_df.collect()),
    )
    tail_counts = _tail_tokens(counts, top_tokens)
    id_counts = np.zeros(network.edge, np.int64)
    novelty = np.ones(network.hashed_ids, np.int64)
    id_counts[: len(top_tokens)] = [row.uses for row in top_tokens]
    buckets = tail_counts.groupBy(F.pmod("word", F.lit(network.hashed_ids))).agg(
        F.sum("uses"), F.count("*")
    )
    for bucket, bucket_total, distinct_count in buckets.collect():
        id_counts[network.common_ids + bucket] = bucket_total
        novelty[bucket] += distinct_count
    total_tokens = id_counts.sum()
    smoothed_byte_counts = np.array(
        [byte_counts.get(byte, 0) + 1 for byte in range(END_OF_TOKEN + 1)]
    )
    model = MaskedLanguageModel(
        network,
        vocabulary=pa.array([row.token for row in top_tokens], pa.string()),
        spelling=np.log(smoothed_byte_counts / smoothed_byte_counts.sum()),
        weights=network.initial_weights(id_counts, np.random.default_rng(config.seed)),
        bucket_uses=id_counts[network.common_ids :],
        novelty=novelty,
    )
    num_shards = max(
        config.min_shards,
        math.ceil(total_tokens / config.rounds / config.tokens_per_shard),
    )
    with scratch_scope(spark):
        encoded = assign_random_keys(docs, config.seed).select(
            "lot", map_text_batches(model.encode, "binary").alias("ids")
        )
        sharded = materialize(encoded).withColumn(
            "shard", F.pmod("lot", F.lit(num_shards * config.rounds))
        )
        for round_index in range(config.rounds):
            model = _train_round(
                model,
                sharded.where(F.col("shard") % config.rounds == round_index),
                config,
            )
    cache = _top_tokens(tail_counts, COUNTS_AT_HAND, "word").toArrow().sort_by("word")
    return replace(
        model,
        tail_counts=tail_counts,
        at_hand=np.stack([column.to_numpy() for column in cache.columns]),
    )


def assign_random_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row's `text` with a random key, `lot`. Duplicate rows are numbered to spread them across shards."""
    keyed = docs.select("text", lot(F.struct("doc_id", "text"), seed).alias("lot"))
    duplicate_keys = (
        keyed.groupBy("lot").agg(F.count("*").alias("uses")).where("uses > 1")
    )
    duplicate_keys = materialize(duplicate_keys.withColumn("is_repeated", F.lit(True)))
    if duplicate_keys.isEmpty():
        return keyed
    flagged = lookup(keyed, "lot", duplicate_keys, "is_repeated")
    salted = with_group_index(flagged.where("is_repeated"), ["lot"]).select(
        "text", lot(F.struct("lot", "number"), seed)
    )
    return flagged.where("is_repeated IS NULL").select(keyed.columns).union(salted)


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` and `perplexity`. Counts for uncached rare words are looked up with a join.

    Tokens are lower-cased words and runs of punctuation. `log_likelihood` sums log P(token | left and right context)
    over every token in the text, and `perplexity` is exp(-log_likelihood / n_tokens): unusually high for
    gibberish and unusually low for repetitive text. Null and empty texts have no tokens, a log-likelihood of 0 and
    a null perplexity. Duplicate rows are preserved, and empty input returns no rows.

    Input columns are preserved, except that added columns overwrite those with the same name.
    """
    score = map_text_batches(replace(model, tail_counts=None).score, SCORE_TYPE)
    scored = docs.select(document_key().alias("document"), score.alias("score"))
    scored = materialize(
        scored.select(
            "document", F.monotonically_increasing_id().alias("row"), "score.*"
        )
    )
    tail_words = lookup(
        scored.select("row", F.inline("tail")), "word", model.tail_counts, "uses"
    )
    log_weight = F.coalesce(F.log(F.col("uses") + F.exp("prior")), "prior")
    tail_scores = tail_words.groupBy("row").agg(
        F.sum(F.col("times") * log_weight).alias("of_tail")
    )
    log_likelihood = F.col("log_likelihood") + F.zeroifnull("of_tail")
    totals = scored.join(tail_scores, "row", "left").groupBy("document")
    totals = totals.agg(
        F.min("n_tokens").alias("n_tokens"),
        F.min(log_likelihood).alias("log_likelihood"),
    )
    joined, result_col = join_document_results(docs, document_key(), totals)
    joined = joined.withColumns(
        {c: F.col(result_col)[c] for c in ("n_tokens", "log_likelihood")}
    ).drop(result_col)
    return joined.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts. Pre-aggregating slices here is cheaper than passing all their rows to Spark."""

    def merge_counts(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        tokens, counts = pa.concat_batches(parts).columns
        encoded = tokens.dictionary_encode()
        sums = np.bincount(encoded.indices.to_numpy(), counts.to_numpy())
        return pa.record_batch(
            {"token": encoded.dictionary, "uses": sums.astype(np.int64)}
        )

    buffer = []
    for batch in batches:
        for tokens in map(Tokens.of_words, iter_slices(batch[0])):
            buffer.append(
                pa.record_batch(
                    {"token": tokens.distinct, "uses": np.bincount(tokens.codes)}
                )
            )
            if sum(part.nbytes for part in buffer) >= COUNTED_BYTES_AT_ONCE:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def _top_tokens(counts: DataFrame, size: int, tie_breaker: str) -> DataFrame:
    """Return the `size` most frequent tokens.

    Pre-filtering with a histogram of the counts' bit lengths avoids having every task send its own top rows.
    """
    bit_length = F.length(F.bin("uses"))
    min_bit_length, num_candidates = 0, 0
    for min_bit_length, num_tokens in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        num_candidates += num_tokens
        if num_candidates >= size:
            break
    return (
        counts.where(bit_length >= min_bit_length)
        .orderBy(F.desc("uses"), tie_breaker)
        .limit(size)
    )


def _tail_tokens(counts: DataFrame, top_tokens: list[Row]) -> DataFrame:
    """Return one row (word, uses) for each token ranked below `top_tokens`."""
    if top_tokens:
        last, uses = top_tokens[-1], F.col("uses")
        counts = counts.where(
            (uses < last.uses) | ((uses == last.uses) & (F.col("token") > last.token))
        )
    return counts.select(F.xxhash64("token").alias("word"), "uses")


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.append(
            np.bincount(text_bytes(batch[0])[0], minlength=END_OF_TOKEN), len(batch)
        )
        yield pa.record_batch({"byte": np.arange(END_OF_TOKEN + 1), "uses": counts})


def _train_round(
    model: MaskedLanguageModel, sharded: DataFrame, config: TrainingConfig
) -> MaskedLanguageModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        rng = np.random.default_rng([config.seed, shard["shard"][0].as_py()])
        data, offsets = text_bytes(shard.sort_by("lot")["ids"].combine_chunks())
        ids = data.view(model.network.id_type)
        sequence, positions = model.network.lay_out(
            ids, np.diff(offsets) // ids.itemsize
        )
        masked = rng.permutation(
            positions[rng.random(len(positions)) < config.mask_rate]
        )
        batches = (
            masked[start : start + config.batch_size]
            for start in range(0, len(masked), config.batch_size)
        )
        weights = model.network.train(
            model.weights, sequence, batches, config.learning_rate
        )
        starts = np.arange(0, len(weights), WEIGHTS_PER_ROW)
        values = pa.ListArray.from_arrays(np.append(starts, len(weights)), weights)
        return pa.table(
            {
                "start": starts,
                "examples": np.full(len(starts), float(len(masked))),
                "values": values,
            }
        )

    trained = sharded.groupBy("shard").applyInArrow(
        train_shard, "start long, examples double, values array<float>"
    )
    means = [
        F.sum(F.get("values", i) * F.col("examples")) / F.sum("examples")
        for i in range(WEIGHTS_PER_ROW)
    ]
    averaged = (
        trained.where("examples > 0")
        .groupBy("start")
        .agg(F.array(*means).alias("values"))
        .toArrow()
    )
    if not averaged.num_rows:
        return model
    weights = averaged.sort_by("start")["values"].combine_chunks().flatten().drop_null()
    return replace(model, weights=weights.to_numpy().astype(np.float32))
