"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains `documents.parquet` (doc_id, text, source), `benchmark.parquet` (item_id, text),
`labels.parquet` (doc_id, quality, toxic) and `conversations.parquet` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.llm.chat import ChatTemplate, format_chats, format_parts
from fieldmarts.llm.columns import or_empty
from fieldmarts.llm.decontamination import find_contamination
from fieldmarts.llm.line_dedup import remove_cross_site_lines
from fieldmarts.llm.masked_lm import fit_masked_model, score_documents
from fieldmarts.llm.quality import evaluate_quality
from fieldmarts.llm.secret_scan import (
    KNOWN_SHAPES,
    RANDOM,
    find_secrets,
    fit_randomness_model,
    labelled_tokens,
)
from fieldmarts.llm.sentence_pieces import PieceModel, encode_documents
from fieldmarts.llm.sharding import shuffle_into_shards
from fieldmarts.llm.simhash import near_duplicate_groups
from fieldmarts.llm.toxicity import classify_toxicity, fit_chain
from fieldmarts.sources import files
from fieldmarts.sources.files import Location

__all__ = [
    "chat_transcripts",
    "near_duplicates",
    "document_quality",
    "document_secrets",
    "document_likelihoods",
    "boilerplate_free_texts",
    "document_pieces",
    "benchmark_overlaps",
    "document_shards",
    "document_toxicity",
]


def read_corpus_table(
    spark: SparkSession, source: Location, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.join(source, f"{name}.parquet"))


def chat_transcripts(spark: SparkSession, source: Location) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_chats(read_corpus_table(spark, source, "conversations"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back and hash the result, to check that a template round-trips.

    `turns_sha256` covers "role, line feed, text, line feed" for each turn, and `loss_sha256` covers all text under
    the loss mask. Each part of a long conversation is parsed and counted independently. SHA-256 digests can't be
    merged, so the two strings to hash must still be collected into a single row.
    """
    parts = format_parts(turns, template).withColumns(
        {
            "turns": template.read_turns(F.col("text"), F.col("role_before")),
            "masked": template.read_masked(F.col("text"), F.col("loss_spans")),
        }
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    counts = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("masked"),
        "formatted_chars": F.length("text"),
    }
    parts = parts.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    parts = parts.withColumn("listed", F.concat_ws("", turn_texts))
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "listed", "masked")))
    concatenated = [
        F.concat_ws("", sorted_parts[name]).alias(name) for name in ("listed", "masked")
    ]
    sums = [F.sum(name).alias(name) for name in counts]
    merged = parts.where("NOT is_whole").groupBy("conv_id").agg(*concatenated, *sums)
    conversations = parts.where("is_whole").select(merged.columns).union(merged)
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("listed", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its host's frequent lines."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_corpus_table(spark, source))
    return evaluated.select(
        "doc_id", *metrics, "base_failed", "kept", "removed_lines", "removed_chars"
    )


def document_secrets(spark: SparkSession, source: Location) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of those matching known patterns."""
    docs = read_corpus_table(spark, source)
    scanned = find_secrets(docs, fit_randomness_model(labelled_tokens(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return scanned.select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in KNOWN_SHAPES],
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, source)
    return score_documents(docs, fit_masked_model(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    )


def boilerplate_free_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's text with cross-site boilerplate lines removed."""
    cleaned = remove_cross_site_lines(read_corpus_table(spark, source))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_chars")


def document_pieces(
    spark: SparkSession, source: Location, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_documents(
        read_corpus_table(spark, source), PieceModel.load(model_file)
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def benchmark_overlaps(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matching benchmark item ids."""
    flagged = find_contamination(
        read_corpus_table(spark, source), read_corpus_table(spark, source, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "overlap_words", "item_ids")


def document_shards(
    spark: SparkSession, source: Location, shards: int = 16
) -> DataFrame:
    """Build the manifest of a uniform shuffle: each document's shard, slot, size in bytes and checksum.

    The size includes one byte for a separator. Shards are balanced by row count (`rows`); adding a shard to this
    layout requires a full reshuffle, so `grown_shard` is null.
    """
    content = or_empty("text").cast("binary")
    entries = read_corpus_table(spark, source).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return shuffle_into_shards(entries, shards, key=entries.columns).select(
        *entries.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, source: Location) -> DataFrame:
    """Classify each document's toxicity with a classifier chain trained on the labels: junk first, then toxic."""
    docs = read_corpus_table(spark, source)
    labels = read_corpus_table(spark, source, "labels").withColumn(
        "junk", F.col("quality") == 0
    )
    predictions = classify_toxicity(docs, fit_chain(docs, labels, ["junk", "toxic"]))
    return predictions.select(
        "doc_id", "toxic", "toxic_probability", "junk_probability"
    )
