"""From raw documents to training tokens: filter, remove boilerplate, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the table directory. Every stage but the last
preserves its input columns, even those whose names collide with an operator's output. Null and empty texts are
dropped in the first stage and duplicate rows in the third; empty input produces empty output. Texts are never
truncated, and ties are broken by the smallest id. See each operator's docstring for details.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.llm.decontamination import find_contamination
from fieldmarts.llm.jobs import read_corpus_table
from fieldmarts.llm.line_dedup import remove_cross_site_lines
from fieldmarts.llm.quality import evaluate_quality
from fieldmarts.llm.sentence_pieces import PieceModel, encode_documents
from fieldmarts.llm.simhash import drop_near_duplicates
from fieldmarts.sources.scratch import materialize_result

USED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each host's frequent lines, and drop documents that are short, repetitive or lose too much text."""
    return _apply_stage(
        docs, lambda df: _update_char_count(evaluate_quality(df).where("kept"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sites, keeping each only in the first document that contains it.

    A document that loses most of its text is treated as a syndicated copy and dropped, since the remaining text
    would no longer be detected as a near duplicate.
    """
    has_enough_text = F.col("removed_chars") <= F.zeroifnull(F.length("text"))
    return _apply_stage(
        docs,
        lambda df: _update_char_count(
            remove_cross_site_lines(df, keep_first=True).where(has_enough_text)
        ),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_stage(
        docs, lambda df: find_contamination(df, benchmark).where("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, a token count and a flag for whether it round-trips."""
    return encode_documents(docs, PieceModel.load()).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the checkpoint directory and deleted once the next stage
    has written its own. At most two copies of the corpus exist at a time, and only the final result is kept.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir)
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _apply_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with passthrough columns temporarily renamed, so operator output can't overwrite them."""
    aliases = [
        name if name in USED_COLUMNS else f"_passed_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        ),
    )
