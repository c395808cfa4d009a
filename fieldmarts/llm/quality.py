"""Document quality rules based on text metrics and per-host boilerplate detection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.columns import (
    NON_WHITESPACE,
    indices,
    let,
    or_empty,
    named_struct,
    words,
)
from fieldmarts.llm.frames import lookup, unique_column_name, expand_struct
from fieldmarts.llm.lines import SHORT_LINE_LETTERS, build_line_table, remove_lines
from fieldmarts.session import run_in_parallel
from fieldmarts.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = "[#*$%&|<>]"


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 20,
    max_host_share: float = 0.5,
    min_documents: int = 5,
    max_removed_share: float = 0.5,
    short_line_letters: int = SHORT_LINE_LETTERS,
    min_short_documents: int = 10,
) -> DataFrame:
    """Remove each host's frequent lines from `text` and flag the documents that pass the quality rules.

    A normalised line is frequent on a host if it occurs in more than `max_documents` of its documents, or in at
    least `min_documents` and more than `max_host_share` of them. Identical texts count as one document, so exact
    copies and duplicate rows all get the same result and are left for deduplication. Every non-blank line is
    counted. For lines with fewer than `short_line_letters` letters, `min_short_documents` replaces
    `min_documents`.

    Adds the `text_metrics` of the original text, `removed_lines`, `removed_chars`, `depleted` (more than
    `max_removed_share` of the characters were removed) and `kept` (neither `base_failed` nor `depleted`).

    Null text stays null and, like empty text, fails the minimum word count. Documents with a null host are
    grouped together. Ids may be null or duplicated, texts are not truncated, and empty input gives empty output.

    Other columns pass through, but are overwritten if they share a name with an added column.
    """
    lines = build_line_table(docs, host_col, short_line_letters)
    lines = lines.withColumns(
        {"host": F.col("document.host"), "line": F.xxhash64("document.host", "line")}
    )
    distinct_docs = F.count_distinct("document.content")
    row_count = F.count("*").alias("uses")
    by_line = lines.groupBy("host", "line", "is_short")
    repeated_lines, host_counts = run_in_parallel(
        docs.sparkSession,
        lambda: materialize(
            by_line.agg(distinct_docs.alias("documents"), row_count).where("uses > 1")
        ),
        lambda: materialize(
            lines.groupBy("host").agg(distinct_docs.alias("host_documents"), row_count)
        ),
    )
    doc_count = F.col("documents")
    min_count = F.when(F.col("is_short"), min_short_documents).otherwise(min_documents)
    exceeds_host_share = (doc_count >= min_count) & (
        doc_count > max_host_share * F.col("host_documents")
    )
    is_frequent = (doc_count > max_documents) | exceeds_host_share
    line_flags = lookup(repeated_lines, "host", host_counts, "host_documents")
    line_flags = materialize(
        line_flags.select(
            "line", "uses", F.when(is_frequent, True).alias("is_frequent")
        )
    )
    frequent_lines = lookup(lines, "line", line_flags, "is_frequent").where(
        "is_frequent"
    )

    length_col = unique_column_name(docs, "_chars")
    with_metrics = expand_struct(docs, text_metrics(or_empty("text"))).withColumn(
        length_col, F.length(or_empty("text"))
    )
    return (
        remove_lines(with_metrics, host_col, frequent_lines)
        .withColumn(
            "depleted", F.col("removed_chars") > max_removed_share * F.col(length_col)
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop(length_col)
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics computed independently for each document.

    - `n_words` and `word_chars`: the number of words and their total length in code points
    - `n_symbols`: characters that match `SYMBOL`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent of them repeated
    """

    def build_metrics(tokens: Column, repeat_count: Column) -> Column:
        word_count = F.size(tokens).cast("long")
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE)
        )
        return named_struct(
            n_words=word_count,
            word_chars=F.length(F.concat_ws("", tokens)).cast("long"),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            n_dup_lines=let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).cast("long"),
            n_repeat_words=repeat_count,
            base_failed=(word_count < MIN_WORDS)
            | (100 * repeat_count > MAX_REPEAT_PERCENT * word_count),
        )

    return let(
        words(text),
        lambda tokens: let(
            _repeated_words(tokens), lambda repeats: build_metrics(tokens, repeats)
        ),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so candidates are found by sorting longs that pack a 32-bit hash
    in the high half and the n-gram's start index in the low half. Only the candidates are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return named_struct(text=F.concat_ws(" ", *ngram_at(start)), start=start)

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: key(x).isin(
                    key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
                ),
            )

        return let(F.sort_array(values), keep_adjacent_matches)

    starts = indices(F.size(tokens) - (REPEAT_WINDOW - 1))
    packed_hashes = F.transform(
        starts, lambda start: F.xxhash64(*ngram_at(start)).bitwiseAND(-(2**32)) + start
    )
    candidates = find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32))
    repeat_starts = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )["start"]
    covered = F.flatten(
        F.transform(
            repeat_starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
        )
    )
    return F.size(F.array_distinct(covered)).cast("long")
