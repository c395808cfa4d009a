"""Build a narrow table of lines for corpus-wide counting, and remove selected lines from texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.columns import WHITESPACE, indices, let, named_struct
from fieldmarts.llm.frames import join_document_results, document_key
from fieldmarts.sources.scratch import materialize

# Lines with fewer letters, such as "Yes.", recur by chance, so they need more occurrences to count as boilerplate.
SHORT_LINE_LETTERS = 10


def normalise_lines(text: Column) -> Column:
    """Lowercase each line and keep only its letters, so that dates, counters and whitespace are ignored."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\n]+", "")


def build_line_table(
    docs: DataFrame, host_col: str, short_line_letters: int
) -> DataFrame:
    """Materialize one row (document, position, chars, line, is_short) per non-blank line.

    `line` is a 64-bit hash of the normalised line, and `document` includes `content` and `host` hashes. Lines without
    letters are hashed with only whitespace removed, so that different numbers and separator lines stay distinct.
    """

    def build_line_struct(raw: Column, normalised: Column) -> Column:
        hash_input = F.when(normalised != "", normalised).otherwise(
            F.regexp_replace(raw, WHITESPACE, "")
        )
        line_hash = F.when(hash_input != "", F.xxhash64(hash_input))
        return named_struct(
            chars=F.length(raw),
            line=line_hash,
            is_short=F.length(normalised) < short_line_letters,
        )

    lines = F.zip_with(
        F.split("text", "\n"),
        F.split(normalise_lines(F.col("text")), "\n"),
        build_line_struct,
    )
    df = docs.select(_key(host_col).alias("document"), "text")
    df = df.select("document", F.posexplode(lines).alias("position", "at")).select(
        "document", "position", "at.*"
    )
    return materialize(df.where(F.col("line").isNotNull()))


def remove_lines(docs: DataFrame, host_col: str, to_remove: DataFrame) -> DataFrame:
    """Remove the given lines (rows from `build_line_table`) from `text`; add `removed_lines` and `removed_chars`."""
    lines = F.collect_set(F.struct("position", "chars"))
    removals = to_remove.groupBy("document").agg(
        lines["position"].alias("positions"),
        F.aggregate(
            lines["chars"], F.lit(0).cast("long"), lambda total, chars: total + chars
        ).alias("chars"),
    )
    joined, result_col = join_document_results(docs, _key(host_col), removals)
    removal = F.col(result_col)

    def rebuild_text(raw_lines: Column) -> Column:
        kept_positions = F.array_except(
            indices(F.size(raw_lines)), removal["positions"]
        )
        return F.concat_ws(
            "\n", F.transform(kept_positions, lambda position: raw_lines[position])
        )

    output_columns = {
        "text": F.when(removal.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), rebuild_text)
        ),
        "removed_lines": F.zeroifnull(F.array_size(removal["positions"])).cast("long"),
        "removed_chars": F.zeroifnull(removal["chars"]),
    }
    return joined.withColumns(output_columns).drop(result_col)


def _key(host_col: str) -> Column:
    return document_key(host=F.xxhash64(host_col))
