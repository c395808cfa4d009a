"""Remove boilerplate lines duplicated across many sites, such as cookie and licence notices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.frames import lookup
from fieldmarts.llm.lines import SHORT_LINE_LETTERS, build_line_table, remove_lines
from fieldmarts.operators.frames import merge_group_key
from fieldmarts.sources.scratch import materialize

# Fall back to an exact count when an estimate is within this many standard errors of the threshold.
HLL_ERROR_MULTIPLIER = 6


def remove_cross_site_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 10,
    short_line_letters: int = SHORT_LINE_LETTERS,
    max_short_line_docs: int = 20,
) -> DataFrame:
    """Remove from `text` every line whose normalised form appears on at least `min_sites` distinct sites.

    All non-blank lines are counted. A line with fewer than `short_line_letters` letters can reach the threshold
    by chance, so it must also appear in more than `max_short_line_docs` distinct texts.

    Adds `removed_lines` and `removed_chars`. All other lines are unchanged, however often they repeat within a
    site. With `keep_first`, a line is retained in the document with the smallest id that contains it, which
    preserves one copy of widely syndicated text.

    Every row is returned, even if its text becomes empty. Null texts stay null, null sites count as one site,
    and duplicate rows get the same result. Ids may be duplicated or null; nulls sort first. Texts are not
    truncated, and empty input returns no rows.

    Input columns are preserved, except that added columns overwrite those with the same name.
    """
    lines = build_line_table(docs, site_col, short_line_letters)
    cross_site_lines = find_cross_site_lines(
        lines, min_sites, sketch_bits, max_short_line_docs
    )
    to_remove = lookup(lines, "line", cross_site_lines, "first").where(
        "first IS NOT NULL"
    )
    return remove_lines(
        docs,
        site_col,
        to_remove.where("document != first") if keep_first else to_remove,
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, max_short_line_docs: int
) -> DataFrame:
    """Materialize one row (line, uses, first) per repeated line.

    `first` is the first document containing the line if it is cross-site boilerplate, and null otherwise.

    Distinct sites are estimated with HyperLogLog sketches of 2 ** `sketch_bits` registers, merged in two
    stages, so even a line on every site costs a few bytes per task. Exact counts are computed only for lines
    whose estimate is near the threshold.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to count as widespread")
    sketches = lines.groupBy("line", merge_group_key()).agg(
        F.hll_sketch_agg("document.host", sketch_bits).alias("sketch"),
        F.count("*").alias("uses"),
    )
    merged = sketches.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        F.sum("uses").alias("uses"),
    )
    margin = 1 + min_sites * HLL_ERROR_MULTIPLIER * 1.04 / math.sqrt(2**sketch_bits)
    is_near = F.when(
        F.col("estimate") >= min_sites - margin, F.col("estimate") <= min_sites + margin
    )
    estimates = materialize(
        merged.where("uses > 1").select("line", "uses", is_near.alias("is_near"))
    )

    # `is_near` is null for lines well below the threshold and false for lines well above it.
    candidates = lookup(lines, "line", estimates, "is_near").where(
        "is_near IS NOT NULL"
    )
    counts = candidates.groupBy("line", "is_near", "is_short").agg(
        F.count_distinct(F.when(F.col("is_near"), F.col("document.host"))).alias(
            "sites"
        ),
        F.count_distinct(F.when(F.col("is_short"), F.col("document.content"))).alias(
            "documents"
        ),
        F.min("document").alias("first"),
    )
    boilerplate = counts.where(~F.col("is_near") | (F.col("sites") >= min_sites))
    boilerplate = boilerplate.where(
        ~F.col("is_short") | (F.col("documents") > max_short_line_docs)
    )
    return materialize(
        estimates.join(boilerplate, "line", "left").select("line", "uses", "first")
    )
