"""Detect benchmark contamination in training documents, allowing for word substitutions.

Based on Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration" (2005).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.columns import (
    indices,
    let,
    or_empty,
    normalised_words,
    named_struct,
)
from fieldmarts.llm.frames import join_document_results, document_key
from fieldmarts.operators.frames import union_all
from fieldmarts.sources.scratch import materialize

# The Bloom filter is capped at 2 ** 22 64-bit words, regardless of the number of benchmark seeds.
FILTER_WORD_BITS = 22
NUM_SALTS = 32


def _offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed settings. An overlap is `window` aligned words with at most `substitutions` mismatches.

    A mask hashes the words at its `#` positions and skips those at its `-` positions. The masks must be lossless:
    for any placement of the substitutions, at least one mask fits in the window without hashing any of them.

    An item shorter than the window uses its own width, with the allowed substitutions scaled and rounded down.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced"
                )

    @property
    def margin(self) -> int:
        """Maximum offset, in words, of a seed hit from the start of its window."""
        short_margins = [
            width - len(self.short_mask(width)) for width in range(1, self.window)
        ]
        return max([self.window - min(map(len, self.masks)), *short_margins])

    def short_mask(self, width: int) -> str:
        """Return a contiguous mask for a short item. With k substitutions, one of k + 1 segments must match."""
        return "#" * (width // (width * self.substitutions // self.window + 1))

    def masks_for(self, widths: Iterable[int]) -> dict[str, list[int]]:
        """Map each mask needed for the full window or the given widths to the widths it applies to."""
        widths_by_mask = {mask: [self.window] for mask in self.masks}
        for width in sorted(set(widths) - {0, self.window}):
            widths_by_mask.setdefault(self.short_mask(width), []).append(width)
        return widths_by_mask


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_seeds: int = 200_000,
) -> DataFrame:
    """Find overlaps between documents and benchmark items (item_id, text), ignoring case and punctuation.

    Adds `contaminated`, the sorted `item_ids` that a document overlaps, and `overlap_words`, the number of
    its words inside overlaps. There are no false negatives. An item shorter than the window must appear in full:
    by default with at most one substitution if it has 7 to 12 words, and exactly if it has fewer. An item
    consisting of a single common word therefore flags every document containing that word.

    A Bloom filter drops nearly all document seeds map-side. The rest are joined to the benchmark seeds, using
    a broadcast join up to `max_broadcast_seeds` and a salted shuffle join above that. Both sides include the
    seed's context words, so hits can be verified without another join.

    Null and empty texts never match. Ids may be null or duplicated; an item with a null id flags documents but
    is omitted from `item_ids`. Texts are not truncated. An empty benchmark flags nothing, and an empty `docs`
    returns no rows.

    Input columns are preserved, except that added columns overwrite those with the same name.
    """
    items = benchmark.select("item_id", _hashed_words(seeds))
    items = items.withColumn(
        "width", F.least(F.size("words") - seeds.margin, F.lit(seeds.window))
    )
    masks = seeds.masks_for(
        row.width for row in items.select("width").distinct().collect()
    )
    item_seeds = union_all(
        _explode_seeds(items.where(F.col("width").isin(widths)), seeds, [mask])
        for mask, widths in masks.items()
    )
    item_seeds = item_seeds.select(
        "seed", "item_id", _context(seeds).alias("item_context"), "width"
    )
    item_seeds = materialize(item_seeds.distinct())
    doc_seeds = _explode_seeds(
        docs.select(document_key().alias("document"), _hashed_words(seeds)),
        seeds,
        masks,
    )
    candidates = _bloom_filter_seeds(doc_seeds, item_seeds).select(
        "seed", "document", "position", _context(seeds).alias("context")
    )
    if item_seeds.count() <= max_broadcast_seeds:
        hits = candidates.join(F.broadcast(item_seeds), "seed")
    else:
        salted = item_seeds.withColumn("salt", F.explode(indices(F.lit(NUM_SALTS))))
        hits = candidates.withColumn(
            "salt", F.pmod(F.hash("document"), F.lit(NUM_SALTS))
        ).join(salted, ["seed", "salt"])

    overlaps = hits.select("document", "item_id", F.inline(_verified_windows(seeds)))
    doc_overlaps = overlaps.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _covered_length(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
            "overlap_words"
        ),
    )
    joined, result_col = join_document_results(docs, document_key(), doc_overlaps)
    result = F.col(result_col)
    output_columns = {
        "contaminated": result.isNotNull(),
        "item_ids": F.coalesce(result["item_ids"], F.array()),
        "overlap_words": F.zeroifnull(result["overlap_words"]).cast("long"),
    }
    return joined.withColumns(output_columns).drop(result_col)


def _hashed_words(seeds: SpacedSeeds) -> Column:
    """Hash each word of the text, left-padding with nulls so the first words have a full-length context."""
    hashes = F.transform(
        normalised_words(or_empty("text")), lambda word: F.xxhash64(word)
    )
    return F.concat(
        F.array_repeat(F.lit(None).cast("long"), seeds.margin), hashes
    ).alias("words")


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, masks: Iterable[str]
) -> DataFrame:
    """Explode texts into one row per mask and position where the mask fits."""
    hashes = F.col("words")
    start = F.col("position") + seeds.margin

    def hash_seed(mask: str) -> Column:
        selected = [hashes[start + offset] for offset in _offsets(mask)]
        return F.when(
            start + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(crc32(mask.encode())), *selected),
        )

    return (
        texts.withColumn("position", F.explode(indices(F.size(hashes) - seeds.margin)))
        .withColumn("seed", F.explode(F.array(*map(hash_seed, masks))))
        .where(F.col("seed").isNotNull())
    )


def _context(seeds: SpacedSeeds) -> Column:
    return F.slice("words", F.col("position") + 1, seeds.margin + seeds.window)


def _bloom_filter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep the document seeds that pass a Bloom filter of the item seeds.

    A seed's high bits select a filter word, and its low bits select four bits within that word.
    """
    word_index = F.shiftrightunsigned("seed", 64 - FILTER_WORD_BITS)
    bit_indices = [
        F.shiftright("seed", shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    ]
    single_bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bit_indices
    ]
    bitmask = reduce(lambda a, b: a.bitwiseOR(b), single_bits)
    bloom = item_seeds.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds.join(F.broadcast(bloom), might_contain, "left_semi")


def _verified_windows(seeds: SpacedSeeds) -> Column:
    """Return the document word span [start, end) of each window around a hit that is a true overlap."""
    width = F.col("width")
    max_mismatches = F.floor(width * seeds.substitutions / seeds.window)

    def is_overlap(matches: Column) -> Column:
        return (F.size(F.array_compact(matches)) == width) & (
            F.size(F.array_remove(matches, True)) <= max_mismatches
        )

    def find_overlap_shifts(context_matches: Column) -> Column:
        shifts = indices(F.lit(seeds.margin + 1))
        return F.filter(
            shifts,
            lambda shift: let(F.slice(context_matches, shift + 1, width), is_overlap),
        )

    min_start = F.col("position") - seeds.margin
    shifts = let(
        F.zip_with("context", "item_context", lambda a, b: a == b), find_overlap_shifts
    )
    return F.transform(
        shifts,
        lambda shift: named_struct(
            start=min_start + shift, end=min_start + shift + width
        ),
    )


def _covered_length(spans: Column) -> Column:
    """Return the length of the union of the spans, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        added_length = F.greatest(
            span["end"] - F.greatest(span["start"], acc["reach"]), F.lit(0)
        )
        return named_struct(
            size=acc["size"] + added_length, reach=F.greatest(acc["reach"], span["end"])
        )

    return F.aggregate(spans, named_struct(size=F.lit(0), reach=F.lit(0)), merge_span)[
        "size"
    ]
