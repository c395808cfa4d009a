"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot-based pruning.

By the triangle inequality, two fingerprints at most r bits apart differ by at most r in their distance to any
pivot. A pair is pruned if its precomputed distances to any pivot differ by more than r, and only the remaining
candidates are compared (Micó, Oncina and Vidal, 1994).

Pivot distances also partition the work. If the bits are split into r + 1 blocks, a matching pair is identical
on at least one block, so its distances on that block are equal for every pivot. Fingerprints with equal block
distances form a cell, and candidate pairs are generated only within cells. Oversized cells are split
recursively on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.frames import lookup
from fieldmarts.llm.shipping import ship_package
from fieldmarts.operators.frames import union_all
from fieldmarts.operators.sampling import SEED
from fieldmarts.sources.scratch import materialize

BITS = 64
PIVOTS_PER_PASS = 4


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    max_cell_size: int = 2048,
    seed: int = SEED,
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values that are at most `max_distance` bits apart.

    Each cell emits a spanning forest instead of all matching pairs, which preserves the connected components.
    `max_cell_size` bounds task memory and affects only the partitioning, never the components.
    """
    ship_package()
    table = PivotTable.random(num_pivots, max_distance, seed)
    to_split = fingerprints.select(
        "fingerprint", *[F.lit(-1).cast("long").alias(n) for n in ("cell", "open_bits")]
    )
    leaf_cells, num_open_bits = [], BITS
    while True:
        cells = materialize(
            to_split.mapInArrow(
                table.divide, "fingerprint long, cell long, open_bits long"
            )
        )
        num_open_bits -= num_open_bits // (max_distance + 1)
        oversized = (
            cells.groupBy("cell")
            .agg(F.count("*").alias("uses"))
            .where(F.col("uses") > max_cell_size)
        )
        oversized = materialize(oversized.withColumn("is_crowded", F.lit(True)))
        if num_open_bits <= max_distance or oversized.isEmpty():
            leaf_cells.append(cells)
            break
        flagged = materialize(lookup(cells, "cell", oversized, "is_crowded"))
        leaf_cells.append(flagged.where("is_crowded IS NULL"))
        to_split = flagged.where("is_crowded").drop("is_crowded")
    by_cell = (
        union_all(leaf_cells)
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return by_cell.mapInArrow(table.link, "a long, b long")


@dataclass(frozen=True)
class PivotTable:
    pivots: np.ndarray
    # Random odd multipliers that hash the pivot distances, parent cell id and block mask into a sub-cell id.
    multipliers: np.ndarray
    max_distance: int

    @classmethod
    def random(cls, num_pivots: int, max_distance: int, seed: int) -> PivotTable:
        values = np.random.default_rng(seed).integers(
            2**BITS, size=2 * num_pivots + 2, dtype=np.uint64
        )
        return cls(
            values[:num_pivots], values[num_pivots:] | np.uint64(1), max_distance
        )

    def distances(
        self, fingerprints: np.ndarray, mask: np.ndarray | int = 2**BITS - 1
    ) -> np.ndarray:
        """Return the Hamming distance on the bits in `mask` from each pivot (rows) to each fingerprint (columns)."""
        return np.bitwise_count((self.pivots[:, None] ^ fingerprints) & mask)

    def divide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one sub-cell per block of `open_bits`, the bits not yet used for splitting."""
        for batch in batches:
            fingerprints, cells, open_bits = (
                _unsigned(column) for column in batch.columns
            )
            masks, mask_indices = np.unique(open_bits, return_inverse=True)
            for blocks in _partition_bits(masks, self.max_distance + 1):
                block = blocks[mask_indices]
                subcell_ids = self.multipliers @ np.vstack(
                    [self.distances(fingerprints, block), cells, block]
                )
                columns = [
                    values.view(np.int64)
                    for values in (fingerprints, subcell_ids, open_bits ^ block)
                ]
                yield pa.record_batch(columns, names=batch.schema.names)

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an edge from each non-root fingerprint to its union-find root.

        Input rows (cell, fingerprint) must be sorted by cell.
        """
        for cells, fingerprints in _rebatch_by_cell(batches):
            roots = np.arange(len(cells))
            for left, right in self.survivors(cells, fingerprints):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= self.max_distance
                )
                _union_pairs(roots, left[is_match], right[is_match])
            signed = fingerprints.view(np.int64)
            is_non_root = roots != np.arange(len(cells))
            yield pa.record_batch(
                {"a": signed[is_non_root], "b": signed[roots[is_non_root]]}
            )

    def survivors(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of same-cell candidate pairs that no pivot prunes, at most one per left row at a time.

        Rows are sorted by distance to the first pivot, so each forward scan stops once that pivot prunes a pair.
        """
        distances = self.distances(fingerprints).astype(np.int8)
        order = np.lexsort((distances[0], cells))
        distances = distances[:, order]
        cells = cells[order]
        active = np.arange(len(cells))
        for offset in count(1):
            active = active[active + offset < len(cells)]
            in_range = (
                distances[0, active + offset] - distances[0, active]
                <= self.max_distance
            )
            left = active = active[in_range & (cells[active + offset] == cells[active])]
            if not len(active):
                return
            for start in range(0, len(distances), PIVOTS_PER_PASS):
                chunk = distances[start : start + PIVOTS_PER_PASS]
                left = left[
                    np.abs(chunk[:, left] - chunk[:, left + offset]).max(axis=0)
                    <= self.max_distance
                ]
            yield order[left], order[left + offset]


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _partition_bits(masks: np.ndarray, num_blocks: int) -> list[np.ndarray]:
    """Distribute the set bits of each mask round-robin across `num_blocks` masks."""
    bits = masks[:, None] & (np.uint64(1) << np.arange(BITS, dtype=np.uint64))
    block_ids = (bits != 0).cumsum(axis=1) % num_blocks
    return [
        (bits * (block_ids == block_id)).sum(axis=1) for block_id in range(num_blocks)
    ]


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the (cell, fingerprint) columns so that no cell spans two batches."""
    pending = np.empty((2, 0), np.uint64)
    for batch in batches:
        rows = np.hstack([pending, [_unsigned(column) for column in batch.columns]])
        in_last_cell = rows[0] == rows[0, -1:]
        yield rows[:, ~in_last_cell]
        pending = rows[:, in_last_cell]
    yield pending


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given pairs in place, compressing paths so that every row points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
