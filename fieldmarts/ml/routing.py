"""Vectorized decision tree traversal using bitsets, with 64 rows per machine word.

Nodes use heap indexing: the root is 1, and node i routes a row to 2i + 1 if it meets the split condition, else to 2i.
A set of rows is stored as a bitset with one bit per row.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bit budget per batch: the batch size shrinks as the number of splits or nodes grows.
BITS_AT_ONCE = 1 << 28


def rows_with(codes: np.ndarray, count: int) -> np.ndarray:
    """For each value in `range(count)`, return a bitset of the rows whose code equals it."""
    rows = np.arange(len(codes))
    bitsets = np.zeros((count, (len(codes) + 63) // 64 * 8), np.uint8)
    np.add.at(
        bitsets.reshape(-1),
        codes.astype(np.intp) * bitsets.shape[1] + (rows >> 3),
        (1 << (rows & 7)).astype(np.uint8),
    )
    return bitsets.view(np.uint64)


def rows_above(codes: np.ndarray, count: int) -> np.ndarray:
    """For each value in `range(count)`, return a bitset of the rows whose code exceeds it."""
    return ~np.bitwise_or.accumulate(rows_with(codes, count))


class Route:
    """Traversal plan from a tree's root to the terminal nodes `ends`, none of which is a descendant of another."""

    def __init__(self, ends: Sequence[int], split_ids: Mapping[int, int]) -> None:
        self.ends = list(ends)
        self._levels = []
        positions = {1: 0}
        ancestors = sorted(
            {end >> shift for end in ends for shift in range(1, end.bit_length())}
        )
        for _, (*nodes,) in groupby(ancestors, int.bit_length):
            self._levels.append(
                (
                    np.array([positions[node] for node in nodes]),
                    np.array([split_ids[node] for node in nodes]),
                )
            )
            children = [2 * node + side for side in (0, 1) for node in nodes]
            positions.update(
                {
                    child: position
                    for position, child in enumerate(children, len(positions))
                }
            )
        self.size = len(positions)
        self._places = np.array([0, *(positions[end] for end in ends)])

    def follow(self, split_bitsets: np.ndarray, rows: int) -> np.ndarray:
        """Return the 1-based index of the terminal node each row reaches, or 0 if it reaches none.

        `split_bitsets` holds one bitset per split, marking the rows that meet its condition.
        """
        node_bitsets = np.empty((self.size, split_bitsets.shape[1]), np.uint64)
        offset = 1
        node_bitsets[0] = ~np.uint64(0)
        for parents, split_ids in self._levels:
            left, right = node_bitsets[offset : offset + 2 * len(split_ids)].reshape(
                2, len(split_ids), -1
            )
            node_bitsets[:offset].take(parents, axis=0, out=left, mode="clip")
            split_bitsets.take(split_ids, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            offset += 2 * len(split_ids)
        end_bitsets = node_bitsets.take(self._places, axis=0)
        indices = np.zeros(rows, np.min_scalar_type(len(self.ends)))
        # Decode indices from the most significant bit, which is set for the upper half of the terminal nodes.
        # ORing that half into the lower half exposes the next bit.
        for bit in reversed(range(len(self.ends).bit_length())):
            end_bitsets, upper = end_bitsets[: 1 << bit], end_bitsets[1 << bit :]
            indices += indices
            indices += np.unpackbits(
                np.bitwise_or.reduce(upper).view(np.uint8),
                count=rows,
                bitorder="little",
            )
            end_bitsets[: len(upper)] |= upper
        return indices


class Ensemble:
    """Trained trees, each defined by the (feature, threshold) splits of its internal nodes and its leaf values."""

    def __init__(
        self,
        trees: Sequence[tuple[Mapping[int, tuple[int, float]], Mapping[int, float]]],
    ) -> None:
        unique_splits = sorted(
            {split for splits, _ in trees for split in splits.values()}
        )
        split_ids = {split: split_id for split_id, split in enumerate(unique_splits)}
        self._cuts = {
            feature: np.array([threshold for _, threshold in group])
            for feature, group in groupby(unique_splits, lambda s: s[0])
        }
        self._routes = [
            Route(leaves, {n: split_ids[split] for n, split in splits.items()})
            for splits, leaves in trees
        ]
        self._values = [np.array([0.0, *leaves.values()]) for _, leaves in trees]
        self._rows_at_once = max(
            64,
            BITS_AT_ONCE
            // max(len(unique_splits), 1, *(route.size for route in self._routes)),
        )

    def mean(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's mean leaf value. Values above a split's threshold go right; NaN always goes left."""
        total = np.zeros(len(features[0]))
        for start in range(0, len(total), self._rows_at_once):
            batch_total = total[start : start + self._rows_at_once]
            split_bitsets = [np.empty((0, (len(batch_total) + 63) // 64), np.uint64)]
            for feature, thresholds in self._cuts.items():
                column = features[feature][start : start + len(batch_total)]
                split_bitsets.append(
                    rows_above(
                        np.where(np.isnan(column), 0, thresholds.searchsorted(column)),
                        len(thresholds) + 1,
                    )[:-1]
                )
            split_bitsets = np.concatenate(split_bitsets)
            for route, leaf_values in zip(self._routes, self._values):
                batch_total += leaf_values.take(
                    route.follow(split_bitsets, len(batch_total)), mode="clip"
                )
        return total / len(self._routes)
