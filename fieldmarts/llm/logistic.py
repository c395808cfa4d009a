"""Sparse logistic regression by coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A small L2 penalty spreads weight across correlated features instead of selecting just one.
RIDGE = 0.2
NEW_FEATURES_PER_SWEEP = 32
ENTRIES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SparseColumns:
    """A compressed sparse column (CSC) matrix.

    Column j holds `values[bounds[j]:bounds[j + 1]]`, with row indices in the same slice of `rows`.
    """

    height: int
    bounds: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, columns_by_row: pa.ListArray, width: int) -> SparseColumns:
        """Build a binary matrix from each row's distinct column indices. A counting sort avoids an extra copy."""
        index_arrays = [columns.values.to_numpy() for columns in columns_by_row]
        counts = np.zeros(width, np.int64)
        for columns in index_arrays:
            counts[columns] += 1
        bounds = np.append(0, counts.cumsum())
        rows = np.empty(bounds[-1], np.int32)
        write_offsets = bounds[:-1].copy()
        for row, columns in enumerate(index_arrays):
            rows[write_offsets[columns]] = row
            write_offsets[columns] += 1
        return cls(
            len(columns_by_row), bounds, rows, np.broadcast_to(np.float32(1), len(rows))
        )

    @property
    def width(self) -> int:
        return len(self.bounds) - 1

    def beside(self, dense: np.ndarray) -> SparseColumns:
        """Return a new matrix with the columns of `dense` appended."""
        count = dense.shape[1]
        bounds = np.append(
            self.bounds, self.bounds[-1] + self.height * np.arange(1, count + 1)
        )
        rows = np.append(
            self.rows, np.tile(np.arange(self.height, dtype=np.int32), count)
        )
        return SparseColumns(
            self.height,
            bounds,
            rows,
            np.append(self.values, dense.T.astype(np.float32)),
        )

    def column(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[index], self.bounds[index + 1])
        return self.rows[entries], self.values[entries]

    def sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        sums = np.zeros(self.width)
        non_empty = np.flatnonzero(np.diff(self.bounds))
        batch_starts = np.flatnonzero(
            np.diff(self.bounds[non_empty] // ENTRIES_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(non_empty)]):
            columns = non_empty[start:end]
            entries = slice(self.bounds[columns[0]], self.bounds[columns[-1] + 1])
            terms = row_weights[self.rows[entries]] * self.values[entries]
            sums[columns] = np.add.reduceat(terms, self.bounds[columns] - entries.start)
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.zeros(self.height)
        for index in np.flatnonzero(weights):
            rows, values = self.column(index)
            product[rows] += weights[index] * values
        return product


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: SparseColumns,
    target: np.ndarray,
    row_weights: np.ndarray,
    penalties: np.ndarray,
    max_sweeps: int = 40,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Fit weights that minimise the weighted log loss plus per-feature L1 penalties.

    Each sweep takes a Newton step, clipped to [-1, 1], for every active feature and for the few inactive ones whose
    gradient most exceeds their penalty. Fitting stops early when all steps are below `tolerance` and no inactive
    feature qualifies for the active set.
    """
    weights = np.zeros(features.width)
    margins = np.zeros(features.height)
    new_features = np.flatnonzero(penalties == 0)
    for _ in range(max_sweeps):
        largest_step = 0.0
        for index in [*new_features, *np.flatnonzero(weights)]:
            rows, values = features.column(index)
            probabilities = sigmoid(margins[rows])
            weighted_values = row_weights[rows] * values
            gradient = (
                weighted_values @ (probabilities - target[rows])
                + RIDGE * weights[index]
            )
            curvature = (weighted_values * values) @ (
                probabilities * (1 - probabilities)
            ) + RIDGE
            newton_weight = weights[index] - gradient / curvature
            thresholded = math.copysign(
                max(abs(newton_weight) - penalties[index] / curvature, 0.0),
                newton_weight,
            )
            step = min(max(thresholded - weights[index], -1.0), 1.0)
            weights[index] += step
            margins[rows] += step * values
            largest_step = max(largest_step, abs(step))
        violations = (
            np.abs(features.sums(row_weights * (sigmoid(margins) - target))) - penalties
        )
        candidates = np.flatnonzero((weights == 0) & (violations > tolerance))
        new_features = candidates[
            np.argsort(-violations[candidates], kind="stable")[:NEW_FEATURES_PER_SWEEP]
        ]
        if largest_step < tolerance and not len(new_features):
            break
    return weights
