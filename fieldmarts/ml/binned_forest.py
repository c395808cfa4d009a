"""Random forest regression training for datasets that exceed executor memory.

Spark ML caches every row with its bootstrap count for every tree, and slows down sharply once that cache spills.
Here each row is stored once, as its bin indices, its label and a random seed that regenerates its counts on each
pass. The algorithm is the same: Poisson bootstrap, equal-frequency bins, and level-wise splits that maximize
variance reduction. Tasks build partial histograms, Spark merges them by node, and only the best splits are collected.
Only the lower-weight sibling is aggregated; the other's histogram is derived by subtraction from the stored parent's.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.ml.routing import Route, rows_above, rows_with
from fieldmarts.operators.running import with_running_aggregates, sum_fold
from fieldmarts.operators.sampling import SEED
from fieldmarts.sources.scratch import materialize, scratch_scope

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_FILE = 2_000_000
ROWS_PER_BLOCK = 4_000_000
ROWS_AT_ONCE = 16_384
CELLS_AT_ONCE = 4_000_000
PARENTS_PER_GROUP = 16

# Relative tolerance for tied gains, which can differ because of floating-point summation order.
_TIE = 1e-9
# Subtracting a label sum this many times larger than the remainder would cause catastrophic cancellation.
_DWARFING = 1e6
_POISSON_CDF = np.cumsum(np.cumprod([np.exp(-1), *(1 / np.arange(1, 12))]))
_DRAWS = np.searchsorted(_POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.uint8
)
_HISTOGRAM = "tree long, node long, cells binary, totals binary"
_SPLIT = (
    f"{_HISTOGRAM}, slot long, gain double, weights array<double>, sums array<double>"
)


@dataclass(frozen=True)
class Bins:
    """The bins of all features, indexed consecutively as slots: categorical features first, then numeric ones.

    `categories` holds each categorical feature's cardinality, and `edges` each numeric feature's bin thresholds.
    """

    categories: Sequence[int]
    edges: Sequence[Sequence[float]]

    @property
    def bounds(self) -> np.ndarray:
        return np.cumsum(
            [0, *self.categories, *(len(edges) + 1 for edges in self.edges)]
        )

    @property
    def schema(self) -> pa.Schema:
        """The Arrow schema of binned rows."""
        bin_type = pa.from_numpy_dtype(
            np.min_scalar_type(np.diff(self.bounds).max() - 1)
        )
        bin_fields = {
            f"bin_{column}": bin_type for column in range(len(self.bounds) - 1)
        }
        return pa.schema({"lot": pa.int64(), "label": pa.float64(), **bin_fields})

    def threshold(self, slot: int) -> tuple[int, float]:
        """Return a slot's split as an index into the one-hot feature vector and the highest value that goes left."""
        starts = self.bounds[len(self.categories) :]
        feature = int(np.searchsorted(starts, slot, side="right")) - 1
        return (
            (slot, 0.5)
            if feature < 0
            else (
                sum(self.categories) + feature,
                self.edges[feature][slot - starts[feature]],
            )
        )

    def going_right(self, codes: np.ndarray) -> np.ndarray:
        """Return the set of rows that each slot's split routes to the right child."""
        selectors = [rows_with] * len(self.categories) + [rows_above] * len(self.edges)
        return np.concatenate(
            [
                select(column, count)
                for select, column, count in zip(selectors, codes, np.diff(self.bounds))
            ]
        )


@dataclass
class Node:
    """A tree node with its bootstrap sample count, its mean label and, unless it is a leaf, its split."""

    weight: float = 0.0
    mean: float = 0.0
    gain: float = 0.0
    slot: int = -1
    children: tuple[Node, ...] = ()


def bin_edges(rows: DataFrame, columns: Sequence[str], bins: int) -> list[list[float]]:
    """Compute thresholds for at most `bins` roughly equal-frequency bins per column, using exact ranks over all rows.

    A column with at most `bins` distinct values gets one bin per value. The values must be finite.
    """
    with scratch_scope(rows.sparkSession):
        unpivoted = rows.select(
            F.posexplode(F.array(*columns).cast("array<double>")).alias(
                "series", "value"
            )
        )
        counts = materialize(
            unpivoted.groupBy("series", "value").agg(F.count("*").alias("size"))
        )
        low_cardinality = [
            row.series
            for row in counts.groupBy("series")
            .count()
            .where(F.col("count") <= bins)
            .collect()
        ]
        ranked = with_running_aggregates(
            counts, ["series"], ["value"], forward={"upto": sum_fold(F.col("size"))}
        )
        quantile_bin = F.floor(
            (F.col("upto") - F.col("size") / 2) * bins / rows.count()
        )
        grouped = ranked.groupBy(
            "series",
            F.when(F.col("series").isin(low_cardinality), F.col("value")).otherwise(
                quantile_bin
            ),
        )
        ranges = sorted(
            grouped.agg(
                F.min("value").alias("low"), F.max("value").alias("high")
            ).collect()
        )
    return [
        [
            _split_threshold(a.high, b.low)
            for a, b in pairwise(row for row in ranges if row.series == series)
        ]
        for series in range(len(columns))
    ]


def grow_trees(examples: DataFrame, bins: Bins, trees: int, depth: int) -> list[Node]:
    """Train trees and return their roots. Column order: random seed, label, category indices, numeric features."""
    spark = examples.sparkSession
    roots = [Node() for _ in range(trees)]
    nodes, nodes_to_aggregate = [{1: root} for root in roots], {
        tree: [1] for tree in range(trees)
    }
    cores = spark.sparkContext.defaultParallelism
    with scratch_scope(spark):
        binned = examples.mapInArrow(partial(_binned_batches, bins), "batch binary")
        binned = materialize(
            binned.repartition(
                cores * (1 + examples.count() // (cores * ROWS_PER_FILE))
            )
        )
        parents = None
        for level in range(max(depth, 1)):
            slots = [
                {node_id: node.slot for node_id, node in tree_nodes.items()}
                for tree_nodes in nodes
            ]
            routes = {
                tree: Route(node_ids, slots[tree])
                for tree, node_ids in nodes_to_aggregate.items()
            }
            partial_histograms = binned.mapInArrow(
                partial(_histograms, bins, routes), _HISTOGRAM
            )
            splits = _merge_and_split(partial_histograms, parents, bins)
            if level + 1 < depth:
                splits = materialize(splits)
                parents = splits.where("gain > 0").select(partial_histograms.columns)
            nodes_to_aggregate = defaultdict(list)
            for split in splits.drop("cells", "totals").toArrow().to_pylist():
                tree, node_id, weights, sums = (
                    split["tree"],
                    split["node"],
                    split["weights"],
                    split["sums"],
                )
                node = nodes[tree][node_id]
                node.weight, node.mean = sum(weights), sum(sums) / sum(weights)
                if depth and split["gain"] > 0:
                    node.slot, node.gain = split["slot"], split["gain"]
                    node.children = tuple(
                        Node(weight, label_sum / weight)
                        for weight, label_sum in zip(weights, sums)
                    )
                    nodes[tree].update(enumerate(node.children, 2 * node_id))
                    nodes_to_aggregate[tree] += [
                        2 * node_id + side for side in _sides_to_sum(weights, sums)
                    ]
            if not nodes_to_aggregate:
                break
    return roots


def bootstrap_counts(row_seeds: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for a tree, derived from a multiplicative hash of the row's seed."""
    multiplier = np.random.SeedSequence([SEED, tree]).generate_state(
        1, np.uint64
    ) | np.uint64(1)
    return _DRAWS.take(
        (row_seeds.view(np.uint64) * multiplier >> np.uint64(48)).view(np.int64),
        mode="clip",
    )


def _split_threshold(lower: float, upper: float) -> float:
    midpoint = lower / 2 + upper / 2
    return midpoint if lower <= midpoint < upper else lower


def _binned_batches(
    bins: Bins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and serialize it as one binary value, avoiding per-row conversion in later passes."""
    for batch in batches:
        passthrough, numeric = (
            batch.columns[: 2 + len(bins.categories)],
            batch.columns[2 + len(bins.categories) :],
        )
        codes = [
            np.searchsorted(edges, column) for edges, column in zip(bins.edges, numeric)
        ]
        binned = pa.record_batch([*passthrough, *codes], bins.schema.names).cast(
            bins.schema
        )
        yield pa.record_batch({"batch": [binned.serialize().to_pybytes()]})


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Yield a task's rows in memory-bounded blocks of (seeds, labels, bins) chunks that each fit the CPU cache."""

    def build_chunk(chunk_batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        row_seeds, labels, *codes = (
            np.array(column) for column in pa.Table.from_batches(chunk_batches).columns
        )
        codes = np.stack(codes)
        return row_seeds, labels, codes.astype(np.min_scalar_type(codes.max()))

    block, pending = [], []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= ROWS_AT_ONCE:
            block.append(build_chunk(pending))
            pending = []
        if len(block) * ROWS_AT_ONCE >= ROWS_PER_BLOCK:
            yield block
            block.clear()
    yield [*block, build_chunk(pending)] if pending else block


def _sides_to_sum(weights: Sequence[float], sums: Sequence[float]) -> list[int]:
    smaller_side = int(weights[1] < weights[0])
    return (
        [0, 1]
        if abs(sums[smaller_side]) > _DWARFING * abs(sums[1 - smaller_side])
        else [smaller_side]
    )


def _histograms(
    bins: Bins, routes: dict[int, Route], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial histograms for the routes' target nodes. Complex values pack weight (real) and label sum (imag)."""
    *starts, num_slots = bins.bounds
    trees, schema = list(routes), bins.schema
    trees_per_pass = max(
        1,
        CELLS_AT_ONCE
        // (num_slots * max(len(route.ends) for route in routes.values())),
    )
    buffers = (pa.py_buffer(value.as_py()) for batch in batches for value in batch[0])
    for block in _blocks(
        pa.ipc.read_record_batch(buffer, schema) for buffer in buffers
    ):
        for i in range(0, len(trees), trees_per_pass):
            sums = {
                tree: np.zeros(len(routes[tree].ends) * num_slots, complex)
                for tree in trees[i : i + trees_per_pass]
            }
            for row_seeds, labels, codes in block:
                right_masks = bins.going_right(codes)
                for tree, histogram in sums.items():
                    assignments = routes[tree].follow(right_masks, len(row_seeds))
                    rows = np.flatnonzero(assignments > 0)
                    counts = bootstrap_counts(row_seeds.take(rows, mode="clip"), tree)
                    in_bag = np.flatnonzero(counts > 0)
                    rows = rows.take(in_bag, mode="clip")
                    values = counts.take(in_bag, mode="clip").astype(complex)
                    np.multiply(
                        values.real, labels.take(rows, mode="clip"), out=values.imag
                    )
                    offsets = (assignments.take(rows, mode="clip") - 1).astype(
                        np.intp
                    ) * num_slots
                    for start, column in zip(starts, codes):
                        np.add.at(
                            histogram[start:],
                            offsets + column.take(rows, mode="clip"),
                            values,
                        )
            for tree, histogram in sums.items():
                yield pa.record_batch(
                    _pack_histograms(
                        tree, routes[tree].ends, histogram.reshape(-1, num_slots)
                    )
                )


def _pack_histograms(
    tree: int, node_ids: Sequence[int], sums: np.ndarray
) -> dict[str, pa.Array]:
    """Serialize histograms sparsely, as one row per node with its non-empty slots and their sums."""
    nonempty_slots = [np.flatnonzero(mask).astype(np.int32) for mask in sums.real > 0]
    return {
        "tree": pa.array([tree] * len(node_ids), pa.int64()),
        "node": pa.array(node_ids, pa.int64()),
        "cells": pa.array([slots.tobytes() for slots in nonempty_slots], pa.binary()),
        "totals": pa.array(
            [
                histogram[slots].tobytes()
                for histogram, slots in zip(sums, nonempty_slots)
            ],
            pa.binary(),
        ),
    }


def _merge_and_split(
    partial_histograms: DataFrame, parents: DataFrame | None, bins: Bins
) -> DataFrame:
    """Compute each node's merged histogram and best split, grouping its partial histograms with its parent's."""
    keyed_by_parent = partial_histograms.withColumn("parent", F.shiftright("node", 1))
    if parents is not None:
        keyed_by_parent = keyed_by_parent.union(
            parents.withColumn("parent", F.col("node"))
        )
    groups = keyed_by_parent.withColumn(
        "group", F.floor(F.col("parent") / PARENTS_PER_GROUP)
    ).groupBy("tree", "group")
    return groups.applyInArrow(lambda group: _best_splits(bins, group), _SPLIT)


def _merge_histograms(group: pa.Table, num_slots: int) -> dict[int, np.ndarray]:
    """Return histograms for the group's non-empty children, merged from partials or subtracted from the parent's."""
    sums = defaultdict(lambda: np.zeros(num_slots, complex))
    for node_id, slots, totals in zip(
        group["node"].to_pylist(), group["cells"], group["totals"]
    ):
        np.add.at(
            sums[node_id],
            np.frombuffer(slots.as_py(), np.int32),
            np.frombuffer(totals.as_py(), complex),
        )
    for parent in sums.keys() & group["parent"].to_pylist():
        parent_histogram = sums.pop(parent)
        for child in {2 * parent, 2 * parent + 1}.difference(sums):
            remainder = parent_histogram - sums[child ^ 1]
            sums[child] = np.where(remainder.real > 0, remainder, 0)
    return {
        node_id: histogram
        for node_id, histogram in sums.items()
        if histogram.real.any()
    }


def _best_splits(bins: Bins, group: pa.Table) -> pa.Table:
    """Return each non-empty node's best split, with the weight and label sum of each side."""
    bounds = bins.bounds
    histograms = _merge_histograms(group, bounds[-1])
    sums = np.array(list(histograms.values()), complex).reshape(
        len(histograms), bounds[-1]
    )
    left, right = sides = np.zeros((2, len(histograms), bounds[-1]), complex)
    for column, (start, end) in enumerate(pairwise(bounds)):
        feature_sums = sums[:, start:end]
        total = feature_sums.sum(axis=1, keepdims=True)
        left[:, start:end] = (
            total - feature_sums
            if column < len(bins.categories)
            else feature_sums.cumsum(axis=1)
        )
        right[:, start:end] = total - left[:, start:end]
    means = sides.imag / np.maximum(sides.real, 1)
    mean_diff = np.where(np.isclose(*means, rtol=_TIE, atol=0), 0, means[0] - means[1])
    gains = left.real * right.real * (mean_diff / (left.real + right.real)) ** 2
    rows = np.arange(len(histograms))
    best = (gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE)).argmax(axis=1)
    child_stats = sides[:, rows, best].T
    list_type = pa.list_(pa.float64())
    return pa.table(
        {
            **_pack_histograms(group["tree"][0].as_py(), list(histograms), sums),
            "slot": best,
            "gain": gains[rows, best],
            "weights": pa.array(child_stats.real.tolist(), list_type),
            "sums": pa.array(child_stats.imag.tolist(), list_type),
        }
    )
