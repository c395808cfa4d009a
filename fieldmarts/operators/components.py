"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmarts.operators.sampling import lot
from fieldmarts.sources.scratch import materialize

# With a fixed seed, a star graph of any size contracts in two iterations. Reseeding keeps path graphs shrinking.
STEPS_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another by the undirected edges (a, b).

    Each iteration labels every node with the neighbour that has the lowest seeded hash, itself included,
    and merges nodes with the same label. The graph shrinks by a constant factor in expectation, so a
    path of any length takes O(log n) iterations, each on a smaller graph. A component's ID is the
    ID of one of its nodes.
    """
    edges = materialize(_drop_self_loops(edges))
    label_maps = []
    while not edges.isEmpty():
        label_map = materialize(
            _choose_labels(edges, seed=len(label_maps) // STEPS_PER_SEED)
        )
        label_maps.append(label_map)
        edges = materialize(
            _drop_self_loops(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "a", label_map), "b", label_map
                )
            )
        )
    if not label_maps:
        return edges.toDF("node", "component")

    # Compose the mappings from the smallest graph backwards to avoid joining on final labels, which may be skewed.
    labels = label_maps.pop()
    while label_maps:
        final_labels = labels.toDF("name", "final")
        labels = (
            label_maps.pop()
            .join(final_labels, "name", "left")
            .select("node", F.coalesce("final", "name").alias("name"))
        )
    return labels.toDF("node", "component")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.when(lot("a", seed) <= lot("b", seed), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", lot("name", seed)).alias("name")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint: str, label_map: DataFrame
) -> DataFrame:
    return (
        edges.join(label_map.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("name", endpoint)
    )
