"""Single-linkage clustering of geographic points within a fixed radius.

Uses grid-based density clustering (Gan and Tao, "DBSCAN revisited", SIGMOD 2015) in Cartesian
space, where the poles and date line need no special handling. Cells are small enough that all points
in a cell are neighbours, so each cell is one graph node regardless of its point count. Two nearby cells
are linked if they contain a pair of neighbours. Sparse cells are compared directly. Dense cells are
bisected along each axis, and only the subcells that could still contain such a pair are rechecked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import all_of
from fieldmarts.operators.components import connected_components
from fieldmarts.operators.ranking import first_per_group
from fieldmarts.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0

# A cell with at most this many distinct points is sparse. Dense cells are downsampled to this many points.
SAMPLE_POINTS_PER_CELL = 16

_AXES = ("x", "y", "z")
# Neighbours lie at most this many cells apart along an axis.
_SEARCH_RADIUS_CELLS = 2
_BLOCK_WIDTH_CELLS = 2 * _SEARCH_RADIUS_CELLS


def proximity_groups(
    locations: DataFrame, key: str, latitude: str, longitude: str, radius_km: float
) -> DataFrame:
    """Return (key, group) for each location, where `group` is the key of one of the group's members.

    Locations within a great-circle distance of `radius_km` share a group. A location without valid
    coordinates forms a singleton group.
    """
    if not 0 < radius_km < math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "The radius must be positive and less than half the globe's circumference"
        )
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_width = chord / math.sqrt(3) * 0.999
    has_valid_coords = F.coalesce(
        F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180),
        F.lit(False),
    )
    points = locations.where(has_valid_coords).select(
        key, _cartesian(latitude, longitude).alias("point")
    )

    distinct_points = points.groupBy("point").agg(F.min(key).alias("node"))
    cells = _summarize(distinct_points, cell_width)
    labels = connected_components(_links(distinct_points, cells, cell_width, chord))
    groups = cells.join(labels, "node", "left").select(
        "cell", F.coalesce("component", "node").alias("group")
    )
    grouped = (
        points.select(key, _cell(cell_width).alias("cell"))
        .join(groups, "cell")
        .select(key, "group")
    )
    return grouped.unionByName(
        locations.where(~has_valid_coords).select(key, F.col(key).alias("group"))
    )


def _links(
    points: DataFrame, cells: DataFrame, cell_width: float, chord: float
) -> DataFrame:
    """Return edges (a, b) between cells that contain a pair of neighbouring points."""
    pairs = _nearby_pairs(cells)
    edges = None
    while True:
        classified = materialize(_classify(pairs, chord))
        new_edges = classified.where("linked").select("a", "b")
        edges = new_edges if edges is None else edges.union(new_edges)
        unresolved_pairs = classified.where(~F.col("linked")).join(
            new_edges, ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return edges
        unresolved_cells = unresolved_pairs.select(
            F.explode(F.array("one", "other")).alias("cell")
        )
        points = materialize(
            points.join(
                unresolved_cells.distinct(),
                _cell(cell_width) == F.col("cell"),
                "left_semi",
            )
        )
        cell_width /= 2
        pairs = _expand_to_subcell_pairs(
            unresolved_pairs, _summarize(points, cell_width)
        )


def _summarize(points: DataFrame, cell_width: float) -> DataFrame:
    """Return each cell's minimum key, point count, bounding box and a sample of its points."""
    binned = points.withColumn("cell", _cell(cell_width))
    point = F.col("point")
    cell_stats = binned.groupBy("cell").agg(
        F.min("node").alias("node"),
        F.count("*").alias("size"),
        _vector(lambda axis: F.min(point[axis])).alias("low"),
        _vector(lambda axis: F.max(point[axis])).alias("high"),
    )
    sampled = first_per_group(
        binned, ["cell"], [F.xxhash64(point)], SAMPLE_POINTS_PER_CELL
    )
    return materialize(
        cell_stats.join(
            sampled.groupBy("cell").agg(F.collect_list(point).alias("points")), "cell"
        )
    )


def _nearby_pairs(cells: DataFrame) -> DataFrame:
    """Return each candidate pair of nearby cells once, using blocks of at most 64 cells as the join key."""
    cell = F.col("cell")
    block_cols = [f"block_{axis}" for axis in _AXES]
    left = cells.select(
        F.struct("*").alias("one"),
        *[
            F.floor(cell[axis] / _BLOCK_WIDTH_CELLS).alias(block_col)
            for axis, block_col in zip(_AXES, block_cols)
        ],
    )
    right = cells.select(F.struct("*").alias("other"), cell)
    for axis, block_col in zip(_AXES, block_cols):
        block_bounds = [
            F.floor((cell[axis] + offset) / _BLOCK_WIDTH_CELLS)
            for offset in (-_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS)
        ]
        right = right.withColumn(block_col, F.explode(F.array(*block_bounds)))
    pairs = left.join(right, block_cols).where(F.col("one.cell") < F.col("other.cell"))
    return pairs.select(
        F.col("one.node").alias("a"), F.col("other.node").alias("b"), "one", "other"
    )


def _expand_to_subcell_pairs(pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    """Replace both cells of each pair with their subcells (at most eight per cell)."""
    parent = _vector(lambda axis: F.shiftright(F.col("cell")[axis], 1))
    for side in ("one", "other"):
        by_parent = subcells.select(parent.alias(side), F.struct("*").alias("part"))
        pairs = pairs.join(by_parent, side).drop(side).withColumnRenamed("part", side)
    return pairs


def _classify(pairs: DataFrame, chord: float) -> DataFrame:
    """Keep cell pairs that are confirmed as `linked`, and those whose sampled points are inconclusive."""
    left, right = F.col("one"), F.col("other")

    def is_within_chord(difference) -> Column:
        return (
            sum(difference(axis) * difference(axis) for axis in _AXES) <= chord * chord
        )

    def bounding_box_gap(axis: str) -> Column:
        return F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )

    is_linked = F.exists(
        left["points"],
        lambda p: F.exists(
            right["points"], lambda q: is_within_chord(lambda axis: p[axis] - q[axis])
        ),
    )
    both_sparse = all_of(
        cell["size"] <= SAMPLE_POINTS_PER_CELL for cell in (left, right)
    )
    return (
        pairs.where(is_within_chord(bounding_box_gap))
        .withColumn("linked", is_linked)
        .where(~both_sparse | F.col("linked"))
        .select(
            "a", "b", left["cell"].alias("one"), right["cell"].alias("other"), "linked"
        )
    )


def _vector(component) -> Column:
    return F.struct(*[component(axis).alias(axis) for axis in _AXES])


def _cell(cell_width: float) -> Column:
    return _vector(lambda axis: F.floor(F.col("point")[axis] / cell_width))


def _cartesian(latitude: str, longitude: str) -> Column:
    phi = F.radians(latitude)
    lam = F.radians(longitude)
    unit_vector = {
        "x": F.cos(phi) * F.cos(lam),
        "y": F.cos(phi) * F.sin(lam),
        "z": F.sin(phi),
    }
    return _vector(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)
