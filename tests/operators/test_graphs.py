import math
import random
from collections import defaultdict

import numpy as np
import pytest

from fieldmarts.operators.components import connected_components
from fieldmarts.operators.proximity import EARTH_RADIUS_KM, proximity_groups
from fieldmarts.session import create_small_dataframe

DEGREES_PER_KM = 180 / math.pi / EARTH_RADIUS_KM
RNG = random.Random(8)


def partition(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    assert all(label in members for label, members in groups.items())
    return {frozenset(members) for members in groups.values()}


def find_reference_components(nodes, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in nodes:
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(neighbours[node])
    return partition(labels.items())


def generate_point_cluster(count, east_km, north_km, radius_km):
    """Generate random (lat, lon) points in a disc whose centre is offset from latitude 0, longitude 0."""
    polar = [(radius_km * RNG.random(), RNG.uniform(0, math.tau)) for _ in range(count)]
    planar = [
        (north_km + r * math.sin(angle), east_km + r * math.cos(angle))
        for r, angle in polar
    ]
    return [(north * DEGREES_PER_KM, east * DEGREES_PER_KM) for north, east in planar]


def test_components_of_chains_stars_and_random_edges(spark):
    edges = [(n, n + 1) for n in range(3000)] + [(5000, 5001 + n) for n in range(1500)]
    edges += [
        (RNG.randrange(10_000, 12_000), RNG.randrange(12_000, 14_000))
        for _ in range(1500)
    ]
    node_labels = connected_components(
        create_small_dataframe(spark, [*edges, (-1, -1), (1, 0)], "a bigint, b bigint")
    ).collect()
    assert len(node_labels) == len({node for edge in edges for node in edge})
    assert partition(node_labels) == find_reference_components(
        [a for a, _ in edges], edges
    )


LAYOUTS = {
    "scattered": generate_point_cluster(700, 0, 0, 14),
    "crowds just out of reach": [
        *generate_point_cluster(400, 0, 0, 0.05),
        *generate_point_cluster(400, 0.601, 0, 0.05),
        *[(0.0, 0.0)] * 300,
    ],
    "crowds joined by a single pair": [
        *generate_point_cluster(400, 0.03, 0.1, 0.01),
        *generate_point_cluster(1, 0.1, 0.1, 0),
        *generate_point_cluster(1, 0.5999, 0.1, 0),
        *generate_point_cluster(400, 0.7, 0.1, 0.01),
    ],
    "poles and date line": [
        (89.999, 0.0),
        (89.999, 180.0),
        (90.0, 77.0),
        (-90.0, 0.0),
        (5.0, 179.999),
        (5.0, -180.0),
    ],
}


@pytest.mark.parametrize("places", LAYOUTS.values(), ids=LAYOUTS)
def test_proximity_groups_match_brute_force_haversine(spark, places):
    phi, lam = np.radians(places).T
    haversine = np.sin((phi[:, None] - phi) / 2) ** 2
    haversine += (
        np.outer(np.cos(phi), np.cos(phi)) * np.sin((lam[:, None] - lam) / 2) ** 2
    )
    nearby_pairs = np.argwhere(
        haversine <= math.sin(0.5 / EARTH_RADIUS_KM / 2) ** 2
    ).tolist()
    invalid_points = [
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (90.001, 0.0),
        (90.001, 0.0),
        (5.0, 180.001),
    ]
    rows = [(row_id, *point) for row_id, point in enumerate(places + invalid_points)]
    groups_df = proximity_groups(
        create_small_dataframe(spark, rows, "id bigint, lat double, lon double"),
        "id",
        "lat",
        "lon",
        0.5,
    )
    assert partition(groups_df.collect()) == find_reference_components(
        range(len(rows)), nearby_pairs
    )
