"""Test density clustering and connected components against brute-force results."""

import math
import random

import numpy as np
import pytest

from ratingflow.operators.components import connected_components
from ratingflow.operators.density import density_clusters
from tests.support import assert_same_rows

DEGREES_PER_METRE = 180 / (math.pi * 6_371_000)


def brute_force_clusters(rows, radius, min_neighbours):
    business_ids = [business_id for business_id, _, _ in rows]
    lat, lon = np.radians([row[1:] for row in rows]).T[:, :, None]
    haversines = np.sin((lat - lat.T) / 2) ** 2
    haversines += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversines.clip(0, 1))) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    labels = {}
    for start in sorted(np.flatnonzero(is_core), key=business_ids.__getitem__):
        stack = [start]
        while stack:
            if (index := stack.pop()) not in labels:
                labels[index] = business_ids[start]
                stack.extend(np.flatnonzero(adjacency[index] & is_core))
    for index, business_id in enumerate(business_ids):
        label = min(
            (labels[j] for j in np.flatnonzero(adjacency[index] & is_core)),
            default=None,
        )
        point_type = "core" if is_core[index] else "border" if label else "noise"
        yield business_id, adjacency[index].sum(), point_type, label


def assign_business_ids(coordinates):
    numbers = random.Random(0).sample(range(10**6), len(coordinates))
    return [
        (f"b{number}", *map(float, point))
        for number, point in zip(numbers, coordinates)
    ]


def make_businesses_df(spark, rows):
    return spark.createDataFrame(
        rows, "business_id string, latitude double, longitude double"
    )


@pytest.mark.parametrize(
    "radius, min_neighbours, leaf_sites", [(200, 5, 64), (120, 9, 4)]
)
def test_clusters_dense_areas_poles_and_antimeridian(
    spark, radius, min_neighbours, leaf_sites
):
    rng = np.random.default_rng(1)
    dense_area = (48, 11) + rng.normal(0, 90 * DEGREES_PER_METRE, (700, 2))
    sparse_area = (-33, 151) + rng.uniform(0, 3_500 * DEGREES_PER_METRE, (400, 2))
    antimeridian = (0, 180) + rng.normal(0, 400 * DEGREES_PER_METRE, (100, 2))
    antimeridian[:, 1] = (antimeridian[:, 1] + 180) % 360 - 180
    pole = np.c_[
        90 - rng.uniform(0, 600 * DEGREES_PER_METRE, 80), rng.uniform(-180, 180, 80)
    ]
    colocated = [(48.002, 11.0)] * 300 + [
        (-90, 0),
        (-90, 180),
        (-90, -45),
        (0, 180),
        (0, -180),
    ]
    rows = assign_business_ids(
        [*dense_area, *sparse_area, *antimeridian, *pole, *colocated]
    )
    actual_df = density_clusters(
        make_businesses_df(spark, rows), radius, min_neighbours, leaf_sites
    )
    assert_same_rows(actual_df, brute_force_clusters(rows, radius, min_neighbours))


def test_businesses_with_invalid_coordinates_are_noise(spark):
    coordinates = [(None, 1.0), (1.0, None), (90.1, 0.0), (0.0, -180.1)]
    coordinates += [(math.nan, 0.0), (0.0, math.inf)]
    rows = [(f"b{number}", *point) for number, point in enumerate(coordinates * 5)]
    assert_same_rows(
        density_clusters(make_businesses_df(spark, rows)),
        [(r[0], 0, "noise", None) for r in rows],
    )


def test_long_chains_and_star_graphs_are_single_components(spark):
    nodes = random.Random(2).sample(range(10**6), 6_000)
    groups = [nodes[:3_000], nodes[3_000:5_000], *zip(nodes[5_000::2], nodes[5_001::2])]
    edges = [(groups[1][0], node) for node in groups[1]] + [(-1, -1)]
    for chain in (groups[0], *groups[2:]):
        edges += zip(chain, chain[1:])
    actual_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert_same_rows(
        actual_df, [(node, min(group)) for group in groups for node in group]
    )
