"""Tests for k-means clustering against a pure-Python integer implementation of Lloyd's algorithm."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplycast.errors import InputError, SettingError
from supplycast.llm.clustering import (
    Quantizer,
    NearestCentroidFinder,
    fit_clustering,
    with_clusters,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_kmeans(
    rows: list[tuple], clusters: int, rounds: int, dimensions: int
) -> tuple[list, list[tuple]]:
    """Return the centroids and an (id, cluster, squared distance) tuple for each valid row."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hashed_points = [
        (
            (
                "~"
                if vec_id is None
                else hashlib.sha256(f"2:{vec_id}".encode()).hexdigest()
            ),
            p,
        )
        for vec_id, p in valid_rows
    ]
    centroids = [point for _, point in sorted(hashed_points)[:clusters]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, point in valid_rows:
            members[nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(axis) // len(points) for axis in zip(*points)] or previous
            for points, previous in zip(members, centroids)
        ]
    return centroids, [
        (vec_id, *nearest(point, centroids)) for vec_id, point in valid_rows
    ]


COORDINATES = st.one_of(
    st.integers(-2, 2), st.sampled_from([-Quantizer(3).limit, Quantizer(3).limit])
)
POINTS = st.lists(
    st.lists(COORDINATES, min_size=3, max_size=3), min_size=1, max_size=12
)


@given(POINTS, POINTS)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(points, centroids):
    actual = NearestCentroidFinder(np.array(centroids)).nearest(np.array(points))
    assert list(zip(*(column.tolist() for column in actual))) == [
        nearest(point, centroids) for point in points
    ]


@pytest.mark.parametrize(("clusters", "partitions"), [(6, 7), (500, 1)])
def test_edge_case_rows_match_reference(spark, clusters, partitions):
    rng = random.Random(4)
    rows = [
        (n, [rng.randint(-3, 3) / 256 + rng.choice([0, 1e-3]) for _ in range(3)])
        for n in range(-20, 150)
    ]
    rows += [(200 + n, [0.5, -0.5, 0.0]) for n in range(80)] + rows[:30]
    rows += [
        (None, [9.0, 9.0, 9.0]),
        (3, [-4e5, 4e5, -0.0]),
        (300, None),
        (301, []),
        (302, [1.0] * 4),
    ]
    rows += [
        (310 + n, [0.0, invalid, 0.0])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "cluster", "lot", "vector"
    ).repartition(partitions)

    model = fit_clustering(vectors, clusters, rounds=3, grid=Quantizer(3))
    centroids, expected = reference_kmeans(rows, clusters, 3, 3)
    assert model.centroids.tolist() == centroids
    actual = with_clusters(vectors, model).collect()
    assert sorted(
        ((row.vec_id, row.cluster, row.distance) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert model.inertias == [
        sum(row[2] for row in expected if row[1] == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    assert sum(model.sizes) == len(expected) and {
        (row.lot, row.vector) for row in actual
    } == {("mine", "mine")}


def test_initializes_centroids_when_most_ids_are_null(spark):
    rows = [(None, [n / 256]) for n in range(900)] + [(1, [5.0])]
    model = fit_clustering(
        spark.createDataFrame(rows, SCHEMA), 3, rounds=0, grid=Quantizer(1)
    )
    assert model.centroids.tolist() == [[1280], [0], [1]]


def test_rejects_out_of_range_values_and_too_many_clusters(spark):
    with pytest.raises(InputError, match="lower the scale"):
        Quantizer(1).points(pa.array([[1e30]]))
    with pytest.raises(SettingError):
        fit_clustering(spark.createDataFrame([], SCHEMA), clusters=10_000)
