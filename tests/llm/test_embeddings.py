"""Tests for near-duplicate embedding detection using the subspace pigeonhole join."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from supplycast.llm.embeddings import (
    PigeonholeJoin,
    embedding_groups,
    replicate_to_tile_pairs,
    range_join,
)
from supplycast.llm.jobs_sql import EMBEDDING_GROUPS
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors with intra-cluster cosine similarities above and below 0.93, a third of them in one cluster."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(12, dimensions))[
        np.where(np.arange(count) % 3 == 0, 0, rng.integers(12, size=count))
    ]
    vectors = centres + rng.normal(size=(count, dimensions)) * rng.uniform(
        0, 0.45, (count, 1)
    )
    vectors *= rng.uniform(1, 9, (count, 1))
    vectors[-20:] = vectors[:2].repeat(10, axis=0)
    return vectors


@pytest.mark.parametrize(
    ("size", "join"),
    [
        (64, PigeonholeJoin()),
        (24, PigeonholeJoin(block_size=8, leaf_rows=7, tile_bytes=50 * 96)),
        (
            16,
            PigeonholeJoin(
                block_size=8, leaf_rows=30, tile_bytes=50 * 64, sample_rows=0
            ),
        ),
        (
            5,
            PigeonholeJoin(
                threshold=0.98, block_size=2, leaf_rows=8, tile_bytes=40 * 20
            ),
        ),
    ],
)
def test_links_and_components_match_brute_force(spark, size, join):
    vectors = generate_clustered_vectors(400, size)
    labels = np.arange(400) % 2
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= join.threshold)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(400), zip(*np.nonzero(adjacency))
    )
    df = spark.createDataFrame(
        list(zip(range(400), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = collect_sorted_by_id(
        embedding_groups(
            with_conflicting_columns(df, "vector", "size", "n_links"), join=join
        ),
        "vec_id",
    )
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(400)
    ]


def test_range_join_emits_each_match_once_and_prunes_most_comparisons():
    points = np.random.default_rng(0).normal(0, 0.125, (900, 4))
    max_squared_distance = 0.008
    pair_counts = np.zeros((900, 900), int)
    n_comparisons = 0
    for left_rows, right_rows, matches in range_join(
        points, np.arange(900), None, max_squared_distance, 8
    ):
        pair_counts[np.ix_(left_rows, right_rows)] += matches
        n_comparisons += matches.size
    expected = (
        np.square(points[:, None] - points).sum(axis=2) <= max_squared_distance
    ) & ~np.eye(900, dtype=bool)
    assert (
        pair_counts + pair_counts.T == expected
    ).all() and n_comparisons < 0.1 * 900**2 / 2


def test_joining_large_tiles_counts_every_link_once():
    vectors = generate_clustered_vectors(3000, 32)
    ids = np.arange(3000)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = np.zeros_like(ids)
    for low, high in [(0, 0), (0, 1), (1, 1)]:
        constants = {
            "low_tile": low,
            "high_tile": high,
            "clump": 0,
            "copies": 1,
            "second_lot": 0,
        }
        columns = {name: np.full(len(ids), value) for name, value in constants.items()}
        tiles = pa.table(
            {"id": ids, "lot": ids, "tile": ids % 2, "vector": list(vectors), **columns}
        )
        result = PigeonholeJoin().compare(tiles.filter(np.isin(ids % 2, [low, high])))
        link_counts[result["id"].to_numpy()] += result["n_links"].to_numpy()
    assert (
        link_counts.any()
        and (link_counts == (normalized @ normalized.T >= 0.93).sum(axis=1) - 1).all()
    )


def test_vector_is_replicated_once_per_tile_of_its_label(spark):
    vectors = spark.range(1_080_000).selectExpr(
        "id < 80000 AS label", "64 AS size", "0 AS clump", "id AS lot"
    )
    counts_df = (
        replicate_to_tile_pairs(vectors, PigeonholeJoin().tile_bytes)
        .groupBy("label")
        .count()
    )
    assert dict(counts_df.collect()) == {True: 80_000, False: 8 * 1_000_000}


def test_large_near_duplicate_group_is_linked_without_pairwise_comparisons(spark):
    class NoComparisonJoin(PigeonholeJoin):
        def compare(self, tiles):
            raise AssertionError("A clump was compared with itself.")

    vectors = 1 + np.random.default_rng(0).normal(0, 0.05, (600, 16))
    df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    groups_df = embedding_groups(
        df, join=NoComparisonJoin(tile_bytes=50 * 64, sample_rows=40)
    )
    assert groups_df.select("n_links", "component_id").distinct().collect() == [
        (599, 0)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, -0.0], 1),
        *[(32, [1.0, 0.1], 1)] * 2,
        (None, [1.0, 0.0], 1),
    ]
    linked = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
        (32, 3, 30, False),
        (None, 0, None, None),
    ]
    assert (
        collect_sorted_by_id(
            embedding_groups(spark.createDataFrame(rows, SCHEMA)), "vec_id"
        )
        == singletons + linked
    )


def test_handles_no_label_column_and_empty_input(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [2.0, 0.1], None)], SCHEMA)
    assert collect_sorted_by_id(embedding_groups(df, label=None), "vec_id") == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert embedding_groups(df.limit(0)).collect() == []
