"""Test k-means clustering of materials and Jaccard similarity of their supplier sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from supplycast.errors import SettingError
from supplycast.features.profiles import CLUSTERING_FEATURES, STANDARDIZED_COLUMNS
from supplycast.operators import partitioning
from supplycast.operators.kmeans import with_clusters
from supplycast.operators.set_similarity import (
    generate_candidate_pairs,
    rank_members_by_frequency,
    find_similar_sets,
)
from supplycast.plans.blends_sql import MATERIAL_SEGMENTS
from supplycast.plans.material_groups import material_clusters
from tests.compare import run_sql
from tests.tables import read_report, receipt, write_tables


def assign_clusters(df, k: int) -> pd.DataFrame:
    return (
        with_clusters(df, ["x", "y"], "id", k)
        .toPandas()
        .sort_values("id", ignore_index=True)
    )


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.choice(5, 3_000, p=[0.6, 0.3, 0.07, 0.02, 0.01])
    points = np.array([[0, 0], [4, 0], [0, 5], [-6, -6], [9, 9]])[
        true_labels
    ] + rng.normal(0, 0.3, (3_000, 2))
    pdf = pd.DataFrame({"id": range(3_000), "x": points[:, 0], "y": points[:, 1]})
    result = assign_clusters(spark.createDataFrame(pdf).coalesce(1), 5)
    assert result.cluster.tolist() == pd.factorize(true_labels)[0].tolist()
    assert result.equals(
        assign_clusters(spark.createDataFrame(pdf[::-1]).repartition(7), 5)
    )


def test_kmeans_finds_global_optimum_on_small_input(spark):
    points = np.random.default_rng(1).normal(size=(9, 2))[[0, 0, 0, *range(9)]]
    pdf = pd.DataFrame({"id": range(12), "x": points[:, 0], "y": points[:, 1]})
    membership = (
        np.array([(0, 0, 0, 0, *labels) for labels in product(range(3), repeat=8)])[
            :, None
        ]
        == np.c_[:3]
    )
    between_ss = (
        np.square(membership @ points).sum(axis=-1)
        / np.maximum(membership.sum(axis=-1), 1)
    ).sum(axis=-1)
    result = assign_clusters(spark.createDataFrame(pdf), 3)
    assert np.square(result.distance).sum() == pytest.approx(
        np.square(points).sum() - between_ss.max()
    )


def test_materials_are_standardized_and_assigned_to_nearest_centroid(
    spark, medium_dir, tmp_path
):
    result = (
        material_clusters(spark, medium_dir, tmp_path)
        .toPandas()
        .set_index("rm_id")
        .sort_index()
    )
    profiles_sql = MATERIAL_SEGMENTS.replace("prediction_mapping", "receivals")
    profiles = (
        run_sql(profiles_sql, medium_dir).to_pandas().set_index("rm_id").sort_index()
    )
    log_features = np.log1p(profiles[list(CLUSTERING_FEATURES)].fillna(0).clip(lower=0))
    points = result[list(STANDARDIZED_COLUMNS)]
    assert_allclose(
        points,
        (log_features - log_features.mean()) / log_features.std(ddof=0),
        atol=1e-9,
    )

    centroids = points.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=-1)
    assert list(result.cluster.unique()) == [0, 1, 2, 3] and list(
        result.cluster
    ) == list(distances.argmin(axis=1))
    assert_allclose(result.distance, distances.min(axis=1), atol=2e-7)
    report = pd.DataFrame(read_report(tmp_path)["clusters"])
    assert list(report.n_materials) == list(np.bincount(result.cluster))
    assert_allclose(report[list(STANDARDIZED_COLUMNS)], centroids)


@pytest.mark.parametrize(
    ("weights", "clusters"),
    [([], []), ([5] * 3, [0] * 3), ([7, None, 7, -1], [0, 1, 0, 1])],
)
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, tmp_path, weights, clusters
):
    input_dir = write_tables(
        tmp_path,
        receivals=[
            receipt(n, "2024-05-01", weight) for n, weight in enumerate(weights)
        ],
    )
    rows = sorted(material_clusters(spark, input_dir).collect())
    assert [(row.cluster, row.distance, row.z_days_since_last) for row in rows] == [
        (n, 0, 0) for n in clusters
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(7, 10), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    rng = random.Random(2)
    sets = {
        set_id: {int(rng.expovariate(0.25)) for _ in range(rng.randint(1, 16))}
        for set_id in range(-20, 180)
    }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    df = spark.createDataFrame(
        [*rows, *rows[:99], (None, 1), (999, None), (5, None)], "who long, what long"
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), float(jaccard))
        for a, b in combinations(sets, 2)
        if (jaccard := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= threshold
    ]
    assert (
        sorted(find_similar_sets(df, "who", "what", float(threshold)).collect())
        == expected
        != []
    )


def test_supplier_shared_by_all_materials_generates_no_candidate_pairs(spark):
    members_expr = (
        "explode(concat(array(-1L), sequence(10 * id, 10 * id + id % 3))) AS member"
    )
    sets_df = spark.range(30_000).selectExpr("id AS set", members_expr)
    assert (
        generate_candidate_pairs(
            rank_members_by_frequency(sets_df), Fraction(1, 2)
        ).count()
        == 0
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(SettingError, match="threshold"):
        find_similar_sets(spark.range(1), "id", "id", 0)
