"""Deterministic k-means in Spark SQL, independent of row order and partitioning.

Spark ML's ``KMeans`` samples its initial centroids per partition and runs only one initialization. Here multiple
runs share each pass, k-means++ sampling (Arthur and Vassilvitskii, 2007) uses hashes of row keys, and coordinates
are quantized to integers so that their sums are exact. Only aggregates per run and cluster are collected.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from supplycast.defaults import SEED
from supplycast.errors import SettingError
from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.functions.hashing import random_below
from supplycast.sources.storage import materialize, release

log = logging.getLogger(__name__)

N_INIT = 32

# Successive halving: at this interval, unconverged runs in the worse-scoring half are pruned.
_PASSES_PER_HALVING = 3

MAX_ITERATIONS = 100

_STEPS_PER_UNIT = 1 << 24

_Centroids = list[list[float]]


def _nearest(centroids_sql: str, n_dims: int) -> str:
    """Build SQL for the ``squared`` distance from ``_point`` to its nearest centroid, and its index (``centre``)."""
    squared_distance = " + ".join(
        f"(_point[{dim}] - c[{dim}]) * (_point[{dim}] - c[{dim}])"
        for dim in range(n_dims)
    )
    return f"array_min(transform({centroids_sql}, (c, n) -> named_struct('squared', {squared_distance}, 'centre', n)))"


def _centroids_literal(centroids: _Centroids) -> str:
    return array_of(
        array_of(f"{float(x)!r}D" for x in centroid) for centroid in centroids
    )


def _assign_nearest_centroids(
    points: DataFrame, runs: Mapping[int, _Centroids], n_dims: int
) -> DataFrame:
    """Return one row per point and run (``start``), with the point's nearest centroid in that run."""
    runs_sql = array_of(
        f"named_struct('start', {run_id}, 'centres', {_centroids_literal(centroids)})"
        for run_id, centroids in runs.items()
    )
    exploded = points.selectExpr("*", f"inline({runs_sql})")
    return exploded.selectExpr(
        *points.columns, "start", f"inline(array({_nearest('centres', n_dims)}))"
    )


def _init_centroids(
    points: DataFrame, k: int, n_dims: int, n_init: int, seed: int
) -> dict[int, _Centroids]:
    """Initialize each run with k-means++, using one pass per centroid and exponential keys for weighted sampling."""
    runs = {run_id: [] for run_id in range(n_init)}
    candidates = with_columns(
        points, start=f"explode(sequence(0, {n_init - 1}))"
    ).selectExpr("*", "1D AS squared")
    for centroid_index in range(k):
        exponential_sql = f"-ln(({random_below(2**52, seed, f'centre {centroid_index}', 'start', 'key')} + 0.5D) / {2**52})"
        sample_sql = (
            f"min_by(_point, struct({exponential_sql} / (copies * squared), key))"
        )
        for run_id, point in (
            candidates.filter("squared > 0")
            .groupBy("start")
            .agg(*to_aliased_columns(point=sample_sql))
            .collect()
        ):
            runs[run_id].append(point)
        candidates = _assign_nearest_centroids(points, runs, n_dims)
    return runs


def _run_lloyd_iterations(
    points: DataFrame, runs: dict[int, _Centroids], n_dims: int
) -> _Centroids:
    """Apply Lloyd's algorithm to all runs and return the best run's centroids, ordered by smallest key per cluster."""
    aggregates = to_aliased_columns(
        size="sum(copies)",
        sums=array_of(f"sum(copies * _point[{dim}])" for dim in range(n_dims)),
        first="min(key)",
        farthest="max(struct(squared, _point))",
    )
    # The total sum of squares is constant, so maximizing the between-cluster sum minimizes the within-cluster sum.
    scores, finished = {}, {}
    for iteration in range(1, MAX_ITERATIONS + 1):
        clusters_by_run = defaultdict(dict)
        for row in (
            _assign_nearest_centroids(points, runs, n_dims)
            .groupBy("start", "centre")
            .agg(*aggregates)
            .collect()
        ):
            clusters_by_run[row.start][row.centre] = row
        for run_id, clusters in clusters_by_run.items():
            scores[run_id] = (
                sum(
                    Fraction(total**2, row.size)
                    for row in clusters.values()
                    for total in row.sums
                ),
                -run_id,
            )
            centroids, farthest_point = (
                runs.pop(run_id),
                max(row.farthest for row in clusters.values())[1],
            )
            updated = [
                (
                    [total / clusters[i].size for total in clusters[i].sums]
                    if i in clusters
                    else farthest_point
                )
                for i in range(len(centroids))
            ]
            if updated == centroids or iteration == MAX_ITERATIONS:
                finished[run_id] = [
                    centroids[i]
                    for i in sorted(
                        clusters, key=lambda i, clusters=clusters: clusters[i].first
                    )
                ]
            else:
                runs[run_id] = updated
        if iteration % _PASSES_PER_HALVING == 0:
            best_run_ids = sorted([*runs, *finished], key=scores.get, reverse=True)
            best_run_ids = best_run_ids[
                : max(len(scores) >> iteration // _PASSES_PER_HALVING, 1)
            ]
            runs = {
                run_id: centroids
                for run_id, centroids in runs.items()
                if run_id in best_run_ids
            }
        if not runs:
            break
    if iteration == MAX_ITERATIONS:
        log.warning("The clusters had not settled after %d passes.", MAX_ITERATIONS)
    return finished[max(finished, key=scores.get)]


def with_clusters(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int,
    seed: int = SEED,
    n_init: int = N_INIT,
) -> DataFrame:
    """Add each row's ``cluster`` and its Euclidean ``distance`` from that cluster's centroid.

    Clusters are numbered from 0 by their smallest ``key``, and there are fewer than ``k`` only if there are
    fewer distinct points. The columns must be finite and standardized: they are rounded to about seven decimals.
    """
    if min(k, n_init, len(columns)) < 1:
        raise SettingError(
            "Clustering needs at least one cluster, one start and one column."
        )
    quantized = with_columns(
        rows,
        _point=array_of(
            f"bigint(rint({name} * {_STEPS_PER_UNIT}))" for name in columns
        ),
    )
    points = materialize(
        quantized.groupBy("_point").agg(
            *to_aliased_columns(copies="count(*)", key=f"min({key})")
        )
    )
    k = min(k, points.count())
    centroids = [[0.0] * len(columns)]
    if k:
        centroids = _run_lloyd_iterations(
            points, _init_centroids(points, k, len(columns), n_init, seed), len(columns)
        )
    release(points)
    assigned = with_columns(
        quantized, _nearest=_nearest(_centroids_literal(centroids), len(columns))
    )
    output_columns = {
        "cluster": "_nearest.centre",
        "distance": f"sqrt(_nearest.squared) / {_STEPS_PER_UNIT}",
    }
    return with_columns(assigned, output_columns).drop("_point", "_nearest")
