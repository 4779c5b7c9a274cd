"""Integer k-means (Lloyd's algorithm) for embeddings, using pairwise bisector tests to assign centroids.

A point x is closer to centroid b than to centroid a if and only if ``2(b - a)·x > |b|² - |a|²``. This normal
and threshold are precomputed for every pair. Starting from centroid 0, the best centroid so far is compared with
each remaining one, which takes k - 1 sign tests and one final distance computation. The arithmetic is exact, so
the result does not depend on partitioning or summation order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.errors import InputError, SettingError
from supplycast.llm.batches import sizes_to_offsets, sum_segments
from supplycast.llm.frames import with_struct_fields
from supplycast.sources.storage import materialize, stages_for_one_step

# Every task holds the normals of all centroid pairs in memory. This limit caps them at 256 MB.
MAX_NORMAL_ENTRIES = 1 << 25

# Sized so that a batch of points and their corresponding normals fit in the CPU cache.
_POINT_BATCH_SIZE = 512


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of ``dimensions`` finite components to integer points using ``floor(scale * x)``."""

    dimensions: int = 64
    scale: int = 256

    @property
    def limit(self) -> int:
        """The maximum absolute coordinate for which distances and sign tests cannot overflow int64."""
        return math.isqrt((2**63 - 1) // (4 * self.dimensions))

    def holds(self, embedding: str) -> Column:
        """Check that a vector has the expected dimensions and no null, NaN or infinite component."""
        is_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
        return F.coalesce(
            (F.array_size(embedding) == self.dimensions) & is_finite, F.lit(False)
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantize vectors to integer points. The vectors must satisfy ``holds``."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        if np.abs(scaled).max(initial=0) > self.limit:
            raise InputError(
                f"Components beyond {self.limit // self.scale} have no exact distance; lower the scale."
            )
        return scaled.astype(np.int64).reshape(-1, self.dimensions)


class NearestCentroidFinder:
    """Assigns points to their nearest centroid, breaking ties by lowest centroid index."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids

    @cached_property
    def _bisectors(self) -> tuple[np.ndarray, np.ndarray]:
        """The normal and threshold of every centroid pair, indexed by candidate and then by current best."""
        squared_norms = np.square(self.centroids).sum(axis=1)
        return (
            2 * (self.centroids[:, None] - self.centroids),
            squared_norms[:, None] - squared_norms,
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance to it."""
        normals, thresholds = self._bisectors
        assignments = np.zeros(len(points), np.int32)
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = points[start : start + _POINT_BATCH_SIZE]
            best = assignments[start : start + _POINT_BATCH_SIZE]
            for candidate in range(1, len(normals)):
                projections = np.einsum(
                    "ij,ij->i", batch, normals[candidate].take(best, axis=0)
                )
                best[projections > thresholds[candidate].take(best)] = candidate
        residuals = points - self.centroids.take(assignments, axis=0)
        return assignments, np.einsum("ij,ij->i", residuals, residuals)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: the centroids and each cluster's size and inertia (sum of squared distances)."""

    grid: Quantizer
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]


def _init_centroids(
    vectors: DataFrame, grid: Quantizer, k: int, seed: int
) -> np.ndarray:
    """Select the ``k`` points with the smallest id hashes. Hashes are uniform, so prefiltering keeps the sort small."""
    hashed = vectors.withColumn(
        "lot", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    )
    fraction = (2 * k + 32) / max(vectors.count(), 1)
    while True:
        candidates = (
            hashed
            if fraction >= 1
            else hashed.filter(F.col("lot") < f"{int(fraction * 2**64):016x}")
        )
        sample = (
            candidates.orderBy(F.asc_nulls_last("lot"), "vector").limit(k).toArrow()
        )
        if len(sample) == k or fraction >= 1:
            return grid.points(sample["vector"].combine_chunks())
        fraction *= 16


def _compute_cluster_sums(
    vectors: DataFrame, grid: Quantizer, centroids: np.ndarray
) -> np.ndarray:
    """Compute each cluster's point count, sum of squared distances and coordinate sums in one pass."""
    shape = len(centroids), grid.dimensions + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NearestCentroidFinder(centroids)
        sums = np.zeros(shape, object)
        for batch in batches:
            points = grid.points(batch["vector"])
            assignments, distances = finder.nearest(points)
            order = np.argsort(assignments)
            sizes = np.bincount(assignments, minlength=len(sums))
            sums[:, 0] += sizes
            sums[:, 1] += sum_segments(
                distances.take(order), sizes_to_offsets(sizes), object
            )
            sums[:, 2:] += sum_segments(
                points.take(order, axis=0), sizes_to_offsets(sizes)
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "amount": pa.array(sums.take(flat_indices).tolist(), pa.decimal128(38)),
            }
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell long, amount decimal(38, 0)"
    )
    totals = np.zeros(shape, object)
    for flat_index, total in partial_sums.groupBy("cell").sum("amount").collect():
        totals.flat[flat_index] = int(total)
    return totals


def fit_clustering(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    grid: Quantizer = Quantizer(),
) -> Clustering:
    """Run ``rounds`` k-means iterations, starting from the vectors with the smallest SHA-256 of ``seed:id``.

    Each iteration is one pass over all vectors, and tasks emit only per-cluster sums. A centroid is updated
    to the mean of its points, rounded down, or left unchanged if its cluster is empty.

    Vectors that fail ``grid.holds`` are dropped. With fewer vectors than ``clusters``, each becomes a centroid,
    and empty input yields no centroids. Duplicate rows all count. During initialisation, rows with the same id
    are ordered by vector, and null ids sort last. A quantized component beyond ``grid.limit`` raises
    ``InputError``, since its distances could overflow int64. Other columns are ignored.
    """
    if clusters < 1 or rounds < 0 or clusters**2 * grid.dimensions > MAX_NORMAL_ENTRIES:
        max_clusters = math.isqrt(MAX_NORMAL_ENTRIES // grid.dimensions)
        raise SettingError(
            f"clusters must lie between 1 and {max_clusters}, and rounds must not be negative."
        )
    valid_df = vectors.filter(grid.holds(embedding)).select(
        F.col(vec_id).alias("id"), F.col(embedding).alias("vector")
    )
    with stages_for_one_step(vectors.sparkSession):
        valid_df = materialize(valid_df)
        centroids = _init_centroids(valid_df, grid, clusters, seed)
        sums = _compute_cluster_sums(valid_df, grid, centroids)
        for _ in range(rounds):
            sizes = sums[:, :1]
            centroids = np.where(
                sizes > 0, sums[:, 2:] // np.maximum(sizes, 1), centroids
            ).astype(np.int64)
            sums = _compute_cluster_sums(valid_df, grid, centroids)
    return Clustering(grid, centroids, sums[:, 0].tolist(), sums[:, 1].tolist())


def with_clusters(
    vectors: DataFrame, model: Clustering, embedding: str = "embedding"
) -> DataFrame:
    """Add each row's nearest centroid as ``cluster`` and its squared ``distance``, dropping invalid vectors.

    Existing columns with these names are replaced and all others are kept. A model with no centroids yields no rows.
    """
    quantizer = model.grid
    finder = NearestCentroidFinder(model.centroids)

    @F.arrow_udf("cluster int, distance long")
    def nearest_centroid(batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            finder.nearest(quantizer.points(batch)), ["cluster", "distance"]
        )

    valid_df = vectors.filter(
        quantizer.holds(embedding) & F.lit(len(model.centroids) > 0)
    )
    return with_struct_fields(valid_df, nearest_centroid(embedding))
