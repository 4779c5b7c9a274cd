"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity at least t are within a squared distance of 2 - 2t. A random rotation spreads
that distance evenly over the coordinates, which are then split into blocks. At least one block stays
within its proportional share of the distance, so per-block range joins find every link (matching pair). Each
candidate is verified by its exact cosine similarity, and only in the block where its two vectors are closest.

All vectors with the same label are sent once to a single task. Oversized labels are split into tiles, and each
task processes a pair of tiles. Within a task, each block is indexed by a k-d tree, and a vector is compared only
with the leaves within its search radius. Tasks emit link counts and spanning edges rather than all matching pairs.

Large groups of duplicates are never compared pairwise. Exact duplicates are merged first. Near duplicates within
half the threshold angle of a centroid form a dense cluster (``clump``), whose members are guaranteed to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.llm.batches import mix64
from supplycast.llm.components import connected_components, merge_labels
from supplycast.llm.frames import get_shuffle_partitions
from supplycast.operators.partitioning import look_up
from supplycast.sources.storage import materialize, release

_GROUP_KEYS = ["label", "size"]

# Two hashes of (label, vector) serve as a surrogate join key.
_VECTOR_HASHES = {
    "lot": "xxhash64(label, vector)",
    "second_lot": "xxhash64(1, label, vector)",
}

# Intermediate arrays are allocated for this many vectors at a time.
_ROW_BATCH_SIZE = 4096

# Minimum number of sampled members per dense cluster. This also bounds the number of clusters.
_DENSE_CLUSTER_WITNESSES = 8

# Larger than the float32 rounding error of any squared distance.
_TOLERANCE = 1e-5


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squares cannot overflow. Cosines are unchanged."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _group_row_indices(table: pa.RecordBatch | pa.Table) -> dict[tuple, np.ndarray]:
    """Return the row indices of each (label, size) group."""
    return table.select(_GROUP_KEYS).to_pandas().groupby(_GROUP_KEYS).indices


def _build_kd_tree_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int
) -> list[np.ndarray]:
    """Partition row indices into k-d tree leaves by recursive median splits on the highest-variance axis."""
    if len(indices) <= leaf_size:
        return [indices]
    subset = points.take(indices, axis=0)
    halves = np.array_split(
        indices.take(
            np.argpartition(subset[:, subset.var(axis=0).argmax()], len(indices) // 2)
        ),
        2,
    )
    return [
        leaf
        for half in halves
        for leaf in _build_kd_tree_leaves(points, half, leaf_size)
    ]


def range_join(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    max_sq_dist: float,
    leaf_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of ``left`` indices, ``right`` indices and a mask of pairs within squared distance ``max_sq_dist``.

    Each matching pair is reported once. If ``right`` is None, the left rows are self-joined.
    """
    leaves = _build_kd_tree_leaves(points, left, leaf_size)
    probes = np.concatenate(leaves) if right is None else right
    probe_coords = points.take(probes, axis=0).T.copy()
    probe_offset = 0
    # Augment the points with two coordinates so that a single matrix product gives squared distances.
    squared_norms = np.einsum("ij,ij->i", points, points)
    ones = np.ones(len(points), points.dtype)
    left_aug = np.column_stack([-2 * points, squared_norms, ones])
    right_aug = np.column_stack([points, ones, squared_norms])
    for leaf in filter(len, leaves):
        leaf_points = points.take(leaf, axis=0)
        bbox_sq_dists = np.zeros(len(probes) - probe_offset, points.dtype)
        for values, low, high in zip(
            probe_coords[:, probe_offset:],
            leaf_points.min(axis=0),
            leaf_points.max(axis=0),
        ):
            bbox_sq_dists += np.square(values - values.clip(low, high))
        candidates = np.flatnonzero(bbox_sq_dists <= max_sq_dist)
        for start in range(0, len(candidates), _ROW_BATCH_SIZE):
            batch = candidates[start : start + _ROW_BATCH_SIZE]
            right_rows = probes.take(batch + probe_offset)
            in_range = (
                left_aug.take(leaf, axis=0) @ right_aug.take(right_rows, axis=0).T
                <= max_sq_dist
            )
            if right is None:
                in_range[:, : len(leaf)] &= (
                    np.arange(len(leaf))[:, None] < batch[: len(leaf)]
                )
            yield leaf, right_rows, in_range
        probe_offset += len(leaf) if right is None else 0


@dataclass(frozen=True)
class PigeonholeJoin:
    """Links vectors with cosine similarity of at least ``threshold``. The other settings affect only performance.

    Each block has ``block_size`` coordinates, and its k-d tree leaves hold up to ``leaf_rows`` vectors. A tile holds
    ``tile_bytes`` of vectors, at four bytes per component, and each vector is replicated once per tile of its label.
    A task needs about 16 times ``tile_bytes`` of memory. Dense cluster detection samples about ``sample_rows`` vectors.
    """

    threshold: float = 0.93
    block_size: int = 16
    leaf_rows: int = 256
    tile_bytes: int = 32 << 20
    sample_rows: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise SettingError(
                f"threshold must lie between -1 and 1, not {self.threshold}."
            )
        if min(
            self.block_size, self.leaf_rows, self.tile_bytes
        ) < 1 or self.block_size & (self.block_size - 1):
            raise SettingError(
                "block_size must be a power of two, and leaf_rows and tile_bytes positive."
            )

    def _in_clump(self, cosines: np.ndarray) -> np.ndarray:
        return cosines >= np.sqrt((1 + self.threshold) / 2) + _TOLERANCE

    def clump_centres(self, sample: pa.Table) -> dict[tuple, list[np.ndarray]]:
        """Return the unit centroids of the sample's dense clusters per (label, size), largest cluster first."""
        centroids = {}
        for group, indices in _group_row_indices(sample).items():
            vectors = _l2_normalize(_to_scaled_matrix(sample["vector"].take(indices)))
            is_close = self._in_clump(vectors @ vectors.T)
            while (
                members := is_close[is_close.sum(axis=1).argmax()].copy()
            ).sum() >= _DENSE_CLUSTER_WITNESSES:
                centroids.setdefault(group, []).append(
                    _l2_normalize(vectors[members].sum(axis=0))
                )
                is_close[:, members] = False
        return centroids

    def with_clumps(
        self, batch: pa.RecordBatch, centroids: dict[tuple, list[np.ndarray]]
    ) -> pa.RecordBatch:
        """Add a ``clump`` column with the 1-based index of the first centroid close to each vector, or 0 if none."""
        cluster_ids = np.zeros(len(batch), np.int32)
        for group, indices in _group_row_indices(batch).items():
            if group in centroids:
                is_close = self._in_clump(
                    _l2_normalize(_to_scaled_matrix(batch["vector"].take(indices)))
                    @ np.transpose(centroids[group])
                )
                cluster_ids[indices] = is_close.any(axis=1) * (
                    is_close.argmax(axis=1) + 1
                )
        return batch.append_column("clump", pa.array(cluster_ids))

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector with a randomised Hadamard transform, L2-normalise it and split it into blocks."""
        width = max(1 << (vectors.shape[1] - 1).bit_length(), self.block_size)
        rotated = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        rotated *= np.where(
            mix64(np.arange(1, width + 1, dtype=np.uint64)) & 1, 1.0, -1.0
        )
        for _ in range(width.bit_length() - 1):
            rotated = np.hstack(
                [rotated[:, ::2] + rotated[:, 1::2], rotated[:, ::2] - rotated[:, 1::2]]
            )
        return (
            _l2_normalize(rotated)
            .astype(np.float32)
            .reshape(len(rotated), -1, self.block_size)
        )

    def _candidates(
        self,
        blocks: np.ndarray,
        left: np.ndarray,
        right: np.ndarray | None,
        cluster_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the union of the per-block range joins, excluding pairs within the same dense cluster."""
        max_sq_dist = (2 - 2 * self.threshold) / blocks.shape[1] + _TOLERANCE
        for block_idx in range(blocks.shape[1]):
            for left_rows, right_rows, in_range in range_join(
                blocks[:, block_idx].copy(), left, right, max_sq_dist, self.leaf_rows
            ):
                if cluster_ids[left_rows].any():
                    in_range &= (
                        cluster_ids[left_rows, None] != cluster_ids[right_rows]
                    ) | (cluster_ids[right_rows] == 0)
                pairs = np.flatnonzero(in_range)
                for start in range(0, len(pairs), _ROW_BATCH_SIZE):
                    left_idx, right_idx = np.divmod(
                        pairs[start : start + _ROW_BATCH_SIZE], len(right_rows)
                    )
                    a = left_rows.take(left_idx)
                    b = right_rows.take(right_idx)
                    diffs = blocks.take(a, axis=0) - blocks.take(b, axis=0)
                    is_closest_block = (
                        np.einsum("ijk,ijk->ij", diffs, diffs).argmin(axis=1)
                        == block_idx
                    )
                    yield a[is_closest_block], b[is_closest_block]

    def compare(self, tiles: pa.Table) -> pa.Table:
        """Join two tiles, or self-join one. Return each linked vector's new link count and local component id."""
        tiles = tiles.sort_by("id")
        vectors = tiles["vector"]
        tile_ids, cluster_ids, copy_counts = (
            tiles[name].to_numpy() for name in ("tile", "clump", "copies")
        )
        batches = (
            vectors.slice(start, _ROW_BATCH_SIZE)
            for start in range(0, len(tiles), _ROW_BATCH_SIZE)
        )
        blocks = np.concatenate(
            [self.blocks(_to_scaled_matrix(batch)) for batch in batches]
        )
        low, high = (tiles[side][0].as_py() for side in ("low_tile", "high_tile"))
        left = np.flatnonzero(tile_ids == low)
        right = np.flatnonzero(tile_ids == high) if high != low else None

        n_links = np.zeros(len(tiles), np.int64)
        labels = np.arange(len(tiles))
        for a, b in self._candidates(blocks, left, right, cluster_ids):
            if len(a):
                vectors_a = _to_scaled_matrix(vectors.take(a))
                vectors_b = _to_scaled_matrix(vectors.take(b))
                norms = np.linalg.norm(vectors_a, axis=1) * np.linalg.norm(
                    vectors_b, axis=1
                )
                is_match = (
                    np.einsum("ij,ij->i", vectors_a, vectors_b) / norms
                    >= self.threshold
                )
                a, b = a[is_match], b[is_match]
                np.add.at(
                    n_links,
                    np.concatenate([a, b]),
                    copy_counts.take(np.concatenate([b, a])),
                )
                labels = merge_labels(labels, a, b)
        link_counts = tiles.select(["id", *_VECTOR_HASHES]).append_column(
            "n_links", [n_links]
        )
        return link_counts.append_column("reaches", tiles["id"].take(labels)).filter(
            n_links > 0
        )


def _assign_dense_clusters(distinct_df: DataFrame, join: PigeonholeJoin) -> DataFrame:
    sample_df = distinct_df.where(
        F.pmod("lot", F.lit(max(distinct_df.count(), 1))) < join.sample_rows
    )
    centroids = join.clump_centres(sample_df.toArrow().sort_by("lot"))
    unclustered_df = distinct_df.withColumn("clump", F.lit(0))
    if not centroids:
        return unclustered_df
    schema = unclustered_df.schema.toNullable()
    clustered_df = materialize(
        distinct_df.mapInArrow(
            lambda batches: (join.with_clumps(b, centroids) for b in batches), schema
        )
    )
    release(distinct_df)
    return clustered_df


def _count_intra_cluster_links(vectors: DataFrame) -> DataFrame:
    members = vectors.where("clump > 0").drop("vector")
    cluster_keys = [*_GROUP_KEYS, "clump"]
    totals = members.groupBy(cluster_keys).agg(
        *to_aliased_columns(total="sum(copies)", reaches="min(id)")
    )
    return look_up(members, totals, cluster_keys, "inner").selectExpr(
        "id", *_VECTOR_HASHES, "total - copies AS n_links", "reaches"
    )


def replicate_to_tile_pairs(vectors: DataFrame, tile_bytes: int) -> DataFrame:
    """Replicate each vector per tile of its label. A dense cluster gets its own tiles, never paired with each other."""
    partition_clause = f"PARTITION BY {', '.join(_GROUP_KEYS)}"
    tile_layout = vectors.groupBy(*_GROUP_KEYS, "clump").agg(
        *to_aliased_columns(fill=f"count(*) * size * 4 / {tile_bytes}")
    )
    tile_layout = with_columns(
        with_columns(tile_layout, tiles="ceil(fill)"),
        first=f"sum(tiles) OVER ({partition_clause} ORDER BY clump) - tiles",
        all_tiles=f"sum(tiles) OVER ({partition_clause})",
        crowded=f"sum(fill) OVER ({partition_clause}) > 1",
    )
    tiled_df = (
        look_up(
            vectors, materialize(tile_layout.where("crowded")), [*_GROUP_KEYS, "clump"]
        )
        .selectExpr("*", "if(clump > 0, coalesce(tiles, 0), 0) AS skipped")
        .fillna({"first": 0, "tiles": 1, "all_tiles": 1})
        .where("all_tiles > skipped")
        .selectExpr(
            "*",
            "first + pmod(lot, tiles) AS tile",
            "explode(sequence(0, all_tiles - skipped - 1)) AS turn",
        )
        .selectExpr("*", "if(turn < first, turn, turn + skipped) AS partner")
    )
    pair_cols = to_aliased_columns(
        low_tile="least(tile, partner)", high_tile="greatest(tile, partner)"
    )
    return tiled_df.select(*vectors.columns, "tile", *pair_cols)


def _count_links_by_join(vectors: DataFrame, join: PigeonholeJoin) -> DataFrame:
    pair_keys = [*_GROUP_KEYS, "low_tile", "high_tile"]
    tile_pairs = (
        replicate_to_tile_pairs(vectors, join.tile_bytes)
        .repartition(get_shuffle_partitions(vectors), *pair_keys)
        .groupBy(pair_keys)
    )
    return tile_pairs.applyInArrow(
        lambda tiles: join.compare(tiles),
        "id long, lot long, second_lot long, n_links long, reaches long",
    )


def embedding_groups(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    join: PigeonholeJoin = PigeonholeJoin(),
) -> DataFrame:
    """Group near duplicates, returning each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Rows are compared if they have the same label and vector length, or just the same length if ``label`` is None.
    ``component_id`` is the smallest id in the connected component, and the row with that id is marked ``kept``.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros or has a null or
    non-finite element. If the id is null, ``component_id`` and ``kept`` are null too. Identical vectors are
    linked to each other, as are duplicate rows. Vectors may have any length, and empty input produces empty
    output. Other columns are ignored.
    """
    vector_col = F.col(embedding)
    if vectors.select(vector_col).dtypes[0][1] != "array<float>":
        vector_col = vector_col.cast("array<double>")
    label_col = F.lit(0) if label is None else F.col(label)
    df = vectors.select(
        F.col(vec_id).alias("vec_id"),
        label_col.cast("string").alias("label"),
        vector_col.alias("vector"),
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL"
        " AND (exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))) IS TRUE"
    )
    dedup_aggs = F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")
    distinct_df = df.where(is_valid).groupBy("label", "vector").agg(*dedup_aggs)
    distinct_df = _assign_dense_clusters(
        materialize(with_columns(distinct_df, _VECTOR_HASHES, size="size(vector)")),
        join,
    )

    link_counts = materialize(
        _count_links_by_join(distinct_df, join).union(
            _count_intra_cluster_links(distinct_df)
        )
    )
    totals = link_counts.groupBy(*_VECTOR_HASHES).agg(F.sum("n_links").alias("n_links"))
    components = connected_components(link_counts.select("id", "reaches")).toDF(
        "id", "root"
    )
    results = (
        distinct_df.join(totals, list(_VECTOR_HASHES), "left")
        .join(components, "id", "left")
        .selectExpr(
            *_VECTOR_HASHES,
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, id) AS root",
        )
    )
    row_hashes = materialize(
        df.where(is_valid).select("vec_id", *to_aliased_columns(_VECTOR_HASHES))
    )
    valid_df = look_up(row_hashes, results, list(_VECTOR_HASHES)).select(
        "vec_id", "n_links", "root"
    )
    invalid_df = df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "bigint(vec_id) AS root"
    )
    return valid_df.union(invalid_df).selectExpr(
        "vec_id", "n_links", "root AS component_id", "vec_id = root AS kept"
    )
