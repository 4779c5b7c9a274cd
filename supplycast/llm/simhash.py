"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs
in at most one bit, and matches exactly once that bit is masked as a wildcard. Each segment is therefore
indexed under all its one-wildcard variants, the index is self-joined, and the candidate pairs are verified.
Segments are twice as long as the k + 1 segments of a plain pigeonhole search, giving far fewer false positives.

No large group is expanded into all its pairs. Fingerprints are deduplicated before the search, and members of
an oversized bucket are connected through shared points of their Hamming balls, which is exact and linear.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns
from supplycast.llm.batches import map_slices
from supplycast.llm.components import connected_components
from supplycast.llm.frames import unique_column_name, sanitize_text
from supplycast.llm.shingles import shingle_hashes
from supplycast.operators.partitioning import look_up, repartition_for_fanout
from supplycast.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with up to this many distinct fingerprints are self-joined; larger ones use the Hamming ball search.
BUCKET_SIZE = 64

_HASH_BATCH_SIZE = 1 << 15


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, hashes in zip(bits, shingle_hashes(texts, shingle_words)):
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            batch = hashes[start : start + _HASH_BATCH_SIZE]
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        row[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(bits).view(np.int64))


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bitwise strict majority of the shingle hashes, or 0 for a text with no words."""
    if shingle_words < 1:
        raise SettingError(f"shingle_words must be at least 1, not {shingle_words}.")
    return map_slices(
        sanitize_text(text),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def _bitmask_literal(bits: Iterable[int]) -> str:
    return f"{np.uint64(sum(1 << bit for bit in bits)).view(np.int64)}L"


def _generate_variant_masks(max_distance: int) -> Iterator[tuple[str, str]]:
    """Yield a signature mask and a deduplication mask for each variant.

    A variant reports a pair only if it differs in a bit of the deduplication mask. Equal segments match in
    all their variants and are reported only by the first. For an even distance the last segment needs no
    wildcard: if every other segment differs in two bits, it must match exactly.
    """
    n_segments = max_distance // 2 + 1
    for start, end in pairwise(64 * i // n_segments for i in range(n_segments + 1)):
        if end == 64 and max_distance % 2 == 0:
            yield _bitmask_literal(range(start, end)), _bitmask_literal(range(64))
        else:
            for wildcard in range(start, end):
                yield _bitmask_literal(
                    set(range(start, end)) - {wildcard}
                ), _bitmask_literal(range(64) if wildcard == start else [wildcard])


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    flip_masks = (
        _bitmask_literal(bits)
        for distance in range(radius + 1)
        for bits in combinations(range(64), distance)
    )
    return fingerprints.selectExpr(
        "*", f"explode(array({', '.join(flip_masks)})) AS flip"
    ).selectExpr("id", "fingerprint ^ flip AS point")


def _find_edges_via_hamming_balls(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    Every such pair has a midpoint in both Hamming balls. All fingerprints near that point are within
    ``max_distance`` of its hub, so edges to the hub replace all pairs that share the point.
    """
    hubs = (
        _expand_hamming_ball(fingerprints, max_distance // 2)
        .groupBy("point")
        .agg(F.min("id").alias("hub"))
    )
    return (
        _expand_hamming_ball(fingerprints, max_distance - max_distance // 2)
        .join(hubs, "point")
        .filter("id != hub")
        .select("id", "hub")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``id`` pairs of distinct fingerprints within ``max_distance`` bits, enough to connect all such pairs."""
    if not 0 <= max_distance <= 4:
        raise SettingError(
            f"max_distance must lie between 0 and 4 bits, not {max_distance}."
        )
    signature_masks, dedup_masks = (
        f"array({', '.join(masks)})"
        for masks in zip(*_generate_variant_masks(max_distance))
    )
    index = (
        repartition_for_fanout(fingerprints, "fingerprint")
        .selectExpr("*", f"posexplode({signature_masks}) AS (variant, kept)")
        .selectExpr("id", "fingerprint", "variant", "fingerprint & kept AS signature")
    )
    bucket_keys = ["variant", "signature"]
    # Materializing the bucket sizes lets Spark broadcast them if they are few, and split skewed join partitions.
    collisions = materialize(
        index.join(
            materialize(index.groupBy(*bucket_keys).count().filter("count > 1")),
            bucket_keys,
        )
    )

    small_bucket_rows = collisions.filter(F.col("count") <= bucket_size)
    candidate_pairs = small_bucket_rows.join(
        small_bucket_rows.selectExpr(
            *bucket_keys, "id AS other_id", "fingerprint AS other"
        ),
        bucket_keys,
    )
    verified_pairs = candidate_pairs.filter(
        f"id < other_id AND bit_count(fingerprint ^ other) <= {max_distance}"
        f" AND (fingerprint ^ other) & {dedup_masks}[variant] != 0"
    )
    large_bucket_rows = (
        collisions.filter(F.col("count") > bucket_size)
        .select("id", "fingerprint")
        .distinct()
    )
    return verified_pairs.select("id", "other_id").union(
        _find_edges_via_hamming_balls(large_bucket_rows, max_distance)
    )


def simhash_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Ids must be integers. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Rows that share an id are one document, so they share a component. A row with a null id matches
    nothing and has a null component. Texts are never truncated, and empty input gives empty output.
    Other columns are ignored.
    """
    hashed = docs.select(
        F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed)
    fingerprints = materialize(
        hashed.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("id"))
    )
    doc_nodes = materialize(look_up(hashed, fingerprints, ["fingerprint"]))

    multi_node_docs = (
        doc_nodes.groupBy("doc_id")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last")
    )
    edges = find_hamming_edges(fingerprints, max_distance).union(
        doc_nodes.join(multi_node_docs, "doc_id").select("id", "first")
    )
    grouped = look_up(doc_nodes, connected_components(edges).toDF("id", "root"), ["id"])
    return grouped.selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(root, id), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_groups` component, with all its columns.

    Ties between rows with that id are broken by the smallest content hash. All rows with a null id are kept.
    """
    groups = simhash_groups(docs, doc_id, text, shingle_words, max_distance)
    doc_stats = (
        groups.dropna()
        .groupBy("doc_id")
        .agg(*to_aliased_columns(leads="doc_id = min(component_id)", n="count(*)"))
    )
    # Select only ids with rows to drop. They are often few enough to broadcast, which avoids shuffling the texts.
    duplicate_ids = materialize(
        doc_stats.filter("NOT leads OR n > 1").select("doc_id", "leads")
    )
    join_key = unique_column_name(docs, "other")

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            ids.select(F.col("doc_id").alias(join_key)),
            F.col(doc_id) == F.col(join_key),
            how,
        )

    if duplicate_ids.filter("leads").isEmpty():
        return filter_docs(duplicate_ids, "anti")
    row_struct = F.struct(docs["*"])
    duplicates_by_id = filter_docs(duplicate_ids.filter("leads"), "semi").groupBy(
        F.col(doc_id).alias(join_key)
    )
    deduplicated = duplicates_by_id.agg(
        F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias("row")
    )
    return filter_docs(duplicate_ids, "anti").union(deduplicated.select("row.*"))
