"""Tests for near-duplicate document detection with SimHash."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from supplycast.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def slow_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = Counter(
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), n) for shingle, n in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def collect_hamming_links(
    spark, fingerprints: list[int], *args: int
) -> list[tuple[int, int]]:
    df = spark.createDataFrame(
        [(n, value - 2**63) for n, value in enumerate(fingerprints)],
        "id long, fingerprint long",
    )
    return [tuple(sorted(edge)) for edge in find_hamming_edges(df, *args).collect()]


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_match_brute_force(spark, clustered, distance):
    assert set(
        collect_hamming_links(spark, clustered, distance, 1000)
    ) == find_close_pairs(clustered, distance)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_oversized_buckets_preserve_connected_components(spark, clustered, distance):
    edges = collect_hamming_links(spark, clustered, distance, 2)
    pairs = find_close_pairs(clustered, distance)
    nodes = range(len(clustered))
    assert set(edges) <= pairs and reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)


def test_large_bucket_has_bounded_edges_per_node(spark):
    edges = collect_hamming_links(spark, list(range(4096)), 2)
    # Each node shares 13 points of its Hamming ball and pairs with 12 others in small buckets (each pair counted once).
    assert (
        len(edges) <= (13 + 12 / 2) * 4096
        and len({node for edge in edges for node in edge}) == 4096
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "to and fro " * 300_000,
        *(f"{long_text} {generate_text(rng, n)}" for n in range(30)),
    ]
    fingerprints = list(map(slow_simhash, texts))
    rows = collect_sorted_by_id(
        simhash_groups(with_conflicting_columns(documents(spark, texts), "root"))
    )
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    expected = reference_connected_components(
        range(len(texts)), find_close_pairs(fingerprints, 2)
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < len(set(fingerprints))


def test_deduplicates_rows_with_same_text_or_id(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (3, "d e f"),
        (4, "d e f"),
        (4, "g h i"),
        (5, "g h i"),
        (6, "j"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "j")], "doc_id long, text string"),
        "leads",
        "fingerprint",
    )
    assert [row.component_id for row in collect_sorted_by_id(simhash_groups(docs))] == [
        1,
        1,
        1,
        3,
        3,
        3,
        3,
        6,
        None,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted_by_id(deduplicated_df)
    ] == [1, 3, 6, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
