"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from supplycast.llm import batches, components
from supplycast.llm.batches import WordCache, sum_segments, iter_slices
from supplycast.llm.chunks import cut
from supplycast.llm.frames import salted_join
from tests.llm.corpus import reference_connected_components


def test_iter_slices_bounds_size_without_splitting_values(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    values = ["", "abcd", "efgh", "x" * 50, "", "ijkl", "mnop", "qrst"]
    parts = [
        part.to_pylist()
        for part in iter_slices(
            pa.chunked_array([values[:5], [], values[5:]], pa.string())
        )
    ]
    assert sum(parts, []) == values
    assert all(sum(map(len, part[:-1])) < 10 for part in parts)


@given(st.lists(st.text(" \n.,aZé  字", max_size=12), min_size=1, max_size=5))
def test_chunks_concatenate_to_original_texts(texts):
    unique_chunks, indices, offsets = cut(pa.array(["skipped", *texts]).slice(1))
    assert [
        "".join(unique_chunks.take(indices[start:end]).to_pylist())
        for start, end in pairwise(offsets)
    ] == texts


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert sum_segments(np.zeros(0), np.array([0, 0])).tolist() == [0]


def test_word_cache_returns_correct_results_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: [cache_misses.append(word) or word.upper() for word in words],
        capacity=2,
    )
    results = [cache(pa.array(list(words))) for words in ("ab", "bc", "ac")]
    assert results == [["A", "B"], ["B", "C"], ["A", "C"]]
    assert cache_misses == ["a", "b", "c", "c"]


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id % 20) AS k")
    lookup_df = spark.range(10).selectExpr("id AS k", "-id AS v")
    joined_df = salted_join(skewed_df, lookup_df, "k", "id", "left")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "k", "left").collect()
    )


def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, many_partitions
):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (702, 702),
    ]
    rng.shuffle(edges)
    actual = components.connected_components(
        spark.createDataFrame([*edges, (None, 5)], "x long, y long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
