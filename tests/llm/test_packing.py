"""Tests for packing document chunks into sequences with the minimum bin slack heuristic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from supplycast.llm.packing import solve_subset_sum, pack, plan_sequences
from tests.llm.corpus import documents, with_conflicting_columns

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=5)


def assert_gapless(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    solution = solve_subset_sum(histogram, capacity)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert solution <= Counter(histogram)


@given(HISTOGRAMS)
def test_plan_uses_every_chunk_once(histogram):
    plan = list(plan_sequences(histogram, 30))
    assert all(sum(combination.elements()) <= 30 for combination, _ in plan)
    assert (
        sum(
            (combination for combination, repeats in plan for _ in range(repeats)),
            Counter(),
        )
        == histogram
    )


def test_plan_for_a_trillion_chunks_is_compact_and_near_optimal():
    histogram = {
        length: int(2e9 * math.exp(-length / 500)) for length in range(1, 2049)
    }
    plan = list(plan_sequences(histogram, 2048))
    assert len(plan) < 10_000
    assert (
        sum(n for _, n in plan)
        <= 1.0001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_packing_is_independent_of_partitioning_with_ties_duplicates_and_skew(spark):
    rng = random.Random(2)
    rows = (
        [(n, 0, 7 if n % 3 == 0 else rng.randint(1, 40)) for n in range(900)]
        + [(5, 0, 9)] * 3
        + [(None, 0, 64)]
    )
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    chunks_df = with_conflicting_columns(chunks_df, "rank", "bucket", "offset", "count")
    packed = pack(chunks_df, 64).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows) and {
        row.rank for row in packed
    } == {"mine"}
    assert assert_gapless(packed, 64) <= math.ceil(sum(row[2] for row in rows) / 64) + 1
    assert Counter(pack(chunks_df.repartition(7), 64).collect()) == Counter(packed)
