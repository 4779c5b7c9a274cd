"""Tests for exact substring deduplication against a dictionary-based sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplycast.errors import SettingError
from supplycast.llm.batches import sizes_to_offsets
from supplycast.llm.repeats import (
    RepeatSearch,
    Shard,
    remove_repeated_spans,
    with_repeated_spans,
)
from supplycast.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_removal_masks(rows: list[tuple], length: int) -> list[np.ndarray]:
    """Return a boolean mask of the bytes to remove for each (id, text) row."""
    texts = [(text or "").encode() for _, text in rows]
    min_id_by_window = {}
    for (doc_id, _), data in zip(rows, texts):
        for start in range(len(data) - length + 1) if doc_id is not None else ():
            min_id_by_window[data[start : start + length]] = min(
                min_id_by_window.get(data[start : start + length], doc_id), doc_id
            )
    masks = [np.zeros(len(data), bool) for data in texts]
    for (doc_id, _), data, mask in zip(rows, texts, masks):
        for start in range(len(data) - length + 1) if doc_id is not None else ():
            if min_id_by_window[data[start : start + length]] < doc_id:
                mask[start : start + length] = True
    return masks


def runs_of(mask: np.ndarray) -> list[tuple]:
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )


def apply_removal_mask(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def group_batches_by_column(
    batches: list[pa.RecordBatch], column: str
) -> dict[int, list[pa.RecordBatch]]:
    groups = defaultdict(list)
    for batch in batches:
        for row_index, value in enumerate(batch[column].to_pylist()):
            groups[value].append(batch.slice(row_index, 1))
    return dict(sorted(groups.items()))


def simulate_shuffle(
    rows: list[tuple], search: RepeatSearch, n_merges: int
) -> dict[int, list[pa.RecordBatch]]:
    """Simulate the shuffles locally and return each merge task's input. Row indices serve as text hashes."""
    columns = {
        "id": [row[0] for row in rows],
        "text_hash": range(len(rows)),
        "text": [r[1].encode() for r in rows],
    }
    shards = [
        Shard.load(packed, 0) for packed in search.pack([pa.record_batch(columns)])
    ]
    anchors_by_group = group_batches_by_column(
        [
            search.name_anchors(shard, shard_id, 3)
            for shard_id, shard in enumerate(shards)
        ],
        "group",
    )
    rating_tables = [
        search.rate_anchors(pa.Table.from_batches(group))
        for group in anchors_by_group.values()
    ]
    runs = []
    for shard_id, rating_batches in group_batches_by_column(
        [batch for table in rating_tables for batch in table.to_batches()], "shard"
    ).items():
        ratings = np.frombuffer(
            b"".join(batch["ratings"][0].as_py() for batch in rating_batches), np.uint8
        )
        runs += search.sort(shards[shard_id], ratings, 3, n_merges)
    return group_batches_by_column(runs, "merge")


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255]), max_size=300),
    st.integers(1, 40),
    st.integers(0, 40),
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, limit, extra_depth):
    symbols = np.array(values, np.uint8)
    depth = limit + extra_depth
    order = build_suffix_array(symbols, depth)
    prefixes = [bytes(values[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(values))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)[:limit])
        for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(symbols, order, limit).tolist() == expected_lcp


def test_sorts_shard_too_large_for_packed_keys():
    symbols = np.random.default_rng(1).integers(1, 4, 1 << 21, np.uint8)
    prefixes = np.lib.stride_tricks.sliding_window_view(np.pad(symbols, (0, 30)), 30)[
        build_suffix_array(symbols, 30)
    ]
    assert (prefixes.view("S30")[1:] >= prefixes.view("S30")[:-1]).all()


@given(st.lists(st.lists(st.text("abé", max_size=3).map(str.encode)).map(sorted)))
def test_merging_runs_is_a_stable_sort(runs):
    keys = np.array([key for run in runs for key in run], "S6")
    merged = argsort_sorted_runs(
        keys, sizes_to_offsets(np.array(list(map(len, runs)), int))
    )
    assert merged.tolist() == np.argsort(keys, kind="stable").tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-2, 4), st.text("aab\0é", max_size=80)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 10),
    st.sampled_from([40, 64, 500]),
    st.sampled_from([1, 3, 1000]),
    st.sampled_from([2, 1000]),
)
def test_repeat_search_matches_reference_across_settings(
    rows, length, shard_bytes, hot_suffixes, merge_suffixes
):
    search = RepeatSearch(length, shard_bytes, merge_suffixes, hot_suffixes)
    masks = [np.zeros(len(text.encode()) + 1, bool) for _, text in rows]
    for batches in simulate_shuffle(rows, search, 2).values():
        for _, row_index, start, size in np.concatenate(
            list(search.merge(batches))
        ).tolist():
            masks[row_index][start : start + size] = True
    assert list(map(runs_of, masks)) == list(
        map(runs_of, reference_removal_masks(rows, length))
    )


def test_hot_suffixes_are_balanced_across_merge_tasks():
    rng = random.Random(2)
    line = "this line is one byte too short to be a repeat..."
    rows = [
        (n, rng.randbytes(20).hex() + line + rng.randbytes(20).hex())
        for n in range(600)
    ]

    def get_max_load_fraction(hot_suffixes: int) -> float:
        batches_by_task = simulate_shuffle(
            rows, RepeatSearch(shard_bytes=20_000, hot_suffixes=hot_suffixes), 16
        )
        loads = [
            sum(len(batch["run"][0].as_py()) for batch in batches)
            for batches in batches_by_task.values()
        ]
        return max(loads) / sum(loads)

    assert get_max_load_fraction(100) < 1.3 / 16 < 0.2 < get_max_load_fraction(10_000)


def test_shuffles_only_cross_shard_candidates_and_deduplicates_single_character_runs():
    rng = random.Random(3)
    search = RepeatSearch(shard_bytes=20_000, hot_suffixes=100)
    rows = [(n, rng.randbytes(2_000).hex()) for n in range(30)] + [
        (40, "=" * 50_000),
        (41, "=" * 50_000),
    ]
    shuffle_bytes = sum(
        len(batch["run"][0].as_py()) for batch in simulate_shuffle(rows, search, 1)[0]
    )
    assert 0 < shuffle_bytes < 3_000


def build_edge_case_corpus() -> list[tuple]:
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text * 9 for text in EDGE_CASE_TEXTS),
        *(text and text * 12 for text in EDGE_CASE_TEXTS),
    ]
    texts += [
        f"{generate_text(rng, 30)}{passage[rng.randint(0, 90) :]}{generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += [
        long_text,
        long_text[1_000:150_000],
        "z" * 49,
        "z" * 49,
        "y" * 50,
        "y" * 50,
        "y" * 9_000,
    ]
    # The first characters of these two texts share only their second UTF-8 byte.
    texts += ["è" + "q" * 49, "Ĩ" + "q" * 49]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    repeated_text = generate_text(rng, 40, "vwx")
    return [
        *rows,
        *rows[50:55],
        (None, passage),
        (None, repeated_text),
        (500, repeated_text * 2),
        (500, repeated_text),
        (2**62, repeated_text),
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 4_000, "merge_suffixes": 400, "hot_suffixes": 20}]
)
def test_edge_case_rows_match_reference(spark, sizes):
    rows = build_edge_case_corpus()
    search = RepeatSearch(**sizes)
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "repeats",
        "shard",
        "start",
        "spans",
    )
    result_rows = (
        with_repeated_spans(docs, search=search)
        .withColumn("kept", remove_repeated_spans())
        .collect()
    )
    expected = [
        (*row, runs_of(mask), apply_removal_mask(row[1], mask))
        for row, mask in zip(rows, reference_removal_masks(rows, 50))
    ]
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeats)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {(row.shard, row.start, row.spans, row["a.b"]) for row in result_rows} == {
        ("mine",) * 4
    }


def test_handles_empty_input(spark):
    assert (
        with_repeated_spans(documents(spark, []))
        .select(remove_repeated_spans())
        .collect()
        == []
    )


def test_rejects_invalid_settings():
    with pytest.raises(SettingError):
        RepeatSearch(shard_bytes=100)
