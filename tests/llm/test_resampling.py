"""Tests for importance resampling against a plain Python reference implementation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from supplycast.llm.resampling import (
    estimate_cutoff_bounds,
    fit_importance,
    gumbel_noise,
    with_sampling_rank,
    with_importance_weights,
)
from supplycast.llm.word_pairs import checksums
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def features(text: str | None) -> list[int]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        zlib.crc32(feature) for feature in (*words, *map(b" ".join, pairwise(words)))
    ]


def run_resampling(rows: list[tuple], target_texts: list[str | None]) -> list[tuple]:
    buckets = [[feature % 10_000 for feature in features(text)] for _, text in rows]
    source_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        feature % 10_000 for text in target_texts for feature in features(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log((target_counts[b] + 1) * source_total / ((n + 1) * target_total))
        )
        for b, n in source_counts.items()
    }
    results = []
    for (doc_id, _), doc_buckets in zip(rows, buckets):
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = (
            None
            if doc_id is None
            else weight
            + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        )
        results.append([doc_id, len(doc_buckets), weight, score, None])
    eligible = sorted(
        (row for row in results if row[1] >= 39 and row[0] is not None),
        key=lambda r: (-r[3], r[0]),
    )
    for rank, row in enumerate(eligible[: len(eligible) // 4], 1):
        row[4] = rank
    return sorted(map(tuple, results), key=repr)


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "Z", "9", "É", "漢", " ", "_", "\0", "w" * 31])
        ).map("".join)
    )
)
def test_checksums_match_reference_feature_hashes(texts):
    actual = checksums(pa.array(["skipped", *texts]).slice(1))
    for text, (start, end) in zip(texts, pairwise(actual.bounds), strict=True):
        assert [
            *actual.words[start:end],
            *actual.pairs[start:end][actual.follows[start:end]],
        ] == features(text)


def test_resampling_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 19,
        "w " * 20,
        "x" * 3_000_000,
        generate_text(rng, 100_000),
    ]
    texts += [
        generate_text(rng, rng.randint(5, 60), rng.choice(["abc", "xyz"]))
        for _ in range(200)
    ]
    rows = [
        *enumerate(texts),
        *list(enumerate(texts))[30:90],
        (None, texts[40]),
        (-5, texts[41]),
    ]
    target_texts = [None, "", *(generate_text(rng, 50, "xyz") for _ in range(20))]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "rank",
        "score",
        "weight",
        "position",
    )

    ranked_rows = with_sampling_rank(
        with_importance_weights(
            docs, fit_importance(docs, documents(spark, target_texts))
        ).drop("text")
    ).collect()
    assert sorted(
        (tuple(row[name] for name in RESULT_COLUMNS) for row in ranked_rows), key=repr
    ) == run_resampling(rows, target_texts)
    assert {(row.position, row.id, row["row"], row["a.b"]) for row in ranked_rows} == {
        ("mine",) * 4
    }


def test_ties_at_cutoff_are_broken_by_id(spark, many_partitions):
    tied_df = spark.range(1_001, numPartitions=5).select(
        F.col("id").alias("doc_id"), F.lit(20).alias("n_words")
    )
    ranked_df = with_sampling_rank(
        tied_df.withColumn("weight", -gumbel_noise("doc_id", 7)), share=0.29
    )
    assert {row.doc_id: row["rank"] for row in ranked_df.collect()} == {
        n: n + 1 if n < 290 else None for n in range(1_001)
    }


@pytest.mark.parametrize(
    ("accuracy", "margin", "most_inside"), [(2_000, None, 80), (5, 1e-4, 20_000)]
)
def test_bounds_contain_cutoff_regardless_of_sketch_accuracy(
    spark, accuracy, margin, most_inside
):
    scores = spark.range(20_000, numPartitions=4).selectExpr(
        "id * 7919 % 20000 AS score"
    )
    bounds = estimate_cutoff_bounds(scores, Fraction(1, 4), accuracy, margin)
    assert (
        bounds.wanted == 5_000
        and bounds.low <= 15_000 <= bounds.high
        and bounds.above == 19_999 - bounds.high
    )
    assert bounds.high - bounds.low < most_inside


def test_empty_or_too_small_input_samples_no_rows(spark):
    empty_df = documents(spark, [])
    small_df = documents(spark, ["word " * 30] * 3)
    assert (
        with_sampling_rank(
            with_importance_weights(empty_df, fit_importance(empty_df, small_df))
        ).collect()
        == []
    )
    assert [
        row["rank"]
        for row in with_sampling_rank(
            with_importance_weights(small_df, fit_importance(small_df, empty_df))
        ).collect()
    ] == [None] * 3
