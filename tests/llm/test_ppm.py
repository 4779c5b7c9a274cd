"""Tests for language model scoring using prediction by partial matching (PPM)."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from supplycast.llm.lookups import KeyExtractor, split_into_blocks
from supplycast.llm.ppm import fit_language_model, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    get_physical_plan,
    with_conflicting_columns,
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class ReferenceModel:
    """Reference implementation of standard PPM, with an explicit set of excluded bytes."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.counts[context[start:]][symbol] += 1

    def steps(self, text):
        data = b"\n" * self.order + b" ".join(words(text)) + b"\n"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            symbol_counts = {
                s: n
                for s, n in self.counts[context[start:]].items()
                if s not in excluded
            }
            if symbol in symbol_counts:
                return (
                    escape_prob
                    * symbol_counts[symbol]
                    / (sum(symbol_counts.values()) + len(symbol_counts))
                )
            if symbol_counts:
                escape_prob *= len(symbol_counts) / (
                    sum(symbol_counts.values()) + len(symbol_counts)
                )
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text) -> float:
        return sum(
            n * math.log10(self.probability(*step))
            for step, n in Counter(self.steps(text)).items()
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"zb", b"zz", b"\n\n"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4, 6])
def test_scores_match_reference(spark, order):
    rng = random.Random(order)
    train = [
        *EDGE_CASE_TEXTS[:9],
        "x",
        "x",
        *(generate_text(rng, 40) for _ in range(10)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train,
        generate_text(rng, 50, ["ka", "lu", "z"]),
        "kalo " * 500_000 * (order == 4) + "tail",
    ]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, train), "n"), order=order
    )
    scored_df = score_texts(
        with_conflicting_columns(documents(spark, texts), "block", "score"),
        model,
        block_bytes=300_000,
    )

    reference = ReferenceModel(train, order)
    counts = Counter(token for text in train for token in [*words(text), None])
    for text, row in zip(texts, collect_sorted_by_id(scored_df), strict=True):
        token_counts = [counts[token] for token in [*words(text), None]]
        unigram_score = math.fsum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        assert row[1:5] == pytest.approx(
            (
                len(token_counts),
                sum(c > 0 for c in token_counts),
                unigram_score,
                reference.score(text),
            ),
            rel=1e-9,
        )


def test_handles_untrained_model_duplicate_rows_and_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    docs = spark.createDataFrame(
        [(1, "ab"), (1, "ab"), (None, "ab")], "doc_id long, text string"
    )
    rows = collect_sorted_by_id(score_texts(docs, model))
    assert [row.doc_id for row in rows] == [1, 1, None]
    assert all(
        row[1:] == pytest.approx((2, 0, 0, -3 * math.log10(256), 8)) for row in rows
    )
    assert score_texts(docs.limit(0), model).collect() == []


def test_blocks_preserve_rows_and_respect_target_size():
    rng = random.Random(3)
    texts = ["x" * rng.choice([0, 10, 300, 5_000]) for _ in range(400)]
    batch = pa.record_batch({"text": texts})
    blocks = [
        block["text"].to_pylist()
        for block in split_into_blocks(iter([batch[:7], batch[7:7], batch[7:]]), 1_000)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(block and sum(map(len, block[:-1])) < 1_000 for block in blocks)
    assert list(split_into_blocks(iter([batch[:0]]), 1_000)) == []


def test_blocks_and_lookup_results_stream_in_small_arrow_batches(spark):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(30))]
    model = fit_language_model(documents(spark, texts[5:]))
    reference = ReferenceModel(texts[5:], 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        scored_df = score_texts(documents(spark, texts), model, block_bytes=1_000)
        assert [row.score for row in collect_sorted_by_id(scored_df)] == pytest.approx(
            list(map(reference.score, texts)), rel=1e-9
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "GroupsIn" not in get_physical_plan(scored_df)


def test_large_vocabulary_lookup_avoids_per_word_python_objects():
    vocabulary = pa.chunked_array([[f"word{n}" for n in range(300_000)]])
    weights = np.arange(300_000.0)
    extractor = KeyExtractor(lambda batch: (batch, np.arange(len(batch) + 1)), "string")
    texts = pa.array(["word7", "other"])
    tracemalloc.start()
    try:
        sums, (_, peak_bytes) = (
            extractor.sums(texts, vocabulary, weights),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert [tuple(row.values()) for row in sums.to_pylist()] == [(1, 1, 7), (1, 0, 0)]
    assert peak_bytes < 32 * len(vocabulary)


def test_duplicate_rows_are_scored_across_partitions(spark):
    duplicates_df = spark.range(6_000, numPartitions=2).selectExpr(
        "7L AS doc_id", "'the same words again' AS text"
    )
    scored_df = score_texts(
        duplicates_df,
        fit_language_model(documents(spark, ["the same"])),
        block_bytes=50_000,
    )
    partition_stats_df = (
        scored_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.avg("score"))
    )
    _, sizes, scores = zip(*partition_stats_df.collect())
    assert sum(sizes) == 6_000 and max(sizes) < 1_300
    assert scores == pytest.approx(
        [ReferenceModel(["the same"], 4).score("the same words again")] * len(scores)
    )
