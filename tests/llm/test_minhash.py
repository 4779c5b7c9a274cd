"""Tests for one-permutation MinHash fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.llm.batches import mix64
from supplycast.llm.minhash import MinHash, as_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)


def extract_shingles(text: str | None) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return (
        {b" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_fingerprint(scheme: MinHash, text: str | None) -> list[int]:
    minima = {}
    for value in sorted(
        xxhash.xxh64_intdigest(shingle, 42) for shingle in extract_shingles(text)
    ):
        minima.setdefault((value >> 32) * scheme.bins >> 32, value)
    probe_sequences = (
        [bin_index, *scheme.donors[:, bin_index]] for bin_index in range(scheme.bins)
    )
    values = [
        next((minima[probe] for probe in probes if probe in minima), 2**64 - 1)
        for probes in probe_sequences
    ]
    low_bits = (
        mix64(np.array(values, np.uint64) + np.arange(scheme.bins, dtype=np.uint64))
        % 2**scheme.bits
    )
    packed = sum(
        int(value) << scheme.bits * bin_index
        for bin_index, value in enumerate(low_bits)
    )
    return np.frombuffer(
        packed.to_bytes(scheme.bins * scheme.bits // 8, "little"), "<i8"
    ).tolist()


def estimate_similarities(spark, scheme: MinHash, pairs) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.withColumns(
        {name: scheme.fingerprint(name) for name in "ab"}
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(scheme.similarity("a", "b")).collect()
        ]
    )


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=64, bits=1)])
def test_fingerprints_match_reference(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        " ".join(map(str, range(90))),
        " ".join(map(str, range(400_000))),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint").withColumn(
        "fingerprint", scheme.fingerprint("text")
    )
    assert [row.fingerprint for row in collect_sorted_by_id(docs)] == [
        reference_fingerprint(scheme, text) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(docs)


@pytest.mark.parametrize(("bits", "n_words"), [(4, 12), (4, 600), (1, 60)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, n_words):
    rng, pairs = random.Random(0), []
    for _ in range(300):
        words = [str(rng.random()) for _ in range(2 * n_words)]
        pairs.append(
            (
                " ".join(words[:n_words]),
                " ".join(words[rng.randint(1, n_words // 3) :][:n_words]),
            )
        )
    exact_jaccard = [
        len(extract_shingles(a) & extract_shingles(b))
        / len(extract_shingles(a) | extract_shingles(b))
        for a, b in pairs
    ]
    errors = estimate_similarities(spark, MinHash(bits=bits), pairs) - exact_jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.065


def test_equivalent_texts_score_one_and_unrelated_texts_near_zero(spark):
    equivalent_pairs = [
        ("A b  c", "a B\nc"),
        (None, " "),
        ("x " * 1_500_000, "x x x x x"),
    ]
    scores = estimate_similarities(
        spark,
        MinHash(),
        [*equivalent_pairs, ("", "word"), *((f"a{n}", f"b{n}") for n in range(200))],
    )
    assert (
        scores[:3].tolist() == [1, 1, 1]
        and 0 <= scores[3:].min()
        and scores[3:].max() < 0.1
    )


def test_hex_encoding_nulls_empty_input_and_invalid_settings(spark):
    scheme = MinHash()
    null_fingerprint = F.lit(None).cast("array<long>")
    fingerprint = F.array(F.lit(-1).cast("long"), F.lit(10))
    row = (
        spark.range(1)
        .select(as_hex(fingerprint), scheme.similarity(fingerprint, null_fingerprint))
        .first()
    )
    assert row == (f"{'f' * 16}{10:016x}", None)
    assert documents(spark, []).select(scheme.fingerprint("text")).collect() == []
    assert len(scheme.of_texts(pa.array([""] * 2500))) == 2500
    with pytest.raises(SettingError):
        MinHash(bins=10)
