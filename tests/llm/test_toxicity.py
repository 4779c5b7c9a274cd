"""Tests for toxicity scoring. The insulting sentences are synthetic test data."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplycast.llm import string_kernel
from supplycast.llm.sentences import GappedWordMatcher
from supplycast.llm.string_kernel import Landmarks, SubsequenceKernel
from supplycast.llm.svm import (
    DEFAULT_PLATT_SCALING,
    logistic,
    fit_platt_scaling,
    solve_svm,
)
from supplycast.llm.tables import held_out, read_corpus_table
from supplycast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    sample_labelled_texts,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    get_physical_plan,
    with_conflicting_columns,
)

INSULTS = ["blockhead", "dimwit", "numbskull", "halfwit"]


def reference_kernel(kernel: SubsequenceKernel, first: str, second: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        normalized = "".join("".join(run)[:2] for _, run in groupby(word))
        padded, weights = f" {normalized} ", Counter()
        for positions in combinations(range(len(padded)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights[tuple(padded[i] for i in positions)] += kernel.decay**gaps
        return weights

    a = compute_subsequence_weights(first)
    b = compute_subsequence_weights(second)
    cosine = sum(a[key] * b[key] for key in a) / (
        math.hypot(*a.values()) * math.hypot(*b.values()) or 1
    )
    return cosine**kernel.degree


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) if n % 4 == 0 else "" for n in range(400)]
    texts = [
        f"{generate_text(rng, rng.choice([3, 60]))} {insult} {generate_text(rng, 4)}"
        for insult in insults
    ]
    rows = [
        (n, text, int(bool(insult)))
        for n, (text, insult) in enumerate(zip(texts, insults))
    ]
    rows += [
        rows[0],
        (500, None, 1),
        (501, "kalo", None),
        (None, "kalo", 1),
        (502, "", 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(with_conflicting_columns(labelled, "lot", "word"), labelled)


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(4, 3, 0.5, 1)]
)
def test_kernel_matches_reference(kernel, monkeypatch):
    monkeypatch.setattr(string_kernel, "_PLACES_AT_ONCE", 50)
    landmarks = ["dimwit", "halfwit", "a", "ababab"]
    words = ["dimwit", "dimxwit", "", "a", "bababa", "漢字wit", "diiiiimwittt"]
    expected = [
        [reference_kernel(kernel, word, landmark) for landmark in landmarks]
        for word in words
    ]
    assert Landmarks(landmarks, kernel).likeness(words * 300) == pytest.approx(
        np.array(expected * 300)
    )


def reference_tokenize(sentence: str, gapped_words: list[str]) -> list[str]:
    """Return a sentence's tokens in order, with each reconstructed word just before its source tokens."""
    runs = []
    for separator, word in re.findall("([^a-z]*)([a-z]+)", sentence):
        if runs and (" " not in separator or len(word) == len(runs[-1][-1]) == 1):
            runs[-1].append(word)
        else:
            runs.append([word])
    words = [
        word for run in runs for word in (["".join(run)] if len(run) > 1 else []) + run
    ]
    tokens = []
    for i, word in enumerate(words):
        tokens += [
            candidate
            for candidate in gapped_words
            if any(
                word[:n] + word[n + 1 :] == candidate for n in range(1, len(word) - 1)
            )
        ]
        tokens += [
            candidate
            for end in range(i + 2, len(words) + 1)
            if (candidate := "".join(words[i:end])) in gapped_words
        ]
        tokens.append(word)
    return tokens


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"dimx  -1\n", "DIM", "wit", "half", ". "]), max_size=40
        ).map("".join)
    )
)
def test_document_margins_match_brute_force(texts):
    kernel = SubsequenceKernel()
    words = ["dimwit", "halfwit", "dim"]
    weights = [2.0, 1.5, -0.5]
    model = ToxicityModel(
        Landmarks(words, kernel),
        np.array(weights),
        -1.0,
        GappedWordMatcher(["dimwit", "dim"]),
        window=4,
    )

    def compute_margin(window: list[str]) -> float:
        return (
            sum(
                weight * reference_kernel(kernel, a, b)
                for a in set(window)
                for b, weight in zip(words, weights)
            )
            - 1
        )

    expected = []
    for text in texts:
        tokenized = filter(
            None,
            (
                reference_tokenize(sentence, model.gapped.words)
                for sentence in re.split(r"[.\n]", text.lower())
            ),
        )
        windows = (
            sentence[i : i + 4]
            for sentence in tokenized
            for i in range(max(len(sentence) - 3, 1))
        )
        expected.append(max(map(compute_margin, windows), default=-math.inf))
    assert model.margins(pa.array(texts, pa.string())) == pytest.approx(
        expected, abs=1e-7
    )


def test_nystrom_features_reproduce_kernel_on_landmarks():
    landmarks = Landmarks([*INSULTS, "dimwit"], SubsequenceKernel())
    landmark_kernel = landmarks.likeness(landmarks.words)
    query_kernel = landmarks.likeness(["nitwit", "blocked"])
    assert (query_kernel @ landmarks.whitening()) @ (
        landmark_kernel @ landmarks.whitening()
    ).T == pytest.approx(query_kernel)


def test_svm_solution_minimizes_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features[:, 0] + rng.normal(0, 0.5, 200))
    weights, bias = solve_svm(features, labels, 2.0)
    dual_coefs = 4.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert [*weights, bias + 1] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()], abs=1e-6
    )


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 50_000)
    is_positive = rng.random(len(margins)) < logistic(0.8 * margins - 1.5)
    assert fit_platt_scaling(margins, is_positive) == pytest.approx(
        (0.8, -1.5), abs=0.05
    )
    assert fit_platt_scaling(margins[:0], is_positive[:0]) == DEFAULT_PLATT_SCALING


@pytest.mark.parametrize(
    "word",
    [
        "dimwit",
        "DIM-WIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim*wit",
        "dimxwit",
        "blockheaad",
        "numbsqkull",
        "numskull",
    ],
)
def test_detects_obfuscated_insults(model, word):
    assert model.scores(pa.array([f"Kalo mi. Ne {word} loka."]))[0].as_py() >= THRESHOLD


def test_detects_split_joined_and_lengthened_insults_anywhere_in_long_sentence(model):
    splits = [(word[:i], word[i:]) for word in INSULTS for i in range(1, len(word))]
    variants = [
        gap.join(parts) for parts in splits for gap in (" ", "-", ", ", "a", "q")
    ]
    variants += [
        separator.join(pair)
        for word in INSULTS
        for separator in "-/—"
        for pair in (("kalo", word), (word, "mi"))
    ]
    texts = [
        f"{'kalo mine ' * (index % 40)}{variant} {'lo ' * 40}"
        for index, variant in enumerate(variants)
    ]
    assert model.scores(pa.array(texts)).to_numpy().min() >= THRESHOLD


def test_gapped_matcher_excludes_insults_with_false_positives_in_clean_texts(
    spark, labelled, model
):
    clean_df = spark.range(600, 610).selectExpr(
        "id", "'kalo half wit ' || repeat('mi ', int(id))", "0"
    )
    refitted = fit_toxicity(
        labelled.union(clean_df), labelled.union(clean_df), rounds=1
    )
    assert set(model.gapped.words) - set(refitted.gapped.words) == {"halfwit"}


def test_multi_megabyte_token_uses_bounded_memory(model):
    blob = (
        np.random.default_rng(0)
        .integers(97, 123, 4_000_000, np.uint8)
        .tobytes()
        .decode()
    )
    tracemalloc.start()
    try:
        scores = model.scores(pa.array([f"{blob} dimwit"])).to_pylist()
        assert scores[0] >= THRESHOLD and tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_scores_edge_case_long_and_duplicate_texts_without_shuffle(spark, model):
    long_text = generate_text(random.Random(1), 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(".", ""),
        "a " * 50_000,
        f"{long_text} halfwit",
        f"{long_text} halfwit",
    ]
    scored_df = with_toxicity(
        with_conflicting_columns(documents(spark, texts), "score", "predicted"), model
    )
    rows = collect_sorted_by_id(scored_df)
    assert [row.predicted for row in rows] == [0] * (len(texts) - 2) + [1, 1]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[-1].score == rows[
        -2
    ].score <= 1
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    )


def test_sample_is_bounded_and_fit_is_independent_of_partitioning(labelled, model):
    sample_df = sample_labelled_texts(
        labelled, labelled.union(labelled), 30, "doc_id", "text", "toxic"
    )
    assert all(
        28 <= row["count"] <= 30 for row in sample_df.groupBy("toxic").count().collect()
    )
    refitted = fit_toxicity(labelled.repartition(7), labelled.repartition(3))
    assert (
        refitted.landmarks.words == model.landmarks.words
        and refitted.coefficients == pytest.approx(model.coefficients)
    )


def test_handles_empty_input_and_single_class_labels(spark, labelled, model):
    assert with_toxicity(documents(spark, []), model).collect() == []
    for label_filter, expected in [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]:
        degenerate_model = fit_toxicity(
            labelled, labelled.filter(label_filter), rounds=1
        )
        assert (
            with_toxicity(documents(spark, ["dimwit"]), degenerate_model)
            .first()
            .predicted
            == expected
        )


def test_detects_most_gapped_variants_of_learned_insults(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    corpus_model = fit_toxicity(docs, labels.filter(~held_out()))
    splits = [
        (word[:i], word[i:])
        for word in ("idiot", "stupid", "loser", "worthless")
        for i in range(1, len(word))
    ]
    for variants in (
        [f"{head}x{tail}" for head, tail in splits],
        [head + head[-1] * 4 + tail for head, tail in splits],
    ):
        assert (
            corpus_model.scores(pa.array(variants)).to_numpy() >= THRESHOLD
        ).mean() > 0.7
