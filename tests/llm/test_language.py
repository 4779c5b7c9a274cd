"""Tests for language identification."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supplycast.errors import InputError
from supplycast.llm import language
from supplycast.llm.language import fit_language_filter, with_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    get_physical_plan,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ter", "und", "sch"],
    "cc": ["да", "но", "ми"],
    "dd": ["山", "川", "田"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(12)
    ]
    return spark.createDataFrame(
        [*rows, (None, "aa"), ("qqq www", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_filter(labelled)


def extract_char_ngrams(text: str) -> list[str]:
    words = [f" {word.strip('.,')} " for word in text.split()]
    return [
        word[start : start + n]
        for word in words
        for n in (2, 3, 4, 5)
        for start in range(len(word) - n + 1)
    ]


def test_score_matches_exact_fraction_of_known_ngrams(labelled):
    unpruned_model = fit_language_filter(labelled, min_relative_rate=0)
    known_ngrams = {
        ngram
        for row in labelled.dropna().filter("lang = 'aa'").collect()
        for ngram in extract_char_ngrams(row.text)
    }
    text = "kalo mika lolo terund qwz"
    prediction = unpruned_model.predict(pa.array([text]))[0].as_py()
    assert prediction == {
        "lang_pred": "aa",
        "score": pytest.approx(
            np.mean([g in known_ngrams for g in extract_char_ngrams(text)]), abs=1e-4
        ),
    }


def test_default_settings_match_exact_sets_on_mixed_language_text(spark, monkeypatch):
    monkeypatch.setattr(language, "_PLACES_AT_ONCE", 500)
    rng = random.Random(2)
    all_syllables = [
        syllable for syllables in SYLLABLES.values() for syllable in syllables
    ]
    rows = [
        (generate_text(rng, 80, syllables * 9 + all_syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * 10
    ]
    counts = {
        lang: Counter(
            g
            for text, label in rows
            if label == lang
            for g in extract_char_ngrams(text)
        )
        for lang in SYLLABLES
    }
    rates = {
        lang: Counter(
            {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        )
        for lang, lang_counts in counts.items()
    }
    known_ngrams = {
        lang: {
            g
            for g in lang_rates
            if 4 * lang_rates[g] >= max(r[g] for r in rates.values())
        }
        for lang, lang_rates in rates.items()
    }

    texts = [
        generate_text(rng, rng.randint(1, 60), all_syllables) for _ in range(60)
    ] + ["kaloterда" * 900]
    fitted_model = fit_language_filter(
        spark.createDataFrame(rows, "text string, lang string")
    )
    for text, prediction in zip(
        texts, fitted_model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        hit_rates = {
            lang: np.mean([ngram in ngrams for ngram in extract_char_ngrams(text)])
            for lang, ngrams in known_ngrams.items()
        }
        assert (
            hit_rates[prediction["lang_pred"]]
            == max(hit_rates.values())
            == pytest.approx(prediction["score"], abs=1e-4)
        )


def test_score_corrects_for_false_positives_in_undersized_filter(labelled):
    undersized_model = fit_language_filter(labelled, cells=256, probes=1)
    greek_text = generate_text(random.Random(1), 3000, list("αβγδεζηθικλμνξοπρστυφχψω"))
    assert undersized_model.false_positive_rates.min() > 0.2
    assert undersized_model.predict(pa.array([greek_text]))[0]["score"].as_py() < 0.08


def test_edge_case_texts_get_known_language_unless_they_have_no_letters(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(with_language(documents(spark, EDGE_CASE_TEXTS), model)),
        strict=True,
    ):
        assert (
            (row.lang_pred in SYLLABLES)
            if any(map(str.isalpha, text or ""))
            else (row[2:] == ("und", 0))
        )
        assert 0 <= row.score <= 1


def test_long_text_is_not_truncated_and_ties_use_most_frequent_language(spark, model):
    texts = ["kalo " * 100_000 + "terund " * 600_000, "qqq", "qqq"]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(with_language(documents(spark, texts), model))
    ] == ["bb", "aa", "aa"]


def test_supports_over_64_languages_and_rejects_over_256(spark):
    letters = [chr(0x4E00 + offset) for offset in range(300)]
    df = spark.createDataFrame(
        [(letter * 4, letter) for letter in letters], "text string, lang string"
    )
    fitted_model = fit_language_filter(
        df.filter(F.col("lang").isin(letters[:70])), cells=1 << 14
    )
    assert (
        fitted_model.predict(pa.array(letters[:70])).field("lang_pred").to_pylist()
        == letters[:70]
    )
    with pytest.raises(InputError, match="more than 256"):
        fit_language_filter(df)


def test_preserves_extra_columns_and_avoids_shuffle(spark, model):
    result_df = with_language(
        with_conflicting_columns(documents(spark, ["kalo mika"]), "score", "LANG_PRED"),
        model,
    )
    row = result_df.first()
    assert (row.lang_pred, row["a.b"], row["_record"]) == ("aa", "mine", "mine")
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_empty_input_and_empty_training_set(spark, labelled, model):
    assert with_language(documents(spark, []), model).count() == 0
    untrained_model = fit_language_filter(labelled.limit(0))
    assert with_language(documents(spark, ["kalo"]), untrained_model).first()[2:] == (
        "und",
        0,
    )
