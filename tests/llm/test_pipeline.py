"""Tests for the corpus pipeline. The toxic text and the credential in the test data are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from supplycast.llm.tables import read_corpus_table
from supplycast.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

NULL, DIGITS, FOREIGN, ITALIAN, DUTCH, TOXIC, COPY, LEAK, REPEATED, LONG = range(-10, 0)


@pytest.fixture(scope="module")
def results(spark, medium_dir) -> list:
    """Return the pipeline input (source plus synthetic documents), followed by the output of each stage."""
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    clean_df = docs.join(labels, "doc_id").filter(
        "toxic = 0 AND quality = 1 AND lang = 'en' AND n_chars > 1500"
    )
    text = clean_df.orderBy("doc_id").first().text
    synthetic_texts = {
        NULL: None,
        DIGITS: "123 456",
        FOREIGN: "Съешь же ещё этих мягких французских булок",
        ITALIAN: "La settimana scorsa siamo andati al mercato a comprare la frutta e il pane per la colazione.",
        DUTCH: "De gemeenteraad heeft gisteren het nieuwe plan voor de binnenstad en de haven aangenomen.",
        TOXIC: f"{text[:300]} you worthless idiot, you scum.",
        COPY: text,
        LEAK: f"{text[300:700]} password=Xk29fJq7Lm and on",
        REPEATED: text[700:1100],
        LONG: f"{text[1100:1400]}\n" * 8000,
    }
    rows = [
        (doc_id, doc_text, None, None, len(doc_text or ""))
        for doc_id, doc_text in synthetic_texts.items()
    ]
    docs = docs.union(spark.createDataFrame([*rows, rows[-2]], docs.schema))
    outputs = [with_conflicting_columns(docs, "score", "secrets", "ids")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], medium_dir)))
    return outputs


def test_each_stage_removes_expected_synthetic_documents(results):
    remaining_ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 0").collect())
        for df in results[1:5]
    ]
    assert remaining_ids == [
        [TOXIC, COPY, LEAK, REPEATED, REPEATED, LONG],
        [COPY, LEAK, REPEATED, REPEATED, LONG],
        [COPY, LEAK, REPEATED, LONG],
        [COPY, LEAK, REPEATED, LONG],
    ]
    assert results[3].count() == results[3].select("text").distinct().count()


def test_filters_preserve_schema_and_clean_documents(spark, results, medium_dir):
    assert all(df.dtypes == results[0].dtypes for df in results[:5])
    clean_df = read_corpus_table(spark, medium_dir, "labels").filter("toxic = 0")
    assert results[2].join(clean_df, "doc_id").count() > 0.97 * clean_df.count()


def test_language_filter_keeps_source_documents_and_supports_allowlist(spark, results):
    assert (
        results[1].filter("doc_id >= 0").count()
        == results[0].filter("doc_id >= 0").count()
    )
    german_df = corpus_pipeline.keep_known_languages(
        spark, results[0], "unused", ["de"]
    )
    counts_by_lang = dict(german_df.groupBy("lang").count().collect())
    assert counts_by_lang["de"] > 0.95 * max(
        sum(counts_by_lang.values()), results[0].filter("lang = 'de'").count()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, small_dir, name, stage):
    rows = [(-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [
        (None, "kalo mi kalo", "aa", "s", 12),
        *[(-50, "kalo mi " * 50_000, "aa", "s", 400_000)] * 2,
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs = with_conflicting_columns(
        docs,
        "score",
        "lang_pred",
        "fingerprint",
        "component_id",
        "secrets",
        "length",
        "offset",
    )
    result_df = stage(spark, docs, small_dir)
    actual = result_df.collect()
    if name == "best_fit_packing":
        assert Counter(row.doc_id for row in actual if row.piece == 0) == Counter(
            row[0] for row in rows
        )
        assert [row.length for row in actual if row.doc_id in (-1, -2)] == [1, 1]
    else:
        expected = {"language_id": rows[-3:], "simhash_near_dedup": rows[2:-1]}.get(
            name, rows
        )
        assert result_df.dtypes == docs.dtypes and Counter(
            row[:5] for row in actual
        ) == Counter(expected)
        assert {value for row in actual for value in row[5:]} == {"mine"}


def test_language_filter_without_labels_keeps_all_texts_with_letters(spark):
    docs = documents(spark, ["kalo", "123", None]).selectExpr("*", "NULL AS lang")
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == ["kalo"]


def test_handles_empty_input_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
