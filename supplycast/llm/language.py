"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every language has a Bloom filter of its n-grams. All filters use the same hash functions, so they are
stored as one table with one bit per language in each cell: the AND of an n-gram's cells is the bitmask of
all languages that contain it. A text's score for a language is the fraction of its n-grams that hit
that language's filter, corrected for the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.errors import InputError, SettingError
from supplycast.llm.batches import (
    map_slices,
    mix64,
    offsets_to_segment_ids,
    broadcast_by_value,
    sum_segments,
    iter_slices,
    aggregate_batch_counts,
)
from supplycast.llm.chunks import cut, to_padded_code_points, to_lowercase_letters
from supplycast.llm.frames import sanitize_text, with_struct_fields
from supplycast.operators.partitioning import repartition_for_fanout
from supplycast.sources.storage import materialize

UNDETERMINED = "und"

# With the default number of cells, this caps the filter size at 64 MB.
MAX_LANGUAGES = 256

# Number of n-gram start positions hashed per chunk, which bounds memory use for arbitrarily long words.
_PLACES_AT_ONCE = 1 << 18


def _iter_ngram_hashes(
    words: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 63-bit hash and word index of every within-word n-gram, in chunks of bounded size."""
    all_code_points, offsets = to_padded_code_points(
        words.to_numpy(zero_copy_only=False)
    )
    all_word_ids = offsets_to_segment_ids(offsets)
    for start in range(0, len(all_code_points), _PLACES_AT_ONCE):
        code_points, word_ids = (
            arr[start : start + _PLACES_AT_ONCE + max(orders)]
            for arr in (all_code_points, all_word_ids)
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = mix64(hashes[:-1] + code_points[order - 1 :])
            if order in orders:
                valid_starts = np.flatnonzero(
                    (word_ids[: len(hashes)] == word_ids[order - 1 :])[:_PLACES_AT_ONCE]
                )
                yield (hashes.take(valid_starts) >> 1).view(np.int64), word_ids.take(
                    valid_starts
                )


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter: bit ``i`` of row ``c`` of ``masks`` is cell ``c`` of the filter for ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    probes: int
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that all probes hit a set bit for an n-gram that is not in the filter."""
        return np.array(
            [
                self._bit(self.masks, lang_idx).mean() ** self.probes
                for lang_idx in range(len(self.languages))
            ]
        )

    @staticmethod
    def _bit(masks: np.ndarray, number: int) -> np.ndarray:
        return masks[:, number // 8] >> (number % 8) & 1

    def _languages_of(self, ngram_hashes: np.ndarray) -> np.ndarray:
        base = ngram_hashes & 0xFFFFFFFF
        step = ngram_hashes >> 32 | 1
        cells = (
            (base + probe * step) & (len(self.masks) - 1)
            for probe in range(self.probes)
        )
        return np.bitwise_and.reduce([self.masks.take(cell, axis=0) for cell in cells])

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the language that matches the largest fraction of each text's n-grams, along with that score."""
        words = to_lowercase_letters(cut(texts))
        # One column per distinct word and one row per language. The extra last row holds total n-gram counts.
        hits = np.zeros((len(self.languages) + 1, len(words.distinct)), np.float32)
        for ngram_hashes, word_ids in _iter_ngram_hashes(words.distinct, self.orders):
            masks = self._languages_of(ngram_hashes)
            for lang_idx, row in enumerate(hits):
                row += np.bincount(
                    word_ids,
                    (
                        self._bit(masks, lang_idx)
                        if lang_idx < len(self.languages)
                        else None
                    ),
                    len(row),
                )

        *text_hits, ngram_counts = (
            sum_segments(row.take(words.index), words.bounds, np.float64)
            for row in hits
        )
        scores = np.zeros((len(hits), len(texts)))
        for lang_idx, fpr in enumerate(self.false_positive_rates):
            scores[lang_idx] = np.maximum(
                text_hits[lang_idx] / np.maximum(ngram_counts, 1) - fpr, 0
            ) / max(1 - fpr, 1e-9)
        best_idx = np.where(
            ngram_counts > 0, scores.argmax(axis=0), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=0))], ["lang_pred", "score"]
        )


def _count_ngrams(sample: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for language in batch["language"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = to_lowercase_letters(cut(texts))
                word_counts = np.bincount(words.index)
                for hashes, word_ids in _iter_ngram_hashes(words.distinct, orders):
                    yield pa.table(
                        {
                            "language": pa.repeat(language, len(hashes)),
                            "gram": hashes,
                            "n": word_counts.take(word_ids),
                        }
                    )

    return aggregate_batch_counts(sample, count_batch, "language int, gram long")


def _build_bloom_masks(
    ngrams: DataFrame, n_languages: int, cells: int, probes: int
) -> np.ndarray:
    """Build the bitmask table from (language, gram) rows. Data collected to the driver is bounded by the table size."""
    cell_expr = (
        f"((gram & 4294967295) + probe * (shiftright(gram, 32) | 1)) & {cells - 1}"
    )
    probe_rows = ngrams.selectExpr(
        "language", "gram", f"explode(sequence(0, {probes - 1})) AS probe"
    )
    by_cell = probe_rows.groupBy(
        F.expr(cell_expr).cast("int").alias("cell"),
        F.expr("tinyint(language div 64) AS lane"),
    )
    cell_bits = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, language % 64)) AS bits")
    ).toArrow()
    lanes = np.zeros((cells, (n_languages + 63) // 64), "<i8")
    lanes[cell_bits["cell"].to_numpy(), cell_bits["lane"].to_numpy()] = cell_bits[
        "bits"
    ].to_numpy()
    return lanes.view(np.uint8)[:, : (n_languages + 7) // 8].copy()


def fit_language_filter(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 10_000,
    orders: Sequence[int] = (2, 3, 4, 5),
    min_relative_rate: float = 0.25,
    cells: int = 1 << 21,
    probes: int = 2,
) -> LanguageFilter:
    """Fit each language's n-gram filter on a hash-based sample of about ``rows_per_language`` full texts.

    Labelled texts quote other languages, so in a large sample nearly every n-gram occurs in every
    language. An n-gram is therefore added to a language's filter only if its relative frequency there is
    at least ``min_relative_rate`` times its highest relative frequency in any language.

    Rows with a null language or no text contribute no n-grams, and texts are deduplicated per language.
    With no training data, the filter predicts ``und`` for every text.
    """
    if (
        cells < 1
        or cells & (cells - 1)
        or cells > 1 << 30
        or probes < 1
        or not 1 <= min(orders) <= 3
    ):
        raise SettingError(
            "cells must be a power of two up to 2**30, probes positive, and the least order 1 to 3."
        )
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise InputError(f"Column {lang} holds more than {MAX_LANGUAGES} languages.")
    if not lang_counts:
        return LanguageFilter((), tuple(orders), probes, np.zeros((1, 1), np.uint8))

    lang_pos = F.array_position(
        F.lit([name for name, _ in lang_counts]), F.col("lang")
    ).cast("int")
    fraction = F.element_at(
        F.lit([rows_per_language / n_rows for _, n_rows in lang_counts]), lang_pos
    )
    raw_sample = labelled.filter(
        F.pmod(F.xxhash64("text"), F.lit(2**40)) < fraction * 2**40
    ).withColumn("language", lang_pos - 1)
    sample = repartition_for_fanout(
        raw_sample.select("language", "text").distinct(), "text"
    )
    ngram_counts = materialize(_count_ngrams(sample, tuple(orders)))

    totals = F.broadcast(
        ngram_counts.groupBy("language").agg(F.sum("n").alias("total"))
    )
    rates = ngram_counts.join(totals, "language").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    ngrams = rates.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    ngrams = ngrams.filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
    masks = _build_bloom_masks(ngrams, len(lang_counts), cells, probes)
    return LanguageFilter(
        tuple(name for name, _ in lang_counts), tuple(orders), probes, masks
    )


def detect_language(
    spark: SparkSession, model: LanguageFilter, text: str | Column
) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the fraction of the full text's n-grams matching that language.

    Text that is null, empty or has no letters yields ``und`` with score 0. Ties go to the language with
    more labelled rows, then to the first by name. Rows are scored independently, without a shuffle,
    so duplicate rows get identical results.
    """
    broadcast_model = broadcast_by_value(spark, model)
    return map_slices(
        sanitize_text(text),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def with_language(
    docs: DataFrame, model: LanguageFilter, text: str = "text"
) -> DataFrame:
    """Add the fields of :func:`detect_language` as columns, replacing existing columns of the same name."""
    return with_struct_fields(docs, detect_language(docs.sparkSession, model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilter,
    held_out_docs: DataFrame,
    languages: Sequence[str] | None = None,
    text: str = "text",
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Return the rows whose text is in one of ``languages``, which defaults to all of the model's languages.

    Text in an unknown language still shares many n-grams with some known language, so its score must be at least
    ``min_score_ratio`` times the median score of ``held_out_docs``, which must be excluded from training. The median
    uses scores rounded to three decimals, ignores zeros (such as texts with no letters), and defaults to 1 if no
    scores remain. The default ratio retains a text that is half in a target language.
    Null and empty texts are dropped, duplicate rows are kept or dropped together, and all columns are unchanged.
    """
    prediction = detect_language(docs.sparkSession, model, text)
    histogram = held_out_docs.groupBy(F.round(prediction["score"], 3)).count().collect()
    scores, counts = zip(*sorted(row for row in histogram if row[0] > 0) or [(1.0, 1)])
    median_score = scores[np.searchsorted(np.cumsum(counts), sum(counts) / 2)]
    is_target_language = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(
        is_target_language & (prediction["score"] >= min_score_ratio * median_score)
    )
