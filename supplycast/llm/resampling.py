"""Select the documents most similar to a target dataset by importance resampling (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. A bucket's *gain* is the log ratio of its frequency in the
target to its frequency in the corpus, so the model is one small array, and a document's weight is the
mean gain of its features. Adding Gumbel noise to the weights and taking the top-k scores samples
without replacement.

The score cutoff is found without a global sort. A quantile sketch estimates its bounds, exact counts
verify or widen them, and only the rows within the bounds are sorted to locate it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.llm.batches import (
    map_slices,
    broadcast_by_value,
    sum_segments,
    iter_slices,
    aggregate_batch_counts,
)
from supplycast.llm.frames import sanitize_text, with_struct_fields
from supplycast.llm.word_pairs import checksums
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.ranking import with_position
from supplycast.sources.storage import materialize

# Gains, weights and scores are natural logarithms stored as integer thousandths.
FIXED_POINT_SCALE = 1000

# The gains array is broadcast to every executor. This limit keeps it within 32 MB.
MAX_BUCKETS = 1 << 23

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def count_features_by_bucket(
    docs: DataFrame, num_buckets: int, text: str = "text"
) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for hashes in map(checksums, iter_slices(batch["text"])):
            counts = np.bincount(
                np.concatenate([hashes.words, hashes.pairs[hashes.follows]])
                % np.uint32(num_buckets)
            )
            yield pa.table({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = aggregate_batch_counts(
        docs.select(sanitize_text(text).alias("text")), count_batch, "bucket long"
    ).toArrow()
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """The gain (target-to-corpus log frequency ratio) of each hash bucket."""

    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Return the word count, feature count and mean feature gain of each text."""
        hashes = checksums(texts)
        num_buckets = np.uint32(len(self.gains))
        gains = (
            self.gains.take(hashes.words % num_buckets)
            + self.gains.take(hashes.pairs % num_buckets) * hashes.follows
        )
        n_words = np.diff(hashes.bounds)
        n_features = np.maximum(2 * n_words - 1, 0)
        weights = sum_segments(gains, hashes.bounds, np.int64) // np.maximum(
            n_features, 1
        )
        return pa.StructArray.from_arrays(
            [n_words, n_features, weights], ["n_words", "n_features", "weight"]
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    target_text: str = "text",
    num_buckets: int = 10_000,
) -> ImportanceModel:
    """Fit an importance model from the feature frequencies of the full corpus and the full target dataset.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Features are
    unigrams and bigrams, bucketed by CRC-32 modulo ``num_buckets``. Counts use add-one smoothing, so either
    DataFrame may be empty. Null texts are ignored, and duplicate rows are all counted.
    """
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise SettingError(
            f"buckets must lie between 1 and {MAX_BUCKETS}, not {num_buckets}."
        )
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_features_by_bucket(docs, num_buckets, text) + 1,
        lambda: count_features_by_bucket(target, num_buckets, target_text) + 1,
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        np.array(
            [
                math.floor(FIXED_POINT_SCALE * math.log(ratio))
                for ratio in ratios.tolist()
            ],
            np.int32,
        )
    )


def with_importance_weights(
    docs: DataFrame, model: ImportanceModel, text: str = "text"
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down).

    Texts are never truncated, and no shuffle is needed. A text that is null or has no words gets 0 in all three.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return_schema = "n_words long, n_features long, weight long"
    return with_struct_fields(
        docs,
        map_slices(
            sanitize_text(text),
            lambda texts: broadcast_model.value.weigh(texts),
            return_schema,
        ),
    )


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Return deterministic Gumbel noise derived only from the SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


@dataclass(frozen=True)
class CutoffBounds:
    """Inclusive bounds ``[low, high]`` on the ``wanted``-th highest score; ``above`` counts scores over ``high``."""

    wanted: int
    low: int
    high: int
    above: int


def estimate_cutoff_bounds(
    scores: DataFrame,
    share: Fraction,
    accuracy: int = SKETCH_ACCURACY,
    margin: float | None = None,
) -> CutoffBounds | None:
    """Bound the cutoff for the top ``share`` of the ``score`` column; return None if that is less than one row.

    The initial interval extends a fraction ``margin`` of the rows to each side, by default twice the sketch's
    error. One sketch provides the endpoints of progressively wider intervals, with the full score range as fallback.
    """
    margins = [margin or 2 / accuracy]
    while margins[-1] < 1:
        margins.append(4 * margins[-1])
    probabilities = [
        min(max(1 - float(share) + sign * half_width, 0.0), 1.0)
        for half_width in margins[:-1]
        for sign in (-1, 1)
    ]
    sketch = (
        F.percentile_approx("score", probabilities, accuracy)
        if probabilities
        else F.array()
    )
    total, min_score, max_score, quantiles = scores.agg(
        F.count("score"), F.min("score"), F.max("score"), sketch
    ).first()
    if not (sample_size := math.floor(share * total)):
        return None
    for low, high in zip(quantiles[::2], quantiles[1::2]):
        n_above, n_below = scores.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)
        ).first()
        if n_above < sample_size <= total - n_below:
            return CutoffBounds(sample_size, low, high, n_above)
    return CutoffBounds(sample_size, min_score, max_score, 0)


def with_sampling_rank(
    weighted_docs: DataFrame,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add or replace the columns ``score`` and ``rank`` on the output of :func:`with_importance_weights`.

    Of the rows with at least ``min_words`` words, the top ``share`` by score is sampled, rounded down.
    Sampled rows are ranked from 1, with ties broken by the smaller id; all other rows have a null rank. Duplicate
    rows count individually, so only some copies may be sampled. A row with a null id has a null score and is neither
    counted nor sampled. Empty input gives empty output. All columns are materialized once, so pass only those needed.
    """
    if not 0 <= share <= 1:
        raise SettingError(f"share must lie between 0 and 1, not {share}.")
    scored = weighted_docs.withColumn(
        "score", F.col("weight") + gumbel_noise(doc_id, seed)
    )
    eligible_score = F.when(F.col("n_words") >= min_words, F.col("score"))
    rows = materialize(
        scored.select(
            F.struct("*").alias("row"),
            F.col(doc_id).alias("id"),
            eligible_score.alias("score"),
        )
    )

    def with_rank(df: DataFrame, rank: Column) -> DataFrame:
        return df.select(
            F.col("row").withField("rank", rank.cast("long")).alias("row")
        ).select("row.*")

    def rank_by_score(condition: Column) -> DataFrame:
        return with_position(
            rows.filter(condition).withColumn("score", -F.col("score")), ["score", "id"]
        )

    if not (
        cutoff := estimate_cutoff_bounds(rows.select("score"), Fraction(str(share)))
    ):
        return with_rank(rows, F.lit(None))
    top_rows, boundary_rows = run_concurrently(
        rows.sparkSession,
        lambda: rank_by_score(F.col("score") > cutoff.high),
        lambda: rank_by_score(F.col("score").between(cutoff.low, cutoff.high)),
    )
    global_rank = cutoff.above + F.col("position") + 1
    return (
        with_rank(top_rows, F.col("position") + 1)
        .union(
            with_rank(boundary_rows, F.when(global_rank <= cutoff.wanted, global_rank))
        )
        .union(
            with_rank(
                rows.filter(F.isnull("score") | (F.col("score") < cutoff.low)),
                F.lit(None),
            )
        )
    )
