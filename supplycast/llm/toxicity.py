"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernel over their distinct words (Gärtner et
al., 2002). A Nyström approximation maps it to a few hundred landmark features, so the SVM is linear and
a sentence's margin is a sum of per-word contributions. A text's score is its highest sentence score.

Inserted, repeated or missing letters are gaps, which the kernel tolerates and the SVM is trained on.
The toxic words with the most support are also matched as subsequences of the whole sentence, treating
spaces and punctuation as gaps. Each match is added to the sentence's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycast.llm.batches import (
    WordCache,
    sizes_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    broadcast_by_value,
)
from supplycast.llm.frames import sanitize_text, with_struct_fields
from supplycast.llm.sentences import (
    GappedWordMatcher,
    TokenizedSentences,
    tokenize_sentences,
)
from supplycast.llm.string_kernel import Landmarks, SubsequenceKernel
from supplycast.llm.svm import logistic, fit_platt_scaling, solve_svm
from supplycast.sources.storage import materialize

# Texts with at least this score are classified as toxic.
THRESHOLD = 0.3

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_CANDIDATES_PER_TEXT = 3

# A stem this many times more frequent in toxic texts than expected by chance qualifies a word as a landmark.
_STRONG_EVIDENCE_ODDS = 3.0

# Gapped matching of a word requires at least this ratio: toxic texts containing it / (clean texts matched + 1).
_MIN_GAPPED_SUPPORT = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence classifier whose margin is ``bias`` plus each distinct word's weighted similarity to the landmarks.

    Sentences longer than ``window`` words get the maximum margin over all sliding windows of that size.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    gapped: GappedWordMatcher = GappedWordMatcher([])
    window: int = 32

    @cached_property
    def word_effects(self) -> WordCache:
        """Per-word margin contributions, rounded to multiples of 2**-30 so that sums are order-independent."""
        landmarks = self.landmarks
        scaled = self.coefficients * 2.0**30
        return WordCache(
            lambda words: (
                np.rint(landmarks.weighted_likeness(words, scaled)) / 2.0**30
            ).tolist()
        )

    def _read(self, texts: pa.Array) -> TokenizedSentences:
        tokens = tokenize_sentences(texts)
        return tokens.with_words(*self.gapped.find(tokens))

    def _worst(self, tokens: TokenizedSentences) -> tuple[np.ndarray, ...]:
        """Return the index of each text with words, and the start, end and margin of its first top-scoring window."""
        positions = np.arange(len(tokens.index))
        sentence_ids = offsets_to_segment_ids(tokens.bounds)
        starts = tokens.bounds.take(sentence_ids)
        ends = tokens.bounds[1:].take(sentence_ids)
        # Deduplicate words within each window: only the first occurrence contributes.
        occurrences = np.sort(tokens.index.astype(np.int64) << 32 | positions)
        first_window = positions - self.window + 1
        repeats = np.flatnonzero(np.diff(occurrences) < self.window)
        first_window[occurrences.take(repeats + 1) & 0xFFFFFFFF] = (
            occurrences.take(repeats) & 0xFFFFFFFF
        ) + 1
        effects = np.array(self.word_effects(tokens.words), float).take(tokens.index)
        sums = (
            np.cumsum(
                np.bincount(np.maximum(first_window, starts), effects, len(positions))
                - effects
            )
            + effects
        )
        sums[positions > np.maximum(starts, ends - self.window)] = -np.inf

        text_indices = np.flatnonzero(np.diff(tokens.text_bounds))
        text_starts = tokens.text_bounds.take(text_indices)
        sizes = np.diff(tokens.text_bounds).take(text_indices)
        max_positions = np.flatnonzero(
            sums == np.repeat(np.maximum.reduceat(sums, text_starts), sizes)
        )
        top_starts = max_positions.take(np.searchsorted(max_positions, text_starts))
        return (
            text_indices,
            top_starts,
            np.minimum(top_starts + self.window, ends.take(top_starts)),
            self.bias + sums.take(top_starts),
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's highest sentence margin, or negative infinity if it has no words."""
        text_indices, _, _, max_margins = self._worst(self._read(texts))
        margins = np.full(len(texts), -np.inf)
        margins[text_indices] = max_margins
        return margins

    def scores(self, texts: pa.Array) -> pa.Array:
        """Convert :meth:`margins` from log odds to scores between 0 and 1."""
        return pa.array(logistic(self.margins(texts)))

    def worst_sentences(self, texts: pa.Array) -> pa.Array:
        """Return landmark kernel features for each text's top-scoring sentence, as ``plain`` and ``disguised``.

        The ``disguised`` variant obfuscates the highest-contributing word by inserting a character.
        """
        tokens = self._read(texts)
        text_indices, starts, ends, _ = self._worst(tokens)
        offsets = sizes_to_offsets(ends - starts)
        word_ids = tokens.index.take(
            np.arange(offsets[-1])
            + (starts - offsets[:-1]).take(offsets_to_segment_ids(offsets))
        )
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        words = tokens.words.take(unique_ids).to_pylist()
        similarity = self.landmarks.likeness(words)
        effects = self.word_effects(tokens.words.take(unique_ids))

        plain = np.zeros((len(texts), len(self.coefficients)))
        obfuscated, obfuscated_words = plain.copy(), []
        for text_idx, ids in zip(
            text_indices, map(np.unique, np.split(inverse, offsets[1:-1]))
        ):
            top_id = max(ids, key=lambda word_id: (effects[word_id], words[word_id]))
            plain[text_idx], obfuscated[text_idx] = similarity[ids].sum(
                axis=0
            ), similarity[ids[ids != top_id]].sum(axis=0)
            obfuscated_words.append(_obfuscate_word(words[top_id], len(ids)))
        obfuscated[text_indices] += self.landmarks.likeness(obfuscated_words)
        arrays = (
            pa.array(list(matrix.astype(np.float32)), pa.list_(pa.float32()))
            for matrix in (plain, obfuscated)
        )
        return pa.StructArray.from_arrays(list(arrays), ["plain", "disguised"])


def _obfuscate_word(word: str, seed: int) -> str:
    position = 1 + seed % max(len(word) - 1, 1)
    return f"{word[:position]}#{word[position:]}"


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = tokenize_sentences(texts)
    positions = np.unique(
        offsets_to_segment_ids(tokens.text_bounds) << 32 | tokens.index,
        return_index=True,
    )[1]
    return tokens.per_text(positions, tokens.words.take(tokens.index.take(positions)))


def _select_toxic_words(
    occurrences: DataFrame, vocabulary: DataFrame, max_words: int
) -> list[str]:
    """Select the words most strongly associated with toxic texts.

    Each word is scored by the highest toxicity odds among its stems. Every toxic text votes only for its
    top-scoring words, so a heavily duplicated text cannot fill the list with its other rare words.
    """
    n_toxic, n_clean = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic:
        return []
    padded_word = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array(
            padded_word,
            *(F.left(padded_word, F.lit(length)) for length in _STEM_LENGTHS),
        )
    )
    stemmed = vocabulary.withColumn("stem", F.explode(stems))
    odds = F.sum("toxic") / ((F.sum("clean") + 1) * n_toxic / max(n_clean, 1) + 1)
    stem_odds = stemmed.groupBy("stem").agg(odds.alias("odds")).filter("odds > 0")
    word_odds = (
        stemmed.filter("toxic > 0")
        .join(stem_odds, "stem")
        .groupBy("word")
        .agg(F.max("odds").alias("odds"))
    )

    text_window = Window.partitionBy("lot").orderBy(
        F.desc("odds"), F.xxhash64("lot", "word")
    )
    ranked = (
        occurrences.filter("toxic")
        .join(word_odds, "word")
        .withColumn("rank", F.row_number().over(text_window))
    )
    votes = (
        ranked.filter(F.col("rank") <= _CANDIDATES_PER_TEXT)
        .groupBy("word", "odds")
        .count()
    )
    candidates = (
        votes.orderBy(F.expr("count * odds").desc(), "word").limit(max_words).collect()
    )
    min_odds = min(_STRONG_EVIDENCE_ODDS, max(row.odds for row in candidates) / 2)
    return [row.word for row in candidates if row.odds >= min_odds]


def _find_hard_negative_words(
    vocabulary: DataFrame, model: ToxicityModel, max_words: int
) -> list[str]:
    """Return the words from clean texts that are most likely to cause false positives."""
    broadcast_model = broadcast_by_value(vocabulary.sparkSession, model)
    effect = map_slices(
        F.col("word"),
        lambda words: pa.array(broadcast_model.value.word_effects(words), "float64"),
        "double",
    )
    clean_words = vocabulary.filter(
        (F.col("clean") > 0) & ~F.col("word").isin(model.landmarks.words)
    )
    risks = clean_words.select("word", (effect * F.log1p("clean")).alias("risk"))
    return [
        row.word
        for row in risks.orderBy(F.desc("risk"), "word").limit(max_words).collect()
    ]


def _build_gapped_matcher(
    sample: DataFrame, vocabulary: DataFrame, toxic_words: list[str]
) -> GappedWordMatcher:
    """Build a matcher for the toxic words that are frequent in toxic texts and rarely match clean texts."""
    frequent_words = vocabulary.filter(
        F.col("word").isin(toxic_words) & (F.col("toxic") >= _MIN_GAPPED_SUPPORT)
    )
    support = dict(frequent_words.select("word", "toxic").collect())
    matcher = GappedWordMatcher(support)

    def find_matches(texts: pa.Array) -> pa.Array:
        tokens = tokenize_sentences(texts)
        return tokens.per_text(*matcher.find(tokens))

    matches = F.explode(
        F.array_distinct(map_slices(F.col("text"), find_matches, "array<string>"))
    ).alias("word")
    false_positives = dict(
        sample.filter("NOT toxic").select(matches).groupBy("word").count().collect()
    )
    return GappedWordMatcher(
        sorted(
            word
            for word in support
            if support[word] >= _MIN_GAPPED_SUPPORT * (false_positives.get(word, 0) + 1)
        )
    )


def _build_initial_model(
    sample: DataFrame,
    kernel: SubsequenceKernel,
    n_landmarks: int,
    max_landmark_length: int,
) -> ToxicityModel:
    """Select landmarks and build an initial model that scores sentences by similarity to the toxic landmarks."""
    words = map_slices(F.col("text"), _distinct_words, "array<string>")
    occurrences = sample.select("lot", "toxic", F.explode(words).alias("word")).filter(
        F.length("word") <= max_landmark_length
    )
    counts = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    vocabulary = materialize(occurrences.groupBy("word").agg(*counts))

    toxic_words = _select_toxic_words(occurrences, vocabulary, n_landmarks * 2 // 3)
    # Higher-ranked words get larger weights, normalized so that similar words share their weight.
    basis = Landmarks(toxic_words, kernel)
    weights = np.linspace(1, 0.5, len(toxic_words)) / basis.likeness(toxic_words).sum(
        axis=1
    )
    hard_negatives = (
        _find_hard_negative_words(
            vocabulary, ToxicityModel(basis, weights, -1.0), n_landmarks // 3
        )
        if toxic_words
        else []
    )
    matcher = _build_gapped_matcher(sample, vocabulary, toxic_words)
    return ToxicityModel(
        Landmarks(toxic_words + hard_negatives, kernel),
        np.pad(weights, (0, len(hard_negatives))),
        -1.0,
        matcher,
    )


def _build_sentence_features(
    sample: DataFrame, model: ToxicityModel
) -> Iterator[np.ndarray]:
    """Return kernel features of each text's top-scoring sentence: toxic (plain and obfuscated), then clean."""
    broadcast_model = broadcast_by_value(sample.sparkSession, model)
    schema = "plain array<float>, disguised array<float>"
    top_sentence = map_slices(
        F.col("text"),
        lambda texts: broadcast_model.value.worst_sentences(texts),
        schema,
    )
    variants_expr = "explode(if(toxic, array(worst.plain, worst.disguised), array(worst.plain))) AS row"
    table = (
        sample.select("toxic", top_sentence.alias("worst"))
        .selectExpr("toxic", variants_expr)
        .toArrow()
    )
    features = pc.list_flatten(table["row"]).to_numpy().reshape(len(table), -1)
    is_toxic = table["toxic"].to_numpy()
    return (np.unique(features[mask], axis=0) for mask in (is_toxic, ~is_toxic))


def _build_obfuscated_word_features(
    landmarks: Landmarks, toxic_indices: np.ndarray, clean_features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield kernel features for each toxic landmark, unchanged and with a character inserted at each inner position.

    A variant is dropped if a clean sentence is at least as similar to the landmark, so that a toxic word
    that resembles clean words keeps a narrow margin.
    """
    max_clean_similarity = clean_features.max(axis=0, initial=0)
    for idx in toxic_indices:
        word = landmarks.words[idx]
        features = landmarks.likeness(
            [
                word,
                *(_obfuscate_word(word, position) for position in range(len(word) - 1)),
            ]
        )
        yield features[features[:, idx] > max_clean_similarity[idx]].astype(np.float32)


def _calibrate_model(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Apply Platt scaling so that a text's highest sentence margin is the log odds of the text being toxic."""
    broadcast_model = broadcast_by_value(sample.sparkSession, model)
    margin = map_slices(
        F.col("text"),
        lambda texts: pa.array(broadcast_model.value.margins(texts)),
        "double",
    )
    table = sample.select(margin.alias("margin"), "toxic").toArrow()
    table = table.filter(pc.is_finite(table["margin"])).sort_by(
        [("margin", "ascending"), ("toxic", "ascending")]
    )
    slope, intercept = fit_platt_scaling(
        table["margin"].to_numpy(), table["toxic"].to_numpy()
    )
    return replace(
        model,
        coefficients=slope * model.coefficients,
        bias=slope * model.bias + intercept,
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to ``rows_per_class`` ids per class by hash, and return their deduplicated texts."""
    valid_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .distinct()
    )
    toxic_ids, clean_ids = (
        valid_labels.filter(condition)
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sampled = texts.join(F.broadcast(toxic_ids.union(clean_ids)), "id")
    text_per_id = sampled.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    deduplicated = text_per_id.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(
        deduplicated.withColumn("lot", F.xxhash64("text")).repartition(
            n_partitions, "lot"
        )
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_class: int = 2_000,
    n_landmarks: int = 480,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 2.0,
    rounds: int = 3,
    max_landmark_length: int = 40,
    window: int = ToxicityModel.window,
) -> ToxicityModel:
    """Train a toxicity model on up to ``rows_per_class`` labelled texts per class.

    Training uses multiple-instance learning (Andrews et al., 2002). A labelled text has one or more
    sentences: all are clean in a clean text, while at least one is toxic in a toxic text. Each of the
    ``rounds`` finds every text's top-scoring sentence on the cluster, assigns it the text's label and
    refits the SVM. Selected clean sentences accumulate across rounds as hard negatives. Toxic sentences
    and standalone toxic words are augmented with obfuscated variants for robustness to inserted
    characters. Finally, the margins are calibrated to probabilities on the sample. Words of any length
    are scored, but landmarks are limited to ``max_landmark_length`` characters to bound the model size.

    Null ids and labels are ignored. Duplicate texts count once, as toxic if any duplicate is. If there
    are no toxic training texts, the model classifies nothing as toxic.
    """
    sample = sample_labelled_texts(
        docs, labels, rows_per_class, id_col, text_col, label_col
    )
    model = replace(
        _build_initial_model(sample, kernel, n_landmarks, max_landmark_length),
        window=window,
    )
    if not model.landmarks.words:
        return model
    whitening = model.landmarks.whitening()
    toxic_indices = np.flatnonzero(model.coefficients)
    clean_features = np.zeros((0, len(whitening)), np.float32)
    for _ in range(rounds):
        toxic_features, hard_negatives = _build_sentence_features(sample, model)
        clean_features = np.unique(
            np.concatenate([clean_features, hard_negatives]), axis=0
        )
        toxic_features = np.concatenate(
            [
                toxic_features,
                *_build_obfuscated_word_features(
                    model.landmarks, toxic_indices, clean_features
                ),
            ]
        )
        targets = np.repeat([1.0, -1.0], [len(toxic_features), len(clean_features)])
        weights, bias = solve_svm(
            np.concatenate([toxic_features, clean_features]) @ whitening, targets, cost
        )
        model = replace(model, coefficients=whitening @ weights, bias=bias)
    return _calibrate_model(sample, model)


def score_toxicity(
    spark: SparkSession, model: ToxicityModel, text_col: str | Column
) -> Column:
    """Return a column of scores from 0 to 1, where higher means more likely to be toxic.

    Every sentence is scored, regardless of text length. Texts that are null, empty or contain no letters
    score 0. Rows are scored independently, without a shuffle, so duplicate rows get identical scores.
    """
    broadcast_model = broadcast_by_value(spark, model)
    return map_slices(
        sanitize_text(text_col),
        lambda texts: broadcast_model.value.scores(texts),
        "double",
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
    score = score_toxicity(docs.sparkSession, model, text_col)
    return with_struct_fields(
        docs,
        F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )
