"""Language model scoring with prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, each with its next-byte counts. A byte is predicted from its
longest matching context in the trie. If the byte never followed that context, the model escapes to
the next shorter one, excluding the bytes already ruled out. The escape probability is estimated from
the number of distinct bytes seen (method C). Escaping from the empty context falls back to a uniform
distribution over the remaining bytes.

The trie is a DataFrame with one row per node. It covers all training text and is never collected to the
driver. A word unigram model is fitted alongside it as a baseline for comparing scores.

Both models normalize text by lowercasing A to Z, joining words with single spaces and appending an
end-of-text marker.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.functions.columns import double, to_aliased_columns
from supplycast.llm.batches import sizes_to_offsets, unflatten_bytes, flatten_bytes
from supplycast.llm.frames import salted_join
from supplycast.llm.lookups import BLOCK_BYTES, KeyExtractor, sum_lookup_weights
from supplycast.sources.storage import materialize

ORDER = 4

# Additive smoothing for the unigram baseline, applied to both known and out-of-vocabulary words.
SMOOTHING = 0.1

# Words never contain a line feed, so it serves as both the end marker and the initial context padding.
_END, _SPACE = ord("\n"), ord(" ")


def _extract_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized bytes of all texts and the offsets of each text."""
    data, offsets = flatten_bytes(pc.ascii_trim_whitespace(texts))
    is_space = (data == _SPACE) | (data - np.uint8(9) < 5)
    lowercased = np.maximum(
        data | (data - np.uint8(ord("A")) < 26) * np.uint8(32),
        is_space * np.uint8(_SPACE),
    )
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    normalized = unflatten_bytes(
        np.delete(lowercased, extra_spaces),
        offsets - np.searchsorted(extra_spaces, offsets),
    )
    return flatten_bytes(pc.binary_join_element_wise(normalized, b"", bytes([_END])))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words plus an empty-string end token. Return the tokens and per-text offsets."""
    data, offsets = _extract_symbols(texts)
    is_word_byte = (data != _SPACE) & (data != _END)
    delimiters = np.flatnonzero(~is_word_byte)
    # Each word ends at one delimiter. The end marker terminates the last word, if any, and is also a token.
    tokens_per_delimiter = 1 + (
        (data[delimiters] == _END) & is_word_byte[delimiters - 1]
    )
    token_ends = np.repeat(
        delimiters - np.arange(len(delimiters)), tokens_per_delimiter
    )
    tokens = unflatten_bytes(data[is_word_byte], np.append(0, token_ends)).view(
        pa.string()
    )
    return (
        tokens,
        sizes_to_offsets(tokens_per_delimiter)[np.searchsorted(delimiters, offsets)],
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Encode each byte and its ``order`` preceding bytes as an integer: a sentinel 1 bit, then 8 bits per byte."""
    data, offsets = _extract_symbols(texts)
    padded = np.append(np.zeros(7, np.uint8), data)
    sentinel_bit = 1 << 8 * (order + 1)
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1).astype(np.int64)
    ngrams &= sentinel_bit - 1
    ngrams |= sentinel_bit
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        text_bits = 8 * (position + 1)
        prefix = int.from_bytes(bytes([1, *[_END] * (order - position)])) << text_bits
        ngrams[indices] = ngrams[indices] & (1 << text_bits) - 1 | prefix
    return pa.array(ngrams), offsets


def _suffix(node: str, depth: str) -> str:
    """Return a SQL expression for the trie node of a context's last ``depth`` bytes."""
    return (
        f"({node} & (shiftleft(1L, 8 * ({depth})) - 1) | shiftleft(1L, 8 * ({depth})))"
    )


def _build_context_trie(ngrams: DataFrame, order: int) -> DataFrame:
    """Build one row per ``node``: next-byte ``counts``, their ``total`` and their total in the parent, ``excluded``."""
    edges = (
        ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth")
        .selectExpr(
            "depth",
            f"{_suffix('shiftright(key, 8)', 'depth')} AS node",
            "int(key & 255) AS symbol",
            "n",
        )
        .groupBy("depth", "node", "symbol")
        .agg(F.sum("n").alias("n"))
    )
    edges = materialize(edges)
    parent_edges = edges.filter(f"depth < {order}").selectExpr(
        "node AS parent", "symbol", "n AS n_above"
    )
    child_edges = edges.selectExpr(
        "*", f"if(depth = 0, 0, {_suffix('node', 'depth - 1')}) AS parent"
    )
    aggregations = to_aliased_columns(
        counts="map_from_entries(collect_list(struct(symbol, n)))",
        total="sum(n)",
        excluded="sum(n_above)",
    )
    return (
        child_edges.join(parent_edges, ["parent", "symbol"], "left")
        .groupBy("node")
        .agg(*aggregations)
    )


def _compute_log_probabilities(
    ngrams: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    """Compute ``weight`` for each distinct ``key``: the log10 probability of its last byte given its context."""
    stat_exprs = [
        "key",
        "depth",
        "counts[int(key & 255)] AS n",
        "nvl2(counts, size(counts), 0) AS kinds",
    ]
    stat_exprs += ["coalesce(total, 0) AS total", "coalesce(excluded, 0) AS excluded"]
    full_contexts = ngrams.selectExpr(
        "key", f"{order} AS depth", "shiftright(key, 8) AS node"
    )
    full_contexts = materialize(
        full_contexts.join(trie, "node", "left").selectExpr(*stat_exprs)
    )

    # Salt the join to avoid skew: many of the n-grams that escape share the same short contexts.
    backoff_contexts = full_contexts.filter("n IS NULL").selectExpr(
        "key", f"explode(sequence(0, {order - 1})) AS depth"
    )
    backoff_contexts = backoff_contexts.selectExpr(
        "*", f"{_suffix('shiftright(key, 8)', 'depth')} AS node"
    )
    steps = full_contexts.union(
        salted_join(backoff_contexts, trie, "node", "key", "left").selectExpr(
            *stat_exprs
        )
    )

    # A context has seen every byte that a longer one has, so the previous step covers all exclusions.
    window_spec = "OVER (PARTITION BY key ORDER BY depth DESC)"
    steps = steps.selectExpr(
        "*",
        f"lag(n) {window_spec} IS NOT NULL AS found",
        f"kinds - lag(kinds, 1, 0) {window_spec} AS new_kinds",
        f"total - lag(excluded, 1, 0) {window_spec} AS new_total",
    )
    probability = (
        "if(new_kinds = 0, 1, coalesce(n, new_kinds) / (new_total + new_kinds))"
    )
    unseen_divisor = "if(depth = 0 AND n IS NULL, 256 - kinds, 1)"
    return (
        steps.filter("NOT found")
        .groupBy("key")
        .agg(F.expr(f"sum(log10({probability} / {unseen_divisor})) AS weight"))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A ``trie`` of contexts up to ``order`` bytes, plus unigram counts (``words``), their sum and vocabulary size."""

    order: int
    trie: DataFrame
    words: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, text_col: str = "text", order: int = ORDER
) -> LanguageModel:
    """Fit the PPM and unigram models on all texts. Null is treated as empty, and duplicate rows are each counted."""
    if not 1 <= order <= 6:
        raise SettingError(f"order must lie between 1 and 6, not {order}.")
    ngram_counts = KeyExtractor(partial(_extract_ngrams, order=order), "long").counts(
        docs, text_col
    )
    word_counts = materialize(KeyExtractor(_tokenize, "string").counts(docs, text_col))
    n_tokens, n_distinct = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    return LanguageModel(
        order,
        materialize(_build_context_trie(ngram_counts, order)),
        word_counts,
        n_tokens,
        n_distinct,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the log10 probability (``score``) and code length (``bits_per_byte``) of each row's full text.

    ``base_score`` is the smoothed unigram log10 probability of the text's ``n_tokens`` tokens (its words plus
    the end marker), of which ``n_known`` are in the vocabulary. A null, empty or blank text is scored as just
    the end marker. Duplicate rows and rows with a null id are scored normally. A model fitted on no text
    assigns each byte a probability of 1/256. Other columns are ignored.
    """
    word_weights = model.words.selectExpr(
        "key", f"log10(1 + n / {double(SMOOTHING)}) AS weight"
    )
    lookups = {
        "words": (KeyExtractor(_tokenize, "string"), lambda _: word_weights),
        "bytes": (
            KeyExtractor(partial(_extract_ngrams, order=model.order), "long"),
            lambda ngrams: _compute_log_probabilities(ngrams, model.trie, model.order),
        ),
    }
    oov_log_prob = math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    )
    return sum_lookup_weights(docs, lookups, id_col, text_col, block_bytes).selectExpr(
        "doc_id",
        "words.n_keys AS n_tokens",
        "words.n_known",
        f"words.total + words.n_keys * {double(oov_log_prob)} AS base_score",
        "bytes.total AS score",
        "-bytes.total / log10(2) / bytes.n_keys AS bits_per_byte",
    )
