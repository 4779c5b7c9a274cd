"""Sentence and word tokenization that recovers words obfuscated by punctuation, spaces or extra letters."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplycast.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from supplycast.llm.chunks import cut


class TokenizedSentences(NamedTuple):
    """Dictionary-encoded tokens: word ``n`` is ``words[index[n]]``.

    ``bounds`` and ``text_bounds`` hold the word offsets at which sentences and texts start.
    """

    words: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def with_words(self, positions: np.ndarray, words: pa.Array) -> TokenizedSentences:
        """Return the sentences with each new word inserted before the word at its position, in the same sentence."""
        if not len(positions):
            return self
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        sorted_positions = np.sort(positions)
        index = np.insert(codes.take(self.index), positions, codes[len(self.words) :])
        shifted_offsets = (
            offsets + np.searchsorted(sorted_positions, offsets)
            for offsets in (self.bounds, self.text_bounds)
        )
        return TokenizedSentences(encoded.dictionary, index, *shifted_offsets)

    def per_text(self, positions: np.ndarray, words: pa.Array) -> pa.Array:
        """Group ``words`` into one list per text according to their ``positions``."""
        order = np.argsort(positions, kind="stable")
        offsets = np.searchsorted(positions.take(order), self.text_bounds)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), words.take(order)
        )


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _join_word_runs(
    sentences: TokenizedSentences, join_positions: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each run's start and concatenated text, given the sorted positions of words that join the next word."""
    run_starts = np.flatnonzero(np.diff(join_positions, prepend=-2) > 1)
    offsets = sizes_to_offsets(np.diff(run_starts, append=len(join_positions)) + 1)
    word_positions = np.arange(offsets[-1]) + (
        join_positions.take(run_starts) - offsets[:-1]
    ).take(offsets_to_segment_ids(offsets))
    runs = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        sentences.words.take(sentences.index.take(word_positions)),
    )
    return join_positions.take(run_starts), pc.binary_join(runs, "")


def tokenize_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split texts into lowercase words (runs of letters) and sentences, which end at ``.``, ``!``, ``?`` or a newline.

    Words separated only by punctuation or digits are emitted both separately and concatenated, as are
    consecutive single letters.
    """
    chunks = cut(texts)
    normalized = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(chunks.distinct), r"\PL+", " "), " "
    )
    tokens = pc.split_pattern(normalized, " ")
    encoded = tokens.flatten().dictionary_encode()
    token_offsets = tokens.offsets.to_numpy()
    chunk_offsets = sizes_to_offsets(
        (np.diff(token_offsets) * (pc.binary_length(normalized).to_numpy() > 0)).take(
            chunks.index
        )
    )
    chunk_ids = offsets_to_segment_ids(chunk_offsets)
    index = encoded.indices.to_numpy().take(
        np.arange(len(chunk_ids))
        + (token_offsets.take(chunks.index) - chunk_offsets[:-1]).take(chunk_ids)
    )

    is_sentence_start = np.zeros(len(index) + 1, bool)
    is_sentence_start[
        chunk_offsets[:-1][_matches_regex(chunks.distinct, r"\n").take(chunks.index)]
    ] = True
    is_sentence_start[
        chunk_offsets[1:][_matches_regex(chunks.distinct, r"[.!?]$").take(chunks.index)]
    ] = True
    is_sentence_start[chunk_offsets.take(chunks.bounds)] = True
    sentences = TokenizedSentences(
        encoded.dictionary,
        index,
        np.flatnonzero(is_sentence_start),
        chunk_offsets.take(chunks.bounds),
    )

    is_single_letter = (pc.utf8_length(sentences.words).to_numpy() == 1).take(index)
    joins_next = (chunk_ids[1:] == chunk_ids[:-1]) | (
        is_single_letter[1:] & is_single_letter[:-1] & ~is_sentence_start[1:-1]
    )
    return sentences.with_words(*_join_word_runs(sentences, np.flatnonzero(joins_next)))


class GappedWordMatcher:
    """Match a small set of target words as gapped subsequences of a sentence.

    A match may contain either any spaces and punctuation or one extra letter. It starts and ends on word boundaries.
    """

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        self._heads = sorted(
            {word[:end] for word in self.words for end in range(1, len(word))}
        )
        splits = (
            (word[:i], word[i:]) for word in self.words for i in range(1, len(word))
        )
        self._with_a_letter = (
            f"^(?:{'|'.join('.'.join(map(re.escape, parts)) for parts in splits)})$"
        )

    def _with_extra_letter(
        self, sentences: TokenizedSentences
    ) -> list[tuple[np.ndarray, pa.Array]]:
        positions = np.flatnonzero(
            _matches_regex(sentences.words, self._with_a_letter).take(sentences.index)
        )
        matched_words = [
            min(
                {
                    token[:i] + token[i + 1 :] for i in range(1, len(token) - 1)
                }.intersection(self.words)
            )
            for token in sentences.words.take(
                sentences.index.take(positions)
            ).to_pylist()
        ]
        return [(positions, pa.array(matched_words, pa.string()))]

    def _split_up(
        self, sentences: TokenizedSentences
    ) -> list[tuple[np.ndarray, pa.Array]]:
        def is_in(strings: pa.Array, values: list[str]) -> np.ndarray:
            return pc.is_in(strings, pa.array(values, pa.string())).to_numpy(
                zero_copy_only=False
            )

        continues_sentence = np.ones(len(sentences.index) + 1, bool)
        continues_sentence[sentences.bounds] = False
        positions = np.flatnonzero(
            is_in(sentences.words, self._heads).take(sentences.index)
            & continues_sentence[1:]
        )
        matches = []
        candidates = sentences.words.take(sentences.index.take(positions))
        n_tokens = 1
        while len(positions):
            candidates = pc.binary_join_element_wise(
                candidates,
                sentences.words.take(sentences.index.take(positions + n_tokens)),
                "",
            )
            n_tokens += 1
            is_match = is_in(candidates, self.words)
            can_extend = is_in(candidates, self._heads) & continues_sentence.take(
                positions + n_tokens
            )
            matches.append((positions[is_match], candidates.filter(is_match)))
            positions = positions[can_extend]
            candidates = candidates.filter(can_extend)
        return matches

    def find(self, sentences: TokenizedSentences) -> tuple[np.ndarray, pa.Array]:
        """Return the position and target word of each match."""
        positions, words = zip(
            *self._with_extra_letter(sentences), *self._split_up(sentences)
        )
        return np.concatenate(positions), pa.concat_arrays(words)
