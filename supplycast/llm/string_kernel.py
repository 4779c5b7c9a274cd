"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002), evaluated against fixed landmarks."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from supplycast.llm.batches import sizes_to_offsets, mix64, offsets_to_segment_ids
from supplycast.llm.chunks import to_padded_code_points

# Words are processed in batches, and a word's index in its batch is packed into the low bits of a subsequence hash.
_WORD_BITS = 10
_WORDS_AT_ONCE = 1 << _WORD_BITS

# Subsequences are enumerated from this many start positions at a time, so a word of any length fits in memory.
_PLACES_AT_ONCE = 1 << 16

_STRETCH = re.compile(r"(.)\1\1++")


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including word boundary markers.

    An occurrence may skip up to ``max_gaps`` characters, each multiplying its weight by ``decay``, so an
    inserted letter weakens a match without breaking it. The cosine similarity of two words is raised to
    ``degree``, which stops the many weak similarities in a sentence from adding up. Runs of
    more than two identical characters are collapsed to two.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 3

    def weights(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sparse feature vectors as (word index, subsequence hash, weight) arrays."""
        parts = []
        for start in range(0, max(len(words), 1), _WORDS_AT_ONCE):
            word_ids, hashes, weights = self._few_weights(
                words[start : start + _WORDS_AT_ONCE]
            )
            parts.append((word_ids + start, hashes, weights))
        return tuple(map(np.concatenate, zip(*parts)))

    def _few_weights(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points, offsets = to_padded_code_points(
            [_STRETCH.sub(r"\1\1", word) for word in words]
        )
        word_ids, max_span = (
            offsets_to_segment_ids(offsets),
            self.length + self.max_gaps,
        )
        parts = [
            self._occurrences(
                *(
                    array[start : start + _PLACES_AT_ONCE + max_span]
                    for array in (code_points, word_ids)
                )
            )
            for start in range(0, max(len(code_points), 1), _PLACES_AT_ONCE)
        ]
        keys, weights = parts[0] if len(parts) == 1 else _sum_by_key(*zip(*parts))
        word_ids = (keys & (_WORDS_AT_ONCE - 1)).view(np.int64)
        return (
            word_ids,
            keys >> _WORD_BITS,
            weights / np.sqrt(np.bincount(word_ids, weights**2)).take(word_ids),
        )

    def _occurrences(
        self, code_points: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and summed weights of subsequences that start in this batch and lie within one word."""
        keys, weights = [], []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                (word[: -offsets[-1]] == word[offsets[-1] :])[:_PLACES_AT_ONCE]
            )
            hashes = code_points.take(starts)
            for offset in offsets:
                hashes = hashes * np.uint64(0x110001) + code_points.take(
                    starts + offset
                )
            keys.append(mix64(hashes) << _WORD_BITS | word.take(starts).view(np.uint64))
            weights.append(
                np.full(len(starts), self.decay ** (offsets[-1] + 1 - self.length))
            )
        return _sum_by_key(keys, weights)


def _sum_by_key(
    keys: Sequence[np.ndarray], amounts: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return unique_keys, np.bincount(inverse, np.concatenate(amounts))


class Landmarks:
    """A small set of words spanning the kernel feature subspace available to a model (Nystroem approximation)."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = list(words), kernel
        landmark_ids, hashes, weights = kernel.weights(self.words)
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_ids.take(order)
        self._weight = weights.take(order)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        # Append a sentinel greater than every hash so that binary search results stay in bounds.
        self._known = np.append(unique_hashes, np.uint64(2**64 - 1))
        self._bounds = sizes_to_offsets(np.append(counts, 0))

    def _likeness_blocks(self, words: Sequence[str]):
        for start in range(0, max(len(words), 1), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            word_ids, hashes, weights = self.kernel.weights(batch)
            positions = np.searchsorted(self._known, hashes)
            match_offsets = sizes_to_offsets(
                np.diff(self._bounds).take(positions)
                * (self._known.take(positions) == hashes)
            )
            word_entries = offsets_to_segment_ids(match_offsets)
            landmark_entries = np.arange(len(word_entries)) + (
                self._bounds.take(positions) - match_offsets[:-1]
            ).take(word_entries)
            flat_indices = word_ids.take(word_entries) * len(
                self.words
            ) + self._landmark.take(landmark_entries)
            cosines = np.bincount(
                flat_indices,
                weights.take(word_entries) * self._weight.take(landmark_entries),
                len(batch) * len(self.words),
            )
            similarities = cosines
            for _ in range(self.kernel.degree - 1):
                similarities = similarities * cosines
            yield similarities.reshape(len(batch), len(self.words))

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(list(self._likeness_blocks(words)))

    def weighted_likeness(
        self, words: Sequence[str], coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``likeness(words) @ coefficients`` without materializing the full matrix."""
        return np.concatenate(
            [
                np.einsum("wl,l->w", block, coefficients)
                for block in self._likeness_blocks(words)
            ]
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.likeness(self.words))
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
