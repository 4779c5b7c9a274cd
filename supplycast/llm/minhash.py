"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own pseudorandom probe sequence (optimal
densification; Shrivastava, 2017). Only the low-order bits of each bin are stored (b-bit MinHash; Li and
Koenig, 2010), and the similarity estimate is corrected for the resulting random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.llm.batches import map_slices, mix64
from supplycast.llm.frames import sanitize_text
from supplycast.llm.shingles import shingle_hashes

_EMPTY_BIN = np.uint64(2**64 - 1)
_TEXT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, over shingles of ``shingle_words`` words.

    The defaults use 128 bytes per text and estimate Jaccard similarity with a standard error of at
    most 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise SettingError(
                "shingle_words must be positive, and bits one of 1, 2, 4, 8, 16 and 32."
            )
        if not 0 < self.bins <= 4096 or self.bins * self.bits % 64:
            raise SettingError(
                "There can be up to 4096 bins, and they must fill whole 64-bit words."
            )

    @cached_property
    def donors(self) -> np.ndarray:
        """Densification probe table. Row ``a`` holds each bin's probe at attempt ``a``; no bin repeats a probe."""
        sort_keys = mix64(np.arange(self.bins**2, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        return sort_keys.argsort(axis=0)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        is_filled = min_hashes != _EMPTY_BIN
        dense = min_hashes.copy()
        text_indices, empty_bins = np.nonzero(
            ~is_filled & is_filled.any(axis=1, keepdims=True)
        )
        for donors in self.donors:
            if not len(text_indices):
                break
            donor_bins = donors.take(empty_bins)
            found = is_filled[text_indices, donor_bins]
            dense[text_indices[found], empty_bins[found]] = min_hashes[
                text_indices[found], donor_bins[found]
            ]
            text_indices = text_indices[~found]
            empty_bins = empty_bins[~found]
        return dense

    def _packed(self, texts: pa.Array) -> np.ndarray:
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        for row, hashes in zip(min_hashes, shingle_hashes(texts, self.shingle_words)):
            np.minimum.at(
                row,
                ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64),
                hashes,
            )
        # Mix in the bin index so that bins densified from the same value do not have correlated collisions.
        low_bits = mix64(
            self._densified(min_hashes) + np.arange(self.bins, dtype=np.uint64)
        ) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(-1, len(shifts)) << shifts, axis=1
        ).view(np.int64)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text in an Arrow array."""
        words = [
            self._packed(texts.slice(start, _TEXT_BATCH_SIZE))
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
            self.bins * self.bits // 64
        )
        return pa.ListArray.from_arrays(offsets, np.concatenate(words))

    def fingerprint(self, text: str | Column) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit words, without a shuffle.

        The fingerprint depends only on the set of shingles, so equal texts have equal fingerprints. A text
        shorter than a shingle is treated as a single shingle. Null, empty and blank texts share a fingerprint
        distinct from all others. Texts may be of any length, and an empty DataFrame stays empty.
        """
        return map_slices(sanitize_text(text), self.of_texts, "array<long>")

    def similarity(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null."""
        low_bit_mask = int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))

        def count_differing_bins(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(
                    F.lit(low_bit_mask)
                )
            )

        n_differing = F.aggregate(
            F.zip_with(left, right, count_differing_bins),
            F.lit(0),
            lambda total, n: total + n,
        )
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def as_hex(fingerprint: str | Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
