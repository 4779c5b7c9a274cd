"""CRC-32 checksums of word unigrams and bigrams, computed without materializing the strings."""

from __future__ import annotations

import string
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from supplycast.llm.batches import flatten_bytes

# Words are runs of ASCII letters, digits and non-ASCII bytes. This table lowercases A-Z and maps separators to 0.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits else 0
    for byte in bytes(range(256)).lower()
)

# Lookup table for updating the CRC register by one byte.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)

# Number of leading bytes vectorized across all words. The few longer words are finished individually.
_SHARED_STEPS = 32


class Checksums(NamedTuple):
    """Unigram and bigram checksums for a batch of texts.

    The words of text ``t`` start at ``bounds[t]``. ``pairs[w]`` is the checksum of words ``w - 1`` and ``w``
    joined by a space. It is undefined for the first word of a text, where ``follows`` is false.
    """

    words: np.ndarray
    pairs: np.ndarray
    follows: np.ndarray
    bounds: np.ndarray


def _update_crc(registers: np.ndarray, data: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ data) ^ registers >> 8


def checksums(texts: pa.Array) -> Checksums:
    """Compute unigram and bigram CRCs. A bigram resumes from its first word's CRC, so each byte is read twice."""
    raw, offsets = flatten_bytes(texts)
    data = np.insert(
        np.frombuffer(raw.tobytes().translate(_WORD_BYTES), np.uint8), offsets, 0
    )
    starts, ends = (np.flatnonzero(np.diff(data > 0)) + 1).reshape(-1, 2).T
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))

    # Sort by length so that the words still active at each step form a trailing slice.
    capped_lengths = np.minimum(ends - starts, _SHARED_STEPS + 1).astype(np.uint8)
    length_order = np.argsort(capped_lengths, kind="stable")
    *first_active, first_long = np.cumsum(
        np.bincount(capped_lengths, minlength=_SHARED_STEPS + 2)
    )[:-1].tolist()
    starts, long_ends = starts.take(length_order), ends.take(length_order[first_long:])
    byte_columns = [
        data[step:].take(starts[first:]) for step, first in enumerate(first_active)
    ]

    def update_registers(initial: np.ndarray) -> np.ndarray:
        registers = initial.take(length_order)
        updated = np.empty_like(initial)
        for first, column in zip(first_active, byte_columns):
            registers[first:] = _update_crc(registers[first:], column)
        for idx, end in enumerate(long_ends.tolist(), first_long):
            registers[idx] = (
                zlib.crc32(data[starts[idx] + _SHARED_STEPS : end], ~registers[idx])
                ^ 0xFFFFFFFF
            )
        updated[length_order] = registers
        return updated

    unigrams = update_registers(np.full(len(starts), 0xFFFFFFFF, np.uint32))
    bigrams = update_registers(np.roll(_update_crc(unigrams, ord(" ")), 1))
    has_previous = np.ones(len(starts) + 1, bool)
    has_previous[bounds] = False
    return Checksums(~unigrams, ~bigrams, has_previous[:-1], bounds)
