"""Split texts into word-sized chunks so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplycast.llm.batches import sizes_to_offsets, unflatten_bytes, flatten_bytes

# A chunk can start at whitespace, or at one of these characters when it follows a letter.
CLOSING_PUNCTUATION = ".,;:!?"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_CHUNK_START_MASK = _build_byte_mask((string.whitespace + CLOSING_PUNCTUATION).encode())
_LETTER_MASK = _build_byte_mask(string.ascii_letters.encode())

# In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
_SPACE_LEAD_OF_TWO = _build_byte_mask(b"\xc2")
_SPACE_LEAD_OF_THREE = _build_byte_mask(b"\xe1\xe2\xe3")


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text ``i`` is the concatenation of ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def cut(texts: pa.Array) -> Chunks:
    """Split texts where whitespace starts and between a letter and closing punctuation. Words are never split."""
    data, offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(_CHUNK_START_MASK.take(data))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_non_space = (
        (prev1 > 0x20)
        & ~_SPACE_LEAD_OF_TWO.take(prev2)
        & ~_SPACE_LEAD_OF_THREE.take(prev3)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _LETTER_MASK.take(prev1) | (
        follows_non_space & (data.take(candidates) <= 0x20)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = unflatten_bytes(data, boundaries).dictionary_encode()
    return Chunks(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def to_lowercase_letters(chunks: Chunks) -> Chunks:
    """Lowercase the chunks and remove all non-letter characters."""
    encoded = pc.replace_substring_regex(
        pc.utf8_lower(chunks.distinct), r"\PL+", ""
    ).dictionary_encode()
    return Chunks(
        encoded.dictionary, encoded.indices.to_numpy().take(chunks.index), chunks.bounds
    )


def to_padded_code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the words, padded with a space on each side. Empty words stay empty."""
    padded = [f" {word} " if word else "" for word in words]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    return code_points, sizes_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
