"""A minimal acyclic transducer from words to lists of ids (Mihov and Maurel, 2000), stored in one flat array.

Ids are emitted on the earliest arc that determines them, and equivalent states are merged, so words
share both suffixes and prefixes. The array can be used directly from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from supplycast.llm.batches import sizes_to_offsets, concat_segments, flatten_bytes

# End-of-word marker. This byte never occurs in UTF-8.
_END = 0xFF


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> np.ndarray:
    """Compile a word-to-ids mapping into a flat transducer array.

    The layout is: start state, arc count, arc keys, arc targets, output offsets, output ids.
    Arc keys are ``state * 256 + byte``, in ascending order. A final sentinel arc, which matches
    no key and has no output, keeps the binary search in bounds.
    """
    states: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        if words and depth < len(words[0][0]):
            for byte, group in groupby(words, lambda word: word[0][depth]):
                branch = list(group)
                output_prefix = (
                    commonprefix([ids for _, ids in branch])
                    if len(branch) > 1
                    else branch[0][1]
                )
                arcs.append(
                    (
                        byte,
                        build_state(branch, depth + 1, len(output_prefix)),
                        output_prefix[n_emitted:],
                    )
                )
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END]), tuple(ids)) for word, ids in entries.items()
        ),
        0,
        0,
    )
    arcs = [
        (state_id << 8 | byte, target, ids)
        for state, state_id in states.items()
        for byte, target, ids in state
    ]
    keys, targets, outputs = zip(*arcs, (2**32 - 1, 0, ()))
    offsets = 4 * sizes_to_offsets(np.array([len(ids) for ids in outputs]))
    return np.array(
        [
            start,
            len(keys),
            *keys,
            *targets,
            *offsets.tolist(),
            *(i for ids in outputs for i in ids),
        ],
        "<u4",
    )


class Transducer:
    """Zero-copy word lookup over an array built by :func:`compile_transducer`."""

    def __init__(self, array: np.ndarray) -> None:
        self._start, n_arcs = array[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            array[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._outputs = pa.Array.from_buffers(
            pa.binary(), n_arcs, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        self.n_states = self._start + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of known words and their ids as bytes. Traversal is vectorized, one byte per step."""
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(data), len(self._keys) - 1)
        positions = offsets[:-1]
        states = np.full(len(words), self._start, np.uint32)
        while len(positions):
            keys = states << 8 | data.take(positions)
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys.take(arcs) == keys
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            matched_arcs[positions] = arcs
            has_next = data.take(positions) != _END
            positions = positions[has_next] + 1
            states = self._targets.take(arcs[has_next])
        return matched_arcs[offsets[1:] - 1] < len(self._keys) - 1, concat_segments(
            self._outputs.take(matched_arcs), offsets
        )
