"""Build suffix and longest common prefix (LCP) arrays for one text shard, and merge sorted runs of suffixes."""

from __future__ import annotations

import math

import numpy as np

from supplycast.llm.batches import offsets_to_segment_ids

# Kasai's algorithm is sequential, so it is vectorized over lanes of this length that advance in lockstep.
_LANE = 64


def pack_symbol_windows(symbols: np.ndarray, padding: int) -> np.ndarray:
    """Pack the next eight symbols into a uint64 at every position, including ``padding`` positions past the end."""
    padded = np.concatenate([symbols, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(symbols) + padding, "<u8", padded, strides=(1,))


def _sort_by_key(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. When a pair fits in one int64, sorting packed values is much faster than argsort."""
    if key_bits + suffix_bits > 63:
        order = np.argsort(keys)
        return keys.take(order), suffixes.take(order)
    keys <<= suffix_bits
    keys |= suffixes
    keys.sort()
    suffixes = keys & (1 << suffix_bits) - 1
    keys >>= suffix_bits
    return keys, suffixes


def _build_initial_keys(symbols: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Return keys packing the longest prefix of each suffix that fits, over a compacted alphabet, and its length."""
    codes = np.cumsum(np.bincount(symbols) > 0, dtype=np.int16)
    base = int(codes[-1]) + 1
    prefix_length = int(key_bits / math.log2(base))
    encoded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.int16)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        keys *= base
        keys += encoded[offset : offset + len(symbols)]
    return keys, prefix_length


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share their first h symbols form a group,
    which is sorted by the ranks of the suffixes h positions later. Each round doubles h and drops singleton groups.
    """
    slots = np.arange(len(symbols))
    if not len(slots):
        return slots
    index_bits = len(symbols).bit_length()
    keys, sorted_depth = _build_initial_keys(symbols, 63 - index_bits)
    keys, order = _sort_by_key(keys, 63 - index_bits, slots, index_bits)
    suffixes = order
    suffix_ranks = np.zeros(len(symbols) + depth, np.int32)
    while len(slots) and sorted_depth < depth:
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1])
        group_ranks += 1
        suffix_ranks[suffixes] = group_ranks

        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group_ranks.take(unsorted)
        keys <<= index_bits
        keys |= suffix_ranks[sorted_depth:].take(suffixes)
        keys, suffixes = _sort_by_key(keys, 2 * index_bits, suffixes, index_bits)
        order[slots] = suffixes
        sorted_depth *= 2
    return order


def build_lcp_array(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix array entry and its predecessor, capped at ``limit``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP decreases by at most one from
    one suffix to the next. The suffix array ``order`` must be sorted to a depth of at least ``limit``.
    """
    size = len(order)
    windows = pack_symbol_windows(symbols, limit + _LANE).copy()
    positions = np.arange(0, size, _LANE)
    predecessors = np.full(len(positions) * _LANE, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    lcp_by_step = np.zeros((_LANE, len(positions)), np.min_scalar_type(limit))
    lcp = np.zeros_like(positions)
    last_predecessor = positions

    def count_matching_symbols(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = windows.take(left) ^ windows.take(right)
        return np.bitwise_count(diff_bits - np.uint64(1) & ~diff_bits) >> 3

    for step, predecessor in enumerate(
        predecessors.reshape(-1, _LANE).T.astype(np.int64, order="C")
    ):
        # Suffixes equal up to the limit are in arbitrary order, so a capped LCP is reused only for the same pair.
        lcp = np.maximum(lcp - 1, 0) * (
            (lcp < limit) | (predecessor == last_predecessor + 1)
        )
        n_matched = count_matching_symbols(positions + lcp, predecessor + lcp)
        lcp += n_matched
        active_lanes = np.flatnonzero((n_matched == 8) & (lcp < limit))
        while len(active_lanes):
            n_matched = count_matching_symbols(
                positions[active_lanes] + lcp[active_lanes],
                predecessor[active_lanes] + lcp[active_lanes],
            )
            lcp[active_lanes] += n_matched
            active_lanes = active_lanes[(n_matched == 8) & (lcp[active_lanes] < limit)]
        lcp_by_step[step] = lcp = np.minimum(
            np.minimum(lcp, limit), size - np.maximum(positions, predecessor)
        )
        positions = positions + 1
        last_predecessor = predecessor
    return lcp_by_step.T.ravel().take(order)


def argsort_sorted_runs(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that stably merge sorted runs of byte strings, which start at ``offsets``.

    Runs are merged pairwise, inserting each key of the right run into the left run by binary search.
    Keys are prefixed with their pair index, so that one search handles all pairs of a merge level.
    """
    order = np.arange(len(keys))
    run_ids = offsets_to_segment_ids(np.unique(offsets))
    prefixed_keys = np.zeros(len(keys), [("pair", ">u4"), ("key", keys.dtype)])
    prefixed_keys["key"] = keys
    key_bytes = prefixed_keys.view(f"S{prefixed_keys.itemsize}")
    while len(run_ids) and run_ids[-1]:
        left = order[run_ids % 2 == 0]
        right = order[run_ids % 2 == 1]
        run_ids = run_ids // 2
        prefixed_keys["pair"] = run_ids
        order = np.insert(
            left,
            np.searchsorted(key_bytes.take(left), key_bytes.take(right), "right"),
            right,
        )
    return order
