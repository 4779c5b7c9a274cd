"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A *window* is a fixed-length byte string. It is a repeat if it also occurs in a document with a smaller
id. The result is exact: hashes are only used to partition suffixes, and equality is checked on bytes.

1. Texts are packed into shards. A shard's suffix array makes equal windows adjacent, and its longest common
   prefix (LCP) array marks where each group ends. This finds the repeats within the shard.
2. Each shard partitions its suffix array into sorted runs, which merge tasks combine using binary
   search. This finds the repeats across shards.

Shuffling every suffix would multiply the corpus size by the window length. Instead, each window has an *anchor*, a
content-defined substring (minimizer) shared by a *stretch* of consecutive windows. One suffix of about 1.5 window
lengths therefore represents a stretch and is partitioned by its anchor. It is skipped if no other shard has that
anchor. Merged suffixes that have the same anchor but are not identical may still share some windows, which are
found with a final, small suffix array.

To avoid skew, the windows of a hot anchor (one too frequent for a single task) are partitioned by their own hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    mix64,
    offsets_to_segment_ids,
)
from supplycast.llm.frames import (
    group_evenly,
    row_key,
    get_shuffle_partitions,
    sanitize_text,
    with_findings,
)
from supplycast.llm.suffix_array import (
    build_lcp_array,
    argsort_sorted_runs,
    build_suffix_array,
    pack_symbol_windows,
)
from supplycast.sources.storage import materialize, release

# A byte range within a row's text.
_SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("size", "<i4")]
)

# Anchor categories after counting across all shards: local to one shard, shared, or a hot key.
_OWN, _SHARED, _HOT = range(3)

# Symbols hashed per batch, sized to keep the working arrays in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15

# Approximate number of shards per anchor-counting group.
_SHARDS_PER_COUNT = 32


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(values.view(np.uint8), offsets * values.itemsize)


def _unpack_binary_column(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _find_run_offsets(starts_run: np.ndarray, size: int) -> np.ndarray:
    """Return the offsets of runs among ``size`` items, given whether each item after the first starts a new run."""
    return np.flatnonzero(np.concatenate([[True], starts_run, [True]])[: size + 1])


def _exceeds_segment_min(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return ids > np.repeat(np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets))


def _hash_substrings(words: np.ndarray, width: int, count: int) -> np.ndarray:
    """Hash the first ``count`` substrings of ``width`` symbols."""
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes += words[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes << np.uint64(8 * max(8 - width, 0))


def _compute_anchor_hashes(symbols: np.ndarray, length: int, reach: int) -> np.ndarray:
    """Return the anchor hash of the window at each position. Anchors start in a window's first ``reach`` positions.

    Uses mod-sampling: take the position of the minimum among ``2 * reach`` shorter substrings, modulo ``reach``. This
    gives longer stretches than picking the minimum candidate directly (Groot Koerkamp and Pibiri, 2024).
    """
    words = pack_symbol_windows(symbols, length)
    anchors = np.empty(len(symbols), np.uint64)
    for start in range(0, len(symbols), _HASH_BATCH_SIZE):
        block = words[start : start + _HASH_BATCH_SIZE + length].copy()
        count = len(block) - length
        positions = np.arange(count + 2 * reach - 1)
        minima = (
            _hash_substrings(block, length - 2 * reach + 1, len(positions)).view(
                np.int64
            )
            & -1 << 32
            | positions
        )
        covered = 1
        while step := min(covered, 2 * reach - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minima &= 0xFFFFFFFF
        minima -= reach * (minima >= positions[reach : reach + count])
        anchors[start : start + count] = _hash_substrings(
            block, length - reach + 1, count + reach - 1
        ).take(minima)
    return anchors


class Shard:
    """Concatenated text pieces, each terminated by 0. A symbol is a byte plus one, which cannot overflow for UTF-8."""

    def __init__(self, symbols: np.ndarray, pieces: np.ndarray) -> None:
        self.symbols = symbols
        self.pieces = pieces
        self.bounds = sizes_to_offsets(pieces["size"] + 1)

    @staticmethod
    def stored(bytes_by_span: dict[tuple, bytes]) -> pa.RecordBatch:
        """Serialize text pieces into a single compressed shard row."""
        symbols = np.frombuffer(
            b"\xff".join([*bytes_by_span.values(), b""]), np.uint8
        ) + np.uint8(1)
        compressed = pa.Codec("zstd", 3).compress(symbols, True)
        pieces = np.array(list(bytes_by_span), _SPAN_DTYPE)
        return pa.record_batch({"symbols": [compressed], "pieces": [pieces.tobytes()]})

    @classmethod
    def load(cls, batch: pa.RecordBatch, row_index: int) -> Shard:
        """Deserialize a shard row produced by :meth:`stored`."""
        pieces = np.frombuffer(batch["pieces"][row_index].as_py(), _SPAN_DTYPE)
        symbols = pa.decompress(
            batch["symbols"][row_index].as_buffer(),
            (pieces["size"] + 1).sum(),
            "zstd",
            True,
        )
        return cls(np.frombuffer(symbols, np.uint8), pieces)

    @cached_property
    def piece_at(self) -> np.ndarray:
        """The piece index of each symbol."""
        return np.repeat(
            np.arange(len(self.pieces), dtype=np.int32), np.diff(self.bounds)
        )

    def room(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of bytes from each position to the end of its piece."""
        return self.bounds[1:].take(self.piece_at.take(positions)) - 1 - positions

    def spans(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Convert shard positions and sizes to spans in the source rows."""
        piece_indices = self.piece_at.take(positions)
        spans = self.pieces.take(piece_indices)
        spans["start"] += positions - self.bounds.take(piece_indices)
        spans["size"] = sizes
        return spans

    def repeats(
        self, order: np.ndarray, matches_previous: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the sorted positions of windows that also occur in a piece with a smaller id.

        ``matches_previous`` flags the suffix array entries that start with the same window as the previous entry.
        """
        ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        positions = order.take(ranks)
        ids = self.pieces["id"].take(self.piece_at.take(positions))
        is_repeat = _exceeds_segment_min(
            ids, _find_run_offsets(~matches_previous.take(ranks[1:]), len(ranks))
        )
        return np.sort(positions[is_repeat & (self.room(positions) >= length)])

    def covered(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the spans covered by the windows at the given sorted positions."""
        offsets = _find_run_offsets(np.diff(positions) > length, len(positions))
        return self.spans(
            positions[offsets[:-1]],
            positions[offsets[1:] - 1] - positions[offsets[:-1]] + length,
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Finds repeated windows of ``length`` bytes. The other settings affect performance only, not the result.

    A shard holds up to ``shard_bytes``, and sorting it takes about 70 times that in memory. A merge task receives
    about ``merge_suffixes`` suffixes, and an anchor with more than ``hot_suffixes`` is spread across tasks.
    """

    length: int = 50
    shard_bytes: int = (1 << 20) - 1
    merge_suffixes: int = 1 << 18
    hot_suffixes: int = 1 << 14

    def __post_init__(self) -> None:
        if (
            min(self.length, self.merge_suffixes, self.hot_suffixes) < 1
            or self.shard_bytes < 4 * self.length
        ):
            raise SettingError(
                "All sizes must be positive, and a shard must hold at least four windows."
            )

    @property
    def reach(self) -> int:
        """The number of consecutive windows represented by one suffix."""
        return max(self.length * 9 // 20, 1)

    @property
    def depth(self) -> int:
        """The number of bytes spanned by ``reach`` consecutive windows."""
        return self.length + self.reach - 1

    @property
    def _suffix(self) -> np.dtype:
        """The dtype of a shuffled suffix: its leading symbols, the span to remove if it is a repeat, and its anchor."""
        return np.dtype(
            [("key", f"S{self.depth}"), ("span", _SPAN_DTYPE), ("anchor", "<u4")]
        )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack texts into shards, deduplicating rows per shard. Long texts are split so each window is in one piece."""
        pending, size, step = {}, 0, self.shard_bytes // 4
        for batch in batches:
            for row_id, text_hash, text in zip(
                batch["id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]
            ):
                data = memoryview(text.as_buffer())
                for start in range(0, len(data) - self.length + 1, step):
                    piece = bytes(data[start : start + step + self.length - 1])
                    if size + len(piece) >= self.shard_bytes:
                        yield Shard.stored(pending)
                        pending, size = {}, 0
                    if (span := (row_id, text_hash, start, len(piece))) not in pending:
                        pending[span], size = piece, size + len(piece) + 1
        if pending:
            yield Shard.stored(pending)

    def _stretches(
        self, shard: Shard, n_count_groups: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each stretch's position, window count and anchor, whose upper 32 bits identify its counting group."""
        hashes = _compute_anchor_hashes(shard.symbols, self.length, self.reach)
        is_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_start[shard.bounds[:-1]] = is_start[shard.bounds[1:] - self.length] = True
        positions = np.flatnonzero(is_start)
        has_full_window = shard.room(positions) >= self.length
        anchors = mix64(hashes.take(positions[has_full_window])) % np.uint64(
            n_count_groups << 32
        )
        return (
            positions[has_full_window],
            np.diff(positions, append=len(is_start))[has_full_window],
            anchors,
        )

    def name_anchors(
        self, shard: Shard, shard_id: int, n_count_groups: int
    ) -> pa.RecordBatch:
        """Return the shard's distinct anchors and their suffix counts, with one row per counting group."""
        _, window_counts, anchors = self._stretches(shard, n_count_groups)
        anchors, counts = np.unique(
            np.repeat(anchors, -(-window_counts // self.reach)), return_counts=True
        )
        offsets = _find_run_offsets(np.diff(anchors >> 32) > 0, len(anchors))
        groups = (anchors.take(offsets[:-1]) >> 32).astype(np.int32)
        columns = {
            "anchors": _packed(anchors.astype("<u4"), offsets),
            "uses": _packed(counts.astype("<u4"), offsets),
        }
        return pa.record_batch(
            {"group": groups, "shard": np.full(len(groups), shard_id), **columns}
        )

    def rate_anchors(self, group: pa.Table) -> pa.Table:
        """Categorize the anchors in each :meth:`name_anchors` row and compute the maximum suffixes it can emit."""
        (anchors, offsets), (counts, _) = (
            _unpack_binary_column(group[name].combine_chunks(), "<u4")
            for name in ("anchors", "uses")
        )
        _, inverse, shard_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        category_by_anchor = np.select(
            [shard_counts == 1, np.bincount(inverse, counts) > self.hot_suffixes],
            [_OWN, _HOT],
            _SHARED,
        )
        categories = category_by_anchor.astype(np.uint8).take(inverse)
        max_suffixes = np.add.reduceat(
            counts * np.array([0, 1, self.reach]).take(categories), offsets[:-1]
        )
        columns = {"ratings": _packed(categories, offsets), "suffixes": max_suffixes}
        return pa.table({"group": group["group"], "shard": group["shard"], **columns})

    def _unsettled(
        self,
        shard: Shard,
        categories: np.ndarray,
        n_count_groups: int,
        repeats: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the position, window count and anchor of each suffix that needs a cross-shard comparison."""
        positions, window_counts, anchors = self._stretches(shard, n_count_groups)
        stretch_categories = categories.take(np.unique(anchors, return_inverse=True)[1])
        reach = np.where(stretch_categories == _HOT, 1, self.reach)
        offsets = sizes_to_offsets(
            -(-window_counts // reach) * (stretch_categories != _OWN)
        )
        stretch_ids = offsets_to_segment_ids(offsets)
        ends = (positions + window_counts).take(stretch_ids)
        reach = reach.take(stretch_ids)
        anchors = anchors.take(stretch_ids)
        positions = (
            positions.take(stretch_ids)
            + (np.arange(len(stretch_ids)) - offsets.take(stretch_ids)) * reach
        )
        if (is_hot := stretch_categories.take(stretch_ids) == _HOT).any():
            anchors[is_hot] = mix64(
                _compute_anchor_hashes(shard.symbols, self.length, 1).take(
                    positions[is_hot]
                )
            )

        # Skip suffixes whose windows are all known repeats: earlier occurrences in this shard represent them.
        ends = np.minimum(ends, positions + reach)
        is_needed = (
            np.searchsorted(repeats, ends) - np.searchsorted(repeats, positions)
            < ends - positions
        )
        return [positions[is_needed], reach[is_needed], anchors[is_needed]]

    def sort(
        self,
        shard: Shard,
        categories: np.ndarray,
        n_count_groups: int,
        n_merge_tasks: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield input rows for the merge tasks: repeated spans found within the shard, then sorted suffix runs."""
        order = build_suffix_array(shard.symbols, self.depth)
        matches_previous = (
            build_lcp_array(shard.symbols, order, self.length) == self.length
        )
        repeats = shard.repeats(order, matches_previous, self.length)
        arbitrary_task_id = pa.array(
            [int(shard.pieces["text_hash"][-1]) % n_merge_tasks], pa.int32()
        )
        repeated_spans = shard.covered(repeats, self.length).tobytes()
        yield pa.record_batch(
            {"merge": arbitrary_task_id, "run": [b""], "removed": [repeated_spans]}
        )

        positions, reach, anchors = self._unsettled(
            shard, categories, n_count_groups, repeats
        )
        is_candidate = np.zeros(len(order), bool)
        is_candidate[positions] = True
        ranks = np.flatnonzero(is_candidate.take(order))
        selected = np.searchsorted(positions, order.take(ranks))

        # Collapse equal single windows that overlap, as in a long run of one character: all or none are repeats.
        is_single = reach.take(selected) == 1
        window_ids = np.cumsum(~matches_previous, dtype=np.int32).take(ranks)
        selected = selected.take(
            np.lexsort(
                (np.where(is_single, positions.take(selected), ranks), window_ids)
            )
        )
        positions = positions.take(selected)
        offsets = _find_run_offsets(
            ~is_single[1:]
            | (np.diff(window_ids) > 0)
            | (np.diff(positions) > self.length),
            len(selected),
        )
        selected, positions, last_positions = (
            selected[offsets[:-1]],
            positions[offsets[:-1]],
            positions[offsets[1:] - 1],
        )
        sizes = np.minimum(
            self.length + reach.take(selected) - 1, shard.room(positions)
        )
        anchors = anchors.take(selected)

        task_ids = (mix64(anchors) % np.uint64(n_merge_tasks)).astype(np.int32)
        prefixes = sliding_window_view(
            np.pad(shard.symbols, (0, self.depth)), self.depth
        )
        task_order = np.argsort(task_ids, kind="stable")
        for indices in np.array_split(
            task_order, len(task_order) // self.merge_suffixes + 1
        ):
            run = np.empty(len(indices), self._suffix)
            symbols = prefixes[positions[indices]] * (
                np.arange(self.depth) < sizes[indices, None]
            )
            run["key"] = symbols.ravel().view(run["key"].dtype)
            run["span"] = shard.spans(
                positions[indices],
                last_positions[indices] - positions[indices] + sizes[indices],
            )
            run["anchor"] = anchors[indices]
            offsets = _find_run_offsets(np.diff(task_ids[indices]) > 0, len(indices))
            runs = {
                "merge": task_ids[indices[offsets[:-1]]],
                "run": _packed(run, offsets),
            }
            yield pa.record_batch({**runs, "removed": pa.repeat(b"", len(offsets) - 1)})

    def _merged(
        self, retained: np.ndarray, new_runs: list[pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge new runs into ``retained``. Return the suffixes with the smallest id per key and the repeated spans."""
        runs = pa.concat_arrays(
            [*new_runs, _packed(retained, np.array([0, len(retained)]))]
        )
        suffixes, offsets = _unpack_binary_column(runs, self._suffix)
        suffixes = suffixes.take(argsort_sorted_runs(suffixes["key"], offsets))
        key_offsets = _find_run_offsets(
            suffixes["key"][1:] != suffixes["key"][:-1], len(suffixes)
        )
        is_repeat = _exceeds_segment_min(suffixes["span"]["id"], key_offsets)

        # A row duplicated across shards arrives once from each, so deduplicate its suffixes.
        keep_mask = ~is_repeat
        tied = np.flatnonzero(
            keep_mask
            & (
                np.repeat(
                    np.add.reduceat(keep_mask, key_offsets[:-1], dtype=int),
                    np.diff(key_offsets),
                )
                > 1
            )
        )
        keep_mask[tied] = False
        keep_mask[
            tied.take(
                np.unique(
                    suffixes.take(tied).view(f"S{suffixes.itemsize}"), return_index=True
                )[1]
            )
        ] = True
        return suffixes.compress(keep_mask), suffixes["span"].compress(is_repeat)

    def _shared_in_part(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield repeated spans from partial matches between distinct suffixes with the same anchor."""
        suffixes = suffixes.take(np.argsort(suffixes["anchor"], kind="stable"))
        sizes = np.diff(
            _find_run_offsets(np.diff(suffixes["anchor"]) > 0, len(suffixes))
        )
        suffixes = suffixes.compress(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        group_starts = sizes_to_offsets(sizes)[:-1]
        split_points = group_starts[1:][
            np.diff(group_starts * 2 * self.depth // self.shard_bytes) > 0
        ]
        for batch in np.split(suffixes, split_points):
            symbols = (
                batch["key"]
                .astype(f"S{self.depth + 1}")
                .view(np.uint8)
                .reshape(-1, self.depth + 1)
            )
            pieces = batch["span"].copy()
            pieces["size"] = np.count_nonzero(symbols, axis=1)
            shard = Shard(
                symbols[np.arange(self.depth + 1) <= pieces["size"][:, None]], pieces
            )
            order = build_suffix_array(shard.symbols, self.length)
            matches_previous = (
                build_lcp_array(shard.symbols, order, self.length) == self.length
            )
            yield shard.covered(
                shard.repeats(order, matches_previous, self.length), self.length
            )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield the spans to remove, given :meth:`sort` output. Drops duplicates incrementally to limit memory use."""
        retained = np.zeros(0, self._suffix)
        pending = []
        size = 0
        for batch in batches:
            yield _unpack_binary_column(batch["removed"], _SPAN_DTYPE)[0]
            pending.append(batch["run"])
            if (
                size := size + batch["run"].nbytes
            ) > 3 * self.merge_suffixes * retained.itemsize // 2:
                (retained, repeated_spans), pending, size = (
                    self._merged(retained, pending),
                    [],
                    0,
                )
                yield repeated_spans
        retained, repeated_spans = self._merged(retained, pending)
        yield repeated_spans
        yield from self._shared_in_part(retained)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return each row's key with its sorted span list."""
    key_cols = ["id", "text_hash"]
    window_prefix = f"PARTITION BY {', '.join(key_cols)} ORDER BY start, size ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = with_columns(
        spans, opens=f"start > max(start + size) OVER ({window_prefix} 1 PRECEDING)"
    )
    numbered = with_columns(
        flagged, number=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    merged = numbered.groupBy(*key_cols, "number").agg(
        *to_aliased_columns(start="min(start)", end="max(start + size)")
    )
    spans_by_key = merged.groupBy(key_cols).agg(
        *to_aliased_columns(spans="sort_array(collect_list(struct(start, end)))")
    )
    return spans_by_key.select(F.struct(key_cols).alias("key"), "spans")


def _find_repeated_spans(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find all repeated spans, combine them with :func:`_merge_spans` and materialize the result."""
    packed = texts.mapInArrow(search.pack, "symbols binary, pieces binary")
    shards = materialize(packed.withColumn("shard", F.monotonically_increasing_id()))
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = shards.count()
    n_count_groups = max(n_shards // _SHARDS_PER_COUNT, parallelism)
    n_sort_tasks = max(min(n_shards, get_shuffle_partitions(texts)), parallelism)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, shard_id in enumerate(batch["shard"].to_pylist()):
                yield search.name_anchors(
                    Shard.load(batch, row_index), shard_id, n_count_groups
                )

    anchors = shards.mapInArrow(
        count_anchors, "group int, shard long, anchors binary, uses binary"
    )
    categorized = materialize(
        group_evenly(anchors, "group", n_count_groups).applyInArrow(
            lambda group: search.rate_anchors(group),
            "group int, shard long, ratings binary, suffixes long",
        )
    )
    n_merge_tasks = max(
        math.ceil(
            (categorized.agg(F.sum("suffixes")).first()[0] or 0) / search.merge_suffixes
        ),
        parallelism,
    )

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, categories in enumerate(batch["ratings"]):
                yield from search.sort(
                    Shard.load(batch, row_index),
                    flatten_bytes(categories.values)[0],
                    n_count_groups,
                    n_merge_tasks,
                )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in search.merge(batches):
            yield pa.record_batch(
                {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
            )

    aggregations = to_aliased_columns(
        ratings="sort_array(collect_list(struct(group, ratings))).ratings"
    )
    categories = (
        categorized.repartition(n_sort_tasks, "shard")
        .groupBy("shard")
        .agg(*aggregations)
    )
    shards_with_categories = shards.repartition(n_sort_tasks, "shard").join(
        categories.hint("merge"), "shard"
    )
    runs = shards_with_categories.mapInArrow(
        sort_shards, "merge int, run binary, removed binary"
    )
    spans = group_evenly(runs, "merge", n_merge_tasks).applyInArrow(
        merge_runs, "id long, text_hash long, start int, size int"
    )
    merged_spans = materialize(_merge_spans(spans))
    release(shards, categorized)
    return merged_spans


def with_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    search: RepeatSearch = RepeatSearch(),
) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans covered by windows that also occur in a row with a smaller id.

    Each span has a ``start`` and an exclusive ``end``. Windows never cross text boundaries and are matched
    against the original input, not the deduplicated text. Ids must be integers.

    Texts that are null, empty or shorter than a window have no repeats, and texts of any length are searched
    in full. Matches within one text or between rows with the same id do not count; duplicate rows get
    identical results. Rows with a null id are excluded from matching. An empty DataFrame stays empty. An
    existing ``repeats`` column is replaced, and all others are preserved.
    """
    key = row_key(id_col, text_col).withField("id", F.col(id_col).cast("long"))
    if docs.agg(F.count(id_col) == F.count_distinct(id_col)).first()[0]:
        # Ids are unique, so suffixes do not need a text hash to identify their row.
        key = key.withField("text_hash", F.lit(0).cast("long"))
    texts = docs.select(
        key.alias("key"), sanitize_text(text_col).cast("binary").alias("text")
    ).select("key.*", "text")
    return with_findings(
        docs,
        key,
        _find_repeated_spans(texts.filter("id IS NOT NULL"), search),
        "repeats",
    )


def remove_repeated_spans(
    text_col: str = "text", repeats_col: str = "repeats"
) -> Column:
    """Return the text bytes outside the spans from :func:`with_repeated_spans`. May split a multi-byte character."""

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(F.col(repeats_col)["end"], 0)
        ends = F.array_append(F.col(repeats_col)["start"], F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    # Bind the text as a lambda argument so it is converted once instead of once per part.
    return F.transform(F.array(sanitize_text(text_col).cast("binary")), remove_spans)[0]
