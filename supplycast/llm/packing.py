"""Packing tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Sequences are filled one at a time with the fullest combination of the pieces still available. Pieces
of one length are interchangeable, so the choice only needs the histogram of lengths, which has at most
``capacity`` rows for a corpus of any size. A chosen combination is repeated as often as the histogram
allows. The cluster then deals the pieces of each length into the places that the plan has for it, so
the whole corpus is packed as one problem and no partition wastes a last sequence of its own.

Token ids are held as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplycast.errors import InputError, SettingError
from supplycast.llm.batches import (
    WordCache,
    concat_segments,
    map_slices,
    broadcast_by_value,
)
from supplycast.llm.chunks import cut
from supplycast.llm.frames import sanitize_text, with_columns_in_place
from supplycast.llm.tokenizer_files import (
    PLAIN_LETTERS,
    added_tokens_are_chunk_safe,
    encode_byte_level,
    read_tokenizer,
)
from supplycast.sources.storage import materialize

CAPACITY = 2048

# A chunk that a byte-level tokenizer would not split any further before merging it.
_SINGLE_WORD_PATTERN = re.compile(f" ?[{PLAIN_LETTERS}]+")

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class _CachingEncoder:
    """A tokenizer that, where its rules never join two chunks, is only asked about chunks it has not seen."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        rules = json.loads(definition)
        splitter = rules["pre_tokenizer"] or {}
        self._by_chunk = (
            rules["normalizer"] is None
            and {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            <= splitter.items()
            and added_tokens_are_chunk_safe(rules)
        )

    @cached_property
    def _ids(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        merge = tokenizer.model.tokenize

        def ids_of(text: str) -> list[int]:
            if self._by_chunk and _SINGLE_WORD_PATTERN.fullmatch(text):
                return [token.id for token in merge(encode_byte_level(text))]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return WordCache(
            lambda texts: [
                struct.pack(f"<{len(ids)}I", *ids) for ids in map(ids_of, texts)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_chunk:
            return pa.array(self._ids(texts), pa.binary())
        chunks = cut(texts)
        return concat_segments(
            pa.array(self._ids(chunks.distinct), pa.binary()).take(chunks.index),
            chunks.bounds,
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's token ids, followed by ``end_id``, in as few pieces as fit into sequences.

    Only a longer document is cut. Its first piece takes the remainder, and the others are full. The
    columns are ``doc_id``, ``piece`` from 0, ``start`` in the document, ``length`` and ``ids``. A null
    or empty text gives one piece with the end id alone. Repeated rows each give their pieces.
    """
    if capacity < 1:
        raise SettingError(f"capacity must be at least 1, not {capacity}.")
    encoder = broadcast_by_value(
        docs.sparkSession,
        _CachingEncoder(read_tokenizer(docs.sparkSession, tokenizer_file)),
    )
    ids = map_slices(
        sanitize_text(text), lambda texts: encoder.value.encode(texts), "binary"
    )
    return (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.concat(ids, F.lit(end_id.to_bytes(4, "little"))).alias("ids"),
        )
        .selectExpr("*", "int(length(ids) div 4) AS n")
        .selectExpr(
            "*",
            f"posexplode_outer(sequence((n - 1) % {capacity} + 1, n, {capacity})) AS (piece, end)",
        )
        .selectExpr(
            "*",
            f"greatest(end - {capacity}, 0) AS start",
            f"least(end, {capacity}) AS length",
        )
        .selectExpr(
            "doc_id",
            "piece",
            "bigint(start)",
            "bigint(length)",
            "substring(ids, 4 * start + 1, 4 * length) AS ids",
        )
    )


def solve_subset_sum(available: Mapping[int, int], room: int) -> Counter[int]:
    """Lengths, each at most as often as it is available, with the largest sum that fits into ``room``.

    Bit ``s`` of ``sums`` says that some choice adds up to ``s``. Lengths are tried in the given order
    until the room is filled exactly; given longest first, that saves the short ones for later gaps.
    """
    sums, window, steps = 1, (2 << room) - 1, []
    for length, count in available.items():
        if sums >> room:
            break
        # Bundles of 1, 2, 4, ... pieces can make up any number of them.
        left, bundle = min(count, room // length), 1
        while left:
            steps.append((length, bundle, sums))
            sums |= (sums << length * bundle) & window
            left -= bundle
            bundle = min(2 * bundle, left)

    chosen, missing = Counter(), sums.bit_length() - 1
    for length, bundle, sums_before in reversed(steps):
        if not sums_before >> missing & 1:
            chosen[length] += bundle
            missing -= length * bundle
    return chosen


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Combinations of lengths, each with its number of sequences, that use up the histogram.

    Every sequence starts from the longest piece left, since long pieces are the hardest to place last.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        combination = solve_subset_sum(
            available | {longest: available[longest] - 1}, capacity - longest
        )
        combination[longest] += 1
        repeats = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= repeats * count
            if not available[length]:
                del available[length]
        yield combination, repeats


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Which ranks of each length go to which sequences. Its size follows the capacity, not the corpus."""
    rows, used, sequence = [], Counter(), 0
    for combination, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            rows.append(
                (
                    length,
                    used[length],
                    used[length] + repeats * count,
                    sequence,
                    count,
                    offset,
                )
            )
            used[length] += repeats * count
            offset += length * count
        sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, with one shuffle of them and no task for a whole length.

    The n pieces of a length are hashed into √n buckets. Each bucket is numbered on its own, and
    offset by the sizes of the buckets before it.
    """
    widths = [[length, math.isqrt(count)] for length, count in histogram.items()]
    widths = pa.table(
        list(np.array(widths, np.int64).reshape(-1, 2).T), names=["length", "width"]
    )
    dealt = pieces.join(
        F.broadcast(pieces.sparkSession.createDataFrame(widths)), "length"
    )
    dealt = dealt.withColumn("bucket", F.expr("pmod(xxhash64(doc_id, piece), width)"))
    earlier = Window.partitionBy("length").orderBy("bucket")
    sizes = dealt.groupBy("length", "bucket").count()
    offsets = sizes.select(
        "length",
        "bucket",
        (F.sum("count").over(earlier) - F.col("count")).alias("before"),
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(within))
    return numbered.join(offsets, ["length", "bucket"]).withColumn(
        "rank", F.expr("before + number - 1")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0, in few sequences.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length, or none,
    is an error. Pieces of one length are placed by a hash of their ids, so the result does not depend
    on partitioning, and repeated rows each get a place. Other columns are kept, unless named like the
    new ones. No pieces give no sequences.
    """
    stored = materialize(pieces.drop("sequence_id", "offset"))
    fitting = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stored.groupBy(fitting).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    wrapped = stored.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    places = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(histogram, capacity))
    )
    placed = (
        _rank_within_length(wrapped, histogram)
        .join(places, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def pack_in_place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """:func:`pack` for pieces that carry their ids, which then move only once, in :func:`assemble`."""
    return with_columns_in_place(
        pieces, ["doc_id", "piece", "length"], lambda narrow: pack(narrow, capacity)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
