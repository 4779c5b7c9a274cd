"""Count keys extracted from texts and sum their weights per text using lookup tables of any size.

A language model is too large to broadcast, and a corpus has too many tokens for a token-level join.
Texts are therefore grouped into blocks of bounded size. Each block's distinct keys are joined to the
lookup table, and its texts are scored against the results. Even a hot key produces only one row per
block. Blocks are built from consecutive rows, so duplicate texts cannot skew block sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.llm.batches import (
    release_unused_memory,
    sum_segments,
    iter_slices,
    aggregate_batch_counts,
)
from supplycast.llm.frames import row_index_in_partition, sanitize_text
from supplycast.sources.storage import materialize

BLOCK_BYTES = 24 << 20

# Per-row overhead in a block, in addition to the text itself.
_ROW_BYTES = 64

# Maps a DataFrame of distinct lookup keys to a DataFrame with the ``weight`` of each known ``key``.
WeightLookup = Callable[[DataFrame], DataFrame]


def _count_keys(keys: pa.Array) -> list:
    """Return the distinct keys and their counts. For integer keys, sorting is faster than hashing."""
    if pa.types.is_integer(keys.type):
        return list(np.unique(keys.to_numpy(), return_counts=True))
    return pc.value_counts(keys).flatten()


def _build_key_indexer(known_keys: pa.ChunkedArray) -> Callable[[pa.Array], np.ndarray]:
    """Return a function mapping keys to their index in ``known_keys``, or -1. Strings stay in Arrow to save memory."""
    if pa.types.is_integer(known_keys.type):
        index = pd.Index(known_keys.to_numpy())
        return lambda keys: index.get_indexer(keys.to_numpy())

    def get_indices(keys: pa.Array) -> np.ndarray:
        # Index the slice's keys, which are far fewer than the block's. Unmatched keys go to a trailing sentinel slot.
        encoded = keys.dictionary_encode()
        indices = np.full(len(encoded.dictionary) + 1, -1)
        indices[
            pc.index_in(known_keys, encoded.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(known_keys))
        return indices.take(encoded.indices.to_numpy())

    return get_indices


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys of SQL type ``kind`` from texts. ``of_texts`` returns the flattened keys and per-text offsets."""

    of_texts: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    kind: str

    def counts(self, docs: DataFrame, text: str) -> DataFrame:
        """Return the occurrence count ``n`` of each ``key`` across all texts."""

        def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
            for texts in iter_slices(batch["text"]):
                yield pa.table(_count_keys(self.of_texts(texts)[0]), names=["key", "n"])

        return aggregate_batch_counts(
            docs.select(sanitize_text(text).alias("text")),
            count_batch,
            f"key {self.kind}",
        )

    def distinct(self, texts: pa.ChunkedArray) -> pa.Array:
        """Return the distinct keys across all texts."""
        return pa.chunked_array(
            [keys.unique() for keys, _ in map(self.of_texts, iter_slices(texts))]
        ).unique()

    def sums(
        self, texts: pa.Array, known_keys: pa.ChunkedArray, weights: np.ndarray
    ) -> pa.Array:
        """Return the key count, known key count and total weight for each text."""
        get_indices = _build_key_indexer(known_keys)
        weights = np.append(weights, 0.0)
        chunks = []
        for keys, offsets in map(self.of_texts, iter_slices(texts)):
            indices = get_indices(keys)
            n_keys = np.diff(offsets)
            n_unknown = np.diff(np.searchsorted(np.flatnonzero(indices < 0), offsets))
            sums = (
                n_keys,
                n_keys - n_unknown,
                sum_segments(weights.take(indices), offsets),
            )
            chunks.append(
                pa.StructArray.from_arrays(sums, ["n_keys", "n_known", "total"])
            )
        return pa.concat_arrays(chunks)


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of consecutive rows, each exceeding ``block_bytes`` by at most the size of its last row."""
    pending, pending_bytes = [], 0
    for batch in batches:
        start = 0
        for end, text_bytes in enumerate(
            pc.binary_length(batch["text"]).to_pylist(), 1
        ):
            if (
                pending_bytes := pending_bytes + text_bytes + _ROW_BYTES
            ) >= block_bytes:
                yield pa.Table.from_batches([*pending, batch[start:end]])
                pending, pending_bytes, start = [], 0, end
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _compress_block(block: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()


def _iter_blocks_with_results(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Buffer, pa.Table]]:
    """Yield each block's compressed ``rows`` payload with the lookup results that precede it in the stream."""
    pending = []
    for batch in batches:
        start = 0
        for end in pc.indices_nonzero(batch["rows"].is_valid()).to_pylist():
            yield batch["rows"][end].as_buffer(), pa.Table.from_batches(
                [*pending, batch[start:end]]
            )
            pending, start = [], end + 1
        pending.append(batch[start:])


def sum_lookup_weights(
    docs: DataFrame,
    lookups: Mapping[str, tuple[KeyExtractor, WeightLookup]],
    doc_id: str,
    text: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and one :meth:`KeyExtractor.sums` struct column named after each lookup.

    Regardless of the number of lookups, the compressed texts are materialised once with their keys and shuffled once.
    """
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    extractors = {name: extractor for name, (extractor, _) in lookups.items()}

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, block_bytes):
            distinct_keys = {
                name: extractor.distinct(block["text"])
                for name, extractor in extractors.items()
            }
            key_arrays = {
                name: pa.ListArray.from_arrays([0, len(keys)], keys)
                for name, keys in distinct_keys.items()
            }
            release_unused_memory()
            yield pa.record_batch({"rows": [_compress_block(block)], **key_arrays})
            release_unused_memory()

    # Coalesce small partitions, since each one would otherwise repeat the lookups for frequent keys.
    key_fields = (
        f"{name} array<{extractor.kind}>" for name, extractor in extractors.items()
    )
    packed_blocks = texts.coalesce(n_partitions).mapInArrow(
        build_blocks, ", ".join(["rows binary", *key_fields])
    )

    # A block ID stride of n_partitions + 1 distributes each input partition's blocks round-robin.
    blocks = materialize(
        packed_blocks.withColumn(
            "block",
            F.spark_partition_id() + (n_partitions + 1) * row_index_in_partition(),
        )
    )

    def join_weights(name: str, get_weights: WeightLookup) -> DataFrame:
        block_keys = blocks.select("block", F.explode(name).alias("key"))
        weights = get_weights(block_keys.select("key").distinct())
        return block_keys.join(weights, "key").select(
            "block", F.col("key").alias(f"{name}_key"), "weight"
        )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload, results in _iter_blocks_with_results(batches):
            tables = {
                name: results.select([f"{name}_key", "weight"])
                .drop_null()
                .combine_chunks()
                for name in extractors
            }
            key_weights = {
                name: (table[0], table[1].to_numpy()) for name, table in tables.items()
            }
            release_unused_memory()
            for batch in filter(len, pa.ipc.open_stream(payload)):
                sums = {
                    name: extractor.sums(batch["text"], *key_weights[name])
                    for name, extractor in extractors.items()
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **sums})
        release_unused_memory()

    # A group is sent to Python all at once, whereas sorted rows stream in small batches: lookup results, then texts.
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            *(
                join_weights(name, get_weights)
                for name, (_, get_weights) in lookups.items()
            ),
            blocks.select("block", "rows"),
        ],
    )
    sorted_rows = combined.repartitionById(n_partitions, "block").sortWithinPartitions(
        F.expr("2L * block + nvl2(rows, 1, 0)")
    )
    sum_fields = (
        f"{name} struct<n_keys: long, n_known: long, total: double>" for name in lookups
    )
    return sorted_rows.drop("block").mapInArrow(
        score_blocks, ", ".join([f"doc_id {texts.dtypes[0][1]}", *sum_fields])
    )
