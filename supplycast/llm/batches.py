"""Helpers for processing text columns with NumPy in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from itertools import pairwise
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Target bytes of text per slice. Intermediate arrays are a few dozen times larger.
SLICE_BYTES = 2 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

# A task merges and flushes its partial counts once it has buffered this many rows.
_PENDING_COUNTS = 1 << 20

_MEMORABLE_LENGTH = 40


def iter_slices(values: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` from a null-free string or binary array, never splitting a value."""
    for chunk in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        slice_ids = (
            sizes_to_offsets(pc.binary_length(chunk).to_numpy())[:-1] // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(chunk)]
        ):
            yield chunk.slice(start, end - start)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 4 MB, unless the session already sets one.

    This saves memory in both the JVM and Python. Only jobs call this; operators never modify the session.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, 2 * SLICE_BYTES)


def release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to each slice of a null-free string or binary column."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        release_unused_memory()

    return F.arrow_udf(apply_to_slices, return_type)(values)


def aggregate_batch_counts(
    rows: DataFrame,
    count: Callable[[pa.RecordBatch], Iterator[pa.Table]],
    key_schema: str,
) -> DataFrame:
    """Apply ``count`` to each batch and sum the resulting ``n`` column by the keys declared in ``key_schema``.

    Each task pre-aggregates its counts in Python, so a frequent key produces few rows.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        names = tables[0].column_names
        sums = (
            pa.concat_tables(tables)
            .group_by(names[:-1], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*names[:-1], "n_sum"]).rename_columns(names).to_batches()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for table in count(batch):
                pending.append(table)
                if sum(map(len, pending)) >= _PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
        if pending:
            yield from merge_counts(pending)
        release_unused_memory()

    partial_counts = rows.mapInArrow(count_batches, f"{key_schema}, n long")
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("n").alias("n")
    )


class _PickleByValue:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache their copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class WordCache:
    """Cache the per-word results of the batch function ``compute`` for up to ``capacity`` short words.

    On overflow, the newest entries are evicted down to 75% of capacity: frequent words appear early,
    while later ones are mostly rare.
    """

    def __init__(
        self, compute: Callable[[list], list], capacity: int = 500_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, distinct_words: pa.Array) -> list:
        cache = self._known
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, words))
        if miss_indices := [i for i, result in enumerate(results) if result is None]:
            for i, result in zip(
                miss_indices,
                self._compute([words[i] for i in miss_indices]),
                strict=True,
            ):
                results[i] = result
                if len(words[i]) <= _MEMORABLE_LENGTH:
                    cache[words[i]] = result
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return results


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets of each string within it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(parts: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings of each segment into a single value."""
    data, byte_offsets = flatten_bytes(parts)
    return unflatten_bytes(data, byte_offsets[segment_offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
