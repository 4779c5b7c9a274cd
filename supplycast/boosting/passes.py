"""Distributed boosting on Spark: pack samples into blocks and aggregate histograms over them."""

from __future__ import annotations

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

from supplycast.boosting.trees import (
    MAX_BLOCK_ROWS,
    Masks,
    Residuals,
    Tree,
    apply_trees,
    find_best_splits,
    bin_features,
    get_histogram_size,
    build_residual_histograms,
    compute_residual_quantiles,
    build_split_histograms,
)
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.shipping import register_module_by_value

register_module_by_value(__name__)

# Rows per stored block, chosen to keep blocks small even before their features are binned.
BLOCK_ROWS = 1 << 16

# Each pass coalesces binned blocks up to this many rows to amortize the fixed cost per histogram.
JOINED_ROWS = min(1 << 18, MAX_BLOCK_ROWS)

# Approximate overhead of building and sending one array from a task, in equivalent rows aggregated.
_ROWS_PER_ARRAY = 30_000

# Maximum number of partial aggregates merged by a single task or by the driver.
MERGE_FAN_IN = 32

# Maximum arrays and total array elements that the driver merges per pass, across all partitions.
# Above either limit, executors merge them and return only the finalized results.
MAX_COLLECTED_ARRAYS = 32
MAX_COLLECTED_COUNTS = 1 << 15

# Launching a task costs about as much as merging this many arrays across all partitions.
_ARRAYS_PER_TASK = 8

# Launching a Spark job costs about as much as building this many histograms of this many features on a small partition.
MIN_LANE_ARRAYS, _ARRAY_FEATURES = 64, 16

_BLOCK_SCHEMA = (
    "features binary, labels binary, lots binary, validates binary, forecasts binary"
)
_SUM_SCHEMA = (
    StructType()
    .add("model", IntegerType())
    .add("part", IntegerType())
    .add("amounts", BinaryType())
)

# A Python worker exceeds this object count only after importing libraries, which stay loaded for its lifetime.
_LIBRARY_OBJECTS = 30_000

# Length of the text header that holds a serialized array's dtype and shape.
_HEAD_BYTES = 64

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_SCRAMBLER = np.uint64(0x9E3779B97F4A7C15)

Block = dict[str, np.ndarray]
Aggregates = dict[tuple[int, int], np.ndarray]
PartialAggregates = Iterator[tuple[tuple[int, int], np.ndarray]]


@dataclass(frozen=True)
class HistogramRequest:
    """A request for a tree's split histograms over ``features``, or its leaf residual histograms if that is None."""

    tree: Tree
    features: np.ndarray | None = None
    row_share: float = 1.0
    salt: int = 0


@dataclass(frozen=True)
class ModelWorkItem:
    """The work for one model in a single pass.

    ``new_trees`` are not yet included in the blocks' stored predictions. They are applied before the
    ``unscored`` trees, whose losses have not been computed yet.
    """

    model: int
    quantile: float
    min_leaf_rows: int
    start: float
    new_trees: list[Tree]
    unscored: list[Tree]
    requests: list[HistogramRequest]


def _serialize_work(work: Iterable[ModelWorkItem]) -> bytes:
    """Serialize work items compactly, since they are embedded in a query plan that Spark often copies and compares."""

    def to_tuple(item: ModelWorkItem) -> tuple:
        trees = [
            [tree.outline() for tree in group]
            for group in (item.new_trees, item.unscored)
        ]
        requests = [
            (req.tree.outline(), req.features, req.row_share, req.salt)
            for req in item.requests
        ]
        return (
            (item.model, item.quantile, item.min_leaf_rows, item.start),
            trees,
            requests,
        )

    return zlib.compress(pickle.dumps([to_tuple(item) for item in work]), 1)


def _deserialize_work(data: bytes) -> list[ModelWorkItem]:
    return [
        ModelWorkItem(
            *scalar_fields,
            *([Tree.from_outline(*tree) for tree in group] for group in trees),
            [
                HistogramRequest(Tree.from_outline(*tree), *rest)
                for tree, *rest in requests
            ],
        )
        for scalar_fields, trees, requests in pickle.loads(zlib.decompress(data))
    ]


def _serialize_array(array: np.ndarray) -> bytes:
    header = f"{array.dtype.str} {' '.join(map(str, array.shape))}".ljust(_HEAD_BYTES)
    return b"".join(
        [header.encode(), np.ascontiguousarray(array).reshape(-1).view(np.uint8)]
    )


def _deserialize_array(data: pa.Buffer) -> np.ndarray:
    """Return a read-only view of the array serialized in ``data``."""
    dtype, *shape = data[:_HEAD_BYTES].to_pybytes().split()
    array = np.frombuffer(data, dtype.decode(), offset=_HEAD_BYTES).reshape(
        [int(length) for length in shape]
    )
    array.flags.writeable = False
    return array


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {
                name: _deserialize_array(batch[name][row].as_buffer())
                for name in batch.column_names
            }


def _block_to_record_batch(block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [_serialize_array(array)] for name, array in block.items()}
    )


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffered = None
    for batch in batches:
        buffered = (
            pa.table(batch)
            if buffered is None
            else pa.concat_tables([buffered, pa.table(batch)])
        )
        while len(buffered) >= n_rows:
            yield buffered[:n_rows]
            buffered = buffered[n_rows:]
    if buffered:
        yield buffered


def pack(samples_df: DataFrame) -> DataFrame:
    """Pack each chunk of samples into a single row of arrays, so repeated scans are cheap.

    Each block stores its features in feature-major order, with training rows before validation rows.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, BLOCK_ROWS):
            order = np.argsort(chunk["validates"].to_numpy(), kind="stable")
            features = (
                chunk["features"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(chunk), -1)
            )
            columns = {
                name: chunk[name].to_numpy()[order]
                for name in ("labels", "lots", "validates")
            }
            yield _block_to_record_batch(
                {
                    "features": np.ascontiguousarray(features[order].T),
                    **columns,
                    "forecasts": np.zeros(0),
                }
            )

    return samples_df.mapInArrow(pack_batches, _BLOCK_SCHEMA)


def _count_training_rows(block: Block) -> int:
    return len(block["validates"]) - np.count_nonzero(block["validates"])


def _coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce blocks up to ``JOINED_ROWS`` rows each, keeping training rows before validation rows."""

    def concat_blocks(group: list[Block]) -> Block:
        slices = [(block, slice(_count_training_rows(block))) for block in group]
        slices += [
            (block, slice(train_slice.stop, None)) for block, train_slice in slices
        ]
        return {
            name: np.concatenate(
                [block[name][..., rows] for block, rows in slices], axis=-1
            )
            for name in group[0]
        }

    pending = []
    for block in blocks:
        if pending and sum(len(b["labels"]) for b in [*pending, block]) > JOINED_ROWS:
            yield concat_blocks(pending)
            pending = []
        pending.append(block)
    if pending:
        yield concat_blocks(pending)


def _replace_block_field(
    blocks: DataFrame, name: str, compute: Callable[[Block], np.ndarray]
) -> DataFrame:
    return blocks.mapInArrow(
        lambda batches: (
            _block_to_record_batch(block | {name: compute(block)})
            for block in _blocks(batches)
        ),
        _BLOCK_SCHEMA,
    )


def with_bins(blocks: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Replace each feature value in the blocks with its one-byte bin index."""
    return _replace_block_field(
        blocks, "features", lambda block: bin_features(block["features"].T, edges)
    )


def _predict_block(block: Block, work: ModelWorkItem, masks: Masks) -> np.ndarray:
    stored = (
        block["forecasts"][work.model]
        if block["forecasts"].size
        else np.full(len(block["labels"]), work.start)
    )
    return apply_trees(stored, work.new_trees, block["features"], masks)


def with_trees_applied(blocks: DataFrame, work: Sequence[ModelWorkItem]) -> DataFrame:
    """Update the blocks' stored predictions with each model's new trees."""

    def predict(block: Block) -> np.ndarray:
        masks = {}
        return np.array([_predict_block(block, item, masks) for item in work])

    return _replace_block_field(blocks, "forecasts", predict)


def _compute_loss_totals(
    errors: np.ndarray, n_training: int, quantile: float
) -> list[list[float]]:
    """Return the row count, total pinball loss and under-forecast count for the training and validation sets."""
    subsets = errors[:n_training], errors[n_training:]
    losses = [
        np.maximum(quantile * subset, (quantile - 1) * subset).sum()
        for subset in subsets
    ]
    return [
        [len(subset) for subset in subsets],
        losses,
        [np.count_nonzero(subset > 0) for subset in subsets],
    ]


def _aggregate_block(
    block: Block,
    bins_per_feature: np.ndarray,
    masks: Masks,
    work: ModelWorkItem,
    scale: float,
    n_bins: int,
) -> Iterator[np.ndarray]:
    """Yield the loss totals before and after each unscored tree, then one histogram array per request."""
    predictions = [_predict_block(block, work, masks)]
    n_training = _count_training_rows(block)
    for tree in work.unscored:
        predictions.append(
            apply_trees(predictions[-1], [tree], block["features"], masks)
        )
    yield np.array(
        [
            _compute_loss_totals(block["labels"] - pred, n_training, work.quantile)
            for pred in predictions
        ],
        float,
    )

    bins = block["features"][:, :n_training]
    row_hashes = block["lots"][:n_training].view(np.uint64)
    errors = (block["labels"] - predictions[-1])[:n_training] / scale
    residuals = Residuals(errors)
    for request in work.requests:
        leaf_ids = request.tree.leaves(block["features"], masks)[:n_training]
        n_leaves = len(request.tree.values)
        if request.features is None:
            yield build_residual_histograms(leaf_ids, n_leaves, errors)
            continue
        row_mask = None
        if request.row_share < 1:
            row_mask = (
                row_hashes ^ np.uint64(request.salt)
            ) * _SCRAMBLER < request.row_share * 2.0**64
        feature_bins = [bins[feature] for feature in request.features]
        yield build_split_histograms(
            feature_bins,
            bins_per_feature[request.features].tolist(),
            n_bins,
            leaf_ids,
            n_leaves,
            residuals,
            row_mask,
        )


def _aggregates_to_batches(sums: Aggregates) -> Iterator[pa.RecordBatch]:
    def downcast(amounts: np.ndarray) -> np.ndarray:
        return (
            amounts
            if amounts.dtype == float
            else amounts.astype(np.min_scalar_type(-amounts.max() - 1))
        )

    if sums:
        model_ids, part_ids = (pa.array(ids, pa.int32()) for ids in zip(*sums))
        yield pa.record_batch(
            {
                "model": model_ids,
                "part": part_ids,
                "amounts": [_serialize_array(downcast(s)) for s in sums.values()],
            }
        )


def _accumulate(sums: Aggregates, key: tuple[int, int], amounts: np.ndarray) -> None:
    if key in sums:
        sums[key] += amounts
    else:
        sums[key] = amounts.astype(
            np.result_type(amounts, np.int64), copy=not amounts.flags.writeable
        )


def _merged(batches: Iterable[pa.RecordBatch]) -> Aggregates:
    sums = {}
    for batch in batches:
        for model_id, part_id, amounts in zip(*batch.columns):
            _accumulate(
                sums,
                (model_id.as_py(), part_id.as_py()),
                _deserialize_array(amounts.as_buffer()),
            )
    return sums


def _freeze_worker_gc() -> None:
    """Exclude a Python worker's library objects from the garbage collection that runs after every training task."""
    if len(gc.get_objects()) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def _sum_over(
    blocks: DataFrame,
    n_partitions: int,
    summarize: Callable[[Iterator[Block]], PartialAggregates],
    conclude: Callable[[Aggregates], Aggregates],
    sizes: Sequence[int],
) -> Aggregates:
    """Sum the arrays that ``summarize`` yields for the blocks by key, then finalize the totals with ``conclude``.

    Arrays are summed within partitions, then tree-reduced. ``sizes`` holds the element count of each large array.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Aggregates:
        sums = {}
        for key, amounts in summarize(_blocks(batches)):
            _accumulate(sums, key, amounts)
        return sums

    def add_stage(
        df: DataFrame,
        aggregate: Callable,
        finalize: Callable[[Aggregates], Aggregates] = dict,
    ) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _freeze_worker_gc()
            return _aggregates_to_batches(finalize(aggregate(batches)))

        return df.mapInArrow(task, _SUM_SCHEMA)

    def collect_aggregates(df: DataFrame) -> Aggregates:
        return _merged(df.toArrow().to_batches())

    if n_partitions == 1:
        return collect_aggregates(add_stage(blocks, aggregate_partition, conclude))
    partials_df = add_stage(blocks, aggregate_partition)
    n_reducers = min(n_partitions, math.ceil(len(sizes) / _ARRAYS_PER_TASK))
    merge_on_driver = (
        n_partitions * len(sizes) <= MAX_COLLECTED_ARRAYS
        and n_partitions * sum(sizes) <= MAX_COLLECTED_COUNTS
    )
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        shuffled_df = partials_df.selectExpr(
            "*", "spark_partition_id() AS source"
        ).repartitionById(n_partitions, "source")
        partials_df = add_stage(shuffled_df.drop("source"), _merged)
    if merge_on_driver:
        return conclude(collect_aggregates(partials_df))
    return collect_aggregates(
        add_stage(
            partials_df.repartition(n_reducers, "model", "part"), _merged, conclude
        )
    )


def _convert_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float32 bit patterns to order-preserving integers. The conversion is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _select_next_quantile_bytes(sums: Aggregates) -> Aggregates:
    """Select the next byte of every quantile for each feature.

    Each feature's array holds the row count below each candidate byte, followed by the total row count.
    """

    def select_bytes(counts: np.ndarray) -> np.ndarray:
        counts_below = counts[:-1].reshape(-1, 256)
        ranks = (
            np.arange(1, len(counts_below) + 1)[:, None]
            * int(counts[-1])
            // (len(counts_below) + 1)
        )
        return (counts_below <= ranks).sum(axis=-1) - 1

    return {
        key: total if key == (0, 0) else select_bytes(total)
        for key, total in sums.items()
    }


def measure(
    blocks: DataFrame, n_partitions: int, n_features: int, n_bins: int
) -> tuple[float, np.ndarray]:
    """Compute the mean absolute label and each feature's exact quantile bin edges over the training rows.

    Uses radix selection: each pass counts the rows below every candidate for a quantile's next byte, so four
    passes determine all 32 bits. The counts do not depend on how rows are split into blocks.
    """
    quantile_bits = np.full((n_features, n_bins - 1), -(2**31))
    for shift in (24, 16, 8, 0):

        def summarize(
            partition: Iterator[Block],
            prefixes: np.ndarray = quantile_bits,
            shift: int = shift,
        ) -> PartialAggregates:
            for block in partition:
                n_rows = _count_training_rows(block)
                yield (0, 0), np.array([n_rows, np.abs(block["labels"][:n_rows]).sum()])
                for feature, values in enumerate(block["features"]):
                    sorted_bits = np.sort(
                        _convert_sortable_bits(
                            (values[:n_rows] + np.float32(0)).view(np.int32)
                        )
                    )
                    candidates = (
                        prefixes[feature, :, None] + (np.arange(256) << shift)
                    ).astype(np.int32)
                    yield (1, feature), np.append(
                        np.searchsorted(sorted_bits, candidates), n_rows
                    )

        sums = _sum_over(
            blocks,
            n_partitions,
            summarize,
            _select_next_quantile_bytes,
            [256 * (n_bins - 1) + 1] * n_features,
        )
        n_training, abs_label_sum = sums.get((0, 0), (0, 0))
        if not n_training:
            return 0.0, np.zeros((n_features, 0), np.float32)
        quantile_bits = quantile_bits + (
            np.array([sums[1, feature] for feature in range(n_features)], np.int64)
            << shift
        )
    return abs_label_sum / n_training, _convert_sortable_bits(
        quantile_bits.astype(np.int32)
    ).view(np.float32)


def _estimate_cost(work: Iterable[ModelWorkItem]) -> int:
    """Estimate cost as the number of requested arrays, counting an array with many features as several."""
    feature_sets = (request.features for item in work for request in item.requests)
    return sum(
        1 if features is None else math.ceil(len(features) / _ARRAY_FEATURES)
        for features in feature_sets
    )


def lanes(work: Sequence[ModelWorkItem], at_most: int) -> list[list[ModelWorkItem]]:
    """Split work items into groups of similar cost, each large enough to justify its own Spark job."""
    groups = [
        []
        for _ in range(
            max(1, min(at_most, len(work), _estimate_cost(work) // MIN_LANE_ARRAYS))
        )
    ]
    for item in sorted(work, key=lambda w: -_estimate_cost([w])):
        min(groups, key=lambda group: _estimate_cost(group) + len(group)).append(item)
    return groups


def _plan_task_layout(
    work: Sequence[ModelWorkItem], n_partitions: int, n_rows: int, cores: int
) -> tuple[int, list[list[ModelWorkItem]]]:
    """Return the tasks per job and the model groups that minimize the cost of the slowest task.

    Every task builds and sends all arrays for its group, regardless of its row count. Small partitions may
    therefore be coalesced, up to ``JOINED_ROWS`` rows, to free cores for other models.
    """
    layouts = []
    rows_per_partition = max(n_rows, 1) / n_partitions
    for partitions_per_task in range(
        1, max(1, min(n_partitions, int(JOINED_ROWS / rows_per_partition))) + 1
    ):
        n_tasks = math.ceil(n_partitions / partitions_per_task)
        groups = lanes(work, cores // n_tasks)
        layouts.append(
            (
                max(map(_estimate_cost, groups))
                * (partitions_per_task * rows_per_partition + _ROWS_PER_ARRAY),
                n_tasks,
                groups,
            )
        )
    return min(layouts, key=lambda layout: layout[0])[1:]


def run_pass(
    blocks: DataFrame,
    n_partitions: int,
    n_rows: int,
    work: Sequence[ModelWorkItem],
    scale: float,
    n_features: int,
    n_bins: int,
) -> list[list[np.ndarray]]:
    """Run one pass over the binned samples and return each model's loss totals and one array per request.

    Each array holds the :func:`find_best_splits` result for a growing tree, or each leaf's residual quantile and
    row count for a fully grown one. If there are too few rows to use all cores, the models are grouped by
    :func:`lanes` and run as concurrent jobs.
    """
    spark = blocks.sparkSession
    n_tasks, groups = _plan_task_layout(
        work, n_partitions, n_rows, spark.sparkContext.defaultParallelism
    )
    if n_tasks < n_partitions:
        blocks = blocks.coalesce(n_tasks)
    jobs = (
        partial(
            _run_aggregation_pass, blocks, n_tasks, group, scale, n_features, n_bins
        )
        for group in groups
    )
    results = {
        key: result
        for job_results in run_concurrently(spark, *jobs)
        for key, result in job_results.items()
    }
    return [
        [results[item.model, part_id] for part_id in range(len(item.requests) + 1)]
        for item in work
    ]


def _run_aggregation_pass(
    blocks: DataFrame,
    n_partitions: int,
    work: Sequence[ModelWorkItem],
    scale: float,
    n_features: int,
    n_bins: int,
) -> Aggregates:
    serialized_work = _serialize_work(work)
    finalize_args = {
        (item.model, part_id): (
            request.features is None,
            item.quantile,
            item.min_leaf_rows,
        )
        for item in work
        for part_id, request in enumerate(item.requests, 1)
    }

    def summarize(partition: Iterable[Block]) -> PartialAggregates:
        work_items = _deserialize_work(serialized_work)
        for block in _coalesce_blocks(partition):
            bins_per_feature = block["features"].max(axis=1, initial=0).astype(int) + 1
            masks = {}
            for item in work_items:
                for part_id, amounts in enumerate(
                    _aggregate_block(
                        block, bins_per_feature, masks, item, scale, n_bins
                    )
                ):
                    yield (item.model, part_id), amounts

    def finalize(sums: Aggregates) -> Aggregates:
        return {
            key: (
                _finalize_aggregate(total, *finalize_args[key])
                if key in finalize_args
                else total
            )
            for key, total in sums.items()
        }

    sizes = [
        get_histogram_size(len(req.tree.values), req.features, n_bins)
        for item in work
        for req in item.requests
    ]
    results = _sum_over(blocks, n_partitions, summarize, finalize, sizes)
    return results or finalize(dict(summarize([_make_empty_block(n_features)])))


def _finalize_aggregate(
    total: np.ndarray, is_fully_grown: bool, quantile: float, min_leaf_rows: int
) -> np.ndarray:
    if is_fully_grown:
        return np.array(
            [compute_residual_quantiles(total, quantile), total.sum(axis=1)]
        )
    return find_best_splits(total, quantile, min_leaf_rows)


def _make_empty_block(n_features: int) -> Block:
    dtypes = {"labels": float, "lots": np.int64, "validates": bool, "forecasts": float}
    return {name: np.zeros(0, dtype) for name, dtype in dtypes.items()} | {
        "features": np.zeros((n_features, 0), np.uint8)
    }
