"""A histogram-based regression tree, grown from histograms that Spark has aggregated over all rows.

As in Friedman's gradient boosting (2001), splits follow the gradient of the loss and each leaf is
then set to a quantile of its residuals. The pinball gradient is only a sign, so splits weight it by
the Hessian of Hunter and Lange's quadratic bound (2000) to account for the magnitude of the errors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from supplycast.operators.shipping import register_module_by_value

register_module_by_value(__name__)

# Residuals are normalized by the typical label magnitude and counted in log-scale buckets 3% wide,
# covering _MIN_RESIDUAL to roughly 4,000 on either side of 0.
_MIN_RESIDUAL = 2.0**-14
_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_SIGN = 18 * _BUCKETS_PER_LOG_UNIT
_N_RESIDUAL_BUCKETS = 2 * _BUCKETS_PER_SIGN + 1

# The Hessian is 1 / (|residual| + _SMOOTHING), quantized to integers so that sums are exact in any order.
_SMOOTHING = 0.05
_HESSIAN_QUANTIZATION_STEPS = 1024

# Up to this block size, the row count and the Hessian sum can be packed into a single integer.
MAX_BLOCK_ROWS = 1 << 20

# Maximum number of cells in a joint histogram of several features, so that it fits in the CPU cache.
_MAX_JOINT_CELLS = 1 << 16

# Rows are processed in chunks of this size, so that their histogram indices also fit in the CPU cache.
_CHUNK_ROWS = 1 << 14

# When at least this fraction of the rows is selected, zeroing the others is cheaper than filtering them out.
_DENSITY_THRESHOLD = 0.55

# Maps (feature, threshold bin) to a packed bitmask of the rows above the threshold.
Masks = dict[tuple[int, int], np.ndarray]


def bin_features(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Convert feature values of shape (rows, features) to bin indices of shape (features, rows).

    Each value is compared with all edges of its feature. With so few edges, this is faster than a binary search.
    """
    bins = np.empty((len(edges), len(values)), np.uint8)
    for start in range(0, len(values), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        for feature_bins, feature_edges, column in zip(bins, edges, values[chunk].T):
            at_or_below = np.ascontiguousarray(column) <= feature_edges[:, None]
            feature_bins[chunk] = len(feature_edges) - at_or_below.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
    return bins


class Residuals:
    """Residual signs and Hessians of a block, shared by the split histograms of all of a model's growing trees."""

    def __init__(self, residuals: np.ndarray) -> None:
        self.sides = (residuals >= 0).view(np.uint8) + (residuals > 0).view(np.uint8)
        # Pack a row count of 1 into the bits above the largest possible Hessian sum, so one sum yields both totals.
        self.shift = (len(residuals) * _HESSIAN_QUANTIZATION_STEPS).bit_length()
        hessians = np.ceil(
            _HESSIAN_QUANTIZATION_STEPS * _SMOOTHING / (np.abs(residuals) + _SMOOTHING)
        )
        self.amounts = hessians.astype(np.int64) + (1 << self.shift)


def _bundle_features(bin_counts: list[int], max_cells: int) -> list[list[int]]:
    """Bundle feature indices so their bin counts multiply to at most ``max_cells``. Larger features are left single."""
    remaining = sorted(range(len(bin_counts)), key=bin_counts.__getitem__)
    bundles = []
    while remaining:
        bundles.append([remaining.pop()])
        n_cells = bin_counts[bundles[-1][0]]
        while (
            remaining and (n_cells := n_cells * bin_counts[remaining[0]]) <= max_cells
        ):
            bundles[-1].append(remaining.pop(0))
    return bundles


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the sum of the values for each key."""
    sums = np.zeros(n_cells, values.dtype)
    for start in range(0, len(keys), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        np.add.at(sums, keys[chunk].astype(np.intp), values[chunk])
    return sums


def build_split_histograms(
    bins: Sequence[np.ndarray],
    bin_counts: list[int],
    n_bins: int,
    leaves: np.ndarray,
    n_leaves: int,
    residuals: Residuals,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Count the rows below, at and above their forecast, and sum their Hessians, per feature, leaf and bin.

    A feature's ``bins`` must be less than its bin count. ``rows`` optionally selects rows by index or boolean mask.
    The cost per row does not depend on the key, so several features share a composite key, and each
    feature's histogram is a marginal of their joint histogram.
    """
    n_groups = 3 * n_leaves
    packed_stats = residuals.amounts
    if rows is not None and rows.dtype == bool:
        is_dense = np.count_nonzero(rows) >= _DENSITY_THRESHOLD * len(rows)
        packed_stats, rows = (
            (packed_stats * rows, None)
            if is_dense
            else (packed_stats, np.flatnonzero(rows))
        )
    if rows is not None:
        packed_stats = packed_stats.take(rows)
    key_dtype = np.min_scalar_type(max(n_groups * n_bins, _MAX_JOINT_CELLS - 1))
    groups = residuals.sides.astype(key_dtype) * n_leaves + leaves.astype(key_dtype)
    sums = np.zeros((len(bins), n_groups, n_bins), np.int64)
    for bundle in _bundle_features(
        bin_counts, min(_MAX_JOINT_CELLS, 2 * len(packed_stats)) // n_groups
    ):
        keys, n_cells = groups, n_groups
        for feature in bundle:
            keys = keys * bin_counts[feature]
            n_cells = n_cells * bin_counts[feature]
            keys += bins[feature]
        joint_hist = _sum_by_key(
            keys if rows is None else keys.take(rows), packed_stats, n_cells
        )
        for feature in bundle[:0:-1]:
            joint_hist = joint_hist.reshape(n_groups, -1, bin_counts[feature])
            sums[feature, :, : bin_counts[feature]] = np.einsum("gkb->gb", joint_hist)
            joint_hist = np.einsum("gkb->gk", joint_hist)
        sums[bundle[0], :, : bin_counts[bundle[0]]] = joint_hist.reshape(n_groups, -1)
    sums = sums.reshape(len(bins), 3, n_leaves, n_bins).swapaxes(0, 1)
    shift = residuals.shift
    return np.concatenate(
        [sums >> shift, sums.sum(axis=0, keepdims=True) & (1 << shift) - 1]
    )


def find_best_splits(
    histograms: np.ndarray, quantile: float, min_rows: int
) -> np.ndarray:
    """Return each leaf's best gain, feature and bin, given :func:`build_split_histograms` summed over all rows."""
    below, tied, above, hessian = np.cumsum(histograms, axis=-1, dtype=float)
    n_rows = below + tied + above
    gradient = quantile * above - (1 - quantile) * below

    def sum_right(left_sums: np.ndarray) -> np.ndarray:
        return left_sums[..., -1:] - left_sums

    left = gradient**2 / np.maximum(hessian, 1)
    right = sum_right(gradient) ** 2 / np.maximum(sum_right(hessian), 1)
    gain = (left + right - left[..., -1:] * (1 + 1e-9)) * (
        (n_rows >= min_rows) & (sum_right(n_rows) >= min_rows)
    )
    gain_by_leaf = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    return np.array(
        [gain_by_leaf.max(axis=1), *divmod(gain_by_leaf.argmax(axis=1), gain.shape[-1])]
    )


def build_residual_histograms(
    leaves: np.ndarray, n_leaves: int, residuals: np.ndarray
) -> np.ndarray:
    """Count the rows in each residual bucket, per leaf."""
    counts = np.zeros(n_leaves * _N_RESIDUAL_BUCKETS, np.int64)
    for start in range(0, len(residuals), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        offsets = (
            np.log1p(np.abs(residuals[chunk]) / _MIN_RESIDUAL) * _BUCKETS_PER_LOG_UNIT
        )
        buckets = (
            np.copysign(
                np.minimum(offsets, _BUCKETS_PER_SIGN), residuals[chunk]
            ).astype(np.intp)
            + _BUCKETS_PER_SIGN
        )
        np.add.at(
            counts, leaves[chunk].astype(np.intp) * _N_RESIDUAL_BUCKETS + buckets, 1
        )
    return counts.reshape(n_leaves, _N_RESIDUAL_BUCKETS)


def get_histogram_size(n_leaves: int, features: np.ndarray | None, n_bins: int) -> int:
    """Return the size of a tree's split histograms, or of its residual histograms if ``features`` is None."""
    return n_leaves * (
        _N_RESIDUAL_BUCKETS if features is None else 4 * len(features) * n_bins
    )


def compute_residual_quantiles(histograms: np.ndarray, quantile: float) -> np.ndarray:
    """Compute each leaf's quantile from :func:`build_residual_histograms`, rounding towards 0 to avoid overshooting."""
    cumulative_counts = np.cumsum(histograms, axis=1)
    buckets = (
        np.argmax(cumulative_counts >= quantile * cumulative_counts[:, -1:], axis=1)
        - _BUCKETS_PER_SIGN
    )
    buckets[cumulative_counts[:, -1] == 0] = 0
    return (
        np.sign(buckets)
        * np.expm1(np.abs(buckets) / _BUCKETS_PER_LOG_UNIT)
        * _MIN_RESIDUAL
    )


@dataclass
class Tree:
    """A tree stored by level: per existing leaf, a split feature, a threshold bin and the leaf for rows above it.

    ``values`` holds each leaf's prediction, and ``sizes`` the number of training rows that reach it.
    """

    levels: list[np.ndarray] = field(default_factory=list)
    values: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gains: dict[int, float] = field(default_factory=dict)
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, int))

    def leaves(self, bins: np.ndarray, masks: Masks | None = None) -> np.ndarray:
        """Return the leaf index of each row. Leaf membership is stored as bitmasks, which makes splits cheap.

        Splits recur across trees, so trees evaluated on the same ``bins`` can share the ``masks`` cache.
        """
        n_rows = bins.shape[1]
        leaf_ids = np.arange(len(self.values))
        masks = {} if masks is None else masks
        leaf_masks = np.empty((len(leaf_ids), (n_rows + 7) // 8), np.uint8)
        leaf_masks[0] = 255
        for level in self.levels:
            for leaf, (feature, threshold, right_leaf) in enumerate(level.T.tolist()):
                if right_leaf != leaf:
                    if (feature, threshold) not in masks:
                        masks[feature, threshold] = np.packbits(
                            bins[feature] > threshold
                        )
                    np.bitwise_and(
                        leaf_masks[leaf],
                        masks[feature, threshold],
                        out=leaf_masks[right_leaf],
                    )
                    leaf_masks[leaf] ^= leaf_masks[right_leaf]
        leaves = np.zeros(n_rows, np.min_scalar_type(len(leaf_ids)))
        for bit in reversed(range((len(leaf_ids) - 1).bit_length())):
            leaves += leaves
            leaves += np.unpackbits(
                np.bitwise_or.reduce(leaf_masks[leaf_ids >> bit & 1 == 1]), count=n_rows
            )
        return leaves

    def outline(self) -> tuple[int, bytes, bytes]:
        """Serialize the splits and leaf values needed to build histograms, in a form that is cheap to send to tasks."""
        level_sizes = np.array([level.shape[1] for level in self.levels], np.int32)
        structure = np.concatenate(
            [level_sizes, *(level.ravel() for level in self.levels)], dtype=np.int32
        )
        return (
            len(level_sizes),
            structure.tobytes(),
            np.asarray(self.values, float).tobytes(),
        )

    @classmethod
    def from_outline(cls, depth: int, structure: bytes, values: bytes) -> Tree:
        """Deserialize a tree from :meth:`outline`. Gains and leaf sizes are not restored."""
        level_sizes, splits = np.split(np.frombuffer(structure, np.int32), [depth])
        ends = (3 * level_sizes.cumsum()).tolist()
        levels = [
            splits[start:end].reshape(3, -1) for start, end in zip([0, *ends], ends)
        ]
        return cls(levels, np.frombuffer(values))

    def grow(self, splits: np.ndarray, features: np.ndarray, max_splits: int) -> None:
        """Add a level by splitting the highest-gain leaves, given :func:`find_best_splits` on ``features``."""
        n_leaves, best_gain, (best_feature, best_bin) = (
            len(self.values),
            splits[0],
            splits[1:].astype(int),
        )
        split_leaves = [
            leaf
            for leaf in np.argsort(-best_gain, kind="stable")[:max_splits]
            if best_gain[leaf] > 0
        ]

        right_leaf = np.arange(n_leaves)
        right_leaf[split_leaves] = n_leaves + np.arange(len(split_leaves))
        self.levels.append(np.array([features[best_feature], best_bin, right_leaf]))
        self.values = np.zeros(n_leaves + len(split_leaves))
        for leaf in split_leaves:
            feature = int(features[best_feature[leaf]])
            self.gains[feature] = self.gains.get(feature, 0.0) + float(best_gain[leaf])


def apply_trees(
    forecasts: np.ndarray,
    trees: list[Tree],
    bins: np.ndarray,
    masks: Masks | None = None,
) -> np.ndarray:
    """Return a copy of ``forecasts`` with the predictions of ``trees`` added."""
    forecasts = forecasts.astype(float)
    masks = {} if masks is None else masks
    for tree in trees:
        leaves = tree.leaves(bins, masks)
        for start in range(0, len(leaves), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            forecasts[chunk] += tree.values.take(leaves[chunk], mode="wrap")
    return forecasts
