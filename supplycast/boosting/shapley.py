"""Exact SHAP values for a boosted model's predictions, computed on the executors (Lundberg et al., 2020).

The value of a feature subset is the prediction obtained when every split on another feature follows both
branches, weighted by training row count. For one leaf, this is a product with one factor per feature on its path.
For a feature in the subset, the factor is 1 if the row satisfies the path's conditions on it and 0 otherwise. For
any other feature, it is the fraction of training rows that satisfy them (the cover fraction). The Shapley values
of such a product are integrals of polynomials (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
The result is reused across rows that satisfy the same conditions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycast.boosting.model import QuantileModel, build_feature_vector
from supplycast.boosting.trees import Tree, bin_features
from supplycast.errors import InputError
from supplycast.functions.columns import array_of
from supplycast.operators.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class _LeafPath:
    """A leaf's value, with the inclusive bin range and cover fraction of each feature on its path."""

    value: float
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray

    def add_to(
        self,
        attributions: np.ndarray,
        bins: np.ndarray,
        nodes: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        path_bins = bins[self.features]
        bit_positions = np.arange(len(self.features))[:, None]
        in_range = (path_bins >= self.lows[:, None]) & (
            path_bins <= self.highs[:, None]
        )
        bitmasks = np.bitwise_or.reduce(
            in_range
            << bit_positions.astype(np.min_scalar_type(1 << len(bit_positions)))
        ).astype(np.intp)
        unique_masks = np.flatnonzero(np.bincount(bitmasks))

        deltas = (unique_masks >> bit_positions & 1) - self.shares[:, None]
        factors = self.shares[:, None, None] + deltas[..., None] * nodes
        lookup = np.zeros((len(bit_positions), unique_masks[-1] + 1))
        lookup[:, unique_masks] = (
            self.value
            * deltas
            * (factors.prod(axis=0) / factors * weights).sum(axis=-1)
        )
        for feature, values in zip(self.features, lookup):
            attributions[feature] += values.take(bitmasks)


def _iter_splits(tree: Tree) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(leaf, feature, threshold, right_leaf)`` for each split, from the root down.

    Bins up to and including ``threshold`` stay in ``leaf``; higher bins go to the new ``right_leaf``.
    """
    for level in tree.levels:
        yield from (
            (leaf, *split)
            for leaf, split in enumerate(level.T.tolist())
            if split[2] != leaf
        )


def _iter_leaf_paths(tree: Tree) -> Iterator[_LeafPath]:
    sizes, left_fractions = tree.sizes.tolist(), {}
    for leaf, _, _, right_leaf in reversed(list(_iter_splits(tree))):
        left_fractions[right_leaf] = sizes[leaf] / (sizes[leaf] + sizes[right_leaf])
        sizes[leaf] += sizes[right_leaf]

    paths = {0: {}}
    for leaf, feature, threshold, right_leaf in _iter_splits(tree):
        low, high, fraction = paths[leaf].get(feature, (0, 255, 1.0))
        paths[right_leaf] = paths[leaf] | {
            feature: (
                max(low, threshold + 1),
                high,
                fraction * (1 - left_fractions[right_leaf]),
            )
        }
        paths[leaf] = paths[leaf] | {
            feature: (low, min(high, threshold), fraction * left_fractions[right_leaf])
        }
    for leaf, path in paths.items():
        if path and tree.values[leaf]:
            lows, highs, fractions = np.array(list(path.values())).T
            yield _LeafPath(
                tree.values[leaf],
                np.array(list(path)),
                lows.astype(np.uint8),
                highs.astype(np.uint8),
                fractions,
            )


@dataclass(frozen=True)
class Explainer:
    """Decomposes each prediction into per-feature SHAP values and ``base_value``, the mean training prediction."""

    edges: list[np.ndarray]
    leaves: list[_LeafPath]
    base_value: float
    n_splits: dict[str, int]

    def explain(self, values: np.ndarray) -> np.ndarray:
        """Return one row of SHAP values for each row of feature values."""
        bins = bin_features(values, self.edges)
        max_path_features = max((len(leaf.features) for leaf in self.leaves), default=1)
        nodes, weights = np.polynomial.legendre.leggauss((max_path_features + 1) // 2)
        attributions = np.zeros(bins.shape)
        for leaf in self.leaves:
            leaf.add_to(attributions, bins, (nodes + 1) / 2, weights / 2)
        return attributions.T


def build_explainer(model: QuantileModel) -> Explainer:
    """Build an explainer from the model's root-to-leaf paths."""
    if any(len(tree.sizes) != len(tree.values) for tree in model.trees):
        raise InputError(
            "The model was saved without the sizes of its leaves. Fit it again to explain it."
        )
    leaves = [leaf for tree in model.trees for leaf in _iter_leaf_paths(tree)]
    base_value = model.start + sum(
        tree.values @ tree.sizes / max(tree.sizes.sum(), 1) for tree in model.trees
    )
    split_counts = Counter(
        feature for tree in model.trees for _, feature, _, _ in _iter_splits(tree)
    )
    return Explainer(
        model.edges,
        leaves,
        float(base_value),
        {name: split_counts[i] for i, name in enumerate(model.features)},
    )


def compute_shap_values(df: DataFrame, explainer: Explainer) -> Column:
    """Return an array column of SHAP values in the model's feature order.

    ``df`` must contain the model's feature columns. No shuffle is required.
    """

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array) -> pa.Array:
        attributions = explainer.explain(
            vectors.flatten().to_numpy().reshape(len(vectors), -1)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, attributions.size + 1, attributions.shape[1]),
            attributions.ravel(),
        )

    return shapley_values(F.expr(build_feature_vector(df, list(explainer.n_splits))))


def mean_absolute_attributions(
    rows: DataFrame, parts: str, features: Sequence[str], *by: str
) -> DataFrame:
    """Return the mean absolute SHAP value per group and ``feature``.

    ``parts`` names the column produced by :func:`compute_shap_values`. The means are aggregated before being
    exploded, so each task shuffles one row per group instead of one per group and feature.
    """
    means_expr = array_of(
        f"struct('{name}' AS feature, avg(abs({parts}[{i}])) AS mean_absolute_attribution)"
        for i, name in enumerate(features)
    )
    means_df = rows.groupBy(*by).agg(
        F.count("*").alias("_rows"), F.expr(means_expr).alias("_means")
    )
    return means_df.filter("_rows > 0").selectExpr(*by, "inline(_means)")
