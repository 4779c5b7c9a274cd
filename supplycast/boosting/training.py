"""Distributed training of boosted quantile models.

Passes over the data dominate the training cost, so they are shared in two ways. First, models trained
together, such as an ensemble or the trials of a hyperparameter search, use the same passes. Second, each
model pipelines several trees, one level apart: every pass starts a tree, deepens those in progress and
finishes the oldest, so a tree costs one pass instead of one per level. As a result, a tree's upper splits
are chosen a few rounds early, but its leaf values are always fitted to the current residuals.

All statistics used to build a tree are integer sums, so the same samples and seed produce the same
model regardless of partitioning, batching or task retries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from supplycast.boosting.model import QuantileModel, RoundScore, build_feature_vector
from supplycast.boosting.passes import (
    HistogramRequest,
    ModelWorkItem,
    measure,
    pack,
    run_pass,
    with_bins,
    with_trees_applied,
)
from supplycast.boosting.settings import (
    WIDE_TREE_SETTINGS,
    P10_SETTINGS,
    P05_SETTINGS,
    Settings,
)
from supplycast.boosting.trees import Tree
from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.numbers import is_finite
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.quantiles import exact_quantiles
from supplycast.sources.storage import checkpoint, release

log = logging.getLogger(__name__)

BINS = 32

# Tasks reapply new trees on top of the stored predictions, which are checkpointed after this many passes' trees.
CHECKPOINT_PASSES = 16

_MAX_PARTITION_BYTES = 128 << 20

# Sending one partition's histograms costs about as much as aggregating this many rows.
MIN_PARTITION_ROWS = 4_000


def _partition_count(n_rows: int, n_features: int, cores: int) -> int:
    """Choose one partition per core given enough rows, or a multiple of that if partitions would be too large."""
    min_partitions = math.ceil(4 * n_features * n_rows / _MAX_PARTITION_BYTES)
    if min_partitions > cores:
        return cores * math.ceil(min_partitions / cores)
    return max(1, min(cores, n_rows // MIN_PARTITION_ROWS), min_partitions)


def _compute_round_score(totals: np.ndarray) -> RoundScore:
    """Compute mean metrics to 12 significant digits, so floating-point noise cannot break ties between rounds."""
    means = []
    for n_rows, loss, n_under in totals.T:
        means += [
            float(f"{total / n_rows:.12g}") if n_rows else None
            for total in (loss, n_under)
        ]
    return RoundScore(*means)


class _TrainingState:
    """Mutable state of one model during training."""

    def __init__(self, number: int, model: QuantileModel, stops_early: bool) -> None:
        self.number = number
        self.stops_early = stops_early
        self.settings = model.settings
        self.start = model.start
        self.n_features = len(model.features)
        self.trees: list[Tree] = list(model.trees)
        self.growing: list[Tree] = []
        self.curve: list[RoundScore] = model.curve[: len(model.trees) + 1]
        self.stored_trees, self.scored_trees = 0, len(self.trees)
        self.done = False
        self._plant()

    def _plant(self) -> None:
        remaining_rounds = (
            self.settings.max_rounds - len(self.trees) - len(self.growing)
        )
        self.growing += [
            Tree() for _ in range(min(remaining_rounds, self.settings.trees_per_pass))
        ]

    def _request(self, tree: Tree, round_no: int) -> HistogramRequest:
        settings, level = self.settings, len(tree.levels)
        if level == settings.depth:
            return HistogramRequest(tree)
        n_sampled = math.ceil(settings.column_share * self.n_features)
        features = np.random.default_rng(
            [settings.seed, round_no, level + 1]
        ).permutation(self.n_features)[:n_sampled]
        salt = np.random.default_rng([settings.seed, round_no]).integers(2**63)
        return HistogramRequest(tree, np.sort(features), settings.row_share, int(salt))

    def work(self) -> ModelWorkItem:
        """Build this model's work item for the next pass."""
        requests = [
            self._request(tree, round_no)
            for round_no, tree in enumerate(self.growing, len(self.trees) + 1)
        ]
        new_trees = self.trees[self.stored_trees : self.scored_trees]
        unscored = self.trees[self.scored_trees :]
        quantile = self.settings.quantile
        min_leaf_rows = self.settings.min_leaf_rows
        return ModelWorkItem(
            self.number,
            quantile,
            min_leaf_rows,
            self.start,
            new_trees,
            unscored,
            requests,
        )

    def replayed_passes(self) -> int:
        """Return the number of passes whose trees are not yet included in the stored predictions."""
        return (self.scored_trees - self.stored_trees) // self.settings.trees_per_pass

    def best_round(self) -> int:
        """Return the first round with the lowest validation loss, or the last round if early stopping is inactive."""
        losses = [score.valid_loss for score in self.curve]
        return (
            losses.index(min(losses))
            if self.stops_early and losses[0] is not None
            else len(losses) - 1
        )

    def advance(
        self, work: ModelWorkItem, sums: list[np.ndarray], scale: float
    ) -> None:
        """Record the losses, then either stop training or advance each growing tree by one step."""
        settings = self.settings
        self.curve += map(
            _compute_round_score, sums[0][len(self.curve) - self.scored_trees :]
        )
        self.scored_trees = len(self.trees)
        if len(self.trees) >= min(
            settings.max_rounds, self.best_round() + settings.patience
        ):
            self.done = True
            return

        for request, result in zip(work.requests, sums[1:], strict=True):
            tree = request.tree
            if request.features is None:
                tree.values, tree.sizes = settings.learning_rate * scale * result[
                    0
                ], result[1].astype(int)
                self.trees.append(self.growing.pop(0))
            else:
                max_splits = math.ceil(
                    (settings.max_leaves - len(tree.values))
                    / (settings.depth - len(tree.levels))
                )
                tree.grow(result, request.features, max_splits)
        self._plant()


class TrainingSet:
    """Labelled samples, binned and checkpointed once for reuse across training runs.

    ``key`` identifies a row for row sampling. Rows matching the SQL predicate ``validation`` are used only
    to evaluate the loss and select the best round. Labels that are not finite as float32 are treated
    as missing, and their rows are dropped.
    """

    def __init__(
        self,
        samples_df: DataFrame,
        features: Sequence[str],
        key: str,
        label: str = "target",
        validation: str = "false",
        bins: int = BINS,
    ) -> None:
        if not 2 <= bins <= 256:
            raise SettingError(f"bins must lie between 2 and 256, not {bins}.")
        spark = samples_df.sparkSession
        self.features, self.bins = tuple(features), bins
        columns = to_aliased_columns(
            features=build_feature_vector(samples_df, features),
            labels=f"CAST({label} AS DOUBLE)",
            lots=f"xxhash64({key})",
            validates=f"coalesce({validation}, false)",
        )
        labelled_df = samples_df.select(columns).filter(
            is_finite("CAST(labels AS FLOAT)")
        )
        self._training = labelled_df.filter("NOT validates")
        self._starts: dict[float, float] = {}

        self.n_rows, n_training = labelled_df.selectExpr(
            "count(*)", "count_if(NOT validates)"
        ).first()
        if not n_training:
            log.warning(
                "There are no labelled samples to train on, so the models will forecast 0."
            )
        self.n_partitions = _partition_count(
            self.n_rows, len(features), spark.sparkContext.defaultParallelism
        )
        # Precompute the common label quantiles concurrently; any others are computed on first use.
        run_concurrently(
            spark,
            lambda: self._store(labelled_df),
            lambda: self._start_values(
                [WIDE_TREE_SETTINGS, P10_SETTINGS, P05_SETTINGS]
            ),
        )

    def _store(self, rows: DataFrame) -> None:
        """Repartition the rows evenly, bin their features and checkpoint the result."""
        unbinned_df = pack(rows.repartition(self.n_partitions, "lots")).persist()
        try:
            mean_abs_label, edges = measure(
                unbinned_df, self.n_partitions, len(self.features), self.bins
            )
            self.scale = float(f"{mean_abs_label:.2g}") or 1.0
            self.edges = [np.unique(feature_edges) for feature_edges in edges]
            self._blocks = checkpoint(with_bins(unbinned_df, self.edges))
        finally:
            unbinned_df.unpersist()

    def fit(self, *settings: Settings) -> list[QuantileModel]:
        """Fit one model for each of ``settings``, sharing the passes over the data."""
        return self._boost(self.constant_models(*settings), stops_early=True)

    def constant_models(self, *settings: Settings) -> list[QuantileModel]:
        """Return initial models with a constant prediction and no trees."""
        base_scores = self._start_values(settings)
        return [
            QuantileModel(config, self.features, self.edges, base_score, [], [])
            for config, base_score in zip(settings, base_scores)
        ]

    def resume(self, *models: QuantileModel) -> list[QuantileModel]:
        """Continue training models fitted on this dataset up to their ``max_rounds``.

        Validation loss is recorded, but early stopping is disabled.
        """
        return self._boost(models, stops_early=False)

    def _free(self, blocks: DataFrame) -> None:
        blocks.unpersist()
        if blocks is not self._blocks:
            release(blocks)

    def _boost(
        self, models: Sequence[QuantileModel], stops_early: bool
    ) -> list[QuantileModel]:
        """Run the boosting loop, holding one checkpoint (two while writing the next) and releasing it on exit."""
        states = [
            _TrainingState(model_id, model, stops_early)
            for model_id, model in enumerate(models)
        ]
        blocks = self._blocks.persist()
        try:
            while active_states := [state for state in states if not state.done]:
                if any(
                    state.replayed_passes() >= CHECKPOINT_PASSES
                    for state in active_states
                ):
                    updated_blocks = checkpoint(
                        with_trees_applied(blocks, [state.work() for state in states])
                    )
                    self._free(blocks)
                    blocks = updated_blocks.persist()
                    for state in states:
                        state.stored_trees = state.scored_trees
                work = [state.work() for state in active_states]
                results = run_pass(
                    blocks,
                    self.n_partitions,
                    self.n_rows,
                    work,
                    self.scale,
                    len(self.features),
                    self.bins,
                )
                for state, item, model_results in zip(active_states, work, results):
                    state.advance(item, model_results, self.scale)
        finally:
            self._free(blocks)
        return [
            replace(model, trees=state.trees[: state.best_round()], curve=state.curve)
            for model, state in zip(models, states)
        ]

    def fit_named(self, settings: Mapping[str, Settings]) -> dict[str, QuantileModel]:
        """Run :meth:`fit` on named settings and return the models keyed by name."""
        return dict(zip(settings, self.fit(*settings.values())))

    def _start_values(self, settings: Sequence[Settings]) -> list[float]:
        """Return each model's optimal constant prediction: the exact quantile of the training labels."""
        uncached_quantiles = sorted(
            {config.quantile for config in settings} - self._starts.keys()
        )
        if uncached_quantiles:
            quantiles_df = exact_quantiles(
                self._training,
                "labels",
                {f"q{i}": quantile for i, quantile in enumerate(uncached_quantiles)},
            )
            self._starts.update(
                zip(
                    uncached_quantiles, (value or 0.0 for value in quantiles_df.first())
                )
            )
        return [self._starts[config.quantile] for config in settings]
