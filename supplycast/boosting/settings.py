"""Hyperparameters for boosted quantile models, and the presets used by the jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from supplycast.defaults import QUANTILE, SEED
from supplycast.errors import SettingError

# Boosting rounds without early stopping. The loss plateaus within this many at the default learning rates.
ROUNDS = 100

# Round limit with early stopping, high enough that early stopping triggers first at the default learning rates.
MAX_ROUNDS = 500

# Training reaches its best round within MAX_ROUNDS passes if the learning rates per pass sum to at least this.
REFERENCE_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters for one model.

    ``row_share`` is the fraction of rows sampled to choose each tree's splits, and ``column_share`` is the
    fraction of features sampled per level. With a validation set, training stops early after ``patience``
    rounds without improvement.

    ``trees_per_pass`` trees are fitted to the same residuals, which reduces the number of passes over the data
    by that factor. Use it with small learning rates: their sum per pass should stay well below 1.
    """

    quantile: float = QUANTILE
    max_rounds: int = ROUNDS
    learning_rate: float = 0.15
    depth: int = 5
    max_leaves: int = 32
    min_leaf_rows: int = 20
    row_share: float = 1.0
    column_share: float = 0.5
    patience: int = 10
    seed: int = SEED
    trees_per_pass: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.quantile < 1:
            raise SettingError(
                f"quantile must lie strictly between 0 and 1, not {self.quantile}."
            )
        for name in ("learning_rate", "row_share", "column_share"):
            if not 0 < getattr(self, name) <= 1:
                raise SettingError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)}."
                )
        for name in (
            "max_rounds",
            "depth",
            "max_leaves",
            "min_leaf_rows",
            "patience",
            "trees_per_pass",
        ):
            if getattr(self, name) < 1:
                raise SettingError(
                    f"{name} must be at least 1, not {getattr(self, name)}."
                )


# Ensembles combine two different tree shapes so that their errors partly cancel out.
WIDE_TREE_SETTINGS = Settings(
    learning_rate=0.15, depth=5, max_leaves=32, min_leaf_rows=10
)
DEEP_TREE_SETTINGS = Settings(
    learning_rate=0.12, depth=6, max_leaves=31, min_leaf_rows=20, row_share=0.8
)
EARLY_STOPPING_SETTINGS = replace(WIDE_TREE_SETTINGS, max_rounds=MAX_ROUNDS)

# The lower the quantile, the more rows a leaf needs to estimate it.
P10_SETTINGS = Settings(
    quantile=0.10,
    learning_rate=0.2,
    depth=5,
    max_leaves=20,
    min_leaf_rows=50,
    row_share=0.6,
    column_share=0.6,
)
P05_SETTINGS = Settings(
    quantile=0.05,
    learning_rate=0.2,
    depth=4,
    max_leaves=15,
    min_leaf_rows=100,
    row_share=0.5,
)


def scale_rounds_to_learning_rate(settings: Settings) -> Settings:
    """Scale the training length to the learning rate, so that a small rate does not underfit from too few trees.

    A rate n times smaller than ``REFERENCE_LEARNING_RATE`` gets n times the rounds and patience. It also fits
    n times as many trees per pass, so it needs no more passes over the data than a large rate.
    """
    factor = math.ceil(REFERENCE_LEARNING_RATE / settings.learning_rate)
    overrides = {
        name: factor * getattr(settings, name)
        for name in ("max_rounds", "patience", "trees_per_pass")
    }
    return replace(settings, **overrides)


def build_ensemble_settings(
    rounds: int = ROUNDS, seed: int = SEED
) -> dict[str, Settings]:
    """Return the settings for an ensemble's two models, keyed by prediction column name."""
    return {
        "pred_a": replace(WIDE_TREE_SETTINGS, max_rounds=rounds, seed=seed),
        "pred_b": replace(DEEP_TREE_SETTINGS, max_rounds=rounds, seed=seed + 1),
    }
