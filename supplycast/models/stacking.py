"""Stacking (Wolpert, 1992): a meta-learner is trained to combine the forecasts of several base models.

It is trained on out-of-fold forecasts only. In-sample forecasts overstate the accuracy of the base models,
so the model that overfits most would get the most weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from supplycast.boosting import QuantileModel, Settings, TrainingSet, with_forecasts
from supplycast.boosting.tuning import Folds
from supplycast.functions.columns import with_columns
from supplycast.models.quantile_regression import LinearFit, fit_linear_quantile
from supplycast.operators.concurrency import run_concurrently
from supplycast.sources.storage import materialize

# The meta-learner's few inputs are already forecasts, so it needs fine bins but little model capacity.
META_LEARNER_SETTINGS = Settings(
    max_rounds=50, learning_rate=0.2, depth=3, min_leaf_rows=30, column_share=1.0
)
META_LEARNER_BINS = 256


@dataclass(frozen=True)
class StackedEnsemble:
    """Named base models fitted on all samples, the meta-learner, and its out-of-fold training forecasts and targets."""

    base: dict[str, QuantileModel]
    second_level: QuantileModel | LinearFit
    out_of_fold: DataFrame

    def with_forecasts(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each base model's raw forecast under its name, and the meta-learner's as ``output_col``."""
        base_forecasts = with_forecasts(rows, **self.base)
        if isinstance(self.second_level, LinearFit):
            return with_columns(base_forecasts, {output_col: self.second_level.formula})
        return with_forecasts(base_forecasts, **{output_col: self.second_level})

    def summary(self) -> dict:
        """Summarize the base models and the meta-learner for reporting."""
        meta_learner = self.second_level
        return {
            "models": {name: model.summary() for name, model in self.base.items()},
            "second_level": (
                asdict(meta_learner)
                if isinstance(meta_learner, LinearFit)
                else meta_learner.summary()
            ),
        }


def fit_stack(
    samples: DataFrame,
    features: Sequence[str],
    key: str,
    order: Sequence[str],
    base_settings: Mapping[str, Settings],
    linear: bool = False,
) -> StackedEnsemble:
    """Fit the meta-learner on the test rows of expanding folds in ``order``, and refit the base models on all samples.

    The meta-learner uses boosted trees, or linear quantile regression if ``linear`` is set. It takes its
    quantile and seed from the first base model.
    """
    first_settings = next(iter(base_settings.values()))

    def fit_meta_learner() -> tuple[QuantileModel | LinearFit, DataFrame]:
        oof_df = materialize(
            Folds(samples, features, key, order)
            .out_of_fold(base_settings)
            .select(key, *base_settings, "target")
        )
        if linear:
            return (
                fit_linear_quantile(
                    oof_df, list(base_settings), "target", first_settings.quantile
                ),
                oof_df,
            )
        settings = replace(
            META_LEARNER_SETTINGS,
            quantile=first_settings.quantile,
            seed=first_settings.seed,
        )
        return (
            TrainingSet(oof_df, list(base_settings), key, bins=META_LEARNER_BINS).fit(
                settings
            )[0],
            oof_df,
        )

    base_models, meta_result = run_concurrently(
        samples.sparkSession,
        lambda: TrainingSet(samples, features, key).fit_named(base_settings),
        fit_meta_learner,
    )
    return StackedEnsemble(base_models, *meta_result)
