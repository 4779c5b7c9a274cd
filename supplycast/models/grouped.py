"""Per-group quantile models, alongside an overall model trained on all rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.boosting import QuantileModel, Settings, TrainingSet, with_forecasts
from supplycast.operators.concurrency import run_concurrently

# Each model is a separate distributed fit, so limit how many run concurrently.
_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class GroupModels:
    """Models keyed by the value of the ``group`` column. Any other value falls back to the ``overall`` model."""

    group: str
    overall: QuantileModel
    by_group: dict[int, QuantileModel]

    def with_forecasts(
        self, rows: DataFrame, overall_forecast_col: str, group_forecast_col: str
    ) -> DataFrame:
        """Add raw forecasts from the overall and per-group models. Each group model scores only its own rows."""
        scored_df = with_forecasts(rows, **{overall_forecast_col: self.overall})
        group_key = F.col(self.group)
        fallback_df = scored_df.filter(
            group_key.isNull() | ~group_key.isin(list(self.by_group))
        ).withColumn(group_forecast_col, F.col(overall_forecast_col))
        group_dfs = (
            with_forecasts(
                scored_df.filter(group_key == value), **{group_forecast_col: model}
            )
            for value, model in self.by_group.items()
        )
        return reduce(DataFrame.union, group_dfs, fallback_df)


def fit_by_group(
    samples: DataFrame,
    features: Sequence[str],
    key: str,
    group_col: str,
    group_values: Sequence[int],
    settings: Settings,
) -> GroupModels:
    """Fit an overall model on all samples, and one model per group for a few ``group_values`` of ``group_col``."""

    def fit_model(rows: DataFrame) -> QuantileModel:
        return TrainingSet(rows, features, key).fit(settings)[0]

    subsets = [
        samples,
        *(samples.filter(F.col(group_col) == value) for value in group_values),
    ]
    fit_jobs = (partial(fit_model, rows) for rows in subsets)
    overall_model, *group_models = run_concurrently(
        samples.sparkSession, *fit_jobs, at_once=_MAX_CONCURRENT_FITS
    )
    return GroupModels(group_col, overall_model, dict(zip(group_values, group_models)))
