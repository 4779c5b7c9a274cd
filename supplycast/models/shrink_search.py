"""Find the shrink factor that minimizes pinball loss, without evaluating each candidate.

For a forecast p > 0, the loss of ``s * p`` is p times the loss of s against ``target / p``. The optimal s
is therefore the forecast-weighted quantile of those ratios. Ratios are first aggregated into fine bins,
which bounds the rows per material regardless of its number of outcomes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.defaults import QUANTILE
from supplycast.functions.columns import double, to_aliased_columns, with_columns
from supplycast.functions.loss import pinball_loss
from supplycast.functions.numbers import clip
from supplycast.operators.partitioning import look_up

FACTOR_RANGE = (0.5, 1.0)
_STEPS_PER_UNIT = 10_000


def _weighted_quantile(
    binned_df: DataFrame, by: Sequence[str], max_factor: float
) -> DataFrame:
    """Compute each group's weighted quantile. With no positive forecast all factors tie, so use ``max_factor``."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    bin_weights = binned_df.groupBy(*by, "step").agg(
        *to_aliased_columns(weight="sum(forecast)")
    )
    reaches_quantile = f"sum(weight) OVER ({partition_clause} ORDER BY step) >= {QUANTILE} * sum(weight) OVER ({partition_clause})"
    factor_expr = f"coalesce(min(if(reached AND weight > 0, step, NULL)) / {_STEPS_PER_UNIT}, {double(max_factor)})"
    return (
        with_columns(bin_weights, reached=reaches_quantile)
        .groupBy(*by)
        .agg(*to_aliased_columns(factor=factor_expr))
    )


def find_best_shrink_factors(
    outcomes: DataFrame, factor_range: tuple[float, float] = FACTOR_RANGE
) -> DataFrame:
    """Find the best shrink factor for a non-negative ``forecast`` of ``target``, per material and overall."""
    ratio_expr = clip("try_divide(target, forecast)", *factor_range)
    binned_df = with_columns(outcomes, step=f"rint({ratio_expr} * {_STEPS_PER_UNIT})")
    max_factor = factor_range[1]
    scores = (
        look_up(
            outcomes, _weighted_quantile(binned_df, ["rm_id"], max_factor), ["rm_id"]
        )
        .groupBy("rm_id")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                unshrunk_loss=f"avg({pinball_loss('target', 'forecast')})",
                factor="max(factor)",
                best_loss=f"avg({pinball_loss('target', 'factor * forecast')})",
            )
        )
    )
    return scores.withColumn(
        "overall_factor", _weighted_quantile(binned_df, [], max_factor).scalar()
    )
