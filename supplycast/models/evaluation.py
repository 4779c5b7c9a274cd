"""Forecast evaluation against actuals, and validation before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from supplycast.defaults import QUANTILE
from supplycast.errors import ForecastError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.loss import penalized_loss, pinball_loss, under_rate
from supplycast.functions.numbers import is_finite

# Metrics that are equal to this many decimals are tied; smaller differences are floating-point error.
TIE_DECIMALS = 9


def compute_diagnostics(
    df: DataFrame,
    actual_col: str,
    forecasts: Mapping[str, str],
    by: Sequence[str] = (),
    quantile: float = QUANTILE,
) -> DataFrame:
    """Compute loss and error metrics for the named forecasts in a single pass, one row per ``model`` and group."""
    stack_args = ", ".join(
        f"'{name}', CAST({forecast} AS DOUBLE)" for name, forecast in forecasts.items()
    )
    stacked = df.selectExpr(
        *by,
        f"{actual_col} AS actual",
        f"stack({len(forecasts)}, {stack_args}) AS (model, forecast)",
    )
    loss = pinball_loss("actual", "forecast", quantile)
    metrics = to_aliased_columns(
        n_rows="count(*)",
        total_loss=f"sum({loss})",
        mean_loss=f"avg({loss})",
        mae="avg(abs(actual - forecast))",
        n_under="count_if(forecast < actual)",
        n_over="count_if(forecast > actual)",
        under_rate=under_rate("actual", "forecast"),
        zero_share="avg(CAST(forecast = 0 AS INT))",
    )
    summary = stacked.groupBy("model", *by).agg(*metrics)
    return with_columns(
        summary, objective=penalized_loss("mean_loss", "under_rate", quantile)
    )


def build_leaderboard(
    df: DataFrame, actual_col: str, forecasts: Mapping[str, str]
) -> DataFrame:
    """Return :func:`compute_diagnostics` metrics with each forecast's ``loss_rank``, breaking ties by name."""
    summary = compute_diagnostics(df, actual_col, forecasts)
    rank = to_aliased_columns(
        loss_rank=f"row_number() OVER (ORDER BY round(mean_loss, {TIE_DECIMALS}), model)"
    )
    return summary.select("model", *rank, *summary.columns[1:])


def validate_forecasts(
    forecasts: DataFrame,
    tasks: DataFrame,
    columns: Sequence[str] = ("predicted_weight",),
) -> None:
    """Raise unless every task has exactly one finite, non-negative forecast and every forecast matches a task."""
    is_valid = " AND ".join(
        f"{is_finite(column)} AND {column} >= 0" for column in columns
    )
    flags_df = forecasts.select(
        "id", *to_aliased_columns(asked="0", given="1", invalid=f"NOT ({is_valid})")
    )
    flags_df = flags_df.union(
        tasks.select("id", *to_aliased_columns(asked="1", given="0", invalid="false"))
    )
    per_id_df = flags_df.groupBy("id").agg(
        *to_aliased_columns(
            asked="sum(asked)", given="sum(given)", invalid="bool_or(invalid)"
        )
    )
    checks = {
        "without a forecast": "given = 0",
        "with several forecasts": "given > 1",
        "that belong to no task": "asked = 0",
        "with a forecast that is negative or not finite": "invalid",
    }
    counts = per_id_df.agg(
        *to_aliased_columns(
            {reason: f"count_if({condition})" for reason, condition in checks.items()}
        )
    ).first()
    violations = [
        f"{count} ids {reason}" for reason, count in counts.asDict().items() if count
    ]
    if violations:
        raise ForecastError(f"Refusing to publish: {'; '.join(violations)}.")
