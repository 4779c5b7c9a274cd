"""Shortfall risk by historical simulation: how often a forecast would have been too high in the past.

An n-day forecast is compared with every rolling n-day window in its material's recent history. Each material's
prefix sums fit in one short array, so a window's weight is a difference of two elements and needs no row of its own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.numbers import is_finite
from supplycast.functions.times import date_literal
from supplycast.operators.partitioning import look_up, repartition_for_fanout

LOOKBACK_DAYS = 730

# A shortfall must exceed this many kilograms to count. Anything smaller is rounding error.
_MIN_SHORTFALL = "1e-4"


def _compute_running_totals(
    daily_df: DataFrame, cutoff: date, lookback_days: int
) -> DataFrame:
    """Compute ``totals`` per material: the cumulative weight after 0, 1, 2, ... days of history within the lookback."""
    past_days = with_columns(
        daily_df, age=f"datediff({date_literal(cutoff)}, date)"
    ).filter("age >= 0")
    is_valid_day = f"age < {lookback_days} AND {is_finite('daily_weight')}"
    history = past_days.groupBy("rm_id").agg(
        *to_aliased_columns(
            n_days=f"least(max(age) + 1, {lookback_days})",
            weights=f"map_from_entries(collect_list(struct(age, daily_weight)) FILTER (WHERE {is_valid_day}))",
        )
    )
    accumulate_expr = "(sums, age) -> array_append(sums, element_at(sums, -1) + coalesce(weights[age], 0))"
    totals_expr = f"aggregate(sequence(n_days - 1, 0, -1), CAST(array(0) AS ARRAY<DOUBLE>), {accumulate_expr})"
    return history.select("rm_id", "n_days", *to_aliased_columns(totals=totals_expr))


def with_shortfall_risk(
    forecasts: DataFrame,
    daily_df: DataFrame,
    cutoff: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each row's ``predicted_weight`` with its material's past rolling windows of ``horizon_days`` days.

    Windows lie within the ``lookback_days`` ending on the cutoff day and start no earlier than the first delivery.
    ``n_runs`` is the number of windows, ``shortfall_share`` is the fraction that delivered less than the forecast,
    and ``mean_shortfall`` is the average shortfall over all windows. The last two are null if there are no
    windows. Non-finite daily weights count as 0.
    """
    if lookback_days < 1:
        raise SettingError(f"lookback_days must be at least 1, not {lookback_days}.")
    joined_df = look_up(
        repartition_for_fanout(forecasts),
        _compute_running_totals(daily_df, cutoff, lookback_days),
        ["rm_id"],
    )
    window_counts = with_columns(
        joined_df,
        n_runs="int(if(horizon_days > 0, greatest(n_days - horizon_days + 1, 0), 0))",
    )
    shortfall_expr = (
        "predicted_weight - (totals[int(run + horizon_days)] - totals[run])"
    )
    shortfall_array_expr = f"filter(transform(sequence(0, n_runs - 1), run -> {shortfall_expr}), lack -> lack > {_MIN_SHORTFALL})"
    return with_columns(
        window_counts, _lacks=f"if(n_runs > 0, {shortfall_array_expr}, NULL)"
    ).select(
        *forecasts.columns,
        "n_runs",
        *to_aliased_columns(
            shortfall_share="try_divide(array_size(_lacks), n_runs)",
            mean_shortfall="try_divide(aggregate(_lacks, 0D, (total, lack) -> total + lack), n_runs)",
        ),
    )
