"""Two forecasters that need no training: each multiplies a conservative daily rate per material by the horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.defaults import QUANTILE
from supplycast.features.history import SPAN_DAYS
from supplycast.functions.calendar import HORIZON_DAYS
from supplycast.functions.columns import (
    double,
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.numbers import clip_at_zero
from supplycast.functions.times import datetime_to_tick, full_days_between
from supplycast.operators.partitioning import look_up
from supplycast.operators.point_in_time import (
    UP_TO,
    aggregate_around,
    aggregate_at,
    last_days,
    over,
)
from supplycast.operators.receipts import TOTAL_WEIGHT

RECENT_DAYS = 90
ACTIVE_DAYS = 30

# Each forecaster's shrink factor, and the additional factor applied to inactive materials.
RUN_RATE_CAUTION, RUN_RATE_IDLE = 0.65, 0.5
QUANTILE_RATE_CAUTION = 0.8
QUANTILE_RATE_IDLE = 0.3

_RUN_RATE_INPUTS = {
    **over(last_days(ACTIVE_DAYS), n_30d="sum(n_receipts)"),
    **over(last_days(RECENT_DAYS), n_90d="sum(n_receipts)", weight_90d="sum(weight)"),
    **over(
        UP_TO,
        weight="sum(weight)",
        first_tick="min(first_tick)",
        last_tick="max(last_tick)",
    ),
}


def receipts_to_cells(receipts: DataFrame) -> DataFrame:
    """Convert each receipt to its own cell, so aggregates are exact for any anchor time."""
    return receipts.select(
        "rm_id",
        "tick",
        *to_aliased_columns(
            n_receipts="1L",
            weight="coalesce(net_weight, 0)",
            first_tick="tick",
            last_tick="tick",
        ),
    )


def _with_run_rate(totals: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(totals, fill_nulls_with_zero(["n_30d", "n_90d", "weight_90d"])),
        daily_rate=f"if(n_90d > 0, weight_90d / {RECENT_DAYS}, weight / ({SPAN_DAYS} + 1))",
        caution=double(RUN_RATE_CAUTION),
        activity=f"if(n_30d > 0, 1, {double(RUN_RATE_IDLE)})",
    )


def compute_run_rates(cells: DataFrame, anchor: int) -> DataFrame:
    """Compute each material's mean daily weight over the last 90 days, or all history if that window is empty."""
    return _with_run_rate(aggregate_at(anchor, cells, _RUN_RATE_INPUTS))


def compute_run_rates_by_anchor(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute the same rates as :func:`compute_run_rates` for multiple anchors at once."""
    return _with_run_rate(aggregate_around(anchors, cells, _RUN_RATE_INPUTS))


def profile_delivery_days(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Compute all-time and recent statistics of daily weight and delivery frequency per material with history."""
    anchor = f"{datetime_to_tick(cutoff)}L"
    recent_weight_expr = f"sum(coalesce(net_weight, 0)) FILTER (WHERE {last_days(RECENT_DAYS).holds(anchor)})"
    daily_df = receipts.filter(UP_TO.holds(anchor)).groupBy("rm_id", "arrival_date")
    daily_df = daily_df.agg(
        *to_aliased_columns(
            weight=TOTAL_WEIGHT,
            recent=recent_weight_expr,
            earliest="min(tick)",
            latest="max(tick)",
        )
    )
    # A material has at most one value per day, so the built-in exact percentile is safe here.
    agg_exprs = {
        "daily_p20": f"percentile(weight, {QUANTILE})",
        "daily_p50": "percentile(weight, 0.5)",
        "daily_mean": "avg(weight)",
        "n_delivery_days": "count(*)",
        "delivery_frequency": f"count(*) / ({full_days_between('min(earliest)', 'max(latest)')} + 1)",
        "recent_daily_p20": f"percentile(recent, {QUANTILE})",
        "recent_frequency": f"count(recent) / {RECENT_DAYS}",
        "recent_weight": "sum(recent)",
        "weight_this_year": f"sum(weight) FILTER (WHERE year(arrival_date) = {cutoff.year})",
    }
    return daily_df.groupBy("rm_id").agg(
        *to_aliased_columns(fill_nulls_with_zero(agg_exprs))
    )


def compute_quantile_rates(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Compute a rate per material with history: a low quantile of delivery-day weight times delivery frequency.

    Uses the last 90 days if their quantile is positive, and otherwise falls back to all history.
    """
    rate_expr = (
        "CASE WHEN recent_daily_p20 > 0 THEN recent_daily_p20 * recent_frequency"
        " WHEN daily_p20 > 0 THEN daily_p20 * delivery_frequency ELSE 0 END"
    )
    activity_expr = f"if(recent_weight != 0, 1, {double(QUANTILE_RATE_IDLE)})"
    rate_cols = to_aliased_columns(
        daily_rate=rate_expr,
        caution=double(QUANTILE_RATE_CAUTION),
        activity=activity_expr,
    )
    return profile_delivery_days(receipts, cutoff).select("rm_id", *rate_cols)


def rate_forecast(horizon_days: str | int) -> str:
    """Build the SQL expression that forecasts a horizon from the rate columns; missing rates give 0."""
    return clip_at_zero(
        f"coalesce(daily_rate * {horizon_days} * caution * activity, 0)"
    )


def forecast_tasks(tasks: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one forecast per task from its material's rates."""
    return look_up(tasks, rates, ["rm_id"]).select(
        "id",
        "rm_id",
        *to_aliased_columns(
            horizon_days=HORIZON_DAYS, predicted_weight=rate_forecast(HORIZON_DAYS)
        ),
    )
