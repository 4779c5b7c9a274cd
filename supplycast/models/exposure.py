"""Exposure scores that flag forecasts for planner review: volatile or sparse deliveries, or high order pressure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.numbers import is_finite
from supplycast.functions.times import date_literal, floor_to_day
from supplycast.operators.labels import with_range_totals
from supplycast.operators.partitioning import look_up
from supplycast.operators.ranking import with_position
from supplycast.sources.storage import materialize

LOOKBACK_DAYS = 365


def _compute_delivery_stats(
    daily_df: DataFrame, cutoff: date, lookback_days: int
) -> DataFrame:
    """Compute daily statistics per material with recent deliveries. Empty days count without being generated."""
    age = f"datediff({date_literal(cutoff)}, date)"
    recent_df = daily_df.filter(
        f"{age} BETWEEN 0 AND {lookback_days - 1} AND daily_weight > 0 AND {is_finite('daily_weight')}"
    )
    return recent_df.groupBy("rm_id").agg(
        *to_aliased_columns(
            _rate=f"sum(daily_weight) / {lookback_days}",
            volatility="stddev_pop(daily_weight) / (stddev_pop(daily_weight) + avg(daily_weight))",
            sparsity=f"1 - count(*) / {lookback_days}",
        )
    )


def with_exposure(
    tasks: DataFrame,
    daily_df: DataFrame,
    orders: DataFrame,
    cutoff: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Score and rank tasks on three risk metrics from 0 to 1, using the ``lookback_days`` ending on the cutoff day.

    ``volatility`` is cv / (1 + cv) of the weights on delivery days, and ``sparsity`` is the fraction of days with
    no delivery. Both are 1 for a material with no deliveries. ``order_gap`` is the ``ordered_quantity`` due in the
    task's date range minus the ``usual_supply`` for the same number of days, and ``order_pressure`` is the fraction
    of the ordered quantity that the usual supply would not cover. ``exposure`` is the mean of the three metrics.
    ``exposure_rank`` starts at 1 for the highest exposure; ties at six decimal places are broken by ``id``.

    Orders need ``rm_id``, ``quantity`` and the tick ``due``. Only positive, finite weights and quantities count.
    """
    if lookback_days < 1:
        raise SettingError(f"lookback_days must be at least 1, not {lookback_days}.")
    valid_orders = orders.filter(f"quantity > 0 AND {is_finite('quantity')}")
    daily_orders = valid_orders.groupBy(
        "rm_id", *to_aliased_columns(tick=floor_to_day("due"))
    ).agg(*to_aliased_columns(quantity="sum(quantity)"))
    tasks_with_orders = with_range_totals(
        tasks, daily_orders, ordered_quantity="quantity"
    )
    joined_df = look_up(
        tasks_with_orders,
        _compute_delivery_stats(daily_df, cutoff, lookback_days),
        ["rm_id"],
    )
    scored_df = with_columns(
        joined_df.fillna({"_rate": 0.0, "volatility": 1.0, "sparsity": 1.0}),
        usual_supply="_rate * greatest(horizon_days, 0)",
        order_gap="ordered_quantity - usual_supply",
        order_pressure="if(order_gap > 0, order_gap / ordered_quantity, 0D)",
        exposure="(volatility + sparsity + order_pressure) / 3",
        _safety="-round(exposure, 6)",
    )
    ranked_df = with_position(materialize(scored_df), ["_safety", "id"])
    return with_columns(ranked_df, exposure_rank="position + 1").drop(
        "_rate", "_safety", "position", "group_size"
    )
