"""Delivery momentum features per material, and an anomaly score for its latest delivery day.

Anchors are midnight timestamps, each representing the whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplycast.functions.columns import (
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.times import DAY
from supplycast.operators.point_in_time import (
    UP_TO,
    aggregate_around,
    days_between,
    last_days,
    over,
)

TOTAL_LAGS = (1, 3, 7, 14, 21, 30, 60, 90)

# (short, long) lookback windows in days. Momentum is the ratio of short-window to long-window weight.
MOMENTUM_DAYS = ((7, 30), (14, 60), (30, 90))

# Length in days of the trailing baseline window that each delivery day is compared with.
SHOCK_DAYS = 90

# A coefficient of variation below this threshold is treated as floating-point noise.
_MIN_VARIATION = "1e-9"


def _with_shocks(days: DataFrame) -> DataFrame:
    """Add ``shock``, the z-score of each delivery day's weight relative to the preceding delivery days."""
    window = f"OVER (PARTITION BY rm_id ORDER BY tick RANGE BETWEEN {SHOCK_DAYS * DAY}L PRECEDING AND 1 PRECEDING)"
    baseline = with_columns(
        days,
        mean=f"avg(daily_weight) {window}",
        std=f"stddev_samp(daily_weight) {window}",
    )
    return with_columns(
        baseline,
        shock=f"if(std > {_MIN_VARIATION} * abs(mean), (daily_weight - mean) / std, 0)",
    )


def momentum(days: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute lagged cumulative weights, momentum ratios and the latest shock for each anchor.

    Undefined values are 0: when there is no history, the long window has no weight, or the delivery
    days before the latest one number fewer than two or have zero variance.
    """
    weight_sum = "sum(daily_weight)"
    lagged_totals = {
        f"total_lag_{lag}d": (days_between(None, -lag), weight_sum)
        for lag in TOTAL_LAGS
    }
    rolling_totals = {
        f"weight_{length}d": (last_days(length), weight_sum)
        for pair in MOMENTUM_DAYS
        for length in pair
    }
    cells = _with_shocks(days).select("rm_id", "tick", "daily_weight", "shock")
    stats = aggregate_around(
        anchors,
        cells,
        lagged_totals | rolling_totals | over(UP_TO, latest_shock="last(shock, true)"),
    )
    ratios = {
        f"momentum_{short}d_{long}d": f"if(weight_{long}d > 0, weight_{short}d / weight_{long}d, 0)"
        for short, long in MOMENTUM_DAYS
    }
    features = (
        fill_nulls_with_zero(list(lagged_totals))
        | fill_nulls_with_zero(ratios)
        | fill_nulls_with_zero(["latest_shock"])
    )
    return stats.select(*anchors.columns, *to_aliased_columns(features))
