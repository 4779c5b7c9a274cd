"""Individual point-in-time feature groups, computed as of each training window's anchor or start date."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplycast.features.delivery_days import (
    delivery_days_with_orders,
    smoothed_days,
    trailing_days,
)
from supplycast.features.distribution import (
    TRAILING_FAMILIES,
    with_arrival_position,
    lagged_weights,
    trailing_weights,
    weight_shape,
)
from supplycast.features.fulfilment import material_orders
from supplycast.features.history import (
    WeightHistory,
    aggregate_receipts_by_cell,
    recent_activity,
    weight_stats,
)
from supplycast.features.momentum import momentum
from supplycast.features.order_book import (
    aggregate_daily_catalog_orders,
    due_buckets_as_placed,
    past_orders,
    placed_orders,
    with_orders_in_range,
)
from supplycast.features.partners import recent_lead_times, supplier_mix
from supplycast.functions.calendar import HORIZON_COLUMNS, calendar_columns
from supplycast.functions.columns import (
    to_aliased_columns,
    pack_column_families,
    with_columns,
)
from supplycast.functions.holidays import NORWAY_HOLIDAYS
from supplycast.functions.times import date_to_tick
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.point_in_time import distinct_anchors, join_anchor_features
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

_START = "forecast_start_date"
_ANCHOR = "anchor_date"


def _compute_window_features(
    windows: DataFrame, day: str, block: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the ``block`` features once per material and ``day``, then join them to each window's IDs."""
    anchored_df = with_columns(windows, anchor=date_to_tick(day)).drop(
        _ANCHOR, _START, "forecast_end_date", "horizon_days"
    )
    joined_df = join_anchor_features(
        anchored_df, block(distinct_anchors(anchored_df))
    ).drop("anchor")
    return joined_df.select(
        "sample_id", *(name for name in joined_df.columns if name != "sample_id")
    )


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute calendar, seasonality and horizon features for each training window."""
    windows = Inputs(spark, input_dir).windows
    return windows.select(
        "sample_id",
        _ANCHOR,
        *to_aliased_columns(calendar_columns(_ANCHOR)),
        "horizon_days",
        *to_aliased_columns(HORIZON_COLUMNS),
    )


def holiday_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each window's holiday and working-day counts, and its start date's proximity to Norwegian holidays."""
    feature_exprs = NORWAY_HOLIDAYS.around(_START) | NORWAY_HOLIDAYS.within(
        _START, "forecast_end_date"
    )
    return Inputs(spark, input_dir).windows.select(
        "sample_id", *to_aliased_columns(feature_exprs)
    )


def history_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weight statistics, recency and frequency over all receipts before each window's start."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows, _START, partial(weight_stats, WeightHistory(inputs.receipts))
    )


def trailing_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trailing receipt counts, weights and period-over-period change before each window's start."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows,
        _START,
        partial(
            recent_activity, materialize(aggregate_receipts_by_cell(inputs.receipts))
        ),
    )


def known_open_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders already placed but not yet due at each window's start."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows, _START, partial(placed_orders, inputs.orders, inputs.receivals)
    )


def history_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact percentiles, skewness, kurtosis and frequency over all receipts up to each window's start."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows, _START, partial(weight_shape, WeightHistory(inputs.receipts))
    )


def trailing_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the distribution and trend of receipt weights over seven lookback periods from each window's start."""
    inputs = Inputs(spark, input_dir)
    history = WeightHistory(with_arrival_position(inputs.receipts))
    return pack_column_families(
        _compute_window_features(
            inputs.windows, _START, partial(trailing_weights, history)
        ),
        TRAILING_FAMILIES,
    )


def asof_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest receipt weight as of six lags before each window's start."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows, _START, partial(lagged_weights, inputs.receipts)
    )


def trailing_day_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute statistics of delivery-day totals over eight lookback periods ending on each window's anchor."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows,
        _ANCHOR,
        partial(trailing_days, delivery_days_with_orders(inputs.receipts)),
    )


def delivery_momentum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute lagged running totals, short-to-long-term ratios and the latest delivery day's z-score at each anchor."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows,
        _ANCHOR,
        partial(momentum, materialize(aggregate_daily_receipts(inputs.receipts))),
    )


def delivery_day_smoothing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exponentially weighted means of delivery-day totals and delivery recency as of each window's anchor."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows,
        _ANCHOR,
        partial(smoothed_days, aggregate_daily_receipts(inputs.receipts)),
    )


def _compute_order_features(inputs: Inputs, as_placed: bool) -> DataFrame:
    daily_orders, daily_receipts = run_concurrently(
        inputs.spark,
        lambda: aggregate_daily_catalog_orders(
            inputs.orders, inputs.materials, as_placed
        ),
        lambda: materialize(aggregate_daily_receipts(inputs.receipts)),
    )
    windows = materialize(with_orders_in_range(inputs.windows, daily_orders))
    return _compute_window_features(
        windows, _ANCHOR, partial(past_orders, daily_orders, daily_receipts)
    )


def horizon_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders due within and before each window, and compute the recent received-to-ordered weight ratio."""
    return _compute_order_features(Inputs(spark, input_dir), as_placed=False)


def placed_horizon_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute point-in-time order features using only orders placed by each window's anchor."""
    return _compute_order_features(Inputs(spark, input_dir), as_placed=True)


def placed_due_buckets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the point-in-time quantity on order at each window's anchor, bucketed by time until due."""
    inputs = Inputs(spark, input_dir)
    orders = materialize(material_orders(inputs.orders, inputs.receipts))
    return _compute_window_features(
        inputs.windows, _ANCHOR, partial(due_buckets_as_placed, orders)
    )


def supplier_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the material's supplier counts and concentration as of each window's anchor."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows, _ANCHOR, partial(supplier_mix, inputs.receipts)
    )


def transport_lead_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute transport lead times for batches received in the 90 days ending on each window's anchor."""
    inputs = Inputs(spark, input_dir)
    return _compute_window_features(
        inputs.windows,
        _ANCHOR,
        partial(recent_lead_times, inputs.receipts, inputs.transportation),
    )
