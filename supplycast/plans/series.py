"""Jobs that build a dense daily time series per material and compute its rolling statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF
from supplycast.features import sliding
from supplycast.features.series import (
    dense_series,
    series_at,
    series_statistics,
    smoothed_series,
)
from supplycast.functions.columns import array_of, with_columns
from supplycast.functions.times import datetime_to_tick
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

QUARTER_ENDS = (date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30), CUTOFF)


def _load_delivery_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        aggregate_daily_receipts(Inputs(spark, input_dir).receipts).select(
            "rm_id", "date", "daily_weight"
        )
    )


def dense_daily_series(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each material's weight, cumulative weight and days since last delivery for every date."""
    return dense_series(_load_delivery_days(spark, input_dir), cutoff)


def series_snapshots(
    spark: SparkSession, input_dir: str, anchor_dates: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Return all time series features per material as of each anchor date, filling missing values with 0."""
    daily_receipts = _load_delivery_days(spark, input_dir)
    anchor_ticks = array_of(
        f"{datetime_to_tick(anchor_date)}L" for anchor_date in anchor_dates
    )
    anchors = with_columns(
        daily_receipts.select("rm_id").distinct(), anchor=f"explode({anchor_ticks})"
    )
    return series_at(daily_receipts, anchors, max(anchor_dates)).fillna(0)


def rolling_moments(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the rolling sum, mean, standard deviation, delivery frequency, skewness and kurtosis per series."""
    return series_statistics(
        _load_delivery_days(spark, input_dir), [sliding.moments], cutoff
    )


def rolling_quantiles(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the exact rolling lower quantiles and median of each daily series."""
    return series_statistics(
        _load_delivery_days(spark, input_dir), [sliding.quantiles], cutoff
    )


def exponential_smoothing(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the exponentially weighted mean and standard deviation of each daily series."""
    return smoothed_series(_load_delivery_days(spark, input_dir), cutoff)


def rolling_trend(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the rolling least-squares slope and trend acceleration of each daily series."""
    return series_statistics(
        _load_delivery_days(spark, input_dir), [sliding.trend], cutoff
    )
