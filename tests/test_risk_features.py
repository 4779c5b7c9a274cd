"""Tests for holidays, momentum, winsorising and shortfall risk, using hand-calculated cases."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from dateutil.easter import easter

from supplycast.errors import SettingError
from supplycast.features.momentum import momentum
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.holidays import (
    NORWAY_HOLIDAYS,
    HolidayCalendar,
    easter_sunday,
)
from supplycast.functions.times import date_to_tick, datetime_to_tick
from supplycast.models.shortfall import with_shortfall_risk
from supplycast.operators.winsorising import fit_limits, clip_to_limits


def make_january_deliveries(spark, weights_by_day: dict[int, float]):
    rows = [(1, date(2024, 1, day), weight) for day, weight in weights_by_day.items()]
    daily_df = spark.createDataFrame(rows, "rm_id long, date date, daily_weight double")
    return with_columns(daily_df, tick=date_to_tick("date"))


def test_easter_sunday_matches_dateutil_for_gregorian_years(spark):
    actual = (
        spark.range(1583, 4100).selectExpr("id", easter_sunday("int(id)")).collect()
    )
    assert dict(actual) == {year: easter(year) for year in range(1583, 4100)}


def test_holiday_features_handle_overlaps_weekends_and_year_boundaries(spark):
    # In 2012, Ascension fell on 17 May. In 2021, both days of Christmas and the next New Year fell on weekends.
    expected = {
        (date(2012, 5, 14), date(2012, 5, 20)): (13, 3, 1, 1, 4),
        (date(2021, 12, 20), date(2022, 1, 3)): (210, 5, 0, 3, 11),
        (date(2024, 3, 28), date(2024, 4, 1)): (0, 0, 1, 4, 0),
        (date(2024, 12, 30), date(2024, 12, 1)): (4, 2, 1, 0, 0),
    }
    ranges = spark.createDataFrame(list(expected), "a date, b date")
    rows = ranges.select(
        "a",
        "b",
        *to_aliased_columns(
            NORWAY_HOLIDAYS.around("a") | NORWAY_HOLIDAYS.within("a", "b")
        ),
    ).collect()
    assert {row[:2]: row[2:] for row in rows} == expected
    new_year_only = ranges.select(
        *to_aliased_columns(HolidayCalendar(((1, 1),)).within("a", "b"))
    )
    assert new_year_only.collect() == [(0, 5), (1, 11), (0, 3), (0, 0)]


def test_momentum_and_shock_ignore_data_after_anchor(spark):
    daily_df = make_january_deliveries(
        spark, {1: 10.0, 2: 20.0, 3: 30.0, 20: 60.0, 21: 1e6}
    )
    anchors = [
        (rm_id, datetime_to_tick(date(2024, 1, day)))
        for rm_id, day in ((1, 2), (1, 20), (2, 20))
    ]
    early, late, unknown = sorted(
        momentum(
            daily_df, spark.createDataFrame(anchors, "rm_id long, anchor long")
        ).collect()
    )
    assert (
        early.total_lag_1d,
        early.total_lag_3d,
        early.momentum_7d_30d,
        early.latest_shock,
    ) == (10, 0, 1, 0)
    assert (late.total_lag_1d, late.total_lag_21d, late.momentum_14d_60d) == (
        60,
        0,
        0.5,
    )
    assert late.latest_shock == pytest.approx(4) and set(unknown[2:]) == {0}


def test_shortfall_risk_uses_only_windows_within_history_and_lookback(spark):
    daily_df = make_january_deliveries(spark, {1: 10.0, 3: 4.0, 4: 6.0, 6: 99.0})
    forecast_rows = [(1, 2, 8.0), (1, 5, 20.0), (1, 6, 1.0), (2, 1, 1.0)]
    forecasts = spark.createDataFrame(
        forecast_rows, "rm_id long, horizon_days long, predicted_weight double"
    )

    def compute_risks(lookback_days: int) -> list[tuple]:
        rows = with_shortfall_risk(
            forecasts, daily_df, date(2024, 1, 5), lookback_days
        ).collect()
        return [row[3:] for row in sorted(rows)]

    # The two-day rolling totals are 10, 4, 10 and 6.
    assert compute_risks(30) == [
        (4, 0.5, 1.5),
        (1, 0, 0),
        (0, None, None),
        (0, None, None),
    ]
    assert compute_risks(3)[:2] == [(2, 0.5, 1), (0, None, None)]


def test_winsorising_uses_exact_quantiles_of_finite_values_and_preserves_missing_values(
    spark,
):
    values = np.random.default_rng(0).lognormal(size=300).round(1)
    non_finite = [None, float("nan"), float("inf"), -float("inf")]
    df = spark.createDataFrame(
        [(x, None) for x in [*values.tolist(), *non_finite]], "x double, never double"
    )
    limits = fit_limits(df, ["never", "x"], 0.1, 0.95)
    low, high = np.quantile(values, [0.1, 0.95])
    assert list(limits) == ["x"] and limits["x"] == pytest.approx((low, high))
    clipped = [row.x for row in clip_to_limits(df, limits).collect()]
    assert clipped == pytest.approx([*values.clip(low, high), None, None, high, low])
    with pytest.raises(SettingError, match="must rise"):
        fit_limits(df, ["x"], 0.9, 0.1)
