"""Test features against hand-computed values, pandas and brute-force implementations."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from supplycast.matrices import distribution
from supplycast.plans import exploration, rates, series, window_features
from supplycast.sources.tables import Inputs
from tests.compare import assert_same_rows
from tests.tables import receipt, write_tables


def window(sample_id: int, rm_id: int, anchor: date, horizon_days: int = 5) -> dict:
    dates = {
        "forecast_start_date": anchor + timedelta(1),
        "forecast_end_date": anchor + timedelta(horizon_days),
    }
    return {
        "sample_id": sample_id,
        "id": sample_id,
        "rm_id": rm_id,
        "anchor_date": anchor,
        "horizon_days": horizon_days,
        **dates,
    }


@pytest.fixture(scope="module")
def december(tmp_path_factory):
    receivals = [
        receipt(1, "2024-12-01 08:00:00", 100, supplier_id=1),
        receipt(1, "2024-12-01 15:00:00", 50, supplier_id=2),
        receipt(1, "2024-12-04 00:30:00 +02:00", 200, supplier_id=1),
        receipt(1, "2024-12-06 10:00:00", 50, supplier_id=1),
        receipt(2, "2024-12-04 09:00:00", 80, supplier_id=3),
        receipt(2, "2024-12-05 09:00:00", None, supplier_id=3),
        receipt(None, "2024-12-02 09:00:00", 10, supplier_id=1),
    ]
    january = [window(1, 1, date(2024, 12, 31), 31)]
    input_dir = tmp_path_factory.mktemp("december")
    return write_tables(
        input_dir,
        receivals=receivals,
        training_windows=january,
        prediction_mapping=january,
    )


def test_daily_series_matches_hand_computed_values(spark, december):
    pdf = (
        series.dense_daily_series(spark, december, date(2024, 12, 6))
        .toPandas()
        .sort_values("date")
        .fillna(-1)
    )
    material_1 = pdf[pdf.rm_id == 1]
    material_2 = pdf[pdf.rm_id == 2]
    assert list(material_1.net_weight) == [150, 0, 200, 0, 0, 50]
    assert list(material_1.cumulative_net_weight) == [150, 150, 350, 350, 350, 400]
    assert list(material_2.days_since_last_delivery) == [-1, -1, -1, 0, 1, 2]
    assert list(material_2.zero_streak_length) == [0, 1, 2, 0, 1, 2]

    smoothed = (
        series.exponential_smoothing(spark, december, date(2024, 12, 6))
        .where("rm_id = 1")
        .orderBy("date")
    )
    assert [row.ewm_mean_span7 for row in smoothed.collect()] == [
        150,
        112.5,
        134.375,
        100.78125,
        75.5859375,
        69.189453125,
    ]


def test_series_is_empty_before_first_receipt(spark, december):
    assert series.dense_daily_series(spark, december, date(2024, 11, 30)).count() == 0
    assert series.rolling_trend(spark, december, date(2024, 11, 30)).count() == 0


def test_rate_forecasts_and_supplier_concentration_match_hand_computed_values(
    spark, december
):
    assert rates.run_rate_forecast(
        spark, december
    ).first().predicted_weight == pytest.approx(400 / 90 * 31 * 0.65)
    assert rates.quantile_rate_forecast(
        spark, december
    ).first().predicted_weight == pytest.approx(90 * 3 / 90 * 31 * 0.8)
    assert tuple(window_features.supplier_concentration(spark, december).first())[
        2:
    ] == (2, 2, 0.78125, 0.875)


def test_moments_and_trend_are_numerically_stable_for_nearly_equal_weights(
    spark, tmp_path
):
    deltas = pd.Series([0.25, 0.5, 0.5, 1.0, 3.0, 0.75, 8.0])
    receivals = [
        receipt(1, f"2024-03-0{1 + n // 2} 0{n}:00:00", 1e9 + delta)
        for n, delta in deltas.items()
    ]
    input_dir = write_tables(
        tmp_path, receivals=receivals, training_windows=[window(1, 1, date(2024, 3, 5))]
    )
    moments = window_features.history_shape(spark, input_dir).first()
    assert (moments.hist_std, moments.hist_skew, moments.hist_kurt) == pytest.approx(
        (deltas.std(), deltas.skew(), deltas.kurt())
    )
    trailing = window_features.trailing_distribution(spark, input_dir).first()
    assert (trailing.roll_std[0], trailing.roll_trend[0]) == pytest.approx(
        (deltas.std(), np.polyfit(deltas.index, deltas, 1)[0])
    )


def test_ewma_matches_pandas_over_thousands_of_delivery_days(spark, tmp_path):
    days = [date(2015, 1, 1) + timedelta(n) for n in range(3_000)]
    weights = pd.Series(np.random.default_rng(0).uniform(0, 50_000, len(days)))
    indices = [0, 510, 511, 512, 513, 1023, 1024, 1030, 2999]
    receivals = [receipt(1, str(day), weight) for day, weight in zip(days, weights)]
    input_dir = write_tables(
        tmp_path,
        receivals=receivals,
        training_windows=[window(n, 1, days[n]) for n in indices],
    )
    result = (
        window_features.delivery_day_smoothing(spark, input_dir)
        .toPandas()
        .sort_values("sample_id")
    )
    for span in (7, 90):
        np.testing.assert_allclose(
            result[f"weight_ewm_{span}"],
            weights.ewm(span=span, adjust=False).mean()[indices],
            rtol=1e-12,
        )


@pytest.mark.parametrize(
    "job",
    [
        window_features.history_stats,
        window_features.trailing_distribution,
        window_features.trailing_day_stats,
    ],
    ids=lambda job: job.__name__,
)
def test_future_receipts_do_not_leak_into_features(spark, awkward_dir, tmp_path, job):
    receivals = pq.read_table(f"{awkward_dir}/receivals.parquet").to_pylist()
    windows = [window(rm_id, rm_id, date(2024, 6, 30)) for rm_id in (1, 2, 3, 107)]
    future_receipts = [
        receipt(rm_id, "2024-07-01 00:00:01", 1e12) for rm_id in (1, 2, 3, 107)
    ]
    before_dir = write_tables(
        tmp_path / "before", receivals=receivals, training_windows=windows
    )
    after_dir = write_tables(
        tmp_path / "after",
        receivals=receivals + future_receipts,
        training_windows=windows,
    )
    assert_same_rows(job(spark, after_dir), job(spark, before_dir))


def brute_force_features(row, history: pd.DataFrame, orders: pd.DataFrame) -> dict:
    end = row.at + timedelta(row.forecast_horizon_days)
    weights = history.net_weight
    n = len(history)
    due_quantities = orders.quantity[
        (orders.rm_id == row.rm_id) & orders.delivery_date.between(row.at, end, "right")
    ]
    span_days = (history.t.max() - history.t.min()).days
    lagged_history = history[history.t <= row.at - timedelta(7)]
    features = {
        "has_history": 1,
        "total_deliveries": n,
        "month": end.month,
        "quarter": (end.month + 2) // 3,
        "day_of_year": end.timetuple().tm_yday,
        "month_sin": np.sin(np.pi * end.month / 6),
        "month_cos": np.cos(np.pi * end.month / 6),
        **{
            f"hist_p{percentile}": weights.quantile(percentile / 100)
            for percentile in (5, 10, 15, 20)
        },
        "hist_mean": weights.mean(),
        "hist_std": weights.std(),
        "hist_cv": weights.std() / (weights.mean() + 1),
        "delivery_frequency": n / max(span_days, 1) if n > 1 else 0,
        "avg_days_between": span_days / (n - 1) if n > 1 else 999,
        "days_since_last": (row.at - history.t.max()).days,
        "lag_7d_weight": lagged_history.kg.iloc[-1] if len(lagged_history) else 0,
        "future_orders_count": len(due_quantities),
        "future_orders_qty": due_quantities.sum(),
        "future_orders_discounted": 0.7 * due_quantities.sum(),
    }
    for days in (30, 60, 90):
        recent = weights[history.t >= row.at - timedelta(days)]
        stats = {
            "p10": recent.quantile(0.1),
            "count": len(recent),
            "daily_rate": recent.sum() / days,
        }
        features |= {
            f"roll_{name}_{days}d": value
            for name, value in (stats | {"std": recent.std()}).items()
        }
    return pd.Series(features).fillna(0).to_dict()


def test_sample_history_includes_preceding_receipts_with_same_timestamp(
    spark, tmp_path
):
    tied_receipts = [
        receipt(1, "2024-03-01 08:00:00", float(i), receival_item_no=i)
        for i in range(20)
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, receivals=tied_receipts, purchase_orders=[], prediction_mapping=[]
        ),
    )
    rows = distribution.build_event_matrix(
        inputs, distribution.LOW_QUANTILE_FEATURES, n_samples=200
    ).collect()
    # Receipts 10 to 18 are the anchors. Anchor p is preceded by p receipts with weights 0 to p - 1.
    actual = {
        (row.roll_count_30d, row.hist_mean, row.days_since_last, row.target)
        for row in rows
    }
    assert actual == {(p, (p - 1) / 2, 0, 0) for p in range(10, 19)}


def test_approx_percentile_rank_error_is_within_one_percent(spark, tmp_path):
    weights = np.random.default_rng(0).lognormal(8, 1, 60_000)
    receivals = [receipt(1, "2024-01-01", weight) for weight in weights] + [
        receipt(2, "2024-01-01", None),
        receipt(1, "N/A", -1),
    ]
    [row] = exploration.approx_weight_quantiles(
        spark, write_tables(tmp_path, receivals=receivals)
    ).collect()
    assert (row.n_weights, row.min_weight, row.max_weight) == (
        len(weights),
        weights.min(),
        weights.max(),
    )
    for percentile in (5, 10, 15, 20, 25, 30, 50, 75, 90):
        assert (weights <= row[f"p{percentile}"]).mean() == pytest.approx(
            percentile / 100, abs=0.01
        )


def test_approx_distinct_partner_counts_are_accurate_and_ignore_duplicates_and_row_order(
    spark, tmp_path
):
    receivals = [
        receipt(1, None, None, purchase_order_id=n, supplier_id=n % 7)
        for n in range(80_000)
    ] + [receipt(2, None, None)]
    trips = [
        {"rm_id": 3, "transporter_name": name} for name in ("", "a", "A", "a ", None)
    ]
    original_dir = write_tables(
        tmp_path / "once", receivals=receivals, transportation=trips
    )
    duplicated_dir = write_tables(
        tmp_path / "twice", receivals=receivals[::-1] * 2, transportation=trips * 2
    )
    estimates, dup_estimates = (
        {
            row.rm_id: row[3:]
            for row in exploration.approx_partner_diversity(spark, input_dir).collect()
        }
        for input_dir in (original_dir, duplicated_dir)
    )
    assert (
        estimates
        == dup_estimates
        == {
            1: (7, pytest.approx(80_000, rel=0.05), 0, 0),
            2: (0, 0, 0, 0),
            3: (0, 0, 4, 0),
        }
    )


def test_history_summary_accepts_timestamp_cutoff(spark, december):
    summary = exploration.material_history_summary(
        spark, december, datetime(2024, 12, 1, 8)
    )
    assert [(row.rm_id, row.total_historical_weight) for row in summary.collect()] == [
        (1, 100)
    ]
