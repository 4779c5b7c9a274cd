"""Small cases with hand-calculated expected results, derived independently of the jobs' SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from supplycast.errors import ForecastError
from supplycast.features.order_book import aggregate_orders_within_horizon
from supplycast.functions.numbers import clip_at_zero
from supplycast.functions.times import DAY, datetime_to_tick
from supplycast.models.evaluation import validate_forecasts
from supplycast.plans import (
    blends,
    exploration,
    orders,
    samples,
    series,
    window_features,
)
from supplycast.sources.tables import Inputs
from tests.tables import receipt, write_tables

MATERIAL_ROWS = [{"rm_id": 1, "product_id": 7}]


def at(timestamp: str | None) -> str | None:
    return timestamp and f"{timestamp} 00:00:00"[:19] + " +00:00"


def item(order_id: int) -> dict:
    return {"purchase_order_id": order_id, "purchase_order_item_no": 1, "product_id": 7}


def order(
    order_id: int,
    quantity: float | None,
    due: str,
    created: str | None = None,
    modified: str | None = None,
) -> dict:
    timestamps = {
        "delivery_date": at(due),
        "created_date_time": at(created),
        "modified_date_time": at(modified),
    }
    return item(order_id) | timestamps | {"quantity": quantity}


def window(sample_id: int, anchor: date, horizon_days: int) -> dict:
    dates = {
        "forecast_start_date": anchor + timedelta(1),
        "forecast_end_date": anchor + timedelta(horizon_days),
    }
    return dates | {
        "sample_id": sample_id,
        "rm_id": 1,
        "anchor_date": anchor,
        "horizon_days": horizon_days,
    }


def tasks(*rm_ids: int) -> list[dict]:
    dates = {
        "forecast_start_date": date(2025, 1, 1),
        "forecast_end_date": date(2025, 1, 9),
    }
    return [dates | {"id": rm_id, "rm_id": rm_id} for rm_id in rm_ids]


def test_order_due_bucket_boundaries(spark, tmp_path):
    offset_seconds = [
        86_399,
        86_400,
        8 * 86_400 - 1,
        8 * 86_400,
        366 * 86_400 - 1,
        366 * 86_400,
    ]
    order_rows = [
        order(n, 2.0**n, str(datetime(2024, 12, 31) + timedelta(seconds=s)))
        for n, s in enumerate(offset_seconds)
    ]
    data_dir = write_tables(
        tmp_path,
        purchase_orders=order_rows,
        receivals=[receipt(1, "2024-01-01", 1.0, product_id=7)],
    )
    row = orders.order_due_buckets(spark, data_dir).first()
    assert (
        row.po_weight_1_7,
        row.po_weight_8_14,
        row.po_weight_181_365,
        row.po_weight_future_total,
    ) == (6, 8, 16, 63)


def test_order_fulfillment_ratios_and_lead_times(spark, tmp_path):
    order_rows = [
        order(1, 100.0, "2024-02-11", "2024-02-01"),
        order(2, 50.0, "2024-03-01", "2024-03-01 01:00:00"),
        order(3, 0.0, "2024-03-04", "2024-03-01"),
    ]
    receipts = [
        receipt(1, "2024-03-09", weight, **item(n))
        for n, weight in [(1, 30.0), (1, 20.0), (2, 75.0), (3, 9.0)]
    ]
    row = orders.order_reliability(
        spark, write_tables(tmp_path, purchase_orders=order_rows, receivals=receipts)
    ).first()
    # Fulfillment ratios are 0.5 and 1.5; lead times are 10, -1 and 3 days.
    assert row[1:] == pytest.approx((1, 1, math.sqrt(0.5), 4, math.sqrt(31)))


def test_horizon_orders_include_only_orders_placed_by_anchor_date(spark, tmp_path):
    order_rows = [
        order(1, 10.0, "2024-06-05", "2024-05-31 23:59:59"),
        order(2, 20.0, "2024-06-05", "2024-06-01"),
        order(3, None, "2024-06-10 23:00:00", "2024-01-01"),
        order(4, 40.0, "2024-05-20", "2024-05-25"),
        order(5, 80.0, "2024-05-20", "2024-06-02"),
        order(6, 160.0, "2024-05-20"),
    ]
    data_dir = write_tables(
        tmp_path,
        purchase_orders=order_rows,
        materials=MATERIAL_ROWS,
        receivals=[receipt(1, "2024-05-31", 30.0)],
    )
    write_tables(tmp_path, training_windows=[window(1, date(2024, 5, 31), 10)])
    assert window_features.placed_horizon_orders(spark, data_dir).collect() == [
        (1, 1, 2, 10, 10, 1, 40, 0.75)
    ]


def test_due_buckets_include_orders_from_creation_date_onward(spark, tmp_path):
    order_rows = [
        order(1, 1.0, "2024-06-05", "2024-05-31 23:59:59"),
        order(2, 2.0, "2024-06-05", "2024-06-01"),
        order(3, 4.0, "2024-06-05"),
        order(4, 8.0, "2026-01-01", "2024-01-01"),
        order(5, 16.0, "2024-06-01", "2024-01-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        purchase_orders=order_rows,
        receivals=[receipt(1, "2024-01-01", 1.0, product_id=7)],
    )
    write_tables(
        tmp_path,
        training_windows=[
            window(1, date(2024, 5, 31), 10),
            window(2, date(2024, 6, 1), 10),
        ],
    )
    result_df = window_features.placed_due_buckets(spark, data_dir).orderBy("sample_id")
    assert result_df.select("po_weight_1_7", "po_weight_future_total").collect() == [
        (17, 25),
        (3, 11),
    ]


@pytest.mark.parametrize(("as_placed", "expected"), [(False, 127), (True, 7)])
def test_as_placed_limits_noon_anchor_to_orders_created_on_prior_days(
    spark, tmp_path, as_placed, expected
):
    due_times = ["2024-06-01 13:00:00", "2024-06-03", "2024-06-05 12:00:00"]
    order_times = [
        (due, created)
        for created in ("2024-05-31 23:59:59", "2024-06-01")
        for due in due_times
    ] + [(due_times[1], None)]
    order_rows = [order(n, 2.0**n, *pair) for n, pair in enumerate(order_times)]
    inputs = Inputs(
        spark,
        write_tables(tmp_path, purchase_orders=order_rows, materials=MATERIAL_ROWS),
    )
    noon_tick = datetime_to_tick(date(2024, 6, 1)) + DAY // 2
    horizons_df = spark.createDataFrame(
        [(1, noon_tick, noon_tick + 4 * DAY)],
        "rm_id long, anchor long, horizon_end long",
    )
    result_df = aggregate_orders_within_horizon(
        inputs.orders, inputs.materials, horizons_df, as_placed
    )
    assert result_df.first().future_orders_qty == expected


def test_arrival_totals_group_same_instant_across_utc_offsets(spark, tmp_path):
    timestamps = [
        "2024-03-01 10:00:00",
        "2024-03-01 12:00:00 +02:00",
        "2024-03-01 10:00:01",
    ]
    receipts = [
        receipt(1, timestamp, weight, **item(1))
        for timestamp, weight in zip(timestamps, [1.0, 2.0, None])
    ]
    result_df = exploration.arrival_totals(
        spark, write_tables(tmp_path, receivals=receipts)
    ).orderBy("date_arrival")
    assert result_df.select("weight", "n_receipts", "n_orders").collect() == [
        (3, 2, 1),
        (0, 1, 1),
    ]


def test_punctuality_deduplicates_order_items_keeping_latest_version(spark, tmp_path):
    order_rows = [
        order(1, 999.0, "2024-01-01"),
        *[order(1, 100.0, "2024-03-08", "2024-03-01", "2024-03-02")] * 2,
    ]
    order_rows += [
        order(2, 60.0, "2024-03-08", "2024-03-01 00:00:01"),
        order(3, 5.0, "2025-01-01"),
    ]
    deliveries = [
        (1, "2024-03-08 23:59:59", 40.0),
        (1, "2024-03-09", 50.0),
        (2, "2024-03-01", None),
        (3, "2024-03-01", 5.0),
    ]
    receipts = [
        receipt(1, timestamp, weight, supplier_id=4, **item(n))
        for n, timestamp, weight in deliveries
    ]
    result_df = orders.supplier_punctuality(
        spark, write_tables(tmp_path, purchase_orders=order_rows, receivals=receipts)
    )
    assert result_df.collect() == [(4, 1, 2, 160, 90, 40, 0.25, 0.5)]


@pytest.mark.parametrize("quantities", [[math.inf], [9e25, 9e25]])
def test_open_order_quantity_overflow_raises(spark, tmp_path, quantities):
    order_rows = [
        order(1, quantity, "2024-07-01", "2024-01-01") for quantity in quantities
    ]
    data_dir = write_tables(
        tmp_path,
        purchase_orders=order_rows,
        receivals=[receipt(1, "2024-01-01", 1.0, product_id=7)],
    )
    write_tables(tmp_path, training_windows=[window(1, date(2024, 5, 31), 10)])
    with pytest.raises(Exception, match="1e26 or more"):
        window_features.known_open_orders(spark, data_dir).collect()


def test_large_prior_weights_do_not_affect_label_precision(spark, tmp_path):
    weights = [math.inf, 1e30, 9e14, 0.125, 0.001]
    receipts = [
        receipt(1, f"2024-01-0{day}", weight) for day, weight in enumerate(weights, 2)
    ]
    windows = [
        window(0, date(2024, 1, 1), 1),
        window(1, date(2024, 1, 4), 5),
        window(2, date(2024, 1, 6), 5),
    ]
    labels_df = samples.window_labels(
        spark, write_tables(tmp_path, receivals=receipts, training_windows=windows)
    )
    assert dict(labels_df.select("sample_id", "target").collect()) == {
        0: math.inf,
        1: 0.126,
        2: 0,
    }


def test_empty_holdout_leaves_forecasts_uncalibrated(spark, tmp_path, caplog):
    submissions = [
        {"submission": name, "id": 1, "predicted_weight": 8.0}
        for name in ("model_a", "model_b")
    ]
    data_dir = write_tables(
        tmp_path, receivals=[], holdout_forecasts=[], prediction_mapping=tasks(1)
    )
    write_tables(tmp_path, submissions=submissions)
    assert blends.conformal_calibration(spark, data_dir).collect() == [(1, 0, 0, 8, 8)]
    assert "no held-out forecasts" in caplog.text


def test_clip_at_zero_does_not_mask_null_forecast(spark):
    forecasts_df = spark.range(1).selectExpr(
        "id", f"{clip_at_zero('double(NULL)')} AS predicted_weight"
    )
    with pytest.raises(ForecastError, match="not finite"):
        validate_forecasts(forecasts_df, spark.range(1))


def test_adaptive_shrink_factors_and_volatility_tercile_ties(spark, tmp_path):
    deliveries = [
        (1, "2024-01-01", 10.0),
        (1, "2024-04-09", 30.0),
        (2, "2024-01-01", 5.0),
    ]
    deliveries += [
        (rm_id, day, 5.0) for rm_id in (3, 4) for day in ("2024-01-01", "2024-01-02")
    ]
    data_dir = write_tables(
        tmp_path, receivals=[receipt(*delivery) for delivery in deliveries]
    )
    write_tables(tmp_path, prediction_mapping=tasks(1, 2, 3, 4, 5))
    factors = dict(
        blends.adaptive_shrink_factors(spark, data_dir)
        .select("rm_id", "shrink_factor")
        .collect()
    )
    # Material 1 has a coefficient of variation of sqrt(0.5) and two receipts in 100 days.
    volatile_factor = 0.95 * (1 - 0.1 * 0.35 * math.sqrt(0.5) + 0.05 * 0.2)
    assert factors == pytest.approx(
        {1: volatile_factor, 2: 0.76, 3: 0.98, 4: 0.98, 5: 0.9}
    )
    # Two materials tie at the first boundary, so the middle tercile is empty. Volatility is undefined for one receipt.
    terciles = {
        row.rm_id: row.volatility_group
        for row in blends.material_segments(spark, data_dir).collect()
    }
    assert terciles == {1: "volatile", 2: None, 3: "stable", 4: "stable"}


def test_exponential_smoothing_matches_pandas_on_long_series(spark, tmp_path):
    rng = np.random.default_rng(0)
    days = pd.date_range("2019-01-01", "2024-12-31")
    sparse_weights = (
        rng.lognormal(9, 1, len(days))
        * (rng.random(len(days)) < 0.2)
        * ((days.year < 2020) | (days.year > 2022))
    )
    weights = {1: sparse_weights, 2: 1e6 + rng.normal(size=len(days))}
    deliveries = [
        (rm_id, str(day.date()), w)
        for rm_id, daily_weights in weights.items()
        for day, w in zip(days, daily_weights)
        if w
    ]
    data_dir = write_tables(
        tmp_path, receivals=[receipt(*delivery) for delivery in deliveries]
    )
    for rm_id, rows in (
        series.exponential_smoothing(spark, data_dir)
        .toPandas()
        .sort_values("date")
        .groupby("rm_id")
    ):
        for span in (7, 14, 30, 90):
            expected_ewm = pd.Series(weights[rm_id]).ewm(span=span, adjust=False)
            assert_allclose(
                rows[f"ewm_mean_span{span}"], expected_ewm.mean(), rtol=1e-9
            )
            assert_allclose(rows[f"ewm_std_span{span}"], expected_ewm.std(), rtol=1e-6)
