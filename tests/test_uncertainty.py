"""Tests for target encoding, forecast exposure and bootstrap loss intervals on small synthetic datasets."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from supplycast.errors import SettingError
from supplycast.models.significance import bootstrap_loss_intervals
from supplycast.operators.target_encoding import with_target_encoding
from supplycast.plans.risks import forecast_exposure
from tests.compare import assert_same_rows
from tests.tables import receipt, write_tables


def test_target_encoding_does_not_leak_future_labels(spark):
    rows = [
        (1, "x", 0, 2, 10.0),
        (2, "y", 1, 2, 40.0),
        (3, "x", 2, 9, 1e9),
        (4, None, 3, 3, float("inf")),
        (5, "new", 3, None, 5.0),
        (6, "y", None, 1, None),
    ]
    df = spark.createDataFrame(
        rows, "id int, kind string, asked int, known int, label double"
    )
    encoded_df = with_target_encoding(
        df, ["kind"], "label", "known", "asked", prior_rows=2
    ).orderBy("id")
    assert [
        tuple(row)
        for row in encoded_df.select(
            "overall_code", "kind_support", "kind_code"
        ).collect()
    ] == [
        (0, 0, 0),
        (0, 0, 0),
        (25, 1, 20),
        (25, 0, 25),
        (25, 0, 25),
        (0, 0, 0),
    ]
    with pytest.raises(SettingError):
        with_target_encoding(df, ["kind"], "label", "known", "asked", prior_rows=0)


def test_exposure_ranks_unknown_volatile_and_overordered_materials_above_stable_one(
    spark, tmp_path
):
    stable_receipts = [
        receipt(rm_id, f"2024-12-{day}", 10.0, product_id=rm_id)
        for rm_id in (1, 2)
        for day in range(28, 32)
    ]
    volatile_receipts = [
        receipt(3, "2024-12-28", 10.0),
        receipt(3, "2024-12-31", 30.0),
        receipt(3, "2024-12-27", 999.0),
    ]
    orders = [
        {"product_id": 2, "quantity": q, "delivery_date": "2025-01-02 12:00:00 +00:00"}
        for q in (80.0, -5.0)
    ]
    dates = {
        "forecast_start_date": date(2025, 1, 1),
        "forecast_end_date": date(2025, 1, 2),
    }
    tasks = [{"id": rm_id, "rm_id": rm_id, **dates} for rm_id in (1, 2, 3, 4)]
    input_dir = write_tables(
        tmp_path,
        receivals=stable_receipts + volatile_receipts,
        purchase_orders=orders,
        prediction_mapping=tasks,
    )
    result = (
        forecast_exposure(spark, input_dir, lookback_days=4)
        .toPandas()
        .sort_values("exposure_rank")
    )
    assert result.id.tolist() == [4, 3, 2, 1] and result.order_gap.tolist() == [
        0,
        -20,
        60,
        -20,
    ]
    assert (3 * result.exposure).tolist() == pytest.approx([2, 1 / 3 + 1 / 2, 3 / 4, 0])


@pytest.fixture(scope="module")
def losses() -> pd.DataFrame:
    """Return losses that vary far more across units than across models, with five copies of each row."""
    rng = np.random.default_rng(0)
    base = rng.normal(100, 20, 400)
    noise = rng.normal(0, 2, 400)
    wide_losses = pd.DataFrame(
        {
            "best": base,
            "twin": base,
            "near": base + noise - noise.mean() + 0.01,
            "worse": base + 0.5,
        }
    )
    return pd.concat(
        [
            wide_losses.rename_axis("unit")
            .reset_index()
            .melt("unit", var_name="model", value_name="loss")
        ]
        * 5
    )


def test_bootstrap_is_clustered_by_unit_and_paired_across_models(spark, losses):
    result = (
        bootstrap_loss_intervals(spark.createDataFrame(losses), "model", "unit")
        .toPandas()
        .set_index("model")
    )
    standard_error = losses.query("model == 'best'").loss.std() / 400**0.5
    assert result.loss_high.best - result.loss_low.best == pytest.approx(
        2 * 1.645 * standard_error, rel=0.1
    )
    assert (
        result.loss_low.worse < result.loss_high.best
        and result.gap_low.worse == pytest.approx(0.5)
    )
    assert result.gap_low.near < 0 < result.gap_high.near and result.gap.best == 0
    assert (
        result.win_share.best == result.win_share.twin and result.win_share.worse == 0
    )
    assert result.win_share.sum() == pytest.approx(1)


def test_bootstrap_is_unaffected_by_partitioning_and_null_losses(spark, losses):
    losses_df = spark.createDataFrame(losses)
    with_nulls_df = losses_df.union(
        losses_df.selectExpr("unit", "model", "NULL")
    ).repartition(7)
    assert_same_rows(
        *(
            bootstrap_loss_intervals(df, "model", "unit", replicates=30)
            for df in (losses_df, with_nulls_df)
        )
    )
    with pytest.raises(SettingError):
        bootstrap_loss_intervals(losses_df, "model", "unit", confidence=1)
