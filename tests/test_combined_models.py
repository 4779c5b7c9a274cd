"""Tests for linear quantile regression, forecast blending and per-group models on synthetic data."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplycast.boosting import Settings, TrainingSet, with_forecasts
from supplycast.models.grouped import fit_by_group
from supplycast.models.quantile_regression import (
    MAX_PASSES,
    fit_linear_quantile,
    solve_interior_point,
)
from supplycast.plans import blends, blends_sql
from tests.compare import run_sql
from tests.tables import read_forecast_file, read_report

FEATURES = ["rate", "days"]
TINY_SETTINGS = Settings(max_rounds=3, depth=2, column_share=1.0, learning_rate=0.6)


def loss(residuals, quantile: float = 0.2) -> float:
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()


def brute_force_min_loss(
    features: np.ndarray, labels: np.ndarray, quantile: float = 0.2
) -> float:
    """Return the minimum pinball loss. Some optimal fit interpolates rank(features) rows, so try every such subset."""
    bases = map(
        list, combinations(range(len(labels)), max(np.linalg.matrix_rank(features), 1))
    )
    return min(
        loss(
            labels - features @ np.linalg.lstsq(features[rows], labels[rows])[0],
            quantile,
        )
        for rows in bases
    )


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": range(1_602),
            "rate": rng.uniform(0, 100, 1_602),
            "days": rng.integers(1, 40, 1_602),
        }
    )
    return pdf.assign(
        target=pdf.rate * pdf.days * rng.uniform(0.5, 1.5, 1_602), kind=pdf.id % 3
    )


@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=9),
    st.sampled_from([0.05, 0.2, 0.5]),
)
def test_interior_point_matches_brute_force_regardless_of_ties_and_rank(rows, quantile):
    features = np.array(rows, float)[:, :2]
    labels = np.array(rows, float)[:, 2]
    actual = loss(
        labels - features @ solve_interior_point(features, labels, quantile), quantile
    )
    assert actual == pytest.approx(
        brute_force_min_loss(features, labels, quantile), abs=1e-9
    )


def test_distributed_fit_reaches_exact_optimum(spark, table):
    small_pdf = table[:30].assign(target=lambda pdf: pdf.target * (pdf.kind > 0))
    invalid_df = spark.sql(
        "SELECT 1, NULL, 1, 1, 1 UNION SELECT 1, 1, 1, double('inf'), 1"
    )
    df = spark.createDataFrame(small_pdf).union(invalid_df)
    fit = fit_linear_quantile(df, ["1", *FEATURES], "target")
    features = np.column_stack([np.ones(30), small_pdf[FEATURES]])
    min_loss = brute_force_min_loss(features, small_pdf.target.to_numpy())
    assert (fit.loss, fit.lower_bound) == pytest.approx((min_loss, min_loss), rel=1e-8)
    assert loss(
        small_pdf.target - features @ list(fit.coefficients.values())
    ) == pytest.approx(min_loss, rel=1e-8)
    assert fit_linear_quantile(df.limit(0), FEATURES, "target").coefficients == {
        "rate": 0,
        "days": 0,
    }


def test_fit_on_large_input_converges_to_true_quantile_within_pass_limit(spark):
    df = (
        spark.range(200_000)
        .selectExpr("rand(1) * 1e5 AS x", "rand(2) AS u")
        .selectExpr("x", "7e3 + x * u AS y")
    )
    fit = fit_linear_quantile(df, ["1", "x"], "y")
    assert fit.coefficients == pytest.approx({"1": 7e3, "x": 0.2}, rel=0.02)
    assert (
        fit.loss == pytest.approx(fit.lower_bound, rel=1e-8) and fit.passes < MAX_PASSES
    )


def test_regression_blend_has_lower_loss_than_grid_search(spark, small_dir, tmp_path):
    pdf = blends.regression_blend(spark, small_dir, tmp_path).toPandas()
    grid_losses = run_sql(blends_sql.BLEND_GRID_SEARCH, small_dir)[
        "mean_loss"
    ].to_numpy()
    assert read_report(tmp_path)["loss"] < grid_losses.min()
    assert read_forecast_file(tmp_path / "forecast.csv") == dict(
        zip(pdf.id, pdf.predicted_weight)
    )


def test_group_model_trains_on_own_rows_and_other_groups_fall_back_to_overall_model(
    spark, table
):
    samples = spark.createDataFrame(table)
    models = fit_by_group(samples, FEATURES, "id", "kind", [1], TINY_SETTINGS)
    [group_model] = TrainingSet(samples.where("kind = 1"), FEATURES, "id").fit(
        TINY_SETTINGS
    )
    pdf = models.with_forecasts(
        with_forecasts(samples, alone=group_model), "overall", "own"
    ).toPandas()
    assert len(pdf) == len(table) and pdf.own.equals(
        pdf.alone.where(pdf.kind == 1, pdf.overall)
    )
