"""Tests for forecast validation, scoring and shrink factor tuning."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from supplycast.errors import ForecastError, InputError
from supplycast.models.blending import fit_conformal_offsets, choose_weight_by_loss
from supplycast.models.publishing import publish
from supplycast.models.scoring import score_file
from supplycast.plans import blends, rates, scoring
from supplycast.plans.blends_sql import HOLDOUT_OUTCOMES
from supplycast.sources.output import JobOutput
from tests.compare import run_sql
from tests.tables import read_forecast_file, read_report

NAN, INFINITY = float("nan"), float("inf")
COMPLETE_FORECASTS = [(task_id, 80.0) for task_id in range(8)]


@pytest.fixture(scope="module")
def solution(spark):
    return spark.range(8).selectExpr("id", "100D AS weight")


def make_forecasts(spark, rows):
    return spark.createDataFrame(rows, "ID bigint, predicted_weight double")


def test_scores_valid_file_and_ignores_extra_rows(spark, solution):
    assert (
        score_file(
            make_forecasts(
                spark, [*COMPLETE_FORECASTS, (99, -1.0), (99, NAN), (None, 1.0)]
            ),
            solution,
        )
        == 4
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([*COMPLETE_FORECASTS, COMPLETE_FORECASTS[0]], "repeated_ids"),
        (
            [(1, 5.0), (4, NAN)],
            "missing_ids.* 7 ids are missing, starting with 0,2,3,4,5.",
        ),
        ([], "starting with 0,1,2,3,4."),
        ([(0, -0.5), *COMPLETE_FORECASTS[1:]], "negative"),
        ([(0, INFINITY), *COMPLETE_FORECASTS[1:]], "not_finite"),
    ],
)
def test_rejects_invalid_file_with_descriptive_error(spark, solution, rows, message):
    with pytest.raises(ForecastError, match=message):
        score_file(make_forecasts(spark, rows), solution)


def test_rejects_negative_actuals(spark):
    with pytest.raises(ForecastError, match="negative"):
        score_file(
            make_forecasts(spark, COMPLETE_FORECASTS),
            spark.range(8).selectExpr("id", "id - 1D AS weight"),
        )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("1 AS id", "lacks the column predicted_weight"),
        ("1 AS predicted_weight", "lacks the column id"),
        ("1 AS id, '5' AS predicted_weight", "numeric"),
    ],
)
def test_requires_id_and_numeric_forecast_columns(spark, solution, columns, message):
    with pytest.raises(ForecastError, match=message):
        score_file(spark.sql(f"SELECT {columns}"), solution)


def test_rejects_non_numeric_forecasts_in_csv(spark, small_dir, tmp_path):
    (tmp_path / "file.csv").write_text("ID,predicted_weight\n1,5\n2,plenty\n")
    with pytest.raises(InputError, match="numeric"):
        scoring.score_forecast_file(spark, small_dir, tmp_path / "file.csv")


def test_published_forecast_score_matches_scorecard(spark, small_dir, tmp_path):
    rates.quantile_rate_forecast(spark, small_dir, tmp_path)
    scoring.task_actuals(spark, small_dir, tmp_path)
    scorecard = rates.forecast_scorecard(spark, small_dir).toPandas()
    assert scoring.score_forecast_file(
        spark, small_dir, tmp_path / "forecast.csv"
    ).first().score == pytest.approx(scorecard.loss.mean())
    assert read_forecast_file(tmp_path / "solution.csv", "weight") == dict(
        zip(scorecard.id, scorecard.weight)
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        (COMPLETE_FORECASTS[1:], "1 ids without a forecast"),
        (
            [*COMPLETE_FORECASTS, COMPLETE_FORECASTS[0], (99, 1.0)],
            "1 ids with several forecasts; 1 ids that belong to no task",
        ),
        (
            [(0, None), (1, NAN), (2, -1.0), *COMPLETE_FORECASTS[3:]],
            "3 ids with a forecast that is negative or not finite",
        ),
    ],
)
def test_invalid_forecasts_are_not_published(spark, solution, tmp_path, rows, message):
    with pytest.raises(ForecastError, match=message):
        publish(
            JobOutput(spark, tmp_path, "test"), make_forecasts(spark, rows), solution
        )
    assert not list(tmp_path.iterdir())


def test_conformal_offsets_use_upper_error_quantile_and_loss_tie_favours_model_b(spark):
    outcomes = spark.range(-10, 31, 10).selectExpr(
        "100D AS target", "100D + id AS pred_a", "50D + id AS pred_b"
    )
    assert fit_conformal_offsets(outcomes) == pytest.approx(
        {"offset_a": 22, "offset_b": -28}
    )
    assert (
        choose_weight_by_loss(
            outcomes.selectExpr("target", "pred_a", "pred_a AS pred_b"), 0.7
        )["weight_a"]
        == 0.3
    )


def test_best_shrink_factor_matches_grid_search(spark, awkward_dir):
    outcomes = run_sql(HOLDOUT_OUTCOMES, awkward_dir).to_pandas()
    grid = np.linspace(0.5, 1, 2_001)

    def compute_pinball_losses(rows, factors):
        errors = rows.actual.to_numpy() - np.outer(
            factors, (0.6 * rows.pred_a + 0.4 * rows.pred_b).clip(lower=0)
        )
        return np.maximum(0.2 * errors, -0.8 * errors).mean(axis=1)

    def assert_near_grid_minimum(rows, factor):
        grid_losses = compute_pinball_losses(rows, grid)
        assert (
            np.abs(grid[grid_losses <= grid_losses.min() + 1e-9] - factor).min() < 0.001
        )

    results = blends.best_shrink_search(spark, awkward_dir).collect()
    assert {row.rm_id for row in results} == set(outcomes.rm_id)
    for row in results:
        material_outcomes = outcomes[outcomes.rm_id == row.rm_id]
        assert [row.n_rows, row.unshrunk_loss, row.best_loss] == pytest.approx(
            [
                len(material_outcomes),
                *compute_pinball_losses(material_outcomes, [1, row.factor]),
            ]
        )
        assert_near_grid_minimum(material_outcomes, row.factor)
        assert_near_grid_minimum(outcomes, row.overall_factor)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (blends.blend_shrink_variants, 14),
        (blends.calibrated_strategy_variants, 5),
        (blends.segment_shrink_variants, 5),
    ],
)
def test_writes_sorted_file_and_report_entry_per_variant(
    spark, many_partitions, awkward_dir, tmp_path: Path, job, count
):
    job(spark, awkward_dir, tmp_path)
    entries = read_report(tmp_path)["variants"]
    assert len(entries) == count
    for entry in entries:
        values = list(
            read_forecast_file(
                tmp_path / "variants" / f"variant={entry['variant']}"
            ).values()
        )
        assert (len(values), np.mean(values)) == (
            150,
            pytest.approx(entry["mean_value"]),
        )
