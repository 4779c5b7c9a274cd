"""Test model training jobs end to end, from input tables to output files, scoring on held-out receipts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from supplycast.boosting import Settings, with_forecasts
from supplycast.plans import (
    distribution_forecasts,
    samples_sql,
    scoring_sql,
)
from supplycast.plans.tables_sql import utc_timestamp_sql
from tests.compare import run_sql
from tests.tables import read_forecast_file, read_report, receipt

# Enough boosting rounds to beat an all-zero baseline. Tests that need more rounds say so explicitly.
ROUNDS = 15
FAST_SETTINGS = Settings(max_rounds=ROUNDS, learning_rate=0.3)


def loss(actual, forecast) -> float:
    errors = np.asarray(actual) - np.asarray(forecast)
    return np.maximum(0.2 * errors, -0.8 * errors).mean()


def link_inputs(source_dir: str, target_dir: Path, *excluded_tables: str) -> str:
    for table_path in Path(source_dir).glob("*.parquet"):
        if table_path.stem not in excluded_tables:
            (target_dir / table_path.name).symlink_to(table_path.resolve())
    return str(target_dir)


@pytest.fixture(scope="module")
def past_dir(medium_dir, tmp_path_factory):
    """Return an input directory without the receival feed, to prevent target leakage."""
    return link_inputs(medium_dir, tmp_path_factory.mktemp("past"), "receival_feed")


@pytest.fixture(scope="module")
def against_zero(medium_dir):
    """Return a function that computes the ratio of a forecast's loss to that of an all-zero baseline."""
    actuals = (
        run_sql(scoring_sql.TASK_ACTUALS, medium_dir).to_pandas().set_index("id").weight
    )

    def compute_relative_loss(forecasts: pd.DataFrame) -> float:
        assert sorted(forecasts.id) == sorted(actuals.index)
        return loss(actuals[forecasts.id], forecasts.predicted_weight) / loss(
            actuals, 0
        )

    return compute_relative_loss


@pytest.fixture(scope="module")
def targets_in_time(medium_dir):
    labels_sql = f"FROM ({samples_sql.WINDOW_LABELS}) JOIN ({samples_sql.CHRONOLOGICAL_SPLIT}) USING (sample_id)"
    return run_sql(f"{labels_sql} ORDER BY position", medium_dir).to_pandas()


def assert_forecast_files(
    output_dir: Path, preds: pd.DataFrame, **expected_by_file: pd.Series
) -> None:
    for name, values in expected_by_file.items():
        assert read_forecast_file(output_dir / f"{name}.csv") == pytest.approx(
            dict(zip(preds.id, values))
        )


def assert_refitted(model: dict, trial: dict) -> None:
    assert (
        model["settings"].items() <= trial.items()
        and model["valid_loss"] == trial["loss"]
    )


def test_low_quantile_forecast_writes_files_and_beats_zero_baseline(
    spark, past_dir, against_zero, tmp_path
):
    preds = distribution_forecasts.low_quantile_forecast(
        spark, past_dir, tmp_path, rounds=ROUNDS
    ).toPandas()
    assert_forecast_files(
        tmp_path,
        preds,
        forecast=preds.predicted_weight,
        half=preds.predicted_weight / 2,
        q05=preds.q05_weight,
    )
    assert (
        preds.q05_weight.mean() < preds.predicted_weight.mean()
        and against_zero(preds) < 0.9
    )


def test_distribution_ensemble_averages_models_and_beats_zero_baseline(
    spark, past_dir, against_zero, tmp_path
):
    preds = distribution_forecasts.distribution_ensemble_forecast(
        spark, past_dir, tmp_path, rounds=ROUNDS
    ).toPandas()
    assert_forecast_files(
        tmp_path,
        preds,
        forecast=(preds.pred_a + preds.pred_b) / 2,
        model_a=preds.pred_a,
        model_b=preds.pred_b,
    )
    assert len(read_report(tmp_path)["validation"]) == 3 and against_zero(preds) < 0.9
