"""Test isotonic regression of forecast curves and single-file CSV export."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplycast.errors import ForecastError
from supplycast.operators import partitioning
from supplycast.operators.isotonic import pool_adjacent_violators, with_isotonic
from supplycast.plans.forecast_files import monotone_forecasts, submission_file_export
from tests.tables import read_forecast_file, write_tables


@given(
    st.lists(st.tuples(st.integers(-5, 20), st.integers(1, 4)), min_size=1, max_size=12)
)
def test_pool_adjacent_violators_matches_max_min_formula(steps):
    totals, counts = zip(*steps)

    def min_block_mean(start: int, step: int) -> float:
        return min(
            sum(totals[start:end]) / sum(counts[start:end])
            for end in range(step + 1, len(steps) + 1)
        )

    expected = [
        max(min_block_mean(start, step) for start in range(step + 1))
        for step in range(len(steps))
    ]
    assert pool_adjacent_violators(totals, counts) == pytest.approx(expected)


def test_isotonic_regression_fits_each_curve_independently_with_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    # Curve name -> list of (horizon, raw value, expected fitted value).
    curves = {
        "dip": [(1, 10.0, 10), (2, 30.0, 25), (50, 20.0, 25), (51, 40.0, 40)],
        "fall": [
            (1, 30.0, 25),
            (2, 40.0, 25),
            (3, 5.0, 25),
            (3, None, None),
            (None, 1.0, 1),
        ],
        "ties": [(1, 4.0, 3), (2, 0.0, 3), (2, 5.0, 3), (3, 8.0, 9), (3, 10.0, 9)],
        "fine": [(1, 0.1, 0.1)] * 3 + [(2, 0.1, 0.1), (3, 0.7, 0.7)],
        "hot": [(1, 0.0, 1), (1, 2.0, 1)] * 500,
    }
    rows = [
        (name, *point[:2], str(point[2]))
        for name, points in curves.items()
        for point in points
    ]
    df = spark.createDataFrame(rows, "curve string, days int, kg double, wanted string")
    fitted_df = with_isotonic(df, "kg", "days", ["curve"], "fitted")
    assert fitted_df.where("fitted <=> try_cast(wanted AS DOUBLE)").count() == len(rows)


def test_monotone_forecasts_are_non_decreasing_and_preserve_totals(
    spark, small_dir, tmp_path
):
    pdf = (
        monotone_forecasts(spark, small_dir, tmp_path)
        .toPandas()
        .sort_values("horizon_days")
    )
    curves = pdf.groupby(["submission", "rm_id"])
    assert curves.predicted_weight.diff().min() >= 0 > curves.raw_weight.diff().min()
    assert np.allclose(curves.predicted_weight.sum(), curves.raw_weight.sum())
    for name, group in pdf.groupby("submission"):
        assert read_forecast_file(tmp_path / "variants" / f"variant={name}") == dict(
            zip(group.id, group.predicted_weight)
        )


def test_export_writes_single_sorted_file_that_round_trips(
    spark, many_partitions, tmp_path
):
    rng = random.Random(1)
    weights = {
        task_id: rng.random() * 10 ** rng.randint(-9, 15)
        for task_id in [*rng.sample(range(-50, 9_000), 900), 2**62]
    }
    submissions = [
        {"submission": "mine", "id": task_id, "predicted_weight": weight}
        for task_id, weight in weights.items()
    ]
    input_dir = write_tables(
        tmp_path / "in",
        submissions=submissions,
        prediction_mapping=[{"id": task_id} for task_id in weights],
    )
    path = tmp_path / "new" / "folder" / "final.csv"

    assert submission_file_export(spark, input_dir, path, "Mine").where(
        "predicted_weight = 0"
    ).count() == len(weights)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        actual = sorted(
            submission_file_export(spark, input_dir, path, "mine").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (task_id, line_no, weights[task_id])
        for line_no, task_id in enumerate(sorted(weights), 2)
    ]
    header, *lines = (line.split(",") for line in path.read_text().splitlines())
    assert header == ["ID", "predicted_weight"] and list(path.parent.iterdir()) == [
        path
    ]
    assert [(int(task_id), float(weight)) for task_id, weight in lines] == sorted(
        weights.items()
    )


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "final.csv"
    submission_file_export(
        spark,
        write_tables(tmp_path / "none", submissions=[], prediction_mapping=[]),
        path,
    )
    duplicate_ids_dir = write_tables(
        tmp_path / "twice", submissions=[], prediction_mapping=[{"id": 1}, {"id": 1}]
    )
    with pytest.raises(ForecastError, match="several forecasts"):
        submission_file_export(spark, duplicate_ids_dir, path)
    assert path.read_text() == "ID,predicted_weight\n"
