"""Test that every job with an exact expected result matches its DuckDB reference query."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from supplycast.cli import discover_jobs
from supplycast.operators import partitioning, span_quantiles
from supplycast.operators.concurrency import run_concurrently
from supplycast.plans.matrices_sql import GRID_TRAINING_MATRIX_AS_PLACED
from tests.compare import assert_same_rows, run_sql
from tests.tables import SCHEMAS, write_tables


def _find_reference_sql(name: str, job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS = discover_jobs()
SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _find_reference_sql(name, job))
}


def test_reference_sql_coverage_does_not_regress():
    assert len(SQL_BY_JOB) >= 88


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


def check(spark, name: str, folder: str) -> None:
    try:
        assert_same_rows(JOBS[name](spark, folder), run_sql(SQL_BY_JOB[name], folder))
    except Exception as error:
        error.add_note(f"on the tables in {folder}")
        raise


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, many_partitions, small_dir, awkward_dir, empty_dir, name
):
    run_concurrently(
        spark,
        *(
            partial(check, spark, name, folder)
            for folder in (small_dir, awkward_dir, empty_dir)
        ),
    )


def test_grid_training_matrix_matches_sql_for_orders_as_placed(spark, awkward_dir):
    actual_df = JOBS["grid_training_matrix"](spark, awkward_dir, as_placed=True)
    assert_same_rows(actual_df, run_sql(GRID_TRAINING_MATRIX_AS_PLACED, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "trailing_distribution",
        "distribution_feature_matrix",
        "grid_training_matrix",
        "orders_by_catalog",
        "order_fulfilment",
        "known_open_orders",
        "placed_horizon_orders",
        "placed_due_buckets",
        "category_target_codes",
        "forecast_exposure",
    ],
)
def test_job_matches_sql_with_skew_handling_forced(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(span_quantiles, "BAND_POINTS", 100)
    check(spark, name, awkward_dir)
