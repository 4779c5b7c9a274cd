"""Validate and write forecasts, the final step of every forecasting job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns
from supplycast.models.evaluation import validate_forecasts
from supplycast.operators.concurrency import run_concurrently
from supplycast.sources.output import JobOutput

MAIN_FILE = {"forecast": "predicted_weight"}


def publish(
    output: JobOutput,
    forecasts: DataFrame,
    tasks: DataFrame,
    file_exprs: Mapping[str, str] = MAIN_FILE,
    variants: DataFrame | None = None,
) -> None:
    """Validate the forecasts, then write one file per named SQL expression and one per variant.

    ``forecasts`` is read several times, so it should be materialized.
    """
    validate_forecasts(
        forecasts.select("id", *to_aliased_columns(file_exprs)), tasks, list(file_exprs)
    )
    write_jobs = [
        partial(
            output.forecast_file,
            forecasts.select("id", *to_aliased_columns(predicted_weight=sql)),
            name,
        )
        for name, sql in file_exprs.items()
    ]
    if variants is not None:
        write_jobs.append(partial(output.variant_files, variants))
    run_concurrently(output.spark, *write_jobs)
