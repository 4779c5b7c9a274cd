"""Jobs that score and profile forecast files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis.values import HISTOGRAM_BINS, describe, compute_histograms
from supplycast.functions.columns import double, to_aliased_columns
from supplycast.models.scoring import score_file, score_files
from supplycast.operators.labels import with_actuals
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.output import JobOutput
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs, read_forecasts


def _compute_task_actuals(inputs: Inputs) -> DataFrame:
    return materialize(
        with_actuals(
            inputs.tasks, aggregate_daily_receipts(inputs.feed_receipts), "weight"
        ).select("id", "rm_id", "weight")
    )


def task_actuals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the actual weight received in each task's date range and write the solution file."""
    actuals = _compute_task_actuals(Inputs(spark, input_dir))
    JobOutput(spark, output_dir, "task_actuals").forecast_file(
        actuals, "solution", "weight"
    )
    return actuals


def score_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each submission against the tasks and score the valid ones."""
    inputs = Inputs(spark, input_dir)
    return score_files(inputs.submissions, _compute_task_actuals(inputs))


def score_forecast_file(
    spark: SparkSession, input_dir: str, forecast_file: str
) -> DataFrame:
    """Score one CSV or Parquet forecast file, raising a descriptive error if it fails validation."""
    score = score_file(
        read_forecasts(spark, str(forecast_file)),
        _compute_task_actuals(Inputs(spark, input_dir)),
    )
    return spark.range(1).select(to_aliased_columns(score=double(score)))


def describe_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics and the fraction of zero predictions for each submission."""
    return describe(
        Inputs(spark, input_dir).submissions, "predicted_weight", by=["submission"]
    )


def forecast_histograms(
    spark: SparkSession, input_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute linear- and log-scale histograms of each submission's positive predictions."""
    positive_forecasts = Inputs(spark, input_dir).submissions.filter(
        "predicted_weight > 0"
    )
    return compute_histograms(
        positive_forecasts, "predicted_weight", by=["submission"], bins=bins
    )
