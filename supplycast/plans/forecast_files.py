"""Post-processing jobs for stored forecasts: enforce monotonicity and export the submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.functions.calendar import HORIZON_DAYS
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.numbers import clip_at_zero, is_finite
from supplycast.models.blending import with_submission_forecasts
from supplycast.models.evaluation import validate_forecasts
from supplycast.operators.isotonic import with_isotonic
from supplycast.sources.output import JobOutput
from supplycast.sources.single_file import read_numbered_lines, write_single_csv
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs


def monotone_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply isotonic regression to each submission so its forecasts are non-decreasing over the horizon.

    Forecasts are cumulative weights, so they should never decrease. One curve is fitted per submission,
    material and start date, using the mean of each task's finite predictions, clipped at 0. Each adjusted
    submission is written as a variant under its original name.
    """
    inputs = Inputs(spark, input_dir)
    finite_forecasts = inputs.submissions.filter(is_finite("predicted_weight"))
    mean_forecasts = finite_forecasts.groupBy("submission", "id").agg(
        *to_aliased_columns(raw_weight=clip_at_zero("avg(predicted_weight)"))
    )
    curve_points = materialize(
        mean_forecasts.join(with_columns(inputs.tasks, horizon_days=HORIZON_DAYS), "id")
    )
    curve_keys = ["submission", "rm_id", "forecast_start_date"]
    fitted = with_isotonic(
        curve_points, "raw_weight", "horizon_days", curve_keys, "predicted_weight"
    )
    fitted = fitted.select(
        "submission", "id", "rm_id", "horizon_days", "raw_weight", "predicted_weight"
    )
    fitted = materialize(fitted)
    JobOutput(spark, output_dir, "monotone_forecasts").variant_files(
        with_columns(fitted, variant="submission")
    )
    return fitted


def submission_file_export(
    spark: SparkSession,
    input_dir: str,
    output_file: str | None = None,
    submission: str = "model_a",
) -> DataFrame:
    """Export a stored forecast as a single CSV file sorted by ID, and return its rows with line numbers.

    Each task's forecast is the mean of its finite predictions whose name exactly matches ``submission``,
    clipped at 0. Tasks with no such predictions default to 0. Rerunning overwrites the file.
    """
    inputs = Inputs(spark, input_dir)
    path = str(
        output_file
        or JobOutput(spark, None, "submission_file_export").path("submission.csv")
    )
    mean_forecasts = with_submission_forecasts(
        inputs.tasks.select("id"), inputs.submissions, mean=submission
    )
    forecasts = materialize(
        mean_forecasts.select(
            "id", *to_aliased_columns(predicted_weight=clip_at_zero("mean"))
        )
    )
    validate_forecasts(forecasts, inputs.tasks)
    write_single_csv(forecasts.withColumnRenamed("id", "ID").orderBy("ID"), path)
    lines = read_numbered_lines(spark, path).filter("line_no > 1")
    parsed_lines = with_columns(
        lines, fields="from_csv(line, 'id BIGINT, predicted_weight DOUBLE')"
    )
    return parsed_lines.select("fields.id", "line_no", "fields.predicted_weight")
