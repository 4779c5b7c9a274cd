"""Validate and score forecast files against the solution, which has one ``weight`` per task ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from supplycast.errors import ForecastError
from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.functions.loss import pinball_loss
from supplycast.functions.numbers import is_finite
from supplycast.operators.partitioning import look_up
from supplycast.operators.ranking import with_position
from supplycast.sources.storage import materialize

MISSING_IDS_SHOWN = 5

_VALIDATION_ERRORS = {
    "repeated_ids": "{n_repeated} ids come more than once",
    "missing_ids": "some tasks have no forecast",
    "negative": "forecasts and actual weights must not be negative",
    "not_finite": "the mean loss is not finite",
}


def _find_first_missing_ids(
    predictions: DataFrame, incomplete_files: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Find the smallest missing ids in each incomplete file, without cross joining files and tasks.

    A prediction's position among all tasks, minus its position among the file's predictions, is the number of
    tasks skipped before it. The k-th gap therefore follows exactly the predictions that skip k or fewer.
    """
    ranked_df = with_position(
        look_up(predictions, incomplete_files, ["submission"], "inner"),
        ["place"],
        by=["submission"],
    )
    gaps_expr = array_of(
        f"{k} + count_if(place - position <= {k})" for k in range(MISSING_IDS_SHOWN)
    )
    gaps_by_file = (
        ranked_df.unionByName(incomplete_files, allowMissingColumns=True)
        .groupBy("submission")
        .agg(*to_aliased_columns(gaps=gaps_expr))
    )
    missing_tasks = gaps_by_file.selectExpr(
        "submission", "explode(gaps) AS place"
    ).join(tasks, "place")
    return missing_tasks.groupBy("submission").agg(
        *to_aliased_columns(
            first_missing="array_join(sort_array(collect_list(id)), ',')"
        )
    )


def score_files(submissions: DataFrame, solution: DataFrame) -> DataFrame:
    """Return each ``submission``'s error counts, its first failed check as ``status``, and its mean loss if valid.

    Rows whose id matches no task are counted as extra and otherwise ignored.
    """
    tasks = with_position(solution.select("id", "weight"), ["id"]).withColumnRenamed(
        "position", "place"
    )
    n_tasks, n_negative_actuals = tasks.selectExpr(
        "count(*)", "count_if(weight < 0)"
    ).first()

    forecasts_by_id = submissions.groupBy("submission", "id").agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_below="count_if(predicted_weight < 0)",
            forecast="max(nanvl(predicted_weight, NULL))",
        )
    )
    joined_df = materialize(forecasts_by_id.join(tasks, "id", "left"))
    has_prediction = "place IS NOT NULL AND forecast IS NOT NULL"
    file_stats = joined_df.groupBy("submission").agg(
        *to_aliased_columns(
            n_extra="sum(if(place IS NULL, n_rows, 0))",
            n_repeated="count_if(place IS NOT NULL AND n_rows > 1)",
            n_missing=f"{n_tasks} - count_if({has_prediction})",
            n_negative="sum(if(place IS NULL, 0, n_below))",
            mean_loss=f"avg({pinball_loss('weight', 'forecast')})",
        )
    )
    predictions = joined_df.filter(has_prediction).select("submission", "place")
    missing_ids = _find_first_missing_ids(
        predictions, file_stats.filter("n_missing > 0").select("submission"), tasks
    )
    status_expr = (
        "CASE WHEN n_repeated > 0 THEN 'repeated_ids' WHEN n_missing > 0 THEN 'missing_ids'"
        f" WHEN n_negative + {n_negative_actuals} > 0 THEN 'negative'"
        f" WHEN NOT {is_finite('mean_loss')} THEN 'not_finite' ELSE 'ok' END"
    )
    return file_stats.join(missing_ids, "submission", "left").select(
        "submission",
        *to_aliased_columns(
            status=status_expr, score="if(status = 'ok', mean_loss, NULL)"
        ),
        "n_extra",
        "n_repeated",
        "n_missing",
        *to_aliased_columns(first_missing="coalesce(first_missing, '')"),
        "n_negative",
    )


def score_file(forecasts: DataFrame, solution: DataFrame) -> float:
    """Return the mean loss of one forecast file. Raises :class:`ForecastError` if it cannot be scored."""
    column_types = {field.name.lower(): field.dataType for field in forecasts.schema}
    for column in ("id", "predicted_weight"):
        if column not in column_types:
            raise ForecastError(f"The forecast file lacks the column {column}.")
    if not isinstance(column_types["predicted_weight"], NumericType):
        raise ForecastError("Column predicted_weight must be numeric.")

    # Add a placeholder row with a null id, so that an empty file still produces a result.
    placeholder_df = forecasts.sparkSession.sql(
        "SELECT NULL AS id, NULL AS predicted_weight"
    )
    padded_df = forecasts.selectExpr("id", "CAST(predicted_weight AS DOUBLE)").union(
        placeholder_df
    )
    result = score_files(with_columns(padded_df, submission="''"), solution).first()
    if result.status == "ok":
        return result.score
    message = f"{result.status}: {_VALIDATION_ERRORS[result.status].format(**result.asDict())}."
    if result.n_missing:
        message += f" {result.n_missing} ids are missing, starting with {result.first_missing}."
    raise ForecastError(message)
