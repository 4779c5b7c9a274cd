"""Compute labels: the actual weight delivered in a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplycast.functions.columns import (
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.times import DAY, date_to_tick
from supplycast.operators.partitioning import look_up
from supplycast.operators.point_in_time import UP_TO, aggregate_around, over

DATE_RANGE = ["rm_id", "forecast_start_date", "forecast_end_date"]

# Values below this magnitude are summed as decimals, which cannot overflow even over the full calendar.
_DECIMAL_LIMIT = "1e15"


def _running_total_terms(column: str, dtype: str) -> dict[str, str]:
    """Return the SQL terms to accumulate. Decimal running totals are exact, so subtracting them loses no precision.

    Rare values that do not fit a decimal are summed and counted separately, and only affect ranges that contain one.
    """
    if dtype != "double":
        return {f"{column}_exact": column}
    fits_decimal = f"abs({column}) < {_DECIMAL_LIMIT}"
    return {
        f"{column}_exact": f"CAST(if({fits_decimal}, {column}, 0) AS DECIMAL(28, 13))",
        f"{column}_outsized": f"if({fits_decimal}, 0, {column})",
        f"{column}_n_outsized": f"int(NOT {fits_decimal})",
    }


def _range_total_sql(column: str, dtype: str) -> str:
    def delta_sql(suffix: str) -> str:
        return f"sum(if(is_end, {column}_{suffix}, -{column}_{suffix}))"

    if dtype != "double":
        return delta_sql("exact")
    return f"double({delta_sql('exact')}) + if({delta_sql('n_outsized')} > 0, {delta_sql('outsized')}, 0)"


def with_range_totals(rows: DataFrame, days: DataFrame, **columns: str) -> DataFrame:
    """Sum columns of daily aggregates over each row's material and inclusive date range.

    Each total is the difference of two running totals, regardless of range length. Duplicate ranges are
    computed once. Ranges without data get 0.
    """
    dtypes = dict(days.dtypes)
    before_start = f"{date_to_tick('forecast_start_date')} - {DAY}"
    bounds_sql = f"stack(2, {before_start}, false, greatest({before_start}, {date_to_tick('forecast_end_date')}), true) AS (anchor, is_end)"
    terms = {
        name: sql
        for column in columns.values()
        for name, sql in _running_total_terms(column, dtypes[column]).items()
    }
    running_totals = aggregate_around(
        rows.select(DATE_RANGE).distinct().selectExpr("*", bounds_sql),
        days.select("rm_id", "tick", *to_aliased_columns(terms)),
        over(UP_TO, **{name: f"sum({name})" for name in terms}),
    )
    totals = to_aliased_columns(
        {
            name: _range_total_sql(column, dtypes[column])
            for name, column in columns.items()
        }
    )
    joined = look_up(rows, running_totals.groupBy(DATE_RANGE).agg(*totals), DATE_RANGE)
    return with_columns(joined, fill_nulls_with_zero(list(columns))).select(
        *rows.columns, *columns
    )


def with_actuals(
    rows: DataFrame, days: DataFrame, output_column: str = "target"
) -> DataFrame:
    """Add the weight delivered in each row's date range, from the material's daily totals."""
    return with_range_totals(rows, days, **{output_column: "daily_weight"})
