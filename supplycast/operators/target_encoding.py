"""Point-in-time target encoding of categorical columns (Micci-Barreca, 2001).

A plain per-category mean includes each row's own label, which causes target leakage. Here each row is encoded
using only the labels known as of its date. Labels are pre-aggregated by category and day before the running
totals are computed, so even a heavily skewed category has at most one row per day in its window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.functions.columns import double, to_aliased_columns, with_columns
from supplycast.functions.numbers import is_finite
from supplycast.operators.partitioning import look_up
from supplycast.sources.storage import materialize

# Smoothing strength: at this label count, the category mean and the global mean have equal weight.
PRIOR_ROWS = 20

# Constant category shared by all rows, used to compute the global mean.
_OVERALL = "''"


def _explode_categories(
    df: DataFrame, columns: Sequence[str], date_col: str, label: str
) -> DataFrame:
    stack_args = [
        f"{index}, CAST({column} AS STRING)" for index, column in enumerate(columns)
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (_column, _value)"
    )
    unpivoted_df = df.selectExpr(
        stack_expr, f"{date_col} AS _day", f"CAST({label} AS DOUBLE) AS _label"
    )
    return unpivoted_df.dropna(subset=["_value", "_day"])


def with_target_encoding(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    label_date_col: str,
    as_of_col: str,
    prior_rows: float = PRIOR_ROWS,
) -> DataFrame:
    """Target-encode ``columns`` using labels whose ``label_date_col`` is on or before each row's ``as_of_col``.

    ``overall_code`` is the global mean of those labels, or 0 if there are none. ``COLUMN_support`` counts the labels
    in the row's category, and ``COLUMN_code`` is their mean, smoothed with ``prior_rows`` pseudo-observations of the
    global mean. Null and unseen categories therefore get the global mean. Rows without a finite label are encoded
    but do not contribute to the statistics.
    """
    if prior_rows <= 0:
        raise SettingError(f"prior_rows must be above 0, not {prior_rows}.")
    categories = [_OVERALL, *columns]
    labels_df = _explode_categories(
        df.filter(is_finite(label)), categories, label_date_col, label
    )
    events_df = labels_df.union(_explode_categories(df, categories, as_of_col, "NULL"))
    daily_df = events_df.groupBy("_column", "_value", "_day").agg(
        *to_aliased_columns(_total="sum(_label)", _count="count(_label)")
    )
    window = "OVER (PARTITION BY _column, _value ORDER BY _day)"
    running_totals = to_aliased_columns(
        _total=f"coalesce(sum(_total) {window}, 0)", _count=f"sum(_count) {window}"
    )
    cumulative_df = materialize(
        daily_df.select("_column", "_value", "_day", *running_totals)
    )

    def encode_column(
        input_df: DataFrame, index: int, output_exprs: dict[str, str]
    ) -> DataFrame:
        keyed_df = with_columns(
            input_df, _value=f"CAST({categories[index]} AS STRING)", _day=as_of_col
        )
        joined_df = look_up(
            keyed_df,
            cumulative_df.filter(f"_column = {index}").drop("_column"),
            ["_value", "_day"],
        )
        return with_columns(
            joined_df.fillna(0, ["_total", "_count"]), output_exprs
        ).drop("_value", "_day", "_total", "_count")

    encoded_df = encode_column(df, 0, {"overall_code": "_total / greatest(_count, 1)"})
    smoothed_mean = f"(_total + {double(prior_rows)} * overall_code) / (_count + {double(prior_rows)})"
    for index, column in enumerate(columns, 1):
        encoded_df = encode_column(
            encoded_df,
            index,
            {f"{column}_support": "_count", f"{column}_code": smoothed_mean},
        )
    return encoded_df
