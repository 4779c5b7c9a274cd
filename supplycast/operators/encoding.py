"""Mode aggregation and label encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.partitioning import look_up
from supplycast.operators.ranking import with_position


def most_frequent(value: str, count: str = "count") -> str:
    """Build a SQL aggregate for the non-null mode of pre-counted values; ties go to the smallest value.

    Counting first avoids holding all of a group's distinct values in a single aggregation buffer.
    """
    return f"(min(named_struct('rarity', -{count}, 'value', {value})) FILTER (WHERE {value} IS NOT NULL)).value"


def with_sorted_codes(
    df: DataFrame, reference_df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Label-encode ``df`` from 0 using the values in ``reference_df``, sorted as strings; unseen values get -1."""
    categories = with_columns(
        reference_df.select(input_col).dropna().distinct(),
        _text=f"CAST({input_col} AS STRING)",
    )
    codes = with_position(categories, ["_text"]).selectExpr(
        input_col, f"position AS {output_col}"
    )
    return look_up(df, codes, [input_col]).fillna({output_col: -1})


def with_appearance_codes(
    df: DataFrame, columns: Sequence[str], order: str, missing: str
) -> DataFrame:
    """Label-encode string columns as ``COLUMN_code``, numbering values from 0 by first appearance in ``order``.

    Nulls are treated as ``missing``. The codes for all columns are computed in one pass.
    """
    unpivoted_df = df.fillna(missing, list(columns)).unpivot(
        order, list(columns), "_column", "_value"
    )
    first_occurrences = unpivoted_df.groupBy("_column", "_value").agg(
        *to_aliased_columns(_first=f"min({order})")
    )
    codes = with_position(first_occurrences, ["_first"], by=["_column"])
    for column in columns:
        column_codes = codes.filter(f"_column = '{column}'").selectExpr(
            "_value", f"position AS {column}_code"
        )
        keyed_df = with_columns(df, _value=column).fillna(missing, ["_value"])
        df = look_up(keyed_df, column_codes, ["_value"]).drop("_value")
    return df
