"""Winsorising: clip each column's values to its lower and upper quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from supplycast.errors import SettingError
from supplycast.functions.columns import array_of, with_columns
from supplycast.functions.numbers import clip, is_finite
from supplycast.operators.quantiles import exact_quantiles

LOW, HIGH = 0.01, 0.99

# Column name -> (lower bound, upper bound).
Limits = Mapping[str, tuple[float, float]]


def fit_limits(
    df: DataFrame, columns: Sequence[str], low: float = LOW, high: float = HIGH
) -> Limits:
    """Compute the exact ``low`` and ``high`` quantiles of each column's finite values.

    All columns are ranked in one grouped computation. Columns with no finite values are omitted.
    """
    if not 0 <= low <= high <= 1:
        raise SettingError(
            f"The quantiles must rise from 0 to 1, which {low} and {high} do not."
        )
    array_expr = array_of(f"CAST(`{name}` AS DOUBLE)" for name in columns)
    values_df = df.selectExpr(f"posexplode({array_expr}) AS (number, value)").filter(
        is_finite("value")
    )
    quantiles_df = exact_quantiles(
        values_df, "value", {"low": low, "high": high}, ["number"]
    )
    return {
        columns[index]: (lower, upper)
        for index, lower, upper in sorted(quantiles_df.collect())
    }


def clip_to_limits(df: DataFrame, limits: Limits) -> DataFrame:
    """Cast the columns in ``limits`` to double and clip them. Nulls are preserved and NaN becomes null."""
    value_exprs = {name: f"nanvl(CAST(`{name}` AS DOUBLE), NULL)" for name in limits}
    return with_columns(
        df, {name: clip(value_exprs[name], *bounds) for name, bounds in limits.items()}
    )
