"""Summary statistics and histograms of a numeric column, such as forecasts, labels or residuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.numbers import is_finite
from supplycast.operators.partitioning import look_up
from supplycast.operators.quantiles import exact_quantiles
from supplycast.sources.storage import materialize

HISTOGRAM_BINS = 50

# Each scale is a SQL template for a monotonically increasing transform. The log scale suits positive values only.
LINEAR_SCALE = {"linear": "{}"}
SCALES = {**LINEAR_SCALE, "log": "ln(1 + {})"}


def describe(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's row count, plus summary statistics and exact quartiles of its finite values."""
    values_df = df.select(
        *by, *to_aliased_columns(value=f"if({is_finite(column)}, {column}, NULL)")
    )
    count_exprs = {
        "n_rows": "count(*)",
        "n_values": "count(value)",
        "n_zero": "count_if(value = 0)",
    }
    stat_exprs = {
        "mean_value": "avg(value)",
        "std_value": "stddev_samp(value)",
        "min_value": "min(value)",
    }
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    summary_df = values_df.groupBy(*by).agg(
        *to_aliased_columns(count_exprs | stat_exprs, max_value="max(value)")
    )
    return summary_df.join(
        exact_quantiles(values_df, "value", quartiles, by), list(by), "left"
    ).select(
        *by,
        *count_exprs,
        *stat_exprs,
        *quartiles,
        "max_value",
        *to_aliased_columns(zero_share="try_divide(n_zero, n_values)"),
    )


def compute_histograms(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    scales: Mapping[str, str] = SCALES,
) -> DataFrame:
    """Count finite values in equal-width bins per group and scale, including empty bins.

    A group with a single distinct value uses a range of width 1 centered on that value.
    """

    def build_stack_expr(**columns: str) -> str:
        row_exprs = (
            ", ".join([f"'{scale}'", *map(template.format, columns.values())])
            for scale, template in scales.items()
        )
        return f"stack({len(scales)}, {', '.join(row_exprs)}) AS (scale, {', '.join(columns)})"

    values_df = df.filter(is_finite(column)).select(
        *by, *to_aliased_columns(value=column)
    )
    # Materialize the bounds so Spark knows their size and can avoid shuffling the values by group.
    bounds_df = materialize(
        values_df.groupBy(*by).agg(
            *to_aliased_columns(least="min(value)", most="max(value)")
        )
    )

    scaled_df = look_up(values_df, bounds_df, by).selectExpr(
        *by, build_stack_expr(x="value", low="least", high="most")
    )
    bin_expr = f"if(low = high, {bins // 2}, least({bins - 1}, floor({bins} * (x - low) / (high - low))))"
    counts_df = scaled_df.groupBy(
        *by, "scale", *to_aliased_columns(bin=f"CAST({bin_expr} AS INT)")
    ).count()

    ranges_df = bounds_df.selectExpr(*by, build_stack_expr(low="least", high="most"))
    ranges_df = with_columns(
        ranges_df,
        margin="if(low = high, 0.5D, 0)",
        start="low - margin",
        width="high + margin - start",
    )
    all_bins_df = with_columns(ranges_df, bin=f"explode(sequence(0, {bins - 1}))")
    edge_cols = to_aliased_columns(
        lower_edge=f"start + bin * width / {bins}",
        upper_edge=f"start + (bin + 1) * width / {bins}",
    )
    return all_bins_df.join(counts_df, [*by, "scale", "bin"], "left").select(
        *by,
        "scale",
        "bin",
        *edge_cols,
        *to_aliased_columns(n_values="coalesce(count, 0)"),
    )
