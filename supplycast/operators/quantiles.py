"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. This module
counts each distinct value first and computes cumulative counts across partitions, so only the
values adjacent to a target rank contribute to the final aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from supplycast.functions.columns import double, to_aliased_columns
from supplycast.operators.ranking import with_running_total


def interpolate_at_ranks(
    rows: DataFrame, value: str, ranks: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null values at the given zero-based ranks, interpolating between adjacent values.

    Each rank is a SQL expression in terms of ``n``, the number of values. Groups without values are omitted.
    """
    counts = (
        rows.select(*by, *to_aliased_columns(_value=value))
        .filter("_value IS NOT NULL")
        .groupBy(*by, "_value")
        .count()
    )
    ranked = with_running_total(counts, "count", ["_value"], by).withColumnRenamed(
        "group_total", "n"
    )

    def value_at_rank_sql(rank: str) -> str:
        return f"max(_value) FILTER (WHERE {rank} >= running_total - count AND {rank} < running_total)"

    def interpolation_sql(rank: str) -> str:
        lower = value_at_rank_sql(f"floor({rank})")
        upper = value_at_rank_sql(f"ceil({rank})")
        fraction = f"max(({rank}) - floor({rank}))"
        return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"

    return ranked.groupBy(*by).agg(
        *to_aliased_columns(
            {name: interpolation_sql(rank) for name, rank in ranks.items()}
        )
    )


def exact_quantiles(
    rows: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one column per quantile."""
    return interpolate_at_ranks(
        rows,
        value,
        {name: f"{double(q)} * (n - 1)" for name, q in quantiles.items()},
        by,
    )
