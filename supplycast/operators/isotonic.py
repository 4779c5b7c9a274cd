"""Isotonic regression: the least-squares non-decreasing fit to an ordered series."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.partitioning import look_up
from supplycast.operators.shipping import register_module_by_value
from supplycast.sources.storage import materialize

register_module_by_value(__name__)


def pool_adjacent_violators(
    totals: Sequence[float], counts: Sequence[int]
) -> np.ndarray:
    """Compute each step's fitted mean from the sum and count of its values, in linear time (Ayer et al., 1955)."""
    pools: list[tuple[float, int, int]] = []
    for total, count in zip(totals, counts):
        n_steps = 1
        while pools and pools[-1][0] / pools[-1][1] > total / count:
            previous = pools.pop()
            total, count, n_steps = (
                previous[0] + total,
                previous[1] + count,
                previous[2] + n_steps,
            )
        pools.append((total, count, n_steps))
    return np.repeat(
        [total / count for total, count, _ in pools], [n_steps for *_, n_steps in pools]
    )


def _fit_isotonic_curves(curves: pa.Array) -> pa.Array:
    steps = curves.flatten()
    offsets = curves.offsets.to_numpy() - curves.offsets.to_numpy()[0]
    totals, counts = (
        steps.field(name).to_numpy().tolist() for name in ("total", "count")
    )
    fitted = [
        pool_adjacent_violators(totals[start:end], counts[start:end])
        for start, end in pairwise(offsets)
    ]
    return pa.ListArray.from_arrays(offsets, np.concatenate(fitted))


def with_isotonic(
    df: DataFrame, value_col: str, order: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the closest fit to ``value_col`` that is non-decreasing in ``order`` per curve ``by``.

    Rows with equal ``order`` form a step and get the same fitted value. Rows are weighted equally, so each curve's
    sum is preserved. Curves that already satisfy these constraints keep their exact values, as do rows with a
    null value, order or key.

    Rows are pre-aggregated per step, so a task holds only a curve's steps rather than its rows, and only curves
    with violations are sent from the JVM to Python. ``df`` is read twice, so it should be materialized.
    """
    step_keys = [*by, order]
    agg_exprs = to_aliased_columns(
        total=f"sum({value_col})",
        count="count(*)",
        least=f"min({value_col})",
        most=f"max({value_col})",
    )
    steps = df.dropna(subset=[*step_keys, value_col]).groupBy(step_keys).agg(*agg_exprs)
    sorted_steps_expr = (
        f"sort_array(collect_list(struct({order} AS place, total, count, least, most)))"
    )
    curves = steps.groupBy(*by).agg(*to_aliased_columns(steps=sorted_steps_expr))
    is_violation = (
        "(step, n) -> step.least < greatest(step.most, get(steps, n - 1).most)"
    )
    violating_curves = curves.filter(f"size(filter(steps, {is_violation})) > 0")

    fitted_curves = violating_curves.withColumn(
        "fitted", F.arrow_udf(_fit_isotonic_curves, "array<double>")("steps")
    )
    corrections = fitted_curves.selectExpr(
        *by, f"inline(arrays_zip(steps.place, fitted)) AS ({order}, _repaired)"
    )
    joined_df = look_up(df, materialize(corrections), step_keys)
    return with_columns(
        joined_df,
        {output_col: f"nvl2({value_col}, coalesce(_repaired, {value_col}), NULL)"},
    ).drop("_repaired")
