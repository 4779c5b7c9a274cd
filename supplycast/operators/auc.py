"""Exact area under the ROC curve at any scale. Spark ML's evaluator approximates it by binning the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns
from supplycast.operators.ranking import with_running_total


def exact_auc(
    df: DataFrame,
    score: str,
    is_positive: str,
    by: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute ``auc`` per group: the fraction of (positive, negative) pairs in which the positive row scores higher.

    Ties count as half, and the result is null if there are no pairs. Rows with a null score or label are ignored.
    Pairs are never generated: rows are counted per distinct score, and the counts are accumulated across partitions.
    Scores that are equal when rounded to ``decimals`` are tied. Rounding is slow, so it runs once per distinct score.
    """
    scored_df = df.select(
        *by, *to_aliased_columns(_score=score, _positive=is_positive)
    ).filter("_score IS NOT NULL")
    class_count_exprs = to_aliased_columns(
        positives="count_if(_positive)", negatives="count_if(NOT _positive)"
    )
    counts = scored_df.groupBy(*by, "_score").agg(*class_count_exprs)
    if decimals is not None:
        by_rounded_score = counts.groupBy(
            *by, *to_aliased_columns(_score=f"round(_score, {decimals})")
        )
        counts = by_rounded_score.agg(
            *to_aliased_columns(positives="sum(positives)", negatives="sum(negatives)")
        )
    ranked_df = with_running_total(counts, "negatives", ["_score"], by)
    twice_u_statistic = "sum(CAST(positives AS DECIMAL(18)) * CAST(2 * running_total - negatives AS DECIMAL(19)))"
    auc_expr = f"try_divide(CAST({twice_u_statistic} AS DOUBLE), 2D * sum(positives) * sum(negatives))"
    return ranked_df.groupBy(*by).agg(*to_aliased_columns(auc=auc_expr))
