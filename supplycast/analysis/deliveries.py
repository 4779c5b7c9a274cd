"""Summaries of the delivery history available for forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.features.history import SPAN_DAYS
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.times import datetime_to_tick, tick_to_timestamp
from supplycast.operators.partitioning import look_up
from supplycast.operators.quantiles import exact_quantiles
from supplycast.operators.ranking import top_rows, with_running_total
from supplycast.operators.receipts import TOTAL_WEIGHT, receipts_between
from supplycast.sources.storage import materialize

# Day-of-month predicates for each part of the month.
MONTH_PARTS = {"first_10": "day <= 10", "first_20": "day <= 20", "after_20": "day > 20"}


def aggregate_weights_by_timestamp(receipts_df: DataFrame) -> DataFrame:
    """Aggregate by material and arrival timestamp. Receipts of one load share a timestamp regardless of UTC offset."""
    agg_exprs = to_aliased_columns(
        weight=TOTAL_WEIGHT,
        n_receipts="count(*)",
        n_orders="count(DISTINCT purchase_order_id)",
    )
    return receipts_df.groupBy("rm_id", "date_arrival").agg(*agg_exprs)


def aggregate_weights_by_year(receipts_df: DataFrame) -> DataFrame:
    """Compute statistics of non-null weights per material and UTC year."""
    return receipts_df.groupBy(
        "rm_id", *to_aliased_columns(year="year(arrival_date)")
    ).agg(
        *to_aliased_columns(
            total_weight=TOTAL_WEIGHT,
            num_deliveries="count(net_weight)",
            avg_weight="avg(net_weight)",
            std_weight="stddev_samp(net_weight)",
        )
    )


def aggregate_weights_by_month(receipts_df: DataFrame) -> DataFrame:
    """Sum each material's weight by month from its first receipt to its last, filling missing months with 0."""
    monthly_df = receipts_df.groupBy(
        "rm_id", *to_aliased_columns(month="trunc(arrival_date, 'month')")
    ).agg(*to_aliased_columns(weight=TOTAL_WEIGHT))
    next_month_expr = "lead(month) OVER (PARTITION BY rm_id ORDER BY month)"
    monthly_df = with_columns(monthly_df, following=next_month_expr)
    gap_months_expr = "coalesce(12 * (year(following) - year(month)) + month(following) - month(month) - 1, 0)"
    return with_columns(
        monthly_df, step=f"explode(sequence(0, {gap_months_expr}))"
    ).select(
        "rm_id",
        *to_aliased_columns(
            month_end="last_day(add_months(month, step))",
            total_weight="if(step = 0, weight, 0)",
        ),
    )


def get_top_materials(
    receivals_df: DataFrame, n_by_weight: int, n_by_receipts: int
) -> DataFrame:
    """Return the top materials by total weight and by receipt count, breaking ties by ascending id."""
    valid_df = receivals_df.filter("rm_id IS NOT NULL")
    totals_df = valid_df.groupBy("rm_id").agg(
        *to_aliased_columns(total_weight=TOTAL_WEIGHT, n_receipts="count(*)")
    )

    def rank_materials(name: str, top_n: int, metric: str) -> DataFrame:
        return top_rows(totals_df, top_n, metric, "rm_id", "place").selectExpr(
            f"'{name}' AS ranking", "place", *totals_df.columns
        )

    return rank_materials("weight", n_by_weight, "total_weight").union(
        rank_materials("receipts", n_by_receipts, "n_receipts")
    )


def compute_cumulative_weights(
    receipts_df: DataFrame, start: date, end: date, top_n: int
) -> DataFrame:
    """Compute cumulative weight by arrival timestamp for the ``top_n`` materials by weight in ``[start, end)``."""
    period_df = receipts_between(receipts_df, start, end)
    arrivals_df = materialize(
        period_df.groupBy("rm_id", "date_arrival").agg(
            *to_aliased_columns(weight=TOTAL_WEIGHT)
        )
    )
    totals_df = arrivals_df.groupBy("rm_id").agg(
        *to_aliased_columns(total="sum(weight)")
    )
    ranks_df = top_rows(totals_df, top_n, "total", "rm_id", "material_rank").drop(
        "total"
    )
    top_arrivals_df = look_up(arrivals_df, ranks_df, ["rm_id"], "inner")
    return with_running_total(
        top_arrivals_df, "weight", ["date_arrival"], by=["rm_id"]
    ).selectExpr(
        "rm_id",
        "date_arrival",
        "material_rank",
        "weight",
        "running_total AS cumulative_weight",
    )


def compute_quantile_ratios(receivals_df: DataFrame, min_rows: int) -> DataFrame:
    """Return one row with the average mean weight, lower quantiles and their ratios for materials with enough rows."""
    valid_df = receivals_df.filter("rm_id IS NOT NULL")
    means_df = (
        valid_df.groupBy("rm_id")
        .agg(*to_aliased_columns(n_rows="count(*)", mean="avg(net_weight)"))
        .filter(f"n_rows >= {min_rows}")
    )
    quantiles = {"p10": 0.1, "p20": 0.2, "p30": 0.3, "median": 0.5}
    stats_df = means_df.join(
        exact_quantiles(valid_df, "net_weight", quantiles, by=["rm_id"]),
        "rm_id",
        "left",
    )
    avg_exprs = {f"avg_{stat}": f"avg({stat})" for stat in ("mean", *quantiles)}
    ratio_exprs = {
        f"{stat}_ratio": f"try_divide(avg({stat}), avg(mean))"
        for stat in ("p10", "p20")
    }
    return stats_df.agg(
        *to_aliased_columns({"n_materials": "count(*)"} | avg_exprs | ratio_exprs)
    )


def compute_monthly_patterns(receipts_df: DataFrame) -> DataFrame:
    """Summarize intra-month arrivals per material and calendar month, with overall recency and frequency."""
    agg_exprs = {"n_receipts": "count(*)", "avg_weight": "avg(net_weight)"}
    for part, predicate in MONTH_PARTS.items():
        agg_exprs[f"n_{part}"] = f"count_if({predicate})"
        agg_exprs[f"weight_{part}"] = (
            f"coalesce(sum(net_weight) FILTER (WHERE {predicate}), 0)"
        )
    date_parts_df = with_columns(
        receipts_df, month="month(arrival_date)", day="dayofmonth(arrival_date)"
    )
    monthly_df = date_parts_df.groupBy("rm_id", "month").agg(
        *to_aliased_columns(agg_exprs, earliest="min(tick)", latest="max(tick)")
    )

    material_window = "OVER (PARTITION BY rm_id)"
    monthly_df = with_columns(
        monthly_df,
        first_tick=f"min(earliest) {material_window}",
        last_tick=f"max(latest) {material_window}",
        n_ever=f"sum(n_receipts) {material_window}",
    )
    activity_cols = to_aliased_columns(
        last_arrival=tick_to_timestamp("last_tick"),
        receipts_per_year=f"try_divide(365 * n_ever, {SPAN_DAYS})",
    )
    return monthly_df.select("rm_id", "month", *agg_exprs, *activity_cols)


def find_materials_without_history(
    tasks_df: DataFrame, receivals_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the materials to forecast that have no receipts at or before the cutoff, with a reason code."""
    cutoff_predicate = (
        f"date_arrival <= {tick_to_timestamp(str(datetime_to_tick(cutoff)))}"
    )
    history_counts_df = receivals_df.groupBy("rm_id").agg(
        *to_aliased_columns(n_history=f"count_if({cutoff_predicate})")
    )
    materials_df = (
        tasks_df.groupBy("rm_id")
        .agg(*to_aliased_columns(n_tasks="count(*)"))
        .join(history_counts_df, "rm_id", "left")
    )
    return materials_df.filter("coalesce(n_history, 0) = 0").select(
        "rm_id",
        "n_tasks",
        *to_aliased_columns(
            reason="if(n_history IS NULL, 'never_received', 'no_history')"
        ),
    )
