"""Point-in-time features from a material's receipt history: weights, cadence and recent activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.functions.columns import (
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.numbers import sample_std
from supplycast.functions.times import floor_to_day, datetime_to_tick, full_days_between
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.point_in_time import (
    BEFORE,
    UP_TO,
    Span,
    aggregate_around,
    aggregate_at,
    cell_tick,
    days_between,
    last_days,
    over,
    join_feature_blocks,
)
from supplycast.operators.quantiles import exact_quantiles
from supplycast.operators.receipts import TOTAL_WEIGHT
from supplycast.operators.span_quantiles import Points
from supplycast.sources.storage import materialize

ACTIVITY_DAYS = (30, 90, 365)
CHANGE_DAYS = (30, 90)
SUMMARY_DAYS = (30, 60, 90)

# Sentinel for the days since the last delivery when there is no prior delivery.
NEVER_DELIVERED = 9999

SPAN_DAYS = full_days_between("first_tick", "last_tick")


def receipt_cell_expr(receipts: DataFrame) -> str:
    """Return the SQL for a receipt's cell (time bucket): the ``cell`` column if present, else split at midnight."""
    return "cell" if "cell" in receipts.columns else cell_tick()


def aggregate_receipts_by_cell(
    receipts: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Aggregate receipt counts, weights and time ranges per material and cell."""
    aggregates = to_aliased_columns(
        n_receipts="count(*)",
        weight=TOTAL_WEIGHT,
        first_tick="min(tick)",
        last_tick="max(tick)",
        **extra_aggregates,
    )
    return (
        receipts.groupBy("rm_id", *to_aliased_columns(cell=receipt_cell_expr(receipts)))
        .agg(*aggregates)
        .withColumnRenamed("cell", "tick")
    )


class WeightHistory:
    """Pre-aggregated receipts for computing statistics of individual receipt weights at any anchor.

    ``cells`` holds each cell's min, max and mean weight and its central moment sums. If the receipts
    have a ``position``, it also holds the mean position and its co-moment with the weight. ``points``
    holds the distinct weights of each cell.
    """

    def __init__(self, receipts: DataFrame) -> None:
        count = "count(net_weight)"
        variance = "var_pop(net_weight)"
        moments = {
            "n_weights": count,
            "lightest": "min(net_weight)",
            "heaviest": "max(net_weight)",
            # Avoid rounding error when all weights are equal, so that their variance is exactly 0.
            "mean": "if(min(net_weight) = max(net_weight), min(net_weight), avg(net_weight))",
            "m2": f"{count} * {variance}",
            "m3": f"{count} * coalesce(skewness(net_weight), 0) * pow({variance}, 1.5)",
            "m4": f"{count} * coalesce(kurtosis(net_weight) + 3, 0) * pow({variance}, 2)",
        }
        if "position" in receipts.columns:
            moments |= {
                "centre": "avg(position)",
                "tilt": f"{count} * covar_pop(position, net_weight)",
            }
        else:
            # Receipts with a position are already materialized. Others would be re-parsed for each derived table.
            receipts = materialize(receipts.select("rm_id", "tick", "net_weight"))
        self.receipts = receipts
        self.cells, self.points = run_concurrently(
            receipts.sparkSession,
            lambda: materialize(aggregate_receipts_by_cell(receipts, **moments)),
            lambda: Points(
                receipts, tick=receipt_cell_expr(receipts), value="net_weight"
            ),
        )


def weight_moment_aggregates(max_order: int) -> dict[str, str]:
    """Return aggregate expressions that merge cells into counts and power sums of ``weight - pivot``."""
    delta = "(mean - pivot)"
    power_sums = (
        f"n_weights * {delta}",
        f"m2 + n_weights * {delta} * {delta}",
        f"m3 + 3 * {delta} * m2 + n_weights * {delta} * {delta} * {delta}",
        f"m4 + 4 * {delta} * m3 + 6 * {delta} * {delta} * m2 + n_weights * {delta} * {delta} * {delta} * {delta}",
    )
    return {
        "n_receipts": "sum(n_receipts)",
        "n_weights": "sum(n_weights)",
        "weight": "sum(weight)",
        **{
            f"s{order}": f"sum({sql})"
            for order, sql in enumerate(power_sums[:max_order], 1)
        },
    }


def aggregate_full_history(
    history: WeightHistory, anchors: DataFrame, span: Span
) -> DataFrame:
    """Compute :func:`weight_moment_aggregates`, min and max weight, time range and delivery days over ``span``."""
    window = "OVER (PARTITION BY rm_id ORDER BY tick)"
    cells = with_columns(
        history.cells,
        pivot=f"first(mean, true) {window}",
        opens_day=f"coalesce(lag(tick) {window} < {floor_to_day('tick')}, true)",
    )
    time_aggregates = {
        "first_tick": "min(first_tick)",
        "last_tick": "max(last_tick)",
        "n_days": "count_if(opens_day)",
    }
    weight_bounds = {"lightest": "min(lightest)", "heaviest": "max(heaviest)"}
    return aggregate_around(
        anchors,
        cells,
        over(span, **weight_moment_aggregates(4), **weight_bounds, **time_aggregates),
    )


def weight_stats(history: WeightHistory, anchors: DataFrame) -> DataFrame:
    """Compute weight statistics, recency and cadence of the receipts strictly before each anchor."""
    median = history.points.quantiles_around(anchors, {"median": (BEFORE, 0.5)})
    mean = "try_divide(weight, n_weights)"
    std = sample_std("n_weights", "s1", "s2")
    features = {
        "n_receipts": "n_receipts",
        "days_since_last_delivery": f"coalesce({full_days_between('last_tick', 'anchor')}, {NEVER_DELIVERED})",
        "avg_weight_per_delivery": mean,
        "std_weight_per_delivery": std,
        "median_weight_per_delivery": "median",
        "max_weight_delivery": "heaviest",
        "min_weight_delivery": "lightest",
        "cv_weight": f"try_divide({std}, {mean} + 1e-6)",
        "avg_days_between_deliveries": f"CASE WHEN n_receipts > 1 THEN ({SPAN_DAYS} + 1) / n_days END",
    }
    stats = join_feature_blocks(
        aggregate_full_history(history, anchors, BEFORE), median
    )
    return stats.select(
        "rm_id", "anchor", *to_aliased_columns(fill_nulls_with_zero(features))
    )


def recent_activity(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute rolling receipt counts and weights strictly before each anchor, and period-over-period weight changes."""
    aggregates = over(BEFORE, n_ever="sum(n_receipts)")
    features = {}
    for days in ACTIVITY_DAYS:
        count_col = f"num_deliveries_last_{days}d"
        weight_col = f"weight_last_{days}d"
        aggregates |= over(
            last_days(days, "neither"),
            **{count_col: "sum(n_receipts)", weight_col: "sum(weight)"},
        )
        frequency = f"CASE WHEN n_ever > 1 THEN {count_col} / {days} END"
        features |= {
            count_col: count_col,
            weight_col: weight_col,
            f"delivery_frequency_{days}d": frequency,
        }
    for days in CHANGE_DAYS:
        aggregates[f"earlier_{days}d"] = (
            days_between(-2 * days, -days, "right"),
            "sum(weight)",
        )
        features[f"trend_last_{days}d"] = (
            f"coalesce(weight_last_{days}d, 0) - coalesce(earlier_{days}d, 0)"
        )
    features["acceleration"] = "trend_last_30d - trend_last_90d / 3"
    return aggregate_around(anchors, cells, aggregates).select(
        "rm_id", "anchor", *to_aliased_columns(fill_nulls_with_zero(features))
    )


def summarize_history(receipts: DataFrame, cutoff: date) -> DataFrame:
    """Compute statistics, recent activity and seasonal totals for each material with receipts up to the cutoff."""
    anchor = datetime_to_tick(cutoff)
    history = receipts.filter(f"tick <= {anchor}")
    in_cutoff_year = f"year(arrival_date) = {cutoff.year}"
    aggregates = over(
        UP_TO,
        total="sum(net_weight)",
        count="count(*)",
        mean="avg(net_weight)",
        std="stddev_samp(net_weight)",
        first_tick="min(tick)",
        last_tick="max(tick)",
        month_bits="bit_or(shiftleft(1, month(arrival_date)))",
        year_weight=f"sum(if({in_cutoff_year}, net_weight, NULL))",
        year_count=f"count_if({in_cutoff_year})",
    )
    recent_aggregates = {}
    for days in SUMMARY_DAYS:
        recent_aggregates |= over(
            last_days(days),
            **{
                f"weight_last_{days}d": "sum(net_weight)",
                f"deliveries_last_{days}d": "count(*)",
            },
        )
    quantiles = exact_quantiles(
        history, "net_weight", {"p50": 0.5, "p20": 0.2}, by=["rm_id"]
    )
    columns = {
        "total_historical_weight": "coalesce(total, 0)",
        "num_historical_deliveries": "count",
        "avg_delivery_weight": "mean",
        "std_delivery_weight": "std",
        "median_delivery_weight": "p50",
        "q20_delivery_weight": "p20",
        "daily_avg_weight": f"total_historical_weight / ({SPAN_DAYS} + 1)",
        **fill_nulls_with_zero(list(recent_aggregates)),
        "monthly_avg_weight": "total_historical_weight / bit_count(month_bits)",
        f"weight_{cutoff.year}": "coalesce(year_weight, 0)",
        f"deliveries_{cutoff.year}": "year_count",
    }
    stats = aggregate_at(anchor, history, aggregates | recent_aggregates)
    return stats.join(quantiles, "rm_id", "left").select(
        "rm_id", *to_aliased_columns(columns)
    )
