"""Exploratory reports on the delivery history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis import deliveries
from supplycast.defaults import CUTOFF
from supplycast.features.delivery_days import delivery_days_with_orders
from supplycast.features.distribution import compute_approx_percentiles
from supplycast.features.history import summarize_history
from supplycast.features.partners import sketched_partner_counts
from supplycast.sources.tables import Inputs


def arrival_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate weight, receipt count and distinct order count by material and arrival timestamp."""
    return deliveries.aggregate_weights_by_timestamp(Inputs(spark, input_dir).receipts)


def daily_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate weight, receipt count and distinct order count by material and delivery date."""
    return delivery_days_with_orders(Inputs(spark, input_dir).receipts).drop("tick")


def monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate delivered weight by material and month, filling missing months with zero."""
    return deliveries.aggregate_weights_by_month(Inputs(spark, input_dir).receipts)


def yearly_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weight statistics per material and year."""
    return deliveries.aggregate_weights_by_year(Inputs(spark, input_dir).receipts)


def material_history_summary(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute per-material delivery statistics, recent activity and seasonal totals as of the start of ``cutoff``."""
    return summarize_history(Inputs(spark, input_dir).receipts, cutoff)


def top_materials(
    spark: SparkSession, input_dir: str, heaviest: int = 10, most_received: int = 1
) -> DataFrame:
    """Return the top materials by total weight and by receipt count."""
    return deliveries.get_top_materials(
        Inputs(spark, input_dir).receivals, heaviest, most_received
    )


def top_cumulative_curves(
    spark: SparkSession,
    input_dir: str,
    start: date = date(2014, 1, 1),
    end: date = date(2014, 5, 31),
    materials: int = 5,
) -> DataFrame:
    """Compute cumulative delivery curves of the top materials by weight in a date range, for plotting."""
    return deliveries.compute_cumulative_weights(
        Inputs(spark, input_dir).receipts, start, end, materials
    )


def quantile_ratio_report(
    spark: SparkSession, input_dir: str, min_rows: int = 11
) -> DataFrame:
    """Compute the ratios of low receipt weight quantiles to the mean, to guide how conservative forecasts should be."""
    return deliveries.compute_quantile_ratios(
        Inputs(spark, input_dir).receivals, min_rows
    )


def month_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each material's arrival pattern within each calendar month and its latest arrival.

    Useful for explaining zero forecasts.
    """
    return deliveries.compute_monthly_patterns(Inputs(spark, input_dir).receipts)


def uncovered_materials(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the materials to forecast that have no history and therefore fall back to defaults."""
    inputs = Inputs(spark, input_dir)
    return deliveries.find_materials_without_history(
        inputs.tasks, inputs.receivals, cutoff
    )


def approx_weight_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of receipt weight per material in a single pass."""
    return compute_approx_percentiles(Inputs(spark, input_dir).receipts)


def approx_partner_diversity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of suppliers, orders, carriers and vehicles per material in a single pass."""
    inputs = Inputs(spark, input_dir)
    return sketched_partner_counts(inputs.receivals, inputs.transportation)
