"""Filter receival records to valid receipts and aggregate them by day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.functions.columns import (
    prevent_filter_pushdown,
    to_aliased_columns,
    with_columns,
)
from supplycast.functions.times import (
    date_to_tick,
    timestamp_literal,
    timestamp_to_tick,
)

TOTAL_WEIGHT = "coalesce(sum(net_weight), 0)"


def get_valid_receipts(receivals: DataFrame) -> DataFrame:
    """Return rows with a material and an arrival time, adding their UTC ``arrival_date`` and ``tick``.

    Rows are neither filtered by status nor deduplicated. Missing weights stay null: they add
    nothing to totals and are excluded from weight statistics.
    """
    material_receivals = prevent_filter_pushdown(
        receivals.filter("rm_id IS NOT NULL"), "date_arrival"
    )
    return with_columns(
        material_receivals.filter("date_arrival IS NOT NULL"),
        arrival_date="CAST(date_arrival AS DATE)",
        tick=timestamp_to_tick("date_arrival"),
    )


def get_rejected_receivals(
    receivals: DataFrame, arrival: str = "date_arrival"
) -> DataFrame:
    """Return invalid rows with their rejection ``reason``. ``arrival`` is the parsed arrival timestamp."""
    reason = (
        "CASE WHEN rm_id IS NULL THEN 'missing_material'"
        f" WHEN {arrival} IS NULL THEN 'unreadable_arrival' END"
    )
    return with_columns(receivals, reason=reason).filter("reason IS NOT NULL")


def receipts_between(receipts: DataFrame, start: date, end: date) -> DataFrame:
    """Return receipts from ``start`` (inclusive) to ``end`` (exclusive). Dates are treated as midnight."""
    return receipts.filter(
        f"date_arrival >= {timestamp_literal(start)} AND date_arrival < {timestamp_literal(end)}"
    )


def aggregate_daily_receipts(receipts: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate receipts by material and UTC day into ``daily_weight``, ``n_receipts`` and ``tick``.

    A material has at most one row per calendar day regardless of its receipt count,
    so the result is safe to window or collect by material.
    """
    daily_totals = receipts.groupBy(
        "rm_id", *to_aliased_columns(date="arrival_date")
    ).agg(
        *to_aliased_columns(
            daily_weight=TOTAL_WEIGHT, n_receipts="count(*)", **extra_aggregates
        )
    )
    return with_columns(daily_totals, tick=date_to_tick("date"))
