"""Supplier on-time delivery metrics, measured against order due dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.times import DAY, date_literal, timestamp_to_tick
from supplycast.operators.partitioning import look_up
from supplycast.operators.receipts import TOTAL_WEIGHT

# A rush order has a lead time (creation to due time) of less than this many days.
RUSH_DAYS = 7

_ORDER_ITEM_KEYS = ["purchase_order_id", "purchase_order_item_no"]
_SUPPLIER_MATERIAL_KEYS = ["supplier_id", "rm_id"]


def get_latest_order_items(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order item, breaking ties by greatest quantity, due time and creation time."""
    latest = to_aliased_columns(
        latest="max(struct(modified_date_time, quantity, delivery_date, created_date_time))"
    )
    return (
        orders.dropna(subset=_ORDER_ITEM_KEYS)
        .groupBy(_ORDER_ITEM_KEYS)
        .agg(*latest)
        .select(*_ORDER_ITEM_KEYS, "latest.*")
    )


def compute_on_time_delivery(
    orders: DataFrame, receipts: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the weight delivered on time per supplier and material, for items due on or before the cutoff.

    An item counts in full for every supplier and material that delivered against it.
    """
    due_columns = to_aliased_columns(
        due_date="CAST(delivery_date AS DATE)",
        rushed=f"int({timestamp_to_tick('delivery_date')} - {timestamp_to_tick('created_date_time')} < {RUSH_DAYS * DAY})",
    )
    items = get_latest_order_items(orders).select(
        *_ORDER_ITEM_KEYS, "quantity", *due_columns
    )
    items = items.filter(f"quantity > 0 AND due_date <= {date_literal(cutoff)}")

    valid_receipts = receipts.dropna(subset=[*_ORDER_ITEM_KEYS, "supplier_id"])
    daily_receipts = valid_receipts.groupBy(
        *_ORDER_ITEM_KEYS, *_SUPPLIER_MATERIAL_KEYS, "arrival_date"
    ).agg(*to_aliased_columns(weight=TOTAL_WEIGHT))
    weight_aggregates = to_aliased_columns(
        weight="sum(weight)", on_time="sum(if(arrival_date <= due_date, weight, 0))"
    )
    per_item = (
        look_up(daily_receipts, items, _ORDER_ITEM_KEYS, "inner")
        .groupBy(*_ORDER_ITEM_KEYS, *_SUPPLIER_MATERIAL_KEYS, "quantity", "rushed")
        .agg(*weight_aggregates)
    )
    metrics = to_aliased_columns(
        n_items="count(*)",
        ordered_quantity="sum(quantity)",
        received_weight="sum(weight)",
        on_time_weight="sum(on_time)",
        on_time_ratio="sum(on_time) / sum(quantity)",
        rush_share="avg(rushed)",
    )
    return per_item.groupBy(_SUPPLIER_MATERIAL_KEYS).agg(*metrics)
