"""Purchase order and material catalogue jobs, at order and material level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF
from supplycast.features.fulfilment import (
    material_orders,
    reconcile,
    reliability_summary,
)
from supplycast.features.metadata import hash_encode_attributes, build_static_metadata
from supplycast.features.order_book import (
    compute_due_buckets_at_cutoff,
    aggregate_open_orders,
)
from supplycast.features.order_links import (
    join_all_linked_materials,
    join_modal_material,
    join_on_product_version,
    get_dated_orders,
)
from supplycast.features.punctuality import compute_on_time_delivery
from supplycast.sources.tables import Inputs

_ITEM = ("purchase_order_id", "purchase_order_item_no", "product_id")


def orders_by_modal_material(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each order to the most frequently received material for its product."""
    inputs = Inputs(spark, input_dir)
    orders = inputs.orders.select(*_ITEM, "quantity", "delivery_date")
    return join_modal_material(orders, inputs.receipts).select(
        *_ITEM, "rm_id", "quantity", "delivery_date"
    )


def orders_by_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each order to every material listed in the catalogue for its product version."""
    inputs = Inputs(spark, input_dir)
    orders = inputs.orders.select(
        *_ITEM, "product_version", "quantity", "delivery_date"
    )
    joined = join_on_product_version(orders, inputs.materials)
    return joined.select(
        *_ITEM, "product_version", "rm_id", "quantity", "delivery_date"
    )


def orders_by_product_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each order to every material ever received for its product."""
    inputs = Inputs(spark, input_dir)
    orders = inputs.orders.select(*_ITEM, "quantity", "delivery_date")
    return join_all_linked_materials(orders, inputs.receivals).select(
        *_ITEM, "rm_id", "quantity", "delivery_date"
    )


def order_fulfilment(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each order due by ``cutoff`` with the weight received against it."""
    inputs = Inputs(spark, input_dir)
    return reconcile(
        material_orders(inputs.orders, inputs.receipts), inputs.receipts, cutoff
    )


def order_reliability(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return fill rate and lead time statistics for past orders, per material."""
    return reliability_summary(order_fulfilment(spark, input_dir, cutoff))


def order_due_buckets(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the open order quantity per material, bucketed by days until due."""
    inputs = Inputs(spark, input_dir)
    return compute_due_buckets_at_cutoff(
        join_modal_material(get_dated_orders(inputs.orders), inputs.receipts), cutoff
    )


def open_order_book(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate open orders per material, across all products linked to it in the receivals."""
    inputs = Inputs(spark, input_dir)
    return aggregate_open_orders(inputs.orders, inputs.receivals, cutoff)


def supplier_punctuality(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the on-time share of ordered quantity and the share of rush orders, per supplier and material."""
    inputs = Inputs(spark, input_dir)
    return compute_on_time_delivery(inputs.orders, inputs.receipts, cutoff)


def material_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each material's modal catalogue attributes, their codes, and distinct supplier and carrier counts."""
    inputs = Inputs(spark, input_dir)
    return build_static_metadata(
        inputs.materials, inputs.receipts, inputs.transportation
    )


def category_hash_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hash-encode each material's alloy and format as deterministic bucket codes."""
    return hash_encode_attributes(Inputs(spark, input_dir).materials)
