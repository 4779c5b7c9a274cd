"""Joins that map orders, which are keyed by product, to the materials that forecasts are keyed by."""

from __future__ import annotations

from pyspark.sql import DataFrame

from supplycast.functions.columns import (
    prevent_filter_pushdown,
    to_aliased_columns,
    with_columns,
)
from supplycast.functions.times import timestamp_to_tick
from supplycast.operators.encoding import most_frequent
from supplycast.operators.partitioning import fan_out, look_up


def get_dated_orders(orders: DataFrame, with_creation: bool = False) -> DataFrame:
    """Return orders with a valid due time, adding the ``due`` tick and optionally the ``created`` tick."""
    tick_exprs = {"due": timestamp_to_tick("delivery_date")}
    if with_creation:
        tick_exprs["created"] = timestamp_to_tick("created_date_time")
    return prevent_filter_pushdown(
        with_columns(orders, tick_exprs), *tick_exprs
    ).filter("due IS NOT NULL")


def join_modal_material(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join each order to the material its product was most often received as, dropping unmatched orders."""
    counts = (
        receipts.filter("product_id IS NOT NULL").groupBy("product_id", "rm_id").count()
    )
    modal_materials = counts.groupBy("product_id").agg(
        *to_aliased_columns(rm_id=most_frequent("rm_id"))
    )
    return look_up(orders, modal_materials, ["product_id"], "inner")


def join_on_product_version(orders: DataFrame, materials: DataFrame) -> DataFrame:
    """Join each order to every catalog material with the same product and version.

    The join is null-safe: a null product or version matches a null in the catalog.
    """
    join_key = to_aliased_columns(_version="struct(product_id, product_version)")
    version_materials = (
        materials.filter("rm_id IS NOT NULL").select(*join_key, "rm_id").distinct()
    )
    return fan_out(orders.select("*", *join_key), version_materials, ["_version"]).drop(
        "_version"
    )


def get_product_material_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct non-null product-material pairs. An order counts in full for each linked material."""
    return pairs.select("product_id", "rm_id").dropna().distinct()


def join_all_linked_materials(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each order to every material linked to its product by :func:`get_product_material_pairs`."""
    return fan_out(orders, get_product_material_pairs(pairs), ["product_id"])
