"""DuckDB SQL equivalents of the order and catalogue jobs."""

from supplycast.plans.tables_sql import (
    CUTOFF,
    RECEIPTS,
    TYPED_ORDERS,
    comma_join,
    elapsed_days_sql,
)

MODAL_ORDERS = f"""
    SELECT *, {elapsed_days_sql('created_date_time', 'delivery_date')} AS lead_time_days
    FROM ({TYPED_ORDERS}) JOIN (
        SELECT product_id, rm_id FROM ({RECEIPTS}) GROUP BY product_id, rm_id
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, rm_id) = 1) USING (product_id)"""

# Point-in-time predicate for ``order_filter``: keep only orders placed on or before the anchor date.
PLACED_BY_ANCHOR = "CAST(created_date_time AS DATE) <= anchor"

_AT_CUTOFF = f"SELECT DISTINCT rm_id, {CUTOFF} AS anchor FROM receivals"

ORDERS_BY_MODAL_MATERIAL = f"""
    SELECT purchase_order_id, purchase_order_item_no, product_id, rm_id, quantity, delivery_date
    FROM ({MODAL_ORDERS})"""

CATALOG_ORDERS = f"""
    SELECT o.*, rm_id FROM ({TYPED_ORDERS}) o
    JOIN (SELECT DISTINCT product_id, product_version, rm_id FROM materials WHERE rm_id IS NOT NULL) m
      ON o.product_id IS NOT DISTINCT FROM m.product_id AND o.product_version IS NOT DISTINCT FROM m.product_version"""

ORDERS_BY_CATALOG = f"""
    SELECT purchase_order_id, purchase_order_item_no, product_id, product_version, rm_id, quantity, delivery_date
    FROM ({CATALOG_ORDERS})"""

ORDERS_BY_PRODUCT_SET = f"""
    SELECT purchase_order_id, purchase_order_item_no, product_id, rm_id, quantity, delivery_date
    FROM ({TYPED_ORDERS})
    JOIN (SELECT DISTINCT product_id, rm_id FROM receivals WHERE rm_id IS NOT NULL) USING (product_id)"""


def _fulfilment_sql(anchors: str, order_filter: str = "true") -> str:
    return f"""
        SELECT *, received_weight / nullif(quantity, 0) AS reliability_ratio FROM (
            SELECT o.*, anchor,
                   (SELECT coalesce(sum(kg), 0) FROM ({RECEIPTS}) r
                    WHERE r.purchase_order_id = o.purchase_order_id AND r.rm_id = o.rm_id
                      AND r.purchase_order_item_no = o.purchase_order_item_no AND day <= anchor) AS received_weight
            FROM ({MODAL_ORDERS}) o JOIN ({anchors}) a ON a.rm_id = o.rm_id AND delivery_date <= anchor AND {order_filter})"""


def reliability_at(anchors: str, order_filter: str = "true") -> str:
    """Build SQL for reliability statistics of orders matching ``order_filter``, per ``rm_id`` and ``anchor``."""
    return f"""
        SELECT rm_id, anchor, avg(reliability_ratio) AS po_reliability_mean,
               quantile_cont(reliability_ratio, 0.5) AS po_reliability_median,
               stddev_samp(reliability_ratio) AS po_reliability_std,
               avg(lead_time_days) AS po_lead_time_mean, stddev_samp(lead_time_days) AS po_lead_time_std
        FROM ({_fulfilment_sql(anchors, order_filter)}) GROUP BY rm_id, anchor"""


def due_buckets_at(anchors: str, order_filter: str = "true") -> str:
    """Build SQL that buckets orders matching ``order_filter`` by days until due, per ``rm_id`` and ``anchor``."""
    bucket_columns = comma_join(
        f"""coalesce(sum(quantity) FILTER (wait BETWEEN {low} AND {high}), 0) AS po_weight_{low}_{high},
            count(quantity) FILTER (wait BETWEEN {low} AND {high}) AS po_count_{low}_{high}"""
        for low, high in (
            (1, 7),
            (8, 14),
            (15, 30),
            (31, 60),
            (61, 90),
            (91, 120),
            (121, 180),
            (181, 365),
        )
    )
    return f"""
        SELECT rm_id, anchor, {bucket_columns}, coalesce(sum(quantity), 0) AS po_weight_future_total,
               count(quantity) AS po_future_orders, avg(quantity) AS po_future_weight_mean
        FROM (SELECT *, {elapsed_days_sql('anchor', 'delivery_date')} AS wait
              FROM ({MODAL_ORDERS}) JOIN ({anchors}) USING (rm_id) WHERE delivery_date > anchor AND {order_filter})
        GROUP BY rm_id, anchor"""


ORDER_FULFILMENT = f"""
    SELECT purchase_order_id, purchase_order_item_no, rm_id, quantity, received_weight, reliability_ratio,
           lead_time_days
    FROM ({_fulfilment_sql(_AT_CUTOFF)})"""

ORDER_RELIABILITY = f"SELECT * EXCLUDE (anchor) FROM ({reliability_at(_AT_CUTOFF)})"

ORDER_DUE_BUCKETS = f"SELECT * EXCLUDE (anchor) FROM ({due_buckets_at(_AT_CUTOFF)})"

OPEN_ORDER_BOOK = f"""
    SELECT rm_id, coalesce(sum(quantity), 0) AS total_ordered, avg(quantity) AS avg_order_qty,
           count(quantity) AS num_orders
    FROM ({TYPED_ORDERS})
    JOIN (SELECT DISTINCT product_id, rm_id FROM receivals WHERE rm_id IS NOT NULL) USING (product_id)
    WHERE delivery_date > {CUTOFF} GROUP BY rm_id"""


def _mode(column: str) -> str:
    return f"""(SELECT {column} FROM materials c WHERE c.rm_id = m.rm_id AND {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


_MODES = ("raw_material_alloy_mode", "raw_material_format_mode", "stock_location_mode")
_FIRSTS = comma_join(
    f"min(rm_id) OVER (PARTITION BY coalesce({mode}, 'unknown')) AS first_{mode}"
    for mode in _MODES
)
MATERIAL_METADATA = f"""
    WITH listed AS (
        SELECT rm_id, coalesce({_mode('raw_material_alloy')}, 'unknown') AS raw_material_alloy_mode,
               coalesce({_mode('raw_material_format_type')}, 'unknown') AS raw_material_format_mode,
               coalesce({_mode('stock_location')}, 'unknown') AS stock_location_mode,
               count(DISTINCT raw_material_alloy) AS raw_material_alloy_nunique,
               count(DISTINCT raw_material_format_type) AS raw_material_format_nunique
        FROM materials m WHERE rm_id IS NOT NULL GROUP BY rm_id),
    supplied AS (
        SELECT rm_id, count(DISTINCT supplier_id) AS supplier_unique_count,
               count(supplier_id) AS supplier_delivery_count,
               sum(kg) AS delivery_total_weight, avg(kg) AS delivery_avg_weight
        FROM ({RECEIPTS}) GROUP BY rm_id),
    carried AS (
        SELECT rm_id, count(DISTINCT transporter_name) AS transporter_unique_count,
               count(DISTINCT vehicle_no) AS transporter_vehicle_unique
        FROM transportation WHERE rm_id IS NOT NULL GROUP BY rm_id),
    merged AS (
        SELECT *, {_FIRSTS}
        FROM listed FULL JOIN supplied USING (rm_id) FULL JOIN carried USING (rm_id))
    SELECT * EXCLUDE ({comma_join(f'first_{mode}' for mode in _MODES)}),
           {comma_join(f'dense_rank() OVER (ORDER BY first_{mode}) - 1 AS {mode}_code' for mode in _MODES)}
    FROM merged"""

CATEGORY_HASH_CODES = f"""
    SELECT *, CAST(coalesce(CAST('0x' || md5(alloy)[:8] AS BIGINT) % 10000, 0) AS INT) AS material_type_code,
              CAST(coalesce(CAST('0x' || md5(format_type)[:8] AS BIGINT) % 10000, 0) AS INT) AS material_category_code
    FROM (SELECT rm_id, {_mode('raw_material_alloy')} AS alloy, {_mode('raw_material_format_type')} AS format_type
          FROM materials m WHERE rm_id IS NOT NULL GROUP BY rm_id)"""

SUPPLIER_PUNCTUALITY = f"""
    WITH items AS (
        FROM ({TYPED_ORDERS}) QUALIFY row_number() OVER (
            PARTITION BY purchase_order_id, purchase_order_item_no
            ORDER BY modified_date_time DESC NULLS LAST, quantity DESC NULLS LAST, delivery_date DESC NULLS LAST,
                     created_date_time DESC NULLS LAST) = 1),
    served AS (
        SELECT supplier_id, rm_id, purchase_order_id, purchase_order_item_no, quantity,
               epoch(delivery_date) - epoch(created_date_time) < 168 * 3600 AS rushed,
               sum(kg) AS kg, sum(CASE WHEN day <= CAST(delivery_date AS DATE) THEN kg ELSE 0 END) AS on_time
        FROM ({RECEIPTS}) JOIN items USING (purchase_order_id, purchase_order_item_no)
        WHERE supplier_id IS NOT NULL AND quantity > 0 AND year(delivery_date) < 2025 GROUP BY ALL)
    SELECT supplier_id, rm_id, count(*) AS n_items, sum(quantity) AS ordered_quantity, sum(kg) AS received_weight,
           sum(on_time) AS on_time_weight, sum(on_time) / sum(quantity) AS on_time_ratio,
           avg(CAST(rushed AS INT)) AS rush_share
    FROM served GROUP BY ALL"""
