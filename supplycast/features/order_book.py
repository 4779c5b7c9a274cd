"""Order book features per material, relative to an anchor time.

Orders are pre-aggregated by product and day before being joined to materials, so the join fan-out
for a product with many orders and materials scales with the number of days rather than orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from supplycast.features.order_links import (
    join_all_linked_materials,
    join_on_product_version,
    get_dated_orders,
    get_product_material_pairs,
)
from supplycast.functions.columns import (
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.numbers import raise_if
from supplycast.functions.times import DAY, date_to_tick, floor_to_day, datetime_to_tick
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.labels import DATE_RANGE, with_range_totals
from supplycast.operators.partitioning import fan_out, look_up
from supplycast.operators.point_in_time import (
    AFTER,
    UP_TO,
    Span,
    aggregate_around,
    aggregate_at,
    cell_tick,
    days_between,
    last_days,
    over,
)
from supplycast.sources.storage import materialize

# Inclusive ranges of full days until an order is due.
DUE_BUCKETS = (
    (1, 7),
    (8, 14),
    (15, 30),
    (31, 60),
    (61, 90),
    (91, 120),
    (121, 180),
    (181, 365),
)
RELIABILITY_DAYS = 90

_ORDER_AGGREGATES = {
    "n_orders": "count(*)",
    "n_quantities": "count(quantity)",
    "quantity": "sum(quantity)",
}
_MERGE_AGGREGATES = {name: f"sum({name})" for name in _ORDER_AGGREGATES}
_QUANTITY_OVERFLOW_MESSAGE = (
    "An order quantity is infinite, or quantities add up to 1e26 or more."
)
_MEAN_QUANTITY = "try_divide(quantity, n_quantities)"
_RUNNING_ORDER_TOTALS = over(
    UP_TO, **_MERGE_AGGREGATES | {"quantity": "try_sum(quantity)"}
)
_CHECKED_QUANTITY = raise_if(
    "double(quantity)",
    "n_quantities > 0 AND quantity IS NULL",
    _QUANTITY_OVERFLOW_MESSAGE,
)


def aggregate_open_orders(
    orders: DataFrame, receivals: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate orders due after the cutoff per material, across all products it has been received as."""
    open_orders = get_dated_orders(orders).filter(f"due > {datetime_to_tick(cutoff)}")
    per_product = open_orders.groupBy("product_id").agg(
        *to_aliased_columns(_ORDER_AGGREGATES)
    )
    totals = (
        join_all_linked_materials(per_product, receivals)
        .groupBy("rm_id")
        .agg(*to_aliased_columns(_MERGE_AGGREGATES))
    )
    return totals.select(
        "rm_id",
        *to_aliased_columns(
            total_ordered="coalesce(quantity, 0)",
            avg_order_qty=_MEAN_QUANTITY,
            num_orders="n_quantities",
        ),
    )


def _build_order_deltas(orders: DataFrame) -> DataFrame:
    """Emit a positive delta at ``enters`` and a negative one at ``leaves``, so a running sum gives the open orders.

    Quantities are cast to decimal so the two deltas cancel exactly. An out-of-range quantity raises an error.
    """
    amount = "try_cast(quantity AS DECIMAL(38, 12))"
    decimal_orders = with_columns(
        orders,
        amount=raise_if(
            amount,
            f"quantity IS NOT NULL AND {amount} IS NULL",
            _QUANTITY_OVERFLOW_MESSAGE,
        ),
    )
    deltas = decimal_orders.filter("enters < leaves").selectExpr(
        "*", "stack(2, enters, 1, leaves, -1) AS (tick, sign)"
    )
    return with_columns(
        deltas,
        n_orders="sign",
        n_quantities="if(amount IS NULL, 0, sign)",
        quantity="if(sign > 0, amount, -amount)",
    )


def _merge_order_deltas(deltas: DataFrame, group_key: str) -> DataFrame:
    quantity = raise_if(
        "try_sum(quantity)",
        "count(quantity) > 0 AND try_sum(quantity) IS NULL",
        _QUANTITY_OVERFLOW_MESSAGE,
    )
    return deltas.groupBy(group_key, "tick").agg(
        *to_aliased_columns(_MERGE_AGGREGATES, quantity=quantity)
    )


def compute_open_order_deltas(
    orders: DataFrame, receivals: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Compute the change in open orders (already created, not yet due) per material at each midnight.

    An order is added at the first midnight it is open and subtracted at the first midnight it no
    longer is. Daily deltas are only computed for the period covered by ``anchors``.
    """
    min_tick, max_tick = (
        tick or 0 for tick in anchors.selectExpr("min(anchor)", "max(anchor)").first()
    )
    order_intervals = with_columns(
        get_dated_orders(orders, with_creation=True).filter("created IS NOT NULL"),
        enters=f"greatest({floor_to_day('created')} + {DAY}, {min_tick}L)",
        leaves=f"least({floor_to_day('due')}, {max_tick}L) + {DAY}",
    )
    return _merge_order_deltas(
        join_all_linked_materials(
            _merge_order_deltas(_build_order_deltas(order_intervals), "product_id"),
            receivals,
        ),
        "rm_id",
    )


def placed_orders(
    orders: DataFrame, receivals: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Aggregate orders created before each midnight anchor and due at or after it.

    Totals are running sums over :func:`compute_open_order_deltas`.
    """
    features = {
        "future_orders_weight": _CHECKED_QUANTITY,
        "future_orders_count": "n_orders",
        "avg_future_order_size": "try_divide(future_orders_weight, n_quantities)",
    }
    totals = aggregate_around(
        anchors,
        compute_open_order_deltas(orders, receivals, anchors),
        _RUNNING_ORDER_TOTALS,
    )
    return totals.select(
        *anchors.columns, *to_aliased_columns(fill_nulls_with_zero(features))
    )


def _total(column: str, as_placed: bool) -> str:
    """Build a sum expression for a column. With ``as_placed``, exclude cells ``placed`` after the anchor."""
    return (
        f"sum(if(placed > anchor, NULL, {column}))" if as_placed else f"sum({column})"
    )


def _due_bucket_aggregates(as_placed: bool = False) -> dict[str, tuple[Span, str]]:
    """Build the quantity sum and non-null count for each due bucket and for all orders due after the anchor."""
    spans = {
        (
            f"po_weight_{first_day}_{last_day}",
            f"po_count_{first_day}_{last_day}",
        ): days_between(first_day, last_day + 1, "left")
        for first_day, last_day in DUE_BUCKETS
    }
    spans["po_weight_future_total", "po_future_orders"] = AFTER
    aggregates = {}
    for (weight_col, count_col), span in spans.items():
        aggregates |= over(
            span,
            **{
                weight_col: _total("quantity", as_placed),
                count_col: _total("n_quantities", as_placed),
            },
        )
    return aggregates


DUE_BUCKET_COLUMNS = {
    **fill_nulls_with_zero(list(_due_bucket_aggregates())),
    "po_future_weight_mean": "try_divide(po_weight_future_total, po_future_orders)",
}


def _aggregate_orders_by_due_cell(
    linked_orders: DataFrame, **extra_keys: str
) -> DataFrame:
    """Aggregate dated, material-linked orders by material, due-time cell and any extra grouping keys."""
    return linked_orders.groupBy(
        "rm_id", *to_aliased_columns(extra_keys, tick=cell_tick("due"))
    ).agg(*to_aliased_columns(_ORDER_AGGREGATES))


def compute_due_buckets(linked_orders: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute the quantity due after each midnight anchor, bucketed by days until due."""
    totals = aggregate_around(
        anchors, _aggregate_orders_by_due_cell(linked_orders), _due_bucket_aggregates()
    )
    return totals.select(*anchors.columns, *to_aliased_columns(DUE_BUCKET_COLUMNS))


def due_buckets_as_placed(linked_orders: DataFrame, anchors: DataFrame) -> DataFrame:
    """Like :func:`compute_due_buckets`, but only for orders known to be ``created`` by the end of each anchor day."""
    order_intervals = with_columns(
        linked_orders, enters=floor_to_day("created"), leaves=cell_tick("due")
    ).filter("enters < leaves")
    bounded_aggregates = {
        name: aggregate
        for name, aggregate in _due_bucket_aggregates(as_placed=True).items()
        if aggregate[0].bounded
    }
    bucket_totals = aggregate_around(
        anchors,
        _aggregate_orders_by_due_cell(order_intervals, placed="enters"),
        bounded_aggregates,
        crowded=True,
    )
    totals = aggregate_around(
        bucket_totals,
        _merge_order_deltas(_build_order_deltas(order_intervals), "rm_id"),
        _RUNNING_ORDER_TOTALS,
    )
    totals = with_columns(
        totals,
        po_weight_future_total=_CHECKED_QUANTITY,
        po_future_orders="n_quantities",
    )
    return totals.select(*anchors.columns, *to_aliased_columns(DUE_BUCKET_COLUMNS))


def compute_due_buckets_at_cutoff(linked_orders: DataFrame, cutoff: date) -> DataFrame:
    """Like :func:`compute_due_buckets`, anchored at the cutoff, for every material with an order due after it."""
    anchor = datetime_to_tick(cutoff)
    totals = aggregate_at(
        anchor,
        _aggregate_orders_by_due_cell(linked_orders.filter(f"due > {anchor}")),
        _due_bucket_aggregates(),
    )
    return totals.select("rm_id", *to_aliased_columns(DUE_BUCKET_COLUMNS))


def aggregate_daily_catalog_orders(
    orders: DataFrame, materials: DataFrame, as_placed: bool = False
) -> DataFrame:
    """Aggregate orders by material and due day, joining to the catalog on product and version.

    With ``as_placed``, also group by the ``placed`` day and drop orders where it is null.
    Downstream features then count an order only from that day on.
    """
    day_keys = {"tick": floor_to_day("due")} | (
        {"placed": floor_to_day("created")} if as_placed else {}
    )
    per_product = get_dated_orders(orders, as_placed).groupBy(
        "product_id", "product_version", *to_aliased_columns(day_keys)
    )
    linked_orders = join_on_product_version(
        per_product.agg(*to_aliased_columns(_ORDER_AGGREGATES)).dropna(
            subset=list(day_keys)
        ),
        materials,
    )
    return materialize(
        linked_orders.groupBy("rm_id", *day_keys).agg(
            *to_aliased_columns(_MERGE_AGGREGATES)
        )
    )


def combine_orders_and_deliveries(order_days: DataFrame, days: DataFrame) -> DataFrame:
    """Union daily order totals and daily delivery totals into one DataFrame of cells."""
    return order_days.unionByName(
        days.select("rm_id", "tick", "daily_weight"), allowMissingColumns=True
    )


def _with_point_in_time_totals(
    rows: DataFrame, cells: DataFrame, **columns: str
) -> DataFrame:
    """Add date range totals, counting only cells placed on or before each row's ``anchor_date``."""
    join_keys = [*DATE_RANGE, "anchor_date"]
    ranges = with_columns(
        rows.select(join_keys).distinct(), anchor=date_to_tick("anchor_date")
    )
    span = Span(*(f"{date_to_tick(bound)} - anchor" for bound in DATE_RANGE[1:]))
    sums = over(
        span,
        **{name: _total(column, as_placed=True) for name, column in columns.items()},
    )
    totals = aggregate_around(ranges, cells, sums, crowded=True).drop("anchor")
    return with_columns(
        look_up(rows, totals, join_keys), fill_nulls_with_zero(list(columns))
    )


def with_orders_in_range(
    rows: DataFrame, order_days: DataFrame, **extra_totals: str
) -> DataFrame:
    """Add the count, total quantity and mean quantity of the orders due in each row's date range."""
    features = to_aliased_columns(
        num_pos_in_horizon="n_orders",
        total_po_qty_in_horizon="quantity",
        avg_po_qty_in_horizon=f"coalesce({_MEAN_QUANTITY}, 0)",
    )
    with_totals = (
        _with_point_in_time_totals
        if "placed" in order_days.columns
        else with_range_totals
    )
    totals = with_totals(
        rows, order_days, **{name: name for name in _ORDER_AGGREGATES}, **extra_totals
    )
    return totals.select(*rows.columns, *features, *extra_totals)


def past_orders(
    order_days: DataFrame, days: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Aggregate orders due through each anchor day and compute the recent ratio of weight received to quantity due."""
    ordered_expr = "sum(quantity)"
    known_orders = order_days
    as_placed = "placed" in order_days.columns
    if as_placed:
        ordered_expr = _total("quantity", as_placed=True)
        known_orders = with_columns(order_days, tick="greatest(tick, placed)")
        known_orders = known_orders.groupBy("rm_id", "tick").agg(
            *to_aliased_columns(_MERGE_AGGREGATES)
        )
    recent_aggregates = over(
        last_days(RELIABILITY_DAYS), ordered=ordered_expr, received="sum(daily_weight)"
    )
    features = {
        "historical_po_count": "n_orders",
        "historical_po_avg_qty": _MEAN_QUANTITY,
        f"po_reliability_{RELIABILITY_DAYS}d": "if(ordered > 0, received / ordered, 1)",
    }
    recent_totals = aggregate_around(
        anchors,
        combine_orders_and_deliveries(order_days, days),
        recent_aggregates,
        crowded=as_placed,
    )
    totals = aggregate_around(
        recent_totals, known_orders, over(UP_TO, **_MERGE_AGGREGATES)
    )
    return totals.select(
        *anchors.columns, *to_aliased_columns(fill_nulls_with_zero(features))
    )


def _ceil_to_day(tick: str) -> str:
    return floor_to_day(f"{tick} + {DAY - 1}")


def aggregate_orders_within_horizon(
    orders: DataFrame,
    materials: DataFrame,
    horizons: DataFrame,
    as_placed: bool = False,
) -> DataFrame:
    """Aggregate orders for each material's catalog products that are due in ``(anchor, horizon_end]``.

    ``horizons`` holds distinct rows with these two ticks, which may fall at any time of day. Full days
    use daily totals; only the partial days at either end of a horizon check individual due times.
    With ``as_placed``, an order counts only if it is known to have been created before the anchor's day.
    """
    horizons = materialize(horizons)
    min_tick, max_tick = (
        tick or 0
        for tick in horizons.selectExpr("min(anchor)", "max(horizon_end)").first()
    )
    day_keys = {"tick": _ceil_to_day("due")} | (
        {"placed": f"{floor_to_day('created')} + {DAY}"} if as_placed else {}
    )
    orders_in_range = get_dated_orders(orders, as_placed).filter(
        f"due > {min_tick} AND due <= {max_tick}"
    )
    dated_orders = with_columns(orders_in_range, day_keys).dropna(subset=list(day_keys))
    per_due_time = materialize(
        dated_orders.groupBy("product_id", *day_keys, "due").agg(
            *to_aliased_columns(_ORDER_AGGREGATES)
        )
    )
    split_horizons = with_columns(
        horizons,
        head_end=f"least({_ceil_to_day('anchor')}, horizon_end)",
        tail_start=f"greatest({floor_to_day('horizon_end')}, head_end)",
    )

    def aggregate_full_days() -> DataFrame:
        per_day = join_all_linked_materials(
            per_due_time.groupBy("product_id", *day_keys).agg(
                *to_aliased_columns(_MERGE_AGGREGATES)
            ),
            materials,
        )
        cells = per_day.groupBy("rm_id", *day_keys).agg(
            *to_aliased_columns(_MERGE_AGGREGATES)
        )
        sums = {name: _total(name, as_placed) for name in _ORDER_AGGREGATES}
        full_days_span = Span("head_end - anchor + 1", "tail_start - anchor")
        return aggregate_around(
            split_horizons, cells, over(full_days_span, **sums), crowded=as_placed
        )

    def get_partial_day_orders() -> DataFrame:
        partial_days = split_horizons.selectExpr(
            "*",
            "stack(2, anchor, head_end, tail_start, horizon_end) AS (after, through)",
        )
        partial_days = with_columns(
            partial_days.filter("after < through"), tick=_ceil_to_day("through")
        )
        product_days = fan_out(
            partial_days, get_product_material_pairs(materials), ["rm_id"]
        )
        matched_orders = fan_out(
            product_days, per_due_time, ["product_id", "tick"]
        ).filter("due > after AND due <= through")
        return (
            matched_orders.filter("placed <= anchor") if as_placed else matched_orders
        )

    full_day_totals, partial_day_totals = (
        df.select(*horizons.columns, *_ORDER_AGGREGATES)
        for df in run_concurrently(
            orders.sparkSession, aggregate_full_days, get_partial_day_orders
        )
    )
    totals = (
        full_day_totals.union(partial_day_totals)
        .groupBy(horizons.columns)
        .agg(*to_aliased_columns(_MERGE_AGGREGATES))
    )
    features = {
        "future_orders_count": "n_orders",
        "future_orders_qty": "quantity",
        "future_orders_avg": _MEAN_QUANTITY,
    }
    return totals.select(
        *horizons.columns, *to_aliased_columns(fill_nulls_with_zero(features))
    )
