"""Per-window feature groups in DuckDB SQL. Each ``windows_sql`` argument is a query with the training-window schema."""

from supplycast.plans.exploration_sql import DAILY_TOTALS
from supplycast.plans.orders_sql import CATALOG_ORDERS, PLACED_BY_ANCHOR, due_buckets_at
from supplycast.plans.tables_sql import (
    RECEIPTS,
    SPAN_DAYS,
    TYPED_ORDERS,
    comma_join,
    elapsed_days_sql,
    utc_timestamp_sql,
)

WINDOWS = "SELECT * FROM training_windows"

_FORECAST_START = "CAST(forecast_start_date AS TIMESTAMP)"
_ARRIVAL_ORDER = comma_join(
    f"{column} NULLS FIRST"
    for column in (
        "t",
        "purchase_order_id",
        "purchase_order_item_no",
        "receival_item_no",
        "net_weight",
    )
)
_NUMBERED_RECEIPTS = f"SELECT *, row_number() OVER (PARTITION BY rm_id ORDER BY {_ARRIVAL_ORDER}) AS place FROM ({RECEIPTS})"


def _aggregate_per_window_sql(
    windows_sql: str, events_sql: str, join_condition: str, agg_exprs: dict[str, str]
) -> str:
    """Build SQL that aggregates each window's events, joined on material and ``join_condition``; null results become 0."""
    return f"""
        SELECT sample_id, w.rm_id, {comma_join(f'coalesce({sql}, 0) AS {name}' for name, sql in agg_exprs.items())}
        FROM ({windows_sql}) w LEFT JOIN ({events_sql}) e ON e.rm_id = w.rm_id AND {join_condition}
        GROUP BY sample_id, w.rm_id, anchor_date, forecast_start_date"""


def _null_if_constant_sql(agg_expr: str) -> str:
    return f"CASE WHEN min(net_weight) < max(net_weight) THEN {agg_expr} END"


def calendar_columns_sql(date_expr: str) -> str:
    """Build the SELECT list of 13 calendar features for ``date_expr``."""
    return f"""
        CAST(isodow({date_expr}) - 1 AS INT) AS day_of_week, CAST(week({date_expr}) AS INT) AS week_of_year,
        CAST(month({date_expr}) AS INT) AS month, CAST(quarter({date_expr}) AS INT) AS quarter, CAST(year({date_expr}) AS INT) AS year,
        sin(2 * pi() * month({date_expr}) / 12) AS month_sin, cos(2 * pi() * month({date_expr}) / 12) AS month_cos,
        sin(2 * pi() * week({date_expr}) / 52) AS week_sin, cos(2 * pi() * week({date_expr}) / 52) AS week_cos,
        CAST(month({date_expr} + 1) != month({date_expr}) AS INT) AS is_month_end,
        CAST(month({date_expr} - 1) != month({date_expr}) AS INT) AS is_month_start,
        CAST(quarter({date_expr} + 1) != quarter({date_expr}) AS INT) AS is_quarter_end,
        CAST(quarter({date_expr} - 1) != quarter({date_expr}) AS INT) AS is_quarter_start"""


HORIZON_COLUMNS = """horizon_days, horizon_days / 7 AS horizon_weeks,
    CAST(month(forecast_end_date) AS INT) AS forecast_end_month,
    CAST(quarter(forecast_end_date) AS INT) AS forecast_end_quarter"""


def history_stats_sql(windows_sql: str) -> str:
    """Build SQL for statistics of all receipts before the forecast start."""
    agg_exprs = {
        "n_receipts": "count(t)",
        "days_since_last_delivery": f"coalesce({elapsed_days_sql('max(t)', _FORECAST_START)}, 9999)",
        "avg_weight_per_delivery": "avg(net_weight)",
        "std_weight_per_delivery": "stddev_samp(net_weight)",
        "median_weight_per_delivery": "quantile_cont(net_weight, 0.5)",
        "max_weight_delivery": "max(net_weight)",
        "min_weight_delivery": "min(net_weight)",
        "cv_weight": "stddev_samp(net_weight) / (avg(net_weight) + 0.000001)",
        "avg_days_between_deliveries": f"CASE WHEN count(t) > 1 THEN ({SPAN_DAYS} + 1) / count(DISTINCT day) END",
    }
    return _aggregate_per_window_sql(
        windows_sql, RECEIPTS, f"t < {_FORECAST_START}", agg_exprs
    )


def trailing_activity_sql(windows_sql: str) -> str:
    """Build SQL for trailing receipt counts and weights before the forecast start."""
    agg_exprs = {}
    for days in (30, 90, 365):
        agg_exprs[f"num_deliveries_last_{days}d"] = (
            f"count(t) FILTER (t > {_FORECAST_START} - INTERVAL {days} DAY)"
        )
        agg_exprs[f"weight_last_{days}d"] = (
            f"sum(kg) FILTER (t > {_FORECAST_START} - INTERVAL {days} DAY)"
        )
        agg_exprs[f"delivery_frequency_{days}d"] = (
            f"CASE WHEN count(t) > 1 THEN num_deliveries_last_{days}d / {days} END"
        )
    for days in (30, 90):
        prior_period_sum = f"sum(kg) FILTER (t > {_FORECAST_START} - INTERVAL {2 * days} DAY AND t <= {_FORECAST_START} - INTERVAL {days} DAY)"
        agg_exprs[f"trend_last_{days}d"] = (
            f"weight_last_{days}d - coalesce({prior_period_sum}, 0)"
        )
    return _aggregate_per_window_sql(
        windows_sql,
        RECEIPTS,
        f"t < {_FORECAST_START}",
        agg_exprs | {"acceleration": "trend_last_30d - trend_last_90d / 3"},
    )


def known_open_orders(windows_sql: str) -> str:
    """Build SQL that aggregates orders placed before the forecast start and not yet due."""
    orders_sql = f"FROM ({TYPED_ORDERS}) JOIN (SELECT DISTINCT product_id, rm_id FROM receivals) USING (product_id)"
    agg_exprs = {
        "future_orders_weight": "sum(quantity)",
        "future_orders_count": "count(e.rm_id)",
        "avg_future_order_size": "avg(quantity)",
    }
    return _aggregate_per_window_sql(
        windows_sql,
        orders_sql,
        f"created_date_time < {_FORECAST_START} AND delivery_date >= {_FORECAST_START}",
        agg_exprs,
    )


def history_shape_sql(windows_sql: str) -> str:
    """Build SQL for distribution statistics of all receipts up to the forecast start."""
    agg_exprs = {
        "has_history": "CAST(count(t) > 0 AS INT)",
        "total_deliveries": "count(t)",
        **{
            f"hist_p{p}": f"quantile_cont(net_weight, {p / 100})"
            for p in (5, 10, 15, 20, 25, 30, 50, 75, 90)
        },
        "hist_mean": "avg(net_weight)",
        "hist_std": "stddev_samp(net_weight)",
        "hist_cv": "hist_std / nullif(hist_mean + 1, 0)",
        "hist_skew": _null_if_constant_sql("skewness(net_weight)"),
        "hist_kurt": _null_if_constant_sql("kurtosis(net_weight)"),
        "delivery_frequency": f"CASE WHEN count(t) > 1 THEN count(t) / greatest({SPAN_DAYS}, 1) END",
        "avg_days_between": f"CASE WHEN count(t) = 1 THEN 999 ELSE {SPAN_DAYS} / (count(t) - 1) END",
        "days_since_last": elapsed_days_sql("max(t)", _FORECAST_START),
        "recency_score": f"1 / (1 + {elapsed_days_sql('max(t)', _FORECAST_START)} / 30)",
    }
    return _aggregate_per_window_sql(
        windows_sql, RECEIPTS, f"t <= {_FORECAST_START}", agg_exprs
    )


def trailing_distribution(windows_sql: str) -> str:
    """Build SQL for receipt weight distributions over lookback periods ending at the forecast start."""
    lookbacks = (7, 14, 30, 60, 90, 180, 365)
    agg_exprs = {}
    for days in lookbacks:
        lookback_filter = f"FILTER (t >= {_FORECAST_START} - INTERVAL {days} DAY)"
        agg_exprs |= {
            f"mean_{days}": f"avg(net_weight) {lookback_filter}",
            f"std_{days}": f"stddev_samp(net_weight) {lookback_filter}",
            **{
                f"p{p}_{days}": f"quantile_cont(net_weight, {p / 100}) {lookback_filter}"
                for p in (10, 20, 50)
            },
            f"count_{days}": f"count(t) {lookback_filter}",
            f"sum_{days}": f"sum(net_weight) {lookback_filter}",
            f"daily_rate_{days}": f"sum_{days} / {days}",
            f"trend_{days}": f"""CASE WHEN count_{days} >= 3 AND count(net_weight) {lookback_filter} = count_{days}
                                   THEN regr_slope(net_weight, place) {lookback_filter} END""",
        }
    array_columns = comma_join(
        f"[{comma_join(f'{statistic}_{days}' for days in lookbacks)}] AS roll_{statistic}"
        for statistic in (
            "mean",
            "std",
            "p10",
            "p20",
            "p50",
            "count",
            "sum",
            "daily_rate",
            "trend",
        )
    )
    join_condition = (
        f"t BETWEEN {_FORECAST_START} - INTERVAL 365 DAY AND {_FORECAST_START}"
    )
    return f"SELECT sample_id, rm_id, {array_columns} FROM ({_aggregate_per_window_sql(windows_sql, _NUMBERED_RECEIPTS, join_condition, agg_exprs)})"


def asof_lags_sql(windows_sql: str) -> str:
    """Build SQL for the latest receipt weight as of each lag."""
    lag_exprs = {
        f"lag_{lag}d_weight": f"arg_max(kg, place) FILTER (t <= {_FORECAST_START} - INTERVAL {lag} DAY)"
        for lag in (1, 7, 14, 30, 60, 90)
    }
    return _aggregate_per_window_sql(
        windows_sql, _NUMBERED_RECEIPTS, f"t <= {_FORECAST_START}", lag_exprs
    )


def trailing_day_stats_sql(windows_sql: str) -> str:
    """Build SQL for delivery-day statistics over lookback periods ending on the anchor date."""
    agg_templates = {
        "weight_sum": "sum(daily_weight) {}",
        "weight_mean": "avg(daily_weight) {}",
        "weight_std": "stddev_samp(daily_weight) {}",
        "weight_max": "max(daily_weight) {}",
        "num_deliveries": "count(date) {}",
        "num_pos": "CAST(sum(daily_num_pos) {} AS BIGINT)",
    }
    agg_exprs = {
        f"{name}_{days}d": template.format(f"FILTER (date > anchor_date - {days})")
        for days in (7, 14, 30, 60, 90, 120, 150, 224)
        for name, template in agg_templates.items()
    }
    return _aggregate_per_window_sql(
        windows_sql,
        DAILY_TOTALS,
        "date <= anchor_date",
        agg_exprs | {"trend_30d_90d": "weight_mean_30d - weight_mean_90d"},
    )


def delivery_day_smoothing_sql(windows_sql: str) -> str:
    """Build SQL for exponentially weighted means of delivery-day totals as of the anchor date."""
    daily_weights = "list(daily_weight ORDER BY date)"
    agg_exprs = {
        f"weight_ewm_{span}": f"list_reduce({daily_weights}, lambda m, x: (1 - 2 / {span + 1}) * m + 2 / {span + 1} * x)"
        for span in (7, 14, 30, 90)
    }
    agg_exprs["days_since_last"] = (
        "coalesce(CAST(anchor_date - max(date) AS BIGINT), 999)"
    )
    return _aggregate_per_window_sql(
        windows_sql, DAILY_TOTALS, "date <= anchor_date", agg_exprs
    )


def horizon_orders_sql(windows_sql: str, order_condition: str = "true") -> str:
    """Build SQL that aggregates orders matching ``order_condition`` that are due within or before each window."""
    orders_sql = f"SELECT *, CAST(delivery_date AS DATE) AS due FROM ({CATALOG_ORDERS})"
    horizon_filter = "FILTER (due BETWEEN forecast_start_date AND forecast_end_date)"
    history_filter = "FILTER (due <= anchor_date)"
    agg_exprs = {
        "num_pos_in_horizon": f"count(due) {horizon_filter}",
        "total_po_qty_in_horizon": f"sum(quantity) {horizon_filter}",
        "avg_po_qty_in_horizon": f"avg(quantity) {horizon_filter}",
        "historical_po_count": f"count(due) {history_filter}",
        "historical_po_avg_qty": f"avg(quantity) {history_filter}",
        "ordered": "sum(quantity) FILTER (due BETWEEN anchor_date - 89 AND anchor_date)",
    }
    received_sql = _aggregate_per_window_sql(
        windows_sql,
        RECEIPTS,
        "day BETWEEN anchor_date - 89 AND anchor_date",
        {"received": "sum(kg)"},
    )
    return f"""
        SELECT * EXCLUDE (ordered, received), CASE WHEN ordered > 0 THEN received / ordered
        ELSE 1 END AS po_reliability_90d
        FROM ({_aggregate_per_window_sql(windows_sql, orders_sql, order_condition, agg_exprs)}) JOIN ({received_sql}) USING (sample_id, rm_id)"""


def supplier_concentration(windows_sql: str) -> str:
    """Build SQL for supplier counts and shares as of the anchor date."""
    shares_sql = f"""
        SELECT sample_id AS window_id, rm_id, sum(kg) FILTER (day > anchor_date - 90) AS recent,
               recent / nullif(sum(recent) OVER (PARTITION BY sample_id), 0) AS share
        FROM ({windows_sql}) JOIN ({RECEIPTS}) USING (rm_id)
        WHERE day <= anchor_date AND supplier_id IS NOT NULL GROUP BY sample_id, rm_id, supplier_id"""
    agg_exprs = {
        "supplier_diversity": "count(window_id)",
        "num_suppliers_90d": "count(recent)",
        "supplier_concentration": "sum(share * share)",
        "main_supplier_pct": "max(share)",
    }
    return _aggregate_per_window_sql(
        windows_sql, shares_sql, "window_id = sample_id", agg_exprs
    )


def transport_lead_times_sql(windows_sql: str) -> str:
    """Build SQL for transit-day statistics of batches received in the 90 days ending on the anchor date."""
    shipments_sql = f"""
        SELECT window_id, rm_id, {elapsed_days_sql(utc_timestamp_sql('shipped_date'), utc_timestamp_sql('arrival_date'))} AS transit
        FROM transportation JOIN (
            SELECT DISTINCT sample_id AS window_id, rm_id, batch_id FROM ({windows_sql}) JOIN ({RECEIPTS}) USING (rm_id)
            WHERE day BETWEEN anchor_date - 89 AND anchor_date) USING (rm_id, batch_id)"""
    agg_functions = {"avg": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    return _aggregate_per_window_sql(
        windows_sql,
        shipments_sql,
        "window_id = sample_id",
        {
            f"{name}_lead_time": f"{func}(transit)"
            for name, func in agg_functions.items()
        },
    )


def distinct_anchors_sql(windows_sql: str) -> str:
    """Build SQL for the distinct (material, anchor) pairs, with each anchor as a midnight timestamp."""
    return f"SELECT DISTINCT rm_id, CAST(anchor_date AS TIMESTAMP) AS anchor FROM ({windows_sql})"


CALENDAR_FEATURES = f"SELECT sample_id, anchor_date, {calendar_columns_sql('anchor_date')}, {HORIZON_COLUMNS} FROM training_windows"
HISTORY_STATS = history_stats_sql(WINDOWS)
TRAILING_ACTIVITY = trailing_activity_sql(WINDOWS)
KNOWN_OPEN_ORDERS = known_open_orders(WINDOWS)
HISTORY_SHAPE = history_shape_sql(WINDOWS)
TRAILING_DISTRIBUTION = trailing_distribution(WINDOWS)
ASOF_LAGS = asof_lags_sql(WINDOWS)
TRAILING_DAY_STATS = trailing_day_stats_sql(WINDOWS)
DELIVERY_DAY_SMOOTHING = delivery_day_smoothing_sql(WINDOWS)
HORIZON_ORDERS = horizon_orders_sql(WINDOWS)
PLACED_HORIZON_ORDERS = horizon_orders_sql(
    WINDOWS, "CAST(created_date_time AS DATE) <= anchor_date"
)
PLACED_DUE_BUCKETS = f"""
    SELECT sample_id, w.rm_id, coalesce(COLUMNS(b.* EXCLUDE (rm_id, anchor, po_future_weight_mean)), 0),
           po_future_weight_mean
    FROM training_windows w LEFT JOIN ({due_buckets_at(distinct_anchors_sql(WINDOWS), PLACED_BY_ANCHOR)}) b
      ON b.rm_id = w.rm_id AND anchor = anchor_date"""
SUPPLIER_CONCENTRATION = supplier_concentration(WINDOWS)
TRANSPORT_LEAD_TIMES = transport_lead_times_sql(WINDOWS)

# Compute Easter with the anonymous Gregorian algorithm (1876); the library uses a different method.
_EASTER_DATES = """
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
           (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
           (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
           make_date(y, 3, 22) + CAST(h + l - 7 * ((a + 11 * h + 22 * l) // 451) AS INT) AS easter
    FROM range(1900, 2200) years(y)"""

HOLIDAY_FEATURES = f"""
    WITH holidays AS (
        SELECT DISTINCT unnest([make_date(y, 1, 1), make_date(y, 5, 1), make_date(y, 5, 17), make_date(y, 12, 25),
                                make_date(y, 12, 26), easter - 3, easter - 2, easter, easter + 1, easter + 39,
                                easter + 49, easter + 50]) AS holiday
        FROM ({_EASTER_DATES})),
    days AS (
        SELECT sample_id, CAST(unnest(generate_series(forecast_start_date, forecast_end_date, INTERVAL 1 DAY)) AS DATE) d
        FROM training_windows),
    counts AS (
        SELECT sample_id, count(holiday) AS n_off, count(*) FILTER (holiday IS NULL AND isodow(d) <= 5) AS n_on
        FROM days LEFT JOIN holidays ON holiday = d GROUP BY sample_id)
    SELECT sample_id,
           CAST(forecast_start_date - (SELECT max(holiday) FROM holidays WHERE holiday <= forecast_start_date) AS INT)
               AS days_since_holiday,
           CAST((SELECT min(holiday) FROM holidays WHERE holiday >= forecast_start_date) - forecast_start_date AS INT)
               AS days_until_holiday,
           CAST(EXISTS (FROM holidays WHERE abs(holiday - forecast_start_date) <= 3) AS INT) AS is_near_holiday,
           CAST(coalesce(n_off, 0) AS INT) AS n_holidays, CAST(coalesce(n_on, 0) AS INT) AS n_working_days
    FROM training_windows LEFT JOIN counts USING (sample_id)"""

_DAILY_SHOCKS = f"""
    WITH days AS (SELECT rm_id, day, sum(kg) AS kg FROM ({RECEIPTS}) GROUP BY rm_id, day)
    SELECT d.rm_id, d.day, d.kg,
           CASE WHEN stddev_samp(e.kg) > 1e-9 * abs(avg(e.kg)) THEN (d.kg - avg(e.kg)) / stddev_samp(e.kg) ELSE 0 END
               AS shock
    FROM days d LEFT JOIN days e ON e.rm_id = d.rm_id AND d.day - e.day BETWEEN 1 AND 90
    GROUP BY d.rm_id, d.day, d.kg"""


def _momentum_sql(short_days: int, long_days: int) -> str:
    short_sum, long_sum = (
        f"sum(kg) FILTER (anchor_date - day < {days})"
        for days in (short_days, long_days)
    )
    return f"CASE WHEN {long_sum} > 0 THEN {short_sum} / {long_sum} END"


DELIVERY_MOMENTUM = _aggregate_per_window_sql(
    WINDOWS,
    _DAILY_SHOCKS,
    "day <= anchor_date",
    {
        f"total_lag_{lag}d": f"sum(kg) FILTER (anchor_date - day >= {lag})"
        for lag in (1, 3, 7, 14, 21, 30, 60, 90)
    }
    | {
        f"momentum_{short}d_{long}d": _momentum_sql(short, long)
        for short, long in ((7, 30), (14, 60), (30, 90))
    }
    | {"latest_shock": "arg_max(shock, day)"},
)
