"""Typed source tables and expression helpers shared by the DuckDB reference queries.

The SQL prioritizes ease of verification over performance: it joins every window to every receipt.
"""

from __future__ import annotations

from collections.abc import Iterable

CUTOFF = "TIMESTAMP '2024-12-31'"


def comma_join(items: Iterable[object]) -> str:
    """Join items into a comma-separated string."""
    return ", ".join(map(str, items))


def utc_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string to UTC, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]([01]\d|2[0-3]):[0-5]\d"
    timestamp_expr = (
        f"make_timestamp(epoch_us(try_strptime({expr}, '%Y-%m-%d %H:%M:%S %z')))"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {timestamp_expr} END"


def known(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def elapsed_days_sql(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"CAST(floor((epoch({end}) - epoch({start})) / 86400) AS BIGINT)"


def loss(actual: str, forecast: str) -> str:
    """Return SQL for the pinball loss at the 0.2 quantile."""
    return f"greatest(0.2 * ({actual} - {forecast}), 0.8 * ({forecast} - {actual}))"


def _typed_receivals_sql(table: str) -> str:
    return f"SELECT * REPLACE ({utc_timestamp_sql('date_arrival')} AS date_arrival, {known('net_weight')} AS net_weight) FROM {table}"


def _receipts_sql(table: str) -> str:
    return f"""
        SELECT *, date_arrival AS t, CAST(date_arrival AS DATE) AS day, coalesce(net_weight, 0) AS kg
        FROM ({_typed_receivals_sql(table)}) WHERE rm_id IS NOT NULL AND date_arrival IS NOT NULL"""


SPAN_DAYS = elapsed_days_sql("min(t)", "max(t)")

TYPED_RECEIVALS = _typed_receivals_sql("receivals")
RECEIPTS = _receipts_sql("receivals")
FEED_RECEIPTS = _receipts_sql("receival_feed")

TYPED_ORDERS = f"""
    SELECT * REPLACE ({known('quantity')} AS quantity, {utc_timestamp_sql('delivery_date')} AS delivery_date,
                      {utc_timestamp_sql('created_date_time')} AS created_date_time,
                      {utc_timestamp_sql('modified_date_time')} AS modified_date_time)
    FROM purchase_orders"""

TASKS = "SELECT *, CAST(forecast_end_date - forecast_start_date + 1 AS BIGINT) AS horizon_days FROM prediction_mapping"


def with_actual_sql(ranges_query: str, receipts_query: str = RECEIPTS) -> str:
    """Return SQL that adds ``actual``, the total weight received in each row's date range, to ``ranges_query``."""
    return f"""
        SELECT q.*, (SELECT coalesce(sum(kg), 0) FROM ({receipts_query}) r WHERE r.rm_id = q.rm_id
                     AND day BETWEEN forecast_start_date AND forecast_end_date) AS actual
        FROM ({ranges_query}) q"""


def submitted_forecast_sql(submission: str) -> str:
    """Return a correlated subquery averaging a submission's finite forecasts for task ``q``, defaulting to 0."""
    return f"""(SELECT coalesce(avg(predicted_weight), 0) FROM submissions s
                WHERE s.id = q.id AND submission = '{submission}' AND isfinite(predicted_weight))"""
