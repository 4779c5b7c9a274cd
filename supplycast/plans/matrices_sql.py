"""DuckDB SQL equivalents of the feature matrix jobs, composed from the feature block queries."""

from supplycast.matrices.activity import ACTIVITY_FEATURES
from supplycast.plans import orders_sql, samples_sql, series_sql
from supplycast.plans import window_features_sql as blocks
from supplycast.plans.tables_sql import TASKS, TYPED_ORDERS, comma_join, with_actual_sql

_TASK_WINDOWS = f"""
    SELECT id AS sample_id, rm_id, DATE '2024-12-31' AS anchor_date, forecast_start_date, forecast_end_date,
           horizon_days
    FROM ({TASKS})"""


def _union_windows_and_tasks_sql(build_features_sql) -> str:
    return f"""
        SELECT 'train' AS row_kind, m.*, actual AS target
        FROM ({build_features_sql(blocks.WINDOWS)}) m JOIN ({with_actual_sql(blocks.WINDOWS)}) ON row_id = sample_id
        UNION ALL SELECT 'task', *, NULL FROM ({build_features_sql(_TASK_WINDOWS)})"""


def _cyclical_encoding_sql(name: str, value: str, period: float) -> str:
    return f"sin(2 * pi() * {value} / {period}) AS {name}_sin, cos(2 * pi() * {value} / {period}) AS {name}_cos"


def _activity_features_sql(windows: str) -> str:
    order_features = comma_join(
        f"if(n_receipts > 0, {name}, 0) AS {name}"
        for name in (
            "future_orders_weight",
            "future_orders_count",
            "avg_future_order_size",
        )
    )
    return f"""
        SELECT sample_id AS row_id, rm_id,
               CAST(forecast_end_date - forecast_start_date + 1 AS BIGINT) AS forecast_horizon_days,
               h.* EXCLUDE (sample_id, rm_id, n_receipts), a.* EXCLUDE (sample_id, rm_id),
               CAST(month(forecast_start_date) AS INT) AS month, CAST(quarter(forecast_start_date) AS INT) AS quarter,
               CAST(dayofyear(forecast_start_date) AS INT) AS dayofyear,
               {_cyclical_encoding_sql('month', 'month', 12)}, {_cyclical_encoding_sql('day', 'dayofyear', 365)}, {order_features},
               coalesce(code, -1) AS rm_id_encoded
        FROM ({windows}) w
        JOIN ({blocks.history_stats_sql(windows)}) h USING (sample_id, rm_id)
        JOIN ({blocks.trailing_activity_sql(windows)}) a USING (sample_id, rm_id)
        JOIN ({blocks.known_open_orders(windows)}) o USING (sample_id, rm_id)
        LEFT JOIN (SELECT rm_id, row_number() OVER (ORDER BY CAST(rm_id AS TEXT)) - 1 AS code
                   FROM training_windows GROUP BY rm_id) c USING (rm_id)"""


def _winsorise_sql(feature: str) -> str:
    value = f"CAST({feature} AS DOUBLE)"
    over_training_rows = f"FILTER (row_kind = 'train' AND isfinite({value})) OVER ()"
    low, high = (
        f"quantile_cont({value}, {quantile}) {over_training_rows}"
        for quantile in (0.01, 0.99)
    )
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END AS {feature}"


ACTIVITY_FEATURE_MATRIX = _union_windows_and_tasks_sql(_activity_features_sql)

WINSORISED_FEATURE_MATRIX = f"""
    SELECT row_kind, row_id, rm_id, {comma_join(map(_winsorise_sql, ACTIVITY_FEATURES))}, target
    FROM ({ACTIVITY_FEATURE_MATRIX})"""

_ORIGIN_WINDOWS = f"""
    SELECT row_number() OVER (ORDER BY rm_id, forecast_start_date, horizon_days) AS sample_id,
           forecast_start_date - 1 AS anchor_date, *
    FROM ({samples_sql.ROLLING_ORIGIN_SAMPLES})"""

BASIC_TRAINING_MATRIX = f"""
    WITH origins AS MATERIALIZED ({_ORIGIN_WINDOWS})
    SELECT rm_id, forecast_start_date, horizon_days AS forecast_horizon_days, days_since_last_delivery,
           avg_weight_per_delivery, std_weight_per_delivery, median_weight_per_delivery, max_weight_delivery,
           avg_days_between_deliveries, num_deliveries_last_30d, weight_last_30d, delivery_frequency_30d,
           num_deliveries_last_90d, weight_last_90d, delivery_frequency_90d, num_deliveries_last_365d, weight_last_365d,
           if(weight_last_90d - trend_last_90d > 0, trend_last_90d, 0) AS trend_last_90d,
           CAST(month(forecast_start_date) AS INT) AS month, CAST(quarter(forecast_start_date) AS INT) AS quarter,
           CAST(dayofyear(forecast_start_date) AS INT) AS dayofyear,
           dense_rank() OVER (ORDER BY CAST(rm_id AS TEXT)) - 1 AS rm_id_encoded, target
    FROM origins
    JOIN ({blocks.history_stats_sql('FROM origins')}) USING (sample_id, rm_id)
    JOIN ({blocks.trailing_activity_sql('FROM origins')}) USING (sample_id, rm_id)"""


def _supply_features_sql(windows: str) -> str:
    array_columns = comma_join(
        f"[{comma_join(f'{metric}_{days}d' for days in (7, 14, 30, 60, 90, 120, 150, 224))}] AS {metric}"
        for metric in (
            "weight_sum",
            "weight_mean",
            "weight_std",
            "weight_max",
            "num_deliveries",
            "num_pos",
        )
    )
    start = "forecast_start_date"
    return f"""
        SELECT sample_id AS row_id, rm_id, anchor_date, CAST(forecast_end_date - {start} + 1 AS BIGINT) AS horizon_days,
               {array_columns}, trend_30d_90d, e.* EXCLUDE (sample_id, rm_id),
               CAST(month({start}) AS INT) AS month, CAST(quarter({start}) AS INT) AS quarter,
               CAST(dayofyear({start}) AS INT) AS day_of_year, CAST(isodow({start}) - 1 AS INT) AS day_of_week,
               CAST(day({start}) = 1 AS INT) AS is_month_start, CAST(day({start} + 1) = 1 AS INT) AS is_month_end,
               {_cyclical_encoding_sql('day', 'day_of_year', 365.25)},
               o.* EXCLUDE (sample_id, rm_id), s.* EXCLUDE (sample_id, rm_id), t.* EXCLUDE (sample_id, rm_id),
               coalesce(c.material_type_code, 0) AS material_type_code,
               coalesce(c.material_category_code, 0) AS material_category_code
        FROM ({windows}) w
        JOIN ({blocks.trailing_day_stats_sql(windows)}) d USING (sample_id, rm_id)
        JOIN ({blocks.delivery_day_smoothing_sql(windows)}) e USING (sample_id, rm_id)
        JOIN ({blocks.horizon_orders_sql(windows)}) o USING (sample_id, rm_id)
        JOIN ({blocks.supplier_concentration(windows)}) s USING (sample_id, rm_id)
        JOIN ({blocks.transport_lead_times_sql(windows)}) t USING (sample_id, rm_id)
        LEFT JOIN ({orders_sql.CATEGORY_HASH_CODES}) c USING (rm_id)"""


SUPPLY_FEATURE_MATRIX = _union_windows_and_tasks_sql(_supply_features_sql)

_PERCENTILES = [f"hist_p{p}" for p in (5, 10, 15, 20, 25, 30, 50, 75, 90)]
_END = "forecast_end_date"
_END_CALENDAR = f"""
    SELECT id AS sample_id, CAST(month({_END}) AS INT) AS month, CAST(quarter({_END}) AS INT) AS quarter,
           CAST(dayofyear({_END}) AS INT) AS day_of_year, CAST(week({_END}) AS INT) AS week_of_year,
           CAST(month % 3 = 0 AS INT) AS is_quarter_end, CAST(month = 12 AS INT) AS is_year_end,
           {_cyclical_encoding_sql('month', 'month', 12)}, {_cyclical_encoding_sql('quarter', 'quarter', 4)}, {_cyclical_encoding_sql('week', 'week_of_year', 52)}
    FROM prediction_mapping"""
_ORDERS_IN_HORIZON = f"""
    SELECT id AS sample_id, count(o.rm_id) AS future_orders_count, coalesce(sum(quantity), 0) AS future_orders_qty,
           coalesce(avg(quantity), 0) AS future_orders_avg
    FROM prediction_mapping p
    LEFT JOIN (SELECT * FROM ({TYPED_ORDERS})
    JOIN (SELECT DISTINCT product_id, rm_id FROM materials) USING (product_id)) o
      ON o.rm_id = p.rm_id AND delivery_date > forecast_start_date AND delivery_date <= {_END}
    GROUP BY id"""

DISTRIBUTION_FEATURE_MATRIX = f"""
    SELECT sample_id AS id, rm_id, horizon_days - 1 AS forecast_horizon_days, has_history, total_deliveries,
           [{comma_join(_PERCENTILES)}] AS hist_percentiles,
           h.* EXCLUDE (sample_id, rm_id, has_history, total_deliveries, {comma_join(_PERCENTILES)}),
           COLUMNS(c.* EXCLUDE (sample_id)) * has_history, d.* EXCLUDE (sample_id, rm_id),
           [{comma_join(f'lag_{lag}d_weight' for lag in (1, 7, 14, 30, 60, 90))}] AS lag_weights,
           COLUMNS(o.* EXCLUDE (sample_id)) * has_history,
           forecast_horizon_days * delivery_frequency AS horizon_x_freq,
           forecast_horizon_days * recency_score AS horizon_x_recency,
           forecast_horizon_days * roll_trend[3] AS horizon_x_trend_30, c.month * hist_p20 AS month_x_p20,
           roll_mean[3] - roll_mean[4] AS momentum_30_60, roll_mean[4] - roll_mean[5] AS momentum_60_90,
           momentum_30_60 - momentum_60_90 AS acceleration
    FROM ({_TASK_WINDOWS}) w
    JOIN ({blocks.history_shape_sql(_TASK_WINDOWS)}) h USING (sample_id, rm_id)
    JOIN ({blocks.trailing_distribution(_TASK_WINDOWS)}) d USING (sample_id, rm_id)
    JOIN ({blocks.asof_lags_sql(_TASK_WINDOWS)}) l USING (sample_id, rm_id)
    JOIN ({_END_CALENDAR}) c USING (sample_id)
    JOIN ({_ORDERS_IN_HORIZON}) o USING (sample_id)"""


def _grid_blocks_sql(windows: str, order_filter: str = "true") -> str:
    """Build a FROM clause joining windows to feature arrays, series row ``s``, calendar ``c`` and metadata ``m``."""
    anchors = blocks.distinct_anchors_sql(windows)
    families = {
        "rolling_moments": (series_sql.ROLLING_MOMENTS, "date"),
        "rolling_quantiles": (series_sql.ROLLING_QUANTILES, "date"),
        "exponential_smoothing": (series_sql.EXPONENTIAL_SMOOTHING, "date"),
        "rolling_trend": (series_sql.ROLLING_TREND, "date"),
        "order_reliability": (
            orders_sql.reliability_at(anchors, order_filter),
            "anchor",
        ),
        "order_due_buckets": (
            orders_sql.due_buckets_at(anchors, order_filter),
            "anchor",
        ),
    }
    family_joins = " ".join(
        f"""JOIN (SELECT sample_id, list_transform(figures, lambda x: coalesce(x, 0)) AS {family} FROM (
                    SELECT sample_id, list_value(*COLUMNS(b.* EXCLUDE (rm_id, {date_column}))) AS figures
                    FROM ({windows}) w LEFT JOIN ({sql}) b ON b.rm_id = w.rm_id AND b.{date_column} = anchor_date))
                        USING (sample_id)"""
        for family, (sql, date_column) in families.items()
    )
    return f"""
        FROM ({windows}) w {family_joins}
        LEFT JOIN ({series_sql.DENSE_DAILY_SERIES}) s ON s.rm_id = w.rm_id AND s.date = anchor_date
        LEFT JOIN (SELECT DISTINCT anchor_date AS day, {blocks.calendar_columns_sql('anchor_date')}
        FROM ({windows})) c ON c.day = s.date
        LEFT JOIN ({orders_sql.MATERIAL_METADATA}) m ON m.rm_id = w.rm_id"""


_MODES = "raw_material_alloy_mode, raw_material_format_mode, stock_location_mode"
_GRID_COLUMNS = """
    rolling_moments, rolling_quantiles, exponential_smoothing, rolling_trend,
    coalesce(days_since_last_delivery, 0) AS days_since_last_delivery,
    coalesce(zero_streak_length, 0) AS zero_streak_length,
    coalesce(COLUMNS(c.* EXCLUDE (day)), 0), order_reliability, order_due_buckets"""
_METADATA_NUMBERS = f"coalesce(COLUMNS(m.* EXCLUDE (rm_id, {_MODES})), 0)"

_TRAINING_COLUMNS = f"""
    sample_id, w.rm_id, anchor_date, {blocks.HORIZON_COLUMNS}, {_GRID_COLUMNS}, {_METADATA_NUMBERS}, actual AS target"""

GRID_TRAINING_MATRIX = (
    f"SELECT {_TRAINING_COLUMNS} {_grid_blocks_sql(with_actual_sql(blocks.WINDOWS))}"
)

GRID_TRAINING_MATRIX_AS_PLACED = f"""
    SELECT {_TRAINING_COLUMNS} {_grid_blocks_sql(with_actual_sql(blocks.WINDOWS), orders_sql.PLACED_BY_ANCHOR)}"""

GRID_FEATURE_MATRIX = f"""
    SELECT sample_id AS id, w.rm_id, forecast_start_date, forecast_end_date, {blocks.HORIZON_COLUMNS},
           coalesce(net_weight, 0) AS net_weight, coalesce(cumulative_net_weight, 0) AS cumulative_net_weight,
           {_GRID_COLUMNS}, {_MODES}, {_METADATA_NUMBERS},
           if(s.date IS NULL, 0,
           least(1, greatest(0.7, 1 - 0.02 * rolling_moments[33] - if(rolling_trend[1] > 0, 0.05, 0))))
               AS suggested_shrink_factor,
           anchor_date
    {_grid_blocks_sql(_TASK_WINDOWS)} AND m.rm_id = s.rm_id"""
