"""DuckDB reference query for the target encoding of catalogue attributes."""

from supplycast.plans.tables_sql import CUTOFF, comma_join, with_actual_sql

_SOURCE_COLUMNS = {
    "alloy": "raw_material_alloy",
    "format": "raw_material_format_type",
    "location": "stock_location",
}


def _mode_sql(name: str) -> str:
    return f"""(SELECT {_SOURCE_COLUMNS[name]} AS value FROM materials c WHERE c.rm_id = q.rm_id AND value IS NOT NULL
                GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS {name}"""


def _code(name: str) -> str:
    category_filter = f"FILTER (past.{name} = q.{name})"
    return f"""count(past.label) {category_filter} AS {name}_support,
               (coalesce(sum(past.label) {category_filter}, 0) + 20 * overall_code) / ({name}_support + 20) AS {name}_code"""


CATEGORY_TARGET_CODES = f"""
    WITH questions AS (
        SELECT 'train' AS row_kind, sample_id AS row_id, rm_id, anchor_date, forecast_end_date AS last_day,
               CASE WHEN last_day >= forecast_start_date THEN actual / (last_day - forecast_start_date + 1) END AS label
        FROM ({with_actual_sql('FROM training_windows')})
        UNION ALL SELECT 'task', id, rm_id, CAST({CUTOFF} AS DATE), NULL, NULL FROM prediction_mapping),
    described AS (SELECT *, {comma_join(map(_mode_sql, _SOURCE_COLUMNS))} FROM questions q)
    SELECT q.row_kind, q.row_id, q.rm_id, coalesce(avg(past.label), 0) AS overall_code, {comma_join(map(_code, _SOURCE_COLUMNS))}
    FROM described q LEFT JOIN (FROM described WHERE isfinite(label)) past ON past.last_day <= q.anchor_date
    GROUP BY q.row_kind, q.row_id, q.rm_id"""
