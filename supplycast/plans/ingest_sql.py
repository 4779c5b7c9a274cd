"""DuckDB SQL equivalents of the ingest jobs."""

from supplycast.plans.tables_sql import RECEIPTS, known, utc_timestamp_sql
from supplycast.sources import schemas

CLEAN_RECEIVALS = f"""
    SELECT rm_id, product_id, purchase_order_id, purchase_order_item_no, receival_item_no, batch_id,
           date_arrival, day AS arrival_date, receival_status, kg AS net_weight, supplier_id
    FROM ({RECEIPTS})"""


def _column_profile_sql(table: str, column: str, column_type: str) -> str:
    value_sql = known(f'"{column}"') if column_type == schemas.NUMBER else f'"{column}"'
    timestamp_sql = (
        utc_timestamp_sql(value_sql)
        if column_type == schemas.TIME
        else "NULL::TIMESTAMP"
    )
    unparseable_count_sql = (
        f"count({value_sql}) - count({timestamp_sql})"
        if column_type == schemas.TIME
        else "NULL::BIGINT"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({value_sql}) AS n_null, count(DISTINCT {value_sql}) AS n_distinct,
               {unparseable_count_sql} AS n_unreadable, min({timestamp_sql}) AS earliest, max({timestamp_sql}) AS latest
        FROM {table}"""


_COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(schema.name, column, column_type)
    for schema in (
        schemas.RECEIVALS,
        schemas.PURCHASE_ORDERS,
        schemas.MATERIALS,
        schemas.TRANSPORTATION,
    )
    for column, column_type in schema.columns.items()
)

TABLE_PROFILE = f"""
    SELECT table_name, column_name, n_rows, n_null,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY n_null DESC, column_name) AS INT) AS null_rank,
           n_distinct, n_unreadable, earliest, latest
    FROM ({_COLUMN_PROFILES})"""
