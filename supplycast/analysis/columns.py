"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.times import parse_utc_timestamp

# Values are unpivoted into one column per type, so columns of different types can share one aggregation.
_VALUE_COLUMN_TYPES = {
    "whole": "bigint",
    "number": "double",
    "text": "string",
    "moment": "timestamp_ntz",
}
_VALUE_COLUMN_BY_TYPE = {
    dtype: value_col for value_col, dtype in _VALUE_COLUMN_TYPES.items()
} | {"int": "whole", "date": "moment"}


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    row_exprs = []
    for column, dtype in df.dtypes:
        target_col = _VALUE_COLUMN_BY_TYPE.get(dtype, "text")
        casts = (
            f"CAST({f'`{column}`' if value_col == target_col else 'NULL'} AS {value_type})"
            for value_col, value_type in _VALUE_COLUMN_TYPES.items()
        )
        row_exprs.append(f"'{column}', {', '.join(casts)}")
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (column_name, {', '.join(_VALUE_COLUMN_TYPES)})"
    return df.select(F.lit(table_name).alias("table_name"), F.expr(stack_expr))


def profile_columns(
    tables: Mapping[str, DataFrame], timestamp_string_cols: Collection[str] = ()
) -> DataFrame:
    """Return one row of statistics per table and column, scanning each table once.

    ``n_distinct`` is exact. ``total`` is set for doubles, and ``earliest`` and ``latest`` for timestamps and dates.
    Columns in ``timestamp_string_cols`` are also parsed as timestamps, with failures counted in ``n_unreadable``.
    """
    unpivoted_dfs = []
    for name, df in tables.items():
        unpivoted_dfs.append(with_columns(_unpivot_table(name, df), n="1L"))
        # Add an all-null row with a count of 0 so that an empty table's columns still appear in the profile.
        null_row_df = df.sparkSession.range(1, numPartitions=1).select(
            to_aliased_columns(
                {column: f"CAST(NULL AS {dtype})" for column, dtype in df.dtypes}
            )
        )
        unpivoted_dfs.append(with_columns(_unpivot_table(name, null_row_df), n="0L"))
    value_counts_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("table_name", "column_name", *_VALUE_COLUMN_TYPES)
        .agg(*to_aliased_columns(n="sum(n)"))
    )

    value_counts_df = with_columns(
        value_counts_df.withColumn(
            "is_time_text", F.col("column_name").isin(list(timestamp_string_cols))
        ),
        is_known=" OR ".join(
            f"{value_col} IS NOT NULL" for value_col in _VALUE_COLUMN_TYPES
        ),
        time=f"if(is_time_text, {parse_utc_timestamp('text')}, moment)",
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        *to_aliased_columns(
            n_rows="sum(n)",
            n_null="sum(if(is_known, 0, n))",
            n_distinct="count_if(is_known)",
            n_unreadable="sum(if(is_known AND time IS NULL, n, 0)) FILTER (WHERE is_time_text)",
            total="sum(number * n)",
            earliest="min(time)",
            latest="max(time)",
        )
    )
