"""Helpers for comparing a job's output with its DuckDB reference query or with another result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def _flatten_arrays(table: pa.Table) -> pa.Table:
    """Expand fixed-length arrays into one column per element."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            for index in range(pc.max(pc.list_value_length(column)).as_py() or 0):
                columns[f"{name}[{index}]"] = pc.list_element(column, index)
        else:
            columns[name] = column
    return pa.table(columns)


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = {
        name: column
        for name, column in zip(table.column_names, table.columns)
        if column.type != pa.float64()
    }
    rounded_columns = {
        name: pc.round(table[name], 4)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use ``atol=tolerance`` and ``rtol=1e-9``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(_flatten_arrays(actual)), _sort_rows(
        _flatten_arrays(expected)
    )
    assert dict(zip(actual.column_names, actual.schema.types)) == dict(
        zip(expected.column_names, expected.schema.types)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if actual_col.type == pa.float64():
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not matches.all():
            index = int(np.argmin(matches))
            context = dict(list(actual.slice(index, 1).to_pylist()[0].items())[:4])
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows: {actual_col[index]} for {expected_col[index]} at {context}"
            )
