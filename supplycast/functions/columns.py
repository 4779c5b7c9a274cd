"""Build columns from named SQL expressions.

Feature sets can have a hundred or more columns. Declaring them as mappings from column name to
SQL string keeps them readable and costs one JVM call per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Return one aliased column per expression, for use in ``select`` or ``agg``."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def with_columns(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add or replace columns. An expression may reference new columns listed before it."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in {**(expressions or {}), **named_exprs}.items()
        }
    )


def fill_nulls_with_zero(
    expressions: Mapping[str, str] | Iterable[str],
) -> dict[str, str]:
    """Wrap each expression or column name in a ``coalesce`` that replaces null with 0."""
    if not isinstance(expressions, Mapping):
        expressions = {name: f"`{name}`" for name in expressions}
    return {name: f"coalesce({sql}, 0)" for name, sql in expressions.items()}


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions, in order."""
    return f"array({', '.join(expressions)})"


def double(value: float | None) -> str:
    """Format a value as a double literal. Spark SQL would parse a bare ``0.2`` as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def pack_column_families(
    df: DataFrame, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column family with one array column, at the position of the family's first column."""
    array_exprs = {
        members[0]: f"{array_of(members)} AS {family}"
        for family, members in families.items()
    }
    packed_columns = {name for members in families.values() for name in members}
    output_columns = (
        name for name in df.columns if name in array_exprs or name not in packed_columns
    )
    return df.selectExpr(
        *(array_exprs.get(name, f"`{name}`") for name in output_columns)
    )


def _is_materialized(df: DataFrame, column: str) -> bool:
    if df.isStreaming:
        return False
    plan = df.select(column)._jdf.queryExecution().optimizedPlan()
    return plan.outputSet().subsetOf(plan.collectLeaves().head().outputSet())


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent the optimizer from inlining expensive columns into every filter that references them.

    Filters are pushed below projections by substitution, but not below a generator's output.
    Predicate pushdown and pruning still apply to the other columns. If all the given columns come
    directly from a stored table, the DataFrame is unchanged and all filters still reach the scan.
    """
    if all(_is_materialized(df, name) for name in columns):
        return df
    other_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    ).select(df.columns)
