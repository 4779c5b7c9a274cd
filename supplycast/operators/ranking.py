"""Row positions and running totals for groups of any size.

A window function sorts each group in a single task. Here rows are range-partitioned instead, so
a large group spans many partitions, and each partition's results are offset by the group's subtotals
in the preceding partitions. The partitioned rows are materialized first: range boundaries come from
sampling, and both downstream reads must see the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.sources.storage import materialize


def _with_offsets(
    partitioned: DataFrame,
    by: Sequence[str],
    subtotal_sql: str,
    **extra_aggregates: str,
) -> DataFrame:
    """Add group totals over preceding partitions (``_before``) and overall (``_total``), plus per-partition aggregates."""
    subtotals = partitioned.groupBy(*by, "_part").agg(
        *to_aliased_columns(extra_aggregates, _share=subtotal_sql)
    )
    if not by:
        return with_columns(
            partitioned, _inline_offsets(subtotals, list(extra_aggregates))
        )
    group_window = f"PARTITION BY {', '.join(by)}"
    preceding_window = f"{group_window} ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = with_columns(
        subtotals,
        _before=f"coalesce(sum(_share) OVER ({preceding_window}), 0)",
        _total=f"sum(_share) OVER ({group_window})",
    )
    return partitioned.join(offsets, [*by, "_part"])


def _inline_offsets(
    subtotals: DataFrame, extra_columns: Sequence[str]
) -> dict[str, str]:
    """Inline offsets as array literals to avoid a join. A single group has only one subtotal per shuffle partition."""
    by_partition = {row["_part"]: row for row in subtotals.collect()}
    dtypes = dict(subtotals.dtypes)

    def get_partition_values(name: str) -> list:
        return [
            (by_partition[i][name] or 0) if i in by_partition else 0
            for i in range(max(by_partition, default=0) + 1)
        ]

    def array_literal(values: Sequence, name: str) -> str:
        return f"CAST({array_of(repr(str(value)) for value in values)} AS ARRAY<{dtypes[name]}>)"

    offsets_sql = array_literal(
        [0, *accumulate(get_partition_values("_share"))], "_share"
    )
    extra_lookups = {
        name: f"{array_literal(get_partition_values(name), name)}[_part]"
        for name in extra_columns
    }
    return extra_lookups | {
        "_before": f"{offsets_sql}[_part]",
        "_total": f"element_at({offsets_sql}, -1)",
    }


def with_position(
    rows: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    The order is ascending with nulls first. Group keys must not be null.
    """
    # Break ties by source partition so that duplicate rows can also be split across partitions.
    ordered = (
        rows.withColumn("_source", F.spark_partition_id())
        .orderBy(*by, *order, "_source")
        .drop("_source")
    )
    partitioned = materialize(
        with_columns(
            ordered, _part="spark_partition_id()", _row="monotonically_increasing_id()"
        )
    )
    offset_rows = _with_offsets(partitioned, by, "count(*)", _first_row="min(_row)")
    return offset_rows.select(
        *rows.columns,
        *to_aliased_columns(
            position="_before + _row - _first_row", group_size="_total"
        ),
    )


def with_running_total(
    rows: DataFrame, value: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a column's ``running_total`` within each group, including the current row, and the ``group_total``.

    ``order`` must uniquely identify rows within a group. Group keys must not be null.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn("_part", F.spark_partition_id())
    )
    partition_window = f"PARTITION BY {', '.join([*by, '_part'])} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    return _with_offsets(partitioned, by, f"sum({value})").select(
        *rows.columns,
        *to_aliased_columns(
            running_total=f"_before + sum({value}) OVER ({partition_window})",
            group_total="_total",
        ),
    )


def top_rows(
    rows: DataFrame, n: int, sort_column: str, tiebreaker: str, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows by descending ``sort_column``, numbered from 1 in ``rank_column``."""
    top_n = rows.orderBy(F.desc(sort_column), tiebreaker).limit(n)
    return with_columns(
        top_n,
        {rank_column: f"row_number() OVER (ORDER BY {sort_column} DESC, {tiebreaker})"},
    )
