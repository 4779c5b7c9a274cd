"""Balance work across tasks by repartitioning before fan-out and salting skewed joins."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.concurrency import run_concurrently
from supplycast.sources.storage import materialize

# A join key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 100_000

# Limits the number of hot keys that are collected and broadcast. Any other key is joined unsalted
# with the same result, and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# Hot key detection is not worth its cost for inputs below this size.
SMALL_INPUT_BYTES = 8 << 20

# Salts hash to arbitrary partitions, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 8

_SPREAD_BYTES = 1 << 20

_SHUFFLING_STEP = re.compile(
    r"^[\s:+-]*(Join|Aggregate|Deduplicate|Window)\b", re.MULTILINE
)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size in bytes of the DataFrame's largest source table."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ahead of a fan-out, scaling up to the session's shuffle partition count.

    Otherwise adaptive query execution (AQE) sizes partitions for the smaller input and leaves cores idle.
    """
    n_partitions = min(
        estimate_input_bytes(rows) // _SPREAD_BYTES, _get_shuffle_partitions(rows)
    )
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def _collect_hot_keys(counts: DataFrame, max_rows: int) -> pa.Table:
    return (
        counts.filter(f"count > {max_rows}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str], max_rows: int) -> pa.Table:
    """Return the most frequent keys with more than ``max_rows`` rows, and their ``count``."""
    return _collect_hot_keys(rows.groupBy(*key).count(), max_rows)


def _materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its plan requires a shuffle; otherwise return it unchanged."""
    plan = rows._jdf.queryExecution().analyzed().toString()
    return materialize(rows) if _SHUFFLING_STEP.search(plan) else rows


def look_up(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left- or inner-join a large DataFrame to a lookup table with few rows per key, salting hot keys.

    Each hot key is split across tasks according to its row count, and only its lookup rows are
    replicated. AQE cannot handle skew for a join in the middle of a stage.
    """
    if estimate_input_bytes(rows) < SMALL_INPUT_BYTES:
        return rows.join(table, list(on), how)
    rows = _materialize_if_shuffled(rows)
    return _salted_join(
        rows, table, list(on), how, find_hot_keys(rows, on, ROWS_PER_TASK)
    )


def fan_out(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting keys by their output row count.

    Small inputs can produce a large output, so keys are counted regardless of input size.
    """
    on = list(on)
    rows, table = run_concurrently(
        rows.sparkSession,
        *(partial(_materialize_if_shuffled, df) for df in (rows, table)),
    )
    key_counts = (
        rows.groupBy(on)
        .count()
        .join(table.groupBy(on).count().toDF(*on, "_partners"), on)
    )
    hot_keys = _collect_hot_keys(
        key_counts.select(*on, *to_aliased_columns(count="count * _partners")),
        ROWS_PER_TASK,
    )
    return _salted_join(rows, table, on, "inner", hot_keys, multiplies=True)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    counts: pa.Table,
    multiplies: bool = False,
) -> DataFrame:
    if not counts.num_rows:
        return rows.join(table, on, how)

    n_salts_sql = f"CAST(least(ceil(count / {ROWS_PER_TASK}), {_SALTS_PER_PARTITION * _get_shuffle_partitions(rows)}) AS INT)"
    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(counts).select(
            F.struct(on).alias("_hot"), *to_aliased_columns(_salts=n_salts_sql)
        )
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        # Compare as structs for a null-safe match, so that a null key can be salted too.
        joined = df.join(hot_keys, F.struct(on) == F.col("_hot"), "left")
        return with_columns(joined, _salt=salt_sql).drop("_hot", "_salts")

    # The salt must be deterministic across task retries, so it excludes doubles, whose last digits may
    # vary, and distinguishes duplicate rows by their source partition.
    hash_inputs = [
        "spark_partition_id()",
        *(f"`{name}`" for name, dtype in rows.dtypes if "double" not in dtype),
    ]
    salted = with_salt(
        rows, f"pmod(hash({', '.join(hash_inputs)}), coalesce(_salts, 1))"
    )
    replicated = with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    if multiplies:
        # Set the partition count explicitly, or AQE would coalesce the small input into one task before fan-out.
        salted = salted.repartition(_get_shuffle_partitions(rows), *on, "_salt")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
