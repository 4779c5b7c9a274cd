"""DataFrame helpers shared by the corpus operators. All of them execute in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from supplycast.sources.storage import materialize_in_buckets

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 4


def sanitize_text(text: str | Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Build the join key for findings. The text hash distinguishes rows with duplicate or null ids."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``findings`` (unique key, array) and add the array as ``output_col``, empty for unmatched rows."""
    left_key, right_key, findings_col = (
        unique_column_name(docs, name) for name in ("own", "other", "found")
    )
    joined_df = docs.withColumn(left_key, join_key).join(
        findings.toDF(right_key, findings_col),
        F.col(left_key) == F.col(right_key),
        "left",
    )
    return joined_df.withColumn(output_col, F.coalesce(findings_col, F.array())).drop(
        left_key, right_key, findings_col
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a large, potentially skewed DataFrame to a lookup table with few rows per key.

    Rows are salted with a hash of ``salt_by``, and each lookup row is replicated only for the salts that occur
    with its key. This spreads hot keys across tasks by salt without collecting anything to the driver.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def group_evenly(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Group by an integer column with values below ``num_groups``, spreading the groups evenly across partitions."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df)), group_col
    ).groupBy(group_col)


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition. It is nondeterministic, so materialize it before use."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).cast("int")


def with_columns_in_place(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the columns that ``transform`` derives from ``input_cols`` without shuffling the other columns.

    ``transform`` may shuffle, but must preserve every row and column it receives. Each partition of ``df`` is
    written as a bucket file and its new values are joined back as a single array, so large columns stay in place.
    New columns replace existing columns of the same name.
    """
    partition_col, index_col, values_col = (
        unique_column_name(df, name) for name in ("part", "place", "values")
    )
    indexed_df = df.withColumns(
        {partition_col: F.spark_partition_id(), index_col: row_index_in_partition()}
    )
    bucketed_df = materialize_in_buckets(
        indexed_df, partition_col, _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    )
    projected_df = bucketed_df.select(*input_cols, partition_col, index_col)
    transformed_df = transform(projected_df)
    record = F.struct(
        index_col,
        *(name for name in transformed_df.columns if name not in projected_df.columns),
    )
    values_df = transformed_df.groupBy(partition_col).agg(
        F.sort_array(F.collect_list(record)).alias(values_col)
    )
    joined_df = bucketed_df.join(
        values_df.toDF(partition_col, values_col).hint("shuffle_hash"), partition_col
    )
    return with_struct_fields(
        joined_df, F.col(values_col)[F.col(index_col)].dropFields(index_col)
    ).drop(partition_col, index_col, values_col)
