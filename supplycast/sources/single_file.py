"""Single-file I/O for downstream consumers that cannot read a directory of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.functions.columns import to_aliased_columns
from supplycast.operators.ranking import with_position
from supplycast.sources.csv_files import CSV_DIALECT
from supplycast.sources.storage import Storage, new_staging_path


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a single CSV file with a header, preserving row order.

    Parent directories are created and any existing file is overwritten. Sorting and formatting are
    distributed across tasks. The part files are then concatenated through a small buffer, so the output
    need not fit in memory, and a failed Spark job leaves the existing file intact.
    """
    storage = Storage(df.sparkSession)
    staging_dir = new_staging_path(df.sparkSession, "parts")
    try:
        df.write.options(
            **CSV_DIALECT | {"header": "false", "compression": "none"}
        ).csv(staging_dir)
        part_names = [
            name for name in storage.names(staging_dir) if name.startswith("part-")
        ]
        part_names.sort(key=lambda name: int(name.split("-")[1]))
        storage.join_files(
            path,
            f"{','.join(df.columns)}\n".encode(),
            [f"{staging_dir}/{name}" for name in part_names],
        )
    finally:
        storage.discard(staging_dir)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line`` and 1-based ``line_no`` columns. Large files are split across tasks."""
    sort_columns = to_aliased_columns(
        block="_metadata.file_block_start", place="monotonically_increasing_id()"
    )
    lines_df = with_position(
        spark.read.text(path).select("value", *sort_columns), ["block", "place"]
    )
    return lines_df.select(to_aliased_columns(line_no="position + 1", line="value"))
