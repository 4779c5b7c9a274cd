"""Read CSV files, resolving columns by header name."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from supplycast.errors import InputError
from supplycast.functions.columns import with_columns
from supplycast.sources.storage import Storage

# Quotes are escaped by doubling, as in RFC 4180, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Only files above this size are worth checking for splittability.
SPLIT_ABOVE_BYTES = 8 << 20

_HEADER_READERS = 32
_MAX_HEADER_BYTES = 1 << 16


def _read_csv_group(
    spark: SparkSession, files: list[str], header: str, multiline: bool
) -> DataFrame:
    columns = [name.strip().lower() for name in next(csv.reader([header]))]
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline)
    df = reader.schema(
        StructType([StructField(name, StringType()) for name in columns])
    ).csv(files)
    if not header.endswith("\r"):
        return df
    # Strip the trailing CR manually: with lineSep set to CRLF, Spark would also rewrite CRLF inside values.
    return with_columns(
        df, {columns[-1]: rf"nullif(regexp_replace(`{columns[-1]}`, r'\r\z', ''), '')"}
    )


def _find_multiline_files(spark: SparkSession, files: list[str]) -> set[str]:
    """Find files with unbalanced quotes on any line, using a distributed scan without CSV parsing."""
    if not files:
        return set()
    lines_df = spark.read.text(files, lineSep="\n")
    unbalanced_df = lines_df.filter(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    return {
        unquote(row[0])
        for row in unbalanced_df.selectExpr("input_file_name()").distinct().collect()
    }


def read_csv_parts(
    spark: SparkSession, path: str, multiline: bool = True
) -> list[DataFrame]:
    """Read a CSV file or directory as string columns, returning one DataFrame per header and multiline mode.

    Spark applies one file's header to a whole directory, which would misalign files with a different
    column order. Column names are lowercased. With ``multiline``, values may contain line breaks.
    A file that contains such values must be read by a single task; other large files are
    split across tasks.
    """
    storage = Storage(spark)

    def read_header(file: str) -> str:
        return (
            storage.first_bytes(file, _MAX_HEADER_BYTES)
            .partition(b"\n")[0]
            .decode("utf-8-sig")
        )

    files = sorted(unquote(uri) for uri in spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(pool.map(read_header, files))
        large_files = [
            file
            for file, size in zip(files, pool.map(storage.size, files))
            if size > SPLIT_ABOVE_BYTES
        ]
    splittable_files = (
        set(large_files) - _find_multiline_files(spark, large_files)
        if multiline
        else set(files)
    )

    groups = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            groups[header, file not in splittable_files].append(file)
    if not groups:
        raise InputError(f"Found no header line in {path}.")
    return [
        _read_csv_group(spark, group_files, header, use_multiline)
        for (header, use_multiline), group_files in groups.items()
    ]
