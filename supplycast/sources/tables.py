"""Locate input tables in a directory and cast them to their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from supplycast.errors import InputError
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.numbers import try_cast_long
from supplycast.functions.times import tick_to_timestamp, parse_utc_timestamp
from supplycast.operators.receipts import get_valid_receipts
from supplycast.sources import schemas
from supplycast.sources.csv_files import read_csv_parts
from supplycast.sources.schemas import ID, NUMBER, TEXT, TIME, TableSchema
from supplycast.sources.storage import Storage, materialize

# Subdirectories to search for a table, relative to the input directory.
_SUBFOLDERS = ("", "kernel/", "extended/", "data/", "data/kernel/", "data/extended/")


def _cast_sql(column: str, source_type: str, target_type: str) -> str:
    if target_type == NUMBER:
        return f"nanvl(try_cast({column} AS DOUBLE), NULL)"
    if source_type == target_type:
        return column
    if target_type == ID:
        return try_cast_long(column)
    if target_type == TIME and source_type == TEXT:
        return parse_utc_timestamp(column)
    if source_type == "timestamp":
        return _cast_sql(
            tick_to_timestamp(f"unix_seconds({column})"), TIME, target_type
        )
    if target_type == TEXT and source_type == TIME:
        return f"substr(CAST({column} AS STRING), 1, 19) || ' +00:00'"
    return f"try_cast({column} AS {target_type})"


def conform_to_schema(
    df: DataFrame, schema: TableSchema, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the schema's columns by name and cast them. Values that cannot be cast become null."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [
        name
        for name in schema.columns
        if name not in source_types and name not in schema.optional_columns
    ]
    if missing:
        raise InputError(
            f"Table {schema.name} lacks the required columns {', '.join(missing)}."
        )
    cast_exprs = {
        name: (
            _cast_sql(f"`{name}`", source_types[name], dtype)
            if name in source_types
            else f"CAST(NULL AS {dtype})"
        )
        for name, dtype in (column_types or schema.columns).items()
    }
    return df.select(to_aliased_columns(cast_exprs))


def find_table(spark: SparkSession, input_dir: str, schema: TableSchema) -> str | None:
    """Return the path of ``NAME.parquet`` or ``NAME.csv`` (file or directory), or None for a missing optional table."""
    candidates = (
        f"{input_dir}/{subdir}{schema.name}.{ext}"
        for subdir in _SUBFOLDERS
        for ext in ("parquet", "csv")
    )
    path = next(filter(Storage(spark).exists, candidates), None)
    if path is None and not schema.optional:
        raise InputError(
            f"Found neither {schema.name}.parquet nor {schema.name}.csv in {input_dir}."
        )
    return path


def read_table(
    spark: SparkSession, input_dir: str, schema: TableSchema, parse_times: bool = True
) -> DataFrame:
    """Read a table with its declared types. If ``parse_times`` is false, timestamps are left unparsed.

    Return an empty DataFrame for a missing optional table.
    """
    column_types = schema.columns if parse_times else schema.exported_columns
    return _read_path(spark, find_table(spark, input_dir, schema), schema, column_types)


def _read_path(
    spark: SparkSession,
    path: str | None,
    schema: TableSchema,
    column_types: Mapping[str, str],
) -> DataFrame:
    if path is None:
        return spark.range(0).select(
            to_aliased_columns(
                {name: f"CAST(NULL AS {dtype})" for name, dtype in column_types.items()}
            )
        )
    if path.endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), schema, column_types)
    parts = read_csv_parts(spark, path, multiline=TEXT in schema.columns.values())
    return reduce(
        DataFrame.union,
        (conform_to_schema(part, schema, column_types) for part in parts),
    )


def read_forecasts(
    spark: SparkSession, path: str, schema: TableSchema = schemas.FORECAST_FILE
) -> DataFrame:
    """Read submitted forecasts. Unlike in other tables, a non-numeric forecast raises instead of becoming null."""
    if not Storage(spark).exists(path):
        raise InputError(f"There is no forecast file at {path}.")
    is_parquet = path.rstrip("/").endswith(".parquet")
    parts = [spark.read.parquet(path)] if is_parquet else read_csv_parts(spark, path)
    typed_parts = [conform_to_schema(part, schema) for part in parts]
    for part in parts:
        if is_parquet:
            is_numeric = isinstance(
                part.select("predicted_weight").schema[0].dataType, NumericType
            )
        else:
            is_numeric = part.filter(
                "isnull(try_cast(predicted_weight AS DOUBLE)) != isnull(predicted_weight)"
            ).isEmpty()
        if not is_numeric:
            raise InputError(f"Column predicted_weight of {path} must be numeric.")
    return reduce(DataFrame.union, typed_parts)


class Inputs:
    """Typed tables from an input directory, each loaded lazily on first access.

    CSV exports are materialized in the shared directory so that repeated scans do not parse them again.
    """

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        # Job steps run concurrently and may request the same table at the same time.
        self._locks: dict[str, Lock] = defaultdict(Lock)

    def _read(self, schema: TableSchema) -> DataFrame:
        with self._locks[schema.name]:
            if schema.name not in self._tables:
                path = find_table(self.spark, self.folder, schema)
                df = _read_path(self.spark, path, schema, schema.columns)
                self._tables[schema.name] = (
                    materialize(df) if path and path.endswith(".csv") else df
                )
            return self._tables[schema.name]

    def version(self, schema: TableSchema) -> str | None:
        """Return a fingerprint that changes whenever the table's files do, or None for a missing optional table."""
        path = find_table(self.spark, self.folder, schema)
        return path and Storage(self.spark).version(path)

    @cached_property
    def export_versions(self) -> dict[str, str | None]:
        """The :meth:`version` of each export."""
        return {schema.name: self.version(schema) for schema in schemas.EXPORTS}

    @cached_property
    def receivals(self) -> DataFrame:
        """All receival records, including invalid ones."""
        return self._read(schemas.RECEIVALS)

    @cached_property
    def receipts(self) -> DataFrame:
        """Receival records that have a material ID and an arrival time."""
        return get_valid_receipts(self.receivals)

    @cached_property
    def feed_receipts(self) -> DataFrame:
        """Valid receipts recorded after the export. Used to score forecasts, never as forecast input."""
        return get_valid_receipts(self._read(schemas.RECEIVAL_FEED))

    @cached_property
    def orders(self) -> DataFrame:
        """Purchase order items. Each references a product rather than a material."""
        return self._read(schemas.PURCHASE_ORDERS)

    @cached_property
    def materials(self) -> DataFrame:
        """The material catalogue, with multiple rows per material."""
        return self._read(schemas.MATERIALS)

    @cached_property
    def transportation(self) -> DataFrame:
        """Carrier and weighbridge records."""
        return self._read(schemas.TRANSPORTATION)

    @cached_property
    def tasks(self) -> DataFrame:
        """The materials and date ranges to forecast."""
        return self._read(schemas.PREDICTION_MAPPING)

    @cached_property
    def windows(self) -> DataFrame:
        """Historical forecast windows used for training."""
        return self._read(schemas.TRAINING_WINDOWS)

    @cached_property
    def holdout(self) -> DataFrame:
        """Predictions from two forecasters for the holdout windows."""
        return self._read(schemas.HOLDOUT_FORECASTS)

    @cached_property
    def submissions(self) -> DataFrame:
        """The union of all forecast submissions for the tasks."""
        return read_forecasts(
            self.spark,
            find_table(self.spark, self.folder, schemas.SUBMISSIONS),
            schemas.SUBMISSIONS,
        )
