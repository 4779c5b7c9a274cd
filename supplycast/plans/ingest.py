"""Jobs that load, clean and profile the raw exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis.columns import profile_columns
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.times import parse_utc_timestamp
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.receipts import get_rejected_receivals
from supplycast.sources import schemas
from supplycast.sources.output import JobOutput
from supplycast.sources.tables import Inputs, read_table


def load_raw_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five exports as typed tables with UTC timestamps, and return a profile of each column.

    The output directory can be used as the input directory of any other job. Each receivals file is sorted
    by arrival time so that a date range spans few row groups.
    """
    output = JobOutput(spark, output_dir, "load_raw_tables")
    tables = {
        schema.name: read_table(spark, input_dir, schema) for schema in schemas.EXPORTS
    }
    tables["receivals"] = tables["receivals"].sortWithinPartitions("date_arrival")
    written_tables = run_concurrently(
        spark, *(partial(output.table, name, table) for name, table in tables.items())
    )
    return profile_columns(dict(zip(tables, written_tables))).drop("n_unreadable")


def clean_receivals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid receipts to the ``clean`` table, and invalid rows with a rejection reason to ``rejected``."""
    output = JobOutput(spark, output_dir, "clean_receivals")
    columns = list(schemas.RECEIVALS.columns)
    columns.insert(columns.index("date_arrival") + 1, "arrival_date")
    clean = (
        Inputs(spark, input_dir).receipts.fillna({"net_weight": 0.0}).select(columns)
    )

    # Keep the unparsed arrival timestamp on rejected rows so they can be corrected later.
    raw_receivals = read_table(spark, input_dir, schemas.RECEIVALS, parse_times=False)
    rejected = get_rejected_receivals(
        raw_receivals, arrival=parse_utc_timestamp("date_arrival")
    )
    clean_table, _ = run_concurrently(
        spark,
        lambda: output.table("clean", clean),
        lambda: output.table("rejected", rejected),
    )
    return clean_table


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row, null and distinct counts and timestamp ranges for each column of the four raw tables."""
    raw_schemas = (
        schemas.RECEIVALS,
        schemas.PURCHASE_ORDERS,
        schemas.MATERIALS,
        schemas.TRANSPORTATION,
    )
    timestamp_columns = {
        name
        for schema in raw_schemas
        for name, column_type in schema.columns.items()
        if column_type == schemas.TIME
    }
    profile = profile_columns(
        {
            schema.name: read_table(spark, input_dir, schema, parse_times=False)
            for schema in raw_schemas
        },
        timestamp_columns,
    )
    rank_columns = to_aliased_columns(
        null_rank="row_number() OVER (PARTITION BY table_name ORDER BY n_null DESC, column_name)"
    )
    return profile.select(
        "table_name",
        "column_name",
        "n_rows",
        "n_null",
        *rank_columns,
        "n_distinct",
        "n_unreadable",
        "earliest",
        "latest",
    )
