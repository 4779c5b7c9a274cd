"""Tests for reading source exports and writing job output."""

from __future__ import annotations

import csv
import gzip
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from supplycast.errors import InputError, SupplycastError
from supplycast.plans import ingest, rates, window_features
from supplycast.sources import schemas
from supplycast.sources.output import JobOutput
from supplycast.sources.storage import (
    materialize,
    materialize_in_buckets,
    release,
    get_checkpoint_dir,
)
from supplycast.sources.tables import Inputs, read_table
from tests.compare import assert_same_rows
from tests.tables import read_forecast_file, receipt, write_tables


def write_csv(path: Path, columns, rows, line_end="\n", opener=open):
    path.parent.mkdir(parents=True, exist_ok=True)
    with opener(path, "wt", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(columns), lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_and_parquet_exports_load_same_rows(spark, awkward_dir, tmp_path, line_end):
    for schema, subdir in zip(
        schemas.EXPORTS, ["kernel", "kernel", "extended", "extended", ""]
    ):
        rows = pq.read_table(f"{awkward_dir}/{schema.name}.parquet").to_pylist()
        write_csv(
            tmp_path / "data" / subdir / f"{schema.name}.csv",
            reversed(schema.columns),
            rows,
            line_end,
        )
        expected = read_table(spark, awkward_dir, schema).replace("", None)
        assert_same_rows(read_table(spark, tmp_path, schema), expected, tolerance=0)


def test_reads_csv_parts_with_different_column_orders(spark, tmp_path):
    table_dir = tmp_path / "with space" / "receivals.csv"
    columns = list(schemas.RECEIVALS.columns)
    write_csv(table_dir / "a.csv", columns, [receipt(1, "2024-01-01", 10.0)])
    write_csv(
        table_dir / "b.csv.gz",
        ["remark", *reversed(columns)],
        [receipt(2, "2024-01-02", 20.0)],
        opener=gzip.open,
    )
    (table_dir / "empty.csv").touch()
    receipts = Inputs(spark, table_dir.parent).receipts.select(
        "rm_id", "arrival_date", "net_weight"
    )
    assert sorted(map(tuple, receipts.collect())) == [
        (1, date(2024, 1, 1), 10),
        (2, date(2024, 1, 2), 20),
    ]


def test_header_matching_ignores_case_and_byte_order_mark(spark, tmp_path):
    text = "\ufeffID,rm_id,forecast_start_date,forecast_end_date\n7,1.0,2025-01-01,2025-01-02\n"
    (tmp_path / "prediction_mapping.csv").write_text(text, encoding="utf-8")
    assert tuple(Inputs(spark, tmp_path).tasks.first()) == (
        7,
        1,
        date(2025, 1, 1),
        date(2025, 1, 2),
    )


def test_errors_identify_missing_required_tables_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="receivals.csv"):
        ingest.load_raw_tables(spark, tmp_path)
    write_csv(
        tmp_path / "receivals.csv", set(schemas.RECEIVALS.columns) - {"net_weight"}, []
    )
    with pytest.raises(
        InputError, match="receivals lacks the required columns net_weight"
    ):
        ingest.load_raw_tables(spark, tmp_path)


def test_lead_times_are_zero_when_transportation_table_or_dates_are_missing(
    spark, tmp_path
):
    window = {"sample_id": 1, "rm_id": 1, "anchor_date": date(2024, 1, 2)}
    input_dir = write_tables(
        tmp_path,
        receivals=[receipt(1, "2024-01-01", 1.0, batch_id=5)],
        training_windows=[window],
    )
    assert Inputs(spark, input_dir).materials.count() == 0
    assert tuple(window_features.transport_lead_times(spark, input_dir).first()) == (
        1,
        1,
        0,
        0,
        0,
        0,
    )

    columns = set(schemas.TRANSPORTATION.columns) - {"shipped_date", "arrival_date"}
    write_csv(tmp_path / "transportation.csv", columns, [{"rm_id": 1, "batch_id": 5}])
    assert tuple(window_features.transport_lead_times(spark, input_dir).first()) == (
        1,
        1,
        0,
        0,
        0,
        0,
    )


def test_typed_tables_and_raw_exports_produce_same_forecast(
    spark, awkward_dir, tmp_path
):
    report = ingest.load_raw_tables(spark, awkward_dir, tmp_path)
    assert report.count() == sum(len(schema.columns) for schema in schemas.EXPORTS)
    assert_same_rows(
        rates.run_rate_forecast(spark, tmp_path),
        rates.run_rate_forecast(spark, awkward_dir),
    )


def test_cleaning_quarantines_invalid_rows_and_rerun_overwrites_both_tables(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "out"
    ingest.clean_receivals(spark, awkward_dir, output_dir)
    (output_dir / "notes.txt").write_text("kept")
    rows = [
        receipt(1, "2024-12-04 00:30:00 +02:00", None),
        receipt(None, "2024-12-02", 1.0),
        receipt(2, "N/A", 2.0),
    ]
    [valid_row] = ingest.clean_receivals(
        spark, write_tables(tmp_path, receivals=rows), output_dir
    ).collect()

    assert (valid_row.date_arrival, valid_row.arrival_date, valid_row.net_weight) == (
        datetime(2024, 12, 3, 22, 30),
        date(2024, 12, 3),
        0,
    )
    rejected_df = spark.read.parquet(str(output_dir / "rejected.parquet")).select(
        "reason", "date_arrival"
    )
    assert dict(rejected_df.collect()) == {
        "missing_material": "2024-12-02 00:00:00 +00:00",
        "unreadable_arrival": "N/A",
    }
    assert (output_dir / "notes.txt").exists()


def test_forecast_output_is_sorted_across_part_files(
    spark, many_partitions, awkward_dir, tmp_path
):
    forecasts = rates.quantile_rate_forecast(spark, awkward_dir, tmp_path)
    assert len(list((tmp_path / "forecast.csv").glob("part-*"))) > 1
    assert read_forecast_file(tmp_path / "forecast.csv") == dict(
        forecasts.select("id", "predicted_weight").collect()
    )


def test_rewriting_variants_overwrites_only_their_partitions(spark, tmp_path):
    output = JobOutput(spark, tmp_path, "test")
    schema = "variant string, id bigint, predicted_weight double"
    output.variant_files(
        spark.createDataFrame([("a", 2, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)], schema)
    )
    output.variant_files(spark.createDataFrame([("b", 1, 4.0)], schema))
    assert read_forecast_file(tmp_path / "variants" / "variant=a") == {1: 2, 2: 1}
    assert read_forecast_file(tmp_path / "variants" / "variant=b") == {1: 4}


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SupplycastError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_bucketed_table_joins_without_shuffle_and_is_cleaned_up(spark):
    bucketed_df = materialize_in_buckets(
        spark.range(100).selectExpr("id", "id % 7 AS key"), "key", 5
    )
    joined_df = bucketed_df.join(spark.range(7).toDF("key").hint("merge"), "key")
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert sorted(row.id for row in joined_df.collect()) == list(range(100))
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []
    data_file = Path(bucketed_df.inputFiles()[0].removeprefix("file:"))
    assert data_file.exists()
    release(bucketed_df)
    assert not data_file.exists()
