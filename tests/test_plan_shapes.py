"""Tests that query plans scale as the input tables grow."""

from __future__ import annotations

import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from supplycast.cli import discover_jobs
from supplycast.features.order_links import join_all_linked_materials
from supplycast.functions.times import DAY
from supplycast.operators import partitioning, point_in_time
from supplycast.operators.point_in_time import aggregate_around, days_between, over
from supplycast.operators.receipts import receipts_between
from supplycast.plans import exploration, ingest, rates, series
from supplycast.sources import csv_files
from supplycast.sources.tables import Inputs


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "activity_feature_matrix",
        "low_quantile_feature_matrix",
        "grid_training_matrix",
        "supply_feature_matrix",
        "dense_daily_series",
        "rolling_origin_backtest",
        "score_submissions",
        "calibrated_strategy_variants",
        "material_history_summary",
        "material_similarity",
        "material_clusters",
        "monotone_forecasts",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_percentile_aggregates(
    spark, awkward_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(discover_jobs()[name](spark, awkward_dir)))
    assert len(plans) > 1
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|partial_percentile\(",
        "\n".join(plans),
    )


def test_scan_prunes_columns_and_parses_timestamps_once(spark, small_dir):
    plan = get_physical_plan(rates.delivery_day_quantiles(spark, small_dir))
    assert (
        "ReadSchema: struct<rm_id:bigint,date_arrival:string,net_weight:double>" in plan
    )
    assert plan.count("octet_length(date_arrival") == 1


def test_material_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(rm_id,7)" in get_physical_plan(
        Inputs(spark, small_dir).receipts.where("rm_id = 7")
    )


def test_ranking_takes_top_n_per_partition(spark, small_dir):
    assert (
        get_physical_plan(exploration.top_materials(spark, small_dir)).count(
            "TakeOrderedAndProject"
        )
        == 2
    )


def test_date_range_filter_is_pushed_down_for_typed_receipts(
    spark, small_dir, tmp_path
):
    ingest.load_raw_tables(spark, small_dir, tmp_path)
    period = date(2024, 1, 1), date(2024, 6, 1)
    typed_df, raw_df = (
        receipts_between(Inputs(spark, input_dir).receipts, *period)
        for input_dir in (tmp_path, small_dir)
    )
    pushed_filters = (
        typed_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(date_arrival,2024-01-01" in pushed_filters
        and "LessThan(date_arrival,2024-06-01" in pushed_filters
    )
    assert typed_df.count() == raw_df.count() > 0


@pytest.mark.parametrize("value", ['a "b", c', 'a "b"\nc'])
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, monkeypatch, value
):
    escaped = value.replace('"', '""')
    (tmp_path / "large file.csv").write_text(
        "id,note\n" + "".join(f'{n},"{escaped}"\n' for n in range(5000))
    )
    monkeypatch.setattr(csv_files, "SPLIT_ABOVE_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        [df] = csv_files.read_csv_parts(spark, str(tmp_path / "large file.csv"))
        assert (df.rdd.getNumPartitions() == 1) == ("\n" in value)
        assert sorted(df.collect()) == sorted((str(n), value) for n in range(5000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_export_is_parsed_once_per_job(spark, tmp_path):
    (tmp_path / "prediction_mapping.csv").write_text(
        "ID,rm_id,forecast_start_date,forecast_end_date\n1,2,,\n"
    )
    tasks = Inputs(spark, tmp_path).tasks
    assert "FileScan parquet" in get_physical_plan(tasks) and tasks.collect() == [
        (1, 2, None, None)
    ]


def test_smoothing_stays_in_the_jvm(spark, awkward_dir):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(series.exponential_smoothing(spark, awkward_dir)),
    )


def test_skewed_product_key_is_spread_across_partitions(spark, monkeypatch):
    orders = spark.range(400).selectExpr("id AS day", "id % 2 AS product_id")
    links = spark.range(300).selectExpr(
        "id AS rm_id", "if(id % 3 = 0, 0, id + 1) AS product_id"
    )
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 500)
    joined = (
        join_all_linked_materials(orders, links)
        .selectExpr("day", "rm_id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(zip(joined.day, joined.rm_id)) == list(
        product(range(0, 400, 2), range(0, 300, 3))
    )
    assert joined.task.value_counts(normalize=True).max() < 0.45


def test_skewed_material_key_is_spread_across_partitions(spark, monkeypatch):
    skewed_key_expr = "if(id % 3 = 0, 0, id) AS rm_id"
    cells = spark.range(9_000).selectExpr(
        skewed_key_expr, f"id % 100 * {DAY} AS tick", "id AS quantity"
    )
    anchors = (
        spark.range(180)
        .selectExpr(skewed_key_expr, f"(id div 3) * {DAY} AS anchor")
        .union(spark.sql("SELECT -1, 0"))
    )
    aggregations = over(days_between(1, 30), total="sum(quantity)", n="count(*)")
    expected = sorted(aggregate_around(anchors, cells, aggregations).collect())

    joined_dfs, fan_out = [], partitioning.fan_out
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 5_000)
    monkeypatch.setattr(
        point_in_time,
        "fan_out",
        lambda *args: joined_dfs.append(fan_out(*args)) or joined_dfs[-1],
    )
    assert (
        sorted(aggregate_around(anchors, cells, aggregations, crowded=True).collect())
        == expected
    )
    partition_ids = (
        joined_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.45
