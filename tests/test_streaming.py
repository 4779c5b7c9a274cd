"""Tests that streaming tables produce the same result regardless of micro-batch boundaries or failures."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from supplycast.plans import exploration, live
from supplycast.sources.storage import Storage, materialize, stages_for_one_step
from supplycast.sources.tables import Inputs
from supplycast.streaming.keyed_table import KeyedTable
from supplycast.streaming.live_tables import RunRateForecast, read_receipt_stream
from tests.compare import assert_same_rows
from tests.tables import receipt, write_table, write_tables


def crash_at_commit(monkeypatch, label: str, after_marker: bool) -> None:
    """Simulate a crash just before or just after the commit marker for `label` is written."""
    original_write_text = Storage.write_text

    def write_text_with_crash(self, path, text):
        if after_marker or not path.endswith(label):
            original_write_text(self, path, text)
        if path.endswith(label):
            raise OSError("simulated crash")

    monkeypatch.setattr(Storage, "write_text", write_text_with_crash)


def write_landing_files(
    landing_dir, rows: list[dict], file_indices: range, of: int
) -> None:
    for file_index in file_indices:
        write_table(
            landing_dir / f"{file_index}.parquet", "receivals", rows[file_index::of]
        )


@pytest.mark.parametrize(
    "after_marker", [False, True], ids=["write lost", "checkpoint lost"]
)
@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_totals",
        "stream_run_rate_forecast",
        "stream_order_fulfilment",
        "stream_forecast_tracking",
    ],
)
def test_stream_restarted_after_crash_matches_single_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, name, after_marker
):
    inputs = () if name == "stream_daily_totals" else (awkward_dir,)
    job = partial(getattr(live, name), spark, *inputs, str(tmp_path / "landing"))
    rows = pq.read_table(f"{awkward_dir}/receival_feed.parquet").to_pylist()

    write_landing_files(tmp_path / "landing", rows, range(2), of=3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        crash_at_commit(patch, "batch-1", after_marker)
        job(tmp_path / "interrupted", files_per_batch=1)
    write_landing_files(tmp_path / "landing", rows, range(2, 3), of=3)

    assert_same_rows(
        job(tmp_path / "interrupted", files_per_batch=1), job(tmp_path / "at_once")
    )


def test_streaming_daily_totals_match_batch_job(spark, awkward_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    job = partial(
        live.stream_daily_totals,
        spark,
        tmp_path / "landing",
        tmp_path,
        files_per_batch=2,
    )
    assert job().count() == 0
    write_landing_files(
        tmp_path / "landing",
        pq.read_table(f"{awkward_dir}/receivals.parquet").to_pylist(),
        range(4),
        of=4,
    )
    assert_same_rows(
        job().drop("last_arrival"),
        exploration.daily_totals(spark, awkward_dir).drop("daily_num_pos"),
    )


def test_inactive_material_forecast_updates_as_event_time_advances(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        receivals=[receipt(1, "2024-01-01", 450.0), receipt(1, "2024-01-10", 450.0)],
    )

    def ingest_and_get_forecast(file_index: int, arrival: str) -> float:
        write_table(
            tmp_path / "landing" / f"{file_index}.parquet",
            "receivals",
            [receipt(2, arrival, 1.0)],
        )
        forecast_df = live.stream_run_rate_forecast(
            spark, input_dir, tmp_path / "landing", tmp_path
        )
        return forecast_df.filter("rm_id = 1").first().forecast_per_day

    forecasts = [
        ingest_and_get_forecast(*batch)
        for batch in enumerate(["2024-02-08 23:59:59", "2024-02-09", "2024-04-09"])
    ]
    assert forecasts == pytest.approx(
        [900 / 90 * 0.65, 900 / 90 * 0.65 / 2, 900 / 10 * 0.65 / 2]
    )


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=2, remember_labels=True)
    for step in [0, 1, 2, 1, 3, 4, 5]:
        table.upsert(
            spark.range(step, step + 2, numPartitions=1).selectExpr(
                f"{step} AS step", "id"
            ),
            f"step {step}/5.",
        )
    assert dict(table.read().select("id", "step").collect()) == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 5,
    }
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 3
    assert {Path(unused_dir).name for unused_dir in table.unused_folders()} == {
        path.name for path in tmp_path.glob("data/*")
    } - active_dirs


def test_merge_restates_totals_and_is_idempotent_and_crash_safe(
    spark, tmp_path, monkeypatch
):
    history = [receipt(1, f"2024-12-0{day}", 10.0) for day in (1, 3, 5)] + [
        receipt(2, "2024-12-09", 1.0)
    ]
    feed = [receipt(1, "2024-12-02", 5.0), receipt(1, "2024-12-05", 1.0)]
    merge = partial(
        live.merge_feed_into_series,
        spark,
        write_tables(tmp_path, receivals=history, receival_feed=feed),
        tmp_path,
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        crash_at_commit(patch, "receival_feed", after_marker=False)
        merge()

    for _ in range(2):
        assert sorted(map(tuple, merge().collect())) == [
            (1, date(2024, 12, 1), 10, 10, "unchanged"),
            (1, date(2024, 12, 2), 5, 15, "inserted"),
            (1, date(2024, 12, 3), 10, 25, "updated"),
            (1, date(2024, 12, 5), 11, 36, "updated"),
            (2, date(2024, 12, 9), 1, 1, "unchanged"),
        ]
    assert (
        merge(delivery="another").selectExpr("max(cumulative_weight)").first()[0] == 42
    )


def test_new_feed_with_same_name_is_merged_exactly_once(spark, tmp_path):
    input_dir = write_tables(tmp_path, receivals=[receipt(1, "2024-12-01", 10.0)])

    def merge_and_get_total(*weights: float) -> float:
        write_tables(
            tmp_path,
            receival_feed=[receipt(1, "2025-01-02", weight) for weight in weights],
        )
        return (
            live.merge_feed_into_series(spark, input_dir, tmp_path)
            .selectExpr("max(cumulative_weight)")
            .first()[0]
        )

    assert [
        merge_and_get_total(1.0, 2.0),
        merge_and_get_total(4.0),
        merge_and_get_total(2.0, 1.0),
    ] == [13, 17, 17]


def test_fulfilment_handles_updated_undelivered_and_unmatched_order_items(
    spark, tmp_path
):
    def make_item_key(order_id: int) -> dict:
        return {"purchase_order_id": order_id, "purchase_order_item_no": 1}

    order_versions = [(1, 100.0, "01"), (1, 80.0, "02"), (2, 50.0, "01")]
    orders = [
        make_item_key(n)
        | {"quantity": q, "modified_date_time": f"2024-01-{day} 00:00:00 +00:00"}
        for n, q, day in order_versions
    ]
    arrivals = [
        (1, "2025-01-05", 20.0),
        (3, "2025-01-06", 7.0),
        (1, "2025-01-02", 40.0),
    ]
    write_landing_files(
        tmp_path / "landing",
        [receipt(9, day, weight, **make_item_key(n)) for n, day, weight in arrivals],
        range(3),
        of=3,
    )
    input_dir = write_tables(tmp_path, purchase_orders=orders)
    fulfilment_df = live.stream_order_fulfilment(
        spark, input_dir, tmp_path / "landing", tmp_path, files_per_batch=1
    )
    columns = (
        "purchase_order_id",
        "is_ordered",
        "n_receipts",
        "received_weight",
        "day(last_arrival)",
        "fulfilment_ratio",
    )
    expected = [
        (1, True, 2, 60, 5, 0.75),
        (2, True, 0, 0, None, 0),
        (3, False, 1, 7, 6, None),
    ]
    assert sorted(fulfilment_df.selectExpr(*columns).collect()) == expected


def test_tracking_handles_underforecast_overforecast_and_no_receipts(spark, tmp_path):
    tasks = [
        {
            "id": n,
            "rm_id": rm_id,
            "forecast_start_date": date(2025, 1, 1),
            "forecast_end_date": date(2025, 1, end),
        }
        for n, (rm_id, end) in enumerate([(1, 2), (1, 9), (2, 9)])
    ]
    submissions = [
        {"submission": "model_a", "id": n, "predicted_weight": 50.0} for n in range(3)
    ]
    receipts = [
        receipt(1, "2025-01-02 23:59:59", 30.0),
        receipt(1, "2025-01-03", 70.0),
        receipt(1, "2024-12-31", 5.0),
    ]
    write_landing_files(tmp_path / "landing", receipts, range(2), of=2)
    input_dir = write_tables(
        tmp_path, prediction_mapping=tasks, submissions=submissions
    )
    tracking_df = live.stream_forecast_tracking(
        spark, input_dir, tmp_path / "landing", tmp_path, files_per_batch=1
    )
    rows = tracking_df.selectExpr(
        "id", "actual_weight", "round(loss, 9)", "is_under"
    ).collect()
    assert sorted(rows) == [(0, 30, 16, False), (1, 100, 10, True), (2, 0, 40, False)]


def test_long_running_stream_bounds_storage_without_changing_result(spark, tmp_path):
    input_dir = write_tables(tmp_path, receivals=[receipt(1, "2024-01-01", 1.0)])
    write_landing_files(
        tmp_path / "landing",
        [receipt(n % 2, f"2024-{n + 2:02}-01", 2.0**n) for n in range(9)],
        range(9),
        of=9,
    )
    table = RunRateForecast(spark, tmp_path / "live", Inputs(spark, input_dir).receipts)
    table.cells.compact_after = 2
    result = table.follow(read_receipt_stream(spark, tmp_path / "landing", 1))
    assert_same_rows(
        result,
        live.stream_run_rate_forecast(spark, input_dir, tmp_path / "landing", tmp_path),
    )
    # Of the 14 writes to `cells`, five are retained: a snapshot with two deltas and a newer snapshot with one.
    for subdir in ("data", "commits", "cells/data", "cells/commits"):
        assert len(list(tmp_path.glob(f"live/{subdir}/[!.]*"))) <= 5


def test_writer_does_not_delete_files_from_previous_writer(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"]).replace(spark.range(1), "earlier")
    [existing_dir], table = tmp_path.glob("data/*"), KeyedTable(
        spark, tmp_path, ["id"], keep_superseded=0
    )
    for step in range(3):
        table.replace(spark.range(step), str(step))
    assert table.unused_folders() == [str(existing_dir)] and table.read().count() == 2


def test_only_tables_materialized_within_step_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(1))
    with stages_for_one_step(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
    assert outer_df.count() == 1 and not any(map(Storage(spark).exists, scoped_files))
