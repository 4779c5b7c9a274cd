"""Tests that sample labels match brute-force results and samples follow the expected distribution."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from supplycast.plans import samples
from supplycast.plans.tables_sql import RECEIPTS
from tests.compare import assert_same_rows, run_sql
from tests.tables import receipt, write_tables


@pytest.fixture(scope="module")
def receipts_of(awkward_dir):
    return dict(
        iter(
            run_sql(RECEIPTS, awkward_dir).to_pandas().sort_values("t").groupby("rm_id")
        )
    )


def test_random_samples_are_uniform_and_correctly_labelled(
    spark, awkward_dir, receipts_of
):
    sampled = samples.random_samples(spark, awkward_dir).toPandas()
    active_ids = {
        rm_id
        for rm_id, rows in receipts_of.items()
        if rows.day.between(date(2020, 1, 1), date(2024, 11, 30)).any()
    }
    assert sorted(sampled.sample_id) == list(range(30_000))
    assert sampled.rm_id.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(active_ids, 1 / len(active_ids)), abs=0.01
    )
    assert (sampled.anchor_date.min(), sampled.anchor_date.max()) == (
        date(2020, 1, 1),
        date(2024, 7, 3),
    )
    assert set(sampled.horizon_days) == set(range(1, 151))
    is_early = sampled.anchor_date < date(2022, 4, 3)
    is_short = sampled.horizon_days <= 75
    assert (
        is_early.mean(),
        is_short.mean(),
        (is_early & is_short).mean(),
    ) == pytest.approx((0.5, 0.5, 0.25), abs=0.02)

    for row in sampled.head(1_500).itertuples():
        start_date = row.anchor_date + timedelta(1)
        end_date = row.anchor_date + timedelta(row.horizon_days)
        material_receipts = receipts_of[row.rm_id]
        assert (row.forecast_start_date, row.forecast_end_date) == (
            start_date,
            end_date,
        )
        assert row.target == pytest.approx(
            material_receipts.kg[
                material_receipts.day.between(start_date, end_date)
            ].sum()
        )


def test_random_samples_respect_count_date_range_and_horizons(spark, awkward_dir):
    sampled = samples.random_samples(
        spark, awkward_dir, 300, date(2024, 1, 1), date(2024, 2, 2), horizons=[7, 30]
    ).toPandas()
    assert (
        len(sampled),
        set(sampled.horizon_days),
        sampled.forecast_end_date.max(),
    ) == (300, {7, 30}, date(2024, 2, 2))
    with pytest.raises(ValueError, match="shorter than the longest horizon"):
        samples.random_samples(
            spark, awkward_dir, 300, date(2024, 1, 1), date(2024, 2, 2)
        )


def test_event_samples_are_anchored_on_receipts_and_correctly_labelled(
    spark, awkward_dir, receipts_of
):
    sampled = samples.event_anchored_samples(spark, awkward_dir).toPandas()
    assert sorted(sampled.sample_id) == list(range(15_000))
    assert set(sampled.rm_id) == {
        rm_id for rm_id, rows in receipts_of.items() if len(rows) >= 20
    }
    for rm_id, positions in sampled.groupby("rm_id").position:
        n = len(receipts_of[rm_id])
        assert (positions.min(), positions.max()) == (n // 2, n * 95 // 100 - 1)

    for row in sampled.sample(1_500, random_state=0).itertuples():
        material_receipts = receipts_of[row.rm_id]
        assert (row.n_receipts, row.anchor_time) == (
            len(material_receipts),
            material_receipts.t.iloc[row.position],
        )
        in_horizon = material_receipts.t.between(
            row.anchor_time, row.anchor_time + timedelta(row.horizon_days), "right"
        )
        assert row.target == pytest.approx(material_receipts.kg[in_horizon].sum())


@pytest.mark.parametrize(
    "draw",
    [samples.random_samples, samples.event_anchored_samples],
    ids=lambda job: job.__name__,
)
def test_sampling_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path, draw):
    reversed_dir = write_tables(
        tmp_path,
        receivals=pq.read_table(f"{awkward_dir}/receivals.parquet").to_pylist()[::-1],
    )
    sampled = draw(spark, awkward_dir, 200)
    assert_same_rows(draw(spark, reversed_dir, 200), sampled)
    assert draw(spark, awkward_dir, 200, seed=1).intersect(sampled).count() < 5


@pytest.mark.parametrize(
    "draw",
    [samples.random_samples, samples.event_anchored_samples],
    ids=lambda job: job.__name__,
)
def test_sampling_returns_no_rows_without_eligible_materials(spark, tmp_path, draw):
    assert (
        draw(
            spark, write_tables(tmp_path, receivals=[receipt(1, "2015-01-01", 1.0)])
        ).count()
        == 0
    )


def test_rolling_origin_samples_can_include_inactive_materials(spark, tmp_path):
    input_dir = write_tables(tmp_path, receivals=[receipt(1, "2024-01-15", 5.0)])
    options = {
        "first_origin": date(2024, 1, 2),
        "last_origin": date(2024, 3, 1),
        "horizons": [7],
    }
    assert samples.rolling_origin_samples(spark, input_dir, **options).count() == 0
    sampled = samples.rolling_origin_samples(
        spark, input_dir, **options, keep_silent=True
    )
    assert dict(sampled.select("forecast_start_date", "target").collect()) == {
        date(2024, 2, 1): 0,
        date(2024, 3, 1): 0,
    }
