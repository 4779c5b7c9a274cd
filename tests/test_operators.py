"""Test generic operators against brute force on skewed data, with a third of the rows in one group."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplycast.functions.times import DAY, SECOND
from supplycast.operators import partitioning, span_quantiles
from supplycast.operators.decay import with_decayed_sums
from supplycast.operators.encoding import with_appearance_codes, with_sorted_codes
from supplycast.operators.point_in_time import (
    AFTER,
    BEFORE,
    UP_TO,
    aggregate_around,
    days_between,
    last_days,
    with_cells,
)
from supplycast.operators.quantiles import exact_quantiles
from supplycast.operators.ranking import with_position, with_running_total
from supplycast.operators.span_quantiles import Points, select_ranks
from supplycast.operators.splits import (
    split_at_random,
    split_in_order,
    with_expanding_folds,
    with_split,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice([0, 0, 0, *range(1, 7)]),
            rng.randrange(-800, 800) * DAY // 4,
            rng.randrange(-20, 300) / 4,
        )
        for row_id in range(1_500)
    ]
    return spark.createDataFrame(
        [*rows, (-1, 0, 0, None), (-2, 9, 0, None)],
        "id bigint, rm_id bigint, tick bigint, value double",
    )


@pytest.fixture(scope="module")
def anchors(spark):
    rng = random.Random(2)
    rows = {
        (
            rng.randrange(10),
            rng.randrange(-900, 900) * DAY // 4 + rng.choice([0, 0, SECOND]),
        )
        for _ in range(150)
    }
    return spark.createDataFrame(sorted(rows), "rm_id bigint, anchor bigint")


def get_values_in_span(events: pd.DataFrame, row, span) -> pd.Series:
    start = -np.inf if span.first is None else span.first
    end = np.inf if span.last is None else span.last
    return events.value[
        (events.rm_id == row.rm_id) & (events.tick - row.anchor).between(start, end)
    ].dropna()


def test_positions_and_running_totals_match_window_functions(events):
    ordered_window = "OVER (PARTITION BY rm_id ORDER BY value, id)"
    group_window = "OVER (PARTITION BY rm_id)"
    assert_same_rows(
        with_position(events, ["value", "id"], by=["rm_id"]),
        events.selectExpr(
            "*",
            f"row_number() {ordered_window} - 1L AS position",
            f"count(*) {group_window} AS group_size",
        ),
    )
    assert_same_rows(
        with_running_total(events, "id", ["value", "id"], by=["rm_id"]),
        events.selectExpr(
            "*",
            f"sum(id) {ordered_window} AS running_total",
            f"sum(id) {group_window} AS group_total",
        ),
    )


def test_duplicate_rows_get_distinct_positions_across_partitions(spark):
    indexed_df = with_position(
        spark.range(0, 900, 1, 6).selectExpr("1 AS same"), ["same"]
    )
    assert len(indexed_df.inputFiles()) > 1
    assert sorted(row.position for row in indexed_df.collect()) == list(range(900))


def test_exact_quantiles_match_builtin_percentile(events):
    quantiles = {"least": 0, "low": 0.2, "middle": 0.5, "most": 1}
    percentile_exprs = [
        f"percentile(value, {q}) AS {name}" for name, q in quantiles.items()
    ]
    non_null_df = events.dropna()
    expected_df = events.sparkSession.sql(
        f"SELECT rm_id, {', '.join(percentile_exprs)} FROM {{known}} GROUP BY rm_id",
        known=non_null_df,
    )
    assert_same_rows(
        exact_quantiles(events, "value", quantiles, by=["rm_id"]), expected_df
    )
    assert_same_rows(
        exact_quantiles(events, "value", quantiles),
        events.selectExpr(*percentile_exprs),
    )


@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(1, 4)), min_size=1, max_size=40),
    st.data(),
)
def test_select_ranks_matches_sorted_range(points, data):
    values, counts = np.array(points).T
    start = data.draw(st.integers(0, len(points) - 1))
    stop = data.draw(st.integers(start + 1, len(points)))
    expected = np.sort(np.repeat(values[start:stop], counts[start:stop]))
    ranks = np.arange(len(expected))
    assert list(
        select_ranks(
            values, counts, np.full_like(ranks, start), np.full_like(ranks, stop), ranks
        )
    ) == list(expected)


@pytest.mark.parametrize(
    "band_points",
    [40, 300, 10_000],
    ids=["all in bands", "hot one in bands", "no bands"],
)
def test_span_quantiles_match_brute_force(events, anchors, monkeypatch, band_points):
    monkeypatch.setattr(span_quantiles, "BAND_POINTS", band_points)
    specs = {
        "ever": (BEFORE, 0.5),
        "lately": (last_days(30, "both"), 0.1),
        "ahead": (AFTER, 0.9),
    }
    rows = Points(events, "tick", "value").quantiles_around(anchors, specs).collect()
    events_pdf = events.toPandas()
    assert len(rows) == anchors.count()
    for row in rows:
        for name, (span, q) in specs.items():
            values = get_values_in_span(events_pdf, row, span)
            assert row[name] == (
                pytest.approx(values.quantile(q)) if len(values) else None
            )


def test_aggregates_over_time_buckets_match_brute_force_over_events(events, anchors):
    spans = {
        closed: last_days(7, closed) for closed in ("both", "left", "right", "neither")
    }
    spans |= {
        "before": BEFORE,
        "up_to": UP_TO,
        "after": AFTER,
        "long_ago": days_between(None, -7),
        "ahead": days_between(0, 200),
    }
    bucketed_df = with_cells(
        events, anchors, ["anchor", f"anchor - {7 * DAY}", f"anchor + {200 * DAY}"]
    )
    totals_df = (
        bucketed_df.groupBy("rm_id", "cell").sum("value").toDF("rm_id", "tick", "total")
    )
    rows = aggregate_around(
        anchors, totals_df, {name: (span, "sum(total)") for name, span in spans.items()}
    ).collect()
    assert len(rows) == anchors.count()
    events_pdf = events.toPandas()
    for row in rows:
        assert {name: row[name] or 0 for name in spans} == {
            name: get_values_in_span(events_pdf, row, span).sum()
            for name, span in spans.items()
        }


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, events, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(partitioning, "MAX_HOT_KEYS", 3)
    df = events.selectExpr("id", "nullif(rm_id, 3) AS rm_id")
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (77, "e")],
        "rm_id bigint, label string",
    )
    joined_df = partitioning.look_up(df, lookup_df, ["rm_id"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "rm_id", how))
    partition_assignments = joined_df.selectExpr(
        "rm_id", "spark_partition_id() AS part"
    ).collect()
    assert len({row.part for row in partition_assignments if row.rm_id == 0}) > 1


def test_sorted_codes_use_lexicographic_order_and_flag_unseen_values(spark):
    categories_df, df = (
        spark.createDataFrame([(value,) for value in values], "rm_id bigint")
        for values in ([2, 10], [10, 2, 7])
    )
    assert dict(with_sorted_codes(df, categories_df, "rm_id", "code").collect()) == {
        10: 0,
        2: 1,
        7: -1,
    }


def test_appearance_codes_treat_null_as_missing_placeholder(spark):
    df = spark.createDataFrame(
        [(4, "a"), (1, "z"), (3, "unknown"), (2, None), (5, "z")], "id int, kind string"
    )
    encoded_df = with_appearance_codes(df, ["kind"], order="id", missing="unknown")
    assert dict(encoded_df.select("id", "kind_code").collect()) == {
        1: 0,
        2: 1,
        3: 1,
        4: 2,
        5: 0,
    }


def test_splits_have_exact_sizes(spark):
    assert (
        split_in_order(spark.range(100), ["id"], 0.29).where("split = 'train'").count()
        == 29
    )
    assert (
        split_at_random(spark.range(11), "id").where("split = 'validation'").count()
        == 3
    )


@pytest.mark.parametrize("share", [0, 0.37, 1])
def test_split_by_boundary_key_matches_split_by_position(events, share):
    order_cols = ["rm_id", "id"]
    assert_same_rows(
        with_split(events, order_cols, share),
        split_in_order(events, order_cols, share).drop("position"),
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    def get_validation_ids(df, seed):
        return {
            row.id
            for row in split_at_random(df, "id", seed=seed)
            .where("split = 'validation'")
            .collect()
        }

    ids = get_validation_ids(spark.range(4_000), 42)
    assert (
        ids
        == get_validation_ids(spark.range(4_000).repartition(7), 42)
        != get_validation_ids(spark.range(4_000), 43)
    )
    assert sum(row_id < 2_000 for row_id in ids) / 2_000 == pytest.approx(0.2, abs=0.03)


def test_expanding_window_folds_with_optional_gap(spark):
    def get_ids_by_fold(n_rows, role, gap=0):
        rows = (
            with_expanding_folds(spark.range(n_rows), ["id"], gap=gap)
            .where(f"role = '{role}'")
            .collect()
        )
        return [
            sorted(row.id for row in rows if row.fold == fold) for fold in (1, 2, 3)
        ]

    assert get_ids_by_fold(10, "test") == [[4, 5], [6, 7], [8, 9]]
    assert get_ids_by_fold(10, "train", gap=1) == [
        list(range(3)),
        list(range(5)),
        list(range(7)),
    ]
    assert get_ids_by_fold(3, "train") == [[], [], []]


def test_decayed_sums_accumulate_across_blocks_and_gaps_with_single_sort(spark):
    days_by_material = {
        1: [0, 3, 511, 512, 513, 1_023, 2_600, 2_601, 3_072],
        2: [700],
        None: [510, 1_024],
    }
    rows = [
        (rm_id, day, day % 7 + 1.0)
        for rm_id, days in days_by_material.items()
        for day in days
    ]
    df = spark.createDataFrame(rows, "rm_id bigint, day int, x double")
    decays = {"fast": 0.5, "slow": 0.999}
    result_df = with_decayed_sums(
        df, "day", {name: ("x", decay) for name, decay in decays.items()}
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    )
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        history = [
            (row.day - day, x)
            for rm_id, day, x in rows
            if rm_id == row.rm_id and day <= row.day
        ]
        for name, decay in decays.items():
            assert row[name] == pytest.approx(
                sum(x * decay**age for age, x in history), rel=1e-12
            )
