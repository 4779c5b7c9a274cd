"""Test scalar SQL expression and column helpers."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timezone

import pytest

from supplycast.functions.calendar import calendar_columns
from supplycast.functions.columns import (
    double,
    to_aliased_columns,
    pack_column_families,
)
from supplycast.functions.hashing import hash_code
from supplycast.functions.loss import pinball_loss
from supplycast.functions.numbers import clip, is_finite, try_cast_long
from supplycast.functions.times import (
    tick_to_date,
    datetime_to_tick,
    tick_to_timestamp,
    timestamp_to_tick,
    parse_utc_timestamp,
    full_days_between,
)


def evaluate_sql(spark, expr):
    return spark.sql(f"SELECT {expr}").first()[0]


def evaluate_sql_on_texts(spark, expr, texts):
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .selectExpr("text", expr)
        .collect()
    )


def reference_parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d [+-]\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return (
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S %z")
            .astimezone(timezone.utc)
            .replace(tzinfo=None)
        )
    except ValueError:
        return None


def test_parse_utc_timestamp_matches_strict_parser(spark):
    # Fuzz valid timestamps with every single-character replacement, insertion and deletion, plus 2-3 random replacements.
    chars = "0139 +-:.TZz\t\n\0/é٣"
    rng = random.Random(0)
    texts = set()
    for valid in ("2024-02-29 00:30:59 +05:30", "2018-11-04 00:00:00 -00:45"):
        for pos in range(len(valid) + 1):
            texts |= {
                valid[:pos] + char + valid[pos + skip :]
                for char in ["", *chars]
                for skip in (0, 1)
            }
        for _ in range(20_000):
            mutated = list(valid)
            for pos in rng.sample(range(len(valid)), rng.choice([2, 3])):
                mutated[pos] = rng.choice(chars)
            texts.add("".join(mutated))
    texts = {text for text in texts if not text.startswith("0000")}
    assert evaluate_sql_on_texts(spark, parse_utc_timestamp("text"), texts) == {
        text: reference_parse_timestamp(text) for text in texts
    }


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2018, 11, 4, 0, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31),
    ],
)
def test_ticks_round_trip_including_session_timezone_dst_gap(spark, moment):
    tick = timestamp_to_tick(f"TIMESTAMP_NTZ '{moment}'")
    row = spark.sql(
        f"SELECT {tick}, {tick_to_timestamp(tick)}, {tick_to_date(tick)}"
    ).first()
    assert tuple(row) == (datetime_to_tick(moment), moment, moment.date())


def test_full_days_between_rounds_down(spark):
    noon = datetime_to_tick(datetime(2024, 1, 1, 12))
    eleven_am = datetime_to_tick(datetime(2024, 1, 1, 11))
    assert evaluate_sql(spark, full_days_between(noon, eleven_am)) == -1
    assert (
        evaluate_sql(spark, full_days_between(noon, datetime_to_tick(date(2024, 1, 3))))
        == 1
    )


def test_try_cast_long_preserves_precision_and_rejects_fractions(spark):
    expected = {
        "123": 123,
        "123.0": 123,
        "123.00": 123,
        "1.23E2": 123,
        "-7.0": -7,
        "9007199254740993.0": 2**53 + 1,
    }
    expected |= dict.fromkeys(["12.5", "abc", "", "NaN", "1e30", ".0x"])
    assert evaluate_sql_on_texts(spark, try_cast_long("text"), expected) == expected


def test_pinball_loss_penalizes_overprediction_four_times_as_much(spark):
    assert [
        evaluate_sql(spark, pinball_loss("100D", f"{forecast}D"))
        for forecast in (80, 100, 120)
    ] == [4, 0, 16]


def test_clip_preserves_null_and_is_finite_rejects_null(spark):
    assert [
        evaluate_sql(spark, clip(double(value), 0.7, 1))
        for value in (None, 0.1, 0.8, 3)
    ] == [None, 0.7, 0.8, 1]
    values = (None, float("nan"), float("-inf"), -1e308)
    assert [evaluate_sql(spark, is_finite(double(value))) for value in values] == [
        False,
        False,
        False,
        True,
    ]


def test_calendar_uses_iso_weeks_but_calendar_years(spark):
    row = (
        spark.range(1)
        .select(to_aliased_columns(calendar_columns("DATE '2021-01-01'")))
        .first()
    )
    assert (
        row.day_of_week,
        row.week_of_year,
        row.year,
        row.is_quarter_start,
        row.is_month_end,
    ) == (4, 53, 2021, 1, 0)


def test_hash_codes_are_deterministic_with_few_collisions(spark):
    codes = evaluate_sql_on_texts(
        spark, hash_code("text"), [None, "", *(f"alloy {i}" for i in range(300))]
    )
    assert (codes[None], codes[""]) == (0, 0xD41D8CD9 % 10_000)
    assert len(set(codes.values())) > 290


def test_column_family_is_packed_into_array_at_first_column_position(spark):
    row = pack_column_families(
        spark.sql("SELECT 1 a, 2 x1, 3 b, 4 x2"), {"x": ["x1", "x2"]}
    ).first()
    assert list(row.asDict().items()) == [("a", 1), ("x", [2, 4]), ("b", 3)]
