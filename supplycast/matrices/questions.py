"""A shared schema for training samples and tasks, so that both get their features from the same query plan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from supplycast.functions.calendar import HORIZON_DAYS
from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.functions.times import date_literal
from supplycast.operators.labels import DATE_RANGE

IS_SAMPLE = "row_kind = 'train'"
IS_TASK = "row_kind = 'task'"
IS_REPLAY = "row_kind = 'replay'"

TIME_ORDER = ("anchor_date", "row_id")


def build_training_rows(windows: DataFrame) -> DataFrame:
    """Convert training windows to ``train`` rows, keeping the ``target`` column if present."""
    columns = to_aliased_columns(
        row_kind="'train'",
        row_id="sample_id",
        anchor_date="anchor_date",
        horizon_days=HORIZON_DAYS,
    )
    return windows.select(*DATE_RANGE, *columns, *({"target"} & set(windows.columns)))


def build_task_rows(tasks: DataFrame, anchor_date: str) -> DataFrame:
    """Convert tasks to ``task`` rows, with ``anchor_date`` as the last day of available history."""
    columns = to_aliased_columns(
        row_kind="'task'",
        row_id="id",
        anchor_date=anchor_date,
        horizon_days=HORIZON_DAYS,
    )
    return tasks.select(*DATE_RANGE, *columns)


def build_replay_rows(
    receipts: DataFrame, origins: Sequence[date], horizons: Sequence[int]
) -> DataFrame:
    """Build one ``replay`` row per forecast origin, horizon and material received before that origin."""
    origins_sql = array_of(map(date_literal, sorted(set(origins))))
    horizons_sql = array_of(map(str, sorted(set(horizons))))
    first_arrivals = receipts.groupBy("rm_id").agg(
        *to_aliased_columns(debut="min(arrival_date)")
    )
    material_origins = with_columns(
        first_arrivals, forecast_start_date=f"explode({origins_sql})"
    ).filter("debut < forecast_start_date")
    date_ranges = with_columns(material_origins, days=f"explode({horizons_sql})")
    date_ranges = with_columns(
        date_ranges, forecast_end_date="date_add(forecast_start_date, days - 1)"
    )
    columns = to_aliased_columns(
        row_kind="'replay'",
        row_id=f"xxhash64({', '.join(DATE_RANGE)})",
        anchor_date="date_sub(forecast_start_date, 1)",
        horizon_days=HORIZON_DAYS,
    )
    return date_ranges.select(*DATE_RANGE, *columns)


def select_task_rows(matrix: DataFrame) -> DataFrame:
    """Filter a matrix to its task rows and rename ``row_id`` back to ``id``."""
    return matrix.filter(IS_TASK).withColumnRenamed("row_id", "id")
