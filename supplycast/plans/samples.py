"""Jobs that build labelled training samples and train/validation splits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis.values import HISTOGRAM_BINS, compute_histograms
from supplycast.defaults import SEED
from supplycast.features.history import aggregate_receipts_by_cell
from supplycast.functions.times import tick_to_timestamp
from supplycast.operators import samples, splits
from supplycast.operators.labels import with_actuals, with_range_totals
from supplycast.operators.point_in_time import with_cells
from supplycast.operators.ranking import with_position
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

_TIME_ORDER = ("anchor_date", "sample_id")


def window_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the actual weight and receipt count for each training window."""
    inputs = Inputs(spark, input_dir)
    daily_receipts = aggregate_daily_receipts(inputs.receipts)
    labelled = with_range_totals(
        inputs.windows, daily_receipts, target="daily_weight", n_receipts="n_receipts"
    )
    return labelled.select("sample_id", "rm_id", "target", "n_receipts")


def label_histograms(
    spark: SparkSession, input_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute linear- and log-scale histograms of positive training labels by anchor year."""
    inputs = Inputs(spark, input_dir)
    labelled = with_actuals(
        inputs.windows, aggregate_daily_receipts(inputs.receipts)
    ).filter("target > 0")
    return compute_histograms(
        materialize(labelled.selectExpr("year(anchor_date) AS year", "target")),
        "target",
        ["year"],
        bins,
    )


def eligible_materials(
    spark: SparkSession, input_dir: str, origin: date = samples.LAST_ORIGIN
) -> DataFrame:
    """Flag each material's sampling eligibility by activity in the year before the origin and by receipt count."""
    return samples.sampling_eligibility(Inputs(spark, input_dir).receipts, origin)


def random_samples(
    spark: SparkSession,
    input_dir: str,
    n_samples: int = samples.RANDOM_SAMPLES,
    first_day: date = samples.RANDOM_PERIOD[0],
    last_day: date = samples.RANDOM_PERIOD[1],
    horizons: Sequence[int] = samples.DRAWN_HORIZONS,
    seed: int = SEED,
) -> DataFrame:
    """Draw random labelled samples across materials, anchor dates and horizons."""
    daily_receipts = materialize(
        aggregate_daily_receipts(Inputs(spark, input_dir).receipts)
    )
    return samples.draw_random_samples(
        daily_receipts, n_samples, (first_day, last_day), horizons, seed
    )


def rolling_origin_samples(
    spark: SparkSession,
    input_dir: str,
    first_origin: date = samples.FIRST_ORIGIN,
    last_origin: date = samples.LAST_ORIGIN,
    horizons: Sequence[int] = samples.ORIGIN_HORIZONS,
    keep_silent: bool = False,
) -> DataFrame:
    """Build labelled samples at every month start for each active material and horizon."""
    daily_receipts = materialize(
        aggregate_daily_receipts(Inputs(spark, input_dir).receipts)
    )
    return samples.monthly_origin_samples(
        daily_receipts, first_origin, last_origin, horizons, keep_silent
    )


def event_anchored_samples(
    spark: SparkSession,
    input_dir: str,
    n_samples: int = samples.EVENT_SAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Draw labelled samples anchored on receipts in the second half of each material's history."""
    receipts = Inputs(spark, input_dir).receipts.select("rm_id", "tick", "net_weight")
    indexed_receipts = with_position(receipts, ["tick"], by=["rm_id"])
    anchors = samples.draw_event_anchors(indexed_receipts, n_samples, seed=seed)
    labelled = samples.with_event_targets(
        anchors,
        aggregate_receipts_by_cell(
            with_cells(indexed_receipts, anchors, samples.EVENT_LABEL_ENDS)
        ),
    )
    anchor_time_expr = f"{tick_to_timestamp('anchor')} AS anchor_time"
    return labelled.selectExpr(
        "sample_id",
        "rm_id",
        "n_receipts",
        "position",
        anchor_time_expr,
        "horizon_days",
        "target",
    )


def chronological_split(
    spark: SparkSession, input_dir: str, train_share: float = splits.TRAIN_SHARE
) -> DataFrame:
    """Split the training windows chronologically, using the earliest for training and the rest for validation."""
    windows = Inputs(spark, input_dir).windows.select("sample_id", "anchor_date")
    return splits.split_in_order(windows, _TIME_ORDER, train_share)


def random_split(
    spark: SparkSession,
    input_dir: str,
    train_share: float = splits.TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random split of the training windows with exact proportions."""
    windows = Inputs(spark, input_dir).windows.select(
        "sample_id", "rm_id", "anchor_date"
    )
    return splits.split_at_random(windows, "sample_id", train_share, seed)


def expanding_folds(
    spark: SparkSession, input_dir: str, folds: int = 3, gap: int = 0
) -> DataFrame:
    """Assign the training windows to expanding-window folds for time series cross-validation."""
    windows = Inputs(spark, input_dir).windows.select("sample_id", "anchor_date")
    return splits.with_expanding_folds(windows, _TIME_ORDER, folds, gap).drop(
        "anchor_date"
    )
