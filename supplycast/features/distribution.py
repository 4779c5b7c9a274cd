"""Point-in-time distribution features of individual receipt weights: quantiles, shape, trend and lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.features.history import (
    SPAN_DAYS,
    WeightHistory,
    aggregate_receipts_by_cell,
    weight_moment_aggregates,
    aggregate_full_history,
)
from supplycast.functions.columns import (
    array_of,
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.numbers import (
    raise_if,
    sample_kurtosis,
    sample_skew,
    sample_std,
)
from supplycast.functions.times import DAY, SECOND, full_days_between
from supplycast.operators.partitioning import look_up, repartition_for_fanout
from supplycast.operators.point_in_time import (
    UP_TO,
    Span,
    aggregate_around,
    days_between,
    over,
    join_feature_blocks,
)
from supplycast.operators.ranking import with_position

HISTORY_PERCENTILES = (5, 10, 15, 20, 25, 30, 50, 75, 90)
TRAILING_DAYS = (7, 14, 30, 60, 90, 180, 365)
TRAILING_PERCENTILES = (10, 20, 50)
TRAILING_STATS = (
    "mean",
    "std",
    "p10",
    "p20",
    "p50",
    "count",
    "sum",
    "daily_rate",
    "trend",
)
TRAILING_FAMILIES = {
    f"roll_{stat}": tuple(f"roll_{stat}_{days}d" for days in TRAILING_DAYS)
    for stat in TRAILING_STATS
}
LAG_DAYS = (1, 7, 14, 30, 60, 90)

# Sentinel for the mean gap between receipts when there is only one receipt.
MISSING_GAP_SENTINEL = 999

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Receipts with the same timestamp are ordered by their ids and weight, nulls first.
ARRIVAL_ORDER = (
    "tick",
    "purchase_order_id",
    "purchase_order_item_no",
    "receival_item_no",
    "net_weight",
)

# Tie-breaking may shift cells and anchors up to this many ticks before their actual timestamp.
_MAX_TIEBREAK_TICKS = SECOND // 2 - 1


def with_arrival_position(receipts: DataFrame) -> DataFrame:
    """Return receipts with their arrival ``position`` within the material and the material's ``group_size``."""
    return with_position(
        receipts.select("rm_id", *ARRIVAL_ORDER), ARRIVAL_ORDER, by=["rm_id"]
    )


def break_timestamp_ties(
    receipts: DataFrame, samples: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Break timestamp ties so that each sample's history ends just before its anchor receipt.

    A receipt's ``cell`` shifts back one tick for every later anchor receipt with the same timestamp.
    Each sample gets a ``history_end`` that separates the receipts before its ``position`` from the rest.
    """
    ties = samples.groupBy("rm_id", "anchor").agg(
        *to_aliased_columns(cuts="collect_set(position)")
    )
    ties = with_columns(
        ties,
        cuts=raise_if(
            "cuts",
            f"size(cuts) >= {_MAX_TIEBREAK_TICKS}",
            "Too many samples share an instant.",
        ),
    )
    shifted_receipts = look_up(
        receipts, ties.withColumnRenamed("anchor", "tick"), ["rm_id", "tick"]
    )
    shifted_receipts = with_columns(
        shifted_receipts,
        cell="cell - coalesce(array_size(filter(cuts, cut -> cut > position)), 0)",
    )
    bounded_samples = look_up(samples, ties, ["rm_id", "anchor"])
    bounded_samples = with_columns(
        bounded_samples,
        history_end="anchor - array_size(filter(cuts, cut -> cut >= position))",
    )
    return shifted_receipts.drop("cuts"), bounded_samples.drop("cuts")


def weight_shape(history: WeightHistory, anchors: DataFrame) -> DataFrame:
    """Compute exact percentiles, moments and cadence of all receipts up to each anchor; 0 where undefined."""
    percentiles = {
        f"hist_p{percent}": (UP_TO, percent / 100) for percent in HISTORY_PERCENTILES
    }
    features = {
        "has_history": "CAST(n_receipts > 0 AS INT)",
        "total_deliveries": "n_receipts",
        **{name: name for name in percentiles},
        "hist_mean": "try_divide(weight, n_weights)",
        "hist_std": sample_std("n_weights", "s1", "s2"),
        "hist_cv": "try_divide(hist_std, hist_mean + 1)",
        "hist_skew": sample_skew("n_weights", "s1", "s2", "s3"),
        "hist_kurt": sample_kurtosis("n_weights", "s1", "s2", "s3", "s4"),
        "delivery_frequency": f"CASE WHEN n_receipts > 1 THEN n_receipts / greatest({SPAN_DAYS}, 1) END",
        "avg_days_between": f"if(n_receipts = 1, {MISSING_GAP_SENTINEL}, {SPAN_DAYS} / (n_receipts - 1))",
        "days_since_last": full_days_between(
            "last_tick", f"anchor + {_MAX_TIEBREAK_TICKS}"
        ),
        "recency_score": "has_history / (1 + days_since_last / 30)",
    }
    stats = join_feature_blocks(
        aggregate_full_history(history, anchors, UP_TO),
        history.points.quantiles_around(anchors, percentiles),
    )
    return stats.select(
        "rm_id", "anchor", *to_aliased_columns(fill_nulls_with_zero(features))
    )


def trailing_weights(
    history: WeightHistory, anchors: DataFrame, lookbacks: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Compute ``roll_<stat>_<days>d`` over lookback windows with inclusive bounds; 0 where undefined.

    ``history`` must be built from the output of :func:`with_arrival_position`, since the trend is per receipt.
    """
    # Center the sums on the latest mean weight and position, which fall within every lookback window.
    pivot_aggregates = over(UP_TO, pivot="last(mean, true)", seen="sum(n_receipts)")
    sums = weight_moment_aggregates(2) | {
        "moment": "sum(tilt + n_weights * (centre - seen) * (mean - pivot))"
    }

    aggregates, percentiles, features = {}, {}, {}
    for days in lookbacks:
        span, suffix = Span(-days * DAY - _MAX_TIEBREAK_TICKS, 0), f"_{days}d"
        aggregates |= over(span, **{name + suffix: sql for name, sql in sums.items()})
        percentiles |= {
            f"p{percent}{suffix}": (span, percent / 100)
            for percent in TRAILING_PERCENTILES
        }
        n, s1 = f"n_weights{suffix}", f"s1{suffix}"
        slope = f"(12 * moment{suffix} + 6 * {s1} * ({n} + 1D)) / ({n} * ({n} - 1D) * ({n} + 1D))"
        stat_exprs = {
            "mean": f"try_divide(weight{suffix}, {n})",
            "std": sample_std(n, s1, f"s2{suffix}"),
            **{
                f"p{percent}": f"p{percent}{suffix}" for percent in TRAILING_PERCENTILES
            },
            "count": f"n_receipts{suffix}",
            "sum": f"weight{suffix}",
            "daily_rate": f"weight{suffix} / {days}",
            "trend": f"CASE WHEN {n} > 2 AND {n} = n_receipts{suffix} THEN {slope} END",
        }
        features |= {f"roll_{stat}{suffix}": sql for stat, sql in stat_exprs.items()}

    pivots = repartition_for_fanout(
        aggregate_around(anchors, history.cells, pivot_aggregates), "rm_id"
    )
    stats = join_feature_blocks(
        aggregate_around(pivots, history.cells, aggregates),
        history.points.quantiles_around(anchors, percentiles),
    )
    return stats.select(
        "rm_id", "anchor", *to_aliased_columns(fill_nulls_with_zero(features))
    )


def lagged_weights(receipts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the weight of the latest receipt as of each lag, or 0 if there is none or its weight is null."""
    if "position" in receipts.columns:
        latest_weight = "max_by(net_weight, position)"
    else:
        latest_weight = f"max(struct({', '.join(ARRIVAL_ORDER)})).net_weight"
    cells = aggregate_receipts_by_cell(receipts, latest=f"coalesce({latest_weight}, 0)")
    lags = {
        f"lag_{days}d_weight": (days_between(None, -days), "last(latest, true)")
        for days in LAG_DAYS
    }
    return with_columns(
        aggregate_around(anchors, cells, lags), fill_nulls_with_zero(list(lags))
    )


def compute_approx_percentiles(
    receipts: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate weight percentiles per material with a mergeable sketch, in one pass and without sorting."""
    fractions = array_of(f"{percent / 100}D" for percent in HISTORY_PERCENTILES)
    aggregates = to_aliased_columns(
        n_weights="count(*)",
        min_weight="min(net_weight)",
        max_weight="max(net_weight)",
        estimates=f"percentile_approx(net_weight, {fractions}, {accuracy})",
    )
    stats = receipts.filter("net_weight IS NOT NULL").groupBy("rm_id").agg(*aggregates)
    columns = {
        f"p{percent}": f"estimates[{index}]"
        for index, percent in enumerate(HISTORY_PERCENTILES)
    }
    return with_columns(stats, columns).drop("estimates")
