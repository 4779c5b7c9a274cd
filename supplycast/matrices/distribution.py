"""Distribution features: quantiles, trends and lags of individual receipts, and orders within the horizon.

With ``as_placed``, each row only includes orders created before its start date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from supplycast.defaults import SEED
from supplycast.features.distribution import (
    HISTORY_PERCENTILES,
    LAG_DAYS,
    TRAILING_DAYS,
    TRAILING_FAMILIES,
    break_timestamp_ties,
    with_arrival_position,
    lagged_weights,
    trailing_weights,
    weight_shape,
)
from supplycast.features.history import WeightHistory
from supplycast.features.order_book import aggregate_orders_within_horizon
from supplycast.functions.calendar import calendar_parts, cyclical_encoding
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.times import DAY, tick_to_date, date_to_tick
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.partitioning import look_up
from supplycast.operators.point_in_time import (
    distinct_anchors,
    join_anchor_features,
    join_feature_blocks,
    with_cells,
)
from supplycast.operators.samples import (
    EVENT_LABEL_ENDS,
    EVENT_SAMPLES,
    draw_event_anchors,
    with_event_targets,
)
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

PERCENTILE_FEATURES = tuple(f"hist_p{percentile}" for percentile in HISTORY_PERCENTILES)
SHAPE_FEATURES = (
    *(f"hist_{stat}" for stat in ("mean", "std", "cv", "skew", "kurt")),
    "delivery_frequency",
    "avg_days_between",
    "days_since_last",
    "recency_score",
)
LAG_FEATURES = tuple(f"lag_{days}d_weight" for days in LAG_DAYS)
ORDER_FEATURES = ("future_orders_count", "future_orders_qty", "future_orders_avg")

# Groups of related columns, stored as arrays in the compact form of the matrix.
COLUMN_FAMILIES = {
    "hist_percentiles": PERCENTILE_FEATURES,
    **TRAILING_FAMILIES,
    "lag_weights": LAG_FEATURES,
}

# Calendar features of the horizon's end date. The two flags apply to the whole month.
END_CALENDAR = {
    **calendar_parts("end_date", "month", "quarter", "day_of_year", "week_of_year"),
    "is_quarter_end": "CAST(month IN (3, 6, 9, 12) AS INT)",
    "is_year_end": "CAST(month = 12 AS INT)",
    **cyclical_encoding("month", "month", 12),
    **cyclical_encoding("quarter", "quarter", 4),
    **cyclical_encoding("week", "week_of_year", 52),
}
INTERACTIONS = {
    "horizon_x_freq": "forecast_horizon_days * delivery_frequency",
    "horizon_x_recency": "forecast_horizon_days * recency_score",
    "horizon_x_trend_30": "forecast_horizon_days * roll_trend_30d",
    "month_x_p20": "month * hist_p20",
    "momentum_30_60": "roll_mean_30d - roll_mean_60d",
    "momentum_60_90": "roll_mean_60d - roll_mean_90d",
    "acceleration": "momentum_30_60 - momentum_60_90",
}

# All but the first two are 0 for a material without history.
DISTRIBUTION_FEATURES = (
    "rm_id",
    "forecast_horizon_days",
    "has_history",
    "total_deliveries",
    *PERCENTILE_FEATURES,
    *SHAPE_FEATURES,
    *END_CALENDAR,
    *(name for family in TRAILING_FAMILIES.values() for name in family),
    *LAG_FEATURES,
    *ORDER_FEATURES,
    *INTERACTIONS,
)

# Conservative estimate of the fraction of the ordered quantity that will be delivered.
ORDER_DISCOUNT = 0.7

# The 30 features of the low-quantile models focus on the lower tail of the weight distribution.
LOW_QUANTILE_FEATURES = (
    "rm_id",
    "forecast_horizon_days",
    "has_history",
    "month",
    "quarter",
    "day_of_year",
    "month_sin",
    "month_cos",
    *(f"hist_{stat}" for stat in ("p5", "p10", "p15", "p20", "mean", "std", "cv")),
    *(
        f"roll_{stat}_{days}d"
        for days in (30, 60, 90)
        for stat in ("p10", "count", "daily_rate")
    ),
    "delivery_frequency",
    "avg_days_between",
    "days_since_last",
    "future_orders_count",
    "future_orders_qty",
    "future_orders_discounted",
)


def _build_task_rows(inputs: Inputs) -> DataFrame:
    """Build task rows. Each starts at midnight, and its history includes receipts at exactly that time."""
    return inputs.tasks.select(
        *to_aliased_columns(row_kind="'task'", row_id="id", rm_id="rm_id"),
        *to_aliased_columns(start=date_to_tick("forecast_start_date"), anchor="start"),
        *to_aliased_columns(
            forecast_horizon_days="CAST(datediff(forecast_end_date, forecast_start_date) AS BIGINT)"
        ),
    )


def _build_sample_rows(samples: DataFrame) -> DataFrame:
    """Build training rows. Each starts at its anchor receipt, and its history includes only earlier receipts."""
    return samples.select(
        *to_aliased_columns(row_kind="'train'", row_id="sample_id", rm_id="rm_id"),
        *to_aliased_columns(
            start="anchor", anchor="history_end", forecast_horizon_days="horizon_days"
        ),
    )


def _get_lookback_days(features: Sequence[str]) -> list[int]:
    return [days for days in TRAILING_DAYS if f"roll_count_{days}d" in features]


def _with_orders_and_lags(
    inputs: Inputs,
    receipts: DataFrame,
    df: DataFrame,
    include_lags: bool,
    as_placed: bool,
) -> DataFrame:
    df = with_columns(
        df,
        horizon_end=f"start + forecast_horizon_days * {DAY}",
        end_date=tick_to_date("horizon_end"),
    )
    horizons = df.selectExpr("rm_id", "start AS anchor", "horizon_end")
    features_df = aggregate_orders_within_horizon(
        inputs.orders,
        inputs.materials,
        distinct_anchors(horizons, "horizon_end"),
        as_placed,
    )
    if include_lags:
        features_df = features_df.join(
            lagged_weights(receipts, distinct_anchors(horizons)),
            ["rm_id", "anchor"],
            "left",
        )
    return look_up(
        df,
        features_df.withColumnRenamed("anchor", "start"),
        ["rm_id", "start", "horizon_end"],
    )


def _with_features(
    inputs: Inputs,
    history: WeightHistory,
    df: DataFrame,
    features: Sequence[str],
    as_placed: bool,
) -> DataFrame:
    """Add the given features. History ends at each row's ``anchor``; horizon and lags are relative to ``start``."""
    anchors = distinct_anchors(df)
    include_lags = LAG_FEATURES[0] in features
    matrix, shape_df, trailing_df = run_concurrently(
        inputs.spark,
        lambda: materialize(
            _with_orders_and_lags(inputs, history.receipts, df, include_lags, as_placed)
        ),
        lambda: materialize(weight_shape(history, anchors)),
        lambda: materialize(
            trailing_weights(history, anchors, _get_lookback_days(features))
        ),
    )
    derived_exprs = (
        END_CALENDAR
        | INTERACTIONS
        | {"future_orders_discounted": f"future_orders_qty * {ORDER_DISCOUNT}"}
    )
    zero_fill_exprs = {
        name: f"if(has_history = 1, {name}, 0)"
        for name in features
        if name not in df.columns
    }
    return with_columns(
        join_anchor_features(matrix, join_feature_blocks(shape_df, trailing_df)),
        derived_exprs,
    ).select(*df.columns, *to_aliased_columns(zero_fill_exprs))


def task_matrix(inputs: Inputs, as_placed: bool = False) -> DataFrame:
    """Return the tasks with all distribution features."""
    history = WeightHistory(with_arrival_position(inputs.receipts))
    return _with_features(
        inputs, history, _build_task_rows(inputs), DISTRIBUTION_FEATURES, as_placed
    )


def build_event_matrix(
    inputs: Inputs,
    features: Sequence[str],
    n_samples: int = EVENT_SAMPLES,
    seed: int = SEED,
    as_placed: bool = False,
) -> DataFrame:
    """Build a matrix of labelled, receipt-anchored samples and tasks, using one of the two feature lists."""
    receipts = with_arrival_position(inputs.receipts)
    sampled_anchors = draw_event_anchors(receipts, n_samples, seed=seed)
    boundaries = [
        *EVENT_LABEL_ENDS,
        *(f"anchor - {days * DAY}" for days in _get_lookback_days(features)),
        *(
            f"anchor - {days * DAY}"
            for days, name in zip(LAG_DAYS, LAG_FEATURES)
            if name in features
        ),
    ]
    cells, samples = break_timestamp_ties(
        with_cells(receipts, sampled_anchors, boundaries), sampled_anchors
    )
    history = WeightHistory(
        materialize(cells.select("rm_id", "tick", "cell", "position", "net_weight"))
    )
    # Join the labels before adding feature columns and task rows, to avoid shuffling the whole matrix.
    labels = with_event_targets(sampled_anchors, history.cells).select(
        *to_aliased_columns(row_kind="'train'", row_id="sample_id"), "target"
    )
    labelled_df = materialize(
        _build_sample_rows(samples).join(labels, ["row_kind", "row_id"], "left")
    )
    combined_df = labelled_df.unionByName(
        _build_task_rows(inputs), allowMissingColumns=True
    )
    matrix = _with_features(inputs, history, combined_df, features, as_placed)
    return matrix.select(*matrix.drop("target").columns, "target")
