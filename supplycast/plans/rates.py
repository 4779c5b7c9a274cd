"""Rate-based forecast jobs and their backtests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF
from supplycast.features.history import aggregate_receipts_by_cell
from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.functions.loss import pinball_loss, under_rate
from supplycast.functions.times import DAY, date_to_tick, datetime_to_tick
from supplycast.models.publishing import publish
from supplycast.models.rates import (
    profile_delivery_days,
    forecast_tasks,
    compute_quantile_rates,
    rate_forecast,
    compute_run_rates,
    compute_run_rates_by_anchor,
    receipts_to_cells,
)
from supplycast.models.shortfall import LOOKBACK_DAYS, with_shortfall_risk
from supplycast.operators.labels import with_actuals
from supplycast.operators.point_in_time import aggregate_around, days_between
from supplycast.operators.receipts import (
    TOTAL_WEIGHT,
    aggregate_daily_receipts,
    receipts_between,
)
from supplycast.operators.samples import (
    ACTIVE_DAYS,
    FIRST_ORIGIN,
    LAST_ORIGIN,
    ORIGIN_HORIZONS,
    stack_horizons,
    with_monthly_origins,
)
from supplycast.sources.output import JobOutput
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

BACKTEST_CUTOFF = date(2024, 11, 30)
BACKTEST_DAYS = 31


def _write_forecasts(
    output: JobOutput, tasks: DataFrame, rates: DataFrame
) -> DataFrame:
    forecasts = materialize(forecast_tasks(tasks, rates))
    publish(output, forecasts, tasks)
    return forecasts


def _compute_run_rates(receipts: DataFrame, cutoff: date) -> DataFrame:
    return compute_run_rates(receipts_to_cells(receipts), datetime_to_tick(cutoff))


def run_rate_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each task from its material's recent daily run rate and write the forecast file."""
    inputs = Inputs(spark, input_dir)
    return _write_forecasts(
        JobOutput(spark, output_dir, "run_rate_forecast"),
        inputs.tasks,
        _compute_run_rates(inputs.receipts, cutoff),
    )


def quantile_rate_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each task from a low daily weight quantile times delivery frequency and write the forecast file."""
    inputs = Inputs(spark, input_dir)
    output = JobOutput(spark, output_dir, "quantile_rate_forecast")
    return _write_forecasts(
        output, inputs.tasks, compute_quantile_rates(inputs.receipts, cutoff)
    )


def delivery_day_quantiles(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the per-material daily weight and delivery frequency statistics used by the quantile-rate forecast."""
    return profile_delivery_days(Inputs(spark, input_dir).receipts, cutoff)


def shortfall_risk(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = CUTOFF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each task's run-rate forecast with its shortfall frequency and size over same-length past windows."""
    inputs = Inputs(spark, input_dir)
    forecasts = forecast_tasks(
        inputs.tasks, _compute_run_rates(inputs.receipts, cutoff)
    )
    return with_shortfall_risk(
        forecasts, aggregate_daily_receipts(inputs.receipts), cutoff, lookback_days
    )


def forecast_scorecard(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each task's quantile-rate forecast, actual weight and pinball loss."""
    inputs = Inputs(spark, input_dir)
    forecasts = forecast_tasks(
        inputs.tasks, compute_quantile_rates(inputs.receipts, cutoff)
    )
    actuals = with_actuals(
        inputs.tasks, aggregate_daily_receipts(inputs.feed_receipts), "weight"
    ).select("id", "weight")
    return with_columns(
        forecasts.join(actuals, "id"), loss=pinball_loss("weight", "predicted_weight")
    )


def _sum_weights_after_cutoff(
    receipts: DataFrame, cutoff: date, days: int
) -> DataFrame:
    holdout_receipts = receipts_between(
        receipts, cutoff + timedelta(1), cutoff + timedelta(1 + days)
    )
    return holdout_receipts.groupBy("rm_id").agg(
        *to_aliased_columns(actual_weight=TOTAL_WEIGHT)
    )


def _score_backtest(
    actuals_with_rates: DataFrame, days: int, **summary_metrics: str
) -> DataFrame:
    score_columns = to_aliased_columns(
        predicted_weight=rate_forecast(days),
        loss=pinball_loss("actual_weight", "predicted_weight"),
    )
    scored = materialize(
        actuals_with_rates.select("rm_id", "actual_weight", *score_columns)
    )
    return scored.withColumns(
        {name: scored.selectExpr(sql).scalar() for name, sql in summary_metrics.items()}
    )


def run_rate_backtest(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Backtest the run-rate forecast on materials with receipts in the holdout period after the cutoff."""
    receipts = Inputs(spark, input_dir).receipts
    actuals_with_rates = _sum_weights_after_cutoff(receipts, cutoff, days).join(
        _compute_run_rates(receipts, cutoff), "rm_id", "left"
    )
    return _score_backtest(actuals_with_rates, days, mean_loss="avg(loss)")


def quantile_rate_backtest(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    days: int = BACKTEST_DAYS,
) -> DataFrame:
    """Backtest the quantile-rate forecast on materials with history at the cutoff and positive holdout weight."""
    receipts = Inputs(spark, input_dir).receipts
    positive_actuals = _sum_weights_after_cutoff(receipts, cutoff, days).filter(
        "actual_weight > 0"
    )
    actuals_with_rates = positive_actuals.join(
        compute_quantile_rates(receipts, cutoff), "rm_id"
    )
    return _score_backtest(
        actuals_with_rates,
        days,
        mean_loss="avg(loss)",
        under_rate=under_rate("actual_weight", "predicted_weight"),
    )


def rolling_origin_backtest(
    spark: SparkSession,
    input_dir: str,
    first_origin: date = FIRST_ORIGIN,
    last_origin: date = LAST_ORIGIN,
) -> DataFrame:
    """Backtest the run-rate forecast from each month start and report loss by origin and horizon.

    Each forecast is made as of the day before its origin and covers materials active in the preceding year.
    """
    cells = materialize(aggregate_receipts_by_cell(Inputs(spark, input_dir).receipts))
    origins = with_monthly_origins(
        cells.select("rm_id").distinct(), first_origin, last_origin
    )
    window_aggs = {
        "n_active": (days_between(-ACTIVE_DAYS, 0, "left"), "count(tick)"),
        **{
            f"actual_{days}": (days_between(0, days, "left"), "sum(weight)")
            for days in ORIGIN_HORIZONS
        },
    }
    actuals = aggregate_around(
        with_columns(origins, anchor=date_to_tick("origin_date")), cells, window_aggs
    )
    rates = compute_run_rates_by_anchor(
        cells, with_columns(origins, anchor=f"{date_to_tick('origin_date')} - {DAY}")
    )

    eval_samples = actuals.filter("n_active > 0").join(
        rates.drop("anchor"), ["rm_id", "origin_date"]
    )
    eval_samples = with_columns(
        eval_samples.selectExpr("*", stack_horizons(ORIGIN_HORIZONS, "actual")),
        forecast=rate_forecast("horizon_days"),
    )
    return eval_samples.groupBy("origin_date", "horizon_days").agg(
        *to_aliased_columns(
            n_materials="count(*)",
            total_actual="sum(actual)",
            total_forecast="sum(forecast)",
            mean_loss=f"avg({pinball_loss('actual', 'forecast')})",
            under_rate=under_rate("actual", "forecast"),
        )
    )
