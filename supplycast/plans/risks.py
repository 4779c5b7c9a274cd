"""Jobs that estimate forecast risk and confidence intervals for forecast scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF, QUANTILE, SEED
from supplycast.features.order_links import join_modal_material, get_dated_orders
from supplycast.functions.calendar import HORIZON_DAYS
from supplycast.functions.columns import with_columns
from supplycast.functions.loss import pinball_loss
from supplycast.functions.numbers import clip_at_zero
from supplycast.models.exposure import LOOKBACK_DAYS, with_exposure
from supplycast.models.significance import (
    CONFIDENCE,
    REPLICATES,
    bootstrap_loss_intervals,
)
from supplycast.operators.labels import with_actuals
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.tables import Inputs

CONTENDERS = {
    "a": "pred_a",
    "b": "pred_b",
    "mean": "(pred_a + pred_b) / 2",
    "lower": "least(pred_a, pred_b)",
}


def forecast_exposure(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = CUTOFF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rank tasks by forecast risk, based on weight volatility, delivery sparsity and orders above usual supply."""
    inputs = Inputs(spark, input_dir)
    orders = join_modal_material(
        get_dated_orders(inputs.orders).select("product_id", "quantity", "due"),
        inputs.receipts,
    )
    tasks = with_columns(inputs.tasks, horizon_days=HORIZON_DAYS)
    scored_tasks = with_exposure(
        tasks, aggregate_daily_receipts(inputs.receipts), orders, cutoff, lookback_days
    )
    risk_columns = (
        "volatility",
        "sparsity",
        "order_pressure",
        "exposure",
        "exposure_rank",
    )
    return scored_tasks.select(
        "id", "rm_id", "ordered_quantity", "usual_supply", "order_gap", *risk_columns
    )


def leaderboard_confidence(
    spark: SparkSession,
    input_dir: str,
    replicates: int = REPLICATES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap the holdout losses to assess whether the best model's lead is statistically significant.

    Compares two forecasts, their mean and their minimum.
    """
    inputs = Inputs(spark, input_dir)
    labelled_holdout = with_actuals(
        inputs.holdout, aggregate_daily_receipts(inputs.receipts)
    )
    stack_args = (
        f"'{name}', {pinball_loss('target', clip_at_zero(sql), QUANTILE)}"
        for name, sql in CONTENDERS.items()
    )
    losses = labelled_holdout.selectExpr(
        "rm_id", f"stack({len(CONTENDERS)}, {', '.join(stack_args)}) AS (model, loss)"
    )
    return bootstrap_loss_intervals(
        losses, "model", "rm_id", replicates, confidence, seed
    )
