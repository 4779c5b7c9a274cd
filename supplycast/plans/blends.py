"""Jobs that calibrate, blend and shrink the forecasts submitted by two external models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis.values import (
    HISTOGRAM_BINS,
    LINEAR_SCALE,
    describe,
    compute_histograms,
)
from supplycast.defaults import CUTOFF
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.numbers import clip_at_zero
from supplycast.models import blending, shrinking
from supplycast.models.evaluation import build_leaderboard
from supplycast.models.publishing import publish
from supplycast.models.quantile_regression import fit_linear_quantile
from supplycast.models.shrink_search import find_best_shrink_factors
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.labels import with_actuals
from supplycast.operators.partitioning import look_up
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.sources.output import JobOutput, collect_records
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

# Prediction column -> name of the submission containing that model's task forecasts.
FORECASTERS = {"pred_a": "model_a", "pred_b": "model_b"}


def _load_task_forecasts(inputs: Inputs) -> DataFrame:
    return blending.with_submission_forecasts(
        inputs.tasks, inputs.submissions, **FORECASTERS
    )


def _load_holdout_outcomes(inputs: Inputs) -> DataFrame:
    return with_actuals(inputs.holdout, aggregate_daily_receipts(inputs.receipts))


def _means(variants: DataFrame, **extra_aggs: str) -> DataFrame:
    return variants.groupBy("variant").agg(
        *to_aliased_columns(extra_aggs, mean_value="avg(predicted_weight)")
    )


def _publish_variants(
    output: JobOutput, variants: DataFrame, summarize: Callable[[], DataFrame]
) -> None:
    _, summary = run_concurrently(
        output.spark,
        lambda: output.variant_files(variants),
        lambda: collect_records(summarize()),
    )
    output.report({"variants": sorted(summary, key=lambda record: record["variant"])})


def blend_shrink_variants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend and shrink the two forecasts with 14 parameter combinations, and write a forecast file for each."""
    variants = blending.blend_variants(
        materialize(_load_task_forecasts(Inputs(spark, input_dir)))
    )
    output = JobOutput(spark, output_dir, "blend_shrink_variants")
    _publish_variants(
        output, variants, lambda: describe(variants, "predicted_weight", by=["variant"])
    )
    return variants.drop("variant")


def shrink_sweep_variants(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = (blending.DEFAULT_BLEND_WEIGHT,),
    shrinks: Sequence[float] = (0.96, 0.97, 0.98, 0.99, 0.995, 1.0),
) -> DataFrame:
    """Sweep the given blend weights and shrink factors for fine-tuning, and write a forecast file per combination."""
    forecasts_df = materialize(_load_task_forecasts(Inputs(spark, input_dir)))
    variants = blending.stack_variants(
        forecasts_df, blending.build_sweep_formulas(weights, shrinks)
    )
    _publish_variants(
        JobOutput(spark, output_dir, "shrink_sweep_variants"),
        variants,
        lambda: _means(variants),
    )
    return variants


def blend_by_validation(
    spark: SparkSession, input_dir: str, favour: float = 0.7
) -> DataFrame:
    """Blend the two forecasts, giving weight ``favour`` to the model with the lower holdout loss."""
    inputs = Inputs(spark, input_dir)
    blend_params = blending.choose_weight_by_loss(
        _load_holdout_outcomes(inputs), favour
    )
    blend_input_df = blending.with_constants(_load_task_forecasts(inputs), blend_params)
    return blend_input_df.select(
        "id",
        *blend_params,
        *to_aliased_columns(predicted_weight=clip_at_zero(blending.blend("weight_a"))),
    )


def regression_blend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the intercept and blend weights that minimise holdout loss, and write the blended forecast file.

    Unlike a grid search over weights and shrink factors, quantile regression finds the exact optimum.
    """
    inputs = Inputs(spark, input_dir)
    output = JobOutput(spark, output_dir, "regression_blend")
    fit = fit_linear_quantile(
        _load_holdout_outcomes(inputs), ["1", *FORECASTERS], "target"
    )
    weights = dict(
        zip(("intercept", "weight_a", "weight_b"), fit.coefficients.values())
    )
    blend_input_df = blending.with_constants(_load_task_forecasts(inputs), weights)
    forecasts_df = materialize(
        blend_input_df.select(
            "id",
            *weights,
            *to_aliased_columns(predicted_weight=clip_at_zero(fit.formula)),
        )
    )
    publish(output, forecasts_df, inputs.tasks)
    output.report(asdict(fit))
    return forecasts_df


def conformal_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Offset each model's forecasts by its holdout error quantile so that about 20% are over-predictions."""
    inputs = Inputs(spark, input_dir)
    offsets = blending.fit_conformal_offsets(_load_holdout_outcomes(inputs))
    return blending.with_calibration(_load_task_forecasts(inputs), offsets).select(
        "id", *offsets, "calibrated_a", "calibrated_b"
    )


def adaptive_shrink_factors(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute a shrink factor per material. Volatile weights or infrequent deliveries give a lower factor."""
    inputs = Inputs(spark, input_dir)
    return shrinking.adaptive_factors(inputs.receivals, inputs.tasks, cutoff)


def calibrated_strategy_variants(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write a forecast file for each of five combinations of calibration, blending and per-material shrinkage."""
    inputs = Inputs(spark, input_dir)
    offsets, factors_df = run_concurrently(
        spark,
        lambda: blending.fit_conformal_offsets(_load_holdout_outcomes(inputs)),
        lambda: shrinking.adaptive_factors(inputs.receivals, inputs.tasks, cutoff),
    )
    forecasts_df = materialize(
        look_up(_load_task_forecasts(inputs), factors_df, ["rm_id"])
    )
    variants = blending.stack_variants(
        blending.with_calibration(forecasts_df, offsets),
        blending.build_strategy_formulas(),
    )
    _publish_variants(
        JobOutput(spark, output_dir, "calibrated_strategy_variants"),
        variants,
        lambda: _means(variants),
    )
    return variants


def material_segments(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Segment the materials to forecast into tertiles by volatility and by delivery frequency."""
    inputs = Inputs(spark, input_dir)
    return shrinking.segment_materials(inputs.receipts, inputs.tasks, cutoff)


def segment_summary(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each segment's material count and summary statistics for the measure that defines it."""
    stack_args = ", ".join(
        f"'{measure}', {column}, {measure}"
        for column, (measure, _) in shrinking.THIRDS.items()
    )
    stack_expr = (
        f"stack({len(shrinking.THIRDS)}, {stack_args}) AS (measure, segment, value)"
    )
    unpivoted_df = (
        material_segments(spark, input_dir, cutoff)
        .selectExpr(stack_expr)
        .filter("segment IS NOT NULL")
    )
    return describe(unpivoted_df, "value", by=["measure", "segment"]).selectExpr(
        "measure",
        "segment",
        "n_rows AS n_materials",
        "mean_value",
        "min_value",
        "p50 AS median_value",
        "max_value",
    )


def segment_shrink_variants(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Shrink the blend by material segment and horizon under five policies, and write a forecast file for each."""
    inputs = Inputs(spark, input_dir)
    segments_df = shrinking.segment_materials(inputs.receipts, inputs.tasks, cutoff)
    variants = shrinking.policy_variants(
        materialize(
            shrinking.with_segment_class(_load_task_forecasts(inputs), segments_df)
        )
    )
    output = JobOutput(spark, output_dir, "segment_shrink_variants")
    _publish_variants(
        output,
        variants,
        lambda: _means(variants, min_factor="min(factor)", max_factor="max(factor)"),
    )
    return variants


def best_shrink_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the shrink factor that minimises holdout loss for the default blend, per material and overall."""
    holdout_df = _load_holdout_outcomes(Inputs(spark, input_dir))
    return find_best_shrink_factors(
        materialize(
            holdout_df.select(
                "rm_id",
                "target",
                *to_aliased_columns(forecast=clip_at_zero(blending.blend())),
            )
        )
    )


def blend_grid_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate 35 combinations of blend weight and shrink factor on the holdout forecasts."""
    return blending.search_blends(_load_holdout_outcomes(Inputs(spark, input_dir)))


def residual_histograms(
    spark: SparkSession, input_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of each model's holdout residuals (actual minus forecast) for plotting."""
    stack_expr = (
        "stack(2, 'a', target - pred_a, 'b', target - pred_b) AS (model, residual)"
    )
    residuals_df = materialize(
        _load_holdout_outcomes(Inputs(spark, input_dir)).selectExpr(stack_expr)
    )
    return compute_histograms(
        residuals_df, "residual", ["model"], bins, LINEAR_SCALE
    ).drop("scale")


def model_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the two models and three blends by holdout loss, with error diagnostics."""
    holdout_df = materialize(_load_holdout_outcomes(Inputs(spark, input_dir)))
    return build_leaderboard(
        holdout_df, "target", blending.build_candidate_formulas(holdout_df)
    )
