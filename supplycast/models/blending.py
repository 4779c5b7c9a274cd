"""Blending of two models' forecasts, ``pred_a`` and ``pred_b``.

``holdout_df`` contains held-out rows with both forecasts and the observed ``target``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from supplycast.defaults import QUANTILE
from supplycast.functions.columns import (
    array_of,
    double,
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.loss import pinball_loss, under_rate, calibration_error
from supplycast.functions.numbers import clip_at_zero, is_finite
from supplycast.models.evaluation import TIE_DECIMALS
from supplycast.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

# The weight of model a when the blend has not been tuned.
DEFAULT_BLEND_WEIGHT = 0.6
CONSERVATIVE_SHRINK = 0.95
EQUAL_WEIGHT_BLEND = "((pred_a + pred_b) / 2)"

# Settings published for comparison: (weight of model a, shrink factor), in percent.
BLEND_SETTINGS = (
    *((50, shrink) for shrink in (88, 90, 92, 93, 94, 95, 96, 97)),
    *((60, 95), (70, 95), (55, 96), (60, 96)),
    *((100, 95), (0, 95)),
)

# Grid search values evaluated on the holdout set, in percent.
GRID_WEIGHTS = (30, 40, 50, 60, 70)
GRID_SHRINKS = (85, 88, 90, 93, 95, 98, 100)

# Strategy -> (calibrate the models first, weight of model a, shrink per material).
STRATEGIES = {
    "conformal_material_60": (True, 0.60, True),
    "conformal_material_65": (True, 0.65, True),
    "conformal_material_55": (True, 0.55, True),
    "conformal_only_60": (True, 0.60, False),
    "material_only_60": (False, 0.60, True),
}


def blend(
    weight_a: float | str = DEFAULT_BLEND_WEIGHT, a: str = "pred_a", b: str = "pred_b"
) -> str:
    """Return a SQL expression for the weighted mean of two forecasts."""
    weight = weight_a if isinstance(weight_a, str) else double(weight_a)
    return f"({weight} * {a} + (1 - {weight}) * {b})"


_SETTING_FORECAST = f"{blend('(weight_a_pct / 100)')} * (shrink_pct / 100)"


def with_submission_forecasts(
    tasks: DataFrame, submissions: DataFrame, **files: str
) -> DataFrame:
    """Add one column per named submission with the mean of each task's finite forecasts, or 0 if it has none."""
    valid_df = submissions.filter(submissions.submission.isin(*files.values())).filter(
        is_finite("predicted_weight")
    )
    means = (
        valid_df.groupBy("id")
        .pivot("submission", list(files.values()))
        .avg("predicted_weight")
        .toDF("id", *files)
    )
    return with_columns(
        tasks.join(means, "id", "left"), fill_nulls_with_zero(list(files))
    )


def _explode_settings(df: DataFrame, settings: Sequence[tuple[int, int]]) -> DataFrame:
    structs = (
        f"named_struct('weight_a_pct', {weight}, 'shrink_pct', {shrink})"
        for weight, shrink in settings
    )
    return df.selectExpr("*", f"inline({array_of(structs)})")


def blend_variants(
    forecasts: DataFrame, settings: Sequence[tuple[int, int]] = BLEND_SETTINGS
) -> DataFrame:
    """Return one blended forecast per task and setting, scaled by the shrink factor and clipped at 0."""
    return _explode_settings(forecasts, settings).select(
        *to_aliased_columns(
            variant="concat('blend_', weight_a_pct, '_shrink_', shrink_pct)"
        ),
        "weight_a_pct",
        "shrink_pct",
        "id",
        *to_aliased_columns(predicted_weight=clip_at_zero(_SETTING_FORECAST)),
    )


def build_sweep_formulas(
    weights: Sequence[float], shrink_factors: Sequence[float]
) -> dict[str, str]:
    """Build a forecast expression for every combination of model a's weight and a shrink factor."""
    return {
        f"blend_{100 * weight:g}_shrink_{100 * shrink:g}".replace(
            ".", "_"
        ): f"{blend(weight)} * {double(shrink)}"
        for weight, shrink in product(weights, shrink_factors)
    }


def stack_variants(forecasts: DataFrame, variants: Mapping[str, str]) -> DataFrame:
    """Evaluate each named formula, clip it at 0 and unpivot to one row per task and variant."""
    wide_df = forecasts.select(
        "id",
        *to_aliased_columns(
            {name: clip_at_zero(sql) for name, sql in variants.items()}
        ),
    )
    return wide_df.unpivot("id", list(variants), "variant", "predicted_weight").select(
        "variant", "id", "predicted_weight"
    )


def search_blends(
    holdout_df: DataFrame,
    weights: Sequence[int] = GRID_WEIGHTS,
    shrink_factors: Sequence[int] = GRID_SHRINKS,
) -> DataFrame:
    """Grid-search blend settings on unclipped forecasts, rank them by loss and flag the best-calibrated one."""
    scores = (
        with_columns(
            _explode_settings(holdout_df, list(product(weights, shrink_factors))),
            forecast=_SETTING_FORECAST,
        )
        .groupBy("weight_a_pct", "shrink_pct")
        .agg(
            *to_aliased_columns(
                mean_loss=f"avg({pinball_loss('target', 'forecast')})",
                under_rate=under_rate("target", "forecast"),
            )
        )
    )
    loss_order = f"round(mean_loss, {TIE_DECIMALS}), weight_a_pct, shrink_pct"
    calibration_order = (
        f"round({calibration_error('under_rate')}, {TIE_DECIMALS}), {loss_order}"
    )
    return with_columns(
        scores,
        loss_rank=f"row_number() OVER (ORDER BY {loss_order})",
        is_best_under=f"row_number() OVER (ORDER BY {calibration_order}) = 1",
    )


def select_best_blends(holdout_df: DataFrame) -> dict[str, dict]:
    """Return the :func:`search_blends` rows with the lowest loss and the best-calibrated under-forecast rate.

    If the holdout set is empty, both fall back to equal weights with the conservative shrink factor.
    """
    fallback = {"weight_a_pct": 50, "shrink_pct": round(100 * CONSERVATIVE_SHRINK)}
    scores = [row.asDict() for row in search_blends(holdout_df).collect()]
    return {
        "best_loss": next(
            (score for score in scores if score["loss_rank"] == 1), fallback
        ),
        "best_under": next(
            (score for score in scores if score["is_best_under"]), fallback
        ),
    }


def choose_weight_by_loss(
    holdout_df: DataFrame, best_model_weight: float
) -> dict[str, float | None]:
    """Return ``loss_a``, ``loss_b`` and ``weight_a``. The lower-loss model (b if tied) gets ``best_model_weight``."""
    losses = {
        f"loss_{model}": f"avg({pinball_loss('target', f'pred_{model}')})"
        for model in "ab"
    }
    weight = f"if(loss_a < loss_b, {double(best_model_weight)}, {double(round(1 - best_model_weight, TIE_DECIMALS))})"
    return (
        with_columns(holdout_df.agg(*to_aliased_columns(losses)), weight_a=weight)
        .first()
        .asDict()
    )


def fit_conformal_offsets(
    holdout_df: DataFrame, quantile: float = QUANTILE
) -> dict[str, float]:
    """Fit ``offset_a`` and ``offset_b``, which are subtracted to give an over-forecast rate of ``quantile``.

    A model without held-out forecasts cannot be calibrated. Its offset defaults to 0 and a warning is logged.
    """
    errors = holdout_df.select(
        to_aliased_columns(offset_a="pred_a - target", offset_b="pred_b - target")
    )
    stacked = errors.unpivot([], errors.columns, "model", "error")
    offsets = dict(
        exact_quantiles(
            stacked, "error", {"offset": 1 - quantile}, by=["model"]
        ).collect()
    )
    if missing := [name for name in errors.columns if name not in offsets]:
        log.warning(
            "There are no held-out forecasts to calibrate on, so 0 is used for %s.",
            " and ".join(missing),
        )
    return dict.fromkeys(errors.columns, 0.0) | offsets


def with_constants(df: DataFrame, constants: Mapping[str, float | None]) -> DataFrame:
    """Add fitted constants as literal columns."""
    return with_columns(df, {name: double(value) for name, value in constants.items()})


def with_calibration(
    forecasts: DataFrame, offsets: Mapping[str, float | None]
) -> DataFrame:
    """Add the offsets, plus ``calibrated_a`` and ``calibrated_b``: each forecast minus its offset, clipped at 0."""
    calibrated_exprs = {
        f"calibrated_{model}": clip_at_zero(f"pred_{model} - offset_{model}")
        for model in "ab"
    }
    return with_columns(with_constants(forecasts, offsets), calibrated_exprs)


def build_strategy_formulas() -> dict[str, str]:
    """Build each strategy's SQL formula. The formulas need ``shrink_factor`` and :func:`with_calibration` columns."""
    formulas = {}
    for name, (calibrated, weight, per_material) in STRATEGIES.items():
        blended = (
            blend(weight, "calibrated_a", "calibrated_b")
            if calibrated
            else blend(weight)
        )
        formulas[name] = (
            f"{blended} * {'shrink_factor' if per_material else double(CONSERVATIVE_SHRINK)}"
        )
    return formulas


def build_candidate_formulas(holdout_df: DataFrame) -> dict[str, str]:
    """Build the leaderboard's SQL formulas for the two models and three blends of them."""
    return {
        "a": "pred_a",
        "b": "pred_b",
        "even": EQUAL_WEIGHT_BLEND,
        "cautious": f"{CONSERVATIVE_SHRINK} * {EQUAL_WEIGHT_BLEND}",
        "weighted": blend(
            choose_weight_by_loss(holdout_df, DEFAULT_BLEND_WEIGHT)["weight_a"]
        ),
    }
