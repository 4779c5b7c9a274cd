"""Forecast jobs that train on samples anchored on individual receipts.

With ``as_placed``, each sample uses only the orders created before its start, matching what is available for tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from supplycast.boosting import Settings, TrainingSet, with_forecasts
from supplycast.boosting.settings import (
    MAX_ROUNDS,
    P10_SETTINGS,
    P05_SETTINGS,
    build_ensemble_settings,
)
from supplycast.defaults import SEED
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.numbers import clip_at_zero
from supplycast.matrices.distribution import (
    DISTRIBUTION_FEATURES,
    LOW_QUANTILE_FEATURES,
    build_event_matrix,
)
from supplycast.matrices.questions import IS_SAMPLE, select_task_rows
from supplycast.models.evaluation import compute_diagnostics
from supplycast.models.publishing import publish
from supplycast.operators.samples import EVENT_SAMPLES
from supplycast.operators.splits import IS_VALIDATION, with_split
from supplycast.sources.output import JobOutput, collect_records
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

TRAIN_SHARE = 0.75


def _fit_and_publish(
    inputs: Inputs,
    output: JobOutput,
    matrix_df: DataFrame,
    features: Sequence[str],
    settings: Mapping[str, Settings],
    results: Mapping[str, str],
    files: Mapping[str, str],
) -> DataFrame:
    """Fit on the earliest samples, use the rest for early stopping, and publish the forecasts.

    ``results`` maps each output column to a SQL expression over the raw forecasts.
    """
    matrix_df = materialize(matrix_df)
    samples_df = with_split(
        matrix_df.filter(IS_SAMPLE), ["start", "row_id"], TRAIN_SHARE
    )
    models = TrainingSet(
        samples_df, features, "row_id", validation=IS_VALIDATION
    ).fit_named(settings)
    forecasts_df = materialize(
        with_forecasts(select_task_rows(matrix_df), **models).select(
            "id", "rm_id", *to_aliased_columns(results)
        )
    )
    publish(output, forecasts_df, inputs.tasks, files)
    validation_metrics = collect_records(
        compute_diagnostics(
            with_forecasts(samples_df.filter(IS_VALIDATION), **models),
            "target",
            results,
        )
    )
    output.report(
        {
            "validation": validation_metrics,
            "models": {name: model.summary() for name, model in models.items()},
        }
    )
    return forecasts_df


def low_quantile_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_samples: int = EVENT_SAMPLES,
    rounds: int = MAX_ROUNDS,
    seed: int = SEED,
    as_placed: bool = False,
) -> DataFrame:
    """Train conservative models at the 0.10 and 0.05 quantiles, and write three forecast files."""
    inputs = Inputs(spark, input_dir)
    return _fit_and_publish(
        inputs,
        JobOutput(spark, output_dir, "low_quantile_forecast"),
        build_event_matrix(inputs, LOW_QUANTILE_FEATURES, n_samples, seed, as_placed),
        LOW_QUANTILE_FEATURES,
        settings={
            name: replace(preset, max_rounds=rounds, seed=seed)
            for name, preset in (("q10", P10_SETTINGS), ("q05", P05_SETTINGS))
        },
        results={
            "predicted_weight": clip_at_zero("q10"),
            "half_weight": f"{clip_at_zero('q10')} / 2",
            "q05_weight": clip_at_zero("q05"),
        },
        files={
            "forecast": "predicted_weight",
            "half": "half_weight",
            "q05": "q05_weight",
        },
    )


def distribution_ensemble_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_samples: int = EVENT_SAMPLES,
    rounds: int = MAX_ROUNDS,
    seed: int = SEED,
    as_placed: bool = False,
) -> DataFrame:
    """Average two models trained on the 113 distribution features, and write a file for each and for their mean."""
    inputs = Inputs(spark, input_dir)
    pred_a_expr = clip_at_zero("raw_a")
    pred_b_expr = clip_at_zero("raw_b")
    return _fit_and_publish(
        inputs,
        JobOutput(spark, output_dir, "distribution_ensemble_forecast"),
        build_event_matrix(inputs, DISTRIBUTION_FEATURES, n_samples, seed, as_placed),
        DISTRIBUTION_FEATURES,
        settings=dict(
            zip(("raw_a", "raw_b"), build_ensemble_settings(rounds, seed).values())
        ),
        results={
            "pred_a": pred_a_expr,
            "pred_b": pred_b_expr,
            "predicted_weight": f"({pred_a_expr} + {pred_b_expr}) / 2",
        },
        files={
            "forecast": "predicted_weight",
            "model_a": "pred_a",
            "model_b": "pred_b",
        },
    )
