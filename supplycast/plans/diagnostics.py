"""Feature and model diagnostics: collinearity, SHAP attributions and covariate shift."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from supplycast.analysis.collinearity import (
    CORRELATION_LIMIT,
    DIAGNOSTIC_SCHEMA,
    prune_features,
)
from supplycast.analysis.shift import measure_covariate_shift
from supplycast.boosting import Settings, TrainingSet, with_forecasts
from supplycast.boosting.settings import WIDE_TREE_SETTINGS
from supplycast.boosting.shapley import (
    compute_shap_values,
    build_explainer,
    mean_absolute_attributions,
)
from supplycast.defaults import CUTOFF, SEED
from supplycast.functions.columns import array_of, double, to_aliased_columns
from supplycast.matrices.activity import (
    ACTIVITY_FEATURES,
    SEASONLESS_FEATURES,
    window_matrix,
)
from supplycast.matrices.grid import GRID_FEATURES, GridFeatures
from supplycast.matrices.questions import IS_SAMPLE, select_task_rows
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.partitioning import repartition_for_fanout
from supplycast.plans.modelling import MODEL_FILE
from supplycast.sources.output import JobOutput, collect_records, create_small_dataframe
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs


def collinearity_pruning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    limit: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Drop constant and highly correlated grid features, and write the pruned training matrix.

    Returns one row per feature, with the reason it was dropped or how well the other retained features explain it.
    """
    inputs = Inputs(spark, input_dir)
    matrix_df = materialize(
        GridFeatures(inputs, cutoff).training_matrix(inputs.windows)
    )
    diagnostics = prune_features(matrix_df, GRID_FEATURES, limit)
    dropped_features = [
        diagnostic.feature for diagnostic in diagnostics if diagnostic.status != "kept"
    ]
    JobOutput(spark, output_dir, "collinearity_pruning").table(
        "pruned_matrix", matrix_df.drop(*dropped_features)
    )
    return create_small_dataframe(
        spark, list(map(asdict, diagnostics)), DIAGNOSTIC_SCHEMA
    )


def forecast_attributions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = WIDE_TREE_SETTINGS,
) -> DataFrame:
    """Fit and save a model on the activity features, and return the SHAP values for every task's forecast.

    A dominant feature may indicate target leakage. Mean absolute SHAP values are written to the report
    (overall) and to the ``material_attributions`` table (per material).
    """
    output = JobOutput(spark, output_dir, "forecast_attributions")
    matrix_df = materialize(window_matrix(Inputs(spark, input_dir), with_tasks=True))
    [model] = TrainingSet(matrix_df.filter(IS_SAMPLE), ACTIVITY_FEATURES, "row_id").fit(
        settings
    )
    model.save(spark, output.path(MODEL_FILE))

    explainer = build_explainer(model)
    tasks_df = select_task_rows(matrix_df).select("id", "rm_id", *ACTIVITY_FEATURES)
    if tasks_df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        tasks_df = repartition_for_fanout(tasks_df, "id")
    scored_df = with_forecasts(tasks_df, raw_forecast=model)
    shap_df = materialize(
        scored_df.withColumn("parts", compute_shap_values(tasks_df, explainer))
    )
    feature_structs = array_of(
        f"struct('{name}' AS feature, double({name}) AS feature_value, {n_splits}L AS n_splits, parts[{index}] AS attribution)"
        for index, (name, n_splits) in enumerate(explainer.n_splits.items())
    )
    attributions_df = shap_df.selectExpr(
        "id", "rm_id", "raw_forecast", f"inline({feature_structs})"
    )

    compute_importances = partial(
        mean_absolute_attributions, shap_df, "parts", model.features
    )
    global_importances, _ = run_concurrently(
        spark,
        lambda: collect_records(
            compute_importances().orderBy("mean_absolute_attribution", ascending=False)
        ),
        lambda: output.table("material_attributions", compute_importances("rm_id")),
    )
    output.report(
        {
            "base_value": explainer.base_value,
            "features": global_importances,
            "model": model.summary(),
        }
    )
    base_value_cols = to_aliased_columns(base_value=double(explainer.base_value))
    return attributions_df.select(
        "id",
        "feature",
        "rm_id",
        "feature_value",
        "n_splits",
        "attribution",
        *base_value_cols,
        "raw_forecast",
    )


def adversarial_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Test whether a classifier can distinguish tasks from training windows, and report which features shifted.

    Seasonal features are excluded because all tasks may share a start date. Scores are written to the
    ``held_out`` table.
    """
    output = JobOutput(spark, output_dir, "adversarial_validation")
    matrix_df = materialize(window_matrix(Inputs(spark, input_dir), with_tasks=True))
    shift = measure_covariate_shift(matrix_df, SEASONLESS_FEATURES, seed)
    output.table("held_out", shift.held_out)
    overall_metrics = {"model_auc": shift.model_auc, "control_auc": shift.control_auc}
    ranked_features = [
        {
            "feature": name,
            "feature_auc": shift.feature_aucs[name],
            "importance": importance,
        }
        for name, importance in sorted(
            shift.importances.items(), key=lambda item: (-item[1], item[0])
        )
    ]
    output.report({**overall_metrics, "features": ranked_features})
    schema = "feature string, feature_auc double, importance double, model_auc double, control_auc double"
    return create_small_dataframe(
        spark, [row | overall_metrics for row in ranked_features], schema
    )
