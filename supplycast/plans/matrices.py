"""Jobs that build the feature matrices. Families of related columns are returned as arrays.

Where supported, ``as_placed`` applies a point-in-time filter that excludes orders created after each row's anchor.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF, SEED
from supplycast.functions.columns import to_aliased_columns, pack_column_families
from supplycast.functions.times import tick_to_timestamp
from supplycast.matrices import activity, distribution, grid, supply
from supplycast.matrices.questions import IS_SAMPLE, select_task_rows
from supplycast.operators.samples import EVENT_SAMPLES
from supplycast.operators.winsorising import HIGH, LOW, fit_limits, clip_to_limits
from supplycast.sources.feature_store import save_matrix
from supplycast.sources.output import JobOutput
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs


def grid_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    anchor_date: date = CUTOFF,
    as_placed: bool = False,
) -> DataFrame:
    """Write the 136-column matrix for all tasks to ``task_matrix`` as CSV with a header, and report its shape."""
    output = JobOutput(spark, output_dir, "grid_feature_matrix")
    inputs = Inputs(spark, input_dir)
    features = grid.GridFeatures(inputs, anchor_date, as_placed)
    matrix = features.task_matrix()
    save_matrix(output, grid.TASK_MATRIX, matrix, features.sources)
    output.report(
        {
            "anchor_date": anchor_date,
            "rows": inputs.tasks.count(),
            "columns": len(matrix.columns),
        }
    )
    return pack_column_families(matrix, grid.COLUMN_FAMILIES)


def grid_training_matrix(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF, as_placed: bool = False
) -> DataFrame:
    """Return each training window's label and its 125 grid features as of its anchor date."""
    inputs = Inputs(spark, input_dir)
    return pack_column_families(
        grid.GridFeatures(inputs, cutoff, as_placed).training_matrix(inputs.windows),
        grid.COLUMN_FAMILIES,
    )


def activity_feature_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 32 activity, seasonality and open-order features for training windows and tasks."""
    matrix = activity.window_matrix(Inputs(spark, input_dir), with_tasks=True)
    return matrix.select(
        "row_kind", "row_id", "rm_id", *activity.ACTIVITY_FEATURES, "target"
    )


def winsorised_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    low: float = LOW,
    high: float = HIGH,
) -> DataFrame:
    """Winsorise each activity feature at the ``low`` and ``high`` quantiles, and report the limits.

    Limits are fitted on training windows only and also applied to tasks. Labels are not clipped.
    """
    matrix = materialize(activity_feature_matrix(spark, input_dir))
    limits = fit_limits(matrix.filter(IS_SAMPLE), activity.ACTIVITY_FEATURES, low, high)
    JobOutput(spark, output_dir, "winsorised_feature_matrix").report({"limits": limits})
    features = to_aliased_columns(
        {name: f"double({name})" for name in activity.ACTIVITY_FEATURES}
    )
    return clip_to_limits(matrix, limits).select(
        "row_kind", "row_id", "rm_id", *features, "target"
    )


def basic_training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly rolling-origin samples with 20 basic activity features derived from receipts only."""
    samples = activity.origin_matrix(
        Inputs(spark, input_dir), basic=True, with_tasks=False
    )
    return samples.select(
        "rm_id", "forecast_start_date", *activity.BASIC_FEATURES, "target"
    )


def distribution_feature_matrix(
    spark: SparkSession, input_dir: str, as_placed: bool = False
) -> DataFrame:
    """Return the 113 distribution, lag, order, calendar and interaction features for each task."""
    matrix = select_task_rows(
        distribution.task_matrix(Inputs(spark, input_dir), as_placed)
    )
    return pack_column_families(
        matrix.select("id", *distribution.DISTRIBUTION_FEATURES),
        distribution.COLUMN_FAMILIES,
    )


def low_quantile_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    n_samples: int = EVENT_SAMPLES,
    seed: int = SEED,
    as_placed: bool = False,
) -> DataFrame:
    """Return the 30 low-quantile model features for receipt-anchored samples and for tasks."""
    features = distribution.LOW_QUANTILE_FEATURES
    matrix = distribution.build_event_matrix(
        Inputs(spark, input_dir), features, n_samples, seed, as_placed
    )
    return matrix.selectExpr(
        "row_kind",
        "row_id",
        f"{tick_to_timestamp('start')} AS anchor_time",
        *features,
        "target",
    )


def supply_feature_matrix(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return delivery-day, order, supplier, transport and calendar features for training windows and tasks."""
    return pack_column_families(
        supply.supply_matrix(Inputs(spark, input_dir), cutoff), supply.COLUMN_FAMILIES
    )
