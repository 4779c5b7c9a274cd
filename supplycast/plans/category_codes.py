"""Job that target-encodes catalogue attributes into numeric model features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from supplycast.defaults import CUTOFF
from supplycast.features.metadata import MODE_COLUMNS, compute_attribute_modes
from supplycast.functions.columns import to_aliased_columns
from supplycast.functions.times import date_literal
from supplycast.matrices.questions import build_training_rows, build_task_rows
from supplycast.operators.labels import with_actuals
from supplycast.operators.partitioning import look_up
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.operators.target_encoding import PRIOR_ROWS, with_target_encoding
from supplycast.sources.storage import materialize
from supplycast.sources.tables import Inputs

CATEGORIES = dict(zip(("alloy", "format", "location"), MODE_COLUMNS))


def category_target_codes(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = CUTOFF,
    prior_rows: int = PRIOR_ROWS,
) -> DataFrame:
    """Target-encode the alloy, format and location of each training window and task by historical daily weight.

    To prevent leakage, each row uses only the training windows that ended on or before its anchor date.
    Materials with no receipts still get the encodings of their categories.
    """
    inputs = Inputs(spark, input_dir)
    samples_df = with_actuals(
        build_training_rows(inputs.windows), aggregate_daily_receipts(inputs.receipts)
    )
    df = samples_df.unionByName(
        build_task_rows(inputs.tasks, date_literal(cutoff)), allowMissingColumns=True
    )
    df = materialize(
        look_up(
            df,
            compute_attribute_modes(inputs.materials).select(
                "rm_id", *to_aliased_columns(CATEGORIES)
            ),
            ["rm_id"],
        )
    )
    daily_weight = "if(horizon_days > 0, target / horizon_days, NULL)"
    encoded_df = with_target_encoding(
        df,
        list(CATEGORIES),
        daily_weight,
        "forecast_end_date",
        "anchor_date",
        prior_rows,
    )
    return encoded_df.select(
        "row_kind",
        "row_id",
        "rm_id",
        *(name for name in encoded_df.columns if name not in df.columns),
    )
