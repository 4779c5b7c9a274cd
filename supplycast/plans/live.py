"""Jobs that incrementally update stored tables as new receipts arrive.

The streaming jobs read Parquet files as they land in ``stream_dir``. They stop after processing all
available files, unless given a trigger ``interval`` such as ``"1 minute"``. When restarted with the
same ``output_dir``, they resume where they left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycast.models.blending import with_submission_forecasts
from supplycast.sources.output import JobOutput
from supplycast.sources.tables import Inputs
from supplycast.streaming.live_tables import (
    DailyTotals,
    ForecastTracking,
    OrderFulfilment,
    RunRateForecast,
    read_receipt_stream,
)
from supplycast.streaming.stored_series import StoredSeries

FILES_PER_BATCH = 1_000


def stream_daily_totals(
    spark: SparkSession,
    stream_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the daily weight per material, including late-arriving receipts."""
    table = DailyTotals(spark, f"{output_dir}/daily_totals")
    return table.follow(
        read_receipt_stream(spark, stream_dir, files_per_batch), interval
    )


def stream_run_rate_forecast(
    spark: SparkSession,
    input_dir: str,
    stream_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each material's run-rate forecast, using the receipts in ``input_dir`` as history."""
    table = RunRateForecast(
        spark, f"{output_dir}/run_rate_forecast", Inputs(spark, input_dir).receipts
    )
    return table.follow(
        read_receipt_stream(spark, stream_dir, files_per_batch), interval
    )


def stream_order_fulfilment(
    spark: SparkSession,
    input_dir: str,
    stream_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the delivered quantity of each order item."""
    table = OrderFulfilment(
        spark, f"{output_dir}/order_fulfilment", Inputs(spark, input_dir).orders
    )
    return table.follow(
        read_receipt_stream(spark, stream_dir, files_per_batch), interval
    )


def stream_forecast_tracking(
    spark: SparkSession,
    input_dir: str,
    stream_dir: str,
    output_dir: str,
    submission: str = "model_a",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track a published forecast against incoming deliveries."""
    inputs = Inputs(spark, input_dir)
    forecasts = with_submission_forecasts(
        inputs.tasks, inputs.submissions, predicted_weight=submission
    )
    table = ForecastTracking(spark, f"{output_dir}/forecast_tracking", forecasts)
    return table.follow(
        read_receipt_stream(spark, stream_dir, files_per_batch), interval
    )


def merge_feed_into_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery: str = "receival_feed",
) -> DataFrame:
    """Merge the feed into the stored daily series, bootstrapping the series from the receipts if needed.

    The merge is idempotent: a feed is identified by its content and its ``delivery`` name. Replaying the
    same feed is a no-op, while a feed with different rows is merged.
    """
    inputs = Inputs(spark, input_dir)
    series = StoredSeries(
        spark,
        JobOutput(spark, output_dir, "merge_feed_into_series").path("daily_series"),
    )
    if not series.deliveries():
        series.merge(inputs.receipts, "receivals")
    series.merge(inputs.feed_receipts, delivery)
    return series.read()
