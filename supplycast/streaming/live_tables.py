"""Tables maintained from a stream of receipts.

Receipts may be recorded months after arrival and must still be counted, so there is no watermark.
State is one small row per key, stored in RocksDB when using the library's Spark session.

Each table stores its streaming checkpoint in its own directory and labels every write with the batch
ID. On restart, Spark replays at most the last batch, and the label makes that replay idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplycast.functions.columns import (
    to_aliased_columns,
    with_columns,
    fill_nulls_with_zero,
)
from supplycast.functions.loss import pinball_loss
from supplycast.functions.times import DAY, tick_to_timestamp
from supplycast.models.rates import (
    RECENT_DAYS,
    rate_forecast,
    compute_run_rates,
    receipts_to_cells,
)
from supplycast.operators.labels import DATE_RANGE, with_actuals
from supplycast.operators.receipts import (
    TOTAL_WEIGHT,
    aggregate_daily_receipts,
    get_valid_receipts,
)
from supplycast.sources import schemas
from supplycast.sources.storage import stages_for_one_step
from supplycast.sources.tables import conform_to_schema
from supplycast.streaming.keyed_table import KeyedTable

# Broadcast the keys of batches with up to this many rows to avoid shuffling the stored table.
MAX_BROADCAST_KEYS = 1_000_000


def read_receipt_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream valid receipts from the Parquet files that land in a directory."""
    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in schemas.RECEIVALS.exported_columns.items()
    )
    reader = spark.readStream.schema(schema_ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return get_valid_receipts(
        conform_to_schema(reader.parquet(str(input_dir)), schemas.RECEIVALS)
    )


def _build_batch_key_filter(
    batch: DataFrame, join_keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the batch's keys. A range predicate on the first key is pushed down to the scan."""
    row_count, min_key, max_key = batch.agg(
        F.count("*"), F.min(join_keys[0]), F.max(join_keys[0])
    ).first()
    batch_keys = (
        F.broadcast(batch.select(join_keys))
        if row_count <= MAX_BROADCAST_KEYS
        else batch.select(join_keys).distinct()
    )
    return lambda df: df.filter(F.col(join_keys[0]).between(min_key, max_key)).join(
        batch_keys, join_keys, "semi"
    )


class LiveTable(ABC):
    """Base class for a stored table maintained by a streaming query."""

    key: list[str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.key)

    def _prepare(self, receipts: DataFrame) -> DataFrame:
        """Write the initial rows, if any, and return the stream to apply to the table."""
        return receipts

    @abstractmethod
    def _apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the table."""

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label not in self.table.labels():
            with stages_for_one_step(batch.sparkSession):
                try:
                    self._apply(batch.persist(), label)
                finally:
                    batch.unpersist()
        else:
            # A replayed batch must still be computed so that the query's state store is updated.
            batch.write.format("noop").mode("append").save()

    def start(self, receipts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        writer = (
            self._prepare(receipts)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.table.path}/checkpoint"
        ).start()

    def follow(self, receipts: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the query, wait for it to terminate and return the table."""
        self.start(receipts, interval).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()


class DailyTotals(LiveTable):
    """Total weight, receipt count and latest arrival time per material and UTC day."""

    key = ["rm_id", "date"]
    output_mode = "update"

    def _prepare(self, receipts: DataFrame) -> DataFrame:
        daily_totals = aggregate_daily_receipts(
            receipts, last_arrival="max(date_arrival)"
        ).drop("tick")
        empty_df = self.table.spark.range(0).select(
            to_aliased_columns(
                {name: f"CAST(NULL AS {dtype})" for name, dtype in daily_totals.dtypes}
            )
        )
        self.table.create(empty_df)
        return daily_totals

    def _apply(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)


class OrderFulfilment(LiveTable):
    """Receipt totals per order item, including items with no matching purchase order."""

    key = ["purchase_order_id", "purchase_order_item_no"]
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, orders: DataFrame) -> None:
        super().__init__(spark, path)
        self.orders = orders
        self.ordered = KeyedTable(spark, f"{path}/ordered", self.key)

    def _rows(self, order_items: DataFrame) -> DataFrame:
        return order_items.select(
            *self.key,
            *to_aliased_columns(
                is_ordered="coalesce(is_ordered, false)", quantity="quantity"
            ),
            *to_aliased_columns(
                fill_nulls_with_zero(["n_receipts", "received_weight"]),
                last_arrival="last_arrival",
            ),
            *to_aliased_columns(
                fulfilment_ratio="try_divide(received_weight, quantity)"
            ),
        )

    def _prepare(self, receipts: DataFrame) -> DataFrame:
        # Deduplicate order items, keeping the most recently modified quantity.
        order_aggs = to_aliased_columns(
            is_ordered="true",
            quantity="max(struct(modified_date_time, quantity)).quantity",
        )
        order_items = (
            self.orders.dropna(subset=self.key).groupBy(self.key).agg(*order_aggs)
        )
        self.ordered.create(order_items.orderBy(self.key))
        undelivered_items = with_columns(
            self.ordered.read(),
            n_receipts="0L",
            received_weight="0D",
            last_arrival="CAST(NULL AS TIMESTAMP_NTZ)",
        )
        self.table.create(self._rows(undelivered_items))
        receipt_aggs = to_aliased_columns(
            n_receipts="count(*)",
            received_weight=TOTAL_WEIGHT,
            last_arrival="max(date_arrival)",
        )
        return receipts.dropna(subset=self.key).groupBy(self.key).agg(*receipt_aggs)

    def _apply(self, batch: DataFrame, label: str) -> None:
        order_items = self.ordered.read(_build_batch_key_filter(batch, self.key))
        self.table.upsert(self._rows(batch.join(order_items, self.key, "left")), label)


class ForecastTracking(LiveTable):
    """Each task's published forecast, weight delivered to date and resulting pinball loss."""

    key = ["id"]

    def __init__(self, spark: SparkSession, path: str, forecasts: DataFrame) -> None:
        """``forecasts`` contains the tasks with their ``predicted_weight``."""
        super().__init__(spark, path)
        self.forecasts = forecasts

    @staticmethod
    def _rows(tasks: DataFrame, actual_expr: str) -> DataFrame:
        metric_columns = to_aliased_columns(
            actual_weight=actual_expr,
            loss=pinball_loss(actual_expr, "predicted_weight"),
            is_under=f"predicted_weight < {actual_expr}",
        )
        return tasks.select("id", *DATE_RANGE, "predicted_weight", *metric_columns)

    def _prepare(self, receipts: DataFrame) -> DataFrame:
        self.table.create(
            self._rows(self.forecasts, "0D").sortWithinPartitions("rm_id")
        )
        return receipts

    def _apply(self, batch: DataFrame, label: str) -> None:
        tasks = with_actuals(
            self.table.read(_build_batch_key_filter(batch, ["rm_id"])),
            aggregate_daily_receipts(batch),
            "added",
        )
        self.table.upsert(
            self._rows(tasks.filter("added != 0"), "actual_weight + added"), label
        )

    def read(self) -> DataFrame:
        """Return the current rows without the forecast date columns."""
        return super().read().drop("forecast_start_date", "forecast_end_date")


class RunRateForecast(LiveTable):
    """Daily run-rate forecast per material, as of the latest arrival across all materials.

    The as-of time never decreases, so receipts are aggregated by timestamp for 90 days and then
    rolled up into one row per material, which bounds the work per batch. Each batch upserts only
    the cells it changes. All forecasts are rewritten because they all depend on the as-of time.
    """

    key = ["rm_id"]

    def __init__(self, spark: SparkSession, path: str, history: DataFrame) -> None:
        """``history`` contains the receipts recorded before those in the stream."""
        super().__init__(spark, path)
        self.history = history
        self.cells = KeyedTable(spark, f"{path}/cells", ["rm_id", "tick"])

    def _prepare(self, receipts: DataFrame) -> DataFrame:
        if not self.table.labels():
            self.cells.create(self._folded(receipts_to_cells(self.history)))
            self._refresh("start")
        return receipts

    @staticmethod
    def _merged(cells: DataFrame, tick_expr: str = "tick") -> DataFrame:
        cell_aggs = to_aliased_columns(
            n_receipts="sum(n_receipts)",
            weight="sum(weight)",
            first_tick="min(first_tick)",
            last_tick="max(last_tick)",
        )
        return cells.groupBy("rm_id", *to_aliased_columns(tick=tick_expr)).agg(
            *cell_aggs
        )

    @staticmethod
    def _as_of(cells: DataFrame) -> int:
        return cells.agg(F.max("tick")).first()[0] or 0

    def _folded(self, cells: DataFrame) -> DataFrame:
        return self._merged(
            cells, f"greatest(tick, {self._as_of(cells) - RECENT_DAYS * DAY}L)"
        )

    def _apply(self, batch: DataFrame, label: str) -> None:
        affected_cells = self.cells.read(
            _build_batch_key_filter(batch, ["tick", "rm_id"])
        )
        self.cells.upsert(
            self._merged(affected_cells.unionByName(receipts_to_cells(batch))),
            label,
            self._folded,
        )
        self._refresh(label)

    def _refresh(self, label: str) -> None:
        cells = self.cells.read()
        as_of = self._as_of(cells)
        forecasts = compute_run_rates(cells, as_of).select(
            "rm_id",
            *to_aliased_columns(as_of=tick_to_timestamp(f"{as_of}L")),
            "n_30d",
            "n_90d",
            "weight_90d",
            "daily_rate",
            *to_aliased_columns(forecast_per_day=rate_forecast(1)),
        )
        self.table.replace(forecasts, label)
