"""A stored daily time series with running totals, updated by merging batches of receipts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.receipts import aggregate_daily_receipts
from supplycast.streaming.keyed_table import COMPACTED_PREFIX, KeyedTable

log = logging.getLogger(__name__)

_CUMULATIVE_WINDOW = "OVER (PARTITION BY rm_id ORDER BY date)"
_SERIES_COLUMNS = ["rm_id", "date", "daily_weight"]


def _content_digest(df: DataFrame) -> str:
    """Return a hash of all rows, including duplicates, that is independent of row order and file layout."""
    hash_sum = df.selectExpr(
        "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28)))"
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


class StoredSeries:
    """Daily receipt totals per material. Each row records the batch that last modified it and the change type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["rm_id", "date"], remember_labels=True)

    def deliveries(self) -> list[str]:
        """Return the labels of merged batches, oldest first, formatted as ``<content digest>-<batch name>``."""
        return [
            label
            for label in self.table.labels()
            if not label.startswith(COMPACTED_PREFIX)
        ]

    def merge(self, receipts: DataFrame, batch_name: str) -> None:
        """Merge a batch of receipts, unless one with the same name and content is already merged.

        Only rows from each material's earliest new receipt onward are written, since a late record
        restates all subsequent running totals. An interrupted merge commits nothing and is safe to retry.
        """
        label = f"{_content_digest(receipts)}-{batch_name}"
        merged_labels = self.deliveries()
        if label in merged_labels:
            log.info("The delivery %s is already merged.", label)
            return
        daily_rows = with_columns(
            aggregate_daily_receipts(receipts).select(_SERIES_COLUMNS), is_new="true"
        )
        if merged_labels:
            affected_rows = (
                self.table.read()
                .select(_SERIES_COLUMNS)
                .join(daily_rows.select("rm_id"), "rm_id", "semi")
            )
            daily_rows = daily_rows.union(with_columns(affected_rows, is_new="false"))

        daily_totals = (
            daily_rows.repartition("rm_id")
            .groupBy("rm_id", "date")
            .agg(
                *to_aliased_columns(
                    daily_weight="sum(daily_weight)",
                    has_new="bool_or(is_new)",
                    only_new="bool_and(is_new)",
                )
            )
        )
        running_totals = with_columns(
            daily_totals,
            cumulative_weight=f"sum(daily_weight) {_CUMULATIVE_WINDOW}",
            changed=f"bool_or(has_new) {_CUMULATIVE_WINDOW}",
        )
        changes = running_totals.filter("changed").select(
            *_SERIES_COLUMNS,
            "cumulative_weight",
            *to_aliased_columns(change_type="if(only_new, 'inserted', 'updated')"),
            F.lit(label).alias("delivery"),
        )
        self.table.upsert(changes, label)

    def read(self) -> DataFrame:
        """Return the series, with ``change_type`` indicating how the latest batch affected each row."""
        df = self.table.read()
        change_type = F.when(
            F.col("delivery") == self.deliveries()[-1], F.col("change_type")
        ).otherwise("unchanged")
        return df.withColumn("change_type", change_type).drop("delivery")
