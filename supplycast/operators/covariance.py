"""Compute the means, ranges and covariance matrix of many columns in one pass.

Each batch is centered on its own mean, and the partial summaries merge associatively (Chan, Golub and
LeVeque, 1979). Unlike raw sums of squares, this avoids precision loss when a column's mean is far from 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplycast.operators.shipping import register_module_by_value

register_module_by_value(__name__)

# Maximum number of summaries merged by any one task or by the driver.
MERGE_FAN_IN = 64


@dataclass(frozen=True)
class Moments:
    """Summary statistics of ``count`` rows: column means and ranges, and the sums of centered cross products."""

    count: float
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        """Compute the moments of a possibly empty matrix with one row per observation."""
        means = values.sum(axis=0) / max(len(values), 1)
        deviations = values - means
        ranges = values.min(axis=0, initial=np.inf), values.max(axis=0, initial=-np.inf)
        return cls(len(values), means, *ranges, deviations.T @ deviations)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        count = self.count + other.count
        delta = other.means - self.means
        other_weight = other.count / max(count, 1)
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.count * other_weight)
        )
        ranges = np.minimum(self.lows, other.lows), np.maximum(self.highs, other.highs)
        return Moments(count, self.means + delta * other_weight, *ranges, products)

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for zero-variance columns."""
        sum_squares = np.where(
            np.diag(self.products) > 0, np.diag(self.products), np.inf
        )
        return np.clip(
            self.products / np.sqrt(np.outer(sum_squares, sum_squares)), -1, 1
        )


def moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the given numeric columns. Null and non-finite values count as 0."""
    n_columns = len(columns)
    empty_moments = Moments.of(np.zeros((0, n_columns)))

    def merge_and_serialize(summaries: Iterable[Moments]) -> Iterator[pa.RecordBatch]:
        total = reduce(Moments.merged, summaries, empty_moments)
        matrix = np.vstack(
            [
                np.full(n_columns, total.count),
                total.means,
                total.lows,
                total.highs,
                total.products,
            ]
        )
        yield pa.record_batch({"summary": [matrix.tobytes()]})

    def summarize_batch(batch: pa.RecordBatch) -> Moments:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        return Moments.of(np.nan_to_num(values, posinf=0, neginf=0).T)

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        for summary in (
            summary for batch in batches for summary in batch["summary"].to_pylist()
        ):
            matrix = np.frombuffer(summary).reshape(-1, n_columns)
            yield Moments(matrix[0, 0], *matrix[1:4], matrix[4:])

    numeric_df = rows.selectExpr(*(f"CAST(`{name}` AS DOUBLE)" for name in columns))
    summaries = numeric_df.mapInArrow(
        lambda batches: merge_and_serialize(map(summarize_batch, batches)),
        "summary binary",
    )
    n_summaries = numeric_df._jdf.queryExecution().toRdd().getNumPartitions()
    while n_summaries > MERGE_FAN_IN:
        n_summaries = math.ceil(n_summaries / MERGE_FAN_IN)
        repartitioned_df = summaries.selectExpr(
            "*", "spark_partition_id() AS source"
        ).repartitionById(n_summaries, "source")
        summaries = repartitioned_df.mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), "summary binary"
        )
    return reduce(
        Moments.merged, deserialize(summaries.toArrow().to_batches()), empty_moments
    )
