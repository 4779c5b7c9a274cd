"""Exact quantiles of a material's values over time spans relative to many anchors.

Quantiles are not additive across days, and joining each anchor to all earlier values is quadratic.
Instead each task loads a bounded set of one material's values and processes all its anchors in a batch.
A material with too many values for one task is range-partitioned by value into *bands*: a first
pass counts each band's values per span, and a second pass uses the counts to locate each target rank.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.functions.columns import to_aliased_columns, with_columns
from supplycast.operators.partitioning import find_hot_keys
from supplycast.operators.point_in_time import Span
from supplycast.operators.shipping import register_module_by_value
from supplycast.sources.storage import materialize

register_module_by_value(__name__)

# Target number of distinct (tick, value) points per task.
BAND_POINTS = 250_000

_SpanBounds = tuple[int | None, int | None]


class Points:
    """Counts of each material's non-null values per cell, materialized for reuse across quantile queries.

    ``table`` has ``rm_id``, ``tick``, ``value`` and ``copies``. Negative ``copies`` retract a value that
    was added earlier, which is intended for spans with no lower bound.
    """

    def __init__(
        self, rows: DataFrame, tick: str, value: str, copies: str = "1"
    ) -> None:
        values = rows.select(
            "rm_id", *to_aliased_columns(tick=tick, value=value, copies=copies)
        ).filter("value IS NOT NULL")
        value_counts = values.groupBy("rm_id", "tick", "value").agg(
            *to_aliased_columns(copies="sum(copies)")
        )
        self.table = materialize(value_counts.filter("copies != 0"))

        self._light, self._bands = self.table, None
        hot_keys = find_hot_keys(self.table, ["rm_id"], BAND_POINTS)
        if hot_keys.num_rows:
            self._heavy = F.broadcast(
                rows.sparkSession.createDataFrame(hot_keys.select(["rm_id"]))
            )
            self._light = self.table.join(self._heavy, "rm_id", "anti")
            n_bands = sum(hot_keys["count"].to_pylist()) // BAND_POINTS + 1
            bands = self.table.join(self._heavy, "rm_id", "semi").repartitionByRange(
                n_bands, "rm_id", "value"
            )
            self._bands = materialize(bands.withColumn("band", F.spark_partition_id()))

    def quantiles_around(
        self, anchors: DataFrame, quantiles: Mapping[str, tuple[Span, float]]
    ) -> DataFrame:
        """Return one row per anchor with linearly interpolated quantiles, or null where a span has no values."""
        anchors = anchors.select("rm_id", "anchor")
        spans = list(
            dict.fromkeys((span.first, span.last) for span, _ in quantiles.values())
        )
        quantile_specs = {
            name: (spans.index((span.first, span.last)), q)
            for name, (span, q) in quantiles.items()
        }
        if self._bands is None:
            return _compute_grouped_quantiles(
                anchors, self.table, ["rm_id"], spans, quantile_specs
            )

        partials = _compute_grouped_quantiles(
            _anchors_by_band(anchors, self._bands, spans),
            self._bands,
            ["rm_id", "band"],
            spans,
            quantile_specs,
        )
        banded_quantiles = partials.groupBy("rm_id", "anchor").agg(
            *to_aliased_columns({name: f"sum({name})" for name in quantile_specs})
        )
        unbanded_quantiles = _compute_grouped_quantiles(
            anchors.join(self._heavy, "rm_id", "anti"),
            self._light,
            ["rm_id"],
            spans,
            quantile_specs,
        )
        return unbanded_quantiles.unionByName(banded_quantiles)


def _cogroup(anchors: DataFrame, points: DataFrame, keys: list[str]):
    # Re-alias the columns to avoid ambiguous references: both sides may derive from the same table.
    return (
        anchors.toDF(*anchors.columns)
        .groupBy(keys)
        .cogroup(points.toDF(*points.columns).groupBy(keys))
    )


def _compute_grouped_quantiles(
    anchors: DataFrame,
    points: DataFrame,
    keys: list[str],
    spans: list[_SpanBounds],
    quantile_specs: Mapping[str, tuple[int, float]],
) -> DataFrame:
    schema = ", ".join(
        [
            "rm_id bigint",
            "anchor bigint",
            *(f"{name} double" for name in quantile_specs),
        ]
    )
    return _cogroup(anchors, points, keys).applyInArrow(
        lambda left, right: _compute_partial_quantiles(
            spans, quantile_specs, left, right
        ),
        schema,
    )


def _anchors_by_band(
    anchors: DataFrame, bands: DataFrame, spans: list[_SpanBounds]
) -> DataFrame:
    """For each anchor and band, count each span's values in lower bands and in all bands."""
    span_indices = range(len(spans))
    anchor_bands = anchors.join(bands.select("rm_id", "band").distinct(), "rm_id")
    schema = ", ".join(
        [
            "rm_id bigint",
            "anchor bigint",
            "band int",
            *(f"held_{i} bigint" for i in span_indices),
        ]
    )
    counts = _cogroup(anchor_bands, bands, ["rm_id", "band"]).applyInArrow(
        lambda left, right: _with_span_counts(spans, left, right), schema
    )
    anchor_window = "PARTITION BY rm_id, anchor"
    return with_columns(
        counts,
        {
            f"below_{i}": f"sum(held_{i}) OVER ({anchor_window} ORDER BY band) - held_{i}"
            for i in span_indices
        }
        | {f"total_{i}": f"sum(held_{i}) OVER ({anchor_window})" for i in span_indices},
    )


class _Timeline:
    """One task's points sorted by tick, with start and stop indices for each span and anchor."""

    def __init__(
        self, spans: list[_SpanBounds], anchors: pa.Table, points: pa.Table
    ) -> None:
        points = points.sort_by("tick")
        ticks = points["tick"].to_numpy()
        anchor_ticks = anchors["anchor"].to_numpy()
        self.values = points["value"].to_numpy()
        self.copies = points["copies"].to_numpy()
        unbounded = 1 << 60
        start_offsets = np.array(
            [[-unbounded if first is None else first] for first, _ in spans]
        )
        end_offsets = np.array(
            [[unbounded if last is None else last] for _, last in spans]
        )
        self.starts = np.searchsorted(ticks, anchor_ticks + start_offsets, "left")
        self.stops = np.searchsorted(ticks, anchor_ticks + end_offsets, "right")
        cumulative_counts = _prefix_sums(self.copies)
        self.held = cumulative_counts[self.stops] - cumulative_counts[self.starts]


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(amounts)])


def _with_span_counts(
    spans: list[_SpanBounds], anchors: pa.Table, points: pa.Table
) -> pa.Table:
    for span_index, counts in enumerate(_Timeline(spans, anchors, points).held):
        anchors = anchors.append_column(f"held_{span_index}", pa.array(counts))
    return anchors


def _compute_partial_quantiles(
    spans: list[_SpanBounds],
    quantile_specs: Mapping[str, tuple[int, float]],
    anchors: pa.Table,
    points: pa.Table,
) -> pa.Table:
    """Compute these points' contribution to each quantile, which is partial only when interpolating across two bands."""
    timeline = _Timeline(spans, anchors, points)
    span_indices = [i for i, _ in quantile_specs.values()]
    n_local = n_total = timeline.held[span_indices]
    n_below = 0
    if "band" in anchors.column_names:
        n_below, n_total = (
            np.array([anchors[f"{prefix}_{i}"].to_numpy() for i in span_indices])
            for prefix in ("below", "total")
        )

    position = np.array([[q] for _, q in quantile_specs.values()]) * (n_total - 1)
    fraction = position - np.floor(position)
    ranks = np.stack([np.floor(position), np.ceil(position)]).astype(np.int64) - n_below
    is_local = (ranks >= 0) & (ranks < n_local)
    starts, stops = (
        np.broadcast_to(bounds[span_indices], ranks.shape)[is_local]
        for bounds in (timeline.starts, timeline.stops)
    )
    lower, upper = neighbours = np.zeros(ranks.shape)
    neighbours[is_local] = select_ranks(
        timeline.values, timeline.copies, starts, stops, ranks[is_local]
    )

    partials = np.where(lower == upper, lower, lower + (upper - lower) * fraction)
    columns = {
        name: pa.array(partial, mask=count == 0)
        for name, partial, count in zip(quantile_specs, partials, n_total)
    }
    return pa.table({"rm_id": anchors["rm_id"], "anchor": anchors["anchor"], **columns})


def select_ranks(
    values: np.ndarray,
    copies: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """For each query, return the value at a zero-based rank in ``values[start:stop]``, weighted by ``copies``.

    This is range selection on a wavelet matrix (Information Systems 47, 2015). Each iteration
    determines one bit of every result's index into the distinct values, so the cost is
    O((values + queries) * bits), regardless of range length.
    """
    distinct_values, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(max(len(distinct_values) - 1, 0).bit_length())):
        is_zero = (codes >> bit) & 1 == 0
        zero_counts, zero_weights = _prefix_sums(is_zero), _prefix_sums(
            copies * is_zero
        )
        zeros_in_range = zero_weights[stops] - zero_weights[starts]
        result_bits = ranks >= zeros_in_range
        result_codes = 2 * result_codes + result_bits
        ranks = ranks - zeros_in_range * result_bits
        starts, stops = (
            np.where(
                result_bits,
                zero_counts[-1] + bounds - zero_counts[bounds],
                zero_counts[bounds],
            )
            for bounds in (starts, stops)
        )
        sort_indices = np.argsort(~is_zero, kind="stable")
        codes = codes[sort_indices]
        copies = copies[sort_indices]
    return distinct_values[result_codes]
