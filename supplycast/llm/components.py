"""Distributed connected components.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every component into a star
around its smallest node, in a number of iterations that is logarithmic in practice. Between iterations,
each task contracts the edges in its own partition, which eliminates most of those iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.operators.partitioning import look_up
from supplycast.sources.storage import materialize

EDGES_PER_CONTRACTION = 1 << 20


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's label (its smallest connected node) after adding edges from ``left`` to ``right``."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[merge_labels(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.record_batch({"high": nodes[roots < nodes], "low": roots[roots < nodes]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= EDGES_PER_CONTRACTION:
                yield _build_star_edges(pending)
                pending = []
        if pending:
            yield _build_star_edges(pending)

    # Sort so that a retried task contracts the same groups of edges.
    sorted_edges = edges.distinct().sortWithinPartitions(edges.columns[::-1])
    return materialize(
        sorted_edges.mapInArrow(contract_partition, "high long, low long").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return not nodes.filter("unsettled").count()


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return look_up(
        edges,
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least"),
        [node_col],
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component_id``, the smallest node in its component. That node itself is omitted.

    The two columns of ``edges`` are integer endpoints, in either order. Duplicates, self-loops and nulls are ignored.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b)) AS x", "bigint(least(a, b)) AS y")
    )
    current = _contract_edges(oriented_edges)
    while not _is_star_forest(current):
        large_star = materialize(
            _with_min_neighbour(current, "low").selectExpr(
                "high", "coalesce(least, low) AS low"
            )
        )
        small_star = _with_min_neighbour(large_star, "high").selectExpr(
            "if(low = least, high, low) AS node", "least"
        )
        current = _contract_edges(small_star)
    return current.toDF("node", "component_id")
