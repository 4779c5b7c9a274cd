"""Tests that wide rows are not shuffled unnecessarily or exploded before a shuffle."""

from __future__ import annotations

from supplycast.boosting.shapley import mean_absolute_attributions
from supplycast.matrices.distribution import LOW_QUANTILE_FEATURES, build_event_matrix
from supplycast.sources.tables import Inputs


def get_optimized_plan_nodes(df) -> list[str]:
    return [
        line.lstrip(" :+-")
        for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    ]


def test_event_matrix_includes_labels_without_row_id_join(spark, awkward_dir):
    matrix = build_event_matrix(
        Inputs(spark, awkward_dir), LOW_QUANTILE_FEATURES, n_samples=50
    )
    assert not [
        node
        for node in get_optimized_plan_nodes(matrix)
        if node.startswith("Join") and "row_id" in node
    ]
    row_kinds = matrix.selectExpr("row_kind", "target IS NOT NULL").distinct().collect()
    assert (matrix.columns[-1], sorted(map(tuple, row_kinds))) == (
        "target",
        [("task", False), ("train", True)],
    )


def test_attributions_are_averaged_before_explode(spark):
    df = spark.createDataFrame(
        [(1, [1.0, -4.0]), (1, [-3.0, 0.0]), (None, [5.0, 6.0])],
        "m int, parts array<double>",
    )
    means = mean_absolute_attributions(df, "parts", ["a", "b"], "m")
    assert set(means.collect()) == {
        (1, "a", 2.0),
        (1, "b", 2.0),
        (None, "a", 5.0),
        (None, "b", 6.0),
    }
    node_types = [node.split()[0] for node in get_optimized_plan_nodes(means)]
    assert node_types.index("Generate") < node_types.index("Aggregate")
    assert mean_absolute_attributions(df, "parts", ["a", "b"]).collect() == [
        ("a", 3.0),
        ("b", 10 / 3),
    ]
    assert mean_absolute_attributions(df.limit(0), "parts", ["a", "b"]).count() == 0
