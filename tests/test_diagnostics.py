"""Test collinearity, SHAP values and covariate shift against reference implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from supplycast.analysis.collinearity import prune_features
from supplycast.analysis.shift import measure_covariate_shift, with_permuted_labels
from supplycast.boosting import Settings, TrainingSet, with_forecasts
from supplycast.boosting.shapley import compute_shap_values, build_explainer
from supplycast.boosting.trees import Tree, bin_features
from supplycast.operators import covariance
from supplycast.operators.auc import exact_auc


def reference_vif(values: np.ndarray, column: int) -> float | None:
    standardized = (values - values.mean(axis=0)) / values.std(axis=0)
    target = standardized[:, column]
    predictors = np.delete(standardized, column, axis=1)
    residual_variance = np.var(
        target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-9)[0]
    )
    return 1 / residual_variance if residual_variance >= 1e-4 else None


def reference_auc(scores, is_positive) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def test_moments_match_numpy_with_large_offset_and_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(covariance, "MERGE_FAN_IN", 2)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(5_000, 3)) @ rng.normal(size=(3, 3)) + [0, 1e9, -5]
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abc")))
    result = covariance.moments(df.repartition(7, df.a > 0, df.c > -5), "abc")
    assert (result.count, list(result.lows), list(result.highs)) == (
        5_000,
        list(values.min(0)),
        list(values.max(0)),
    )
    assert_allclose(result.products / 4_999, np.cov(values.T), rtol=1e-5)
    assert_allclose(result.correlations, np.corrcoef(values.T), atol=1e-6)


def test_prunes_features_in_order_and_vif_is_null_only_for_perfectly_collinear_features(
    spark,
):
    a, b, c, d = np.random.default_rng(1).normal(size=(4, 2_000))
    pdf = pd.DataFrame(
        {
            "flat": 1e-8 * a,
            "a": a,
            "near": -a - 0.25 * b,
            "farther": a + 0.5 * b,
            "c": c,
            "sum": a + c,
            "d": d + c,
        }
    )
    df = spark.createDataFrame(pdf)
    results = {result.feature: result for result in prune_features(df, list(pdf))}
    retained = ["a", "farther", "c", "sum", "d"]
    assert [
        name for name, result in results.items() if result.status == "kept"
    ] == retained
    assert (results["flat"].status, results["near"].partner) == ("constant", "a")
    assert results["near"].correlation == pytest.approx(pdf.a.corr(pdf.near))
    expected_vifs = [
        reference_vif(pdf[retained].to_numpy(), column) for column in range(5)
    ]
    assert [results[name].vif for name in retained] == pytest.approx(
        expected_vifs
    ) and expected_vifs.count(None) == 3
    assert [
        (result.status, result.vif)
        for result in prune_features(df, ["a", "farther"], 0.5)
    ][0] == ("kept", 1)
    assert {result.status for result in prune_features(df.limit(0), list(pdf))} == {
        "constant"
    }


def expected_tree_prediction(
    tree: Tree,
    subset: tuple[int, ...],
    row: np.ndarray,
    train_bins: np.ndarray,
    level: int = 0,
    leaf: int = 0,
):
    """Return a tree's expected prediction given a feature subset, weighting other splits by training row counts."""
    if level == len(tree.levels):
        return tree.values[leaf]
    feature, threshold, right_leaf = tree.levels[level][:, leaf]
    if right_leaf == leaf:
        return expected_tree_prediction(tree, subset, row, train_bins, level + 1, leaf)
    right_mask = train_bins[feature] > threshold
    right_weight = (
        float(row[feature] > threshold) if feature in subset else right_mask.mean()
    )
    left = expected_tree_prediction(
        tree, subset, row, train_bins[:, ~right_mask], level + 1, leaf
    )
    return left + right_weight * (
        expected_tree_prediction(
            tree, subset, row, train_bins[:, right_mask], level + 1, right_leaf
        )
        - left
    )


def test_shap_values_match_brute_force_over_feature_subsets(spark):
    rng = np.random.default_rng(2)
    feature_cols = ["a", "b", "c", "d", "unused"]
    pdf = pd.DataFrame(
        rng.uniform(0, 1, (600, 5)).astype(np.float32), columns=feature_cols
    )
    pdf = pdf.assign(unused=1.0, id=range(600))
    samples = spark.createDataFrame(
        pdf.assign(target=100 * pdf.a * pdf.b + 30 * (pdf.c > pdf.d))
    )
    settings = Settings(
        max_rounds=4,
        depth=6,
        max_leaves=24,
        min_leaf_rows=5,
        column_share=0.8,
        row_share=0.8,
    )
    [model] = TrainingSet(samples, feature_cols, "id").fit(settings)
    explainer = build_explainer(model)
    train_bins = bin_features(pdf[feature_cols].to_numpy(), model.edges)
    result = (
        with_forecasts(samples, raw=model)
        .withColumn("parts", compute_shap_values(samples, explainer))
        .toPandas()
    )
    assert_allclose(
        explainer.base_value + np.stack(result.parts).sum(axis=1), result.raw
    )
    assert explainer.n_splits["unused"] == 0 and not np.stack(result.parts)[:, -1].any()
    assert sum(explainer.n_splits.values()) == sum(
        len(tree.values) - 1 for tree in model.trees
    )

    subsets = [subset for size in range(6) for subset in combinations(range(5), size)]
    for row in result[:6].itertuples():
        preds = {
            subset: sum(
                expected_tree_prediction(t, subset, train_bins[:, row.id], train_bins)
                for t in model.trees
            )
            for subset in subsets
        }
        expected = [
            sum(
                (preds[tuple(sorted([*s, n]))] - preds[s]) / 5 / math.comb(4, len(s))
                for s in subsets
                if n not in s
            )
            for n in range(5)
        ]
        assert_allclose(row.parts, expected, atol=1e-9)


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark, many_partitions):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"kind": rng.random(3_000) < 0.3, "part": rng.choice(["x", "y"], 3_000)}
    )
    pdf["score"] = np.maximum(rng.normal(pdf.kind * 0.5), 0).round(1)
    df = spark.createDataFrame(pdf).union(
        spark.sql("SELECT true, 'one-sided', 1D UNION SELECT false, 'x', NULL")
    )
    expected = {
        name: pytest.approx(reference_auc(group.score, group.kind), abs=1e-15)
        for name, group in pdf.groupby("part")
    }
    assert dict(exact_auc(df, "score", "kind", ["part"]).collect()) == expected | {
        "one-sided": None
    }


def test_detects_injected_covariate_shift_but_not_with_permuted_labels(spark):
    rng = np.random.default_rng(4)
    feature_cols = ["same", "shifted", "flat"]
    is_task = np.arange(30_000) % 3 == 0
    pdf = pd.DataFrame(
        {
            "row_kind": np.where(is_task, "task", "train"),
            "row_id": range(30_000),
            "flat": 1.0,
        }
    )
    pdf = pdf.assign(
        rm_id=rng.integers(0, 50, 30_000),
        same=rng.normal(size=30_000),
        shifted=rng.normal(is_task),
    )
    df = spark.createDataFrame(pdf)
    result = measure_covariate_shift(df, feature_cols)
    rerun = measure_covariate_shift(df.repartition(7), feature_cols)

    assert result.importances["shifted"] > 0.9 and result.importances["flat"] == 0
    assert sum(result.importances.values()) == pytest.approx(1)
    assert result.feature_aucs == pytest.approx(
        {"same": 0.5, "shifted": 0.76, "flat": 0.5}, abs=0.01
    )
    assert (result.model_auc, result.control_auc) == pytest.approx(
        (0.76, 0.5), abs=0.03
    )
    assert (result.model_auc, result.control_auc) == (
        rerun.model_auc,
        rerun.control_auc,
    )
    holdout = result.held_out.toPandas()
    assert (
        holdout.rm_id.nunique() == 10
        and len(holdout) == pdf.rm_id.isin(holdout.rm_id).sum()
    )
    assert with_permuted_labels(df, 1).where("posing").count() == 10_000


def test_covariate_shift_skips_classifier_and_auc_with_only_training_rows(spark):
    df = spark.range(50).selectExpr(
        "'train' AS row_kind", "id AS row_id", "id % 5 AS rm_id", "id AS x"
    )
    result = measure_covariate_shift(df, ["x"])
    assert (result.feature_aucs, result.importances) == ({"x": None}, {"x": 0})
    assert result.model_auc is result.control_auc is None


def test_auc_treats_equal_rounded_scores_as_ties(spark):
    rows = [
        (0.1 + 0.2, True),
        (0.3, False),
        (0.3, False),
        (0.1, False),
        (None, True),
        (0.9, None),
    ]
    df = spark.createDataFrame(rows, "score double, kind boolean")
    assert exact_auc(df, "score", "kind").first().auc == 1
    assert exact_auc(df, "score", "kind", decimals=6).first().auc == pytest.approx(
        2 / 3
    )
