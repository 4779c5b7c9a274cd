"""Adversarial validation: detect covariate shift by classifying rows as forecast tasks or training samples."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycast.boosting.model import build_feature_vector
from supplycast.defaults import SEED
from supplycast.functions.columns import array_of, to_aliased_columns, with_columns
from supplycast.functions.hashing import random_key
from supplycast.matrices.questions import IS_TASK
from supplycast.operators.auc import exact_auc
from supplycast.operators.concurrency import run_concurrently
from supplycast.operators.partitioning import look_up
from supplycast.operators.ranking import with_position
from supplycast.operators.splits import IS_TRAIN, IS_VALIDATION, split_at_random, up_to
from supplycast.sources.storage import checkpoint, materialize, release

# Feature values equal to this many decimal places count as ties; smaller differences come from summation order.
VALUE_DECIMALS = 6

RANDOM_FOREST_PARAMS = {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 20}

# The forest samples rows per partition, so reproducibility requires a cluster-independent partition count.
_MIN_PARTITIONS, _ROWS_PER_PARTITION = 8, 500_000

_ROW_KEY_COLUMNS = ["row_kind", "row_id"]


@dataclass(frozen=True)
class CovariateShiftResult:
    """Shift metrics between tasks and samples. ``held_out`` has each held-out row's kind and task ``score``."""

    feature_aucs: dict[str, float | None]
    importances: dict[str, float]
    model_auc: float | None
    control_auc: float | None
    held_out: DataFrame


def feature_aucs(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Compute each feature's univariate AUC for tasks vs. samples: 0.5 is no separation, 0 or 1 is perfect."""
    array_expr = array_of(f"CAST(`{name}` AS DOUBLE)" for name in features)
    values_df = df.select(*to_aliased_columns(is_task=IS_TASK, numbers=array_expr))
    values_df = values_df.selectExpr(
        "is_task", "posexplode(numbers) AS (feature, value)"
    )
    aucs = dict(
        exact_auc(values_df, "value", "is_task", ["feature"], VALUE_DECIMALS).collect()
    )
    return {name: aucs.get(index) for index, name in enumerate(features)}


def with_permuted_labels(df: DataFrame, seed: int) -> DataFrame:
    """Add the permuted label ``posing``, which is true for as many randomly chosen rows as there are tasks."""
    keyed_df = with_columns(df, lot=random_key(seed, "shuffle", *_ROW_KEY_COLUMNS))
    sort_cols = ["lot", *_ROW_KEY_COLUMNS]
    boundary_df = with_position(keyed_df.select(sort_cols), sort_cols).filter(
        f"position = {df.filter(IS_TASK).count() - 1}"
    )
    return keyed_df.withColumn(
        "posing", up_to(boundary_df.select(sort_cols).first())
    ).drop("lot")


def _fit_and_score_classifier(
    df: DataFrame, features: Sequence[str], label_expr: str, seed: int
) -> tuple[DataFrame, list[float]]:
    """Return scored held-out rows and feature importances. Training is skipped unless both classes are present."""
    vectors_df = df.withColumn(
        "features", array_to_vector(F.expr(build_feature_vector(df, features)))
    )
    train_df = with_columns(
        vectors_df.filter(IS_TRAIN), label=f"double({label_expr})"
    ).select(*_ROW_KEY_COLUMNS, "features", "label")
    n_rows, n_positive = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    held_out_df = vectors_df.filter(IS_VALIDATION).withColumn("score", F.lit(0.5))
    importances = [0.0] * len(features)
    if 0 < n_positive < n_rows:
        n_partitions = max(math.ceil(n_rows / _ROWS_PER_PARTITION), _MIN_PARTITIONS)
        sorted_df = checkpoint(
            train_df.repartition(n_partitions, *_ROW_KEY_COLUMNS).sortWithinPartitions(
                _ROW_KEY_COLUMNS
            )
        )
        forest = RandomForestClassifier(**RANDOM_FOREST_PARAMS, seed=seed).fit(
            sorted_df
        )
        release(sorted_df)
        held_out_df = forest.transform(held_out_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
        importances = forest.featureImportances.toArray().tolist()
    return (
        materialize(held_out_df.select(*_ROW_KEY_COLUMNS, "rm_id", "posing", "score")),
        importances,
    )


def measure_covariate_shift(
    df: DataFrame, features: Sequence[str], seed: int = SEED
) -> CovariateShiftResult:
    """Fit a random forest on 80% of the materials and evaluate it on all rows of the remaining 20%.

    Rows of the same material are correlated, so a row-level split would reward the classifier for
    memorizing materials. The control repeats the procedure with permuted labels and should detect no shift.
    ``df`` is scanned several times, so it should be materialized.
    """
    spark = df.sparkSession
    splits_df, permuted_df, aucs = run_concurrently(
        spark,
        lambda: split_at_random(
            materialize(df.select("rm_id").distinct()), "rm_id", seed=seed
        ),
        lambda: with_permuted_labels(
            df.select(*_ROW_KEY_COLUMNS, "rm_id", *features), seed
        ),
        lambda: feature_aucs(df, features),
    )
    labeled_df = look_up(permuted_df, splits_df, ["rm_id"])

    def fit_and_evaluate(
        label_expr: str,
    ) -> tuple[DataFrame, list[float], float | None]:
        held_out_df, importances = _fit_and_score_classifier(
            labeled_df, features, label_expr, seed
        )
        return (
            held_out_df,
            importances,
            exact_auc(held_out_df, "score", label_expr).first().auc,
        )

    (held_out_df, importances, model_auc), (_, _, control_auc) = run_concurrently(
        spark, lambda: fit_and_evaluate(IS_TASK), lambda: fit_and_evaluate("posing")
    )
    return CovariateShiftResult(
        aucs,
        dict(zip(features, importances)),
        model_auc,
        control_auc,
        held_out_df.drop("posing"),
    )
