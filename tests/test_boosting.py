"""Tests for boosted quantile models on synthetic data with a known signal."""

from __future__ import annotations

import gc
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline

from supplycast.boosting import (
    QuantileModel,
    Settings,
    TrainingSet,
    passes,
    training,
    with_forecasts,
)
from supplycast.boosting.ml import PinballEvaluator, QuantileBoostingRegressor
from supplycast.boosting.settings import scale_rounds_to_learning_rate
from supplycast.boosting.trees import (
    Residuals,
    Tree,
    bin_features,
    build_residual_histograms,
    compute_residual_quantiles,
    build_split_histograms,
)
from supplycast.errors import InputError

FEATURES = ("rate", "days", "noise", "constant")
SMALL_SETTINGS = Settings(max_rounds=20, depth=3, column_share=1.0, learning_rate=0.3)
TINY_SETTINGS = Settings(max_rounds=3, depth=2, row_share=0.7)


@pytest.fixture(scope="module")
def samples(spark):
    rng, n = np.random.default_rng(0), 12_000
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "rate": rng.uniform(0, 100, n),
            "days": rng.integers(20, 40, n),
        }
    )
    pdf = pdf.assign(noise=rng.normal(size=n), constant=1.0, held_out=pdf.id >= 9_000)
    return spark.createDataFrame(
        pdf.assign(
            target=(pdf.rate > 30) * pdf.rate * pdf.days * rng.uniform(0.5, 1.5, n)
        )
    )


@pytest.fixture(scope="module")
def data(samples):
    return TrainingSet(samples, FEATURES, "id", validation="held_out")


@pytest.fixture(scope="module")
def models(data):
    return data.fit_named(
        {"low": SMALL_SETTINGS, "high": replace(SMALL_SETTINGS, quantile=0.8)}
    )


def forecasts(samples, model) -> list[float]:
    return [
        row.forecast
        for row in with_forecasts(samples, forecast=model)
        .select("id", "forecast")
        .orderBy("id")
        .collect()
    ]


def test_models_learn_target_quantile(samples, models):
    held_out = with_forecasts(samples, **models).where("held_out").toPandas()
    positive_rows = held_out[held_out.target > 0]
    for name, model in models.items():
        q = model.settings.quantile
        assert (positive_rows.target < positive_rows[name]).mean() == pytest.approx(
            q, abs=0.05
        )
        errors = held_out.target - (
            held_out.rate > 30
        ) * held_out.rate * held_out.days * (0.5 + q)
        assert (
            model.score.valid_loss
            < 1.1 * np.maximum(q * errors, (q - 1) * errors).mean()
        )


def test_logged_losses_match_forecast_losses(samples, models):
    model = models["low"]
    pdf = with_forecasts(samples, forecast=model).toPandas()
    assert model.start == pytest.approx(pdf.target[~pdf.held_out].quantile(0.2))
    for score, forecast in ((model.curve[0], model.start), (model.score, pdf.forecast)):
        errors = pdf.target - forecast
        losses = np.maximum(0.2 * errors, -0.8 * errors).groupby(pdf.held_out)
        underpredicted = (errors > 0).groupby(pdf.held_out)
        assert score == pytest.approx(
            (
                losses.mean()[False],
                underpredicted.mean()[False],
                losses.mean()[True],
                underpredicted.mean()[True],
            )
        )
    train_losses = [score.train_loss for score in model.curve]
    assert train_losses == sorted(train_losses, reverse=True)


def test_signal_features_have_highest_importance(models):
    importances = models["low"].importances()
    assert (list(importances), importances["constant"], sum(importances.values())) == (
        list(FEATURES),
        0,
        pytest.approx(1),
    )
    assert models["low"].important_features() == ["rate", "days"]


def test_model_depends_on_seed_but_not_partitioning_batching_or_joint_fitting(
    spark, samples, data, monkeypatch
):
    baseline = data.fit(TINY_SETTINGS)[0]
    reseeded = data.fit(replace(TINY_SETTINGS, seed=1))[0]
    monkeypatch.setattr(passes, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(passes, "MAX_COLLECTED_ARRAYS", 3)
    monkeypatch.setattr(training, "MIN_PARTITION_ROWS", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        repartitioned = TrainingSet(
            samples.repartition(7), FEATURES, "id", validation="held_out"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (
        data.n_partitions
        < repartitioned.n_partitions
        == spark.sparkContext.defaultParallelism
    )
    _, jointly_fitted = repartitioned.fit(
        replace(TINY_SETTINGS, depth=1), TINY_SETTINGS
    )
    assert (
        forecasts(samples, baseline)
        == forecasts(samples, jointly_fitted)
        != forecasts(samples, reseeded)
    )


def test_model_parallelism_does_not_change_models(samples, monkeypatch):
    data = TrainingSet(
        samples.where("id % 4 = 0"), FEATURES, "id", validation="held_out"
    )
    settings = [
        TINY_SETTINGS,
        replace(TINY_SETTINGS, depth=1),
        replace(TINY_SETTINGS, seed=1, trees_per_pass=2),
    ]
    baseline_models = data.fit(*settings)
    lane_counts = set()
    original_lanes = passes.lanes

    def spy_lanes(*args):
        lane_counts.add(len(groups := original_lanes(*args)))
        return groups

    monkeypatch.setattr(passes, "MIN_LANE_ARRAYS", 1)
    monkeypatch.setattr(passes, "lanes", spy_lanes)
    assert [model.record() for model in data.fit(*settings)] == [
        model.record() for model in baseline_models
    ]
    assert (data.n_partitions, max(lane_counts)) == (1, 3)


@pytest.mark.parametrize("depth, max_splits", [(0, 1), (6, 3), (9, 200)])
def test_leaf_assignment_matches_row_by_row_traversal(depth, max_splits):
    rng, tree = np.random.default_rng(depth), Tree()
    for _ in range(depth):
        n = len(tree.values)
        splits = np.array(
            [rng.random(n), rng.integers(5, size=n), rng.integers(256, size=n)]
        )
        tree.grow(splits, np.arange(5), max_splits)

    def find_leaf(row: np.ndarray) -> int:
        leaf = 0
        for feature, threshold, upper_leaf in tree.levels:
            leaf = upper_leaf[leaf] if row[feature[leaf]] > threshold[leaf] else leaf
        return leaf

    bins = rng.integers(256, size=(5, 500), dtype=np.uint8)
    assert tree.leaves(bins).tolist() == [find_leaf(row) for row in bins.T]


def test_bin_edges_are_exact_quantiles_of_training_rows(samples, data):
    train_pdf = samples.where("NOT held_out").toPandas()
    for name, edges in zip(FEATURES, data.edges):
        sorted_values = np.sort(train_pdf[name].to_numpy(np.float32))
        assert list(edges) == sorted(
            set(sorted_values[np.arange(1, data.bins) * len(train_pdf) // data.bins])
        )


def test_cache_eviction_and_frequent_checkpoints_do_not_change_forecasts(
    spark, samples, data, monkeypatch
):
    [baseline] = data.fit(TINY_SETTINGS)

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return passes.run_pass(*args)

    monkeypatch.setattr(training, "run_pass", clear_cache_and_run_pass)
    monkeypatch.setattr(training, "CHECKPOINT_PASSES", 1)
    assert forecasts(samples, data.fit(TINY_SETTINGS)[0]) == forecasts(
        samples, baseline
    )


def test_fit_retains_at_most_two_checkpoints_and_cleans_up(spark, data, monkeypatch):
    # Keep references to the DataFrames so Spark's ContextCleaner cannot be what deletes their checkpoint files.
    checkpointed_dfs = []
    checkpoint_counts = []
    original_checkpoint = training.checkpoint

    def count_checkpoints_on_disk() -> int:
        paths = (
            df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            for df in checkpointed_dfs
        )
        return sum(Path(urlparse(path).path).exists() for path in paths)

    def spy_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        checkpoint_counts.append(count_checkpoints_on_disk())
        return checkpointed_dfs[-1]

    monkeypatch.setattr(training, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(training, "CHECKPOINT_PASSES", 1)
    # Writes as many checkpoints as a 500-tree fit at the default interval.
    data.fit(Settings(max_rounds=33, depth=1, patience=33))
    assert (
        len(checkpointed_dfs),
        max(checkpoint_counts),
        count_checkpoints_on_disk(),
    ) == (32, 2, 0)


def test_resumed_fit_appends_to_existing_trees(samples, data):
    [initial] = data.resume(*data.constant_models(TINY_SETTINGS))
    extended = replace(initial, settings=replace(TINY_SETTINGS, max_rounds=6))
    resumed, reloaded = data.resume(
        extended, QuantileModel.from_record(extended.record())
    )
    assert (
        resumed.curve[:4] == initial.curve
        and resumed.curve == reloaded.curve
        and len(resumed.trees) == 6
    )
    assert (
        resumed.score.valid_loss < initial.score.valid_loss and len(initial.trees) == 3
    )


def test_batching_trees_reduces_passes_with_similar_loss(samples, data, monkeypatch):
    pass_calls = []
    settings = Settings(max_rounds=22, depth=2, learning_rate=0.08, column_share=1.0)
    [sequential] = data.fit(settings)
    monkeypatch.setattr(
        training,
        "run_pass",
        lambda *args: pass_calls.append(1) or passes.run_pass(*args),
    )
    [batched] = data.fit(replace(settings, trees_per_pass=4))
    assert (len(pass_calls), len(batched.trees), len(batched.curve)) == (9, 22, 23)
    assert batched.score.valid_loss < 1.1 * sequential.score.valid_loss
    errors = (
        with_forecasts(samples, raw=batched)
        .where("held_out")
        .toPandas()
        .eval("target - raw")
    )
    assert batched.score.valid_loss == pytest.approx(
        np.maximum(0.2 * errors, -0.8 * errors).mean()
    )


def test_scaling_rounds_to_learning_rate_preserves_loss_and_pass_count(
    data, monkeypatch
):
    pass_calls = []
    high_lr_settings = Settings(
        max_rounds=12, depth=2, learning_rate=0.05, column_share=1.0
    )
    low_lr_settings = scale_rounds_to_learning_rate(
        replace(high_lr_settings, learning_rate=0.005)
    )
    assert scale_rounds_to_learning_rate(high_lr_settings) == high_lr_settings and (
        low_lr_settings.max_rounds,
        low_lr_settings.patience,
    ) == (120, 10 * high_lr_settings.patience)
    monkeypatch.setattr(
        training,
        "run_pass",
        lambda *args: pass_calls.append(1) or passes.run_pass(*args),
    )
    high_lr_model, low_lr_model = data.fit(high_lr_settings, low_lr_settings)
    assert (len(pass_calls), len(high_lr_model.trees), len(low_lr_model.trees)) == (
        15,
        12,
        120,
    )
    assert low_lr_model.score.valid_loss == pytest.approx(
        high_lr_model.score.valid_loss, rel=0.02
    )


def test_validation_labels_do_not_leak_into_training(samples, data):
    perturbed_df = samples.withColumn(
        "target", samples.target + 1e6 * samples.held_out.cast("int")
    )
    [model], [perturbed_model] = data.fit(TINY_SETTINGS), TrainingSet(
        perturbed_df, FEATURES, "id", validation="held_out"
    ).fit(TINY_SETTINGS)
    assert [score.train_loss for score in model.curve] == [
        score.train_loss for score in perturbed_model.curve
    ]


def test_early_stopping_respects_patience(samples):
    settings = Settings(
        max_rounds=100, patience=3, min_leaf_rows=1, learning_rate=1, quantile=0.5
    )
    [model] = TrainingSet(samples, ["noise"], "id", validation="held_out").fit(settings)
    losses = [score.valid_loss for score in model.curve]
    assert (model.best_round, len(losses) - 1) == (
        np.argmin(losses),
        np.argmin(losses) + 3,
    )


def test_trees_respect_size_limits(samples):
    settings = Settings(
        max_rounds=1, depth=8, max_leaves=6, min_leaf_rows=900, column_share=1.0
    )
    [model] = TrainingSet(samples, FEATURES, "id").fit(settings)
    leaf_sizes = pd.Series(forecasts(samples, model)).value_counts()
    assert 2 < len(leaf_sizes) <= 6 and leaf_sizes.min() >= 900


def test_saved_model_matches_features_by_name(spark, samples, models, tmp_path):
    models["low"].save(spark, tmp_path / "model.json")
    loaded = QuantileModel.load(spark, tmp_path / "model.json")
    assert loaded.summary() == models["low"].summary()
    assert forecasts(samples.select(samples.columns[::-1]), loaded) == forecasts(
        samples, models["low"]
    )
    with pytest.raises(InputError, match="missing: days, rate"):
        loaded.forecast(samples.drop("rate", "days"))


def test_null_and_nan_features_are_treated_as_zero(spark, models):
    rows = [
        (row_id, 80.0, days, 0.0, 1.0)
        for row_id, days in enumerate([0.0, None, float("nan")])
    ]
    df = spark.createDataFrame(
        rows, f"id int, {', '.join(f'{name} double' for name in FEATURES)}"
    )
    assert len(set(forecasts(df, models["low"]))) == 1


def test_single_sample_predicts_constant_and_no_samples_predict_zero_with_warning(
    spark, caplog
):
    df = spark.createDataFrame(
        [(1, 2.0, 5.0), (2, 3.0, None)], "id int, x double, target double"
    )
    [model] = TrainingSet(df, ["x"], "id").fit(TINY_SETTINGS)
    assert (forecasts(df, model), model.importances()) == ([5, 5], {"x": 0})
    [empty_model] = TrainingSet(df.where("id = 2"), ["x"], "id").fit(TINY_SETTINGS)
    assert forecasts(df, empty_model) == [0, 0] and "no labelled samples" in caplog.text


def test_leaf_values_approximate_quantile_without_overshooting():
    residuals = np.random.default_rng(0).normal([[-3], [0.01], [40]], 1, (3, 1_000))
    actual = compute_residual_quantiles(
        build_residual_histograms(np.repeat([0, 1, 2], 1_000), 3, residuals.ravel()),
        0.2,
    )
    ratios = actual / np.quantile(residuals, 0.2, axis=1, method="inverted_cdf")
    assert ((ratios > 0.96) & (ratios <= 1)).all()


@pytest.mark.parametrize(
    "changes", [{"quantile": 1}, {"learning_rate": 0}, {"row_share": 1.5}, {"depth": 0}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        Settings(**changes)


def test_estimator_supports_pipelines_and_multiple_param_maps(samples):
    estimator = QuantileBoostingRegressor(
        inputCols=FEATURES, keyCol="id", labelCol="target", settings=TINY_SETTINGS
    )
    evaluator = PinballEvaluator(labelCol="target")
    loss = evaluator.evaluate(
        Pipeline(stages=[estimator]).fit(samples).transform(samples)
    )
    baseline, extended = estimator.fit(
        samples, [{}, {estimator.settings: replace(TINY_SETTINGS, max_rounds=8)}]
    )
    assert evaluator.evaluate(baseline.transform(samples)) == pytest.approx(loss)
    assert evaluator.evaluate(extended.transform(samples)) < loss


@pytest.mark.parametrize("n_leaves, sampled", [(1, False), (7, True), (300, False)])
def test_joint_histograms_match_per_feature_histograms(n_leaves, sampled):
    rng = np.random.default_rng(n_leaves)
    bins_per_feature = [1, 2, 3, 32, 32, 17, 256]
    n = 40_000
    bins = np.array(
        [rng.integers(n_bins, size=n) for n_bins in bins_per_feature], np.uint8
    )
    leaves = rng.integers(n_leaves, size=n)
    errors = rng.normal(size=n).round(1)
    rows = np.flatnonzero(rng.random(n) < 0.7) if sampled else np.arange(n)
    curvature = np.ceil(1024 * 0.05 / (np.abs(errors) + 0.05))
    expected = np.zeros((4, len(bins_per_feature), n_leaves, 256), int)
    for histograms, weights in zip(
        expected, (errors < 0, errors == 0, errors > 0, curvature)
    ):
        for histogram, feature_bins in zip(histograms, bins):
            np.add.at(
                histogram, (leaves[rows], feature_bins[rows]), weights[rows].astype(int)
            )
    actual = build_split_histograms(
        bins,
        bins_per_feature,
        256,
        leaves,
        n_leaves,
        Residuals(errors),
        rows if sampled else None,
    )
    assert np.array_equal(actual, expected)


def test_blocks_span_arrow_batches_and_preserve_all_rows(spark):
    columns = (
        "array(float(id), float(-id)) AS features",
        "double(id) AS labels",
        "id AS lots",
    )
    packed_df = passes.pack(
        spark.range(70_000, numPartitions=1).selectExpr(
            *columns, "id % 3 = 0 AS validates"
        )
    )
    blocks = list(passes._blocks(packed_df.toArrow().to_batches()))
    assert [len(block["labels"]) for block in blocks] == [65_536, 4_464]
    assert sorted(np.concatenate([block["lots"] for block in blocks])) == list(
        range(70_000)
    )
    for block in blocks:
        assert np.array_equal(block["features"], [block["lots"], -block["labels"]])
        assert np.array_equal(block["validates"], block["lots"] % 3 == 0)
        assert np.array_equal(block["validates"], np.sort(block["validates"]))


@pytest.fixture
def collected(samples, monkeypatch):
    """Record the Arrow tables collected to the driver."""
    tables = []
    original_to_arrow = type(samples).toArrow
    monkeypatch.setattr(
        type(samples),
        "toArrow",
        lambda df: tables.append(original_to_arrow(df)) or tables[-1],
    )
    return tables


def test_driver_collects_bounded_number_of_arrays_from_many_partitions(
    samples, collected, monkeypatch
):
    monkeypatch.setattr(training, "_partition_count", lambda *sizes: 12)
    data = TrainingSet(samples, FEATURES, "id")
    collected.clear()
    data.fit(Settings(max_rounds=6, depth=5))
    # Each partition may also contribute its loss totals.
    assert (
        max(len(table) for table in collected)
        <= passes.MAX_COLLECTED_ARRAYS + data.n_partitions
    )


def test_large_histograms_stay_on_executors_with_few_partitions(
    samples, collected, monkeypatch
):
    settings = Settings(max_rounds=6, depth=5, column_share=1.0)
    fitted = []
    for n_partitions in (1, 4):
        monkeypatch.setattr(
            training, "_partition_count", lambda *sizes, count=n_partitions: count
        )
        fitted += TrainingSet(samples, FEATURES, "id").fit(settings)
    # At most 32,768 four-byte counts, plus array headers.
    assert max(table.nbytes for table in collected) < 135_000
    assert fitted[0].record() == fitted[1].record()


def test_distributing_models_over_small_partitions_does_not_change_models(
    samples, monkeypatch
):
    monkeypatch.setattr(training, "_partition_count", lambda *sizes: 4)
    data = TrainingSet(samples, FEATURES, "id", validation="held_out")
    settings = [replace(TINY_SETTINGS, seed=seed) for seed in range(4)]
    baseline_models = data.fit(*settings)
    task_counts = set()
    original_sum_over = passes._sum_over

    def spy_sum_over(blocks, n_partitions, *args):
        task_counts.add(n_partitions)
        return original_sum_over(blocks, n_partitions, *args)

    monkeypatch.setattr(passes, "MIN_LANE_ARRAYS", 1)
    monkeypatch.setattr(passes, "_sum_over", spy_sum_over)
    assert [model.record() for model in data.fit(*settings)] == [
        model.record() for model in baseline_models
    ]
    assert min(task_counts) < data.n_partitions


@pytest.mark.parametrize(
    "n_rows, n_tasks, n_lanes", [(300_000, 2, 6), (3_000_000, 12, 1)]
)
def test_task_layout_parallelizes_wide_models_but_limits_rows_per_task(
    n_rows, n_tasks, n_lanes
):
    requests = [passes.HistogramRequest(Tree(), np.arange(80))] * 7
    work_items = [
        passes.ModelWorkItem(model, 0.2, 1, 0.0, [], [], requests)
        for model in range(12)
    ]
    task_count, groups = passes._plan_task_layout(work_items, 12, n_rows, cores=12)
    assert (task_count, len(groups)) == (n_tasks, n_lanes)
    assert sorted(model.model for group in groups for model in group) == list(range(12))


def test_coalesced_blocks_preserve_all_rows_with_training_rows_first(monkeypatch):
    def make_block(rows: np.ndarray) -> passes.Block:
        return {
            "features": np.array([rows, -rows]),
            "labels": rows,
            "validates": rows % 4 == 3,
            "forecasts": rows[:0],
        }

    monkeypatch.setattr(passes, "JOINED_ROWS", 8)
    first, second = passes._coalesce_blocks(
        map(make_block, np.arange(12).reshape(3, 4))
    )
    assert (first["labels"].tolist(), second["labels"].tolist()) == (
        [0, 1, 2, 4, 5, 6, 3, 7],
        [8, 9, 10, 11],
    )
    assert all(
        np.array_equal(first[name], expected)
        for name, expected in make_block(first["labels"]).items()
    )


def test_trees_reuse_cached_masks_for_common_splits():
    bins = np.random.default_rng(0).integers(8, size=(2, 99), dtype=np.uint8)
    trees = [Tree(), Tree()]
    mask_cache = {}
    for tree, second_threshold in zip(trees, (2, 5)):
        tree.grow(np.array([[1.0], [0], [3]]), np.arange(2), 1)
        tree.grow(
            np.array([[1.0, 1.0], [1, 1], [second_threshold, 2]]), np.arange(2), 2
        )
        assert np.array_equal(tree.leaves(bins, mask_cache), tree.leaves(bins))
    assert sorted(mask_cache) == [(0, 3), (1, 2), (1, 5)]


def test_computes_bin_edges_for_many_features_without_collecting_histograms(
    samples, collected
):
    wide_df = samples.withColumns({f"x{n}": samples.noise * (n + 1) for n in range(20)})
    data = TrainingSet(wide_df, [f"x{n}" for n in range(20)], "id")
    assert data.n_partitions > 1 and max(table.nbytes for table in collected) < 10_000
    sorted_values = np.sort(wide_df.select("x19").toPandas().x19.to_numpy(np.float32))
    assert list(data.edges[-1]) == list(
        sorted_values[np.arange(1, data.bins) * len(sorted_values) // data.bins]
    )


@pytest.mark.parametrize("share", [0, 0.3, 0.8, 1])
def test_boolean_mask_and_row_indices_produce_same_histograms(share):
    rng = np.random.default_rng(0)
    bins_per_feature = [2, 32, 17]
    n = 40_000
    bins = np.array(
        [rng.integers(n_bins, size=n) for n_bins in bins_per_feature], np.uint8
    )
    leaves = rng.integers(5, size=n)
    residuals = Residuals(rng.normal(size=n).round(1))
    mask = rng.random(n) < share
    actual = build_split_histograms(
        bins, bins_per_feature, 32, leaves, 5, residuals, mask
    )
    assert np.array_equal(
        actual,
        build_split_histograms(
            bins, bins_per_feature, 32, leaves, 5, residuals, np.flatnonzero(mask)
        ),
    )
    assert actual[:3, 0].sum() == mask.sum()


def test_pass_serializes_trees_once_in_compact_form(data, models, monkeypatch):
    closure_sizes = []
    original_sum_over = passes._sum_over
    trees = models["low"].trees

    def spy_sum_over(blocks, n_partitions, *steps):
        closure_sizes.append([len(cloudpickle.dumps(step)) for step in steps[:2]])
        return original_sum_over(blocks, n_partitions, *steps)

    monkeypatch.setattr(passes, "_sum_over", spy_sum_over)
    for fitted_trees in ([], trees):
        work_item = passes.ModelWorkItem(
            0,
            0.2,
            1,
            models["low"].start,
            fitted_trees,
            [],
            [passes.HistogramRequest(Tree())],
        )
        [[losses, _]] = passes.run_pass(
            data._blocks,
            data.n_partitions,
            data.n_rows,
            [work_item],
            data.scale,
            4,
            data.bins,
        )
    assert losses[0, 1, 0] / losses[0, 0, 0] == pytest.approx(
        models["low"].score.train_loss
    )
    count_overhead, finalize_overhead = np.subtract(closure_sizes[1], closure_sizes[0])
    assert (
        count_overhead < len(cloudpickle.dumps(trees)) / 3
        and abs(finalize_overhead) < 100
    )


def test_worker_gc_freezes_libraries_but_not_later_objects():
    try:
        passes._freeze_worker_gc()
        new_object = [[]]
        passes._freeze_worker_gc()
        tracked = gc.get_objects()
        assert len(tracked) < 1_000 and any(obj is new_object for obj in tracked)
    finally:
        gc.unfreeze()


@pytest.mark.parametrize("n_edges", [0, 1, 31, 255])
def test_bins_features_without_binary_search(n_edges, monkeypatch):
    values = (
        np.random.default_rng(0)
        .integers(-600, 600, size=(20_000, 2))
        .astype(np.float32)
        / 2
    )
    values[:3] = [[np.inf], [-np.inf], [np.nan]]
    edges = [
        np.arange(n_edges, dtype=np.float32) - 100,
        np.array([0, np.inf], np.float32),
    ]
    expected = [
        np.searchsorted(column_edges, column)
        for column_edges, column in zip(edges, values.T)
    ]
    monkeypatch.delattr(np, "searchsorted")
    assert np.array_equal(bin_features(values, edges), expected) and bin_features(
        values[:0], edges
    ).shape == (2, 0)
