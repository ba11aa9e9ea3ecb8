"""Test the tree learner against recursive reference trees on a synthetic panel with group skew and missing values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.functions import histograms
from haulcast.operators import trees
from haulcast.operators.features import Feature
from haulcast.operators.models import END, fit_models, compute_medians
from haulcast.operators.predictors import Panel
from haulcast.operators.training import TrainingWindow, Trial, compact_training
from haulcast.session import create_lookup_table
from haulcast.settings import RESPONSES, UNLIMITED_DEPTH, Candidate, Settings

MONTHS = [date(2024 + offset // 12, offset % 12 + 1, 1) for offset in range(13)]
WINDOWS = [TrainingWindow("mttr", MONTHS[4]), TrainingWindow("mttr", END)]
CANDIDATES = [
    Candidate("random_forest", n_trees=4, max_depth=2),
    Candidate("random_forest", n_trees=3, max_depth=UNLIMITED_DEPTH),
    Candidate("boosted_trees", n_trees=4, max_depth=3),
    Candidate("boosted_trees", n_trees=7, max_depth=UNLIMITED_DEPTH),
]
TRIALS = [Trial(window, candidate) for window in WINDOWS for candidate in CANDIDATES]


def make_training_data(spark, x, labels):
    """Build training data where row i of `x` belongs to group i // 13 and month i % 13.

    Group 0 has twenty assets; every other group has one.
    """
    keys = [(f"G{i // 13}", MONTHS[i % 13]) for i in range(len(x))]
    rows = [
        (
            f"{group}X{asset}",
            month,
            group,
            None,
            None,
            None,
            float(labels[i - 1] + asset / 64),
            None,
        )
        for i, (group, month) in enumerate(keys)
        for asset in range(20 if group == "G0" else 1)
    ]
    vectors = [
        (*key, [None if np.isnan(value) else value for value in row])
        for key, row in zip(keys, x)
    ]
    response_schema = ", ".join(f"{name} double" for name in RESPONSES)
    panel = Panel(
        create_lookup_table(
            spark,
            rows,
            f"asset_id string, month date, group_id string, {response_schema}",
        ),
        create_lookup_table(
            spark, vectors, "group_id string, month date, values array<double>"
        ),
        [
            Feature(f"x{position}", "source", f"x{position}", "mean")
            for position in range(x.shape[1])
        ],
        MONTHS[0],
    )
    return compact_training(panel, Settings(), ["mttr"])


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, (30 * 13, 7)).astype(float)
    x[:, 4], x[:, 5] = 1.0, x[:, 0]
    labels = np.round(
        np.sin(x[:, 0] / 5) * 9 + x[:, 1] * x[:, 2] / 100 + rng.normal(size=len(x)), 5
    )
    x[rng.random(len(x)) < 0.2, 3] = np.nan
    return make_training_data(spark, x, labels)


@pytest.fixture(scope="module")
def fitted(data):
    return fit_models(data, TRIALS)


def reference_tree_predictions(x, y, weights, depth):
    """Return each row's fitted value from a regression tree built by exhaustive split search."""
    mean = np.average(y, weights=weights)
    best = (1e-9, None)
    for column in x.T if depth else []:
        for left in (column <= value for value in np.unique(column)[:-1]):
            gains = [
                (weights[mask] @ (y[mask] - mean)) ** 2 / weights[mask].sum()
                for mask in (left, ~left)
            ]
            best = max(best, (sum(gains), left), key=lambda split: split[0])
    predictions = np.full(len(y), mean)
    for mask in (best[1], ~best[1]) if best[1] is not None else ():
        predictions[mask] = reference_tree_predictions(
            x[mask], y[mask], weights[mask], depth - 1
        )
    return predictions


def collect_window_rows(data, model):
    rows = data.examples.join(
        trees.draw_samples(data.labelled, 4, 42), ["response", "group_id", "month"]
    )
    rows = rows.where(F.col("label_month") < model.trial.window.cutoff).toPandas()
    x = np.array(rows["values"].tolist(), float)
    return rows, np.where(np.isnan(x), model.medians, x)


@pytest.mark.parametrize(
    "trial", [trial for trial in TRIALS if trial.candidate.model == "boosted_trees"]
)
def test_boosting_starts_from_mean_and_applies_learning_rate(data, fitted, trial):
    rows, x = collect_window_rows(data, fitted[trial])
    labels = rows.label.to_numpy()
    weights = rows.weight.to_numpy(float)
    expected = np.full(len(x), np.average(labels, weights=weights))
    for _ in range(trial.candidate.n_trees):
        expected += 0.3 * reference_tree_predictions(
            x, labels - expected, weights, trial.candidate.max_depth
        )
    ensemble = fitted[trial].learner
    assert ensemble.predict(x) == pytest.approx(expected, abs=1e-4)
    sse_reduction = (
        weights @ (labels - np.average(labels, weights=weights)) ** 2
        - weights @ (labels - expected) ** 2
    )
    assert ensemble.gain.sum() == pytest.approx(sse_reduction, rel=1e-6)
    assert ensemble.importances(7)[4] == 0 and ensemble.is_whole(7)
    # Later rounds would repeat the splits of a fully grown tree, so a single tree represents them all.
    assert ensemble.tree.max() == (
        1 if trial.candidate.max_depth == UNLIMITED_DEPTH else 4
    )


@pytest.mark.parametrize("trial", TRIALS[4:6])
def test_each_forest_tree_matches_reference_on_its_bootstrap_sample(
    data, fitted, trial
):
    (rows, x), forest = collect_window_rows(data, fitted[trial]), fitted[trial].learner
    n_trees = trial.candidate.n_trees
    n_rows = rows.weight.sum()
    for i in range(n_trees):
        weights, labels = np.array(
            [[samples[i]["weight"], samples[i]["label"]] for samples in rows.samples]
        ).T
        in_bag = weights > 0
        single_tree = forest._replace(
            value=forest.value * n_trees * (forest.tree == i + 1)
        )
        expected = reference_tree_predictions(
            x[in_bag], labels[in_bag], weights[in_bag], trial.candidate.max_depth
        )
        assert single_tree.predict(x[in_bag]) == pytest.approx(expected, abs=1e-4)
        assert (
            abs(weights.sum() - n_rows) < 4 * n_rows**0.5 and 0.5 < in_bag.mean() < 0.8
        )


def test_trees_are_independent_of_slice_and_block_sizes(data, fitted, monkeypatch):
    limits = {
        "SLICE_EXAMPLES": 70,
        "SKETCHES_PER_KEY": 3,
        "NODES_PER_KEY": 5,
        "MAX_PENDING_LEVELS": 4,
    }
    for name, value in limits.items():
        monkeypatch.setattr(trees, name, value)
    for trial, model in fit_models(data, TRIALS[2:]).items():
        for actual, expected in zip(model.learner, fitted[trial].learner):
            assert np.array_equal(actual, expected)

    monkeypatch.setattr(trees, "PREDICTORS_PER_KEY", 2)
    [model] = fit_models(data, [TRIALS[6]]).values()
    _, x = collect_window_rows(data, model)
    assert model.learner.predict(x) == pytest.approx(
        fitted[TRIALS[6]].learner.predict(x), abs=1e-9
    )


def test_trials_share_split_search_passes(data, monkeypatch):
    passes, search_level = [], trees._search_level
    monkeypatch.setattr(
        trees, "_search_level", lambda *args: passes.append(1) or search_level(*args)
    )
    shallow = [CANDIDATES[0], Candidate("boosted_trees", n_trees=2, max_depth=2)]
    fit_models(
        data,
        [
            Trial(TrainingWindow("mttr", month), candidate)
            for month in MONTHS[3:]
            for candidate in shallow
        ],
    )
    assert len(passes) == 4


def test_growth_stops_when_no_split_has_positive_gain(spark):
    data = make_training_data(spark, np.ones((5 * 13, 2)), np.arange(5 * 13.0))
    [model] = fit_models(
        data,
        [Trial(WINDOWS[1], Candidate("boosted_trees", n_trees=10**6, max_depth=5))],
    ).values()
    assert (model.learner.predictor == -1).all() and not model.learner.importances(
        2
    ).any()
    assert model.learner.predict(np.ones((1, 2))) == pytest.approx(
        data.labelled.agg(F.avg("label")).first()[0]
    )


def test_exceeding_driver_node_limit_raises_memory_error(data, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(MemoryError, match="max_depth"):
        fit_models(data, TRIALS)


def test_merged_sketches_produce_equal_weight_bins():
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.lognormal(0, 4, 40_000), rng.random(40_000) < 1e-4, np.ones(40_000)]
    )
    x, weights = (
        histograms.to_single_precision(x[np.argsort(x[:, 0])]),
        np.arange(40_000) // 4000 + 1,
    )
    sketches = [
        histograms.build_sketch(x[chunk], weights[chunk])
        for chunk in np.array_split(np.arange(40_000), 16)
    ]
    merged = histograms.merge_sketches(
        [histograms.merge_sketches(sketches[i::4]) for i in range(4)]
    )
    bins = histograms.assign_bins(x, histograms.bin_edges(merged))
    weight_fractions = np.bincount(bins[:, 0], weights)[1:] / weights.sum()
    assert weight_fractions == pytest.approx(1 / 63, abs=3 / histograms.SKETCH_POINTS)
    assert len(merged.values) <= histograms.SKETCH_POINTS + 4
    assert np.array_equal(bins[:, 1], x[:, 1]) and not bins[:, 2].any()


@pytest.mark.parametrize("max_values", [10**6, 1])
def test_medians_are_computed_for_each_nested_window(data, monkeypatch, max_values):
    monkeypatch.setattr("haulcast.functions.statistics.MAX_VALUES_PER_TASK", max_values)
    rows = data.examples.toPandas()
    x = np.array(rows["values"].tolist(), float)
    for window, medians in compute_medians(
        data, [TrainingWindow("mttr", month) for month in MONTHS[2::3]]
    ).items():
        in_window = (rows.label_month < window.cutoff).to_numpy()
        assert list(medians) == list(
            np.nanmedian(x[in_window].repeat(rows.weight[in_window], axis=0), axis=0)
        )


def test_deep_trees_finish_on_executors_without_exceeding_driver_node_limit(
    data, fitted, monkeypatch
):
    limits = {
        "MAX_HELD_LEAVES": 0,
        "STUB_DEPTH": 1,
        "STUB_WEIGHT": 150,
        "MAX_NODES": 500,
        "SLICE_EXAMPLES": 200,
    }
    for name, value in (limits | {"MAX_PENDING_LEVELS": 3}).items():
        monkeypatch.setattr(trees, name, value, raising=False)
    trials = [TRIALS[4], TRIALS[5], TRIALS[7]]
    assert len(fitted[TRIALS[5]].learner.value) > limits["MAX_NODES"]
    x = np.random.default_rng(0).uniform(0, 40, (2000, 7))
    for trial, model in fit_models(data, trials).items():
        expected = fitted[trial].learner
        materialized = model.self_contained().learner
        assert model.learner.predict(x) == pytest.approx(expected.predict(x), abs=1e-9)
        assert materialized.is_whole(7) and len(materialized.value) == len(
            expected.value
        )
        assert materialized.predict(x) == pytest.approx(expected.predict(x), abs=1e-9)
        assert model.learner.importances(7) == pytest.approx(expected.importances(7))


def test_slices_are_coalesced_to_at_most_one_partition_per_core(
    spark, data, monkeypatch
):
    [expected] = fit_models(data, [TRIALS[4]]).values()
    n_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    search_level = trees._search_level
    monkeypatch.setattr(trees, "SLICE_EXAMPLES", max(1, 360 // (2 * n_cores)))
    monkeypatch.setattr(trees, "MAX_PENDING_LEVELS", 1)

    def count_tasks(slices, *args):
        task_counts.append(slices.getNumPartitions())
        return search_level(slices, *args)

    monkeypatch.setattr(trees, "_search_level", count_tasks)
    [model] = fit_models(data, [TRIALS[4]]).values()
    assert task_counts[0] > n_cores >= task_counts[-1]
    assert np.array_equal(model.learner.value, expected.learner.value)


def test_single_slice_window_skips_histogram_shuffle(data, fitted, monkeypatch):
    key_counts, search_level = [], trees._search_level
    monkeypatch.setattr(trees, "SLICE_CELLS", 7 * 50)
    monkeypatch.setattr(
        trees,
        "_search_level",
        lambda *args: key_counts.append(args[-1]) or search_level(*args),
    )
    for trial, model in fit_models(data, [TRIALS[0], TRIALS[4], TRIALS[6]]).items():
        for actual, expected in zip(model.learner, fitted[trial].learner):
            assert np.array_equal(actual, expected)
    assert set(key_counts) == {0}


def test_deep_trees_of_single_slice_window_share_one_storage_path(
    data, fitted, monkeypatch
):
    for name, value in {
        "MAX_HELD_LEAVES": 0,
        "STUB_DEPTH": 2,
        "SLICE_CELLS": 7 * 50,
    }.items():
        monkeypatch.setattr(trees, name, value)
    x = np.random.default_rng(0).uniform(0, 40, (2000, 7))
    for trial, model in fit_models(data, [TRIALS[5], TRIALS[7]]).items():
        expected = fitted[trial].learner
        assert len(model.learner.paths) == 1
        assert len(model.self_contained().learner.value) == len(expected.value)
        assert model.learner.predict(x) == pytest.approx(expected.predict(x), abs=1e-9)


def test_single_slice_boosting_builds_same_trees_without_per_level_passes(
    data, fitted, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_PENDING_LEVELS", 4)
    monkeypatch.setattr(trees, "_search_level", None)
    for trial, model in fit_models(data, [TRIALS[2], TRIALS[6]]).items():
        for actual, expected in zip(model.learner, fitted[trial].learner):
            assert np.array_equal(actual, expected)


def test_forests_are_unchanged_when_fitted_with_locally_boosted_trees(
    data, fitted, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_PENDING_LEVELS", 4)
    refitted = fit_models(data, TRIALS)
    for trial in TRIALS:
        for actual, expected in zip(refitted[trial].learner, fitted[trial].learner):
            assert np.array_equal(actual, expected)


def test_histogram_subtraction_avoids_recounting_larger_child(monkeypatch):
    rng, n_rows = np.random.default_rng(1), 3000
    bins = rng.integers(0, 64, (n_rows, 101)).astype(np.uint8)
    labels = np.rint(
        1000 * (bins[:, 0] // 8 + bins[:, 100] // 8 + rng.normal(size=n_rows))
    )
    data_slice = trees.Slice(
        0, bins, np.arange(n_rows), *np.zeros((2, n_rows), int), np.ones(n_rows), labels
    )
    tree_params = pd.DataFrame(
        [{"sample": 0, "n_trees": 2, "max_depth": 3, "rate": 0.3, "stub_weight": 0}]
    )
    row_counts, count_bins = [], trees.count_bins
    monkeypatch.setattr(
        trees,
        "count_bins",
        lambda *args: row_counts.append(len(args[1])) or count_bins(*args),
    )
    actual = trees._finish_trees_locally(data_slice, trees.GrowthState(tree_params))
    assert 2 * n_rows < sum(row_counts) <= 4 * n_rows
    monkeypatch.setattr(trees, "KEPT_BINS", 0)
    assert actual.equals(
        trees._finish_trees_locally(data_slice, trees.GrowthState(tree_params))
    )


def test_small_node_search_stops_early_at_optimal_split(monkeypatch):
    rng = np.random.default_rng(2)
    nodes = np.arange(60).repeat(np.arange(60) % 10 + 2)
    bins = rng.integers(0, 64, (len(nodes), 1000)).astype(np.uint8)
    sums = rng.integers(1, 4, len(nodes)) * (
        1 + 1j * rng.integers(0, 10**6, len(nodes))
    )
    node_histograms = histograms.build_histograms(
        nodes, bins, np.arange(len(nodes)), sums
    )
    cell_counts, rate_cuts = [], histograms._rate_cuts
    monkeypatch.setattr(
        histograms,
        "_rate_cuts",
        lambda *args: cell_counts.append(args[1].size) or rate_cuts(*args),
    )
    [splits] = histograms.find_splits(node_histograms, 0)
    assert sum(cell_counts) < 0.6 * bins.size
    monkeypatch.setattr(histograms, "_SEARCH_STOPS", ())
    for actual, expected in zip(splits, *histograms.find_splits(node_histograms, 0)):
        assert np.array_equal(actual, expected)


def test_larger_forest_on_early_window_draws_no_extra_samples_for_later_months(
    data, fitted, monkeypatch
):
    early = Trial(WINDOWS[0], CANDIDATES[0])
    late = Trial(WINDOWS[1], CANDIDATES[1])
    sample_dfs, draw_samples = [], trees.draw_samples
    monkeypatch.setattr(
        trees,
        "draw_samples",
        lambda *args: sample_dfs.append(draw_samples(*args)) or sample_dfs[-1],
    )
    for trial, model in fit_models(data, [early, late]).items():
        for actual, expected in zip(model.learner, fitted[trial].learner):
            assert np.array_equal(actual, expected)
    sizes_df = (
        sample_dfs[0]
        .select(F.add_months("month", 1) < early.window.cutoff, F.size("samples"))
        .distinct()
    )
    assert set(map(tuple, sizes_df.collect())) == {(True, 4), (False, 3)}
