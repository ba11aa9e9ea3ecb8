from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.functions import gram
from haulcast.operators import equivalent_sql, models
from haulcast.operators.models import TrainingWindow, Trial
from haulcast.operators.predictors import compact_panel
from haulcast.operators.training import compact_training
from haulcast.settings import Settings
from tests.brute_force import assert_frames_equal, mae, solve_proximal_gradient

FORECAST_COLUMNS = [
    "response",
    "asset_id",
    "label_month",
    "group_id",
    "actual",
    "predicted",
]
TRUE_PREDICTORS = {
    "df_real": "ams_counter__imaindi383_mean_lag_0",
    "mtbf_real": "backlog_orders__imaindi37_mean_lag_1",
}


@pytest.fixture(scope="module")
def fleet_data(spark, fleet_dir):
    return compact_training(compact_panel(spark, fleet_dir, Settings()), Settings())


@pytest.mark.parametrize(("n_rows", "width"), [(200, 10), (15, 120), (1, 3)])
@pytest.mark.parametrize(
    ("lasso", "ridge"), [(0.5, 0.5), (0.08, 0.02), (0.0, 1.0), (1e6, 1.0)]
)
def test_solver_converges_with_duplicate_and_constant_columns(
    n_rows, width, lasso, ridge
):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, width)) / np.sqrt(n_rows)
    x[:, 1], x[:, 2] = x[:, 0], 0
    y = 20 * x[:, 0] + x @ rng.normal(size=width)
    w = models.solve_elastic_net(x, y, lasso, ridge)
    assert w == pytest.approx(solve_proximal_gradient(x, y, lasso, ridge), abs=1e-8)
    assert w[2] == 0


def test_incremental_working_set_matches_full_solve(fleet_data, monkeypatch):
    # The first three months have fewer training examples than predictors.
    window = TrainingWindow(
        "mtbf_real", fleet_data.label_months("mtbf_real", "train")[3]
    )
    trials = [Trial(window, candidate) for candidate in Settings().grid[:4]]
    reference_models = models.fit_models(fleet_data, trials)
    monkeypatch.setattr(models, "WORKING_SET", 3)
    for trial, model in models.fit_models(fleet_data, trials).items():
        assert model.learner.coefficients == pytest.approx(
            reference_models[trial].learner.coefficients, abs=1e-9
        )


@pytest.mark.parametrize("n_months", [3, 20])
def test_dense_solution_falls_back_to_block_solver(fleet_data, monkeypatch, n_months):
    window = TrainingWindow(
        "mtbf_real", fleet_data.label_months("mtbf_real", "train")[n_months - 1]
    )
    trials = [Trial(window, Settings().grid[0 if n_months > 3 else 2])]
    [reference_model] = models.fit_models(fleet_data, trials).values()
    monkeypatch.setattr(models, "WORKING_SET", 3)
    monkeypatch.setattr(models, "MAX_FACTOR_CELLS", 0)
    monkeypatch.setattr(gram, "PANEL_PREDICTORS", 13)
    [blockwise_model] = models.fit_models(fleet_data, trials).values()
    assert np.count_nonzero(blockwise_model.learner.coefficients) > 13
    assert blockwise_model.learner.coefficients == pytest.approx(
        reference_model.learner.coefficients, abs=1e-8
    )
    x = np.random.default_rng(0).uniform(20, 60, (50, 35))
    assert blockwise_model.learner.predict(x) == pytest.approx(
        reference_model.learner.predict(x), abs=1e-7
    )


def test_block_solver_handles_duplicate_and_constant_columns(spark, monkeypatch):
    monkeypatch.setattr(gram, "PANEL_PREDICTORS", 16)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(25, 40)) / 5
    y = rng.normal(size=25) / 6
    x[:, 30], x[:, 2] = x[:, 0], 0
    with gram.GramMatrix(
        spark.sparkContext.parallelize(np.array_split(x, 2), 3), 40
    ) as matrix:
        assert max(matrix.panels.values().map(len).collect()) == 16
        for lasso, ridge in [(0.02, 0.3), (1e6, 1.0)]:
            w = gram.solve_elastic_net_blockwise(
                matrix, x.T @ y, lasso, ridge, np.zeros(40)
            )
            assert w == pytest.approx(
                solve_proximal_gradient(x, y, lasso, ridge), abs=1e-8
            )


def test_extreme_label_does_not_affect_other_responses(fleet_data):
    # Inject synthetic bad labels: one that overflows when squared and one that is infinite.
    is_target_row = (F.col("group_id") == "G1") & (
        F.col("label_month") == fleet_data.label_months("mttr", "train")[0]
    )
    corrupted_label = (
        F.when(is_target_row & (F.col("response") == "mttr"), 1e200)
        .when(is_target_row & (F.col("response") == "nic_vmina"), float("inf"))
        .otherwise(F.col("label"))
    )
    corrupted_data = replace(
        fleet_data, examples=fleet_data.examples.withColumn("label", corrupted_label)
    )
    before, after = (
        {
            model.trial.window.response: model.learner.coefficients
            for model in models.fit_before_holdout(data)
        }
        for data in (fleet_data, corrupted_data)
    )
    assert (
        before.keys() - after.keys() == {"nic_vmina"}
        and np.isfinite(after["mttr"]).all()
    )
    assert after["df_real"] == pytest.approx(before["df_real"])


def test_random_forest_on_small_sample_predicts_within_label_range(fleet_data):
    window = TrainingWindow("df_real", fleet_data.label_months("df_real", "train")[4])
    labelled = fleet_data.labelled.where(F.col("asset_id") == "G2X0").withColumn(
        "label", F.lit(90.0)
    )
    [model] = models.fit_models(
        replace(fleet_data, labelled=labelled), [Trial(window, models.RANDOM_FOREST)]
    ).values()
    assert model.learner.predict(model.medians[None]) == pytest.approx(90)


def test_models_are_invariant_to_holdout_labels_and_partitioning(fleet_data):
    window = TrainingWindow("df_real", fleet_data.holdout_start("df_real"))
    candidates = [
        models.ELASTIC_NET,
        models.RANDOM_FOREST,
        models.BOOSTED_TREES._replace(n_trees=5),
    ]
    trials = [Trial(window, candidate) for candidate in candidates]
    corrupted_label = F.when(F.col("label_month") >= window.cutoff, -1e6).otherwise(
        F.col("label")
    )
    corrupted_data = replace(
        fleet_data,
        examples=fleet_data.examples.withColumn("label", corrupted_label).repartition(
            3
        ),
        labelled=fleet_data.labelled.withColumn("label", corrupted_label).repartition(
            3
        ),
    )
    before = models.fit_models(fleet_data, trials)
    after = models.fit_models(corrupted_data, trials)
    x = np.random.default_rng(0).uniform(20, 60, (50, 35))
    for trial in trials:
        assert after[trial].learner.predict(x) == pytest.approx(
            before[trial].learner.predict(x), abs=1e-9
        )


@pytest.mark.parametrize(
    ("job", "response"),
    [
        (models.random_forest_forecast, "df_real"),
        (models.boosted_trees_forecast, "mtbf_real"),
    ],
)
def test_tree_forecasts_recover_synthetic_signal(spark, sql, fleet_dir, job, response):
    forecast_df = job(spark, fleet_dir).toArrow().to_pandas()
    training_df = (
        sql(fleet_dir, equivalent_sql.TRAINING_SET)
        .to_pandas()
        .rename(columns={"label": "actual"})
    )
    columns = ["asset_id", "label_month", "group_id", "split", "actual"]
    assert_frames_equal(
        forecast_df.drop(columns="predicted"),
        training_df[training_df.response == response][columns],
        columns[:2],
    )
    assert (
        forecast_df.groupby(["group_id", "label_month"]).predicted.nunique() == 1
    ).all()
    for _, split_df in forecast_df.groupby("split"):
        assert (
            mae(split_df)
            < 0.6 * (split_df.actual - split_df.actual.mean()).abs().mean()
        )
