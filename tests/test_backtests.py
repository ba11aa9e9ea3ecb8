import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import backtests, equivalent_sql, models
from haulcast.operators.predictors import compact_panel
from haulcast.operators.training import compact_training, split_walk_forward
from haulcast.settings import MODELS, Candidate, Settings
from tests.brute_force import (
    ElasticNet,
    assert_frames_equal,
    walk_forward_folds,
    mae,
    split_by_response,
    tune_penalties,
)
from tests.fleet import FAST_SETTINGS, SMALL_TREE_CANDIDATES


@pytest.mark.parametrize(
    ("n_months", "n_blocks", "wanted"),
    [
        (0, 3, []),
        (3, 3, []),
        (4, 2, [[3]]),
        (5, 3, [[3], [4]]),
        (12, 3, [[3, 4], [5, 6, 7, 8], [9, 10, 11]]),
    ],
)
def test_walk_forward_blocks(n_months, n_blocks, wanted):
    assert split_walk_forward(range(n_months), n_blocks) == wanted


def test_grid_search(spark, data_dir, expected):
    rows = []
    for response, train, _ in split_by_response(expected.training):
        best_params, errors = tune_penalties(train, 3)
        n_folds = len(list(walk_forward_folds(train, 3)))
        rows += [
            (response, *params, n_folds, error, params == best_params)
            for params, error in errors.items()
        ]
    expected_df = pd.DataFrame(
        rows,
        columns=["response", "alpha", "l1_ratio", "n_folds", "mean_mae", "selected"],
    )
    assert_frames_equal(
        backtests.elastic_net_grid_search(spark, data_dir),
        expected_df,
        ["response", "alpha", "l1_ratio"],
    )


def test_nested_backtest(spark, data_dir, expected, tmp_path):
    predictions = backtests.nested_backtest(spark, data_dir, str(tmp_path))
    assert_frames_equal(
        predictions, expected.backtest, ["response", "model", "asset_id", "label_month"]
    )
    assert {"error", "abs_error", "pct_error"} < set(
        pd.read_parquet(tmp_path / "predictions").columns
    )
    expected_folds = expected.query(equivalent_sql.WALK_FORWARD_FOLDS)
    assert_frames_equal(
        pd.read_parquet(tmp_path / "folds"), expected_folds, ["response", "fold"]
    )


def test_nested_backtest_of_tree_models_with_custom_grid(spark, fleet_dir):
    families = ["random_forest", "boosted_trees"]
    grid = [
        Candidate(family, n_trees=4, max_depth=depth)
        for family in families
        for depth in (0, 3)
    ]
    data = compact_training(
        compact_panel(spark, fleet_dir, Settings()), Settings(), ["df_real"]
    )
    backtest = backtests.run_backtest(data, Settings(grid=tuple(grid)), families)

    assert [model.trial.candidate.max_depth for model in backtest.models] == [3, 3]
    predictions = backtest.predictions.toArrow().to_pandas()
    assert not predictions.duplicated(["model", "asset_id", "label_month"]).any()
    errors = {
        keys: mae(fold_df) for keys, fold_df in predictions.groupby(["model", "fold"])
    }
    assert len(errors) == 9
    assert all(
        errors[family, fold] < errors["baseline_t1", "final"]
        for family in families
        for fold in ("2", "final")
    )


def test_falls_back_to_untuned_candidates_with_too_few_folds(spark, fleet_dir):
    settings = Settings(holdout_months=19)
    data = compact_training(
        compact_panel(spark, fleet_dir, Settings()), settings, ["mttr"]
    )
    backtest = backtests.run_backtest(data, settings, MODELS)
    assert len(data.label_months("mttr", "train")) == 4
    assert tuple(model.trial.candidate for model in backtest.models) == settings.untuned
    assert {
        (row.n_folds, row.mean_mae, row.selected) for row in backtest.tuning.collect()
    } == {(0, None, True)}
    assert {row.fold for row in backtest.predictions.collect()} == {"0", "final"}


def test_regression_metrics(spark, data_dir, expected):
    assert_frames_equal(
        backtests.regression_metrics(spark, data_dir),
        expected.metrics,
        ["response", "model", "fold"],
        1e-6,
    )


def test_metric_stability(spark, data_dir, expected):
    rows = [
        (
            response,
            metric,
            response_df[metric].count(),
            response_df[metric].mean(),
            response_df[metric].std(ddof=0),
            list(response_df[metric]),
        )
        for response, response_df in expected.metrics[
            expected.metrics.fold != "final"
        ].groupby("response")
        for metric in backtests.METRICS
    ]
    expected_df = pd.DataFrame(
        rows, columns=["response", "metric", "n_folds", "mean", "stddev", "fold_values"]
    )
    assert_frames_equal(
        backtests.metric_stability(spark, data_dir),
        expected_df,
        ["response", "metric"],
        1e-6,
    )


def test_leaderboard(spark, data_dir, expected, tmp_path):
    leaderboard = (
        backtests.model_leaderboard(spark, data_dir, str(tmp_path), FAST_SETTINGS)
        .toArrow()
        .to_pandas()
    )
    final_metrics = expected.metrics[expected.metrics.fold == "final"].set_index(
        ["response", "model"]
    )
    for response, response_df in leaderboard.set_index("model").groupby("response"):
        assert sorted(response_df.index) == sorted(MODELS)
        assert response_df.mae["elastic_net"] == pytest.approx(
            final_metrics.mae[response, "elastic_net"]
        )
        assert list(response_df.baseline_mae) == pytest.approx(
            [final_metrics.mae[response, "baseline_t1"]] * 3
        )
        assert list(response_df.improvement) == pytest.approx(
            list(1 - response_df.mae / response_df.baseline_mae)
        )
        assert set(response_df.holdout_rows) == {
            final_metrics.n[response, "elastic_net"]
        }
        assert list(response_df.index[response_df.recommended]) == [
            response_df.mae.idxmin()
        ]
    tuning = pd.read_parquet(tmp_path / "tuning")
    assert len(tuning[tuning.selected]) == len(leaderboard) == 15

    for candidate in SMALL_TREE_CANDIDATES:
        forecast = (
            models.tree_forecast(spark, data_dir, "mtbf_real", candidate)
            .toArrow()
            .to_pandas()
        )
        leaderboard_mae = leaderboard.set_index(["response", "model"]).mae[
            "mtbf_real", candidate.model
        ]
        assert leaderboard_mae == pytest.approx(
            mae(forecast[forecast.split == "holdout"])
        )


def test_rolling_origin(spark, data_dir, expected):
    rows = []
    for (response, month), test in expected.training.groupby(
        ["response", "label_month"]
    ):
        train = expected.training[
            (expected.training.response == response)
            & (expected.training.label_month < month)
        ]
        if train.label_month.nunique() >= 3 and len(train) >= 30:
            scored = ElasticNet(train).predict(test)
            rows.append(
                (
                    response,
                    month,
                    len(train),
                    len(test),
                    mae(scored),
                    mae(scored, "current_value"),
                )
            )
    expected_df = pd.DataFrame(
        rows,
        columns=[
            "response",
            "label_month",
            "train_rows",
            "test_rows",
            "mae",
            "baseline_mae",
        ],
    )
    assert_frames_equal(
        backtests.rolling_origin_backtest(spark, data_dir),
        expected_df,
        ["response", "label_month"],
    )


def test_lag_window_comparison(spark, data_dir, expected):
    driver_rows = expected.query(
        f"SELECT *, {equivalent_sql.parse_number_sql('driver_cell')} AS value FROM ({equivalent_sql.LOCATED_ROWS})"
    )
    means = driver_rows.groupby(["group_id", "month", "source"]).value.mean().unstack()
    groups = expected.query(equivalent_sql.MAJORITY_GROUP)[["asset_id", "group_id"]]
    labelled = expected.query(equivalent_sql.NEXT_MONTH_LABELS).merge(groups)

    rows = []
    for max_lag in (3, 6, 12):
        lags = [
            means.groupby("group_id").shift(lag).add_suffix(f"_lag_{lag}")
            for lag in range(max_lag + 1)
        ]
        panel = labelled[
            labelled.month
            >= (driver_rows.month.min() + pd.DateOffset(months=max_lag)).date()
        ]
        panel = panel.join(pd.concat(lags, axis=1), on=["group_id", "month"])
        for response, response_df in panel[
            panel.filter(like="_lag_").notna().mean(axis=1) >= 0.5
        ].groupby("response"):
            is_holdout = response_df.label_month.isin(
                sorted(set(response_df.label_month))[-3:]
            )
            scored = ElasticNet(response_df[~is_holdout]).predict(
                response_df[is_holdout]
            )
            sizes = (
                5 * len(lags),
                response_df[~is_holdout].label_month.nunique(),
                (~is_holdout).sum(),
                is_holdout.sum(),
            )
            rows.append(
                (response, max_lag, *sizes, mae(scored), mae(scored, "current_value"))
            )
    columns = "response max_lag n_predictors train_months train_rows holdout_rows mae baseline_mae".split()
    assert_frames_equal(
        backtests.lag_window_comparison(spark, data_dir),
        pd.DataFrame(rows, columns=columns),
        columns[:2],
    )


def test_group_holdout_metrics(spark, data_dir, expected):
    rows = []
    for response, train, holdout in split_by_response(expected.training):
        for group_id, group_df in (
            ElasticNet(train)
            .predict(holdout)
            .dropna(subset="current_value")
            .groupby("group_id")
        ):
            n = len(group_df)
            model_mae = mae(group_df)
            baseline_mae = mae(group_df, "current_value")
            rows.append(
                (
                    response,
                    group_id,
                    n,
                    group_df.asset_id.nunique(),
                    model_mae,
                    baseline_mae,
                    model_mae < baseline_mae,
                    n >= 10,
                )
            )
    columns = "response group_id n n_assets mae baseline_mae beats_baseline enough_rows".split()
    assert_frames_equal(
        backtests.group_holdout_metrics(spark, data_dir),
        pd.DataFrame(rows, columns=columns),
        columns[:2],
    )


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    key_cols = [
        F.lit("mttr").alias("response"),
        (F.col("id") % 2).cast("string").alias("model"),
        F.lit("0").alias("fold"),
    ]
    value_cols = [
        F.when(F.col("id") % 2 == parity, 0.1 * F.lit(7)).otherwise(F.col("id"))
        for parity in (0, 1)
    ]
    predictions = spark.range(302, numPartitions=7).select(
        *key_cols, value_cols[0].alias("actual"), value_cols[1].alias("predicted")
    )
    constant_actual, constant_predicted = sorted(
        backtests.score_predictions(predictions, {"mttr": 1}).collect()
    )
    assert (
        constant_actual.r2
        is constant_actual.pearson
        is constant_predicted.pearson
        is None
    )
