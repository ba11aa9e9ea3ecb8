"""Tune models with walk-forward validation, backtest them out of sample, and compute evaluation metrics."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.statistics import (
    centered_rank,
    correlation,
    pearson,
    running_weights,
    varies,
)
from haulcast.operators.features import compute_groups_and_drivers
from haulcast.operators.hierarchy import join_indicator_groups
from haulcast.operators.indicators import clean_sheet_rows
from haulcast.operators.models import (
    ELASTIC_NET,
    END,
    FittedModel,
    Fitter,
    Forecast,
    fit_models,
    forecast_holdout,
    predict_assets,
)
from haulcast.operators.predictors import align_panel, compact_panel
from haulcast.operators.training import (
    OUTER_FOLDS,
    TrainingData,
    TrainingWindow,
    Trial,
    add_errors,
    predict_baseline,
    compact_training,
    describe_folds,
    split_walk_forward,
)
from haulcast.session import (
    ensure_checkpoint_dir,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import BASELINE, MODELS, SOURCES, Candidate, Settings

INNER_FOLDS = 2
FOLD_KEYS = ["response", "model", "fold"]
METRICS = (
    "mae",
    "rmse",
    "mean_error",
    "mape",
    "mean_pct_error",
    "r2",
    "adjusted_r2",
    "pearson",
    "spearman",
)
CANDIDATE_SCHEMA = (
    "model string, alpha double, l1_ratio double, n_trees int, max_depth int"
)


class BacktestStage(NamedTuple):
    """An out-of-sample test period and the earlier folds used to tune its model."""

    response: str
    fold: str
    test_months: list[date]
    tuning_folds: list[list[date]]

    @property
    def window(self) -> TrainingWindow:
        return TrainingWindow(self.response, self.test_months[0])

    def rivals(self, family: str, settings: Settings) -> list[Candidate]:
        """Return the family's grid candidates, or its untuned candidate if there is no grid or no tuning fold."""
        grid_candidates = [
            candidate
            for candidate in settings.grid
            if candidate.model == family and self.tuning_folds
        ]
        return (
            grid_candidates
            or [
                candidate for candidate in settings.untuned if candidate.model == family
            ][-1:]
        )

    def validations(self, candidate: Candidate) -> list[tuple[Trial, date]]:
        """Return the candidate's trial and last validation month for each tuning fold."""
        return [
            (Trial(TrainingWindow(self.response, fold[0]), candidate), fold[-1])
            for fold in self.tuning_folds
        ]


class Backtest(NamedTuple):
    """Out-of-sample `predictions`, `tuning` scores per candidate, and the `models` evaluated on the holdout."""

    predictions: DataFrame
    tuning: DataFrame
    models: list[FittedModel]


def plan_stages(
    data: TrainingData, settings: Settings, nested: bool
) -> list[BacktestStage]:
    """Build a holdout stage per response, tuned on the walk-forward folds, plus a stage per fold if `nested`."""
    stages = []
    for response in data.months:
        months = data.label_months(response, "train")
        folds = split_walk_forward(months, OUTER_FOLDS, settings)
        for fold_index, fold in enumerate(folds if nested else []):
            inner_folds = split_walk_forward(
                [month for month in months if month < fold[0]], INNER_FOLDS, settings
            )
            stages.append(BacktestStage(response, str(fold_index), fold, inner_folds))
        stages.append(
            BacktestStage(
                response, "final", data.label_months(response, "holdout"), folds
            )
        )
    # Skip tuning when there is only one fold, which is not enough for reliable model selection.
    return [
        stage if len(stage.tuning_folds) > 1 else stage._replace(tuning_folds=[])
        for stage in stages
    ]


def plan_trials(
    data: TrainingData,
    settings: Settings,
    families: Sequence[str],
    nested: bool = True,
    with_refits: bool = False,
) -> list[Trial]:
    """List every trial a backtest may need, plus a full-history refit of each holdout candidate if `with_refits`.

    An extra candidate adds work to each training pass but does not add passes. All candidates a stage might select
    are therefore fitted up front, which avoids a second series of passes to fit the selected one.
    """
    trials = []
    for stage in plan_stages(data, settings, nested):
        windows = [
            stage.window,
            *[TrainingWindow(stage.response, fold[0]) for fold in stage.tuning_folds],
        ]
        if with_refits and stage.fold == "final":
            windows.append(TrainingWindow(stage.response, END))
        for family in families:
            trials += [
                Trial(window, candidate)
                for candidate in stage.rivals(family, settings)
                for window in windows
            ]
    return list(dict.fromkeys(trials))


def _validation_errors(
    data: TrainingData,
    fitted_models: dict[Trial, FittedModel],
    validations: Sequence[tuple[Trial, date]],
) -> dict[tuple[Trial, date], float]:
    """Compute each trial's mean absolute error from its cutoff through the given last month, in a single pass."""
    validations = list(dict.fromkeys(validations))
    forecasts = [
        Forecast(fitted_models[trial], trial.window.cutoff, last_month)
        for trial, last_month in validations
    ]
    errors_df = (
        add_errors(predict_assets(data, forecasts))
        .groupBy("forecast")
        .agg(F.avg("abs_error"))
    )
    return {
        validations[forecast_index]: mae for forecast_index, mae in errors_df.collect()
    }


def run_backtest(
    data: TrainingData,
    settings: Settings = Settings(),
    families: Sequence[str] = ("elastic_net",),
    nested: bool = True,
    fit: Fitter = fit_models,
) -> Backtest:
    """Tune and test each model family at every stage, and include the baseline's holdout predictions.

    Training windows always start at the first month, so many stages share them and each distinct trial is
    fitted only once. A response is excluded if any of its trials cannot be fitted.
    """
    spark = data.examples.sparkSession
    grid = [candidate for candidate in settings.grid if candidate.model in families]

    # Fit every candidate and evaluate it on every tuning fold.
    trials = plan_trials(data, settings, families, nested)
    fitted_models = fit(data, trials, settings)
    failed_responses = {
        trial.window.response for trial in trials if trial not in fitted_models
    }
    data = data.of_responses(
        [response for response in data.months if response not in failed_responses]
    )
    stages = plan_stages(data, settings, nested)
    validations = [
        validation
        for stage in stages
        for candidate in grid
        for validation in stage.validations(candidate)
    ]
    validation_mae = _validation_errors(data, fitted_models, validations)

    # Select the best candidate per stage and model family.
    selected, scores = [], []
    for stage in stages:
        for family in families:
            mean_mae = {
                candidate: fmean(
                    validation_mae[validation]
                    for validation in stage.validations(candidate)
                )
                for candidate in grid
                if candidate.model == family and stage.tuning_folds
            }
            # Round so that errors differing only by floating-point summation order count as ties.
            best = min(
                stage.rivals(family, settings),
                key=lambda candidate: round(mean_mae.get(candidate, 0), 10),
            )
            selected.append((stage, Trial(stage.window, best)))
            scores += [
                (
                    stage.response,
                    stage.fold,
                    *candidate,
                    len(stage.tuning_folds),
                    error,
                    candidate == best,
                )
                for candidate, error in (mean_mae or {best: None}).items()
            ]
    tuning_df = create_lookup_table(
        spark,
        scores,
        f"response string, fold string, {CANDIDATE_SCHEMA}, n_folds int, mean_mae double, selected boolean",
    )

    # Predict each stage's test months with the selected candidates.
    forecasts = [
        Forecast(fitted_models[trial], stage.test_months[0], stage.test_months[-1])
        for stage, trial in selected
    ]
    forecast_metadata_df = create_lookup_table(
        spark,
        [
            (forecast_index, stage.fold, *trial.candidate)
            for forecast_index, (stage, trial) in enumerate(selected)
        ],
        f"forecast int, fold string, {CANDIDATE_SCHEMA}",
    )
    predictions_df = (
        predict_assets(data, forecasts)
        .join(F.broadcast(forecast_metadata_df), "forecast")
        .unionByName(
            predict_baseline(data).withColumn("fold", F.lit("final")),
            allowMissingColumns=True,
        )
        .withColumn(
            "split", F.when(F.col("fold") == "final", "holdout").otherwise("oof")
        )
        .select(
            "response",
            "model",
            "asset_id",
            "label_month",
            "group_id",
            "split",
            "fold",
            "alpha",
            "l1_ratio",
            "actual",
            "predicted",
        )
    )
    return Backtest(
        predictions_df,
        tuning_df,
        [fitted_models[trial] for stage, trial in selected if stage.fold == "final"],
    )


def _spearman_by_fold(predictions_df: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of actual and predicted per fold, aggregating duplicate pairs before ranking."""
    pair_counts_df = (
        predictions_df.dropna(subset=["predicted"])
        .groupBy(*FOLD_KEYS, "actual", "predicted")
        .count()
    )
    n_predictions = predictions_df.count()
    ranked_df = pair_counts_df
    for column in ("actual", "predicted"):
        weights_df = pair_counts_df.groupBy(
            *FOLD_KEYS, F.col(column).alias("value")
        ).agg(F.sum("count").alias("weight"))
        ranks_df = running_weights(weights_df, FOLD_KEYS, n_predictions).select(
            *FOLD_KEYS,
            F.col("value").alias(column),
            centered_rank().alias(f"{column}_rank"),
        )
        ranked_df = ranked_df.join(ranks_df, [*FOLD_KEYS, column])
    count = F.col("count")
    x = F.col("actual_rank")
    y = F.col("predicted_rank")
    return ranked_df.groupBy(FOLD_KEYS).agg(
        correlation(
            F.sum(count * x * y), F.sum(count * x * x), F.sum(count * y * y)
        ).alias("spearman")
    )


def score_predictions(
    predictions_df: DataFrame, n_predictors: dict[str, int]
) -> DataFrame:
    """Compute nine regression metrics per response, model and fold. `predictions_df` is scanned several times."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    error = F.col("error")
    n = F.col("n")
    total_sum_of_squares = F.when(
        varies(actual, predicted), F.regr_syy(actual, predicted)
    )
    predictor_counts = F.map_from_arrays(
        F.lit(list(n_predictors)), F.lit(list(n_predictors.values()))
    )
    p = F.when(F.col("model") == BASELINE, 1).otherwise(
        predictor_counts[F.col("response")]
    )
    return (
        add_errors(predictions_df)
        .groupBy(FOLD_KEYS)
        .agg(
            F.count("predicted").alias("n"),
            F.avg("abs_error").alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs("pct_error")).alias("mape"),
            F.avg("pct_error").alias("mean_pct_error"),
            (1 - F.try_divide(F.sum(error * error), total_sum_of_squares)).alias("r2"),
            pearson(actual, predicted).alias("pearson"),
        )
        .withColumn(
            "adjusted_r2",
            F.when(n > p + 1, 1 - (1 - F.col("r2")) * (n - 1) / (n - p - 1)),
        )
        .join(_spearman_by_fold(predictions_df), FOLD_KEYS, "left")
        .select(*FOLD_KEYS, "n", *METRICS)
    )


def fold_stability(metrics_df: DataFrame) -> DataFrame:
    """Return each metric's validation fold values, mean and standard deviation per response and model."""
    fold_value = F.struct(F.col("fold").try_cast("int"), "value")
    return (
        metrics_df.filter(F.col("fold") != "final")
        .unpivot(FOLD_KEYS, list(METRICS), "metric", "value")
        .groupBy("response", "model", "metric")
        .agg(
            F.count("value").cast("int").alias("n_folds"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
            F.sort_array(F.collect_list(fold_value))["value"].alias("fold_values"),
        )
    )


def rank_models(predictions_df: DataFrame) -> DataFrame:
    """Compare each model's holdout MAE with the baseline's and recommend the best model per response.

    The best model is selected on the holdout, so its holdout error is slightly optimistic.
    """
    is_baseline = F.col("model") == BASELINE
    mae = F.col("mae")
    baseline_mae = F.col("baseline_mae")
    response_window = Window.partitionBy("response")
    best = F.min(F.when(~is_baseline & mae.isNotNull(), F.struct("mae", "model"))).over(
        response_window
    )
    return (
        add_errors(predictions_df.filter(F.col("split") == "holdout"))
        .groupBy("response", "model")
        .agg(F.count("*").alias("holdout_rows"), F.avg("abs_error").alias("mae"))
        .withColumn(
            "baseline_mae", F.max(F.when(is_baseline, mae)).over(response_window)
        )
        .withColumn("improvement", F.try_divide(baseline_mae - mae, baseline_mae))
        .withColumn("recommended", F.col("model").eqNullSafe(best["model"]))
    )


# Jobs


def elastic_net_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the mean walk-forward MAE of each (alpha, l1_ratio) pair, flagging the one selected per response."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    tuning_df = run_backtest(data, settings, nested=False).tuning
    return tuning_df.dropna(subset=["mean_mae"]).select(
        "response", "alpha", "l1_ratio", "n_folds", "mean_mae", "selected"
    )


def nested_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    families: Sequence[str] = ("elastic_net",),
) -> DataFrame:
    """Predict every fold and the holdout with a model that was tuned and fitted on earlier months only."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/nested_backtest-{uuid4()}"
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    backtest = run_backtest(data, settings, families)

    add_errors(backtest.predictions).write.mode("overwrite").parquet(
        f"{output_dir}/predictions"
    )
    describe_folds(data, settings).write.mode("overwrite").parquet(
        f"{output_dir}/folds"
    )
    return spark.read.parquet(f"{output_dir}/predictions").select(
        backtest.predictions.columns
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute metrics for the elastic net on every fold and the holdout, and for the baseline on the holdout."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    predictions_df = run_backtest(data, settings).predictions.checkpoint()
    return score_predictions(predictions_df, data.n_predictors)


def metric_stability(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Summarise how much each elastic net metric varies across folds."""
    return fold_stability(regression_metrics(spark, data_dir, settings)).drop("model")


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Tune all three model families on `settings.grid`, write the tuning scores, and compare holdout errors."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/model_leaderboard-{uuid4()}"
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    backtest = run_backtest(data, settings, MODELS, nested=False)

    backtest.tuning.write.mode("overwrite").parquet(f"{output_dir}/tuning")
    return rank_models(backtest.predictions).filter(F.col("model") != BASELINE)


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Refit the elastic net before each month with enough history, and compare that month's MAE with the baseline."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    train_row_counts = {}
    for response, months in data.months.items():
        for origin_index in range(settings.min_train_months, len(months)):
            n_rows = sum(month.n_rows for month in months[:origin_index])
            if n_rows >= settings.min_train_rows:
                train_row_counts[
                    TrainingWindow(response, months[origin_index].label_month)
                ] = n_rows
    origins_df = create_lookup_table(
        spark,
        [(*window, n_rows) for window, n_rows in train_row_counts.items()],
        "response string, label_month date, train_rows bigint",
    )

    fitted_models = fit_models(
        data, [Trial(window, ELASTIC_NET) for window in train_row_counts]
    )
    forecasts = [
        Forecast(model, trial.window.cutoff, trial.window.cutoff)
        for trial, model in fitted_models.items()
    ]
    return (
        predict_assets(data, forecasts)
        .join(F.broadcast(origins_df), ["response", "label_month"])
        .groupBy("response", "label_month", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
            F.avg(F.abs(F.col("current_value") - F.col("actual"))).alias(
                "baseline_mae"
            ),
        )
    )


def lag_window_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    max_lags: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compare usable training history and holdout MAE across lag window lengths."""
    ensure_checkpoint_dir(spark)
    cleaned_df = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    groups_df, drivers = compute_groups_and_drivers(tables)
    indicators_df = join_indicator_groups(cleaned_df, groups_df).checkpoint()
    drivers = drivers._replace(vectors=drivers.vectors.checkpoint())

    def evaluate_max_lag(max_lag: int) -> DataFrame:
        data = compact_training(align_panel(indicators_df, drivers, max_lag), settings)
        errors_df = (
            forecast_holdout(data)
            .groupBy("response")
            .agg(
                F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
                F.avg(F.abs(F.col("current_value") - F.col("actual"))).alias(
                    "baseline_mae"
                ),
            )
        )
        return data.coverage.join(errors_df, "response").withColumn(
            "max_lag", F.lit(max_lag)
        )

    comparison_dfs = run_concurrently(
        spark, [partial(evaluate_max_lag, max_lag) for max_lag in max_lags]
    )
    return reduce(DataFrame.unionByName, comparison_dfs).select(
        "response",
        "max_lag",
        "n_predictors",
        "train_months",
        "train_rows",
        "holdout_rows",
        "mae",
        "baseline_mae",
    )


def group_holdout_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare elastic net and baseline holdout MAE per group, using only the rows that both can predict."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    return (
        forecast_holdout(data)
        .dropna(subset=["current_value"])
        .groupBy("response", "group_id")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("asset_id").alias("n_assets"),
            F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
            F.avg(F.abs(F.col("current_value") - F.col("actual"))).alias(
                "baseline_mae"
            ),
        )
        .withColumn("beats_baseline", F.col("mae") < F.col("baseline_mae"))
        .withColumn("enough_rows", F.col("n") >= settings.min_holdout_rows)
    )
