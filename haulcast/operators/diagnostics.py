"""Run statistical diagnostics on the forecasts and assign a validity verdict to each response's model.

The regression diagnostics use an ordinary least squares (OLS) fit of each response on the same month's
predictors, restricted to rows with no missing predictors. The fit uses block elimination: for each block of
predictors, Spark reduces the rows to a small matrix factor, then replaces each row's remaining columns with
their residuals after regression on that block. Fitted values, rank and leverage accumulate across blocks. Each
elimination step is checkpointed once as a panel of a block-triangular factor, which is inverted by substitution,
one block of rows per task. As a result, no task or driver holds the full predictor-by-predictor matrix.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.skew import skew_join
from haulcast.functions.statistics import factorize_designs, pearson
from haulcast.operators.backtests import Backtest, run_backtest, score_predictions
from haulcast.operators.correlations import (
    REDUNDANCY_THRESHOLD,
    strongest_correlations,
    weighted_vectors,
)
from haulcast.operators.features import GROUP_MONTH
from haulcast.operators.predictors import (
    Panel,
    compact_panel,
    build_predictor_catalog,
    screen_predictors,
)
from haulcast.operators.training import (
    EXAMPLE_KEYS,
    TrainingData,
    add_errors,
    compact_training,
)
from haulcast.session import (
    ensure_checkpoint_dir,
    is_data_error,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import BASELINE, RESPONSES, Settings

logger = logging.getLogger(__name__)

SIGNIFICANCE_LEVEL = 0.05
MAX_CONDITION_NUMBER = 1000.0
MIN_SAMPLE_SIZE = 30

# Number of predictors eliminated in each pass of a least-squares fit.
BLOCK = 256

# Substrings of a predictor's name that suggest it is derived from other predictors.
RATIO_KEYWORDS = ("ratio", "razao", "per")


class LeastSquares(NamedTuple):
    """Least-squares fits of several responses on the same predictors.

    Attributes:
        examples: The `fitted` value, `leverage` and design matrix `rank` for each response and group-month.
            Responses with too few rows to fit are omitted.
        n_rows: Number of complete asset-months per response.
        fits: One row per fitted response, with the `explained` sum of squares and either the `condition`
            number or, if requested, each predictor's `vif`.
    """

    examples: DataFrame
    n_rows: dict[str, int]
    fits: pd.DataFrame


# Row schema during block elimination. `values` holds the remaining columns, with the response last.
ROW_SCHEMA = (
    "response string, group_id string, month date, weight double, observed double, values array<double>, "
    "leverage double"
)
STEP_SCHEMA = (
    "response string, condition double, means array<double>, lengths array<double>, "
    "directions array<double>, strengths array<double>, loadings array<double>"
)


class Progress(NamedTuple):
    """State of a fit between elimination steps.

    For each remaining column, `level` is the norm of the component removed by centering, and `spent` is the
    norm of the component explained by earlier blocks.
    """

    spare_rank: int
    level: np.ndarray
    spent: np.ndarray
    lengths: np.ndarray = np.empty(0)
    rank: int = 1


def _solve_block(factor: np.ndarray, size: int, state: Progress) -> dict:
    """Regress a factor's trailing columns on its intercept column and the next `size` columns."""
    singular_values = np.linalg.svd(factor[:, : size + 1], compute_uv=False)
    is_full_rank = len(singular_values) == size + 1 and singular_values[-1] > 0

    means = factor[:, 0] @ factor[:, 1:] / (factor[:, 0] @ factor[:, 0])
    centered = factor[:, 1:] - np.outer(factor[:, 0], means)
    norms = np.hypot.reduce([state.spent[:size], *centered[:, :size]])
    norms[
        norms <= 1e-12 * np.hypot.reduce([state.level[:size], *factor[:, 1 : size + 1]])
    ] = np.inf
    u, s, vt = np.linalg.svd(centered[:, :size] / norms, full_matrices=False)
    rank = min(np.count_nonzero(s > 1e-9), state.spare_rank)
    return {
        "condition": (
            singular_values[0] / singular_values[-1] if is_full_rank else np.inf
        ),
        "means": means,
        "lengths": norms,
        "directions": vt[:rank].ravel(),
        "strengths": s[:rank],
        "loadings": (u[:, :rank].T @ centered[:, size:]).ravel(),
    }


def _apply_elimination_step(
    step: pd.Series, intercept: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply one elimination step to a batch of rows.

    Returns the residualized trailing columns, the rows' whitened coordinates in the block, and their components
    in the block's null space.
    """
    size = len(step["lengths"])
    rank = len(step["strengths"])
    basis = step["directions"].reshape(rank, size)
    centered = values - np.outer(intercept, step["means"])
    scaled = centered[:, :size] / step["lengths"]
    projected = scaled @ basis.T
    whitened = projected / step["strengths"]
    remaining = centered[:, size:] - whitened @ step["loadings"].reshape(
        rank, values.shape[1] - size
    )
    return remaining, whitened, scaled - projected @ basis


def _eliminate_block(
    rows: DataFrame, size: int, states: dict[str, Progress], n_examples: int
) -> tuple[DataFrame, dict[str, Progress], DataFrame]:
    """Eliminate the first `size` remaining columns.

    Returns the updated rows, the updated state per response, and the block's checkpointed factor panel.
    """
    responses = list(states)

    def build_weighted_designs(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        for response, group in batch.groupby("response"):
            matrix = np.column_stack([np.ones(len(group)), np.stack(group["values"])])
            yield responses.index(response), matrix * np.sqrt(
                group[["weight"]].to_numpy()
            )

    def solve_factor(factor: pd.DataFrame) -> pd.DataFrame:
        response = responses[factor["problem"].iloc[0]]
        return pd.DataFrame(
            [
                {
                    "response": response,
                    **_solve_block(np.stack(factor["row"]), size, states[response]),
                }
            ]
        )

    examples = rows.select("response", "weight", "values")
    n_trailing = len(states[responses[0]].spent) - size
    factors = factorize_designs(
        examples, build_weighted_designs, n_examples, size + 1, n_trailing
    )
    factor_panel = (
        factors.groupBy("problem").applyInPandas(solve_factor, STEP_SCHEMA).checkpoint()
    )
    steps = factor_panel.toArrow().to_pandas().set_index("response")

    def apply_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response, group in batch.groupby("response"):
                remaining, whitened, _ = _apply_elimination_step(
                    steps.loc[response], np.ones(len(group)), np.stack(group["values"])
                )
                yield group.assign(
                    values=list(remaining),
                    leverage=group["leverage"] + (whitened**2).sum(axis=1),
                )

    next_states = {}
    for response, state in states.items():
        _, means, norms, _, singular_values, loadings = steps.loc[response]
        next_states[response] = Progress(
            spare_rank=state.spare_rank - len(singular_values),
            level=np.hypot(state.level[size:], means[size:] * math.sqrt(n_examples)),
            spent=np.hypot.reduce(
                [
                    state.spent[size:],
                    *loadings.reshape(len(singular_values), n_trailing),
                ]
            ),
            lengths=np.append(state.lengths, norms),
            rank=state.rank + len(singular_values),
        )
    return rows.mapInPandas(apply_steps, ROW_SCHEMA), next_states, factor_panel


def _invert_factor(
    factor_panels: list[DataFrame], response: str, n_predictors: int, n_rows: int
) -> DataFrame:
    """Invert a design matrix's factor, returning one row per design `column` (column 0 is the intercept).

    Each row starts as a unit vector and is transformed by the elimination steps from its own block onward.
    `inverse_gram` is its squared norm, which is a diagonal entry of the inverse Gram matrix. `slack` is its
    squared null-space component, which measures the column's involvement in linear dependencies. Each task
    applies the checkpointed panels in order to one block of rows, so no intermediate results are written.
    """

    def substitute_block(
        offset: int, size: int, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        columns = np.arange(offset + (offset > 0), offset + size + 1)
        intercept = (columns == 0).astype(float)
        values = (columns[:, None] == np.arange(offset + 1, n_predictors + 2)).astype(
            float
        )
        coordinates = [
            intercept[:, None] / math.sqrt(n_rows),
            np.zeros((len(columns), offset)),
        ]
        null_sq_norm = 0.0
        for batch in batches:
            for _, step in batch.iterrows():
                values, whitened, null_component = _apply_elimination_step(
                    step, intercept, values
                )
                coordinates.append(whitened)
                null_sq_norm += (null_component**2).sum(axis=1)
        inverse = np.hstack(coordinates)
        result = {
            "column": columns,
            "inverse_gram": (inverse**2).sum(axis=1),
            "slack": null_sq_norm,
            "row": list(inverse),
        }
        yield pd.DataFrame(result)

    blocks = [
        reduce(DataFrame.union, factor_panels[block_index:])
        .where(F.col("response") == response)
        .coalesce(1)
        .mapInPandas(
            partial(
                substitute_block,
                block_index * BLOCK,
                min(BLOCK, n_predictors - block_index * BLOCK),
            ),
            "column long, inverse_gram double, slack double, row array<double>",
        )
        for block_index in range(len(factor_panels))
    ]
    return reduce(DataFrame.union, blocks)


def _spectral_norm(rows: DataFrame) -> float:
    """Return the largest singular value of a matrix stored as a single column of row arrays."""
    return RowMatrix(rows.rdd.map(lambda row: row[0])).computeSVD(1).s[0]


def fit_least_squares(
    panel: Panel, observations: DataFrame, spare_rows: int = 3, with_vif: bool = False
) -> LeastSquares:
    """Regress `observed` on the predictors, separately for each `response`.

    A response is fitted only if it has at least 10 complete rows and at least `spare_rows` more rows than
    predictors.
    """
    n_predictors = len(panel.features)
    response = F.col("response")
    complete_vectors = panel.vectors.where(
        F.forall("values", lambda value: value.isNotNull())
    )
    examples = (
        observations.groupBy(EXAMPLE_KEYS)
        .agg(F.count("*").alias("weight"), F.avg("observed").alias("observed"))
        .join(complete_vectors.hint("merge"), GROUP_MONTH)
        .checkpoint()
    )
    counts = examples.groupBy("response").agg(F.sum("weight"), F.count("*")).collect()
    n_rows = {name: n for name, n, _ in counts}
    n_examples = {
        name: count
        for name, n, count in counts
        if n >= max(10, n_predictors + spare_rows)
    }
    states = {
        name: Progress(count - 1, *np.zeros((2, n_predictors + 1)))
        for name, count in n_examples.items()
    }

    def lookup_by_response(values: dict[str, int]) -> Column:
        return F.coalesce(
            *[F.when(response == name, value) for name, value in values.items()],
            F.lit(1),
        )

    rows = (
        examples.where(response.isin(list(states)))
        .withColumn("values", F.array_append("values", F.col("observed")))
        .withColumn("leverage", 1 / lookup_by_response(n_rows))
    )
    factor_panels = []
    for start in range(0, max(n_predictors, 1) if states else 0, BLOCK):
        rows = rows.checkpoint() if start else rows
        size = min(BLOCK, n_predictors - start)
        rows, states, factor_panel = _eliminate_block(
            rows, size, states, max(n_examples.values())
        )
        factor_panels.append(factor_panel)
    condition_numbers = (
        dict(factor_panels[0].select("response", "condition").collect())
        if len(factor_panels) == 1
        else {}
    )

    def compute_response_condition(name: str) -> float:
        if name in condition_numbers:
            return condition_numbers[name]
        if states[name].rank <= n_predictors:
            return np.inf
        weighted_row = F.transform(
            F.array_prepend("values", 1.0), lambda value: value * F.sqrt("weight")
        )
        inverse = (
            _invert_factor(factor_panels, name, n_predictors, n_rows[name])
            .select("row")
            .checkpoint()
        )
        return _spectral_norm(
            examples.where(response == name).select(weighted_row)
        ) * _spectral_norm(inverse)

    def compute_response_vif(name: str) -> np.ndarray:
        inverse = (
            _invert_factor(factor_panels, name, n_predictors, n_rows[name])
            .where(F.col("column") > 0)
            .drop("row")
        )
        inverse = inverse.toArrow().sort_by("column").to_pandas()
        squared_norms = states[name].lengths ** 2
        is_independent = inverse["slack"] * squared_norms < 1e-9
        return np.where(
            is_independent,
            np.maximum(inverse["inverse_gram"] * squared_norms, 1),
            np.inf,
        )

    fits = pd.DataFrame(
        [
            (
                state.spent[0] ** 2,
                None if with_vif else compute_response_condition(name),
                compute_response_vif(name) if with_vif else None,
            )
            for name, state in states.items()
        ],
        index=list(states),
        columns=["explained", "condition", "vif"],
    )
    fitted = rows.select(
        *EXAMPLE_KEYS,
        (F.col("observed") - F.get("values", 0)).alias("fitted"),
        "leverage",
        lookup_by_response({name: state.rank for name, state in states.items()}).alias(
            "rank"
        ),
    )
    return LeastSquares(fitted, n_rows, fits)


def _same_month_responses(panel: Panel) -> DataFrame:
    return panel.rows.unpivot(
        ["asset_id", *GROUP_MONTH], list(RESPONSES), "response", "observed"
    ).dropna()


def fit_responses(panel: Panel) -> LeastSquares:
    """Regress each response on the same month's predictors."""
    return fit_least_squares(panel, _same_month_responses(panel))


def compute_vif(panel: Panel, settings: Settings = Settings()) -> DataFrame:
    """Compute each predictor's variance inflation factor (VIF): 1 / (1 - R^2) of its regression on the others."""
    all_rows = panel.rows.select(
        F.lit("all").alias("response"), *GROUP_MONTH, F.lit(0.0).alias("observed")
    )
    _, n_rows, fits = fit_least_squares(panel, all_rows, spare_rows=2, with_vif=True)
    vif_values = fits["vif"].get("all", [None] * len(panel.features))
    vif = F.col("vif")
    return (
        create_lookup_table(
            all_rows.sparkSession,
            [
                (feature.predictor, n_rows.get("all", 0), value)
                for feature, value in zip(panel.features, vif_values)
            ],
            "predictor string, n_rows bigint, vif double",
        )
        .withColumn(
            "status",
            F.when(vif.isNull(), "insufficient")
            .when(vif > 1e10, "singular")
            .otherwise("ok"),
        )
        .withColumn("vif", F.when(F.col("status") == "ok", vif))
        .withColumn(
            "severity", F.when(vif <= settings.max_vif, "INFO").otherwise("WARNING")
        )
    )


def compute_condition_numbers(least_squares: LeastSquares) -> DataFrame:
    """Return the condition number of each response's unscaled design matrix."""
    examples, n_rows, fits = least_squares
    cond = F.col("condition_number")
    return (
        create_lookup_table(
            examples.sparkSession,
            [
                (response, n_rows.get(response, 0), fits["condition"].get(response))
                for response in RESPONSES
            ],
            "response string, n_rows bigint, condition_number double",
        )
        .withColumn(
            "status",
            F.when(cond.isNull(), "insufficient")
            .when(cond > 1e7, "singular")
            .otherwise("ok"),
        )
        .withColumn("condition_number", F.when(F.col("status") == "ok", cond))
        .withColumn(
            "severity",
            F.when(cond <= MAX_CONDITION_NUMBER, "INFO").otherwise("WARNING"),
        )
    )


def compute_residuals(panel: Panel, least_squares: LeastSquares) -> DataFrame:
    """Return the `fitted` value, `residual` and `leverage` for each response and asset-month."""
    max_rows = max(least_squares.n_rows.values(), default=0)
    joined = skew_join(
        _same_month_responses(panel),
        least_squares.examples,
        EXAMPLE_KEYS,
        ["asset_id"],
        max_rows,
    )
    return joined.withColumn(
        "residual", F.col("observed") - F.col("fitted")
    ).checkpoint()


def compute_influence(residuals: DataFrame, n_predictors: int) -> DataFrame:
    """Compute the studentized residual and Cook's distance for each asset-month.

    Flags outliers (absolute studentized residual > 3) and influential rows (Cook's distance > 4 / n), using the
    conventional thresholds.
    """
    residual = F.col("residual")
    leverage = F.col("leverage")
    studentized = F.col("studentized")
    residual_stats = residuals.groupBy("response").agg(
        F.count("*").alias("n"),
        F.sqrt(F.sum(residual * residual) / (F.count("*") - F.max("rank"))).alias("s"),
    )
    is_defined = (F.col("s") >= 1e-9) & (1 - leverage >= 1e-9)
    cooks_distance = F.try_divide(
        studentized * studentized * leverage, (n_predictors + 1) * (1 - leverage)
    )
    return (
        residuals.join(F.broadcast(residual_stats), "response")
        .withColumn(
            "studentized",
            F.when(is_defined, residual / (F.col("s") * F.sqrt(1 - leverage))),
        )
        .withColumn("cooks_distance", cooks_distance)
        .withColumn("is_outlier", F.abs(studentized) > 3)
        .withColumn("is_influential", F.col("cooks_distance") > 4 / F.col("n"))
        .fillna(False)
        .select(
            "response",
            "asset_id",
            "month",
            "fitted",
            "leverage",
            "studentized",
            "cooks_distance",
            "is_outlier",
            "is_influential",
        )
    )


def compute_breusch_pagan(
    panel: Panel, least_squares: LeastSquares, residuals: DataFrame
) -> DataFrame:
    """Run the Breusch-Pagan heteroscedasticity test by regressing the squared residuals on the predictors."""
    squared_residuals = residuals.withColumn(
        "observed", F.col("residual") * F.col("residual")
    )
    explained_ss = fit_least_squares(panel, squared_residuals).fits["explained"]
    residual_stats = squared_residuals.groupBy("response").agg(
        F.avg("observed").alias("mean_square"), F.var_pop("observed").alias("variance")
    )
    auxiliary_fits = create_lookup_table(
        residuals.sparkSession,
        [
            (name, least_squares.n_rows.get(name, 0), explained_ss.get(name))
            for name in RESPONSES
        ],
        "response string, n_rows bigint, explained double",
    )
    rmse = F.sqrt("mean_square")
    statistic = F.col("statistic")
    is_testable = (rmse >= 1e-9) & (F.sqrt("variance") > 1e-10 * F.col("mean_square"))
    # Compute the chi-squared p-value with the regularized gamma function from Commons Math, which ships with Spark.
    gamma_method = [
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
    ]
    p_value = F.reflect(
        *gamma_method, F.lit(len(panel.features) / 2), statistic / 2
    ).cast("double")
    return (
        auxiliary_fits.join(residual_stats, "response", "left")
        .select(
            "response",
            "n_rows",
            F.when(is_testable, rmse).alias("residual_rmse"),
            F.when(is_testable, F.col("explained") / F.col("variance")).alias(
                "statistic"
            ),
        )
        .withColumn("p_value", F.when(statistic.isNotNull(), p_value))
        .withColumn(
            "status", F.when(statistic.isNull(), "insufficient").otherwise("ok")
        )
        .withColumn(
            "severity",
            F.when(F.col("p_value") >= SIGNIFICANCE_LEVEL, "INFO").otherwise("WARNING"),
        )
    )


def compute_autocorrelation(predictions: DataFrame) -> DataFrame:
    """Compute the Durbin-Watson statistic and lag-1 autocorrelation of each asset's forecast errors.

    Both are reported for the holdout and overall. `predictions` must contain one model per response.
    """
    keys = ["response", "scope", "asset_id"]
    scopes = F.when(F.col("split") == "holdout", F.lit(["holdout", "all"])).otherwise(
        F.lit(["all"])
    )
    error = F.col("error")
    lagged_error = F.col("previous")
    has_variance = F.min("error") < F.max("error")
    durbin_watson = F.try_divide(
        F.sum((error - lagged_error) ** 2), F.sum(error * error)
    )
    return (
        add_errors(predictions)
        .withColumn("scope", F.explode(scopes))
        .withColumn(
            "previous",
            F.lag(error).over(Window.partitionBy(keys).orderBy("label_month")),
        )
        .groupBy(keys)
        .agg(
            F.count("*").cast("int").alias("n"),
            F.when(has_variance, durbin_watson).alias("durbin_watson"),
            pearson(error, lagged_error).alias("autocorrelation"),
            F.when(has_variance, "ok").otherwise("insufficient").alias("status"),
        )
        .withColumn("durbin_watson_warns", ~F.col("durbin_watson").between(1, 3))
        .withColumn("autocorrelation_warns", F.abs("autocorrelation") > 0.5)
    )


def _run_in_turn(checks: dict[Callable[[], DataFrame], list[str]]) -> list[tuple]:
    """Run the checks and return their results as (response, diagnostic, value, failure) tuples.

    Data errors are recorded as check failures. Other errors, such as cluster failures, are re-raised.
    """
    results = []
    for check, diagnostic_names in checks.items():
        try:
            result_df = check()
            if "response" not in result_df.columns:
                result_df = result_df.withColumn(
                    "response", F.explode(F.lit(list(RESPONSES)))
                )
            rows, failure = {
                row.response: row.asDict() for row in result_df.collect()
            }, None
        except Exception as error:
            if not is_data_error(error):
                raise
            logger.exception("The %s check failed", check.__name__)
            rows, failure = {}, f"the check failed: {error}"
        for response in RESPONSES:
            results += [
                (response, name, rows.get(response, {}).get(name), failure)
                for name in diagnostic_names
            ]
    return results


def check_design_matrix(panel: Panel) -> list[tuple]:
    """Run the checks that do not need a forecast model. Singular results are reported as infinity."""
    inf_if_singular = F.when(F.col("status") == "singular", float("inf"))
    get_least_squares = cache(lambda: fit_responses(panel))
    get_residuals = cache(lambda: compute_residuals(panel, get_least_squares()))

    def count_samples() -> DataFrame:
        return panel.rows.agg(F.count("*").alias("sample"))

    def summarize_vif() -> DataFrame:
        return compute_vif(panel).agg(
            F.max(inf_if_singular.otherwise(F.col("vif"))).alias("vif")
        )

    def summarize_correlation() -> DataFrame:
        correlations = strongest_correlations(
            weighted_vectors(panel), len(panel.features)
        )
        return correlations.agg(F.max("max_abs_correlation").alias("correlation"))

    def summarize_conditioning() -> DataFrame:
        result_df = compute_condition_numbers(get_least_squares())
        return result_df.withColumn(
            "condition_number", inf_if_singular.otherwise(F.col("condition_number"))
        )

    def summarize_heteroscedasticity() -> DataFrame:
        result_df = compute_breusch_pagan(panel, get_least_squares(), get_residuals())
        return result_df.withColumnRenamed("p_value", "breusch_pagan")

    def summarize_influence() -> DataFrame:
        influence = compute_influence(get_residuals(), len(panel.features)).dropna(
            subset=["studentized"]
        )
        return influence.groupBy("response").agg(
            F.count_if("is_outlier").alias("outliers"),
            F.count_if("is_influential").alias("influence"),
        )

    # Checks that share the cached least-squares fit run sequentially; the independent groups run concurrently.
    check_groups = [
        {
            summarize_heteroscedasticity: ["residual_rmse", "breusch_pagan"],
            summarize_conditioning: ["condition_number"],
            summarize_influence: ["outliers", "influence"],
        },
        {count_samples: ["sample"], summarize_vif: ["vif"]},
        {summarize_correlation: ["correlation"]},
    ]
    group_results = run_concurrently(
        panel.rows.sparkSession,
        [partial(_run_in_turn, checks) for checks in check_groups],
    )
    return [result for results in group_results for result in results]


def run_diagnostics(
    panel: Panel,
    predictions: DataFrame,
    settings: Settings = Settings(),
    design_results: list[tuple] | None = None,
) -> DataFrame:
    """Run all diagnostic checks. `predictions` must contain one model per response.

    Pass the output of `check_design_matrix` as `design_results` to avoid recomputing it. A check that raises a
    data error is reported with severity ERROR, so a model that could not be checked is never approved.
    """
    spark = predictions.sparkSession

    def summarize_autocorrelation() -> DataFrame:
        holdout_stats = compute_autocorrelation(predictions).where(
            F.col("scope") == "holdout"
        )
        return holdout_stats.groupBy("response").agg(
            F.sum(F.col("durbin_watson_warns").cast("int")).alias("durbin_watson"),
            F.sum(F.col("autocorrelation_warns").cast("int")).alias("autocorrelation"),
        )

    autocorrelation_results = _run_in_turn(
        {summarize_autocorrelation: ["durbin_watson", "autocorrelation"]}
    )
    results = create_lookup_table(
        spark,
        [*(design_results or check_design_matrix(panel)), *autocorrelation_results],
        "response string, diagnostic string, value double, failure string",
    )
    value = F.col("value")
    rules = {
        "sample": (F.lit(False), "asset-months in the panel"),
        "vif": (value > settings.max_vif, "largest variance inflation factor"),
        "correlation": (
            value >= REDUNDANCY_THRESHOLD,
            "largest absolute correlation between two predictors",
        ),
        "residual_rmse": (F.lit(False), "root mean squared residual of the linear fit"),
        "breusch_pagan": (
            value < SIGNIFICANCE_LEVEL,
            "p-value of the test for constant residual spread",
        ),
        "condition_number": (
            value > MAX_CONDITION_NUMBER,
            "condition number of the linear design",
        ),
        "outliers": (value > 0, "asset-months with a studentized residual beyond 3"),
        "influence": (value > 0, "asset-months with a Cook's distance above 4 / n"),
        "durbin_watson": (
            value > 0,
            "assets whose holdout errors have a Durbin-Watson value outside 1 to 3",
        ),
        "autocorrelation": (
            value > 0,
            "assets whose holdout errors have an autocorrelation beyond 0.5",
        ),
    }
    diagnostic = F.col("diagnostic")
    is_warning = F.coalesce(
        *[F.when(diagnostic == name, rule) for name, (rule, _) in rules.items()]
    )
    description = F.coalesce(
        *[F.when(diagnostic == name, text) for name, (_, text) in rules.items()]
    )
    status = (
        F.when(F.col("failure").isNotNull(), "error")
        .when(value == float("inf"), "singular")
        .when(
            value.isNull() | ((diagnostic == "sample") & (value < MIN_SAMPLE_SIZE)),
            "insufficient",
        )
        .otherwise("ok")
    )
    severity = (
        F.when(status == "error", "ERROR")
        .when(is_warning | (status != "ok"), "WARNING")
        .otherwise("INFO")
    )
    report = results.select(
        "response",
        "diagnostic",
        F.when(status != "singular", value).alias("value"),
        status.alias("status"),
        severity.alias("severity"),
        F.coalesce("failure", description).alias("message"),
    )
    relation_warnings = [
        (
            response,
            f"algebra_{index}",
            None,
            "ok",
            "WARNING",
            f"declared relation: {relation}",
        )
        for response in RESPONSES
        for index, relation in enumerate(settings.algebraic_relations, start=1)
    ]
    ratio_features = sorted(
        {
            feature.name
            for feature in panel.features
            if any(word in feature.name.lower() for word in RATIO_KEYWORDS)
        }
    )
    if ratio_features and not relation_warnings:
        message = f"features named like ratios of others: {', '.join(ratio_features)}"
        relation_warnings = [
            (response, "algebra", float(len(ratio_features)), "ok", "WARNING", message)
            for response in RESPONSES
        ]
    return report.unionByName(
        create_lookup_table(
            spark, relation_warnings, report.schema.toNullable().toDDL()
        )
    )


def assign_verdicts(
    metrics: DataFrame,
    diagnostics: DataFrame,
    predictors: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Assign each response a `verdict` and the first matching `reason`, evaluated from most to least severe.

    `metrics` contains the baseline and one model per response. `predictors` has one row per response and
    predictor with its `leakage_risk` and `semantic_status`.
    """
    is_candidate = F.col("model") != BASELINE
    is_holdout = F.col("fold") == "final"
    metric_summary = metrics.groupBy("response").agg(
        F.bool_or(is_candidate & is_holdout).alias("has_holdout"),
        *[
            F.max(F.when(is_candidate & is_holdout, F.col(name))).alias(name)
            for name in ("mae", "r2", "mape")
        ],
        F.max(F.when(~is_candidate & is_holdout, F.col("mae"))).alias("baseline_mae"),
        F.stddev_pop(F.when(is_candidate & ~is_holdout, F.col("mae"))).alias(
            "mae_stddev"
        ),
    )
    is_vif = F.col("diagnostic") == "vif"
    diagnostic_summary = diagnostics.groupBy("response").agg(
        F.max(F.when(is_vif, F.col("value"))).alias("max_vif"),
        F.bool_or(is_vif & (F.col("status") == "singular")).alias("is_singular"),
        F.bool_or(F.col("status") == "insufficient").alias("is_insufficient"),
        F.bool_or(F.col("severity") == "ERROR").alias("has_error"),
        F.bool_or(F.col("severity") == "WARNING").alias("has_warning"),
    )
    predictor_flags = predictors.groupBy("response").agg(
        F.bool_or(F.col("leakage_risk").isin("alto", "confirmado")).alias("leaks"),
        F.bool_or(F.col("semantic_status") != "confirmado").alias("is_unconfirmed"),
    )

    violations = F.array(
        F.when(F.col("r2") < settings.min_r2, f"r2 below {settings.min_r2}"),
        F.when(F.col("mape") > settings.max_mape, f"mape above {settings.max_mape}"),
        F.when(
            F.col("metric_cv") > settings.max_metric_cv,
            f"metric_cv above {settings.max_metric_cv}",
        ),
        F.when(
            (F.col("max_vif") > settings.max_vif) | F.col("is_singular"),
            f"vif above {settings.max_vif}",
        ),
    )
    beats_baseline = F.col("mae") < F.col("baseline_mae") * (
        1 - settings.min_baseline_improvement
    )
    reason = (
        F.when(~F.col("has_holdout"), "no_holdout")
        .when(~beats_baseline.eqNullSafe(True), "baseline")
        .when(F.size("violations") > 0, "thresholds")
        .when(F.col("leaks"), "leakage")
        .when(F.col("is_insufficient"), "insufficient")
        .when(F.col("has_error"), "severe")
        .when(F.col("is_unconfirmed"), "unconfirmed")
        .when(F.col("has_warning"), "warning")
        .otherwise("passed")
    )
    verdict = (
        F.when(F.col("reason") == "passed", "VALIDO")
        .when(F.col("reason") == "warning", "PARCIALMENTE_VALIDO")
        .when(F.col("reason") == "unconfirmed", "DESCOBERTA_EXPLORATORIA")
        .otherwise("INVALIDO")
    )
    return (
        create_lookup_table(
            metrics.sparkSession,
            [(response,) for response in RESPONSES],
            "response string",
        )
        .join(metric_summary, "response", "left")
        .join(diagnostic_summary, "response", "left")
        .join(predictor_flags, "response", "left")
        .fillna(False)
        .withColumn("metric_cv", F.try_divide("mae_stddev", "mae"))
        .withColumn("violations", F.array_compact(violations))
        .withColumn("reason", reason)
        .withColumn("verdict", verdict)
        .select(
            "response",
            "verdict",
            "reason",
            "mae",
            "baseline_mae",
            "r2",
            "mape",
            "metric_cv",
            "max_vif",
            "violations",
        )
    )


def evaluate_elastic_net(
    panel: Panel,
    training_data: TrainingData,
    backtest: Backtest,
    field_dictionary: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Score an elastic net backtest, run diagnostics and assign verdicts.

    Assumes that every response uses all predictors.
    """
    predictions = backtest.predictions.checkpoint()
    metrics = score_predictions(predictions, training_data.n_predictors)
    diagnostics = run_diagnostics(
        panel, predictions.where(F.col("model") != BASELINE), settings
    )
    screened = screen_predictors(
        build_predictor_catalog(field_dictionary.sparkSession, panel.features),
        field_dictionary,
    )
    predictors = screened.withColumn("response", F.explode(F.lit(list(RESPONSES))))
    return assign_verdicts(metrics, diagnostics, predictors, settings)


# Jobs


def variance_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the VIF of each lagged driver mean to detect multicollinearity, which makes coefficients unreliable."""
    return compute_vif(compact_panel(spark, data_dir, settings), settings)


def condition_number(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the condition number of each response's OLS fit, which measures sensitivity to small data changes."""
    panel = compact_panel(spark, data_dir, settings)
    return compute_condition_numbers(fit_responses(panel))


def ols_influence(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag the asset-months that are outliers or influential observations in each response's OLS fit."""
    panel = compact_panel(spark, data_dir, settings)
    least_squares = fit_responses(panel)
    return compute_influence(
        compute_residuals(panel, least_squares), len(panel.features)
    )


def breusch_pagan(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Test whether the variance of each response's OLS residuals depends on the predictors (heteroscedasticity)."""
    panel = compact_panel(spark, data_dir, settings)
    least_squares = fit_responses(panel)
    return compute_breusch_pagan(
        panel, least_squares, compute_residuals(panel, least_squares)
    )


def residual_autocorrelation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check each asset's elastic net forecast errors for month-to-month autocorrelation."""
    training_data = compact_training(compact_panel(spark, data_dir, settings), settings)
    predictions = run_backtest(training_data, settings).predictions.where(
        F.col("model") != BASELINE
    )
    is_warning = (
        (F.col("status") != "ok")
        | F.col("durbin_watson_warns")
        | F.col("autocorrelation_warns")
    )
    return (
        compute_autocorrelation(predictions)
        .withColumn("severity", F.when(is_warning, "WARNING").otherwise("INFO"))
        .drop("durbin_watson_warns", "autocorrelation_warns")
    )


def jarque_bera(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the Jarque-Bera normality test on each model's out-of-sample errors, using their skewness and kurtosis."""
    training_data = compact_training(compact_panel(spark, data_dir, settings), settings)
    has_variance = F.min("error") < F.max("error")
    return (
        add_errors(run_backtest(training_data, settings).predictions)
        .groupBy("response", "model", "split")
        .agg(
            F.count("error").alias("n"),
            F.when(has_variance, F.skewness("error")).alias("skewness"),
            F.when(has_variance, F.kurtosis("error")).alias("excess_kurtosis"),
        )
        .withColumn(
            "statistic",
            F.col("n")
            / 6
            * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4),
        )
        .withColumn("p_value", F.exp(-F.col("statistic") / 2))
        .withColumn("normal", F.col("p_value") >= SIGNIFICANCE_LEVEL)
    )


def diagnostics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the results of all statistical checks, one row per response and check."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/diagnostics_report-{uuid4()}"
    panel = compact_panel(spark, data_dir, settings)
    predictions = run_backtest(
        compact_training(panel, settings), settings, nested=False
    ).predictions

    report = run_diagnostics(
        panel, predictions.where(F.col("model") != BASELINE), settings
    )
    report.write.mode("overwrite").parquet(f"{output_dir}/diagnostics")
    return spark.read.parquet(f"{output_dir}/diagnostics")


def classify_validity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the validity verdict and any threshold violations for each response's elastic net model."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/classify_validity-{uuid4()}"
    field_dictionary = spark.read.parquet(f"{data_dir}/field_dictionary.parquet")
    panel = compact_panel(spark, data_dir, settings)
    training_data = compact_training(panel, settings)

    verdicts = evaluate_elastic_net(
        panel,
        training_data,
        run_backtest(training_data, settings),
        field_dictionary,
        settings,
    )
    verdicts.write.mode("overwrite").parquet(f"{output_dir}/verdicts")
    return spark.read.parquet(f"{output_dir}/verdicts").drop("violations")
