"""Fit and apply the three model families: elastic net, random forest and boosted trees.

A backtest needs hundreds of fits that differ only in response, training months and hyperparameters, so they are
batched: one aggregation computes the medians of all training windows, the linear models share their passes over
the data, and so do the tree ensembles. Each model's medians, scaling and bins are computed only from its own
training window. Only the fitted models are collected to the Spark driver.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.gram import GramMatrix, solve_elastic_net_blockwise
from haulcast.functions.matrices import (
    to_matrix,
    split_into_blocks,
    fits_in_block,
    reduce_column_blocks,
)
from haulcast.functions.skew import skew_join
from haulcast.functions.statistics import (
    MATRIX_CELLS,
    constant_array,
    factorize_designs,
    running_weights,
    weighted_median,
)
from haulcast.operators.features import Feature
from haulcast.operators.predictors import (
    compact_panel,
    build_predictor_catalog,
    wide_panel,
)
from haulcast.operators.training import (
    EXAMPLE_KEYS,
    TrainingData,
    TrainingWindow,
    Trial,
    compact_training,
    wide_training,
)
from haulcast.operators.trees import DeepEnsemble, Ensemble, fit_ensembles
from haulcast.session import (
    ensure_checkpoint_dir,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import FOCUS_RESPONSES, Candidate, DataValidationError, Settings

logger = logging.getLogger(__name__)

ELASTIC_NET = Candidate("elastic_net", alpha=1.0, l1_ratio=0.5)
RANDOM_FOREST = Candidate("random_forest", n_trees=50, max_depth=5)
BOOSTED_TREES = Candidate("boosted_trees", n_trees=100, max_depth=5)

# Sentinel dates before and after every valid month.
BEGINNING = date(1899, 12, 1)
END = date(2200, 2, 1)

# Initial number of predictors in the elastic net's working set. Each further pass can at most double it.
WORKING_SET = 128

# Maximum number of doubles in a working set's matrix factor for a single task. Larger problems are solved blockwise.
MAX_FACTOR_CELLS = MATRIX_CELLS


class NoModelError(ArithmeticError):
    """Raised when none of the trials could be fitted."""


class LinearModel(NamedTuple):
    """A linear model on standardized predictors. Scaling is arbitrary for predictors with a zero coefficient."""

    intercept: float
    centers: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        # Avoid a matrix product, whose floating-point rounding depends on the row's position in the batch.
        terms = (np.ascontiguousarray(x) - self.centers) * (
            self.coefficients / self.scales
        )
        return self.intercept + terms.sum(axis=1)


LINEAR_SCHEMA = "intercept double, centers array<double>, scales array<double>, coefficients array<double>"


class FittedModel(NamedTuple):
    """A fitted learner with its predictor names and the medians used to impute nulls."""

    trial: Trial
    predictors: list[str]
    medians: np.ndarray
    learner: LinearModel | Ensemble | DeepEnsemble

    def self_contained(self) -> "FittedModel":
        """Return the model without references to the session's checkpoint directory, as required for saving."""
        return (
            self._replace(learner=self.learner.grafted())
            if isinstance(self.learner, DeepEnsemble)
            else self
        )


# `fit_models`, or a drop-in replacement that caches earlier fits.
Fitter = Callable[[TrainingData, Sequence[Trial], Settings], dict[Trial, FittedModel]]


class Forecast(NamedTuple):
    """A model and the inclusive range of label months to predict."""

    model: FittedModel
    first_month: date = BEGINNING
    last_month: date = END


# Imputation and scaling


def _repartition_examples(data: TrainingData, n_examples: int) -> DataFrame:
    """Repartition the examples by key, sizing partitions by cell count because each row explodes into many values."""
    n_cells = n_examples * len(data.features)
    n_partitions = math.ceil(max(1, min(n_cells / 200_000, 32), n_cells / MATRIX_CELLS))
    return data.examples.repartition(n_partitions, *EXAMPLE_KEYS)


def _explode_examples_by_window(
    data: TrainingData, windows: Sequence[TrainingWindow]
) -> DataFrame:
    """Return one row per example and training window containing it, with the window index in `problem`."""
    windows_df = create_lookup_table(
        data.examples.sparkSession,
        [(window_idx, *window) for window_idx, window in enumerate(windows)],
        "problem int, response string, cutoff date",
    )
    examples = _repartition_examples(
        data, sum(data.n_examples(*window) for window in windows)
    )
    return examples.join(F.broadcast(windows_df), "response").where(
        F.col("label_month") < F.col("cutoff")
    )


def _compute_medians_by_blocks(
    nested: DataFrame,
    positions: Sequence[list[int]],
    row_counts: Sequence[int],
    suffixes: Sequence[str],
) -> DataFrame:
    """Compute weighted medians by shuffling predictors in packed column blocks and sorting one column at a time.

    `nest` identifies a response's group of nested training windows.
    """
    blocks = [
        (nest, block)
        for nest, cols in enumerate(positions)
        for block in split_into_blocks(cols, row_counts[nest])
    ]

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = to_matrix(batch["values"])
        nest_ids = batch["nest"].to_numpy()
        metadata = np.vstack(
            [batch["weight"].to_numpy(), batch["first_window"].to_numpy()]
        )
        rows = {
            nest: np.flatnonzero(nest_ids == nest)
            for nest in np.unique(nest_ids).tolist()
        }
        for block_idx, (nest, cols) in enumerate(blocks):
            if nest in rows:
                yield block_idx, np.vstack(
                    [metadata[:, rows[nest]], x[np.ix_(rows[nest], cols)].T]
                )

    def reduce_block(block_idx: int, chunks: list[np.ndarray]) -> dict:
        (nest, cols), (weights, first_windows) = blocks[block_idx], np.hstack(
            [chunk[:2] for chunk in chunks]
        )
        medians = np.zeros((len(suffixes), len(cols)))
        for col_idx in range(len(cols)):
            values = np.concatenate([chunk[2 + col_idx] for chunk in chunks])
            order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
            sorted_weights = weights[order]
            sorted_windows = first_windows[order]
            for window_idx in range(len(suffixes) if len(order) else 0):
                cum_weights = np.cumsum(sorted_weights * (sorted_windows <= window_idx))
                if cum_weights[-1]:
                    middle = [
                        cum_weights.searchsorted(cum_weights[-1] / 2, side)
                        for side in ("left", "right")
                    ]
                    low, high = values[order[middle]]
                    medians[window_idx, col_idx] += (
                        low if low == high else (low + high) / 2
                    )
        return {"nest": np.full(len(cols), nest), "position": cols} | dict(
            zip(suffixes, medians)
        )

    schema = ", ".join(
        ["nest long, position long", *[f"{suffix} double" for suffix in suffixes]]
    )
    return reduce_column_blocks(
        nested,
        split_batch,
        reduce_block,
        [row_counts[nest] * (len(cols) + 2) for nest, cols in blocks],
        schema,
    )


def _compute_medians_by_ranges(nested: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Compute weighted medians of predictors too large for one task: sum weights per value, then sort by range."""
    keys = ["nest", "position"]
    weights = [
        F.sum(
            F.when(F.col("first_window") <= window_idx, F.col("weight")).otherwise(0)
        ).alias(f"weight{suffix}")
        for window_idx, suffix in enumerate(suffixes)
    ]
    return (
        nested.select(
            "nest",
            "first_window",
            "weight",
            F.posexplode("values").alias("position", "value"),
        )
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(*weights)
        .transform(running_weights, keys, None, suffixes)
        .groupBy(keys)
        .agg(
            *[
                F.zeroifnull(weighted_median(suffix)).alias(suffix)
                for suffix in suffixes
            ]
        )
    )


def compute_medians(
    data: TrainingData, windows: Iterable[TrainingWindow]
) -> dict[TrainingWindow, np.ndarray]:
    """Return each window's exact median of every predictor its response uses, or 0 if the predictor is all null.

    A response's windows are nested, so each value is shuffled only once. It is tagged with the first window that
    contains its label month and counts toward that window and all later ones. A single sort per predictor then
    gives the medians of all windows.
    """
    cutoffs = defaultdict(list)
    for response, cutoff in sorted(set(windows)):
        cutoffs[response].append(cutoff)
    if not cutoffs:
        return {}
    cutoffs_df = create_lookup_table(
        data.examples.sparkSession,
        [(nest, *entry) for nest, entry in enumerate(cutoffs.items())],
        "nest int, response string, cutoffs array<date>",
    )
    row_counts = [
        data.n_examples(response, dates[-1]) for response, dates in cutoffs.items()
    ]
    suffixes = [
        f"_{window_idx}" for window_idx in range(max(map(len, cutoffs.values())))
    ]
    first_window = F.size(
        F.filter("cutoffs", lambda cutoff: cutoff <= F.col("label_month"))
    )
    nested = (
        data.examples.join(F.broadcast(cutoffs_df), "response")
        .where(F.col("label_month") < F.array_max("cutoffs"))
        .select("nest", first_window.alias("first_window"), "weight", "values")
    )
    if fits_in_block(max(row_counts)):
        medians_df = _compute_medians_by_blocks(
            nested,
            [data.positions[response] for response in cutoffs],
            row_counts,
            suffixes,
        )
    else:
        medians_df = _compute_medians_by_ranges(nested, suffixes)
    medians_df = medians_df.toArrow().to_pandas()
    medians = np.zeros((len(cutoffs), len(data.features), len(suffixes)))
    medians[medians_df["nest"], medians_df["position"]] = medians_df[suffixes]
    return {
        TrainingWindow(response, cutoff): medians[
            nest, data.positions[response], window_idx
        ]
        for nest, (response, dates) in enumerate(cutoffs.items())
        for window_idx, cutoff in enumerate(dates)
    }


def compute_scaling_stats(
    data: TrainingData, medians: dict[TrainingWindow, np.ndarray]
) -> DataFrame:
    """Return the null count and post-imputation mean and population standard deviation per window and predictor."""
    medians_df = create_lookup_table(
        data.examples.sparkSession,
        [
            (window_idx, position, median)
            for window_idx, (window, values) in enumerate(medians.items())
            for position, median in zip(data.positions[window.response], values)
        ],
        "problem int, position int, median double",
    )
    # Moments about the median avoid precision loss and are exactly zero for a constant predictor.
    offset = F.coalesce(F.col("value") - F.col("median"), F.lit(0.0))
    weight = F.col("weight")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    return (
        _explode_examples_by_window(data, list(medians))
        .select(
            "problem",
            "response",
            "weight",
            F.posexplode("values").alias("position", "value"),
        )
        .join(F.broadcast(medians_df), ["problem", "position"])
        .groupBy("problem", "response", "position", "median")
        .agg(
            F.sum(F.when(F.col("value").isNull(), weight).otherwise(0)).alias(
                "n_imputed"
            ),
            (F.col("median") + mean_offset).alias("center"),
            F.when(variance > 0, F.sqrt(variance)).otherwise(1.0).alias("scale"),
        )
    )


def impute_values(positions: Sequence[int], medians: np.ndarray) -> Column:
    """Select the given positions from the `values` array and impute nulls with the medians."""
    return F.zip_with(
        constant_array(positions, "int"),
        constant_array(medians, "double"),
        lambda position, median: F.coalesce(F.get("values", position), median),
    )


# Elastic net


def solve_elastic_net(
    x: np.ndarray, y: np.ndarray, l1_penalty: float, l2_penalty: float
) -> np.ndarray:
    """Return the w that minimizes ||y - xw||^2 / 2 + l1_penalty * ||w||_1 + l2_penalty * ||w||^2 / 2.

    Uses Newton's method on the dual problem, whose variable is the residual (Boschi, Reimherr and Chiaromonte,
    2020). The dual is piecewise quadratic, so a full step that changes no coefficient's sign reaches the exact
    optimum, even with perfectly collinear predictors.
    """

    def compute_coefficients(residual: np.ndarray) -> np.ndarray:
        correlation = x.T @ residual
        return (
            correlation - np.clip(correlation, -l1_penalty, l1_penalty)
        ) / l2_penalty

    def dual_objective(residual: np.ndarray) -> float:
        return (
            residual @ (residual / 2 - y)
            + l2_penalty * np.sum(compute_coefficients(residual) ** 2) / 2
        )

    residual = np.zeros_like(y)
    for _ in range(1000):
        w = compute_coefficients(residual)
        x_active = x[:, w != 0]
        neg_gradient = y - x @ w - residual
        # Both branches give the same Newton step, so solve the smaller linear system.
        if x_active.shape[1] < len(y):
            gram = x_active.T @ x_active + l2_penalty * np.eye(x_active.shape[1])
            step = neg_gradient - x_active @ np.linalg.solve(
                gram, x_active.T @ neg_gradient
            )
        else:
            step = np.linalg.solve(
                np.eye(len(y)) + x_active @ x_active.T / l2_penalty, neg_gradient
            )
        w_next = compute_coefficients(residual + step)
        expected_decrease = neg_gradient @ step
        if np.array_equal(np.sign(w_next), np.sign(w)) or expected_decrease <= 1e-24 * (
            y @ y
        ):
            return w_next
        # Backtracking line search: halve the step until the dual objective decreases sufficiently.
        step_size = 1.0
        baseline = dual_objective(residual) + 1e-14 * (y @ y)
        while (
            dual_objective(residual + step_size * step)
            > baseline - 0.1 * step_size * expected_decrease
        ):
            step_size /= 2
        residual = residual + step_size * step
    raise ArithmeticError("the elastic net did not converge")


def _iter_window_batches(
    batch: pd.DataFrame,
    medians: dict[TrainingWindow, np.ndarray],
    positions: dict[str, list[int]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's index and the median-centered predictors, labels and weights of its rows in the batch."""
    for response, examples in batch.groupby("response"):
        x = np.stack(examples["values"])[:, positions[response]]
        labels = examples["label"].to_numpy()
        weights = examples["weight"].to_numpy(float)
        for window_idx, window in enumerate(medians):
            if window.response == response:
                mask = (examples["label_month"] < window.cutoff).to_numpy()
                # Centering on the median makes imputed nulls and constant predictors exactly zero.
                yield window_idx, np.nan_to_num(x[mask] - medians[window]), labels[
                    mask
                ], weights[mask]


def _solve_working_sets(
    data: TrainingData,
    trials: Sequence[Trial],
    medians: dict[TrainingWindow, np.ndarray],
    working_sets: dict[TrainingWindow, np.ndarray],
) -> dict[Trial, LinearModel]:
    """Factorize all windows' design matrices in one pass and solve each trial on its window's working set."""
    windows, positions = list(medians), data.positions

    def build_design_matrices(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        for window_idx, x, labels, weights in _iter_window_batches(
            batch, medians, positions
        ):
            design = np.column_stack(
                [np.ones(len(x)), x[:, working_sets[windows[window_idx]]], labels]
            )
            yield window_idx, design * np.sqrt(weights)[:, None]

    def solve_window(factor: pd.DataFrame) -> pd.DataFrame:
        window = windows[factor["problem"].iloc[0]]
        matrix = np.stack(factor["row"])
        if not np.isfinite(matrix).all():
            return pd.DataFrame()
        # With a unit-norm intercept column, dot products with it are means and centered column norms are standard
        # deviations. Values are scaled before they are squared, so even extreme values do not overflow.
        matrix /= np.linalg.norm(matrix[:, 0])
        means = matrix[:, 0] @ matrix[:, 1:]
        centered = matrix[:, 1:] - np.outer(matrix[:, 0], means)
        stds = np.hypot.reduce(centered, axis=0, initial=0.0)
        stds[stds == 0] = 1.0
        x = centered[:, :-1] / stds[:-1]
        y = centered[:, -1] / stds[-1]
        y_std = stds[-1]

        working_set = working_sets[window]
        centers = medians[window].copy()
        scales = np.ones(len(medians[window]))
        centers[working_set] += means[:-1]
        scales[working_set] = stds[:-1]
        solutions = []
        for trial_idx, (trial_window, candidate) in enumerate(trials):
            if trial_window == window:
                l1_penalty = candidate.alpha * candidate.l1_ratio
                coefficients = np.zeros(len(scales))
                coefficients[working_set] = y_std * solve_elastic_net(
                    x, y, l1_penalty / y_std, candidate.alpha - l1_penalty
                )
                solutions.append((trial_idx, means[-1], centers, scales, coefficients))
        return pd.DataFrame(solutions, columns=["trial", *LinearModel._fields])

    n_rows = max(data.n_examples(*window) for window in windows)
    examples = data.examples.select(
        "response", "label_month", "weight", "label", "values"
    )
    n_tasks = min(len(windows), examples.sparkSession.sparkContext.defaultParallelism)
    solutions_df = (
        factorize_designs(
            examples,
            build_design_matrices,
            n_rows,
            max(map(len, working_sets.values())) + 2,
        )
        .repartitionById(n_tasks, "problem")
        .groupBy("problem")
        .applyInPandas(solve_window, f"trial int, {LINEAR_SCHEMA}")
    )
    rows = solutions_df.toArrow().to_pandas().itertuples(index=False)
    return {trials[trial_idx]: LinearModel(*fields) for trial_idx, *fields in rows}


def _compute_kkt_violations(
    data: TrainingData,
    models: dict[Trial, LinearModel],
    medians: dict[TrainingWindow, np.ndarray],
) -> dict[TrainingWindow, np.ndarray]:
    """Return each predictor's largest KKT violation across a window's models.

    The violation is the amount by which the absolute gradient of the squared error exceeds the L1 penalty.
    """
    windows, positions = list(medians), data.positions
    candidates = list(dict.fromkeys(trial.candidate for trial in models))
    sum_cols = ["n", "x", "xx", *[f"xr_{i}" for i in range(len(candidates))]]

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for window_idx, x, labels, weights in _iter_window_batches(
                batch, medians, positions
            ):
                window = windows[window_idx]
                totals = [weights.sum(), weights @ x, weights @ x**2]
                for candidate in candidates:
                    model = models.get(Trial(window, candidate))
                    totals.append(
                        weights * (labels - model.predict(x + medians[window])) @ x
                        if model
                        else 0.0
                    )
                yield pd.DataFrame(
                    {"problem": window_idx, "position": np.arange(x.shape[1])}
                    | dict(zip(sum_cols, totals))
                )

    n = F.col("n")
    n_times_std = F.sqrt(F.greatest(n * F.col("xx") - F.col("x") ** 2, F.lit(0.0)))
    violations = [
        F.abs(F.try_divide(name, n_times_std)) - candidate.alpha * candidate.l1_ratio
        for name, candidate in zip(sum_cols[3:], candidates)
    ]
    # If a predictor's squares overflow, report an infinite violation so that the factorization handles it.
    max_violation = F.when(
        n_times_std < float("inf"), F.greatest(F.lit(0.0), *violations)
    ).otherwise(float("inf"))
    violations_df = (
        data.examples.select("response", "label_month", "weight", "label", "values")
        .mapInPandas(
            compute_partial_sums,
            "problem int, position int, "
            + ", ".join(f"{name} double" for name in sum_cols),
        )
        .groupBy("problem", "position")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .groupBy("problem")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", max_violation.alias("pull")))
            )["pull"]
        )
    )
    return {
        windows[window_idx]: np.array(values)
        for window_idx, values in violations_df.collect()
    }


def _solve_dense_window(
    data: TrainingData,
    window: TrainingWindow,
    medians: np.ndarray,
    warm_starts: dict[Trial, LinearModel],
) -> dict[Trial, LinearModel]:
    """Solve a window's trials blockwise on all predictors, warm-starting each from its working-set solution."""
    positions = data.positions
    n_predictors = len(medians)

    def serialize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, x, labels, weights in _iter_window_batches(
                batch, {window: medians}, positions
            ):
                yield pd.DataFrame(
                    {"rows": [np.column_stack([weights, x, labels]).tobytes()]}
                )

    in_window = (F.col("response") == window.response) & (
        F.col("label_month") < window.cutoff
    )
    serialized_df = (
        data.examples.where(in_window)
        .mapInPandas(serialize_batches, "rows binary")
        .checkpoint()
    )
    chunks = serialized_df.rdd.map(
        lambda row: np.frombuffer(row.rows).reshape(-1, n_predictors + 2)
    )

    # Scale each column by its maximum absolute value before squaring, so even extreme values do not overflow.
    max_abs = chunks.map(lambda chunk: np.abs(chunk[:, 1:]).max(axis=0)).treeReduce(
        np.maximum
    )
    max_abs[max_abs == 0] = 1.0
    sums = chunks.map(
        lambda chunk: chunk[:, 0]
        @ np.column_stack([np.ones(len(chunk)), chunk[:, 1:] / max_abs])
    ).treeReduce(np.add)
    n_rows, means = sums[0], sums[1:] / sums[0]
    centered = chunks.map(
        lambda chunk: (chunk[:, 1:] / max_abs - means) * np.sqrt(chunk[:, :1] / n_rows)
    )
    variances, covariances = centered.map(
        lambda z: np.array([(z * z).sum(axis=0), z[:, -1] @ z])
    ).treeReduce(np.add)
    norms = np.where(variances > 0, np.sqrt(variances), 1.0)
    xy = (covariances / norms / norms[-1])[:-1]
    stds = norms * max_abs

    learners = {}
    y_std = stds[-1]
    centers = np.append(medians, 0.0) + means * max_abs
    with GramMatrix(centered.map(lambda z: (z / norms)[:, :-1]), n_predictors) as gram:
        for trial, warm_start in warm_starts.items():
            l1_penalty = trial.candidate.alpha * trial.candidate.l1_ratio
            w = solve_elastic_net_blockwise(
                gram,
                xy,
                l1_penalty / y_std,
                trial.candidate.alpha - l1_penalty,
                warm_start.coefficients / y_std,
            )
            learners[trial] = LinearModel(
                centers[-1], centers[:-1], stds[:-1], y_std * w
            )
    return learners


def _fit_elastic_nets(
    data: TrainingData,
    trials: Sequence[Trial],
    medians: dict[TrainingWindow, np.ndarray],
) -> dict[Trial, LinearModel]:
    """Solve each window exactly on a working set of predictors, expanding it until no KKT violations remain.

    The rows stay distributed. One pass factorizes the working set, and another aggregates the gradients of all
    predictors. Task memory therefore scales with the number of active predictors, not the size of the window.
    If the working set is too large for one task, a distributed Gram matrix is used instead, which takes more passes.
    """
    working_sets = {
        trial.window: np.arange(min(len(medians[trial.window]), WORKING_SET))
        for trial in trials
    }
    learners = {}
    while working_sets:
        solutions = _solve_working_sets(
            data,
            trials,
            {window: medians[window] for window in working_sets},
            working_sets,
        )
        unchecked = {
            window: medians[window]
            for window, _ in solutions
            if len(working_sets[window]) < len(medians[window])
        }
        expanded_sets = {}
        for window, violations in (
            _compute_kkt_violations(data, solutions, unchecked) if unchecked else {}
        ).items():
            violations[working_sets[window]] = 0
            if n_to_add := min(
                np.count_nonzero(violations > 0), len(working_sets[window])
            ):
                expanded_sets[window] = np.union1d(
                    working_sets[window],
                    np.argsort(-violations, kind="stable")[:n_to_add],
                )
        learners |= {
            trial: learner
            for trial, learner in solutions.items()
            if trial.window not in expanded_sets
        }
        working_sets = {}
        for window, working_set in expanded_sets.items():
            if (
                len(working_set) * min(len(working_set), data.n_examples(*window))
                <= MAX_FACTOR_CELLS
            ):
                working_sets[window] = working_set
            else:
                warm_starts = {
                    trial: learner
                    for trial, learner in solutions.items()
                    if trial.window == window
                }
                learners |= _solve_dense_window(
                    data, window, medians[window], warm_starts
                )
    return learners


# Fitting and predicting


def fit_models(
    data: TrainingData,
    trials: Iterable[Trial],
    settings: Settings = Settings(),
    on_fitted: Callable[[list[FittedModel]], None] | None = None,
) -> dict[Trial, FittedModel]:
    """Fit the trials, logging and skipping any that fail numerically. Raise `NoModelError` if all of them fail.

    `on_fitted` is called with each batch of models as soon as it completes. Cluster failures always propagate.
    """
    trials = list(dict.fromkeys(trials))
    if not trials:
        return {}
    medians = compute_medians(data, [trial.window for trial in trials])
    predictor_names = {
        response: data.predictor_names(response) for response in data.months
    }
    fitted = {}

    def register_models(
        learners: dict[Trial, LinearModel | Ensemble | DeepEnsemble],
    ) -> None:
        models = [
            FittedModel(
                trial,
                predictor_names[trial.window.response],
                medians[trial.window],
                learner,
            )
            for trial, learner in learners.items()
        ]
        if models and on_fitted:
            on_fitted(models)
        fitted.update({model.trial: model for model in models})

    def fit_linear() -> None:
        register_models(
            _fit_elastic_nets(
                data,
                [trial for trial in trials if trial.candidate.model == "elastic_net"],
                medians,
            )
        )

    def fit_trees() -> None:
        tree_trials = [
            trial for trial in trials if trial.candidate.model != "elastic_net"
        ]
        for ensembles in fit_ensembles(data, tree_trials, medians, settings):
            register_models(ensembles)

    run_concurrently(data.examples.sparkSession, [fit_linear, fit_trees])
    if failed := sorted(
        {
            (trial.window.response, trial.candidate.model)
            for trial in trials
            if trial not in fitted
        }
    ):
        if not fitted:
            raise NoModelError(f"no model could be fitted: {failed}")
        logger.error("These models could not be fitted and are left out: %s", failed)
    return {trial: fitted[trial] for trial in trials if trial in fitted}


def fit_before_holdout(
    data: TrainingData,
    candidate: Candidate = ELASTIC_NET,
    settings: Settings = Settings(),
) -> list[FittedModel]:
    """Fit one model per response on all of its training months."""
    trials = [
        Trial(TrainingWindow(response, data.holdout_start(response)), candidate)
        for response in data.months
    ]
    return list(fit_models(data, trials, settings).values())


def predict(
    vectors: DataFrame, features: Sequence[Feature], forecasts: Sequence[Forecast]
) -> DataFrame:
    """Apply each model to the group-months that match its response and label month range.

    `vectors` must contain `response`, `group_id`, `month` and the `values` of `features`, which models look up by
    name. The result contains those keys, the forecast index in `forecast`, and `predicted`. All models are applied
    in a single pass, regardless of family.
    """
    position_by_name = {
        feature.predictor: position for position, feature in enumerate(features)
    }
    vectors = vectors.select(
        *EXAMPLE_KEYS, F.add_months("month", 1).alias("label_month"), "values"
    )
    models_by_response = defaultdict(list)
    for forecast_idx, (model, first_month, last_month) in enumerate(forecasts):
        response = model.trial.window.response
        if missing := [
            name for name in model.predictors if name not in position_by_name
        ]:
            raise DataValidationError(
                f"the input lacks the predictors {missing}",
                source=f"{response} model",
                remedy="prepare the input with the feature plan and lags that the model was trained on",
            )
        positions = np.array(
            [position_by_name[name] for name in model.predictors], np.int32
        )
        models_by_response[response].append(
            (
                forecast_idx,
                first_month,
                last_month,
                positions,
                model.medians,
                model.learner,
            )
        )

    def apply_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for response, rows in batch.groupby("response"):
                values = np.stack(rows["values"])
                months = rows["label_month"].to_numpy()
                row_indices = []
                forecast_indices = []
                predictions = []
                for (
                    forecast_idx,
                    first_month,
                    last_month,
                    positions,
                    medians,
                    learner,
                ) in models_by_response[response]:
                    row_indices.append(
                        np.flatnonzero((months >= first_month) & (months <= last_month))
                    )
                    x = values[np.ix_(row_indices[-1], positions)]
                    forecast_indices.append(np.full(len(x), forecast_idx))
                    predictions.append(
                        learner.predict(np.where(np.isnan(x), medians, x))
                    )
                keys = rows[EXAMPLE_KEYS].iloc[np.concatenate(row_indices)]
                yield keys.assign(
                    forecast=np.concatenate(forecast_indices),
                    predicted=np.concatenate(predictions),
                )

    earliest_month = min((forecast.first_month for forecast in forecasts), default=END)
    filtered_df = vectors.where(
        F.col("response").isin(list(models_by_response))
        & (F.col("label_month") >= earliest_month)
    )
    schema = (
        "response string, group_id string, month date, forecast int, predicted double"
    )
    return filtered_df.mapInPandas(apply_models, schema)


def predict_assets(data: TrainingData, forecasts: Sequence[Forecast]) -> DataFrame:
    """Return each forecast's labelled asset-months with `actual` and `predicted` columns."""
    predictions = predict(data.examples, data.features, forecasts)
    actuals = data.labelled.withColumnRenamed("label", "actual")
    max_rows = max(
        (month.n_rows for months in data.months.values() for month in months), default=0
    )
    return skew_join(actuals, predictions, EXAMPLE_KEYS, ["asset_id"], max_rows)


def forecast_holdout(data: TrainingData) -> DataFrame:
    """Fit the default elastic net for each response and predict its holdout months."""
    models = fit_before_holdout(data)
    return predict_assets(
        data, [Forecast(model, model.trial.window.cutoff) for model in models]
    )


# Jobs


def impute_and_standardize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Impute and standardize all rows using only training statistics, write them, and return the statistics.

    The minimum and maximum of the standardized holdout show how far it lies outside the training distribution.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/impute_and_standardize-{uuid4()}"
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    windows = [
        TrainingWindow(response, data.holdout_start(response))
        for response in data.months
    ]
    scaling_stats = compute_scaling_stats(
        data, compute_medians(data, windows)
    ).checkpoint()

    standardized = (
        data.examples.select(
            *EXAMPLE_KEYS, "split", F.posexplode("values").alias("position", "value")
        )
        .join(F.broadcast(scaling_stats), ["response", "position"])
        .withColumn(
            "z", (F.coalesce("value", "median") - F.col("center")) / F.col("scale")
        )
    )
    scaled_vectors = standardized.groupBy(*EXAMPLE_KEYS, "split").agg(
        F.sort_array(F.collect_list(F.struct("position", "z")))["z"].alias("z")
    )
    predictors = [
        F.get("z", position).alias(feature.predictor)
        for position, feature in enumerate(data.features)
    ]
    output_df = data.labelled.join(scaled_vectors, EXAMPLE_KEYS).select(
        *data.labelled.columns, "split", *predictors
    )
    output_df.write.mode("overwrite").parquet(f"{output_dir}/standardized_rows")

    return (
        standardized.where(F.col("split") == "holdout")
        .join(F.broadcast(build_predictor_catalog(spark, data.features)), "position")
        .groupBy("response", "predictor", "n_imputed", "median", "center", "scale")
        .agg(F.min("z").alias("holdout_min"), F.max("z").alias("holdout_max"))
    )


def elastic_net_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Forecast each response's holdout months with an elastic net on the lagged driver means."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    return forecast_holdout(data).select(
        "response", "asset_id", "label_month", "group_id", "actual", "predicted"
    )


def wide_elastic_net_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Forecast the focus responses' holdout months with an elastic net on all usable lagged features."""
    data, _ = wide_training(
        wide_panel(spark, data_dir, settings), settings, FOCUS_RESPONSES
    )
    return forecast_holdout(data).select(
        "response", "asset_id", "label_month", "group_id", "actual", "predicted"
    )


def tree_forecast(
    spark: SparkSession,
    data_dir: str,
    response: str,
    candidate: Candidate,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a tree ensemble on one response's training months and predict both the train and holdout splits."""
    data = compact_training(
        compact_panel(spark, data_dir, settings), settings, [response]
    )
    models = fit_before_holdout(data, candidate, settings)
    in_holdout = F.col("label_month").isin(data.label_months(response, "holdout"))
    return (
        predict_assets(data, [Forecast(model) for model in models])
        .withColumn("split", F.when(in_holdout, "holdout").otherwise("train"))
        .select("asset_id", "label_month", "group_id", "split", "actual", "predicted")
    )


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's availability with a seeded random forest."""
    return tree_forecast(spark, data_dir, "df_real", RANDOM_FOREST)


def boosted_trees_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's mean time between failures with gradient-boosted trees."""
    return tree_forecast(spark, data_dir, "mtbf_real", BOOSTED_TREES)
