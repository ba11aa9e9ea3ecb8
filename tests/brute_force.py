"""Brute-force reference implementations of the statistics and models, run in memory on one row per asset and month."""

from functools import cached_property

import numpy as np
import pandas as pd

from haulcast.operators import equivalent_sql

PENALTY_GRID = [(0.1, 0.2), (0.1, 0.8), (1.0, 0.2), (1.0, 0.8)]


def assert_frames_equal(actual, expected, keys, tolerance=1e-7):
    """Assert that two Spark, Arrow or pandas tables have the same columns and rows, ignoring row order."""
    frames = []
    for table in (actual, expected):
        table = table.toArrow() if hasattr(table, "toArrow") else table
        frame = (
            table.to_pandas() if hasattr(table, "to_pandas") else pd.DataFrame(table)
        )
        sort_keys = [
            tuple((0,) if pd.isna(part) else (1, part) for part in key)
            for key in frame[keys].to_numpy()
        ]
        assert len(set(sort_keys)) == len(sort_keys)
        frames.append(
            frame.iloc[
                sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
            ].reset_index(drop=True)
        )
    actual, expected = frames
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for name in actual.columns:
        if actual[name].dtype.kind == "f":
            expected_values = expected[name].astype(float)
            np.testing.assert_allclose(
                actual[name],
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif len(actual) and isinstance(actual[name][0], np.ndarray):
            for actual_values, expected_values in zip(actual[name], expected[name]):
                if actual_values.dtype.kind == "f":
                    np.testing.assert_allclose(
                        actual_values,
                        expected_values,
                        rtol=tolerance,
                        atol=tolerance,
                        err_msg=name,
                    )
                else:
                    assert list(actual_values) == list(expected_values), name
        else:
            actual_values, expected_values = (
                frame[name].astype(object).where(frame[name].notna(), None)
                for frame in frames
            )
            assert actual_values.tolist() == expected_values.tolist(), name


def solve_proximal_gradient(x, y, l1_penalty, l2_penalty):
    """Solve for the elastic net coefficients using accelerated proximal gradient descent."""
    lipschitz = (
        np.linalg.eigvalsh(x @ x.T if len(x) < x.shape[1] else x.T @ x)[-1] + l2_penalty
    )
    momentum = (np.sqrt(lipschitz / l2_penalty) - 1) / (
        np.sqrt(lipschitz / l2_penalty) + 1
    )
    w = lookahead = np.zeros(x.shape[1])
    for _ in range(int(40 * np.sqrt(lipschitz / l2_penalty))):
        w_step = (
            lookahead - (x.T @ (x @ lookahead - y) + l2_penalty * lookahead) / lipschitz
        )
        w_next = np.sign(w_step) * np.maximum(
            np.abs(w_step) - l1_penalty / lipschitz, 0
        )
        w, lookahead = w_next, w_next + momentum * (w_next - w)
    return w


class ElasticNet:
    def __init__(self, train, alpha=1.0, l1_ratio=0.5):
        x = train.filter(like="_lag_")
        self.medians = (
            x.dropna(axis=1, how="all").median().reindex(x.columns, fill_value=0)
        )
        imputed = x.fillna(self.medians)
        self.centers = imputed.mean()
        self.scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
        self.intercept = train.label.mean()
        sqrt_n = np.sqrt(len(train))
        y = (train.label - self.intercept).to_numpy() / sqrt_n
        w = solve_proximal_gradient(
            self.standardize(train) / sqrt_n,
            y,
            alpha * l1_ratio,
            alpha * (1 - l1_ratio),
        )
        self.coefficients = pd.Series(w, x.columns)

    def standardize(self, df):
        return (
            (df[self.medians.index].fillna(self.medians) - self.centers) / self.scales
        ).to_numpy()

    def predict(self, df):
        terms = np.ascontiguousarray(
            self.standardize(df) * self.coefficients.to_numpy()
        )
        return df.assign(actual=df.label, predicted=self.intercept + terms.sum(axis=1))


def mae(df, column="predicted"):
    return (df[column] - df.actual).abs().mean()


def pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    return np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else np.nan


def walk_forward_folds(train, n_blocks):
    """Yield (training rows, test rows) for each walk-forward fold."""
    months, start = sorted(set(train.label_month)), 1
    n_blocks = min(n_blocks, len(months) - 1)
    for block in range(n_blocks):
        size = (len(months) - 1) // n_blocks + (block < (len(months) - 1) % n_blocks)
        test_months = months[max(start, 3) : start + size]
        start = start + size
        if test_months:
            yield train[train.label_month < test_months[0]], train[
                train.label_month.isin(test_months)
            ]


def tune_penalties(train, n_blocks):
    """Return the best (alpha, l1_ratio) and the cross-validated MAE of every grid point."""
    splits = list(walk_forward_folds(train, n_blocks))
    if len(splits) < 2:
        return (1.0, 0.5), {}
    errors = {
        params: np.mean([mae(ElasticNet(a, *params).predict(b)) for a, b in splits])
        for params in PENALTY_GRID
    }
    return min(errors, key=errors.get), errors


def split_by_response(df):
    """Yield (response, training rows, holdout rows) for each response."""
    for response, response_df in df.groupby("response"):
        yield response, response_df[response_df.split == "train"], response_df[
            response_df.split == "holdout"
        ]


def pivot_wide(long_df, name_col):
    """Pivot to one row per group-month and one column per name. Avoids `pivot`, which truncates names at a NUL."""
    rows = {
        key: dict(zip(group[name_col], group.value))
        for key, group in long_df.groupby(["group_id", "month"])
    }
    return pd.DataFrame(
        list(rows.values()),
        pd.MultiIndex.from_tuples(rows, names=["group_id", "month"]),
    )


class BruteForceReference:
    """Intermediate reference results shared by several tests."""

    def __init__(self, query):
        self.query = query

    @cached_property
    def panel(self):
        return self.query(equivalent_sql.DRIVER_PANEL)

    @cached_property
    def training(self):
        predictors = self.panel.set_index(["asset_id", "month"]).filter(like="_lag_")
        return self.query(equivalent_sql.TRAINING_SET).join(
            predictors, on=["asset_id", "month"]
        )

    @cached_property
    def wide_panel(self):
        values = self.query(equivalent_sql.PREDICTOR_VALUES)
        return self.panel.iloc[:, :8].join(
            pivot_wide(values, "predictor"), on=["group_id", "month"]
        )

    def wide_training(self, response):
        decisions = self.query(equivalent_sql.SELECT_PREDICTORS)
        selected = sorted(
            decisions.predictor[
                (decisions.response == response) & (decisions.decision == "kept")
            ]
        )
        labels = self.query(equivalent_sql.NEXT_MONTH_LABELS)
        df = labels[labels.response == response].merge(
            self.wide_panel[["asset_id", "month", "group_id", *selected]]
        )
        df = df[df[selected].notna().mean(axis=1) >= 0.5]
        is_holdout = df.label_month.isin(sorted(set(df.label_month))[-3:])
        return df[~is_holdout], df[is_holdout]

    @cached_property
    def backtest(self):
        frames = []
        for _, train, holdout in split_by_response(self.training):
            oof_folds = [
                (str(index), "oof", 2, *fold)
                for index, fold in enumerate(walk_forward_folds(train, 3))
            ]
            for fold, split, n_blocks, fold_train, fold_test in [
                *oof_folds,
                ("final", "holdout", 3, train, holdout),
            ]:
                (alpha, l1_ratio), _ = tune_penalties(fold_train, n_blocks)
                preds = ElasticNet(fold_train, alpha, l1_ratio).predict(fold_test)
                frames.append(
                    preds.assign(
                        model="elastic_net",
                        split=split,
                        fold=fold,
                        alpha=alpha,
                        l1_ratio=l1_ratio,
                    )
                )
            baseline = holdout.assign(
                actual=holdout.label, predicted=holdout.current_value
            )
            frames.append(baseline.assign(model="baseline_t1", fold="final"))
        columns = "response model asset_id label_month group_id split fold alpha l1_ratio actual predicted"
        return pd.concat(frames, ignore_index=True)[columns.split()]

    @cached_property
    def metrics(self):
        rows = []
        for (response, model, fold), preds in self.backtest.groupby(
            ["response", "model", "fold"]
        ):
            preds = preds.dropna(subset="predicted")
            error = preds.predicted - preds.actual
            n = len(preds)
            p = 1 if model == "baseline_t1" else 35
            pct_error = (100 * error / preds.actual)[preds.actual != 0]
            r2 = (
                1 - (error**2).mean() / preds.actual.var(ddof=0)
                if preds.actual.nunique() > 1
                else np.nan
            )
            rows.append(
                {
                    "response": response,
                    "model": model,
                    "fold": fold,
                    "n": n,
                    "mae": error.abs().mean(),
                    "rmse": np.sqrt((error**2).mean()),
                    "mean_error": error.mean(),
                    "mape": pct_error.abs().mean(),
                    "mean_pct_error": pct_error.mean(),
                    "r2": r2,
                    "adjusted_r2": (
                        1 - (1 - r2) * (n - 1) / (n - p - 1) if n > p + 1 else np.nan
                    ),
                    "pearson": pearson(preds.actual, preds.predicted),
                    "spearman": pearson(preds.actual.rank(), preds.predicted.rank()),
                }
            )
        return pd.DataFrame(rows)
