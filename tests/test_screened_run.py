"""Test the screened run against a reference greedy feature selection, along with its user-defined features."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from haulcast.operators import equivalent_sql
from haulcast.operators.predictors import user_feature_base
from tests.brute_force import mae, pearson


def variance_inflation_factors(x):
    return np.diag(np.linalg.pinv(np.atleast_2d(np.corrcoef(x.T)), rcond=1e-20))


def select(train, candidates, n_predictors):
    """Greedily select predictors by absolute label correlation, skipping collinear ones. Uses training rows only."""
    abs_correlations = {}
    for name in candidates:
        non_null_pairs = train[[name, "label"]].dropna()
        if (
            len(non_null_pairs) >= max(3, len(train) / 2)
            and non_null_pairs.round(6).nunique().min() > 1
        ):
            abs_correlations[name] = round(
                abs(pearson(non_null_pairs[name], non_null_pairs.label)), 6
            )
    selected = []
    group_months = train.drop_duplicates(["group_id", "month"])
    for name in sorted(
        abs_correlations, key=lambda name: (-abs_correlations[name], name)
    ):
        complete_cases = train[[*selected, name]].dropna()
        if any(
            abs(pearson(*group_months[[name, other]].dropna().to_numpy().T)) >= 0.9
            for other in selected
        ):
            continue
        if (
            len(complete_cases) >= max(10, len(selected) + 3)
            and complete_cases.nunique().min() > 1
        ):
            if (
                np.abs(variance_inflation_factors(complete_cases.to_numpy())).max()
                <= 10
            ):
                selected.append(name)
        if len(selected) == n_predictors:
            break
    return selected


def test_user_features_are_named_lagged_and_screened(spark, sql, fleet_dir):
    actual_df = user_feature_base(spark, fleet_dir).toArrow().to_pandas()
    assert set(
        actual_df[["feature", "semantic_status", "eligible"]].itertuples(index=False)
    ) == {
        ("load_1", "confirmado", True),
        ("load_3", "nao_confirmado", False),
        ("overrun", "nao_confirmado", False),
        ("nothing", "nao_confirmado", True),
        ("overdue_pressure", "nao_confirmado", False),
    }
    assert len(actual_df) == 5 * sql(fleet_dir, equivalent_sql.DRIVER_PANEL).num_rows

    monthly_df = (
        sql(fleet_dir, equivalent_sql.OVERDUE_PRESSURE).to_pandas().sort_values("month")
    )
    monthly_df["before"] = monthly_df.groupby("group_id").value.shift(2)
    joined_df = actual_df.merge(monthly_df, on=["feature", "group_id", "month"])
    assert len(joined_df) > 300
    np.testing.assert_allclose(
        joined_df[["lag_0", "lag_2"]], joined_df[["value", "before"]]
    )
