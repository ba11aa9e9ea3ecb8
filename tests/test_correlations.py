import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import correlations, equivalent_sql
from haulcast.settings import FOCUS_RESPONSES, RESPONSES
from tests.brute_force import (
    assert_frames_equal,
    walk_forward_folds,
    pearson,
    pivot_wide,
)


def is_nonconstant(values):
    return values.round(6).nunique() > 1


def student_t_p_value(r, n):
    """Compute the two-sided p-value by numerically integrating the density of arcsin(r)."""
    angles = np.linspace(np.arcsin(min(abs(r), 1)), np.pi / 2, 20_001)
    scale = math.exp(math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * np.trapezoid(np.cos(angles) ** (n - 3), angles)


def pairwise_correlations(df):
    """Return the correlation matrix, masking the diagonal and pairs where either column is constant on their shared rows."""
    rounded, has_variance = df.round(6), {}
    notna_masks = pd.Index([df[name].notna().to_numpy().tobytes() for name in df])
    for mask, names in df.columns.groupby(notna_masks).items():
        rows = rounded[np.frombuffer(mask, bool)]
        has_variance |= dict.fromkeys(names, rows.max() > rows.min())
    has_variance = pd.DataFrame(has_variance)[df.columns]
    return df.corr().where(
        has_variance & has_variance.T & ~np.eye(df.shape[1], dtype=bool)
    )


@pytest.fixture(scope="module")
def wanted_correlations(expected):
    rows = []
    for response in RESPONSES:
        panel = expected.wide_panel.dropna(subset=response)
        priority = FOCUS_RESPONSES.index(response) if response in FOCUS_RESPONSES else 2
        for predictor, values in panel.filter(like="_lag_").items():
            x = values.dropna()
            y = panel[response][values.notna()]
            if len(x) >= 3 and is_nonconstant(x) and is_nonconstant(y):
                spearman = pearson(x.round(6).rank(), y.round(6).rank())
                rows.append(
                    (response, predictor, priority, len(x), pearson(x, y), spearman)
                )
    return pd.DataFrame(
        rows, columns=["response", "predictor", "priority", "n", "pearson", "spearman"]
    )


def test_feature_correlations(spark, data_dir, wanted_correlations, tmp_path):
    actual_df = (
        correlations.feature_correlations(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert_frames_equal(
        actual_df.drop(columns=["pearson_p", "spearman_p"]),
        wanted_correlations,
        ["response", "predictor"],
    )
    for row in actual_df.sample(100, random_state=0).itertuples():
        assert row.pearson_p == pytest.approx(
            student_t_p_value(row.pearson, row.n), rel=1e-2, abs=1e-300
        )
        assert row.spearman_p == pytest.approx(
            student_t_p_value(row.spearman, row.n), rel=1e-2, abs=1e-300
        )
    written_df = pd.read_parquet(tmp_path / "correlations")
    sort_keys = list(zip(written_df.priority, -written_df.pearson.abs()))
    assert sort_keys == sorted(sort_keys)


def test_top_correlations(spark, data_dir, wanted_correlations):
    focus_df = wanted_correlations[wanted_correlations.priority < 2]
    sorted_df = focus_df.assign(weakness=-focus_df.pearson.abs().round(6)).sort_values(
        ["weakness", "predictor"]
    )
    expected_df = (
        sorted_df.groupby("response").head(1).drop(columns=["priority", "weakness"])
    )
    assert_frames_equal(
        correlations.top_correlations(spark, data_dir), expected_df, ["response"]
    )


def test_outliers_in_incomplete_pairs_do_not_reduce_precision(spark):
    pairs = [(1.0, 2.0), (2.0, 1.0), (3.0, 5.0), (4.0, 4.5), (1e14, None), (None, 1e14)]
    df = spark.createDataFrame(
        [("mttr", str(i), 0, [x], y) for i, (x, y) in enumerate(pairs)],
        "response string, group_id string, month int, values array<double>, target double",
    )
    targets_df = df.drop("values").dropna()
    vectors_df = df.select("group_id", "month", "values")
    [actual] = correlations.pearson_by_target(
        targets_df, "response", vectors_df, 1
    ).collect()
    assert (actual.n, actual.pearson) == (
        4,
        pytest.approx(pearson(*zip(*pairs[:4])), abs=1e-12),
    )


def test_p_values_match_closed_forms(spark):
    cases = [(0.5, 4), (0.0, 10), (-1.0, 5), (0.5, 3), (0.9, 10**9), (None, 5)]
    actual = (
        spark.range(1)
        .select(
            [correlations.p_value(F.lit(r).cast("double"), F.lit(n)) for r, n in cases]
        )
        .first()
    )
    assert list(actual) == pytest.approx([0.5, 1, 0, 2 / 3, 0, None])


def test_max_feature_correlation(spark, data_dir, expected):
    leakage_screen = expected.query(equivalent_sql.LEAKAGE_SCREEN)
    eligible_df = expected.wide_panel[leakage_screen.predictor[leakage_screen.eligible]]
    matrix = pairwise_correlations(
        eligible_df.loc[:, is_nonconstant(eligible_df)]
    ).abs()
    actual = correlations.max_feature_correlation(spark, data_dir).collect()
    assert sorted(row.predictor for row in actual) == sorted(matrix.columns)
    for row in actual:
        assert row.max_abs_correlation == pytest.approx(matrix[row.predictor].max())
        assert row.max_abs_correlation == pytest.approx(
            matrix[row.predictor][row.partner]
        )
        assert row.severity == ("WARNING" if row.max_abs_correlation >= 0.9 else "INFO")


def test_correlation_matrix_across_tiles_and_slices(spark, monkeypatch):
    monkeypatch.setattr(correlations, "TILE", 3)
    monkeypatch.setattr(correlations, "MATRIX_CELLS", 40)
    monkeypatch.setattr(correlations, "FAN_IN", 3)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 8)) + [0, 2e7, 0, 0, 0, 0, 0, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:30, 2], x[30:, 3], x[:, 4], x[:, 5] = 0.1, np.nan, np.nan, 1 + 1e-9 * x[:, 0]
    x[40, 6] = 1e14
    weights = rng.integers(1, 4, 60)
    rows = [
        (str(i), i, int(weights[i]), [None if np.isnan(v) else float(v) for v in x[i]])
        for i in range(60)
    ]
    vectors_df = spark.createDataFrame(
        rows, "group_id string, month int, weight long, values array<double>"
    )

    matrix = np.full((8, 8), np.nan)
    for row_start, col_start, cells in correlations.correlation_tiles(
        vectors_df, 8
    ).collect():
        tile = matrix[row_start : row_start + 3, col_start : col_start + 3]
        tile[:] = np.array(cells, float).reshape(tile.shape)
    expected_matrix = pairwise_correlations(
        pd.DataFrame(np.repeat(x, weights, axis=0))
    ).to_numpy()
    upper_triangle = np.triu_indices(8, 1)
    np.testing.assert_allclose(
        matrix[upper_triangle], expected_matrix[upper_triangle], atol=1e-7
    )


def test_prune_redundant_features(spark, data_dir, expected):
    features_df = expected.query(equivalent_sql.MONTHLY_FEATURES)
    train_df = features_df[features_df.month < sorted(set(features_df.month))[-3]]
    wide_df = pivot_wide(train_df, "feature")
    matrix = pairwise_correlations(wide_df)
    retained_features = []
    rows = []
    for name in sorted(wide_df.columns):
        correlated_features = [
            other for other in retained_features if abs(matrix[name][other]) >= 0.9
        ]
        if not is_nonconstant(wide_df[name]):
            rows.append((name, "constant", None, None))
        elif correlated_features:
            rows.append(
                (
                    name,
                    "redundant",
                    correlated_features[0],
                    matrix[name][correlated_features[0]],
                )
            )
        else:
            rows.append((name, "kept", None, None))
            retained_features.append(name)
    expected_df = pd.DataFrame(
        rows, columns=["feature", "decision", "duplicate_of", "correlation"]
    )
    assert_frames_equal(
        correlations.prune_redundant_features(spark, data_dir), expected_df, ["feature"]
    )


def test_fold_feature_selection(spark, data_dir, expected):
    rows = []
    for fold, (train, _) in enumerate(
        walk_forward_folds(expected.wide_training("mtbf_real")[0], 3)
    ):
        scores = []
        for predictor, values in train.filter(like="_lag_").items():
            x = values.dropna()
            y = train.label[values.notna()]
            if (
                len(x) >= max(3, len(train) / 2)
                and is_nonconstant(x)
                and is_nonconstant(y)
            ):
                scores.append((predictor, len(x), pearson(x, y)))
        scores.sort(key=lambda score: (-round(abs(score[2]), 6), score[0]))
        rows += [
            (fold, name, rank, n, r)
            for rank, (name, n, r) in enumerate(scores[:15], start=1)
        ]
    expected_df = pd.DataFrame(
        rows, columns=["fold", "predictor", "position", "n", "pearson"]
    )
    assert_frames_equal(
        correlations.fold_feature_selection(spark, data_dir),
        expected_df,
        ["fold", "predictor"],
    )
