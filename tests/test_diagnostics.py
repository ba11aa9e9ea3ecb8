import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import diagnostics
from haulcast.operators.features import Feature
from haulcast.operators.predictors import Panel
from haulcast.session import create_lookup_table
from haulcast.settings import RESPONSES, Settings
from tests.brute_force import assert_frames_equal, pearson

PREDICTION_SCHEMA = "response string, asset_id string, label_month date, split string, actual double, predicted double"


def build_design_matrix(rows):
    return np.column_stack([np.ones(len(rows)), rows.filter(like="_lag_")])


def r_squared(x, y):
    return 1 - np.var(y - x @ np.linalg.lstsq(x, y)[0]) / np.var(y)


def chi_squared_p_value(statistic, dof):
    """Return the chi-squared p-value, using the closed form for odd degrees of freedom."""
    half = statistic / 2
    terms = [
        math.exp((k - 0.5) * math.log(half) - half - math.lgamma(k + 0.5))
        for k in range(1, (dof + 1) // 2)
    ]
    return math.erfc(math.sqrt(half)) + sum(terms)


def reference_influence(rows, response):
    x, n = build_design_matrix(rows), len(rows)
    pseudoinverse = np.linalg.pinv(x, rcond=1e-12)
    fitted = x @ (pseudoinverse @ rows[response])
    leverage = (x * pseudoinverse.T).sum(axis=1)
    residual = rows[response] - fitted
    one_minus_leverage = np.where(1 - leverage < 1e-9, np.nan, 1 - leverage)
    studentized = residual / np.sqrt(
        (residual**2).sum() / (n - np.linalg.matrix_rank(x)) * one_minus_leverage
    )
    cooks = studentized**2 * leverage / (x.shape[1] * one_minus_leverage)
    result = rows[["asset_id", "month"]].assign(
        fitted=fitted, leverage=leverage, studentized=studentized
    )
    result.insert(0, "response", response)
    return result.assign(
        cooks_distance=cooks,
        is_outlier=studentized.abs() > 3,
        is_influential=cooks > 4 / n,
    )


def severity(passed):
    return "INFO" if passed else "WARNING"


@pytest.fixture(scope="module")
def wanted(expected):
    """Return the brute-force reference result for each diagnostic, keyed by job name."""
    complete_cases = expected.panel.dropna(
        subset=expected.panel.filter(like="_lag_").columns
    )
    vif_rows = []
    condition_rows = []
    breusch_pagan_rows = []
    influence_dfs = []
    autocorrelation_rows = []
    for col_index, predictor in enumerate(
        complete_cases.filter(like="_lag_").columns, start=1
    ):
        vif = 1 / (
            1
            - r_squared(
                np.delete(build_design_matrix(complete_cases), col_index, axis=1),
                complete_cases[predictor].to_numpy(),
            )
        )
        vif_rows.append(
            (predictor, len(complete_cases), vif, "ok", severity(vif <= 10))
        )
    for response in RESPONSES:
        rows = complete_cases.dropna(subset=response)
        condition = np.linalg.cond(build_design_matrix(rows))
        outcome = (condition, "ok") if condition <= 1e7 else (None, "singular")
        condition_rows.append(
            (response, len(rows), *outcome, severity(condition <= 1000))
        )
        influence_dfs.append(reference_influence(rows, response))
        squared_residuals = (rows[response] - influence_dfs[-1].fitted).to_numpy() ** 2
        statistic = len(rows) * r_squared(build_design_matrix(rows), squared_residuals)
        rmse = np.sqrt(squared_residuals.mean())
        p_value = chi_squared_p_value(statistic, 35)
        breusch_pagan_rows.append(
            (
                response,
                len(rows),
                rmse,
                statistic,
                p_value,
                "ok",
                severity(p_value >= 0.05),
            )
        )

    predictions = expected.backtest[
        expected.backtest.model == "elastic_net"
    ].sort_values("label_month")
    for scope, rows in {
        "all": predictions,
        "holdout": predictions[predictions.split == "holdout"],
    }.items():
        for (response, asset), asset_df in rows.groupby(["response", "asset_id"]):
            errors = (asset_df.predicted - asset_df.actual).to_numpy()
            has_variance = len(set(errors)) > 1
            durbin_watson = (
                (np.diff(errors) ** 2).sum() / (errors**2).sum()
                if has_variance
                else np.nan
            )
            lag1_corr = pearson(errors[1:], errors[:-1])
            status_and_severity = "ok" if has_variance else "insufficient", severity(
                1 <= durbin_watson <= 3 and not abs(lag1_corr) > 0.5
            )
            autocorrelation_rows.append(
                (
                    response,
                    scope,
                    asset,
                    len(errors),
                    durbin_watson,
                    lag1_corr,
                    *status_and_severity,
                )
            )

    def to_dataframe(rows, columns):
        return pd.DataFrame(rows, columns=[*columns.split(), "status", "severity"])

    return {
        "variance_inflation": to_dataframe(vif_rows, "predictor n_rows vif"),
        "condition_number": to_dataframe(
            condition_rows, "response n_rows condition_number"
        ),
        "breusch_pagan": to_dataframe(
            breusch_pagan_rows, "response n_rows residual_rmse statistic p_value"
        ),
        "residual_autocorrelation": to_dataframe(
            autocorrelation_rows,
            "response scope asset_id n durbin_watson autocorrelation",
        ),
        "ols_influence": pd.concat(influence_dfs),
    }


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (diagnostics.variance_inflation, ["predictor"]),
        (diagnostics.condition_number, ["response"]),
        (diagnostics.breusch_pagan, ["response"]),
        (diagnostics.ols_influence, ["response", "asset_id", "month"]),
        (diagnostics.residual_autocorrelation, ["response", "scope", "asset_id"]),
    ],
)
def test_diagnostic_matches_reference(spark, data_dir, wanted, job, keys):
    assert_frames_equal(job(spark, data_dir), wanted[job.__name__], keys, 1e-6)


def test_jarque_bera(spark, data_dir, expected):
    rows = []
    for keys, group_df in expected.backtest.groupby(["response", "model", "split"]):
        errors = (group_df.predicted - group_df.actual).dropna()
        m2, m3, m4 = (((errors - errors.mean()) ** power).mean() for power in (2, 3, 4))
        skewness, kurtosis = m3 / m2**1.5, m4 / m2**2 - 3
        statistic = len(errors) / 6 * (skewness**2 + kurtosis**2 / 4)
        p_value = math.exp(-statistic / 2)
        rows.append(
            (
                *keys,
                len(errors),
                skewness,
                kurtosis,
                statistic,
                p_value,
                p_value >= 0.05,
            )
        )
    columns = "response model split n skewness excess_kurtosis statistic p_value normal".split()
    assert_frames_equal(
        diagnostics.jarque_bera(spark, data_dir),
        pd.DataFrame(rows, columns=columns),
        columns[:3],
        1e-6,
    )


def test_diagnostics_report(spark, data_dir, expected, wanted):
    corr_matrix = expected.panel.filter(like="_lag_").corr().abs().to_numpy()
    max_corr = corr_matrix[~np.eye(35, dtype=bool)].max()
    max_vif = wanted["variance_inflation"].vif.max()
    rows = []
    for response in RESPONSES:
        results = {
            name: table[table.response == response]
            for name, table in wanted.items()
            if "response" in table
        }
        breusch_pagan = results["breusch_pagan"].iloc[0]
        condition = results["condition_number"].condition_number.iloc[0]
        autocorrelation_df = results["residual_autocorrelation"].query(
            "scope == 'holdout'"
        )
        counts = {
            "outliers": results["ols_influence"].is_outlier.sum(),
            "influence": results["ols_influence"].is_influential.sum(),
            "durbin_watson": ((autocorrelation_df.durbin_watson - 2).abs() > 1).sum(),
            "autocorrelation": (autocorrelation_df.autocorrelation.abs() > 0.5).sum(),
        }
        checks = [
            ("sample", len(expected.panel), True),
            ("vif", max_vif, max_vif <= 10),
            ("correlation", max_corr, max_corr < 0.9),
            ("residual_rmse", breusch_pagan.residual_rmse, True),
            ("breusch_pagan", breusch_pagan.p_value, breusch_pagan.p_value >= 0.05),
            ("condition_number", condition, condition <= 1000),
            *[(name, count, count == 0) for name, count in counts.items()],
        ]
        rows += [
            (response, name, value, "ok", severity(passed))
            for name, value, passed in checks
        ]
    expected_df = pd.DataFrame(
        rows, columns=["response", "diagnostic", "value", "status", "severity"]
    )
    actual_df = diagnostics.diagnostics_report(spark, data_dir)
    assert_frames_equal(
        actual_df.drop("message"), expected_df, ["response", "diagnostic"], 1e-6
    )


def test_verdicts_match_backtest_metrics_and_diagnostics(
    spark, data_dir, expected, wanted
):
    verdicts = diagnostics.classify_validity(spark, data_dir).collect()
    assert sorted(row.response for row in verdicts) == sorted(RESPONSES)
    for row in verdicts:
        metrics = expected.metrics[expected.metrics.response == row.response].set_index(
            ["model", "fold"]
        )
        final = metrics.loc["elastic_net", "final"]
        baseline = metrics.loc["baseline_t1", "final"]
        cv = metrics.drop(index="final", level="fold").mae.std(ddof=0) / final.mae
        vif = wanted["variance_inflation"].vif.max()
        assert row[3:] == pytest.approx(
            (final.mae, baseline.mae, final.r2, final.mape, cv, vif), abs=1e-6
        )
        if final.mae >= baseline.mae:
            assert (row.verdict, row.reason) == ("INVALIDO", "baseline")
        elif final.r2 < 0 or final.mape > 100 or cv > 1 or vif > 10:
            assert (row.verdict, row.reason) == ("INVALIDO", "thresholds")
        else:
            assert (row.verdict, row.reason) == ("PARCIALMENTE_VALIDO", "warning")


HEALTHY_DIAGNOSTICS = {
    "mae": 1.0,
    "r2": 0.5,
    "mape": None,
    "vif": 2.0,
    "status": "ok",
    "severity": "INFO",
}
HEALTHY_DIAGNOSTICS |= {"risk": "medio", "meaning": "confirmado", "fold": "final"}


@pytest.mark.parametrize(
    "cases",
    [
        [
            ({"fold": "0"}, "INVALIDO", "no_holdout"),
            ({"mae": 2.0, "r2": -1.0}, "INVALIDO", "baseline"),
            ({"r2": -0.1, "mape": 101.0, "risk": "alto"}, "INVALIDO", "thresholds"),
            ({"vif": None, "status": "singular"}, "INVALIDO", "thresholds"),
            ({"risk": "confirmado", "status": "insufficient"}, "INVALIDO", "leakage"),
        ],
        [
            (
                {"status": "insufficient", "severity": "ERROR"},
                "INVALIDO",
                "insufficient",
            ),
            ({"severity": "ERROR", "meaning": "nao_confirmado"}, "INVALIDO", "severe"),
            (
                {"meaning": "nao_confirmado", "severity": "WARNING"},
                "DESCOBERTA_EXPLORATORIA",
                "unconfirmed",
            ),
            ({"severity": "WARNING"}, "PARCIALMENTE_VALIDO", "warning"),
            ({}, "VALIDO", "passed"),
        ],
    ],
)
def test_first_matching_rule_sets_verdict(spark, cases):
    metrics, checks, predictors = [], [], []
    for response, (overrides, _, _) in zip(RESPONSES, cases):
        case = HEALTHY_DIAGNOSTICS | overrides
        metrics.append(
            (
                response,
                "elastic_net",
                case["fold"],
                case["mae"],
                case["r2"],
                case["mape"],
            )
        )
        metrics.append((response, "baseline_t1", "final", 2.0, None, None))
        checks.append((response, "vif", case["vif"], case["status"], case["severity"]))
        predictors.append((response, case["risk"], case["meaning"]))
    verdicts = diagnostics.assign_verdicts(
        create_lookup_table(
            spark,
            metrics,
            "response string, model string, fold string, mae double, r2 double, mape double",
        ),
        create_lookup_table(
            spark,
            checks,
            "response string, diagnostic string, value double, status string, severity string",
        ),
        create_lookup_table(
            spark,
            predictors,
            "response string, leakage_risk string, semantic_status string",
        ),
    )
    actual = {row.response: (row.verdict, row.reason) for row in verdicts.collect()}
    assert actual == {response: case[1:] for response, case in zip(RESPONSES, cases)}


@pytest.fixture(scope="module")
def collinear(spark):
    """Build a panel with a collinear predictor, a constant one and a single-row indicator; `mttr` is mostly null."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 5))
    x[:, 1], x[:, 3], x[:, 4] = 3 * x[:, 0] + 1, 0.1, np.arange(40) == 0
    pdf = pd.DataFrame(x, columns=[f"{name}_lag_0" for name in "abcde"])
    pdf = pdf.assign(
        asset_id=pdf.index.astype(str),
        month=date(2025, 1, 1),
        df_real=rng.normal(size=40),
    )
    rows = [
        (
            row.asset_id,
            row.month,
            row.asset_id,
            row.df_real,
            2 * row.c_lag_0,
            None,
            1.0 if i < 5 else None,
            None,
        )
        for i, row in pdf.iterrows()
    ]
    schema = "asset_id string, month date, group_id string, " + ", ".join(
        f"{name} double" for name in RESPONSES
    )
    values = zip(pdf.asset_id, pdf.month, x)
    vectors = create_lookup_table(
        spark, values, "group_id string, month date, values array<double>"
    )
    features = [Feature(name, "source", name, "mean") for name in "abcde"]
    return pdf, Panel(
        create_lookup_table(spark, rows, schema), vectors, features, date(2025, 1, 1)
    )


def test_blockwise_condition_number_matches_numpy(collinear, monkeypatch):
    monkeypatch.setattr(diagnostics, "BLOCK", 2)
    pdf, panel = collinear
    values = F.array(*[F.get("values", position) for position in (0, 2, 4)])
    full_rank_panel = panel._replace(
        vectors=panel.vectors.withColumn("values", values), features=panel.features[::2]
    )
    actual = diagnostics.fit_responses(full_rank_panel).fits["condition"]["df_real"]
    assert actual == pytest.approx(
        np.linalg.cond(build_design_matrix(pdf)[:, [0, 1, 3, 5]])
    )


@pytest.mark.parametrize("block", [256, 1])
def test_collinear_predictors_are_flagged_singular_without_affecting_others(
    collinear, monkeypatch, block
):
    monkeypatch.setattr(diagnostics, "BLOCK", block)
    pdf, panel = collinear
    vif_by_feature = {
        row.predictor[0]: row for row in diagnostics.compute_vif(panel).collect()
    }
    assert [vif_by_feature[name].status for name in "abcde"] == [
        "singular",
        "singular",
        "ok",
        "singular",
        "ok",
    ]
    other_predictors = np.delete(build_design_matrix(pdf), 3, axis=1)
    assert vif_by_feature["c"].vif == pytest.approx(
        1 / (1 - r_squared(other_predictors, pdf.c_lag_0.to_numpy()))
    )

    residuals = diagnostics.compute_residuals(panel, diagnostics.fit_responses(panel))
    actual_df = diagnostics.compute_influence(residuals, 5).toArrow().to_pandas()
    assert_frames_equal(
        actual_df[actual_df.response == "df_real"],
        reference_influence(pdf, "df_real"),
        ["asset_id"],
    )
    assert set(actual_df.response) == {"df_real", "mtbf_real"}
    assert actual_df[actual_df.response == "mtbf_real"].studentized.isna().all()


def test_infrastructure_errors_propagate(spark, collinear, monkeypatch):
    def fail(*_):
        raise MemoryError("made up for the test")

    monkeypatch.setattr(diagnostics, "strongest_correlations", fail)
    with pytest.raises(MemoryError):
        diagnostics.run_diagnostics(
            collinear[1], create_lookup_table(spark, [], PREDICTION_SCHEMA)
        )


def test_failed_check_is_reported_as_error_row(spark, collinear, monkeypatch):
    def fail(*_):
        raise ArithmeticError("made up for the test")

    monkeypatch.setattr(diagnostics, "strongest_correlations", fail)
    settings = Settings(algebraic_relations=("b = 3a + 1",))
    report = diagnostics.run_diagnostics(
        collinear[1], create_lookup_table(spark, [], PREDICTION_SCHEMA), settings
    ).collect()
    status = {(row.response, row.diagnostic): row.status for row in report}
    assert status["df_real", "correlation"] == "error"
    assert {row.severity for row in report if row.status == "error"} == {"ERROR"}
    assert (
        status["df_real", "vif"] == status["df_real", "condition_number"] == "singular"
    )
    assert status["df_real", "breusch_pagan"] == status["df_real", "sample"] == "ok"
    assert (
        status["mtbf_real", "breusch_pagan"]
        == status["mtbf_real", "outliers"]
        == "insufficient"
    )
    assert (
        status["mttr", "condition_number"]
        == status["df_real", "durbin_watson"]
        == "insufficient"
    )
    assert [row.severity for row in report if "b = 3a + 1" in row.message] == [
        "WARNING"
    ] * 5
