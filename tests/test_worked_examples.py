"""Tests on small synthetic tables with hand-computed expected results."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from haulcast.operators import audit, features, models, predictors, training
from haulcast.session import create_lookup_table
from haulcast.settings import DRIVER_FIELDS, DataValidationError
from tests.fleet import write_tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hours = {"ht_real": "100", "hm_real": "10", "ho": "45", "nic_vmina": "3"}
    indicators = [
        {
            "ano_mes": "202501",
            "equipamento": "A",
            "df_real": "90",
            "df_meta": "80",
            "mtbf_real": "0.15",
            **hours,
        },
        {
            "ano_mes": "2025-02",
            "equipamento": "A-CARGA.",
            "df_real": "0,9",
            "df_meta": "90",
            **hours,
        },
        {
            "ano_mes": "202504",
            "equipamento": " A ",
            "df_real": "60",
            "df_meta": "0",
            "mttr": "-1",
            **hours,
        },
        {"ano_mes": "202501", "equipamento": "B", "df_real": "101", "mttr": "inf"},
        {"ano_mes": "202501", "equipamento": "b-", "mttr": "soon"},
        {"ano_mes": "202501", "equipamento": "Total"},
    ]
    location_paths = (
        ["G-A"] * 17
        + ["H-A"] * 3
        + ["G-B"] * 18
        + ["H-B"] * 2
        + ["A-B-C-G-E-X", "A-B-C--E"]
    )
    readings = [("202501", "10"), ("202502", "20"), ("202504", "40")]
    backlog = [("x", "2"), ("x", "2.000"), ("y", "-1"), (None, "9")]
    tables = {
        "fleet_indicators": [
            row | {"row_id": i, "universe": "carga"} for i, row in enumerate(indicators)
        ],
        "apr_activities": [{"tplnr": path} for path in location_paths],
        "ams_counter": [
            {"tplnr": "G-Z", "calmonth": month, "imaindi383": value}
            for month, value in readings
        ],
        "backlog_orders": [
            {"tplnr": "G-Z", "calmonth": "202501", "venc_new": a, "imaindi37": b}
            for a, b in backlog
        ],
        "group_map": [("A", "G"), (" A", "G"), ("B", " "), ("", "H"), ("G-Z", "K")],
        "feature_specs": [
            (
                1,
                "twice",
                "backlog_orders",
                ["imaindi37", "imaindi37", "imaindi401"],
                "sum",
                "max",
                None,
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("examples"), tables)


HOURS_FEATURE = "ams_counter__imaindi383_mean"


MONTHS = [date(2024 + offset // 12, offset % 12 + 1, 1) for offset in range(15)]


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write fifteen months of input tables in which availability increases by 2 each month.

    Three sources report the zero-based month index as the reading for group G. G contains assets A0 to A5 (A0 has no
    repair times) and asset R, which is retired after month 9. Asset N's group has no dated source rows. As a result,
    months 6 to 10 form the training set and months 11 to 13 the holdout set.
    """
    months_per_asset = {f"A{i}": 15 for i in range(6)} | {"R": 10, "N": 15}
    indicators = [
        {
            "ano_mes": f"{month:%Y%m}",
            "equipamento": asset,
            "df_real": str(50 + 2 * month_index),
        }
        | {"mttr": "4" if "A1" <= asset <= "A5" else None}
        for asset, n_months in months_per_asset.items()
        for month_index, month in enumerate(MONTHS[:n_months])
    ]
    readings = [
        {"tplnr": "G-A0", "calmonth": f"{month:%Y%m}"}
        | dict.fromkeys(DRIVER_FIELDS.values(), str(month_index))
        for month_index, month in enumerate(MONTHS)
    ]
    tables = {
        "fleet_indicators": [
            row | {"row_id": i, "universe": "carga"} for i, row in enumerate(indicators)
        ],
        "amc_notifications": [
            {"tplnr": f"{'H' if asset == 'N' else 'G'}-{asset}"}
            for asset in months_per_asset
        ],
        **dict.fromkeys(["ams_counter", "apr_activities", "backlog_orders"], readings),
    }
    return write_tables(tmp_path_factory.mktemp("history"), tables)


HISTORY_CASES = [
    (
        predictors.driver_panel,
        {"asset_id": "R"},
        f"df_real {HOURS_FEATURE}_lag_0 {HOURS_FEATURE}_lag_6 ams_calendar__imaindi265_mean_lag_0",
        [(62, 6, 0, None), (64, 7, 1, None), (66, 8, 2, None), (68, 9, 3, None)],
    ),
    (
        predictors.analytic_base,
        {"month": MONTHS[6]},
        "group_id n_predictors n_observed predictor_sum",
        [("G", 287, 287, 357)] * 7 + [("H", 287, 0, None)],
    ),
    (
        training.select_predictors,
        {"predictor": f"{HOURS_FEATURE}_lag_0"},
        "n_observed decision",
        [(51, "kept"), (40, "kept")] + [(0, "never_observed")] * 3,
    ),
    (
        training.row_coverage_audit,
        {"n_predictors": 259},
        "response labelled_rows dropped_rows train_rows holdout_rows train_months status",
        [
            ("df_real", 59, 8, 33, 18, 5, "ok"),
            ("mttr", 40, 0, 25, 15, 5, "insufficient"),
        ],
    ),
    (
        training.column_coverage_filter,
        {"predictor": f"{HOURS_FEATURE}_lag_6"},
        "response train_rows n_observed coverage kept",
        [("df_real", 33, 33, 1, True), ("mttr", 25, 25, 1, True)],
    ),
    (
        training.training_set,
        {"asset_id": "A1", "split": "holdout"},
        "response current_value label n_observed",
        [("df_real", 72, 74, 21), ("df_real", 74, 76, 21), ("df_real", 76, 78, 21)],
    ),
    (
        training.walk_forward_folds,
        {},
        "fold train_rows test_rows last_train_month test_months",
        [(0, 21, 6, MONTHS[9], [MONTHS[10]]), (1, 27, 6, MONTHS[10], [MONTHS[11]])],
    ),
    (
        training.holdout_overlap_check,
        {},
        "scheme train_rows holdout_rows shared_months out_of_sample",
        [("by_month", 33, 18, 0, True), ("by_asset", 30, 21, 3, False)],
    ),
    (
        training.persistence_baseline,
        {"asset_id": "A0"},
        "actual predicted error abs_error",
        [(74, 72, -2, 2), (76, 74, -2, 2), (78, 76, -2, 2)],
    ),
    (
        models.impute_and_standardize,
        {"predictor": f"{HOURS_FEATURE}_lag_0"},
        "n_imputed median",
        [(0, 8)],
    ),
    (
        models.impute_and_standardize,
        {"n_imputed": 33},
        "median center scale holdout_max",
        [(0, 0, 1, 0)] * 14,
    ),
]


@pytest.mark.parametrize(
    ("job", "where", "columns", "wanted"),
    HISTORY_CASES,
    ids=[case[0].__name__ for case in HISTORY_CASES],
)
def test_training_job_matches_hand_computed_result(
    spark, history, job, where, columns, wanted
):
    rows = [
        row
        for row in job(spark, history).collect()
        if where.items() <= row.asDict().items()
    ]
    actual = [tuple(row[name] for name in columns.split()) for row in rows]
    assert len(actual) == len(wanted) and all(
        actual.count(row) == wanted.count(row) for row in wanted
    )


def test_column_roles_at_threshold_boundaries(spark):
    columns = {
        "numeric": [*map(str, range(38)), None, "x"],
        "count_only": [*map(str, range(37)), None, "x", "x"],
        "near_unique": [f"x{min(i, 38)}" for i in range(40)],
        "categorical": [f"x{i % 20}" for i in range(40)],
        "categorical_too": [f"x{i}" if i < 20 else None for i in range(40)],
        "count_only_too": [f"x{i % 21}" for i in range(40)],
    }
    source_df = create_lookup_table(
        spark, zip(*columns.values()), ", ".join(f"{name} string" for name in columns)
    )
    plan = features.plan_features({"source": source_df})
    assert [item.role for item in plan] == [
        name.removesuffix("_too") for name in columns
    ]
    expected_categories = sorted(f"x{i}" for i in range(20))
    assert [item.categories for item in plan] == [
        [],
        [],
        [],
        expected_categories,
        expected_categories,
        [],
    ]


def test_source_groups_are_validated_against_group_map(spark, tmp_path):
    source_rows = [
        ("A", " G"),
        ("A", "G"),
        ("A", "H"),
        ("A", " "),
        ("B", "G"),
        (None, "K"),
    ]
    sources = {
        "own": create_lookup_table(
            spark, source_rows, "equipamento string, grupo string"
        ),
        "paths": create_lookup_table(spark, [("P",), (None,)], "tplnr string"),
    }
    group_map = create_lookup_table(
        spark, [("A", "G"), ("P", "H")], "equipamento string, grupo string"
    )
    with pytest.raises(DataValidationError, match="3 keys"):
        audit.validate_source_groups(sources, group_map, str(tmp_path))
    assert not (tmp_path / "grouped").exists()

    assert {
        row[1:]
        for row in audit.validate_source_groups(
            sources, group_map, str(tmp_path), override=True
        ).collect()
    } == {
        ("A", "G", 2, "ok", "G", "audit_only"),
        ("A", "H", 1, "conflict", None, "audit_only"),
        ("A", None, 1, "blank_group", None, "audit_only"),
        ("B", "G", 1, "unmapped", None, "audit_only"),
        (None, "K", 1, "ok", "K", "audit_only"),
        ("P", None, 1, "ok", "H", "audit_only"),
        (None, None, 1, "no_group", None, "audit_only"),
    }
    assert sorted(pd.read_parquet(tmp_path / "grouped/own").group_id) == ["G", "G", "K"]
    with pytest.raises(DataValidationError, match="paths.*no group column"):
        audit.validate_source_groups(sources, None, str(tmp_path))
