"""Test the outputs, reporting, input validation and approximation accuracy of the audit and feature jobs."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import (
    audit,
    equivalent_sql,
    features,
    hierarchy,
    predictors,
    training,
)
from haulcast.settings import SOURCES, DataValidationError, Settings
from tests.brute_force import assert_frames_equal
from tests.fleet import build_fleet, write_tables


def test_audit_gate(spark, sql, data_dir):
    findings = audit.run_audit_gate(spark, data_dir)
    assert_frames_equal(
        findings.drop("message"),
        sql(data_dir, equivalent_sql.AUDIT_FINDINGS),
        ["source", "category", "field"],
    )
    assert findings.first().run_status == "audit_only"


def test_audit_reports_tables_that_cannot_be_loaded(spark, tmp_path):
    data_dir = write_tables(tmp_path, build_fleet(odd_rows=False))
    # Simulate a corrupt Parquet file and a missing required column.
    (tmp_path / "fleet_indicators.parquet").write_bytes(b"no Parquet file")
    counter_path = tmp_path / "ams_counter.parquet"
    pd.read_parquet(counter_path).drop(columns="tplnr").to_parquet(counter_path)

    findings = audit.run_audit_gate(spark, data_dir).collect()
    errors = {row[:3]: row.message for row in findings if row.severity == "ERROR"}
    assert (
        f"{data_dir}/fleet_indicators.parquet"
        in errors["fleet_indicators", "load_failure", ""]
    )
    assert "export it again" in errors["ams_counter", "missing_column", "tplnr"]
    assert Counter(category for _, category, _ in errors) == {
        "load_failure": 1,
        "missing_column": 1,
        "missing": 4,
    }
    counter_findings = {
        row[1:3]: row.value for row in findings if row.source == "ams_counter"
    }
    assert (
        counter_findings["rows", ""]
        == counter_findings["nulls", "tplnr"]
        == len(pd.read_parquet(counter_path))
    )


def test_sources_without_valid_hierarchy_path_are_logged(spark, tmp_path, caplog):
    tables = {source: [{"tplnr": "G-A"}] for source in SOURCES} | {
        "apr_activities": [{"tplnr": "ALONE"}]
    }
    hierarchy.split_hierarchy(spark, write_tables(tmp_path, tables))
    assert [record.args for record in caplog.records] == [("apr_activities",)]


def test_approximate_cardinality(spark, data_dir, expected):
    exact = (
        expected.query(equivalent_sql.COLUMN_PROFILE)
        .query("source in @SOURCES")
        .set_index(["source", "field"])
    )
    estimates = audit.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        profile = exact.loc[row.source, row.field]
        assert (row.n_rows, row.n_filled) == (
            profile.n_rows,
            profile.n_rows - profile.n_null,
        )
        tolerance = max(2, 0.05 * profile.n_distinct) if profile.n_distinct > 1 else 0
        assert abs(row.approx_distinct - profile.n_distinct) <= tolerance
        assert row.likely_near_unique == (row.approx_distinct > 0.95 * row.n_rows)


def test_approximate_medians(spark, data_dir, expected):
    keys = ["source", "field", "group_id", "month"]
    exact = expected.query(equivalent_sql.MONTHLY_NUMERIC)
    estimates = features.approx_monthly_medians(spark, data_dir).toArrow().to_pandas()
    assert_frames_equal(
        estimates[[*keys, "value_count"]], exact[[*keys, "value_count"]], keys
    )

    joined = estimates.merge(exact)
    assert (joined.approx_median.isna() == (joined.value_count == 0)).all()
    assert ((joined.approx_nunique == 0) == (joined.value_count == 0)).all()
    assert (
        (joined.approx_nunique - joined.value_nunique).abs()
        <= np.maximum(2, 0.05 * joined.value_nunique)
    ).all()
    cells = expected.query(
        f"SELECT *, {equivalent_sql.parse_number_sql('cell')} AS value FROM ({equivalent_sql.LOCATED_CELLS})"
    )
    cells = (
        cells.merge(estimates)
        .eval("below = value < approx_median")
        .eval("above = value > approx_median")
    )
    rank_counts = cells.groupby([*keys, "value_count"], as_index=False)[
        ["below", "above"]
    ].sum()
    assert (
        rank_counts[["below", "above"]].max(axis=1)
        <= 0.51 * rank_counts.value_count + 1
    ).all()


def test_settings_override_feature_plan_roles(spark, fleet_dir):
    settings = Settings(
        later_fields=("hh_meta",),
        numeric_fields=("priok",),
        identifier_names=("mandt",),
    )
    roles = {
        row.field: row.role
        for row in features.feature_plan(spark, fleet_dir, settings).collect()
    }
    assert [roles[field] for field in ("hh_meta", "priok", "mandt")] == [
        "later",
        "numeric",
        "identifier",
    ]


def test_source_without_rows_in_plan_window_adds_no_features_but_extends_grid(
    spark, sql, tmp_path
):
    new_group_row = {"tplnr": "G9-G9X0", "calmonth": "202606", "imaindi189": "1"}
    tables = build_fleet(odd_rows=False) | {
        "ams_counter": [],
        "amc_notifications": [new_group_row],
    }
    data_dir = write_tables(tmp_path, tables)
    actual_df = features.frozen_plan_features(spark, data_dir).toArrow().to_pandas()
    assert_frames_equal(
        actual_df,
        sql(data_dir, equivalent_sql.FROZEN_PLAN_FEATURES),
        ["group_id", "month", "feature"],
    )
    assert (
        "G9" in set(actual_df.group_id)
        and not actual_df.feature.str.startswith(("ams_counter", "amc_")).any()
    )


def test_invalid_group_map_fails_mapped_run_after_writing_reports(
    spark, fleet_dir, tmp_path
):
    with pytest.raises(DataValidationError, match="group_map"):
        features.mapped_feature_run(spark, fleet_dir, str(tmp_path), Settings())
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "map_violations",
        "unmapped_keys",
    }
    assert set(pd.read_parquet(tmp_path / "unmapped_keys").source) == set(SOURCES)


def test_feature_specs_are_recorded_in_lineage_or_rejected(spark, fleet_dir, tmp_path):
    features.derived_features(spark, fleet_dir, str(tmp_path))
    assert sorted(pd.read_parquet(tmp_path / "invalid_specs").spec_id) == [
        5,
        6,
        7,
        8,
        9,
        10,
    ]
    lineage = pd.read_parquet(tmp_path / "lineage").set_index("spec_id")
    assert sorted(lineage.index) == [1, 2, 3, 4]
    assert (list(lineage.fields[2]), lineage.semantic_status[2]) == (
        ["imaindi63", "hh_meta"],
        "nao_confirmado",
    )


def test_custom_feature_accepts_pandas_udf(spark, sql, fleet_dir):
    double_udf = F.pandas_udf(lambda hours: 2 * hours, "double")
    actual_df = features.custom_feature(
        spark, fleet_dir, "twice", "apr_activities", ["imaindi63"], double_udf, "median"
    )
    expected_sql = f"""SELECT group_id, month, value_count AS n_values, 2 * value_median AS value
                 FROM ({equivalent_sql.MONTHLY_NUMERIC}) WHERE field = 'imaindi63'"""
    assert_frames_equal(
        actual_df.drop("feature", "n_rows"),
        sql(fleet_dir, expected_sql),
        ["group_id", "month"],
    )


def test_rejects_indicator_fields_and_negative_lags():
    def make_feature_table(field):
        return features.FeatureTable(
            None, [features.Feature(f"export__{field}_mean", "export", field, "mean")]
        )

    with pytest.raises(DataValidationError, match="last_mtbf_meta"):
        predictors.add_lags(make_feature_table("last_mtbf_meta"), 6)
    with pytest.raises(ValueError, match="negative"):
        predictors.add_lags(make_feature_table("hours"), -1)
    with pytest.raises(ValueError, match="negative"):
        Settings(max_lag=-1)


def test_responses_with_insufficient_data_are_logged_and_excluded(
    spark, fleet_dir, caplog
):
    panel = predictors.compact_panel(spark, fleet_dir, Settings())
    data = training.compact_training(panel, Settings(min_holdout_rows=1000))
    assert data.rows.isEmpty()
    assert caplog.text.count("is insufficient") == 5
