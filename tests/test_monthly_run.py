import sys
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from haulcast.operators import equivalent_sql
from haulcast.operators.audit import run_audit_gate
from haulcast.operators.predictors import compact_panel, write_analytic_base
from haulcast.operators.training import compact_training
from haulcast.settings import Settings
from tests.brute_force import assert_frames_equal, mae
from tests.fleet import build_fleet, write_tables


def test_run_with_valid_group_map_and_derived_features(spark, sql, tmp_path):
    data_dir = write_tables(tmp_path / "data", build_fleet(odd_rows=False))
    settings = Settings(use_group_map=True, use_feature_specs=True, max_lag=1)
    assert (
        run_audit_gate(spark, data_dir, str(tmp_path), settings).first().run_status
        == "passed"
    )

    write_analytic_base(spark, data_dir, str(tmp_path), settings)
    actual_df = pd.read_parquet(tmp_path / "analytic_base/predictors")
    expected_sql = f"""SELECT group_id, month, feature || '_lag_0' AS predictor, value
                 FROM (({equivalent_sql.MONTHLY_FEATURES}) UNION ALL BY NAME ({equivalent_sql.DERIVED_FEATURES}))"""
    assert_frames_equal(
        actual_df[actual_df.predictor.str.endswith("_0")],
        sql(data_dir, expected_sql),
        ["group_id", "month", "predictor"],
    )
