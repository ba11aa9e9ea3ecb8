from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.operators import equivalent_sql
from haulcast.plans.replay import as_known_replay, rebuild_panels
from haulcast.settings import RESPONSES, SOURCES, Settings
from tests.brute_force import ElasticNet, assert_frames_equal
from tests.fleet import build_fleet, write_tables

RAW_TABLES = ("fleet_indicators", *SOURCES)
KEYS = ["response", "forecast_month", "asset_id"]


@pytest.fixture(scope="module")
def tables():
    """Build a synthetic fleet whose indicators arrive a month late, with every seventh row restated three months later."""
    tables = build_fleet(odd_rows=False)
    indicator_rows = tables["fleet_indicators"]
    for row in indicator_rows:
        row["loaded_at"] = datetime.strptime(row["ano_mes"], "%Y%m") + timedelta(
            days=33
        )
    for row in indicator_rows[::7]:
        indicator_rows.append(
            row
            | {
                "row_id": len(indicator_rows),
                "mttr": "1",
                "loaded_at": row["loaded_at"] + timedelta(days=92),
            }
        )
    return tables


def test_each_cycle_matches_run_on_point_in_time_snapshot(spark, sql, tables, tmp_path):
    data_dir = write_tables(tmp_path / "all", tables)
    replay_df = (
        as_known_replay(spark, data_dir, f"{tmp_path}/replay").toArrow().to_pandas()
    )
    latest_panel = (
        sql(data_dir, equivalent_sql.DRIVER_PANEL)
        .to_pandas()
        .set_index(["asset_id", "month"])
    )
    actuals = (
        sql(data_dir, equivalent_sql.INDICATOR_PANEL)
        .to_pandas()
        .set_index(["asset_id", "month"])
    )

    for cycle in (date(2025, 3, 1), date(2026, 2, 1), date(2026, 7, 1)):
        cutoff = pd.Timestamp(cycle) + pd.DateOffset(months=1)
        snapshot = {
            name: [row for row in tables[name] if row["loaded_at"] < cutoff]
            for name in RAW_TABLES
        }
        snapshot_dir = write_tables(tmp_path / str(cycle), snapshot)
        panel = sql(snapshot_dir, equivalent_sql.DRIVER_PANEL).to_pandas()
        training = (
            sql(snapshot_dir, equivalent_sql.TRAINING_SET)
            .to_pandas()
            .merge(panel.drop(columns=list(RESPONSES)))
        )
        scoring_df = panel[
            panel.month == (pd.Timestamp(cycle) - pd.DateOffset(months=1)).date()
        ]
        as_of_values = scoring_df.filter(like="_lag_").to_numpy()
        latest_values = (
            latest_panel.loc[list(zip(scoring_df.asset_id, scoring_df.month))]
            .filter(like="_lag_")
            .to_numpy()
        )
        expected_forecasts = [
            scoring_df[["asset_id", "group_id"]].assign(
                response=response,
                forecast_month=cycle,
                train_rows=len(train),
                predicted=ElasticNet(train)
                .predict(scoring_df.assign(label=None))
                .predicted,
                baseline=scoring_df[response],
                n_revised=(
                    ~np.isclose(
                        as_of_values, latest_values, rtol=0, atol=1e-6, equal_nan=True
                    )
                ).sum(axis=1),
                actual=[
                    actuals[response].get((asset, cycle))
                    for asset in scoring_df.asset_id
                ],
            )
            for response, train in training[training.label_month < cycle].groupby(
                "response"
            )
        ]
        assert len(expected_forecasts) == 5
        expected_forecasts = pd.concat(expected_forecasts).astype({"actual": float})[
            replay_df.columns
        ]
        assert_frames_equal(
            replay_df[replay_df.forecast_month == cycle], expected_forecasts, KEYS
        )

    errors, short_histories = (
        pd.read_parquet(tmp_path / "replay" / name)
        for name in ("errors", "short_histories")
    )
    assert replay_df.n_revised.any() and errors.hindsight_mae.notna().any()
    assert (
        short_histories.forecast_month.max() < replay_df.forecast_month.min()
        and len(short_histories) % 5 == 0
    )


def test_empty_tables_produce_no_cycles(spark, tmp_path):
    assert as_known_replay(spark, write_tables(tmp_path, {})).isEmpty()


def test_rebuilt_panels_avoid_shuffle_and_track_asset_group_changes(
    spark, sql, tables, tmp_path, capsys
):
    row = next(row for row in tables["ams_counter"] if row["tplnr"].count("-") >= 4)
    segments = row["tplnr"].split("-")
    reassigned_row = row | {
        "tplnr": "-".join([*segments[:3], "NEW", segments[4]]),
        "loaded_at": datetime(2026, 4, 5),
    }
    tables = tables | {"ams_counter": tables["ams_counter"] + [reassigned_row] * 2000}
    rebuilt_df = rebuild_panels(
        spark, write_tables(tmp_path / "all", tables), Settings()
    )[1].rows
    rebuilt_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out

    actual_df = (
        rebuilt_df.withColumn("group_id", F.substring_index("group_id", "/", -1))
        .toArrow()
        .to_pandas()
    )
    for cycle, is_reassigned in ((date(2026, 3, 1), False), (date(2026, 4, 1), True)):
        cutoff = pd.Timestamp(cycle) + pd.DateOffset(months=1)
        snapshot = {
            name: [row for row in tables[name] if row["loaded_at"] < cutoff]
            for name in RAW_TABLES
        }
        panel = sql(
            write_tables(tmp_path / str(cycle), snapshot), equivalent_sql.DRIVER_PANEL
        ).to_pandas()
        columns = ["asset_id", "month", "group_id", *RESPONSES]
        assert ("NEW" in set(panel.group_id)) == is_reassigned
        assert_frames_equal(
            actual_df[actual_df.cycle == cycle][columns], panel[columns], columns[:2]
        )
