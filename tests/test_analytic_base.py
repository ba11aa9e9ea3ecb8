"""Test that the analytic base range-partitions values only when a group-month is too large for one task."""

import pandas as pd
import pytest

from haulcast.functions import statistics
from haulcast.operators import features
from haulcast.operators.predictors import write_analytic_base
from haulcast.settings import Settings
from tests.brute_force import assert_frames_equal


@pytest.fixture
def build(spark, fleet_dir, tmp_path_factory, monkeypatch):
    """Provide a function that writes an analytic base and returns its predictors and whether range partitioning was used."""
    dataframe_cls = type(spark.range(0))
    repartition_calls = []
    original_repartition = dataframe_cls.repartitionByRange
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionByRange",
        lambda *args: repartition_calls.append(1) or original_repartition(*args),
    )

    def write(max_values, **options):
        for module in (statistics, features):
            monkeypatch.setattr(module, "MAX_VALUES_PER_TASK", max_values)
        repartition_calls.clear()
        output_dir = tmp_path_factory.mktemp("base")
        write_analytic_base(
            spark, fleet_dir, str(output_dir), Settings(max_lag=0), **options
        )
        return pd.read_parquet(output_dir / "analytic_base/predictors"), bool(
            repartition_calls
        )

    return write


def assert_only_hot_groups_are_split(build, **options):
    (baseline, baseline_repartitioned), (hot, hot_repartitioned) = build(
        10**6, **options
    ), build(1, **options)
    assert (baseline_repartitioned, hot_repartitioned) == (
        False,
        True,
    ) and baseline.value.nunique() > 1
    assert_frames_equal(baseline, hot, ["group_id", "month", "predictor"])


def test_custom_median_formula_is_range_partitioned_only_for_hot_groups(build):
    median = features.Formula(
        "middle", "backlog_orders", ["imaindi37"], "2 * imaindi37", "median"
    )
    assert_only_hot_groups_are_split(build, plan=[], formulas=[median])


def test_saved_plan_fields_are_range_partitioned_only_for_hot_groups(build):
    assert_only_hot_groups_are_split(
        build, plan=[features.FieldPlan("backlog_orders", "imaindi37", "numeric")]
    )
