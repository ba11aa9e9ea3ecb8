"""Test the monthly run from ingestion to forecasts with site-specific groups, group map, feature specs and formulas."""

from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from haulcast.operators.features import (
    OVERDUE_PRESSURE,
    Formula,
    convert_formula_to_sql,
)
from haulcast.settings import DataValidationError
from tests.fleet import FAST_SETTINGS, build_fleet, write_tables

CONFIGURED_SETTINGS = replace(
    FAST_SETTINGS,
    use_own_groups=True,
    use_group_map=True,
    use_feature_specs=True,
    max_lag=1,
)
FORMULAS = [
    OVERDUE_PRESSURE,
    Formula("squared", "ams_counter", ["imaindi383"], "power(imaindi383, 2)", "max"),
]


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    """Write the synthetic fleet with a group column in its backlog table. One duplicate row has the wrong group."""
    tables = build_fleet(odd_rows=False)
    tables["backlog_orders"].append(tables["backlog_orders"][0])
    output_dir = write_tables(tmp_path_factory.mktemp("site"), tables)
    backlog = pq.read_table(f"{output_dir}/backlog_orders.parquet")
    groups = [path.split("-")[3] for path in backlog["tplnr"].to_pylist()[:-1]] + [
        "ELSEWHERE"
    ]
    pq.write_table(
        backlog.append_column("grupo", pa.array(groups)),
        f"{output_dir}/backlog_orders.parquet",
    )
    return output_dir


def test_rejects_formula_with_undeclared_fields(spark):
    with pytest.raises(DataValidationError, match="formula odd.*list all its fields"):
        convert_formula_to_sql(
            spark, Formula("odd", "ams_counter", ["readg"], "readg + pyear")
        )
