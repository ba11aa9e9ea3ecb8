import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from haulcast.operators.backtests import run_backtest
from haulcast.operators.predictors import compact_panel, wide_panel
from haulcast.operators.training import compact_training, wide_training
from haulcast.session import ensure_checkpoint_dir
from haulcast.settings import Settings
from tests.brute_force import BruteForceReference
from tests.fleet import build_fleet, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of TEST_DATA_DIR instead of the built fleet",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    # Started elsewhere, the workers cannot import this package, just like executors that do not have it.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory):
    """The small fleet that the tests build, with its planted signal and odd rows."""
    return write_tables(tmp_path_factory.mktemp("fleet"), build_fleet())


@pytest.fixture(scope="session")
def sample_dir(request):
    """The smallest set of sample tables, or the one chosen on the command line."""
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--tables') or 'sf0.001'}"


@pytest.fixture(scope="session")
def data_dir(request):
    """The tables for tests that hold on any data."""
    return request.getfixturevalue(
        "sample_dir" if request.config.getoption("--tables") else "fleet_dir"
    )


@pytest.fixture(scope="session")
def sql():
    """Runs a DuckDB statement on the tables of a folder."""

    def run(folder, statement):
        with duckdb.connect() as connection:
            for table in Path(folder).glob("*.parquet"):
                files = table / "*.parquet" if table.is_dir() else table
                connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
            return connection.sql(statement).to_arrow_table()

    return run


@pytest.fixture(scope="session", autouse=True)
def share_common_steps():
    """Most jobs begin with the same steps, so each of these runs once per distinct input."""

    def remembering(step):
        results = {}

        def recall(*args, **kwargs):
            key = repr(
                [
                    arg if isinstance(arg, (str, list, Settings)) else id(arg)
                    for arg in args
                ]
                + [kwargs]
            )
            if key not in results:
                results[key] = (args, step(*args, **kwargs))
            return results[key][1]

        return recall

    with pytest.MonkeyPatch.context() as patch:
        for step in (
            compact_panel,
            wide_panel,
            compact_training,
            wide_training,
            run_backtest,
        ):
            shared = remembering(step)
            for name, module in list(sys.modules.items()):
                if (
                    name.startswith(("haulcast.", "tests.test_"))
                    and vars(module).get(step.__name__) is step
                ):
                    patch.setattr(module, step.__name__, shared)
        yield


@pytest.fixture(scope="session")
def expected(sql, data_dir):
    """Brute-force results for `data_dir`."""
    return BruteForceReference(lambda statement: sql(data_dir, statement).to_pandas())
