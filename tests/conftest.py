"""Shared Spark session and test data fixtures."""

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import TINY_TASK_ROWS, get_physical_plan
from tillwatch.operators.skew import TASK_ROWS_SETTING
from tillwatch.session import build_session, session_settings
from tillwatch.sources import tables
from tillwatch.sources.inputs import InputTables
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return InputTables(
        spark, write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffled_for_writes(monkeypatch):
    """Return a function that counts the shuffles involving a given column across all table writes so far."""
    plan_nodes = []
    original_write = tables.write_parquet

    def record_plan_and_write(df, *args, **kwargs):
        plan_nodes.extend(get_physical_plan(df, "formatted").split("\n\n"))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(tables, "write_parquet", record_plan_and_write)
    return lambda column: sum(
        ") Exchange" in node and f"{column}#" in node for node in plan_nodes
    )


@pytest.fixture
def split_heavy_keys(spark):
    """Reduce task and Arrow batch sizes so that small tables exercise the skew-handling code paths."""
    settings = {
        TASK_ROWS_SETTING: str(TINY_TASK_ROWS),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["whole_keys", "split_keys"])
def task_size(request):
    """Run a test twice: with default settings and with skewed keys split."""
    if request.param == "split_keys":
        request.getfixturevalue("split_heavy_keys")
