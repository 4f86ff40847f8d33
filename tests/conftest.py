from __future__ import annotations

import os
from pathlib import Path

import pytest

from rollcall.session import build_session
from rollcall.sources.tables import ParquetFolder
from rollcall.sources.warehouse import Warehouse
from tests.support import TABLES, write_tables
from tests.tangled import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("rollcall-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables: mostly ties, duplicates, nulls and invalid values."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that builds a catalog from rows per table. Omitted tables are empty and omitted columns null."""
    return lambda rows_by_table: ParquetFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse_of(warehouse, folder_of):
    """Return a factory that populates the warehouse from rows per table."""

    def load_warehouse(rows_by_table) -> Warehouse:
        warehouse.load(
            folder_of(rows_by_table),
            *(table for table in TABLES if table in rows_by_table),
        )
        return warehouse

    return load_warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
