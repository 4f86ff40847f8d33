"""Shared reporting period and input table setup for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import FEED, SNAPSHOT
from rollcall.run import Month, Run
from rollcall.scratch import new_output_path
from rollcall.session import apply_runtime_settings
from rollcall.sources.tables import ParquetFolder, Table
from rollcall.sources.warehouse import Warehouse

MONTH = Month("202605")
AS_OF = date(2026, 6, 1)
LOAD_BATCH, CYCLE_BATCH = 1001, 1003

# Number of batches per stream replay. The job is stopped and restarted between batches.
WAVES = 2


def create_load_run() -> Run:
    """Create a monthly load run starting at the current time."""
    return Run.of(LOAD_BATCH, month=MONTH)


def create_cycle_run(batch_id: int = CYCLE_BATCH) -> Run:
    """Create a cycle run starting at the current time, for the month before the as-of date."""
    return Run.of(batch_id, as_of=AS_OF)


def open_catalog(spark: SparkSession, data_dir: str) -> ParquetFolder:
    """Apply the library's session settings and open ``data_dir`` as a catalog."""
    return ParquetFolder(apply_runtime_settings(spark), data_dir)


def read_feed_and_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the full feed and snapshot tables from ``data_dir``."""
    catalog = open_catalog(spark, data_dir)
    return catalog.read(FEED), catalog.read(SNAPSHOT)


def working_copy(
    spark: SparkSession, data_dir: str, *tables: Table, written: Sequence[Table] = ()
) -> Warehouse:
    """Create a warehouse seeded with the given tables from ``data_dir``.

    Tables in ``written`` are copied in full. The rest are attached copy-on-write, so only modified parts are written.
    """
    source = open_catalog(spark, data_dir)
    warehouse = Warehouse(spark, new_output_path(spark, "warehouse"))
    if tables:
        warehouse.attach(source, *tables)
    if written:
        warehouse.load(source, *written)
    return warehouse
