"""Tests for the physical plan properties that let the jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rollcall.jobs.cycle import reconcile
from rollcall.model import CHANGE_LOG, FEED, SNAPSHOT
from rollcall.plans import comparison
from rollcall.plans.matching.records import prepare_match_pool
from rollcall.queries.cycle import CYCLE_TABLES
from rollcall.sources.tables import ParquetFolder
from rollcall.streaming.envelope import deliveries
from tests.support import MAY, RUN

# Matches Cartesian and nested loop joins, Python and pandas UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, tangled_dir, configure) -> ParquetFolder:
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return ParquetFolder(spark, tangled_dir)


def test_pattern_detects_unscalable_plans(spark):
    df = spark.range(10)
    assert re.search(
        UNSCALABLE_PLAN_PATTERN,
        get_executed_plan(df.selectExpr("rank() OVER (ORDER BY id DESC)")),
    )
    assert re.search(
        UNSCALABLE_PLAN_PATTERN,
        get_executed_plan(df.join(df.toDF("other")).where("id < other")),
    )


def test_cycle_write_plans_have_no_unscalable_operators(
    warehouse, tables, spread_out, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    warehouse.attach(tables, *CYCLE_TABLES)
    reconcile(warehouse, RUN)
    assert len(plans) > 15
    assert not [plan for plan in plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)]


def test_month_and_status_filters_are_pushed_down_to_attached_table(warehouse, tables):
    warehouse.attach(tables, SNAPSHOT)
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        get_executed_plan(warehouse.read(SNAPSHOT, [(MAY.key, "P")])),
    )[1]
    assert (
        "(recon_month,202605)" in pushed_filters
        and "(processing_status,P)" in pushed_filters
    )


def test_matching_and_scorecard_prune_address_columns(tables):
    feed = tables.read(FEED)
    snapshot = tables.read(SNAPSHOT)
    for df in (prepare_match_pool(snapshot, MAY), comparison.scorecard(feed, snapshot)):
        schemas = re.findall(r"ReadSchema: (.*)", get_executed_plan(df))
        assert schemas and not any("adr_str_1" in schema for schema in schemas)


def test_filters_do_not_duplicate_json_parsing(tables):
    updates_df = deliveries(tables.read(CHANGE_LOG)).where(
        "op = 'u' AND lsn > 0 AND person_after.email IS NOT NULL"
    )
    first_fields = re.findall(
        r"from_json\(.*?StructType\(StructField\((\w+)", get_executed_plan(updates_df)
    )
    # The size-only parse rechecks the few messages that the main parse flags as malformed.
    assert sorted(first_fields) == ["before", "size"]
