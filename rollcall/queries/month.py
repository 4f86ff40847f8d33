"""Queries for the monthly snapshot: intermediate steps, loading and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from rollcall import cli
from rollcall.functions.conditions import holds
from rollcall.functions.dates import time_literal
from rollcall.functions.numbers import total
from rollcall.jobs import maintenance, month_load
from rollcall.model import (
    CODES,
    CONTACTS,
    ENROLLMENTS,
    FEED,
    MEMBERS,
    PLAN_CATALOG,
    PROFILES,
    SNAPSHOT,
    SPANS,
)
from rollcall.operators.joins import union_by_name
from rollcall.operators.profiling import row_counts
from rollcall.plans import coverage, month_snapshot
from rollcall.plans.codes import CodeLookup
from rollcall.plans.quality import COMPLETENESS, LOAD_KEY, STANDARD_GATES, gates_with
from rollcall.plans.states import is_in_batch, in_month
from rollcall.queries.context import (
    LOAD_BATCH,
    MONTH,
    create_load_run,
    open_catalog,
    working_copy,
)
from rollcall.sources.tables import Table, columns_of_type

LOAD_TABLES = (
    MEMBERS,
    PROFILES,
    CONTACTS,
    SPANS,
    ENROLLMENTS,
    PLAN_CATALOG,
    CODES,
    FEED,
    SNAPSHOT,
)

LOAD_SUMMARY = Table(
    "load_summary",
    {
        "recon_month": "string",
        **columns_of_type(
            "bigint", "batch_run_id inserted_count updated_count row_count"
        ),
        **dict.fromkeys(COMPLETENESS, "decimal(5,2)"),
    },
)


def latest_plan_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest plan and carrier for each member covered in the month."""
    return coverage.get_latest_plans(open_catalog(spark, data_dir), MONTH)


def latest_member_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's current name, birth date, sex, SSN and claim number."""
    return month_snapshot.get_current_identities(
        open_catalog(spark, data_dir).read(PROFILES)
    )


def preferred_phone_and_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's preferred current phone number and email address."""
    catalog = open_catalog(spark, data_dir)
    return month_snapshot.get_phones_and_emails(
        catalog.read(CONTACTS), CodeLookup(catalog.read(CODES))
    )


def mail_and_home_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's own mailing and home addresses."""
    catalog = open_catalog(spark, data_dir)
    return month_snapshot.get_own_addresses(
        catalog.read(CONTACTS), CodeLookup(catalog.read(CODES))
    )


def latest_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest member type and payroll office for each member."""
    catalog = open_catalog(spark, data_dir)
    return month_snapshot.get_latest_employments(
        catalog.read(PROFILES), CodeLookup(catalog.read(CODES))
    )


def primary_subscriber_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's subscriber and the SSN used to report the household."""
    catalog = open_catalog(spark, data_dir)
    return month_snapshot.get_subscribers(
        catalog.read(MEMBERS), catalog.read(PROFILES), CodeLookup(catalog.read(CODES))
    )


def monthly_enrollment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count covered members by carrier, plan and month over the last seven years."""
    return coverage.monthly_member_counts(open_catalog(spark, data_dir), MONTH)


def month_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the month's partition with a new snapshot and return the stored rows."""
    warehouse = working_copy(spark, data_dir, *LOAD_TABLES)
    month_load.load_month(warehouse, create_load_run(), replace=True)
    return warehouse.read(SNAPSHOT, [MONTH.key])


def month_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot to the month via the CLI and return the reported row counts and validation metrics."""
    warehouse_root = working_copy(spark, data_dir, *LOAD_TABLES).root
    command = f"load-month --month {MONTH.key} --batch-id {LOAD_BATCH} --no-replace --validate"
    result = cli.run_command(["--warehouse", warehouse_root, *command.split()], spark)
    metrics = [result["validation"][name] for name in ("row_count", *COMPLETENESS)]
    return LOAD_SUMMARY.literal(
        spark,
        [(MONTH.key, LOAD_BATCH, result["inserted"], result["overlaid"], *metrics)],
    )


def gated_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish a snapshot with, then without, the logical ID quality gates and return one row per attempt."""
    warehouse = working_copy(spark, data_dir, *LOAD_TABLES)
    prepared_load = month_load.prepare_load(warehouse, create_load_run())
    attempts = []
    for quality_gates in (
        STANDARD_GATES,
        gates_with(waived=["logical_id_pct", "missing_logical_id"]),
    ):
        result = month_load.publish_load(warehouse, prepared_load, quality_gates)
        summary_df = warehouse.read(SNAPSHOT).agg(
            lit(len(attempts) + 1).alias("attempt"),
            lit(result.inserted).cast("bigint").alias("inserted_count"),
            lit(result.overlaid).cast("bigint").alias("updated_count"),
            lit(result.failure and result.failure.gate)
            .cast("string")
            .alias("failed_gate"),
            lit(result.published).alias("published"),
            count_if(in_month(MONTH)).alias("month_rows"),
            count("*").alias("table_rows"),
        )
        attempts.append(summary_df)
    return union_by_name(attempts)


def feed_overlay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge carrier-confirmed values into the stored batch and return its rows after the merge."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    run = create_load_run()
    maintenance.merge_feed(warehouse, run)
    updated_in_run = (col("updated_by") == maintenance.OVERLAY_JOB) & (
        col("updated_dt") == time_literal(run.started_at)
    )
    batch_df = warehouse.read(SNAPSHOT, [MONTH.key]).filter(
        is_in_batch(MONTH, run.batch_id)
    )
    return batch_df.select(
        "seq_num",
        holds(updated_in_run).alias("overlaid"),
        *month_snapshot.CONFIRMED_COLUMNS,
    )


def snapshot_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the month's load and return each load's row count before and after."""
    warehouse = working_copy(spark, data_dir, written=[SNAPSHOT])
    before_df = warehouse.read(SNAPSHOT).select(*LOAD_KEY, lit(1).alias("before"))
    deleted_count = maintenance.roll_back(warehouse, MONTH, LOAD_BATCH).found
    after_df = warehouse.read(SNAPSHOT).select(*LOAD_KEY, lit(1).alias("after"))
    return (
        union_by_name([before_df, after_df])
        .groupBy(*LOAD_KEY)
        .agg(
            total("before").alias("rows_before"),
            when(is_in_batch(MONTH, LOAD_BATCH), deleted_count)
            .otherwise(0)
            .cast("bigint")
            .alias("rows_deleted"),
            total("after").alias("rows_after"),
        )
    )


def snapshot_obsolete_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark two carriers' pending rows as obsolete and return row counts by month, carrier and status."""
    warehouse = working_copy(spark, data_dir, written=[SNAPSHOT])
    maintenance.mark_obsolete(warehouse, MONTH, ["QORV", "ZELM"])
    return row_counts(
        warehouse.read(SNAPSHOT), "recon_month", "carrier_name", "processing_status"
    )


def snapshot_width_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source values that violate the snapshot schema's data types or column widths."""
    return maintenance.screen_sources(working_copy(spark, data_dir, PROFILES, CONTACTS))
