"""Queries that run the monthly cycle's four batches, individually or end to end, and process the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.functions.dates import time_literal
from rollcall.jobs import delivery, inbound, master_snapshot, outbound, reprocess
from rollcall.jobs.cycle import reconcile
from rollcall.model import (
    CODES,
    ENROLLMENTS,
    FEED,
    MEMBERS,
    SNAPSHOT,
    SPANS,
    SYSTEM_OF_RECORD,
)
from rollcall.operators.profiling import union_with_labels, row_counts
from rollcall.plans.matching.policies import LENIENT, STRICT, MatchPolicy
from rollcall.plans.matching.records import get_pending_feed
from rollcall.plans.report import (
    FLAG_COLUMNS,
    HEADER_COLUMNS,
    PLAN_COUNTS,
    REPORT,
    mended_discrepancies,
    report_summary,
)
from rollcall.plans.states import is_open
from rollcall.queries.context import CYCLE_BATCH, MONTH, create_cycle_run, working_copy
from rollcall.run import Run
from rollcall.scratch import new_output_path
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Append, StagedWrite, Warehouse, Write

CYCLE_TABLES = (*SYSTEM_OF_RECORD, FEED, SNAPSHOT)


def _filter_updated_by_run(rows: DataFrame, job_name: str, run: Run) -> DataFrame:
    return rows.filter(
        (col("updated_by") == job_name)
        & (col("updated_dt") == time_literal(run.started_at))
    )


def master_snapshot_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the history snapshot for carriers with pending records, and return the inserted rows."""
    warehouse = working_copy(
        spark, data_dir, *SYSTEM_OF_RECORD, FEED, written=[SNAPSHOT]
    )
    run = create_cycle_run()
    master_snapshot.take_snapshot(warehouse, run)
    return _filter_updated_by_run(
        warehouse.read(SNAPSHOT, [MONTH.key]), master_snapshot.JOB, run
    )


def carrier_snapshot_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one carrier's snapshot twice, the second superseding the first, and return the audit rows."""
    warehouse = working_copy(spark, data_dir, *SYSTEM_OF_RECORD, SNAPSHOT)
    for batch_id in (CYCLE_BATCH, CYCLE_BATCH + 1):
        master_snapshot.take_snapshot(
            warehouse, create_cycle_run(batch_id), carrier="QORV"
        )
    return warehouse.read(master_snapshot.SNAPSHOT_AUDIT).select(
        "batch_run_id",
        "carrier_name",
        "source",
        "obsoleted_rows",
        "inserted_rows",
        "snapshot_run_dt",
    )


def _run_feed_match(
    spark: SparkSession, data_dir: str, policy: MatchPolicy
) -> DataFrame:
    warehouse = working_copy(
        spark, data_dir, FEED, SNAPSHOT, ENROLLMENTS, SPANS, MEMBERS, CODES
    )
    initially_pending_df = get_pending_feed(warehouse.read(FEED, [MONTH.key]), MONTH)
    inbound.match_inbound(warehouse, create_cycle_run(), policy)
    tiers_df = (
        warehouse.read(inbound.MATCH_LOG)
        .filter("linked")
        .select(col("feed_seq_num").alias("seq_num"), "tier")
    )
    return (
        warehouse.read(FEED, [MONTH.key])
        .join(initially_pending_df, "seq_num", "semi")
        .join(tiers_df, "seq_num", "left")
        .select(
            "seq_num",
            "processing_status",
            "snap_rec_seq_num",
            "mul_match_sw",
            "tier",
            "comments",
        )
    )


def inbound_match_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inbound batch with the lenient match policy, and return each pending record's outcome."""
    return _run_feed_match(spark, data_dir, LENIENT)


def inbound_match_strict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inbound batch with the strict match policy, and return each pending record's outcome."""
    return _run_feed_match(spark, data_dir, STRICT).drop("tier", "comments")


def inbound_backlog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run matching for every month with pending feed records, and return the results per month."""
    warehouse = working_copy(
        spark, data_dir, FEED, SNAPSHOT, ENROLLMENTS, SPANS, MEMBERS, CODES
    )
    return inbound.match_backlog(warehouse, CYCLE_BATCH)


def snapshot_match_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match without updating the system of record, and return the month's snapshot rows with their feed matches."""
    warehouse = working_copy(spark, data_dir, FEED, written=[SNAPSHOT])
    inbound.match_inbound(warehouse, create_cycle_run(), write_back=False)
    matches_df = warehouse.read(inbound.MATCH_LOG).select(
        col("snap_seq_num").alias("seq_num"), "feed_seq_num"
    )
    return (
        warehouse.read(SNAPSHOT, [MONTH.key])
        .join(matches_df, "seq_num", "left")
        .select(
            "seq_num",
            "feed_seq_num",
            "subscr_id",
            "mbr_id",
            "matched_sw",
            "mul_match_sw",
            "processing_status",
        )
    )


def _run_retry_batch(
    spark: SparkSession, data_dir: str, with_birth_date: bool
) -> DataFrame:
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    initially_open_df = warehouse.read(SNAPSHOT).filter(is_open())
    reprocess.reprocess_unmatched(warehouse, create_cycle_run(), with_birth_date)
    matches_df = warehouse.read(reprocess.RETRY_LOG).select(
        col("snap_seq_num").alias("seq_num"), "feed_seq_num", "feed_recon_month"
    )
    return (
        warehouse.read(SNAPSHOT)
        .join(initially_open_df, "seq_num", "semi")
        .join(matches_df, "seq_num", "left")
        .select(
            *matches_df.columns, "matched_sw", "mul_match_sw", "subscr_id", "mbr_id"
        )
    )


def unmatched_reprocess_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retry batch, and return each initially open snapshot row with its matched feed record, if any."""
    return _run_retry_batch(spark, data_dir, with_birth_date=False)


def unmatched_reprocess_by_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retry batch with birth date in the match key, to distinguish dependents sharing the primary's SSN."""
    return _run_retry_batch(spark, data_dir, with_birth_date=True)


def outbound_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outbound batch, and return the report's keys and flags."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    outbound.report_outbound(warehouse, create_cycle_run())
    return warehouse.read(REPORT).select(*HEADER_COLUMNS, *FLAG_COLUMNS)


def report_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the month's report, and summarize the resolution status of the discrepancies sent last month."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT, written=[REPORT])
    outbound.report_outbound(warehouse, create_cycle_run(), numbered=True)
    return mended_discrepancies(warehouse.read(REPORT), MONTH)


def status_close_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the rows due for reporting, and return each with its old and new status."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    run = create_cycle_run()
    old_dfs = {table: warehouse.read(table) for table in (FEED, SNAPSHOT)}
    outbound.close_statuses(warehouse, run)

    def select_status(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select("seq_num", col("processing_status").alias(alias))

    changes = {
        table.name: select_status(old_df, "old_status").join(
            select_status(warehouse.read(table), "new_status"), "seq_num"
        )
        for table, old_df in old_dfs.items()
    }
    return union_with_labels(changes, "table_name").filter(
        "old_status IS DISTINCT FROM new_status"
    )


def plan_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed and snapshot row counts per carrier and plan."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    outbound.count_plans(warehouse, create_cycle_run())
    return warehouse.read(PLAN_COUNTS)


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cycle, from the system of record and the staged feed to the discrepancy report."""
    warehouse = working_copy(spark, data_dir, *CYCLE_TABLES)
    reconcile(warehouse, create_cycle_run())
    return warehouse.read(REPORT).select(
        *HEADER_COLUMNS,
        *FLAG_COLUMNS,
        "snap_plan_cd",
        col("snap_cov_start_dt").alias("snap_cov_str_dt"),
    )


class InjectedFailure(Exception):
    """Raised to simulate a job failure when testing restart recovery."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails the first job to write to ``table``, after staging only that table's writes."""

    def __init__(self, spark: SparkSession, root: str, table: Table) -> None:
        super().__init__(spark, root)
        self._last_table = table

    def stage(self, *writes: Write) -> list[StagedWrite]:
        if target_writes := [
            write for write in writes if write.table is self._last_table
        ]:
            super().stage(*target_writes)
            raise InjectedFailure(self._last_table.name)
        return super().stage(*writes)


def count_rows_by_status(warehouse: Warehouse) -> DataFrame:
    """Count snapshot and feed rows by month and status, and report rows by month and record flag."""
    status_sources = {
        "snapshot": (SNAPSHOT, "processing_status"),
        "feed": (FEED, "processing_status"),
        "report": (REPORT, "subscr_id_match_flag"),
    }
    counts = {
        name: row_counts(
            warehouse.read(table), "recon_month", col(status_column).alias("status")
        )
        for name, (table, status_column) in status_sources.items()
    }
    return union_with_labels(counts, "table_name")


def monthly_reconciliation_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cycle with injected failures to test recovery, and return the final row counts.

    The cycle fails partway through the inbound batch's writes, then again between the report and close-out. Each
    attempt reopens the warehouse, so recovery relies only on persisted state.
    """
    root = working_copy(spark, data_dir, *CYCLE_TABLES).root
    for fail_after_table in (FEED, REPORT):
        try:
            reconcile(
                FaultInjectingWarehouse(spark, root, fail_after_table),
                create_cycle_run(),
            )
        except InjectedFailure:
            continue
        raise RuntimeError(
            f"the cycle ended without writing {fail_after_table.name}, so no stop was rehearsed"
        )
    reconcile(Warehouse(spark, root), create_cycle_run())
    return count_rows_by_status(Warehouse(spark, root))


def outbound_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report per carrier, and return the feed and snapshot values read back from the files."""
    report_df = outbound.preview_report(
        working_copy(spark, data_dir, FEED, SNAPSHOT), create_cycle_run()
    )
    return delivery.export_report(
        report_df, new_output_path(spark, "report-extract")
    ).drop(*FLAG_COLUMNS)


def outbound_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report preview's agreeing, discrepant, carrier-only and snapshot-only rows per carrier."""
    return report_summary(
        outbound.preview_report(
            working_copy(spark, data_dir, FEED, SNAPSHOT), create_cycle_run()
        )
    )


def report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the carriers' outbound files, and return each report row as sent (S) or failed (F), with the reason."""
    warehouse = working_copy(spark, data_dir, FEED, SNAPSHOT)
    run = create_cycle_run()
    warehouse.commit(Append(REPORT, outbound.preview_report(warehouse, run)))
    delivery.deliver_report(warehouse, run, new_output_path(spark, "outbox"))
    failures_df = (
        warehouse.read(delivery.DELIVERY_LOG)
        .select("report_id", "failure_reason")
        .dropna()
    )
    return (
        warehouse.read(REPORT)
        .join(failures_df, "report_id", "left")
        .select(
            "report_id",
            "feed_seq_num",
            "snap_rec_seq_num",
            "carrier_name",
            "processing_status",
            "failure_reason",
        )
    )
