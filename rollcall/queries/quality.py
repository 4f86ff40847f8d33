"""Data quality queries on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import FEED, SNAPSHOT
from rollcall.operators.profiling import (
    union_with_labels,
    row_counts,
    profile_temporal_columns,
)
from rollcall.plans import audits, quality
from rollcall.queries.context import MONTH, read_feed_and_snapshot, open_catalog


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_catalog(spark, data_dir).read(SNAPSHOT)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and the completeness of six key columns, per load and per month."""
    return quality.completeness_by_load(_read_snapshot(spark, data_dir))


def load_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored load against the standard quality gates and flag its first failing gate."""
    return quality.judge_gates(_read_snapshot(spark, data_dir), by=quality.LOAD_KEY)


def snapshot_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's snapshot rows by status and by the jobs that wrote them."""
    return quality.status_breakdown(_read_snapshot(spark, data_dir), MONTH)


def snapshot_top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's 100 most duplicated coverages."""
    return quality.top_duplicates(_read_snapshot(spark, data_dir), MONTH)


def distinct_members_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct member and household counts per month and carrier, per month, and overall."""
    return quality.distinct_estimates(_read_snapshot(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the snapshot and feed tables."""
    catalog = open_catalog(spark, data_dir)
    return union_with_labels(
        {table.name: row_counts(catalog.read(table)) for table in (SNAPSHOT, FEED)},
        "table_name",
    )


def temporal_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and null count of every date-like column in the snapshot and feed tables."""
    catalog = open_catalog(spark, data_dir)
    return union_with_labels(
        {
            table.name: profile_temporal_columns(catalog.read(table))
            for table in (SNAPSHOT, FEED)
        },
        "table_name",
    )


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 rows from each of the snapshot and feed tables."""
    return audits.get_latest_rows(*read_feed_and_snapshot(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in the declared and natural keys."""
    return audits.audit_keys(open_catalog(spark, data_dir))


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the feed's links and the snapshot's match flags."""
    return audits.audit_links(*read_feed_and_snapshot(spark, data_dir))


def source_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows with null or orphaned foreign keys."""
    return audits.audit_orphans(open_catalog(spark, data_dir))


def source_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with missing or multiple current versions, for each kind of profile or contact record."""
    return audits.audit_versions(open_catalog(spark, data_dir))
