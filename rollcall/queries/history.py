"""Queries for the history snapshot, its intermediate steps, and coverage analysis over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import analyses, master_snapshot
from rollcall.model import (
    CODES,
    CONTACTS,
    ENROLLMENTS,
    PLAN_CATALOG,
    PROFILES,
    SPANS,
    SYSTEM_OF_RECORD,
)
from rollcall.plans import coverage, history_base
from rollcall.plans.codes import CodeLookup
from rollcall.plans.history_snapshot import (
    get_home_phones_and_emails,
    get_member_addresses,
    get_member_codes,
)
from rollcall.queries.context import MONTH, create_load_run, open_catalog, working_copy
from rollcall.scratch import materialize


def enrolled_plan_preload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each member's plans and carriers within the lookback window."""
    return master_snapshot.preload_plans(
        working_copy(spark, data_dir, SPANS, ENROLLMENTS, PLAN_CATALOG),
        create_load_run(),
    )


def active_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active coverages for submitted applications, joined with member attributes."""
    catalog = open_catalog(spark, data_dir)
    plans_df = materialize(coverage.get_enrolled_plans(catalog, MONTH.first_day))
    return history_base.get_active_coverages(catalog, plans_df, catalog.read(PROFILES))


def historical_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disenrolled, cancelled and suspended coverages from the current and legacy person tables."""
    catalog = open_catalog(spark, data_dir)
    return history_base.get_historical_coverages(
        catalog, coverage.get_enrolled_plans(catalog, MONTH.first_day)
    )


def home_phone_and_newest_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's home phone and latest email address."""
    catalog = open_catalog(spark, data_dir)
    return get_home_phones_and_emails(
        catalog.read(CONTACTS), CodeLookup(catalog.read(CODES))
    )


def inherited_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's addresses, using the primary member's for dependents who live with them."""
    return get_member_addresses(open_catalog(spark, data_dir))


def member_code_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each member's relationship, sex and payroll office to carrier codes and add the subscriber's SSN."""
    return get_member_codes(open_catalog(spark, data_dir))


def history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-year snapshot for all carriers, before it is deduplicated and written."""
    return master_snapshot.build_history(
        working_copy(spark, data_dir, *SYSTEM_OF_RECORD), create_load_run()
    )


def snapshot_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per carrier, the coverages a new snapshot would add, drop or change relative to the stored month."""
    return analyses.source_drift(open_catalog(spark, data_dir), MONTH)


def continuous_coverage_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of each member's continuous coverage in a plan."""
    return coverage.continuous_starts(open_catalog(spark, data_dir))


def double_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping active spans that cover the same person under different plans."""
    return coverage.double_coverages(open_catalog(spark, data_dir))
