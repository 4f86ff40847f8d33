"""Queries for the individual matching steps and match diagnostics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import analyses, inbound
from rollcall.model import CODES, ENROLLMENTS, FEED, MEMBERS, SPANS
from rollcall.plans.matching import candidates, narrowing, near_names, outcomes, records
from rollcall.queries.context import (
    MONTH,
    create_cycle_run,
    read_feed_and_snapshot,
    open_catalog,
    working_copy,
)
from rollcall.scratch import materialize
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import ReplacePartitions


def feed_mandatory_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending record's validation status and write rejected records to the error log."""
    catalog = open_catalog(spark, data_dir)
    working_copy(spark, data_dir).commit(
        inbound.log_rejections(catalog, create_cycle_run())
    )
    validated_df = records.validate(records.get_pending_feed(catalog.read(FEED), MONTH))
    return validated_df.select(
        "seq_num", "processing_status", "comments", "missing_fields"
    )


def feed_driving_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's pending records, grouped by member SSN and birth date, with their processing order."""
    return records.get_driving_keys(open_catalog(spark, data_dir).read(FEED))


def tiered_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's match candidates by SSN, falling back to claim number, then to name and birth date."""
    feed_df, snapshot_df = read_feed_and_snapshot(spark, data_dir)
    return candidates.get_tiered_candidates(
        records.prepare_match_records(feed_df, MONTH),
        records.prepare_match_pool(snapshot_df, MONTH),
    )


def logical_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open snapshot rows for each pending record's household."""
    return candidates.get_household_candidates(
        *read_feed_and_snapshot(spark, data_dir), MONTH
    )


def plan_start_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot rows that match each pending record's plan and start date."""
    return candidates.summarize_plan_start_candidates(
        *read_feed_and_snapshot(spark, data_dir), MONTH
    )


def lenient_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record independently under the lenient policy."""
    return narrowing.narrow_leniently(*read_feed_and_snapshot(spark, data_dir), MONTH)


def strict_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each record independently under the strict policy and report the deciding stage."""
    return narrowing.narrow_strictly(*read_feed_and_snapshot(spark, data_dir), MONTH)


def match_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose results differ between the lenient and strict policies."""
    return outcomes.policy_differences(*read_feed_and_snapshot(spark, data_dir), MONTH)


def match_contention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of records that compete for the same snapshot rows."""
    return analyses.contention_groups(open_catalog(spark, data_dir), MONTH)


def near_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy name match within the same household for records with no candidates."""
    return near_names.near_matches(*read_feed_and_snapshot(spark, data_dir), MONTH)


def _write_back(
    spark: SparkSession,
    data_dir: str,
    update_fn: Callable[..., DataFrame],
    tables: list[Table],
    key_column: str,
    value_column: str,
) -> DataFrame:
    feed_df, snapshot_df = read_feed_and_snapshot(spark, data_dir)
    warehouse = working_copy(spark, data_dir, *tables)
    target_table = tables[0]
    updated_df = materialize(
        update_fn(
            warehouse,
            outcomes.get_matched_members(
                outcomes.get_stored_exact_matches(feed_df), snapshot_df
            ),
        )
    )
    warehouse.commit(ReplacePartitions(target_table, updated_df))
    return (
        warehouse.read(target_table)
        .select(key_column, value_column)
        .join(
            updated_df.select(key_column, "feed_seq_num").dropna(), key_column, "left"
        )
    )


def subscriber_id_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write back carrier subscriber IDs from exact matches and return every enrollment's ID and source record."""
    update_fn = outcomes.write_back_subscriber_ids
    tables = [ENROLLMENTS, SPANS, MEMBERS, CODES]
    return _write_back(
        spark,
        data_dir,
        update_fn,
        tables,
        "plan_enrt_id",
        "issuer_assigned_subscriber_id",
    )


def member_id_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write back carrier member IDs from exact matches and return every span's ID and source record."""
    update_fn = outcomes.write_back_member_ids
    tables = [SPANS, ENROLLMENTS]
    return _write_back(
        spark, data_dir, update_fn, tables, "span_id", "issuer_assigned_member_id"
    )
