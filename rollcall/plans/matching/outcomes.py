"""Apply a month's match results to the feed, the snapshot and the system of record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from rollcall.functions.conditions import all_of, all_present, any_of
from rollcall.functions.dates import overlaps_month
from rollcall.model import CODES, ENROLLMENTS, MEMBER_KEY, MEMBERS, SPANS, FeedStatus
from rollcall.operators.joins import lookup
from rollcall.operators.updates import update_by_key, update_where
from rollcall.plans.codes import YES, CodeLookup
from rollcall.plans.matching.policies import LENIENT, STRICT, MatchPolicy
from rollcall.plans.matching.records import (
    REJECTION_COMMENT,
    lacks_mandatory_field,
    get_valid_feed,
)
from rollcall.plans.matching.reservation import match_per_policy
from rollcall.plans.states import has_status, in_month, is_set
from rollcall.run import Month
from rollcall.sources.tables import Catalog


def apply_feed_outcomes(
    feed: DataFrame,
    matches: DataFrame,
    months: Sequence[Month],
    is_eligible: Column,
    stamp: Mapping[str, Column],
) -> DataFrame:
    """Set the status of each pending row in ``months``: rejected, matched, outside its month, or still pending.

    Rows that fail ``is_eligible`` are unchanged. For the rest, stale links from earlier runs are cleared.
    The ``stamp`` audit columns are set only on rows that change.
    """
    links = matches.filter("linked").select("feed_seq_num", "snap_seq_num", "tied")
    should_process = (
        any_of(map(in_month, months)) & has_status(FeedStatus.PENDING) & is_eligible
    )
    in_own_month = any_of(
        in_month(month) & overlaps_month("cov_start_dt", "cov_end_dt", month)
        for month in months
    )
    is_rejected = lacks_mandatory_field()
    updates = {
        "processing_status": when(is_rejected, FeedStatus.REJECTED)
        .when(all_present("snap_seq_num"), FeedStatus.MATCHED)
        .when(in_own_month, FeedStatus.PENDING)
        .otherwise(FeedStatus.OUTSIDE_MONTH),
        "snap_rec_seq_num": col("snap_seq_num"),
        "mul_match_sw": when(col("tied"), "Y"),
        "comments": when(is_rejected, REJECTION_COMMENT).otherwise(col("comments")),
    }
    is_unchanged = all_of(
        value.eqNullSafe(col(name)) for name, value in updates.items()
    )
    linked = feed.join(
        links, is_eligible & (col("seq_num") == col("feed_seq_num")), "left"
    ).drop("feed_seq_num")
    return update_where(linked, should_process & ~is_unchanged, {**updates, **stamp})


def with_carrier_ids(matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the subscriber id and member id from each match's feed record."""
    return matches.join(
        feed.select(col("seq_num").alias("feed_seq_num"), "subscr_id", "mbr_id"),
        "feed_seq_num",
    )


def apply_snapshot_matches(
    snapshot: DataFrame,
    matches: DataFrame,
    policy: MatchPolicy,
    stamp: Mapping[str, Column],
) -> DataFrame:
    """Update reserved rows with the carrier's subscriber and member ids, including nulls, and set their match flags."""
    matched = col("linked") if policy.ties_match else ~col("tied")
    changes = matches.select(
        col("snap_seq_num").alias("seq_num"),
        "subscr_id",
        "mbr_id",
        when(matched, "Y").alias("matched_sw"),
        when(col("tied"), "Y").alias("mul_match_sw"),
    )
    flag_cols = ["matched_sw", "mul_match_sw"]
    return update_by_key(
        snapshot, changes, ["seq_num"], null_keeps=flag_cols, stamp=stamp, sparse=True
    )


def get_stored_exact_matches(feed: DataFrame) -> DataFrame:
    """Return the exact (untied) matches that earlier runs stored in the feed and that are not yet reported."""
    return feed.filter(has_status(FeedStatus.MATCHED) & ~is_set("mul_match_sw")).select(
        col("seq_num").alias("feed_seq_num"),
        col("snap_rec_seq_num").alias("snap_seq_num"),
        "subscr_id",
        "mbr_id",
    )


def get_matched_members(exact_matches: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the write-back fields for each exact match: feed_seq_num, carrier-assigned ids, member key and plan."""
    member_plans = snapshot.select(
        col("seq_num").alias("snap_seq_num"),
        MEMBER_KEY,
        col("plan_cd").alias("enrt_cd"),
    )
    return exact_matches.join(member_plans, "snap_seq_num").select(
        "feed_seq_num", "subscr_id", "mbr_id", MEMBER_KEY, "enrt_cd"
    )


def _get_latest_value_per_key(
    matches: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    return matches.groupBy(*keys).agg(
        max_by(value_col, "feed_seq_num").alias(output_col),
        F.max("feed_seq_num").alias("feed_seq_num"),
    )


def write_back_subscriber_ids(tables: Catalog, matched: DataFrame) -> DataFrame:
    """Return the enrollments, with the carrier's subscriber id set on all those of primary members in ``matched``.

    If several matches map to one enrollment, the highest feed_seq_num takes precedence and is added as a column.
    """
    primary_members = CodeLookup(tables.read(CODES)).keep_live(
        tables.read(MEMBERS), "is_primary_application_code", [YES]
    )
    latest_per_member = _get_latest_value_per_key(
        matched, [MEMBER_KEY], "subscr_id", "subscr_id"
    )
    spans = tables.read(SPANS).select(MEMBER_KEY, "plan_enrt_id")
    matched_spans = lookup(
        spans,
        latest_per_member.join(primary_members, MEMBER_KEY, "semi"),
        [MEMBER_KEY],
        "inner",
    )
    changes = _get_latest_value_per_key(
        matched_spans, ["plan_enrt_id"], "subscr_id", "issuer_assigned_subscriber_id"
    )
    return update_by_key(tables.read(ENROLLMENTS), changes, ["plan_enrt_id"])


def write_back_member_ids(tables: Catalog, matched: DataFrame) -> DataFrame:
    """Return the coverage spans, with the carrier's member id set for each member and plan in ``matched``.

    If several matches map to one span, the highest feed_seq_num takes precedence and is added as a column.
    """
    spans = tables.read(SPANS).join(
        tables.read(ENROLLMENTS).select("plan_enrt_id", "enrt_cd"),
        "plan_enrt_id",
        "left",
    )
    changes = _get_latest_value_per_key(
        matched, [MEMBER_KEY, "enrt_cd"], "mbr_id", "issuer_assigned_member_id"
    )
    return update_by_key(spans, changes, [MEMBER_KEY, "enrt_cd"]).drop("enrt_cd")


def policy_differences(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Return the records whose status, link or multi-match flag differs between the strict and lenient policies."""

    def get_outcomes(policy: MatchPolicy, matches: DataFrame) -> DataFrame:
        updated_feed = apply_feed_outcomes(
            get_valid_feed(feed, month), matches, [month], lit(True), stamp={}
        )
        outcome = struct(
            col("processing_status").alias(f"{policy.name}_status"),
            col("snap_rec_seq_num").alias(f"{policy.name}_snap_seq_num"),
            col("mul_match_sw").alias(f"{policy.name}_mul_match_sw"),
        )
        return updated_feed.select(
            col("seq_num").alias("feed_seq_num"), outcome.alias(policy.name)
        )

    policies = [STRICT, LENIENT]
    strict, lenient = map(
        get_outcomes, policies, match_per_policy(feed, snapshot, month, policies)
    )
    differences = strict.join(lenient, "feed_seq_num").filter(
        ~col("strict").eqNullSafe(col("lenient"))
    )
    return differences.select("feed_seq_num", "strict.*", "lenient.*")
