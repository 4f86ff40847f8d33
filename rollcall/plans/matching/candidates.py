"""Find the candidate snapshot rows for each carrier record, independently of other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.text import composite_key, null_if_blank
from rollcall.model import SnapshotStatus
from rollcall.operators.joins import lookup, salted_join, union_by_name
from rollcall.operators.ordering import add_row_number_per_key
from rollcall.operators.ranking import first_per_key
from rollcall.plans.matching.records import (
    explode_tier_keys,
    lacks_mandatory_field,
    prepare_match_records,
    get_open_snapshot_rows,
    get_pending_feed,
    tier_name,
)
from rollcall.plans.states import has_status, in_month, is_clear, is_open
from rollcall.run import Month
from rollcall.scratch import materialize


def count_candidates_per_key(pool: DataFrame) -> DataFrame:
    """Count the ``candidates`` for each lookup key."""
    return (
        explode_tier_keys(pool)
        .groupBy("key")
        .agg(count("*").alias("candidates"))
        .hint("merge")
    )


def with_first_matching_tier(
    records: DataFrame, candidate_counts: DataFrame
) -> DataFrame:
    """Add each record's first matching ``tier``, with its ``key`` and number of ``candidates``.

    All three are null for a record with no candidates.
    """
    matched_tiers = lookup(
        explode_tier_keys(records), candidate_counts, ["key"], "inner"
    )
    return first_per_key(
        union_by_name([matched_tiers, records.drop("keys")]),
        ["feed_seq_num"],
        [asc_nulls_last("tier")],
    )


def get_tiered_candidates(records: DataFrame, pool: DataFrame) -> DataFrame:
    """Return each record's candidates by SSN, falling back to claim number, then to name and birth date.

    The tier is selected from counts alone, so only the returned pairs are ever generated.
    """
    selected_keys = materialize(
        with_first_matching_tier(records, count_candidates_per_key(pool)).select(
            "feed_seq_num", "key"
        )
    )
    return salted_join(
        selected_keys, explode_tier_keys(pool).drop("facts").hint("merge"), ["key"]
    ).select("feed_seq_num", "snap_seq_num", tier_name(col("tier")).alias("tier"))


def triage(feed: DataFrame, candidate_counts: DataFrame, month: Month) -> DataFrame:
    """Return each pending feed row's outcome (REJECTED, its first matching tier, or NONE) and candidate count."""
    valid = with_first_matching_tier(
        prepare_match_records(feed, month), candidate_counts
    ).select(
        col("feed_seq_num").alias("seq_num"),
        tier_name(col("tier")).alias("outcome"),
        "candidates",
    )
    rejected = get_pending_feed(feed, month).filter(lacks_mandatory_field())
    outcomes = union_by_name(
        [valid, rejected.select("seq_num", lit("REJECTED").alias("outcome"))]
    )
    return outcomes.fillna({"outcome": "NONE", "candidates": 0})


def key_by_household(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``household`` key (carrier and logical id) and ``columns``, dropping rows without a key."""
    household = composite_key(lower("carrier_name"), null_if_blank("logical_id"))
    return df.select(household.alias("household"), *columns).filter(
        all_present("household")
    )


def get_household_candidates(
    feed: DataFrame, snapshot: DataFrame, month: Month
) -> DataFrame:
    """Return the open snapshot rows in each pending record's household, numbered once per household by seq_num."""
    records = key_by_household(
        get_pending_feed(feed, month), col("seq_num").alias("feed_seq_num")
    )
    pool = key_by_household(
        get_open_snapshot_rows(snapshot, month), col("seq_num").alias("snap_seq_num")
    )
    numbered = add_row_number_per_key(pool, ["household"], ["snap_seq_num"], "place_no")
    return salted_join(records, numbered, ["household"]).select(
        "feed_seq_num", "snap_seq_num", "place_no"
    )


def summarize_plan_start_candidates(
    feed: DataFrame, snapshot: DataFrame, month: Month
) -> DataFrame:
    """Summarize the pending snapshot rows, across carriers, that share each pending record's plan and start date.

    A single plan with a January 1 start can cover much of the table, so the snapshot is aggregated before the join.
    """
    either_clear = is_clear("matched_sw") | is_clear("mul_match_sw")
    summary = (
        snapshot.filter(
            in_month(month) & has_status(SnapshotStatus.PENDING) & either_clear
        )
        .groupBy("plan_cd", col("cov_str_dt").alias("cov_start_dt"))
        .agg(
            count("*").alias("candidates"),
            count_if(is_open()).alias("open_candidates"),
            F.min("seq_num").alias("first_snap_seq_num"),
            F.max("seq_num").alias("last_snap_seq_num"),
        )
    )
    return lookup(
        get_pending_feed(feed, month), summary, ["plan_cd", "cov_start_dt"]
    ).select(
        col("seq_num").alias("feed_seq_num"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("candidates", "open_candidates")
        ),
        "first_snap_seq_num",
        "last_snap_seq_num",
    )
