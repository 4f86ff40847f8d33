"""Retry matching open snapshot rows against already reported carrier records from any month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from rollcall.functions.dates import coalesce_end_date
from rollcall.functions.text import normalize_text
from rollcall.model import FeedStatus
from rollcall.operators.joins import lookup, union_by_name
from rollcall.operators.ordering import add_row_number_per_key
from rollcall.operators.screens import BloomFilterTable
from rollcall.plans.matching.candidates import key_by_household
from rollcall.plans.states import has_status, is_open


def _coverage_key(claim_col: str, start_col: str, with_birth_date: bool) -> Column:
    key_parts = [
        normalize_text("mbr_ssn_num"),
        normalize_text(claim_col),
        normalize_text("plan_cd"),
        col(start_col),
        coalesce_end_date("cov_end_dt"),
    ]
    if with_birth_date:
        key_parts.append(col("birth_dt"))
    return struct(
        *(part.alias(f"value{index}") for index, part in enumerate(key_parts))
    ).alias("coverage")


def find_retry_pairs(
    feed: DataFrame, snapshot: DataFrame, with_birth_date: bool = False
) -> DataFrame:
    """Pair open snapshot rows one-to-one with reported records for the same household and coverage.

    Pairs must match on member SSN, claim number, plan, start and end dates, and optionally birth date. When several
    rows share a key, the oldest snapshot row is paired with the newest record, and so on. Pairing the two sides by
    row number avoids a many-to-many join explosion on heavily duplicated keys.
    """
    seq_num = col("seq_num")
    join_keys = ["household", "coverage"]
    open_snapshot = key_by_household(
        snapshot.filter(is_open()),
        _coverage_key("claim_num", "cov_str_dt", with_birth_date),
        seq_num.alias("snap_seq_num"),
        col("recon_month").alias("snap_recon_month"),
    )
    reported_feed = key_by_household(
        feed.filter(has_status(FeedStatus.REPORTED)),
        _coverage_key("annuitant_num", "cov_start_dt", with_birth_date),
        seq_num.alias("feed_seq_num"),
        col("recon_month").alias("feed_recon_month"),
        "subscr_id",
        "mbr_id",
    )
    _, reported_feed = BloomFilterTable.of(open_snapshot.select(*join_keys)).split(
        reported_feed
    )
    group_ids = open_snapshot.groupBy(*join_keys).agg(
        F.min("snap_seq_num").alias("set_id")
    )
    candidates = lookup(
        union_by_name([open_snapshot, reported_feed]), group_ids, join_keys, "inner"
    ).drop(*join_keys)
    output_cols = [name for name in candidates.columns if name != "set_id"]
    candidates = candidates.withColumn("is_record", col("feed_seq_num").isNotNull())
    return (
        add_row_number_per_key(
            candidates,
            ["set_id", "is_record"],
            ["snap_seq_num", desc("feed_seq_num")],
            "place",
        )
        .groupBy("set_id", "place")
        .agg(
            count("*").alias("sides"),
            *(F.max(name).alias(name) for name in output_cols),
        )
        .filter("sides = 2")
        .select(output_cols)
    )
