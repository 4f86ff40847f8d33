"""Prepare the two inputs to matching: a month's valid pending carrier records and its pool of open snapshot rows.

Both are projected to a common schema. ``keys`` holds a row's lookup key for each tier (null if missing), and ``facts``
holds its comparison value for each narrowing stage. Two rows agree at a stage when those values are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    trim,
    unix_date,
    when,
)

from rollcall.functions.conditions import all_present, any_of
from rollcall.functions.text import (
    composite_key,
    normalize_text,
    is_blank,
    concat_matching_names,
    null_if_blank,
)
from rollcall.model import FeedStatus
from rollcall.operators.joins import lookup
from rollcall.operators.ordering import add_global_row_number
from rollcall.plans.states import has_status, in_month, is_open
from rollcall.run import Month

TIERS = ("SSN", "CLAIM", "NAME_DOB")
STAGES = ("SSN", "CLAIM", "DOB", "PLAN", "START", "END")

REJECTION_COMMENT = "Missing mandatory fields"


def get_pending_feed(feed: DataFrame, month: Month) -> DataFrame:
    """Return the month's pending carrier records, including invalid ones."""
    return feed.filter(in_month(month) & has_status(FeedStatus.PENDING))


def _missing_field_conditions() -> dict[str, Column]:
    return {
        "first_na": is_blank("first_na"),
        "subscr_ssn_num": is_blank("subscr_ssn_num"),
        "birth_dt": col("birth_dt").isNull(),
        "cov_start_dt": col("cov_start_dt").isNull(),
    }


def lacks_mandatory_field() -> Column:
    """Check whether a record is missing its first name, subscriber SSN, birth date or coverage start date."""
    return any_of(_missing_field_conditions().values())


def validate(pending: DataFrame) -> DataFrame:
    """Mark feed rows that lack a mandatory field as rejected, and list those fields in ``missing_fields``."""
    is_rejected = col("missing_fields").isNotNull()
    return pending.withColumn(
        "missing_fields", concat_matching_names(_missing_field_conditions())
    ).withColumns(
        {
            "processing_status": when(is_rejected, FeedStatus.REJECTED).otherwise(
                col("processing_status")
            ),
            "comments": when(is_rejected, REJECTION_COMMENT).otherwise(col("comments")),
        }
    )


def get_valid_feed(feed: DataFrame, month: Month) -> DataFrame:
    """Return the month's pending records that have all mandatory fields."""
    return get_pending_feed(feed, month).filter(~lacks_mandatory_field())


def get_open_snapshot_rows(snapshot: DataFrame, month: Month) -> DataFrame:
    """Return the month's snapshot rows that are still available for matching."""
    return snapshot.filter(in_month(month) & is_open())


def _build_match_columns(claim_col: str, start_col: str) -> list[Column]:
    carrier = lower("carrier_name")
    names = [lower(null_if_blank(name)) for name in ("first_na", "last_na")]
    tier_key_parts = [
        [null_if_blank("mbr_ssn_num")],
        [null_if_blank(claim_col)],
        [*names, unix_date("birth_dt")],
    ]

    def date_key(col_name: str) -> Column:
        return coalesce(unix_date(col_name).cast("string"), lit(""))

    person_key = composite_key(
        normalize_text("first_na"), normalize_text("last_na"), date_key("birth_dt")
    )
    stage_values = [
        normalize_text("mbr_ssn_num"),
        normalize_text(claim_col),
        person_key,
        normalize_text("plan_cd"),
        date_key(start_col),
        date_key("cov_end_dt"),
    ]
    keys = [
        composite_key(lit(tier), carrier, *parts)
        for tier, parts in enumerate(tier_key_parts)
    ]
    return [array(*keys).alias("keys"), array(*stage_values).alias("facts")]


def prepare_match_records(
    feed: DataFrame, month: Month, *extra_cols: Column
) -> DataFrame:
    """Select ``feed_seq_num``, ``keys``, ``facts`` and any extra columns for the month's valid pending records."""
    return get_valid_feed(feed, month).select(
        col("seq_num").alias("feed_seq_num"),
        *_build_match_columns("annuitant_num", "cov_start_dt"),
        *extra_cols,
    )


def prepare_match_pool(snapshot: DataFrame, month: Month) -> DataFrame:
    """Select ``snap_seq_num``, ``keys`` and ``facts`` for the month's open snapshot rows."""
    return get_open_snapshot_rows(snapshot, month).select(
        col("seq_num").alias("snap_seq_num"),
        *_build_match_columns("claim_num", "cov_str_dt"),
    )


def explode_tier_keys(df: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per non-null lookup ``key``, with its zero-based ``tier``.

    Spark estimates the result to be no larger than its compressed source columns, so joins on ``key`` use a hint
    to prevent it from being broadcast.
    """
    return (
        df.select("*", posexplode("keys").alias("tier", "key"))
        .drop("keys")
        .filter(all_present("key"))
    )


def tier_name(tier: Column) -> Column:
    """Return the tier name for a zero-based tier index."""
    return get(lit(list(TIERS)), tier)


def get_driving_keys(feed: DataFrame) -> DataFrame:
    """Key the latest month's pending rows by member SSN and birth date, adding group size and position in the group.

    All blank SSNs map to the sentinel key ``~``. Rows are numbered with a single range-partitioned sort, so a skewed
    key such as a shared placeholder SSN never has to fit in one task.
    """
    pending = feed.filter(has_status(FeedStatus.PENDING))
    latest_month = pending.agg(F.max("recon_month")).first()[0]
    key_cols = ["ssn_key", "birth_dt"]
    keyed = pending.filter(
        (col("recon_month") == latest_month) & all_present("birth_dt")
    ).select(
        "seq_num",
        coalesce(trim(null_if_blank("mbr_ssn_num")), lit("~")).alias("ssn_key"),
        "birth_dt",
    )
    keyed = add_global_row_number(keyed, [*key_cols, "seq_num"], "position")
    group_stats = keyed.groupBy(*key_cols).agg(
        count("*").alias("group_size"), F.min("position").alias("first")
    )
    return lookup(keyed, group_stats, key_cols).select(
        "seq_num",
        *key_cols,
        "group_size",
        (col("position") - col("first") + 1).alias("place_no"),
    )
