"""Field-level comparison of carrier records with their snapshot rows, and the resulting discrepancy reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    levenshtein,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from rollcall.functions.conditions import all_of, all_present
from rollcall.functions.dates import coalesce_end_date
from rollcall.functions.numbers import percent
from rollcall.functions.text import (
    first_matching_label,
    normalize_text,
    normalized_equals,
)
from rollcall.model import MEMBER_KEY, CARRIER_FIELDS, FeedStatus
from rollcall.plans.states import has_status, in_month, is_set
from rollcall.run import Month


@dataclass(frozen=True)
class ComparedField:
    """A field's report name and its column on each side, for use on the result of ``join_feed_to_snapshot``."""

    name: str
    snapshot_column: str
    feed_column: str

    @property
    def kind(self) -> str:
        """The data type used for comparison and reporting, taken from the carrier schema."""
        return CARRIER_FIELDS[self.feed_column]

    @property
    def in_snapshot(self) -> Column:
        return col(f"snap.{self.snapshot_column}").cast(self.kind)

    @property
    def in_feed(self) -> Column:
        return col(f"feed.{self.feed_column}")

    def agrees(self) -> Column:
        """Return whether the snapshot and feed values match.

        Text is normalized first and dates use null-safe equality. A null coverage end date is treated as 9999-12-31.
        """
        if self.name == "cov_end_dt":
            return coalesce_end_date(self.in_snapshot) == coalesce_end_date(
                self.in_feed
            )
        if self.kind == "date":
            return self.in_snapshot.eqNullSafe(self.in_feed)
        return normalized_equals(self.in_snapshot, self.in_feed)


# The compared fields in report order.
COMPARED_FIELDS = (
    ComparedField("annuitant", "claim_num", "annuitant_num"),
    ComparedField("mem_ssn", "mbr_ssn_num", "mbr_ssn_num"),
    ComparedField("subscr_ssn", "subscr_ssn_num", "subscr_ssn_num"),
    ComparedField("plan_cd", "plan_cd", "plan_cd"),
    ComparedField("cov_start_dt", "cov_str_dt", "cov_start_dt"),
    ComparedField("cov_end_dt", "cov_end_dt", "cov_end_dt"),
    ComparedField("first_na", "first_na", "first_na"),
    ComparedField("last_na", "last_na", "last_na"),
    ComparedField("dob", "birth_dt", "birth_dt"),
    ComparedField("addr_ln1", "adr_str_1", "adr_str_1"),
    ComparedField("addr_ln2", "adr_str_2", "adr_str_2"),
    ComparedField("addr_ln3", "adr_str_3", "adr_str_3"),
    ComparedField("city", "city_na", "city_na"),
    ComparedField("state", "state_cd", "state_cd"),
    ComparedField("zip", "zip_code", "zip_code"),
    ComparedField("cntry", "ctry_cd", "ctry_cd"),
    ComparedField("phone", "phone_num", "phone_num"),
    ComparedField("email", "email", "email"),
    ComparedField("pyrl_off_num", "payroll_office_number", "pyrl_ofc_num"),
    ComparedField("reln_cd", "relationship_cd", "mbr_rlshp_cd"),
    ComparedField("extnd_cov_end_dt", "extnd_cov_end_dt", "extnd_cov_end_dt"),
    ComparedField("sex_cd", "sex_cd", "sex_cd"),
)
FIELDS_BY_NAME = {field.name: field for field in COMPARED_FIELDS}

# Fields where values within a small edit distance are treated as spelling variants.
FREE_TEXT_FIELDS = (
    "first_na",
    "last_na",
    "addr_ln1",
    "addr_ln2",
    "addr_ln3",
    "city",
    "email",
)
MAX_SPELLING_EDITS = 2


def join_feed_to_snapshot(
    feed: DataFrame, snapshot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join feed rows (aliased ``feed``) to their linked snapshot rows (aliased ``snap``).

    Many feed rows have a null link, so those are shuffled by their own ``seq_num`` to avoid null-key skew.
    Neither side is ever broadcast: Spark greatly underestimates the size of a few columns selected from a wide,
    compressed table, and would collect millions of rows on the driver.
    """
    snapshot_ref = col("feed.snap_rec_seq_num")
    join_condition = snapshot_ref.isNotNull() & (
        coalesce(snapshot_ref, "feed.seq_num") == col("snap.seq_num")
    )
    return feed.alias("feed").join(
        snapshot.hint("merge").alias("snap"), join_condition, how
    )


def get_linked_pairs(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return matched or reported feed rows joined to their snapshot rows."""
    return join_feed_to_snapshot(
        feed.filter(has_status(FeedStatus.MATCHED, FeedStatus.REPORTED)), snapshot
    )


def is_discrepant() -> Column:
    """Return whether a pair has a mismatch in any compared field."""
    return ~all_of(field.agrees() for field in COMPARED_FIELDS)


def _explode_mismatched_fields(pairs: DataFrame, *id_cols: Column) -> DataFrame:
    mismatch_exprs = [
        when(
            ~field.agrees(),
            struct(
                lit(field.name).alias("field"),
                field.in_snapshot.cast("string").alias("snap_value"),
                field.in_feed.cast("string").alias("feed_value"),
            ),
        )
        for field in COMPARED_FIELDS
    ]
    return pairs.select(*id_cols, inline(array_compact(array(*mismatch_exprs))))


def discrepancies(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one row per linked pair and mismatched field, with both values as strings."""
    id_cols = [
        col("feed.seq_num").alias("feed_seq_num"),
        col("snap.seq_num").alias("snap_seq_num"),
    ]
    return _explode_mismatched_fields(
        get_linked_pairs(feed, snapshot), *id_cols
    ).select("feed_seq_num", "field", "snap_seq_num", "snap_value", "feed_value")


def _month_and_carrier_columns() -> list[Column]:
    return [col("feed.recon_month"), upper("feed.carrier_name").alias("carrier_name")]


def discrepancy_rates(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute mismatch counts and rates per month, carrier and field. Fields are unpivoted only after aggregation."""
    count_exprs = [
        struct(
            lit(field.name).alias("field"),
            count_if(~field.agrees()).alias("mismatches"),
        )
        for field in COMPARED_FIELDS
    ]
    return (
        get_linked_pairs(feed, snapshot)
        .groupBy(*_month_and_carrier_columns())
        .agg(count("*").alias("pairs"), array(*count_exprs).alias("tallies"))
        .select("recon_month", "carrier_name", "pairs", inline("tallies"))
        .select("recon_month", "carrier_name", "field", "pairs", "mismatches")
        .withColumn("mismatch_pct", percent("mismatches", "pairs"))
    )


def _classify_discrepancy_cause() -> Column:
    snap_value = normalize_text("snap_value")
    feed_value = normalize_text("feed_value")
    snap_stripped, feed_stripped = (
        regexp_replace(text, r"[ \p{Punct}]", "") for text in (snap_value, feed_value)
    )
    is_free_text = col("field").isin(*FREE_TEXT_FIELDS)
    return first_matching_label(
        {
            "MISSING_AT_CARRIER": feed_value == "",
            "MISSING_IN_SNAPSHOT": snap_value == "",
            "PUNCTUATION": snap_stripped == feed_stripped,
            "CUT_OFF": snap_value.startswith(feed_value)
            | feed_value.startswith(snap_value),
            "SPELLING": is_free_text
            & (levenshtein(snap_value, feed_value, MAX_SPELLING_EDITS) >= 0),
            "OTHER_VALUE": lit(True),
        }
    )


def discrepancy_causes(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Count the month's discrepancies per carrier, field and likely cause, inferred from the two values.

    This separates issues that a carrier can fix with one change to its export, such as an omitted, reformatted or
    truncated field, from those that must be resolved for each member.
    """
    carrier = upper("feed.carrier_name").alias("carrier_name")
    mismatches = _explode_mismatched_fields(
        get_linked_pairs(feed.filter(in_month(month)), snapshot), carrier
    )
    grouped_by_cause = mismatches.groupBy(
        "carrier_name", "field", _classify_discrepancy_cause().alias("cause")
    )
    return grouped_by_cause.agg(count("*").alias("discrepancies"))


def recurring_discrepancies(
    feed: DataFrame, snapshot: DataFrame, month: Month
) -> DataFrame:
    """Return the member, carrier and field combinations with a mismatch in both ``month`` and an earlier month."""
    pairs = get_linked_pairs(
        feed.filter((col("recon_month") <= month.key) & all_present("carrier_name")),
        snapshot.filter(all_present(MEMBER_KEY)),
    )
    mismatched_fields = array_compact(
        array(*(when(~field.agrees(), field.name) for field in COMPARED_FIELDS))
    )
    return (
        pairs.select(
            f"snap.{MEMBER_KEY}",
            *_month_and_carrier_columns(),
            explode(mismatched_fields).alias("field"),
        )
        .groupBy(MEMBER_KEY, "carrier_name", "field")
        .agg(
            count_distinct("recon_month").alias("months"),
            F.min("recon_month").alias("first_month"),
            F.max("recon_month").alias("last_month"),
        )
        .filter((col("last_month") == month.key) & (col("months") > 1))
        .drop("last_month")
    )


def scorecard(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count feed records by outcome per month and carrier. Each record is assigned the first matching outcome."""
    status = col("feed.processing_status")
    outcome_conditions = {
        "rejected": status == FeedStatus.REJECTED,
        "failed": status == FeedStatus.FAILED,
        "out_of_month": status == FeedStatus.OUTSIDE_MONTH,
        "matched": col("snap.seq_num").isNotNull(),
        "pending": status == FeedStatus.PENDING,
        "carrier_only": lit(True),
    }
    outcome = col("fate")
    return (
        join_feed_to_snapshot(feed, snapshot, "left")
        .withColumn("fate", first_matching_label(outcome_conditions))
        .groupBy(*_month_and_carrier_columns())
        .agg(
            count("*").alias("feed_rows"),
            *(count_if(outcome == name).alias(name) for name in outcome_conditions),
            count_if((outcome == "matched") & is_set("feed.mul_match_sw")).alias(
                "multi_matched"
            ),
        )
        .withColumn("matched_pct", percent("matched", "feed_rows"))
    )
