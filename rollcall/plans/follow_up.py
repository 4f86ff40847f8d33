"""Work lists for manual follow-up of issues that the monthly reconciliation leaves unresolved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import overlaps_month
from rollcall.functions.numbers import percent
from rollcall.functions.text import (
    composite_key,
    first_matching_label,
    normalize_text,
    folded_or_null,
    is_blank,
    concat_matching_names,
)
from rollcall.model import COVERAGE_KEY, MEMBER_KEY, FeedStatus, SnapshotStatus
from rollcall.operators.graphs import with_components
from rollcall.operators.joins import flag_existing, lookup, union_by_name
from rollcall.operators.ranking import SelectionRule, select_per_key
from rollcall.plans.month_snapshot import get_current_identities
from rollcall.plans.states import has_status, in_month, lacks_status
from rollcall.run import Month
from rollcall.scratch import materialize

TRACKED_COLUMNS = """
    carrier_name cov_end_dt first_na last_na birth_dt mbr_ssn_num claim_num adr_str_1 city_na zip_code
""".split()


def month_delta(snapshot: DataFrame, old_month: Month, new_month: Month) -> DataFrame:
    """Return coverages added, dropped or changed between two months, comparing their latest row in each month."""
    valid_rows = snapshot.filter(
        all_present(MEMBER_KEY) & lacks_status(SnapshotStatus.OBSOLETE)
    )
    row_struct = struct("seq_num", *TRACKED_COLUMNS)
    rules = [
        SelectionRule(in_month(month), ["seq_num"], {side: row_struct})
        for side, month in (("old", old_month), ("new", new_month))
    ]
    old, new = col("old"), col("new")
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKED_COLUMNS}
    )
    change_types = {
        "ADDED": old.isNull(),
        "DROPPED": new.isNull(),
        "CHANGED": all_present("changed_columns"),
    }
    return (
        select_per_key(valid_rows, COVERAGE_KEY, *rules)
        .withColumn("changed_columns", when(all_present("old", "new"), changed_columns))
        .select(
            *COVERAGE_KEY,
            first_matching_label(change_types).alias("change_type"),
            "changed_columns",
            old["seq_num"].alias("old_seq_num"),
            new["seq_num"].alias("new_seq_num"),
        )
        .filter(all_present("change_type"))
    )


def in_force(snapshot: DataFrame, month: Month) -> DataFrame:
    """Return the month's non-obsolete rows with the carrier name upper-cased."""
    month_rows = snapshot.filter(
        in_month(month) & lacks_status(SnapshotStatus.OBSOLETE)
    )
    return month_rows.withColumn("carrier_name", upper("carrier_name"))


def _load_key() -> Column:
    return struct("created_by", "batch_run_id", "created_dt")


def get_latest_loads(df: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Return each carrier's ``latest_load`` by any of ``jobs`` and its ``last_seq_num``, or nulls if there is none."""
    job_seq_num = when(col("created_by").isin(*jobs), col("seq_num"))
    aggregations = max_by(_load_key(), job_seq_num).alias("latest_load"), F.max(
        job_seq_num
    ).alias("last_seq_num")
    return df.groupBy("carrier_name").agg(*aggregations)


def is_before_latest_load() -> Column:
    """Check whether a row was stored before the latest load. Requires the columns from ``get_latest_loads``."""
    return (
        (col("seq_num") < col("last_seq_num"))
        & ~_load_key().eqNullSafe(col("latest_load"))
    ).eqNullSafe(True)


def source_drift(
    snapshot: DataFrame,
    source_rows: DataFrame,
    month: Month,
    predates_reload: Column | bool = False,
) -> DataFrame:
    """Measure drift per carrier between the month's stored snapshot and the current ``source_rows``.

    A coverage is unchanged if any of its stored rows matches any of its source rows on all tracked columns. The
    percentage of other coverages indicates whether the carrier's snapshot is worth rebuilding. ``predates_reload``
    flags stored rows that a later full load would have rewritten if they were still in the sources. Differences that a
    rerun cannot fix are excluded: dropped coverages with only such rows, and added ones stored under another carrier.
    """
    keys = ["carrier_name", *COVERAGE_KEY]
    value_columns = [name for name in TRACKED_COLUMNS if name not in keys]
    sides = [
        in_force(snapshot, month).select(
            *keys,
            *value_columns,
            lit(False).alias("new"),
            (~lit(predates_reload)).alias("recent"),
        ),
        source_rows.withColumn("carrier_name", upper("carrier_name")).selectExpr(
            *keys, *value_columns, "true AS new"
        ),
    ]
    old = col("old")
    new = col("new")
    same = col("same")
    any_recent = bool_or("recent").alias("recent")
    change_types = {
        "unchanged": same,
        "changed": old & new & ~same,
        "dropped": ~new,
        "added": ~old,
    }
    return (
        union_by_name(sides)
        .groupBy(*keys, *value_columns)
        .agg(bool_or(~new).alias("old"), bool_or(new).alias("new"), any_recent)
        .groupBy(*keys)
        .agg(
            bool_or(old & new).alias("same"),
            bool_or(old).alias("old"),
            bool_or(new).alias("new"),
            any_recent,
        )
        .withColumn(
            "stored_anywhere", bool_or(old).over(Window.partitionBy(*COVERAGE_KEY))
        )
        .filter(when(old, new | col("recent")).otherwise(~col("stored_anywhere")))
        .groupBy("carrier_name")
        .agg(
            count("*").alias("coverages"),
            *(
                count_if(condition).alias(name)
                for name, condition in change_types.items()
            ),
        )
        .withColumn(
            "drift_pct", percent(col("coverages") - col("unchanged"), "coverages")
        )
    )


def _get_covered_rows(
    feed: DataFrame, snapshot: DataFrame, month: Month
) -> tuple[DataFrame, DataFrame]:
    """Return the valid feed and snapshot rows with coverage in the month, with the carrier name upper-cased."""

    def filter_covered(
        df: DataFrame, start_column: str, excluded_status: str
    ) -> DataFrame:
        is_valid = (
            in_month(month)
            & lacks_status(excluded_status)
            & all_present("carrier_name", "birth_dt")
        )
        df = df.filter(is_valid & overlaps_month(start_column, "cov_end_dt", month))
        return df.withColumn("carrier_name", upper("carrier_name"))

    return (
        filter_covered(feed, "cov_start_dt", FeedStatus.REJECTED),
        filter_covered(snapshot, "cov_str_dt", SnapshotStatus.OBSOLETE),
    )


def roster_mismatches(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Return households whose members differ between feed and snapshot, matching on first name and birth date."""
    household_keys = ["logical_id", "carrier_name"]
    in_feed = col("sent")
    in_snapshot = col("stored")
    combined = union_by_name(
        df.filter(~is_blank("logical_id") & ~is_blank("first_na")).select(
            *household_keys,
            normalize_text("first_na").alias("name"),
            "birth_dt",
            lit(from_feed).alias("from_feed"),
        )
        for df, from_feed in zip(
            _get_covered_rows(feed, snapshot, month), (True, False), strict=True
        )
    )
    return (
        combined.groupBy(*household_keys, "name", "birth_dt")
        .agg(
            bool_or("from_feed").alias("sent"),
            bool_or(~col("from_feed")).alias("stored"),
        )
        .groupBy(*household_keys)
        .agg(
            count_if(in_feed & in_snapshot).alias("on_both"),
            count_if(~in_feed).alias("snapshot_only"),
            count_if(~in_snapshot).alias("feed_only"),
        )
        .filter("snapshot_only > 0 OR feed_only > 0")
    )


def unconfirmed_coverages(
    feed: DataFrame, snapshot: DataFrame, month: Month
) -> DataFrame:
    """Return coverages with no linked carrier record in the month, along with their confirmation history."""
    eligible_rows = snapshot.filter(
        has_status(SnapshotStatus.PENDING, SnapshotStatus.REPORTED)
        & all_present(MEMBER_KEY)
        & (col("recon_month") <= month.key)
    )
    links = feed.select(col("snap_rec_seq_num").alias("seq_num"))
    confirmed = col("confirmed")
    return (
        flag_existing(eligible_rows, links, ["seq_num"], "confirmed")
        .groupBy(*COVERAGE_KEY, "recon_month")
        .agg(bool_or(confirmed).alias("confirmed"))
        .groupBy(*COVERAGE_KEY)
        .agg(
            count_if(~confirmed).alias("unconfirmed_months"),
            F.max(when(confirmed, col("recon_month"))).alias("last_confirmed_month"),
            bool_or(in_month(month) & ~confirmed).alias("unconfirmed_now"),
        )
        .filter("unconfirmed_now")
        .drop("unconfirmed_now")
    )


def covered_elsewhere(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Return carrier records for people whose snapshot coverage in the month is only under other carriers."""
    person_keys = ["mbr_ssn_num", "birth_dt"]
    feed_rows, snapshot_rows = (
        df.filter(~is_blank("mbr_ssn_num"))
        for df in _get_covered_rows(feed, snapshot, month)
    )
    latest_per_carrier = snapshot_rows.groupBy(*person_keys, "carrier_name").agg(
        F.max("seq_num").alias("snap_seq_num")
    )
    latest_per_person = latest_per_carrier.groupBy(*person_keys).agg(
        F.max("snap_seq_num").alias("snap_seq_num"),
        max_by("carrier_name", "snap_seq_num").alias("snapshot_carrier"),
    )
    unmatched = lookup(
        feed_rows, latest_per_carrier, [*person_keys, "carrier_name"], "anti"
    )
    return lookup(unmatched, latest_per_person, person_keys, "inner").select(
        col("seq_num").alias("feed_seq_num"),
        col("carrier_name").alias("feed_carrier"),
        "snap_seq_num",
        "snapshot_carrier",
    )


def person_clusters(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cluster the memberships that belong to the same person using connected components.

    Two memberships are linked if they share a person_id, or a birth date and first name plus either SSN or last name.
    """
    first_name, last_name, ssn = map(
        folded_or_null, ("first_na", "last_na", "mbr_ssn_num")
    )
    match_keys = array(
        composite_key(lit("id"), "person_id"),
        composite_key(lit("ssn"), "birth_dt", first_name, ssn),
        composite_key(lit("name"), "birth_dt", first_name, last_name),
    )
    nodes = members.select(MEMBER_KEY, "person_id", col(MEMBER_KEY).alias("node"))
    edges = nodes.join(get_current_identities(profiles), MEMBER_KEY, "left").select(
        "node", explode(match_keys).alias("tie")
    )
    labelled_nodes = materialize(
        with_components(nodes, materialize(edges.filter(all_present("tie"))))
    )
    clusters = labelled_nodes.groupBy("component").agg(
        F.min(MEMBER_KEY).alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("person_id").alias("person_ids"),
    )
    return lookup(labelled_nodes, clusters, ["component"]).select(
        MEMBER_KEY, "cluster_id", "cluster_size", "person_ids"
    )
