"""Build the discrepancy report and plan counts, and mark the source rows as reported."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    max_by,
    struct,
    trim,
    upper,
    when,
)

from rollcall.functions.conditions import all_of, all_present
from rollcall.functions.dates import coalesce_end_date
from rollcall.functions.numbers import percent
from rollcall.functions.stamps import insert_audit_values
from rollcall.functions.text import first_matching_label, null_if_blank
from rollcall.model import (
    AUDIT_COLUMNS,
    MEMBER_KEY,
    FeedStatus,
    ReportStatus,
    SnapshotStatus,
)
from rollcall.operators.joins import union_by_name
from rollcall.operators.ranking import SelectionRule, null_greatest, select_per_key
from rollcall.operators.screens import BloomFilterTable, sparse_lookup
from rollcall.operators.updates import update_where
from rollcall.plans.comparison import (
    COMPARED_FIELDS,
    ComparedField,
    join_feed_to_snapshot,
)
from rollcall.plans.states import (
    awaits_report,
    has_status,
    in_month,
    is_open,
    lacks_status,
)
from rollcall.run import Month, Run
from rollcall.sources.tables import Table, columns_of_type

# Match flag values. A record-level flag is MATCH, MISMATCH (for a carrier-only row) or SNAPSHOT_ONLY.
MATCH = "M"
MISMATCH = "N"
NOT_COMPARED = "I"
SNAPSHOT_ONLY = "F"

REPORT_FIELDS = (
    ComparedField("subscr_id", "subscr_id", "subscr_id"),
    ComparedField("mbr_id", "mbr_id", "mbr_id"),
    *COMPARED_FIELDS,
)
RECORD_FLAGS = ("subscr_id_match_flag", "mbr_id_match_flag")
FLAG_COLUMNS = {f"{field.name}_match_flag": "string" for field in REPORT_FIELDS}
VALUE_COLUMNS = {
    f"{side}_{field.name}": field.kind
    for field in REPORT_FIELDS
    for side in ("snap", "feed")
}
HEADER_COLUMNS = {
    **columns_of_type("bigint", "feed_seq_num snap_rec_seq_num"),
    **columns_of_type("string", "recon_month original_feed_month carrier_name"),
    "appln_id": "bigint",
    "logical_id": "string",
    MEMBER_KEY: "bigint",
    "processing_status": "string",
}

REPORT = Table(
    "recon_report",
    {
        "report_id": "string",
        **columns_of_type("bigint", "seq_num batch_run_id"),
        **HEADER_COLUMNS,
        **FLAG_COLUMNS,
        **VALUE_COLUMNS,
        **AUDIT_COLUMNS,
    },
    partition_by=["recon_month"],
    sequence="seq_num",
)

PLAN_COUNTS = Table(
    "plan_enrollment_count",
    {
        **columns_of_type("string", "recon_month carrier_name plan_cd"),
        **columns_of_type("bigint", "snapshot_count feed_count"),
        "file_process_dt": "date",
        "processing_status": "string",
    },
    partition_by=["recon_month"],
)


def get_links_awaiting_report(feed: DataFrame) -> DataFrame:
    """Return the distinct snapshot seq_num values referenced by feed rows awaiting a report."""
    linked_feed = feed.filter(awaits_report() & all_present("snap_rec_seq_num"))
    return linked_feed.select(col("snap_rec_seq_num").alias("seq_num")).distinct()


def report_rows(feed: DataFrame, snapshot: DataFrame, run: Run, job: str) -> DataFrame:
    """Build a report row per feed row awaiting a report (any month) and per unlinked open snapshot row (run month).

    Each row has the values from both sides and a match flag per field. Its key combines the month, batch and both
    seq_num values, so it requires no sort and is deterministic across task retries.
    """
    has_feed = all_present("feed.seq_num")
    has_snapshot = all_present("snap.seq_num")
    snapshot_cols = {
        "snap_rec_seq_num": col("snap.seq_num"),
        **{
            name: col(f"snap.{name}") for name in ("appln_id", "logical_id", MEMBER_KEY)
        },
        **{f"snap_{field.name}": field.in_snapshot for field in REPORT_FIELDS},
        "snap_cov_end_dt": when(has_snapshot, coalesce_end_date("snap.cov_end_dt")),
    }
    match_conditions = {
        **dict.fromkeys(RECORD_FLAGS, has_feed),
        **{f"{field.name}_match_flag": field.agrees() for field in COMPARED_FIELDS},
    }
    joined_cols = {
        **snapshot_cols,
        "carrier_name": upper("feed.carrier_name"),
        "feed_seq_num": col("feed.seq_num"),
        "original_feed_month": col("feed.recon_month"),
        **{f"feed_{field.name}": field.in_feed for field in REPORT_FIELDS},
        **{
            flag: when(has_snapshot & is_match, MATCH).otherwise(MISMATCH)
            for flag, is_match in match_conditions.items()
        },
    }
    snapshot_only_cols = {
        **snapshot_cols,
        "carrier_name": upper("snap.carrier_name"),
        **dict.fromkeys(FLAG_COLUMNS, lit(NOT_COMPARED)),
        **dict.fromkeys(RECORD_FLAGS, lit(SNAPSHOT_ONLY)),
    }
    links = get_links_awaiting_report(feed)
    is_reportable = in_month(run.month) & is_open()
    unlinked, maybe_linked = BloomFilterTable.of(links).split(snapshot)
    snapshot_only = union_by_name(
        [
            unlinked.filter(is_reportable),
            maybe_linked.filter(is_reportable).join(links, "seq_num", "anti"),
        ]
    )
    joined = join_feed_to_snapshot(feed.filter(awaits_report()), maybe_linked, "left")
    projections = [
        (joined, joined_cols),
        (snapshot_only.alias("snap"), snapshot_only_cols),
    ]
    combined = union_by_name(
        df.select(*(expr.alias(name) for name, expr in cols.items()))
        for df, cols in projections
    )

    seq_nums = [
        coalesce(col(name).cast("string"), lit(""))
        for name in ("feed_seq_num", "snap_rec_seq_num")
    ]
    return REPORT.shape(
        combined,
        {
            "report_id": concat_ws(
                "/", lit(f"{run.month.key}/{run.batch_id}"), *seq_nums
            ),
            "batch_run_id": lit(run.batch_id),
            "recon_month": lit(run.month.key),
            "processing_status": lit(ReportStatus.PENDING),
            **insert_audit_values(job, run.started_at),
        },
    )


def close_feed(feed: DataFrame, audit_values: Mapping[str, Column]) -> DataFrame:
    """Mark feed rows awaiting a report as reported."""
    return update_where(
        feed,
        awaits_report(),
        {"processing_status": lit(FeedStatus.REPORTED), **audit_values},
    )


def close_snapshot(
    snapshot: DataFrame,
    feed: DataFrame,
    month: Month,
    audit_values: Mapping[str, Column],
    close_linked: bool = True,
) -> DataFrame:
    """Mark the snapshot rows included in ``report_rows`` as reported. Unlinked tied rows stay pending.

    If ``close_linked`` is False, only snapshot-only rows are updated, and rows linked to a feed record are unchanged.
    """
    flagged = sparse_lookup(
        snapshot,
        get_links_awaiting_report(feed).withColumn("is_linked", lit(True)),
        ["seq_num"],
    )
    is_reported = when(col("is_linked"), close_linked).otherwise(
        in_month(month) & is_open()
    )
    should_close = is_reported & lacks_status(SnapshotStatus.REPORTED)
    return update_where(
        flagged,
        should_close,
        {"processing_status": lit(SnapshotStatus.REPORTED), **audit_values},
    )


def mended_discrepancies(report: DataFrame, month: Month) -> DataFrame:
    """Count the discrepancies sent in the previous month by carrier, field and outcome in ``month``.

    Uses the stored flags on each coverage's latest row in each month; a null seq_num sorts as latest. Each ``notified``
    discrepancy is classified as ``gone`` (absent), ``one_sided`` (unmatched), ``mended`` (resolved) or ``still_wrong``.
    """
    flags = [f"{field.name}_match_flag" for field in COMPARED_FIELDS]
    flag_struct = struct(col(RECORD_FLAGS[0]).alias("record"), *flags)
    recency_order = [*null_greatest("seq_num"), "report_id"]
    coverages = select_per_key(
        report.withColumn("carrier_name", upper(trim(null_if_blank("carrier_name")))),
        ["carrier_name", MEMBER_KEY, "snap_plan_cd", "snap_cov_start_dt"],
        SelectionRule(
            in_month(month.shift(-1)) & has_status(ReportStatus.SENT),
            recency_order,
            {"sent": flag_struct},
        ),
        SelectionRule(in_month(month), recency_order, {"now": flag_struct}),
    ).filter(all_present("carrier_name", MEMBER_KEY) & (col("sent.record") == MATCH))

    def build_outcome_conditions(flag: str) -> dict[str, Column]:
        return {
            "gone": col("now").isNull(),
            "one_sided": ~col("now.record").eqNullSafe(MATCH),
            "mended": col("now")[flag] == MATCH,
            "still_wrong": lit(True),
        }

    outcomes = array(
        *(
            when(
                col("sent")[flag] == MISMATCH,
                first_matching_label(build_outcome_conditions(flag)),
            )
            for flag in flags
        )
    )
    outcome_by_field = map_from_arrays(
        lit([field.name for field in COMPARED_FIELDS]), outcomes
    )
    counts = [
        count_if(col("fate") == outcome).alias(outcome)
        for outcome in build_outcome_conditions(flags[0])
    ]
    return (
        coverages.select(
            "carrier_name", explode(outcome_by_field).alias("field", "fate")
        )
        .filter(all_present("fate"))
        .groupBy("carrier_name", "field")
        .agg(count("*").alias("notified"), *counts)
    )


def report_summary(report: DataFrame) -> DataFrame:
    """Count fully matching, discrepant, carrier-only and snapshot-only report rows per month and carrier."""
    record_flag = col(RECORD_FLAGS[0])
    all_fields_match = all_of(col(flag) == MATCH for flag in FLAG_COLUMNS)
    categories = {
        "agreeing": col("agrees"),
        "discrepant": (record_flag == MATCH) & ~col("agrees"),
        "carrier_only": record_flag == MISMATCH,
        "snapshot_only": record_flag == SNAPSHOT_ONLY,
    }
    return (
        report.withColumn("agrees", all_fields_match)
        .groupBy("recon_month", "carrier_name")
        .agg(
            count("*").alias("report_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in categories.items()
            ),
        )
        .withColumn("agreeing_pct", percent("agreeing", "report_rows"))
    )


def plan_counts(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Count the month's snapshot and feed rows per carrier and plan, and add the date of the last reported file."""
    feed = feed.filter(in_month(month))
    file_date = feed.filter(has_status(FeedStatus.REPORTED)).agg(
        max_by("file_process_dt", "seq_num")
    )
    plan_keys = [
        upper("carrier_name").alias("carrier_name"),
        upper(trim(null_if_blank("plan_cd"))).alias("plan_cd"),
    ]
    active_snapshot = snapshot.filter(
        in_month(month) & lacks_status(SnapshotStatus.OBSOLETE)
    )
    counts = (
        union_by_name(
            [
                active_snapshot.select(*plan_keys, lit(1).alias("stored")),
                feed.select(*plan_keys, lit(1).alias("sent")),
            ]
        )
        .groupBy("carrier_name", "plan_cd")
        .agg(count("stored").alias("snapshot_count"), count("sent").alias("feed_count"))
    )
    constants = {
        "recon_month": lit(month.key),
        "file_process_dt": file_date.scalar(),
        "processing_status": lit(ReportStatus.PENDING),
    }
    return PLAN_COUNTS.shape(counts, constants)
