"""Integrity checks on stored tables, since file storage enforces no key, foreign key or length constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.text import first_matching_label
from rollcall.model import (
    CODES,
    CONTACTS,
    COVERAGE_KEY,
    ENROLLMENTS,
    FEED,
    FILE_LINES,
    LEGACY_MEMBERS,
    MEMBER_KEY,
    MEMBERS,
    PLAN_CATALOG,
    PROFILES,
    SNAPSHOT,
    SPANS,
)
from rollcall.operators.joins import union_by_name
from rollcall.operators.profiling import (
    profile_foreign_key,
    profile_primary_key,
    union_with_labels,
)
from rollcall.plans.codes import CodeLookup
from rollcall.plans.comparison import join_feed_to_snapshot
from rollcall.plans.states import is_set
from rollcall.plans.versions import is_version_kind, current
from rollcall.sources.tables import Catalog

AUDITED_KEYS = {
    "snapshot_pk": (SNAPSHOT, ["seq_num"]),
    "snapshot_coverage": (SNAPSHOT, ["recon_month", *COVERAGE_KEY]),
    "feed_pk": (FEED, ["seq_num"]),
    "feed_record": (
        FEED,
        ["recon_month", "carrier_name", "mbr_id", "plan_cd", "cov_start_dt"],
    ),
    "file_line": (FILE_LINES, ["source_file_name", "line_no"]),
}

PREVIEW_COLUMNS = """
    seq_num recon_month carrier_name logical_id first_na last_na birth_dt plan_cd cov_start_dt cov_end_dt
    processing_status
""".split()


def audit_keys(tables: Catalog) -> DataFrame:
    """Count nulls and duplicates in each declared or natural key."""
    profiles = {
        name: profile_primary_key(tables.read(table), keys)
        for name, (table, keys) in AUDITED_KEYS.items()
    }
    return union_with_labels(profiles, "key_name")


def audit_orphans(tables: Catalog) -> DataFrame:
    """Count, per relation, the source rows that the snapshot joins drop due to a null or orphaned foreign key."""
    members = union_by_name(
        tables.read(table).select(MEMBER_KEY) for table in (MEMBERS, LEGACY_MEMBERS)
    )
    spans = tables.read(SPANS)
    enrollments = tables.read(ENROLLMENTS)
    status_col = "member_enrt_status_cd"
    statuses = (
        CodeLookup(tables.read(CODES))
        .live("EnrollmentStatus")
        .select(col("reference_data_id").alias(status_col))
    )
    profiles = {
        "span_member": profile_foreign_key(spans, members, [MEMBER_KEY]),
        "profile_member": profile_foreign_key(
            tables.read(PROFILES), members, [MEMBER_KEY]
        ),
        "contact_member": profile_foreign_key(
            tables.read(CONTACTS), members, [MEMBER_KEY]
        ),
        "span_enrollment": profile_foreign_key(spans, enrollments, ["plan_enrt_id"]),
        "span_status": profile_foreign_key(spans, statuses, [status_col]),
        "enrollment_plan": profile_foreign_key(
            enrollments, tables.read(PLAN_CATALOG), ["plan_id", "enrt_cd"]
        ),
    }
    return union_with_labels(profiles, "relation")


def audit_links(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the rows where the feed's links are inconsistent with the snapshot's match flags."""
    linked_feed = feed.filter(all_present("snap_rec_seq_num"))
    feed_checks = {
        "DANGLING": col("snap.seq_num").isNull(),
        "NOT_FLAGGED": ~is_set("snap.matched_sw") & ~is_set("snap.mul_match_sw"),
    }
    link_counts = linked_feed.groupBy(col("snap_rec_seq_num").alias("seq_num")).agg(
        count("*").alias("links")
    )
    snapshot_checks = {
        "SHARED": col("links") > 1,
        "UNLINKED": col("links").isNull() & is_set("matched_sw"),
    }
    findings = {
        FEED.name: join_feed_to_snapshot(linked_feed, snapshot, "left").select(
            "feed.seq_num", first_matching_label(feed_checks)
        ),
        SNAPSHOT.name: snapshot.join(link_counts, "seq_num", "left").select(
            "seq_num", first_matching_label(snapshot_checks)
        ),
    }
    findings = {name: df.toDF("seq_num", "problem") for name, df in findings.items()}
    return union_with_labels(findings, "table_name").filter(all_present("problem"))


def get_latest_rows(feed: DataFrame, snapshot: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` rows with the highest ``seq_num`` from each of the two tables."""
    dfs_by_table = {
        SNAPSHOT.name: snapshot.withColumnRenamed("cov_str_dt", "cov_start_dt"),
        FEED.name: feed,
    }
    sorted_dfs = {
        name: df.select(PREVIEW_COLUMNS).orderBy(desc("seq_num"))
        for name, df in dfs_by_table.items()
    }
    return union_with_labels(
        {name: df.limit(limit) for name, df in sorted_dfs.items()}, "table_name"
    )


def audit_versions(tables: Catalog) -> DataFrame:
    """Count current members with no version, or zero, one or multiple current versions, per profile or contact kind.

    A member without a current version has nulls in the snapshot. With multiple, the snapshot has to select one.
    """
    kinds_by_table = {
        PROFILES: ("NAME", "ATTR", "EMPLOYMENT", "ORG", "RELATION"),
        CONTACTS: ("PHONE", "EMAIL", "ADDRESS"),
    }
    kinds = [kind for table_kinds in kinds_by_table.values() for kind in table_kinds]
    versions = union_by_name(
        tables.read(table).filter(col("kind").isin(*table_kinds))
        for table, table_kinds in kinds_by_table.items()
    )
    version_counts = versions.groupBy(MEMBER_KEY).agg(
        *(
            F.sum(when(is_version_kind(kind), current(kind).cast("int"))).alias(kind)
            for kind in kinds
        )
    )
    count_exprs = [
        struct(
            lit(kind).alias("kind"),
            count("*").alias("members"),
            count_if(col(kind).isNull()).alias("without_version"),
            count_if(col(kind) == 0).alias("none_current"),
            count_if(col(kind) == 1).alias("one_current"),
            count_if(col(kind) > 1).alias("several_current"),
        )
        for kind in kinds
    ]
    members = tables.read(MEMBERS).filter(col("effective_end_date").isNull())
    return (
        members.join(version_counts, MEMBER_KEY, "left")
        .agg(array(*count_exprs).alias("tallies"))
        .select(inline("tallies"))
    )
