"""Second batch of the monthly cycle: validate the pending carrier records and match them to the snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from rollcall.functions.conditions import all_present
from rollcall.functions.stamps import update_audit_values
from rollcall.model import ENROLLMENTS, FEED, MEMBER_KEY, SNAPSHOT, SPANS, FeedStatus
from rollcall.operators.updates import UPDATED_FLAG
from rollcall.plans.matching.outcomes import (
    get_matched_members,
    apply_feed_outcomes,
    apply_snapshot_matches,
    with_carrier_ids,
    write_back_member_ids,
    write_back_subscriber_ids,
)
from rollcall.plans.matching.policies import LENIENT, MatchPolicy
from rollcall.plans.matching.records import get_pending_feed, validate
from rollcall.plans.matching.reservation import match_within_months
from rollcall.plans.states import has_status, in_month, is_open, is_set
from rollcall.run import MONTH_PATTERN, Month, Run
from rollcall.scratch import materialize, scratch_scope
from rollcall.sources.tables import Catalog, Table, columns_of_type
from rollcall.sources.warehouse import (
    Append,
    CommitMarkers,
    ReplacePartitions,
    Warehouse,
)

log = logging.getLogger(__name__)

JOB = "rollcall.inbound_match"

FEED_ERRORS = Table(
    "feed_error_log",
    {
        **columns_of_type("bigint", "batch_run_id seq_num"),
        **columns_of_type(
            "string",
            "recon_month carrier_name source_file_name processing_status comments missing_fields",
        ),
    },
)

MATCH_LOG = Table(
    "match_log",
    {
        **columns_of_type("bigint", "batch_run_id feed_seq_num snap_seq_num"),
        **columns_of_type("string", "policy tier subscr_id mbr_id"),
        **columns_of_type("boolean", "tied linked"),
    },
)

_BACKLOG = Table(
    "backlog",
    {
        "recon_month": "string",
        "is_latest": "boolean",
        **columns_of_type(
            "bigint",
            "waiting open_rows rejected matched multi_matched out_of_month unmatched",
        ),
    },
)

# The only feed and snapshot columns required by matching, the error and match logs, and the write-backs.
_RECORD_COLUMNS = """
    seq_num recon_month processing_status snap_rec_seq_num carrier_name first_na last_na birth_dt mbr_ssn_num
    subscr_ssn_num annuitant_num plan_cd cov_start_dt cov_end_dt subscr_id mbr_id source_file_name comments
""".split()
_POOL_COLUMNS = f"""
    seq_num recon_month processing_status matched_sw mul_match_sw carrier_name first_na last_na birth_dt mbr_ssn_num
    claim_num plan_cd cov_str_dt cov_end_dt {MEMBER_KEY}
""".split()


def log_rejections(catalog: Catalog, run: Run) -> Append:
    """Build the error log append for the month's pending records that are missing a required field."""
    return _build_rejection_append(get_pending_feed(catalog.read(FEED), run.month), run)


def _build_rejection_append(pending_df: DataFrame, run: Run) -> Append:
    rejected_df = validate(pending_df).filter(all_present("missing_fields"))
    return Append(
        FEED_ERRORS, rejected_df.withColumn("batch_run_id", lit(run.batch_id))
    )


def match_inbound(
    warehouse: Warehouse,
    run: Run,
    policy: MatchPolicy = LENIENT,
    write_back: bool = True,
    marks: CommitMarkers | None = None,
) -> dict[str, int]:
    """Match the month's pending records, and write the outcomes to the feed, snapshot, match log and error log.

    With ``write_back``, the carrier-assigned ids from this run's exact matches are also written to the system of record.
    """
    partitions = _pending_partitions([run.month])
    records_df = get_pending_feed(warehouse.read(FEED, partitions), run.month)
    pool_df = warehouse.read(SNAPSHOT, partitions)
    return _match_months(
        warehouse,
        run,
        [run.month],
        lit(True),
        records_df,
        pool_df,
        policy,
        write_back,
        marks,
    )


def get_backlog_months(feed_df: DataFrame) -> list[Month]:
    """Return the months with unlinked pending records, oldest first. Linked records only need to be reported."""
    backlog_df = feed_df.filter(
        _is_awaiting_match() & col("recon_month").rlike(rf"^{MONTH_PATTERN}\z")
    )
    return sorted(
        Month(key) for (key,) in backlog_df.select("recon_month").distinct().collect()
    )


@scratch_scope()
def match_backlog(
    warehouse: Warehouse,
    batch_id: int,
    latest_only: bool = False,
    policy: MatchPolicy = LENIENT,
    write_back: bool = True,
) -> DataFrame:
    """Match the backlog for all months from ``get_backlog_months``, or only the latest, and return counts per month.

    A record is matched only to snapshot rows of the same month. All months are matched and published together. The
    required columns of the backlog and the pending snapshot rows are materialized once to avoid repeated table scans.
    """
    backlog_df = materialize(
        warehouse.read(FEED).filter(_is_awaiting_match()).select(_RECORD_COLUMNS)
    )
    months = get_backlog_months(backlog_df)[-1 if latest_only else 0 :]
    if not months:
        log.warning("no record is waiting to be matched")
        return _BACKLOG.empty(warehouse.spark)
    month_keys = [month.key for month in months]
    backlog_df = backlog_df.filter(col("recon_month").isin(month_keys))
    pool_df, open_counts = _materialize_candidate_pool(warehouse, months)
    for key in month_keys:
        if not open_counts[key]:
            log.warning("%s has waiting records but no open snapshot row", key)
    _match_months(
        warehouse,
        Run.of(batch_id, month=months[-1]),
        months,
        _is_awaiting_match(),
        backlog_df,
        pool_df,
        policy,
        write_back,
    )

    is_matched = has_status(FeedStatus.MATCHED)
    is_multi_match = is_set("mul_match_sw")
    outcome_conditions = {
        "rejected": has_status(FeedStatus.REJECTED),
        "matched": is_matched & ~is_multi_match,
        "multi_matched": is_matched & is_multi_match,
        "out_of_month": has_status(FeedStatus.OUTSIDE_MONTH),
        "unmatched": has_status(FeedStatus.PENDING),
    }
    processed_by_month = (
        warehouse.read(FEED, month_keys)
        .join(backlog_df, "seq_num", "semi")
        .groupBy("recon_month")
    )
    monthly_counts = processed_by_month.agg(
        count("*"), *map(count_if, outcome_conditions.values())
    ).collect()
    rows = [
        (key, key == month_keys[-1], total, open_counts[key], *counts)
        for key, total, *counts in monthly_counts
    ]
    return _BACKLOG.literal(warehouse.spark, rows)


def _is_awaiting_match() -> Column:
    return has_status(FeedStatus.PENDING) & col("snap_rec_seq_num").isNull()


def _pending_partitions(months: Sequence[Month]) -> list[tuple[str, str]]:
    return [(month.key, FeedStatus.PENDING) for month in months]


def _materialize_candidate_pool(
    warehouse: Warehouse, months: Sequence[Month]
) -> tuple[DataFrame, dict[str, int]]:
    """Return a materialized projection of the months' pending snapshot rows, and the open row count per month."""
    pool_df = warehouse.read(SNAPSHOT, _pending_partitions(months)).select(
        _POOL_COLUMNS
    )
    observation = Observation()
    open_counts = (
        count_if(in_month(month) & is_open()).alias(month.key) for month in months
    )
    return materialize(pool_df.observe(observation, *open_counts)), observation.get


@scratch_scope()
def _match_months(
    warehouse: Warehouse,
    run: Run,
    months: Sequence[Month],
    is_eligible: Column,
    records_df: DataFrame,
    pool_df: DataFrame,
    policy: MatchPolicy,
    write_back: bool,
    marks: CommitMarkers | None = None,
) -> dict[str, int]:
    """Match the months' eligible pending feed rows (``records_df``) to their pending snapshot rows (``pool_df``)."""
    partitions = _pending_partitions(months)
    audit_values = update_audit_values(JOB, run.started_at)
    feed_df = warehouse.read(FEED, partitions)
    snapshot_df = warehouse.read(SNAPSHOT, partitions)
    log_df = with_carrier_ids(
        match_within_months(records_df, pool_df, months, policy), records_df
    )
    log_df = log_df.withColumns(
        {"batch_run_id": lit(run.batch_id), "policy": lit(policy.name)}
    )
    (staged_log,) = warehouse.stage(Append(MATCH_LOG, log_df))
    matches_df = staged_log.read()

    outcomes = {
        "rejected": FeedStatus.REJECTED,
        "matched": FeedStatus.MATCHED,
        "outside": FeedStatus.OUTSIDE_MONTH,
    }
    metrics = {
        name: col(UPDATED_FLAG) & has_status(status)
        for name, status in outcomes.items()
    }
    writes = [
        ReplacePartitions(
            FEED,
            apply_feed_outcomes(feed_df, matches_df, months, is_eligible, audit_values),
            partitions,
            metrics,
        ),
        ReplacePartitions(
            SNAPSHOT,
            apply_snapshot_matches(snapshot_df, matches_df, policy, audit_values),
            partitions,
        ),
        _build_rejection_append(records_df, run),
    ]
    if write_back:
        members_df = materialize(
            get_matched_members(matches_df.filter(~col("tied")), pool_df)
        )
        writes.append(
            ReplacePartitions(
                ENROLLMENTS, write_back_subscriber_ids(warehouse, members_df)
            )
        )
        writes.append(
            ReplacePartitions(SPANS, write_back_member_ids(warehouse, members_df))
        )
    staged = warehouse.stage(*writes)
    warehouse.publish([staged_log, *staged], marks)
    log.info("%s matching of %s: %s", policy.name, run.month.key, staged[0].counts)
    return dict(staged[0].counts)
