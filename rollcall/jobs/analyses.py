"""Registry of read-only analyses (quality checks, work lists and models) that run on any catalog and month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from rollcall.jobs import master_snapshot, month_load
from rollcall.model import (
    CHANGE_LOG,
    COVERAGE_KEY,
    FEED,
    MEMBERS,
    PROFILES,
    SNAPSHOT,
    SnapshotStatus,
)
from rollcall.operators.joins import lookup, union_by_name
from rollcall.operators.ranking import first_per_key
from rollcall.plans import audits, comparison, coverage, follow_up, quality, report
from rollcall.plans.history_snapshot import build_history_rows, history_dedup_order
from rollcall.plans.learning import ranker, risk, weights
from rollcall.plans.matching import (
    narrowing,
    near_names,
    outcomes,
    records,
    reservation,
)
from rollcall.plans.month_snapshot import build_month_snapshot, overlay_feed
from rollcall.plans.states import in_month, lacks_status
from rollcall.run import Month, Run
from rollcall.scratch import materialize_all, scratch_scope
from rollcall.sources.exports import export_rows
from rollcall.sources.tables import Catalog, Table
from rollcall.streaming import monitoring, readiness

Analysis = Callable[[Catalog, Month], DataFrame]


def _all_months_analysis(plan: Callable[..., DataFrame], *inputs: Table) -> Analysis:
    return lambda tables, month: plan(*map(tables.read, inputs))


def _monthly_analysis(plan: Callable[..., DataFrame], *inputs: Table) -> Analysis:
    return lambda tables, month: plan(*map(tables.read, inputs), month)


def _catalog_analysis(plan: Callable[[Catalog], DataFrame]) -> Analysis:
    return lambda tables, month: plan(tables)


def source_drift(tables: Catalog, month: Month) -> DataFrame:
    """Count, per carrier, the coverages that a new snapshot would add, drop or change in the stored month.

    The snapshot type follows the carrier's latest load: a month snapshot after a month load, else a history snapshot.
    Only those two jobs are known to fully load a carrier. Rows from other sources, such as incremental loads and manual
    fixes, neither determine the type nor indicate that an earlier coverage was already dropped.
    """
    dry_run = Run.of(0, month=month)
    stored_df = follow_up.in_force(tables.read(SNAPSHOT), month)
    carrier_key = ["carrier_name"]
    latest_loads_df = follow_up.get_latest_loads(
        stored_df, [month_load.JOB, master_snapshot.JOB]
    )
    latest_loads_df, plans_df = materialize_all(
        latest_loads_df, coverage.get_enrolled_plans(tables, dry_run.recon_date)
    )
    is_month_load = col("latest_load.created_by").eqNullSafe(month_load.JOB)
    rebuilt_dfs = []
    if not latest_loads_df.filter(is_month_load).isEmpty():
        # A month load covers all carriers, so it also applies to those that had no members at load time.
        history_loads_df = latest_loads_df.filter(~is_month_load)
        month_df = overlay_feed(
            build_month_snapshot(tables, dry_run, __name__),
            tables.read(FEED),
            dry_run,
            stamp={},
        )
        rebuilt_dfs.append(
            lookup(
                month_df.withColumn(*carrier_key, upper(*carrier_key)),
                history_loads_df,
                carrier_key,
                "anti",
            )
        )
        plans_df = lookup(
            plans_df.withColumn(*carrier_key, upper(*carrier_key)),
            history_loads_df,
            carrier_key,
            "semi",
        )
    history_df = build_history_rows(
        tables, plans_df, dry_run, __name__, every_combination=False
    )
    rebuilt_dfs.append(
        first_per_key(
            history_df, [*carrier_key, *COVERAGE_KEY], history_dedup_order(history_df)
        )
    )
    # A history snapshot skips coverages that are still pending, so their absence does not mean they were dropped.
    is_superseded = follow_up.is_before_latest_load() & (
        is_month_load | lacks_status(SnapshotStatus.PENDING)
    )
    return follow_up.source_drift(
        lookup(stored_df, latest_loads_df, carrier_key, nulls_equal=True),
        union_by_name(rebuilt_dfs),
        month,
        is_superseded,
    )


def contention_groups(tables: Catalog, month: Month) -> DataFrame:
    """Return the groups of the month's feed records that compete for the same snapshot rows."""
    pending_df = records.prepare_match_records(tables.read(FEED), month)
    candidates_df = records.prepare_match_pool(tables.read(SNAPSHOT), month)
    return reservation.find_contention_groups(pending_df, candidates_df)


def proposed_links(tables: Catalog, month: Month) -> DataFrame:
    """Fit the ranker on earlier months' links, and propose a link for each of the month's records."""
    feed_df = tables.read(FEED)
    snapshot_df = tables.read(SNAPSHOT)
    return ranker.propose_links(
        ranker.fit_ranker(feed_df, snapshot_df, month), feed_df, snapshot_df, month
    )


def discrepancy_risks(tables: Catalog, month: Month) -> DataFrame:
    """Fit the risk model on earlier months' pairs, and score each of the month's snapshot rows."""
    feed_df = tables.read(FEED)
    snapshot_df = tables.read(SNAPSHOT)
    return risk.discrepancy_risks(
        risk.fit_risk_model(feed_df, snapshot_df, month),
        snapshot_df.filter(in_month(month)),
    )


ANALYSES: dict[str, Analysis] = {
    "completeness": _all_months_analysis(quality.completeness_by_load, SNAPSHOT),
    "gates": lambda tables, month: quality.judge_gates(
        tables.read(SNAPSHOT), by=quality.LOAD_KEY
    ),
    "statuses": _monthly_analysis(quality.status_breakdown, SNAPSHOT),
    "duplicates": _monthly_analysis(quality.duplicates, SNAPSHOT),
    "distinct-members": _all_months_analysis(quality.distinct_estimates, SNAPSHOT),
    "keys": _catalog_analysis(audits.audit_keys),
    "orphans": _catalog_analysis(audits.audit_orphans),
    "versions": _catalog_analysis(audits.audit_versions),
    "links": _all_months_analysis(audits.audit_links, FEED, SNAPSHOT),
    "source-drift": source_drift,
    "mended": _monthly_analysis(report.mended_discrepancies, report.REPORT),
    "monthly-members": coverage.monthly_member_counts,
    "continuous-coverage": _catalog_analysis(coverage.continuous_starts),
    "double-coverage": _catalog_analysis(coverage.double_coverages),
    "person-clusters": _all_months_analysis(
        follow_up.person_clusters, MEMBERS, PROFILES
    ),
    "month-delta": lambda tables, month: follow_up.month_delta(
        tables.read(SNAPSHOT), month.shift(-1), month
    ),
    "lenient-preview": _monthly_analysis(narrowing.narrow_leniently, FEED, SNAPSHOT),
    "strict-preview": _monthly_analysis(narrowing.narrow_strictly, FEED, SNAPSHOT),
    "policy-differences": _monthly_analysis(
        outcomes.policy_differences, FEED, SNAPSHOT
    ),
    "contention": contention_groups,
    "near-matches": _monthly_analysis(near_names.near_matches, FEED, SNAPSHOT),
    "report-summary": _all_months_analysis(report.report_summary, report.REPORT),
    "scorecard": _all_months_analysis(comparison.scorecard, FEED, SNAPSHOT),
    "discrepancies": _all_months_analysis(comparison.discrepancies, FEED, SNAPSHOT),
    "discrepancy-rates": _all_months_analysis(
        comparison.discrepancy_rates, FEED, SNAPSHOT
    ),
    "discrepancy-causes": _monthly_analysis(
        comparison.discrepancy_causes, FEED, SNAPSHOT
    ),
    "recurring-discrepancies": _monthly_analysis(
        comparison.recurring_discrepancies, FEED, SNAPSHOT
    ),
    "rosters": _monthly_analysis(follow_up.roster_mismatches, FEED, SNAPSHOT),
    "unconfirmed": _monthly_analysis(follow_up.unconfirmed_coverages, FEED, SNAPSHOT),
    "covered-elsewhere": _monthly_analysis(follow_up.covered_elsewhere, FEED, SNAPSHOT),
    "match-weights": _monthly_analysis(weights.match_weights, FEED, SNAPSHOT),
    "proposed-links": proposed_links,
    "discrepancy-risks": discrepancy_risks,
    "changed-columns": _all_months_analysis(monitoring.column_changes, CHANGE_LOG),
    "change-delivery": _all_months_analysis(monitoring.delivery_audit, CHANGE_LOG),
    "change-lag": _all_months_analysis(monitoring.lag_quantiles, CHANGE_LOG),
    "hot-keys": _all_months_analysis(monitoring.hot_keys, CHANGE_LOG),
    "capture-inventory": _all_months_analysis(readiness.capture_inventory, CHANGE_LOG),
    "published-columns": _all_months_analysis(readiness.published_columns, CHANGE_LOG),
    "before-images": _all_months_analysis(readiness.before_images, CHANGE_LOG),
}


@scratch_scope()
def export_analysis(
    tables: Catalog,
    name: str,
    month: Month,
    output_dir: str,
    file_format: str = "parquet",
) -> int:
    """Export an analysis to a new directory and return its row count. Analyses that span all months ignore ``month``."""
    return export_rows(ANALYSES[name](tables, month), output_dir, file_format)
