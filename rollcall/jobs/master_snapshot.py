"""First batch of the monthly cycle: take the history snapshot for the carriers that need processing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, upper

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import date_literal
from rollcall.functions.stamps import insert_audit_values
from rollcall.jobs.maintenance import obsoleted
from rollcall.model import (
    AUDIT_COLUMNS,
    COVERAGE_KEY,
    FEED,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
    SnapshotStatus,
)
from rollcall.operators.joins import lookup, union_by_name
from rollcall.operators.ordering import add_global_row_number
from rollcall.operators.updates import UPDATED_FLAG, get_rows_to_insert
from rollcall.plans.coverage import ENROLLED_PLANS, get_enrolled_plans
from rollcall.plans.history_snapshot import (
    has_crowded_coverage,
    build_history_rows,
    history_dedup_order,
)
from rollcall.plans.matching.records import get_pending_feed
from rollcall.plans.month_snapshot import build_snapshot_defaults
from rollcall.plans.states import has_status
from rollcall.run import LOOKBACK_YEARS, Run
from rollcall.scratch import materialize, scratch_scope
from rollcall.session import run_concurrently
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import (
    Append,
    CommitMarkers,
    ReplacePartitions,
    StagedWrite,
    Warehouse,
)

log = logging.getLogger(__name__)

JOB = "rollcall.master_snapshot"

# Values of the audit table's source column, which records how a run's carriers were selected.
NAMED_BY_CALLER = "BATCH-PARAM"
FOUND_IN_FEED = "INBOUND-FILE"

SNAPSHOT_AUDIT = Table(
    "snapshot_run_audit",
    {
        "batch_run_id": "bigint",
        **columns_of_type("string", "recon_month carrier_name source"),
        **columns_of_type("bigint", "obsoleted_rows inserted_rows"),
        "snapshot_run_dt": "date",
        **AUDIT_COLUMNS,
    },
)


def preload_plans(
    warehouse: Warehouse, run: Run, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Overwrite the enrolled plans work table, and return its contents."""
    warehouse.commit(
        ReplacePartitions(
            ENROLLED_PLANS, get_enrolled_plans(warehouse, run.recon_date, years)
        )
    )
    return warehouse.read(ENROLLED_PLANS)


def build_history(
    warehouse: Warehouse,
    run: Run,
    years: int = LOOKBACK_YEARS,
    carriers: list[str] | None = None,
) -> DataFrame:
    """Preload the enrolled plans, and return the history snapshot for ``carriers`` (default: all) without writing it."""
    history_df = build_history_rows(
        warehouse, preload_plans(warehouse, run, years), run, JOB, carriers
    )
    return history_df.drop(*SNAPSHOT_ORIGINS.columns)


def get_carriers_to_process(
    warehouse: Warehouse, run: Run, carrier: str | None = None
) -> DataFrame:
    """Return ``carrier`` if given, otherwise the upper-cased names of carriers with pending records for the month."""
    if carrier is not None:
        return warehouse.spark.range(1, numPartitions=1).select(
            lit(carrier).alias("carrier_name")
        )
    pending_df = get_pending_feed(
        warehouse.read(FEED, [run.month.key]), run.month
    ).filter(all_present("carrier_name"))
    return materialize(
        pending_df.select(upper("carrier_name").alias("carrier_name")).distinct()
    )


@scratch_scope()
def take_snapshot(
    warehouse: Warehouse,
    run: Run,
    carrier: str | None = None,
    years: int = LOOKBACK_YEARS,
    marks: CommitMarkers | None = None,
) -> dict[str, int]:
    """Supersede the pending rows of ``carrier``, or of all carriers with pending records, with a new history snapshot.

    Rows are deduplicated by coverage, keeping the longest-lasting row. Coverages already pending for another carrier
    are skipped. Every carrier in the run gets an audit row, even if no rows were found for it.
    """
    partitions = [(run.month.key, SnapshotStatus.PENDING)]
    carriers_df, staged_plans, first_seq_num = run_concurrently(
        warehouse.spark,
        [
            lambda: get_carriers_to_process(warehouse, run, carrier),
            lambda: warehouse.stage(
                ReplacePartitions(
                    ENROLLED_PLANS, get_enrolled_plans(warehouse, run.recon_date, years)
                )
            )[0],
            lambda: warehouse.next_number(SNAPSHOT),
        ],
    )
    existing_df = lookup(
        warehouse.read(SNAPSHOT, partitions),
        carriers_df.withColumn("is_due", lit(True)),
        ["carrier_name"],
    )
    existing_df = obsoleted(
        existing_df, run.month, col("is_due"), SnapshotStatus.PENDING
    )

    def stage_existing_rows() -> list[StagedWrite]:
        return warehouse.stage(
            ReplacePartitions(
                SNAPSHOT, existing_df, partitions, {"obsoleted": col(UPDATED_FLAG)}
            )
        )

    def stage_new_rows() -> list[StagedWrite]:
        plans_df = lookup(staged_plans.read(), carriers_df, ["carrier_name"], "semi")
        history_df = build_history_rows(
            warehouse, plans_df, run, JOB, every_combination=False
        )
        new_df = _select_new_coverages(
            run,
            history_df,
            existing_df,
            first_seq_num,
            has_crowded_coverage(warehouse, plans_df),
        )
        source = FOUND_IN_FEED if carrier is None else NAMED_BY_CALLER
        audit_df = _build_audit_rows(
            run, carriers_df, source, existing_df.filter(UPDATED_FLAG), new_df
        )
        return warehouse.stage(
            Append(SNAPSHOT, new_df),
            Append(SNAPSHOT_ORIGINS, new_df),
            Append(SNAPSHOT_AUDIT, audit_df),
        )

    (staged_existing,), (staged_new, staged_origins, staged_audit) = run_concurrently(
        warehouse.spark, [stage_existing_rows, stage_new_rows]
    )
    warehouse.publish(
        [staged_plans, staged_existing, staged_new, staged_origins, staged_audit], marks
    )
    counts = {**staged_existing.counts, "inserted": staged_new.row_count}
    log.info(
        "snapshot of %s for %d carriers: %s",
        run.month.key,
        staged_audit.row_count,
        counts,
    )
    return counts


def _select_new_coverages(
    run: Run,
    history: DataFrame,
    existing_df: DataFrame,
    first_seq_num: int,
    crowded: bool,
) -> DataFrame:
    """Return one history row per coverage not already stored as pending, numbered in coverage key order.

    Deduplication and numbering share one shuffle, which excludes the constant columns. If a coverage key is skewed
    (``crowded``), deduplication uses a separate shuffle, and each task first reduces its rows to one per coverage.
    """
    constant_columns = build_snapshot_defaults(run, JOB)
    sort_order = [asc_nulls_last(name) for name in COVERAGE_KEY]
    history = history.drop(*constant_columns)
    pending_df = existing_df.filter(has_status(SnapshotStatus.PENDING))
    new_df = get_rows_to_insert(
        history,
        pending_df,
        COVERAGE_KEY,
        history_dedup_order(history),
        None if crowded else sort_order,
    )
    return add_global_row_number(
        new_df, sort_order, "seq_num", first_seq_num
    ).withColumns(constant_columns)


def _build_audit_rows(
    run: Run,
    carriers: DataFrame,
    source: str,
    superseded: DataFrame,
    inserted: DataFrame,
) -> DataFrame:
    """Build one audit row per carrier in the run, with its obsoleted and inserted row counts."""
    event_dfs = [
        carriers,
        superseded.select("carrier_name", lit(1).alias("obsoleted_rows")),
        inserted.select("carrier_name", lit(1).alias("inserted_rows")),
    ]
    counts = [count(name).alias(name) for name in ("obsoleted_rows", "inserted_rows")]
    run_metadata = {
        "batch_run_id": lit(run.batch_id),
        "recon_month": lit(run.month.key),
        "source": lit(source),
        "snapshot_run_dt": date_literal(run.started_at.date()),
        **insert_audit_values(JOB, run.started_at),
    }
    return (
        union_by_name(event_dfs)
        .groupBy("carrier_name")
        .agg(*counts)
        .withColumns(run_metadata)
    )
