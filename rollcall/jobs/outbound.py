"""Fourth batch of the monthly cycle: write the discrepancy report, and close the reported feed and snapshot rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from rollcall.functions.stamps import update_audit_values
from rollcall.model import FEED, SNAPSHOT, SnapshotStatus
from rollcall.operators.ordering import add_global_row_number
from rollcall.plans.matching.records import get_open_snapshot_rows
from rollcall.plans.report import (
    PLAN_COUNTS,
    REPORT,
    close_feed,
    close_snapshot,
    plan_counts,
    report_rows,
    get_links_awaiting_report,
)
from rollcall.plans.states import awaits_report
from rollcall.run import Run
from rollcall.scratch import scratch_scope
from rollcall.session import run_concurrently
from rollcall.sources.parts import Partitions, get_partitions
from rollcall.sources.warehouse import (
    Append,
    CommitMarkers,
    ReplacePartitions,
    Warehouse,
)

log = logging.getLogger(__name__)

JOB = "rollcall.outbound_report"


@dataclass(frozen=True)
class _DuePartitions:
    """The feed and snapshot partitions that contain rows due for the run's report.

    Late-arriving and requeued records can belong to any month. Identifying their partitions first, from a few narrow
    columns, prunes all other partitions from the wide join and avoids rewriting them.
    """

    warehouse: Warehouse
    run: Run
    feed_parts: Partitions
    snapshot_parts: Partitions

    @classmethod
    def find(cls, warehouse: Warehouse, run: Run) -> _DuePartitions:
        due_feed_df = warehouse.read(FEED).filter(awaits_report())
        linked_df = warehouse.read(SNAPSHOT).join(
            get_links_awaiting_report(due_feed_df), "seq_num", "semi"
        )
        due_snapshot_df = linked_df.unionByName(
            get_open_snapshot_rows(warehouse.read(SNAPSHOT, [run.month.key]), run.month)
        )
        partitions = run_concurrently(
            warehouse.spark,
            [
                lambda: get_partitions(FEED, due_feed_df),
                lambda: get_partitions(SNAPSHOT, due_snapshot_df),
            ],
        )
        return cls(warehouse, run, *partitions)

    def report(self, numbered: bool = False) -> Append:
        feed_df = self.warehouse.read(FEED, self.feed_parts)
        snapshot_df = self.warehouse.read(SNAPSHOT, self.snapshot_parts)
        report_df = report_rows(feed_df, snapshot_df, self.run, JOB)
        if numbered:
            sort_order = [
                asc_nulls_last("feed_seq_num"),
                asc_nulls_last("snap_rec_seq_num"),
            ]
            report_df = add_global_row_number(
                report_df, sort_order, "seq_num", self.warehouse.next_number(REPORT)
            )
        return Append(REPORT, report_df)

    def close_out(self, close_linked: bool) -> list[ReplacePartitions]:
        unreported_partitions = self.snapshot_parts and [
            p for p in self.snapshot_parts if p[-1] != SnapshotStatus.REPORTED
        ]
        feed_df = self.warehouse.read(FEED, self.feed_parts)
        snapshot_df = self.warehouse.read(SNAPSHOT, unreported_partitions)
        audit_values = update_audit_values(JOB, self.run.started_at)
        return [
            ReplacePartitions(FEED, close_feed(feed_df, audit_values), self.feed_parts),
            ReplacePartitions(
                SNAPSHOT,
                close_snapshot(
                    snapshot_df, feed_df, self.run.month, audit_values, close_linked
                ),
                unreported_partitions,
            ),
        ]


def preview_report(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the rows that ``report_outbound`` would write, without writing or closing anything."""
    return _DuePartitions.find(warehouse, run).report().rows


@scratch_scope()
def report_outbound(
    warehouse: Warehouse,
    run: Run,
    close_linked: bool = True,
    numbered: bool = False,
    marks: CommitMarkers | None = None,
) -> dict[str, int]:
    """Report all due rows and close them in the same commit, so that a rerun produces no duplicates.

    Every row gets a ``report_id``. If ``numbered``, it also gets a seq_num above the stored maximum, which requires a sort.
    """
    due_partitions = _DuePartitions.find(warehouse, run)
    row_count = warehouse.commit(
        due_partitions.report(numbered),
        *due_partitions.close_out(close_linked),
        marks=marks,
    )[0].row_count
    log.info("%d rows reported for %s", row_count, run.month.key)
    return {"reported": row_count}


def close_statuses(warehouse: Warehouse, run: Run) -> None:
    """Close the rows that are due without writing a report, for a month that was reported by other means."""
    warehouse.commit(*_DuePartitions.find(warehouse, run).close_out(close_linked=True))


def count_plans(
    warehouse: Warehouse, run: Run, marks: CommitMarkers | None = None
) -> dict[str, int]:
    """Overwrite the month's snapshot and feed row counts per carrier and plan."""
    partitions = [run.month.key]
    counts_df = plan_counts(
        warehouse.read(FEED, partitions),
        warehouse.read(SNAPSHOT, partitions),
        run.month,
    )
    return {
        "plans": warehouse.commit(
            ReplacePartitions(PLAN_COUNTS, counts_df, partitions), marks=marks
        )[0].row_count
    }
