"""Maintenance jobs: ad hoc snapshot updates, pre-load source validation and file compaction."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollcall.functions.stamps import update_audit_values
from rollcall.model import (
    CONTACTS,
    COVERAGE_KEY,
    FEED,
    PROFILES,
    SNAPSHOT,
    SNAPSHOT_WIDTHS,
    SnapshotStatus,
)
from rollcall.operators.conformance import ColumnConstraints
from rollcall.operators.profiling import collect_distinct_bounded, union_with_labels
from rollcall.operators.updates import (
    UPDATED_FLAG,
    get_rows_to_insert,
    delete_where,
    update_where,
)
from rollcall.plans.month_snapshot import overlay_feed
from rollcall.plans.states import has_status, is_in_batch, in_month, has_carrier_in
from rollcall.plans.versions import PHONE_DIGITS
from rollcall.run import Month, Run
from rollcall.sources.parts import Partitions
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Append, ReplacePartitions, Warehouse

OVERLAY_JOB = "rollcall.feed_overlay"

STORED_KEY = (*COVERAGE_KEY, "recon_month")

MAX_WRITES_PER_PARTITION = 20

# Source columns that are copied into the snapshot, with the maximum length of each target column.
SOURCE_LIMITS = {
    (PROFILES, "profile_id"): ColumnConstraints(
        {
            "first_name": SNAPSHOT_WIDTHS["first_na"],
            "middle_name": SNAPSHOT_WIDTHS["middle_na"],
            "last_name": SNAPSHOT_WIDTHS["last_na"],
            "ssn_tx": SNAPSHOT_WIDTHS["mbr_ssn_num"],
            "csa_csf_num": SNAPSHOT_WIDTHS["claim_num"],
            "payroll_office_number": SNAPSHOT_WIDTHS["payroll_office_number"],
        }
    ),
    (CONTACTS, "contact_id"): ColumnConstraints(
        {
            "phone_number": PHONE_DIGITS,
            "email": SNAPSHOT_WIDTHS["email"],
            "line1_address": SNAPSHOT_WIDTHS["adr_str_1"],
            "line2_address": SNAPSHOT_WIDTHS["adr_str_2"],
            "line3_address": SNAPSHOT_WIDTHS["adr_str_3"],
            "city": SNAPSHOT_WIDTHS["city_na"],
            "zip_code": SNAPSHOT_WIDTHS["zip_code"],
        },
        numeric=["phone_number"],
    ),
}


@dataclass(frozen=True)
class RollbackResult:
    """The batch's row counts before and after the rollback."""

    found: int
    remaining: int


def roll_back(
    warehouse: Warehouse, month: Month, batch_id: int, preview: bool = False
) -> RollbackResult:
    """Delete a batch's snapshot rows for a month, or only count them with ``preview``. Rows it replaced are not restored."""

    def count_batch_rows() -> int:
        return (
            warehouse.read(SNAPSHOT, [month.key])
            .filter(is_in_batch(month, batch_id))
            .count()
        )

    initial_count = count_batch_rows()
    if preview or not initial_count:
        return RollbackResult(initial_count, initial_count)
    remaining_df = delete_where(
        warehouse.read(SNAPSHOT, [month.key]), is_in_batch(month, batch_id)
    )
    warehouse.commit(ReplacePartitions(SNAPSHOT, remaining_df, [month.key]))
    return RollbackResult(initial_count, count_batch_rows())


def obsoleted(
    snapshot_df: DataFrame, month: Month, carrier_filter: Column, status: str
) -> DataFrame:
    """Return the snapshot with the month's rows that match ``status`` and ``carrier_filter`` marked obsolete."""
    is_superseded = in_month(month) & has_status(status) & carrier_filter
    return update_where(
        snapshot_df, is_superseded, {"processing_status": lit(SnapshotStatus.OBSOLETE)}
    )


def mark_obsolete(
    warehouse: Warehouse,
    month: Month,
    carriers: Collection[str],
    status: str = SnapshotStatus.PENDING,
) -> int:
    """Mark rows for ``carriers`` (exact, case-sensitive match) obsolete before a rerun, and return the row count."""
    partitions = [(month.key, status)]
    return _update(
        warehouse,
        partitions,
        obsoleted(
            warehouse.read(SNAPSHOT, partitions),
            month,
            has_carrier_in(carriers),
            status,
        ),
    )


def merge_feed(warehouse: Warehouse, run: Run) -> int:
    """Overlay carrier-confirmed values on a stored batch, and return the number of rows that matched a feed record."""
    partitions = [run.month.key]
    audit_values = update_audit_values(OVERLAY_JOB, run.started_at)
    snapshot_df = warehouse.read(SNAPSHOT, partitions)
    feed_df = warehouse.read(FEED, partitions)
    return _update(
        warehouse, partitions, overlay_feed(snapshot_df, feed_df, run, audit_values)
    )


def _update(warehouse: Warehouse, partitions: Partitions, df: DataFrame) -> int:
    (committed,) = warehouse.commit(
        ReplacePartitions(SNAPSHOT, df, partitions, {UPDATED_FLAG: col(UPDATED_FLAG)})
    )
    return committed.counts[UPDATED_FLAG]


def insert_if_absent(warehouse: Warehouse, incoming_df: DataFrame) -> int:
    """Append snapshot rows that already have a seq_num, and return the number inserted.

    Rows are deduplicated by coverage and month, keeping the lowest seq_num. Those already stored as pending are skipped.
    """
    existing_df = warehouse.read(
        SNAPSHOT, collect_distinct_bounded(incoming_df, "recon_month")
    )
    new_df = get_rows_to_insert(
        incoming_df,
        existing_df.filter(has_status(SnapshotStatus.PENDING)),
        STORED_KEY,
        ["seq_num"],
    )
    return warehouse.commit(Append(SNAPSHOT, new_df))[0].row_count


def screen_sources(warehouse: Warehouse) -> DataFrame:
    """Validate source rows against the snapshot's column constraints, and return the violations.

    Valid rows are written to ``<source>_conforming`` and invalid rows to ``<source>_offending``.
    """

    def build_output_table(table: Table, suffix: str) -> Table:
        return Table(f"{table.name}_{suffix}", table.columns)

    writes = []
    for (table, _), constraints in SOURCE_LIMITS.items():
        source_df = warehouse.read(table)
        is_invalid = constraints.broken()
        writes.append(
            ReplacePartitions(
                build_output_table(table, "conforming"), source_df.filter(~is_invalid)
            )
        )
        writes.append(
            ReplacePartitions(
                build_output_table(table, "offending"), source_df.filter(is_invalid)
            )
        )
    warehouse.commit(*writes)
    violations = {
        table.name: constraints.violations(
            warehouse.read(build_output_table(table, "offending")),
            col(id_column).alias("row_id"),
        )
        for (table, id_column), constraints in SOURCE_LIMITS.items()
    }
    return union_with_labels(violations, "table_name")


def compact(
    warehouse: Warehouse, most_writes: int = MAX_WRITES_PER_PARTITION
) -> dict[str, int]:
    """Compact partitions with more than ``most_writes`` writes, typically from streaming jobs, into large files.

    The data is unchanged. Returns the number of rows rewritten per table.
    """
    writes = []
    for table in warehouse.tables().values():
        if partitions := [
            partition
            for partition, count in warehouse.folder_counts(table).items()
            if count > most_writes
        ]:
            writes.append(
                ReplacePartitions(
                    table,
                    warehouse.read(table, partitions).hint(
                        "rebalance", *table.partition_by
                    ),
                    partitions,
                )
            )
    return (
        {
            committed.write.table.name: committed.row_count
            for committed in warehouse.commit(*writes)
        }
        if writes
        else {}
    )
