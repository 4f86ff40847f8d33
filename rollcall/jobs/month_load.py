"""Load a monthly snapshot, with optional data quality gates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.functions.stamps import update_audit_values
from rollcall.model import FEED, SNAPSHOT, SNAPSHOT_WIDTHS
from rollcall.operators.conformance import ColumnConstraints
from rollcall.operators.updates import UPDATED_FLAG
from rollcall.plans.month_snapshot import build_month_snapshot, overlay_feed
from rollcall.plans.quality import Gate, completeness, judge_gates
from rollcall.plans.states import is_in_batch
from rollcall.run import Run
from rollcall.scratch import scratch_scope
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, ReplacePartitions, StagedWrite, Warehouse

log = logging.getLogger(__name__)

JOB = "rollcall.month_load"

OVERLENGTH_VALUES = Table(
    "snapshot_overwide_value",
    {
        "recon_month": "string",
        **columns_of_type("bigint", "batch_run_id seq_num"),
        **columns_of_type("string", "column_name reason"),
        "value_length": "int",
    },
)


@dataclass(frozen=True)
class GateFailure:
    """The first quality gate that a load failed, with the measured value and the threshold."""

    gate: str
    value: Decimal
    limit: Decimal


@dataclass(frozen=True)
class LoadResult:
    """Counts of inserted rows and of batch rows matched to a carrier record, plus the gate failure, if any."""

    inserted: int
    overlaid: int
    failure: GateFailure | None = None

    @property
    def published(self) -> bool:
        return self.failure is None


@dataclass(frozen=True)
class PreparedLoad:
    """A monthly snapshot that is fully staged but not yet visible to readers."""

    run: Run
    month: StagedWrite
    first_seq_num: int

    def new_rows(self) -> DataFrame:
        """Return the rows inserted by this load, excluding the month's existing rows."""
        return self.month.read().filter(col("seq_num") >= self.first_seq_num)


@scratch_scope()
def prepare_load(warehouse: Warehouse, run: Run, replace: bool = True) -> PreparedLoad:
    """Stage the month's snapshot, adding the new rows and applying the feed overlay in one pass.

    With ``replace``, the month's existing rows are dropped for all carriers and batches. Otherwise they are retained
    without deduplication, and the overlay also applies to existing rows from the same batch.
    """
    partitions = [run.month.key]
    first_seq_num = warehouse.next_number(SNAPSHOT)
    snapshot_df = build_month_snapshot(warehouse, run, JOB, first_seq_num)
    if not replace:
        snapshot_df = warehouse.read(SNAPSHOT, partitions).unionByName(snapshot_df)
    snapshot_df = overlay_feed(
        snapshot_df,
        warehouse.read(FEED, partitions),
        run,
        update_audit_values(JOB, run.started_at),
    )
    metrics = {
        "inserted": col("seq_num") >= first_seq_num,
        "overlaid": col(UPDATED_FLAG),
    }
    (staged,) = warehouse.stage(
        ReplacePartitions(SNAPSHOT, snapshot_df, partitions, metrics)
    )
    return PreparedLoad(run, staged, first_seq_num)


def publish_load(
    warehouse: Warehouse, load: PreparedLoad, gates: Sequence[Gate] = ()
) -> LoadResult:
    """Publish a prepared load if its new rows pass every quality gate. Otherwise nothing changes and it can be retried.

    Values that exceed their declared length do not block the load. They are logged to ``OVERLENGTH_VALUES``.
    """
    if gates and (
        failure := judge_gates(load.new_rows(), gates).filter("first_failure").first()
    ):
        log.warning(
            "load refused: %s is %s, the limit is %s",
            failure.gate,
            failure.gate_value,
            failure.gate_limit,
        )
        return LoadResult(
            **load.month.counts,
            failure=GateFailure(failure.gate, failure.gate_value, failure.gate_limit),
        )
    violations_df = ColumnConstraints(SNAPSHOT_WIDTHS).violations(
        load.new_rows(), "recon_month", "batch_run_id", "seq_num"
    )
    (staged_violations,) = warehouse.stage(Append(OVERLENGTH_VALUES, violations_df))
    warehouse.publish([load.month, staged_violations])
    log.info(
        "loaded %s: %s, %d values too wide",
        load.run.month.key,
        load.month.counts,
        staged_violations.row_count,
    )
    return LoadResult(**load.month.counts)


def load_month(
    warehouse: Warehouse, run: Run, replace: bool = True, gates: Sequence[Gate] = ()
) -> LoadResult:
    """Build the monthly snapshot, overlay carrier-confirmed values, and publish it if it passes ``gates``."""
    return publish_load(warehouse, prepare_load(warehouse, run, replace), gates)


def validate_load(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return one row with the row count and completeness metrics of the run's stored batch. The check is non-blocking."""
    return completeness(
        warehouse.read(SNAPSHOT, [run.month.key]).filter(
            is_in_batch(run.month, run.batch_id)
        )
    )
