"""Update the replicas in scheduled weekly batches instead of streaming, and log the metrics of each merge."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, trunc, when

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import day_of, time_literal
from rollcall.operators.joins import union_by_name
from rollcall.operators.profiling import row_counts
from rollcall.scratch import materialize, scratch_scope
from rollcall.session import run_concurrently
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Append, StagedWrite, Warehouse
from rollcall.streaming.envelope import CAPTURED, TRUNCATE, CapturedTable, deliveries
from rollcall.streaming.keyed import compact_keyed
from rollcall.streaming.replicas import (
    as_replica_rows,
    get_last_truncate,
    live_rows,
    survives_truncate,
    replica_of,
)

_MERGE_ACTIONS = ("inserted", "updated", "deleted")

MERGE_LOG = Table(
    "replica_merge_log",
    {
        "table_name": "string",
        "week_start": "date",
        **dict.fromkeys(("deliveries", *_MERGE_ACTIONS, "live_rows"), "bigint"),
    },
)


@dataclass
class _ReplicaState:
    """A replica's live row count and latest truncate LSN, tracked across merges."""

    table: CapturedTable
    size: int
    truncate: int | None

    @classmethod
    def measure(cls, warehouse: Warehouse, table: CapturedTable) -> _ReplicaState:
        return cls(
            table,
            live_rows(warehouse, table).count(),
            get_last_truncate(warehouse, table).first()[0],
        )

    def merge(
        self, warehouse: Warehouse, events_df: DataFrame, summary: Row
    ) -> tuple[StagedWrite, tuple]:
        """Stage the merge of the change events described by ``summary``, and return the write and its log entry."""
        truncate_lsn = max({self.truncate, summary.truncate} - {None}, default=None)
        (write,) = warehouse.stage(
            self._merged(
                warehouse, events_df.filter(col("week") == summary.week), truncate_lsn
            )
        )
        self.size += write.counts["inserted"] - write.counts["deleted"]
        self.truncate = truncate_lsn
        action_counts = [write.counts[action] for action in _MERGE_ACTIONS]
        return write, (
            self.table.name,
            summary.week,
            summary.deliveries,
            *action_counts,
            self.size,
        )

    def _merged(
        self, warehouse: Warehouse, events_df: DataFrame, truncate_lsn: int | None
    ) -> Append:
        """Build the upsert, computing each ID's before and after state in a single aggregation.

        IDs without a change are affected only by a new truncate.
        """
        replica = replica_of(self.table)
        changes_df = as_replica_rows(events_df, self.table)
        stored_df = replica.stored(
            warehouse,
            changes_df.select("id") if truncate_lsn == self.truncate else None,
        )
        lsn = col("lsn")
        precedence = struct("lsn", bitwise_not("msg_seq"))
        live_lsn_before = max_by(
            when(survives_truncate(lit(self.truncate)), lsn),
            when(col("stored"), precedence),
        )
        row_after = max_by(
            struct("lsn", "msg_seq", "live", *self.table.fields), precedence
        )
        merged_df = (
            union_by_name([stored_df.withColumn("stored", lit(True)), changes_df])
            .groupBy("id")
            .agg(live_lsn_before.alias("live_lsn_before"), row_after.alias("after"))
            .select("id", "live_lsn_before", "after.*")
        )
        is_live = survives_truncate(lit(truncate_lsn))
        was_live = all_present("live_lsn_before")
        action_conditions = {
            "inserted": is_live & ~was_live,
            "updated": is_live & (lsn != col("live_lsn_before")),
            "deleted": ~is_live & was_live,
        }
        return replica.upsert(warehouse, merged_df, action_conditions)


def _week_start() -> Column:
    return trunc(day_of("arrived_at"), "week").cast("string")


def _get_pending_weeks(warehouse: Warehouse, messages: DataFrame) -> dict[str, int]:
    """Return the total message count of each week that has unmerged messages, oldest week first."""
    counts = sorted(row_counts(messages, _week_start()).collect())
    return {
        week: count
        for week, count in counts
        if count > warehouse.mark(f"merged/{week}", 0)
    }


def _decode_weeks(
    messages: DataFrame, weeks: list[str], tables: Sequence[CapturedTable]
) -> DataFrame:
    """Decode the messages for the given weeks. The lower bound on arrived_at lets the scan skip older files."""
    arrival_filter = col("arrived_at") >= time_literal(
        datetime.fromisoformat(min(weeks))
    )
    columns = [
        "msg_seq",
        "table_name",
        "op",
        "lsn",
        "id",
        *(table.image("after") for table in tables),
    ]
    return deliveries(
        messages.filter(arrival_filter & _week_start().isin(weeks)), tables
    ).select(_week_start().alias("week"), *columns)


@scratch_scope()
def merge_weekly(
    warehouse: Warehouse,
    messages: DataFrame,
    tables: Sequence[CapturedTable] = CAPTURED,
) -> list[str]:
    """Merge stored messages into the replicas by arrival week, and return the merged weeks' start dates (Mondays).

    Each week is one commit. A previously merged week is skipped unless it has received new messages.
    """
    spark = warehouse.spark
    pending_weeks = _get_pending_weeks(warehouse, messages)
    if not pending_weeks:
        return []
    decode = partial(
        materialize,
        _decode_weeks(messages, list(pending_weeks), tables),
        partition_by=["week", "table_name"],
    )
    events_df, *states = run_concurrently(
        spark, [decode, *(partial(_ReplicaState.measure, warehouse, t) for t in tables)]
    )
    states_by_table = {state.table.name: state for state in states}
    truncate_lsn = F.max(when(col("op") == TRUNCATE, col("lsn"))).alias("truncate")
    summaries = (
        events_df.groupBy("week", "table_name")
        .agg(F.count("*").alias("deliveries"), truncate_lsn)
        .collect()
    )
    for week, message_count in pending_weeks.items():
        week_summaries = [summary for summary in summaries if summary.week == week]
        results = run_concurrently(
            spark,
            [
                partial(states_by_table[s.table_name].merge, warehouse, events_df, s)
                for s in week_summaries
            ],
        )
        log_writes = warehouse.stage(
            Append(MERGE_LOG, MERGE_LOG.literal(spark, [entry for _, entry in results]))
        )
        warehouse.publish(
            [*(write for write, _ in results), *log_writes],
            {f"merged/{week}": message_count},
        )
    compact_keyed(warehouse, map(replica_of, tables))
    return list(pending_weeks)
