"""Third batch of the monthly cycle: retry open snapshot rows against carrier records that were already reported."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from rollcall.functions.stamps import update_audit_values
from rollcall.model import FEED, SNAPSHOT, FeedStatus, SnapshotStatus
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.operators.updates import update_by_key
from rollcall.plans.matching.retry import find_retry_pairs
from rollcall.run import Run
from rollcall.scratch import scratch_scope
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

JOB = "rollcall.reprocess"

RETRY_LOG = Table(
    "retry_log",
    {
        **columns_of_type("bigint", "batch_run_id feed_seq_num snap_seq_num"),
        **columns_of_type(
            "string", "feed_recon_month snap_recon_month subscr_id mbr_id"
        ),
    },
)


@scratch_scope()
def reprocess_unmatched(
    warehouse: Warehouse,
    run: Run,
    with_birth_date: bool = False,
    marks: CommitMarkers | None = None,
) -> dict[str, int]:
    """Match open snapshot rows from any month by household and coverage, and requeue their feed records for reporting.

    Only partitions that contain a matched row are rewritten.
    """
    log_df = find_retry_pairs(
        warehouse.read(FEED), warehouse.read(SNAPSHOT), with_birth_date
    )
    (staged_log,) = warehouse.stage(
        Append(RETRY_LOG, log_df.withColumn("batch_run_id", lit(run.batch_id)))
    )
    pairs_df = staged_log.read()
    snapshot_updates_df = pairs_df.select(
        col("snap_seq_num").alias("seq_num"),
        "subscr_id",
        "mbr_id",
        lit("Y").alias("matched_sw"),
        lit("N").alias("mul_match_sw"),
    )
    feed_updates_df = pairs_df.select(
        col("feed_seq_num").alias("seq_num"),
        col("snap_seq_num").alias("snap_rec_seq_num"),
        lit(FeedStatus.PENDING).alias("processing_status"),
    )

    def stage_updates(
        table: Table, status: str, updates_df: DataFrame, month_column: str
    ) -> StagedWrite:
        partitions = collect_distinct_bounded(
            pairs_df, struct(month_column, lit(status))
        )
        audit_values = update_audit_values(JOB, run.started_at)
        merged_df = update_by_key(
            warehouse.read(table, partitions),
            updates_df,
            ["seq_num"],
            stamp=audit_values,
            sparse=True,
        )
        return warehouse.stage(ReplacePartitions(table, merged_df, partitions))[0]

    update_tasks = [
        partial(
            stage_updates,
            SNAPSHOT,
            SnapshotStatus.PENDING,
            snapshot_updates_df,
            "snap_recon_month",
        ),
        partial(
            stage_updates,
            FEED,
            FeedStatus.REPORTED,
            feed_updates_df,
            "feed_recon_month",
        ),
    ]
    warehouse.publish(
        [staged_log, *run_concurrently(warehouse.spark, update_tasks)], marks
    )
    log.info("%d open snapshot rows paired with reported records", staged_log.row_count)
    return {"paired": staged_log.row_count}
