"""Exactly-once streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.scratch import materialize, scratch_scope
from rollcall.sources.warehouse import StagedWrite, Warehouse
from rollcall.streaming.keyed import UPSERTS_PER_COMPACTION, KeyedTable, compact_keyed


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that stages the writes for each micro-batch.

    A batch's writes are committed atomically with its batch ID. If the job fails after that commit but before Spark
    updates its checkpoint, the replayed batch is recognized by its ID and skipped. The ``keyed`` tables that the job
    upserts are compacted between batches, once every ``compact_after`` upserts.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    stage: Callable[[DataFrame], list[StagedWrite]]
    keyed: Sequence[KeyedTable] = ()
    compact_after: int = UPSERTS_PER_COMPACTION

    @property
    def batches_stored(self) -> int:
        """The number of batches committed across all runs of the job."""
        return self.warehouse.mark(f"stream/{self.name}", 0)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Run a batch every ``trigger_interval`` if given; otherwise process the available input and stop.
        """
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}"
        ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch, unless it has already been committed."""
        # Materialize the batch so it can be reread, and by the main session, whose adaptive execution handles skew.
        materialized_df = materialize(batch_df, self.warehouse.spark)
        if batch_id >= self.batches_stored:
            self.warehouse.publish(
                self.stage(materialized_df), {f"stream/{self.name}": batch_id + 1}
            )
        compact_keyed(self.warehouse, self.keyed, self.compact_after)
