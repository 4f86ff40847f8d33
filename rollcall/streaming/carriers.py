"""Streaming ingestion and triage of carrier records ahead of the monthly cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.jobs.ingest import stage_lines
from rollcall.plans.matching.candidates import count_candidates_per_key, triage
from rollcall.plans.matching.records import prepare_match_pool, get_pending_feed
from rollcall.run import Month, utc_now
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Append, ReplacePartitions, StagedWrite, Warehouse
from rollcall.streaming.sink import StreamJob

LOOKUP_SIZES = Table("triage_lookup_size", {"key": "string", "candidates": "bigint"})
TRIAGE = Table(
    "feed_triage", {"seq_num": "bigint", "outcome": "string", "candidates": "bigint"}
)

_TRIAGE_INPUT = """
    seq_num recon_month processing_status carrier_name mbr_ssn_num subscr_ssn_num annuitant_num first_na last_na
    birth_dt plan_cd cov_start_dt cov_end_dt
""".split()


def ingest_carrier_lines(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Ingest incoming carrier file lines into the feed exactly once, and maintain each file's load log."""
    return StreamJob(
        "carrier_files",
        warehouse,
        lines,
        lambda batch: stage_lines(warehouse, batch, utc_now()),
    )


def build_candidate_index(
    warehouse: Warehouse, snapshot: DataFrame, month: Month
) -> None:
    """Count the month's open rows per lookup key for ``triage_arriving_records``. Rerun after each new snapshot."""
    warehouse.commit(
        ReplacePartitions(
            LOOKUP_SIZES, count_candidates_per_key(prepare_match_pool(snapshot, month))
        )
    )


def triage_arriving_records(
    warehouse: Warehouse, feed: DataFrame, month: Month
) -> StreamJob:
    """Store each pending record's triage outcome: rejection, or the match tier that finds candidates, if any."""

    def stage_batch(batch: DataFrame) -> list[StagedWrite]:
        return warehouse.stage(
            Append(TRIAGE, triage(batch, warehouse.read(LOOKUP_SIZES), month))
        )

    return StreamJob(
        f"triage_{month.key}",
        warehouse,
        get_pending_feed(feed, month).select(_TRIAGE_INPUT),
        stage_batch,
    )
