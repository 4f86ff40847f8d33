"""Tests that the retry batch shuffles only the rows it updates. All people and SSNs are synthetic."""

from __future__ import annotations

from rollcall.jobs.reprocess import reprocess_unmatched
from rollcall.model import FEED, SNAPSHOT
from tests.shuffles import incompressible_text, measure_shuffle_bytes
from tests.support import RUN, index_by_key


def row(seq_num: int, household_id: int, status: str) -> dict:
    keys = {
        "recon_month": "202605",
        "carrier_name": "QORV",
        "logical_id": f"L{household_id}",
    }
    return {
        **keys,
        "seq_num": seq_num,
        "processing_status": status,
        "comments": incompressible_text(seq_num, 10_000),
    }


def test_unpaired_rows_are_not_shuffled(spark, warehouse_of, spread_out):
    seq_nums = range(100)
    warehouse = warehouse_of(
        {
            FEED: [row(n, n, "S") for n in seq_nums],
            SNAPSHOT: [row(n, -n, "P") for n in seq_nums],
        }
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: reprocess_unmatched(warehouse, RUN))
        < 0.2 * 100 * 10_000
    )
    assert index_by_key(
        warehouse.read(FEED), "seq_num", "processing_status"
    ) == dict.fromkeys(seq_nums, "S") | {0: "P"}
    assert index_by_key(
        warehouse.read(SNAPSHOT), "seq_num", "matched_sw"
    ) == dict.fromkeys(seq_nums) | {0: "Y"}
