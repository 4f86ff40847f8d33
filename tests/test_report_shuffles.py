"""Tests that matching and reporting shuffle only the snapshot rows linked to a feed record."""

from __future__ import annotations

from rollcall.jobs.inbound import match_inbound
from rollcall.jobs.outbound import report_outbound
from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.report import REPORT
from tests.shuffles import incompressible_text, measure_shuffle_bytes
from tests.support import RUN, to_multiset
from tests.test_matching import record, stored


def test_unlinked_rows_are_not_shuffled(spark, warehouse_of, spread_out):
    unlinked_rows = [
        stored(n) | {"carrier_name": "ZELM", "email": incompressible_text(n, 10_000)}
        for n in range(100, 200)
    ]
    warehouse = warehouse_of({FEED: [record(1)], SNAPSHOT: [stored(1), *unlinked_rows]})
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: match_inbound(warehouse, RUN, write_back=False)
        )
        < 0.2 * 100 * 10_000
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: report_outbound(warehouse, RUN))
        < 0.2 * 100 * 10_000
    )
    assert to_multiset(warehouse.read(REPORT), "subscr_id_match_flag") == {
        ("M",): 1,
        ("F",): 100,
    }
    assert to_multiset(warehouse.read(SNAPSHOT), "processing_status") == {("I",): 101}
