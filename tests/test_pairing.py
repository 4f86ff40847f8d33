"""Tests that joining feed records to their snapshot rows broadcasts neither table."""

from __future__ import annotations

from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.comparison import get_linked_pairs, scorecard
from tests.support import index_by_key


def test_neither_side_is_broadcast_even_when_small(folder_of):
    records = [
        {"seq_num": n, "snap_rec_seq_num": n or None, "processing_status": "MI"}
        for n in range(3)
    ]
    tables = folder_of({FEED: records, SNAPSHOT: [{"seq_num": 0}, {"seq_num": 1}]})
    inputs = tables.read(FEED), tables.read(SNAPSHOT)
    assert index_by_key(scorecard(*inputs), "feed_rows", "matched", "carrier_only") == {
        3: (1, 2)
    }
    for df in (scorecard(*inputs), get_linked_pairs(*inputs)):
        assert (
            "BroadcastExchange"
            not in df._jdf.queryExecution().executedPlan().toString()
        )
