"""Test that backlog matching processes all months in a single pass. All people and SSNs are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date
from uuid import uuid4

import pytest

from rollcall.jobs.inbound import FEED_ERRORS, match_backlog
from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.matching.policies import LENIENT, STRICT
from rollcall.plans.matching.reservation import match, match_within_months
from tests.support import MAY, to_multiset, index_by_key

PERSON = {
    "processing_status": "P",
    "carrier_name": "QORV",
    "first_na": "Ana",
    "birth_dt": date(1980, 1, 1),
}
PERSON |= dict.fromkeys(("mbr_ssn_num", "subscr_ssn_num"), "900000001")
RECORD = {**PERSON, "recon_month": MAY.key, "cov_start_dt": date(2026, 5, 1)}


def numbered(rows: list[dict]) -> list[dict]:
    return [{"seq_num": seq_num, **row} for seq_num, row in enumerate(rows)]


def count_input_records(spark, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_backlog_does_not_rescan_tables_per_month(spark, warehouse, folder_of):
    months = [MAY.shift(-offset).key for offset in range(3)]
    num_closed = 2000
    feed = [{**RECORD, "recon_month": key} for key in months] + [
        {**RECORD, "processing_status": "S"}
    ] * num_closed
    snapshot = [{**PERSON, "recon_month": key} for key in months] + [
        {**PERSON, "processing_status": "I"}
    ] * num_closed
    warehouse.attach(
        folder_of({FEED: numbered(feed), SNAPSHOT: numbered(snapshot)}), FEED, SNAPSHOT
    )
    # Each table is scanned three times: to stage the pending rows, to update them, and to count or retain the rest.
    assert (
        0
        < count_input_records(spark, lambda: match_backlog(warehouse, 1).collect())
        < 7 * num_closed
    )
    assert index_by_key(
        warehouse.read(FEED).filter("seq_num < 3"), "seq_num", "snap_rec_seq_num"
    ) == {0: 0, 1: 1, 2: 2}


@pytest.mark.parametrize("policy", [LENIENT, STRICT], ids=lambda policy: policy.name)
def test_multi_month_matching_equals_per_month_matching(folder_of, policy):
    months = [MAY.shift(-1), MAY]
    variants = [
        {},
        {"plan_cd": "A1"},
        {"carrier_name": "qorv"},
        {"carrier_name": None},
        {"mbr_ssn_num": None},
    ]
    rows = [
        {**row, "recon_month": key}
        for key in ("202603", "202604", "202605", None)
        for row in variants
    ]
    feed = numbered([{**RECORD, **row} for row in rows])
    snapshot = numbered(
        [{**PERSON, "cov_str_dt": RECORD["cov_start_dt"], **row} for row in rows[:-7]]
    )
    tables = folder_of({FEED: feed + feed[5:7], SNAPSHOT: snapshot + snapshot[6:7]})
    feed, snapshot = tables.read(FEED), tables.read(SNAPSHOT)
    per_month = [to_multiset(match(feed, snapshot, month, policy)) for month in months]
    assert all(per_month) and to_multiset(
        match_within_months(feed, snapshot, months, policy)
    ) == sum(per_month, Counter())


def test_edge_case_records_without_snapshot_are_resolved_per_month(
    warehouse_of, caplog
):
    duplicate = {**RECORD, "seq_num": 9, "recon_month": "202604"}
    null_overrides = [
        {"first_na": None},
        {"carrier_name": None},
        {"recon_month": None},
        {"seq_num": None},
    ]
    warehouse = warehouse_of(
        {
            FEED: [
                *numbered([{**RECORD, **row} for row in null_overrides]),
                duplicate,
                duplicate,
            ]
        }
    )
    assert sorted(match_backlog(warehouse, 1).collect()) == [
        ("202604", False, 2, 0, 0, 0, 0, 2, 0),
        ("202605", True, 2, 0, 1, 0, 0, 0, 1),
    ]
    expected_statuses = [
        (0, "R"),
        (1, "P"),
        (2, "P"),
        (None, "P"),
        (9, "NM"),
        (9, "NM"),
    ]
    assert to_multiset(warehouse.read(FEED), "seq_num", "processing_status") == Counter(
        expected_statuses
    )
    assert index_by_key(warehouse.read(FEED_ERRORS), "seq_num", "missing_fields") == {
        0: "first_na"
    }
    assert "202604 has waiting records but no open snapshot row" in caplog.text
