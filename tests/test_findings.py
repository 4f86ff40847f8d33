"""Example-based tests for the diagnostic reports. All people and addresses are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from rollcall.model import CHANGE_LOG, FEED, SNAPSHOT
from rollcall.plans.comparison import FIELDS_BY_NAME, discrepancy_causes
from rollcall.plans.follow_up import source_drift
from rollcall.queries import analysis, analysis_sql
from rollcall.streaming import readiness
from rollcall.streaming.envelope import APPLICATION
from tests.support import (
    MAY,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    make_change_message,
    create_duckdb,
    messages,
)


def test_discrepancy_is_assigned_first_matching_cause(folder_of):
    cases = [
        ("email", "ana@mail.example", " ", "MISSING_AT_CARRIER"),
        ("phone", None, "5550100", "MISSING_IN_SNAPSHOT"),
        ("phone", 5550100, "555-0100", "PUNCTUATION"),
        ("last_na", "O'Vale", "O VALE", "PUNCTUATION"),
        ("zip", "00001-2345", "00001", "CUT_OFF"),
        ("last_na", "Öst", "Ost", "SPELLING"),
        ("first_na", "Ana", "Valeria", "OTHER_VALUE"),
        ("plan_cd", "A1", "A2", "OTHER_VALUE"),
        ("dob", date(1980, 1, 2), date(1980, 2, 1), "OTHER_VALUE"),
        ("city", "Vale ", "VALE", None),
        ("cov_end_dt", None, date(9999, 12, 31), None),
    ]
    snapshot, feed = [], []
    for i, (field, snapshot_value, feed_value, _) in enumerate(cases):
        link = {
            "seq_num": i,
            "snap_rec_seq_num": i,
            "recon_month": "202605",
            "processing_status": "S",
        }
        snapshot.append(
            {"seq_num": i, FIELDS_BY_NAME[field].snapshot_column: snapshot_value}
        )
        feed.append(
            {
                **link,
                "carrier_name": str(i),
                FIELDS_BY_NAME[field].feed_column: feed_value,
            }
        )
    tables = folder_of({FEED: feed, SNAPSHOT: snapshot})
    expected = Counter(
        (str(i), field, cause, 1)
        for i, (field, _, _, cause) in enumerate(cases)
        if cause
    )
    assert (
        to_multiset(discrepancy_causes(tables.read(FEED), tables.read(SNAPSHOT), MAY))
        == expected
    )


def test_cause_counts_sum_to_monthly_discrepancy_totals(spark, data_dir):
    totals_df = (
        analysis.discrepancy_causes(spark, data_dir)
        .groupBy("carrier_name", "field")
        .sum("discrepancies")
    )
    expected_sql = f"""
        SELECT carrier_name, field, mismatches FROM ({analysis_sql.FIELD_DISCREPANCY_RATES})
        WHERE recon_month = '202605' AND mismatches > 0
    """
    assert_matches_sql(
        totals_df.toDF("carrier_name", "field", "mismatches"),
        create_duckdb(data_dir),
        expected_sql,
    )


def test_source_drift_flags_coverage_unless_stored_and_current_rows_match(folder_of):
    def make_snapshot(*entries: tuple):
        rows = [
            dict(
                zip(
                    ("person_mbrsh_id", "last_na", "processing_status"),
                    row,
                    strict=True,
                )
            )
            for row in entries
        ]
        month_rows = [
            {**row, "recon_month": "202605", "carrier_name": "qorv"} for row in rows
        ]
        return folder_of({SNAPSHOT: month_rows}).read(SNAPSHOT)

    stored_df = make_snapshot(
        (1, "Ost", "P"),
        (1, "Vale", "I"),
        (2, "Ost", "P"),
        (3, "Ost", "P"),
        (4, "Ost", "O"),
    )
    current_df = make_snapshot((1, "Vale", "P"), (2, None, "P"), (4, "Ost", "P"))
    assert to_multiset(source_drift(stored_df, current_df, MAY)) == Counter(
        [("QORV", 4, 1, 1, 1, 1, Decimal(75))]
    )


def test_published_columns_reports_lsn_range_of_added_and_dropped_columns(folder_of):
    after_images = [
        {"id": 1, "status": None},
        {"id": 1, "status": "SMT"},
        {"id": 1, "channel": "web"},
        {"id": 2},
    ]
    payloads = [
        make_change_message("application", "u", lsn, after=row)
        for lsn, row in enumerate(after_images)
    ]
    columns_df = readiness.published_columns(
        folder_of({CHANGE_LOG: messages(*payloads)}).read(CHANGE_LOG), [APPLICATION]
    )
    assert index_by_key(
        columns_df, "column_name", "declared", "sent_pct", "first_lsn", "last_lsn"
    ) == {
        "id": (True, 100, 0, 3),
        "status": (True, 50, 0, 1),
        "channel": (False, 25, 2, 2),
        "logical_id": (True, 0, None, None),
        "revision": (True, 0, None, None),
    }
