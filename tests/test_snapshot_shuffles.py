"""Tests that history snapshot rows are deduplicated and numbered in one shuffle. People and addresses are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import asc_nulls_last

from rollcall.jobs import master_snapshot
from rollcall.model import (
    CONTACTS,
    LEGACY_MEMBERS,
    MEMBER_KEY,
    MEMBERS,
    PROFILES,
    SNAPSHOT,
    SPANS,
)
from rollcall.operators.updates import get_rows_to_insert
from rollcall.plans.coverage import END, START, get_enrolled_plans
from rollcall.plans.history_snapshot import (
    COVERAGE_SKEW_THRESHOLD,
    has_crowded_coverage,
)
from tests.shuffles import incompressible_text, measure_shuffle_bytes
from tests.support import RUN, to_multiset, index_by_key, make_covered_member

DAYS = [
    datetime(2026, 1, 1) + timedelta(days=offset)
    for offset in range(COVERAGE_SKEW_THRESHOLD + 1)
]


def with_spans(*span_overrides: dict) -> dict:
    tables = make_covered_member()
    return tables | {
        SPANS: [
            {**tables[SPANS][0], **overrides, "span_id": n}
            for n, overrides in enumerate(span_overrides)
        ]
    }


def test_deduplication_and_numbering_shuffle_contact_details_once(spark, warehouse_of):
    email_size, member_ids = 100_000, range(20)
    tables = with_spans(*({MEMBER_KEY: n} for n in member_ids))
    tables[MEMBERS] = [{**tables[MEMBERS][0], MEMBER_KEY: n} for n in member_ids]
    tables[CONTACTS] = [
        {
            "contact_id": n,
            MEMBER_KEY: n,
            "kind": "EMAIL",
            "email": incompressible_text(n, email_size),
        }
        for n in member_ids
    ]
    warehouse = warehouse_of(tables)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: master_snapshot.take_snapshot(warehouse, RUN, carrier="QORV")
    )
    # Selecting each member's email requires one additional shuffle. Tables this small use broadcast joins.
    assert 0 < shuffle_bytes < 2.5 * len(member_ids) * email_size
    assert index_by_key(warehouse.read(SNAPSHOT), "seq_num", MEMBER_KEY, "email") == {
        n + 1: (n, incompressible_text(n, email_size)) for n in member_ids
    }


@pytest.mark.parametrize("crowded", [False, True])
def test_assigns_sequence_number_to_longest_span_of_each_new_coverage(
    warehouse_of, spread_out, monkeypatch, crowded
):
    monkeypatch.setattr(master_snapshot, "has_crowded_coverage", lambda *_: crowded)
    tables = with_spans(
        {START: DAYS[2]},
        {START: DAYS[1]},
        {END: DAYS[9]},
        {END: DAYS[5]},
        {END: DAYS[9]},
    )
    existing_row = {
        MEMBER_KEY: 1,
        "plan_cd": "A1",
        "cov_str_dt": date(2026, 1, 2),
        "carrier_name": "ELSE",
    }
    tables[SNAPSHOT] = [
        {
            **existing_row,
            "seq_num": 7,
            "recon_month": "202605",
            "processing_status": "P",
        }
    ] * 2
    warehouse = warehouse_of(tables)
    assert master_snapshot.take_snapshot(warehouse, RUN, carrier="QORV") == {
        "obsoleted": 0,
        "inserted": 2,
    }
    inserted_df = warehouse.read(SNAPSHOT).filter("seq_num > 7")
    assert index_by_key(
        inserted_df, "seq_num", "cov_str_dt", "cov_end_dt", "batch_run_id"
    ) == {
        8: (date(2026, 1, 1), date(2026, 1, 10), RUN.batch_id),
        9: (date(2026, 1, 3), None, RUN.batch_id),
    }


@pytest.mark.parametrize(
    ("tables", "crowded"),
    [
        (with_spans(*({START: day} for day in DAYS)), False),
        (with_spans(*({END: day} for day in DAYS)), True),
        (
            make_covered_member()
            | {
                PROFILES: [
                    {MEMBER_KEY: 1, "kind": "ATTR", "birth_date": day} for day in DAYS
                ]
            },
            True,
        ),
        (
            make_covered_member()
            | {LEGACY_MEMBERS: [{MEMBER_KEY: 1, "dob_dt": day} for day in DAYS]},
            True,
        ),
    ],
    ids=["coverages", "ends", "attributes", "legacy"],
)
def test_detects_skew_only_when_rows_per_coverage_exceed_threshold(
    folder_of, tables, crowded
):
    folder = folder_of(tables)
    assert (
        has_crowded_coverage(folder, get_enrolled_plans(folder, RUN.recon_date))
        == crowded
    )


def test_range_partitioning_preserves_results_for_null_duplicate_and_missing_keys(
    spark, spread_out
):
    keys = ["a", "b"]
    schema = "id int, a int, b string"
    rows = [
        (1, 1, "x"),
        (1, 1, "x"),
        (2, 2, "x"),
        (3, 1, None),
        (4, 1, None),
        (5, None, None),
        (None, 3, ""),
    ]
    incoming_df = spark.createDataFrame(rows, schema)
    existing_df = spark.createDataFrame(
        [(0, 2, "x"), (0, 2, "x"), (0, 1, None), (0, None, None), (0, 9, "y")], schema
    )
    range_order = [asc_nulls_last(name) for name in keys]
    for source_df, target_df, expected_count in (
        (incoming_df, existing_df, 4),
        (incoming_df, existing_df.limit(0), 5),
        (incoming_df.limit(0), existing_df, 0),
    ):
        expected = to_multiset(
            get_rows_to_insert(source_df, target_df, keys, ["id"]), "id", *keys
        )
        assert (
            to_multiset(
                get_rows_to_insert(source_df, target_df, keys, ["id"], range_order)
            )
            == expected
            and expected.total() == expected_count
        )
