"""Tests both matcher code paths against the serial reference implementation. All people and SSNs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from rollcall.model import FEED, SNAPSHOT
from rollcall.plans.matching import buckets
from rollcall.plans.matching.narrowing import narrow_leniently, narrow_strictly
from rollcall.plans.matching.near_names import near_matches
from rollcall.plans.matching.policies import LENIENT, STRICT
from rollcall.plans.matching.reservation import match
from rollcall.plans.matching.retry import find_retry_pairs
from rollcall.queries import matching, matching_sql
from tests.serial_matcher import run_inbound, match_serially
from tests.support import (
    MAY,
    arrow_table,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    create_duckdb,
    fetch,
)
from tests.tangled import generate_feed_and_snapshot

parametrize_policies = pytest.mark.parametrize(
    "policy", [LENIENT, STRICT], ids=lambda policy: policy.name
)

PERSON = {
    "recon_month": "202605",
    "processing_status": "P",
    "carrier_name": "QORV",
    "logical_id": "L1",
    "first_na": "Ana",
    "last_na": "Vale",
    "birth_dt": date(1980, 1, 1),
    "mbr_ssn_num": "900000001",
    "subscr_ssn_num": "900000001",
    "plan_cd": "A1",
}


def record(seq_num: int, **overrides) -> dict:
    return {**PERSON, "seq_num": seq_num, "cov_start_dt": date(2026, 1, 1), **overrides}


def stored(seq_num: int, **overrides) -> dict:
    return {**PERSON, "seq_num": seq_num, "cov_str_dt": date(2026, 1, 1), **overrides}


def assert_matches_serial_reference(tables, policy, **options) -> None:
    connection = create_duckdb(tables.root)
    serial_matches = match_serially(
        fetch(connection, "FROM carrier_feed"),
        fetch(connection, "FROM recon_snapshot"),
        policy.name,
    )
    expected = Counter(
        (
            feed_seq_num,
            snap_seq_num,
            result.tier,
            len(result.survivors) > 1,
            snap_seq_num == result.survivors[-1],
        )
        for feed_seq_num, result in serial_matches.items()
        for snap_seq_num in result.survivors
    )
    assert expected
    assert (
        to_multiset(
            match(tables.read(FEED), tables.read(SNAPSHOT), MAY, policy, **options)
        )
        == expected
    )


@parametrize_policies
def test_groups_within_fold_limit_match_serial_reference(folder_of, spread_out, policy):
    assert_matches_serial_reference(
        folder_of(generate_feed_and_snapshot(Random(2), 900)), policy
    )


@parametrize_policies
def test_groups_over_fold_limit_match_serial_reference(folder_of, policy):
    assert_matches_serial_reference(
        folder_of(generate_feed_and_snapshot(Random(3), 250)), policy, fold_limit=20
    )


@parametrize_policies
def test_duplicates_with_hot_ssn_are_matched_exactly(folder_of, policy):
    feed = [record(seq_num, mbr_ssn_num="000000000") for seq_num in range(5000)]
    snapshot = [
        stored(seq_num, mbr_ssn_num="000000000", plan_cd=f"A{seq_num % 2}")
        for seq_num in range(5000)
    ]
    tables = folder_of({FEED: feed, SNAPSHOT: snapshot})
    # The first record reserves every row with the same plan. Only the lenient policy lets the second match the rest.
    expected = {
        n: (1 - n % 2, True, n >= 4998)
        for n in range(5000)
        if n % 2 or policy is LENIENT
    }
    matches = match(tables.read(FEED), tables.read(SNAPSHOT), MAY, policy)
    assert (
        index_by_key(matches, "snap_seq_num", "feed_seq_num", "tied", "linked")
        == expected
    )


def test_long_conflict_chains_converge_in_few_iterations(folder_of, monkeypatch):
    """Each feed record's best candidate is the snapshot row assigned to the previous record."""
    calls = []
    original_choose = buckets._choose_at_once
    monkeypatch.setattr(
        buckets,
        "_choose_at_once",
        lambda *args: calls.append(1) or original_choose(*args),
    )
    feed, snapshot = [], []
    for chain_length in (501, 5000):
        for offset in range(chain_length):
            day = date(2000, 1, 1) + timedelta(offset)
            common_fields = {"carrier_name": str(chain_length), "cov_end_dt": day}
            feed.append(
                record(len(feed), cov_start_dt=day - timedelta(1), **common_fields)
            )
            snapshot.append(stored(len(snapshot), cov_str_dt=day, **common_fields))
    short_chain = (
        arrow_table(table, rows[:501]).to_pylist()
        for table, rows in ((FEED, feed), (SNAPSHOT, snapshot))
    )
    serial_matches = match_serially(*short_chain, LENIENT.name)
    assert [list(serial_matches[n].survivors) for n in range(501)] == [
        [n] for n in range(501)
    ]
    tables = folder_of({FEED: feed, SNAPSHOT: snapshot})
    matches = match(tables.read(FEED), tables.read(SNAPSHOT), MAY, LENIENT)
    assert to_multiset(matches) == Counter(
        (n, n, "SSN", False, True) for n in range(len(feed))
    )
    assert len(calls) <= 6


@parametrize_policies
def test_sweeps_in_small_chunks_match_serial_reference(folder_of, monkeypatch, policy):
    monkeypatch.setattr(buckets, "_PLAIN_PASSES", 1)
    monkeypatch.setattr("rollcall.plans.matching.sweeps.STRETCH_RECORDS", 30)
    assert_matches_serial_reference(
        folder_of(generate_feed_and_snapshot(Random(6), 150)), policy, fold_limit=5
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (LENIENT, {1: 1, 7: 3, 9: 3, 11: 4, 21: 5, 22: 6, 32: 7}),
        (STRICT, {1: 1, 7: 3, 9: 3, 21: 5}),
    ],
    ids=["lenient", "strict"],
)
def test_example_cases_produce_expected_matches(folder_of, policy, expected):
    cases = {
        "the earlier of two copies wins": ([record(1), record(2)], [stored(1)]),
        "tied rows are all taken": ([record(3)], [stored(7), stored(9)]),
        "an unknown ssn falls back to the claim": (
            [record(4, mbr_ssn_num="900000009", annuitant_num="K1")],
            [stored(11, claim_num="K1")],
        ),
        "the tier is chosen among the rows still free": (
            [record(5), record(6)],
            [stored(21), stored(22, mbr_ssn_num=None)],
        ),
        "a stage that nothing passes is skipped": (
            [record(7, plan_cd="Z9")],
            [stored(32), stored(33, cov_str_dt=date(2025, 1, 1))],
        ),
    }
    feed, snapshot = (
        [
            {**row, "carrier_name": name}
            for name, inputs in cases.items()
            for row in inputs[side]
        ]
        for side in (0, 1)
    )
    tables = folder_of({FEED: feed, SNAPSHOT: snapshot})
    matches = match(tables.read(FEED), tables.read(SNAPSHOT), MAY, policy)
    assert index_by_key(matches, "snap_seq_num", "feed_seq_num") == expected


@pytest.mark.parametrize(
    ("narrow", "sql"),
    [
        (narrow_leniently, matching_sql.LENIENT_NARROWING),
        (narrow_strictly, matching_sql.STRICT_NARROWING),
    ],
    ids=["lenient", "strict"],
)
def test_bucketed_narrowing_matches_pairwise_sql(folder_of, narrow, sql):
    tables = folder_of(generate_feed_and_snapshot(Random(4), 900))
    assert_matches_sql(
        narrow(tables.read(FEED), tables.read(SNAPSHOT), MAY, pair_limit=2),
        create_duckdb(tables.root),
        sql,
    )


def test_prefilter_for_large_subscriber_groups_keeps_all_fuzzy_matches(folder_of):
    rng = Random(5)

    def make_person() -> dict:
        first_name, last_name = (
            "".join(rng.choices("abcé", k=rng.randint(min_len, 7)))
            for min_len in (1, 0)
        )
        birth_date = date.fromordinal(720_000 + rng.randrange(4000))
        return {
            "first_na": first_name,
            "last_na": last_name,
            "birth_dt": birth_date,
            "mbr_ssn_num": None,
        }

    tables = folder_of(
        {
            FEED: [record(n, **make_person()) for n in range(600)],
            SNAPSHOT: [stored(n, **make_person()) for n in range(300)],
        }
    )
    matches = near_matches(tables.read(FEED), tables.read(SNAPSHOT), MAY)
    assert_matches_sql(
        matches, create_duckdb(tables.root), matching_sql.NEAR_MATCH_SUGGESTIONS
    )


def test_policy_comparison_lists_exactly_the_differences(spark, data_dir):
    connection = create_duckdb(data_dir)
    inputs = [fetch(connection, f"FROM {table.name}") for table in (FEED, SNAPSHOT)]
    strict, lenient = (
        {
            row["seq_num"]: (
                row["processing_status"],
                row["snap_rec_seq_num"],
                row["mul_match_sw"],
            )
            for row in run_inbound(*inputs, policy)[0]
        }
        for policy in ("strict", "lenient")
    )
    differing_seq_nums = [
        seq_num for seq_num in strict if strict[seq_num] != lenient[seq_num]
    ]
    expected = Counter(
        (seq_num, *strict[seq_num], *lenient[seq_num]) for seq_num in differing_seq_nums
    )
    assert to_multiset(matching.match_policy_comparison(spark, data_dir)) == expected


def test_retry_pairs_oldest_snapshot_rows_with_latest_feed_records(folder_of):
    reported = {
        "processing_status": "S",
        "recon_month": "202604",
        "cov_end_dt": date(9999, 12, 31),
    }
    feed = [
        record(1, **reported),
        record(2, **reported),
        record(3, birth_dt=date(1999, 1, 1), **reported),
    ]
    tables = folder_of({FEED: feed, SNAPSHOT: [stored(10), stored(20)]})
    inputs = tables.read(FEED), tables.read(SNAPSHOT)
    assert index_by_key(find_retry_pairs(*inputs), "snap_seq_num", "feed_seq_num") == {
        10: 3,
        20: 2,
    }
    assert index_by_key(
        find_retry_pairs(*inputs, with_birth_date=True), "snap_seq_num", "feed_seq_num"
    ) == {10: 2, 20: 1}
