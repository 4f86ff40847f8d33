"""Tests for snapshot tie-breaking and fallback rules, with hard-coded expected values. All people are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from rollcall.jobs.analyses import source_drift
from rollcall.jobs.assembly import assemble_sources
from rollcall.jobs.master_snapshot import take_snapshot
from rollcall.jobs.month_load import load_month
from rollcall.model import (
    CODES,
    CONTACTS,
    MEMBER_KEY,
    MEMBERS,
    PROFILES,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
    SPANS,
)
from rollcall.plans.codes import CodeLookup
from rollcall.plans.coverage import get_enrolled_plans
from rollcall.plans.history_snapshot import (
    build_history_rows,
    get_home_phones_and_emails,
    get_member_addresses,
)
from rollcall.plans.month_snapshot import get_current_identities, get_own_addresses
from rollcall.plans.normalized import LINKED_KINDS
from rollcall.sources.warehouse import ReplacePartitions, Warehouse
from tests.support import MAY, RUN, to_multiset, index_by_key, make_covered_member

YES, NO, HOME, MAILING = 1, 2, 3, 4
CODE_ROWS = [
    {"reference_data_id": code_id, "reference_code": code}
    for code_id, code in enumerate(
        ["YES", "NO", "HOME_ADDRESS", "MAILING_ADDRESS"], start=1
    )
]
EARLY = datetime(2020, 1, 1)
LATE = datetime(2024, 1, 1)


def versions(
    id_column: str, kind: str, rows_by_member: dict[int, list[dict]]
) -> list[dict]:
    rows = [
        {MEMBER_KEY: member_id, "kind": kind, **row}
        for member_id, member_rows in rows_by_member.items()
        for row in member_rows
    ]
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows)]


def test_current_name_prefers_null_start_date_then_latest_update(folder_of):
    def make_name(last_name: str, start=None, **values) -> dict:
        return {"last_name": last_name, "effective_start_date": start, **values}

    names = {
        1: [make_name("no start"), make_name("dated", LATE)],
        2: [
            make_name("changed", LATE, update_datetime=EARLY),
            make_name("never changed", LATE),
        ],
        3: [
            make_name("current", EARLY),
            make_name("ends some day", LATE, effective_end_date=datetime(2999, 1, 1)),
        ],
        4: [
            make_name("current", EARLY),
            make_name("fact ended", LATE, detail_end_date=LATE),
        ],
    }
    identities_df = get_current_identities(
        folder_of({PROFILES: versions("profile_id", "NAME", names)}).read(PROFILES)
    )
    assert index_by_key(identities_df, MEMBER_KEY, "last_na") == {
        1: "no start",
        2: "changed",
        3: "current",
        4: "current",
    }


def test_mailing_and_home_addresses_fall_back_to_any_current_address(folder_of):
    def make_address(city: str, is_mailing: int | None, start: datetime) -> dict:
        return {
            "city": city,
            "is_mailing_address_code": is_mailing,
            "effective_start_date": start,
        }

    addresses = {
        1: [make_address("Box", YES, EARLY), make_address("House", NO, LATE)],
        2: [make_address("Box", YES, LATE)],
        3: [make_address("Old", NO, EARLY), make_address("New", None, LATE)],
    }
    tables = folder_of(
        {CODES: CODE_ROWS, CONTACTS: versions("contact_id", "ADDRESS", addresses)}
    )
    actual = index_by_key(
        get_own_addresses(tables.read(CONTACTS), CodeLookup(tables.read(CODES))),
        MEMBER_KEY,
        "city_na",
        "home_city_na",
    )
    assert actual == {1: ("Box", "House"), 2: ("Box", "Box"), 3: ("New", "New")}


def test_dependent_living_with_primary_never_falls_back_to_own_address(folder_of):
    households = {1: (1, YES), 2: (1, NO), 3: (1, NO), 4: (2, YES), 5: (2, NO)}
    addresses = {
        1: [{"city": "Head", "type_code": HOME, "same_as_mailing_code": YES}],
        2: [{"city": "Own", "type_code": MAILING}],
        3: [{"city": "Own", "type_code": HOME}],
        5: [{"city": "Own", "type_code": MAILING}],
    }
    lives_with_primary = {
        2: [{"itprwy_code": YES}],
        3: [{"itprwy_code": NO}],
        5: [{"itprwy_code": YES}],
    }
    rows = {
        CODES: CODE_ROWS,
        MEMBERS: [
            {
                MEMBER_KEY: n,
                "appln_id": appln_id,
                "is_primary_application_code": is_primary,
            }
            for n, (appln_id, is_primary) in households.items()
        ],
        PROFILES: versions("profile_id", "ATTR", lives_with_primary),
        CONTACTS: versions("contact_id", "ADDRESS", addresses),
    }
    actual = index_by_key(
        get_member_addresses(folder_of(rows)), MEMBER_KEY, "city_na", "home_city_na"
    )
    assert actual == {
        1: ("Head", "Head"),
        2: ("Head", "Head"),
        3: (None, "Own"),
        4: (None, None),
        5: (None, None),
    }


def test_contacts_prefer_primary_home_phone_and_latest_active_email(folder_of):
    home_phone_code = {"reference_data_id": 5, "reference_code": "HOME_PHONE"}

    def make_phone(number: str, is_primary: int | None) -> dict:
        return {"phone_number": number, "type_code": 5, "is_primary_code": is_primary}

    def make_email(address: str, **values) -> dict:
        return {"kind": "EMAIL", "email": address, **values}

    contacts = {
        1: [
            make_phone("5550101", YES),
            make_phone("5550102", NO),
            make_email("old@example.org"),
            make_email("new@example.org"),
        ],
        2: [
            make_phone("5550103", NO),
            make_phone("5550104", None),
            make_email("ended@example.org", effective_end_date=LATE),
        ],
        3: [make_phone("5550105", NO), make_phone("555-0106", YES)],
    }
    tables = folder_of(
        {
            CODES: [*CODE_ROWS, home_phone_code],
            CONTACTS: versions("contact_id", "PHONE", contacts),
        }
    )
    selected_df = get_home_phones_and_emails(
        tables.read(CONTACTS), CodeLookup(tables.read(CODES))
    )
    actual = index_by_key(selected_df, MEMBER_KEY, "phone_num", "email")
    assert actual == {
        1: (5550101, "new@example.org"),
        2: (5550103, None),
        3: (None, None),
    }


def test_history_includes_members_without_attributes_but_not_with_only_expired_attributes(
    folder_of,
):
    rows = make_covered_member(
        {MEMBER_KEY: 2, "kind": "ATTR", "effective_end_date": EARLY}
    )
    for table in (MEMBERS, SPANS):
        rows[table].append(rows[table][0] | {MEMBER_KEY: 2})
    rows[SPANS][1]["span_id"] = 2
    tables = folder_of(rows)
    history_df = build_history_rows(
        tables, get_enrolled_plans(tables, RUN.recon_date), RUN, "test"
    )
    assert index_by_key(history_df, MEMBER_KEY, "mbr_ssn_num", "sex_cd") == {
        1: (None, "U")
    }


@pytest.mark.parametrize(
    "take",
    [load_month, lambda *args: take_snapshot(*args, "QORV")],
    ids=["month", "history"],
)
def test_new_snapshot_has_no_drift_and_source_edit_counts_as_changed(
    warehouse_of, folder_of, take
):
    names = [
        {"kind": "NAME", "last_name": "Vale", "effective_end_date": EARLY},
        {"kind": "NAME", "last_name": "Wren"},
    ]
    reported_row = {
        "seq_num": 1,
        "recon_month": MAY.key,
        "processing_status": "I",
        "carrier_name": "QORV",
    }
    warehouse = warehouse_of({**make_covered_member(*names), SNAPSHOT: [reported_row]})
    take(warehouse, RUN)
    assert index_by_key(
        source_drift(warehouse, MAY), "carrier_name", "coverages", "drift_pct"
    ) == {"QORV": (1, 0)}
    assert take is load_month or list(
        to_multiset(warehouse.read(SNAPSHOT_ORIGINS))
    ) == [(2, 1, None)]

    warehouse.load(
        folder_of(make_covered_member(names[0], names[1] | {"last_name": "Ost"})),
        PROFILES,
    )
    assert index_by_key(
        source_drift(warehouse, MAY), "carrier_name", "coverages", "changed"
    ) == {"QORV": (1, 1)}


@pytest.mark.parametrize(
    ("later_job", "later_batch", "status", "dropped"),
    [
        ("DESK-FIX", None, "P", 2),
        ("SNAPSHOT-LOAD", 2, "P", 2),
        ("rollcall.master_snapshot", 2, "P", 2),
        ("rollcall.master_snapshot", 2, "I", 1),
        ("rollcall.month_load", 2, "P", 1),
    ],
)
def test_deleted_span_counts_as_dropped_unless_omitted_by_full_load(
    folder_of, later_job, later_batch, status, dropped
):
    base_row = {
        "recon_month": MAY.key,
        "carrier_name": "qorv",
        "processing_status": status,
    }
    initial_row = {
        **base_row,
        "seq_num": 1,
        MEMBER_KEY: 1,
        "created_by": "SNAPSHOT-LOAD",
        "batch_run_id": 1,
    }
    later_row = {
        **base_row,
        "seq_num": 2,
        MEMBER_KEY: 2,
        "created_by": later_job,
        "batch_run_id": later_batch,
    }
    drift_df = source_drift(folder_of({SNAPSHOT: [initial_row, later_row]}), MAY)
    assert index_by_key(drift_df, "carrier_name", "coverages", "dropped") == {
        "QORV": (dropped, dropped)
    }


def test_orphaned_link_is_not_current_and_other_profile_kinds_are_preserved(
    spark, warehouse_of, tmp_path
):
    source = Warehouse(spark, str(tmp_path / "normalized"))
    name_kind = LINKED_KINDS[0]
    links_df = name_kind.links.literal(
        spark, [(1, 7, 10, "2020-01-01T00:00:00", None), (2, 7, 11, None, None)]
    )
    details_df = name_kind.details.literal(
        spark, [(10, None, None, None, "Ana", None, "Vale")]
    )
    source.commit(
        ReplacePartitions(name_kind.links, links_df),
        ReplacePartitions(name_kind.details, details_df),
    )
    warehouse = warehouse_of(
        {
            PROFILES: [
                {"profile_id": 8, "kind": "NAME"},
                {"profile_id": 9, "kind": "ORG"},
            ]
        }
    )

    assert assemble_sources(warehouse, source)["missing_details"] == 1
    assert index_by_key(warehouse.read(PROFILES), "profile_id", "kind") == {
        1: "NAME",
        2: "NAME",
        9: "ORG",
    }
    assert index_by_key(
        get_current_identities(warehouse.read(PROFILES)), MEMBER_KEY, "last_na"
    ) == {7: "Vale"}
