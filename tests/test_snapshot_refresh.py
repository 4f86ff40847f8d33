"""Tests for refreshing the snapshot from the CDC stream. All people and SSNs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from rollcall.jobs.inbound import match_inbound
from rollcall.jobs.outbound import report_outbound
from rollcall.model import (
    CHANGE_LOG,
    FEED,
    MEMBERS,
    PLAN_CATALOG,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
)
from rollcall.plans.report import REPORT
from rollcall.queries import changes, changes_sql
from rollcall.streaming.snapshot_refresh import JOB, SnapshotRefresh
from tests.shuffles import incompressible_text, measure_shuffle_bytes
from tests.support import (
    RUN,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    create_duckdb,
    delete,
    messages,
    upsert,
)

NEW_YEAR = date(2026, 1, 1)
COMMON_FIELDS = {
    "recon_month": "202605",
    "processing_status": "P",
    "carrier_name": "QORV",
    "logical_id": "L1",
    "first_na": "Ana",
    "last_na": "Vale",
    "birth_dt": date(1970, 1, 1),
    "subscr_ssn_num": "900000001",
    "plan_cd": "A1",
}
# Person n has member ID n and seq_num n. Person 2 is a dependent on person 1's enrollment.
ENROLLMENT_IDS = {1: 11, 2: 11, 3: 13, 4: 14, 5: 15}
TABLES = {
    SNAPSHOT: [
        {
            **COMMON_FIELDS,
            "seq_num": n,
            "person_mbrsh_id": n,
            "appln_id": n,
            "mbr_ssn_num": f"{n}",
            "cov_str_dt": NEW_YEAR,
        }
        for n in ENROLLMENT_IDS
    ],
    SNAPSHOT_ORIGINS: [
        {"seq_num": n, "person_id": n, "plan_enrt_id": e}
        for n, e in ENROLLMENT_IDS.items()
    ],
    FEED: [
        {**COMMON_FIELDS, "seq_num": 1, "mbr_ssn_num": "5", "cov_start_dt": NEW_YEAR}
        | {"processing_status": "MI", "snap_rec_seq_num": 5}
    ],
    PLAN_CATALOG: [
        {"enrt_cd": "A1", "carrier_name": "QORV"},
        {"enrt_cd": "B2", "carrier_name": "ZELM"},
    ],
    MEMBERS: [{"person_mbrsh_id": 6, "person_id": 6, "appln_id": 6}],
}


def make_enrollment_change(lsn: int, person_id: int, plan_code: str) -> str:
    values = {
        "person_id": person_id,
        "appln_id": person_id,
        "plan_cd": plan_code,
        "cov_start_dt": 20_485,
        "status": "ACT",
    }
    return upsert("plan_enrollment", lsn, 10 + person_id, **values)


def person(lsn: int, person_id: int, last_name: str = "Vale") -> str:
    return upsert(
        "person",
        lsn,
        person_id,
        first_name="Ana",
        last_name=last_name,
        birth_date=0,
        ssn=f"{person_id}",
    )


CHANGES = [
    *(
        make_enrollment_change(1, 1, "B2"),
        make_enrollment_change(2, 4, "??"),
        make_enrollment_change(3, 6, "A1"),
        make_enrollment_change(4, 7, "A1"),
    ),
    *(
        upsert("application", 5, 5, logical_id="L5"),
        person(6, 7),
        make_enrollment_change(7, 3, "A1"),
    ),
    *(person(8, 3), person(9, 6), person(10, 5, "Ost")),
    delete("plan_enrollment", 11, 13),
]


@pytest.mark.parametrize(
    "batch_ends",
    [[11], [7, 10, 11], range(1, 12)],
    ids=["one_batch", "three_batches", "a_batch_per_message"],
)
def test_active_rows_and_report_are_independent_of_batch_boundaries(
    warehouse_of, folder_of, batch_ends
):
    warehouse = warehouse_of(TABLES)
    refresh = SnapshotRefresh(RUN)
    job = refresh.follow(
        warehouse, folder_of({CHANGE_LOG: messages(*CHANGES)}).read(CHANGE_LOG)
    )
    for batch_id, (prev_end, end) in enumerate(
        zip([0, *batch_ends], batch_ends, strict=False)
    ):
        job.apply(
            job.rows.filter(f"msg_seq > {prev_end} AND msg_seq <= {end}"), batch_id
        )

    active_df = warehouse.read(SNAPSHOT).filter("processing_status <> 'O'")
    assert index_by_key(
        active_df,
        "person_mbrsh_id",
        "carrier_name",
        "cov_str_dt",
        "last_na",
        "logical_id",
    ) == {
        1: ("ZELM", date(2026, 2, 1), "Vale", "L1"),
        2: ("ZELM", NEW_YEAR, "Vale", "L1"),
        5: ("QORV", NEW_YEAR, "Ost", "L5"),
        6: ("QORV", date(2026, 2, 1), "Vale", None),
    }
    skipped_df = refresh.lineages.read(warehouse).dropna(subset="set_aside")
    assert index_by_key(skipped_df, "lineage", "set_aside") == {
        4: "UNKNOWN_PLAN",
        17: "UNKNOWN_MEMBER",
    }
    assert to_multiset(
        warehouse.read(FEED), "processing_status", "snap_rec_seq_num"
    ) == Counter([("P", None)])

    match_inbound(warehouse, RUN, write_back=False)
    report_outbound(warehouse, RUN)
    assert index_by_key(
        warehouse.read(REPORT), "person_mbrsh_id", "subscr_id_match_flag"
    ) == {1: "F", 2: "F", 5: "M", 6: "F"}
    assert to_multiset(
        warehouse.read(SNAPSHOT).filter("seq_num <= 5"), "processing_status"
    ) == Counter({("O",): 5})


def test_refreshed_active_rows_match_replicas_and_plan_catalog(spark, sample_dir):
    refreshed_df = changes.snapshot_refresh_from_changes(spark, sample_dir)
    connection = create_duckdb(sample_dir)
    connection.register("refreshed", refreshed_df.toArrow())
    connection.execute(f"CREATE TABLE replica AS {changes_sql.CHANGE_REPLICA_STREAM}")
    assert set(to_multiset(refreshed_df, "seq_num").values()) == {1}
    expected_sql = """
        SELECT s.person_mbrsh_id, o.plan_enrt_id, e.plan_cd,
               if(e.person_id = o.person_id, e.cov_start_dt, s.cov_str_dt) AS cov_str_dt, p.last_name[:30] AS last_na
        FROM recon_snapshot s JOIN snapshot_origin o USING (seq_num)
        JOIN replica e ON e.table_name = 'plan_enrollment' AND e.id = o.plan_enrt_id
        JOIN replica p ON p.table_name = 'person' AND p.id = o.person_id
        WHERE recon_month = '202605' AND processing_status IS DISTINCT FROM 'O'
          AND e.status IN ('ACT', 'DEN_INI', 'CNC', 'SUSP') AND (e.cov_end_dt >= '2019-05-01') IS NOT FALSE
          AND (e.plan_cd IS NOT DISTINCT FROM s.plan_cd
               OR (SELECT count(DISTINCT c.carrier_name) FROM plan_catalog c WHERE enrt_cd = e.plan_cd) = 1)
    """
    actual_sql = """
        SELECT person_mbrsh_id, plan_enrt_id, plan_cd, cov_str_dt, last_na FROM refreshed
        WHERE processing_status IS DISTINCT FROM 'O'
          AND plan_enrt_id IN (SELECT id FROM replica WHERE table_name = 'plan_enrollment')
          AND person_id IN (SELECT id FROM replica WHERE table_name = 'person')
          AND plan_enrt_id IN (SELECT plan_enrt_id FROM refreshed WHERE batch_run_id IS DISTINCT FROM 1003)
    """
    assert_matches_sql(
        spark.createDataFrame(connection.sql(actual_sql).to_arrow_table()),
        connection,
        expected_sql,
    )
    inserted_plans_sql = (
        f"SELECT plan_cd, carrier_name FROM refreshed WHERE created_by = '{JOB}'"
    )
    known_plans_sql = "SELECT enrt_cd, carrier_name FROM plan_catalog UNION SELECT plan_cd, carrier_name FROM recon_snapshot"
    assert (
        connection.sql(inserted_plans_sql).fetchall()
        and not connection.sql(
            f"{inserted_plans_sql} EXCEPT ({known_plans_sql})"
        ).fetchall()
    )


def test_rows_unaffected_by_batch_are_not_shuffled(
    spark, warehouse_of, folder_of, spread_out
):
    unaffected_rows = [
        {**COMMON_FIELDS, "seq_num": n, "comments": incompressible_text(n, 10_000)}
        for n in range(100, 300)
    ]
    warehouse = warehouse_of(TABLES | {SNAPSHOT: TABLES[SNAPSHOT] + unaffected_rows})
    change_log_df = folder_of({CHANGE_LOG: messages(person(1, 5, "Ost"))}).read(
        CHANGE_LOG
    )
    job = SnapshotRefresh(RUN).follow(warehouse, change_log_df)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: job.apply(job.rows, 0))
        < 0.2 * 200 * 10_000
    )
    statuses = to_multiset(warehouse.read(SNAPSHOT), "processing_status", "last_na")
    assert statuses == {("P", "Vale"): 204, ("O", "Vale"): 1, ("P", "Ost"): 1}
