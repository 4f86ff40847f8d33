"""Test the four batch jobs against a reference cycle built from SQL and the serial matcher."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from rollcall.jobs import inbound
from rollcall.jobs.cycle import reconcile
from rollcall.jobs.master_snapshot import SNAPSHOT_AUDIT, take_snapshot
from rollcall.jobs.outbound import report_outbound
from rollcall.model import ENROLLMENTS, FEED, SNAPSHOT, SPANS
from rollcall.plans.matching.policies import STRICT
from rollcall.plans.report import FLAG_COLUMNS, HEADER_COLUMNS, PLAN_COUNTS, REPORT
from rollcall.queries import cycle, cycle_sql, history, history_sql, matching_sql
from rollcall.queries.context import create_cycle_run
from rollcall.sources.tables import ParquetFolder
from rollcall.sources.warehouse import Warehouse
from tests.serial_matcher import run_inbound
from tests.support import (
    RUN,
    RUN_COLUMNS,
    arrow_table,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    make_covered_member,
    create_duckdb,
    fetch,
)


def run_serial_inbound(connection, policy: str) -> tuple[list[dict], list[dict]]:
    return run_inbound(
        *(fetch(connection, f"FROM {table.name}") for table in (FEED, SNAPSHOT)), policy
    )


def replace_table(connection, table, rows: list[dict]) -> None:
    projected_rows = [{name: row[name] for name in table.columns} for row in rows]
    connection.register("replacement", arrow_table(table, projected_rows))
    connection.execute(f"CREATE OR REPLACE TABLE {table.name} AS FROM replacement")


def apply_inbound(connection, policy: str) -> None:
    feed, snapshot = run_serial_inbound(connection, policy)
    replace_table(connection, SNAPSHOT, snapshot)
    replace_table(connection, FEED, [row for row in feed if "tier" in row])
    connection.execute(f"""
        UPDATE plan_enrt t SET issuer_assigned_subscriber_id = w.issuer_assigned_subscriber_id
        FROM ({matching_sql.SUBSCRIBER_ID_WRITE_BACK}) w WHERE w.plan_enrt_id = t.plan_enrt_id;
        UPDATE coverage_span t SET issuer_assigned_member_id = w.issuer_assigned_member_id
        FROM ({matching_sql.MEMBER_ID_WRITE_BACK}) w WHERE w.span_id = t.span_id
    """)
    replace_table(connection, FEED, feed)


def expected_reconciliation(data_dir: str):
    """Return a DuckDB connection holding the expected tables and report after a full cycle."""
    connection = create_duckdb(data_dir)
    connection.execute(f"""
        CREATE TABLE added AS {cycle_sql.MASTER_SNAPSHOT_ROWS};
        UPDATE recon_snapshot SET processing_status = 'O'
        WHERE {matching_sql.IS_PENDING} AND carrier_name {cycle_sql.IS_CARRIER_DUE};
        INSERT INTO recon_snapshot BY NAME FROM added
    """)
    apply_inbound(connection, "lenient")
    connection.execute(f"""
        CREATE TABLE retried AS {cycle_sql.UNMATCHED_REPROCESS_BATCH};
        UPDATE recon_snapshot t SET matched_sw = r.matched_sw, mul_match_sw = r.mul_match_sw,
               subscr_id = r.subscr_id, mbr_id = r.mbr_id FROM retried r WHERE r.seq_num = t.seq_num;
        UPDATE carrier_feed t SET processing_status = 'P', snap_rec_seq_num = r.seq_num
        FROM retried r WHERE r.feed_seq_num = t.seq_num;
        CREATE TABLE report AS {cycle_sql.OUTBOUND_REPORT_BATCH};
        UPDATE carrier_feed SET processing_status = 'S' WHERE seq_num IN (SELECT feed_seq_num FROM report);
        UPDATE recon_snapshot SET processing_status = 'I' WHERE seq_num IN (SELECT snap_rec_seq_num FROM report)
    """)
    return connection


def assert_same_tables(warehouse: Warehouse, connection) -> None:
    for table in (SNAPSHOT, FEED, ENROLLMENTS, SPANS):
        df = warehouse.read(table).drop(*RUN_COLUMNS)
        assert_matches_sql(
            df, connection, f"SELECT {', '.join(df.columns)} FROM {table.name}"
        )


def test_history_snapshot(spark, data_dir):
    history_df = history.history_snapshot(spark, data_dir)
    assert_matches_sql(
        history_df.drop(*RUN_COLUMNS),
        create_duckdb(data_dir),
        history_sql.HISTORY_SNAPSHOT_ROWS,
    )


def test_master_snapshot_inserts_each_coverage_once_with_same_audit_values(
    spark, tangled_dir
):
    snapshot_df = cycle.master_snapshot_batch(spark, tangled_dir)
    assert_matches_sql(
        snapshot_df.drop(*RUN_COLUMNS),
        create_duckdb(tangled_dir),
        cycle_sql.MASTER_SNAPSHOT_ROWS,
    )
    (audit_values,) = to_multiset(snapshot_df, *RUN_COLUMNS)
    assert None not in audit_values


def test_member_with_a_billion_version_combinations_yields_one_row(warehouse_of):
    names = [
        {"kind": "NAME", "first_name": f"n{(i + 7) % 1000:03}"} for i in range(1000)
    ]
    offices = [{"kind": "ORG", "organization_code": str(i)} for i in range(1000)]
    warehouse = warehouse_of(
        make_covered_member(*names, *offices, *[{"kind": "RELATION"}] * 1000)
    )
    take_snapshot(warehouse, RUN, carrier="QORV")
    assert index_by_key(warehouse.read(SNAPSHOT), "seq_num", "first_na") == {1: "n000"}


def test_carrier_rerun_supersedes_previous_run(spark, tangled_dir):
    audit_df = cycle.carrier_snapshot_rerun(spark, tangled_dir)
    assert_matches_sql(
        audit_df.drop("snapshot_run_dt"),
        create_duckdb(tangled_dir),
        cycle_sql.CARRIER_RERUN_COUNTS,
    )


def test_empty_snapshot_run_writes_audit_record(warehouse):
    assert take_snapshot(warehouse, RUN, carrier="NONE") == {
        "obsoleted": 0,
        "inserted": 0,
    }
    audit = to_multiset(
        warehouse.read(SNAPSHOT_AUDIT),
        "carrier_name",
        "source",
        "inserted_rows",
        "snapshot_run_dt",
    )
    assert audit == Counter([("NONE", "BATCH-PARAM", 0, RUN.started_at.date())])


@pytest.mark.parametrize(
    ("query", "policy"),
    [
        (cycle.inbound_match_batch, "lenient"),
        (cycle.inbound_match_strict_batch, "strict"),
    ],
)
def test_inbound_outcomes(spark, sample_dir, query, policy):
    result, (feed, _) = query(spark, sample_dir), run_serial_inbound(
        create_duckdb(sample_dir), policy
    )
    assert to_multiset(result) == Counter(
        tuple(row[name] for name in result.columns) for row in feed if "tier" in row
    )


def test_snapshot_match_update(spark, tangled_dir):
    result = cycle.snapshot_match_update(spark, tangled_dir)
    expected_rows = [
        row
        for row in run_serial_inbound(create_duckdb(tangled_dir), "lenient")[1]
        if row["recon_month"] == "202605"
    ]
    assert to_multiset(result) == Counter(
        tuple(row.get(name) for name in result.columns) for row in expected_rows
    )


def test_strict_inbound_writes_all_tables_and_sets_audit_columns_only_on_changed_rows(
    spark, warehouse, tangled_dir
):
    warehouse.load(ParquetFolder(spark, tangled_dir), *cycle.CYCLE_TABLES)
    counts = inbound.match_inbound(warehouse, RUN, STRICT)
    expected_db = create_duckdb(tangled_dir)
    validation_sql = matching_sql.FEED_MANDATORY_VALIDATION
    rejected_sql = f"SELECT seq_num, missing_fields FROM ({validation_sql}) WHERE processing_status = 'R'"
    assert_matches_sql(
        warehouse.read(inbound.FEED_ERRORS).select("seq_num", "missing_fields"),
        expected_db,
        rejected_sql,
    )
    assert counts["rejected"] == len(fetch(expected_db, rejected_sql))

    expected_db.execute("CREATE TABLE feed_before AS FROM carrier_feed")
    apply_inbound(expected_db, "strict")
    assert_same_tables(warehouse, expected_db)
    updated_df = (
        warehouse.read(FEED).filter(f"updated_by = '{inbound.JOB}'").select("seq_num")
    )
    assert_matches_sql(
        updated_df,
        expected_db,
        "SELECT seq_num FROM (FROM carrier_feed EXCEPT FROM feed_before)",
    )


@pytest.mark.parametrize(("close_linked", "linked_status"), [(True, "I"), (False, "P")])
def test_report_optionally_closes_linked_rows_and_leaves_unlinked_ties_open(
    warehouse_of, close_linked, linked_status
):
    pending = {"recon_month": "202605", "processing_status": "P"}
    match_flags = {1: {"matched_sw": "Y"}, 2: {"mul_match_sw": "Y"}, 3: {}}
    snapshot = [
        {**pending, **flags, "seq_num": seq_num}
        for seq_num, flags in match_flags.items()
    ]
    warehouse = warehouse_of(
        {SNAPSHOT: snapshot, FEED: [{**pending, "seq_num": 1, "snap_rec_seq_num": 1}]}
    )
    assert report_outbound(warehouse, RUN, close_linked) == {"reported": 2}
    assert index_by_key(warehouse.read(SNAPSHOT), "seq_num", "processing_status") == {
        1: linked_status,
        2: "P",
        3: "I",
    }
    assert report_outbound(warehouse, RUN, close_linked) == {"reported": 0}


def test_full_cycle_produces_expected_report(spark, sample_dir):
    report_sql = """
        SELECT r.*, s.plan_cd AS snap_plan_cd, s.cov_str_dt AS snap_cov_str_dt
        FROM report r LEFT JOIN recon_snapshot s ON s.seq_num = r.snap_rec_seq_num
    """
    assert_matches_sql(
        cycle.monthly_reconciliation(spark, sample_dir),
        expected_reconciliation(sample_dir),
        report_sql,
    )


def test_cycle_restarted_twice_matches_uninterrupted_run(
    spark, warehouse, tangled_dir, monkeypatch
):
    warehouse.load(ParquetFolder(spark, tangled_dir), *cycle.CYCLE_TABLES)
    monkeypatch.setattr(cycle, "working_copy", lambda *_: warehouse)
    counts_df = cycle.monthly_reconciliation_restart(spark, tangled_dir)
    final_warehouse = Warehouse(spark, warehouse.root)
    expected_db = expected_reconciliation(tangled_dir)

    assert final_warehouse.version == warehouse.version + 5
    assert (
        sum(f"/{REPORT.name}/" in folder for folder in final_warehouse.unused_folders())
        == 1
    )
    assert (
        sum(
            f"/{inbound.MATCH_LOG.name}/" in folder
            for folder in final_warehouse.unused_folders()
        )
        == 1
    )
    assert_same_tables(final_warehouse, expected_db)
    assert_matches_sql(
        final_warehouse.read(REPORT).select(*HEADER_COLUMNS, *FLAG_COLUMNS),
        expected_db,
        "FROM report",
    )
    assert_matches_sql(
        final_warehouse.read(PLAN_COUNTS), expected_db, cycle_sql.PLAN_ENROLLMENT_COUNTS
    )
    assert set(to_multiset(final_warehouse.read(REPORT), "report_id").values()) == {1}
    audit = to_multiset(final_warehouse.read(SNAPSHOT_AUDIT), "carrier_name", "source")
    assert audit == Counter(
        (carrier, "INBOUND-FILE") for carrier in ("QORV", "VYNX", "ZELM")
    )
    status_counts_sql = """
        SELECT *, count(*) AS row_count FROM (
            SELECT 'snapshot' AS table_name, recon_month, processing_status AS status FROM recon_snapshot
            UNION ALL SELECT 'feed', recon_month, processing_status FROM carrier_feed
            UNION ALL SELECT 'report', recon_month, subscr_id_match_flag FROM report
        ) GROUP BY ALL
    """
    assert_matches_sql(counts_df, expected_db, status_counts_sql)

    assert reconcile(final_warehouse, create_cycle_run()) == {}
    with pytest.raises(ValueError, match="another batch id"):
        reconcile(final_warehouse, create_cycle_run(), carrier="QORV")
    assert final_warehouse.version == warehouse.version + 5
    assert report_outbound(final_warehouse, create_cycle_run()) == {"reported": 0}


def test_backlog_matches_per_month_and_skips_requeued_records(warehouse_of):
    # This person and SSN are synthetic.
    person = {
        "processing_status": "P",
        "carrier_name": "QORV",
        "first_na": "Ana",
        "birth_dt": date(1980, 1, 1),
    }
    person |= dict.fromkeys(("mbr_ssn_num", "subscr_ssn_num"), "900000001")
    feed = [
        {"recon_month": "202605", "snap_rec_seq_num": 77},
        {"recon_month": "202605"},
        {"recon_month": "202605"},
        {"recon_month": "202604"},
        {"recon_month": "202604", "first_na": " "},
        {"recon_month": "202603"},
        {"recon_month": "202613"},
    ]
    feed = [
        {**person, **row, "seq_num": i, "cov_start_dt": date(2026, 4, 1)}
        for i, row in enumerate(feed)
    ]
    snapshot = [
        {**person, "seq_num": i, "recon_month": key}
        for i, key in enumerate(["202605", "202604", "202604"])
    ]
    warehouse = warehouse_of({FEED: feed, SNAPSHOT: snapshot})

    assert inbound.match_backlog(warehouse, 1, latest_only=True).collect() == [
        ("202605", True, 2, 1, 0, 1, 0, 0, 1)
    ]
    assert sorted(inbound.match_backlog(warehouse, 2).collect()) == [
        ("202603", False, 1, 0, 0, 0, 0, 1, 0),
        ("202604", False, 2, 2, 1, 0, 1, 0, 0),
        ("202605", True, 1, 0, 0, 0, 0, 0, 1),
    ]
    outcomes = [
        ("P", 77),
        ("MI", 0),
        ("P", None),
        ("MI", 2),
        ("R", None),
        ("NM", None),
        ("P", None),
    ]
    assert index_by_key(
        warehouse.read(FEED), "seq_num", "processing_status", "snap_rec_seq_num"
    ) == dict(enumerate(outcomes))


def test_empty_backlog_is_logged_without_committing(warehouse, caplog):
    assert inbound.match_backlog(warehouse, 1).collect() == []
    assert "no record is waiting" in caplog.text and warehouse.version == 0
