"""Tests for loading, validation, rollback, ingestion and delivery. All people and SSNs are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from rollcall.jobs import delivery, ingest, maintenance
from rollcall.jobs.outbound import report_outbound
from rollcall.model import CONTACTS, FEED, FILE_LINES, PROFILES, SNAPSHOT
from rollcall.plans.report import REPORT
from rollcall.queries import cycle, cycle_sql, month, month_sql
from rollcall.sources.carrier_files import FILE_KEY, read_carrier_files
from rollcall.sources.exports import read_export
from rollcall.sources.tables import ParquetFolder
from rollcall.sources.warehouse import Warehouse
from tests.support import (
    MAY,
    RUN,
    RUN_COLUMNS,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    make_covered_member,
    create_duckdb,
    make_carrier_line,
)

STORED = [
    {"seq_num": 1, "recon_month": "202604", "batch_run_id": 1001},
    {"seq_num": 2, "recon_month": None, "batch_run_id": 1001},
    {
        "seq_num": 3,
        "recon_month": "202605",
        "batch_run_id": None,
        "processing_status": "I",
    },
    {
        "seq_num": 4,
        "recon_month": "202605",
        "batch_run_id": 1001,
        "processing_status": "P",
    },
]
ONE_MEMBER = {
    **make_covered_member({"kind": "NAME", "last_name": "é" * 31}),
    SNAPSHOT: STORED,
}


def stored_seq_nums(warehouse: Warehouse) -> list[int]:
    return sorted(
        row.seq_num
        for row in Warehouse(warehouse.spark, warehouse.root).read(SNAPSHOT).collect()
    )


def test_month_snapshot_matches_reference_sql(spark, data_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (overlaid),
               (SELECT max(seq_num) FROM recon_snapshot) + row_number() OVER (ORDER BY person_mbrsh_id) AS seq_num
        FROM ({month_sql.MONTH_SNAPSHOT_ROWS})
    """
    snapshot_df = month.month_snapshot_load(spark, data_dir)
    assert_matches_sql(
        snapshot_df.drop(*RUN_COLUMNS), create_duckdb(data_dir), expected_sql
    )
    (run_metadata,) = to_multiset(snapshot_df, *RUN_COLUMNS)
    assert None not in run_metadata


def test_rollback_removes_one_batch_without_reusing_sequence_numbers(warehouse_of):
    warehouse = warehouse_of({SNAPSHOT: STORED})
    assert maintenance.roll_back(
        warehouse, MAY, 1001, preview=True
    ) == maintenance.RollbackResult(1, 1)
    assert maintenance.roll_back(warehouse, MAY, 1001) == maintenance.RollbackResult(
        1, 0
    )
    assert maintenance.roll_back(warehouse, MAY, 1001) == maintenance.RollbackResult(
        0, 0
    )
    assert stored_seq_nums(warehouse) == [1, 2, 3]
    assert warehouse.next_number(SNAPSHOT) == 5


@pytest.mark.parametrize(
    "job",
    [
        lambda w: maintenance.merge_feed(w, RUN),
        lambda w: maintenance.mark_obsolete(w, MAY, ["QORV"]),
    ],
    ids=["merge_feed", "mark_obsolete"],
)
def test_update_is_idempotent_and_does_not_rewrite_other_partitions(
    spark, warehouse, tangled_dir, job
):
    warehouse.load(ParquetFolder(spark, tangled_dir), FEED, SNAPSHOT)
    other_partition_files = set(
        warehouse.read(SNAPSHOT, ["202603", "202604", None]).inputFiles()
    )
    assert job(warehouse) > 0
    first_run_rows = to_multiset(warehouse.read(SNAPSHOT))
    job(warehouse)
    assert to_multiset(warehouse.read(SNAPSHOT)) == first_run_rows
    assert other_partition_files < set(warehouse.read(SNAPSHOT).inputFiles())


def test_only_pending_rows_block_an_insert(warehouse_of, folder_of):
    def make_row(seq_num: int, member_id: int, status: str) -> dict:
        coverage = {
            "recon_month": "202605",
            "plan_cd": "A1",
            "cov_str_dt": date(2026, 1, 1),
        }
        return {
            "seq_num": seq_num,
            "person_mbrsh_id": member_id,
            "processing_status": status,
            **coverage,
        }

    warehouse = warehouse_of({SNAPSHOT: [make_row(1, 1, "P"), make_row(2, 2, "O")]})
    incoming_df = folder_of(
        {SNAPSHOT: [make_row(3, 1, "P"), make_row(4, 2, "P"), make_row(5, 2, "P")]}
    ).read(SNAPSHOT)
    assert maintenance.insert_if_absent(warehouse, incoming_df) == 1
    assert stored_seq_nums(warehouse) == [1, 2, 4]


def test_source_validation_preserves_every_row_exactly_once(
    spark, warehouse, tangled_dir
):
    warehouse.load(ParquetFolder(spark, tangled_dir), PROFILES, CONTACTS)
    maintenance.screen_sources(warehouse)
    for table in (PROFILES, CONTACTS):
        output_tables = [
            warehouse.tables()[f"{table.name}_{suffix}"]
            for suffix in ("conforming", "offending")
        ]
        valid_rows, invalid_rows = (
            to_multiset(warehouse.read(output_table)) for output_table in output_tables
        )
        assert (
            valid_rows
            and invalid_rows
            and valid_rows + invalid_rows == to_multiset(warehouse.read(table))
        )


def test_reloading_a_file_adds_only_new_lines(spark, warehouse, tangled_dir):
    lines = ParquetFolder(spark, tangled_dir).read(FILE_LINES)
    first, second = (
        ingest.ingest_lines(warehouse, batch)
        for batch in (lines.filter("line_no < 20"), lines)
    )
    assert ingest.ingest_lines(warehouse, lines) == {"loaded": 0, "rejected": 0}
    assert (
        len(index_by_key(warehouse.read(FEED), "seq_num", "mbr_id"))
        == first["loaded"] + second["loaded"]
    )
    staged_counts = to_multiset(warehouse.read(FEED).groupBy(*FILE_KEY).count())
    assert (
        to_multiset(
            warehouse.read(ingest.LOAD_LOG).filter("loaded > 0"), *FILE_KEY, "loaded"
        )
        == staged_counts
    )


def test_files_are_keyed_by_carrier_month_and_name(spark, warehouse, tmp_path):
    def load(carrier: str, recon_month, **folders: str) -> tuple[int, int]:
        inbox = tmp_path / f"inbox{warehouse.version}"
        for folder, member_ids in folders.items():
            (inbox / folder).mkdir(parents=True)
            lines = [
                "header",
                *(make_carrier_line(mbr_id=member_id) for member_id in member_ids),
            ]
            (inbox / folder / "members.txt").write_text("\n".join(lines))
        lines = read_carrier_files(
            spark,
            f"{inbox}/*",
            carrier,
            recon_month,
            date(2026, 6, 1 + warehouse.version),
        )
        return tuple(ingest.ingest_lines(warehouse, lines).values())

    assert load("QORV", MAY, only="ab") == load("ZELM", MAY, only="cd") == (2, 0)
    assert load("QORV", MAY.shift(1), only="ef") == (2, 0)
    assert load("QORV", MAY, only="ab") == (0, 0)
    assert load("QORV", MAY, only="aXg") == (1, 1)
    assert load("QORV", MAY, only="aXg") == (0, 0)
    assert load("VYNX", MAY, one="h", other="ij") == (2, 1)
    assert to_multiset(warehouse.read(FEED), "mbr_id") == Counter(zip("abcdefghj"))
    quarantined = to_multiset(
        warehouse.read(ingest.REJECTED_LINES), "line_no", "line_text", "reject_reason"
    )
    assert quarantined == Counter(
        [
            (3, make_carrier_line(mbr_id="X"), "CHANGED"),
            (2, make_carrier_line(mbr_id="i"), "CHANGED"),
        ]
    )
    log_df = warehouse.read(ingest.LOAD_LOG).filter(f"recon_month = '{MAY.key}'")
    assert index_by_key(log_df, "carrier_name", "loaded", "changed") == {
        "QORV": (3, 1),
        "ZELM": (2, 0),
        "VYNX": (2, 1),
    }


def test_each_report_row_is_sent_once_or_marked_failed(spark, warehouse_of, tmp_path):
    valid_row = {"processing_status": "P", "carrier_name": "qorv", "mbr_id": "U1"}
    overrides = [
        {},
        {"carrier_name": "zelm"},
        {"carrier_name": None},
        {"mbr_id": " "},
        {"last_na": "two\nlines"},
    ]
    warehouse = warehouse_of(
        {
            FEED: [
                {**valid_row, **override, "seq_num": i}
                for i, override in enumerate(overrides)
            ]
        }
    )
    report_outbound(warehouse, RUN)
    result = delivery.deliver_report(warehouse, RUN, str(tmp_path / "outbox"))
    assert (result.sent, result.failed) == (2, 3)
    log_df = warehouse.read(REPORT).join(
        warehouse.read(delivery.DELIVERY_LOG), "report_id"
    )
    assert index_by_key(
        log_df, "feed_seq_num", "processing_status", "failure_reason"
    ) == {
        0: ("S", None),
        1: ("S", None),
        2: ("F", "NO_CARRIER"),
        3: ("F", "NO_IDENTIFIER"),
        4: ("F", "LINE_BREAK"),
    }
    exported_df = read_export(spark, delivery.OUTBOUND_FILE, result.folder, "csv")
    assert to_multiset(exported_df) == to_multiset(
        delivery.OUTBOUND_FILE.shape(
            warehouse.read(REPORT).filter("processing_status = 'S'")
        )
    )
    assert delivery.deliver_report(
        warehouse, RUN, str(tmp_path / "outbox")
    ) == delivery.DeliveryResult(None, 0, 0)


def test_delivery_marks_every_report_row_sent_or_failed(spark, tangled_dir):
    processed_df = cycle.report_delivery(spark, tangled_dir).filter(
        "processing_status IN ('S', 'F')"
    )
    expected_sql = f"SELECT feed_seq_num, snap_rec_seq_num FROM ({cycle_sql.OUTBOUND_REPORT_BATCH})"
    assert_matches_sql(
        processed_df.select("feed_seq_num", "snap_rec_seq_num"),
        create_duckdb(tangled_dir),
        expected_sql,
    )
