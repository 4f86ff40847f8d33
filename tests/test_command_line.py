"""End-to-end CLI tests that run commands in sequence, as an operator would. All people and SSNs are synthetic."""

from __future__ import annotations

import json
import shlex

import pyarrow.parquet as pq
import pytest

from rollcall import cli
from rollcall.jobs.analyses import ANALYSES
from rollcall.model import CHANGE_LOG, FEED, FILE_LINES, MEMBERS, SPANS
from tests.support import (
    MAY,
    arrow_table,
    make_change_message,
    make_covered_member,
    make_carrier_line,
    messages,
)

SOURCES = make_covered_member(
    {"kind": "NAME", "first_name": "Ana", "last_name": "é" * 31},
    {"kind": "ATTR", "ssn_tx": "900000001"},
)
UNMATCHED_RECORD = {
    "first_na": "Ana",
    "birth_dt": "1980-01-01",
    "subscr_ssn_num": "900000001",
    "cov_start_dt": "2026-01-01",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(arguments: str, exit_code: int = 0) -> dict:
        assert (
            cli.main(
                ["--warehouse", str(tmp_path / "warehouse"), *shlex.split(arguments)]
            )
            == exit_code
        )
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def landed(tmp_path):
    """Provide a function that writes rows to a per-table landing directory and returns its path."""

    def write_landing_file(table, rows: list[dict]) -> str:
        (tmp_path / table.name).mkdir()
        pq.write_table(arrow_table(table, rows), tmp_path / table.name / "rows.parquet")
        return str(tmp_path / table.name)

    return write_landing_file


@pytest.mark.parametrize(
    "arguments",
    [
        "--batch-id 1",
        "--month 202605",
        "--month 2026-05 --batch-id 1",
        "--month 202605 --batch-id x1",
    ],
)
def test_rejects_missing_or_malformed_month_or_batch_id(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--warehouse", "unused", "load-month", *arguments.split()])
    assert exc_info.value.code == 2


def test_monthly_load_and_individual_batch_commands(run, folder_of, tmp_path):
    (tmp_path / "sent.txt").write_text(
        f"header\n{make_carrier_line(**UNMATCHED_RECORD)}\ncut|off\n"
    )
    run(f"import {folder_of(SOURCES).root}")
    assert run(f"screen {tmp_path}/unfit") == {"offending_values": 1}
    assert (
        run("load-month --month 202605 --batch-id 1 --gated", exit_code=1)["failure"][
            "gate"
        ]
        == "inserted_count"
    )
    assert run("load-month --month 202605 --batch-id 1")["inserted"] == 1
    assert (
        run("load-month --month 202605 --batch-id 1 --no-replace --validate")[
            "validation"
        ]["row_count"]
        == 2
    )
    assert run(
        f"analyze duplicates {tmp_path}/repeated --month 202605 --format csv"
    ) == {"rows": 1}
    assert run(f"ingest {tmp_path}/sent.txt --month 202605 --carrier QORV") == {
        "loaded": 1,
        "rejected": 1,
    }
    assert run("match --as-of 2026-06-01 --batch-id 2") == {
        "rejected": 0,
        "matched": 0,
        "outside": 0,
    }
    assert run("retry --as-of 2026-06-01 --batch-id 2") == {"paired": 0}
    assert run("report --as-of 2026-06-01 --batch-id 2") == {"reported": 3}
    assert run("overlay --month 202605 --batch-id 1") == {"overlaid": 0}
    assert run(f"export {tmp_path}/extract --month 202605 --format csv") == {
        "exported": 3
    }
    assert run("obsolete QORV --month 202605 --status I") == {"obsoleted": 2}
    assert run("rollback --month 202605 --batch-id 1") == {"found": 2, "remaining": 0}


def test_full_cycle_from_carrier_file_to_outbound_file(run, folder_of, tmp_path):
    (tmp_path / "sent.txt").write_text(
        f"header\n{make_carrier_line(**UNMATCHED_RECORD, mbr_ssn_num='900000001', mbr_id='U7')}\n"
    )
    run(f"import {folder_of(SOURCES).root} --in-place")
    run(f"ingest {tmp_path}/sent.txt --month 202605 --carrier QORV")
    assert run(
        f"history {tmp_path}/history --month 202605 --batch-id 1 --carriers QORV"
    ) == {"rows": 1}
    counts = run("reconcile --as-of 2026-06-01 --batch-id 1")
    assert (
        counts["snapshot"]["inserted"],
        counts["match"]["matched"],
        counts["report"]["reported"],
    ) == (1, 1, 1)
    assert run("reconcile --as-of 2026-06-01 --batch-id 1") == {}
    assert run(f"deliver {tmp_path}/outbox --month 202605 --batch-id 1")["sent"] == 1
    assert (
        run("show coverage_span --where 'span_id = 1'")["rows"][0][
            "issuer_assigned_member_id"
        ]
        == "U7"
    )
    assert run("tables")["recon_report"] == 1
    assert run("tables --columns")["recon_report"]["report_id"] == "string"
    assert run("compact")["unused"]


def test_streams_resume_from_checkpoint(run, landed):
    landing_dir = landed(
        CHANGE_LOG,
        messages(
            make_change_message(
                "person", "c", 1, after={"id": 1, "ssn": "900000001", "email": "e"}
            )
        ),
    )
    assert (
        run(f"follow replicas --folder {landing_dir}")
        == run(f"follow replicas --folder {landing_dir}")
        == {"batches": 1}
    )
    run(f"publish mail person --ops c --columns id email --folder {landing_dir}")
    expected_event = {
        "id": 1,
        "lsn": 1,
        "op": "c",
        "before_email": None,
        "after_email": "e",
    }
    assert run("show published_mail_person") == {"rows": [expected_event]}
    assert run(f"merge-weekly {landing_dir}") == {"weeks": ["2026-04-27"]}
    assert [row["email"] for row in run("show replica_person")["rows"]] == ["e"]

    line = {
        "source_file_name": "sent.txt",
        "line_no": 2,
        "line_text": make_carrier_line(**UNMATCHED_RECORD),
    }
    run(f"watch-lines {landed(FILE_LINES, [line, line])}")
    assert run("show carrier_file_load_log")["rows"][0]["loaded"] == 1
    record = {"seq_num": 1, "recon_month": "202605", "processing_status": "P"}
    run(f"triage {landed(FEED, [record])} --month 202605")
    assert run("show feed_triage") == {
        "rows": [{"seq_num": 1, "outcome": "REJECTED", "candidates": 0}]
    }


def test_snapshot_refresh_started_after_view_consumes_all_messages(
    run, landed, folder_of
):
    member_keys = {"person_id": 1, "appln_id": 1}
    sources = folder_of({**SOURCES, MEMBERS: [{"person_mbrsh_id": 1, **member_keys}]})
    run(f"import {sources.root} --in-place")
    enrollment_event = make_change_message(
        "plan_enrollment",
        "c",
        2,
        after={"id": 7, **member_keys, "plan_cd": "A1", "status": "ACT"},
    )
    landing_dir = landed(
        CHANGE_LOG,
        messages(
            make_change_message("person", "c", 1, after={"id": 1, "first_name": "Ana"}),
            enrollment_event,
        ),
    )
    run(f"follow view --folder {landing_dir}")
    run(f"refresh-snapshot --month 202605 --batch-id 1 --folder {landing_dir}")
    assert [row["first_na"] for row in run("show recon_snapshot")["rows"]] == ["Ana"]
    assert [row["first_name"] for row in run("show enrollment_view")["rows"]] == ["Ana"]


def test_import_rejects_files_missing_a_schema_column(run, tmp_path):
    pq.write_table(
        arrow_table(SPANS, []).drop_columns("effv_end_dt"),
        tmp_path / "coverage_span.parquet",
    )
    with pytest.raises(SystemExit, match="effv_end_dt"):
        run(f"import {tmp_path} --tables coverage_span")
    assert run("tables") == {}


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_of_empty_tables_returns_only_fixed_rows(warehouse, name):
    fixed_row_counts = {"keys": 5, "orphans": 6, "versions": 8, "distinct-members": 1}
    assert len(ANALYSES[name](warehouse, MAY).collect()) == fixed_row_counts.get(
        name, 0
    )
