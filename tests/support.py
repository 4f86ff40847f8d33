"""Building small tables, and comparing results with DuckDB's."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rollcall import model
from rollcall.plans.report import REPORT
from rollcall.run import Month, Run

TABLES = (
    *model.SYSTEM_OF_RECORD,
    model.SNAPSHOT,
    model.SNAPSHOT_ORIGINS,
    model.FEED,
    REPORT,
    model.FILE_LINES,
    model.CHANGE_LOG,
)
MAY = Month("202605")
RUN = Run.of(1001, month=MAY, started_at=datetime(2026, 6, 2, 3, 4, 5))
RUN_COLUMNS = ("crtd_dt", "created_by", "created_dt", "updated_by", "updated_dt")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table, rows: list[dict]) -> pa.Table:
    assert all(name in table.columns for row in rows for name in row)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[kind] for name, kind in table.columns.items()}),
    )


def write_tables(folder: Path, rows: dict) -> str:
    for table in TABLES:
        pq.write_table(
            arrow_table(table, rows.get(table, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def create_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with its own copy of the folder's tables."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def fetch(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """The rows as tuples with their multiplicity."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """One column's value, or a tuple of several, per unique key."""
    found = rows.select(key, *columns).collect()
    assert len(found) == len({row[0] for row in found})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in found}


def assert_matches_sql(
    rows: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert sorted(rows.columns) == sorted(expected.columns)
    got = to_multiset(rows, *expected.columns)
    wanted = Counter(expected.fetchall())
    surplus = sorted(got - wanted, key=str)
    missing = sorted(wanted - got, key=str)
    assert (
        not surplus and not missing
    ), f"{expected.columns}\nsurplus: {surplus[:3]}\nmissing: {missing[:3]}"


def make_covered_member(*versions: dict) -> dict:
    """A system of record with one member, who has these profile versions and is actively covered by QORV."""
    codes = [
        (1, "YesNo", "YES"),
        (2, "ApplicationStatus", "SMT"),
        (3, "EnrollmentStatus", "ACT"),
    ]
    member = {"person_mbrsh_id": 1}
    active = {"member_cov_start_dt": datetime(2026, 1, 1), "member_enrt_status_cd": 3}
    return {
        model.CODES: [
            {"reference_data_id": n, "reference_type": t, "reference_code": c}
            for n, t, c in codes
        ],
        model.MEMBERS: [
            {**member, "appln_id": 1, "appln_status_cd": 2, "is_cover_required_code": 1}
        ],
        model.PROFILES: [
            {**member, **version, "profile_id": number}
            for number, version in enumerate(versions)
        ],
        model.SPANS: [{**member, **active, "span_id": 1, "plan_enrt_id": 1}],
        model.ENROLLMENTS: [{"plan_enrt_id": 1, "enrt_cd": "A1", "plan_id": 1}],
        model.PLAN_CATALOG: [
            {"enrt_cd": "A1", "plan_id": 1, "issuer_id": 1, "carrier_name": "QORV"}
        ],
    }


def make_carrier_line(**fields: str) -> str:
    """A line of a carrier file in which all other fields are empty."""
    return "|".join(fields.get(name, "") for name in model.CARRIER_FIELDS)


def make_change_message(
    table: str,
    op: str,
    lsn,
    before=None,
    after=None,
    schema="public",
    ts_ms=1_778_000_000_000,
) -> str:
    source = {"schema": schema, "table": table, "lsn": lsn}
    envelope = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": ts_ms,
    }
    return json.dumps(envelope, ensure_ascii=False)


def upsert(table: str, lsn: int, row_id: int, **fields) -> str:
    return make_change_message(table, "u", lsn, after={"id": row_id, **fields})


def delete(table: str, lsn: int, row_id: int) -> str:
    return make_change_message(table, "d", lsn, before={"id": row_id})


def messages(*values: str | None, hours_apart: float = 1) -> list[dict]:
    """Change log rows that arrive in the given order."""
    first = datetime(2026, 5, 1)
    step = timedelta(hours=hours_apart)
    return [
        {
            "msg_seq": number,
            "topic": "t",
            "msg_value": value,
            "arrived_at": first + number * step,
        }
        for number, value in enumerate(values, start=1)
    ]
