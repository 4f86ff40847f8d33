"""Commands that import, inspect and maintain warehouse tables."""

from __future__ import annotations

import os
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from rollcall.cli.options import (
    FORMAT_OPTION,
    MONTH_OPTION,
    Result,
    command,
    option,
    flag_option,
    whole_number,
)
from rollcall.jobs import assembly, extract, maintenance
from rollcall.jobs.analyses import ANALYSES, export_analysis
from rollcall.model import (
    CHANGE_LOG,
    FEED,
    FILE_LINES,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
    SYSTEM_OF_RECORD,
)
from rollcall.plans.report import REPORT
from rollcall.session import run_concurrently
from rollcall.sources.database import Database, DatabaseCatalog
from rollcall.sources.exports import export_rows
from rollcall.sources.tables import ParquetFolder
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming.enrollment_view import VIEW, read_view
from rollcall.streaming.envelope import CAPTURED
from rollcall.streaming.replicas import live_rows, replica_of
from rollcall.streaming.versions import history_table, versions

PASSWORD_ENV_VAR = "ROLLCALL_DB_PASSWORD"
INPUT_TABLES = {
    table.name: table
    for table in (
        *SYSTEM_OF_RECORD,
        SNAPSHOT,
        SNAPSHOT_ORIGINS,
        FEED,
        REPORT,
        FILE_LINES,
        CHANGE_LOG,
    )
}
# Externally generated reports may omit these columns.
OPTIONAL_COLUMNS = {
    f"{REPORT.name}.{name}" for name in ("report_id", "created_by", "updated_by")
}

# These tables' files also contain superseded and deleted rows, so each maps to a reader for its current rows.
UPSERTED_TABLES = {
    **{
        replica_of(table).table.name: partial(live_rows, table=table)
        for table in CAPTURED
    },
    **{
        history_table(table).table.name: partial(versions, table=table)
        for table in CAPTURED
    },
    VIEW.table.name: read_view,
}

TABLES_OPTION = option(
    "--tables",
    nargs="+",
    choices=INPUT_TABLES,
    default=[table.name for table in SYSTEM_OF_RECORD],
)
CONNECTION_OPTIONS = (
    option("url", help=f"a JDBC URL; the password is read from {PASSWORD_ENV_VAR}"),
    option("--user"),
)
WHERE_OPTION = option("--where", default="true", help="a condition in Spark SQL")


@command(
    "import",
    option("folder"),
    TABLES_OPTION,
    flag_option(
        "--in-place",
        "read the files where they lie instead of copying them; they must then stay unchanged",
    ),
)
def import_tables(warehouse: Warehouse, options: Namespace) -> Result:
    """Import tables, by default the system of record, from a directory of <name>.parquet files."""
    source = ParquetFolder(warehouse.spark, options.folder)
    tables = [INPUT_TABLES[name] for name in options.tables]
    missing_columns = [
        f"{table.name}.{name}"
        for table in tables
        for name in source.missing_columns(table)
    ]
    if missing_required := [
        name for name in missing_columns if name not in OPTIONAL_COLUMNS
    ]:
        raise SystemExit(f"the files lack these columns: {', '.join(missing_required)}")
    import_fn = warehouse.attach if options.in_place else warehouse.load
    import_fn(source, *tables)
    return {"tables": options.tables}


@command(
    "assemble",
    option("folder", help="the link, detail, place and plan tables, as <name>.parquet"),
)
def assemble(warehouse: Warehouse, options: Namespace) -> Result:
    """Join the normalized tables of the system of record into the profiles, contacts and plan catalog."""
    return assembly.assemble_sources(
        warehouse, ParquetFolder(warehouse.spark, options.folder)
    )


def _database_from_options(options: Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        options.url, {name: value for name, value in credentials.items() if value}
    )


@command("import-database", *CONNECTION_OPTIONS, TABLES_OPTION)
def import_database(warehouse: Warehouse, options: Namespace) -> Result:
    """Import tables, by default the system of record, over JDBC from tables or views with the same names."""
    source = DatabaseCatalog(warehouse.spark, _database_from_options(options))
    warehouse.load(source, *(INPUT_TABLES[name] for name in options.tables))
    return {"tables": options.tables}


@command("extract", *CONNECTION_OPTIONS, option("--table", default=SNAPSHOT.name))
def extract_snapshot(warehouse: Warehouse, options: Namespace) -> Result:
    """Extract the snapshot table from a relational database and validate it against the source counts."""
    return {
        "loads": extract.extract_snapshot(
            warehouse, _database_from_options(options), options.table
        ).count()
    }


def _read_current_rows(warehouse: Warehouse, name: str) -> DataFrame:
    tables = warehouse.tables()
    if name not in tables:
        raise SystemExit(
            f"there is no table {name}; the warehouse has {', '.join(tables) or 'none'}"
        )
    return (
        UPSERTED_TABLES[name](warehouse)
        if name in UPSERTED_TABLES
        else warehouse.read(tables[name])
    )


@command(
    "tables",
    flag_option(
        "--columns",
        "list each table's stored columns and types instead of counting its rows",
    ),
)
def list_tables(warehouse: Warehouse, options: Namespace) -> Result:
    """List the tables with their row counts."""
    tables = warehouse.tables()
    if options.columns:
        return {name: table.columns for name, table in tables.items()}
    counts = run_concurrently(
        warehouse.spark, [_read_current_rows(warehouse, name).count for name in tables]
    )
    return dict(zip(tables, counts, strict=True))


@command(
    "show",
    option("table"),
    WHERE_OPTION,
    option("--rows", type=whole_number, default=20),
)
def show_rows(warehouse: Warehouse, options: Namespace) -> Result:
    """Show a few rows of a table."""
    rows = (
        _read_current_rows(warehouse, options.table)
        .filter(options.where)
        .take(options.rows)
    )
    return {"rows": [row.asDict(recursive=True) for row in rows]}


@command("dump", option("table"), option("folder"), WHERE_OPTION, FORMAT_OPTION)
def dump_rows(warehouse: Warehouse, options: Namespace) -> Result:
    """Export a table's current rows to a new directory, for tools that read plain files."""
    df = _read_current_rows(warehouse, options.table).filter(options.where)
    return {"rows": export_rows(df, options.folder, options.format)}


@command(
    "analyze",
    option("name", choices=ANALYSES),
    option("folder"),
    MONTH_OPTION,
    FORMAT_OPTION,
)
def analyze(warehouse: Warehouse, options: Namespace) -> Result:
    """Export a quality check, work list or model result to a new directory without modifying any table."""
    return {
        "rows": export_analysis(
            warehouse, options.name, options.month, options.folder, options.format
        )
    }


@command(
    "compact",
    option(
        "--most-writes", type=whole_number, default=maintenance.MAX_WRITES_PER_PARTITION
    ),
)
def compact(warehouse: Warehouse, options: Namespace) -> Result:
    """Compact partitions that have accumulated many writes, and list unused directories."""
    return {
        "rewritten": maintenance.compact(warehouse, options.most_writes),
        "unused": warehouse.unused_folders(),
    }


COMMANDS = (
    import_tables,
    assemble,
    import_database,
    extract_snapshot,
    list_tables,
    show_rows,
    dump_rows,
    analyze,
    compact,
)
