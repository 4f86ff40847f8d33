"""Commands that load carrier files and snapshots, and correct existing loads."""

from __future__ import annotations

import re
from argparse import BooleanOptionalAction, Namespace
from dataclasses import asdict
from datetime import date
from decimal import Decimal

from rollcall.cli.options import (
    BATCH_ID_OPTION,
    FORMAT_OPTION,
    MONTH_OPTION,
    RUN_OPTIONS,
    YEARS_OPTION,
    Result,
    command,
    option,
    run_from_options,
    flag_option,
)
from rollcall.jobs import ingest, maintenance, master_snapshot, month_load
from rollcall.model import SnapshotStatus
from rollcall.plans.quality import STANDARD_GATES, gates_with
from rollcall.run import Run, utc_now
from rollcall.sources.carrier_files import read_carrier_files
from rollcall.sources.exports import export_rows
from rollcall.sources.warehouse import Warehouse

GATE_NAMES = [gate.measure for gate in STANDARD_GATES]


def gate_limit(text: str) -> tuple[str, Decimal]:
    """Parse ``name=number`` into a quality gate name and threshold."""
    name, _, threshold = text.partition("=")
    if name not in GATE_NAMES or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", threshold):
        raise ValueError(text)
    return name, Decimal(threshold)


@command(
    "ingest",
    option("files", help="a file, folder or glob"),
    MONTH_OPTION,
    option("--carrier", required=True),
    option("--received", type=date.fromisoformat, help="by default today"),
)
def ingest_files(warehouse: Warehouse, options: Namespace) -> Result:
    """Stage a carrier's files as pending feed rows."""
    received_date = options.received or utc_now().date()
    lines_df = read_carrier_files(
        warehouse.spark, options.files, options.carrier, options.month, received_date
    )
    return ingest.ingest_lines(warehouse, lines_df)


@command("screen", option("folder"), FORMAT_OPTION)
def screen_sources(warehouse: Warehouse, options: Namespace) -> Result:
    """Quarantine source rows that do not fit the snapshot schema and export their invalid values to a new directory."""
    return {
        "offending_values": export_rows(
            maintenance.screen_sources(warehouse), options.folder, options.format
        )
    }


@command(
    "load-month",
    MONTH_OPTION,
    BATCH_ID_OPTION,
    option(
        "--replace",
        action=BooleanOptionalAction,
        default=True,
        help="drop the month's stored rows",
    ),
    flag_option("--validate", "also print the stored batch's completeness"),
    flag_option("--gated", "publish only if the quality gates pass"),
    option(
        "--limit",
        type=gate_limit,
        action="append",
        default=[],
        metavar="GATE=VALUE",
        help="implies --gated",
    ),
    option(
        "--waive",
        choices=GATE_NAMES,
        action="append",
        default=[],
        help="implies --gated",
    ),
)
def load_month(warehouse: Warehouse, options: Namespace) -> Result:
    """Take the month snapshot. The exit status is 1 if it fails a quality gate."""
    run = Run.of(options.batch_id, month=options.month)
    gates_enabled = options.gated or options.limit or options.waive
    gates = gates_with(dict(options.limit), options.waive) if gates_enabled else ()
    result = asdict(month_load.load_month(warehouse, run, options.replace, gates))
    if options.validate:
        result["validation"] = month_load.validate_load(warehouse, run).first().asDict()
    return result


@command("overlay", MONTH_OPTION, BATCH_ID_OPTION)
def overlay_feed(warehouse: Warehouse, options: Namespace) -> Result:
    """Merge carrier-confirmed values into a stored snapshot batch."""
    return {
        "overlaid": maintenance.merge_feed(
            warehouse, Run.of(options.batch_id, month=options.month)
        )
    }


@command(
    "history",
    option("folder"),
    *RUN_OPTIONS,
    YEARS_OPTION,
    option("--carriers", nargs="+", help="by default all"),
    FORMAT_OPTION,
)
def export_history(warehouse: Warehouse, options: Namespace) -> Result:
    """Export the history snapshot to a new directory without modifying the snapshot table."""
    history_df = master_snapshot.build_history(
        warehouse, run_from_options(options), options.years, options.carriers
    )
    return {"rows": export_rows(history_df, options.folder, options.format)}


@command(
    "rollback", MONTH_OPTION, BATCH_ID_OPTION, flag_option("--preview", "only count")
)
def roll_back(warehouse: Warehouse, options: Namespace) -> Result:
    """Roll back one snapshot batch."""
    return asdict(
        maintenance.roll_back(
            warehouse, options.month, options.batch_id, options.preview
        )
    )


@command(
    "obsolete",
    option("carriers", nargs="+"),
    MONTH_OPTION,
    option("--status", default=SnapshotStatus.PENDING),
)
def mark_obsolete(warehouse: Warehouse, options: Namespace) -> Result:
    """Mark the given carriers' snapshot rows as obsolete."""
    return {
        "obsoleted": maintenance.mark_obsolete(
            warehouse, options.month, options.carriers, options.status
        )
    }


COMMANDS = (
    ingest_files,
    screen_sources,
    load_month,
    overlay_feed,
    export_history,
    roll_back,
    mark_obsolete,
)
