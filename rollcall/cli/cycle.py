"""Commands that run the monthly cycle, in full or batch by batch, and deliver or export its report."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict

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
from rollcall.jobs import cycle, delivery, inbound, master_snapshot, outbound, reprocess
from rollcall.plans.matching.policies import LENIENT, POLICIES
from rollcall.plans.report import REPORT
from rollcall.sources.warehouse import Warehouse

CARRIER_OPTION = option(
    "--carrier",
    help="take the snapshot for this carrier, not for those with pending records",
)
POLICY_OPTION = option("--policy", choices=POLICIES, default=LENIENT.name)
NO_WRITE_BACK_OPTION = flag_option(
    "--no-write-back", "keep the carriers' ids out of the system of record"
)


@command("reconcile", *RUN_OPTIONS, CARRIER_OPTION, YEARS_OPTION, POLICY_OPTION)
def reconcile(warehouse: Warehouse, options: Namespace) -> Result:
    """Run all four batches, or resume the unfinished batches of an earlier run with this batch id."""
    return cycle.reconcile(
        warehouse,
        run_from_options(options),
        options.carrier,
        POLICIES[options.policy],
        options.years,
    )


@command("snapshot", *RUN_OPTIONS, CARRIER_OPTION, YEARS_OPTION)
def take_snapshot(warehouse: Warehouse, options: Namespace) -> Result:
    """Batch 1: take the history snapshot."""
    return master_snapshot.take_snapshot(
        warehouse, run_from_options(options), options.carrier, options.years
    )


@command("match", *RUN_OPTIONS, POLICY_OPTION, NO_WRITE_BACK_OPTION)
def match(warehouse: Warehouse, options: Namespace) -> Result:
    """Batch 2: match the pending carrier records."""
    return inbound.match_inbound(
        warehouse,
        run_from_options(options),
        POLICIES[options.policy],
        not options.no_write_back,
    )


@command(
    "match-backlog",
    BATCH_ID_OPTION,
    POLICY_OPTION,
    NO_WRITE_BACK_OPTION,
    flag_option("--latest", "only the latest month that has any"),
)
def match_backlog(warehouse: Warehouse, options: Namespace) -> Result:
    """Run batch 2 for the months with a backlog of feed records, regardless of the current date."""
    policy = POLICIES[options.policy]
    write_back = not options.no_write_back
    monthly_stats_df = inbound.match_backlog(
        warehouse, options.batch_id, options.latest, policy, write_back
    )
    return {"months": [row.asDict() for row in sorted(monthly_stats_df.collect())]}


@command(
    "retry",
    *RUN_OPTIONS,
    flag_option("--with-birth-date", "require the birth dates to agree too"),
)
def retry(warehouse: Warehouse, options: Namespace) -> Result:
    """Batch 3: retry open snapshot rows against reported records."""
    return reprocess.reprocess_unmatched(
        warehouse, run_from_options(options), options.with_birth_date
    )


@command(
    "report",
    *RUN_OPTIONS,
    flag_option(
        "--keep-linked", "close only the snapshot rows that no carrier record links to"
    ),
    flag_option(
        "--numbered",
        "give the rows seq_num values that follow on from the stored reports",
    ),
)
def report(warehouse: Warehouse, options: Namespace) -> Result:
    """Batch 4: write the discrepancy report and close its rows."""
    return outbound.report_outbound(
        warehouse, run_from_options(options), not options.keep_linked, options.numbered
    )


@command("deliver", option("outbox"), *RUN_OPTIONS)
def deliver(warehouse: Warehouse, options: Namespace) -> Result:
    """Write the pending report rows to the carriers' outbound files."""
    return asdict(
        delivery.deliver_report(warehouse, run_from_options(options), options.outbox)
    )


@command("export", option("folder"), MONTH_OPTION, FORMAT_OPTION)
def export(warehouse: Warehouse, options: Namespace) -> Result:
    """Export a month's report for reporting tools, with one directory per carrier."""
    report_df = warehouse.read(REPORT, [options.month.key])
    return {
        "exported": delivery.export_report(
            report_df, options.folder, options.format
        ).count()
    }


COMMANDS = (
    reconcile,
    take_snapshot,
    match,
    match_backlog,
    retry,
    report,
    deliver,
    export,
)
