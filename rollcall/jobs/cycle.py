"""Orchestrate the monthly reconciliation cycle: snapshot, match, retry, report."""

from __future__ import annotations

import logging
from functools import partial

from rollcall.jobs.inbound import match_inbound
from rollcall.jobs.master_snapshot import take_snapshot
from rollcall.jobs.outbound import count_plans, report_outbound
from rollcall.jobs.reprocess import reprocess_unmatched
from rollcall.plans.matching.policies import LENIENT, MatchPolicy
from rollcall.run import LOOKBACK_YEARS, Run
from rollcall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reconcile(
    warehouse: Warehouse,
    run: Run,
    carrier: str | None = None,
    policy: MatchPolicy = LENIENT,
    years: int = LOOKBACK_YEARS,
) -> dict[str, dict[str, int]]:
    """Run the batches not yet completed for this month and batch id, and return each batch's row counts.

    A batch's tables and its completion marker are published in one atomic commit. After a failure at any point, a
    rerun resumes from the failed batch, with the tables as they were before it started. Resuming with different
    parameters raises ``ValueError``, because the completed batches would not reflect the requested parameters.
    """
    cycle_key = f"cycle/{run.month.key}/{run.batch_id}"
    parameters = {"carrier": carrier, "policy": policy.name, "years": years}
    if (stored_parameters := warehouse.mark(cycle_key, parameters)) != parameters:
        raise ValueError(
            f"batch {run.batch_id} of {run.month.key} was run with {stored_parameters}; use another batch id"
        )
    batches = {
        "snapshot": partial(take_snapshot, carrier=carrier, years=years),
        "match": partial(match_inbound, policy=policy),
        "retry": reprocess_unmatched,
        "report": report_outbound,
        "plan_counts": count_plans,
    }
    counts = {}
    for name, batch in batches.items():
        completion_key = f"{cycle_key}/{name}"
        if previous_run := warehouse.mark(completion_key):
            log.info("%s was finished by the run of %s", name, previous_run)
        else:
            counts[name] = batch(
                warehouse,
                run,
                marks={
                    cycle_key: parameters,
                    completion_key: run.started_at.isoformat(),
                },
            )
    return counts
