"""Predicates on the month, status and match flags of snapshot and feed rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollcall.functions.conditions import holds
from rollcall.model import FeedStatus, SnapshotStatus
from rollcall.run import Month


def in_month(month: Month) -> Column:
    """Check whether a row belongs to ``month``. Evaluates to null if recon_month is null."""
    return col("recon_month") == month.key


def is_in_batch(month: Month, batch_id: int) -> Column:
    """Check whether a snapshot row belongs to the given month and batch."""
    return in_month(month) & (col("batch_run_id") == batch_id)


def has_carrier_in(carriers: Collection[str] | None) -> Column:
    """Check whether the carrier exactly matches one of ``carriers``, or is non-null if ``carriers`` is None."""
    return (
        col("carrier_name").isNotNull()
        if carriers is None
        else col("carrier_name").isin(list(carriers))
    )


def has_status(*statuses: str) -> Column:
    """Check whether the status is in ``statuses``. Evaluates to null if the status is null."""
    return col("processing_status").isin(*statuses)


def lacks_status(*statuses: str) -> Column:
    """Check whether the status is null or not in ``statuses``."""
    return ~holds(has_status(*statuses))


def is_clear(flag_col: str) -> Column:
    """Check whether a flag column is null or N."""
    return col(flag_col).isNull() | (col(flag_col) == "N")


def is_set(flag_col: str) -> Column:
    """Check whether a flag column is Y. Never evaluates to null."""
    return col(flag_col).eqNullSafe("Y")


def is_open() -> Column:
    """Check whether a snapshot row is pending and not matched to any carrier record."""
    return (
        has_status(SnapshotStatus.PENDING)
        & is_clear("matched_sw")
        & is_clear("mul_match_sw")
    )


def awaits_report() -> Column:
    """Check whether a feed row, matched or not, still needs to be reported."""
    return has_status(FeedStatus.PENDING, FeedStatus.MATCHED)
