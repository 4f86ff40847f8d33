"""Audit columns: which job wrote a row, and when its run started."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from rollcall.functions.dates import time_literal


def update_audit_values(job: str, started_at: datetime) -> dict[str, Column]:
    """Return the audit column values for an updated row."""
    return {"updated_by": lit(job), "updated_dt": time_literal(started_at)}


def insert_audit_values(job: str, started_at: datetime) -> dict[str, Column]:
    """Return the audit column values for an inserted row."""
    return {
        "created_by": lit(job),
        "created_dt": time_literal(started_at),
        **update_audit_values(job, started_at),
    }
