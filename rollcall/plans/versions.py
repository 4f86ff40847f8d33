"""Predicates on effective-dated member profile and contact versions. Even a future end date counts as ended."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollcall.functions.text import digits_to_number
from rollcall.model import MEMBER_KEY

PHONE_DIGITS = 15


def is_version_kind(kind: str) -> Column:
    """Check whether a version is of the given kind and belongs to a member, regardless of end date."""
    return (col("kind") == kind) & col(MEMBER_KEY).isNotNull()


def is_open_version(kind: str) -> Column:
    """Check whether a member's version is of the given kind and has no effective end date."""
    return is_version_kind(kind) & col("effective_end_date").isNull()


def current(kind: str) -> Column:
    """Check whether a version of the given kind is open and its detail has no end date."""
    return is_open_version(kind) & col("detail_end_date").isNull()


def parse_phone_number(phone_col: Column | str) -> Column:
    """Parse a phone number into the snapshot's numeric format. Values with punctuation or letters become null."""
    return digits_to_number(phone_col, PHONE_DIGITS)
