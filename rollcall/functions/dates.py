"""Date helpers, independent of the session time zone. Periods are inclusive, and a null end means open-ended."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    try_add,
    try_multiply,
    when,
    year,
)

from rollcall.functions.text import to_column
from rollcall.run import Month, add_months

# Sentinels for a null end date: the first for comparison and output, the second for ranking spans.
OPEN_END_DATE = date(9999, 12, 31)
OPEN_END_FOR_RANKING = datetime(2999, 12, 31)

_EPOCH = datetime(1970, 1, 1)


def date_literal(value: date) -> Column:
    """Build a date literal. The value is passed as a string so the system time zone cannot affect it."""
    return lit(value.isoformat()).cast("date")


def time_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def coalesce_end_date(end: Column | str) -> Column:
    """Replace a null end date with 9999-12-31."""
    return coalesce(end, date_literal(OPEN_END_DATE))


def ends_on_or_after(end: Column | str, cutoff_date: date) -> Column:
    """Check whether a period is open-ended or ends on or after ``cutoff_date``."""
    return to_column(end).isNull() | (day_of(end) >= date_literal(cutoff_date))


def overlaps_month(start: Column | str, end: Column | str, month: Month) -> Column:
    """Check whether a period overlaps ``month``. A null start yields null unless the period ends before the month."""
    return (day_of(start) <= date_literal(month.last_day)) & ends_on_or_after(
        end, month.first_day
    )


def within_lookback(end: Column | str, recon_date: date, years: int) -> Column:
    """Check whether a period extends into the lookback window of ``years`` years. Future periods also qualify."""
    return ends_on_or_after(end, add_months(recon_date, -12 * years))


def is_valid_period(start: Column | str, end: Column | str) -> Column:
    """Check whether a period is open-ended or has ``end >= start``, taking time of day into account."""
    return to_column(end).isNull() | (to_column(end) >= to_column(start))


def months_since(timestamp: Column | str, month: Month) -> Column:
    """Return the number of calendar months from ``month`` to ``timestamp``."""
    date_col = day_of(timestamp)
    month_start = month.first_day
    return (
        (year(date_col) - month_start.year) * 12 + F.month(date_col) - month_start.month
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for invalid dates or any other format."""
    return when(
        to_column(text).rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        to_column(text).try_cast("date"),
    )


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if out of range."""
    return try_add(
        time_literal(_EPOCH), try_multiply(expr("INTERVAL 1 MILLISECOND"), millis)
    )


def to_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    seconds = (to_column(timestamp) - time_literal(_EPOCH)).cast("decimal(20,6)")
    return floor(seconds * 1000).cast("bigint")
