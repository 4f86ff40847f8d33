"""Run parameters, fixed at the start of a run so that no query plan depends on the system clock."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

MONTH_PATTERN = r"[1-9][0-9]{3}(0[1-9]|1[0-2])"
LOOKBACK_YEARS = 7


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, clamping to the last day of the target month if needed."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True, order=True)
class Month:
    """A reconciliation month in yyyyMM format."""

    key: str

    def __post_init__(self) -> None:
        if not isinstance(self.key, str) or not re.fullmatch(MONTH_PATTERN, self.key):
            raise ValueError(f"a month is written yyyyMM, not {self.key!r}")

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing ``day``."""
        return cls(f"{day:%Y%m}")

    @property
    def first_day(self) -> date:
        return date(int(self.key[:4]), int(self.key[4:]), 1)

    @property
    def last_day(self) -> date:
        first = self.first_day
        return first.replace(day=calendar.monthrange(first.year, first.month)[1])

    def shift(self, months: int) -> Month:
        """Return this month offset by ``months``. A negative offset gives an earlier month."""
        return Month.of(add_months(self.first_day, months))


@dataclass(frozen=True)
class Run:
    """Parameters of a job run: reconciliation month, lookback reference date, batch ID and start time."""

    month: Month
    recon_date: date
    batch_id: int
    started_at: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if (
            isinstance(self.batch_id, bool)
            or not isinstance(self.batch_id, int)
            or not 0 <= self.batch_id < 2**63
        ):
            raise ValueError(
                f"a batch id is a whole number from 0, not {self.batch_id!r}"
            )

    @classmethod
    def of(
        cls,
        batch_id: int,
        *,
        month: Month | None = None,
        recon_date: date | None = None,
        as_of: date | None = None,
        started_at: datetime | None = None,
    ) -> Run:
        """Create a run for the given date or month, defaulting to one month before ``as_of`` (or the start date)."""
        started_at = started_at or utc_now()
        if recon_date is None:
            recon_date = (
                month.first_day if month else add_months(as_of or started_at.date(), -1)
            )
        return cls(month or Month.of(recon_date), recon_date, batch_id, started_at)
