"""Calendar helpers that map a scoring run date to ISO weeks and load days."""

from __future__ import annotations

import re
from datetime import date, timedelta
from typing import Literal, NamedTuple

# Jobs never read the system clock, so runs are reproducible. A scheduler passes its own run date.
DEFAULT_RUN_DATE = date(2025, 1, 1)

# Linked accounts are scored by comparing the load from 6 days before the run with the previous day's.
INSIGHT_DELAY = timedelta(days=6)
ONE_DAY = timedelta(days=1)


class Week(NamedTuple):
    """An ISO week. Weeks sort by year first, so 2024-W52 precedes 2025-W01."""

    iso_year: int
    iso_week: int

    @classmethod
    def of(cls, day: date) -> Week:
        return cls(*day.isocalendar()[:2])

    @property
    def monday(self) -> date:
        return date.fromisocalendar(self.iso_year, self.iso_week, 1)

    def earlier(self, weeks: int = 1) -> Week:
        return Week.of(self.monday - timedelta(weeks=weeks))

    def __str__(self) -> str:
        return f"{self.iso_year}-W{self.iso_week:02d}"


# A snapshot's period: the collection week for public data, or the load day for insights.
Period = Week | date
ALL_WEEKS = "all weeks"
# Period filter for reading a table: specific periods, all weeks but no load days, or None for everything.
Periods = frozenset[Period] | Literal["all weeks"] | None

PERIOD_PATTERN = r"\d{4}-W\d\d|\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"


def parse_period(label: str) -> Period:
    """Parse a period label such as 2025-W01 or 2024-12-26. Inverse of `str(period)`."""
    if week_match := re.fullmatch(r"(\d+)-W(\d\d)", label):
        return Week(int(week_match[1]), int(week_match[2]))
    return date.fromisoformat(label)


def select_weeks(periods: Periods) -> frozenset[Week] | None:
    """Return the weeks in `periods`, or None if all weeks are selected."""
    if periods in (None, ALL_WEEKS):
        return None
    return frozenset(period for period in periods if isinstance(period, Week))


def select_load_days(periods: Periods) -> frozenset[date] | None:
    """Return the load days in `periods`, or None if all load days are selected."""
    if periods == ALL_WEEKS:
        return frozenset()
    return periods and periods - select_weeks(periods)


def get_scored_load_day(run_date: date) -> date:
    """Return the later of the two load days compared when scoring linked accounts."""
    return run_date - INSIGHT_DELAY


def days_before(run_date: date, offsets: tuple[int, int]) -> tuple[date, date]:
    """Convert two offsets, in days before `run_date`, to an (earlier, later) pair of dates."""
    earlier, later = (run_date - timedelta(days=offset) for offset in offsets)
    if earlier >= later:
        raise ValueError(f"the first offset must be the greater one, got {offsets}")
    return earlier, later
