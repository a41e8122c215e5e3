"""Expressions for ISO weeks, load dates and post timestamps, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    extract,
    lit,
    regexp_extract,
    weekofyear,
)

from creatorgauge.functions import ColumnOrName, as_column
from creatorgauge.periods import ONE_DAY, Week

WEEK_COLUMNS = ["iso_year", "iso_week"]

# Post timestamp format in the public collection, e.g. 2024-12-03T09:15:22+0000.
POST_TIME_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\+0000\z"


def parse_post_time(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp, returning null if it is invalid or does not match `POST_TIME_PATTERN`."""
    return regexp_extract(text, POST_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods between two timestamps, so 23:00 to 01:00 is 0."""
    return extract(lit("DAY"), as_column(end) - as_column(start))


def week_start() -> Column:
    """Return the Monday of the row's `iso_year` and `iso_week`. 4 January is always in ISO week 1."""
    return expr(
        "date_add(trunc(make_date(iso_year, 1, 4), 'week'), (iso_week - 1) * 7)"
    )


def iso_week_columns(day: ColumnOrName) -> dict[str, Column]:
    """Derive `iso_year` and `iso_week` from a date, for use with `withColumns`."""
    return {"iso_year": extract(lit("YEAROFWEEK"), day), "iso_week": weekofyear(day)}


def literal_week_columns(week: Week) -> dict[str, Column]:
    """Return `week` as `iso_year` and `iso_week` literals, for use with `withColumns`."""
    return {"iso_year": lit(week.iso_year), "iso_week": lit(week.iso_week)}


def next_week_columns() -> dict[str, Column]:
    """Return `iso_year` and `iso_week` shifted forward one week, for use with `withColumns`."""
    return iso_week_columns(date_add(week_start(), 7))


def week_label() -> Column:
    """Format the row's ISO week as a label, e.g. 2025-W01."""
    return expr("concat(string(iso_year), '-W', lpad(string(iso_week), 2, '0'))")


def in_weeks(weeks: Iterable[Week]) -> Column:
    """Build a filter directly on the week columns, so Spark can prune partitions and row groups."""
    weeks_by_year: dict[int, list[str]] = {}
    for week in sorted(set(weeks)):
        weeks_by_year.setdefault(week.iso_year, []).append(str(week.iso_week))
    predicates = [
        f"iso_year = {year} AND iso_week IN ({', '.join(week_numbers)})"
        for year, week_numbers in weeks_by_year.items()
    ]
    return expr(" OR ".join(predicates) or "false")


def load_day() -> Column:
    """Return the date on which a daily row was loaded into the database."""
    return expr("CAST(reg_date AS date) AS load_day")


def loaded_on(days: Iterable[date]) -> Column:
    """Build a load date filter, expressed as `reg_date` ranges to allow predicate pushdown."""
    load_dates = set(days)
    starts = sorted(day for day in load_dates if day - ONE_DAY not in load_dates)
    ends = sorted(
        day + ONE_DAY for day in load_dates if day + ONE_DAY not in load_dates
    )
    predicates = [
        f"reg_date >= TIMESTAMP_NTZ '{start}' AND reg_date < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(starts, ends)
    ]
    return expr(" OR ".join(predicates) or "false")
