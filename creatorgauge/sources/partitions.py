"""Partition discovery and pruning based on folder names, so jobs open only the files they need."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

from creatorgauge.periods import (
    PERIOD_PATTERN,
    Period,
    Periods,
    Week,
    select_load_days,
    select_weeks,
    parse_period,
)
from creatorgauge.sources import files
from creatorgauge.sources.schemas import COLUMNS, DAILY_TABLES, WEEKLY_TABLES

_PERIOD_FOLDER_PATTERN = rf"[^/=]+=[^/]*|{PERIOD_PATTERN}"
# Matches a single-file table, or a table folder followed only by partition or period subfolders.
_TABLE_PATH_PATTERN = re.compile(
    rf"/({'|'.join(COLUMNS)})(?:\.parquet)?(?:((?:/(?:{_PERIOD_FOLDER_PATTERN}))*/)[^/]*)?$"
)


def parse_table_from_path(file_path: str) -> str | None:
    """Return the input table name parsed from a file path, or None if there is no match."""
    path_match = _TABLE_PATH_PATTERN.search(file_path)
    return path_match and path_match[1]


def parse_period_from_path(file_path: str) -> Period | None:
    """Parse the period from the folders between the table root and the file, in any supported layout."""
    path_match = _TABLE_PATH_PATTERN.search(file_path)
    partition_path = path_match and path_match[2] or ""
    year_match, week_match = (
        re.search(rf"/(?:iso_)?{part}=(\d+)/", partition_path)
        for part in ("year", "week")
    )
    if year_match and week_match:
        return Week(int(year_match[1]), int(week_match[1]))
    label_match = re.search(rf"[/=]({PERIOD_PATTERN})/", partition_path)
    return label_match and parse_period(label_match[1])


def _parse_week_parts(partition_values: Mapping[str, str]) -> dict[str, int]:
    return {
        name: int(partition_values[name])
        for name in Week._fields
        if partition_values.get(name, "").isdecimal()
    }


def _get_period_labels(partition_values: Mapping[str, str]) -> set[str]:
    return {
        partition_values[name]
        for name in ("period", "load_day")
        if re.fullmatch(PERIOD_PATTERN, partition_values.get(name, ""))
    }


def _list_partitions(
    spark: SparkSession, folder: str, parent_values: Mapping[str, str]
) -> dict[str, dict[str, str]]:
    """Map the glob pattern of each partition directly under `folder` to its values, including `parent_values`."""
    partitions = {}
    for child in files.glob_paths(spark, f"{folder}/[^_.]*=*", folders_only=True):
        name, _, value = child.rpartition("/")[2].partition("=")
        partitions[files.literal_pattern(child)] = {**parent_values, name: value}
    return partitions


def _may_contain_periods(
    table: str, partition_values: Mapping[str, str], periods: Periods
) -> bool:
    """Return whether a partition may contain rows for `periods`. Unrecognized values never cause pruning."""
    week_parts = _parse_week_parts(partition_values)
    labels = _get_period_labels(partition_values)
    weeks = select_weeks(periods) if table in WEEKLY_TABLES else ()
    days = (
        select_load_days(periods)
        if table in DAILY_TABLES and not (week_parts and table in WEEKLY_TABLES)
        else ()
    )
    if weeks is None:
        return all("W" in label for label in labels)
    candidate_periods = [
        *days,
        *(week for week in weeks if week_parts.items() <= week._asdict().items()),
    ]
    return any(labels <= {str(period)} for period in candidate_periods)


def prune_partitions(
    spark: SparkSession, table: str, path: str, periods: Periods
) -> list[str]:
    """Return glob patterns for the folders at or below `path` that may contain rows for `periods`.

    Pruned folders are never listed. A table may be partitioned by `iso_year` and `iso_week`, by
    `load_day`, by `period`, and by any other column at any level.
    """

    def walk_partitions(
        folder: str, partition_values: Mapping[str, str]
    ) -> Iterator[str]:
        partitions = _list_partitions(spark, folder, partition_values)
        if not partitions:
            yield folder
        for child, child_values in partitions.items():
            if _may_contain_periods(table, child_values, periods):
                yield from walk_partitions(child, child_values)

    return [path] if periods is None else list(walk_partitions(path, {}))


def list_partition_periods(
    spark: SparkSession, table: str, path: str
) -> set[Period] | None:
    """Return the periods in the partition names under `path`, or None if any folder's period is unknown.

    No files are opened and period folders are not listed, so a returned period may have no data.
    """

    def walk_partitions(
        folder: str, partition_values: Mapping[str, str]
    ) -> Iterator[Period | None]:
        if table in WEEKLY_TABLES and len(
            week_parts := _parse_week_parts(partition_values)
        ) == len(Week._fields):
            yield Week(**week_parts)
        elif labels := _get_period_labels(partition_values):
            yield from map(parse_period, labels)
        elif partitions := _list_partitions(spark, folder, partition_values):
            for child, child_values in partitions.items():
                yield from walk_partitions(child, child_values)
        else:
            yield None

    periods = set(walk_partitions(path, {}))
    return None if None in periods else periods
