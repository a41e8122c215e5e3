"""Access to a job's input tables, independent of where they are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from creatorgauge.periods import ALL_WEEKS, Period, Periods
from creatorgauge.sources import files
from creatorgauge.sources.parquet_files import TableFiles
from creatorgauge.sources.partitions import list_partition_periods, prune_partitions
from creatorgauge.sources.quarantine import Quarantine
from creatorgauge.sources.schemas import COLUMNS, WEEKLY_TABLES

OpenTable = Callable[[str, Periods], DataFrame]
ListPeriods = Callable[[str], set[Period] | None]


class Tables:
    """Input tables by name, opened lazily on first access.

    `open_table` receives the required periods and may omit rows from all others. `paths` maps
    plain file-backed tables to their locations, so a load job can ingest them file by file.
    `quarantine`, if set, is where such a job records unreadable files instead of failing.
    `list_periods` returns the periods that may have rows without opening the table, or None if unknown.
    """

    def __init__(
        self,
        open_table: OpenTable,
        paths: Mapping[str, str] | None = None,
        quarantine: Quarantine | None = None,
        list_periods: ListPeriods = lambda name: None,
    ) -> None:
        self.open = cache(open_table)
        self.list_periods = list_periods
        self.paths = paths or {}
        self.quarantine = quarantine

    def __getitem__(self, name: str) -> DataFrame:
        return self.open(name, None)

    def _changing(
        self, names: Collection[str], open_table: OpenTable, other_periods: bool = False
    ) -> Tables:
        return Tables(
            lambda name, periods: (open_table if name in names else self.open)(
                name, periods
            ),
            {name: path for name, path in self.paths.items() if name not in names},
            self.quarantine,
            lambda name: (
                None if other_periods and name in names else self.list_periods(name)
            ),
        )

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return self._changing(
            overrides, lambda name, _: overrides[name], other_periods=True
        )

    def where(self, names: Collection[str], condition: Column) -> Tables:
        """Return a copy with the named tables filtered by `condition`."""
        return self._changing(
            names, lambda name, periods: self.open(name, periods).where(condition)
        )

    def needing_only(self, names: Collection[str], periods: Iterable[Period]) -> Tables:
        """Return a copy that requests only the given periods of the named tables.

        This is a pruning hint that lets a source skip listing or reading other periods. It does not replace a filter.
        """
        required_periods = frozenset(periods)
        return self._changing(names, lambda name, _: self.open(name, required_periods))

    def of_feeds(self, feeds: Sequence[str]) -> Tables:
        """Return a copy with the weekly tables filtered to the given collection feeds."""

        def open_weekly_table(name: str, periods: Periods) -> DataFrame:
            return self.open(name, ALL_WEEKS if periods is None else periods).where(
                col("feed").isin(list(feeds))
            )

        return self._changing(WEEKLY_TABLES, open_weekly_table)


# A job's input: a folder with one `<table>.parquet` per table, or a `Tables` instance.
Source = str | os.PathLike | Tables


def table_path(folder: str | os.PathLike, name: str) -> str:
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def open_tables(
    spark: SparkSession,
    source: Source,
    check_columns: bool = False,
    quarantine: Quarantine | None = None,
) -> Tables:
    """Return the tables of `source`. Tables read from a folder are conformed to their declared schemas.

    For a partitioned table, only the partitions of the required periods are listed and opened.
    A declared column missing from the files reads as null, or raises an error if `check_columns` is set.
    An unreadable file also raises an error, unless there is a `quarantine` to record it in.
    """
    if isinstance(source, Tables):
        return source
    paths = {name: table_path(source, name) for name in COLUMNS}

    @cache
    def read_table(name: str, folders: tuple[str, ...]) -> DataFrame:
        read_options = (
            {"basePath": paths[name]} if files.is_folder(spark, paths[name]) else {}
        )
        table_files = TableFiles(
            spark, name, folders, quarantine=quarantine, **read_options
        )
        if check_columns:
            table_files.require_columns()
        return table_files.rows()

    def open_table(name: str, periods: Periods) -> DataFrame:
        return read_table(
            name, tuple(prune_partitions(spark, name, paths[name], periods))
        )

    return Tables(
        open_table,
        paths,
        quarantine,
        lambda name: list_partition_periods(spark, name, paths[name]),
    )
