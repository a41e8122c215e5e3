"""Assemble input tables from snapshot folders and a database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from creatorgauge.functions.times import literal_week_columns
from creatorgauge.operators.joins import union_by_name
from creatorgauge.periods import Period, Periods, Week, select_load_days, select_weeks
from creatorgauge.sources.database import Database
from creatorgauge.sources.feeds import conform_to_schema
from creatorgauge.sources.folders import DailyFolders, PeriodFolders, WeeklyFolders
from creatorgauge.sources.quarantine import Quarantine
from creatorgauge.sources.schemas import (
    COLUMNS,
    DAILY_TABLES,
    SNAPSHOT_TABLES,
    WEEKLY_TABLES,
    get_most_granular_id_column,
)
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Tables, open_tables


def assemble_tables(
    spark: SparkSession,
    *,
    folder: str | None = None,
    weekly: Sequence[WeeklyFolders] = (),
    daily: DailyFolders | None = None,
    store: PeriodFolders | None = None,
    database: Database | None = None,
    database_tables: Mapping[str, str] | None = None,
    quarantine: Quarantine | None = None,
) -> Tables:
    """Build each input table as the union of its configured sources, falling back to `folder` if it has none.

    `database_tables` maps input tables to their names in `database`. The rows a job needs are first
    materialized to scratch storage, so all steps see the same data and the database is read only once.
    If `quarantine` is set, unreadable files are skipped in all sources.
    """
    db_table_names = database_tables or {}
    if db_table_names and database is None:
        raise ValueError(f"no database to read {', '.join(db_table_names)} from")
    if quarantine:
        daily, store, *weekly = (
            source and replace(source, quarantine=quarantine)
            for source in (daily, store, *weekly)
        )
    fallback_tables = folder and open_tables(
        spark, folder, check_columns=True, quarantine=quarantine
    )

    @cache
    def read_from_database(table: str, days: frozenset[date] | None) -> DataFrame:
        df = database.read(
            db_table_names[table], split_by="uid" if "uid" in COLUMNS[table] else None
        )
        if days is not None and table in DAILY_TABLES:
            weekly_dfs = (
                [df.where("reg_date IS NULL")] if table in WEEKLY_TABLES else []
            )
            daily_df = database.read_load_days(
                db_table_names[table],
                days,
                spread_by=get_most_granular_id_column(table),
            )
            df = union_by_name([daily_df, *weekly_dfs])
        return materialize(conform_to_schema(df, table))

    def open_table(table: str, periods: Periods) -> DataFrame:
        weeks = select_weeks(periods)
        days = select_load_days(periods)
        source_dfs = [
            feed.read(table, weeks) for feed in weekly if table in WEEKLY_TABLES
        ]
        if daily and table in DAILY_TABLES:
            source_dfs.append(daily.read(table, days))
        if store and table in SNAPSHOT_TABLES:
            source_dfs.append(store.read(table, weeks, days))
        if table in db_table_names:
            source_dfs.append(read_from_database(table, days))
        if source_dfs:
            return union_by_name(source_dfs)
        if not fallback_tables:
            raise LookupError(f"no source was given for the table {table}")
        return fallback_tables.open(table, periods)

    def get_folder_sources(
        table: str,
    ) -> list[WeeklyFolders | DailyFolders | PeriodFolders]:
        sources = [
            *((feed, WEEKLY_TABLES) for feed in weekly),
            (daily, DAILY_TABLES),
            (store, SNAPSHOT_TABLES),
        ]
        return [source for source, tables in sources if source and table in tables]

    overridden_tables = {*db_table_names, *filter(get_folder_sources, COLUMNS)}
    fallback_paths = (
        {
            table: path
            for table, path in fallback_tables.paths.items()
            if table not in overridden_tables
        }
        if fallback_tables
        else {}
    )

    def list_periods(table: str) -> set[Period] | None:
        if table in fallback_paths:
            return fallback_tables.list_periods(table)
        if table in db_table_names or not get_folder_sources(table):
            return None
        return {
            period
            for source in get_folder_sources(table)
            for period in source.periods(table)
        }

    return Tables(open_table, fallback_paths, quarantine, list_periods)


def read_weekly_snapshot_folders(
    spark: SparkSession, folders_by_week: Mapping[Week, str]
) -> Tables:
    """Read the weekly tables from one folder per week. Week columns are added, so the files may omit them."""
    return Tables(
        lambda table, _: union_by_name(
            open_tables(spark, folder)[table].withColumns(literal_week_columns(week))
            for week, folder in folders_by_week.items()
        )
    )
