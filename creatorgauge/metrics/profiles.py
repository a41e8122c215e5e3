"""Deduplicate repeated and conflicting snapshots into one canonical profile per account and period.

Window functions in this module run on one row per period, so the number of periods bounds their partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lower

from creatorgauge.functions.times import load_day, next_week_columns, week_start
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, ACCOUNT_WEEK_KEYS
from creatorgauge.operators.dedupe import get_first_row_per_key

IS_CONNECTED = "acnt_conn_yn <=> 'Y'"
IS_UNCONNECTED = "acnt_conn_yn <=> 'N'"
# Null-safe comparison, so accounts with an unknown post count are kept.
MAY_HAVE_POSTS = "NOT media_cnt <=> 0"

_HAS_ID_AND_HANDLE = "acnt_id <> '' AND acnt_nm <> ''"
_PROFILE_ORDER = ["acnt_nm", "acnt_conn_yn", "follower_cnt", "follow_cnt", "media_cnt"]
_SNAPSHOT_ORDER = ["base_ymd", "follower_cnt", "media_cnt"]


def get_weekly_profiles(accounts: DataFrame) -> DataFrame:
    """Return the first `accounts` row per week and account, ordered by `_PROFILE_ORDER`."""
    return get_first_row_per_key(
        accounts.where("acnt_id IS NOT NULL"), ACCOUNT_WEEK_KEYS, _PROFILE_ORDER
    )


def get_previous_week_profiles(accounts: DataFrame) -> DataFrame:
    """Return the previous week's profiles for each week, which represent the audience for that week's posts."""
    return get_weekly_profiles(accounts.withColumns(next_week_columns()))


def get_unconnected_profiles(accounts: DataFrame) -> DataFrame:
    """Filter `get_previous_week_profiles` to the accounts that are scored from public data."""
    return (
        get_previous_week_profiles(accounts).where(IS_UNCONNECTED).where(MAY_HAVE_POSTS)
    )


def get_current_handles(accounts: DataFrame) -> DataFrame:
    """Return the latest non-empty handle as `current_handle` for each account that has had one."""
    latest_handle = expr(
        "max(struct(iso_year, iso_week, acnt_nm)).acnt_nm AS current_handle"
    )
    return accounts.where(_HAS_ID_AND_HANDLE).groupBy("acnt_id").agg(latest_handle)


def get_handle_owners(accounts: DataFrame) -> DataFrame:
    """Return the `owner` of each lower-cased `handle`, or null with `shared` set if several accounts have used it."""
    return (
        accounts.where(_HAS_ID_AND_HANDLE)
        .groupBy(lower("acnt_nm").alias("handle"))
        .agg(
            F.min("acnt_id").alias("least"),
            (F.min("acnt_id") != F.max("acnt_id")).alias("shared"),
        )
        .selectExpr("handle", "shared", "IF(shared, NULL, least) AS owner")
    )


def get_weekly_counts(profile_snapshots: DataFrame) -> DataFrame:
    """Return follower and post counts from the first snapshot (by `_SNAPSHOT_ORDER`) per week and account."""
    return get_first_row_per_key(
        profile_snapshots.dropna(subset=ACCOUNT_WEEK_KEYS),
        ACCOUNT_WEEK_KEYS,
        _SNAPSHOT_ORDER,
    )


def get_counts_by_load_day(profile_snapshots: DataFrame) -> DataFrame:
    """Return follower and post counts from the first snapshot (by `_SNAPSHOT_ORDER`) per load day and account."""
    daily_snapshots = profile_snapshots.dropna(subset=["acnt_id", "reg_date"]).select(
        "*", load_day()
    )
    return get_first_row_per_key(
        daily_snapshots, ACCOUNT_DAY_KEYS, _SNAPSHOT_ORDER
    ).drop("base_ymd")


def get_observed_followers(profile_snapshots: DataFrame) -> DataFrame:
    """Return the minimum `follower_cnt` per account and observation date, regardless of load time."""
    return (
        profile_snapshots.dropna(subset=["acnt_id", "base_ymd", "follower_cnt"])
        .groupBy("acnt_id", "base_ymd")
        .agg(F.min("follower_cnt").alias("follower_cnt"))
    )


def get_daily_followers(profile_snapshots: DataFrame) -> DataFrame:
    """Apply `get_observed_followers` to the daily snapshots of linked accounts only."""
    return get_observed_followers(profile_snapshots.where("reg_date IS NOT NULL"))


def _with_previous_period(
    df: DataFrame, period_start: Column, period_days: int, columns: Sequence[str]
) -> DataFrame:
    account_window = Window.partitionBy("acnt_id").orderBy("_day")
    lag_columns = {f"prev_{name}": lag(name).over(account_window) for name in columns}
    return (
        df.withColumn("_day", period_start)
        .withColumns(
            {**lag_columns, "_step": datediff("_day", lag("_day").over(account_window))}
        )
        .where(f"_step = {period_days}")
        .drop("_day", "_step")
    )


def with_previous_week(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each account's previous-week `columns` as `prev_<column>`, dropping rows with no previous week."""
    return _with_previous_period(df, week_start(), 7, columns)


def with_previous_day(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add each account's previous-day `columns` as `prev_<column>`, dropping rows with no previous day."""
    return _with_previous_period(df, col(date_column), 1, columns)
