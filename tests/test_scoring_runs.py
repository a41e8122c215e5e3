"""Tests for scheduled scoring runs: missing input, reruns, interruptions and corrections."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from creatorgauge.functions.times import loaded_on
from creatorgauge.periods import Week
from creatorgauge.plans import (
    audience,
    audience_sql,
    campaigns,
    campaigns_sql,
)
from creatorgauge.sources.csv_files import write_csv
from creatorgauge.sources.schemas import WEEKLY_TABLES
from creatorgauge.sources.tables import open_tables
from tests.support import assert_matches_sql, write_tables


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_profile_history_merge_is_incremental_and_idempotent(spark, messy, tmp_path):
    for predicate in ("iso_year < 2021", "iso_year < 2025", "true", "true"):
        source = open_tables(spark, messy).where(["accounts"], expr(predicate))
        history = audience.account_profile_history(spark, source, output=str(tmp_path))
    assert_matches_sql(history, messy, audience_sql.ACCOUNT_PROFILE_HISTORY)


def test_profile_history_merges_late_arriving_weeks_and_rows(spark, messy, tmp_path):
    for predicate in (
        "iso_week IN (50, 1)",
        "iso_week <> 51 AND right(acnt_id, 1) < '5'",
        "true",
    ):
        source = open_tables(spark, messy).where(["accounts"], expr(predicate))
        history = audience.account_profile_history(spark, source, output=str(tmp_path))
    assert_matches_sql(history, messy, audience_sql.ACCOUNT_PROFILE_HISTORY)
    merged_mtimes = get_data_file_mtimes(tmp_path)
    audience.account_profile_history(spark, messy, output=str(tmp_path))
    ledger_mtimes = get_data_file_mtimes(tmp_path / "_ledger")
    audience.account_profile_history(spark, messy, output=str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == merged_mtimes | ledger_mtimes


def test_late_week_splits_profile_version_and_correction_merges_it_back(
    spark, tmp_path
):
    def merge_weeks(handle: str, *weeks: int) -> list[tuple]:
        accounts = [
            {"acnt_id": "1", "acnt_nm": handle, "iso_year": 2024, "iso_week": week}
            for week in weeks
        ]
        source = write_tables(tmp_path / f"{handle}{weeks[0]}", accounts=accounts)
        history = audience.account_profile_history(
            spark, source, output=str(tmp_path / "history")
        )
        return [
            (row.valid_from.day, row.acnt_nm, row.weeks_seen)
            for row in history.orderBy("valid_from").collect()
        ]

    assert merge_weeks("ann", 50, 52) == [(9, "ann", 2)]
    assert merge_weeks("anna", 51) == [(9, "ann", 1), (16, "anna", 1), (23, "ann", 1)]
    assert merge_weeks("ann", 51) == [(9, "ann", 3)]


def test_campaign_report_is_exported_with_korean_headers(spark, messy, tmp_path):
    report = campaigns.campaign_report(spark, messy, output=str(tmp_path / "report"))
    header = next(tmp_path.rglob("*.csv")).read_text(encoding="utf-8").splitlines()[0]
    metric_headers = "크리에이터 활동성,트렌드지수(팔로워순증가량),콘텐츠 참여도,팔로워 충성도,콘텐츠 효율성,광고 효율성"
    assert header == f"acnt_id,acnt_nm,{metric_headers}"
    assert (
        spark.read.csv(str(tmp_path / "report"), header=True).count()
        == report.count()
        > 0
    )


def test_campaign_report_from_standalone_snapshots_and_csv_matches_sql(
    spark, messy, messy_rows, tmp_path
):
    def write_snapshot(week: Week) -> str:
        null_snapshot_keys = dict.fromkeys(["feed", "iso_year", "iso_week"])
        tables = {
            table: [
                row | null_snapshot_keys
                for row in messy_rows[table]
                if (row["iso_year"], row["iso_week"]) == week
            ]
            for table in WEEKLY_TABLES
        }
        return write_tables(tmp_path / str(week), **tables)

    csv_path = str(tmp_path / "campaigns.csv")
    write_csv(open_tables(spark, messy)["campaign_revenue"], csv_path)
    report = campaigns.campaign_report_from_files(
        spark,
        earlier=write_snapshot(Week(2024, 52)),
        later=write_snapshot(Week(2025, 1)),
        campaigns=csv_path,
    )
    assert_matches_sql(report, messy, campaigns_sql.CAMPAIGN_REPORT)
