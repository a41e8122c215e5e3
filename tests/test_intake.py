"""Test exactly-once file ingestion with late arrivals and interrupted runs. All ids are synthetic."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from creatorgauge.plans import audience
from tests.support import add_file, assert_rows, table, write_tables


def make_account_rows(week: int, ids: str) -> list[dict]:
    """Build one account row per character in `ids` for the given ISO week of 2024."""
    return [
        {"acnt_id": account, "feed": "own", "iso_year": 2024, "iso_week": week}
        for account in ids
    ]


def list_stored_files(root: Path) -> dict[str, set[str]]:
    return {
        folder.name: {file.name for file in folder.glob("*.parquet")}
        for folder in (root / "accounts").iterdir()
    }


def corrupt_preserving_metadata(path: Path) -> None:
    """Zero-fill a file, preserving its size and timestamps, so that any attempt to parse it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "in box" / "accounts.parquet"


@pytest.mark.parametrize("job", [audience.account_profile_history])
def test_rerun_does_not_read_unchanged_files(spark, tmp_path, job):
    events = [{"acnt_id": "a", "reg_date": datetime(2024, 12, day)} for day in (24, 25)]
    source = write_tables(
        tmp_path / "in",
        accounts=make_account_rows(51, "a") + make_account_rows(52, "ab"),
        follow_events=events,
    )
    first_result = job(spark, source, output=str(tmp_path / "out")).collect()
    for path in Path(source).glob("*/*"):
        corrupt_preserving_metadata(path)
    assert len(first_result) == 2
    assert_rows(job(spark, source, output=str(tmp_path / "out")), first_result)


def test_profile_history_merges_late_arriving_file_into_existing_week(spark, tmp_path):
    for rows in (
        make_account_rows(50, "a") + make_account_rows(51, "a"),
        make_account_rows(50, "b"),
    ):
        add_file(tmp_path, "accounts", rows)
        history = audience.account_profile_history(
            spark, tmp_path, output=str(tmp_path / "history")
        )
    assert_rows(history.select("acnt_id", "weeks_seen"), [("a", 2), ("b", 1)])
