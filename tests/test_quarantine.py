"""Unreadable files fail the job with their name, or are skipped entirely and reported. All ids and corruption are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from creatorgauge.periods import Week
from creatorgauge.plans import intake
from creatorgauge.sources import files
from creatorgauge.sources.quarantine import Quarantine, UnreadableFileError
from creatorgauge.sources.tables import open_tables
from tests.support import Stop, assert_rows, stopping, write_file

DAY = date(2024, 12, 26)


def make_daily_rows(count: int, day: int = DAY.day) -> list[dict]:
    return [
        {"acnt_id": f"id-{i // 2:08d}", "reg_date": datetime(2024, 12, day)}
        for i in range(count)
    ]


def cut_in_half(path: Path) -> None:
    path.write_bytes(path.read_bytes()[: path.stat().st_size // 2])


def blank_last_row_group(path: Path) -> None:
    content = path.read_bytes()
    metadata = pq.read_metadata(path)
    column = metadata.row_group(metadata.num_row_groups - 1).column(0)
    start = column.dictionary_page_offset or column.data_page_offset
    end = len(content) - 8 - metadata.serialized_size
    path.write_bytes(content[:start] + bytes(end - start) + content[end:])


def change_one_value(path: Path) -> None:
    path.write_bytes(path.read_bytes().replace(b"id-00000007", b"id-99999999"))


def make_empty(path: Path) -> None:
    path.write_bytes(b"")


FILE_CORRUPTIONS = [cut_in_half, blank_last_row_group, change_one_value, make_empty]


def write_day_with_corrupt_files(root: Path, *corruptions) -> str:
    """Write a daily snapshot with one valid three-row delivery and one delivery per corruption type."""
    folder = root / "profile_insights" / str(DAY)
    write_file(folder / "whole.0.parquet", "profile_insights", make_daily_rows(3))
    write_options = {
        "row_group_size": 10_000,
        "write_page_checksum": True,
        "compression": "none",
    }
    for corrupt in corruptions:
        corrupt(
            write_file(
                folder / f"{corrupt.__name__}.0.parquet",
                "profile_insights",
                make_daily_rows(30_000),
                **write_options,
            )
        )
    return str(root)


def test_skip_unreadable_loads_valid_files_and_reports_corrupt_files(
    spark, tmp_path, caplog
):
    snapshots = write_day_with_corrupt_files(tmp_path / "in", *FILE_CORRUPTIONS)
    output = str(tmp_path / "out")
    result = intake.load_deliveries(
        spark, snapshots=snapshots, skip_unreadable=True, output=output
    )
    outcomes = [
        ("whole", "loaded", 3, 2),
        *[(corrupt.__name__, "quarantined", 0, 0) for corrupt in FILE_CORRUPTIONS],
    ]
    assert_rows(
        result, [("profile_insights", str(DAY), *outcome) for outcome in outcomes]
    )
    assert_rows(
        open_tables(spark, output)["profile_insights"].drop("acnt_nm"),
        [row.values() for row in make_daily_rows(3)],
    )

    report = {
        Path(row.file).name.split(".")[0]: row
        for row in Quarantine.of_output(spark, output).report().collect()
    }
    assert {(row.table_name, row.period) for row in report.values()} == {
        ("profile_insights", str(DAY))
    }
    expected_errors = [
        "not a Parquet file",
        "uncompressed_page_size",
        "checksum",
        "not a Parquet file",
    ]
    for corrupt, expected_error in zip(FILE_CORRUPTIONS, expected_errors):
        assert (
            expected_error in report[corrupt.__name__].error
            and corrupt.__name__ in caplog.text
        )


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_corrupt_file_raises_with_table_period_and_path_by_default(
    spark, tmp_path, damage
):
    with pytest.raises(
        UnreadableFileError,
        match=f"profile_insights for {DAY}, file .*/{damage.__name__}.0.parquet",
    ):
        intake.load_deliveries(
            spark, snapshots=write_day_with_corrupt_files(tmp_path, damage)
        )


def test_load_reads_only_requested_periods(spark, tmp_path):
    snapshots = write_day_with_corrupt_files(tmp_path, cut_in_half)
    write_file(
        tmp_path / "profile_insights/2024-12-25/am.parquet",
        "profile_insights",
        make_daily_rows(1, day=25),
    )
    result = intake.load_deliveries(
        spark, snapshots=snapshots, periods=[date(2024, 12, 25), Week(2025, 1)]
    )
    assert_rows(result, [("profile_insights", "2024-12-25", "am", "loaded", 1, 1)])


def test_failed_load_resumes_with_missing_tables(spark, tmp_path):
    output = tmp_path / "out"
    options = {
        "snapshots": write_day_with_corrupt_files(
            tmp_path / "in", blank_last_row_group
        ),
        "output": str(output),
    }
    write_file(
        tmp_path / f"in/follow_events/{DAY}/am.parquet",
        "follow_events",
        make_daily_rows(1),
    )
    with pytest.raises(UnreadableFileError):
        intake.load_deliveries(spark, **options)
    assert not (output / "profile_insights.parquet").exists()
    committed_files = set((output / "follow_events.parquet").rglob("*"))

    write_file(
        tmp_path / f"in/profile_insights/{DAY}/blank_last_row_group.0.parquet",
        "profile_insights",
        make_daily_rows(5),
    )
    result = intake.load_deliveries(spark, **options).select(
        "delivery", "status", "row_cnt"
    )
    assert_rows(
        result,
        [
            ("am", "loaded", 1),
            ("whole", "loaded", 3),
            ("blank_last_row_group", "loaded", 5),
        ],
    )
    assert (
        committed_files
        and set((output / "follow_events.parquet").rglob("*")) == committed_files
    )

    write_file(
        tmp_path / f"in/follow_events/{DAY}/pm.parquet",
        "follow_events",
        make_daily_rows(1),
    )
    with pytest.raises(FileExistsError, match="follow_events"):
        intake.load_deliveries(spark, **options)


def test_only_files_skipped_by_completed_load_count_as_quarantined(spark, tmp_path):
    options = {
        "snapshots": write_day_with_corrupt_files(
            tmp_path / "in", cut_in_half, make_empty
        ),
        "output": str(tmp_path / "out"),
    }
    with stopping(files, "move_into_place"), stopping(
        files, "remove_folder"
    ), pytest.raises(Stop):
        intake.load_deliveries(spark, skip_unreadable=True, **options)
    write_file(
        tmp_path / f"in/profile_insights/{DAY}/make_empty.0.parquet",
        "profile_insights",
        make_daily_rows(1),
    )
    for _ in range(2):
        result = intake.load_deliveries(spark, skip_unreadable=True, **options).select(
            "delivery", "status"
        )
        assert_rows(
            result,
            [
                ("whole", "loaded"),
                ("make_empty", "loaded"),
                ("cut_in_half", "quarantined"),
            ],
        )
    with pytest.raises(UnreadableFileError, match="cut_in_half"):
        intake.load_deliveries(spark, **options)
