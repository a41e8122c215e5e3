"""Tests for deliveries that could be silently dropped or permanently block a stream. All ids and corruption are synthetic."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creatorgauge.sources.quarantine import Quarantine, UnreadableFileError
from creatorgauge.sources.tables import open_tables
from creatorgauge.streaming.posts import stream_like_milestones
from tests.support import assert_rows, settings, write_file, write_tables

DAY = date(2024, 12, 26)


def make_like_rows(media_id: str, like_count: int) -> list[dict]:
    return [{"media_id": media_id, "base_ymd": DAY, "like_cnt": like_count}]


def test_stream_fails_on_empty_file_and_ingests_it_after_upload_completes(
    spark, tmp_path
):
    source = write_tables(tmp_path / "in", post_counters=make_like_rows("a", 100))
    output = str(tmp_path / "out")
    upload_path = Path(source, "post_counters.parquet", "upload.parquet")
    upload_path.touch()
    with pytest.raises(UnreadableFileError, match="post_counters .*upload.parquet"):
        stream_like_milestones(spark, source, output=output)
    write_file(upload_path, "post_counters", make_like_rows("b", 200))
    assert_rows(
        stream_like_milestones(spark, source, output=output),
        [("a", 100, DAY, 100), ("b", 100, DAY, 200)],
    )


def test_stream_with_skip_unreadable_quarantines_empty_file(spark, tmp_path):
    source = write_tables(tmp_path / "in", post_counters=make_like_rows("a", 100))
    output = str(tmp_path / "out")
    Path(source, "post_counters.parquet", "upload.parquet").touch()
    assert_rows(
        stream_like_milestones(spark, source, output=output, skip_unreadable=True),
        [("a", 100, DAY, 100)],
    )
    assert [
        Path(row.file).name
        for row in Quarantine.of_output(spark, output).report().collect()
    ] == ["upload.parquet"]


@pytest.mark.parametrize(
    ("kind", "ansi"), [(pa.float64(), "true"), (pa.float32(), "false")]
)
def test_non_finite_or_overflowing_counter_becomes_null(spark, tmp_path, kind, ansi):
    source = write_tables(tmp_path)
    counts = [150.0, math.nan, math.inf, -math.inf, 2.0**63]
    drifted_columns = {
        "media_id": list(range(5)),
        "base_ymd": [DAY] * 5,
        "like_cnt": pa.array(counts, kind),
    }
    pq.write_table(
        pa.table(drifted_columns),
        tmp_path / "post_counters.parquet" / "drifted.parquet",
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            open_tables(spark, source)["post_counters"].select("like_cnt"),
            [(150,), *[(None,)] * 4],
        )
        assert_rows(stream_like_milestones(spark, source), [("0", 100, DAY, 150)])
