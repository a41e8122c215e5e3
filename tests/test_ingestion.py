"""Test ingestion job output and input validation. All ids and text are synthetic."""

from __future__ import annotations

import csv
import itertools
from datetime import date

import pytest
from creatorgauge.sources import csv_files
from creatorgauge.sources.feeds import conform_to_schema
from creatorgauge.sources.layouts import assemble_tables
from tests.support import assert_rows, create_df, table

THIS_WEEK = {"feed": "own", "iso_year": 2025, "iso_week": 1}


def test_conform_to_schema_casts_float_counters_to_integers_and_nan_to_null(spark):
    raw_df = create_df(
        spark, "media_id bigint, like_cnt double", [(1, 12.0), (2, float("nan"))]
    )
    assert_rows(
        conform_to_schema(raw_df, "post_counters").select("media_id", "like_cnt"),
        [("1", 12), ("2", None)],
    )


def test_missing_source_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="members"):
        assemble_tables(spark)["members"]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "봄",
        "🌿",
        "\0",
        "\ufeff",
    ]
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product(special_chars, repeat=size)
    ]
    rows = [
        (index, text, text)
        for index, text in enumerate([*texts, None, "NULL", "\\N", "x" * 50_000])
    ]
    schema = "n int, middle string, last string"
    folder = tmp_path / "csv"
    csv_files.write_csv(create_df(spark, schema, rows), str(folder))
    assert_rows(csv_files.read_csv(spark, str(folder), schema), rows)

    parsed_by_stdlib = {}
    for path in folder.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_by_stdlib |= {
                int(record["n"]): record["last"] for record in csv.DictReader(file)
            }
    assert parsed_by_stdlib == {index: text or "" for index, text, _ in rows}
