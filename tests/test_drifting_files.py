"""Test that snapshot files with schema drift are read with the declared types. All ids are synthetic."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl

from creatorgauge.functions.times import in_weeks
from creatorgauge.periods import Week
from creatorgauge.sources import parquet_files
from creatorgauge.sources.tables import open_tables
from tests.support import assert_rows


def apply_schema_drift(df: DataFrame, week: Week) -> DataFrame:
    """Return one week's rows with ids cast to bigint and, for 2025, counters cast to double (null becomes NaN)."""
    casts = {
        name: col(name).try_cast("bigint")
        for name in df.columns
        if name.endswith("_id")
    }
    if week.iso_year == 2025:
        counters = [name for name in df.columns if name.endswith("_cnt")]
        casts |= {
            name: nvl(col(name).cast("double"), lit(float("nan"))) for name in counters
        }
    return df.where(in_weeks([week])).withColumns(casts)


def test_reads_pandas_export_with_unsupported_column_type(spark, tmp_path):
    pandas_df = pd.DataFrame(
        {"media_id": [1, 2], "like_cnt": [5, None], "exported_at": pd.Timestamp(1)}
    )
    pandas_df.to_parquet(tmp_path / "post_counters.parquet")
    assert_rows(
        open_tables(spark, tmp_path)["post_counters"].select("media_id", "like_cnt"),
        [("1", 5), ("2", None)],
    )


def test_schemas_are_compared_on_executors_above_footer_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_files, "DIRECT_FOOTERS", 1)
    for week, data_type in enumerate(["string", "string", "bigint", "int"]):
        folder = tmp_path / "a b%20" / "posts.parquet" / f"iso_week={week}"
        spark.sql(f"SELECT CAST(7 AS {data_type}) AS acnt_id").write.parquet(
            str(folder)
        )
    posts = open_tables(spark, tmp_path / "a b%20")["posts"]
    assert_rows(posts.select("acnt_id", "iso_week"), [("7", week) for week in range(4)])
