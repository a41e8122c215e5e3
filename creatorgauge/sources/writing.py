"""Partitioned writes whose memory use does not grow with a task's input.

By default a task sorts all its rows by output partition before writing, which takes about twenty
times the size of its Parquet input. Here each task keeps one file open per output partition instead,
and buffers at most one row group per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from creatorgauge.session import default_setting

MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 16 << 20
# Spark falls back to sorting a task's remaining rows as soon as this many files are open.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _exceeds_open_file_limit(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether any task would write to more than `MAX_OPEN_FILES` output partitions."""
    task_partitions_df = df.select(
        spark_partition_id().alias("_task"), *columns
    ).distinct()
    return (
        not task_partitions_df.groupBy("_task")
        .count()
        .where(col("count") > MAX_OPEN_FILES)
        .isEmpty()
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str | None = None,
    partition_count: int | None = None,
) -> None:
    """Write `df` as Parquet, partitioned by `columns`.

    If tasks span too many output partitions, as in a backfill from unordered files, the rows are first
    rebalanced by `columns` to the session's advisory partition size. Detecting this requires a scan of
    `columns`, so `df` should be materialized unless the caller supplies the output `partition_count`.
    """
    rebalance = (
        _exceeds_open_file_limit(df, columns)
        if partition_count is None
        else partition_count > MAX_OPEN_FILES
    )
    output_df = df.hint("rebalance", *columns) if rebalance else df
    with default_setting(
        df.sparkSession, _CONCURRENT_WRITERS_SETTING, str(MAX_OPEN_FILES + 1)
    ):
        output_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            *columns
        ).parquet(path, mode=mode)
