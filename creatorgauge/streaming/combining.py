"""Merge micro-batches with stored state so that results do not depend on input order, batching or duplicates.

Each step aggregates the batch first, so duplicates are reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, max_by, struct

from creatorgauge.sources.stores import KeyedTable


def get_new_distinct_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`."""
    distinct_df = df.select(struct(*df.columns).alias("row")).distinct()
    return distinct_df.join(
        existing_df.select(struct(*df.columns).alias("row")), "row", "left_anti"
    ).select("row.*")


def upsert_max_by_key(
    table: KeyedTable, change_id: str, df: DataFrame, ordering: Column
) -> None:
    """Upsert the row with the greatest `ordering` for each key, if the key is new or the row outranks the stored one.

    The keys must not be null, and distinct rows with the same key must not tie on `ordering`.
    """
    keys = list(table.keys)
    values = struct(*[name for name in table.columns if name not in keys])
    max_df = (
        df.groupBy(keys)
        .agg(max_by(values, ordering).alias("best"))
        .select(*keys, "best.*")
    )
    joined_df = max_df.join(
        table.read().select(*keys, ordering.alias("stored")), keys, "left"
    )
    table.upsert(
        change_id, joined_df.where(isnull("stored") | (ordering > col("stored")))
    )


def aggregate_time_spans(df: DataFrame, ts_col: str, max_lag: timedelta) -> DataFrame:
    """Aggregate rows that differ only in `ts_col` into spans from `<ts_col>_min` to `<ts_col>_max`.

    `ts_col` is a `timestamp_ntz` column. No span is longer than twice `max_lag`, so every timestamp
    in a span is at most `max_lag` from one of its endpoints, which keeps `spans_within_lag` exact.
    """
    bucket_micros = max(2 * max_lag // timedelta(microseconds=1), 1)
    epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', `{ts_col}`)"
    bucket = expr(f"{epoch_micros} - pmod({epoch_micros}, {bucket_micros}) AS _slot")
    grouped = df.groupBy(*[name for name in df.columns if name != ts_col], bucket)
    return grouped.agg(
        F.min(ts_col).alias(f"{ts_col}_min"), F.max(ts_col).alias(f"{ts_col}_max")
    ).drop("_slot")


def spans_within_lag(left: str, right: str, max_lag: timedelta) -> Column:
    """Check whether two spans from `aggregate_time_spans`, given by column prefix, are at most `max_lag` apart."""
    gap = greatest(
        col(f"{left}_min") - col(f"{right}_max"),
        col(f"{right}_min") - col(f"{left}_max"),
    )
    return gap <= lit(max_lag)
