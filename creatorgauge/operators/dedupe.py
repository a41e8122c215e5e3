"""Deterministic deduplication and fingerprinting, independent of input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from creatorgauge.periods import Period, parse_period


def _nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that contains `columns` and sorts by them in order, nulls last."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return `columns` from the first row per key, ordered by those columns, plus any `aggregates`.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    grouped = df.groupBy(*keys).agg(
        F.min(_nulls_last_sort_key(columns)).alias("_least"), *aggregates
    )
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select(
        *keys, *[f"_least.`{name}`" for name in columns], *aggregate_cols
    )


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first. Null keys are treated as equal."""
    columns = df.columns
    return get_first_row_per_key(
        df, keys, [name for name in columns if name not in keys]
    ).select(columns)


def dedupe_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedupe`, adding each key's row count (`copies`) and whether its rows differ (`conflicting`)."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = _nulls_last_sort_key(value_cols)
    row_count = F.count("*").alias("copies")
    has_conflict = (F.min(sort_key) != F.max(sort_key)).alias("conflicting")
    return get_first_row_per_key(df, keys, value_cols, row_count, has_conflict).select(
        *df.columns, "copies", "conflicting"
    )


def compute_period_fingerprints(df: DataFrame, period_col: Column) -> dict[Period, str]:
    """Return a fingerprint per period that changes on any insert, update or delete. Only sums are shuffled."""
    row_hash = xxhash64(_nulls_last_sort_key(sorted(df.columns))).cast("decimal(20)")
    totals = df.groupBy(period_col).agg(F.count("*"), F.sum(row_hash)).collect()
    return {
        parse_period(period): f"{count}-{int(hash_sum) % 2**64:016x}"
        for period, count, hash_sum in totals
    }
