"""As-of join and lag operators that avoid sorting all rows of a key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from creatorgauge.operators.joins import salted_join, union_by_name
from creatorgauge.sources.scratch import materialize


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    row_day: Column,
    history_day: str,
    spread_by: str,
) -> DataFrame:
    """Join each row to the latest `history` record for its key on or before `row_day`.

    `history` must have one row per key and date. Unmatched rows are kept with nulls. Matches are
    resolved once per distinct key and date, so window size is bounded by the number of dates, not
    rows. `df` is read more than once and should be materialized.
    """
    dated_df = df.withColumn("_day", row_day)
    history_record = struct(*[name for name in history.columns if name not in keys])
    timeline = union_by_name(
        [
            history.select(
                *keys, col(history_day).alias("_day"), history_record.alias("_entry")
            ),
            dated_df.select(*keys, "_day").distinct(),
        ]
    )
    # The default window frame includes all rows of the same day, so same-day records also match.
    latest_record = last("_entry", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    matches = (
        timeline.withColumn("_latest", latest_record)
        .where("_entry IS NULL")
        .drop("_entry")
    )
    joined = salted_join(
        dated_df, matches, [*keys, "_day"], "left", spread_by=spread_by
    )
    return joined.select(*df.columns, "_latest.*")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Add `alias`: the previous non-null value of `column` within each key, ordered by `order_by`.

    Keys must not be null. Rows are range-partitioned evenly, splitting ties in `order_by` if needed.
    One window runs within each partition, and another over one row per key and partition.
    """
    tiebreaker = xxhash64(*df.columns)
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order_by, tiebreaker).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    sort_cols = [*order_by, tiebreaker]
    sortable_value = when(
        isnotnull(column), struct(struct(*sort_cols), col(column).alias("_value"))
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    boundary_values = (
        ranged_df.groupBy(*range_keys)
        .agg(F.max(sortable_value)["_value"].alias("_closing"))
        .select(
            *range_keys,
            expr("lag(_closing) IGNORE NULLS").over(range_window).alias("_carried"),
        )
    )
    local_lag = expr(f"lag(`{column}`) IGNORE NULLS").over(
        Window.partitionBy(*range_keys).orderBy(*sort_cols)
    )
    return ranged_df.join(boundary_values, range_keys).select(
        *df.columns, coalesce(local_lag, "_carried").alias(alias)
    )
