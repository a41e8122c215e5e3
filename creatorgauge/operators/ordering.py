"""Ranks and medians for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    covar_pop,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    stddev_pop,
    try_divide,
    when,
)

from creatorgauge.functions import ColumnOrName
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize

# The median search uses buckets of 2**12 consecutive integers.
_BUCKET_BITS = 12
# Percentiles have a resolution of 0.5 and a relative rank error of at most 1/2,000.
_NUM_QUANTILES = 200
_QUANTILE_ACCURACY = 2_000


def get_top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    place: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the column `place`.

    Spark applies the limit in every task before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(place, row_number).where(col(place) <= limit)


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], place: str
) -> DataFrame:
    """Add a 1-based row number within each group as the column `place`.

    The rows are range-partitioned and sorted. A row's number is its position within its group in
    that partition, plus the group's row count in all preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group, "_range").agg(
        count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group).orderBy("_range")
    ) - col("_size")
    offsets = partition_stats.select(
        *group, "_range", (preceding_count - col("_first_row")).alias("_offset")
    )
    return join_aggregated(partitioned, offsets, [*group, "_range"]).select(
        *rows.columns, expr("_row + _offset + 1").alias(place)
    )


def compute_rank_correlation(
    rows: DataFrame, group: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute `pair_cnt` and Spearman's `rank_correlation` of two columns for each group.

    The columns must have the same type and contain no nulls. Tied values get their average rank.
    The result is rounded to 12 decimals, and is null if either column is constant.
    """
    pairs = materialize(rows.select(*group, x_col, y_col))
    keys = [*group, "_side"]
    numbered = number_rows(
        pairs.unpivot(list(group), [x_col, y_col], "_side", "_value"),
        keys,
        ["_value"],
        "_place",
    )
    ranks = numbered.groupBy(*keys, "_value").agg(avg("_place").alias("_rank"))
    for name, rank_col in ((x_col, "_one"), (y_col, "_other")):
        column_ranks = ranks.where(col("_side") == name).withColumnsRenamed(
            {"_value": name, "_rank": rank_col}
        )
        pairs = join_aggregated(pairs, column_ranks.drop("_side"), [*group, name])
    correlation = try_divide(
        covar_pop("_one", "_other"), stddev_pop("_one") * stddev_pop("_other")
    )
    return pairs.groupBy(*group).agg(
        count("*").alias("pair_cnt"), F.round(correlation, 12).alias("rank_correlation")
    )


def compute_histogram_median(
    histogram: DataFrame, group: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact `median` from one row per distinct integer value and its count.

    Finds the buckets containing the two middle positions, then searches only those buckets.
    Null values are ignored, and groups with only nulls are omitted. `histogram` is read twice.
    """
    bucketed = histogram.where(col(value_col).isNotNull()).select(
        *group,
        col(value_col).alias("_value"),
        col(weight_col).alias("_weight"),
        shiftright(value_col, _BUCKET_BITS).alias("_band"),
    )
    group_window = Window.partitionBy(*group)
    total_count = F.sum("_size").over(group_window)
    preceding_count = F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
    median_buckets = (
        bucketed.groupBy(*group, "_band")
        .agg(F.sum("_weight").alias("_size"))
        .withColumns({"_total": total_count, "_before": preceding_count})
        .withColumns(
            {
                "_lower": expr("(_total + 1) DIV 2 - _before"),
                "_upper": expr("_total DIV 2 + 1 - _before"),
            }
        )
        .where("_lower <= _size AND _upper >= 1")
    )
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy(*group, "_band").orderBy("_value")
    )
    # Use a sort-merge join: the window needs this shuffle anyway, and Spark greatly underestimates
    # the size of a stored histogram.
    return (
        bucketed.join(median_buckets.hint("merge"), [*group, "_band"])
        .withColumn("_through", cumulative_weight)
        .where("_lower <= _through AND _upper > _through - _weight")
        .groupBy(*group)
        .agg(avg("_value").alias("median"))
    )


def with_percentile(
    rows: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's percentile rank: the percentage of its group with the same or a lower `value_col`.

    The rank is derived from approximate quantiles, so it is within 0.6 percentage points of the
    exact rank and never decreases as the value increases. It is null if the value or a group key is null.
    """
    probabilities = ", ".join(
        f"{step / _NUM_QUANTILES}D" for step in range(1, _NUM_QUANTILES + 1)
    )
    quantiles = rows.groupBy(*group).agg(
        expr(
            f"percentile_approx(`{value_col}`, array({probabilities}), {_QUANTILE_ACCURACY}) AS _ladder"
        )
    )
    quantile_rank = array_size(
        F.filter("_ladder", lambda quantile: quantile <= col(value_col))
    )
    percentile = when(
        col(value_col).isNotNull(), quantile_rank * (100 / _NUM_QUANTILES)
    )
    return join_aggregated(rows, quantiles, group, "left").select(
        *rows.columns, percentile.alias(output_col)
    )
