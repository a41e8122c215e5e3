"""Iterative outlier removal within cohorts (sigma clipping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.sources.scratch import materialize, release


def compute_trimmed_bounds(
    df: DataFrame,
    cohort_cols: Sequence[str],
    value_col: str,
    num_stddevs: float,
    margin: float,
) -> DataFrame:
    """Compute each cohort's original `cohort_size` and its `kept_cnt`, `min_value` and `max_value` after trimming.

    Each iteration removes values farther from the mean than `num_stddevs` population standard
    deviations plus `margin`, until none are removed. The retained values always form an interval, so
    only one row per cohort is carried between iterations, and converged cohorts are skipped.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with fewer than 1 deviation a pass could remove a whole cohort"
        )
    values = materialize(
        df.select(*cohort_cols, col(value_col).alias("_value")).dropna()
    )

    def compute_stats(inliers: DataFrame, cohort_size: Column) -> DataFrame:
        return inliers.groupBy(*cohort_cols).agg(
            cohort_size.alias("cohort_size"),
            count("*").alias("kept_cnt"),
            F.min("_value").alias("min_value"),
            F.max("_value").alias("max_value"),
            avg("_value").alias("_mean"),
            (stddev_pop("_value") * num_stddevs + margin).alias("_reach"),
        )

    has_outliers = expr("greatest(max_value - _mean, _mean - min_value) > _reach")
    is_inlier = expr(
        "_value BETWEEN min_value AND max_value AND abs(_value - _mean) <= _reach"
    )
    stats = compute_stats(values, count("*"))
    converged = []
    while True:
        stats = materialize(stats)
        converged.append(stats.where(~has_outliers))
        unconverged = stats.where(has_outliers)
        if unconverged.isEmpty():
            release(values)
            return union_by_name(converged).drop("_mean", "_reach")
        stats = compute_stats(
            join_aggregated(values, unconverged, cohort_cols).where(is_inlier),
            F.max("cohort_size"),
        )
