"""Approximate coverage metrics and peer benchmarks, computed with mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from creatorgauge.functions.tiers import TIER_COLUMN, follower_tier
from creatorgauge.functions.times import WEEK_COLUMNS, load_day, week_label
from creatorgauge.metrics import ACCOUNT_WEEK_KEYS, categories, followers
from creatorgauge.metrics.cleaning import REACTIONS
from creatorgauge.operators.joins import salted_join
from creatorgauge.operators.ordering import with_percentile
from creatorgauge.sources.tables import Source, Tables, open_tables

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
POPULARITY_PERCENTILES = (10, 50, 90, 99)


def _with_category(post_rows: DataFrame, tables: Tables, spread_by: str) -> DataFrame:
    labels = categories.get_main_categories(tables["category_labels"])
    labelled = salted_join(post_rows, labels, ["acnt_id"], "left", spread_by=spread_by)
    return labelled.fillna({"main_category": categories.UNLABELLED})


def approx_category_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct accounts and posts collected per category.

    Each category has one row per week, plus a rollup row (`period` = "all") that merges the weekly sketches.
    """
    tables = open_tables(spark, source)
    posts = (
        tables["posts"]
        .dropna(subset=["acnt_id", "media_id"])
        .select(*ACCOUNT_WEEK_KEYS, xxhash64("media_id").alias("post"))
    )
    return (
        _with_category(posts, tables, spread_by="post")
        .groupBy("main_category", *WEEK_COLUMNS)
        .agg(
            count("*").alias("row_cnt"),
            hll_sketch_agg(xxhash64("acnt_id"), SKETCH_BITS).alias("accounts"),
            hll_sketch_agg("post", SKETCH_BITS).alias("posts"),
        )
        .withColumn("period", explode(array(week_label(), lit("all"))))
        .groupBy("main_category", "period")
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("approx_accounts"),
            hll_sketch_estimate(hll_union_agg("posts")).alias("approx_posts"),
        )
    )


def approx_popularity_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = POPULARITY_PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of post popularity (reactions per 100 views) by load day and category.

    Only posts with views and all four reaction counts are included; missing values are not imputed.
    """
    tables = open_tables(spark, source)
    popularity = expr(
        f"try_divide({' + '.join(REACTIONS)}, views_cnt) * 100 AS popularity"
    )
    posts = (
        tables["post_insights"]
        .where("views_cnt > 0")
        .dropna(subset=REACTIONS)
        .select(load_day(), "acnt_id", popularity)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _with_category(posts, tables, spread_by="popularity")
        .groupBy("load_day", "main_category")
        .agg(
            count("*").alias("post_rows"),
            percentile_approx("popularity", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {f"p{p}": get("quantiles", index) for index, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_growth_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the percentile rank of each account's weekly follower growth within its tier.

    A single outlier compresses all other min-max scores, but has little effect on percentiles.
    """
    growth = (
        followers.compute_weekly_follower_metrics(
            open_tables(spark, source)["profile_snapshots"]
        )
        .where("prev_follower_cnt > 0 AND follower_cnt IS NOT NULL")
        .select(
            *ACCOUNT_WEEK_KEYS,
            follower_tier("prev_follower_cnt").alias(TIER_COLUMN),
            "follow_growth_rate",
        )
    )
    return with_percentile(
        growth, [*WEEK_COLUMNS, TIER_COLUMN], "follow_growth_rate", "growth_percentile"
    )
