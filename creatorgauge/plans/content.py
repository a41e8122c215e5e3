"""Content performance jobs: like lift by hashtag and projected final counter values for recent posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from creatorgauge.metrics import categories, content
from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS
from creatorgauge.metrics.content import POST_KEYS
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables


def hashtag_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lift in likes for each creator category and hashtag.

    A post's lift is its likes divided by its account's median, which controls for audience size and keeps
    the baseline robust to viral posts. `like_lift` averages each account's mean lift for the hashtag, so
    accounts are weighted equally regardless of post count. Posts come from the public listing and the
    insights, across all periods. Lift is unreliable when `account_cnt` is small.
    """
    tables = open_tables(spark, source)
    lifts = content.compute_hashtag_lift(
        content.extract_post_hashtags(tables["posts"], tables["post_insights"]),
        content.get_max_likes(tables["post_counters"], tables["post_insights"]),
    )
    return (
        join_aggregated(
            lifts,
            categories.get_main_categories(tables["category_labels"]),
            ["acnt_id"],
            "left",
        )
        .fillna({"main_category": categories.UNLABELLED})
        .groupBy("main_category", "hashtag")
        .agg(
            F.sum("post_cnt").alias("post_cnt"),
            count("*").alias("account_cnt"),
            avg("lift").alias("like_lift"),
        )
    )


def post_counter_projection(
    spark: SparkSession, source: Source, *, settled_age: int = 60
) -> DataFrame:
    """Project each post's final counter values so that recent and older posts are comparable.

    Uses the chain-ladder method: day-over-day growth factors are estimated by post age across all
    accounts, and a post's latest value is multiplied by its remaining factors. Posts at least
    `settled_age` days old keep their latest value. Decreasing counters are used as is, missing days
    are not interpolated, and duplicate rows do not affect the result.
    """
    counters_by_age = materialize(
        content.aggregate_counters_by_age(
            open_tables(spark, source)["post_insights"], INSIGHT_COUNTERS
        )
    )
    growth = materialize(
        content.compute_remaining_growth(counters_by_age, INSIGHT_COUNTERS, settled_age)
    )
    latest = join_aggregated(
        content.get_latest_counter_values(counters_by_age, INSIGHT_COUNTERS),
        growth,
        ["counter", "age_days"],
        "left",
    )
    return latest.selectExpr(
        *POST_KEYS,
        "counter",
        "age_days",
        "latest_value",
        "latest_value * coalesce(growth, 1) AS projected_value",
    )
