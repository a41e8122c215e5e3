"""Latest profile and deduplicated posts for each account over a range of weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expm1, expr, log1p

from creatorgauge.functions.tiers import TIER_COLUMN, follower_tier
from creatorgauge.functions.times import load_day, parse_post_time, week_start
from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS, PUBLIC_COUNTERS
from creatorgauge.operators.joins import join_aggregated, union_by_name


def get_latest_profiles(
    accounts: DataFrame, profile_snapshots: DataFrame, profile_insights: DataFrame
) -> DataFrame:
    """Return the latest non-null value of each profile field for every account in any source.

    A follower count of 0 usually indicates a failed fetch, so it is used only as a last resort.
    """

    def get_latest_value(name: str, is_valid: str = "true") -> Column:
        return expr(
            f"max(IF({name} IS NULL, NULL, struct({is_valid}, seen_on, {name}))).{name} AS {name}"
        )

    profile_history = union_by_name(
        [
            accounts.withColumn("seen_on", week_start()),
            profile_snapshots.withColumnRenamed("base_ymd", "seen_on"),
            profile_insights.withColumn("seen_on", load_day()),
        ]
    )
    return (
        profile_history.where("acnt_id IS NOT NULL")
        .groupBy("acnt_id")
        .agg(
            get_latest_value("acnt_nm"),
            F.max("seen_on").alias("last_seen_on"),
            get_latest_value("follower_cnt", is_valid="follower_cnt > 0"),
            get_latest_value("follow_cnt"),
            get_latest_value("media_cnt", is_valid="media_cnt > 0"),
        )
        .withColumn(TIER_COLUMN, follower_tier("follower_cnt"))
    )


def _max_counter_aggregates(counters: Sequence[str]) -> list[Column]:
    """Build a max aggregate per counter. A negative result is invalid and treated as hidden (null)."""
    return [
        expr(f"IF(max({name}) >= 0, max({name}), NULL) AS {name}") for name in counters
    ]


def dedupe_public_posts(posts: DataFrame, post_counters: DataFrame) -> DataFrame:
    """Return one row per post, with `posted_at` and the maximum of each public counter."""
    unique_posts = (
        posts.dropna(subset=["acnt_id", "media_id"])
        .groupBy("acnt_id", "media_id")
        .agg(F.min(parse_post_time("reg_dt")).alias("posted_at"))
    )
    max_counters = post_counters.groupBy("media_id").agg(
        *_max_counter_aggregates(PUBLIC_COUNTERS)
    )
    return join_aggregated(unique_posts, max_counters, ["media_id"], "left")


def dedupe_insight_posts(post_insights: DataFrame) -> DataFrame:
    """Return one row per linked-account post, with the maximum of each insight counter."""
    valid_insights = post_insights.dropna(subset=["acnt_id", "media_id"])
    return valid_insights.groupBy("acnt_id", "media_id").agg(
        *_max_counter_aggregates(INSIGHT_COUNTERS)
    )


def geometric_mean(counter: str) -> Column:
    """Build a geometric mean aggregate for a counter, which is robust to outliers such as viral posts."""
    return expm1(avg(log1p(counter)))
