"""Posting frequency metrics per account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    to_date,
    when,
    xxhash64,
)

from creatorgauge.functions.arithmetic import safe_divide
from creatorgauge.functions.times import load_day, parse_post_time, whole_days_between
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, ACCOUNT_WEEK_KEYS

# Number of most recent posts collected per account in the public data.
COLLECTED_POSTS = 25
# Fallback for a mean gap of exactly 0 days, which would make the activity score infinite.
SAME_DAY_INTERVAL = 0.1


def _deduplicate_posts(
    posts: DataFrame, account_keys: Sequence[str], posted_at: Column
) -> DataFrame:
    """Deduplicate by post and caption, keeping the earliest timestamp.

    The caption is only needed to distinguish edits of a post, so shuffle its hash instead of the full text.
    """
    return (
        posts.where("acnt_id IS NOT NULL")
        .groupBy(*account_keys, "media_id", xxhash64("media_cn"))
        .agg(F.min(posted_at).alias("posted_at"))
        .where("posted_at IS NOT NULL")
    )


def _aggregate_daily_posts(
    posts: DataFrame, account_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the post count per account and calendar `day`, and the `gap` in whole days before its first post.

    Posts on the same day are 0 whole days apart, so only the gap from one day's last post to the
    next active day's first post can be nonzero. The window therefore processes one row per day,
    regardless of how many posts the account has.
    """
    previous_post = lag("last_post").over(
        Window.partitionBy(*account_keys).orderBy("day")
    )
    return (
        posts.groupBy(*account_keys, to_date("posted_at").alias("day"))
        .agg(
            count("*").alias("post_cnt"),
            F.min("posted_at").alias("first_post"),
            F.max("posted_at").alias("last_post"),
            *extra_aggs,
        )
        .withColumn("gap", whole_days_between(previous_post, "first_post"))
    )


def _compute_activity(
    posts: DataFrame, account_keys: Sequence[str], posted_at: Column
) -> DataFrame:
    """Compute the mean of the whole-day gaps between posts, and the activity score (100 / mean gap)."""
    interval = when(col("gap_sum") > 0, expr("gap_sum / (post_cnt - 1)"))
    return (
        _aggregate_daily_posts(
            _deduplicate_posts(posts, account_keys, posted_at), account_keys
        )
        .groupBy(*account_keys)
        .agg(F.sum("post_cnt").alias("post_cnt"), F.sum("gap").alias("gap_sum"))
        .where("post_cnt >= 2")
        .withColumn("avg_upload_interval", interval.otherwise(SAME_DAY_INTERVAL))
        .withColumn("activity_score", expr("100 / avg_upload_interval"))
        .drop("gap_sum")
    )


def with_gap_days(posts: DataFrame) -> DataFrame:
    """Add `gap_days`, the number of whole days since the account's previous post (null for its first post).

    `posts` must be a materialized table with a `posted_at` column and one row per `acnt_id` and `media_id`.
    """
    first_post_id = expr("min(struct(posted_at, media_id)).media_id AS media_id")
    daily_first_posts = _aggregate_daily_posts(posts, ["acnt_id"], first_post_id)
    gap = when(col("day").isNull(), 0).otherwise(col("gap")).cast("bigint")
    return posts.join(daily_first_posts, ["acnt_id", "media_id"], "left").select(
        *posts.columns, gap.alias("gap_days")
    )


def compute_weekly_activity(posts: DataFrame) -> DataFrame:
    """Compute posting activity per week for accounts with at least two timestamped public posts."""
    return _compute_activity(posts, ACCOUNT_WEEK_KEYS, parse_post_time("reg_dt"))


def compute_daily_activity(post_insights: DataFrame) -> DataFrame:
    """Compute posting activity per load day for linked accounts with at least two timestamped posts."""
    return _compute_activity(
        post_insights.select("*", load_day()), ACCOUNT_DAY_KEYS, col("reg_dt")
    )


def with_alternative_activity_scores(activity: DataFrame) -> DataFrame:
    """Add a score that dampens very frequent posting, and one that increases with the posting interval."""
    return activity.selectExpr(
        "*",
        "1 / (avg_upload_interval + 1) AS activity_score_penalty",
        "avg_upload_interval / 100 AS interval_score",
    )


def compute_calendar_activity(
    posts: DataFrame, collected_posts: int = COLLECTED_POSTS
) -> DataFrame:
    """Compute posting activity in calendar days, without deduplication or a fallback for zero intervals.

    Calendar-day gaps sum to the span between the first and last dates, so no sort is needed.
    """
    return (
        posts.where("acnt_id IS NOT NULL")
        .select(*ACCOUNT_WEEK_KEYS, to_date(parse_post_time("reg_dt")).alias("day"))
        .groupBy(*ACCOUNT_WEEK_KEYS)
        .agg(
            count("day").alias("post_rows"),
            datediff(F.max("day"), F.min("day")).cast("bigint").alias("span_days"),
        )
        .where("post_rows >= 2")
        .withColumn("avg_upload_interval", expr("try_divide(span_days, post_rows - 1)"))
        .withColumns(
            {
                "activity_score": safe_divide(lit(100), "avg_upload_interval"),
                "nominal_interval": col("span_days") / (collected_posts - 1),
            }
        )
    )
