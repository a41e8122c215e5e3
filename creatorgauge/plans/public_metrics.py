"""Cleaned posts and unscaled metrics computed from public data, per week across all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from creatorgauge.functions.times import parse_post_time
from creatorgauge.metrics import (
    ACCOUNT_WEEK_KEYS,
    activity,
    cleaning,
    followers,
    profiles,
    raw_scores,
    sales,
)
from creatorgauge.operators.ordering import get_top_n_per_group
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables


def clean_posts_unconnected(spark: SparkSession, source: Source) -> DataFrame:
    """Return posts and counters for eligible unconnected accounts, with hidden counters imputed.

    An account is eligible if the previous week's profile does not report zero posts and its posts
    average more than one like. Hidden (null) counters are imputed with the account mean rounded up.
    """
    tables = open_tables(spark, source)
    return cleaning.impute_public_posts_with_mean(
        profiles.get_unconnected_profiles(tables["accounts"]),
        tables["posts"],
        tables["post_counters"],
    )


def median_filled_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Impute hidden like counts with the account median, which is robust to outliers such as a viral post."""
    tables = open_tables(spark, source)
    return cleaning.impute_public_posts_with_median(
        tables["posts"], tables["post_counters"]
    )


def fully_visible_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute averages for accounts with no hidden like counts, as a complete-case alternative to imputation."""
    tables = open_tables(spark, source)
    counter_stats = cleaning.aggregate_public_counters(
        tables["posts"], tables["post_counters"]
    )
    return counter_stats.where("like_cnt_rows = post_rows").selectExpr(
        *ACCOUNT_WEEK_KEYS,
        "post_rows",
        "like_cnt_mean AS avg_like_cnt",
        "cmnt_cnt_mean AS avg_cmnt_cnt",
    )


def median_likes_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each account's median and mean likes to show where mean imputation would inflate results.

    Only posts with counters are included, as in `median_filled_posts`.
    """
    tables = open_tables(spark, source)
    histogram = cleaning.build_like_histogram(tables["posts"], tables["post_counters"])
    visible_count_expr = "IF(like_cnt IS NULL, 0, pairs)"
    means = histogram.groupBy(*ACCOUNT_WEEK_KEYS).agg(
        expr("sum(pairs) AS post_rows"),
        expr(f"sum(pairs - {visible_count_expr}) AS hidden_rows"),
        expr(
            f"try_divide(sum(like_cnt * pairs), sum({visible_count_expr})) AS avg_like_cnt"
        ),
    )
    medians = cleaning.compute_median_likes(histogram).withColumnRenamed(
        "median", "median_like_cnt"
    )
    return means.join(medians, ACCOUNT_WEEK_KEYS, "left")


def _load_dated_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Load posts deduplicated across weeks, keeping the earliest valid timestamp and latest caption."""
    return (
        open_tables(spark, source)["posts"]
        .withColumn("posted_at", parse_post_time("reg_dt"))
        .dropna(subset=["acnt_id", "media_id", "posted_at"])
        .groupBy("acnt_id", "media_id")
        .agg(
            F.min("posted_at").alias("posted_at"),
            expr("max(struct(iso_year, iso_week, media_cn)).media_cn AS media_cn"),
        )
    )


def latest_posts_per_account(
    spark: SparkSession, source: Source, *, limit: int = activity.COLLECTED_POSTS
) -> DataFrame:
    """Return each account's latest posts across all weeks with their latest captions; `recency` 1 is newest.

    The public metrics assume 25 posts per account, but some accounts include their full post history.
    """
    newest_first = [desc("posted_at"), "media_id"]
    return get_top_n_per_group(
        _load_dated_posts(spark, source), ["acnt_id"], newest_first, limit, "recency"
    ).select("acnt_id", "recency", "media_id", "posted_at", "media_cn")


def post_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each post with the gap in whole days since the previous one, to help explain low activity scores."""
    return activity.with_gap_days(
        materialize(_load_dated_posts(spark, source).drop("media_cn"))
    )


def activity_score_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Score each account's posting frequency as 100 divided by the mean gap in whole days, with two alternatives."""
    posts = open_tables(spark, source)["posts"]
    return activity.with_alternative_activity_scores(
        activity.compute_weekly_activity(posts)
    )


def follower_growth_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute week-over-week follower growth (simple and logarithmic) and the change in post count."""
    return followers.compute_weekly_follower_metrics(
        open_tables(spark, source)["profile_snapshots"]
    ).select(
        *ACCOUNT_WEEK_KEYS,
        "prev_follower_cnt",
        "follower_cnt",
        "follow_growth_rate",
        "log_growth_rate",
        "influencer_activity",
    )


def loyalty_estimated(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate follower retention from the current and previous week's follower counts."""
    return followers.compute_weekly_follower_metrics(
        open_tables(spark, source)["profile_snapshots"]
    ).select(
        *ACCOUNT_WEEK_KEYS,
        "follower_change",
        "new_follower",
        "unfollowed",
        "follower_retention_rate",
    )


def post_efficiency_unconnected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute likes and comments per post as a percentage of the previous week's followers."""
    return raw_scores.compute_unconnected_efficiency(open_tables(spark, source)).select(
        *ACCOUNT_WEEK_KEYS,
        "acnt_nm",
        "follower_cnt",
        "post_rows",
        "avg_post_efficiency",
    )


def raw_scores_unconnected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four unscaled public metrics and the follower tier for unconnected accounts."""
    return raw_scores.compute_unconnected_metrics(open_tables(spark, source))


def raw_scores_with_ads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four unscaled public metrics plus ad efficiency for unconnected seller accounts."""
    tables = open_tables(spark, source)
    public_metrics = raw_scores.compute_unconnected_metrics(tables)
    seller_metrics = sales.with_ad_efficiency(
        public_metrics, raw_scores.get_shop_sales(tables), keep_non_sellers=False
    )
    return seller_metrics.select(*public_metrics.columns, "ad_efficiency")
