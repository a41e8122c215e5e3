"""Cleaned posts and unscaled metrics computed from linked accounts' insights, per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorgauge.metrics import (
    ACCOUNT_DAY_KEYS,
    activity,
    cleaning,
    engagement,
    followers,
    profiles,
    raw_scores,
    sales,
)
from creatorgauge.metrics.followers import FOLLOW_REPORT_KEYS
from creatorgauge.sources.tables import Source, open_tables


def clean_posts_connected(spark: SparkSession, source: Source) -> DataFrame:
    """Return insights for eligible linked accounts, imputing null counters with the account mean rounded up."""
    tables = open_tables(spark, source)
    return cleaning.impute_insights_with_mean(
        tables["post_insights"], tables["profile_insights"], tables["profile_snapshots"]
    )


def clean_listed_posts_connected(spark: SparkSession, source: Source) -> DataFrame:
    """Return each week's publicly listed posts for accounts flagged as connected, with imputed insights.

    Insights cover four times as much history as the public listing. Restricting to listed posts
    makes linked and unconnected accounts comparable over the same window. Each post uses the
    counters from its latest load as of the end of the week.
    """
    tables = open_tables(spark, source)
    connected_profiles = profiles.get_weekly_profiles(tables["accounts"]).where(
        profiles.IS_CONNECTED
    )
    return cleaning.impute_public_posts_with_mean(
        connected_profiles.where(profiles.MAY_HAVE_POSTS),
        tables["posts"],
        cleaning.get_latest_weekly_insights(tables["posts"], tables["post_insights"]),
        cleaning.INSIGHT_COUNTERS,
    )


def activity_score_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Score each linked account's posting frequency as 100 divided by the mean post gap in whole days."""
    return activity.compute_daily_activity(open_tables(spark, source)["post_insights"])


def loyalty_observed(spark: SparkSession, source: Source) -> DataFrame:
    """Return reported follows and unfollows for linked accounts, with rates relative to follower count."""
    tables = open_tables(spark, source)
    return followers.compute_observed_loyalty(
        tables["follow_events"], tables["profile_snapshots"]
    ).select(
        *FOLLOW_REPORT_KEYS,
        "new_follower",
        "unfollowed",
        "follower_cnt",
        "net_gain",
        "unfollow_rate",
        "follower_retention_rate",
    )


def loyalty_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Compute four alternative loyalty metrics from the same follow reports, for comparison."""
    tables = open_tables(spark, source)
    loyalty = followers.compute_observed_loyalty(
        tables["follow_events"], tables["profile_snapshots"]
    )
    return followers.compute_loyalty_variants(loyalty)


def churn_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each linked account a daily loyalty band, High to Critical, by unfollows per new follower."""
    return followers.compute_churn(open_tables(spark, source)["follow_events"])


def post_efficiency_connected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute likes, comments, saves and shares per post as a percentage of the previous day's followers."""
    return raw_scores.compute_linked_engagement(open_tables(spark, source)).select(
        *ACCOUNT_DAY_KEYS, "follower_cnt", "post_rows", "avg_post_efficiency"
    )


def post_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute engagement per view in two ways: excluding zero-view posts, and flooring their views at one.

    Posts that predate view tracking report zero views, so the choice strongly affects the result.
    """
    return raw_scores.compute_linked_engagement(open_tables(spark, source)).select(
        *ACCOUNT_DAY_KEYS, "avg_post_popularity", "avg_post_popularity_floor"
    )


def follower_engagement_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute engagement per post per follower, using both the profile's and the observed post count."""
    tables = open_tables(spark, source)
    return engagement.compute_engagement_rates(
        tables["post_insights"], tables["profile_insights"], tables["profile_snapshots"]
    )


def ad_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute shop orders per unit of post efficiency, a measure of how well engagement converts to sales."""
    tables = open_tables(spark, source)
    post_efficiency = raw_scores.compute_linked_engagement(tables).where(
        "avg_post_efficiency IS NOT NULL"
    )
    return sales.with_ad_efficiency(
        post_efficiency, raw_scores.get_shop_sales(tables), keep_non_sellers=False
    ).select(
        *ACCOUNT_DAY_KEYS,
        "stat_uid",
        "member_uid",
        "total_order",
        "avg_post_efficiency",
        "ad_efficiency",
    )


def raw_scores_connected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six unscaled insight metrics and the follower tier for linked accounts."""
    return raw_scores.compute_connected_metrics(open_tables(spark, source))
