"""Unscaled metric tables for the connected and unconnected populations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creatorgauge.functions.tiers import (
    STANDARD_TIERS,
    TIER_COLUMN,
    TierScheme,
    follower_tier,
)
from creatorgauge.functions.times import load_day
from creatorgauge.metrics import (
    ACCOUNT_DAY_KEYS,
    ACCOUNT_WEEK_KEYS,
    activity,
    cleaning,
    engagement,
    followers,
    profiles,
    sales,
)
from creatorgauge.operators.dedupe import get_first_row_per_key
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.tables import Tables

PUBLIC_METRICS = [
    "activity_score",
    "follow_growth_rate",
    "follower_retention_rate",
    "avg_post_efficiency",
]
SELLER_METRICS = [*PUBLIC_METRICS, "ad_efficiency"]
INSIGHT_METRICS = [*PUBLIC_METRICS, "avg_post_popularity", "ad_efficiency"]

# Popularity column for each zero-view rule: "skip" excludes the post, "floor" counts it as one view.
POPULARITY_BY_ZERO_VIEW_RULE = {
    "skip": "avg_post_popularity",
    "floor": "avg_post_popularity_floor",
}


def compute_unconnected_efficiency(
    tables: Tables, totals: DataFrame | None = None
) -> DataFrame:
    """Compute weekly post efficiency for eligible unconnected accounts, with handle and tier.

    Pass `totals` to reuse an existing `aggregate_public_counters` result for the same tables.
    """
    if totals is None:
        totals = cleaning.aggregate_public_counters(
            tables["posts"], tables["post_counters"]
        )
    efficiency = engagement.compute_public_efficiency(
        profiles.get_unconnected_profiles(tables["accounts"]), totals
    )
    return efficiency.withColumn(TIER_COLUMN, follower_tier("follower_cnt"))


def compute_tracked_efficiency(tables: Tables) -> DataFrame:
    """Compute post efficiency for all accounts, linked or not, using the same week's follower count.

    Handle and tier still come from the previous week, as for unconnected accounts.
    """
    current_profiles = profiles.get_weekly_profiles(tables["accounts"]).where(
        profiles.MAY_HAVE_POSTS
    )
    previous_profiles = profiles.get_previous_week_profiles(tables["accounts"]).select(
        *ACCOUNT_WEEK_KEYS, "acnt_nm", follower_tier("follower_cnt").alias(TIER_COLUMN)
    )
    account_profiles = current_profiles.drop("acnt_nm").join(
        previous_profiles, ACCOUNT_WEEK_KEYS
    )
    totals = cleaning.aggregate_public_counters(
        tables["posts"], tables["post_counters"]
    )
    return engagement.compute_public_efficiency(account_profiles, totals)


def compute_public_metrics(tables: Tables, efficiency: DataFrame) -> DataFrame:
    """Compute the four public metrics for the accounts in `efficiency`.

    Rows with null or NaN values are dropped; rows with infinite values are kept.
    """
    weekly_activity = activity.compute_weekly_activity(tables["posts"])
    follower_metrics = followers.compute_weekly_follower_metrics(
        tables["profile_snapshots"]
    )
    return (
        efficiency.join(weekly_activity, ACCOUNT_WEEK_KEYS)
        .join(follower_metrics, ACCOUNT_WEEK_KEYS)
        .select(*ACCOUNT_WEEK_KEYS, "acnt_nm", TIER_COLUMN, *PUBLIC_METRICS)
        .dropna()
    )


def compute_unconnected_metrics(tables: Tables) -> DataFrame:
    """Compute the four public metrics per week and unconnected account."""
    return compute_public_metrics(tables, compute_unconnected_efficiency(tables))


def compute_linked_engagement(tables: Tables) -> DataFrame:
    """Compute post efficiency and post popularity per load day and eligible linked account."""
    return engagement.compute_insight_engagement(
        tables["post_insights"], tables["profile_insights"], tables["profile_snapshots"]
    )


def get_shop_sales(tables: Tables) -> DataFrame:
    """Return the latest sales row for each account."""
    return sales.get_latest_account_sales(
        tables["seller_stats"],
        tables["members"],
        tables["accounts"],
        tables["category_labels"],
    )


def compute_connected_metrics(
    tables: Tables, tiers: TierScheme = STANDARD_TIERS, zero_views: str = "skip"
) -> DataFrame:
    """Compute the six insight metrics per load day, linked account and handle used that day."""
    if zero_views not in POPULARITY_BY_ZERO_VIEW_RULE:
        raise ValueError(
            f"zero_views must be one of {list(POPULARITY_BY_ZERO_VIEW_RULE)}"
        )

    daily_engagement = compute_linked_engagement(tables).selectExpr(
        *ACCOUNT_DAY_KEYS,
        "follower_cnt AS prev_follower_cnt",
        "avg_post_efficiency",
        f"{POPULARITY_BY_ZERO_VIEW_RULE[zero_views]} AS avg_post_popularity",
    )
    # A single load can contain follow reports for several days; keep the earliest.
    loyalty = get_first_row_per_key(
        followers.compute_observed_loyalty(
            tables["follow_events"], tables["profile_snapshots"]
        ),
        ACCOUNT_DAY_KEYS,
        ["base_ymd", "acnt_nm", "follower_cnt", "follower_retention_rate"],
    ).drop("acnt_nm")
    daily_activity = activity.compute_daily_activity(tables["post_insights"])
    account_metrics = sales.with_ad_efficiency(
        daily_engagement.join(daily_activity, ACCOUNT_DAY_KEYS).join(
            loyalty, ACCOUNT_DAY_KEYS
        ),
        get_shop_sales(tables),
        keep_non_sellers=True,
    )
    handles = (
        tables["post_insights"].select(load_day(), "acnt_id", "acnt_nm").distinct()
    )
    growth = followers.growth_rate(col("prev_follower_cnt"), col("follower_cnt"))
    return (
        join_aggregated(handles, account_metrics, ACCOUNT_DAY_KEYS)
        .withColumns(
            {
                TIER_COLUMN: follower_tier("prev_follower_cnt", tiers),
                "follow_growth_rate": growth,
            }
        )
        .select(*ACCOUNT_DAY_KEYS, "acnt_nm", TIER_COLUMN, *INSIGHT_METRICS)
        .dropna()
    )
