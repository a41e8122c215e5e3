"""Join posts to their counters, filter out ineligible accounts and impute hidden (null) counters.

Null counters are imputed with a per-account statistic, so any sum over the imputed posts can be
derived from a few account-level aggregates. The metrics use those aggregates, and post-level rows
are only built by the jobs that return them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, struct, to_date, trunc

from creatorgauge.functions.times import load_day, week_start
from creatorgauge.metrics import (
    ACCOUNT_DAY_KEYS,
    ACCOUNT_WEEK_KEYS,
    POST_WEEK_KEYS,
    profiles,
)
from creatorgauge.operators.joins import (
    skewed_left_join,
    join_aggregated,
    salted_join,
    union_by_name,
)
from creatorgauge.operators.ordering import compute_histogram_median
from creatorgauge.sources.scratch import materialize

PUBLIC_COUNTERS = ["like_cnt", "cmnt_cnt"]
REACTIONS = [*PUBLIC_COUNTERS, "share_cnt", "save_cnt"]
INSIGHT_COUNTERS = [*REACTIONS, "views_cnt", "reach_cnt"]

# True if the mean of the non-null like counts exceeds 1. False for accounts that hide all like counts.
HAS_LIKES = "(like_cnt_sum > like_cnt_rows) IS TRUE"


def _counter_aggregates(counters: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for `post_rows` and each counter's `_sum` and non-null count (`_rows`)."""
    return [
        expr("count(*) AS post_rows"),
        *[expr(f"sum({name}) AS {name}_sum") for name in counters],
        *[expr(f"count({name}) AS {name}_rows") for name in counters],
    ]


def _with_imputation_stats(totals: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Add each counter's non-null `_mean`, imputation value (`_fill`) and sum after imputation (`_filled_sum`).

    All three are null for a counter that the account always hides.
    """
    stat_exprs = []
    for name in counters:
        mean = f"try_divide({name}_sum, {name}_rows)"
        stat_exprs += [
            f"{mean} AS {name}_mean",
            f"ceil({mean}) AS {name}_fill",
            f"{name}_sum + ceil({mean}) * (post_rows - {name}_rows) AS {name}_filled_sum",
        ]
    return totals.selectExpr("*", *stat_exprs)


def _impute_counter_exprs(counters: Sequence[str]) -> list[str]:
    return [f"coalesce({name}, {name}_fill) AS {name}" for name in counters]


def _select_post_keys(posts: DataFrame) -> DataFrame:
    return posts.where("acnt_id IS NOT NULL").select(*ACCOUNT_WEEK_KEYS, "media_id")


def _select_post_counters(
    post_counters: DataFrame, counters: Sequence[str] = PUBLIC_COUNTERS
) -> DataFrame:
    return post_counters.select(*POST_WEEK_KEYS, *counters)


def aggregate_public_counters(posts: DataFrame, post_counters: DataFrame) -> DataFrame:
    """Aggregate counters per week and account over the left join of posts and counter rows.

    A post without counters counts once. Counters are pre-aggregated per post, so duplicates on
    both sides are fully counted without a many-to-many join fan-out.
    """
    post_totals = post_counters.groupBy(*POST_WEEK_KEYS).agg(
        *_counter_aggregates(PUBLIC_COUNTERS)
    )
    totals = (
        join_aggregated(_select_post_keys(posts), post_totals, POST_WEEK_KEYS, "left")
        .fillna({"post_rows": 1})
        .groupBy(*ACCOUNT_WEEK_KEYS)
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in post_totals.columns
                if name not in POST_WEEK_KEYS
            ]
        )
    )
    return _with_imputation_stats(totals, PUBLIC_COUNTERS)


def get_eligible_linked_accounts(
    post_insights: DataFrame,
    profile_insights: DataFrame,
    profile_snapshots: DataFrame,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return totals per load day and eligible linked account, with the previous day's profile counts.

    An account is eligible for scoring if it satisfies `HAS_LIKES`, has a profile insight loaded on
    the same day, and has a previous-day snapshot whose post count is non-zero or null.
    """
    previous_day_counts = (
        profiles.get_counts_by_load_day(profile_snapshots)
        .where(profiles.MAY_HAVE_POSTS)
        .withColumn("load_day", date_add("load_day", 1))
    )
    insight_keys = profile_insights.select(load_day(), "acnt_id").distinct()
    totals = post_insights.groupBy(load_day(), "acnt_id").agg(
        *_counter_aggregates(INSIGHT_COUNTERS), *extra_aggregates
    )
    accounts_with_likes = _with_imputation_stats(
        totals.where(HAS_LIKES), INSIGHT_COUNTERS
    )
    return accounts_with_likes.join(insight_keys, ACCOUNT_DAY_KEYS).join(
        previous_day_counts, ACCOUNT_DAY_KEYS
    )


def get_latest_weekly_insights(posts: DataFrame, post_insights: DataFrame) -> DataFrame:
    """Return the latest counters per listed post and week, as of the week's end. Ties go to the highest counters."""
    weekly_loads = post_insights.groupBy(
        "media_id", trunc(to_date("reg_date"), "week").alias("monday")
    ).agg(F.max(struct("reg_date", *INSIGHT_COUNTERS)).alias("load"))
    post_weeks = posts.select(*POST_WEEK_KEYS, week_start().alias("monday")).distinct()
    latest_load = F.max("load").over(Window.partitionBy("media_id").orderBy("monday"))
    timeline = union_by_name([weekly_loads, post_weeks]).withColumn(
        "latest", latest_load
    )
    return materialize(
        timeline.where("load IS NULL AND latest IS NOT NULL").select(
            *POST_WEEK_KEYS, "latest.*"
        )
    )


def impute_public_posts_with_mean(
    account_profiles: DataFrame,
    posts: DataFrame,
    post_counters: DataFrame,
    counters: Sequence[str] = PUBLIC_COUNTERS,
) -> DataFrame:
    """Join posts to counters and mean-impute nulls, for the given profiles that satisfy `HAS_LIKES`."""
    counter_rows = _select_post_counters(post_counters, counters)
    joined = materialize(
        skewed_left_join(
            _select_post_keys(posts), counter_rows, POST_WEEK_KEYS, spread_by="like_cnt"
        )
    )
    accounts_with_likes = (
        joined.groupBy(*ACCOUNT_WEEK_KEYS)
        .agg(*_counter_aggregates(counters))
        .where(HAS_LIKES)
    )
    eligible_accounts = _with_imputation_stats(accounts_with_likes, counters).join(
        account_profiles, ACCOUNT_WEEK_KEYS
    )
    return salted_join(
        joined, eligible_accounts, ACCOUNT_WEEK_KEYS, spread_by="media_id"
    ).selectExpr(
        *ACCOUNT_WEEK_KEYS,
        "acnt_nm",
        "follower_cnt",
        "media_id",
        *_impute_counter_exprs(counters),
    )


def impute_insights_with_mean(
    post_insights: DataFrame, profile_insights: DataFrame, profile_snapshots: DataFrame
) -> DataFrame:
    """Return all insight rows for the accounts from `get_eligible_linked_accounts`, with null counters mean-imputed."""
    eligible_accounts = get_eligible_linked_accounts(
        post_insights, profile_insights, profile_snapshots
    )
    insights = post_insights.select(
        load_day(), "acnt_id", "acnt_nm", "media_id", *INSIGHT_COUNTERS
    )
    return salted_join(
        insights, eligible_accounts, ACCOUNT_DAY_KEYS, spread_by="media_id"
    ).selectExpr(
        *ACCOUNT_DAY_KEYS,
        "acnt_nm",
        "follower_cnt",
        "media_id",
        *_impute_counter_exprs(INSIGHT_COUNTERS),
    )


def build_like_histogram(posts: DataFrame, post_counters: DataFrame) -> DataFrame:
    """Count post-counter `pairs` and aggregate their comments per week, account and `like_cnt`.

    Posts without counters are excluded. The result is materialized because computing a median reads it twice.
    """
    post_row_counts = (
        _select_post_keys(posts)
        .groupBy(*ACCOUNT_WEEK_KEYS, "media_id")
        .agg(expr("count(*) AS copies"))
    )
    return materialize(
        post_row_counts.join(_select_post_counters(post_counters), POST_WEEK_KEYS)
        .groupBy(*ACCOUNT_WEEK_KEYS, "like_cnt")
        .agg(
            expr("sum(copies) AS pairs"),
            expr("sum(IF(cmnt_cnt IS NULL, 0, copies)) AS commented_pairs"),
            expr("coalesce(sum(copies * cmnt_cnt), 0) AS cmnt_sum"),
        )
    )


def compute_median_likes(histogram: DataFrame) -> DataFrame:
    """Compute the exact `median` of non-null like counts per week and account from `build_like_histogram` output."""
    return compute_histogram_median(histogram, ACCOUNT_WEEK_KEYS, "like_cnt", "pairs")


def impute_public_posts_with_median(
    posts: DataFrame, post_counters: DataFrame
) -> DataFrame:
    """Join posts to counters and impute null like counts with the account's median, or 0 if it has none."""
    joined = materialize(
        _select_post_keys(posts).join(
            _select_post_counters(post_counters), POST_WEEK_KEYS
        )
    )
    null_likes = joined.where("like_cnt IS NULL")
    known_likes = joined.where("like_cnt IS NOT NULL")
    medians = compute_median_likes(
        known_likes.groupBy(*ACCOUNT_WEEK_KEYS, "like_cnt").agg(
            expr("count(*) AS pairs")
        )
    )
    nulls_with_median = salted_join(
        null_likes, medians, ACCOUNT_WEEK_KEYS, "left", spread_by="media_id"
    )
    return union_by_name([known_likes, nulls_with_median]).selectExpr(
        *ACCOUNT_WEEK_KEYS,
        "media_id",
        "coalesce(double(like_cnt), median, 0) AS like_cnt",
        "cmnt_cnt",
        "like_cnt IS NULL AS was_filled",
    )
