"""Audience engagement metrics: post efficiency, post popularity and engagement rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creatorgauge.functions.arithmetic import percent, sum_ignoring_nulls
from creatorgauge.functions.times import next_week_columns
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, ACCOUNT_WEEK_KEYS, cleaning, profiles
from creatorgauge.metrics.activity import COLLECTED_POSTS
from creatorgauge.metrics.cleaning import PUBLIC_COUNTERS, REACTIONS

# Popularity divides each post's reactions by its own views. Rows are summed in three groups (non-zero,
# zero and null views) using these weights; a row's weight is null outside its own group.
_VIEW_WEIGHTS = {
    "viewed": "try_divide(1, views_cnt)",
    "unviewed": "IF(views_cnt = 0, 1, NULL)",
    "views_hidden": "IF(views_cnt IS NULL, 1, NULL)",
}


def _post_efficiency_expr(counters: Sequence[str]) -> Column:
    """Return mean reactions per post as a percentage of followers. Integers are summed, then divided once."""
    reactions = " + ".join(f"{name}_filled_sum" for name in counters)
    return percent(F.expr(f"({reactions}) / post_rows"), "follower_cnt")


def compute_public_efficiency(
    account_profiles: DataFrame, public_totals: DataFrame
) -> DataFrame:
    """Return the weekly profiles that satisfy `HAS_LIKES`, with their totals and `avg_post_efficiency`."""
    eligible = public_totals.where(cleaning.HAS_LIKES).join(
        account_profiles, ACCOUNT_WEEK_KEYS
    )
    return eligible.withColumn(
        "avg_post_efficiency", _post_efficiency_expr(PUBLIC_COUNTERS)
    )


def _popularity_aggregates() -> list[Column]:
    """Build aggregates per view group: row count, weighted non-null reactions, and total weight of null ones."""
    known_reactions = " + ".join(f"coalesce({name}, 0)" for name in REACTIONS)
    agg_exprs = []
    for group, weight in _VIEW_WEIGHTS.items():
        agg_exprs += [
            f"count({weight}) AS {group}_rows",
            f"sum(({known_reactions}) * {weight}) AS {group}_visible",
            *[
                f"sum({weight}) FILTER (WHERE {name} IS NULL) AS {group}_without_{name}"
                for name in REACTIONS
            ],
        ]
    return [F.expr(expr) for expr in agg_exprs]


def _with_popularity(totals: DataFrame) -> DataFrame:
    """Add mean reactions per view as a percentage, both excluding zero-view posts and counting them as 1 view.

    Imputation values are constant within an account, so they are applied after the aggregation
    and the posts are scanned only once.
    """

    def weighted_reactions_sql(group: str) -> str:
        imputed_reactions = " + ".join(
            f"{name}_fill * coalesce({group}_without_{name}, 0)" for name in REACTIONS
        )
        return f"coalesce({group}_visible, 0) + {imputed_reactions} AS {group}"

    return totals.selectExpr(
        "*", *map(weighted_reactions_sql, _VIEW_WEIGHTS)
    ).selectExpr(
        "*",
        """IF(views_cnt_fill = 0,
              try_divide(viewed, viewed_rows),
              try_divide(viewed + try_divide(views_hidden, views_cnt_fill), viewed_rows + views_hidden_rows)
           ) * 100 AS avg_post_popularity""",
        """(viewed + unviewed + views_hidden / IF(views_cnt_fill = 0, 1, views_cnt_fill))
           / post_rows * 100 AS avg_post_popularity_floor""",
    )


def compute_insight_engagement(
    post_insights: DataFrame, profile_insights: DataFrame, profile_snapshots: DataFrame
) -> DataFrame:
    """Compute totals, post efficiency and post popularity per load day and eligible linked account.

    All come from a single aggregation; Spark prunes any columns that the caller does not select.
    """
    aggregates = _popularity_aggregates()
    eligible = cleaning.get_eligible_linked_accounts(
        post_insights, profile_insights, profile_snapshots, aggregates
    )
    return _with_popularity(eligible).withColumn(
        "avg_post_efficiency", _post_efficiency_expr(REACTIONS)
    )


def compute_engagement_rates(
    post_insights: DataFrame, profile_insights: DataFrame, profile_snapshots: DataFrame
) -> DataFrame:
    """Compute reactions per post as a percentage of followers, using both the profile and observed post counts."""
    aggregates = [count("media_id").alias("observed_posts")]
    eligible = cleaning.get_eligible_linked_accounts(
        post_insights, profile_insights, profile_snapshots, aggregates
    )
    total_reactions = sum_ignoring_nulls([f"{name}_filled_sum" for name in REACTIONS])
    return eligible.select(
        *ACCOUNT_DAY_KEYS,
        total_reactions.alias("engagement_sum"),
        percent(total_reactions, F.expr("double(media_cnt) * follower_cnt")).alias(
            "rate_by_media_cnt"
        ),
        percent(total_reactions, F.expr("double(observed_posts) * follower_cnt")).alias(
            "rate_by_observed_posts"
        ),
    )


def estimate_lifetime_engagement(
    accounts: DataFrame,
    posts: DataFrame,
    post_counters: DataFrame,
    collected_posts: int = COLLECTED_POSTS,
) -> DataFrame:
    """Return weekly profiles with engagement metrics for the posts listed in the previous week.

    Null like counts are imputed with the account's median. `follower_total_engagement` extrapolates
    reactions from a sample of `collected_posts` posts to the profile's total post count.
    """
    histogram = cleaning.build_like_histogram(posts, post_counters)
    totals = histogram.groupBy(*ACCOUNT_WEEK_KEYS).agg(
        F.expr("sum(coalesce(like_cnt, 0) * pairs) AS likes"),
        F.expr("sum(IF(like_cnt IS NULL, pairs, 0)) AS hidden"),
        F.expr("sum(coalesce(like_cnt, 0) * commented_pairs) AS commented_likes"),
        F.expr("sum(IF(like_cnt IS NULL, commented_pairs, 0)) AS commented_hidden"),
        F.expr("sum(commented_pairs) AS commented_pairs"),
        F.expr("sum(cmnt_sum) AS cmnt_sum"),
    )
    reactions = "commented_likes + commented_hidden * median + cmnt_sum"
    weekly_engagement = (
        totals.join(cleaning.compute_median_likes(histogram), ACCOUNT_WEEK_KEYS, "left")
        .fillna({"median": 0.0})
        .selectExpr(
            *ACCOUNT_WEEK_KEYS,
            "likes + hidden * median AS like_sum",
            "cmnt_sum",
            f"try_divide({reactions}, commented_pairs) AS avg_reactions",
        )
        .withColumns(next_week_columns())
    )
    lifetime_reactions = (
        F.expr("like_sum + cmnt_sum") / collected_posts * col("media_cnt")
    )
    return weekly_engagement.join(
        profiles.get_weekly_profiles(accounts), ACCOUNT_WEEK_KEYS
    ).select(
        *ACCOUNT_WEEK_KEYS,
        "acnt_nm",
        "like_sum",
        "cmnt_sum",
        percent(lifetime_reactions, "follower_cnt").alias("follower_total_engagement"),
        "avg_reactions",
        percent("avg_reactions", "follower_cnt").alias("avg_post_efficiency"),
    )
