"""Rule-based detection of purchased followers and likes.

There is no labelled training data, so the job applies rules that a brand can verify manually.
Ratios are compared within each tier using medians and quartiles, which are robust to the anomalous
accounts themselves. A flag calls for manual review and is not proof of fraud.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    grouping,
    lag,
    lit,
    ln,
    log1p,
    nullifzero,
    percentile_approx,
    stddev,
    struct,
    when,
)

from creatorgauge.functions.tiers import TIER_COLUMN
from creatorgauge.metrics import followers, profiles, standing
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables

# Ratios compared against peers. Each is null when the counts are too small to be reliable.
RATIOS = {
    "likes_per_follower": "IF(follower_cnt >= 500, (1 + typical_likes) / follower_cnt, NULL)",
    "comments_per_follower": "IF(follower_cnt >= 500, (1 + typical_comments) / follower_cnt, NULL)",
    "reach_per_follower": "IF(follower_cnt >= 500, (1 + typical_reach) / follower_cnt, NULL)",
    "comments_per_like": "IF(typical_likes >= 50, (1 + typical_comments) / typical_likes, NULL)",
    "likes_per_reach": "IF(typical_likes >= 50, typical_likes / (1 + typical_reach), NULL)",
    "like_variety": "IF(typical_likes >= 50 AND liked_posts >= 10, like_spread + 0.01, NULL)",
}
# Tier quartiles are shrunk towards the global quartiles, which carry the weight of this many accounts.
GLOBAL_PRIOR_WEIGHT = 10
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Floors on the standard deviation of a log ratio, so that small differences are not flagged when peers
# are very similar. Engagement can easily vary twofold between organic audiences.
MIN_DEVIATION = 0.1
MIN_DEVIATION_PER_FOLLOWER = 0.45
# Follower changes below this threshold are ignored, regardless of account size.
MIN_FOLLOWER_CHANGE = 200


class AnomalyRule(NamedTuple):
    """A detection rule. In `condition`, `<ratio>_z` is the ratio's robust z-score relative to the peer median."""

    reason: str
    bought: str
    points: int
    condition: str


# A 1-point rule can match for legitimate reasons, so it only flags an account together with another rule.
ANOMALY_RULES = (
    AnomalyRule(
        "quiet_audience",
        "followers",
        2,
        "coalesce(likes_per_follower_z, comments_per_follower_z) < -3",
    ),
    AnomalyRule("unreached_audience", "followers", 2, "reach_per_follower_z < -3"),
    AnomalyRule(
        "surge_without_viral_post",
        "followers",
        1,
        "largest_gain_pct >= 20 AND has_viral_post IS NOT TRUE",
    ),
    AnomalyRule("purge", "followers", 1, "largest_loss_pct >= 15"),
    AnomalyRule("unreported_gain", "followers", 1, "unreported_gain_pct >= 10"),
    AnomalyRule("likes_beyond_reach", "likes", 2, "likes_per_reach_z > 3.5"),
    AnomalyRule("uniform_likes", "likes", 1, "like_variety_z < -3"),
    AnomalyRule("likes_without_comments", "likes", 1, "comments_per_like_z < -3"),
    AnomalyRule("likes_beyond_audience", "likes", 1, "likes_per_follower_z > 3"),
)
FLAG_THRESHOLD = 2

EVIDENCE_COLUMNS = [
    "typical_likes",
    "typical_comments",
    "typical_reach",
    "largest_gain_pct",
    "largest_loss_pct",
    "unreported_gain_pct",
    *[f"{name}_z" for name in RATIOS],
    "peer_cnt",
]


def _compute_typical_engagement(tables: Tables) -> DataFrame:
    """Compute typical post engagement per account, preferring insights over public counters where available."""

    def aggregate_engagement(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
        return posts.groupBy("acnt_id").agg(
            standing.geometric_mean("like_cnt").alias("typical_likes"),
            standing.geometric_mean("cmnt_cnt").alias("typical_comments"),
            stddev(log1p("like_cnt")).alias("like_spread"),
            nullifzero(F.count("like_cnt")).alias("liked_posts"),
            (F.max("like_cnt") >= 10 * (1 + standing.geometric_mean("like_cnt"))).alias(
                "has_viral_post"
            ),
            *extra_aggs,
        )

    public = aggregate_engagement(
        standing.dedupe_public_posts(tables["posts"], tables["post_counters"])
    )
    reach_agg = standing.geometric_mean("reach_cnt").alias("typical_reach")
    insight = aggregate_engagement(
        standing.dedupe_insight_posts(tables["post_insights"]), reach_agg
    )
    coalesced_columns = [
        coalesce(insight[name], public[name]).alias(name) for name in public.columns[1:]
    ]
    return insight.join(public, "acnt_id", "full").select(
        "acnt_id", *coalesced_columns, "typical_reach"
    )


def _summarise_follower_changes(tables: Tables) -> DataFrame:
    """Compute the largest percentage gain, loss and unreported gain between observations at most a week apart."""
    account_window = Window.partitionBy("acnt_id").orderBy("base_ymd")
    # Counts of 0 are failed fetches and would be mistaken for a purge followed by a surge.
    follower_counts = profiles.get_observed_followers(
        tables["profile_snapshots"].where("follower_cnt > 0")
    )
    lagged_counts = follower_counts.withColumns(
        {
            "earlier": lag("follower_cnt").over(account_window),
            "days": datediff("base_ymd", lag("base_ymd").over(account_window)),
        }
    )

    def max_change_pct(change_expr: str, alias: str) -> Column:
        return expr(
            f"max(IF({change_expr} >= {MIN_FOLLOWER_CHANGE}, ({change_expr}) / earlier * 100, 0)) AS {alias}"
        )

    return (
        lagged_counts.where("days <= 7")
        .join(
            followers.compute_reported_changes(tables["follow_events"]),
            ["acnt_id", "base_ymd"],
            "left",
        )
        .groupBy("acnt_id")
        .agg(
            max_change_pct("follower_cnt - earlier", "largest_gain_pct"),
            max_change_pct("earlier - follower_cnt", "largest_loss_pct"),
            max_change_pct(
                "IF(days = 1, follower_cnt - earlier - IF(reported_change < 0, 0, reported_change), 0)",
                "unreported_gain_pct",
            ),
        )
    )


def _peer_z_score_exprs(creators: DataFrame) -> dict[str, Column]:
    """Build expressions for `peer_cnt` and each ratio's log-scale z-score, `<ratio>_z`.

    The fewer comparable accounts a tier has, the more its quartiles are shrunk towards the global
    quartiles. Only one row per tier and one global row are collected to the driver.
    """
    log_ratios = {name: ln(expr(formula)) for name, formula in RATIOS.items()}
    ratio_aggs = [
        struct(F.count(value), percentile_approx(value, [0.25, 0.5, 0.75])).alias(name)
        for name, value in log_ratios.items()
    ]
    peer_count = F.count(coalesce(*log_ratios.values())).alias("peer_cnt")
    rows = (
        creators.rollup(TIER_COLUMN)
        .agg(grouping(TIER_COLUMN).alias("overall"), peer_count, *ratio_aggs)
        .collect()
    )
    global_row = next((row for row in rows if row.overall), None)
    tier_rows = [row for row in rows if not row.overall]

    def build_z_score(name: str, tier_row: Row) -> Column | None:
        (count, tier_quartiles), (_, global_quartiles) = (
            tier_row[name],
            global_row[name],
        )
        if not count:
            return None
        weight = count / (count + GLOBAL_PRIOR_WEIGHT)
        q1, median, q3 = (
            weight * tier_q + (1 - weight) * global_q
            for tier_q, global_q in zip(tier_quartiles, global_quartiles)
        )
        min_stddev = (
            MIN_DEVIATION_PER_FOLLOWER
            if name.endswith("_per_follower")
            else MIN_DEVIATION
        )
        return (log_ratios[name] - median) / max((q3 - q1) / NORMAL_IQR, min_stddev)

    def build_tier_lookup(get_value: Callable[[Row], object], data_type: str) -> Column:
        cases = [
            when(col(TIER_COLUMN).eqNullSafe(row[TIER_COLUMN]), get_value(row))
            for row in tier_rows
        ]
        return coalesce(*cases, lit(None)).cast(data_type)

    z_scores = {
        f"{name}_z": build_tier_lookup(partial(build_z_score, name), "double")
        for name in RATIOS
    }
    return z_scores | {
        "peer_cnt": build_tier_lookup(lambda row: row.peer_cnt, "bigint")
    }


def inflated_audience_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Flag creators whose followers or likes appear purchased, before a brand relies on their scores.

    Every observed account is evaluated on its full history. Returns one row per account with its
    flags, `risk_points`, the matched rules in `reasons`, the supporting metrics, and `peer_cnt`,
    the number of comparable accounts in its tier.
    """
    tables = open_tables(spark, source)
    creators = materialize(
        standing.get_latest_profiles(
            tables["accounts"], tables["profile_snapshots"], tables["profile_insights"]
        )
        .select("acnt_id", "acnt_nm", TIER_COLUMN, "follower_cnt")
        .join(_compute_typical_engagement(tables), "acnt_id", "left")
        .join(_summarise_follower_changes(tables), "acnt_id", "left")
    )

    def build_points_sql(rule_type: str) -> str:
        return " + ".join(
            f"IF({rule.reason}, {rule.points}, 0)"
            for rule in ANOMALY_RULES
            if rule.bought == rule_type
        )

    reasons_sql = ", ".join(
        f"IF({rule.reason}, '{rule.reason}', NULL)" for rule in ANOMALY_RULES
    )
    return (
        creators.withColumns(_peer_z_score_exprs(creators))
        .withColumns({rule.reason: expr(rule.condition) for rule in ANOMALY_RULES})
        .withColumns(
            {
                "follower_points": expr(build_points_sql("followers")),
                "like_points": expr(build_points_sql("likes")),
            }
        )
        .selectExpr(
            "acnt_id",
            "acnt_nm",
            TIER_COLUMN,
            "follower_cnt",
            f"greatest(follower_points, like_points) >= {FLAG_THRESHOLD} AS flagged",
            f"follower_points >= {FLAG_THRESHOLD} AS followers_look_bought",
            f"like_points >= {FLAG_THRESHOLD} AS likes_look_bought",
            "follower_points + like_points AS risk_points",
            f"array_compact(array({reasons_sql})) AS reasons",
            *EVIDENCE_COLUMNS,
        )
    )
