"""Build the creator profiles that the account-analysis service shows to brands.

Each section of the page is a table with one row per account. The sections are joined into a
denormalized profile, so the service needs only a single lookup by `acnt_id`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    lower,
    nullifzero,
    struct,
    to_date,
)

from creatorgauge.functions.arithmetic import sum_ignoring_nulls
from creatorgauge.functions.text import PROFILE_HOST, extract_hashtags
from creatorgauge.functions.tiers import TIER_COLUMN
from creatorgauge.metrics import (
    categories,
    followers,
    members,
    populations,
    profiles,
    sales,
    standing,
)
from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS, PUBLIC_COUNTERS
from creatorgauge.metrics.raw_scores import INSIGHT_METRICS
from creatorgauge.operators.dedupe import get_first_row_per_key
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.operators.ordering import get_top_n_per_group, with_percentile
from creatorgauge.periods import DEFAULT_RUN_DATE, Week, get_scored_load_day
from creatorgauge.plans.runs import DailySnapshots, WeeklySnapshots
from creatorgauge.session import run_concurrently
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables

TOP_HASHTAGS = 5
# Lookback window for the posting rate, ending on the run date.
POSTING_RATE_WEEKS = 4


def _compute_follower_growth(tables: Tables) -> DataFrame:
    """Compute weekly follower growth between each account's first and last valid follower counts."""
    counts = profiles.get_observed_followers(
        tables["profile_snapshots"].where("follower_cnt > 0")
    )
    growth_sql = "max_by(follower_cnt, base_ymd) / min_by(follower_cnt, base_ymd) - 1"
    weeks_sql = "datediff(max(base_ymd), min(base_ymd)) / 7"
    return counts.groupBy("acnt_id").agg(
        expr(f"try_divide({growth_sql}, {weeks_sql}) * 100 AS weekly_growth_pct")
    )


def _content(tables: Tables, run_date: date) -> DataFrame:
    """Compute each account's posting frequency, average public engagement and top post."""
    is_recent = datediff(lit(run_date), to_date("posted_at")).between(
        0, 7 * POSTING_RATE_WEEKS - 1
    )
    return (
        standing.dedupe_public_posts(tables["posts"], tables["post_counters"])
        .groupBy("acnt_id")
        .agg(
            count("*").alias("posts_analysed"),
            (count_if(is_recent) / POSTING_RATE_WEEKS).alias("posts_per_week"),
            F.max("posted_at").alias("last_posted_at"),
            *[avg(name).alias(f"avg_{name}") for name in PUBLIC_COUNTERS],
            expr("avg(int(like_cnt IS NULL)) * 100 AS hidden_like_pct"),
            F.max(struct(sum_ignoring_nulls(PUBLIC_COUNTERS), "media_id"))[
                "media_id"
            ].alias("top_media_id"),
        )
    )


def _get_top_hashtags(tables: Tables) -> DataFrame:
    """Return each account's top hashtags, ranked by distinct post count."""
    hashtag_counts = (
        tables["posts"]
        .select(
            "acnt_id", "media_id", explode(extract_hashtags("media_cn")).alias("tag")
        )
        .groupBy("acnt_id", lower("tag").alias("tag"))
        .agg(count_distinct("media_id").alias("posts"))
    )
    return (
        get_top_n_per_group(
            hashtag_counts, ["acnt_id"], [desc("posts"), "tag"], TOP_HASHTAGS, "place"
        )
        .groupBy("acnt_id")
        .agg(expr("sort_array(collect_list(struct(place, tag))).tag AS top_hashtags"))
    )


def _aggregate_insights(tables: Tables) -> DataFrame:
    """Average the post metrics available only for linked accounts. Zero views are treated as missing."""
    return (
        standing.dedupe_insight_posts(tables["post_insights"])
        .withColumn("views_cnt", nullifzero("views_cnt"))
        .groupBy("acnt_id")
        .agg(
            *[
                avg(name).alias(f"avg_{name}")
                for name in INSIGHT_COUNTERS
                if name not in PUBLIC_COUNTERS
            ]
        )
    )


def _compute_mean_daily_follows(tables: Tables) -> DataFrame:
    """Compute each account's mean follows and unfollows per reported day."""
    return (
        followers.compute_reported_changes(tables["follow_events"])
        .groupBy("acnt_id")
        .agg(
            avg("new_follower").alias("daily_follows"),
            avg("unfollowed").alias("daily_unfollows"),
        )
    )


def _with_membership(creators: DataFrame, tables: Tables, host: str) -> DataFrame:
    """Add member and sales columns, matching on linked account ID and falling back to self-reported handle."""
    interests = members.get_member_interests(tables["members"], tables["sellers"], host)
    with_sales = interests.withColumnRenamed("uid", "member_uid").join(
        sales.aggregate_store_totals(tables["seller_stats"]), "member_uid", "left"
    )
    first_member = F.min(
        struct("member_uid", "main_interest_category", "shop_orders", "shop_revenue")
    )
    linked_by_id = with_sales.where("connected").groupBy(
        col("ig_user_id").alias("acnt_id")
    )
    unlinked_by_handle = with_sales.where("NOT connected").groupBy(
        col("handle").alias("acnt_nm")
    )
    return (
        join_aggregated(
            creators,
            unlinked_by_handle.agg(first_member.alias("typed")),
            ["acnt_nm"],
            "left",
        )
        .join(linked_by_id.agg(first_member.alias("linked")), "acnt_id", "left")
        .withColumn("member", coalesce("linked", "typed"))
        .selectExpr(*creators.columns, "linked IS NOT NULL AS is_linked", "member.*")
    )


def _compute_scores(
    spark: SparkSession, tables: Tables, run_date: date, host: str
) -> DataFrame:
    """Compute the run's scores as `<metric>_points` columns. Populations missing a snapshot are not scored."""
    weekly_inputs = WeeklySnapshots.of_feeds(tables).inputs([Week.of(run_date)])
    daily_inputs = DailySnapshots(tables).inputs([get_scored_load_day(run_date)])
    candidates = {
        "connected": populations.get_connected_members(daily_inputs),
        "unconnected": populations.get_unconnected_members(weekly_inputs, host),
    }

    def score_population(population: str) -> DataFrame:
        return populations.score(candidates[population], tables).withColumn(
            "scored_as", lit(population)
        )

    scores = union_by_name(run_concurrently(spark, score_population, candidates))
    per_account = get_first_row_per_key(
        scores, ["acnt_id"], ["scored_as", "acnt_nm", *INSIGHT_METRICS]
    ).drop("acnt_nm")
    return per_account.withColumnsRenamed(
        {name: f"{name}_points" for name in INSIGHT_METRICS}
    )


def _build_account_facts(tables: Tables, run_date: date, host: str) -> DataFrame:
    """Join all profile sections except the scores into one row per account."""
    creators = standing.get_latest_profiles(
        tables["accounts"], tables["profile_snapshots"], tables["profile_insights"]
    )
    profile = _with_membership(creators, tables, host)
    for section in (
        categories.get_account_labels(tables["category_labels"]),
        _compute_follower_growth(tables),
        _compute_mean_daily_follows(tables),
        _content(tables, run_date),
        _get_top_hashtags(tables),
        _aggregate_insights(tables),
    ):
        profile = profile.join(section, "acnt_id", "left")
    reactions_sql = "avg_like_cnt + coalesce(avg_cmnt_cnt, 0)"
    profile = materialize(
        profile.fillna({"main_category": categories.UNLABELLED}).selectExpr(
            "*",
            "IF(follower_cnt > 0, avg_reach_cnt / follower_cnt * 100, NULL) AS reach_pct",
            f"IF(follower_cnt > 0, ({reactions_sql}) / follower_cnt * 100, NULL) AS engagement_pct",
        )
    )
    return with_percentile(
        profile,
        ["main_category", TIER_COLUMN],
        "engagement_pct",
        "engagement_percentile",
    )


def account_analysis_profiles(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
    output: str | None = None,
) -> DataFrame:
    """Write one profile per creator ever observed, covering audience, content, insights, sales and scores.

    Sections with no data are null, so brands can still find unscored creators. For those,
    `engagement_percentile` still gives their rank within the same category and tier.
    All periods are read. `run_date` only selects the scoring run and the posting rate window.
    """
    tables = open_tables(spark, source)
    builders = [
        lambda: _build_account_facts(tables, run_date, host),
        lambda: _compute_scores(spark, tables, run_date, host),
    ]
    facts, scores = run_concurrently(spark, lambda build: build(), builders)
    return materialize(
        facts.join(scores, "acnt_id", "left").sortWithinPartitions("acnt_id"), output
    )
