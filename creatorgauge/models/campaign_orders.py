"""Predict order counts for sales campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, ln, log1p, when

from creatorgauge.functions.times import in_weeks
from creatorgauge.metrics import sales, standing
from creatorgauge.metrics.cleaning import PUBLIC_COUNTERS
from creatorgauge.models.training import data_split, fit_count_model
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.periods import DEFAULT_RUN_DATE, Week
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables

# Likes are the strongest predictor of orders. If an account hides them, the model falls back to
# comments and then to followers; each case has its own slope and intercept.
FEATURES = {
    "by_likes": "coalesce(like_cnt, 0)",
    "by_comments": "IF(like_cnt IS NULL, coalesce(cmnt_cnt, 0), 0)",
    "by_followers": "IF(coalesce(like_cnt, cmnt_cnt) IS NULL, coalesce(followers, 0), 0)",
    "audience": "coalesce(followers, 0)",
    "no_likes": "double(like_cnt IS NULL)",
    "no_reactions": "double(coalesce(like_cnt, cmnt_cnt) IS NULL)",
    "no_audience": "double(followers IS NULL)",
}


def _build_creator_features(accounts: DataFrame, week: Week) -> DataFrame:
    """Return the accounts tracked in `week` with their handle and latest log follower count (`followers`).

    A count of 0 usually indicates a failed fetch, so the latest positive count is used regardless of age.
    """
    is_target_week = in_weeks([week])
    latest_count = F.expr(
        "max(IF(follower_cnt > 0, struct(iso_year, iso_week, follower_cnt), NULL)).follower_cnt"
    )
    return (
        accounts.where("acnt_id IS NOT NULL")
        .groupBy("acnt_id")
        .agg(
            F.min(when(is_target_week, col("acnt_nm"))).alias("acnt_nm"),
            ln(latest_count).alias("followers"),
            bool_or(is_target_week).alias("tracked"),
        )
        .where("tracked")
    )


def _compute_mean_log_counters(tables: Tables) -> DataFrame:
    """Return the mean log1p of each public counter per account, which limits the effect of viral posts."""
    posts = standing.dedupe_public_posts(tables["posts"], tables["post_counters"])
    return posts.groupBy("acnt_id").agg(
        *[avg(log1p(name)).alias(name) for name in PUBLIC_COUNTERS]
    )


def campaign_orders_model(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Predict campaign orders from public data for every creator tracked in the week of `run_date`.

    `actual_orders` is the mean over the creator's past campaigns. The model is fitted on the "train"
    split and can be evaluated on the "test" split; "unknown" creators have no campaign history.
    Features are computed from all stored weeks.
    """
    tables = open_tables(spark, source)
    mean_orders = sales.campaign_orders(tables["campaign_revenue"])
    tracked_accounts = _build_creator_features(tables["accounts"], Week.of(run_date))
    creators = tracked_accounts.join(
        _compute_mean_log_counters(tables), "acnt_id", "left"
    )
    dataset = materialize(
        join_aggregated(creators, mean_orders, ["acnt_nm"], "left").select(
            "acnt_id",
            "acnt_nm",
            data_split("acnt_id", "actual_orders", "unknown"),
            "actual_orders",
            *[F.expr(expr).alias(name) for name, expr in FEATURES.items()],
        )
    )
    prediction = fit_count_model(dataset, list(FEATURES), "actual_orders")
    return dataset.withColumn("predicted_orders", prediction).drop(*FEATURES)
