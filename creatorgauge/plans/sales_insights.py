"""Attribute sales to posts and measure how well scores predict orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, isnotnull, lit

from creatorgauge.functions.text import PROFILE_HOST
from creatorgauge.functions.tiers import TIER_COLUMN
from creatorgauge.functions.times import parse_post_time
from creatorgauge.metrics import members, sales
from creatorgauge.metrics.raw_scores import INSIGHT_METRICS
from creatorgauge.operators.asof import with_previous_value
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.operators.ordering import compute_rank_correlation
from creatorgauge.periods import DEFAULT_RUN_DATE
from creatorgauge.plans.scoring import member_scores
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables


def _get_post_timestamps(tables: Tables) -> DataFrame:
    """Return one row per post across `posts` and `post_insights`, with its earliest timestamp as `at`."""
    public_posts = tables["posts"].select(
        "acnt_id", "media_id", parse_post_time("reg_dt").alias("reg_dt")
    )
    return (
        union_by_name(
            [public_posts, tables["post_insights"].select(public_posts.columns)]
        )
        .where("acnt_id <> '' AND media_id <> ''")
        .groupBy("acnt_id", "media_id")
        .agg(F.min("reg_dt").alias("at"))
        .where("at IS NOT NULL")
    )


def post_sales_attribution(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Attribute each order and revenue delta to the member's latest post as of the report time.

    A store's first report is only a baseline, and decreasing totals give negative deltas. Deltas with
    no preceding post, or whose member has no account, get an empty `media_id` so totals are preserved.
    """
    tables = open_tables(spark, source)
    accounts = members.resolve_member_accounts(
        tables["members"], tables["accounts"], host
    )
    deltas = sales.compute_report_deltas(tables["seller_stats"]).withColumnRenamed(
        "regdate", "at"
    )
    deltas = materialize(join_aggregated(deltas, accounts, ["member_uid"], "left"))
    events = union_by_name(
        [_get_post_timestamps(tables), deltas.where("acnt_id IS NOT NULL")]
    )
    events = materialize(events.withColumn("is_report", isnotnull("member_uid")))
    attributed_events = with_previous_value(
        events, ["acnt_id"], ["at", "is_report", "media_id"], "media_id", "credited"
    )
    return (
        union_by_name(
            [attributed_events.where("is_report"), deltas.where("acnt_id IS NULL")]
        )
        .groupBy(
            "member_uid", "acnt_id", coalesce("credited", lit("")).alias("media_id")
        )
        .agg(
            count("*").alias("report_cnt"),
            F.sum("order_gain").alias("order_gain"),
            F.sum("revenue_gain").alias("revenue_gain"),
        )
    )


def score_sales_validation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    host: str = PROFILE_HOST,
) -> DataFrame:
    """Compute each score's rank correlation with mean campaign orders, per tier and overall ("all").

    A `rank_correlation` near 1 means the score reliably ranks creators by orders. It is null when
    either the scores or the orders are constant. Creators with no campaigns are excluded.
    """
    tables = open_tables(spark, source)
    score_order_pairs = (
        join_aggregated(
            member_scores(tables, run_date, host),
            sales.campaign_orders(tables["campaign_revenue"]),
            ["acnt_nm"],
        )
        .unpivot(
            ["population", TIER_COLUMN, "actual_orders"],
            INSIGHT_METRICS,
            "metric",
            "score",
        )
        .where("score IS NOT NULL")
        .withColumn("score", F.round("score", 9))
        .withColumn(TIER_COLUMN, explode(array(TIER_COLUMN, lit("all"))))
    )
    return compute_rank_correlation(
        score_order_pairs,
        ["population", TIER_COLUMN, "metric"],
        "score",
        "actual_orders",
    )
