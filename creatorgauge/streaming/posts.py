"""Streaming jobs for posts and their counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, unix_date, zeroifnull

from creatorgauge.functions.arithmetic import sum_ignoring_nulls
from creatorgauge.functions.times import load_day, parse_post_time
from creatorgauge.metrics import categories
from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS, REACTIONS
from creatorgauge.metrics.content import POST_KEYS
from creatorgauge.sources.tables import open_tables
from creatorgauge.streaming.combining import get_new_distinct_rows, upsert_max_by_key
from creatorgauge.streaming.runner import Batch, FileStream

LIKE_MILESTONES = (100, 1_000, 10_000, 100_000)

_POST_COLUMNS = dict.fromkeys(POST_KEYS, "string")


def stream_new_posts(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Append each post to a table once, deduplicating across weekly snapshots."""

    def get_new_posts(batch: Batch, existing_df: DataFrame) -> DataFrame:
        posts_df = batch["posts"].select(
            *POST_KEYS, parse_post_time("reg_dt").alias("posted_at")
        )
        return get_new_distinct_rows(posts_df.dropna(), existing_df)

    stream = FileStream(spark, folder, ["posts"], output, skip_unreadable)
    return stream.append(_POST_COLUMNS | {"posted_at": "timestamp_ntz"}, get_new_posts)


def stream_latest_post_insights(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Maintain a table of the latest insight counters for each post.

    Rows are ordered by load time, with ties broken by the greatest counters. An older row that
    arrives late is ignored.
    """
    stream = FileStream(spark, folder, ["post_insights"], output, skip_unreadable)
    value_columns = {
        "reg_date": "timestamp_ntz",
        **dict.fromkeys(INSIGHT_COUNTERS, "bigint"),
    }
    latest = stream.keyed_table(POST_KEYS, _POST_COLUMNS | value_columns)

    def upsert_latest_insights(change_id: str, batch: Batch) -> None:
        upsert_max_by_key(
            latest,
            change_id,
            batch["post_insights"].dropna(subset=POST_KEYS),
            struct(*value_columns),
        )

    return stream.upsert_into(latest, upsert_latest_insights)


def stream_like_milestones(
    spark: SparkSession,
    folder: str,
    *,
    milestones: Sequence[int] = LIKE_MILESTONES,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Track the first day on which each post was observed at or above each like milestone.

    Public counters are dated by observation day, and insights by load day. `like_cnt` is the post's
    maximum count on that day. A late row can move the day earlier or raise that count, but a later
    drop in likes never removes a milestone. Use a new `output` when changing `milestones`.
    """
    stream = FileStream(
        spark, folder, ["post_counters", "post_insights"], output, skip_unreadable
    )
    columns = {
        "media_id": "string",
        "milestone": "bigint",
        "reached_on": "date",
        "like_cnt": "bigint",
    }
    milestone_table = stream.keyed_table(["media_id", "milestone"], columns)
    ordering = struct((-unix_date("reached_on")).alias("earliness"), "like_cnt")

    def upsert_milestones(change_id: str, batch: Batch) -> None:
        public_df = batch["post_counters"].selectExpr(
            "media_id", "base_ymd AS reached_on", "like_cnt"
        )
        likes_df = public_df.union(
            batch["post_insights"].select("media_id", load_day(), "like_cnt")
        )
        eligible_df = likes_df.where(col("like_cnt") >= min(milestones)).dropna()
        exploded_df = eligible_df.withColumn(
            "milestone", explode(lit(list(milestones)).cast("array<bigint>"))
        )
        upsert_max_by_key(
            milestone_table,
            change_id,
            exploded_df.where("like_cnt >= milestone"),
            ordering,
        )

    return stream.upsert_into(milestone_table, upsert_milestones)


def stream_category_engagement(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Maintain running totals of insight rows, reactions and views per load day and creator category.

    Each batch is pre-aggregated per account before the labels are joined, so high-volume accounts
    do not skew the join.
    """
    stream = FileStream(spark, folder, ["post_insights"], output, skip_unreadable)
    keys = ["load_day", "main_category"]
    metrics = ["post_rows", "engagement_sum", "views_sum"]
    totals = stream.keyed_table(
        keys,
        {
            "load_day": "date",
            "main_category": "string",
            **dict.fromkeys(metrics, "bigint"),
        },
    )
    labels_df = categories.get_main_categories(
        open_tables(spark, folder)["category_labels"]
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]

    def upsert_category_totals(change_id: str, batch: Batch) -> None:
        counters_df = batch["post_insights"].select(
            load_day(),
            "acnt_id",
            lit(1).alias("post_rows"),
            sum_ignoring_nulls(REACTIONS).alias("engagement_sum"),
            zeroifnull("views_cnt").alias("views_sum"),
        )
        account_totals_df = counters_df.groupBy("load_day", "acnt_id").agg(*sum_exprs)
        labelled_df = account_totals_df.join(labels_df, "acnt_id", "left").drop(
            "acnt_id"
        )
        new_df = labelled_df.fillna({"main_category": categories.UNLABELLED})
        totals.upsert(
            change_id, new_df.unionByName(totals.read()).groupBy(*keys).agg(*sum_exprs)
        )

    return stream.upsert_into(totals, upsert_category_totals)
