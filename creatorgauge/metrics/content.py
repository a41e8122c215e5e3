"""Post-level metrics: hashtags, likes relative to the account's median, and counter growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    datediff,
    desc,
    explode_outer,
    inline,
    lead,
    lit,
    nvl,
    product,
    when,
)

from creatorgauge.functions.text import extract_normalised_hashtags
from creatorgauge.functions.times import load_day
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.operators.ordering import compute_histogram_median
from creatorgauge.sources.scratch import materialize

POST_KEYS = ["acnt_id", "media_id"]


def extract_post_hashtags(*post_dfs: DataFrame) -> DataFrame:
    """Return one row per post and `hashtag` in any of its captions, plus one null-hashtag row per post.

    Captions are dropped before the shuffle.
    """
    posts = union_by_name(df.select(*POST_KEYS, "media_cn") for df in post_dfs).dropna(
        subset=POST_KEYS
    )
    tags = array_append(
        extract_normalised_hashtags(nvl("media_cn", lit(""))), lit(None).cast("string")
    )
    return posts.select(*POST_KEYS, explode_outer(tags).alias("hashtag")).distinct()


def get_max_likes(*counter_dfs: DataFrame) -> DataFrame:
    """Return the maximum like count per `media_id` as `likes`. Null and negative counts are ignored."""
    valid_likes = union_by_name(
        df.select("media_id", "like_cnt") for df in counter_dfs
    ).where("like_cnt >= 0")
    return valid_likes.groupBy("media_id").agg(F.max("like_cnt").alias("likes"))


def compute_hashtag_lift(tags: DataFrame, likes: DataFrame) -> DataFrame:
    """Compute `post_cnt` and `lift` (mean likes divided by the account's median) per account and `hashtag`.

    Posts without a like count and accounts whose median is 0 are excluded.
    """
    tag_likes = materialize(join_aggregated(tags, likes, ["media_id"]).drop("media_id"))
    histogram = tag_likes.where("hashtag IS NULL").groupBy("acnt_id", "likes").count()
    medians = compute_histogram_median(histogram, ["acnt_id"], "likes", "count").where(
        "median > 0"
    )
    by_hashtag = tag_likes.where("hashtag IS NOT NULL").groupBy("acnt_id", "hashtag")
    means = by_hashtag.agg(count("*").alias("post_cnt"), avg("likes").alias("mean"))
    return join_aggregated(means, medians, ["acnt_id"]).selectExpr(
        "acnt_id", "hashtag", "post_cnt", "mean / median AS lift"
    )


def aggregate_counters_by_age(
    post_insights: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Return each counter's daily maximum per post and `age_days`, with the next day's as `next_<counter>`.

    Age is measured in calendar days from the post's earliest publish time. Posts without a publish time,
    and rows loaded before that date, are excluded. The window functions run on one row per post and day.
    """
    post_window = Window.partitionBy(*POST_KEYS)
    day_window = post_window.orderBy("load_day")
    has_next_day = datediff(lead("load_day").over(day_window), "load_day") == 1
    return (
        post_insights.dropna(subset=POST_KEYS)
        .groupBy(*POST_KEYS, load_day())
        .agg(
            F.min("reg_dt").alias("posted"),
            *[F.max(name).alias(name) for name in counters],
        )
        .select(
            *POST_KEYS,
            datediff("load_day", F.min("posted").over(post_window).cast("date")).alias(
                "age_days"
            ),
            *counters,
            *[
                when(has_next_day, lead(name).over(day_window)).alias(f"next_{name}")
                for name in counters
            ],
        )
        .where("age_days >= 0")
    )


def _build_counter_structs(counters: Sequence[str], **fields: str) -> Column:
    """Build an array with one struct per `counter`, substituting its name for `{0}` in each field's SQL."""
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    return array(
        *[
            F.expr(f"struct('{name}' AS counter, {fields_sql.format(name)})")
            for name in counters
        ]
    )


def compute_remaining_growth(
    daily_counts: DataFrame, counters: Sequence[str], maturity_days: int
) -> DataFrame:
    """Compute the remaining `growth` factor per `counter` and `age_days` below `maturity_days`.

    The daily factor for an age is the sum of next-day values divided by the sum of current values,
    over posts where both are positive, or 1 if there are none. `growth` is the cumulative product
    of the daily factors from that age onwards.
    """
    positive_filter = "FILTER (WHERE {0} > 0 AND next_{0} > 0)"
    factor = f"coalesce(sum(double(next_{{0}})) {positive_filter} / sum(double({{0}})) {positive_filter}, 1)"
    by_age = daily_counts.where(col("age_days") < maturity_days).groupBy("age_days")
    factors = by_age.agg(
        _build_counter_structs(counters, factor=factor).alias("each")
    ).select("age_days", inline("each"))
    age_desc_window = Window.partitionBy("counter").orderBy(desc("age_days"))
    return factors.select(
        "counter", "age_days", product("factor").over(age_desc_window).alias("growth")
    )


def get_latest_counter_values(
    daily_counts: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Return the last non-null value (`latest_value`) and its `age_days` per post and `counter`, if there is one."""
    age = "IF({0} IS NULL, NULL, age_days)"
    latest = _build_counter_structs(
        counters, age_days=f"max({age})", latest_value=f"max_by({{0}}, {age})"
    )
    return (
        daily_counts.groupBy(*POST_KEYS)
        .agg(latest.alias("each"))
        .select(*POST_KEYS, inline("each"))
        .dropna(subset="age_days")
    )
