"""Data quality audits of the input and metric tables, used to assess score reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from creatorgauge.functions.arithmetic import any_infinite, any_null
from creatorgauge.functions.times import (
    WEEK_COLUMNS,
    load_day,
    week_label,
    iso_week_columns,
    week_start,
)
from creatorgauge.metrics import ACCOUNT_DAY_KEYS, followers
from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS
from creatorgauge.operators.joins import (
    join_aggregated,
    repartition_for_aggregation,
    union_by_name,
)
from creatorgauge.plans import insight_metrics, public_metrics
from creatorgauge.sources.schemas import DAILY_TABLES, WEEKLY_TABLES
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, Tables, open_tables

# Feed name reported for the daily tables.
DAILY_FEED = "connected"
FEED_WEEK_KEYS = ["feed", *WEEK_COLUMNS]

AUDITED_METRICS = (
    public_metrics.activity_score_weekly,
    public_metrics.follower_growth_weekly,
    public_metrics.loyalty_estimated,
    public_metrics.post_efficiency_unconnected,
    insight_metrics.activity_score_daily,
    insight_metrics.loyalty_observed,
    insight_metrics.post_efficiency_connected,
    insight_metrics.post_popularity,
    insight_metrics.ad_efficiency,
)


def _count_snapshot_rows(tables: Tables) -> DataFrame:
    """Count rows per table, feed and period, identifying periods by `start` date and `weekly` flag."""

    def select_with_table_name(table_name: str, *columns: Column | str) -> DataFrame:
        return (
            tables[table_name]
            .select(lit(table_name).alias("table_name"), *columns)
            .dropna()
        )

    weekly_df = union_by_name(
        select_with_table_name(table, "feed", *WEEK_COLUMNS) for table in WEEKLY_TABLES
    )
    daily_df = union_by_name(
        select_with_table_name(table, load_day()) for table in DAILY_TABLES
    )
    weekly_counts = (
        weekly_df.groupBy(weekly_df.columns)
        .count()
        .withColumn("start", week_start())
        .drop(*WEEK_COLUMNS)
    )
    daily_counts = (
        daily_df.groupBy(daily_df.columns)
        .count()
        .withColumnRenamed("load_day", "start")
    )
    return weekly_counts.withColumn("weekly", lit(True)).unionByName(
        daily_counts.withColumns({"feed": lit(DAILY_FEED), "weekly": lit(False)})
    )


def snapshot_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each period and the previous one both have rows, per table and feed.

    Snapshots are expected for every combination of the feeds and periods found in tables of the
    same frequency (daily or weekly), so a missing snapshot is reported with 0 rows.
    """
    row_counts = materialize(_count_snapshot_rows(open_tables(spark, source)))
    snapshot_keys = ["weekly", "table_name", "feed", "start"]
    table_names = when(col("weekly"), lit(list(WEEKLY_TABLES))).otherwise(
        lit(list(DAILY_TABLES))
    )
    expected_snapshots = (
        row_counts.groupBy("weekly")
        .agg(collect_set("feed").alias("feeds"), collect_set("start").alias("starts"))
        .withColumn("table_name", explode(table_names))
        .withColumn("feed", explode("feeds"))
        .withColumn("start", explode("starts"))
    )
    previous_counts = row_counts.withColumn(
        "start", expr("date_add(start, IF(weekly, 7, 1))")
    )
    period_label = when(col("weekly"), week_label()).otherwise(
        col("start").cast("string")
    )
    return (
        expected_snapshots.join(
            row_counts.withColumnRenamed("count", "row_cnt"), snapshot_keys, "left"
        )
        .join(
            previous_counts.withColumnRenamed("count", "prev_row_cnt"),
            snapshot_keys,
            "left",
        )
        .fillna(0, ["row_cnt", "prev_row_cnt"])
        .withColumns(iso_week_columns("start"))
        .select(
            "table_name",
            "feed",
            period_label.alias("period"),
            "row_cnt",
            "prev_row_cnt",
        )
        .withColumn("usable", expr("row_cnt > 0 AND prev_row_cnt > 0"))
    )


def _count_rows_per_post(tables: Tables) -> DataFrame:
    """Return the `posts` and `counters` row counts and the minimum account ID per feed, week and post."""
    posts_and_counters = union_by_name(
        [
            tables["posts"].selectExpr(
                *FEED_WEEK_KEYS, "media_id", "acnt_id", "true AS post"
            ),
            tables["post_counters"].selectExpr(
                *FEED_WEEK_KEYS, "media_id", "true AS counter"
            ),
        ]
    )
    return posts_and_counters.groupBy(*FEED_WEEK_KEYS, "media_id").agg(
        count("post").alias("posts"),
        count("counter").alias("counters"),
        F.min("acnt_id").alias("acnt_id"),
    )


def post_counter_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile posts with counters per feed and week, and report the row count of their full outer join.

    The join cardinality is derived from per-post row counts, without executing the join.
    """
    return (
        _count_rows_per_post(open_tables(spark, source))
        .withColumn(
            "matched", expr("media_id IS NOT NULL AND posts > 0 AND counters > 0")
        )
        .groupBy(*FEED_WEEK_KEYS)
        .agg(
            F.sum("posts").alias("post_rows"),
            F.sum("counters").alias("counter_rows"),
            count_if("matched").alias("matched_posts"),
            expr(
                "count(media_id) FILTER (WHERE counters = 0) AS posts_without_counters"
            ),
            expr("count(media_id) FILTER (WHERE posts = 0) AS counters_without_post"),
            expr("sum(IF(matched, posts * counters, posts + counters)) AS joined_rows"),
        )
    )


def unmatched_posts_and_counters(spark: SparkSession, source: Source) -> DataFrame:
    """List posts without counters and counters without a post, so they can be collected again.

    Scoring treats unmatched posts as having hidden counters and ignores orphaned counters. `missing`
    names the table with no matching row, and `row_cnt` is the row count in the other table.
    """
    return (
        _count_rows_per_post(open_tables(spark, source))
        .where("media_id IS NOT NULL AND (posts = 0 OR counters = 0)")
        .selectExpr(
            *FEED_WEEK_KEYS,
            "media_id",
            "acnt_id",
            "IF(posts = 0, 'posts', 'post_counters') AS missing",
            "posts + counters AS row_cnt",
        )
    )


def count_infinite_and_null_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return a one-row summary counting all rows, rows with an infinite double and rows with a null double."""
    double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    return df.agg(
        lit(table_name).alias("metric_table"),
        count("*").alias("row_cnt"),
        count_if(any_infinite(double_columns)).alias("infinite_rows"),
        count_if(any_null(double_columns)).alias("null_rows"),
    )


def metric_infinity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of each metric table that scaling would drop as infinite or null."""
    tables = open_tables(spark, source)
    return union_by_name(
        count_infinite_and_null_rows(job(spark, tables), job.__name__)
        for job in AUDITED_METRICS
    )


def follow_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile reported follows and unfollows with observed follower changes per connected account."""
    tables = open_tables(spark, source)
    return (
        followers.compute_daily_changes(tables["profile_snapshots"])
        .join(
            followers.compute_reported_changes(tables["follow_events"]),
            ["acnt_id", "base_ymd"],
        )
        .groupBy("acnt_id")
        .agg(
            count("*").alias("day_cnt"),
            expr("count_if(follower_change <> reported_change) AS mismatch_days"),
            F.sum("follower_change").alias("observed_change"),
            F.sum("reported_change").alias("reported_change"),
            expr("max(abs(follower_change - reported_change)) AS max_abs_gap"),
        )
    )


def public_vs_insight_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Compare public and insight like counts for the same posts on the same day.

    Connected accounts have both, so they serve as a benchmark for the public data.
    """
    tables = open_tables(spark, source)
    public_likes = (
        tables["post_counters"]
        .groupBy("base_ymd", "media_id")
        .agg(F.max("like_cnt").alias("public"))
    )
    insight_likes = (
        tables["post_insights"]
        .where("acnt_id IS NOT NULL")
        .groupBy(load_day().alias("base_ymd"), "acnt_id", "media_id")
        .agg(F.max("like_cnt").alias("insight"))
    )
    return (
        join_aggregated(insight_likes, public_likes, ["base_ymd", "media_id"])
        .withColumn("compared", ~any_null(["public", "insight"]))
        .groupBy("base_ymd", "acnt_id")
        .agg(
            count("*").alias("matched_posts"),
            count_if("compared").alias("compared_posts"),
            expr("sum(IF(compared, public, 0)) AS public_likes"),
            expr("sum(IF(compared, insight, 0)) AS insight_likes"),
            expr("count_if(public <> insight) AS differing_posts"),
        )
    )


def insight_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit insights for null counters, duplicates and zero views, per load day and connected account."""
    # A post's rows conflict if a counter's min and max differ, or if it is null in only some rows.
    conflict_condition = " OR ".join(
        f"min({counter}) <> max({counter}) OR count({counter}) NOT IN (0, count(*))"
        for counter in INSIGHT_COUNTERS
    )
    issue_conditions = {
        "hidden_like_rows": expr("like_cnt IS NULL"),
        "incomplete_rows": any_null(INSIGHT_COUNTERS),
        "zero_view_rows": expr("views_cnt = 0 AND reach_cnt > 0"),
    }
    insights = open_tables(spark, source)["post_insights"].where("acnt_id IS NOT NULL")
    group_keys = [*ACCOUNT_DAY_KEYS, "media_id"]
    return (
        repartition_for_aggregation(
            insights.select(load_day(), "acnt_id", "media_id", *INSIGHT_COUNTERS),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("post_rows"),
            expr(conflict_condition).alias("conflicting"),
            *[
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(
            F.sum("post_rows").alias("post_rows"),
            count("media_id").alias("post_cnt"),
            expr("count(media_id) FILTER (WHERE conflicting) AS conflicting_posts"),
            *[F.sum(name).alias(name) for name in issue_conditions],
        )
    )
