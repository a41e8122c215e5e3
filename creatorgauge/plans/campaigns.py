"""Campaign report jobs that compare creators who ran a sales campaign on six metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creatorgauge.functions.arithmetic import safe_divide
from creatorgauge.functions.times import in_weeks
from creatorgauge.metrics import ACCOUNT_WEEK_KEYS, activity, engagement, followers
from creatorgauge.metrics.activity import COLLECTED_POSTS
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.operators.ordering import number_rows
from creatorgauge.operators.scaling import Scale, scale_within_cohort
from creatorgauge.periods import DEFAULT_RUN_DATE, Week
from creatorgauge.plans.runs import CampaignSnapshots
from creatorgauge.sources.csv_files import read_csv, write_csv
from creatorgauge.sources.layouts import read_weekly_snapshot_folders
from creatorgauge.sources.parquet_files import read_table
from creatorgauge.sources.schemas import get_table_schema
from creatorgauge.sources.scratch import materialize, new_scratch_path
from creatorgauge.sources.tables import Source, Tables, open_tables

# Maps each report metric to its Korean header in the exported file.
REPORT_HEADERS = {
    "creator_activity": "크리에이터 활동성",
    "trend_score": "트렌드지수(팔로워순증가량)",
    "follower_total_engagement": "콘텐츠 참여도",
    "follower_retention_rate": "팔로워 충성도",
    "avg_post_efficiency": "콘텐츠 효율성",
    "advertisement_efficiency": "광고 효율성",
}
RAW_METRICS = ["avg_upload_interval", *list(REPORT_HEADERS)[1:]]
REPORT_SCALE = Scale(low=0, high=5, tie=0)


def activity_calendar_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute posting intervals in calendar days per week and account, as used in the campaign report."""
    return activity.compute_calendar_activity(open_tables(spark, source)["posts"])


def follower_engagement_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate lifetime reactions per follower for each week by extrapolating from an account's recent posts."""
    tables = open_tables(spark, source)
    return engagement.estimate_lifetime_engagement(
        tables["accounts"], tables["posts"], tables["post_counters"]
    )


def aggregate_campaign_results(campaign_revenue: DataFrame) -> DataFrame:
    """Aggregate manually entered rows per handle, taking the first non-null revenue and order count in sort order."""
    row_order = "sell_type IS NULL, sell_type, total_revenue IS NULL, total_revenue, total_order_cnt"
    return campaign_revenue.groupBy("acnt_nm").agg(
        *[
            expr(f"min(IF({name} IS NULL, NULL, struct({row_order}))).{name} AS {name}")
            for name in ("total_revenue", "total_order_cnt")
        ]
    )


def _get_campaign_creators(
    spark: SparkSession, inputs: Tables, week: Week
) -> DataFrame:
    """Join campaign results to last week's engagement, filtering to campaign creators before computing medians."""
    results = aggregate_campaign_results(inputs["campaign_revenue"])
    creator_ids = (
        join_aggregated(inputs["accounts"], results, ["acnt_nm"], "left_semi")
        .select("acnt_id")
        .distinct()
    )
    posts = join_aggregated(
        inputs["posts"].where(in_weeks([week.earlier()])),
        creator_ids,
        ["acnt_id"],
        "left_semi",
    )
    return join_aggregated(
        follower_engagement_estimate(spark, inputs.replacing(posts=posts)),
        results,
        ["acnt_nm"],
    )


def _efficiency_formulas() -> dict[str, Column]:
    """Return three expressions for orders relative to engagement. The last two require non-null revenue."""
    paid_orders = expr("IF(total_revenue IS NULL, NULL, total_order_cnt)")
    reaction_share = col("avg_reactions") / COLLECTED_POSTS
    return {
        "by_efficiency": safe_divide("total_order_cnt", "avg_post_efficiency"),
        "by_reactions": safe_divide(paid_orders, reaction_share)
        * COLLECTED_POSTS
        * 100,
        "by_engagement": safe_divide(paid_orders, "follower_total_engagement"),
    }


def campaign_efficiency_ranking(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank all campaign creators by orders relative to engagement, using each of three formulas."""
    week = Week.of(run_date)
    inputs = CampaignSnapshots(open_tables(spark, source)).inputs([week])
    creator_columns = ["acnt_id", "acnt_nm", "total_revenue", "total_order_cnt"]
    formulas = _efficiency_formulas()
    efficiencies = (
        _get_campaign_creators(spark, inputs, week)
        .withColumns(formulas)
        .unpivot(creator_columns, list(formulas), "formula", "advertisement_efficiency")
        .where("advertisement_efficiency IS NOT NULL")
        .select("formula", *creator_columns, "advertisement_efficiency")
    )
    rank_order = [F.round("advertisement_efficiency", 6).desc(), "acnt_id"]
    return number_rows(efficiencies, ["formula"], rank_order, "place")


def campaign_measures(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the six unscaled campaign report metrics, for verifying the scaled scores."""
    week = Week.of(run_date)
    inputs = CampaignSnapshots(open_tables(spark, source)).expect([week])
    posting_activity = activity.compute_calendar_activity(
        inputs["posts"].where(in_weeks([week]))
    )
    return (
        _get_campaign_creators(spark, inputs, week)
        .withColumn("advertisement_efficiency", _efficiency_formulas()["by_reactions"])
        .join(posting_activity, ACCOUNT_WEEK_KEYS)
        .join(
            followers.compute_weekly_follower_metrics(inputs["profile_snapshots"]),
            ACCOUNT_WEEK_KEYS,
        )
        .withColumnRenamed("follow_growth_rate", "trend_score")
        .select("acnt_id", "acnt_nm", *RAW_METRICS)
        .dropna()
    )


def campaign_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Score all campaign creators from 0 to 5 on six metrics and export the report as CSV.

    Reads the snapshots for the run date's week and the previous week. A shorter upload interval
    is better, so `creator_activity` is 5 minus the scaled interval.
    """
    raw_metrics = materialize(campaign_measures(spark, source, run_date=run_date))
    report = (
        scale_within_cohort(raw_metrics, [], RAW_METRICS, REPORT_SCALE)
        .withColumn("creator_activity", REPORT_SCALE.high - col("avg_upload_interval"))
        .select("acnt_id", "acnt_nm", *REPORT_HEADERS)
    )
    write_csv(
        report.withColumnsRenamed(REPORT_HEADERS),
        output or new_scratch_path(spark, "campaign-report"),
    )
    return report


def campaign_report_from_files(
    spark: SparkSession,
    *,
    earlier: str,
    later: str,
    campaigns: str,
    output: str | None = None,
) -> DataFrame:
    """Build the campaign report from a campaign table and two snapshots, which need not be consecutive.

    `earlier` and `later` are folders with one `<table>.parquet` per weekly table. `campaigns` is
    read as Parquet, or as a manually maintained CSV file with a header if its name ends in `.csv`.
    """
    if campaigns.endswith(".csv"):
        results = read_csv(spark, campaigns, get_table_schema("campaign_revenue"))
    else:
        results = read_table(spark, "campaign_revenue", [campaigns])
    # Any two consecutive weeks work as snapshot keys, since neither appears in the report.
    week = Week.of(DEFAULT_RUN_DATE)
    snapshots = read_weekly_snapshot_folders(
        spark, {week.earlier(): earlier, week: later}
    )
    inputs = snapshots.replacing(campaign_revenue=results)
    return campaign_report(spark, inputs, run_date=week.monday, output=output)
