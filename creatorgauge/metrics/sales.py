"""Shop sales metrics and ad efficiency (orders relative to audience engagement)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, struct, when

from creatorgauge.functions.arithmetic import any_null, safe_divide
from creatorgauge.operators.asof import with_previous_value
from creatorgauge.operators.joins import join_aggregated, salted_join
from creatorgauge.sources.schemas import COLUMNS, OWN_FEED
from creatorgauge.sources.scratch import materialize


def get_tracked_members(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return `member_uid` and `add1` for members whose handle exactly matches an own-feed account in any week."""
    handles = (
        accounts.where(col("feed") == OWN_FEED).selectExpr("acnt_nm AS add1").distinct()
    )
    return join_aggregated(
        members.selectExpr("uid AS member_uid", "add1"), handles, ["add1"]
    )


def get_latest_reports(
    seller_stats: DataFrame, members: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the sales rows at each tracked member's latest report timestamp, including ties."""
    latest_report_times = (
        seller_stats.groupBy("member_uid")
        .agg(F.max("regdate").alias("regdate"))
        .join(get_tracked_members(members, accounts), "member_uid")
    )
    reports = seller_stats.withColumnRenamed("uid", "stat_uid")
    return salted_join(
        reports, latest_report_times, ["member_uid", "regdate"], spread_by="stat_uid"
    )


def get_latest_account_sales(
    seller_stats: DataFrame,
    members: DataFrame,
    accounts: DataFrame,
    category_labels: DataFrame,
) -> DataFrame:
    """Return the latest sales record per account: `stat_uid`, `member_uid` and `total_order`.

    Selects the newest complete row with non-zero orders and revenue among a member's latest reports,
    with no fallback to older reports. `category_labels` maps member-entered handles to accounts.
    """
    is_valid = ~any_null(list(COLUMNS["seller_stats"])) & expr(
        "total_order <> 0 AND match_total_price <> 0"
    )
    sale = expr("struct(uid AS stat_uid, member_uid, total_order) AS sale")
    member_sales = (
        seller_stats.groupBy("member_uid")
        .agg(F.max(struct("regdate", is_valid.alias("usable"), sale)).alias("latest"))
        .where("latest.usable")
    )
    handle_sales = (
        member_sales.join(get_tracked_members(members, accounts), "member_uid")
        .groupBy(col("add1").alias("acnt_nm"))
        .agg(F.max("latest.sale").alias("sale"))
    )
    return (
        join_aggregated(category_labels, handle_sales, ["acnt_nm"])
        .groupBy("acnt_id")
        .agg(F.max("sale").alias("sale"))
        .select("acnt_id", "sale.*")
    )


def aggregate_store_totals(seller_stats: DataFrame) -> DataFrame:
    """Sum each store's latest running totals into `shop_orders` and `shop_revenue` per member."""
    return (
        seller_stats.dropna(
            subset=["storeid", "regdate", "total_order", "match_total_price"]
        )
        .groupBy("member_uid", "storeid")
        .agg(
            expr("max(struct(regdate, uid, total_order, match_total_price)) AS latest")
        )
        .groupBy("member_uid")
        .agg(
            F.sum("latest.total_order").alias("shop_orders"),
            F.sum("latest.match_total_price").alias("shop_revenue"),
        )
    )


def compute_report_deltas(seller_stats: DataFrame) -> DataFrame:
    """Return `member_uid`, `regdate`, `order_gain` and `revenue_gain` for each report after a store's first.

    Drops incomplete rows and deduplicates by store and timestamp, keeping the last inserted row.
    """
    store_keys = ["member_uid", "storeid"]
    reports = materialize(
        seller_stats.dropna(
            subset=[*store_keys, "regdate", "total_order", "match_total_price"]
        )
        .groupBy(*store_keys, "regdate")
        .agg(
            expr(
                "max_by(struct(total_order AS orders, match_total_price AS revenue), uid) AS totals"
            )
        )
    )
    return (
        with_previous_value(reports, store_keys, ["regdate"], "totals", "before")
        .where("before IS NOT NULL")
        .selectExpr(
            "member_uid",
            "regdate",
            "totals.orders - before.orders AS order_gain",
            "totals.revenue - before.revenue AS revenue_gain",
        )
    )


def campaign_orders(campaign_revenue: DataFrame) -> DataFrame:
    """Return mean campaign orders per handle as `actual_orders`, excluding negative counts as data entry errors."""
    valid_campaigns = campaign_revenue.where("total_order_cnt >= 0")
    return valid_campaigns.groupBy("acnt_nm").agg(
        avg("total_order_cnt").alias("actual_orders")
    )


def with_ad_efficiency(
    df: DataFrame, sales: DataFrame, keep_non_sellers: bool
) -> DataFrame:
    """Add `ad_efficiency`: orders from `get_latest_account_sales` divided by `avg_post_efficiency`.

    Accounts without sales get 0 if `keep_non_sellers` is set, and are dropped otherwise.
    """
    efficiency = when(col("total_order").isNull(), 0.0).otherwise(
        safe_divide("total_order", "avg_post_efficiency")
    )
    joined = df.join(sales, "acnt_id", "left" if keep_non_sellers else "inner")
    return joined.withColumn("ad_efficiency", efficiency)
