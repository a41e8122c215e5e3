"""Jobs covering shop members' handles, interests, sales and audience size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    split,
    struct,
    to_date,
    try_divide,
)

from creatorgauge.functions.text import (
    INTEREST_SEPARATOR,
    PROFILE_HOST,
    normalise_handle,
    extract_handle,
)
from creatorgauge.metrics import categories, members, profiles, sales
from creatorgauge.operators.asof import asof_join
from creatorgauge.operators.joins import join_aggregated, salted_join, union_by_name
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables


def member_interests(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Parse member-entered text into clean handles, Korean category names and a primary interest.

    `host` is the domain used to recognise profile URLs.
    """
    tables = open_tables(spark, source)
    return members.get_member_interests(tables["members"], tables["sellers"], host)


def member_lookup(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Resolve every tracked handle to a member, using the same lookup as the score table.

    `cleaned_member_uid` is the member that would match after parsing URLs and trimming whitespace.
    """
    tables = open_tables(spark, source)
    handles = tables["accounts"].select("acnt_nm").dropna().distinct()
    cleaned_lookup = (
        tables["members"]
        .groupBy(extract_handle("add1", host).alias("acnt_nm"))
        .agg(F.min("uid").alias("cleaned_member_uid"))
    )
    return members.with_member(handles, tables["members"]).join(
        cleaned_lookup, "acnt_nm", "left"
    )


def member_handle_repairs(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Find members whose entered handle differs from their account's current one, and suggest corrections.

    Sales and score rows join to members on the exact handle, so these members can be missing from
    both. A member resolves to the tracked account they linked, falling back to the only account that
    ever used their handle. If an account is found, `problem` is "missing", "formatting", "renamed" or
    "other_handle". Otherwise it is "shared" or "untracked", and no handle is suggested.

    Sales join to an account through the handle on its category label. `relabel` indicates that the
    label also needs the suggested handle; if that is the only issue, `problem` is "stale_label".
    """
    tables = open_tables(spark, source)
    current_handles = materialize(profiles.get_current_handles(tables["accounts"]))
    relabel_flags = (
        join_aggregated(tables["category_labels"], current_handles, ["acnt_id"])
        .groupBy("acnt_id")
        .agg(expr("NOT bool_or(acnt_nm <=> current_handle) AS relabel"))
    )
    accounts = current_handles.join(relabel_flags, "acnt_id", "left").fillna(
        {"relabel": False}
    )
    member_handles = tables["members"].select(
        "uid", "ig_user_id", "add1", normalise_handle("add1", host).alias("handle")
    )
    member_handles = join_aggregated(
        member_handles,
        profiles.get_handle_owners(tables["accounts"]),
        ["handle"],
        "left",
    )
    for join_key, struct_name in (("ig_user_id", "linked"), ("owner", "named")):
        member_handles = join_aggregated(
            member_handles,
            accounts.select(
                col("acnt_id").alias(join_key), struct("*").alias(struct_name)
            ),
            [join_key],
            "left",
        )
    problem_expr = """
        CASE WHEN coalesce(handle, '') = '' THEN IF(acnt_id IS NULL, NULL, 'missing')
             WHEN acnt_id IS NULL THEN IF(shared, 'shared', 'untracked')
             WHEN add1 = current_handle THEN IF(relabel, 'stale_label', NULL)
             WHEN handle = lower(current_handle) THEN 'formatting'
             WHEN owner = acnt_id THEN 'renamed'
             ELSE 'other_handle' END AS problem"""
    return (
        member_handles.withColumn("account", coalesce("linked", "named"))
        .select("*", "account.*")
        .selectExpr(
            "uid AS member_uid",
            "add1",
            problem_expr,
            "acnt_id",
            "current_handle AS suggested_handle",
            "relabel",
        )
        .where("problem IS NOT NULL")
    )


def latest_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest sales reports for each member with a tracked handle, including ties."""
    tables = open_tables(spark, source)
    reports = sales.get_latest_reports(
        tables["seller_stats"], tables["members"], tables["accounts"]
    )
    total_columns = ["total_visit", "total_order", "match_total_price"]
    return reports.select(
        "stat_uid",
        "member_uid",
        "add1",
        "user_id",
        "storeid",
        "regdate",
        *total_columns,
    )


def interest_category_agreement(
    spark: SparkSession, source: Source, *, host: str = PROFILE_HOST
) -> DataFrame:
    """Count members by labelled category and declared interest to identify mismatches."""
    tables = open_tables(spark, source)
    interests = member_interests(spark, tables, host=host)

    def join_category_labels(
        condition: str, member_key: str, label_key: str
    ) -> DataFrame:
        filtered_interests = interests.where(condition).withColumnRenamed(
            member_key, label_key
        )
        return join_aggregated(
            filtered_interests,
            categories.get_main_categories(tables["category_labels"], label_key),
            [label_key],
        )

    matched_by_account = join_category_labels("connected", "ig_user_id", "acnt_id")
    matched_by_handle = join_category_labels("NOT connected", "handle", "acnt_nm")
    distinct_interests = array_remove(
        array_distinct(split("interestcategory", INTEREST_SEPARATOR)), ""
    )
    return (
        union_by_name([matched_by_account, matched_by_handle])
        .withColumn("interest", explode(distinct_interests))
        .groupBy("main_category", "interest")
        .agg(
            count("*").alias("member_cnt"),
            expr("count_if(interest = main_interest_category) AS primary_cnt"),
        )
    )


def orders_per_follower_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Return linked members' sales reports with orders per 1,000 followers as of each report date."""
    tables = open_tables(spark, source)
    reports = (
        tables["seller_stats"]
        .where("regdate IS NOT NULL")
        .selectExpr("uid AS stat_uid", "member_uid", "regdate", "total_order")
    )
    linked_members = members.get_linked_members(tables["members"])
    account_reports = salted_join(
        reports, linked_members, ["member_uid"], spread_by="stat_uid"
    )
    reports_with_followers = asof_join(
        materialize(
            account_reports.select("stat_uid", "acnt_id", "regdate", "total_order")
        ),
        profiles.get_observed_followers(tables["profile_snapshots"]),
        ["acnt_id"],
        row_day=to_date("regdate"),
        history_day="base_ymd",
        spread_by="stat_uid",
    )
    return reports_with_followers.withColumn(
        "orders_per_1000", try_divide("total_order", "follower_cnt") * 1000
    )
