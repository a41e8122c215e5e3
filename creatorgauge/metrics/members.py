"""Shop members, their interests, and how they are matched to accounts.

When several members claim the same handle or account, the one with the lowest `uid` takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from creatorgauge.functions import text
from creatorgauge.operators.joins import join_aggregated

# Score table defaults for a handle with no matching member.
NON_MEMBER_DEFAULTS = {"member_uid": 0, "user_id": "None", "is_connected": "n"}


def get_member_interests(
    members: DataFrame,
    sellers: DataFrame,
    host: str = text.PROFILE_HOST,
    translate: bool = True,
) -> DataFrame:
    """Return the normalised handle and interests of each member who linked an account or entered a profile.

    If `translate` is false, interests are returned as declared.
    """
    declared_interests = sellers.groupBy("user_id").agg(
        F.min("interestcategory").alias("declared")
    )
    members_with_profile = members.where("ig_user_id <> '' OR add1 <> ''")
    interests = text.translate_interests("declared") if translate else col("declared")
    return (
        join_aggregated(members_with_profile, declared_interests, ["user_id"], "left")
        .select(
            "uid",
            "ig_user_id",
            expr("(ig_user_id <> '') IS TRUE AS connected"),
            text.extract_handle("add1", host).alias("handle"),
            interests.alias("interestcategory"),
        )
        .withColumn("main_interest_category", text.primary_interest("interestcategory"))
    )


def with_clean_handles(members: DataFrame, host: str = text.PROFILE_HOST) -> DataFrame:
    """Normalise `add1` to a bare handle, so that sales and score rows also match members who entered a URL."""
    return members.withColumn("add1", text.extract_handle("add1", host))


def _get_first_interest(
    member_interests: DataFrame, key: str, key_alias: str
) -> DataFrame:
    return member_interests.groupBy(col(key).alias(key_alias)).agg(
        min_by("main_interest_category", "uid").alias("main_interest_category")
    )


def get_interest_by_handle(member_interests: DataFrame) -> DataFrame:
    """Return `main_interest_category` for each `acnt_nm` entered by an unconnected member."""
    return _get_first_interest(
        member_interests.where("NOT connected"), "handle", "acnt_nm"
    )


def get_interest_by_account(member_interests: DataFrame) -> DataFrame:
    """Return `main_interest_category` for each `acnt_id` linked by a member."""
    return _get_first_interest(
        member_interests.where("connected"), "ig_user_id", "acnt_id"
    )


def get_linked_members(members: DataFrame) -> DataFrame:
    """Return `member_uid` and `acnt_id` for every member who linked an account."""
    return members.where("ig_user_id <> ''").selectExpr(
        "uid AS member_uid", "ig_user_id AS acnt_id"
    )


def get_linked_accounts(members: DataFrame) -> DataFrame:
    """Return the distinct `acnt_id` values that members have linked."""
    return get_linked_members(members).select("acnt_id").distinct()


def resolve_member_accounts(
    members: DataFrame, accounts: DataFrame, host: str = text.PROFILE_HOST
) -> DataFrame:
    """Map each `member_uid` to its linked `acnt_id`, falling back to the latest owner of the entered handle."""
    latest_owners = (
        accounts.where("acnt_id IS NOT NULL AND acnt_nm <> ''")
        .groupBy(col("acnt_nm").alias("add1"))
        .agg(expr("min(struct(-iso_year, -iso_week, acnt_id)).acnt_id AS holder"))
    )
    joined = join_aggregated(
        with_clean_handles(members, host), latest_owners, ["add1"], "left"
    )
    return joined.selectExpr(
        "uid AS member_uid", "coalesce(nullif(ig_user_id, ''), holder) AS acnt_id"
    )


def with_member(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the member whose entered handle exactly matches `acnt_nm`, and the number of matches as `match_cnt`.

    URLs and handles with extra whitespace do not match. A matched member's nulls are not replaced with defaults.
    """
    member = expr("struct(uid AS member_uid, user_id, add1_connected AS is_connected)")
    members_by_handle = members.groupBy(col("add1").alias("acnt_nm")).agg(
        F.min(member).alias("_member"), count("*").alias("match_cnt")
    )
    default_member = struct(
        *[lit(value).alias(name) for name, value in NON_MEMBER_DEFAULTS.items()]
    )
    return (
        join_aggregated(df, members_by_handle, ["acnt_nm"], "left")
        .withColumn("_member", coalesce("_member", default_member))
        .select(*df.columns, "_member.*", zeroifnull("match_cnt").alias("match_cnt"))
    )
