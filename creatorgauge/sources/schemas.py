"""Declared schemas of the input tables.

IDs are strings because 17 digits exceed double precision. Timestamps are timezone-naive UTC. Column
order matters: deduplication keeps the conflicting row that sorts first by these columns.
"""

from __future__ import annotations

_FEED_WEEK_COLUMNS = {"feed": "string", "iso_year": "int", "iso_week": "int"}

COLUMNS: dict[str, dict[str, str]] = {
    "accounts": {
        "acnt_id": "string",
        "acnt_nm": "string",
        "acnt_conn_yn": "string",
        "follower_cnt": "bigint",
        "follow_cnt": "bigint",
        "media_cnt": "bigint",
        **_FEED_WEEK_COLUMNS,
    },
    "profile_snapshots": {
        "acnt_id": "string",
        "base_ymd": "date",
        "follower_cnt": "bigint",
        "media_cnt": "bigint",
        **_FEED_WEEK_COLUMNS,
        "reg_date": "timestamp_ntz",
    },
    "posts": {
        "acnt_id": "string",
        "media_id": "string",
        "media_cn": "string",
        "reg_dt": "string",
        **_FEED_WEEK_COLUMNS,
    },
    "post_counters": {
        "media_id": "string",
        "base_ymd": "date",
        "like_cnt": "bigint",
        "cmnt_cnt": "bigint",
        **_FEED_WEEK_COLUMNS,
    },
    "profile_insights": {
        "acnt_id": "string",
        "acnt_nm": "string",
        "reg_date": "timestamp_ntz",
    },
    "post_insights": {
        "acnt_id": "string",
        "acnt_nm": "string",
        "media_id": "string",
        "media_cn": "string",
        "reg_dt": "timestamp_ntz",
        "like_cnt": "bigint",
        "cmnt_cnt": "bigint",
        "share_cnt": "bigint",
        "save_cnt": "bigint",
        "views_cnt": "bigint",
        "reach_cnt": "bigint",
        "reg_date": "timestamp_ntz",
    },
    "follow_events": {
        "acnt_id": "string",
        "acnt_nm": "string",
        "base_ymd": "date",
        "follow_type_nm": "string",
        "follow_unfollow_cnt": "bigint",
        "reg_date": "timestamp_ntz",
    },
    "members": {
        "uid": "bigint",
        "user_id": "string",
        "ig_user_id": "string",
        "add1": "string",
        "add1_connected": "string",
    },
    "sellers": {"user_id": "string", "interestcategory": "string"},
    "seller_stats": {
        "uid": "bigint",
        "member_uid": "bigint",
        "user_id": "string",
        "storeid": "string",
        "regdate": "timestamp_ntz",
        "total_visit": "bigint",
        "total_order": "bigint",
        "match_total_price": "bigint",
    },
    "category_labels": {
        "acnt_id": "string",
        "acnt_nm": "string",
        "main_category": "string",
        "top_3_category": "string",
        "is_connected": "string",
    },
    "campaign_revenue": {
        "acnt_nm": "string",
        "sell_type": "string",
        "total_revenue": "bigint",
        "total_order_cnt": "bigint",
    },
}

# `profile_snapshots` holds both weekly rows (with a feed and week) and daily rows (with a load time).
WEEKLY_TABLES = ("accounts", "profile_snapshots", "posts", "post_counters")
DAILY_TABLES = (
    "post_insights",
    "profile_insights",
    "profile_snapshots",
    "follow_events",
)
SNAPSHOT_TABLES = tuple(dict.fromkeys(WEEKLY_TABLES + DAILY_TABLES))
SHOP_TABLES = ("members", "sellers", "seller_stats", "category_labels")

# Key columns that identify a row within one week of each weekly table.
WEEKLY_KEYS = {
    "accounts": ("acnt_id", "acnt_nm"),
    "profile_snapshots": ("base_ymd", "acnt_id"),
    "posts": ("acnt_id", "media_id", "media_cn"),
    "post_counters": ("base_ymd", "media_id"),
}

OWN_FEED = "own"
EXTERNAL_FEEDS = ("external", "external_2")


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def get_table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return to_ddl(COLUMNS[table])


def get_most_granular_id_column(table: str) -> str:
    """Return a snapshot table's most granular ID column: the post ID if present, otherwise the account ID."""
    return "media_id" if "media_id" in COLUMNS[table] else "acnt_id"
