"""Test metrics against small, hand-calculated cases. All ids and handles are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf

from creatorgauge.metrics import (
    activity,
    cleaning,
    engagement,
    followers,
    members,
    profiles,
    sales,
)
from tests.support import assert_rows, table

LAST_WEEK = {"feed": "own", "iso_year": 2024, "iso_week": 52}
THIS_WEEK = {"feed": "own", "iso_year": 2025, "iso_week": 1}
YESTERDAY = datetime(2024, 12, 25, 4)
TODAY = datetime(2024, 12, 26, 4)


def test_activity_floors_each_gap_before_averaging(spark):
    post_times = {
        "steady": ["01T00", "03T00", "07T00"],
        "night": ["01T23", "02T01"],
        "drift": ["01T00", "02T12", "04T00"],
        "once": ["01T00"],
    }
    rows = [
        {
            "acnt_id": account,
            "media_id": day_hour,
            "reg_dt": f"2024-01-{day_hour}:00:00+0000",
            **THIS_WEEK,
        }
        for account, times in post_times.items()
        for day_hour in times * 2
    ]
    assert_rows(
        activity.compute_weekly_activity(table(spark, "posts", rows)).drop(*THIS_WEEK),
        [
            ("steady", 3, 3.0, 100 / 3),
            ("night", 2, 0.1, 1000.0),
            ("drift", 3, 1.0, 100.0),
        ],
    )


def test_growth_and_estimated_retention_across_year_boundary(spark):
    counts = {
        "up": (1000, 1100),
        "down": (1000, 900),
        "tiny": (32, 29),
        "new": (0, 5),
        "lost": (None, 5),
    }
    rows = [
        {"acnt_id": account, "follower_cnt": count, **week}
        for account, weekly_counts in counts.items()
        for count, week in zip(weekly_counts, (LAST_WEEK, THIS_WEEK))
    ]
    follower_metrics = followers.compute_weekly_follower_metrics(
        table(spark, "profile_snapshots", rows)
    )
    assert_rows(
        follower_metrics.select(
            "acnt_id", "follow_growth_rate", "unfollowed", "follower_retention_rate"
        ),
        [
            ("up", 10.0, 0, 100.0),
            ("down", -10.0, 100, 90.0),
            ("tiny", -9.375, 3, 90.62),
            ("new", inf, 0, None),
            ("lost", None, None, None),
        ],
    )


def test_imputes_hidden_likes_and_drops_accounts_with_too_few_likes(spark):
    likes = {
        "filled": [10, None, 15],
        "just": [1, 2],
        "unliked": [1, 1],
        "hidden": [None, None],
    }
    rows = [
        {
            "acnt_id": account,
            "media_id": f"{account}{index}",
            "like_cnt": count,
            "cmnt_cnt": 2,
            **THIS_WEEK,
        }
        for account, counts in likes.items()
        for index, count in enumerate(counts)
    ]
    accounts = [
        {"acnt_id": name, "acnt_conn_yn": "N", "follower_cnt": 200, **LAST_WEEK}
        for name in likes
    ]
    unconnected = profiles.get_unconnected_profiles(table(spark, "accounts", accounts))
    posts = table(spark, "posts", rows)
    counters = table(spark, "post_counters", rows)
    assert_rows(
        cleaning.impute_public_posts_with_mean(unconnected, posts, counters).select(
            "acnt_id", "like_cnt"
        ),
        [("filled", 10), ("filled", 13), ("filled", 15), ("just", 1), ("just", 2)],
    )
    efficiency = engagement.compute_public_efficiency(
        unconnected, cleaning.aggregate_public_counters(posts, counters)
    )
    assert_rows(
        efficiency.select("acnt_id", "avg_post_efficiency"),
        [("filled", 44 / 3 / 200 * 100), ("just", 1.75)],
    )


def test_popularity_under_both_zero_view_rules(spark):
    likes_and_views = {
        "mixed": [(10, 100), (5, 0)],
        "hiding": [(10, 100), (None, 50), (21, None)],
        "unviewed": [(10, 0), (20, None)],
    }
    defaults = {"cmnt_cnt": 0, "share_cnt": 0, "save_cnt": 0, "reg_date": TODAY}
    rows = [
        {"acnt_id": account, "like_cnt": likes, "views_cnt": views, **defaults}
        for account, posts in likes_and_views.items()
        for likes, views in posts
    ]
    previous_snapshots = [
        {"acnt_id": account, "reg_date": YESTERDAY} for account in likes_and_views
    ]
    result = engagement.compute_insight_engagement(
        table(spark, "post_insights", rows),
        table(spark, "profile_insights", rows),
        table(spark, "profile_snapshots", previous_snapshots),
    )
    imputed_popularity = (10 / 100 + 16 / 50 + 21 / 75) / 3 * 100
    assert_rows(
        result.select("acnt_id", "avg_post_popularity", "avg_post_popularity_floor"),
        [
            ("mixed", 10.0, 255.0),
            ("hiding", imputed_popularity, imputed_popularity),
            ("unviewed", None, 1500.0),
        ],
    )


def test_observed_loyalty_averages_duplicates_and_defaults_missing_type_to_zero(spark):
    events_by_account = {
        "both": [("FOLLOWER", 30), ("NON_FOLLOWER", 10)],
        "one": [("FOLLOWER", 2), ("FOLLOWER", 5)],
    }
    defaults = {
        "acnt_nm": "ann",
        "base_ymd": date(2024, 12, 26),
        "follower_cnt": 1000,
        "reg_date": TODAY,
    }
    rows = [
        {
            "acnt_id": account,
            "follow_type_nm": follow_type,
            "follow_unfollow_cnt": count,
            **defaults,
        }
        for account, events in events_by_account.items()
        for follow_type, count in events
    ]
    events = table(spark, "follow_events", rows)
    snapshots = table(spark, "profile_snapshots", rows)
    loyalty = followers.compute_observed_loyalty(events, snapshots)
    assert_rows(
        loyalty.select(
            "acnt_id",
            "new_follower",
            "unfollowed",
            "unfollow_rate",
            "follower_retention_rate",
        ),
        [("both", 30.0, 10.0, 1.0, 2.0), ("one", 3.5, 0.0, 0.0, 0.35)],
    )


def test_account_sales_use_latest_valid_row_of_latest_report(spark):
    tied_reports = [(9, 1, TODAY, 0), (8, 1, TODAY, 50), (7, 1, TODAY, 20)]
    reports_with_invalid_latest = [(6, 2, TODAY, 0), (5, 2, YESTERDAY, 40)]
    defaults = {
        "user_id": "u",
        "storeid": "s",
        "total_visit": 1,
        "match_total_price": 1,
    }
    stats = [
        {
            "uid": uid,
            "member_uid": member,
            "regdate": reported_at,
            "total_order": orders,
            **defaults,
        }
        for uid, member, reported_at, orders in tied_reports
        + reports_with_invalid_latest
    ]
    lookup_rows = [
        {"uid": uid, "add1": name, "acnt_nm": name, "acnt_id": name, **THIS_WEEK}
        for uid, name in enumerate("ab", start=1)
    ]
    lookup_tables = [
        table(spark, name, lookup_rows)
        for name in ("members", "accounts", "category_labels")
    ]
    assert_rows(
        sales.get_latest_account_sales(
            table(spark, "seller_stats", stats), *lookup_tables
        ),
        [("a", 8, 1, 50)],
    )


def test_member_match_is_exact_unless_handles_are_cleaned(spark):
    members_df = table(
        spark,
        "members",
        [
            {"uid": 2, "add1": "ann", "user_id": "second"},
            {"uid": 1, "add1": "ann"},
            {
                "uid": 3,
                "add1": "gram.example/bo",
                "user_id": "bo",
                "add1_connected": "n",
            },
        ],
    )
    handles = table(spark, "accounts", [{"acnt_nm": "ann"}, {"acnt_nm": "bo"}]).select(
        "acnt_nm"
    )
    expected_ann = ("ann", 1, None, None, 2)
    assert_rows(
        members.with_member(handles, members_df),
        [expected_ann, ("bo", 0, "None", "n", 0)],
    )
    cleaned = members.with_clean_handles(members_df)
    assert_rows(
        members.with_member(handles, cleaned), [expected_ann, ("bo", 3, "bo", "n", 1)]
    )
