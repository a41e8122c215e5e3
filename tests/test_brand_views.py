"""Tests for the brand-facing tables: creator profiles and inflated audience flags."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from creatorgauge.metrics.raw_scores import INSIGHT_METRICS
from creatorgauge.plans import publishing_sql
from creatorgauge.plans.account_analysis import account_analysis_profiles
from creatorgauge.plans.inflated_audiences import inflated_audience_detection
from tests.support import assert_rows, run_sql, write_tables

THIS_WEEK = {"feed": "own", "iso_year": 2025, "iso_week": 1}
FIRST_DAY = datetime(2024, 12, 20, 4)


class CreatorsBuilder:
    """Build input rows for synthetic creators, with organic activity by default."""

    def __init__(self) -> None:
        self.draw = random.Random(0)
        self.tables = defaultdict(list)

    def add(
        self,
        account_id,
        followers=(5_000,) * 4,
        reported=None,
        likes=None,
        real_audience=5_000,
    ):
        audience_size = real_audience * self.draw.lognormvariate(0, 0.3)
        self.tables["accounts"].append(
            {"acnt_id": account_id, "follower_cnt": followers[-1], **THIS_WEEK}
        )
        for day_offset, follower_count in enumerate(followers):
            loaded_at = FIRST_DAY + timedelta(days=day_offset)
            base_row = {
                "acnt_id": account_id,
                "base_ymd": loaded_at.date(),
                "reg_date": loaded_at,
            }
            self.tables["profile_snapshots"].append(
                {**base_row, "follower_cnt": follower_count}
            )
            if reported is not None:
                follow_event = {
                    "follow_type_nm": "FOLLOWER",
                    "follow_unfollow_cnt": reported,
                }
                self.tables["follow_events"].append(base_row | follow_event)
        for post_index in range(20):
            reach = audience_size * self.draw.lognormvariate(-1, 0.5)
            post = {
                "acnt_id": account_id,
                "media_id": f"{account_id}-{post_index}",
                "reg_date": FIRST_DAY,
                **THIS_WEEK,
            }
            post |= {"reach_cnt": int(reach), "cmnt_cnt": int(reach / 200)}
            post["like_cnt"] = (
                likes[post_index]
                if likes and post_index < len(likes)
                else int(reach / 10)
            )
            for table in ("posts", "post_counters", "post_insights"):
                self.tables[table].append(post)


def test_flags_only_accounts_with_purchased_followers_or_likes(spark, tmp_path):
    creators = CreatorsBuilder()
    for i in range(60):
        creators.add(f"honest{i}")
    creators.add("failed_fetch", followers=(5_000, 0, 5_000, 0))
    creators.add(
        "went_viral",
        followers=(3_000, 3_000, 5_000, 5_000),
        reported=2_000,
        likes=[9_000],
    )
    creators.add("ghost_followers", real_audience=100)
    creators.add("bought_then_purged", followers=(5_000, 9_000, 9_000, 5_100))
    creators.add(
        "bought_overnight", followers=(3_000, 3_000, 5_000, 5_000), reported=10
    )
    creators.add("like_packages", likes=[3_000 + i for i in range(20)])
    creators.tables["accounts"].append({"acnt_id": "no_data", **THIS_WEEK})

    result_df = inflated_audience_detection(
        spark, write_tables(tmp_path, **creators.tables)
    )
    assert result_df.where("flagged IS NOT NULL").count() == 67
    assert_rows(
        result_df.where("flagged").select(
            "acnt_id", "followers_look_bought", "likes_look_bought", "reasons"
        ),
        [
            ("ghost_followers", True, False, ["quiet_audience", "unreached_audience"]),
            ("bought_then_purged", True, False, ["surge_without_viral_post", "purge"]),
            (
                "bought_overnight",
                True,
                False,
                ["surge_without_viral_post", "unreported_gain"],
            ),
            (
                "like_packages",
                False,
                True,
                [
                    "likes_beyond_reach",
                    "uniform_likes",
                    "likes_without_comments",
                    "likes_beyond_audience",
                ],
            ),
        ],
    )


@pytest.mark.parametrize(
    "buyer_followers", [5_000, 50_000], ids=["same_tier", "alone_in_its_tier"]
)
def test_flags_purchased_followers_and_historical_surge_in_small_population(
    spark, tmp_path, buyer_followers
):
    creators = CreatorsBuilder()
    for i in range(13):
        creators.add(f"honest{i}")
    creators.add("ghost_followers", followers=(buyer_followers,), real_audience=100)
    creators.tables["profile_snapshots"] += [
        {
            "acnt_id": "bought_long_ago",
            "base_ymd": date(2021, 3, day),
            "follower_cnt": follower_count,
        }
        for day, follower_count in enumerate((5_000, 9_000, 5_100), start=1)
    ]
    flagged_df = inflated_audience_detection(
        spark, write_tables(tmp_path, **creators.tables)
    ).where("flagged")
    peer_counts = (14, 14) if buyer_followers == 5_000 else (1, 13)
    assert_rows(
        flagged_df.select("acnt_id", "peer_cnt"),
        zip(["ghost_followers", "bought_long_ago"], peer_counts),
    )


@pytest.mark.parametrize(
    "job", [account_analysis_profiles, inflated_audience_detection]
)
def test_output_includes_creators_from_all_weeks(spark, tmp_path, job):
    week_by_account = {"long_ago": (2024, 30), "lately": (2024, 52), "since": (2025, 2)}
    accounts = [
        {"acnt_id": account_id, "iso_year": year, "iso_week": week}
        for account_id, (year, week) in week_by_account.items()
    ]
    assert_rows(
        job(spark, write_tables(tmp_path, accounts=accounts)).select("acnt_id"),
        zip(week_by_account),
    )


def test_profile_matches_hand_computed_values(spark, tmp_path):
    # One synthetic creator with duplicate rows, a failed fetch, and a post exactly four weeks old.
    account = {"acnt_id": "1", "acnt_nm": "ann"}
    last_week = {**THIS_WEEK, "iso_year": 2024, "iso_week": 52}
    posts = [
        {
            "media_id": "a",
            "media_cn": "#Tea #cake",
            "reg_dt": "2024-12-30T09:00:00+0000",
            "like_cnt": 30,
        },
        {
            "media_id": "b",
            "media_cn": "#tea #tea",
            "reg_dt": "2024-12-04T09:00:00+0000",
            "cmnt_cnt": 3,
        },
    ]
    posts = [{**account, **post, **THIS_WEEK} for post in posts] * 2
    seller = {"member_uid": 7, "match_total_price": 1}
    store_reports = [("x", 2024, 5), ("x", 2023, 2), ("y", 2023, 4), ("y", 2026, 99)]
    data_dir = write_tables(
        tmp_path,
        accounts=[
            {**account, "follower_cnt": 0, **THIS_WEEK},
            {**account, "follower_cnt": 9, **last_week, "iso_week": 9},
        ],
        profile_snapshots=[
            {
                **account,
                "base_ymd": date(2024, 12, 23),
                "follower_cnt": 1_000,
                **last_week,
            },
            {
                **account,
                "base_ymd": date(2024, 12, 30),
                "follower_cnt": 1_100,
                **THIS_WEEK,
            },
        ],
        posts=posts,
        post_counters=posts,
        members=[{"uid": 7, "add1": "https://gram.example/ann/"}],
        seller_stats=[
            {
                **seller,
                "storeid": store_id,
                "regdate": datetime(year, 1, 1),
                "total_order": order_count,
            }
            for store_id, year, order_count in store_reports
        ],
    )
    (profile,) = account_analysis_profiles(spark, data_dir).collect()
    expected = {
        "follower_cnt": 1_100,
        "influencer_scale_type": "micro",
        "main_category": "unlabelled",
        "is_linked": False,
        "member_uid": 7,
        "shop_orders": 104,
        "weekly_growth_pct": pytest.approx(10),
        "posts_analysed": 2,
        "posts_per_week": 0.25,
        "hidden_like_pct": 50,
        "top_media_id": "a",
        "top_hashtags": ["tea", "cake"],
        "engagement_pct": pytest.approx(3),
        "engagement_percentile": 100,
        "avg_reach_cnt": None,
        "scored_as": None,
    }
    assert {column: profile[column] for column in expected} == expected


def test_profiles_are_unique_per_creator_and_match_published_scores(spark, messy):
    profiles_df = account_analysis_profiles(spark, messy)
    assert (
        profiles_df.count() == profiles_df.select("acnt_id").dropna().distinct().count()
    )
    _, published_scores = run_sql(
        messy,
        f"""SELECT acnt_id, population, {", ".join(INSIGHT_METRICS)} FROM ({publishing_sql.PUBLISHED_SCORES})
            QUALIFY row_number() OVER (PARTITION BY acnt_id ORDER BY acnt_nm) = 1""",
    )
    score_columns = [f"{metric}_points" for metric in INSIGHT_METRICS]
    assert_rows(
        profiles_df.where("scored_as IS NOT NULL").select(
            "acnt_id", "scored_as", *score_columns
        ),
        published_scores,
    )
