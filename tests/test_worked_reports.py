"""Check reports and audits against small hand-computed examples. All ids, handles and captions are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf

import pytest

from creatorgauge.jobs import JOBS
from tests.support import assert_rows, write_tables

LAST_WEEK = {"feed": "own", "iso_year": 2024, "iso_week": 52}
THIS_WEEK = {"feed": "own", "iso_year": 2025, "iso_week": 1}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def december(day: int) -> date:
    return date(2024, 12, day)


def make_daily_row(day: int, account: str = "a", **overrides) -> dict:
    """Build a daily row whose base date and load date are the given day of December 2024."""
    loaded_at = datetime(2024, 12, day)
    return {
        "acnt_id": account,
        "acnt_nm": "n",
        "base_ymd": loaded_at.date(),
        "reg_date": loaded_at,
        **overrides,
    }


def make_follow_events(
    day: int, account: str, follows: int | None, unfollows: int | None
) -> list[dict]:
    counts = {"FOLLOWER": follows, "NON_FOLLOWER": unfollows}
    return [
        make_daily_row(
            day, account, follow_type_nm=follow_type, follow_unfollow_cnt=count
        )
        for follow_type, count in counts.items()
    ]


def test_churn_band_upper_bounds_are_inclusive(run):
    bands = {-10: None, -9: "High", 50: "High", 51: "Moderate", 100: "Moderate"}
    bands |= {101: "Low", 200: "Low", 201: "Critical"}
    events = [
        row
        for unfollows in bands
        for row in make_follow_events(1, str(unfollows), 100, unfollows)
    ] + make_follow_events(1, "none", None, 1)
    assert_rows(
        run("churn_bands", follow_events=events).select("churn_ratio", "loyalty_band"),
        [
            *((unfollows / 100, band) for unfollows, band in bands.items()),
            (100_000.0, "Critical"),
        ],
    )


def test_loyalty_variants(run):
    events = [
        *make_follow_events(1, "a", 50, 10),
        *make_follow_events(1, "empty", 0, 0),
        *make_follow_events(1, "gone", None, 3),
    ]
    events += make_follow_events(1, "x", 1, 1)
    snapshots = [
        make_daily_row(1, "a", follower_cnt=200),
        make_daily_row(1, "empty", follower_cnt=0),
        make_daily_row(1, "gone", follower_cnt=0),
        make_daily_row(1, "x"),
    ]
    assert_rows(
        run("loyalty_variants", follow_events=events, profile_snapshots=snapshots).drop(
            "load_day", "base_ymd", "acnt_nm"
        ),
        [
            ("a", 95.0, 16.0, 80.0, 95.0),
            ("empty", None, None, None, None),
            ("gone", -inf, -inf, inf, -inf),
        ],
    )


def test_activity_in_calendar_days(run):
    post_times = {
        "night": ["01T23", "02T01", "02T01"],
        "burst": ["01T01", "01T23"],
        "once": ["01T01", "32T01"],
    }
    posts = [
        {"acnt_id": account, "reg_dt": f"2024-12-{day_hour}:00:00+0000", **THIS_WEEK}
        for account in post_times
        for day_hour in post_times[account]
    ]
    assert_rows(
        run("activity_calendar_days", posts=posts).drop(*THIS_WEEK),
        [("night", 3, 1, 0.5, 200.0, 1 / 24), ("burst", 2, 0, 0.0, inf, 0.0)],
    )


def test_tier_migration(run):
    follower_counts = {
        "a": (999, 1_000),
        "b": (900, 10_000),
        "c": (10_001, 10_000),
        "d": (5, 5),
        "unknown": (None, 5),
    }
    accounts = [
        {"acnt_id": account, "follower_cnt": count, **week}
        for account in follower_counts
        for count, week in zip(follower_counts[account], (LAST_WEEK, THIS_WEEK))
    ]
    assert_rows(
        run("tier_migration", accounts=accounts),
        [
            (2025, 1, "nano", "micro", 2, 9_101),
            (2025, 1, "mid", "micro", 1, -1),
            (2025, 1, "nano", "nano", 1, 0),
        ],
    )


def test_follower_spike_must_exceed_five_times_median_change(run):
    series = {
        "a": [0, 2, 5, 9, 29, 9],
        "exactly": [0, 4, 8, 12, 32],
        "small": [0, 0, 0, 0, 19],
        "early": [0, 0, 0, 99],
    }
    snapshots = [
        make_daily_row(day, account, follower_cnt=count)
        for account in series
        for day, count in enumerate(series[account], start=1)
    ]
    assert_rows(
        run("follower_spikes", profile_snapshots=snapshots),
        [
            ("a", december(5), 9, 20, 3.0, "surge"),
            ("a", december(6), 29, -20, 3.5, "purge"),
        ],
    )


def test_engagement_gains_span_missing_days_and_can_be_negative(run):
    loads = [
        (1, "p", 10, 1),
        (1, "p", 12, None),
        (2, "p", None, 4),
        (2, "q", 50, 5),
        (5, "p", 11, 4),
        (5, None, 9, 9),
    ]
    insights = [
        make_daily_row(day, media_id=media_id, like_cnt=likes, cmnt_cnt=comments)
        for day, media_id, likes, comments in loads
    ]
    assert_rows(
        run("daily_engagement_gains", post_insights=insights).drop("acnt_id"),
        [
            (december(1), 1, 0, 0, 0, 0),
            (december(2), 2, 0, 3, 0, 0),
            (december(5), 1, -1, 0, 0, 0),
        ],
    )


def test_orders_per_follower_uses_follower_count_as_of_report_date(run):
    seller_stats = [
        {
            "uid": day,
            "member_uid": 1,
            "regdate": datetime(2024, 12, day),
            "total_order": 5,
        }
        for day in (1, 2, 8, 9)
    ]
    snapshots = [
        make_daily_row(2, follower_cnt=500),
        make_daily_row(2, follower_cnt=600),
        make_daily_row(7),
        make_daily_row(9, follower_cnt=0),
    ]
    members = [{"uid": 1, "ig_user_id": "a"}]
    result = run(
        "orders_per_follower_asof",
        seller_stats=seller_stats,
        profile_snapshots=snapshots,
        members=members,
    )
    assert_rows(
        result.select("stat_uid", "base_ymd", "orders_per_1000"),
        [
            (1, None, None),
            (2, december(2), 10.0),
            (8, december(2), 10.0),
            (9, december(9), None),
        ],
    )


def test_sales_attribution_credits_latest_post_and_keeps_unattributed_sales(run):
    # Each tuple is (member, store, day, hour, cumulative orders).
    totals = [
        (1, "s", 1, 0, 5),
        (1, "s", 2, 8, 7),
        (1, "s", 2, 9, 99),
        (1, "s", 2, 9, 10),
        (1, "s", 9, 0, 9),
    ]
    totals += [
        (1, "t", 3, 0, 100),
        (1, "t", 4, 0, None),
        (1, "t", 5, 0, 104),
        (2, "s", 1, 0, 1),
        (2, "s", 2, 0, 7),
    ]
    seller_stats = [
        {
            "uid": uid,
            "member_uid": member,
            "storeid": store,
            "regdate": datetime(2024, 12, day, hour),
        }
        | {"total_order": orders, "match_total_price": 10 * (orders or 0)}
        for uid, (member, store, day, hour, orders) in enumerate(totals)
    ]
    result = run(
        "post_sales_attribution",
        seller_stats=seller_stats,
        members=[{"uid": 1, "ig_user_id": "", "add1": " ann "}],
        accounts=[
            {"acnt_id": "0", "acnt_nm": "ann", **LAST_WEEK},
            {"acnt_id": "a", "acnt_nm": "ann", **THIS_WEEK},
        ],
        posts=[
            {"acnt_id": "a", "media_id": media_id, "reg_dt": "2024-12-02T09:00:00+0000"}
            for media_id in ("p1", "p2")
        ],
        post_insights=[
            make_daily_row(20, media_id=media_id, reg_dt=datetime(2024, 12, 6))
            for media_id in ("p0", "p2")
        ],
    )
    assert_rows(
        result,
        [
            (1, "a", "", 1, 2, 20),
            (1, "a", "p2", 2, 7, 70),
            (1, "a", "p0", 1, -1, -10),
            (2, None, "", 1, 6, 60),
        ],
    )


def test_listed_posts_use_latest_insight_for_each_week(run):
    listings = [
        ("old", LAST_WEEK),
        ("old", THIS_WEEK),
        ("new", THIS_WEEK),
        ("never_loaded", THIS_WEEK),
    ]
    rows = [
        {"acnt_id": "a", "acnt_conn_yn": "Y", "media_id": media_id, **week}
        for media_id, week in listings
    ]
    loads = [(24, "old", 99), (29, "old", 10), (30, "new", 31)]
    insights = [
        make_daily_row(day, media_id=media_id, like_cnt=likes)
        for day, media_id, likes in loads
    ]
    insights.append(
        make_daily_row(1, media_id="old", like_cnt=500, reg_date=datetime(2025, 1, 6))
    )
    result = run(
        "clean_listed_posts_connected",
        accounts=rows,
        posts=rows,
        post_insights=insights,
    )
    assert_rows(
        result.select("iso_week", "media_id", "like_cnt"),
        [(52, "old", 10), (1, "old", 10), (1, "new", 31), (1, "never_loaded", 21)],
    )


def test_snapshot_completeness(run):
    result = run(
        "snapshot_completeness",
        posts=[LAST_WEEK, THIS_WEEK, THIS_WEEK],
        follow_events=[make_daily_row(1), make_daily_row(3)],
    )
    assert result.count() == 16
    assert_rows(
        result.where("row_cnt + prev_row_cnt > 0 OR usable"),
        [
            ("posts", "own", "2024-W52", 1, 0, False),
            ("posts", "own", "2025-W01", 2, 1, True),
            ("follow_events", "connected", "2024-12-01", 1, 0, False),
            ("follow_events", "connected", "2024-12-03", 1, 0, False),
        ],
    )


def test_insight_gaps(run):
    complete_metrics = dict.fromkeys(
        ["like_cnt", "cmnt_cnt", "share_cnt", "save_cnt", "views_cnt", "reach_cnt"], 1
    )
    loads = [
        ("same", {}),
        ("same", {}),
        ("differs", {}),
        ("differs", {"like_cnt": None}),
        (None, {"views_cnt": 0}),
    ]
    loads += [("unreached", {"views_cnt": 0, "reach_cnt": None})] * 2
    insights = [
        make_daily_row(1, media_id=media_id, **complete_metrics | overrides)
        for media_id, overrides in loads
    ]
    assert_rows(
        run("insight_gap_audit", post_insights=insights),
        [(december(1), "a", 7, 3, 1, 1, 3, 1)],
    )


def test_follow_count_reconciliation_uses_latest_loaded_events(run):
    snapshots = [
        make_daily_row(day, follower_cnt=count)
        for day, count in ((1, 100), (2, 105), (3, 103), (5, 200))
    ]
    correction = make_daily_row(
        2,
        follow_type_nm="FOLLOWER",
        follow_unfollow_cnt=7,
        reg_date=datetime(2024, 12, 4),
    )
    events = [
        *make_follow_events(2, "a", 9, 2),
        correction,
        *make_follow_events(3, "a", None, 6),
        *make_follow_events(5, "a", 1, 1),
    ]
    result = run(
        "follow_count_reconciliation", profile_snapshots=snapshots, follow_events=events
    )
    assert_rows(result, [("a", 2, 1, 3, -1, 4)])


def test_public_vs_insight_like_counts(run):
    public_likes = [
        (1, "same", 5),
        (1, "same", 4),
        (1, "lower", 7),
        (1, "hidden", None),
        (2, "same", 6),
    ]
    insight_likes = [
        (1, "same", 5),
        (1, "lower", 9),
        (1, "hidden", 3),
        (1, "unlisted", 1),
    ]
    counters, insights = (
        [
            make_daily_row(day, media_id=media_id, like_cnt=n)
            for day, media_id, n in rows
        ]
        for rows in (public_likes, insight_likes)
    )
    result = run(
        "public_vs_insight_counters", post_counters=counters, post_insights=insights
    )
    assert_rows(result, [(december(1), "a", 3, 2, 12, 14, 1)])


def test_influence_rank_counts_only_mentions_of_other_known_accounts(run):
    captions = {"a": "@c @c @a", "b": "thanks @c! @a.x", "c": "@nobody"}
    rows = [
        {"acnt_id": account, "acnt_nm": account, "media_cn": caption, **THIS_WEEK}
        for account, caption in captions.items()
    ]
    # Only c has no outgoing edges, so each iteration updates the rank x of a and b to 0.15 + 0.85 * (3 - 2x) / 3.
    source_rank = 30 / 47 + 17 / 47 * (17 / 30) ** 20
    result = run("mention_influence_rank", accounts=rows, posts=rows)
    assert_rows(
        result,
        [("a", 0, source_rank), ("b", 0, source_rank), ("c", 2, 3 - 2 * source_rank)],
    )


def make_weekly_rows(columns: str, *rows: tuple) -> list[dict]:
    return [THIS_WEEK | dict(zip(columns.split(), row)) for row in rows]


def test_tier_distribution_at_boundaries_of_both_schemes(run):
    counts = [
        999,
        1_000,
        9_999,
        10_000,
        10_001,
        50_000,
        50_001,
        100_000,
        100_001,
        500_000,
        500_001,
        10**6,
        10**6 + 1,
    ]
    accounts = [
        (str(count), count, {999: "Y", 1_000: "y"}.get(count, "N"))
        for count in [*counts, 999, None]
    ]
    tiers = ["nano", "micro", "mid", "macro", "mega"]
    tier_sizes = {"standard": [1, 3, 4, 2, 3], "wide": [3, 3, 4, 2, 1]}
    assert_rows(
        run(
            "tier_distribution",
            accounts=make_weekly_rows("acnt_id follower_cnt acnt_conn_yn", *accounts),
        ),
        [
            (2025, 1, scheme, tier, n, int(tier == "nano"))
            for scheme in tier_sizes
            for tier, n in zip(tiers, tier_sizes[scheme])
        ],
    )


def test_declared_interests_are_cross_tabulated_with_category_labels(run):
    members = [
        {"uid": 1, "user_id": "x", "ig_user_id": "a"},
        {"uid": 2, "user_id": "y", "add1": " bo "},
    ]
    members += [{"uid": 3, "user_id": "x", "add1": "unlabelled"}]
    interests_by_user = {"x": "FOOD@SPORT@FOOD", "y": "FASHION@@푸드"}
    sellers = [
        {"user_id": user_id, "interestcategory": interests}
        for user_id, interests in interests_by_user.items()
    ]
    labels = make_weekly_rows(
        "acnt_id acnt_nm main_category",
        ("a", "ann", "f"),
        ("a", "ann", "g"),
        ("b", "bo", "f"),
    )
    assert_rows(
        run(
            "interest_category_agreement",
            members=members,
            sellers=sellers,
            category_labels=labels,
        ),
        [("f", "푸드", 2, 1), ("f", "스포츠", 1, 0), ("f", "패션", 1, 1)],
    )


def test_latest_posts_use_earliest_timestamp_and_latest_caption(run):
    listings = [
        ("a", f"p{day:02}", f"2024-12-{min(day, 26):02}T00:00:00+0000", "new")
        for day in range(1, 29)
    ]
    posts = make_weekly_rows(
        "acnt_id media_id reg_dt media_cn", *listings, ("a", "undated", "NaT", "")
    )
    posts += [
        posts[25] | LAST_WEEK | {"media_cn": "old"},
        posts[27] | {"reg_dt": "2020-01-01T00:00:00+0000"},
    ]
    assert_rows(
        run("latest_posts_per_account", posts=posts).select(
            "recency", "media_id", "media_cn"
        ),
        [
            (rank, f"p{day:02}", "new")
            for rank, day in enumerate([26, 27, *range(25, 2, -1)], start=1)
        ],
    )


def test_post_gaps_count_whole_days_since_previous_post(run):
    post_times = {
        "first": "01T23:00",
        "next night": "02T01:00",
        "almost two": "04T00:59",
        "just three": "07T00:59",
    }
    posts = make_weekly_rows(
        "acnt_id media_id reg_dt",
        *[
            ("a", media_id, f"2024-12-{day_time}:00+0000")
            for media_id, day_time in post_times.items()
        ],
    )
    assert_rows(
        run("post_gaps", posts=posts).select("media_id", "gap_days"),
        zip(post_times, [None, 0, 1, 3]),
    )


POST_ROWS = make_weekly_rows(
    "acnt_id media_id",
    ("a", "1"),
    ("a", "1"),
    ("a", "2"),
    ("b", "2"),
    ("b", "3"),
    ("c", None),
)
POST_COUNTER_ROWS = make_weekly_rows(
    "media_id like_cnt cmnt_cnt",
    ("1", 1, None),
    ("2", 4, 3),
    ("2", 94, 6),
    ("9", 5, 5),
    (None, 5, 5),
)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("fully_visible_accounts", [("a", 4, 25.0, 4.5)]),
        ("median_likes_weekly", [("a", 4, 0, 25.0, 2.5), ("b", 2, 0, 49.0, 49.0)]),
        ("post_counter_reconciliation", [("own", 6, 5, 2, 1, 1, 10)]),
    ],
)
def test_duplicate_and_unmatched_posts_and_counters(run, job, expected):
    assert_rows(
        run(job, posts=POST_ROWS, post_counters=POST_COUNTER_ROWS).drop(
            "iso_year", "iso_week"
        ),
        expected,
    )


def test_identity_clusters_link_accounts_by_shared_handles_and_members(run):
    handles = [
        ("1", "old"),
        ("1", "new"),
        ("2", "old"),
        ("3", "other"),
        ("new", None),
        ("5", ""),
        ("6", ""),
        ("", "x"),
    ]
    members = [
        {"uid": 1, "ig_user_id": "3", "add1": "new"},
        {"uid": 5, "ig_user_id": "", "add1": " old"},
    ]
    assert_rows(
        run(
            "creator_identity_clusters",
            accounts=make_weekly_rows("acnt_id acnt_nm", *handles),
            members=members,
        ),
        [
            *[(account, "1", 3, 3, 1) for account in "123"],
            *[(singleton, singleton, 1, 0, 0) for singleton in ("new", "5", "6")],
        ],
    )
