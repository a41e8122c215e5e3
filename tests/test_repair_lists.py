"""Check the member, post and account review lists against hand-computed results. All handles are synthetic."""

from __future__ import annotations

from creatorgauge.plans import cohorts, membership, membership_sql, quality
from tests.support import assert_matches_sql, assert_rows, create_df, write_tables

WEEK = {"feed": "own", "iso_year": 2025, "iso_week": 1}
WEEK_BEFORE = {"feed": "own", "iso_year": 2024, "iso_week": 52}


def test_handle_is_suggested_only_for_unambiguous_account_match(spark, tmp_path):
    previous_handles = [("1", "ana"), ("2", "old"), ("3", "passed")]
    current_handles = [
        ("1", "ana"),
        ("1", None),
        ("2", "new"),
        ("4", "passed"),
        (None, "ghost"),
    ]
    accounts = [
        {"acnt_id": account, "acnt_nm": handle, **week}
        for week, handles in ((WEEK_BEFORE, previous_handles), (WEEK, current_handles))
        for account, handle in handles
    ]
    profile_url = "https://Gram.example/ana?share=1"
    raw_handles = [
        "ana",
        " @Ana\u3000",
        profile_url,
        "old",
        "passed",
        "ghost",
        " ",
        None,
    ]
    members = [
        {"uid": uid, "add1": raw_handle} for uid, raw_handle in enumerate(raw_handles)
    ]
    folder = write_tables(tmp_path, accounts=accounts, members=members)

    repairs = membership.member_handle_repairs(spark, folder)
    assert_rows(
        repairs,
        [
            (1, " @Ana\u3000", "formatting", "1", "ana", False),
            (2, profile_url, "formatting", "1", "ana", False),
            (3, "old", "renamed", "2", "new", False),
            (4, "passed", "shared", None, None, None),
            (5, "ghost", "untracked", None, None, None),
        ],
    )
    assert_matches_sql(repairs, folder, membership_sql.MEMBER_HANDLE_REPAIRS)


def test_repairs_use_linked_account_handle_and_flag_stale_labels(spark, tmp_path):
    handles = [("1", "old", WEEK_BEFORE), ("1", "new", WEEK), ("2", "bo", WEEK)]
    member_inputs = [
        ("2", ""),
        ("2", None),
        ("2", "new"),
        ("2", "bo"),
        (None, "old"),
        ("", "new"),
        ("untracked", "Bo"),
    ]
    folder = write_tables(
        tmp_path,
        accounts=[
            {"acnt_id": account, "acnt_nm": handle, **week}
            for account, handle, week in handles
        ],
        members=[
            {"uid": uid, "ig_user_id": linked_id, "add1": raw_handle}
            for uid, (linked_id, raw_handle) in enumerate(member_inputs)
        ],
        category_labels=[
            {"acnt_id": "1", "acnt_nm": "old"},
            {"acnt_id": "2", "acnt_nm": "bo"},
            {"acnt_id": "2"},
        ],
    )
    repairs = membership.member_handle_repairs(spark, folder)
    assert_rows(
        repairs.drop("add1"),
        [
            (0, "missing", "2", "bo", False),
            (1, "missing", "2", "bo", False),
            (2, "other_handle", "2", "bo", False),
            (4, "renamed", "1", "new", True),
            (5, "stale_label", "1", "new", True),
            (6, "formatting", "2", "bo", False),
        ],
    )
    assert_matches_sql(repairs, folder, membership_sql.MEMBER_HANDLE_REPAIRS)


def test_posts_do_not_match_counters_from_another_week(spark, tmp_path):
    posts = [
        {"acnt_id": "a", "media_id": media_id, **WEEK}
        for media_id in ("matched", "bare", "bare", None)
    ]
    counters = [
        {"media_id": "matched", **WEEK},
        {"media_id": "bare", **WEEK_BEFORE},
        WEEK,
    ]
    folder = write_tables(tmp_path, posts=posts, post_counters=counters)
    assert_rows(
        quality.unmatched_posts_and_counters(spark, folder),
        [
            ("own", 2025, 1, "bare", "a", "post_counters", 2),
            ("own", 2024, 52, "bare", None, "posts", 1),
        ],
    )


def test_single_outlier_accounts_for_most_of_cohort_range(spark):
    metrics = {
        "stretched": [0.0, 0.0, 10.0, 100.0],
        "constant": [5.0] * 3,
        "pair": [1.0, 2.0],
    }
    rows = [
        ("connected", "뷰티", "micro", metric, str(i), "handle", value)
        for metric, values in metrics.items()
        for i, value in enumerate(values)
    ]
    renamed_outlier = (
        "connected",
        "뷰티",
        "micro",
        "stretched",
        "3",
        "second_handle",
        100.0,
    )
    string_columns = [*cohorts.METRIC_COHORT_KEYS, "acnt_id", "acnt_nm"]
    schema = ", ".join(f"{name} string" for name in string_columns) + ", value double"
    extremes = cohorts.find_cohort_extremes(
        create_df(spark, schema, [*rows, renamed_outlier])
    )
    assert_rows(
        extremes.select(
            "metric", "side", "acnt_id", "next_value", "account_cnt", "range_share"
        ),
        [
            ("stretched", "bottom", "0", 0.0, 4, 0.0),
            ("stretched", "top", "3", 10.0, 4, 0.9),
        ],
    )
