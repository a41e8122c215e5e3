"""Test hashtag lift and counter projections against hand-calculated values. All posts are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from creatorgauge.plans import content
from tests.support import assert_rows, write_tables


def test_hashtag_lift_is_relative_to_author_median(spark, tmp_path):
    posts = [
        ("a", "a1", "#Sale##SALE #É²x", 10),
        ("a", "a1", "edited#봄_1", 40),
        ("a", "a2", "#sale", 20),
        ("a", "a3", None, 0),
        ("a", "a4", "# alone", 30),
        ("a", "hidden", "#gone", None),
        ("a", "negative", "#gone", -1),
        ("b", "b1", "#sale", 1),
        ("unliked", "u1", "#gone", 0),
        (None, "a1", "#gone", 5),
    ]
    rows = [
        dict(zip(["acnt_id", "media_id", "media_cn", "like_cnt"], row)) for row in posts
    ]
    insights = [
        {"acnt_id": "b", "media_id": "b2", "like_cnt": 3},
        {"acnt_id": "c", "media_id": "a1", "media_cn": "#x"},
    ]
    labels = [
        {"acnt_id": account, "main_category": category}
        for account, category in ["af", "ag", "bf", ("c", None)]
    ]
    folder = write_tables(
        tmp_path,
        posts=rows,
        post_counters=rows,
        post_insights=insights,
        category_labels=labels,
    )
    assert_rows(
        content.hashtag_performance(spark, folder),
        [
            ("f", "sale", 3, 2, (30 / 25 + 1 / 2) / 2),
            ("f", "É", 1, 1, 40 / 25),
            ("f", "봄_1", 1, 1, 40 / 25),
            ("unlabelled", "x", 1, 1, 1.0),
        ],
    )


def test_counter_projection_applies_growth_factors_for_remaining_ages(spark, tmp_path):
    posted_at = datetime(2024, 10, 1, 23)

    def make_insight_row(
        post: str, age: int, likes: int | None, **overrides: object
    ) -> dict:
        loaded_at = datetime(2024, 10, 1, 1) + timedelta(days=age)
        return {
            "acnt_id": "a",
            "media_id": post,
            "reg_dt": posted_at,
            "reg_date": loaded_at,
            "like_cnt": likes,
        } | overrides

    like_history = {
        "young": [(-1, 5), (0, 7)],
        "doubling": [(0, 10), (0, 4), (1, 20), (1, 20), (2, None)],
        "large": [(0, 30), (1, 40), (3, 400)],
        "from zero": [(1, 0), (2, 9)],
        "falling": [(59, 10), (60, 8), (61, 16)],
    }
    rows = [
        make_insight_row(post, *point)
        for post, points in like_history.items()
        for point in points
    ]
    rows += [
        make_insight_row("undated", 0, 1, reg_dt=None),
        make_insight_row("young", 4, None, reg_dt=None, save_cnt=2),
    ]
    assert_rows(
        content.post_counter_projection(
            spark, write_tables(tmp_path, post_insights=rows)
        ).drop("acnt_id"),
        [
            ("young", "like_cnt", 0, 7, 7 * 1.5 * 0.8),
            ("young", "save_cnt", 4, 2, 2.0),
            ("doubling", "like_cnt", 1, 20, 20 * 0.8),
            ("large", "like_cnt", 3, 400, 400 * 0.8),
            ("from zero", "like_cnt", 2, 9, 9 * 0.8),
            ("falling", "like_cnt", 61, 16, 16.0),
        ],
    )
