"""Test column expressions against hand-calculated values."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest
from pyspark.sql.functions import struct

from creatorgauge.functions import arithmetic, text, tiers, times
from creatorgauge.periods import Week, days_before
from tests.support import create_df


def evaluate(spark, schema, rows, column):
    df = create_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return [value for (value,) in df.select(column).collect()]


def test_division_by_zero_is_signed_infinity_and_zero_by_zero_is_null(spark):
    cases = {(1, 0): inf, (-1, 0): -inf, (0, 0): None, (1, None): None, (None, 0): None}
    cases |= {(3, inf): 0, (1, 4): 0.25}
    assert evaluate(
        spark, "a double, b double", cases, arithmetic.safe_divide("a", "b")
    ) == list(cases.values())


def test_round_to_hundredths_rounds_scaled_value_half_to_even(spark):
    cases = {90.625: 90.62, 0.375: 0.38, 1.015: 1.01, inf: inf, None: None}
    assert evaluate(
        spark, "x double", cases, arithmetic.round_to_hundredths("x")
    ) == list(cases.values())


def test_null_and_nan_are_neither_finite_nor_infinite(spark):
    values = [1.0, inf, -inf, nan, None]
    assert (
        evaluate(spark, "x double", values, arithmetic.all_finite(["x"]))
        == [True] + [False] * 4
    )
    is_infinite = evaluate(spark, "x double", values, arithmetic.any_infinite(["x"]))
    assert is_infinite == [False, True, True, False, False]


@pytest.mark.parametrize(
    ("scheme", "counts"),
    [
        (
            tiers.STANDARD_TIERS,
            [999, 1_000, 10_000, 10_001, 100_000, 100_001, 500_000, 500_001, None],
        ),
        (
            tiers.WIDE_TIERS,
            [
                9_999,
                10_000,
                50_000,
                50_001,
                500_000,
                500_001,
                1_000_000,
                1_000_001,
                None,
            ],
        ),
    ],
)
def test_tier_boundaries(spark, scheme, counts):
    expected = ["nano", "micro", "micro", "mid", "mid", "macro", "macro", "mega", None]
    assert (
        evaluate(spark, "n bigint", counts, tiers.follower_tier("n", scheme))
        == expected
    )


def test_tier_thresholds_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        tiers.TierScheme(10, 5, 20, 30)


def test_extract_handle_parses_url_or_falls_back_to_stripped_text(spark):
    # Synthetic handles.
    cases = {
        "https://gram.example/ann/": "ann",
        "gram.example/ann?x=1": "ann?x=1",
        "GRAM.example/ann": "GRAM.example/ann",
        "gramXexample/ann": "gramXexample/ann",
        " gram.example/": "gram.example/",
        "\t\u3000Ann b\u00a0\n": "Ann b",
        " ": "",
        None: None,
    }
    assert evaluate(spark, "t string", cases, text.extract_handle("t")) == list(
        cases.values()
    )
    assert evaluate(
        spark, "t string", ["pics.test/bo/"], text.extract_handle("t", "pics.test")
    ) == ["bo"]


def test_interests_are_translated_as_substrings(spark):
    cases = {
        "FOOD@SPORT": "푸드",
        "SPORTS": "스포츠S",
        " ": "뷰티",
        None: "뷰티",
        "@FOOD": "",
        " food": " food",
    }
    primary = text.primary_interest(text.translate_interests("t"))
    assert evaluate(spark, "t string", cases, primary) == list(cases.values())


def test_extracts_mentions_hashtags_and_tokens_from_caption(spark):
    caption = ["Hi @an.n_1! #봄옷 a@b 🌿"]
    assert evaluate(spark, "t string", caption, text.extract_mentions("t")) == [
        ["an.n_1", "b"]
    ]
    assert evaluate(spark, "t string", caption, text.extract_hashtags("t")) == [
        ["봄옷"]
    ]
    assert evaluate(spark, "t string", caption, text.tokenise_caption("t")) == [
        ["Hi", "#봄옷", "a", "🌿"]
    ]


def test_parse_post_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2023-02-29T09:15:22+0000",
        "2024-12-03T24:00:00+0000",
        "2024-12-03T09:15:60+0000",
        "2024-12-03T09:15:22+0900",
        "2024-12-03 09:15:22+0000",
        "2024-12-3T09:15:22+0000",
        "2024-12-03T09:15:2 +0000",
        "2024-12-03T09:15:22+0000\n",
        "２０２４-12-03T09:15:22+0000",
        "0000-01-01T00:00:00+0000",
        "NaT",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        "t string",
        ["2024-03-10T02:30:59+0000", *invalid],
        times.parse_post_time("t"),
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30, 59)] + [None] * len(invalid)


def test_whole_days_between_ignores_partial_days(spark):
    start = datetime(2024, 3, 9, 23)
    pairs = [
        (start, start + timedelta(hours=hours))
        for hours in (0, 2, 23.99, 24, 71, 24 * 400)
    ]
    gaps = evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        pairs,
        times.whole_days_between("a", "b"),
    )
    assert gaps == [0, 0, 0, 1, 2, 400]


def test_week_arithmetic_matches_iso_calendar(spark):
    weeks = [Week(2027, 2).earlier(offset) for offset in range(330)]
    schema = "iso_year int, iso_week int"
    assert evaluate(spark, schema, weeks, times.week_start()) == [
        week.monday for week in weeks
    ]
    assert evaluate(spark, schema, weeks, times.week_label()) == [
        str(week) for week in weeks
    ]
    assert (
        evaluate(spark, schema, weeks[1:], struct(*times.next_week_columns().values()))
        == weeks[:-1]
    )


def test_loaded_on_includes_start_of_day_and_excludes_next_midnight(spark):
    load_times = [datetime(2024, 12, day) for day in range(24, 30)] + [
        datetime(2024, 12, 26, 23, 59, 59, 999_999)
    ]
    predicate = times.loaded_on([date(2024, 12, day) for day in (25, 26, 28)])
    matches = evaluate(spark, "reg_date timestamp_ntz", load_times, predicate)
    assert matches == [False, True, True, False, True, False, True]


def test_days_before_requires_earlier_day_first():
    assert days_before(date(2025, 1, 1), (8, 7)) == (
        date(2024, 12, 24),
        date(2024, 12, 25),
    )
    with pytest.raises(ValueError, match="greater"):
        days_before(date(2025, 1, 1), (6, 7))
