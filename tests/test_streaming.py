"""Streams give the same table however their input arrives, and wherever they are stopped."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from creatorgauge.sources.feeds import SchemaError
from creatorgauge.sources.quarantine import Quarantine, UnreadableFileError
from creatorgauge.sources.stores import KeyedTable
from creatorgauge.streaming import followers, followers_sql, posts, posts_sql
from creatorgauge.streaming.combining import (
    get_new_distinct_rows,
    aggregate_time_spans,
    spans_within_lag,
)
from tests.support import (
    Stop,
    add_file,
    assert_matches_sql,
    assert_rows,
    create_df,
    stopping,
    write_file,
)

STREAMS = [
    (posts.stream_new_posts, ["posts"], posts_sql.STREAM_NEW_POSTS),
    (
        posts.stream_latest_post_insights,
        ["post_insights"],
        posts_sql.STREAM_LATEST_POST_INSIGHTS,
    ),
    (
        posts.stream_category_engagement,
        ["post_insights"],
        posts_sql.STREAM_CATEGORY_ENGAGEMENT,
    ),
    (
        posts.stream_like_milestones,
        ["post_counters", "post_insights"],
        posts_sql.STREAM_LIKE_MILESTONES,
    ),
    (
        followers.stream_weekly_follow_totals,
        ["follow_events"],
        followers_sql.STREAM_WEEKLY_FOLLOW_TOTALS,
    ),
    (
        followers.stream_tier_changes,
        ["profile_snapshots"],
        followers_sql.STREAM_TIER_CHANGES,
    ),
    (
        followers.stream_unfollow_alerts,
        ["follow_events", "profile_snapshots"],
        followers_sql.STREAM_UNFOLLOW_ALERTS,
    ),
]


def delete_last_commit(output: Path) -> None:
    """Leave the checkpoint as a stop does that comes just after a batch's rows were written."""
    commits = output / "checkpoint/commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    for path in [*commits.glob(str(last)), *commits.glob(f".{last}.crc")]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "tables", "statement"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_shuffled_arrivals_and_a_replayed_batch(
    spark, messy_rows, tmp_path, job, tables, statement
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    add_file(inbox, "category_labels", messy_rows["category_labels"])
    for part in range(2):
        for table in tables:
            add_file(inbox, table, messy_rows[table][part::2])
        if part:
            delete_last_commit(output)
        result = job(spark, str(inbox), output=str(output))
    assert assert_matches_sql(result, inbox, statement) > 0


def rewrite_with_schema_drift(path: Path, ending: str, kind: pa.DataType) -> None:
    """Rewrite a file with another type for its columns of some ending. Hidden doubles become NaN."""
    rows = pq.read_table(path)
    columns = {
        name: rows[name].cast(kind) if name.endswith(ending) else rows[name]
        for name in rows.column_names
    }
    filled = {
        name: values.fill_null(float("nan"))
        for name, values in columns.items()
        if values.type == pa.float64()
    }
    pq.write_table(pa.table(columns | filled), path)


@pytest.mark.parametrize(
    ("job", "tables", "statement"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_files_of_differing_types_arrive_together_and_are_replayed(
    spark, messy_rows, tmp_path, job, tables, statement
):
    plain = tmp_path / "plain"
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    numbers: dict[str, str] = {}

    def with_long_numbers(row: dict) -> dict:
        ids = [name for name in ("acnt_id", "media_id") if row.get(name) is not None]
        return row | {
            name: numbers.setdefault(row[name], str(10**17 - len(numbers)))
            for name in ids
        }

    for folder in (plain, inbox):
        add_file(
            folder,
            "category_labels",
            map(with_long_numbers, messy_rows["category_labels"]),
        )
    for part, (ending, kind) in enumerate(
        [("_id", pa.int64()), ("_cnt", pa.float64()), ("_id", pa.string())]
    ):
        for table in tables:
            rows = list(map(with_long_numbers, messy_rows[table][part::3]))
            add_file(plain, table, rows)
            rewrite_with_schema_drift(add_file(inbox, table, rows), ending, kind)
        if part:
            result = job(spark, str(inbox), output=str(output))
            delete_last_commit(output)
    assert assert_matches_sql(result, plain, statement) > 0


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    STREAMS[-3:],
    ids=[job.__name__ for job, *_ in STREAMS[-3:]],
)
def test_a_stop_between_the_state_and_the_result_loses_nothing(
    spark, messy, tmp_path, job, tables, statement
):
    with stopping(KeyedTable, "upsert", at_call=2), pytest.raises(Stop):
        job(spark, messy, output=str(tmp_path))
    assert (
        assert_matches_sql(job(spark, messy, output=str(tmp_path)), messy, statement)
        > 0
    )


def test_late_rows_correct_a_milestone_and_falls_withdraw_none(spark, tmp_path):
    def arrive(public=(), insights=()):
        counters = [
            {"media_id": "m", "base_ymd": date(2024, 12, day), "like_cnt": likes}
            for day, likes in public
        ]
        loads = [
            {"media_id": "m", "reg_date": datetime(2024, 12, day, 23), "like_cnt": n}
            for day, n in insights
        ]
        add_file(
            tmp_path,
            "post_counters",
            [*counters, {"media_id": "undated", "like_cnt": 500}],
        )
        add_file(tmp_path, "post_insights", loads)
        reached = posts.stream_like_milestones(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
        return reached.select("milestone", F.day("reached_on"), "like_cnt")

    assert_rows(arrive(public=[(3, 99), (9, 1000)]), [(100, 9, 1000), (1000, 9, 1000)])
    assert_rows(
        arrive(insights=[(5, 100), (9, 1200), (10, 7)]),
        [(100, 5, 100), (1000, 9, 1200)],
    )


def test_a_file_with_floating_point_ids_holds_the_stream_until_it_is_mended(
    spark, tmp_path
):
    row = {"acnt_id": "1", "media_id": "2", "reg_dt": "2020-01-01T00:00:00+0000"}
    rewrite_with_schema_drift(
        path := add_file(tmp_path, "posts", [row]), "media_id", pa.float64()
    )
    with pytest.raises(SchemaError, match="posts in .* holds media_id as double"):
        posts.stream_new_posts(spark, str(tmp_path), output=str(tmp_path / "output"))
    write_file(path, "posts", [row])
    assert (
        posts.stream_new_posts(
            spark, str(tmp_path), output=str(tmp_path / "output")
        ).count()
        == 1
    )


def test_a_stream_can_go_on_past_an_unreadable_file(spark, tmp_path):
    add_file(
        tmp_path,
        "posts",
        [{"acnt_id": "1", "media_id": "2", "reg_dt": "2020-01-01T00:00:00+0000"}],
    )
    add_file(tmp_path, "posts", []).write_text("made-up damage")
    output = str(tmp_path / "output")
    with pytest.raises(UnreadableFileError, match="posts .*part-1.parquet"):
        posts.stream_new_posts(spark, str(tmp_path), output=output)
    assert (
        posts.stream_new_posts(
            spark, str(tmp_path), output=output, skip_unreadable=True
        ).count()
        == 1
    )
    assert (
        Quarantine.of_output(spark, output)
        .report()
        .first()
        .file.endswith("part-1.parquet")
    )


def add_account_day_counts(
    folder: Path, unfollows=(), audiences=(), hours: int = 0
) -> str:
    """Add figures that are all about the same account and day."""
    day = {
        "acnt_id": "a",
        "base_ymd": date(2024, 12, 1),
        "reg_date": datetime(2024, 12, 5) + timedelta(hours=hours),
    }
    events = [
        {**day, "follow_type_nm": "NON_FOLLOWER", "follow_unfollow_cnt": count}
        for count in unfollows
    ]
    add_file(folder, "follow_events", events)
    add_file(
        folder,
        "profile_snapshots",
        [{**day, "follower_cnt": count} for count in audiences],
    )
    return str(folder)


def test_an_alert_is_raised_once_whichever_side_comes_first(spark, tmp_path):
    def arrive(**figures):
        alerts = followers.stream_unfollow_alerts(
            spark,
            add_account_day_counts(tmp_path, **figures),
            output=str(tmp_path / "output"),
        )
        return alerts.select("unfollowed", "follower_cnt")

    most = 2**63 - 1
    assert_rows(arrive(unfollows=[5], audiences=[501]), [])
    assert_rows(
        arrive(unfollows=[most], audiences=[500], hours=48),
        [(5, 500), (most, 500), (most, 501)],
    )
    assert_rows(
        arrive(unfollows=[5], audiences=[1], hours=-1),
        [(5, 500), (most, 500), (most, 501), (5, 1)],
    )


def test_a_day_with_very_many_counts_costs_only_its_alerts(spark, tmp_path):
    folder = add_account_day_counts(
        tmp_path, [*range(1, 20_000), 10**6], [*range(3_000_001, 3_020_000), 1]
    )
    assert followers.stream_unfollow_alerts(spark, folder).count() == 39_999


def test_a_day_with_very_many_alerts_is_joined_in_several_tasks(
    spark, tmp_path, monkeypatch
):
    pairs_per_task, join = [], followers.salted_join

    def watched(*sides, **options):
        pairs = join(*sides, **options)
        pairs_per_task.extend(
            count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
        )
        return pairs

    monkeypatch.setattr(followers, "salted_join", watched)
    folder = add_account_day_counts(tmp_path, range(6_000, 8_000), range(1, 101))
    assert followers.stream_unfollow_alerts(spark, folder).count() == 200_000
    assert sum(pairs_per_task) == 200_000 and max(pairs_per_task) < 70_000


def test_a_late_row_moves_and_then_removes_a_tier_change(spark, tmp_path):
    def arrive(*counts):
        common = {"acnt_id": "a", "reg_date": datetime(2024, 12, 9)}
        rows = [
            {"base_ymd": date(2024, 12, day), "follower_cnt": count, **common}
            for day, count in counts
        ]
        add_file(tmp_path, "profile_snapshots", rows)
        return followers.stream_tier_changes(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )

    first, second, fifth = (date(2024, 12, day) for day in (1, 2, 5))
    assert_rows(
        arrive((1, 900), (5, 1200)), [("a", fifth, first, "nano", "micro", 1200)]
    )
    assert_rows(arrive((2, 1100)), [("a", second, first, "nano", "micro", 1100)])
    assert_rows(arrive((2, 950), (5, 990)), [])


def test_a_file_with_an_old_date_is_still_taken_in(spark, tmp_path):
    for number, post in enumerate(["new", "restored"]):
        row = {"acnt_id": "a", "media_id": post, "reg_dt": "2020-01-01T00:00:00+0000"}
        add_file(tmp_path, "posts", [row])
        if post == "restored":
            os.utime(tmp_path / f"posts.parquet/part-{number}.parquet", (1e9, 1e9))
        result = posts.stream_new_posts(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
    assert_rows(result.select("media_id"), [("new",), ("restored",)])


def test_first_sightings_keep_every_distinct_row(spark):
    distinct = [("a", 1), ("a", None), (None, None), ("", 1)]
    rows = create_df(spark, "k string, v int", distinct * 50).repartition(3)
    assert_rows(get_new_distinct_rows(rows, rows.limit(0)), distinct)
    assert_rows(
        get_new_distinct_rows(rows, rows.where("v IS NULL")), [("a", 1), ("", 1)]
    )
    assert get_new_distinct_rows(rows.where("v > 1"), rows.limit(0)).isEmpty()


@pytest.mark.parametrize("hours", [0, 1, 48])
def test_spans_match_exactly_where_their_times_do(spark, hours):
    draw = random.Random(hours)
    lag = timedelta(hours=hours)
    tick = timedelta(microseconds=1)
    step = max(lag / 2, tick)

    def loads() -> list[tuple[int, datetime]]:
        """Times on both sides of the epoch, often exactly the lag apart or a microsecond more."""
        offsets = [
            draw.randint(-12, 12) * step + draw.randrange(2) * tick for _ in range(900)
        ]
        return [
            (draw.randrange(300), datetime(1970, 1, 1) + offset) for offset in offsets
        ]

    ones, others = loads(), loads()
    close = {
        (key,)
        for key, one in ones
        for same, other in others
        if key == same and abs(one - other) <= lag
    }
    matched = (
        aggregate_time_spans(
            create_df(spark, "k int, one timestamp_ntz", ones).coalesce(1), "one", lag
        )
        .join(
            aggregate_time_spans(
                create_df(spark, "k int, other timestamp_ntz", others).coalesce(1),
                "other",
                lag,
            ),
            "k",
        )
        .where(spans_within_lag("one", "other", lag))
    )
    assert 0 < len(close) < 250
    assert_rows(matched.select("k").distinct(), close)


def test_a_figure_loaded_over_and_over_leaves_few_spans_per_task(spark):
    loaded = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-12-25') AS loaded"
    reloads = spark.range(0, 100_000, 1, 4).selectExpr("'a' AS acnt_id", loaded)
    assert aggregate_time_spans(reloads, "loaded", timedelta(hours=48)).count() <= 5
