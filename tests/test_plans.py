"""Test the physical plan properties that jobs need to run at scale."""

from __future__ import annotations

import re

import pytest

from creatorgauge.jobs import JOBS
from creatorgauge.metrics import raw_scores
from creatorgauge.periods import Week
from creatorgauge.plans.runs import WeeklySnapshots
from creatorgauge.sources.tables import open_tables
from tests.support import NO_BROADCAST, get_final_plan, get_initial_plan, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name", ["cohort_bounds", "metric_infinity_audit", "interest_category_agreement"]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, messy, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", get_initial_plan(JOBS[name](spark, messy))
    )


def test_feed_and_week_filters_are_pushed_down_to_every_scan(spark, messy):
    inputs = WeeklySnapshots.of_feeds(open_tables(spark, messy)).inputs([Week(2025, 1)])
    plan = get_initial_plan(raw_scores.compute_unconnected_metrics(inputs))
    for table, week in {
        "posts": 1,
        "post_counters": 1,
        "profile_snapshots": 52,
        "accounts": 52,
    }.items():
        scans = find_file_scans(plan, table)
        assert scans
        assert all(
            "EqualTo(feed,own)" in scan and f"EqualTo(iso_week,{week})" in scan
            for scan in scans
        )


def test_efficiency_scans_insights_once_with_column_pruning(spark, messy):
    (scan,) = find_file_scans(
        get_initial_plan(JOBS["post_efficiency_connected"](spark, messy)),
        "post_insights",
    )
    assert not re.search("media_cn|media_id|views_cnt|reach_cnt", scan)


@pytest.mark.parametrize("name", ["tier_engagement", "score_breakdown"])
def test_connected_run_reads_each_insight_row_once(spark, messy, name):
    tables = open_tables(spark, messy)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    insights = tables["post_insights"]
    assert JOBS[name](
        spark,
        tables.replacing(
            post_insights=insights.mapInArrow(count_rows, insights.schema)
        ),
    ).collect()
    assert rows_read.value == insights.count()


def test_captions_are_not_shuffled_for_activity(spark, messy):
    plan = get_initial_plan(JOBS["activity_score_weekly"](spark, messy))
    plan_nodes = [
        line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line
    ]
    assert plan_nodes and not any("media_cn" in line for line in plan_nodes)


@pytest.mark.parametrize("name", ["latest_posts_per_account", "cohort_leaderboard"])
def test_top_n_limit_is_applied_before_shuffle(spark, messy, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(JOBS[name](spark, messy))
    )
