"""Test that aggregations on high-cardinality keys bound the number of groups per task. All ids are synthetic."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from creatorgauge.metrics.cleaning import INSIGHT_COUNTERS
from creatorgauge.operators import joins
from creatorgauge.plans import quality
from creatorgauge.sources.tables import open_tables
from tests.support import assert_rows, get_initial_plan


def make_large_insights_df(spark: SparkSession) -> DataFrame:
    """Build two rows for each of 300,000 posts across two accounts. Only the first post's rows conflict."""
    return spark.range(600_000).selectExpr(
        "string(id % 2) AS acnt_id",
        "string(id % 300000) AS media_id",
        *[f"IF(id = 0, NULL, 1L) AS {name}" for name in INSIGHT_COUNTERS],
        "make_timestamp_ntz(2024, 12, 1, int(id % 24), 0, 0) AS reg_date",
    )


def first_shuffle_or_aggregate(plan: str) -> str:
    """Return the Exchange or Aggregate plan node closest to the scan."""
    return re.findall(
        r"(?:Exchange|\w+Aggregate).*", plan.partition("== Initial Plan ==")[0]
    )[-1]


def test_repartition_for_aggregation_balances_partitions_with_hot_key(spark):
    df = spark.range(0, 4_000, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key"
    )
    repartitioned = joins.repartition_for_aggregation(df, ["key"], rows_per_task=200)
    assert (
        repartitioned.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 500
    )
    assert_rows(
        repartitioned.groupBy("key").count(),
        [(None, 2_000), *((key, 1) for key in range(1, 4_000, 2))],
    )


def test_gap_audit_aggregates_posts_in_bounded_partitions(spark, tmp_path):
    tables = open_tables(spark, tmp_path).replacing(
        post_insights=make_large_insights_df(spark)
    )
    audit = quality.insight_gap_audit(spark, tables)
    assert re.match(
        r"Exchange hashpartitioning\(.*media_id#\d+, 3\)",
        first_shuffle_or_aggregate(get_initial_plan(audit)),
    )
    day = date(2024, 12, 1)
    assert_rows(
        audit,
        [
            (day, "0", 300_000, 150_000, 1, 1, 1, 0),
            (day, "1", 300_000, 150_000, 0, 0, 0, 0),
        ],
    )
