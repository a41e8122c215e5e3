"""Test generic operators against brute-force results on inputs with hot keys, ties and nulls."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from creatorgauge.operators import joins, ordering
from creatorgauge.operators.asof import with_previous_value
from creatorgauge.operators.dedupe import dedupe_with_counts
from creatorgauge.operators.graphs import connected_components
from creatorgauge.operators.neighbours import find_nearest_neighbours
from creatorgauge.operators.scaling import Scale, scale_within_cohort
from creatorgauge.operators.trimming import compute_trimmed_bounds
from tests.support import NO_BROADCAST, assert_rows, get_final_plan, create_df, settings


def test_dedupe_keeps_first_row_in_ascending_order_with_nulls_last(spark):
    rows = [
        ("a", None, 1),
        ("a", 2, 9),
        ("a", 2, None),
        ("b", 1, 1),
        ("b", 1, 1),
        (None, None, None),
    ]
    assert_rows(
        dedupe_with_counts(create_df(spark, "k string, x int, y int", rows), ["k"]),
        [("a", 2, 9, 3, True), ("b", 1, 1, 2, False), (None, None, None, 1, False)],
    )


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half with key 0 and some with a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS k"
    return spark.range(0, 3_000, 1, 4).selectExpr(key_expr, "id % 300 AS item")


@pytest.fixture
def partners(spark):
    return create_df(
        spark,
        "k bigint, tag string",
        [(0, "a"), (0, "b"), (1, "c"), (77, "d"), (None, "e")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, partners, how):
    joined = joins.salted_join(
        skewed, partners, ["k"], how, spread_by="item", hot_rows=100
    )
    assert_rows(joined, skewed.join(partners, "k", how).collect())


def test_skewed_left_join_matches_plain_join(skewed, partners):
    joined = joins.skewed_left_join(
        partners, skewed, ["k"], spread_by="item", hot_rows=100
    )
    assert_rows(joined, partners.join(skewed, "k", "left").collect())


def test_salting_distributes_hot_key_across_partitions(spark, skewed, partners):
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        for joined in (
            joins.salted_join(skewed, partners, ["k"], spread_by="item", hot_rows=100),
            joins.skewed_left_join(
                partners, skewed, ["k"], spread_by="item", hot_rows=100
            ),
        ):
            partition_sizes = Counter(
                row.task
                for row in joined.withColumn("task", spark_partition_id()).collect()
            )
            assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_salted_join_is_correct_after_shuffle_output_loss(spark, skewed, partners):
    with settings(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.salted_join(
            skewed, partners, ["k"], spread_by="item", hot_rows=100
        ).rdd
    first_half = spark.sparkContext.runJob(joined, list, range(4))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    second_half = spark.sparkContext.runJob(joined, list, range(4, 8))
    assert_rows(skewed.join(partners, "k"), first_half + second_half)


def test_join_aggregated_rejects_mismatched_join_key_types(skewed, partners):
    with pytest.raises(TypeError, match="bigint among int"):
        joins.join_aggregated(
            skewed, partners.withColumn("k", col("k").cast("int")), ["k"]
        )


def test_join_aggregated_allows_aqe_skew_join(spark):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS k", "xxhash64(id) AS noise"
    )
    aggregated = spark.range(100_000).groupBy(col("id").alias("k")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            joins.join_aggregated(df, aggregated, ["k"], "left")
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.choice([0, 0, 0, 1, 2, 3]), key) for key in range(900)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    expected = [
        (*row, row_number)
        for group in "ab"
        for row_number, row in enumerate(
            (row for row in sorted_rows if row[0] == group), start=1
        )
    ]
    df = create_df(spark, "g string, x int, k int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ordering.number_rows(df, ["g"], [desc("x"), "k"], "n")
    assert_rows(numbered, expected)


def test_histogram_median_is_exact_within_and_across_buckets(spark):
    rng = random.Random(0)
    values = [-5_000, -1, 0, 1, 2, 4_095, 4_096, 4_097, 10**12]
    groups = {group: rng.choices(values, k=rng.randint(1, 12)) for group in range(200)}
    histogram = [
        (group, *entry)
        for group, samples in groups.items()
        for entry in Counter(samples).items()
    ]
    df = create_df(
        spark, "g int, x bigint, n bigint", [*histogram, (0, None, 50), (999, None, 1)]
    )
    expected = [
        (group, float(statistics.median(samples))) for group, samples in groups.items()
    ]
    assert_rows(ordering.compute_histogram_median(df, ["g"], "x", "n"), expected)


@pytest.mark.parametrize(
    ("values", "scale", "expected"),
    [
        ([10, 20, 50], Scale(), [1, 2, 5]),
        ([7, 7], Scale(), [3, 3]),
        ([0], Scale(tie=1), [1]),
        ([0.1 + 0.2, 0.3], Scale(), [3, 3]),
        ([10, 20, math.inf, None, math.nan], Scale(), [1, 5]),
        ([10, 20, 50], Scale(reversed=("x",)), [4, 3, 0]),
        ([7, 7], Scale(reversed=("x",)), [3, 3]),
        ([0, 9, 99, -1], Scale(logged=("x",)), [1, 3, 5, None]),
        ([10, 20, 50], Scale(low=0), [0, 1.25, 5]),
    ],
)
def test_scaling(spark, values, scale, expected):
    df = create_df(
        spark,
        "g string, k int, x double",
        [("a", key, value) for key, value in enumerate(values)],
    )
    scores = [
        ("a", key, None if score is None else float(score))
        for key, score in enumerate(expected)
    ]
    assert_rows(scale_within_cohort(df, ["g"], ["x"], scale), scores)
    assert_rows(scale_within_cohort(df, [], ["x"], scale), scores)


def test_scales_cohorts_independently_and_drops_null_cohort_rows(spark):
    df = create_df(
        spark, "g string, x double", [("a", 1), ("a", 2), ("b", 100), (None, 5)]
    )
    assert_rows(
        scale_within_cohort(df, ["g"], ["x"]), [("a", 1.0), ("a", 5.0), ("b", 3.0)]
    )
    with pytest.raises(ValueError, match="typo"):
        scale_within_cohort(df, ["g"], ["x"], Scale(logged=("typo",)))


def test_scale_accepts_string_or_list_and_requires_ascending_bounds():
    assert Scale(reversed="gap") == Scale(reversed=["gap"])
    with pytest.raises(ValueError, match="ascend"):
        Scale(low=5, high=1)


def test_trimming_iterates_until_convergence(spark):
    # Each outlier masks the next smaller one, so three iterations remove one value each.
    values = [float(value % 5) for value in range(40)] + [1e2, 1e4, -1e6]
    rows = (
        [("layered", value) for value in values]
        + [("flat", 0.1)] * 30
        + [("single", 9.0)]
    )
    assert_rows(
        compute_trimmed_bounds(
            create_df(spark, "g string, x double", rows), ["g"], "x", 3, 1e-6
        ),
        [
            ("layered", 43, 40, 0.0, 4.0),
            ("flat", 30, 30, 0.1, 0.1),
            ("single", 1, 1, 9.0, 9.0),
        ],
    )


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    star_edges = [(999, leaf) for leaf in range(300, 400)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges, (500, 500), (501, None)]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in [*range(301, 400), 999]
    ]
    assert_rows(
        connected_components(create_df(spark, "a int, b int", edges), "a", "b"),
        expected,
    )


def brute_force_neighbours(points, k):
    return [
        (key, rank, other_key, distance)
        for key, *coords in points
        for rank, (distance, other_key) in enumerate(
            sorted(
                (
                    math.sqrt(sum((a - b) ** 2 for a, b in zip(coords, other_coords))),
                    other_key,
                )
                for other_key, *other_coords in points
                if other_key != key
            )[:k],
            start=1,
        )
    ]


def test_neighbours_are_exact_with_clusters_duplicates_ties_and_outliers(spark):
    rng = random.Random(0)
    vectors = (
        [(rng.gauss(0, 1), rng.gauss(0, 3), rng.gauss(0, 0.1)) for _ in range(200)]
        + [(rng.randrange(4), rng.randrange(4), 9) for _ in range(60)]
        + [(0.5, 0.5, 0)] * 130
        + [(1e3, 0, 0), (0, -1e3, 0)]
    )
    points = [
        (f"p{index}", *map(float, vector)) for index, vector in enumerate(vectors)
    ]
    df = create_df(spark, "k string, x double, y double, z double", points)
    neighbours = find_nearest_neighbours(df, "k", ["x", "y", "z"], 5, cell_size=24)
    assert_rows(neighbours, brute_force_neighbours(points, 5))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_neighbours_include_all_other_points_when_fewer_than_k(spark, size):
    points = [(index, float(index**2)) for index in range(size)]
    neighbours = find_nearest_neighbours(
        create_df(spark, "k bigint, x double", points), "k", ["x"], 5
    )
    assert_rows(neighbours, brute_force_neighbours(points, 5))


def test_with_previous_value_distributes_same_key_and_timestamp_across_partitions(
    spark,
):
    df = spark.range(9_000).selectExpr(
        "'a' AS k", "sign(id) AS t", "IF(id = 0, 'first', NULL) AS v", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_previous_value(df, ["k"], ["t"], "v", "before").where(
            "before = 'first'"
        )
        partition_sizes = [
            count for _, count in result.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_999 and max(partition_sizes) < 5_000
