"""Nearest-neighbour search and clustering of linked creators by audience engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from creatorgauge.metrics.cleaning import REACTIONS
from creatorgauge.operators.neighbours import find_nearest_neighbours
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables

ENGAGEMENT_COUNTERS = [*REACTIONS, "reach_cnt"]
FEATURE_COLUMNS = [name.replace("_cnt", "_level") for name in ENGAGEMENT_COUNTERS]

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
# K-means converges once no centroid moves by more than this many standard deviations.
_CENTROID_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def build_engagement_features(post_insights: DataFrame) -> DataFrame:
    """Return ln(1 + mean) of each engagement counter for accounts that have all five."""
    log_means = [
        expr(f"log1p(avg({name}) FILTER (WHERE {name} >= 0)) AS {name}")
        for name in ENGAGEMENT_COUNTERS
    ]
    return post_insights.groupBy("acnt_id").agg(*log_means).dropna()


def lookalike_creators(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Find each linked creator's nearest neighbours by audience engagement, nearest first.

    These are substitutes for a creator who is unavailable for a campaign. The search is exact.
    """
    engagement = build_engagement_features(open_tables(spark, source)["post_insights"])
    return find_nearest_neighbours(engagement, "acnt_id", ENGAGEMENT_COUNTERS, limit)


def creator_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster linked creators by reach and by engagement relative to reach.

    Segments are data-driven peer groups, unlike the manually defined tiers and categories.
    `reach_level` is log reach, and the other features are reactions relative to it. K-means
    runs on the standardised features.
    """
    engagement = build_engagement_features(open_tables(spark, source)["post_insights"])
    log_ratios = [f"{name} - reach_cnt" for name in REACTIONS]
    features = materialize(
        engagement.selectExpr("acnt_id", *log_ratios, "reach_cnt").toDF(
            "acnt_id", *FEATURE_COLUMNS
        )
    )

    stats = features.selectExpr(
        *[f"struct(avg({name}), stddev_pop({name}))" for name in FEATURE_COLUMNS]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    # MLlib fails if initialisation finds fewer than k centroids, so cap k at the number of distinct
    # points and run one initialisation step per cluster.
    k = features.select(*scaled_cols).distinct().limit(segments).count()
    k_means = KMeans(
        k=k, initSteps=k, seed=0, tol=_CENTROID_TOLERANCE, maxIter=_MAX_ITERATIONS
    )
    return (
        k_means.setPredictionCol("segment")
        .fit(vectors)
        .transform(vectors)
        .drop("features")
    )
