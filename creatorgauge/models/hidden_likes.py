"""Impute like counts that creators have hidden."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from creatorgauge.metrics import standing
from creatorgauge.models.training import IS_TRAINING, data_split, fit_count_model
from creatorgauge.operators.joins import salted_join
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables

# Log-scale proxies for a post's likes, most predictive first. Zero views only mean that views
# were not counted yet. The last proxy is never null and represents the account's baseline.
PROXY_FEATURES = {
    "reach": "log1p(reach_cnt)",
    "views": "log1p(nullif(views_cnt, 0))",
    "saves": "log1p(save_cnt)",
    "comments": "log1p(cmnt_cnt)",
    "shares": "log1p(share_cnt)",
    "account": "0D",
}
# Prior weight, in posts, used to shrink each account's offset towards the global offset.
PRIOR_POSTS = 0.5


def _with_estimates(posts: DataFrame) -> DataFrame:
    """Add one estimate of ln(1 + likes) per proxy: its value plus the account's smoothed mean offset.

    Offsets are computed from training posts only. A null proxy falls back to the best available estimate.
    """
    offsets = {
        name: f"log1p(like_cnt) - {proxy}" for name, proxy in PROXY_FEATURES.items()
    }
    train_df = posts.where(IS_TRAINING)
    priors = train_df.selectExpr(
        *[f"coalesce(avg({offsets[name]}), 0) AS {name}" for name in PROXY_FEATURES]
    ).first()

    def build_offset_sql(name: str) -> str:
        total = f"coalesce(sum({offsets[name]}), 0) + {PRIOR_POSTS * priors[name]}D"
        return f"({total}) / (count({offsets[name]}) + {PRIOR_POSTS}D) AS {name}"

    account_offsets = train_df.groupBy("acnt_id").agg(
        *[expr(build_offset_sql(name)) for name in PROXY_FEATURES]
    )
    estimates = {
        name: expr(f"{proxy} + coalesce({name}, {priors[name]}D)")
        for name, proxy in PROXY_FEATURES.items()
    }
    return (
        salted_join(posts, account_offsets, ["acnt_id"], "left", spread_by="media_id")
        .withColumns(estimates)
        .withColumns({name: coalesce(name, *PROXY_FEATURES) for name in PROXY_FEATURES})
    )


def hidden_likes_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each post's likes from its other counters, which outperforms imputing the account mean.

    A regression combines the per-counter estimates. It is fitted on the "train" split only, so the
    error on the "test" split estimates the error on "hidden" posts.
    """
    posts = materialize(
        standing.dedupe_insight_posts(open_tables(spark, source)["post_insights"])
    )
    posts = posts.select("*", data_split("media_id", "like_cnt", "hidden"))
    post_cols = ["acnt_id", "media_id", "data_split", "like_cnt"]
    dataset = materialize(_with_estimates(posts).select(*post_cols, *PROXY_FEATURES))
    prediction = fit_count_model(dataset, list(PROXY_FEATURES), "like_cnt")
    return dataset.select(*post_cols, prediction.alias("predicted_likes"))
