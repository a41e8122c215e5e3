"""Classify creators into categories based on their captions."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode_outer,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from creatorgauge.functions.text import tokenise_caption
from creatorgauge.metrics import categories
from creatorgauge.models.training import IS_TRAINING, data_split
from creatorgauge.sources.scratch import materialize
from creatorgauge.sources.tables import Source, open_tables

# Number of hash buckets for words, which bounds the vocabulary size of any one account.
WORD_BUCKETS = 2**18
# Limit the category count because the model is sent to every task and takes up to 2 MB per category.
MAX_CATEGORIES = 200


def _hash_caption_words(posts: DataFrame) -> DataFrame:
    """Return the distinct hashed caption words for each account that has a caption.

    Deduplicating words keeps a recurring hashtag, or a post listed every week, from dominating.
    """
    bucket = pmod(F.hash(lower("word")), lit(WORD_BUCKETS))
    return (
        posts.where("acnt_id IS NOT NULL AND media_cn <> ''")
        .select("acnt_id", "media_cn")
        .distinct()
        .withColumn("word", explode_outer(tokenise_caption("media_cn")))
        .select("acnt_id", bucket.alias("bucket"))
        .distinct()
        .groupBy("acnt_id")
        .agg(collect_list(col("bucket").cast("string")).alias("words"))
    )


def _with_top_categories(accounts: DataFrame, count: int) -> DataFrame:
    """Add `predicted`: the top `count` categories from multinomial naive Bayes, most likely first."""
    train_df = accounts.where(IS_TRAINING)
    classes = sorted(
        name
        for (name,) in train_df.select("main_category")
        .distinct()
        .take(MAX_CATEGORIES + 1)
    )
    if len(classes) > MAX_CATEGORIES:
        raise ValueError(f"the labels name more than {MAX_CATEGORIES} categories")
    if len(classes) < 2:
        return accounts.withColumn(
            "predicted", lit(classes or None).cast("array<string>")
        )

    class_names = lit(classes)
    # Use only observed buckets as features; smoothing empty ones would bias against small categories.
    vectoriser = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=WORD_BUCKETS
    )
    vectoriser_model = vectoriser.fit(train_df)
    labelled_df = train_df.withColumn(
        "label", array_position(class_names, col("main_category")) - 1
    )
    model = NaiveBayes().fit(vectoriser_model.transform(labelled_df))
    ranked_classes = sort_array(
        zip_with(
            vector_to_array(col("rawPrediction")),
            class_names,
            lambda score, name: struct(
                (-score).alias("unlikeliness"), name.alias("name")
            ),
        )
    )
    scored_df = model.transform(vectoriser_model.transform(accounts))
    return scored_df.withColumn("predicted", F.slice(ranked_classes["name"], 1, count))


def category_from_captions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each account's category from its captions, so unlabelled accounts can be assigned a peer group.

    The model is fitted on the "train" split only. Evaluate it by comparing `predicted_category`
    with `main_category` on the "test" split.
    """
    tables = open_tables(spark, source)
    accounts = materialize(
        _hash_caption_words(tables["posts"])
        .join(
            categories.get_main_categories(tables["category_labels"]), "acnt_id", "left"
        )
        .select("*", data_split("acnt_id", "main_category", categories.UNLABELLED))
    )
    return _with_top_categories(accounts, 3).selectExpr(
        "acnt_id",
        "data_split",
        "main_category",
        "get(predicted, 0) AS predicted_category",
        "predicted AS predicted_top_3",
    )
