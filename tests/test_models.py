"""Test models for holdout performance, label leakage and handling of very small datasets."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from creatorgauge.models import campaign_orders, captions, hidden_likes, similarity
from creatorgauge.models.training import fit_count_model
from creatorgauge.sources.tables import open_tables
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.1")


def test_caption_classifier_beats_majority_class_baseline(spark, sample):
    result = captions.category_from_captions(spark, sample).toPandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    baseline = (test.main_category == train.main_category.mode()[0]).mean()
    assert len(test) >= 200
    assert (test.main_category == test.predicted_category).mean() >= baseline + 0.3
    for prediction, top_3 in zip(result.predicted_category, result.predicted_top_3):
        assert top_3[0] == prediction and len(set(top_3)) == 3


def test_hidden_likes_model_beats_account_mean_baseline(spark, sample):
    result = hidden_likes.hidden_likes_model(spark, sample).toPandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    account_mean = test.acnt_id.map(train.groupby("acnt_id").like_cnt.mean()).fillna(
        train.like_cnt.mean()
    )
    baseline, error = (
        np.abs(np.log1p(prediction) - np.log1p(test.like_cnt)).mean()
        for prediction in (np.ceil(account_mean), test.predicted_likes)
    )
    assert len(test) >= 500 and error <= 0.5 * baseline
    assert (
        np.isfinite(result.predicted_likes).all()
        and (result.predicted_likes >= 0).all()
    )


def test_campaign_orders_model_beats_global_mean_baseline(spark, sample):
    result = campaign_orders.campaign_orders_model(spark, sample).toPandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    baseline, error = (
        np.sqrt(((log_prediction - np.log1p(test.actual_orders)) ** 2).mean())
        for log_prediction in (
            np.log1p(train.actual_orders).mean(),
            np.log1p(test.predicted_orders),
        )
    )
    assert len(test) >= 100 and error <= 0.6 * baseline
    assert (
        np.isfinite(result.predicted_orders).all()
        and (result.predicted_orders >= 0).all()
    )


@pytest.mark.parametrize(
    ("job", "table", "key", "label", "other_value"),
    [
        (
            captions.category_from_captions,
            "category_labels",
            "acnt_id",
            "main_category",
            "공예",
        ),
        (
            hidden_likes.hidden_likes_model,
            "post_insights",
            "media_id",
            "like_cnt",
            10**6,
        ),
        (
            campaign_orders.campaign_orders_model,
            "campaign_revenue",
            "acnt_nm",
            "total_order_cnt",
            10**6,
        ),
    ],
    ids=["captions", "hidden_likes", "campaign_orders"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, messy, job, table, key, label, other_value
):
    tables = open_tables(spark, messy)
    before = job(spark, tables).collect()
    holdout_keys = {row[key] for row in before if row.data_split == "test"}
    holdout_keys -= {row[key] for row in before if row.data_split == "train"}
    perturbed_label = when(col(key).isin(holdout_keys), other_value).otherwise(
        col(label)
    )
    after = job(
        spark,
        tables.replacing(**{table: tables[table].withColumn(label, perturbed_label)}),
    )
    prediction_col = after.columns[-1]
    assert holdout_keys and all(row[prediction_col] is not None for row in before)
    expected = [(row.acnt_id, row[key], row[prediction_col]) for row in before]
    assert_rows(after.select("acnt_id", key, prediction_col), expected)


@pytest.mark.parametrize(
    ("key", "expected"), [("10", [None] * 3), ("12", [["푸드"], 4.0, 6.0])]
)
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, key, expected):
    # One synthetic creator, whose id assigns them to either the test split or the training split.
    attributes = {
        "acnt_id": key,
        "media_id": key,
        "acnt_nm": "ann",
        "media_cn": "!",
        "main_category": "푸드",
    }
    rows = [
        {
            **attributes,
            "like_cnt": 4,
            "total_order_cnt": 6,
            "iso_year": 2025,
            "iso_week": 1,
        }
    ]
    table_names = (
        "accounts",
        "posts",
        "post_insights",
        "category_labels",
        "campaign_revenue",
    )
    folder = write_tables(tmp_path, **dict.fromkeys(table_names, rows))
    jobs = [
        captions.category_from_captions,
        hidden_likes.hidden_likes_model,
        campaign_orders.campaign_orders_model,
    ]
    for job, prediction in zip(jobs, expected):
        result = job(spark, folder)
        assert_rows(result.select(result.columns[-1]), [(prediction,)])


def test_campaign_orders_model_uses_old_posts_when_none_are_recent(spark, tmp_path):
    # Synthetic creators whose campaign order counts equal the like counts of their 2019 posts.
    rows = [
        {"acnt_id": f"{likes}2", "acnt_nm": str(likes), "like_cnt": likes}
        for likes in (9, 99, 999, 499)
    ]
    posts = [
        {**row, "media_id": row["acnt_id"], "iso_year": 2019, "iso_week": 1}
        for row in rows
    ]
    folder = write_tables(
        tmp_path,
        accounts=[{**row, "iso_year": 2025, "iso_week": 1} for row in rows],
        posts=posts,
        post_counters=posts,
        campaign_revenue=[
            {**row, "total_order_cnt": row["like_cnt"]} for row in rows[:3]
        ],
    )
    (unlabelled,) = (
        campaign_orders.campaign_orders_model(spark, folder)
        .where("data_split = 'unknown'")
        .collect()
    )
    assert unlabelled.predicted_orders == pytest.approx(499, rel=0.01)


def test_caption_classifier_retains_rare_words_in_large_vocabulary(spark, tmp_path):
    # Synthetic captions: two accounts share 100,000 words and differ only by one unique word each.
    shared_words = " ".join(map("".join, product("abcdefghij", repeat=5)))
    texts = {
        "2": f"{shared_words} noodles",
        "3": f"{shared_words} lipstick",
        "10": "noodles",
        "11": "lipstick",
    }
    posts = [{"acnt_id": account, "media_cn": text} for account, text in texts.items()]
    labels = [
        {"acnt_id": "2", "main_category": "푸드"},
        {"acnt_id": "3", "main_category": "뷰티"},
    ]
    result = captions.category_from_captions(
        spark, write_tables(tmp_path, posts=posts, category_labels=labels)
    )
    assert_rows(
        result.select("acnt_id", "predicted_category"), zip(texts, ["푸드", "뷰티"] * 2)
    )


@pytest.mark.parametrize(("varying", "expected"), [("id", [0, 1, 3]), ("0", [1, 1, 1])])
def test_count_model_handles_constant_features(spark, varying, expected):
    features = {
        "x": expr(varying),
        **{f"constant{index}": lit(0.0) for index in range(6)},
    }
    df = spark.range(3).withColumns(
        {**features, "data_split": lit("train"), "n": F.pow(2, "id") - 1}
    )
    predicted = df.select(fit_count_model(df, list(features), "n")).collect()
    assert [value for (value,) in predicted] == pytest.approx(expected, abs=0.01)


def test_lookalikes_match_brute_force_nearest_neighbours(spark, sample):
    rows = sorted(
        similarity.build_engagement_features(
            open_tables(spark, sample)["post_insights"]
        ).collect()
    )
    points = np.array([row[1:] for row in rows])
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = [
        (row.acnt_id, rank, rows[neighbour].acnt_id, float(row_distances[neighbour]))
        for row, row_distances in zip(rows, distances)
        for rank, neighbour in enumerate(
            np.argsort(row_distances, kind="stable")[:5], start=1
        )
    ]
    assert_rows(similarity.lookalike_creators(spark, sample), expected)


def test_segments_have_low_inertia_and_assign_accounts_to_nearest_centroid(
    spark, sample
):
    result = similarity.creator_segments(spark, sample).toPandas()
    features = result[similarity.FEATURE_COLUMNS].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(result.segment)) == list(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids[None], axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.98
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_segments_group_identical_accounts_and_exclude_incomplete_accounts(
    spark, tmp_path
):
    counters = dict.fromkeys(similarity.ENGAGEMENT_COUNTERS, 3)
    rows = [{"acnt_id": account, **counters} for account in "ab"]
    rows += [{"acnt_id": account, **counters, "like_cnt": -9} for account in "ac"]
    result = similarity.creator_segments(
        spark, write_tables(tmp_path, post_insights=rows)
    )
    assert_rows(
        result, [(account, 0.0, 0.0, 0.0, 0.0, float(np.log(4)), 0) for account in "ab"]
    )


@pytest.mark.parametrize(
    ("likes", "used"), [([1, 1, 50, 50], 2), ([1, 2, 3], 3), ([1, 2, 3, 4, 10**12], 5)]
)
def test_small_input_yields_one_segment_per_distinct_point(
    spark, tmp_path, likes, used
):
    counters = dict.fromkeys(similarity.ENGAGEMENT_COUNTERS, 3)
    rows = [
        {**counters, "acnt_id": str(index), "like_cnt": count}
        for index, count in enumerate(likes)
    ]
    result = similarity.creator_segments(
        spark, write_tables(tmp_path, post_insights=rows)
    ).collect()
    assert len(result) == len(likes) and {row.segment for row in result} == set(
        range(used)
    )
