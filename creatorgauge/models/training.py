"""Shared helpers for supervised models: the train/test split and log-scale regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, expr, greatest, least, lit, log1p

IS_TRAINING = "data_split = 'train'"

# A small ridge penalty keeps the fit stable when features are nearly collinear.
_RIDGE_PENALTY = 1e-4
# Approximately ln of the maximum bigint; keeps extreme extrapolations finite.
_MAX_LOG_COUNT = 43.0


def data_split(id_col: str, label_col: str, unlabelled_split: str) -> Column:
    """Assign labelled rows to "test" if their id ends in 0 or 1 (about 20%), and to "train" otherwise.

    The split depends only on the id, so it is stable across runs. Unlabelled rows get `unlabelled_split`.
    """
    return expr(
        f"""CASE WHEN {label_col} IS NULL THEN '{unlabelled_split}'
                 WHEN right({id_col}, 1) IN ('0', '1') THEN 'test' ELSE 'train' END AS data_split"""
    )


def fit_count_model(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Fit ln(1 + `target_col`) on the training rows and return the predicted count as an expression.

    Counts span orders of magnitude, and the log scale gives small and large accounts equal weight.
    `feature_cols` must be finite in every row. The prediction is null if there are no training rows.
    """
    train_df = df.where(IS_TRAINING).withColumn("label", log1p(target_col))
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if not row_count:
        return lit(None).cast("double")
    if min_label == max_label:
        return expm1(lit(min_label))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(vectors)
    terms = [
        col(name) * weight
        for name, weight in zip(feature_cols, model.coefficients.toArray().tolist())
    ]
    log_prediction = sum(terms, lit(model.intercept))
    return expm1(greatest(least(log_prediction, lit(_MAX_LOG_COUNT)), lit(0.0)))
