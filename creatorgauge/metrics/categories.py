"""Content categories assigned to accounts by the labeller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorgauge.operators.dedupe import get_first_row_per_key

UNLABELLED = "unlabelled"


def get_account_labels(category_labels: DataFrame) -> DataFrame:
    """Return `main_category` and `top_3_category` per labelled account, keeping the first in sort order on conflict."""
    labelled_df = category_labels.dropna(subset=["acnt_id", "main_category"])
    return get_first_row_per_key(
        labelled_df, ["acnt_id"], ["main_category", "top_3_category"]
    )


def get_main_categories(category_labels: DataFrame, key: str = "acnt_id") -> DataFrame:
    """Return the minimum `main_category` per labelled account, or per handle with `key="acnt_nm"`."""
    return (
        category_labels.dropna(subset=[key, "main_category"])
        .groupBy(key)
        .agg(F.min("main_category").alias("main_category"))
    )
