"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from creatorgauge.operators.joins import JoinType, join_aggregated

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes texts with a duplicate or null `doc_id`."""
    # Persisted keys have nullable fields. Any other type would need a cast in the join, causing an extra shuffle.
    return struct("doc_id", xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `body` references it for every element of an array."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update `text`, and `n_chars` if present, in rows where `new_text` is not null."""
    temp_column = unique_column_name(docs, "changed")
    updates = {"text": coalesce(temp_column, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(temp_column), "n_chars")
    return docs.withColumn(temp_column, new_text).withColumns(updates).drop(temp_column)


def join_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str, how: JoinType = "left"
) -> DataFrame:
    """Add column `name` from `lookup_df` (one `value` per `key`), avoiding name collisions in the join."""
    joined_df = join_aggregated(
        df.select(key.alias("key"), struct("*").alias("row")), lookup_df, ["key"], how
    )
    return joined_df.select(
        col("row").withField(name, col("value")).alias("row")
    ).select("row.*")
