"""Conform tables from upstream systems to the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creatorgauge.operators.joins import union_by_name
from creatorgauge.sources.schemas import COLUMNS

_ID_COLUMNS = ("acnt_id", "media_id", "ig_user_id")
_FLOATING_TYPES = ("float", "double")


class SchemaError(ValueError):
    """Raised when an input is missing a required column or stores one in a lossy type."""


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lacks the column {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    table: str,
    description: str | None = None,
    passthrough_columns: Iterable[str] = (),
) -> DataFrame:
    """Select and cast the declared columns of `table`, keeping `passthrough_columns` unchanged.

    The table's first column is its key and is required; other missing columns are filled with null.
    NaN, infinity and floating-point values outside the bigint range also become null. Integer IDs
    are cast to decimal strings. Floating-point IDs are rejected because they have lost precision.
    """
    declared_types = COLUMNS[table]
    actual_types = dict(df.dtypes)
    description = description or table
    require_columns(df, list(declared_types)[:1], description)
    for name in _ID_COLUMNS:
        if actual_types.get(name) in _FLOATING_TYPES:
            raise SchemaError(
                f"{description} holds {name} as {actual_types[name]}, which drops digits"
            )

    def build_source_expr(name: str) -> str:
        if name not in actual_types:
            return "NULL"
        return (
            f"IF(abs({name}) < {2**63}D, {name}, NULL)"
            if actual_types[name] in _FLOATING_TYPES
            else name
        )

    return df.selectExpr(
        *[
            f"CAST({build_source_expr(name)} AS {dtype}) AS {name}"
            for name, dtype in declared_types.items()
        ],
        *passthrough_columns,
    )


def union_feeds(
    spark: SparkSession, table: str, feed_paths: Mapping[str, str]
) -> DataFrame:
    """Read each feed's Parquet files with their own schema, then conform and union them."""
    return union_by_name(
        conform_to_schema(
            spark.read.parquet(path), table, f"{table} of feed {feed}"
        ).withColumn("feed", lit(feed))
        for feed, path in feed_paths.items()
    )
