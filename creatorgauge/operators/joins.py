"""Skew-tolerant joins for data in which one key holds a large share of the rows.

None of them forces a broadcast. Spark broadcasts a side when its size is below the session's
threshold; otherwise, these functions keep the shuffle partitions balanced.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# A key with more rows than this is salted across multiple tasks.
HOT_KEY_ROWS = 20_000
# Only the largest keys are salted. Any remaining skew is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 1_000
# Shards are hash-partitioned across tasks, so many are needed to balance the load.
MIN_SHARDS, MAX_SHARDS = 64, 4_096

# An aggregation holds all of a task's groups in memory, at a few hundred bytes each.
GROUPED_ROWS_PER_TASK = 250_000

# When estimating key sizes, sample about this many rows from a key at the hot-key threshold.
_ROWS_PER_ESTIMATE = 100


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregated(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join `df` to a DataFrame aggregated by `keys`, letting Spark split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and an aggregate
    already partitioned by the join keys is not reshuffled. Adding a hash of the keys to the join
    forces that shuffle. It also speeds up the sort, since long ids share a common prefix.
    The join is lazy and reads `df` once.
    """
    left_types = dict(df.dtypes)
    right_types = dict(agg_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot look up {key} of type {left_types[key]} among {right_types[key]}"
            )
    key_hash = F.hash(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = agg_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


class _HotKeys(NamedTuple):
    condition: Column
    shards: int


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int
) -> _HotKeys | None:
    """Detect hot keys by sampling. The estimate affects only partitioning, never the join result."""
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _ROWS_PER_ESTIMATE / hot_rows)
    largest_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .agg((count("*") / fraction).alias("size"))
        .where(f"size > {hot_rows}")
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )
    if not largest_keys:
        return None
    num_shards = min(
        max(math.ceil(largest_keys[0].size / hot_rows), MIN_SHARDS), MAX_SHARDS
    )
    return _HotKeys(key_hash.isin([key.key_hash for key in largest_keys]), num_shards)


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = GROUPED_ROWS_PER_TASK
) -> DataFrame:
    """Repartition to about `rows_per_task` rows per task before aggregating by nearly unique `keys`.

    Spark would otherwise run a partial aggregation in each scan task. With high-cardinality keys,
    that barely reduces the data and holds the task's whole input in memory. Hot keys are salted by
    source partition, so their rows are combined only after partial aggregation. This requires a
    count and a pass over the key columns, so `rows` should be materialized.
    """
    num_partitions = math.ceil(rows.count() / rows_per_task)
    if num_partitions <= 1:
        return rows
    hot_keys = _find_hot_keys(rows, keys, rows_per_task)
    salt = [when(hot_keys.condition, spark_partition_id())] if hot_keys else []
    return rows.repartition(num_partitions, *keys, *salt)


def _salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    spread_by: str,
    hot_keys: _HotKeys,
    multiplying: bool = False,
) -> DataFrame:
    # Salting with the partition id also distributes exact duplicates. Unlike a random salt, it is
    # deterministic across task retries.
    num_shards = when(hot_keys.condition, hot_keys.shards).otherwise(1)
    salted = rows.withColumn(
        "_shard", pmod(F.hash(spread_by, spark_partition_id()), num_shards)
    )
    replicated = other.withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    if multiplying:
        salted, replicated = (
            side.repartition(hot_keys.shards, *keys, "_shard")
            for side in (salted, replicated)
        )
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    *,
    spread_by: str,
    hot_rows: int = HOT_KEY_ROWS,
    multiplying: bool = False,
) -> DataFrame:
    """Join `rows` to `other`, salting the hot keys of `rows` by the `spread_by` column.

    Only rows of `other` that match a hot key are replicated. Detecting hot keys takes an extra pass
    over the key columns, so `rows` should be materialized; use `join_aggregated` for costlier inputs.
    Set `multiplying` for high fan-out joins to prevent small input partitions from being coalesced.
    """
    hot_keys = _find_hot_keys(rows, keys, hot_rows)
    if hot_keys is None:
        return rows.join(other, list(keys), how)
    return _salted_join(rows, other, keys, how, spread_by, hot_keys, multiplying)


def skewed_left_join(
    rows: DataFrame,
    skewed_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join to a right side that may have hot keys, which Spark cannot split by itself.

    Hot keys always have a match on the right, so they can be handled by a salted inner join.
    """
    skewed_df = skewed_df.dropna(subset=list(keys))
    hot_keys = _find_hot_keys(skewed_df, keys, hot_rows)
    if hot_keys is None:
        return rows.join(skewed_df, list(keys), "left")
    unsalted_result = rows.where(~hot_keys.condition).join(
        skewed_df.where(~hot_keys.condition), list(keys), "left"
    )
    salted_result = _salted_join(
        skewed_df.where(hot_keys.condition),
        rows.where(hot_keys.condition),
        keys,
        "inner",
        spread_by,
        hot_keys,
    )
    return unsalted_result.unionByName(salted_result)
