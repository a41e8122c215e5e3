"""Mix sources to target weights by systematic sampling (Madow, 1949).

The documents of a source are assigned consecutive intervals, each as long as the document's expected
copy count. The intervals are shifted by one random offset, and a document is emitted once for every
integer in its interval. Its copy count is therefore the expected count rounded up or down. Because
documents are sorted by size, a source misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from creatorgauge.llm.columns import join_lookup_column, text_or_empty, split_words
from creatorgauge.operators.joins import HOT_KEY_ROWS, join_aggregated
from creatorgauge.operators.ordering import number_rows
from creatorgauge.sources.scratch import materialize, release

# Copy counts use fixed-point arithmetic so that sums are exact in any order.
_FIXED_POINT_SCALE = 1 << 24

# Adds a non-negative `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get `default`."""
    weight_cases = [
        when(col("source") == name, float(weight)) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted by code point with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [], [asc_nulls_last("source")], "place")
        weight = get(
            lit(list(map(float, cycle))), ((col("place") - 1) % len(cycle)).cast("int")
        )
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    A budget of `volume` times the total word count is split among the sources by weight. Each
    source is capped at `max_repeats` times its own word count.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the `target` word count of each `source`, based on its `source_size`.

    Any share above a source's cap is redistributed to the others by weight until no cap is exceeded.
    If every source with a positive weight reaches its cap, the mix falls short of the requested volume.
    """
    weighted = materialize(mixture.weights(sources))
    max_words = mixture.max_repeats * col("source_size")
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= words_per_weight * weight)
        capped_count, total, capped_words, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return weighted.withColumn(
                "target", least(max_words.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (mixture.volume * total - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def _compute_block_offsets(counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Map each block (`key`) to a `value` with its `start` offset and the `expected` copies per document.

    The running sums cover the blocks of one size and the sizes of one source, so both windows are small.
    """
    sources = counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    expected = F.round(
        zeroifnull(try_divide("target", "source_size")) * _FIXED_POINT_SCALE
    ).cast("long")
    plans = compute_source_targets(sources, mixture).select(
        struct("source").alias("key"),
        struct("source_size", "target", expected.alias("expected")).alias("value"),
    )
    block_plans = materialize(
        join_lookup_column(counts, struct("source"), plans, "plan")
    )
    span = col("count") * col("plan.expected")
    offset = pmod(xxhash64(lit(mixture.seed), "source"), lit(_FIXED_POINT_SCALE))
    preceding_span = _exclusive_running_sum(
        col("stretch"), Window.partitionBy("source").orderBy("size")
    )
    size_spans = block_plans.groupBy("source", "size").agg(F.sum(span).alias("stretch"))
    size_starts = size_spans.select(
        struct("source", "size").alias("key"), (offset + preceding_span).alias("value")
    )
    start = col("size_start") + _exclusive_running_sum(
        span, Window.partitionBy("source", "size").orderBy("part")
    )
    return join_lookup_column(
        block_plans, struct("source", "size"), size_starts, "size_start"
    ).select(
        col("block").alias("key"), col("plan").withField("start", start).alias("value")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_blocks(docs: DataFrame, carried: Column, seed: int) -> DataFrame:
    """Bucket the documents of each source and size by a random `rank`, into roughly one block per task."""
    size = array_size(split_words(text_or_empty()))
    rank = xxhash64(lit(seed), "doc_id", "text")
    bucket = shiftright(rank, 64 - _get_shuffle_partitions(docs).bit_length())
    # Matching the exact type of the materialized blocks lets the join and the following window share one shuffle.
    block = struct("source", size, bucket).cast(
        "struct<source: string, size: long, part: long>"
    )
    return docs.select(carried, block.alias("block"), rank.alias("rank"))


def _build_skew_predicate(counts: DataFrame) -> Column | None:
    """Return a predicate that matches skewed blocks, or None if there are none.

    Duplicate rows share a rank, which can make a block too large for one task. A skewed block holds
    more than two tasks' share of the rows, so there are fewer such blocks than tasks.
    """
    total_rows, max_block_rows = counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    limit = max(HOT_KEY_ROWS, 2 * total_rows // _get_shuffle_partitions(counts))
    block_hash = xxhash64("block")
    if max_block_rows <= limit:
        return None
    return block_hash.isin(
        [
            block
            for (block,) in counts.where(col("count") > limit)
            .select(block_hash)
            .collect()
        ]
    )


def _with_block_positions(
    blocks: DataFrame, offsets: DataFrame, is_skewed: Column | None
) -> DataFrame:
    """Join each document to its block's `offsets` and add its 1-based position in the block as `place`."""
    if is_skewed is None:
        position = row_number().over(Window.partitionBy("block").orderBy("rank"))
        return blocks.join(offsets, "block").withColumn("place", position)
    # Materialize the IDs so that ties between duplicates break the same way when a task is retried.
    skewed = materialize(
        blocks.where(is_skewed).withColumn("repeat", monotonically_increasing_id())
    )
    numbered = number_rows(skewed, ["block"], ["rank", "repeat"], "place").drop(
        "repeat"
    )
    release(skewed)
    non_skewed = _with_block_positions(blocks.where(~is_skewed), offsets, None)
    return non_skewed.unionByName(
        join_aggregated(numbered, offsets.where(is_skewed), ["block"])
    )


def _with_copy_counts(blocks: DataFrame, mixture: Mixture) -> DataFrame:
    counts = materialize(
        blocks.groupBy("block").count().select("block", "block.*", "count")
    )
    offsets = _compute_block_offsets(counts, mixture).selectExpr(
        "key AS block", "value.*"
    )
    interval_end = col("start") + col("place") * col("expected")
    copy_count = expr(
        f"reached DIV {_FIXED_POINT_SCALE} - (reached - expected) DIV {_FIXED_POINT_SCALE}"
    )
    positioned = _with_block_positions(blocks, offsets, _build_skew_predicate(counts))
    return positioned.withColumn("reached", interval_end).withColumn(
        "copies", copy_count.cast("int")
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and number of `copies`.

    A null source is treated like any other. A text without words is sampled at its source's rate,
    which is 0 if the whole source has no words. The plan depends on the rows and the seed, not on row
    order or partitioning. Duplicate rows are sampled individually, across multiple tasks if numerous.
    A very long text is counted and sampled whole, so its source may miss its target by that length.
    """
    sampled = _with_copy_counts(
        materialize(_assign_blocks(docs, col("doc_id"), mixture.seed)), mixture
    )
    return sampled.select(
        "doc_id", "block.source", "block.size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of `docs`, each replicated according to its copy count from `plan_mix`.

    The input is scanned twice and shuffled once. A heavily duplicated row requires a third scan.
    """
    sampled = _with_copy_counts(
        _assign_blocks(docs, struct("*").alias("row"), mixture.seed), mixture
    )
    return sampled.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )
