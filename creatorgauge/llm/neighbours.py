"""Pair each row with the next row in sort order, without a global window."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    get,
    lead,
    lit,
    lpad,
    nvl,
    pmod,
    posexplode_outer,
    split,
    substring,
    when,
)

from creatorgauge.llm.columns import text_bytes, text_or_empty

# These affect only how the work is partitioned, not the result.
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 50_000
_DRAWN_PER_BLOCK = 16


def _place() -> Column:
    """Build a short string sort key that orders by ID, nulls first, and then by the first bytes of the text."""
    unsigned_hex = lpad(
        F.hex(col("doc_id").cast("long").bitwiseXOR(lit(-(2**63)))), 16, "0"
    )
    return concat(nvl(unsigned_hex, lit("-")), F.hex(substring(text_bytes(), 1, 16)))


def _compute_block_boundaries(docs: DataFrame) -> list[str]:
    """Sample `place` values, including the minimum, that range-partition the rows into similar-sized blocks."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(_BLOCKS_PER_PARTITION * n_partitions, _MAX_BLOCKS) * _DRAWN_PER_BLOCK
    )
    keys = docs.select("place")
    sampled = keys.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0).union(
        keys.orderBy("place").limit(1)
    )
    return sorted({row.place for row in sampled.collect()})[::_DRAWN_PER_BLOCK]


def _assign_blocks(boundaries: list[str]) -> Column:
    """Return a row's block, found by binary search, plus the previous block if the row is on a boundary."""
    boundary_array = split(lit(",".join(boundaries)), ",")
    sort_key = col("place")

    def search_step(block: Column, step: Column) -> Column:
        return when(
            get(boundary_array, block + step) <= sort_key, block + step
        ).otherwise(block)

    index = aggregate(
        lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]),
        lit(0),
        search_step,
    )
    prev_index = pmod(index - 1, lit(max(len(boundaries), 1)))
    return when(
        get(boundary_array, index) == sort_key, array(index, prev_index)
    ).otherwise(array(index))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return sorted rows with `doc_id`, `text` and `next_text`, plus boundary row copies flagged as `visitor`.

    Rows are ordered by ID, nulls first, and then by text. The last row wraps around to the first. Null text
    is treated as empty. The texts are shuffled once, into blocks. The first row of each block is copied to
    the end of the previous block, so every original row is followed by its successor within its partition.
    """
    df = docs.select("doc_id", text_or_empty().alias("text"), _place().alias("place"))
    assigned = df.select(
        "*",
        posexplode_outer(_assign_blocks(_compute_block_boundaries(df))).alias(
            "visitor", "block"
        ),
    )
    sort_cols = ["visitor", "place", "text"]
    paired = assigned.withColumn(
        "next_text", lead("text").over(Window.partitionBy("block").orderBy(*sort_cols))
    )
    return paired.sortWithinPartitions("block", *sort_cols).select(
        "doc_id", "text", "next_text", "visitor"
    )


def with_next_value(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Add the next row's `column` as `next_<column>` in a `with_next_text` partition, and drop `visitor` rows."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        paired = rows[:-1].append_column(f"next_{column}", rows[column][1:])
        pending = [rows[-1:]]
        yield paired.filter(pc.equal(paired["visitor"], 0))
