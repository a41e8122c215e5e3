"""Tables of vectors, with the columns `vec_id` and `embedding`, as matrices inside tasks.

A vector is usable if it has the table's dimension and only finite entries. Others take no part in
any fit, and get a null result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    floor,
    lit,
    transform,
    when,
)

from creatorgauge.llm.batches import Columns, batch_udf, map_batches

# Sums of the squares of larger entries would not be finite.
LARGEST_ENTRY = 1e140
# Integer entries have 64 bits, of which one is kept free for offsets and rounding.
LARGEST_INTEGER = 2**62


def is_within_limit(limit: float = LARGEST_ENTRY) -> Column:
    """Whether `embedding` has entries, and all are numbers of at most this size. Never null."""
    entries = col("embedding").cast("array<double>")
    # Unlike a lambda over the entries, these are compiled. A search that fails is null if any entry is.
    numbers = ~array_contains(entries, float("nan"))
    bounded = (array_min("embedding") >= -float(limit)) & (
        array_max("embedding") <= float(limit)
    )
    return coalesce(numbers & bounded, lit(False))


def is_valid_vector(dimension: int, limit: float = LARGEST_ENTRY) -> Column:
    return is_within_limit(limit) & (array_size("embedding") == dimension)


def infer_dimension(vectors: DataFrame) -> int:
    """The commonest length of the finite vectors, the least of equally common ones; 0 if there are none."""
    lengths = (
        vectors.where(is_within_limit())
        .groupBy(array_size("embedding").alias("length"))
        .count()
    )
    commonest = lengths.orderBy(desc("count"), "length").first()
    return commonest.length if commonest else 0


def to_fixed_point(scale: int, offset: int = 0) -> Column:
    """`embedding` as the integers floor(scale * entry) + offset. An entry that is not finite or too large is null."""

    def convert(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return when(F.abs(scaled) <= float(LARGEST_INTEGER), floor(scaled) + offset)

    return transform("embedding", convert)


def as_matrix(vectors: pa.Array, dimension: int, dtype: type) -> np.ndarray:
    """The vectors that are not null, one to a row."""
    rows = len(vectors) - vectors.null_count
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(rows, dimension)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def null_safe_udf(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable:
    """A column function whose `function` sees only the values that are not null. The others stay null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            missing = values.is_null().to_numpy(zero_copy_only=False)
            yield function(values.drop_null()).take(
                pa.array(np.cumsum(~missing) - 1, mask=missing)
            )

    return batch_udf(run, returns)


def sum_over_blocks(
    vectors: DataFrame,
    dimension: int,
    term: Callable[[np.ndarray], np.ndarray],
    dtype: type = np.float64,
) -> np.ndarray:
    """The sum of `term` over all blocks of usable `vectors`, as doubles or as 64-bit integers.

    `term` gives an array of the same shape for any block, an empty one too. Each task adds up its
    own blocks, the cluster adds up the tasks cell by cell, and only that one array is collected.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.ravel(
            sum(
                term(as_matrix(batch["embedding"], dimension, dtype))
                for batch in batches
            )
        )
        cells = np.flatnonzero(total)
        yield {"cell": cells, "value": total[cells].astype(dtype)}

    kind = "long" if dtype is np.int64 else "double"
    partial_sums = map_batches(
        vectors.select("embedding"), add_up, f"cell long, value {kind}"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros_like(term(np.empty((0, dimension), dtype)))
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result
