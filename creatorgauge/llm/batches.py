"""Helpers for processing size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Processing a text batch takes several times its size in memory, too much for small executors at Spark's 64 MB default.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"
# For smaller groups, releasing memory reclaims too little to justify the overhead.
_LARGE_GROUP_BYTES = 1 << 20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. It must remain set because Spark only reads it at execution time."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)


def _release_memory() -> None:
    """Return unused memory to the OS. Spark reuses Python workers, which would otherwise keep their peak allocation."""
    pa.default_memory_pool().release_unused()
    # malloc_trim shrinks the heap and is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _release_memory_after(results: Iterable) -> Iterator:
    yield from results
    _release_memory()


def batch_udf(func: Callable, return_type: str) -> Callable:
    """Create a UDF from a function that maps Arrow arrays, or an iterator of them, to Arrow arrays."""
    _set_default_batch_limit(SparkSession.active())

    @wraps(func)
    def wrapper(
        *columns: pa.Array | Iterator[pa.Array],
    ) -> pa.Array | Iterator[pa.Array]:
        result = func(*columns)
        if isinstance(result, Iterator):
            return _release_memory_after(result)
        _release_memory()
        return result

    return arrow_udf(wrapper, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of rows, as name-to-column mappings."""
    _set_default_batch_limit(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        return _release_memory_after(results)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group, producing any number of rows. The caller must ensure group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        if group.get_total_buffer_size() >= _LARGE_GROUP_BYTES:
            _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries after every `target_bytes` of the `text` column, which must be non-null."""
    for batch in batches:
        starts = run_starts(
            concat_bytes(batch["text"])[1][:-1] // target_bytes
        ).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array without copying the data."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.zeros(len(sorted_columns[0]), bool)
    is_run_start[:1] = True
    for column in sorted_columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) pairs into ranges with stride `step`, returning flat arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
    values = (starts - step * (counts.cumsum() - counts))[range_indices]
    values += np.arange(0, step * len(range_indices), step)
    return range_indices, values
