"""Product quantisation (Jegou, Douze and Schmid, 2011) with equal-average search (Guan and Kamel, 1992).

An integer vector is split into subvectors (`parts`), each stored as the one-byte index of the nearest
centroid among its codebook's `entries`. Two subvectors of width w whose sums differ by g have a squared
distance of at least g^2 / w. The search therefore scans centroids in order of their sums, moving outward
from the subvector's sum, and stops once this lower bound exceeds the best distance so far.

All arithmetic is exact, so the codes do not depend on how the rows are partitioned. Outliers whose
squares overflow 64 bits are compared as Python integers, which is slower. Training shuffles only each
task's partial sums per centroid, and collects only the codebooks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from creatorgauge.llm.batches import concat_bytes, split_bytes
from creatorgauge.llm.vectors import (
    LARGEST_INTEGER,
    as_lists,
    as_matrix,
    infer_dimension,
    null_safe_udf,
    sum_over_blocks,
    is_valid_vector,
)

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Centroids per strip. The search moves outward one strip at a time, comparing each with one matrix product.
STRIDE = 16
# Subvectors are summed as low and high digits in this base, so that large values cannot overflow a sum.
_BASE = 1 << 32


class NearestEntries(NamedTuple):
    """Per subvector: the nearest centroid's `index`, its squared `distance`, and the number of centroids `compared`."""

    index: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


def _magnitude(parts: np.ndarray) -> int:
    return int(np.abs(parts).max(initial=0))


def _max_int64_magnitude(width: int) -> int:
    """Return the magnitude up to which squared distances and squared differences of sums fit in 64 bits."""
    return 2**30 // width


def _select_integer_dtype(width: int, magnitude: int) -> type:
    return np.int64 if magnitude <= _max_int64_magnitude(width) else object


def _select_product_dtype(width: int, magnitude: int) -> type:
    """Prefer doubles, which multiply much faster than integers and are exact while all sums stay below 2^53."""
    return (
        np.float64
        if 4 * width * magnitude**2 < 2**53
        else _select_integer_dtype(width, magnitude)
    )


class EqualAverageSearch:
    """Finds the nearest centroid among the integer `entries`, breaking ties by lowest index."""

    def __init__(self, entries: np.ndarray, stride: int = STRIDE) -> None:
        self._entries = entries
        sums = entries.sum(axis=1, dtype=object)
        sum_order = np.argsort(sums, kind="stable")
        # Sort each strip by centroid index so that argmin breaks ties by lowest index.
        self._strips = [
            np.sort(sum_order[start : start + stride])
            for start in range(0, len(entries), stride)
        ]
        self._least = [min(sums[strip]) for strip in self._strips]
        self._greatest = [max(sums[strip]) for strip in self._strips]
        self._magnitudes = [_magnitude(entries[strip]) for strip in self._strips]

    def __call__(self, parts: np.ndarray) -> NearestEntries:
        """Find each subvector's nearest centroid. Outliers are searched separately to avoid slowing the rest."""
        outliers = np.abs(parts) > _max_int64_magnitude(parts.shape[1])
        if not outliers.any():
            return self._search(parts)
        merged = NearestEntries(
            *(np.zeros(len(parts), dtype) for dtype in (np.int64, object, np.int64))
        )
        for row_mask in (outliers.any(axis=1), ~outliers.any(axis=1)):
            for column, values in zip(merged, self._search(parts[row_mask])):
                column[row_mask] = values
        return merged

    def _search(self, parts: np.ndarray) -> NearestEntries:
        (count, width), magnitude = parts.shape, _magnitude(parts)
        max_magnitude = max([magnitude, *self._magnitudes])
        cast_parts = cache(parts.astype)
        int_dtype = _select_integer_dtype(width, max_magnitude)
        sums = cast_parts(int_dtype).sum(axis=1)
        squared_norms = np.square(cast_parts(int_dtype)).sum(axis=1)
        sentinel_distances = np.full(count, 4 * width * max_magnitude**2 + 1, int_dtype)
        best = NearestEntries(
            np.zeros(count, np.int64), sentinel_distances, np.zeros(count, np.int64)
        )

        def scan_strip(strip_id: int, rows: np.ndarray) -> np.ndarray:
            """Prune `rows` by the strip's distance lower bound, then compare and return the remaining rows."""
            gaps = np.maximum(
                np.maximum(
                    self._least[strip_id] - sums[rows],
                    sums[rows] - self._greatest[strip_id],
                ),
                0,
            )
            rows = rows[(gaps**2 + width - 1) // width <= best.distance[rows]]
            strip = self._strips[strip_id]
            dtype = _select_product_dtype(
                width, max(magnitude, self._magnitudes[strip_id])
            )
            centroids = self._entries[strip].astype(dtype)
            scores = np.square(centroids).sum(axis=1) - cast_parts(dtype)[rows] @ (
                2 * centroids.T
            )
            min_pos = scores.argmin(axis=1)
            min_score = scores[np.arange(len(rows)), min_pos]
            index = strip[min_pos]
            distance = squared_norms[rows] + (
                min_score if dtype is object else min_score.astype(np.int64)
            )
            best_distance = best.distance[rows]
            improved = (distance < best_distance) | (
                (distance == best_distance) & (index < best.index[rows])
            )
            best.index[rows[improved]], best.distance[rows[improved]] = (
                index[improved],
                distance[improved],
            )
            best.compared[rows] += len(strip)
            return rows

        strip_ids = range(len(self._strips))
        initial_strip = np.searchsorted(np.array(self._greatest[:-1], int_dtype), sums)
        initial_rows = [
            scan_strip(strip_id, np.flatnonzero(initial_strip == strip_id))
            for strip_id in strip_ids
        ]
        for scan_order in (strip_ids, reversed(strip_ids)):
            active_rows = np.empty(0, np.int64)
            for strip_id in scan_order:
                active_rows = np.concatenate(
                    [scan_strip(strip_id, active_rows), initial_rows[strip_id]]
                )
        return best


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors of a given `dimension`. `entries` has shape (parts, centroids, width).

    Vectors are zero-padded at the end if the dimension is not divisible by the number of parts. `scale`
    records the factor passed to `to_fixed_point`, so that later vectors can be converted the same way.
    """

    dimension: int
    entries: np.ndarray
    scale: int = 1

    @cached_property
    def _searches(self) -> list[EqualAverageSearch]:
        return [EqualAverageSearch(codebook) for codebook in self.entries]

    def nearest(self, block: np.ndarray) -> list[NearestEntries]:
        """Return the nearest centroids for a matrix of vectors, with one result per codebook."""
        return [
            search(parts)
            for search, parts in zip(
                self._searches, _split_subvectors(block, len(self.entries))
            )
        ]

    def assigned_totals(self, block: np.ndarray) -> np.ndarray:
        """Return the sums of the assigned subvectors followed by their count, per codebook, digit and centroid."""
        parts, codebook_size, width = self.entries.shape
        totals = np.zeros((parts, 2, codebook_size, width + 1), np.int64)
        for (low_sums, high_sums), nearest, values in zip(
            totals, self.nearest(block), _split_subvectors(block, parts)
        ):
            low = np.pad(values, [(0, 0), (0, 1)], constant_values=1)
            if _magnitude(values) >= _BASE // 2:
                high = (low + _BASE // 2) // _BASE
                np.add.at(high_sums, nearest.index, high)
                low -= high * _BASE
            np.add.at(low_sums, nearest.index, low)
        return totals


def _subvector_width(dimension: int, parts: int) -> int:
    return max(-(-dimension // parts), 1)


def _split_subvectors(block: np.ndarray, parts: int) -> np.ndarray:
    """Split a matrix of vectors into zero-padded subvectors, with shape (parts, vectors, width)."""
    width = _subvector_width(block.shape[1], parts)
    padded = np.pad(block, [(0, 0), (0, parts * width - block.shape[1])])
    return padded.reshape(len(block), parts, width).transpose(1, 0, 2)


def _is_encodable(vectors: DataFrame, dimension: int) -> Column:
    element_type = vectors.schema["embedding"].dataType.elementType.simpleString()
    if not element_type.endswith("int"):
        raise TypeError(
            f"embedding holds {element_type}; turn it into integers first, as `fixed_point` does"
        )
    return is_valid_vector(dimension, LARGEST_INTEGER)


def _collect_first_vectors(
    vectors: DataFrame, dimension: int, count: int
) -> np.ndarray:
    """Collect the vectors with the smallest ids. Ids are fetched first so that few tasks send vectors to the driver."""
    id_order = asc_nulls_last("vec_id")
    ids = vectors.select("vec_id").orderBy(id_order).take(count)
    if ids and ids[-1].vec_id is not None:
        vectors = vectors.where(col("vec_id") <= ids[-1].vec_id)
    first_rows = (
        vectors.select("vec_id", "embedding").orderBy(id_order, "embedding").take(count)
    )
    return np.array([row.embedding for row in first_rows], np.int64).reshape(
        len(first_rows), dimension
    )


def train_codebooks(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    dimension: int | None = None,
) -> Codebooks:
    """Train one codebook per part on all valid vectors using Lloyd's algorithm. Vectors must hold integers.

    Centroids are initialised from the vectors with the smallest `vec_id`, with null ids last and ties
    broken by embedding. Fewer vectors than `entries` give fewer centroids, and an empty table gives none.
    Each round moves every centroid to the floored mean of its assigned subvectors, leaving empty
    clusters unchanged. Rows are not deduplicated. `dimension` defaults to the most common vector length.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            f"a code needs at least one part, of 1 to 256 entries; got {parts} of {entries}"
        )
    dimension = infer_dimension(vectors) if dimension is None else dimension
    valid_df = vectors.where(_is_encodable(vectors, dimension))
    codebooks = Codebooks(
        dimension,
        _split_subvectors(_collect_first_vectors(valid_df, dimension, entries), parts),
    )
    for _ in range(rounds):
        digit_sums = sum_over_blocks(
            valid_df, dimension, codebooks.assigned_totals, np.int64
        ).astype(object)
        totals = digit_sums[:, 0] + _BASE * digit_sums[:, 1]
        sums, counts = totals[..., :-1], totals[..., -1:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64)
        codebooks = Codebooks(dimension, np.where(counts > 0, means, codebooks.entries))
    return codebooks


def _quantisation_errors(nearest: list[NearestEntries]) -> pa.Array:
    """Sum the squared distances across subvectors, returning null where the total overflows 64 bits."""
    if sum(_magnitude(part.distance) for part in nearest) < 2**63:
        return pa.array(sum(part.distance.astype(np.int64) for part in nearest))
    totals = sum(part.distance.astype(object) for part in nearest)
    return pa.array([total if total < 2**63 else None for total in totals], pa.int64())


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the columns `code` (one byte per subvector) and `error` (the squared reconstruction error).

    Both are null if the codebooks are empty, the vector is invalid, or an element's magnitude
    exceeds 2^62. An error that overflows 64 bits is null, but its code is still exact.
    """
    parts, codebook_size, _ = codebooks.entries.shape

    def encode(embeddings: pa.Array) -> pa.Array:
        nearest = codebooks.nearest(
            as_matrix(embeddings, codebooks.dimension, np.int64)
        )
        indices = np.stack([part.index for part in nearest], axis=1).astype(np.uint8)
        codes = split_bytes(indices.ravel(), np.arange(len(indices) + 1) * parts)
        return pa.StructArray.from_arrays(
            [codes, _quantisation_errors(nearest)], ["code", "error"]
        )

    embedding = when(
        _is_encodable(vectors, codebooks.dimension) & lit(codebook_size > 0),
        col("embedding"),
    )
    encoded_df = vectors.withColumn(
        "code", null_safe_udf(encode, "struct<code: binary, error: long>")(embedding)
    )
    return encoded_df.withColumns(
        {"code": col("code")["code"], "error": col("code")["error"]}
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the column `decoded`, the integer vector reconstructed from `code`. A null code decodes to null."""
    parts, _, width = codebooks.entries.shape

    def decode(code_batch: pa.Array) -> pa.Array:
        indices = concat_bytes(code_batch)[0].reshape(len(code_batch), parts)
        reconstructed = codebooks.entries[np.arange(parts), indices].reshape(
            len(code_batch), parts * width
        )
        return as_lists(reconstructed[:, : codebooks.dimension])

    return codes.withColumn("decoded", null_safe_udf(decode, "array<long>")("code"))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to a new folder, for encoding future vectors and decoding existing codes."""
    shape = list(codebooks.entries.shape)
    entries = as_lists(codebooks.entries.reshape(1, -1))
    table = pa.table(
        {
            "dimension": [codebooks.dimension],
            "scale": [codebooks.scale],
            "shape": [shape],
            "entries": entries,
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    row = spark.read.parquet(path).first()
    return Codebooks(
        row.dimension, np.array(row.entries, np.int64).reshape(row.shape), row.scale
    )
