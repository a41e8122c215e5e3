"""Assign shingle sets to small cells by prefix filtering, so that any two matching sets share at least one.

Shingles are globally ordered, rarest first. The `reach` of a set at a shingle is the number of its
shingles from that position onward. The overlap of two sets is bounded by their reach at the first
shingle they share, so a set is only assigned to the cells of shingles where its reach can still meet
the similarity threshold (Chaudhuri, Ganti and Kaushik, 2006). A shingle's cell id is the minimum key
of the sets that contain it, so the many shingles of a duplicate group map to only a few cells.

Shingle frequencies are counted in buckets of bounded size. The most common shingles would overflow a
bucket, so they are not counted and are ordered last. The ordering affects only cost, not correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, posexplode
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from creatorgauge.llm.batches import (
    Columns,
    concat_bytes,
    map_batches,
    map_groups,
    run_starts,
    split_bytes,
)
from creatorgauge.llm.columns import DOCUMENT_KEY_TYPE, document_key, text_bytes
from creatorgauge.llm.shingles import Similarity
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize, release

# Approximate document frequency at which a shingle is common. The list sent to tasks is capped at 2 MB.
COMMON_HOLDERS, MAX_COMMON = 2_000, 250_000
POSTINGS_PER_BUCKET = 2_000_000

# Frequencies are estimated from a sample sized so that a shingle at the threshold appears about this many times.
_HOLDERS_PER_ESTIMATE = 20
_MEMBER_SCHEMA = f"""document {DOCUMENT_KEY_TYPE}, digest binary, key long, n_shingles long,
               n_uncounted long, common_prefix array<long>"""


def find_common_shingles(
    docs: DataFrame, similarity: Similarity, holders: int = COMMON_HOLDERS
) -> np.ndarray:
    """Estimate the common shingles from a sample. This affects cell assignment, but never which matches are found."""
    fraction = min(1.0, _HOLDERS_PER_ESTIMATE / holders)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = [similarity.shingles(text.as_py()) for text in batch["text"]]
            yield {"shingle": np.concatenate(sets).view(np.int64)}

    texts = docs.select(text_bytes().alias("text")).sample(fraction, seed=0)
    counts = (
        map_batches(texts, extract_shingles, "shingle long").groupBy("shingle").count()
    )
    most_common = (
        counts.where(col("count") >= holders * fraction)
        .orderBy(desc("count"))
        .limit(MAX_COMMON)
    )
    return np.sort(most_common.toArrow()["shingle"].to_numpy().view(np.uint64))


def _key(shingles: np.ndarray) -> int:
    """Return a 63-bit hash key for a set. A collision only assigns the sets to more cells than necessary."""
    return xxh3_64_intdigest(shingles) >> 1


def _count_shingle_frequencies(bucket: pa.Table) -> Columns:
    """Count each set's shared shingles as `weight`, grouped by shingle frequency (`holders`) and `cell`."""
    tags, keys, counts = (
        concat_bytes(bucket[name].combine_chunks())[0].view(dtype)
        for name, dtype in (
            ("tags", np.uint32),
            ("keys", np.int64),
            ("counts", np.int32),
        )
    )
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    postings = np.sort(tags.astype(np.int64) << 31 | np.repeat(key_indices, counts))
    postings = postings[run_starts(postings)]
    starts = run_starts(postings >> 31)
    key_indices = postings & (1 << 31) - 1
    frequencies = np.diff(starts, append=len(postings))
    is_shared = frequencies > 1
    columns = {
        "key": distinct_keys[key_indices[np.repeat(is_shared, frequencies)]],
        "holders": np.repeat(frequencies[is_shared], frequencies[is_shared]),
        "cell": np.repeat(
            distinct_keys[key_indices[starts[is_shared]]], frequencies[is_shared]
        ),
    }
    weights = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return {name: weights[name] for name in columns} | {"weight": weights["count_all"]}


@dataclass(frozen=True)
class ShingleOrder:
    """A global shingle ordering that places the sorted `common` shingles last."""

    similarity: Similarity
    common: np.ndarray

    def _split(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles to count, deduplicated by tag (the leading 32 bits), and the common shingles."""
        is_common = np.zeros(len(shingles), bool)
        if len(self.common):
            is_common = (
                self.common.take(np.searchsorted(self.common, shingles), mode="clip")
                == shingles
            )
        rare_shingles = shingles[~is_common]
        return rare_shingles[run_starts(rare_shingles >> 32)], shingles[is_common]

    def describe(self, text: bytes) -> dict:
        """Summarise a text's shingle set. `common_prefix` holds the common shingles that pass the prefix filter."""
        shingles = self.similarity.shingles(text)
        counted, common = self._split(shingles)
        last_prefix_index = len(common) - math.ceil(
            self.similarity.percent * len(shingles) / 100
        )
        return {
            "digest": xxh3_128_digest(shingles),
            "key": _key(shingles),
            "n_shingles": len(shingles),
            "n_uncounted": len(shingles) - len(counted),
            "common_prefix": common[: max(last_prefix_index + 1, 0)].view(np.int64),
        }

    def postings(self, texts: pa.Array, buckets: int) -> Columns:
        """Pack the tags of a batch's distinct sets into one row per bucket, using just over 4 bytes per tag."""
        sets = (self.similarity.shingles(text.as_py()) for text in texts)
        counted = {_key(shingles): self._split(shingles)[0] for shingles in sets}
        shingles = np.concatenate(list(counted.values()))
        bucket = (shingles.astype(np.uint32) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        keys = np.repeat(list(counted), list(map(len, counted.values())))[order]
        run_bounds = np.append(run_starts(bucket, keys), len(keys))
        row_bounds = np.append(run_starts(bucket), len(keys))
        row_run_offsets = np.searchsorted(run_bounds, row_bounds)
        return {
            "bucket": bucket[row_bounds[:-1]].astype(np.int32),
            "tags": split_bytes((shingles >> 32).astype(np.uint32)[order], row_bounds),
            "keys": split_bytes(keys[run_bounds[:-1]], row_run_offsets),
            "counts": split_bytes(
                np.diff(run_bounds).astype(np.int32), row_run_offsets
            ),
        }


def summarise_shingle_sets(docs: DataFrame, order: ShingleOrder) -> DataFrame:
    """Return each row's `document` key, its shingle set's `digest` and size, and the columns `assign_cells` needs."""

    def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = [order.describe(text.as_py()) for text in batch["text"]]
            yield {"document": batch["document"]} | {
                name: [row[name] for row in rows] for name in rows[0]
            }

    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    return map_batches(texts, summarise_batches, _MEMBER_SCHEMA)


def _assign_counted_cells(
    docs: DataFrame, sets: DataFrame, order: ShingleOrder
) -> DataFrame:
    total_shingles = sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    buckets = total_shingles // POSTINGS_PER_BUCKET + 1
    postings = map_batches(
        docs.select(text_bytes().alias("text")),
        lambda batches: (order.postings(batch["text"], buckets) for batch in batches),
        "bucket int, tags binary, keys binary, counts binary",
    ).repartitionById(buckets, "bucket")
    descending_window = Window.partitionBy("key").orderBy(desc("holders"), desc("cell"))
    return (
        map_groups(
            postings,
            ["bucket"],
            _count_shingle_frequencies,
            "key long, holders long, cell long, weight long",
        )
        .withColumn("counted_reach", F.sum("weight").over(descending_window))
        .groupBy("key", "cell")
        .agg(F.max("counted_reach").alias("counted_reach"))
        .join(sets, "key")
        .selectExpr(
            "cell", "digest", "n_shingles", "counted_reach + n_uncounted AS reach"
        )
        .where(100 * col("reach") >= order.similarity.percent * col("n_shingles"))
    )


def _assign_common_cells(sets: DataFrame) -> DataFrame:
    prefixes = sets.select("*", posexplode("common_prefix").alias("place", "shingle"))
    min_keys = prefixes.groupBy("shingle").agg(F.min("key").alias("cell"))
    assignments = join_aggregated(prefixes, min_keys, ["shingle"])
    return assignments.selectExpr(
        "cell", "digest", "n_shingles", "n_uncounted - place AS reach"
    )


def assign_cells(docs: DataFrame, sets: DataFrame, order: ShingleOrder) -> DataFrame:
    """Return each set's `cell` assignments with its `reach`, plus the totals `cell_sets` and `cell_shingles`.

    `sets` holds the distinct non-empty sets from `summarise_shingle_sets`, with their number of
    `copies`. Most sets have no candidate match and are not assigned to any cell.
    """
    assignments = _assign_counted_cells(docs, sets, order).unionByName(
        _assign_common_cells(sets)
    )
    assignments = materialize(
        assignments.groupBy("cell", "digest", "n_shingles").agg(
            F.max("reach").alias("reach")
        )
    )
    cell_stats = assignments.groupBy("cell").agg(
        count("*").alias("cell_sets"),
        F.sum("n_shingles").alias("cell_shingles"),
        F.min("n_shingles").alias("smallest"),
    )
    can_match = order.similarity.links(col("reach"), col("n_shingles"), col("smallest"))
    candidates = materialize(
        join_aggregated(assignments, cell_stats.where("cell_sets > 1"), ["cell"]).where(
            can_match
        )
    )
    release(assignments)
    return candidates.drop("smallest")
