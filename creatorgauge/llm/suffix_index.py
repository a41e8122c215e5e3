"""An incremental suffix array, organised into levels by the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets its own suffix array, which is merge-joined with every level to find
matches. It then becomes a new level, and two levels with the same batch count are merged into one of
twice the size. So n batches occupy about log n levels, and each suffix is rewritten about log n times.

The arrays are sparse (Grabowski and Raniszewski, 2015). For each window of `min_length` bytes, only
the minimiser is kept: the suffix whose prefix (`head`) has the smallest hash. Identical windows thus
select the same suffix. Suffixes are sorted by prefix and bucketed identically on every level, so
joins and merges run bucket by bucket and indexed data is never reshuffled.

In a periodic region, such as a line of dashes, the same minimiser is selected repeatedly. Only the
first period is indexed. The region matches itself, and is reported as a single interval.

A `SuffixIndex` lasts for the lifetime of the application. A `StoredSuffixIndex` is persisted to a
folder, so later crawls can be added without reindexing earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, pmod

from creatorgauge.llm.batches import (
    Columns,
    expand_ranges,
    concat_bytes,
    map_batches,
    run_starts,
    split_bytes,
)
from creatorgauge.llm.columns import DOCUMENT_KEY_TYPE, document_key, text_bytes
from creatorgauge.llm.rolling import WindowMinima
from creatorgauge.operators.joins import union_by_name
from creatorgauge.sources import files
from creatorgauge.sources.scratch import (
    materialize,
    materialize_bucketed,
    read_bucketed,
    release,
)
from creatorgauge.sources.stores import list_committed_folders, next_numbered_folder

# Length of the prefix used as the sort key. Matches are extended past it using the original texts.
HEAD_BYTES = 64
# Each run is sorted in task memory. Each bucket (up to 50 MB) is merged by a single task.
SUFFIXES_PER_RUN = 100_000
SUFFIXES_PER_BUCKET = 500_000

_SITE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, position int, first_window int, last_window int, period int"
_LEVEL_SCHEMA = f"head binary, site struct<{_SITE_SCHEMA}>, leads boolean"
_RUN_SCHEMA = f"{_LEVEL_SCHEMA}, matched boolean, batch int"
# Period detection is only worthwhile for runs of equal hashes longer than this.
_MIN_TIES = 6


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `document` key and its `text` as bytes."""
    return docs.select(document_key().alias("document"), text_bytes().alias("text"))


class _Sites(NamedTuple):
    """Suffix positions and the window range each covers. A nonzero `period` means all those windows are repeated."""

    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    period: np.ndarray

    def take(self, selector: np.ndarray | slice) -> _Sites:
        return _Sites(*(column[selector] for column in self))


def _find_periodic_sites(
    text: np.ndarray, sites: _Sites, length: int
) -> tuple[int, np.ndarray]:
    """Return the period at the middle of consecutive sites, and a mask of those fully repeated one period earlier."""
    start, middle = sites.first_window[[0, len(sites.period) // 2]]
    lookahead = text[middle : middle + 2 * length].tobytes()
    if (period := lookahead.find(lookahead[:length], 1)) < 0:
        return 0, np.zeros(len(sites.period), bool)
    region = text[start : sites.last_window[-1] + length]
    mismatches = start + period + np.flatnonzero(region[period:] != region[:-period])
    is_periodic = np.searchsorted(mismatches, sites.first_window) == np.searchsorted(
        mismatches, sites.last_window + length
    )
    return period, is_periodic & (sites.first_window - period >= start)


def _sites(
    data: np.ndarray, offsets: np.ndarray, find_minima: WindowMinima, length: int
) -> tuple[np.ndarray, _Sites]:
    """Find the sites in concatenated texts, and return each site's text index along with the sites.

    All texts are scanned in one pass, and windows that cross a text boundary are then dropped.
    Consecutive sites that only repeat earlier windows are merged into one, which also covers those windows.
    """
    hashes, positions, first_windows = find_minima(data)
    starts = offsets[:-1]
    ends = offsets[1:] - length + 1
    first_site_ids = np.searchsorted(first_windows, starts, "right") - 1
    text_ids, site_ids = expand_ranges(
        first_site_ids, np.searchsorted(first_windows, ends) - first_site_ids
    )
    last_windows = (
        np.minimum(np.append(first_windows[1:], len(data))[site_ids], ends[text_ids])
        - 1
    )
    first_windows = np.maximum(first_windows[site_ids], starts[text_ids])
    sites = _Sites(
        positions[site_ids],
        first_windows,
        last_windows,
        np.zeros(len(site_ids), np.int32),
    )
    keep_mask = np.ones(len(site_ids), bool)
    bounds = np.append(run_starts(text_ids, hashes[site_ids]), len(site_ids))
    for run in np.flatnonzero(np.diff(bounds) > _MIN_TIES):
        period, is_periodic = _find_periodic_sites(
            data, sites.take(slice(*bounds[run : run + 2])), length
        )
        edges = bounds[run] + np.flatnonzero(
            np.diff(is_periodic, prepend=False, append=False)
        )
        for first, end in edges.reshape(-1, 2):
            first_windows[first], last_windows[first], sites.period[first] = (
                first_windows[first] - period,
                last_windows[end - 1],
                period,
            )
            keep_mask[first + 1 : end] = False
    text_ids, (*position_columns, periods) = text_ids[keep_mask], sites.take(keep_mask)
    return text_ids, _Sites(
        *((column - starts[text_ids]).astype(np.int32) for column in position_columns),
        periods,
    )


def _build_suffix_runs(
    texts: pa.RecordBatch, find_minima: WindowMinima, length: int
) -> Iterator[Columns]:
    """Yield sorted suffix runs of bounded size.

    Suffixes that share a prefix are all flagged `matched`. The first suffix for each prefix is flagged
    `leads`, unless it is a periodic region.
    """
    data, offsets = concat_bytes(texts["text"])
    text_ids, all_sites = _sites(data, offsets, find_minima, length)
    for start in range(0, len(text_ids), SUFFIXES_PER_RUN):
        run_slice = slice(start, start + SUFFIXES_PER_RUN)
        rows = text_ids[run_slice]
        sites = all_sites.take(run_slice)
        prefixes = sliding_window_view(data, find_minima.k)[
            offsets[rows] + sites.position
        ]
        prefixes = split_bytes(
            prefixes.ravel(), np.arange(len(rows) + 1) * find_minima.k
        )
        sort_keys = pa.table({"head": prefixes, "period": sites.period})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
        prefixes = prefixes.take(order)
        is_duplicate = np.append(
            False, pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(zero_copy_only=False)
        )
        site_structs = pa.StructArray.from_arrays(
            [texts["document"].take(rows), *sites], ["document", *sites._fields]
        )
        yield {
            "head": prefixes,
            "site": site_structs.take(order),
            "leads": ~is_duplicate & (sites.period[order] == 0),
            "matched": is_duplicate | np.roll(is_duplicate, -1),
            "batch": pa.repeat(texts["batch"][0], len(rows)),
        }


def _materialise_sorted_runs(
    texts: DataFrame, min_length: int, batches: int, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Materialise sorted runs from `select_keyed_texts` output in one pass, assigning each `batch` by key hash."""
    head_bytes = min(head_bytes, (min_length + 1) // 2)

    def build_runs(arrow_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        find_minima = WindowMinima(head_bytes, min_length - head_bytes + 1)
        for records in arrow_batches:
            for batch_id in records["batch"].unique():
                yield from _build_suffix_runs(
                    records.filter(pc.equal(records["batch"], batch_id)),
                    find_minima,
                    min_length,
                )

    batched_df = texts.where(F.length("text") >= min_length).withColumn(
        "batch", pmod(F.hash("document"), lit(batches))
    )
    return materialize(
        map_batches(batched_df, build_runs, _RUN_SCHEMA),
        partition_by="batch" if batches > 1 else None,
    )


class _Level(NamedTuple):
    batches: int
    stored: DataFrame

    def suffixes(self, alias: str) -> DataFrame:
        """Return one site per distinct `head`, in a column named `alias`."""
        return (
            self.stored.where("leads")
            .select("head", col("site").alias(alias))
            .hint("merge")
        )


class SuffixIndex:
    """Finds candidate locations of duplicate substrings of `min_length` bytes.

    The index takes about half a byte per byte of text, split across `buckets`. Levels are stored in
    the shared scratch folder until `close` is called or the application ends.
    """

    def __init__(self, min_length: int, buckets: int) -> None:
        self.min_length = min_length
        self._buckets = buckets
        self._levels: list[_Level] = []
        self._sites: list[DataFrame] = []

    @staticmethod
    def sites_in(
        texts: DataFrame, min_length: int, batches: int, head_bytes: int = HEAD_BYTES
    ) -> DataFrame:
        """Return the match sites in `select_keyed_texts` output, read once and indexed in sequential `batches`."""
        runs = _materialise_sorted_runs(texts, min_length, batches, head_bytes)
        cores = texts.sparkSession.sparkContext.defaultParallelism
        index = SuffixIndex(
            min_length,
            buckets=cores * (runs.count() // (cores * SUFFIXES_PER_BUCKET) + 1),
        )
        for batch_id in range(batches):
            index._add_runs(runs.where(col("batch") == batch_id).drop("batch"))
        release(runs)
        index.close()
        return index.sites()

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the sites of its new matches, in both this batch and earlier ones.

        A site consists of a `document` key, a suffix `position`, and the range it covers, from
        `first_window` to `last_window`. Every repeated window falls within some returned site's range.
        A site with a positive `period` is a periodic region whose windows are all known to be repeated.
        """
        return self._add(docs, None)

    def sites(self) -> DataFrame:
        """Return the match sites from all batches added so far. Requires at least one batch."""
        if not self._sites:
            raise LookupError("no batch has been added to the index")
        return union_by_name(self._sites)

    def close(self) -> None:
        """Release the levels held in scratch storage. The sites remain available."""
        release(*(level.stored for level in self._levels))
        self._levels.clear()

    def _add(self, docs: DataFrame, folder: str | None) -> DataFrame:
        runs = _materialise_sorted_runs(
            select_keyed_texts(docs), self.min_length, batches=1
        )
        sites = self._add_runs(runs.drop("batch"), folder)
        release(runs)
        return sites

    def _add_runs(self, runs: DataFrame, folder: str | None = None) -> DataFrame:
        """Index one batch's runs. If `folder` is given, write the sites there first, then the batch's final level."""
        total_batches = sum(self.level_sizes) + 1
        # Level sizes correspond to the set bits of the batch count; the newest level is the lowest set bit.
        final_size = total_batches & -total_batches

        def get_level_path(size: int) -> str | None:
            return f"{folder}/level={size}" if folder and size == final_size else None

        new_level = _Level(1, self._merge_runs(runs, get_level_path(1)))
        intra_batch_matches = [
            runs.where("NOT leads"),
            new_level.stored.where("matched"),
        ]
        cross_batch_matches = [
            level.suffixes("old")
            .join(new_level.suffixes("new"), "head")
            .selectExpr("explode(array(old, new)) AS site")
            for level in self._levels
        ]
        matched_df = union_by_name(
            matches.select("site.*")
            for matches in intra_batch_matches + cross_batch_matches
        )
        sites = materialize(matched_df, folder and f"{folder}/sites")
        # Update the index state only after all writes succeed, so a failed batch can be retried.
        levels_to_merge = [
            level for level in self._levels if level.batches < final_size
        ]
        for older in reversed(levels_to_merge):
            new_level = self._merge_levels(
                older, new_level, get_level_path(2 * older.batches)
            )
        release(*(level.stored for level in levels_to_merge))
        self._levels = [
            *(level for level in self._levels if level.batches > final_size),
            new_level,
        ]
        self._sites.append(sites)
        return sites

    def _merge_runs(self, runs: DataFrame, path: str | None) -> DataFrame:
        """Merge runs into buckets. Each run contributes one suffix per prefix, so common passages cause no skew."""
        prefix_window = Window.partitionBy("head").orderBy("head")
        previous = lag("leads").over(prefix_window)
        following = lead("leads").over(prefix_window)
        matched = coalesce(previous, following, "matched")
        partitioned_df = runs.where("leads").repartition(self._buckets, "head")
        flagged_df = partitioned_df.withColumns(
            {"matched": matched, "leads": previous.isNull()}
        )
        return materialize_bucketed(flagged_df, "head", self._buckets, path)

    def _merge_levels(self, older: _Level, newer: _Level, path: str | None) -> _Level:
        joined_df = older.suffixes("old").join(newer.suffixes("new"), "head", "full")
        merged_df = joined_df.selectExpr(
            "head", "coalesce(old, new) AS site", "true AS leads"
        )
        level = _Level(
            older.batches + newer.batches,
            materialize_bucketed(merged_df, "head", self._buckets, path),
        )
        release(newer.stored)
        return level


class StoredSuffixIndex(SuffixIndex):
    """A suffix index persisted in `folder`, created if it does not exist. Supports one writer at a time.

    Each batch gets a numbered folder and is committed once its level is fully written, so an
    interrupted job leaves the index unchanged. Adding a batch twice only produces redundant sites.
    Nothing is deleted: `superseded` lists the levels that are no longer read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int, buckets: int
    ) -> None:
        super().__init__(min_length, buckets)
        folder = files.make_folder(spark, folder)
        self._spark = spark
        self._root = f"{folder}/length={min_length}/buckets={buckets}"
        if conflicting_roots := set(
            files.glob_paths(spark, f"{folder}/length=*/buckets=*")
        ) - {self._root}:
            raise ValueError(
                f"the index was begun with other settings: {min(conflicting_roots)}"
            )
        for path, size in self._current().items():
            self._levels.append(
                _Level(size, read_bucketed(spark, path, _LEVEL_SCHEMA, "head", buckets))
            )

    def add(self, docs: DataFrame) -> DataFrame:
        return self._add(docs, next_numbered_folder(self._spark, f"{self._root}/batch"))

    def sites(self) -> DataFrame:
        """Return the sites written by all jobs. Those from interrupted jobs are included, but are harmless."""
        return self._spark.read.schema(_SITE_SCHEMA).parquet(
            *list_committed_folders(self._spark, f"{self._root}/batch=*/sites")
        )

    def superseded(self) -> list[str]:
        """Return the folders of levels that were merged into larger ones and are safe to delete."""
        return sorted(self._written().keys() - self._current().keys())

    def _written(self) -> dict[str, int]:
        """Map each committed level's folder to its size, oldest first."""
        paths = list_committed_folders(self._spark, f"{self._root}/batch=*/level=*")
        return {path: int(path.rpartition("=")[2]) for path in paths}

    def _current(self) -> dict[str, int]:
        """Map each active level's folder to its size. A level supersedes earlier ones of equal or smaller size."""
        active: dict[str, int] = {}
        for path, size in self._written().items():
            active = {
                older_path: batches
                for older_path, batches in active.items()
                if batches > size
            } | {path: size}
        return active
