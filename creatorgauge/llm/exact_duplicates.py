"""Exact deduplication in three stages: match on length, then prefix hash, then full hash.

A single pass computes each text's signature: its length and the hash of its first bytes. A row
with a unique length, or a unique prefix for that length, cannot be a duplicate. Only the remaining
candidates are reread and fully hashed. Each stage aggregates map-side before shuffling, so heavily
duplicated texts cause no skew, and finding the duplicate groups never shuffles the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from creatorgauge.llm.columns import text_or_empty
from creatorgauge.llm.sieve import BloomFilter
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.sources.scratch import materialize

PREFIX_BYTES = 256

_SIGNATURE_COLUMNS = ["length", "prefix"]


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces are skipped, which saves most of the work."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _content(normalise: Callable[[Column], Column]) -> Column:
    return normalise(text_or_empty()).cast("binary")


def _outline(content: Column, prefix_bytes: int) -> list[Column]:
    return [
        length(content).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
    ]


def _full_hash(content: Column) -> Column:
    return unhex(sha2(content, 256)).alias("digest")


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur in more than one row."""
    return df.groupBy(*keys).count().where("count > 1").drop("count")


class ExactDuplicates:
    """Group `docs` whose texts are equal after `normalise`. The constructor runs the length and prefix stages.

    Null text is treated as empty. Rows with a null or duplicate `doc_id` are counted like any
    others. Time and memory are linear in text length. The `carried` passthrough columns, which
    should be narrow, are computed from `docs` and returned with the groups.
    """

    def __init__(
        self,
        docs: DataFrame,
        normalise: Callable[[Column], Column] = collapse_white_space,
        prefix_bytes: int = PREFIX_BYTES,
        carried: Sequence[Column] = (),
    ) -> None:
        self._docs = docs
        self._content = _content(normalise)
        self._outline = [
            struct("doc_id", *carried).alias("row"),
            *_outline(self._content, prefix_bytes),
        ]
        self._all = materialize(docs.select(*self._outline))
        self._same_length = join_aggregated(
            self._all,
            _find_duplicate_keys(self._all, ["length"]),
            ["length"],
            "left_semi",
        )
        self._open_groups = materialize(
            _find_duplicate_keys(self._same_length, _SIGNATURE_COLUMNS)
        )
        candidates = join_aggregated(
            self._all, self._open_groups, _SIGNATURE_COLUMNS, "left_semi"
        )
        self._same_prefix = materialize(candidates.select("row.doc_id"))
        self._survivors = BloomFilter(self._same_prefix, "doc_id")

    def _hashed_groups(self) -> DataFrame:
        """Return the duplicate candidates with the `keep_id` and `group_size` of their full-hash group."""
        hashed = self._survivors.passing(self._docs).select(
            *self._outline, _full_hash(self._content)
        )
        hashed = materialize(
            join_aggregated(
                hashed, self._open_groups, _SIGNATURE_COLUMNS, "left_semi"
            ).drop(*_SIGNATURE_COLUMNS)
        )
        group_stats = hashed.groupBy("digest").agg(
            F.min("row.doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return join_aggregated(hashed, group_stats, ["digest"]).drop("digest")

    def groups(self) -> DataFrame:
        """Return `doc_id`, the `carried` columns, `keep_id`, `group_size` and a `kept` flag for each row.

        `keep_id` is the group's minimum ID, and is null only if all its IDs are null. `kept` is true
        for every row whose `doc_id` equals `keep_id`, including repeated rows with that ID.
        """
        unique_rows = join_aggregated(
            self._all, self._open_groups, _SIGNATURE_COLUMNS, "left_anti"
        )
        singleton_groups = unique_rows.selectExpr(
            "row", "row.doc_id AS keep_id", "1L AS group_size"
        )
        all_groups = union_by_name([singleton_groups, self._hashed_groups()])
        return all_groups.selectExpr(
            "row.*", "keep_id", "group_size", "row.doc_id <=> keep_id AS kept"
        )

    def deduplicated(self) -> DataFrame:
        """Return the unchanged row with the lowest ID in each group, breaking ties by lowest text hash.

        Rows found to be unique by length or prefix pass through without a shuffle.
        """
        sort_key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
        candidates = self._survivors.passing(self._docs).select(
            _full_hash(self._content), sort_key.alias("order"), struct("*").alias("row")
        )
        canonical_rows = candidates.groupBy("digest").agg(
            min_by("row", "order").alias("row")
        )
        return self._survivors.stopped(self._docs).union(canonical_rows.select("row.*"))

    def funnel(self) -> DataFrame:
        """Return the number of duplicate candidates (`row_cnt`) after each `step`, for tuning `prefix_bytes`."""
        steps = {
            "input": self._all,
            "length": self._same_length,
            "prefix": self._same_prefix,
            "full": self._hashed_groups().where("group_size > 1"),
        }
        return union_by_name(
            df.agg(lit(step).alias("step"), count("*").alias("row_cnt"))
            for step, df in steps.items()
        )


def compute_text_signatures(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `doc_id`, `length` and `prefix` hash (20 bytes per row) to store for `deduplicate_against_corpus`."""
    return docs.select("doc_id", *_outline(_content(normalise), prefix_bytes))


def deduplicate_against_corpus(
    batch: DataFrame,
    corpus: DataFrame,
    corpus_signatures: DataFrame,
    normalise: Callable[[Column], Column] = collapse_white_space,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the unchanged rows of a new `batch` whose text is not already in `corpus`.

    `corpus_signatures` is the stored output of `compute_text_signatures` for the corpus, and must
    use the same settings. It replaces the corpus in the length and prefix stages, so the corpus is
    only scanned, and hashed where its signatures match the batch. Only matching batch rows are
    shuffled. IDs do not affect the result and may be null or duplicated. Null text is treated as
    empty, and long texts are compared in full. Duplicates within the batch are not removed, and
    every row is returned if the corpus is empty.
    """

    def filter_by_signature(df: DataFrame, other_df: DataFrame) -> DataFrame:
        return materialize(
            join_aggregated(
                df,
                other_df.select(*_SIGNATURE_COLUMNS).distinct(),
                _SIGNATURE_COLUMNS,
                "left_semi",
            )
        )

    batch_signatures = materialize(
        compute_text_signatures(batch, normalise, prefix_bytes)
    )
    digest = _full_hash(_content(normalise))
    corpus_matches = filter_by_signature(corpus_signatures, batch_signatures)
    corpus_digests = (
        BloomFilter(corpus_matches, "doc_id").passing(corpus).select(digest).distinct()
    )
    candidate_filter = BloomFilter(
        filter_by_signature(batch_signatures, corpus_matches), "doc_id"
    )
    hashed = candidate_filter.passing(batch).select(digest, struct("*").alias("row"))
    return candidate_filter.stopped(batch).union(
        join_aggregated(hashed, corpus_digests, ["digest"], "left_anti").select("row.*")
    )
