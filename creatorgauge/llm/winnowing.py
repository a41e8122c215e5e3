"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint stores the minimum hash in each sliding window of k-grams, with its position. Two texts
that share a passage of `k + window - 1` code points are guaranteed to share a hash within it, and
passages shorter than `k` are never detected. About 2 in `window + 1` positions are selected. In periodic
text every window can select a new position, so evenly spaced equal hashes are run-length encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    col,
    concat_ws,
    expr,
    format_string,
    inline_outer,
    length,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from creatorgauge.llm.batches import Columns, batch_udf, map_batches
from creatorgauge.llm.columns import let
from creatorgauge.llm.neighbours import with_next_text, with_next_value
from creatorgauge.llm.rolling import Minima, WindowMinima
from creatorgauge.operators.joins import join_aggregated
from creatorgauge.sources.scratch import materialize

# Together these guarantee a match for every shared passage of 64 code points.
GRAM_LENGTH, WINDOW = 16, 49

_FINGERPRINT_TYPE = "array<struct<hash: long, position: int, count: int, step: int>>"


def _run_length_encode(minima: Minima) -> tuple[np.ndarray, ...]:
    """Return the hash, start position, count and step of each run of evenly spaced equal hashes."""
    hashes = minima.hashes.view(np.int64)
    positions = minima.positions
    if not (is_repeat := hashes[1:] == hashes[:-1]).any():
        return (
            hashes,
            positions,
            np.ones(len(hashes), np.int32),
            np.zeros(len(hashes), np.int32),
        )
    steps = np.where(is_repeat, np.diff(positions), 0)
    prev_steps = np.append(0, steps[:-1])
    starts = np.flatnonzero(
        np.append(True, ~is_repeat | ((prev_steps > 0) & (prev_steps != steps)))
    )
    counts = np.diff(starts, append=len(hashes))
    return (
        hashes[starts],
        positions[starts],
        counts,
        np.append(steps, 0)[starts] * (counts > 1),
    )


def _winnow(choose: WindowMinima, texts: pa.Array) -> pa.Array:
    segments, offsets = [], [0]
    for text in texts.fill_null(""):
        doc_segments = list(
            map(
                _run_length_encode,
                choose.segments(np.frombuffer(text.as_py().encode("utf-32-le"), "<u4")),
            )
        )
        offsets.append(offsets[-1] + sum(len(hashes) for hashes, *_ in doc_segments))
        segments += doc_segments
    hashes, *run_columns = zip(*segments)
    fields = [
        np.concatenate(hashes),
        *(np.concatenate(column, dtype=np.int32) for column in run_columns),
    ]
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(fields, ["hash", "position", "count", "step"]),
    )


def fingerprint(text: Column, k: int = GRAM_LENGTH, window: int = WINDOW) -> Column:
    """Return the selected k-grams in order. Each entry is a `hash` selected `count` times, every `step` from `position`.

    Positions are in code points. Ties within a window go to the rightmost hash. Text shorter than
    one window produces one entry, and empty or null text produces none. Long text is not truncated,
    and a run of a short repeating pattern produces one entry per 32,768 code points. To ignore case
    or whitespace, normalize `text` first.
    """

    def winnow_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_winnow, WindowMinima(k, window)), batches)

    return batch_udf(winnow_batches, _FINGERPRINT_TYPE)(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of the hashes in two fingerprints, or 1.0 if both are empty."""
    intersection_size = array_size(array_intersect(left["hash"], right["hash"]))
    union_size = array_size(array_union(left["hash"], right["hash"]))
    return let(
        union_size,
        lambda total: when(total > 0, intersection_size / total).otherwise(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated `HASH@position` entries, using `HASH@position*count+step` for runs."""

    def format_entry(entry: Column) -> Column:
        run_suffix = when(
            entry["count"] > 1, format_string("*%d+%d", entry["count"], entry["step"])
        )
        return concat_ws(
            "", F.hex(entry["hash"]), lit("@"), entry["position"], run_suffix
        )

    return array_join(transform(entries, format_entry), ",")


def compare_with_edits(
    docs: DataFrame, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Measure how well fingerprints separate edited from unrelated text, to help choose a similarity threshold.

    `edit` builds the edited text from the current and next documents' text; see `with_next_text` for
    the ordering, which handles null and duplicate IDs. Each row has `doc_id`, `n_chars`, the digest of the
    edited text, both formatted fingerprints, and the similarity to the edited text and to the next document.
    Null text is treated as empty. If there is only one document, it is also used as the next document.
    """

    def winnow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        window_minima = WindowMinima(GRAM_LENGTH, WINDOW)
        fingerprint_batches = (
            batch.drop_columns(["text", "edited_text"])
            .append_column("own", _winnow(window_minima, batch["text"]))
            .append_column("edited", _winnow(window_minima, batch["edited_text"]))
            for batch in batches
        )
        return (
            dict(zip(batch.column_names, batch.columns))
            for batch in with_next_value(fingerprint_batches, "own")
        )

    df = (
        with_next_text(docs)
        .withColumn("edited_text", edit(col("text"), col("next_text")))
        .drop("next_text")
    )
    df = df.withColumns(
        {"n_chars": length("text"), "edited_sha256": sha2("edited_text", 256)}
    )
    fingerprint_ddl = ", ".join(
        f"{name} {_FINGERPRINT_TYPE}" for name in ("own", "edited", "next_own")
    )
    return map_batches(
        df,
        winnow_batches,
        f"doc_id long, n_chars long, edited_sha256 string, {fingerprint_ddl}",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        format_fingerprint(col("own")).alias("fingerprint"),
        format_fingerprint(col("edited")).alias("edited_fingerprint"),
        fingerprint_similarity(col("own"), col("edited")).alias("near_edited"),
        fingerprint_similarity(col("own"), col("next_own")).alias("near_next"),
    )


def earlier_matches(
    docs: DataFrame, k: int = GRAM_LENGTH, window: int = WINDOW
) -> DataFrame:
    """Find overlaps with earlier documents, returning `doc_id`, `position`, `earlier_id` and `earlier_position`.

    Each selected k-gram is matched only to its first occurrence, so a passage shared by many documents
    produces rows per document rather than per pair. Rows with a null `doc_id` are ignored.
    """
    entries = docs.where("doc_id IS NOT NULL").select(
        "doc_id", inline_outer(fingerprint(col("text"), k, window))
    )
    entries = materialize(entries.where("hash IS NOT NULL"))
    first_occurrences = entries.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("earlier")
    )
    matches = join_aggregated(entries, first_occurrences, ["hash"]).where(
        "earlier.doc_id < doc_id"
    )
    return matches.withColumn(
        "turn", expr("explode(sequence(0, count - 1))")
    ).selectExpr(
        "doc_id",
        "position + turn * step AS position",
        "earlier.doc_id AS earlier_id",
        "earlier.position AS earlier_position",
    )
