"""Remove long duplicate substrings (after Lee et al., 2022) using a `SuffixIndex`.

The index returns the sites where suffixes match. This module extends those matches exactly, without
collecting all sites of a frequent passage in one task. The windows of a site are grouped into bands
of consecutive start positions. The windows of a band overlap in a core, which is shuffled as a
128-bit hash, and differ only in the flanks on either side. A band with a unique core contains no
duplicates, and one whose core and flanks both match elsewhere is fully duplicated. Only bands at the
boundary of a match are unresolved, and are split into narrower bands, down to single windows.
Long texts are processed in chunks, so no row holds more than one chunk's sites or ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline_outer,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from creatorgauge.llm.batches import Columns, batch_udf, expand_ranges, map_batches
from creatorgauge.llm.columns import (
    DOCUMENT_KEY_TYPE,
    join_lookup_column,
    document_key,
    text_bytes,
    unique_column_name,
    replace_text,
)
from creatorgauge.llm.suffix_index import SuffixIndex, select_keyed_texts
from creatorgauge.operators.joins import join_aggregated, union_by_name
from creatorgauge.sources.scratch import materialize, release

MIN_LENGTH = 400
BATCHES = 4
CHUNK_BYTES = 1 << 15

# Number of windows per band at each refinement step. Each width divides the previous one.
_BAND_WIDTHS = (64, 8, 1)
_BAND_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, core_start int, core binary, before binary, after binary"
_BAND_BATCH_SIZE = 20_000


def _core_starts(sites: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and core start of each distinct band in an array of site lists.

    Bands are aligned to the site's suffix position, so equal windows fall into bands with equal cores.
    """
    positions, first_windows, last_windows = (
        field.to_numpy().astype(np.int64) for field in sites.flatten().flatten()
    )
    first_windows += (positions - first_windows) % width
    site_indices, starts = expand_ranges(
        first_windows, (last_windows - first_windows + 2 * width - 1) // width, width
    )
    return np.divmod(
        np.unique(sites.value_parent_indices().to_numpy()[site_indices] << 32 | starts),
        1 << 32,
    )


def _extract_bands(
    min_length: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    flank_length = width - 1
    for batch in batches:
        texts, all_bands = batch["text"].to_pylist(), _core_starts(
            batch["sites"], width
        )
        for batch_start in range(0, len(all_bands[0]), _BAND_BATCH_SIZE):
            rows, core_starts = (
                column[batch_start : batch_start + _BAND_BATCH_SIZE]
                for column in all_bands
            )
            relative_starts = core_starts - batch["offset"].to_numpy()[rows]
            bands = [
                (texts[row], start)
                for row, start in zip(rows.tolist(), relative_starts.tolist())
            ]
            yield {
                "document": batch["document"].take(rows),
                "core_start": core_starts.astype(np.int32),
                "core": [
                    xxh3_128_digest(text[start : start + min_length - flank_length])
                    for text, start in bands
                ],
                "before": [
                    text[max(start - flank_length, 0) : start] for text, start in bands
                ],
                "after": [
                    text[start + min_length - flank_length : start + min_length]
                    for text, start in bands
                ],
            }


def _get_candidate_chunks(
    texts: DataFrame, sites: DataFrame, min_length: int
) -> DataFrame:
    """Return the chunks in which `sites` begin. Each `text` starts at `offset` and is padded to cover its bands."""
    site = struct("position", "first_window", "last_window")
    sites_by_chunk = sites.groupBy(
        "document", expr(f"int(first_window DIV {CHUNK_BYTES}) AS chunk")
    )

    def build_padded_chunk(chunk: Column) -> Column:
        offset = greatest(chunk * CHUNK_BYTES - min_length, lit(0))
        text = substring("text", offset + 1, lit(CHUNK_BYTES + 4 * min_length))
        return struct(chunk.alias("chunk"), offset.alias("offset"), text.alias("text"))

    chunk_ids = sequence(lit(0), expr(f"int(length(text) DIV {CHUNK_BYTES})"))
    chunks = texts.select(
        "document", inline_outer(transform(chunk_ids, build_padded_chunk))
    )
    return join_aggregated(
        chunks,
        sites_by_chunk.agg(collect_set(site).alias("sites")),
        ["document", "chunk"],
    )


def _compare_bands(
    bands: DataFrame, repeated_condition: str = "count(*) > 1"
) -> DataFrame:
    """Return bands with a non-unique core, marking whether each is fully `repeated` and whether it must be `split`.

    One representative of each group of identical bands is split, since other bands with the same
    core may match it partially. Nothing is split if all bands with that core are fully repeated.
    """
    variants = bands.withColumns(
        {
            "flanks": xxhash64(length("before"), "before", "after"),
            "place": xxhash64("document", "core_start"),
        }
    )
    grouped = variants.groupBy("core", "flanks")
    counts = materialize(
        grouped.agg(
            expr(repeated_condition).alias("repeated"), F.min("place").alias("first")
        )
    )
    cores_to_split = (
        counts.groupBy("core")
        .agg(expr("count(*) > 1 AND NOT bool_and(repeated) AS varied"))
        .where("varied")
    )
    variant_flags = join_aggregated(counts, cores_to_split, ["core"], "left").where(
        "repeated OR varied"
    )
    compared = materialize(
        join_aggregated(variants, variant_flags, ["core", "flanks"]).selectExpr(
            "document",
            "core_start",
            "length(before) AS n_before",
            "length(after) AS n_after",
            "repeated",
            "IF(varied AND place = first, struct(core, before, after), NULL) AS split",
        )
    )
    release(counts)
    return compared


def _split_bands(compared: DataFrame, wide: int, narrow: int) -> DataFrame:
    """Split bands into narrower ones, extending each core by `shift` bytes of `after` and the rest from `before`."""
    return (
        compared.where("split IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {wide - narrow}, {narrow})) AS shift")
        .withColumn("left", expr(f"n_before + shift - {wide - narrow}"))
        .where(
            f"left >= 0 AND shift <= n_after AND left + n_after - shift >= {narrow - 1}"
        )
        .selectExpr(
            "document",
            "core_start - n_before + left AS core_start",
            """unhex(md5(concat(
                split.core, binary(char(shift)), substr(split.before, left + 1), substr(split.after, 1, shift)
            ))) AS core""",
            f"substr(split.before, greatest(left - {narrow - 1}, 0) + 1, least(left, {narrow - 1})) AS before",
            f"substr(split.after, shift + 1, {narrow - 1}) AS after",
        )
    )


def _select_band_widths(min_length: int) -> list[int]:
    return [width for width in _BAND_WIDTHS if width <= (min_length + 1) // 2]


def _build_widest_bands(
    texts: DataFrame, sites: DataFrame, min_length: int
) -> DataFrame:
    """Materialize the widest bands of all non-periodic sites, then release any scratch copy of `texts`."""
    candidates = _get_candidate_chunks(
        texts, sites.where("(period > 0) IS NOT TRUE"), min_length
    )
    bands = materialize(
        map_batches(
            candidates,
            partial(_extract_bands, min_length, _select_band_widths(min_length)[0]),
            _BAND_SCHEMA,
        )
    )
    release(texts)
    return bands


def find_repeated_ranges(
    texts: DataFrame, sites: DataFrame, min_length: int
) -> DataFrame:
    """Return overlapping (`document`, `start`, `end`) ranges that cover exactly the repeated windows of `sites`."""
    bands = _build_widest_bands(texts, sites, min_length)
    widths = _select_band_widths(min_length)
    periodic_sites = sites.where("period > 0")
    ranges = [
        periodic_sites.selectExpr(
            "document", "first_window AS start", f"last_window + {min_length} AS end"
        )
    ]
    for width, next_width in zip(widths, [*widths[1:], 1]):
        compared = _compare_bands(bands)
        release(bands)
        ranges.append(
            compared.where("repeated").selectExpr(
                "document",
                "core_start - n_before AS start",
                f"core_start + {min_length - width + 1} + n_after AS end",
            )
        )
        bands = _split_bands(compared, width, next_width)
    return union_by_name(ranges)


def find_overlapping_documents(
    texts: DataFrame, sites: DataFrame, min_length: int, unit: int = 1
) -> DataFrame:
    """Return each `document` that shares a window with another document.

    `texts` has the schema of `select_keyed_texts`, with `unit` bytes per symbol. One shared band is
    enough to confirm a match, so only cores that occur in a still unmatched document are split.
    """
    shared_condition = "min(xxhash64(document)) < max(xxhash64(document))"
    bands = _build_widest_bands(texts, sites, min_length)
    compared = _compare_bands(bands, shared_condition).withColumn(
        "core", col("split.core")
    )
    release(bands)
    matched_docs = materialize(compared.where("repeated").select("document").distinct())
    unresolved_bands = compared.where("split IS NOT NULL")
    unresolved_cores = (
        join_aggregated(
            unresolved_bands.where("NOT repeated"),
            matched_docs,
            ["document"],
            "left_anti",
        )
        .select("core")
        .distinct()
    )
    windows = _split_bands(
        materialize(join_aggregated(unresolved_bands, unresolved_cores, ["core"])),
        _select_band_widths(min_length)[0],
        1,
    )
    matches = _compare_bands(
        windows.where(col("core_start") % unit == 0), shared_condition
    ).where("repeated")
    return matched_docs.union(matches.select("document")).distinct()


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge each text's ranges into maximal spans and concatenate the bytes outside them."""
    results = []
    for text, text_ranges in zip(texts.to_pylist(), ranges):
        if not text_ranges.is_valid:
            results.append(([], text))
            continue
        starts, ends = (
            np.sort(bounds.to_numpy()) for bounds in text_ranges.values.flatten()
        )
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        retained_bytes = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        results.append((list(zip(starts, ends)), retained_bytes))
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.array(results, pa.struct({"spans": spans_type, "kept": pa.binary()}))


def _with_removal_result(
    docs: DataFrame, sites: DataFrame, min_length: int, result_col: str
) -> DataFrame:
    """Add the struct column `result_col` with each text's removed `spans` and `kept` bytes."""
    ranges = find_repeated_ranges(select_keyed_texts(docs), sites, min_length)
    # Ranges starting less than a window apart overlap, so merging leaves at most one per `min_length` bytes of text.
    bucketed = ranges.groupBy(
        col("document").alias("key"), expr(f"start DIV {min_length}")
    )
    merged = bucketed.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("range")
    )
    ranges_by_doc = merged.groupBy("key").agg(collect_list("range").alias("value"))
    remove_ranges_udf = batch_udf(
        _remove_ranges,
        "struct<spans: array<struct<start: int, end: int>>, kept: binary>",
    )
    return join_lookup_column(
        docs, document_key(), ranges_by_doc, result_col
    ).withColumn(result_col, remove_ranges_udf(text_bytes(), result_col))


def _with_spans(docs: DataFrame, sites: DataFrame, min_length: int) -> DataFrame:
    result_col = unique_column_name(docs, "cuts")
    result = _with_removal_result(docs, sites, min_length, result_col)
    return result.withColumns(
        {"spans": col(result_col)["spans"], "kept": col(result_col)["kept"]}
    ).drop(result_col)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that occurs more than once.

    Adds `spans`, the maximal removed ranges as `start` and exclusive `end`, and `kept`, the remaining
    bytes. Span boundaries can fall inside a character. All occurrences are removed, including the
    first, whether they are in the same text, overlap, or are in duplicate rows. Matches are computed
    on the original input and never cross document boundaries. A null text retains no bytes. Very long
    texts are never truncated, and periodic ones are cheaper to process than prose. `batches` sets how
    many batches the documents are split into and does not affect the result.
    """
    return _with_spans(
        docs,
        SuffixIndex.sites_in(select_keyed_texts(docs), min_length, batches),
        min_length,
    )


def remove_indexed_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the result of `remove_repeats` using an `index` that already contains all of `docs`.

    The index may contain other documents, such as ones deleted since. Matches against them are ignored.
    """
    return _with_spans(docs, index.sites(), index.min_length)


def _decode_outside_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Decode each segment outside `spans` separately, so two partial characters cannot combine into a new one."""

    def decode_segments(text: bytes, text_spans: list[dict]) -> str:
        starts, ends = (
            [span[bound] for span in text_spans] for bound in ("start", "end")
        )
        return "".join(
            text[end:start].decode(errors="ignore")
            for end, start in zip([0, *ends], [*starts, None])
        )

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        [
            decode_segments(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )


def drop_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Remove duplicate substrings of `min_length` bytes from `text` and update `n_chars` if present.

    Uses the spans of `remove_repeats`, widened to character boundaries. All rows and columns are
    preserved, and rows with no repeats or a null text are unchanged.
    """
    result_col = unique_column_name(docs, "cuts")
    result = _with_removal_result(
        docs,
        SuffixIndex.sites_in(select_keyed_texts(docs), min_length, batches),
        min_length,
        result_col,
    )
    deduplicated_text = batch_udf(_decode_outside_spans, "string")(
        text_bytes(), col(result_col)["spans"]
    )
    return replace_text(result, deduplicated_text).drop(result_col)
