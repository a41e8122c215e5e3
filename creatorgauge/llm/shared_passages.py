"""Detect passages shared between documents, using a length threshold in words instead of bytes.

A byte threshold treats languages unequally: 400 bytes is 30 words in one and 80 in another.
Each word is encoded as a fixed-size hash, so a word count maps to a byte count and the
`SuffixIndex` can find matches just as it does in plain text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from xxhash import xxh3_64_intdigest

from creatorgauge.llm.batches import batch_udf, concat_bytes, split_bytes
from creatorgauge.llm.columns import join_lookup_column, document_key
from creatorgauge.llm.repeats import find_overlapping_documents
from creatorgauge.llm.suffix_index import SuffixIndex, select_keyed_texts
from creatorgauge.sources.scratch import materialize, materialize_step

MIN_WORDS = 51

_WORD_BYTES, _HEAD_WORDS = 4, 8
# Masks for the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> pa.Array:
    """Hash each word to 32 bits: vectorized as two integers for words of up to 16 bytes, otherwise one at a time."""
    data, offsets = concat_bytes(texts)
    padded = np.insert(data, np.append(offsets, [len(data)] * 16), 0x20)
    is_space = (padded == 0x20) | (padded >= 0x09) & (padded <= 0x0D)
    starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
    blocks = sliding_window_view(padded, 8).view("<u8")[:, 0]
    lengths = ends - starts
    hashes = _mix_bits(
        blocks[starts] & _FIRST_BYTES.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    second_blocks = blocks[starts[long_indices] + 8] & _FIRST_BYTES.take(
        lengths[long_indices] - 8, mode="clip"
    )
    hashes[long_indices] = _mix_bits(_mix_bits(hashes[long_indices]) ^ second_blocks)
    for word_index in np.flatnonzero(lengths > 16):
        hashes[word_index] = xxh3_64_intdigest(
            padded[starts[word_index] : ends[word_index]]
        )
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return split_bytes((_mix_bits(hashes) >> 32).astype(np.uint32), word_offsets)


def find_shared_passage_keys(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the `document` key of each text that shares a passage with another."""

    def search() -> DataFrame:
        texts = materialize(
            select_keyed_texts(docs).withColumn(
                "text", batch_udf(_hash_words, "binary")("text")
            )
        )
        sites = SuffixIndex.sites_in(
            texts,
            min_words * _WORD_BYTES,
            batches=1,
            head_bytes=_HEAD_WORDS * _WORD_BYTES,
        )
        return find_overlapping_documents(
            texts, sites, min_words * _WORD_BYTES, unit=_WORD_BYTES
        )

    return materialize_step(search)


def flag_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add `shares_passage`, true if the text shares `min_words` consecutive words with another document.

    Null or short texts are never flagged. The type and amount of whitespace between words are ignored,
    and words are compared by 32-bit hash. Repeats within one text do not count, and rows with the same
    id and text are treated as one document. Texts are never truncated.
    """
    shared_flags = find_shared_passage_keys(docs, min_words).selectExpr(
        "document AS key", "true AS value"
    )
    flagged = join_lookup_column(docs, document_key(), shared_flags, "shares_passage")
    return flagged.withColumn("shares_passage", isnotnull("shares_passage"))
