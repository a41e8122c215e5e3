"""Batch tokenisation of texts, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from creatorgauge.llm.batches import concat_bytes, split_bytes

_BYTES = np.arange(256)
_SPACES = np.isin(_BYTES, list(string.whitespace.encode()))
_LETTERS = np.isin(_BYTES, list(string.ascii_letters.encode()))
# 0xC2 and 0xE1 to 0xE3 are the UTF-8 lead bytes of the non-ASCII whitespace characters.
_STARTS_NON_WHITESPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_ASCII_NON_LETTERS = (_BYTES < 0x80) & ~_LETTERS
# The library is fastest on texts of a few hundred words, and uses about 100 bytes per token during a call.
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 256, 64


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return guaranteed token boundaries: the last byte of a whitespace run, after letters, and text boundaries."""
    raw_bytes = data.tobytes()

    def build_mask(byte_class: np.ndarray) -> np.ndarray:
        return np.frombuffer(raw_bytes.translate(byte_class.tobytes()), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = build_mask(_SPACES)[:-1] & build_mask(_STARTS_NON_WHITESPACE)[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= build_mask(_LETTERS)[:-1] & build_mask(_ASCII_NON_LETTERS)[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    A byte-level vocabulary has no tokens that span words, so each distinct word in a
    batch is encoded only once. With other vocabularies, each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._byte_lengths()

    def _byte_lengths(self) -> np.ndarray | None:
        """Return the byte length of each token by id, or None if texts cannot be encoded word by word."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        supports_word_encoding = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        )
        if not supports_word_encoding:
            return None
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, np.uint32)]
        token_counts = [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            ids = [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            token_counts.extend(map(len, ids))
        return np.concatenate(id_chunks), np.cumsum(token_counts)

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are encoded in concatenated chunks, then split by byte length."""
        data, offsets = concat_bytes(distinct_words)
        # Only a word with a single leading whitespace character encodes the same regardless of the preceding word.
        multibyte = np.flatnonzero(np.diff(offsets) > 1)
        is_chunk_start = np.ones(len(offsets), bool)
        is_chunk_start[multibyte] = ~(
            _SPACES[data[offsets[multibyte]]]
            & _STARTS_NON_WHITESPACE[data[offsets[multibyte] + 1]]
        )
        is_chunk_start[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(split_bytes(data, offsets[is_chunk_start]))
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. `texts` must not contain nulls."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = concat_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )
