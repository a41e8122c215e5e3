"""Word shingling and the Jaccard similarity threshold for matching two shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from creatorgauge.llm.batches import run_starts

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their `width`-word shingles is at least `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes.

        ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
        `width` words produces one shingle, and a text with no words produces the empty set.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ hashes >> 29) * _MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return hashes[run_starts(hashes)]

    def links(self, overlap, left_size, right_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts numbers, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)
