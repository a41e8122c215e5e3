"""Rolling hashes and their sliding-window minima (winnowing), which select the same positions in equal substrings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from creatorgauge.llm.batches import run_starts

# Base of the polynomial hash. Any odd number with well-mixed bits works.
_BASE = 0x9E3779B97F4A7C15
# Number of windows processed at a time, so working memory does not grow with text length.
_SEGMENT = 1 << 15
# The low bits of a hash are overwritten to encode its position while minima are computed.
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Minima(NamedTuple):
    """The selected k-grams in order: their hashes, their positions, and the first window that selects each."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray


class WindowMinima:
    """Select the minimum-hash k-gram in every `window` consecutive k-grams, taking the rightmost on ties."""

    def __init__(self, k: int, window: int) -> None:
        max_length = _SEGMENT + window + k
        if min(k, window) < 1 or max_length > _POSITION_MASK:
            raise ValueError(f"unusable k-gram length {k} or window {window}")
        self.k, self.window = k, window
        self._powers = np.full(max_length, _BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            max_length, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._countdown = _POSITION_MASK - np.arange(max_length, dtype=np.uint64)

    def hashes(self, symbols: np.ndarray, k: int) -> np.ndarray:
        """Compute the Karp-Rabin hash of each k-gram in a segment from the difference of two prefix sums."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            (symbols + np.uint64(1)) * self._inverse_powers[: len(symbols)],
            out=prefix_sums[1:],
        )
        return (prefix_sums[k:] - prefix_sums[:-k]) * self._powers[k : len(prefix_sums)]

    def _of_segment(
        self, symbols: np.ndarray, start: int, k: int, window: int
    ) -> Minima:
        hashes = self.hashes(symbols[start : start + _SEGMENT + window + k - 2], k)
        min_hashes = hashes & ~_POSITION_MASK | self._countdown[: len(hashes)]
        covered = 1
        while covered < window:
            step = min(covered, window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        first_windows = run_starts(min_hashes)
        positions = (~min_hashes[first_windows] & _POSITION_MASK).astype(np.int64)
        return Minima(hashes[positions], positions + start, first_windows + start)

    def segments(self, symbols: np.ndarray) -> Iterator[Minima]:
        """Yield minima of unsigned `symbols` in bounded batches. Input shorter than a window or k-gram counts as one."""
        if not len(symbols):
            yield Minima(
                np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
            )
            return
        k = min(self.k, len(symbols))
        window = min(self.window, len(symbols) - k + 1)
        last_position = -1
        for start in range(0, len(symbols) - k - window + 2, _SEGMENT):
            minima = self._of_segment(symbols, start, k, window)
            yield (
                Minima(*(column[1:] for column in minima))
                if minima.positions[0] == last_position
                else minima
            )
            last_position = minima.positions[-1]

    def __call__(self, symbols: np.ndarray) -> Minima:
        """Return the concatenated minima of all `segments`."""
        segments = list(self.segments(symbols))
        return (
            segments[0]
            if len(segments) == 1
            else Minima(*map(np.concatenate, zip(*segments)))
        )
