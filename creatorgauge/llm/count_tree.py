"""An R-tree over count vectors for set similarity candidate generation (Zhang et al., ICDE 2017).

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The sum
of the element-wise minima is an upper bound on the overlap of two sets. Using the upper corner of a
bounding box gives a bound for all points inside it, so subtrees can be pruned without false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from creatorgauge.llm.shingles import Similarity

# With four tokens per group, the overlap bound for unrelated sets is about 72% of their size. A match requires 86%.
TOKENS_PER_GROUP, MIN_GROUPS = 4, 64
FANOUT = 8


class _Node(NamedTuple):
    """An R-tree node. Leaves are ranked left to right, and all leaves in this subtree have a rank below `end`."""

    upper_corner: np.ndarray
    least_size: int
    most_reach: int
    end: int
    children: list[_Node]


class CountTree:
    """Index over `sets` of token hashes. `max_overlaps` gives an upper bound on each set's overlap with any other."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        max_overlaps: np.ndarray,
        similarity: Similarity,
    ) -> None:
        self._sets = sets
        self._reaches = max_overlaps
        self._similarity = similarity
        self._sizes = np.array(list(map(len, sets)))
        num_groups = max(MIN_GROUPS, int(self._sizes.mean()) // TOKENS_PER_GROUP)
        counts = [
            np.bincount((tokens % num_groups).astype(np.int64), minlength=num_groups)
            for tokens in sets
        ]
        self._points = np.array(counts, np.int32)
        self._by_rank: list[int] = []
        self._root = self._load(np.arange(len(sets)))

    def _load(self, indices: np.ndarray) -> _Node:
        """Bulk-load top-down, splitting by set size while size alone can prune pairs, then along the widest axis."""
        points = self._points[indices]
        sizes = self._sizes[indices]
        upper_corner, children = points.max(axis=0), []
        if len(indices) == 1:
            self._by_rank.append(int(indices[0]))
        else:
            passes_size_filter = self._similarity.links(
                sizes.min(), sizes.min(), sizes.max()
            )
            sort_keys = (
                points[:, np.argmax(upper_corner - points.min(axis=0))]
                if passes_size_filter
                else sizes
            )
            partitions = np.array_split(
                indices[np.argsort(sort_keys, kind="stable")], min(FANOUT, len(indices))
            )
            children = list(map(self._load, partitions))
        return _Node(
            upper_corner,
            sizes.min(),
            self._reaches[indices].max(),
            len(self._by_rank),
            children,
        )

    def _search(
        self, node: _Node, probes: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        probes = probes[ranks[probes] < node.end - 1]
        overlap_bound = np.minimum(self._points[probes], node.upper_corner).sum(axis=1)
        overlap_bound = np.minimum(
            overlap_bound, np.minimum(self._reaches[probes], node.most_reach)
        )
        probes = probes[
            self._similarity.links(overlap_bound, self._sizes[probes], node.least_size)
        ]
        if not len(probes):
            return
        if not node.children:
            yield self._by_rank[node.end - 1], probes
        for child in node.children:
            yield from self._search(child, probes, ranks)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, candidate indices) for pairs that pass the overlap bound. Each pair appears once."""
        return self._search(
            self._root, np.arange(len(self._sets)), np.argsort(self._by_rank)
        )

    def verify(self, left: int, right: int) -> float | None:
        """Return the Jaccard similarity of two sets if it meets the threshold, otherwise None."""
        overlap = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        sizes = self._sizes[left], self._sizes[right]
        return (
            overlap / (sum(sizes) - overlap)
            if self._similarity.links(overlap, *sizes)
            else None
        )
