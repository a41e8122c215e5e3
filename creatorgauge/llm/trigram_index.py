"""A trigram index for regular expressions (based on Cox, "Regular Expression Matching with a Trigram Index").

A pattern is compiled to a Boolean trigram query that every matching text satisfies. The posting
lists of those trigrams then identify the few candidate texts to run the pattern on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creatorgauge.llm.batches import concat_bytes, run_starts
from creatorgauge.llm.regex_syntax import syntax

# A subpattern is expanded into literal strings only if it matches at most this many.
_MAX_STRINGS = 16
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR over `parts`. Each part is a subquery or an integer-encoded trigram."""

    needs_all: bool
    parts: frozenset[Query | int]

    def trigrams(self) -> Iterator[int]:
        for part in self.parts:
            yield from part.trigrams() if isinstance(part, Query) else [part]


# The query for a pattern with no required trigrams, which needs a full scan.
MATCH_ALL = Query(True, frozenset())


def _all_of(clauses: Iterable[Query | int]) -> Query:
    return Query(True, frozenset(clauses) - {MATCH_ALL})


def _any_of(clauses: Iterable[Query]) -> Query:
    clauses = frozenset(clauses)
    return MATCH_ALL if MATCH_ALL in clauses else Query(False, clauses)


def _contains_one_of(strings: set[bytes]) -> Query:
    return _any_of(
        _all_of(
            int.from_bytes(string[start : start + 3])
            for start in range(len(string) - 2)
        )
        for string in strings
    )


def _concatenations(string_sets: Iterable[set[bytes] | None]) -> set[bytes] | None:
    strings = {b""}
    for suffixes in string_sets:
        if suffixes is None or len(strings) * len(suffixes) > _MAX_STRINGS:
            return None
        strings = {string + suffix for string in strings for suffix in suffixes}
    return strings


def _alternatives(string_sets: Iterable[set[bytes] | None]) -> set[bytes] | None:
    strings: set[bytes] = set()
    for branch_strings in string_sets:
        if (
            branch_strings is None
            or len(strings := strings | branch_strings) > _MAX_STRINGS
        ):
            return None
    return strings


def _enumerate_matches(node: tuple) -> set[bytes] | None:
    """Return all strings a parsed regex node can match, lowercased, or None if there are too many to enumerate."""
    match node:
        case syntax.LITERAL, codepoint:
            return {chr(codepoint).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high):
            return _alternatives(
                _enumerate_matches((syntax.LITERAL, codepoint))
                for codepoint in range(low, high + 1)
            )
        case syntax.IN, members:
            return _alternatives(map(_enumerate_matches, members))
        case syntax.BRANCH, (_, branches):
            return _alternatives(
                _concatenations(map(_enumerate_matches, branch)) for branch in branches
            )
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _concatenations(map(_enumerate_matches, subpattern))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_count,
            max_count,
            subpattern,
        ) if (
            max_count <= _MAX_STRINGS
        ):
            submatches = _concatenations(map(_enumerate_matches, subpattern))
            return _alternatives(
                _concatenations([submatches] * count)
                for count in range(min_count, max_count + 1)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return None


def _build_node_query(node: tuple) -> Query:
    match node:
        case syntax.BRANCH, (_, branches):
            return _any_of(map(_build_sequence_query, branches))
        case syntax.SUBPATTERN, (_, flags, _, subpattern) if not flags & re.UNICODE:
            return _build_sequence_query(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, _, subpattern) if (
            min_count > 0
        ):
            return _build_sequence_query(subpattern)
    return MATCH_ALL


def _build_sequence_query(nodes: Sequence[tuple]) -> Query:
    clauses, literals = [], {b""}
    for node in nodes:
        node_matches = _enumerate_matches(node)
        if extended_literals := _concatenations([literals, node_matches]):
            literals = extended_literals
            continue
        clauses.append(_contains_one_of(literals))
        literals = node_matches or {b""}
        if node_matches is None:
            clauses.append(_build_node_query(node))
    return _all_of([*clauses, _contains_one_of(literals)])


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern compiled with `re.ASCII`. The query is ASCII case-insensitive."""
    return _build_sequence_query(syntax.parse(pattern, re.ASCII))


class TrigramIndex:
    """An inverted index from each of `trigrams` to the indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[int]) -> None:
        self._size = len(texts)
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(trigrams)] = True
        data, offsets = concat_bytes(pc.ascii_lower(texts))
        entries = [np.empty(0, np.int64)]
        for start in range(0, len(data), _BATCH_BYTES):
            chunk = data[start : start + _BATCH_BYTES + 2].astype(np.int64)
            codes = chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
            positions = np.flatnonzero(is_indexed[codes])
            text_ids = np.searchsorted(offsets, start + positions, "right") - 1
            within_text = start + positions + 3 <= offsets[text_ids + 1]
            entries.append(np.unique((codes[positions] << 32 | text_ids)[within_text]))
        codes, text_ids = np.divmod(np.unique(np.concatenate(entries)), 1 << 32)
        starts = run_starts(codes)
        self._postings = dict(
            zip(codes[starts].tolist(), np.split(text_ids, starts[1:]))
        )

    def candidates(self, query: Query | int) -> np.ndarray:
        """Return the indices of the texts that satisfy `query`, in ascending order."""
        if not isinstance(query, Query):
            return self._postings.get(query, np.empty(0, np.int64))
        if query == MATCH_ALL:
            return np.arange(self._size)
        postings = sorted(map(self.candidates, query.parts), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)
