"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each piece
is placed to minimise the sum of N(g) squared, which keeps every gap size available for later pieces.
As all pieces are known in advance, they are placed longest first, and a new sequence is opened only
when a piece does not fit in any open one.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from creatorgauge.llm.batches import Columns, slice_batches, map_batches, split_bytes
from creatorgauge.llm.columns import text_or_empty
from creatorgauge.llm.tokens import Encoder
from creatorgauge.sources.scratch import materialize

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
# Approximate number of pieces per random shard. Shards are packed separately, and each wastes a few sequences.
SHARD_PIECES = 50_000

# Tokenising uses about 15 times this much memory. Smaller batches are slower, as each re-encodes its words.
BATCH_BYTES = 8 << 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenise_and_split(
    docs: DataFrame,
    vocabulary_path: str | os.PathLike,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
    bytes_at_once: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenise each document, append `eos_token_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece with `doc_id`, its `piece` index, its `start` in the document, its `length`,
    and `token_ids` as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter
    than `capacity`. Null text yields a single one-token piece. `vocabulary_path` is a local `tokenizers`
    JSON file, whose contents are sent to the executors. A very long text is tokenised whole, using
    time and memory proportional to its length.
    """
    tokeniser_json = Path(vocabulary_path).read_text(encoding="utf-8")

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(tokeniser_json)
        for batch in slice_batches(batches, bytes_at_once):
            ids, offsets = encoder.encode(batch["text"])
            pieces = [
                (row, piece, start, end - start)
                for row, size in enumerate((np.diff(offsets) + 1).tolist())
                for piece, (start, end) in enumerate(
                    pairwise([0, *reversed(range(size, 0, -capacity))])
                )
            ]
            row_indices, piece_indices, starts, lengths = zip(*pieces)
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            yield {
                "doc_id": batch["doc_id"].take(list(row_indices)),
                "piece": piece_indices,
                "start": starts,
                "length": lengths,
                "token_ids": split_bytes(ids_with_eos, np.cumsum([0, *lengths])),
            }

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, tokenise_batches, _PIECE_SCHEMA)


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._ids: list[list[int]] = [[] for _ in range(capacity)]

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimises the sum of squares, or None if none fits. Ties go to the smallest gap."""
        remainders = np.flatnonzero(self._counts[length:])
        if not len(remainders):
            return None
        # Incrementing a count from n to n + 1 adds 2n + 1. Full sequences are excluded from the sum.
        added = (2 * self._counts[remainders] + 1) * (remainders > 0)
        removed = 2 * self._counts[remainders + length] - 1
        return int(remainders[np.argmin(added - removed)]) + length

    def place(self, length: int, new_id: int) -> tuple[int, int]:
        """Place a piece and return its sequence ID and offset. A newly opened sequence gets `new_id`."""
        if gap := self._best_gap(length):
            self._counts[gap] -= 1
            sequence_id = self._ids[gap].pop()
        else:
            gap, sequence_id = self._capacity, new_id
        if gap > length:
            self._counts[gap - length] += 1
            self._ids[gap - length].append(sequence_id)
        return sequence_id, self._capacity - gap


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = SHARD_PIECES,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, so that the pieces of a sequence are contiguous.

    Duplicate rows are packed separately. A `length` that is null or outside 1 to `capacity` raises an
    error. Piece IDs are materialized once and used as tie-breakers, so a retried task packs its
    shard identically. Full-length pieces are never shuffled.
    """
    length_error = raise_error(f"the length of a piece must be from 1 to {capacity}")
    offset = when(col("length").between(1, capacity), lit(0).cast("long")).otherwise(
        length_error
    )
    numbered = materialize(
        pieces.withColumns(
            {"sequence_id": monotonically_increasing_id(), "offset": offset}
        )
    )
    short_pieces = numbered.where(col("length") < capacity)
    shards = short_pieces.repartition(
        max(math.ceil(short_pieces.count() / pieces_per_shard), 1), "sequence_id"
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            placements = map(
                sequences.place,
                batch["length"].to_pylist(),
                batch["sequence_id"].to_pylist(),
            )
            sequence_ids, offsets = zip(*placements)
            yield dict(
                zip(batch.column_names, batch.columns),
                sequence_id=sequence_ids,
                offset=offsets,
            )

    packed = map_batches(
        shards.sortWithinPartitions(desc("length"), "sequence_id"),
        pack_shard,
        numbered.schema,
    )
    return numbered.where(col("length") == capacity).unionByName(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its `token_ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
