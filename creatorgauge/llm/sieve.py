"""Filter a wide table by key with a broadcast Bloom filter, without shuffling the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The filter is broadcast, so its size is capped at this many 64-bit words.
MAX_WORDS = 1 << 21
# These settings give a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) over the `key` column of a materialized table.

    There are no false negatives, even for null keys, but there are a few false positives, so an exact
    check must follow. The false positive rate rises once the key count exceeds 4 * `max_words`.
    """

    def __init__(self, keys: DataFrame, key: str, max_words: int = MAX_WORDS) -> None:
        self._key = key
        self._size = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
        slot, mask = self._place(col(key))
        self._words = keys.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))

    def _place(self, key: Column) -> tuple[Column, Column]:
        """Return the word index and bit mask for a key. `shiftleft` uses only the low six bits of the shift amount."""
        one, key_hash = lit(1).cast("long"), F.hash(key)
        bits = [
            call_function("shiftleft", one, shiftright(key_hash, 6 * n))
            for n in range(_BITS_PER_KEY)
        ]
        return pmod(xxhash64(key), lit(self._size)), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        (slot, mask), words = self._place(df[self._key]), broadcast(self._words)
        return df.join(
            words,
            (words["slot"] == slot) & (words["bits"].bitwiseAND(mask) == mask),
            how,
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the filter."""
        return self._join(df, "left_anti")
