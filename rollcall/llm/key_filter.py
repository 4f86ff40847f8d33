"""A Bloom filter of 64-bit hashes, used before a shuffle to drop keys that are definitely absent from a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

FILTER_BYTES = 16 << 20

# A key's low bits select a 64-bit word, and the six bits at each of these offsets select a bit within that word.
_BIT_OFFSETS = (40, 46, 52, 58)
_KEYS_PER_WORD = 4


@dataclass(frozen=True, eq=False)
class KeyBloomFilter:
    """A blocked Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    words: np.ndarray

    @classmethod
    def of(
        cls, keys: DataFrame, max_bytes: int = FILTER_BYTES, size: int | None = None
    ) -> KeyBloomFilter:
        """Build a filter from the ``key`` column. Runs a count unless the row count is given as ``size``."""
        max_words = min(
            2 * (keys.count() if size is None else size) // _KEYS_PER_WORD,
            max_bytes // 8,
        )
        words = np.zeros(1 << (max_words // 2).bit_length(), np.int64)
        one = lit(1).cast("long")
        bit_indices = (
            shiftright("key", offset).bitwiseAND(63).cast("int")
            for offset in _BIT_OFFSETS
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", one, bit_index) for bit_index in bit_indices),
        )
        word_index = col("key").bitwiseAND(len(words) - 1).cast("int").alias("word")
        nonzero_words = (
            keys.groupBy(word_index).agg(bit_or(bitmask).alias("bits")).toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        words = self.words[keys & (len(self.words) - 1)]
        return (
            reduce(
                np.bitwise_and,
                (words >> (keys >> offset & 63) for offset in _BIT_OFFSETS),
            )
            & 1
        ).astype(bool)
