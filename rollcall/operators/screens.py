"""Bloom filter pre-filtering to avoid shuffling wide rows that cannot match the other side of a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from rollcall.functions.conditions import all_of, holds
from rollcall.operators.joins import lookup, union_by_name
from rollcall.scratch import materialize

# About 20 MB when broadcast, with a 5% false positive rate at ten million keys.
MAX_BLOCKS = 1 << 18
_KEYS_PER_BLOCK = 16

# The low bits of a hash select a block. The six bits at each offset select a bit in one of the block's words.
_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True, eq=False)
class BloomFilterTable:
    """A Bloom filter stored as a table of bounded size.

    It has no false negatives, but false positives increase as it fills, so it must be followed by an exact join.
    """

    key_types: Mapping[str, str]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> BloomFilterTable:
        """Build a filter keyed on all columns of ``keys``. The input is read twice."""
        block_count = min(keys.count() // _KEYS_PER_BLOCK + 1, max_blocks)
        hashes = keys.select(xxhash64(*keys.columns).alias("_hash"))
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
        blocks = hashes.groupBy(_block(block_count).alias("_block")).agg(*words)
        return cls(dict(keys.dtypes), block_count, materialize(blocks))

    def flag(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain the row's key, without a shuffle."""
        key_cols = [
            col(col_name).try_cast(dtype) for col_name, dtype in self.key_types.items()
        ]
        hashed_df = rows.withColumn("_hash", xxhash64(*key_cols))
        joined_df = hashed_df.join(
            broadcast(self.blocks), _block(self.block_count) == col("_block"), "left"
        )
        might_contain = holds(
            all_of(
                col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()
            )
        )
        return joined_df.withColumn(flag_col, might_contain).drop(
            "_hash", *self.blocks.columns
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (definite non-matches, possible matches)."""
        flagged_df = self.flag(rows, "_passes")
        might_contain = col("_passes")
        return flagged_df.filter(~might_contain).drop("_passes"), flagged_df.filter(
            might_contain
        ).drop("_passes")


def _block(block_count: int) -> Column:
    return col("_hash").bitwiseAND((1 << min(_BIT_OFFSETS)) - 1) % block_count


def _bit_masks() -> dict[str, Column]:
    return {
        f"_word_{offset}": expr(f"1L << int((_hash >> {offset}) & 63)")
        for offset in _BIT_OFFSETS
    }


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup``, using a Bloom filter to keep most unmatched rows out of the shuffle.

    Both inputs are read more than once, so they should be materialized.
    """
    unmatched_df, candidates_df = BloomFilterTable.of(lookup_df.select(*keys)).split(
        rows
    )
    return union_by_name([lookup(candidates_df, lookup_df, keys), unmatched_df])
