"""Join and split helpers for skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from rollcall.functions.conditions import all_of, all_present
from rollcall.scratch import materialize

MAX_PAIRS_PER_BLOCK = 50_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``rows`` to a per-key ``lookup_df`` so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A side that
    was just aggregated by the join key is already partitioned and does not, so a plain join would leave the hot key
    in one task. Null-safe equality partitions by different expressions, which enables the split at the cost of one
    extra shuffle of the aggregated side.
    """
    if not nulls_equal:
        lookup_df = lookup_df.filter(all_present(*keys))
        if how in ("inner", "semi"):
            rows = rows.filter(all_present(*keys))
    key_aliases = {key: f"_entry_{key}" for key in keys}
    join_condition = all_of(col(key).eqNullSafe(col(key_aliases[key])) for key in keys)
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    pairs_per_block: int = MAX_PAIRS_PER_BLOCK,
) -> DataFrame:
    """Run a many-to-many inner join, salting large keys to spread them across tasks.

    AQE detects skew by input size, so it misses keys with few input rows but many output pairs. This join counts
    both sides and splits each key with more than ``pairs_per_block`` pairs into a grid of blocks of about that size.
    Each left row is replicated across one grid row, and each right row across one grid column.
    """
    left, right = (side.filter(all_present(*keys)) for side in (left, right))
    tagged_keys = union_by_name(
        side.select(*keys, lit(side is left).alias("_left")) for side in (left, right)
    )
    left_count = count_if("_left").cast("double")
    right_count = count_if(~col("_left"))
    block_count = ceil(left_count * right_count / pairs_per_block)
    height = least(
        ceil(sqrt(try_divide(block_count * left_count, right_count))), block_count
    )
    sizes = tagged_keys.groupBy(*keys).agg(
        height.alias("height"), ceil(try_divide(block_count, height)).alias("width")
    )
    joined_df = SaltGrids.of(sizes).join(left, right, "inner")
    return joined_df if condition is None else joined_df.filter(condition)


@dataclass(frozen=True, eq=False)
class SaltGrids:
    """Salting layout for joins on ``keys``. ``sizes`` holds the grid dimensions of the skewed keys, if any."""

    keys: Sequence[str]
    sizes: DataFrame | None = None

    @classmethod
    def of(cls, sizes: DataFrame) -> SaltGrids:
        """Build the grids from key columns and their salt bucket counts: ``height`` (left) and ``width`` (right)."""
        skewed_sizes = sizes.filter(col("height") * col("width") > 1)
        skewed_sizes = materialize(
            skewed_sizes.withColumnsRenamed({"height": "_height", "width": "_width"})
        )
        return cls(
            sizes.drop("height", "width").columns,
            None if skewed_sizes.isEmpty() else skewed_sizes,
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on keys and salts. A left join requires width 1, so that all matches of a left row are in one block."""
        if self.sizes is None:
            return lookup(left, right, self.keys, how)
        salt_cols = ["_height_place", "_width_place"]
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def add_salt(side: DataFrame, hash_dim: str, replica_dim: str) -> DataFrame:
            bucket_count, replica_count = (
                coalesce(dim, lit(1)) for dim in (hash_dim, replica_dim)
            )
            salted_df = lookup(side, self.sizes, self.keys).select(
                *side.columns,
                pmod(xxhash64(*side.columns), bucket_count).alias(f"{hash_dim}_place"),
                explode(sequence(lit(0), replica_count - 1)).alias(
                    f"{replica_dim}_place"
                ),
            )
            # An explicit partition count prevents AQE from coalescing blocks with small inputs.
            return salted_df.repartition(num_partitions, *self.keys, *salt_cols)

        left = add_salt(left, "_height", "_width")
        right = add_salt(right, "_width", "_height")
        return left.join(right, [*self.keys, *salt_cols], how).drop(*salt_cols)


def flag_existing(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup_df``. Keys with nulls never match."""
    existing_keys = lookup_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, existing_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join_on(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose ``join_key`` value exists in ``lookup_df``, which is never broadcast."""
    return lookup(
        rows, lookup_df.select(join_key).distinct().hint("merge"), [join_key], "semi"
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) by whether their key exists in ``keys``."""
    unmatched_df, matched_df = (
        lookup(rows, keys, keys.columns, how, nulls_equal=True)
        for how in ("anti", "semi")
    )
    return unmatched_df, matched_df


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into (non-skewed, skewed). The second result is None if no key is skewed.

    A key is skewed if it has more than ``threshold`` rows; null keys compare equal. This lets an operator use a fast
    path for small groups and a distributed algorithm for the rest.
    """
    skewed_keys = materialize(
        rows.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)
    )
    return (rows, None) if skewed_keys.isEmpty() else split_by_keys(rows, skewed_keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
