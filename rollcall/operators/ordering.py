"""Row numbering and running aggregates that avoid putting a whole table or key in one window partition.

Rows are sorted into range partitions of roughly equal size, so a hot key spans several partitions. Each partition is
processed independently, and only one aggregate per partition is carried over to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from rollcall.operators.joins import lookup
from rollcall.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33

# An aggregate function, and a function that merges two partial results, either of which may be null.
Aggregator = tuple[Callable[[Column | str], Column], Callable[[Column, Column], Column]]
LEAST: Aggregator = (F.min, least)
GREATEST: Aggregator = (F.max, greatest)
SUM: Aggregator = (F.sum, lambda left, right: coalesce(left + right, left, right))


def _sort_with_partition_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and add each row's partition id (``_slice``) and index within the partition (``_row``).

    The sorted rows are materialized to keep both values stable across retries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    return sorted_df.withColumns(
        {
            "_slice": shiftright("_row", _ROW_BITS).cast("int"),
            "_row": col("_row") % (1 << _ROW_BITS),
        }
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. The result is deterministic if ``order_by`` has no ties."""
    indexed_df = _sort_with_partition_index(df, order_by)
    partition_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return indexed_df.withColumn(output_col, partition_offset + col("_row")).drop(
        "_slice", "_row"
    )


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    aggregator: Aggregator,
    output_col: str,
) -> DataFrame:
    """Add the aggregate of ``value`` over the preceding rows with the same key; null for a key's first row."""
    aggregate, combine = aggregator
    indexed_df = _sort_with_partition_index(df, [*keys, *order_by])
    group_cols = [*keys, "_slice"]

    def preceding_window(partition_cols: Sequence[str], order_col: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    carryover_df = (
        indexed_df.groupBy(*group_cols)
        .agg(aggregate(value).alias("_own"))
        .select(
            *group_cols,
            aggregate("_own").over(preceding_window(keys, "_slice")).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    partial_df = indexed_df.withColumn(
        output_col, aggregate(value).over(preceding_window(group_cols, "_row"))
    )
    # Only a partition's first key can continue from the previous one, so at most one row per partition is broadcast.
    joined_df = lookup(
        partial_df, broadcast(carryover_df), group_cols, nulls_equal=True
    )
    return joined_df.withColumn(
        output_col, combine(col(output_col), col("_carried"))
    ).drop("_slice", "_row", "_carried")


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key. Null keys compare equal."""
    counted_df = aggregate_preceding(df, keys, order_by, lit(1), SUM, output_col)
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def top_n_ranked(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )
