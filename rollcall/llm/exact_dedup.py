"""Exact text deduplication by most-significant-digit radix partitioning. Compares bytes rather than relying on hashes.

Texts are first grouped by length. Each pass splits every group by a prefix of the remaining bytes (the radix digit)
and resolves groups that contain a single text or have no bytes left. Only the unread suffixes of the unresolved rows
are carried into the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring,
    when,
)

from rollcall.llm.steps import stored, stored_result
from rollcall.llm.texts import encode_utf8
from rollcall.operators.joins import union_by_name
from rollcall.operators.screens import sparse_lookup

# Most texts differ within the first few bytes and the rest are mostly duplicates, so the prefix length grows quickly.
INITIAL_PREFIX_BYTES = 128
PREFIX_GROWTH_FACTOR = 32
MAX_PREFIX_BYTES = 1 << 22


@stored_result
def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    first_digit_bytes: int = INITIAL_PREFIX_BYTES,
) -> DataFrame:
    """Group identical texts and return each row's id, its group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    The row with the largest id in each group is kept. Null texts are treated as empty, and null ids sort first. Rows
    with duplicate id and text are all counted and get the same result. The columns in ``carry`` are passed through;
    all others are ignored.
    """
    carry_aliases = [f"carried_{i}" for i in range(len(carry))]
    df = docs.select(id_col, *carry, encode_utf8(text_col)).toDF(
        "id", *carry_aliases, "rest"
    )
    df = df.withColumn("group", length("rest").cast("long"))
    resolved_dfs, prefix_bytes = [], first_digit_bytes
    while True:
        df = stored(_split_groups_by_prefix(df, ["id", *carry_aliases], prefix_bytes))
        resolved_dfs.append(df.filter(col("group").isNull()))
        df = df.filter(col("group").isNotNull()).drop("keep_id", "group_size")
        if df.isEmpty():
            break
        prefix_bytes = min(prefix_bytes * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)
    results = union_by_name(resolved_dfs).selectExpr(
        "id", "keep_id", "group_size", "id <=> keep_id", *carry_aliases
    )
    return results.toDF(id_col, "keep_id", "group_size", "kept", *carry)


def _split_groups_by_prefix(
    df: DataFrame, passthrough_cols: Sequence[str], prefix_bytes: int
) -> DataFrame:
    """Split each ``group`` by the first ``prefix_bytes`` bytes of ``rest``. Resolved rows get a null group.

    Groups are partially aggregated before the shuffle and never collected, so arbitrarily skewed groups are safe. A
    text with a unique prefix is resolved without shuffling its row.
    """
    df = df.withColumns(
        {
            "digit": substring("rest", 1, prefix_bytes),
            "rest": substr("rest", lit(prefix_bytes + 1)),
        }
    )
    prefix_counts = df.groupBy("group", "digit").agg(
        count("*").alias("size"), F.max("id").alias("largest")
    )
    subgroups = stored(
        prefix_counts.filter(col("size") > 1).withColumn(
            "subgroup", monotonically_increasing_id()
        )
    )
    is_unresolved = col("size").isNotNull() & (length("rest") > 0)
    return sparse_lookup(df, subgroups, ["group", "digit"]).select(
        *passthrough_cols,
        coalesce("largest", "id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        when(is_unresolved, col("subgroup")).alias("group"),
        when(is_unresolved, col("rest")).alias("rest"),
    )
