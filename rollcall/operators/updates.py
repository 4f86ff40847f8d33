"""Update, delete and insert operations expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from rollcall.functions.conditions import all_present, holds
from rollcall.operators.joins import flag_existing, lookup, union_by_name
from rollcall.operators.ranking import first_per_key
from rollcall.operators.screens import sparse_lookup

UPDATED_FLAG = "row_updated"


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows that satisfy the condition, and mark them in ``UPDATED_FLAG``."""
    update_exprs = {
        name: when(col(UPDATED_FLAG), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return table.withColumn(UPDATED_FLAG, holds(condition)).withColumns(update_exprs)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that satisfy the condition. Rows where it evaluates to null are kept."""
    return table.filter(~holds(condition))


def update_by_key(
    table: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    *,
    null_keeps: Sequence[str] = (),
    stamp: Mapping[str, Column] | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Update matching rows of ``table`` from ``updates_df``, which must have one row per key.

    Nulls overwrite existing values, except in the columns listed in ``null_keeps``. Columns missing from the table
    are added. Matched rows receive the ``stamp`` assignments and are marked in ``UPDATED_FLAG``, even if no value
    changes. ``sparse`` uses a Bloom filter to avoid shuffling unmatched rows; both inputs should then be materialized.
    """
    existing_cols = table.columns
    new_values = {
        name: col("_change")[name] for name in updates_df.columns if name not in keys
    }
    join_fn = sparse_lookup if sparse else lookup
    joined_df = join_fn(
        table,
        updates_df.select(*keys, struct(lit(True), *new_values).alias("_change")),
        keys,
    )
    assignments = {
        name: coalesce(value, name) if name in null_keeps else value
        for name, value in new_values.items()
        if name in existing_cols
    }
    updated_df = update_where(
        joined_df, col("_change").isNotNull(), {**assignments, **(stamp or {})}
    )
    return updated_df.withColumns(
        {name: value for name, value in new_values.items() if name not in existing_cols}
    ).drop("_change")


def get_rows_to_insert(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    key_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return the first incoming row for each key that is not already in ``existing_df``.

    Nulls compare equal when deduplicating incoming rows, but a key containing a null never matches ``existing_df``.

    If ``key_order`` is given, rows are range-partitioned by it, so sorting the result by it needs no second shuffle.
    This puts all rows for a key in one task, so use it only when each key is known to have few rows.
    """
    existing_keys = existing_df.select(*keys).distinct()
    if key_order is None:
        return first_per_key(incoming_df, keys, order_by).join(
            existing_keys, list(keys), "anti"
        )
    # A join would reshuffle the rows. Instead, rank a marker row first for each existing key, then filter it out.
    existing_keys = existing_keys.filter(all_present(*keys)).withColumn(
        "_stored", lit(True)
    )
    combined_df = union_by_name([incoming_df, existing_keys]).repartitionByRange(
        *key_order
    )
    return (
        first_per_key(combined_df, keys, [desc("_stored"), *order_by])
        .filter(col("_stored").isNull())
        .drop("_stored")
    )


def classify_inserts(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each incoming row's ``get_rows_to_insert`` outcome in ``id_col`` order: REPEAT, STORED or INSERTED."""
    incoming_df = incoming_df.select(id_col, *keys)
    first_rows = flag_existing(
        incoming_df.groupBy(*keys).agg(F.min(id_col).alias(id_col)),
        existing_df,
        keys,
        "_stored",
    )
    outcome = (
        when(col("_stored"), "STORED")
        .when(~col("_stored"), "INSERTED")
        .otherwise("REPEAT")
    )
    return incoming_df.join(
        first_rows.select(id_col, "_stored"), id_col, "left"
    ).select(id_col, outcome.alias("outcome"))
