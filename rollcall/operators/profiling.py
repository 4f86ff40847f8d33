"""Data profiling checks that substitute for database constraints and catalog queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.numbers import total
from rollcall.operators.joins import union_by_name

# A column is treated as temporal if its name contains one of these substrings.
TEMPORAL_NAME_PARTS = ("dt", "date", "month", "time")


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def row_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return ``row_count`` per group, including null groups. Without grouping columns, always return one row."""
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def collect_distinct_bounded(
    df: DataFrame, column: Column | str, limit: int = 10_000
) -> list | None:
    """Collect a low-cardinality column's distinct values, or return None if there are more than ``limit``."""
    distinct_rows = (
        df.select(column)
        .toDF("value")
        .distinct()
        .orderBy("value")
        .limit(limit + 1)
        .collect()
    )
    return [row.value for row in distinct_rows] if len(distinct_rows) <= limit else None


def profile_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of nulls and duplicates in a candidate primary key."""
    key_not_null = all_present(*keys)
    row_count = col("row_count")
    return row_counts(df, *keys).agg(
        total(row_count).alias("total_rows"),
        total(when(~key_not_null, row_count)).alias("null_key_rows"),
        count_if(key_not_null).alias("distinct_keys"),
        count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        total(when(key_not_null, row_count - 1)).alias("surplus_rows"),
    )


def profile_foreign_key(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row summary counting the rows whose foreign key is null or missing from ``parent_df``."""
    key_not_null = all_present(*keys)
    row_count = col("_rows")
    tagged_keys = union_by_name(
        [
            df.select(*keys, lit(False).alias("_target")),
            parent_df.select(*keys, lit(True).alias("_target")),
        ]
    )
    key_stats = tagged_keys.groupBy(*keys).agg(
        count_if(~col("_target")).alias("_rows"), F.max("_target").alias("_found")
    )
    return key_stats.agg(
        total(row_count).alias("total_rows"),
        total(when(~key_not_null, row_count)).alias("null_refs"),
        total(when(key_not_null & ~col("_found"), row_count)).alias("orphan_rows"),
    )


def profile_temporal_columns(df: DataFrame) -> DataFrame:
    """Compute the min and max (as strings) and the null count of every temporal column in one scan."""

    def format_value(value: Column, dtype: str) -> Column:
        text = value.cast("string")
        return substring_index(text, ".", 1) if dtype.startswith("timestamp") else text

    profiles = [
        struct(
            lit(col_name).alias("column_name"),
            format_value(F.min(col_name), dtype).alias("min_value"),
            format_value(F.max(col_name), dtype).alias("max_value"),
            count_if(col(col_name).isNull()).alias("null_count"),
        )
        for col_name, dtype in df.dtypes
        if any(part in col_name for part in TEMPORAL_NAME_PARTS)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
