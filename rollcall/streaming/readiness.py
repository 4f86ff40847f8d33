"""Check that the source database publishes the tables, operations, columns and before images that consumers need.

These are database settings. Inferring them from the messages requires no database access and also shows when a
setting changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from rollcall.functions.numbers import percent, total
from rollcall.functions.text import first_matching_label
from rollcall.streaming.envelope import (
    CAPTURED,
    DELETE,
    INSERT,
    READ,
    UPDATE,
    CapturedTable,
    deliveries,
    image_field_names,
    has_full_before,
    parse_headers,
    is_captured,
    select_by_table,
)


def capture_inventory(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Return the count and LSN range of well-formed messages per source table and op.

    A table that is not ``captured`` either has no consumer here or has been renamed or moved to another schema.
    """
    captured = is_captured(col("source_schema"), col("source_table"), tables).alias(
        "captured"
    )
    grouped = parse_headers(messages).groupBy(
        "source_schema", "source_table", "op", captured
    )
    return grouped.agg(
        count("*").alias("messages"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
    )


def published_columns(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Return the count and LSN range of after images that contain each declared or published column, per table.

    Decoding ignores undeclared columns and reads missing declared columns as null. Messages are first aggregated by
    column set, of which there are few, so only those aggregates are exploded.
    """
    schema_counts = (
        deliveries(messages, tables)
        .filter(col("op").isin(READ, INSERT, UPDATE))
        .groupBy("table_name", image_field_names("after").alias("sent"))
        .agg(
            count("*").alias("rows"),
            F.min("lsn").alias("first_lsn"),
            F.max("lsn").alias("last_lsn"),
        )
        .withColumn("table_rows", F.sum("rows").over(Window.partitionBy("table_name")))
    )
    declared_cols = select_by_table(tables, lambda table: lit(list(table.columns)))
    col_name = col("column_name")
    is_published = array_contains("sent", col_name)
    delivery_count = total(when(is_published, col("rows")))
    return (
        schema_counts.withColumn(
            "column_name", explode(array_union("sent", declared_cols))
        )
        .groupBy(
            "table_name",
            col_name,
            array_contains(declared_cols, col_name).alias("declared"),
        )
        .agg(
            delivery_count.alias("deliveries"),
            percent(delivery_count, F.max("table_rows")).alias("sent_pct"),
            F.min(when(is_published, col("first_lsn"))).alias("first_lsn"),
            F.max(when(is_published, col("last_lsn"))).alias("last_lsn"),
        )
    )


def before_images(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Count each table's updates and deletes with a full, partial (e.g. key-only) or missing before image.

    A table's column-level change history is complete only if all of its updates have a full before image.
    """
    image_kinds = {
        "full_images": select_by_table(tables, has_full_before),
        "partial_images": select_by_table(
            tables, lambda table: table.image("before").isNotNull()
        ),
        "no_images": lit(True),
    }
    return (
        deliveries(messages, tables)
        .filter(col("op").isin(UPDATE, DELETE))
        .withColumn("kind", first_matching_label(image_kinds))
        .groupBy("table_name", "op")
        .agg(
            count("*").alias("deliveries"),
            *(count_if(col("kind") == kind).alias(kind) for kind in image_kinds),
        )
    )
