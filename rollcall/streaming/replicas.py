"""Replicas of the captured tables. The change with the highest LSN takes precedence, regardless of arrival order.

Deleted rows are retained as delete markers, and the latest truncate as a marker with a null id, so that a
late-arriving update cannot restore a removed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollcall.functions.conditions import all_present, holds
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, StagedWrite, Warehouse
from rollcall.streaming.envelope import (
    CAPTURED,
    DELETE,
    TRUNCATE,
    CapturedTable,
    is_change_for_table,
)
from rollcall.streaming.keyed import KeyedTable
from rollcall.streaming.routing import decode_for_quarantine, quarantine
from rollcall.streaming.sink import StreamJob


def replica_of(table: CapturedTable) -> KeyedTable:
    """Define the replica table, which stores each id's latest change and whether the row is still ``live``."""
    columns = {
        **table.columns,
        **columns_of_type("bigint", "lsn msg_seq"),
        "live": "boolean",
    }
    return KeyedTable(
        Table(f"replica_{table.name}", columns),
        ["id"],
        version="lsn",
        arrival=["msg_seq"],
    )


def as_replica_rows(decoded_df: DataFrame, table: CapturedTable) -> DataFrame:
    """Convert a table's deliveries to its replica schema."""
    is_live = ~col("op").isin(DELETE, TRUNCATE)
    fields = [
        when(is_live, table.image("after")[name]).alias(name) for name in table.fields
    ]
    return decoded_df.filter(is_change_for_table(table)).select(
        "id", *fields, "lsn", "msg_seq", is_live.alias("live")
    )


def get_last_truncate(warehouse: Warehouse, table: CapturedTable) -> DataFrame:
    """Return a single row with the LSN of the replica's latest truncate, which is null if there has been none."""
    return (
        replica_of(table)
        .stored(warehouse)
        .filter(col("id").isNull())
        .select(F.max("lsn"))
    )


def survives_truncate(truncate_lsn: Column) -> Column:
    """Check that a replica row is live and does not predate ``truncate_lsn``, which may be null."""
    return col("live") & ~holds(col("lsn") < truncate_lsn)


def get_current_rows(
    warehouse: Warehouse, table: CapturedTable, ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest state of the given ids (all if None). ``live`` is false for deleted or truncated rows."""
    df = replica_of(table).read(warehouse, ids).filter(all_present("id"))
    return df.withColumn(
        "live", survives_truncate(get_last_truncate(warehouse, table).scalar())
    )


def live_rows(
    warehouse: Warehouse, table: CapturedTable, ids: DataFrame | None = None
) -> DataFrame:
    """Return the rows currently in the captured table, each with the LSN of its latest change."""
    return (
        get_current_rows(warehouse, table, ids)
        .filter("live")
        .select("id", "lsn", *table.fields)
    )


def apply_changes(
    warehouse: Warehouse, decoded_df: DataFrame, table: CapturedTable
) -> Append:
    """Build an idempotent upsert that applies a table's deliveries without reading the existing replica."""
    replica = replica_of(table)
    return replica.upsert(warehouse, replica.newest(as_replica_rows(decoded_df, table)))


def decode_for_replicas(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Decode messages and drop the before images, which replicas do not need."""
    return decode_for_quarantine(messages, tables).drop(
        *(f"{table.name}_before" for table in tables)
    )


def replicate(
    warehouse: Warehouse,
    messages: DataFrame,
    tables: Sequence[CapturedTable] = CAPTURED,
) -> StreamJob:
    """Apply a CDC stream to the replicas, and quarantine malformed or invalid messages."""

    def stage_batch(batch: DataFrame) -> list[StagedWrite]:
        upserts = [apply_changes(warehouse, batch, table) for table in tables]
        return warehouse.stage(*upserts, quarantine(batch, "replicas"))

    keyed_tables = [replica_of(table) for table in tables]
    return StreamJob(
        "replicas",
        warehouse,
        decode_for_replicas(messages, tables),
        stage_batch,
        keyed_tables,
    )
