"""Decode CDC messages and route them by table, or filter them into a publication."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollcall.functions.dates import from_epoch_millis
from rollcall.model import CHANGE_LOG
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, StagedWrite, Warehouse
from rollcall.streaming.envelope import (
    CAPTURED,
    OPS,
    CapturedTable,
    decode,
    deliveries,
    deduplicate_changes,
    is_malformed,
    is_change_for_table,
)
from rollcall.streaming.sink import StreamJob

_IMAGE_SIDES = ("before", "after")
_HEADER_COLUMNS = {
    "op": "string",
    **columns_of_type("bigint", "lsn id"),
    "committed_at": "timestamp_ntz",
}

# For Kafka sources, msg_seq is an offset, so it is unique only within a topic partition.
_POSITION_COLUMNS = {"topic": "string", "partition_no": "int", "msg_seq": "bigint"}

MESSAGE_LOG = Table(
    "change_disposition",
    {
        **_POSITION_COLUMNS,
        **columns_of_type("string", "disposition table_name"),
        **_HEADER_COLUMNS,
    },
)
QUARANTINE = Table(
    "change_quarantine",
    {
        "consumer": "string",
        **_POSITION_COLUMNS,
        **CHANGE_LOG.columns,
        "disposition": "string",
    },
)


def decode_for_quarantine(
    messages: DataFrame, tables: Sequence[CapturedTable]
) -> DataFrame:
    """Decode messages, retaining the raw payload only for those that will be quarantined."""
    return decode(messages, tables).withColumn(
        "msg_value", when(is_malformed(), col("msg_value"))
    )


def quarantine(decoded_df: DataFrame, consumer: str) -> Append:
    """Build the append that quarantines a batch's malformed and invalid messages with their raw payloads."""
    return Append(
        QUARANTINE,
        decoded_df.filter(is_malformed()).withColumn("consumer", lit(consumer)),
    )


def routed_table(table: CapturedTable) -> Table:
    """Return the output table for a captured table's change events, with typed before and after images."""
    image_type = f"struct<{Table(table.name, table.columns).ddl}>"
    return Table(
        f"changes_{table.name}",
        {
            "msg_seq": "bigint",
            **_HEADER_COLUMNS,
            **dict.fromkeys(_IMAGE_SIDES, image_type),
        },
    )


def route_changes(
    warehouse: Warehouse,
    messages: DataFrame,
    tables: Sequence[CapturedTable] = CAPTURED,
) -> StreamJob:
    """Build a job that logs each message's disposition, routes change events by table and quarantines bad messages."""

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        routed_writes = [
            Append(
                routed_table(t),
                batch_df.filter(is_change_for_table(t)).withColumns(
                    {side: t.image(side) for side in _IMAGE_SIDES}
                ),
            )
            for t in tables
        ]
        return warehouse.stage(
            Append(MESSAGE_LOG, batch_df),
            quarantine(batch_df, "routing"),
            *routed_writes,
        )

    decoded_df = decode_for_quarantine(messages, tables).withColumn(
        "committed_at", from_epoch_millis("ts_ms")
    )
    return StreamJob("routing", warehouse, decoded_df, stage_batch)


@dataclass(frozen=True)
class Publication:
    """The tables, operations and columns exposed to a consumer. A table without a column list exposes all columns."""

    name: str
    tables: Sequence[CapturedTable] = CAPTURED
    ops: Collection[str] = OPS
    columns: Mapping[str, Collection[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        columns_by_table = {table.name: table.columns for table in self.tables}
        for name, column_list in self.columns.items():
            if (
                name not in columns_by_table
                or "id" not in column_list
                or set(column_list) - set(columns_by_table[name])
            ):
                raise ValueError(
                    f"the column list for {name} must be for a published table, valid, and include id"
                )
        if set(self.ops) - set(OPS):
            raise ValueError(f"operations are among {OPS}")

    def visible_tables(self) -> list[CapturedTable]:
        """Return the published tables, restricted to their published columns."""
        return [
            replace(
                t,
                fields={
                    name: dtype
                    for name, dtype in t.fields.items()
                    if name in self.columns.get(t.name, t.fields)
                },
            )
            for t in self.tables
        ]

    def output(self, table_name: str) -> Table:
        """Return the output table for a table's published changes, with a before and an after column per field."""
        table = next(
            table for table in self.visible_tables() if table.name == table_name
        )
        image_schema = {
            f"{side}_{name}": dtype
            for side in _IMAGE_SIDES
            for name, dtype in table.fields.items()
        }
        return Table(
            f"published_{self.name}_{table_name}",
            {**columns_of_type("bigint", "id lsn"), "op": "string", **image_schema},
        )


def publish_changes(
    warehouse: Warehouse, messages: DataFrame, publication: Publication
) -> StreamJob:
    """Build a job that republishes each change in the publication once.

    Unpublished columns are never decoded, so they never reach the job's state either.
    """
    tables = publication.visible_tables()
    is_published_op = col("op").isin(*publication.ops)

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        def flatten_changes(table: CapturedTable) -> DataFrame:
            field_cols = [
                table.image(side)[name].alias(f"{side}_{name}")
                for side in _IMAGE_SIDES
                for name in table.fields
            ]
            return batch_df.filter(is_change_for_table(table)).select(
                "id", "lsn", "op", *field_cols
            )

        return warehouse.stage(
            *(
                Append(publication.output(table.name), flatten_changes(table))
                for table in tables
            )
        )

    image_cols = [
        when(is_published_op, t.image(side)).alias(f"{t.name}_{side}")
        for t in tables
        for side in _IMAGE_SIDES
    ]
    changes_df = deduplicate_changes(
        deliveries(messages, tables), "op", *image_cols
    ).filter(is_published_op)
    return StreamJob(
        f"publication_{publication.name}", warehouse, changes_df, stage_batch
    )
