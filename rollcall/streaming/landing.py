"""Store raw CDC messages in a landing table, so that consumers and replays do not depend on the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, Warehouse
from rollcall.streaming.inputs import TOPIC_RECORDS
from rollcall.streaming.sink import StreamJob

LANDED_MESSAGES = Table(
    "landed_message",
    {**TOPIC_RECORDS.columns, **columns_of_type("string", "msg_key msg_value")},
)


def land_topics(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Write each record of a ``TOPIC_RECORDS`` stream exactly once, with its key and value cast to strings.

    Nothing is decoded or deduplicated: tombstones, malformed messages and redeliveries are all stored with their own
    offsets.
    """
    return StreamJob(
        "landing",
        warehouse,
        records,
        lambda batch: warehouse.stage(Append(LANDED_MESSAGES, batch)),
    )
