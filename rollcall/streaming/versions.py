"""SCD Type 2 history of a captured table, with validity ranges expressed as LSNs instead of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    least,
    lit,
    struct,
    when,
)

from rollcall.functions.conditions import all_present
from rollcall.operators.joins import union_by_name
from rollcall.operators.ordering import LEAST, aggregate_preceding
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.operators.ranking import first_per_key
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, StagedWrite, Warehouse
from rollcall.streaming.envelope import DELETE, TRUNCATE, CapturedTable, deliveries
from rollcall.streaming.keyed import COMMIT_NO, KeyedTable
from rollcall.streaming.sink import StreamJob

LISTED_TRUNCATES_LIMIT = 100


def history_table(table: CapturedTable) -> KeyedTable:
    """Return the history table, which stores one row per change, including deletes."""
    columns = {
        **columns_of_type("bigint", "id from_lsn to_lsn msg_seq"),
        **columns_of_type("string", "op ended_by"),
        COMMIT_NO: "bigint",
    }
    return KeyedTable(
        Table(f"history_{table.name}", {**columns, **table.fields}), ["id", "from_lsn"]
    )


def versions(warehouse: Warehouse, table: CapturedTable) -> DataFrame:
    """Return every row version with the LSN and operation that closed it. Both are null for current versions."""
    history_df = history_table(table).read(warehouse).filter(col("op") != DELETE)
    return history_df.select("id", "from_lsn", "to_lsn", "ended_by", *table.fields)


def close_versions(
    changes_df: DataFrame,
    truncates_df: DataFrame,
    collect_limit: int = LISTED_TRUNCATES_LIMIT,
) -> DataFrame:
    """Set each change's to_lsn and ended_by from the next change to its ID or the next truncate, whichever is first.

    Up to ``collect_limit`` truncates are collected and searched as an array literal. Above that limit, they are
    unioned with the changes and sorted by LSN.
    """
    from_lsn = col("from_lsn")
    lsn_desc = desc("from_lsn")
    df = aggregate_preceding(
        changes_df, ["id"], [lsn_desc], struct(from_lsn, "op"), LEAST, "next"
    )
    truncate_lsns = collect_distinct_bounded(truncates_df, from_lsn, collect_limit)
    if truncate_lsns is None:
        truncate_lsn = when(col("id").isNull(), from_lsn)
        sort_order = [lsn_desc, asc_nulls_last("id")]
        df = aggregate_preceding(
            union_by_name([df, truncates_df]),
            [],
            sort_order,
            truncate_lsn,
            LEAST,
            "cut",
        ).filter(all_present("id"))
    else:
        later_truncates = F.filter(
            lit(truncate_lsns).cast("array<bigint>"), lambda lsn: lsn > from_lsn
        )
        df = df.withColumn("cut", array_min(later_truncates))
    to_lsn = least("next.from_lsn", "cut")
    ended_by = when(to_lsn == col("next.from_lsn"), col("next.op")).when(
        all_present("cut"), TRUNCATE
    )
    return df.withColumns({"to_lsn": to_lsn, "ended_by": ended_by}).drop("next", "cut")


def track_versions(
    warehouse: Warehouse, messages: DataFrame, table: CapturedTable
) -> StreamJob:
    """Build a job that maintains the table's history.

    A late-arriving change is inserted in LSN order and shortens the preceding version. Each batch recomputes only the
    versions of the IDs it changes, or all versions if it contains a new truncate. Only versions that are new or whose
    to_lsn or ended_by has changed are upserted.
    """
    history = history_table(table)
    truncate_table = Table(f"history_{table.name}_truncate", {"from_lsn": "bigint"})

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        new_truncates_df = (
            batch_df.filter(col("op") == TRUNCATE)
            .select("from_lsn")
            .subtract(warehouse.read(truncate_table))
        )
        (truncate_write,) = warehouse.stage(Append(truncate_table, new_truncates_df))
        changes_df = batch_df.filter(all_present("id"))
        version_end = struct("to_lsn", "ended_by")
        stored_df = history.read(
            warehouse, None if truncate_write.row_count else changes_df.select("id")
        )
        combined_df = union_by_name(
            [stored_df.withColumn("stored_end", version_end), changes_df]
        )
        deduplicated_df = first_per_key(
            combined_df, history.keys, ["msg_seq", desc_nulls_last(COMMIT_NO)]
        )
        versions_df = close_versions(
            deduplicated_df, warehouse.preview([truncate_write]).read(truncate_table)
        )
        return [
            truncate_write,
            *warehouse.stage(
                history.upsert(
                    warehouse,
                    versions_df.filter(~version_end.eqNullSafe(col("stored_end"))),
                )
            ),
        ]

    after_cols = [table.image("after")[name].alias(name) for name in table.fields]
    events_df = deliveries(messages, [table]).select(
        "id", col("lsn").alias("from_lsn"), "msg_seq", "op", *after_cols
    )
    return StreamJob(history.table.name, warehouse, events_df, stage_batch, [history])
