"""Activity and delivery health metrics for the CDC stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
    try_subtract,
    when,
    xxhash64,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.dates import day_of, from_epoch_millis, to_epoch_millis
from rollcall.operators.ordering import GREATEST, aggregate_preceding
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.session import run_concurrently
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import ReplacePartitions, StagedWrite, Warehouse
from rollcall.streaming.envelope import (
    CAPTURED,
    CHANGE_KEY,
    UPDATE,
    CapturedTable,
    deliveries,
    deduplicate_changes,
    has_full_before,
    select_by_table,
)
from rollcall.streaming.sink import StreamJob

HOUR_MS = 3_600_000
LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

HOURLY_ACTIVITY = Table(
    "change_hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        **columns_of_type("string", "table_name op"),
        "changes": "bigint",
        "month": "string",
    },
    partition_by=["month"],
)


def count_hourly(
    warehouse: Warehouse,
    messages: DataFrame,
    tables: Sequence[CapturedTable] = CAPTURED,
) -> StreamJob:
    """Maintain change counts by source commit hour, table and op. Late changes count toward their commit hour."""

    def stage_batch(batch: DataFrame) -> list[StagedWrite]:
        months = collect_distinct_bounded(batch, "month")
        combined = HOURLY_ACTIVITY.shape(batch, {"changes": lit(1)}).unionByName(
            warehouse.read(HOURLY_ACTIVITY, months)
        )
        counts = combined.groupBy("month", "hour_start", "table_name", "op").agg(
            F.sum("changes").alias("changes")
        )
        return warehouse.stage(ReplacePartitions(HOURLY_ACTIVITY, counts, months))

    hour_start = from_epoch_millis(try_subtract("ts_ms", pmod("ts_ms", HOUR_MS)))
    changes = (
        deduplicate_changes(deliveries(messages, tables), "op", "ts_ms")
        .select("table_name", "op", hour_start.alias("hour_start"))
        .filter(all_present("hour_start"))
        .withColumn("month", trunc(day_of("hour_start"), "month").cast("string"))
    )
    return StreamJob("hourly_activity", warehouse, changes, stage_batch)


def column_changes(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Return one row per changed column of each update, with the old and new values as strings.

    An update without a full before image produces a single row with null column_name, old_value and new_value.
    """

    def build_diff_struct(name: Column, old: Column, new: Column) -> Column:
        fields = {"column_name": name, "old_value": old, "new_value": new}
        return struct(
            *(
                value.cast("string").alias(field_name)
                for field_name, value in fields.items()
            )
        )

    def diff_images(table: CapturedTable) -> Column:
        old = table.image("before")
        new = table.image("after")
        changed = [
            when(~old[c].eqNullSafe(new[c]), build_diff_struct(lit(c), old[c], new[c]))
            for c in table.columns
        ]
        null_diff = array(build_diff_struct(*[lit(None)] * 3))
        return when(has_full_before(table), array_compact(array(*changed))).otherwise(
            null_diff
        )

    diffs = when(col("op") == UPDATE, select_by_table(tables, diff_images))
    return deduplicate_changes(
        deliveries(messages, tables).withColumn("findings", diffs), inline("findings")
    )


def delivery_audit(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Count each table's redeliveries and out-of-order changes (those arriving after a higher LSN for the same row)."""
    changes = deliveries(messages, tables).groupBy(*CHANGE_KEY)
    changes = changes.agg(count("*").alias("copies"), F.min("msg_seq").alias("arrival"))
    has_id = all_present("id")
    max_prior_lsn = col("highest_before")
    return (
        aggregate_preceding(
            changes,
            ["table_name", "id"],
            ["arrival"],
            col("lsn"),
            GREATEST,
            "highest_before",
        )
        .groupBy("table_name")
        .agg(
            F.sum("copies").alias("deliveries"),
            count("*").alias("changes"),
            F.sum(col("copies") - 1).alias("redeliveries"),
            count_if(has_id & (max_prior_lsn > col("lsn"))).alias("out_of_order"),
            count_if(has_id & max_prior_lsn.isNull()).alias("ids"),
            F.max("lsn").alias("max_lsn"),
        )
    )


def lag_quantiles(
    messages: DataFrame, tables: Sequence[CapturedTable] = CAPTURED
) -> DataFrame:
    """Compute commit-to-arrival lag per table: approximate quantiles (0.01% rank error) and the exact maximum."""
    lag = try_subtract(to_epoch_millis("arrived_at"), "ts_ms")
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), 10_000)
    return (
        deliveries(messages, tables)
        .filter(all_present("ts_ms"))
        .withColumn("lag", lag)
        .groupBy("table_name")
        .agg(
            count("*").alias("deliveries"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def hot_keys(messages: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of all keyed messages, with exact counts.

    A fixed-size frequent-items sketch finds candidates with no false negatives. Only the candidates are counted,
    which avoids shuffling all the other keys.
    """
    keyed_df = messages.filter(all_present("msg_key")).withColumn(
        "hash", xxhash64("topic", "msg_key")
    )
    message_count, candidates = run_concurrently(
        messages.sparkSession,
        [
            keyed_df.count,
            lambda: keyed_df.freqItems(["hash"], min_percent / 200).first()[0],
        ],
    )
    counts = (
        keyed_df.filter(col("hash").isin(candidates))
        .groupBy("topic", "msg_key")
        .agg(count("*").alias("messages"))
    )
    return counts.filter(col("messages") * 100 >= min_percent * message_count)
