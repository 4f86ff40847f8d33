"""Ingest carrier files as pending feed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    lit,
    row_number,
    when,
    xxhash64,
)

from rollcall.functions.conditions import all_present
from rollcall.functions.stamps import insert_audit_values
from rollcall.model import FEED, FILE_LINES, FeedStatus
from rollcall.operators.joins import lookup, union_by_name
from rollcall.operators.ordering import add_global_row_number
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.operators.ranking import first_per_key
from rollcall.run import utc_now
from rollcall.scratch import scratch_scope
from rollcall.sources.carrier_files import (
    BAD_DATE,
    FIELD_COUNT,
    FILE_KEY,
    LINE_KEY,
    TOO_WIDE,
    is_record_line,
    parse_lines,
)
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, ReplacePartitions, StagedWrite, Warehouse

JOB = "rollcall.file_ingest"

# Reject reason for a line whose file and line number were already received with different text.
CHANGED = "CHANGED"

# Tracks every line ever read, with the seq_num of the resulting feed row, if any.
LINES_SEEN = Table(
    "carrier_line_seen",
    {
        **dict.fromkeys(FILE_KEY, "string"),
        **columns_of_type("bigint", "line_no text_hash seq_num"),
    },
)

REJECTED_LINES = Table(
    "carrier_line_quarantine", {**FILE_LINES.columns, "reject_reason": "string"}
)

LINE_COUNTS = columns_of_type(
    "bigint", "line_count skipped loaded bad_field_count bad_date too_wide changed"
)
LOAD_LOG = Table(
    "carrier_file_load_log", {**dict.fromkeys(FILE_KEY, "string"), **LINE_COUNTS}
)


def _filter_new_lines(lines_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return unseen lines, deduplicated by file, line number and text. ``is_changed`` flags versions after the first."""
    line_key = [*FILE_KEY, "line_no"]
    arrival_order = [desc("is_seen"), asc_nulls_last("file_process_dt"), "line_text"]
    incoming_df = FILE_LINES.shape(lines_df).withColumns(
        {"text_hash": xxhash64("line_text"), "is_seen": lit(False)}
    )
    df = union_by_name(
        [seen_df.drop("seq_num").withColumn("is_seen", lit(True)), incoming_df]
    )
    df = df.withColumn(
        "is_changed",
        row_number().over(Window.partitionBy(*line_key).orderBy(*arrival_order)) > 1,
    )
    return (
        first_per_key(df, [*line_key, "text_hash"], ["is_changed", *arrival_order])
        .filter("NOT is_seen")
        .drop("is_seen")
    )


def stage_lines(
    warehouse: Warehouse, lines_df: DataFrame, ingested_at: datetime
) -> list[StagedWrite]:
    """Stage the feed, quarantine, seen-lines and load log writes for lines not seen before.

    A file is identified by carrier, month and name. It may arrive in chunks and any line may be redelivered; a line
    redelivered with different text is quarantined. Sequence numbers are assigned file by file in arrival order.
    """
    file_names = collect_distinct_bounded(lines_df, "source_file_name")
    first_seq_num = warehouse.next_number(FEED)
    seen_df = warehouse.read(LINES_SEEN)
    if file_names is not None:
        seen_df = seen_df.filter(col("source_file_name").isin(file_names))
    arrival_times_df = lines_df.groupBy("source_file_name").agg(
        F.min("file_process_dt").alias("received")
    )
    new_df = lookup(
        _filter_new_lines(lines_df, seen_df), arrival_times_df, ["source_file_name"]
    )
    sort_order = [
        ~is_record_line(),
        asc_nulls_last("received"),
        *LINE_KEY,
        *FILE_KEY,
        "text_hash",
    ]
    parsed_df = parse_lines(
        add_global_row_number(new_df, sort_order, "seq_num", first_seq_num)
    )

    reason = col("reject_reason")
    parsed_df = parsed_df.withColumn(
        "reject_reason",
        when(is_record_line() & col("is_changed"), CHANGED).otherwise(reason),
    )
    is_valid = is_record_line() & reason.isNull()
    metrics = {
        "line_count": lit(True),
        "skipped": ~is_record_line(),
        "loaded": is_valid,
        "bad_field_count": reason == FIELD_COUNT,
        "bad_date": reason == BAD_DATE,
        "too_wide": reason == TOO_WIDE,
        "changed": reason == CHANGED,
    }
    counts_df = parsed_df.groupBy(*FILE_KEY).agg(
        *(count_if(condition).alias(name) for name, condition in metrics.items())
    )
    counts_by_file = counts_df.unionByName(warehouse.read(LOAD_LOG)).groupBy(*FILE_KEY)
    insert_values = {
        "processing_status": lit(FeedStatus.PENDING),
        **insert_audit_values(JOB, ingested_at),
    }
    return warehouse.stage(
        Append(FEED, parsed_df.filter(is_valid).withColumns(insert_values)),
        Append(REJECTED_LINES, parsed_df.filter(all_present("reject_reason"))),
        Append(
            LINES_SEEN, parsed_df.withColumn("seq_num", when(is_valid, col("seq_num")))
        ),
        ReplacePartitions(
            LOAD_LOG,
            counts_by_file.agg(*(F.sum(name).alias(name) for name in LINE_COUNTS)),
        ),
    )


@scratch_scope()
def ingest_lines(
    warehouse: Warehouse, lines_df: DataFrame, ingested_at: datetime | None = None
) -> dict[str, int]:
    """Load carrier file lines into the feed. The load is idempotent: reloading a file adds no rows."""
    staged = stage_lines(warehouse, lines_df, ingested_at or utc_now())
    warehouse.publish(staged)
    return {"loaded": staged[0].row_count, "rejected": staged[1].row_count}
