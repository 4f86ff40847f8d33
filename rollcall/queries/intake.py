"""Queries for batch and streaming ingestion of carrier data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs import ingest
from rollcall.model import FEED, FILE_LINES, CARRIER_FIELDS, SNAPSHOT
from rollcall.operators.joins import union_by_name
from rollcall.queries.context import MONTH, WAVES, open_catalog, working_copy
from rollcall.scratch import new_output_path
from rollcall.sources.carrier_files import LINE_KEY, assign_seq_nums
from rollcall.streaming import carriers
from rollcall.streaming.inputs import replay, read_table_stream


def feed_sequence_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seq_num to each incoming line, continuing from the feed's current maximum."""
    first_seq_num = working_copy(spark, data_dir, FEED).next_number(FEED)
    return assign_seq_nums(
        open_catalog(spark, data_dir).read(FILE_LINES), first_seq_num
    )


def carrier_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the carrier files into the feed and return each data line's parsed fields or reject reason."""
    warehouse = working_copy(spark, data_dir, written=[FEED])
    ingest.ingest_lines(warehouse, open_catalog(spark, data_dir).read(FILE_LINES))
    loaded_df = warehouse.read(FEED).join(
        warehouse.read(ingest.LINES_SEEN).select("seq_num", "line_no"), "seq_num"
    )
    metadata_columns = ["carrier_name", "recon_month", "file_process_dt"]
    return union_by_name([loaded_df, warehouse.read(ingest.REJECTED_LINES)]).select(
        *LINE_KEY,
        *metadata_columns,
        "reject_reason",
        "seq_num",
        "processing_status",
        *CARRIER_FIELDS,
    )


def carrier_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the carrier files through a stream that restarts mid-file and return line counts per file name."""
    warehouse = working_copy(spark, data_dir)
    lines_df = open_catalog(spark, data_dir).read(FILE_LINES)
    for line_stream in replay(
        FILE_LINES, lines_df, "line_no", new_output_path(spark, "landing"), WAVES
    ):
        carriers.ingest_carrier_lines(warehouse, line_stream).catch_up()
    sum_exprs = [
        F.sum(name).alias(name) for name in ingest.LINE_COUNTS if name != "changed"
    ]
    return warehouse.read(ingest.LOAD_LOG).groupBy("source_file_name").agg(*sum_exprs)


def feed_triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the streamed feed against the snapshot and return each pending record's outcome and candidate count."""
    warehouse = working_copy(spark, data_dir)
    catalog = open_catalog(spark, data_dir)
    carriers.build_candidate_index(warehouse, catalog.read(SNAPSHOT), MONTH)
    carriers.triage_arriving_records(
        warehouse, read_table_stream(catalog, FEED), MONTH
    ).catch_up()
    return warehouse.read(carriers.TRIAGE)
