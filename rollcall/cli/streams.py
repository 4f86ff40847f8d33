"""Commands that consume the CDC stream or incoming carrier data, each resuming from where it last stopped."""

from __future__ import annotations

import re
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from rollcall.cli.options import (
    MONTH_OPTION,
    RUN_OPTIONS,
    YEARS_OPTION,
    Result,
    command,
    option,
    run_from_options,
    whole_number,
)
from rollcall.model import CHANGE_LOG, FEED, FILE_LINES, SNAPSHOT
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming import (
    carriers,
    landing,
    monitoring,
    replicas,
    routing,
    versions,
    weekly,
)
from rollcall.streaming.enrollment_view import follow_view
from rollcall.streaming.envelope import CAPTURED, OPS, PLAN_ENROLLMENT
from rollcall.streaming.inputs import (
    BATCH_LIMIT_OPTIONS,
    MAX_BATCH_RECORDS,
    TOPIC_RECORDS,
    as_messages,
    read_folder_stream,
    kafka_options,
    read_kafka_stream,
)
from rollcall.streaming.sink import StreamJob
from rollcall.streaming.snapshot_refresh import SnapshotRefresh

CDC_TABLES_BY_NAME = {table.name: table for table in CAPTURED}

CDC_JOBS = {
    "replicas": replicas.replicate,
    "routing": routing.route_changes,
    "activity": monitoring.count_hourly,
    "history": lambda warehouse, messages_df: versions.track_versions(
        warehouse, messages_df, PLAN_ENROLLMENT
    ),
    "view": follow_view,
}

TRIGGER_INTERVAL_OPTION = option(
    "--every", help="keep running, with a batch per interval such as '1 minute'"
)


def message_source(parser: ArgumentParser) -> None:
    """Add the options that select a file or Kafka source and limit the micro-batch size."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="where Parquet files of messages land")
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC_PREFIX"))
    parser.add_argument(
        "--topics",
        default=".*",
        help="a pattern for the rest of the topics' names, after the dot",
    )
    parser.add_argument(
        "--max-records",
        type=whole_number,
        default=MAX_BATCH_RECORDS,
        help="in a batch from Kafka",
    )
    parser.add_argument(
        "--max-files",
        type=whole_number,
        help="in a batch from a folder; by default 64 GiB of them",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        help="a reader option's name and value",
    )


def _read_source_stream(
    warehouse: Warehouse, options: Namespace, file_source_table: Table
) -> DataFrame:
    if options.kafka:
        servers, prefix = options.kafka
        defaults = kafka_options(
            servers, rf"{re.escape(prefix)}\.(?:{options.topics})", options.max_records
        )
        return read_kafka_stream(warehouse.spark, defaults | dict(options.option))
    batch_limits = (
        {"maxFilesPerTrigger": str(options.max_files)}
        if options.max_files
        else BATCH_LIMIT_OPTIONS
    )
    return read_folder_stream(
        warehouse.spark,
        file_source_table,
        options.folder,
        batch_limits | dict(options.option),
    )


def _read_message_stream(warehouse: Warehouse, options: Namespace) -> DataFrame:
    source_df = _read_source_stream(warehouse, options, CHANGE_LOG)
    return as_messages(source_df) if options.kafka else source_df


def _run_streaming_job(job: StreamJob, options: Namespace) -> Result:
    job.start(options.every).awaitTermination()
    return {"batches": job.batches_stored}


@command("land-topics", message_source, TRIGGER_INTERVAL_OPTION)
def land_topics(warehouse: Warehouse, options: Namespace) -> Result:
    """Store each raw record from the CDC topics exactly once, with its topic, partition and offset."""
    return _run_streaming_job(
        landing.land_topics(
            warehouse, _read_source_stream(warehouse, options, TOPIC_RECORDS)
        ),
        options,
    )


@command(
    "follow", option("job", choices=CDC_JOBS), message_source, TRIGGER_INTERVAL_OPTION
)
def follow(warehouse: Warehouse, options: Namespace) -> Result:
    """Incrementally update replicas, routed changes, hourly counts, enrollment history or the joined view."""
    return _run_streaming_job(
        CDC_JOBS[options.job](warehouse, _read_message_stream(warehouse, options)),
        options,
    )


@command(
    "publish",
    option("name"),
    option("table", choices=CDC_TABLES_BY_NAME),
    option("--ops", nargs="+", choices=OPS, default=OPS),
    option("--columns", nargs="+", help="by default all"),
    message_source,
    TRIGGER_INTERVAL_OPTION,
)
def publish(warehouse: Warehouse, options: Namespace) -> Result:
    """Republish a table's changes, filtered to the selected operations and columns."""
    columns_by_table = {options.table: options.columns} if options.columns else {}
    publication = routing.Publication(
        options.name, [CDC_TABLES_BY_NAME[options.table]], options.ops, columns_by_table
    )
    return _run_streaming_job(
        routing.publish_changes(
            warehouse, _read_message_stream(warehouse, options), publication
        ),
        options,
    )


@command(
    "refresh-snapshot",
    *RUN_OPTIONS,
    YEARS_OPTION,
    message_source,
    TRIGGER_INTERVAL_OPTION,
)
def refresh_snapshot(warehouse: Warehouse, options: Namespace) -> Result:
    """Incrementally refresh a month's snapshot from the CDC stream."""
    refresh = SnapshotRefresh(run_from_options(options), options.years)
    return _run_streaming_job(
        refresh.follow(warehouse, _read_message_stream(warehouse, options)), options
    )


@command("merge-weekly", option("folder", help="the stored Parquet files of messages"))
def merge_weekly(warehouse: Warehouse, options: Namespace) -> Result:
    """Merge new weekly batches of CDC messages into the replicas and log each merge."""
    messages_df = warehouse.spark.read.schema(CHANGE_LOG.ddl).parquet(options.folder)
    return {"weeks": weekly.merge_weekly(warehouse, messages_df)}


@command(
    "watch-lines",
    option("folder", help="where Parquet files of numbered lines land"),
    TRIGGER_INTERVAL_OPTION,
)
def watch_lines(warehouse: Warehouse, options: Namespace) -> Result:
    """Stage the lines of carrier files as they arrive."""
    lines_df = read_folder_stream(warehouse.spark, FILE_LINES, options.folder)
    return _run_streaming_job(
        carriers.ingest_carrier_lines(warehouse, lines_df), options
    )


@command(
    "triage",
    option("folder", help="where Parquet files of feed rows land"),
    MONTH_OPTION,
    TRIGGER_INTERVAL_OPTION,
)
def triage(warehouse: Warehouse, options: Namespace) -> Result:
    """Check incoming carrier records against the snapshot as of command startup."""
    carriers.build_candidate_index(
        warehouse, warehouse.read(SNAPSHOT, [options.month.key]), options.month
    )
    feed_df = read_folder_stream(warehouse.spark, FEED, options.folder)
    return _run_streaming_job(
        carriers.triage_arriving_records(warehouse, feed_df, options.month), options
    )


COMMANDS = (
    land_topics,
    follow,
    publish,
    refresh_snapshot,
    merge_weekly,
    watch_lines,
    triage,
)
