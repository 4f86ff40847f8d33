"""Streaming sources: Parquet files, Kafka topics and replays of stored data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from rollcall.functions.dates import from_epoch_millis
from rollcall.model import CHANGE_LOG
from rollcall.sources.files import PARQUET_OPTIONS
from rollcall.sources.tables import ParquetFolder, Table, columns_of_type

# Process a backlog in bounded micro-batches, so a failure never loses more than one batch of work.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}
MAX_BATCH_RECORDS = 50_000_000

TOPIC_RECORDS = Table(
    "topic_record",
    {
        "topic": "string",
        "partition_no": "int",
        "offset_no": "bigint",
        **columns_of_type("binary", "msg_key msg_value"),
        "arrived_at": "timestamp_ntz",
    },
)


def read_folder_stream(
    spark: SparkSession,
    table: Table,
    path: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. ``options`` replace the default batch size limit."""
    return (
        spark.readStream.schema(table.ddl)
        .options(**(options or BATCH_LIMIT_OPTIONS))
        .parquet(path)
    )


def read_table_stream(
    source: ParquetFolder, table: Table, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a stored table's existing files, followed by any that are added later."""
    # A file stream needs a directory or a glob pattern. Using a glob also supports single-file tables.
    parent, _, name = source.location(table).rpartition("/")
    return read_folder_stream(source.spark, table, f"{parent}/{{{name}}}", options)


def kafka_options(
    servers: str, topic_pattern: str, max_records: int = MAX_BATCH_RECORDS
) -> dict[str, str]:
    """Build options to read all topics that match a pattern, from the earliest offsets and in bounded batches."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_records),
    }


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a stream of ``TOPIC_RECORDS`` from Kafka. Requires Spark's Kafka connector on the classpath."""
    return as_topic_records(spark.readStream.format("kafka").options(**options).load())


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the ``TOPIC_RECORDS`` schema."""
    renames = {
        "partition": "partition_no",
        "offset": "offset_no",
        "key": "msg_key",
        "value": "msg_value",
    }
    arrived_at = from_epoch_millis(unix_millis("timestamp"))
    return TOPIC_RECORDS.shape(
        kafka_df.withColumnsRenamed(renames), {"arrived_at": arrived_at}
    )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert topic records to the change log schema, plus partition_no.

    All messages for a row share a Kafka partition, so their offsets determine their order.
    """
    partitioned_log = Table(
        CHANGE_LOG.name, {**CHANGE_LOG.columns, "partition_no": "int"}
    )
    return partitioned_log.shape(records, {"msg_seq": col("offset_no")})


def replay(
    table: Table, df: DataFrame, order_col: str, path: str, num_chunks: int
) -> Iterator[DataFrame]:
    """Replay stored rows as a stream, in chunks of similar size split on the non-null numeric column ``order_col``.

    Each iteration appends one chunk to the new directory ``path`` and yields a stream over it. Running a job to the
    end of its input on each iteration therefore stops and resumes it between chunks.
    """
    bounds = (
        df.approxQuantile(
            order_col, [chunk / num_chunks for chunk in range(1, num_chunks)], 0.01
        )
        if num_chunks > 1
        else []
    )
    for lower, upper in pairwise([None, *sorted(set(map(int, bounds))), None]):
        chunk = df if lower is None else df.filter(col(order_col) > lower)
        chunk = chunk if upper is None else chunk.filter(col(order_col) <= upper)
        chunk.write.options(**PARQUET_OPTIONS).mode("append").parquet(path)
        yield read_folder_stream(df.sparkSession, table, path)
