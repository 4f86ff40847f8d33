"""Change data capture (CDC) queries that replay the change log as a stream or analyze it as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import (
    CHANGE_LOG,
    FEED,
    MEMBERS,
    PLAN_CATALOG,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
)
from rollcall.operators.profiling import union_with_labels
from rollcall.queries.context import (
    MONTH,
    WAVES,
    create_cycle_run,
    open_catalog,
    working_copy,
)
from rollcall.scratch import new_output_path
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming import (
    enrollment_view,
    monitoring,
    readiness,
    replicas,
    routing,
    versions,
    weekly,
)
from rollcall.streaming.envelope import (
    CAPTURED,
    DELETE,
    INSERT,
    PERSON,
    PLAN_ENROLLMENT,
    UPDATE,
)
from rollcall.streaming.inputs import replay
from rollcall.streaming.sink import StreamJob
from rollcall.streaming.snapshot_refresh import SnapshotRefresh


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_catalog(spark, data_dir).read(CHANGE_LOG)


def _replay_change_log(
    warehouse: Warehouse,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *job_args: object,
) -> Warehouse:
    spark = warehouse.spark
    for stream in replay(
        CHANGE_LOG,
        _read_change_log(spark, data_dir),
        "msg_seq",
        new_output_path(spark, "landing"),
        WAVES,
    ):
        job_factory(warehouse, stream, *job_args).catch_up()
    return warehouse


def change_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and route the stream, and return each message's disposition."""
    warehouse = _replay_change_log(
        working_copy(spark, data_dir), data_dir, routing.route_changes
    )
    return warehouse.read(routing.MESSAGE_LOG).drop("topic", "partition_no")


def change_publication_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish person inserts, updates and deletes, projected to ID, last name and email."""
    publication = routing.Publication(
        "contacts",
        [PERSON],
        [INSERT, UPDATE, DELETE],
        {PERSON.name: ["id", "last_name", "email"]},
    )
    warehouse = _replay_change_log(
        working_copy(spark, data_dir), data_dir, routing.publish_changes, publication
    )
    return warehouse.read(publication.output(PERSON.name))


def change_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three replicas from the stream, and return the union of their live rows."""
    warehouse = _replay_change_log(
        working_copy(spark, data_dir), data_dir, replicas.replicate
    )
    return union_with_labels(
        {table.name: replicas.live_rows(warehouse, table) for table in CAPTURED},
        "table_name",
    )


def change_weekly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into the replicas in weekly batches, and return the merge log."""
    warehouse = working_copy(spark, data_dir)
    weekly.merge_weekly(warehouse, _read_change_log(spark, data_dir))
    return warehouse.read(weekly.MERGE_LOG)


def change_version_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the full version history of each plan enrollment."""
    warehouse = _replay_change_log(
        working_copy(spark, data_dir),
        data_dir,
        versions.track_versions,
        PLAN_ENROLLMENT,
    )
    return versions.versions(warehouse, PLAN_ENROLLMENT).drop("appln_id", "person_id")


def change_enrollment_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the view of live enrollments joined to their person and application."""
    return enrollment_view.read_view(
        _replay_change_log(
            working_copy(spark, data_dir), data_dir, enrollment_view.follow_view
        )
    )


def snapshot_refresh_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the month's snapshot from the stream, and return each row with its source enrollment and person."""
    warehouse = working_copy(
        spark, data_dir, SNAPSHOT, SNAPSHOT_ORIGINS, FEED, PLAN_CATALOG, MEMBERS
    )
    _replay_change_log(warehouse, data_dir, SnapshotRefresh(create_cycle_run()).follow)
    return warehouse.read(SNAPSHOT, [MONTH.key]).join(
        warehouse.read(SNAPSHOT_ORIGINS), "seq_num", "left"
    )


def change_hourly_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's changes by commit hour, table and operation."""
    warehouse = _replay_change_log(
        working_copy(spark, data_dir), data_dir, monitoring.count_hourly
    )
    return warehouse.read(monitoring.HOURLY_ACTIVITY).drop("month")


def change_column_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each update, with their old and new values."""
    return monitoring.column_changes(_read_change_log(spark, data_dir))


def change_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and out-of-order deliveries per table."""
    return monitoring.delivery_audit(_read_change_log(spark, data_dir))


def change_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit-to-arrival lag quantiles per table."""
    return monitoring.lag_quantiles(_read_change_log(spark, data_dir))


def change_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys, each accounting for at least 1% of keyed messages."""
    return monitoring.hot_keys(_read_change_log(spark, data_dir))


def change_capture_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and operations in the stream, including those this library does not consume."""
    return readiness.capture_inventory(_read_change_log(spark, data_dir))


def change_published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each captured table's published columns with its declared schema."""
    return readiness.published_columns(_read_change_log(spark, data_dir))


def change_before_image_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report before-image completeness for each table's updates and deletes."""
    return readiness.before_images(_read_change_log(spark, data_dir))
