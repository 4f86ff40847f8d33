"""A materialized view joining enrollments to people and applications, updated when any of the three changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.operators.joins import lookup, union_by_name
from rollcall.scratch import materialize
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import StagedWrite, Warehouse
from rollcall.streaming.envelope import (
    APPLICATION,
    CAPTURED,
    PERSON,
    PLAN_ENROLLMENT,
    TRUNCATE,
    is_change_for_table,
)
from rollcall.streaming.keyed import COMMIT_NO, KeyedTable
from rollcall.streaming.replicas import (
    apply_changes,
    as_replica_rows,
    get_current_rows,
    decode_for_replicas,
    live_rows,
    replica_of,
)
from rollcall.streaming.routing import quarantine
from rollcall.streaming.sink import StreamJob

VIEW_COLUMNS = {
    "plan_enrt_id": "bigint",
    **columns_of_type("string", "plan_cd enrollment_status"),
    **columns_of_type("bigint", "person_id appln_id"),
    **columns_of_type("string", "first_name last_name"),
    "birth_date": "date",
    **columns_of_type("string", "logical_id application_status"),
}


VIEW = KeyedTable(
    Table("enrollment_view", {**VIEW_COLUMNS, "live": "boolean", COMMIT_NO: "bigint"}),
    ["plan_enrt_id"],
)

# Map each person and application to every enrollment that has ever referenced it.
_REVERSE_INDEXES = {
    table.name: KeyedTable(
        Table(
            f"enrollment_by_{key}", columns_of_type("bigint", f"{key} id {COMMIT_NO}")
        ),
        [key, "id"],
    )
    for table, key in ((PERSON, "person_id"), (APPLICATION, "appln_id"))
}

# Callback that stages a derived table's writes for a batch. It receives a snapshot with the updated replicas, the
# batch, and the ids of enrollments that changed or whose person or application changed (None after a truncate).
DerivedTableUpdater = Callable[
    [Warehouse, DataFrame, DataFrame | None], list[StagedWrite]
]


def sync_enrollments(
    warehouse: Warehouse,
    messages: DataFrame,
    derived_table: KeyedTable,
    updater: DerivedTableUpdater,
) -> StreamJob:
    """Keep the replicas current, using ``updater`` to maintain ``derived_table`` in the same commits."""

    def stage_batch(batch: DataFrame) -> list[StagedWrite]:
        replica_upserts = [apply_changes(warehouse, batch, table) for table in CAPTURED]
        changes = as_replica_rows(batch, PLAN_ENROLLMENT)
        indexes = _REVERSE_INDEXES.values()
        index_upserts = [
            index.upsert(warehouse, changes.select(index.keys).dropna().distinct())
            for index in indexes
        ]
        staged = warehouse.stage(
            *replica_upserts, *index_upserts, quarantine(batch, "enrollments")
        )
        has_truncate = not batch.filter(col("op") == TRUNCATE).isEmpty()
        ids = None if has_truncate else materialize(_affected_ids(warehouse, batch))
        return staged + updater(warehouse.preview(staged), batch, ids)

    # Progress is tracked per derived table, so a new table starts from the first message.
    keyed_tables = [
        *map(replica_of, CAPTURED),
        *_REVERSE_INDEXES.values(),
        derived_table,
    ]
    return StreamJob(
        f"enrollments-{derived_table.table.name}",
        warehouse,
        decode_for_replicas(messages),
        stage_batch,
        keyed_tables,
    )


def follow_view(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Maintain one row per live enrollment. Enrollments with a missing person or application are kept, with nulls."""

    def stage_view_upsert(
        snapshot: Warehouse, batch: DataFrame, ids: DataFrame | None
    ) -> list[StagedWrite]:
        return snapshot.stage(VIEW.upsert(snapshot, _join_enrollments(snapshot, ids)))

    return sync_enrollments(warehouse, messages, VIEW, stage_view_upsert)


def read_view(warehouse: Warehouse) -> DataFrame:
    """Read the current live rows of the enrollment view."""
    return VIEW.read(warehouse).filter("live").select(*VIEW_COLUMNS)


def _affected_ids(previous_snapshot: Warehouse, batch: DataFrame) -> DataFrame:
    """Return ids of enrollments that the batch changes or that have ever referenced a person or application in it."""
    dependents = [
        index.stored(
            previous_snapshot,
            batch.filter(col("table_name") == name).select(
                col("id").alias(index.keys[0])
            ),
        )
        for name, index in _REVERSE_INDEXES.items()
    ]
    return union_by_name(
        df.select("id")
        for df in (batch.filter(is_change_for_table(PLAN_ENROLLMENT)), *dependents)
    )


def _join_enrollments(snapshot: Warehouse, ids: DataFrame | None) -> DataFrame:
    """Build current view rows for ``ids`` (all if None), looking up only the people and applications they reference."""
    renames = {"id": "plan_enrt_id", "status": "enrollment_status"}
    enrollments = (
        get_current_rows(snapshot, PLAN_ENROLLMENT, ids)
        .drop("lsn", "msg_seq")
        .withColumnsRenamed(renames)
    )
    person_ids = application_ids = None
    if ids is not None:
        enrollments = materialize(enrollments)
        person_ids, application_ids = (
            enrollments.select(col(key).alias("id"))
            for key in ("person_id", "appln_id")
        )
    people = live_rows(snapshot, PERSON, person_ids).select(
        col("id").alias("person_id"), *PERSON.fields
    )
    applications = live_rows(snapshot, APPLICATION, application_ids).select(
        col("id").alias("appln_id"),
        "logical_id",
        col("status").alias("application_status"),
    )
    return lookup(
        lookup(enrollments, applications, ["appln_id"]), people, ["person_id"]
    )
