"""Incrementally refresh a month's snapshot from the change stream instead of rebuilding it.

Each original snapshot row starts a *lineage*, which references the enrollment and person in its origin record, and its
application. An enrollment without such a row starts a lineage for its holder. A lineage's target row is derived only
from its first row and the replicas, so it does not depend on micro-batch boundaries.

As elsewhere, rows are superseded rather than edited in place: the old row is marked obsolete, a pending copy with the
new values is appended, and unreported carrier records linked to the old row are requeued for matching. A lineage has no
current row if its enrollment or person no longer exists. Neither does one whose carrier or member cannot be resolved;
in that case the reason is recorded in ``set_aside``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from rollcall.functions.conditions import all_of, all_present, any_of, holds
from rollcall.functions.dates import within_lookback
from rollcall.functions.stamps import update_audit_values
from rollcall.functions.text import clip, first_matching_label
from rollcall.model import (
    FEED,
    MEMBER_KEY,
    MEMBERS,
    PLAN_CATALOG,
    SNAPSHOT,
    SNAPSHOT_ORIGINS,
    SNAPSHOT_WIDTHS,
    FeedStatus,
    SnapshotStatus,
)
from rollcall.operators.joins import flag_existing, lookup, union_by_name
from rollcall.operators.ordering import add_global_row_number
from rollcall.operators.screens import BloomFilterTable
from rollcall.operators.updates import update_by_key
from rollcall.plans.codes import ACTIVE_STATUSES, HISTORICAL_STATUSES
from rollcall.plans.month_snapshot import build_snapshot_defaults
from rollcall.plans.states import awaits_report
from rollcall.run import LOOKBACK_YEARS, Run
from rollcall.scratch import materialize
from rollcall.session import run_concurrently
from rollcall.sources.parts import get_partitions
from rollcall.sources.tables import Table, columns_of_type
from rollcall.sources.warehouse import Append, ReplacePartitions, StagedWrite, Warehouse
from rollcall.streaming.enrollment_view import sync_enrollments
from rollcall.streaming.envelope import (
    APPLICATION,
    PERSON,
    PLAN_ENROLLMENT,
    is_change_for_table,
)
from rollcall.streaming.keyed import COMMIT_NO, KeyedTable
from rollcall.streaming.replicas import get_current_rows
from rollcall.streaming.sink import StreamJob

JOB = "rollcall.snapshot_refresh"

UNKNOWN_PLAN = "UNKNOWN_PLAN"
UNKNOWN_MEMBER = "UNKNOWN_MEMBER"

_TABLES_BY_JOIN_KEY = {
    "plan_enrt_id": PLAN_ENROLLMENT,
    "person_id": PERSON,
    "appln_id": APPLICATION,
}

# A new row never inherits match state from its lineage's first row, and inherits carrier state only for the same plan.
_MATCH_STATE = ("matched_sw", "mapped_sw", "mul_match_sw", "comments", "error_cd")
_CARRIER_STATE = ("subscr_id", "mbr_id", "extnd_cov_end_dt")


@dataclass(frozen=True)
class SnapshotRefresh:
    """Maintains the snapshot for the run's month. New rows get the run's batch ID."""

    run: Run
    years: int = LOOKBACK_YEARS

    @property
    def lineages(self) -> KeyedTable:
        """The state table of changed lineages: the seq_num of each one's current row, if any, and its ``set_aside`` reason.

        A lineage is keyed by the seq_num of its first row, or by its enrollment ID if it is a ``newcomer``
        (an enrollment with no row in the original snapshot).
        """
        columns = {
            **columns_of_type("bigint", f"lineage seq_num {COMMIT_NO}"),
            "newcomer": "boolean",
            "set_aside": "string",
        }
        return KeyedTable(
            Table(f"snapshot_lineage_{self.run.month.key}", columns),
            ["lineage", "newcomer"],
        )

    def follow(self, warehouse: Warehouse, messages: DataFrame) -> StreamJob:
        """Build a job that applies messages to the replicas, snapshot and feed in a single commit per batch."""
        return sync_enrollments(warehouse, messages, self.lineages, self._stage)

    def _stage(
        self,
        warehouse: Warehouse,
        batch_df: DataFrame,
        enrollment_ids_df: DataFrame | None,
    ) -> list[StagedWrite]:
        affected_df = materialize(
            self._affected(warehouse, batch_df, enrollment_ids_df)
        )
        enriched_df = materialize(self._with_facts(warehouse, affected_df))
        changed_df = materialize(self._changed(self._with_rows(warehouse, enriched_df)))
        superseded_df = changed_df.filter(all_present("shown")).select("shown.*")
        superseded_keys_df = superseded_df.select(
            col("seq_num").alias("snap_rec_seq_num")
        )
        orphaned_df = lookup(
            warehouse.read(FEED).filter(awaits_report()),
            superseded_keys_df,
            superseded_keys_df.columns,
            "semi",
        )
        orphaned_df = materialize(orphaned_df.select("seq_num", *FEED.partition_by))
        requeue_values = {
            "processing_status": FeedStatus.PENDING,
            "snap_rec_seq_num": None,
            "mul_match_sw": None,
        }
        steps = [
            partial(
                self._update,
                warehouse,
                SNAPSHOT,
                superseded_df,
                {"processing_status": SnapshotStatus.OBSOLETE},
            ),
            partial(self._update, warehouse, FEED, orphaned_df, requeue_values),
            partial(self._add, warehouse, changed_df),
        ]
        return [
            write
            for staged_writes in run_concurrently(warehouse.spark, steps)
            for write in staged_writes
        ]

    def _affected(
        self,
        warehouse: Warehouse,
        batch_df: DataFrame,
        enrollment_ids_df: DataFrame | None,
    ) -> DataFrame:
        """Return the lineages a batch may affect, with their join keys and their base row's seq_num (``first``).

        A new enrollment's base row is its holder's latest original row in the same application, if there is one.
        """
        original_df = warehouse.read(SNAPSHOT, [self.run.month.key]).filter(
            ~col("created_by").eqNullSafe(JOB)
        )
        original_df = affected_df = original_df.join(
            warehouse.read(SNAPSHOT_ORIGINS), "seq_num", "left"
        ).select("seq_num", *_TABLES_BY_JOIN_KEY)
        if enrollment_ids_df is not None:
            for key, table in _TABLES_BY_JOIN_KEY.items():
                affected_df = flag_existing(
                    affected_df,
                    batch_df.filter(is_change_for_table(table)).select("id").toDF(key),
                    [key],
                    table.name,
                )
            affected_df = affected_df.filter(
                " OR ".join(table.name for table in _TABLES_BY_JOIN_KEY.values())
            )
        enrollments_df = get_current_rows(
            warehouse, PLAN_ENROLLMENT, enrollment_ids_df
        ).withColumnRenamed("id", "plan_enrt_id")
        holders_df = original_df.groupBy("person_id", "appln_id").agg(
            F.max("seq_num").alias("first")
        )
        new_enrollments_df = lookup(
            enrollments_df.join(original_df, "plan_enrt_id", "anti"),
            holders_df,
            ["person_id", "appln_id"],
        )
        return union_by_name(
            [
                affected_df.selectExpr(
                    "seq_num AS lineage",
                    "false AS newcomer",
                    "seq_num AS first",
                    *_TABLES_BY_JOIN_KEY,
                ),
                new_enrollments_df.selectExpr(
                    "plan_enrt_id AS lineage",
                    "true AS newcomer",
                    "first",
                    *_TABLES_BY_JOIN_KEY,
                ),
            ]
        )

    def _with_facts(self, warehouse: Warehouse, affected_df: DataFrame) -> DataFrame:
        """Enrich lineages with the current seq_num, the three replica rows, the plan's carrier and a new enrollment's member.

        Lineages that have never changed and match no replica keep their original row and are filtered out.
        """
        state_df = self.lineages.read(warehouse, affected_df.select(self.lineages.keys))
        current_seq_num = when(all_present(COMMIT_NO), col("seq_num")).when(
            ~col("newcomer"), col("first")
        )
        df = affected_df.join(state_df, list(self.lineages.keys), "left").withColumn(
            "seq_num", current_seq_num
        )
        members_df = _unique_value_per_key(
            warehouse.read(MEMBERS), ["person_id", "appln_id"], MEMBER_KEY
        )
        df = lookup(df, members_df, ["person_id", "appln_id"])
        for key, table in _TABLES_BY_JOIN_KEY.items():
            replica_df = get_current_rows(
                warehouse, table, affected_df.select(col(key).alias("id"))
            )
            df = lookup(
                df,
                replica_df.select("id", struct("live", *table.fields)).toDF(
                    key, table.name
                ),
                [key],
            )
        df = df.filter(
            any_of(
                map(
                    all_present,
                    (
                        COMMIT_NO,
                        *(table.name for table in _TABLES_BY_JOIN_KEY.values()),
                    ),
                )
            )
        )
        carriers_df = _unique_value_per_key(
            warehouse.read(PLAN_CATALOG), ["enrt_cd"], "carrier_name"
        )
        return lookup(
            df.withColumn("enrt_cd", col("plan_enrollment.plan_cd")),
            carriers_df,
            ["enrt_cd"],
        )

    def _with_rows(self, warehouse: Warehouse, enriched_df: DataFrame) -> DataFrame:
        """Join the current row's comparison columns as ``shown`` and the full base row as ``base``.

        The base row is joined last so that it is shuffled only once.
        """
        seq_nums_df = enriched_df.select(
            explode(array_distinct(array("first", "seq_num"))).alias("seq_num")
        )
        _, snapshot_df = BloomFilterTable.of(seq_nums_df).split(
            warehouse.read(SNAPSHOT, [self.run.month.key])
        )
        comparison_cols = [
            "seq_num",
            *SNAPSHOT.partition_by,
            *_captured_values(),
            MEMBER_KEY,
            "appln_id",
        ]
        for key, name, columns in (
            ("seq_num", "shown", comparison_cols),
            ("first", "base", SNAPSHOT.columns),
        ):
            enriched_df = lookup(
                enriched_df,
                snapshot_df.select("seq_num", struct(*columns)).toDF(key, name),
                [key],
            )
        # A lineage is closed once another job has superseded or deleted its row.
        is_closed = col("shown").isNull() | col("shown.processing_status").eqNullSafe(
            SnapshotStatus.OBSOLETE
        )
        return enriched_df.filter(col("seq_num").isNull() | ~is_closed)

    def _changed(self, enriched_df: DataFrame) -> DataFrame:
        """Return the changed lineages with their current row (``shown``) and target row (``wanted``)."""
        base, enrollment, person, is_new = map(
            col, ("base", PLAN_ENROLLMENT.name, PERSON.name, "newcomer")
        )
        cdc_values = _captured_values()
        same_plan = ~is_new & cdc_values["plan_cd"].eqNullSafe(base["plan_cd"])
        target_values = {
            **{
                name: base[name]
                for name in SNAPSHOT.columns
                if name not in ("seq_num", *_MATCH_STATE)
            },
            **{name: when(same_plan, base[name]) for name in _CARRIER_STATE},
            **cdc_values,
            "carrier_name": when(same_plan, base["carrier_name"]).otherwise(
                col("carrier_name")
            ),
            MEMBER_KEY: coalesce(base[MEMBER_KEY], when(is_new, col(MEMBER_KEY))),
            **{key: col(key) for key in _TABLES_BY_JOIN_KEY},
            **build_snapshot_defaults(self.run, JOB),
        }
        is_enrolled = (
            enrollment["live"]
            & enrollment["status"].isin(*ACTIVE_STATUSES, *HISTORICAL_STATUSES)
            & within_lookback(enrollment["cov_end_dt"], self.run.recon_date, self.years)
        )
        is_in_scope = (enrollment.isNull() | holds(is_enrolled)) & coalesce(
            person["live"], ~is_new
        )
        exclusion_rules = {
            UNKNOWN_PLAN: ~same_plan & target_values["carrier_name"].isNull(),
            UNKNOWN_MEMBER: is_new & target_values[MEMBER_KEY].isNull(),
        }
        reason = col("reason")
        target = col("wanted")
        current = col("shown")
        target_struct = struct(
            *(value.alias(name) for name, value in target_values.items())
        )
        same_values = all_of(
            target[name].eqNullSafe(current[name])
            for name in (*cdc_values, MEMBER_KEY, "appln_id")
        )
        return (
            enriched_df.withColumn(
                "reason", when(is_in_scope, first_matching_label(exclusion_rules))
            )
            .withColumn("wanted", when(is_in_scope & reason.isNull(), target_struct))
            .filter(
                (target.isNull() != current.isNull())
                | ~same_values
                | ~reason.eqNullSafe(col("set_aside"))
            )
            .select(*self.lineages.keys, reason.alias("set_aside"), target, current)
        )

    def _update(
        self, warehouse: Warehouse, table: Table, df: DataFrame, values: dict
    ) -> list[StagedWrite]:
        partitions = get_partitions(table, df)
        audit_values = update_audit_values(JOB, self.run.started_at)
        if partitions == []:
            return []
        changes_df = df.select(
            "seq_num", *(lit(value).alias(name) for name, value in values.items())
        )
        updated_df = update_by_key(
            warehouse.read(table, partitions),
            changes_df,
            ["seq_num"],
            stamp=audit_values,
            sparse=True,
        )
        return warehouse.stage(ReplacePartitions(table, updated_df, partitions))

    def _add(self, warehouse: Warehouse, changed_df: DataFrame) -> list[StagedWrite]:
        keys = self.lineages.keys
        inserts_df = changed_df.filter(all_present("wanted")).select(*keys, "wanted.*")
        inserts_df = add_global_row_number(
            inserts_df, keys, "seq_num", warehouse.next_number(SNAPSHOT)
        )
        state_df = union_by_name(
            [
                inserts_df.select(*keys, "seq_num"),
                changed_df.filter("wanted IS NULL").select(*keys, "set_aside"),
            ]
        )
        writes = (
            Append(SNAPSHOT, inserts_df),
            Append(SNAPSHOT_ORIGINS, inserts_df),
            self.lineages.upsert(warehouse, state_df),
        )
        return warehouse.stage(*writes)


def _captured_values() -> dict[str, Column]:
    """Return the snapshot columns sourced from captured tables, falling back to the base row if a replica has no live row."""
    enrollment, person, application = (
        col(table.name) for table in _TABLES_BY_JOIN_KEY.values()
    )
    is_holder = enrollment["person_id"] == col("person_id")
    sources = {
        "plan_cd": (enrollment["live"], enrollment["plan_cd"]),
        "cov_str_dt": (enrollment["live"] & is_holder, enrollment["cov_start_dt"]),
        "cov_end_dt": (enrollment["live"], enrollment["cov_end_dt"]),
        "first_na": (
            person["live"],
            clip(person["first_name"], SNAPSHOT_WIDTHS["first_na"]),
        ),
        "last_na": (
            person["live"],
            clip(person["last_name"], SNAPSHOT_WIDTHS["last_na"]),
        ),
        "birth_dt": (person["live"], person["birth_date"]),
        "mbr_ssn_num": (person["live"], person["ssn"]),
        "email": (person["live"], person["email"]),
        "logical_id": (application["live"], application["logical_id"]),
    }
    return {
        name: when(condition, value).otherwise(col("base")[name])
        for name, (condition, value) in sources.items()
    }


def _unique_value_per_key(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return the value of ``value_col`` for each key, or null if the key has multiple distinct values."""
    return df.groupBy(*keys).agg(
        when(F.min(value_col) == F.max(value_col), F.min(value_col)).alias(value_col)
    )
