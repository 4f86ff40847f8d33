"""Tests that streaming output is independent of micro-batch boundaries and restarts. All people are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.cli import main
from rollcall.model import CHANGE_LOG
from rollcall.queries import changes_sql
from rollcall.sources.tables import ParquetFolder
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming import (
    enrollment_view,
    monitoring,
    replicas,
    routing,
    versions,
    weekly,
)
from rollcall.streaming.envelope import PERSON, PLAN_ENROLLMENT, CapturedTable, decode
from rollcall.streaming.inputs import (
    TOPIC_RECORDS,
    as_messages,
    as_topic_records,
    read_folder_stream,
    kafka_options,
)
from rollcall.streaming.keyed import compact_keyed
from rollcall.streaming.landing import LANDED_MESSAGES
from tests.support import (
    arrow_table,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    make_change_message,
    create_duckdb,
    delete,
    messages,
    upsert,
)

PARTITIONS = [
    ("enroll.public.person", 0),
    ("enroll.public.person", 1),
    ("enroll.public.application", 0),
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes messages to a landing directory and returns a streaming DataFrame over it."""
    landing_dir = tmp_path / "landing"
    all_payloads = []
    landing_dir.mkdir()

    def write_messages(*payloads):
        all_payloads.extend(payloads)
        pq.write_table(
            arrow_table(CHANGE_LOG, messages(*all_payloads)[-len(payloads) :]),
            landing_dir / f"{len(all_payloads)}.parquet",
        )
        return read_folder_stream(spark, CHANGE_LOG, str(landing_dir))

    return write_messages


def test_deleted_rows_are_restored_only_by_newer_upserts(warehouse, arrive):
    def apply_changes(*payloads) -> dict:
        replicas.replicate(warehouse, arrive(*payloads)).catch_up()
        return index_by_key(replicas.live_rows(warehouse, PERSON), "id", "lsn")

    assert apply_changes(
        delete("person", 9, 1), upsert("person", 3, 2), upsert("person", 30, 3), '{"cut'
    ) == {2: 3, 3: 30}
    assert apply_changes(upsert("person", 8, 1)) == {2: 3, 3: 30}
    assert apply_changes(make_change_message("person", "t", 20)) == {3: 30}
    assert apply_changes(
        upsert("person", 8, 1), upsert("person", 19, 4), upsert("person", 21, 2)
    ) == {2: 21, 3: 30}
    assert index_by_key(
        warehouse.read(routing.QUARANTINE), "msg_value", "disposition"
    ) == {'{"cut': "MALFORMED"}


def test_batch_writes_only_changed_rows(spark, warehouse, arrive):
    replica_table = replicas.replica_of(PERSON).table
    replicas.replicate(
        warehouse, arrive(*(upsert("person", 1, row_id) for row_id in range(99)))
    ).catch_up()
    files_before = set(warehouse.read(replica_table).inputFiles())
    replicas.replicate(
        warehouse, arrive(upsert("person", 3, 5), upsert("person", 2, 5))
    ).catch_up()
    files_after = set(warehouse.read(replica_table).inputFiles())
    assert files_before < files_after
    assert index_by_key(
        spark.read.parquet(*files_after - files_before), "id", "lsn"
    ) == {5: 3}


def test_compaction_deduplicates_by_id_and_still_ignores_stale_changes(
    warehouse, arrive
):
    def apply_changes(*payloads) -> dict:
        replace(
            replicas.replicate(warehouse, arrive(*payloads)), compact_after=1
        ).catch_up()
        return index_by_key(replicas.live_rows(warehouse, PERSON), "id", "lsn")

    apply_changes(
        upsert("person", 1, 1),
        upsert("person", 11, 2),
        upsert("person", 12, 3),
        make_change_message("person", "t", 2),
    )
    assert apply_changes(
        delete("person", 20, 2),
        upsert("person", 21, 3),
        make_change_message("person", "t", 10),
    ) == {3: 21}
    assert index_by_key(
        warehouse.read(replicas.replica_of(PERSON).table), "id", "lsn"
    ) == {None: 10, 1: 1, 2: 20, 3: 21}
    assert apply_changes(upsert("person", 9, 1), upsert("person", 19, 2)) == {3: 21}


@pytest.mark.parametrize(
    "commit_succeeds", [True, False], ids=["after_commit", "before_commit"]
)
def test_changes_are_counted_exactly_once_after_crash_at_commit(
    spark, warehouse, arrive, commit_succeeds
):
    class CrashingWarehouse(Warehouse):
        def publish(self, staged, marks=None):
            if commit_succeeds:
                super().publish(staged, marks)
            raise RuntimeError("made to crash")

    with pytest.raises(StreamingQueryException, match="made to crash"):
        monitoring.count_hourly(
            CrashingWarehouse(spark, warehouse.root), arrive(upsert("person", 1, 1))
        ).catch_up()
    reopened = Warehouse(spark, warehouse.root)
    monitoring.count_hourly(
        reopened, arrive(upsert("person", 1, 1), upsert("person", 2, 1))
    ).catch_up()
    assert to_multiset(
        reopened.read(monitoring.HOURLY_ACTIVITY), "op", "changes"
    ) == Counter([("u", 2)])


def test_routed_rows_are_typed(warehouse, arrive):
    update_message = make_change_message(
        "person", "u", 5, {"id": 1}, {"id": 1, "birth_date": -1, "unlisted": 7}
    )
    routing.route_changes(
        warehouse, arrive(update_message, upsert("application", 6, 1), None), [PERSON]
    ).catch_up()
    (row,) = warehouse.read(routing.routed_table(PERSON)).collect()
    assert (row.before.birth_date, row.after.birth_date) == (None, date(1969, 12, 31))
    dispositions = index_by_key(
        warehouse.read(routing.MESSAGE_LOG), "msg_seq", "disposition"
    )
    assert dispositions == {1: "ACCEPTED", 2: "EXCLUDED", 3: "TOMBSTONE"}


def test_captured_table_rejects_reserved_replica_column_names():
    with pytest.raises(ValueError, match="lsn"):
        CapturedTable("ledger", {"lsn": "bigint"})


def test_publication_selects_listed_columns_and_defaults_to_all():
    publication = routing.Publication(
        "p", [PERSON], columns={"person": ["id", "email"]}
    )
    assert list(publication.output("person").columns) == [
        "id",
        "lsn",
        "op",
        "before_email",
        "after_email",
    ]
    assert "after_ssn" in routing.Publication("p").output("person").columns
    with pytest.raises(ValueError):
        routing.Publication("p", columns={"persons": ["id", "email"]})


@pytest.mark.parametrize("list_limit", [10, 0], ids=["listed", "sorted_in"])
def test_version_is_closed_by_next_change_or_truncate(spark, spread_out, list_limit):
    rows = [
        (1, 1, "c"),
        (1, 5, "d"),
        (2, 2, "c"),
        (2, 7, "c"),
        (2, 8, "u"),
        (3, 9, "c"),
    ]
    truncates_df = spark.createDataFrame([(5,), (9,)], "from_lsn bigint")
    changes_df = spark.createDataFrame(rows, "id bigint, from_lsn bigint, op string")
    versions_df = versions.close_versions(changes_df, truncates_df, list_limit)
    expected = {
        1: (5, "d"),
        5: (9, "t"),
        2: (5, "t"),
        7: (8, "u"),
        8: (9, "t"),
        9: (None, None),
    }
    assert index_by_key(versions_df, "from_lsn", "to_lsn", "ended_by") == expected


def test_late_arriving_change_shortens_existing_version(warehouse, arrive):
    table_name = PLAN_ENROLLMENT.name
    initial_changes = [upsert(table_name, 1, row_id) for row_id in range(20)]
    for payloads in (
        [*initial_changes, upsert(table_name, 9, 0)],
        [upsert(table_name, 4, 0)],
    ):
        versions.track_versions(
            warehouse, arrive(*payloads), PLAN_ENROLLMENT
        ).catch_up()
    expected = [
        (0, 1, 4),
        (0, 4, 9),
        (0, 9, None),
        *((row_id, 1, None) for row_id in range(1, 20)),
    ]
    assert to_multiset(
        versions.versions(warehouse, PLAN_ENROLLMENT), "id", "from_lsn", "to_lsn"
    ) == Counter(expected)
    assert (
        versions.history_table(PLAN_ENROLLMENT).stored(warehouse).count()
        == len(expected) + 1
    )


def test_enrollment_view_reflects_changes_to_each_source_table(warehouse, arrive):
    foreign_keys = {"appln_id": 5, "person_id": 9}

    def apply_changes(*payloads) -> dict:
        enrollment_view.follow_view(warehouse, arrive(*payloads)).catch_up()
        return index_by_key(
            enrollment_view.read_view(warehouse),
            "plan_enrt_id",
            "last_name",
            "logical_id",
        )

    initial_changes = upsert("plan_enrollment", 1, 7, **foreign_keys), upsert(
        "person", 2, 9, last_name="Vale"
    )
    assert apply_changes(*initial_changes) == {7: ("Vale", None)}
    assert apply_changes(upsert("application", 3, 5, logical_id="L2")) == {
        7: ("Vale", "L2")
    }
    assert apply_changes(upsert("person", 4, 9, last_name="Ost")) == {7: ("Ost", "L2")}
    assert apply_changes(
        delete("plan_enrollment", 5, 7), upsert("plan_enrollment", 6, 8, **foreign_keys)
    ) == {8: ("Ost", "L2")}


def test_single_key_lookup_skips_most_rows_of_compacted_table(
    spark, warehouse, spread_out, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false"}
    )
    replica = replicas.replica_of(PERSON)
    warehouse.commit(replica.upsert(warehouse, spark.range(100_000).repartition(4)))
    compact_keyed(warehouse, [replica], after=0)
    result_df = replica.stored(warehouse, spark.range(70_000, 70_001))
    assert [row.id for row in result_df.collect()] == [70_000]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 15_000


def test_decode_tolerates_duplicate_key_and_type_mismatch_but_rejects_invalid_json(
    folder_of,
):
    # These messages are corrupted on purpose.
    payload = make_change_message(
        "person", "u", 1, after={"id": 1}, ts_ms="soon"
    ).replace('"op"', '"op": "u", "op"')
    folder = folder_of(
        {
            CHANGE_LOG: messages(
                payload,
                payload[:-1],
                payload + "x",
                payload.replace('"soon"', "'soon'"),
            )
        }
    )
    dispositions = index_by_key(
        decode(folder.read(CHANGE_LOG)), "msg_seq", "disposition"
    )
    assert dispositions == {
        1: "ACCEPTED",
        2: "MALFORMED",
        3: "MALFORMED",
        4: "MALFORMED",
    }


def test_weekly_merge_is_incremental_and_idempotent(spark, warehouse, tangled_dir):
    change_log_df = ParquetFolder(spark, tangled_dir).read(CHANGE_LOG)
    connection = create_duckdb(tangled_dir)
    assert weekly.merge_weekly(
        warehouse, change_log_df.filter("arrived_at < '2026-05-11'")
    ) == ["2026-04-27", "2026-05-04"]
    assert weekly.merge_weekly(warehouse, change_log_df) == ["2026-05-11"]
    version = warehouse.version
    assert weekly.merge_weekly(warehouse, change_log_df) == []
    assert warehouse.version == version
    assert_matches_sql(
        warehouse.read(weekly.MERGE_LOG), connection, changes_sql.CHANGE_WEEKLY_MERGE
    )
    people_df = replicas.live_rows(warehouse, PERSON)
    replica_sql = f"({changes_sql.CHANGE_REPLICA_STREAM}) WHERE table_name = 'person'"
    assert_matches_sql(
        people_df,
        connection,
        f"SELECT {', '.join(people_df.columns)} FROM {replica_sql}",
    )


def test_kafka_records_with_same_offset_stay_distinct_across_topic_partitions(
    spark, warehouse
):
    rows = [
        (b"k", "é".encode(), topic, partition, 4, datetime(2026, 5, 1, 12, tzinfo=UTC))
        for topic, partition in PARTITIONS
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = as_messages(as_topic_records(spark.createDataFrame(rows, schema)))
    assert to_multiset(messages_df) == Counter(
        (4, topic, "k", "é", datetime(2026, 5, 1, 12), partition)
        for topic, partition in PARTITIONS
    )
    job = routing.route_changes(warehouse, messages_df)
    job.apply(job.rows, 0)
    for table in (routing.MESSAGE_LOG, routing.QUARANTINE):
        assert to_multiset(warehouse.read(table), "topic", "partition_no") == Counter(
            PARTITIONS
        )
    assert kafka_options("servers", "topics", 9)["maxOffsetsPerTrigger"] == "9"


def test_topics_are_ingested_exactly_once_in_bounded_batches(
    spark, warehouse, tmp_path
):
    topics_dir = str(tmp_path / "topics")
    expected = Counter()
    for offset, (value, encoded_value) in enumerate(
        [("é", "é".encode()), ("", b""), (None, None)]
    ):
        rows = [
            (topic, partition, offset, None, encoded_value, None)
            for topic, partition in PARTITIONS
        ]
        spark.createDataFrame(rows, TOPIC_RECORDS.ddl).coalesce(1).write.parquet(
            topics_dir, "append"
        )
        expected.update(
            (topic, partition, offset, value) for topic, partition in PARTITIONS
        )
        if offset:
            main(
                [
                    "--warehouse",
                    warehouse.root,
                    "land-topics",
                    "--folder",
                    topics_dir,
                    "--max-files",
                    "1",
                ]
            )
    reopened = Warehouse(spark, warehouse.root)
    assert (
        to_multiset(
            reopened.read(LANDED_MESSAGES),
            "topic",
            "partition_no",
            "offset_no",
            "msg_value",
        )
        == expected
    )
    assert reopened.version == 3
