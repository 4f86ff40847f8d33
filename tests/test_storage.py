"""Tests for the warehouse, scratch storage, and input and export file formats."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from rollcall.jobs.maintenance import compact
from rollcall.model import SNAPSHOT, SPANS
from rollcall.operators.ordering import add_global_row_number
from rollcall.scratch import materialize, scratch_scope, get_checkpoint_dir
from rollcall.sources.carrier_files import read_carrier_files
from rollcall.sources.exports import FORMATS, export_by_carrier, read_export
from rollcall.sources.parts import get_partitions
from rollcall.sources.tables import ParquetFolder, Table
from rollcall.sources.warehouse import (
    Append,
    ConcurrentCommitError,
    ReplacePartitions,
    Warehouse,
)
from tests.support import MAY, to_multiset

SAMPLE_TABLE = Table(
    "things",
    {"id": "bigint", "month": "string", "status": "string"},
    ["month", "status"],
    sequence="id",
)
ROWS = [
    (1, "01", "P"),
    (2, "01", "S"),
    (3, "011", "P"),
    (4, None, None),
    (5, "", "P"),
    (6, "a/b=%é *", "P"),
]


@pytest.fixture
def things(spark):
    return lambda *rows: SAMPLE_TABLE.literal(spark, rows)


def stored_ids(warehouse: Warehouse, partitions=None) -> list[int]:
    return sorted(
        row.id
        for row in Warehouse(warehouse.spark, warehouse.root)
        .read(SAMPLE_TABLE, partitions)
        .collect()
    )


@pytest.fixture(params=[Warehouse.load, Warehouse.attach], ids=["copied", "attached"])
def filled(request, spark, warehouse, things, tmp_path) -> Warehouse:
    things(*ROWS).write.parquet(str(tmp_path / "things.parquet"))
    request.param(warehouse, ParquetFolder(spark, str(tmp_path)), SAMPLE_TABLE)
    return warehouse


def test_arbitrary_partition_values_round_trip(filled, things):
    assert to_multiset(filled.read(SAMPLE_TABLE)) == Counter(ROWS)
    assert stored_ids(filled, ["01"]) == [1, 2]
    assert stored_ids(filled, []) == []
    for row in ROWS:
        assert stored_ids(filled, get_partitions(SAMPLE_TABLE, things(row))) == [row[0]]


def test_replace_partitions_overwrites_only_target_partitions(filled, things):
    original_df = filled.read(SAMPLE_TABLE)
    filled.commit(
        ReplacePartitions(SAMPLE_TABLE, things((1, "01", "S")), [("01", "P")])
    )
    assert (stored_ids(filled, [("01", "P")]), stored_ids(filled, [("01", "S")])) == (
        [],
        [1, 2],
    )
    filled.commit(ReplacePartitions(SAMPLE_TABLE, things(), ["01"]))
    assert stored_ids(filled) == [3, 4, 5, 6]
    filled.commit(
        ReplacePartitions(SAMPLE_TABLE, things(), [None]),
        Append(SAMPLE_TABLE, things((7, "01", "P"))),
    )
    assert stored_ids(filled) == [3, 6, 7]
    filled.commit(ReplacePartitions(SAMPLE_TABLE, things(ROWS[0])))
    assert stored_ids(filled) == [1]
    assert to_multiset(original_df) == Counter(ROWS)


def test_sequence_numbers_continue_from_high_water_mark(filled, things):
    filled.commit(
        ReplacePartitions(
            SAMPLE_TABLE, things(), get_partitions(SAMPLE_TABLE, things(ROWS[-1]))
        )
    )
    assert filled.next_number(SAMPLE_TABLE) == 7
    filled.commit(Append(SAMPLE_TABLE, things((2**40, "02", "P"))))
    filled.commit(ReplacePartitions(SAMPLE_TABLE, things(), ["02"]))
    assert Warehouse(filled.spark, filled.root).next_number(SAMPLE_TABLE) == 2**40 + 1


def test_attach_raises_for_missing_source(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.attach(ParquetFolder(spark, str(tmp_path)), SAMPLE_TABLE)
    assert warehouse.next_number(SAMPLE_TABLE) == 1


def test_compaction_merges_files_in_fragmented_partitions_and_preserves_rows(
    filled, things
):
    log_table = Table("log", SAMPLE_TABLE.columns)
    new_rows = [(row_id, "01", "P") for row_id in (7, 8, 9)]
    for row in new_rows:
        filled.commit(Append(SAMPLE_TABLE, things(row)), Append(log_table, things(row)))
    reopened = Warehouse(filled.spark, filled.root)
    assert compact(reopened, most_writes=2) == {"log": 3, "things": 4}
    assert (
        to_multiset(reopened.read(SAMPLE_TABLE)),
        to_multiset(reopened.read(log_table)),
    ) == (Counter(ROWS + new_rows), Counter(new_rows))
    assert (
        len(reopened.read(SAMPLE_TABLE, [("01", "P")]).inputFiles())
        == len(reopened.read(log_table).inputFiles())
        == 1
    )
    assert compact(reopened, most_writes=2) == {}


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, warehouse, spread_out):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")

    numbers_table = Table("numbers", {"id": "bigint", "n": "bigint"})
    flaky_df = spark.range(0, 3000, 3, numPartitions=4).mapInArrow(
        fail_once, "id bigint"
    )
    numbered_df = add_global_row_number(flaky_df, ["id"], "n", start=0).mapInArrow(
        fail_once, numbers_table.ddl
    )
    (write_result,) = warehouse.commit(
        Append(numbers_table, numbered_df, {"even": col("n") % 2 == 0})
    )
    assert (write_result.row_count, write_result.counts) == (1000, {"even": 500})
    assert to_multiset(warehouse.read(numbers_table)) == Counter(
        (3 * n, n) for n in range(1000)
    )


def test_commit_is_atomic_when_one_write_fails(warehouse, things):
    warehouse.commit(Append(SAMPLE_TABLE, things(*ROWS)))
    failing_df = things(ROWS[0]).withColumn("id", raise_error("made to fail"))
    with pytest.raises(PySparkException):
        warehouse.commit(
            ReplacePartitions(SAMPLE_TABLE, things(ROWS[0])),
            Append(SAMPLE_TABLE, failing_df),
            marks={"done": True},
        )
    assert stored_ids(warehouse) == [1, 2, 3, 4, 5, 6]
    assert Warehouse(warehouse.spark, warehouse.root).mark("done") is None
    assert len(warehouse.unused_folders()) == 2


def test_commit_from_stale_writer_is_rejected(spark, warehouse, things):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.commit(Append(SAMPLE_TABLE, things(ROWS[0])))
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit(Append(SAMPLE_TABLE, things(ROWS[1])))
    assert stored_ids(warehouse) == [1]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            inner_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_line_numbers_follow_file_order_across_splits(
    spark, tmp_path, spread_out, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sizes = {"a": 300, "b": 90}
    lines_by_file = {
        name: [f"{name} line {n}" * (n % 7 > 0) for n in range(1, size)]
        for name, size in sizes.items()
    }
    for (name, lines), line_ending in zip(
        lines_by_file.items(), ("\n", "\r\n"), strict=True
    ):
        (tmp_path / name).write_bytes(line_ending.join([*lines, ""]).encode())
    lines = read_carrier_files(spark, str(tmp_path), "QORV", MAY, date(2026, 6, 1))
    expected = Counter(
        (name, line_no, text)
        for name in lines_by_file
        for line_no, text in enumerate(lines_by_file[name], start=1)
    )
    assert to_multiset(lines, "source_file_name", "line_no", "line_text") == expected


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    table = Table(
        "export",
        {"first": "string", "carrier_name": "string", "day": "date", "last": "string"},
    )
    # Synthetic edge cases for nulls, whitespace, quoting, escaping and encoding.
    texts = [None, "", " ", " 007 ", '"', '""', 'a"b', "a|b", "a\\", '\\"']
    texts += ["two\nlines", "cr\r\nlf", "cr\r", "é", "#x"]
    carriers = ["A", "B/C", "", None]
    rows = [
        (text, carrier, day, text)
        for text in texts
        for carrier in carriers
        for day in (None, date.max)
    ]
    export_by_carrier(
        table, table.literal(spark, rows), str(tmp_path / "out"), file_format
    )
    assert to_multiset(
        read_export(spark, table, str(tmp_path / "out"), file_format)
    ) == Counter(rows)
    partition_dirs = list((tmp_path / "out").glob("carrier=*"))
    assert [
        len(
            to_multiset(
                read_export(spark, table, str(path), file_format), "carrier_name"
            )
        )
        for path in partition_dirs
    ] == [1] * 4
