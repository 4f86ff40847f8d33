"""Atomic commits for Parquet tables, using a stage-then-publish protocol.

Parquet has no UPDATE, and overwriting a directory in place loses data if the job fails midway. Instead, a job writes
changed partitions to new directories (``stage``), then creates a small commit file listing the directories of each
table (``publish``). New rows are invisible until that file exists, so all of the job's tables change atomically.
Stored files are never modified or deleted. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit

from rollcall.session import run_concurrently
from rollcall.sources.files import PARQUET_OPTIONS, FileSystem
from rollcall.sources.parts import (
    TableManifest,
    Partitions,
    list_partition_folders,
    partition_columns,
    read_folders,
)
from rollcall.sources.tables import Catalog, ParquetFolder, Table

CommitMarkers = Mapping[str, Any]


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed since this one read the warehouse."""


@dataclass(frozen=True)
class Append:
    """Append rows to a table. ``counts`` maps metric names to conditions that are counted during the write."""

    table: Table
    rows: DataFrame
    counts: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the given partitions, emptying any that receive no rows. Rows for other partitions are appended."""

    table: Table
    rows: DataFrame
    parts: Partitions = None
    counts: Mapping[str, Column] = field(default_factory=dict)


Write = Append | ReplacePartitions


@dataclass(frozen=True)
class StagedWrite:
    """A write whose files are complete but not yet committed."""

    write: Write
    folders: Mapping[str, str]
    row_count: int
    highest_number: int
    counts: Mapping[str, int]

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return read_folders(
            self.write.rows.sparkSession, self.write.table, list(self.folders.values())
        )


class Warehouse:
    """A snapshot of the tables under ``root``, taken when it is opened and advanced only by its own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        commits = [
            name
            for name in self._files.names(f"{self.root}/_commits")
            if re.fullmatch(r"\d+\.json", name)
        ]
        self.version = int(commits[-1].removesuffix(".json")) if commits else 0
        state = (
            json.loads(self._files.read_text(self._commit_file(self.version)))
            if commits
            else {}
        )
        manifests = [
            TableManifest(Table(**entry.pop("table")), **entry)
            for entry in state.get("tables", [])
        ]
        self._tables = {manifest.table.name: manifest for manifest in manifests}
        self._marks = state.get("marks", {})

    def tables(self) -> dict[str, Table]:
        """Return the latest definition of every table ever written or attached, keyed by name."""
        return {name: manifest.table for name, manifest in sorted(self._tables.items())}

    def read(self, table: Table, partitions: Partitions = None) -> DataFrame:
        """Read a table, or only the given partitions. Later commits do not affect the result."""
        return self._contents(table).read(self.spark, partitions)

    def folder_counts(self, table: Table) -> dict[tuple[str, ...], int]:
        """Return the number of separate writes that make up each written partition of a table."""
        return self._contents(table).folder_counts()

    def next_number(self, table: Table) -> int:
        """Return the next sequence number. Numbers are never reused, so stale references cannot point to new rows.

        Each write records its maximum sequence number, so only an attached source needs to be scanned.
        """
        manifest = self._contents(table)
        if not manifest.attached:
            return manifest.highest_number + 1
        max_seq = greatest(F.max(table.sequence), lit(manifest.highest_number))
        return (
            read_folders(self.spark, table, [manifest.attached]).agg(max_seq).first()[0]
            + 1
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a commit marker: a small value committed along with the data, such as a job's progress."""
        return self._marks.get(name, default)

    def stage(self, *writes: Write) -> list[StagedWrite]:
        """Write the data files concurrently without committing them."""
        return run_concurrently(
            self.spark, [partial(self._write, write) for write in writes]
        )

    def preview(self, staged: Iterable[StagedWrite]) -> Warehouse:
        """Return a snapshot with the staged writes applied in order, without publishing them."""
        snapshot = copy(self)
        snapshot._tables = dict(self._tables)
        for item in staged:
            manifest = snapshot._contents(item.write.table)
            if isinstance(item.write, ReplacePartitions):
                manifest = manifest.without(item.write.parts)
            snapshot._tables[item.write.table.name] = manifest.plus(
                item.folders, item.highest_number
            )
        return snapshot

    def publish(
        self, staged: Iterable[StagedWrite], marks: CommitMarkers | None = None
    ) -> None:
        """Atomically publish staged writes and commit markers."""
        self._record(self.preview(staged)._tables, {**self._marks, **(marks or {})})

    def commit(
        self, *writes: Write, marks: CommitMarkers | None = None
    ) -> list[StagedWrite]:
        """Stage the writes and publish them in a single commit."""
        staged = self.stage(*writes)
        self.publish(staged, marks)
        return staged

    def load(self, source: Catalog, *tables: Table) -> None:
        """Copy tables into the warehouse, overwriting any with the same name."""
        self.commit(*(ReplacePartitions(table, source.read(table)) for table in tables))

    def attach(self, source: ParquetFolder, *tables: Table) -> None:
        """Register external tables without copying them. Their files are read in place and must not be modified.

        A partition that a job changes is written to the warehouse as usual and read from there afterwards.
        """
        fs = FileSystem(self.spark, str(source.root))
        attached = {}
        for table in tables:
            location = fs.absolute(source.location(table))
            if not fs.exists(location):
                raise FileNotFoundError(location)
            attached[table.name] = replace(
                self._contents(table).without(None), attached=location
            )
        self._record({**self._tables, **attached}, self._marks)

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes. They are safe to delete once no job is running."""
        referenced = {
            path for manifest in self._tables.values() for path in manifest.writes()
        }
        table_dirs = [
            f"{self.root}/{name}"
            for name in self._files.names(self.root)
            if not name.startswith("_")
        ]
        write_dirs = [
            self._files.absolute(f"{path}/{name}")
            for path in table_dirs
            for name in self._files.names(path)
        ]
        return [
            path
            for path in write_dirs
            if path not in referenced and re.search(r"/v\d+-[0-9a-f]{12}$", path)
        ]

    def _contents(self, table: Table) -> TableManifest:
        return replace(self._tables.get(table.name, TableManifest(table)), table=table)

    def _write(self, write: Write) -> StagedWrite:
        table, observation = write.table, Observation()
        path = self._files.absolute(
            f"{self.root}/{table.name}/v{self.version + 1}-{uuid4().hex[:12]}"
        )
        partition_cols = partition_columns(table)
        metrics = [
            count("*").alias("_rows"),
            *(count_if(cond).alias(name) for name, cond in write.counts.items()),
        ]
        if table.sequence:
            metrics.append(F.max(table.sequence).alias("_highest"))
        # A projection after observe() copies every row again, so observe last unless the metrics need other columns.
        if write.counts:
            df = table.shape(write.rows.observe(observation, *metrics)).withColumns(
                partition_cols
            )
        else:
            df = (
                table.shape(write.rows)
                .withColumns(partition_cols)
                .observe(observation, *metrics)
            )
        df.write.options(compression="zstd", **PARQUET_OPTIONS).partitionBy(
            *partition_cols
        ).parquet(path)
        counts = dict(observation.get)
        row_count = counts.pop("_rows")
        max_seq = counts.pop("_highest", None) or 0
        return StagedWrite(
            write,
            (
                list_partition_folders(self._files, path, partition_cols)
                if row_count
                else {}
            ),
            row_count,
            max_seq,
            counts,
        )

    def _record(
        self, manifests: dict[str, TableManifest], marks: dict[str, Any]
    ) -> None:
        state = {"tables": list(map(asdict, manifests.values())), "marks": marks}
        try:
            self._files.create_text(
                self._commit_file(self.version + 1), json.dumps(state, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has moved on from version {self.version}"
            ) from error
        self._tables, self._marks, self.version = manifests, marks, self.version + 1

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"
