"""Map table partitions to Parquet folders. A partition is the set of rows with the same partition column values."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from rollcall.functions.conditions import all_of, any_of
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.sources.files import FileSystem
from rollcall.sources.tables import Table

# A selection of partitions, each given by its first partition value or a tuple of leading values. None selects all.
Partitions = Collection[Any] | None

# Spark's folder name for a null or empty partition value. Both map to the same partition.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableManifest:
    """A table's data locations: ``folders`` per partition, plus an ``attached`` source minus ``replaced`` partitions.

    Partitions are named by their values, as in ``202605/P/``, so a prefix matches all with the same leading values.
    """

    table: Table
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    attached: str | None = None
    replaced: Sequence[str] = ()
    highest_number: int = 0

    def without(self, partitions: Partitions) -> TableManifest:
        """Return a manifest with the given partitions removed."""
        if partitions is None:
            return TableManifest(self.table, highest_number=self.highest_number)
        prefixes = _partition_prefixes(partitions)
        remaining = {
            name: folders
            for name, folders in self.folders.items()
            if not name.startswith(prefixes)
        }
        return replace(
            self,
            folders=remaining,
            replaced=sorted({*self.replaced, *prefixes}) if self.attached else (),
        )

    def plus(self, new_folders: Mapping[str, str], max_seq_num: int) -> TableManifest:
        """Return a manifest with each new folder appended to its partition and the sequence high-water mark updated."""
        updated = {
            name: [*self.folders.get(name, ()), folder]
            for name, folder in new_folders.items()
        }
        return replace(
            self,
            folders={**self.folders, **updated},
            highest_number=max(self.highest_number, max_seq_num),
        )

    def read(self, spark: SparkSession, partitions: Partitions) -> DataFrame:
        """Read the given partitions. Folders of other partitions are pruned before file listing."""
        prefixes = _partition_prefixes(partitions)
        folders = [
            folder
            for name, paths in self.folders.items()
            if name.startswith(prefixes)
            for folder in paths
        ]
        attached_prefixes = [
            prefix for prefix in prefixes if not prefix.startswith(tuple(self.replaced))
        ]
        if not self.attached or not attached_prefixes:
            return read_folders(spark, self.table, folders)
        df = read_folders(spark, self.table, [self.attached])
        if partitions is not None:
            df = df.filter(self._holds_row(attached_prefixes))
        if self.replaced:
            df = df.filter(~self._holds_row(self.replaced))
        return df.union(read_folders(spark, self.table, folders)) if folders else df

    def folder_counts(self) -> dict[tuple[str, ...], int]:
        """Return the number of folders in each written partition."""
        return {
            _parse_partition_values(name): len(folders)
            for name, folders in self.folders.items()
        }

    def writes(self) -> set[str]:
        """Return the root folder of each write that still has a partition in this manifest."""
        return {
            re.sub(r"(/by_\w+=[^/]*)+$", "", folder)
            for folders in self.folders.values()
            for folder in folders
        }

    def _holds_row(self, prefixes: Iterable[str]) -> Column:
        """Build a predicate for rows in these partitions. It is never null and is pushed down to the Parquet scan."""

        def has_value(name: str, value: str) -> Column:
            return (
                col(name).eqNullSafe(value)
                if value
                else col(name).isNull() | (col(name) == "")
            )

        return any_of(
            all_of(
                map(has_value, self.table.partition_by, _parse_partition_values(prefix))
            )
            for prefix in prefixes
        )


def get_partitions(table: Table, df: DataFrame) -> Partitions:
    """Return the table partitions that the rows of ``df`` belong to."""
    return collect_distinct_bounded(df, struct(*table.partition_by))


def partition_columns(table: Table) -> dict[str, Column]:
    """Return copies of the partition columns for ``partitionBy``, so the typed originals stay in the data files."""
    return {
        f"by_{name}": coalesce(col(name).cast("string"), lit(""))
        for name in table.partition_by
    }


def list_partition_folders(
    fs: FileSystem, root: str, partition_by: Iterable[str]
) -> dict[str, str]:
    """Map partition names to their folders under ``root``, for output partitioned by ``partition_by``."""
    partition_paths = {(): root}
    for column in partition_by:
        partition_paths = {
            (*values, unquote(name.partition("=")[2])): f"{parent}/{name}"
            for values, parent in partition_paths.items()
            for name in fs.names(parent)
            if name.startswith(f"{column}=")
        }
    return {_name(values): path for values, path in partition_paths.items()}


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders with the table's declared schema."""
    return (
        spark.read.schema(table.ddl).parquet(*folders)
        if folders
        else table.empty(spark)
    )


def _name(values: Iterable[Any]) -> str:
    return "".join(
        f"{'' if value in (None, _DEFAULT_PARTITION) else quote(str(value), safe='')}/"
        for value in values
    )


def _parse_partition_values(name: str) -> tuple[str, ...]:
    return tuple(map(unquote, name.split("/")[:-1]))


def _partition_prefixes(partitions: Partitions) -> tuple[str, ...]:
    return (
        ("",)
        if partitions is None
        else tuple(
            _name(key if isinstance(key, tuple) else [key]) for key in partitions
        )
    )
