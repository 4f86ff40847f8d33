"""Merge-on-read tables for streaming upserts, where write cost scales with batch size rather than table size.

An upsert appends a new version of each key, and readers select the latest version. Deletes are upserts that flag the
row as deleted. Periodic compaction rewrites the table with one row per key, sorted by key, so that a batch's lookups
touch few files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod

from rollcall.functions.conditions import any_of
from rollcall.operators.joins import lookup
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.operators.ranking import first_per_key
from rollcall.sources.tables import Table
from rollcall.sources.warehouse import Append, ReplacePartitions, Warehouse

UPSERTS_PER_COMPACTION = 100

# Key lookups push down filters on ranges of this many consecutive ids, unless there are too many ranges.
KEY_RANGE_SIZE = 1024
_MAX_LISTED_RANGES = 64

# Default version column for rows that have none of their own. An upsert sets it to its commit number.
COMMIT_NO = "commit_no"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table whose current row per key has the highest ``version``, with ties broken by the lowest ``arrival``."""

    table: Table
    keys: Sequence[str]
    version: str = COMMIT_NO
    arrival: Sequence[str] = ()

    def newest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, keeping the latest version of each key."""
        return first_per_key(rows, self.keys, [desc(self.version), *self.arrival])

    def stored(
        self, warehouse: Warehouse, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read all stored row versions, optionally filtered by ``keys_df``, which has one or more key columns.

        If ``keys_df`` is small enough to broadcast, rows for other keys are never shuffled. If its first column
        falls into few enough ranges, the scan also skips row groups outside those ranges.
        """
        rows = warehouse.read(self.table)
        if keys_df is None:
            return rows
        key_col = col(keys_df.columns[0])
        if range_starts := collect_distinct_bounded(
            keys_df.dropna(),
            key_col - pmod(key_col, lit(KEY_RANGE_SIZE)),
            _MAX_LISTED_RANGES,
        ):
            rows = rows.filter(
                any_of(
                    key_col.between(start, start + KEY_RANGE_SIZE - 1)
                    for start in range_starts
                )
            )
        return lookup(rows, keys_df.distinct(), keys_df.columns, "semi")

    def read(self, warehouse: Warehouse, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key, optionally filtered by ``keys_df``."""
        return self.newest(self.stored(warehouse, keys_df))

    def upsert(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        counts: Mapping[str, Column] | None = None,
    ) -> Append:
        """Build the write that upserts ``rows``, which must contain one row per key."""
        if self.version == COMMIT_NO:
            rows = rows.withColumn(COMMIT_NO, lit(warehouse.version + 1))
        return Append(self.table, rows, counts or {})


def compact_keyed(
    warehouse: Warehouse,
    tables: Iterable[KeyedTable],
    after: int = UPSERTS_PER_COMPACTION,
) -> None:
    """Compact tables that consist of more than ``after`` writes, dropping superseded row versions."""
    to_compact = [
        keyed
        for keyed in tables
        if sum(warehouse.folder_counts(keyed.table).values()) > after
    ]
    if to_compact:
        warehouse.commit(
            *(
                ReplacePartitions(
                    keyed.table, keyed.read(warehouse).orderBy(*keyed.keys)
                )
                for keyed in to_compact
            )
        )
