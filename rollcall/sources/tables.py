"""Table definitions and a catalog that reads them from a folder of Parquet files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def columns_of_type(dtype: str, names: str) -> dict[str, str]:
    """Map each whitespace-separated column name to the given data type."""
    return dict.fromkeys(names.split(), dtype)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their Spark types, and partition columns.

    ``sequence`` names an optional bigint column in which new rows get sequence numbers that are never reused.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    sequence: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def shape(
        self, df: DataFrame, overrides: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Apply ``overrides`` and conform ``df`` to the table's schema, filling missing columns with nulls."""
        df = df.withColumns(dict(overrides)) if overrides else df
        source_cols = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({source_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which Spark can optimize away."""
        return self.shape(spark.range(0).select()).limit(0)

    def literal(self, spark: SparkSession, rows: Sequence[Sequence[Any]]) -> DataFrame:
        """Create a DataFrame from a few driver-side rows, such as log entries, with values in column order."""
        rows_json = json.dumps(
            [dict(zip(self.columns, row, strict=True)) for row in rows], default=str
        )
        parsed = from_json(
            lit(rows_json), f"array<struct<{self.ddl}>>", {"mode": "FAILFAST"}
        )
        return spark.range(1, numPartitions=1).select(inline(parsed))


class Catalog(Protocol):
    """An interface for reading declared tables as DataFrames."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A read-only catalog in which each table is the file or folder ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def location(self, table: Table) -> str:
        return f"{str(self.root).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.location(table))

    def missing_columns(self, table: Table) -> list[str]:
        """Return the declared columns missing from the table's files. ``read`` silently fills these with nulls."""
        stored_cols = {
            name.lower()
            for name in self.spark.read.parquet(self.location(table)).columns
        }
        return [name for name in table.columns if name not in stored_cols]
