"""Lookups against the reference code table.

These are plain joins without hints. Spark broadcasts the table if its measured size is below the session's
broadcast threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from rollcall.operators.joins import flag_existing

YES, NO = "YES", "NO"

# Enrollment statuses: active (currently covered) and historical (disenrolled, cancelled or suspended).
ACTIVE_STATUSES = ("ACT",)
HISTORICAL_STATUSES = ("DEN_INI", "CNC", "SUSP")


class CodeLookup:
    """Wrapper around the reference code table. An id is retired if it has an effective end date, otherwise live."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table

    def attach(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Look up each id column, for use with ``code``, ``live_code``, ``is_retired`` and ``external_code``."""
        entry = struct(
            "reference_type",
            "reference_code",
            "external_code",
            col("effective_end_date").isNull().alias("live"),
        )
        entries = self._table.select("reference_data_id", entry.alias("entry"))
        for id_col in id_cols:
            lookup_df = entries.toDF("_code_id", _lookup_column_name(id_col))
            df = df.join(lookup_df, col(id_col) == col("_code_id"), "left").drop(
                "_code_id"
            )
        return df

    def keep_live(
        self,
        df: DataFrame,
        id_col: str,
        codes: Collection[str],
        reference_type: str | None = None,
    ) -> DataFrame:
        """Keep the rows whose id is live and maps to one of ``codes``, optionally restricted to ``reference_type``."""
        allowed_codes = self.live(reference_type).filter(
            col("reference_code").isin(list(codes))
        )
        return df.join(
            allowed_codes.select(col("reference_data_id").alias(id_col)), id_col, "semi"
        )

    def live(self, reference_type: str | None = None) -> DataFrame:
        """Return the entries that are not retired, optionally filtered by ``reference_type``."""
        live_df = self._table.filter(col("effective_end_date").isNull())
        return (
            live_df
            if reference_type is None
            else live_df.filter(col("reference_type") == reference_type)
        )

    def flag_external(
        self, df: DataFrame, code_col: str, reference_type: str, flag_col: str
    ) -> DataFrame:
        """Add a boolean column indicating whether ``code_col`` exactly matches a carrier code of ``reference_type``."""
        external_codes = self._table.filter(
            col("reference_type") == reference_type
        ).select(col("external_code").alias(code_col))
        return flag_existing(df, external_codes, [code_col], flag_col)


def _lookup_column_name(id_col: str) -> str:
    return f"_code_of_{id_col}"


def code(id_col: str) -> Column:
    """Return the reference code of an attached id, even if retired, or null if the id is null or unknown."""
    return col(_lookup_column_name(id_col))["reference_code"]


def live_code(id_col: str) -> Column:
    """Return the reference code of an attached id, or null if the id is null, unknown or retired."""
    return when(col(_lookup_column_name(id_col))["live"], code(id_col))


def is_retired(id_col: str) -> Column:
    """Return whether an attached id is known and retired. The result is never null."""
    return col(_lookup_column_name(id_col))["live"].eqNullSafe(False)


def external_code(id_col: str, reference_type: str) -> Column:
    """Return the external (carrier) code for an attached id of ``reference_type``, even if retired."""
    entry = col(_lookup_column_name(id_col))
    return when(entry["reference_type"] == reference_type, entry["external_code"])
