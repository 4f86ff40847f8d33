"""Validate values against declared column widths without truncating or correcting them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct

from rollcall.functions.conditions import any_of
from rollcall.functions.text import first_matching_label, is_digits


class ColumnConstraints:
    """Maximum column lengths in code points, plus a digits-only constraint on the ``numeric`` text columns."""

    def __init__(self, widths: Mapping[str, int], numeric: Sequence[str] = ()) -> None:
        self._widths = widths
        self._numeric = numeric

    def _length(self, col_name: str) -> Column:
        return length(col(col_name).cast("string"))

    def _reason(self, col_name: str) -> Column:
        numeric_check = (
            {"NOT_NUMERIC": ~is_digits(col_name)} if col_name in self._numeric else {}
        )
        return first_matching_label(
            {
                **numeric_check,
                "TOO_WIDE": self._length(col_name) > self._widths[col_name],
            }
        )

    def broken(self) -> Column:
        """Return a non-null flag for whether the row violates any constraint. Null values are always valid."""
        return any_of(self._reason(col_name).isNotNull() for col_name in self._widths)

    def violations(self, df: DataFrame, *id_cols: Column | str) -> DataFrame:
        """Return one row per invalid value, with ``id_cols``, column_name, reason and value_length."""
        checks = [
            struct(
                lit(col_name).alias("column_name"),
                self._reason(col_name).alias("reason"),
                self._length(col_name).alias("value_length"),
            )
            for col_name in self._widths
        ]
        check_results = df.filter(self.broken()).select(
            *id_cols, inline(array(*checks))
        )
        return check_results.filter(col("reason").isNotNull())
