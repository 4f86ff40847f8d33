"""Helpers for combining boolean column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def all_present(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in column_names)
