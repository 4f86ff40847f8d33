"""String helpers. Trimming removes spaces only, blank means null or empty after trimming, and accents are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    substring,
    trim,
    when,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``. Return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_or_empty(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning an empty string for null."""
    return coalesce(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. The result is never null."""
    return trim_or_empty(text) == ""


def null_if_blank(text: Column | str) -> Column:
    """Return the text unchanged, or null if it is blank."""
    return when(trim(text) != "", to_column(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, mapping all blanks to an empty string."""
    return lower(trim_or_empty(text))


def folded_or_null(text: Column | str) -> Column:
    """Trim and lowercase text, mapping blanks to null so that they never match in comparisons."""
    return lower(nullif(trim(text), lit("")))


def normalized_equals(left: Column | str, right: Column | str) -> Column:
    """Check null-safe equality after normalization. Identical values short-circuit the normalization."""
    return to_column(left).eqNullSafe(to_column(right)) | (
        normalize_text(left) == normalize_text(right)
    )


def clip(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points to fit a column's declared width."""
    return substring(text, 1, max_length)


def is_digits(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only ASCII digits."""
    return to_column(text).rlike(r"\A[0-9]+\z")


def digits_to_number(text: Column | str, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a bigint. Return null for any other text."""
    return when(
        is_digits(text) & (length(text) <= max_digits),
        to_column(text).try_cast("bigint"),
    )


def composite_key(*parts: Column | str) -> Column:
    """Build a collision-free string key from the parts. The key is null if any part is null.

    Every part except the last is length-prefixed, so its content cannot be mistaken for a separator.
    """
    *leading_cols, last_col = (to_column(part).cast("string") for part in parts)
    length_prefixed = [
        expr
        for text in leading_cols
        for expr in (octet_length(text).cast("string"), lit(":"), text)
    ]
    return concat(*length_prefixed, last_col)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in the given order, or null if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if there is none."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
