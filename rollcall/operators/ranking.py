"""Select one row per key. Both methods reduce each key to one row per task before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from rollcall.functions.conditions import any_of
from rollcall.functions.text import to_column


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. ``order_by`` should end with a unique tiebreaker. Null keys compare equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


@dataclass(frozen=True)
class SelectionRule:
    """A rule for selecting one row per key.

    Selects the row with the greatest ``prefer`` values from those that satisfy ``among``. Values are compared left
    to right, with nulls lowest. All output columns in ``take`` come from the selected row.
    """

    among: Column
    prefer: Sequence[Column | str]
    take: Mapping[str, Column | str]


def null_greatest(col_name: str) -> tuple[Column, Column]:
    """Return sort keys that rank null above every other value."""
    return col(col_name).isNull(), col(col_name)


def select_per_key(
    df: DataFrame, keys: Sequence[str], *rules: SelectionRule
) -> DataFrame:
    """Apply several independent selection rules per key with one scan and one shuffle.

    A key is included if any rule has a candidate row. Rules without a candidate produce nulls.
    """
    agg_exprs = [
        max_by(
            struct(
                *(to_column(value).alias(name) for name, value in rule.take.items())
            ),
            when(rule.among, struct(*rule.prefer)),
        ).alias(f"_pick{i}")
        for i, rule in enumerate(rules)
    ]
    selected_df = (
        df.filter(any_of(rule.among for rule in rules)).groupBy(*keys).agg(*agg_exprs)
    )
    return selected_df.select(*keys, *(f"_pick{i}.*" for i in range(len(rules))))
