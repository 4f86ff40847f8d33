"""Linked pairs from earlier months, the only source of training labels for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.plans.comparison import get_linked_pairs
from rollcall.run import Month


def filter_before_month(df: DataFrame, month: Month) -> DataFrame:
    """Return the feed or snapshot rows from before ``month``."""
    return df.filter(col("recon_month") < month.key)


def get_training_pairs(feed: DataFrame, snapshot: DataFrame, month: Month) -> DataFrame:
    """Return the linked pairs whose feed and snapshot rows are both from before ``month``."""
    return get_linked_pairs(
        filter_before_month(feed, month), filter_before_month(snapshot, month)
    )
