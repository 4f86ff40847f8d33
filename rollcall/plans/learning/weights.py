"""Estimate how strongly agreement on each identity field indicates that two household records are the same person.

This is the Fellegi-Sunter model (1969), fitted without labels by expectation maximization. The fit depends on the
data only through the pair count for each agreement pattern, so Spark computes those once and the iterations run on
the 64 counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from rollcall.functions.conditions import all_of
from rollcall.functions.text import folded_or_null
from rollcall.operators.joins import semi_join_on, split_skewed_keys
from rollcall.plans.comparison import FIELDS_BY_NAME
from rollcall.plans.matching.candidates import key_by_household
from rollcall.plans.matching.records import get_open_snapshot_rows, get_pending_feed
from rollcall.run import Month
from rollcall.sources.tables import Table, columns_of_type

IDENTITY_FIELDS = ("mem_ssn", "first_na", "last_na", "dob", "sex_cd", "reln_cd")
MAX_PAIRWISE_HOUSEHOLD_SIZE = 200

WEIGHTS = Table(
    "match_weight",
    {"field": "string", **columns_of_type("double", "m u match_share agreement_ratio")},
)

_FIELD_BIT_POSITIONS = range(len(IDENTITY_FIELDS))
_AGREEMENT_PATTERNS = np.arange(1 << len(IDENTITY_FIELDS))
_LEAST_CHANCE, _GREATEST_CHANCE = 0.0001, 0.9999


def _select_identity_values(df: DataFrame, columns: list[str]) -> DataFrame:
    values = array(*(folded_or_null(col(name).cast("string")) for name in columns))
    return key_by_household(df, values.alias("values"))


def _count_joined_patterns(
    feed: DataFrame, snapshot: DataFrame, join_keys: list[str], pattern: Column
) -> np.ndarray:
    feed, snapshot = (side.groupBy(*side.columns).count() for side in (feed, snapshot))
    pairs = feed.alias("sent").join(snapshot.alias("stored"), join_keys)
    counts = np.zeros(len(_AGREEMENT_PATTERNS), dtype=object)
    pair_count = F.sum(col("sent.count").cast("decimal(18,0)") * col("stored.count"))
    for bitmask, count in pairs.groupBy(pattern).agg(pair_count).collect():
        counts[bitmask] = int(count)
    return counts


def _count_by_pairing(feed: DataFrame, snapshot: DataFrame) -> np.ndarray:
    bits = [
        when(col("sent.values")[bit] == col("stored.values")[bit], 1 << bit).otherwise(
            0
        )
        for bit in _FIELD_BIT_POSITIONS
    ]
    return _count_joined_patterns(feed, snapshot, ["household"], sum(bits))


def _count_by_subsets(feed: DataFrame, snapshot: DataFrame) -> np.ndarray:
    """Count agreement patterns without generating pairs.

    The number of pairs that agree on at least a given set of fields is a sum of products of group sizes.
    Inclusion-exclusion converts these to counts of exact patterns.
    """

    def explode_subsets(df: DataFrame) -> DataFrame:
        in_subset = [
            col("subset").bitwiseAND(1 << bit) != 0 for bit in _FIELD_BIT_POSITIONS
        ]
        values = col("values")
        return (
            df.withColumn("subset", explode(lit(_AGREEMENT_PATTERNS.tolist())))
            .filter(
                all_of(
                    ~in_subset[bit] | values[bit].isNotNull()
                    for bit in _FIELD_BIT_POSITIONS
                )
            )
            .withColumn(
                "values",
                array(
                    *(when(in_subset[bit], values[bit]) for bit in _FIELD_BIT_POSITIONS)
                ),
            )
        )

    counts = _count_joined_patterns(
        explode_subsets(feed),
        explode_subsets(snapshot),
        ["household", "subset", "values"],
        col("subset"),
    )
    for bit in _FIELD_BIT_POSITIONS:
        patterns_without_bit = _AGREEMENT_PATTERNS[
            _AGREEMENT_PATTERNS & (1 << bit) == 0
        ]
        counts[patterns_without_bit] -= counts[patterns_without_bit | (1 << bit)]
    return counts


def count_agreement_patterns(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    pair_limit: int = MAX_PAIRWISE_HOUSEHOLD_SIZE,
) -> np.ndarray:
    """Count same-household pairs of pending records and open snapshot rows by agreement pattern (one bit per field)."""
    fields = [FIELDS_BY_NAME[name] for name in IDENTITY_FIELDS]
    feed_values = _select_identity_values(
        get_pending_feed(feed, month), [field.feed_column for field in fields]
    )
    snap_values = _select_identity_values(
        get_open_snapshot_rows(snapshot, month),
        [field.snapshot_column for field in fields],
    )
    non_skewed, skewed = split_skewed_keys(snap_values, ["household"], pair_limit)
    counts = _count_by_pairing(feed_values, non_skewed)
    return (
        counts
        if skewed is None
        else counts
        + _count_by_subsets(semi_join_on(feed_values, skewed, "household"), skewed)
    )


def match_weights(
    feed: DataFrame, snapshot: DataFrame, month: Month, iterations: int = 25
) -> DataFrame:
    """Estimate each field's agreement probability for matches (m) and non-matches (u). Empty if there are no pairs."""
    counts = count_agreement_patterns(feed, snapshot, month).astype(float)
    if not counts.any():
        return WEIGHTS.empty(feed.sparkSession)
    agrees = (_AGREEMENT_PATTERNS[:, None] >> np.array(_FIELD_BIT_POSITIONS)) & 1
    match_share, m, u = (
        0.5,
        np.full(len(_FIELD_BIT_POSITIONS), 0.9),
        np.full(len(_FIELD_BIT_POSITIONS), 0.1),
    )
    for _ in range(iterations):
        p_match = match_share * np.where(agrees, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(agrees, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        estimates = (
            matches.sum() / counts.sum(),
            matches @ agrees / matches.sum(),
            non_matches @ agrees / non_matches.sum(),
        )
        match_share, m, u = (
            np.clip(estimate, _LEAST_CHANCE, _GREATEST_CHANCE) for estimate in estimates
        )
    rows = [
        (name, m_field, u_field, float(match_share), m_field / u_field)
        for name, m_field, u_field in zip(
            IDENTITY_FIELDS, m.tolist(), u.tolist(), strict=True
        )
    ]
    return WEIGHTS.literal(feed.sparkSession, rows)
