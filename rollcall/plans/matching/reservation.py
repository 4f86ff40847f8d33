"""Greedy matching in seq_num order, where a snapshot row reserved by one record is unavailable to later records.

The rule is sequential, but a record can only affect records connected to it through shared lookup keys. The rows
therefore split into independent groups (connected components), nearly all household-sized, that are matched in
parallel. The result is identical to a single ordered pass over all records, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.conditions import any_of
from rollcall.operators.graphs import with_components
from rollcall.operators.joins import lookup, split_by_keys, union_by_name
from rollcall.plans.matching.buckets import reserve_in_buckets
from rollcall.plans.matching.policies import MAX_GRADE, MatchPolicy
from rollcall.plans.matching.records import (
    TIERS,
    explode_tier_keys,
    prepare_match_pool,
    prepare_match_records,
    tier_name,
)
from rollcall.plans.states import in_month
from rollcall.run import Month
from rollcall.scratch import materialize, materialize_all
from rollcall.session import run_concurrently

MAX_FOLD_GROUP_SIZE = 1000

_GRADE_COUNT = MAX_GRADE + 1


def match(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    policy: MatchPolicy,
    fold_limit: int = MAX_FOLD_GROUP_SIZE,
) -> DataFrame:
    """Match the month's feed records to snapshot rows, returning one row per reserved snapshot row.

    Each row has the snap_seq_num, the feed_seq_num that reserved it, the ``tier`` used, whether it ``tied`` with other
    rows, and whether it is the ``linked`` row (the highest snap_seq_num among ties).

    Groups of up to ``fold_limit`` rows are matched by folding over an array. Larger groups stay distributed and are
    matched by ``reserve_in_buckets``, which gives the same result.
    """
    return match_per_policy(feed, snapshot, month, [policy], fold_limit)[0]


def match_within_months(
    feed: DataFrame, snapshot: DataFrame, months: Sequence[Month], policy: MatchPolicy
) -> DataFrame:
    """Run ``match`` for several months in a single pass.

    Rows only match within the same carrier, so prefixing the carrier name with the month lets all months be
    processed together without cross-month matches.
    """
    if len(months) == 1:
        return match(feed, snapshot, months[0], policy)
    overrides = {
        "carrier_name": concat("recon_month", "carrier_name"),
        "recon_month": lit(months[0].key),
    }
    feed, snapshot = (
        df.filter(any_of(map(in_month, months))).withColumns(overrides)
        for df in (feed, snapshot)
    )
    return match(feed, snapshot, months[0], policy)


def match_per_policy(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    policies: Sequence[MatchPolicy],
    fold_limit: int = MAX_FOLD_GROUP_SIZE,
) -> list[DataFrame]:
    """Return the ``match`` result for each policy. Groups are policy-independent, so they are computed once."""
    pool = _with_node(prepare_match_pool(snapshot, month))
    small_groups, large_groups = _split_by_size(
        _find_connected_components(
            _with_node(prepare_match_records(feed, month)), pool
        ),
        fold_limit,
    )

    def match_with_policy(policy: MatchPolicy) -> DataFrame:
        records = _with_node(policy.records(feed, month))
        matches = _match_small_groups(records, pool, small_groups, policy)
        return (
            matches
            if large_groups is None
            else matches.unionByName(
                _match_large_groups(records, pool, large_groups, policy)
            )
        )

    return run_concurrently(
        feed.sparkSession, [partial(match_with_policy, policy) for policy in policies]
    )


def _split_by_size(
    nodes: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split nodes into those in groups of up to ``max_rows`` rows and those in larger groups (None if empty)."""
    nodes = materialize(nodes)
    oversized = (
        nodes.groupBy("component")
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") > max_rows)
    )
    if oversized.isEmpty():
        return nodes, None
    small_groups, large_groups = materialize_all(
        *split_by_keys(nodes, oversized.select("component"))
    )
    return small_groups, large_groups


def _match_large_groups(
    records: DataFrame, pool: DataFrame, nodes: DataFrame, policy: MatchPolicy
) -> DataFrame:
    keyed_inputs = materialize_all(
        *(
            explode_tier_keys(lookup(df, nodes, ["node"], "semi"))
            for df in (records, pool)
        )
    )
    reservations = reserve_in_buckets(*keyed_inputs, policy)
    tie_stats = reservations.groupBy("feed_seq_num").agg(
        (count("*") > 1).alias("tied"), F.max("snap_seq_num").alias("highest")
    )
    return _select_match_columns(lookup(reservations, tie_stats, ["feed_seq_num"]))


def _select_match_columns(reservations: DataFrame) -> DataFrame:
    is_linked = col("snap_seq_num") == col("highest")
    return reservations.select(
        "feed_seq_num",
        "snap_seq_num",
        tier_name(col("tier")).alias("tier"),
        "tied",
        is_linked.alias("linked"),
    )


def _with_node(df: DataFrame) -> DataFrame:
    """Add a ``node`` ID by hashing the most person-specific key, so that a person's rows start in the same node.

    Hash collisions are harmless: they only merge two groups, and the actual keys are compared within each group.
    """
    keys = col("keys")
    person_key = coalesce(
        *(keys[TIERS.index(tier)] for tier in ("NAME_DOB", "SSN", "CLAIM"))
    )
    return df.withColumn("node", xxhash64(person_key))


def _find_connected_components(records: DataFrame, pool: DataFrame) -> DataFrame:
    """Return each node's row count (``rows``) and ``component``. Only keys present on both sides connect nodes."""
    edges = materialize(
        explode_tier_keys(union_by_name([records, pool]))
        .groupBy("node", xxhash64("key").alias("tie"))
        .agg(
            count("feed_seq_num").alias("records"),
            count("snap_seq_num").alias("candidates"),
        )
    )
    nodes = edges.filter("node = tie").select(
        "node", (col("records") + col("candidates")).alias("rows")
    )
    return with_components(
        nodes, edges, (F.sum("records") > 0) & (F.sum("candidates") > 0)
    )


def _match_small_groups(
    records: DataFrame, pool: DataFrame, nodes: DataFrame, policy: MatchPolicy
) -> DataFrame:
    """Collect each small group into a single row and fold over its records in seq_num order."""
    inputs = [
        records.select(
            "node",
            struct("feed_seq_num", "keys", "facts", "skipped", "enough").alias(
                "record"
            ),
        ),
        pool.select("node", struct("snap_seq_num", "keys", "facts").alias("candidate")),
    ]
    grouped = (
        union_by_name(inputs)
        .join(nodes.select("node", "component"), "node")
        .repartition("component")
        .groupBy("component")
        .agg(
            sort_array(collect_list("record")).alias("records"),
            collect_list("candidate").alias("free"),
        )
    )
    empty_reservations = array().cast(
        "array<struct<feed_seq_num: bigint, rank: int, survivors: array<bigint>>>"
    )
    initial_state = struct("free", empty_reservations.alias("takings"))
    final_state = aggregate(
        "records",
        initial_state,
        lambda state, record: _reserve_best_candidate(state, record, policy),
    )
    return _select_match_columns(
        grouped.select(inline(final_state["takings"])).select(
            "feed_seq_num",
            explode("survivors").alias("snap_seq_num"),
            (len(TIERS) - floor(col("rank") / _GRADE_COUNT)).alias("tier"),
            (size("survivors") > 1).alias("tied"),
            array_max("survivors").alias("highest"),
        )
    )


def _reserve_best_candidate(
    state: Column, record: Column, policy: MatchPolicy
) -> Column:
    """Move a record's top-ranked candidates from ``free`` to ``takings`` if the policy accepts the match."""

    def rank_candidate(candidate: Column) -> Column:
        # An earlier tier outranks any grade. The rank is null if no tier matches.
        tier_ranks = [
            when(
                record["keys"][tier] == candidate["keys"][tier],
                (len(TIERS) - tier) * _GRADE_COUNT,
            )
            for tier in range(len(TIERS))
        ]
        rank = coalesce(*tier_ranks) + policy.grade(
            record["skipped"], record["facts"], candidate["facts"]
        )
        return struct(
            rank.alias("rank"), array(candidate["snap_seq_num"]).alias("survivors")
        )

    def merge_best(best: Column, other: Column) -> Column:
        tied = best.withField(
            "survivors", concat(best["survivors"], other["survivors"])
        )
        return (
            when(other["rank"] > best["rank"], other)
            .when(other["rank"] == best["rank"], tied)
            .otherwise(best)
        )

    def reserve_if_accepted(best: Column) -> Column:
        feed_seq_num = record["feed_seq_num"]
        rank = best["rank"]
        snap_seq_nums = best["survivors"]
        reservation = struct(
            feed_seq_num.alias("feed_seq_num"),
            rank.alias("rank"),
            snap_seq_nums.alias("survivors"),
        )
        next_state = struct(
            F.filter(
                state["free"],
                lambda row: ~array_contains(snap_seq_nums, row["snap_seq_num"]),
            ).alias("free"),
            array_append(state["takings"], reservation).alias("takings"),
        )
        is_accepted = (rank > 0) & policy.accepts(
            rank % _GRADE_COUNT, size(snap_seq_nums) == 1, record["enough"]
        )
        return when(is_accepted, next_state).otherwise(state)

    no_match = struct(
        lit(0).alias("rank"), array().cast("array<bigint>").alias("survivors")
    )
    return aggregate(
        transform(state["free"], rank_candidate),
        no_match,
        merge_best,
        reserve_if_accepted,
    )


def find_contention_groups(records: DataFrame, pool: DataFrame) -> DataFrame:
    """Group records that compete for snapshot rows, directly or transitively, on any tier.

    Each record gets its group's ``group_id`` (the lowest feed_seq_num) and ``feed_rows`` and ``snapshot_rows`` counts.
    """
    nodes = (
        union_by_name([records, pool])
        .drop("facts")
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(nodes)
    on_both_sides = (count("feed_seq_num") > 0) & (count("snap_seq_num") > 0)
    edges = explode_tier_keys(nodes).withColumnRenamed("key", "tie").hint("merge")
    labelled = materialize(with_components(nodes.drop("keys"), edges, on_both_sides))
    group_stats = labelled.groupBy("component").agg(
        F.min("feed_seq_num").alias("group_id"),
        count("feed_seq_num").alias("feed_rows"),
        count("snap_seq_num").alias("snapshot_rows"),
    )
    return lookup(
        labelled.filter(col("feed_seq_num").isNotNull()), group_stats, ["component"]
    ).select("feed_seq_num", "group_id", "feed_rows", "snapshot_rows")
