"""Find each carrier record's best candidates in the full pool, ignoring reservations by other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from rollcall.operators.joins import lookup, semi_join_on
from rollcall.plans.matching.buckets import assign_pool_buckets, wishes
from rollcall.plans.matching.candidates import (
    with_first_matching_tier,
    count_candidates_per_key,
)
from rollcall.plans.matching.policies import LENIENT, STAGE_COUNT, STRICT, MatchPolicy
from rollcall.plans.matching.records import (
    STAGES,
    explode_tier_keys,
    prepare_match_pool,
)
from rollcall.run import Month
from rollcall.scratch import materialize

MAX_PAIRWISE_CANDIDATES = 200


def with_best_candidates(
    records: DataFrame,
    pool: DataFrame,
    policy: MatchPolicy,
    pair_limit: int = MAX_PAIRWISE_CANDIDATES,
) -> DataFrame:
    """Add each record's number of ``candidates`` and a summary of the best ones.

    The summary holds the top ``grade``, the number ``tied`` at it, their highest snap_seq_num, and the ``runner_up``
    grade. Records with up to ``pair_limit`` candidates are compared pairwise; the rest use buckets.
    """
    keyed_pool = explode_tier_keys(pool)
    keyed_records = materialize(
        with_first_matching_tier(records, count_candidates_per_key(pool))
    )
    skewed = keyed_records.filter(col("candidates") > pair_limit)
    best = _find_best_by_pairs(
        keyed_records.filter(col("candidates") <= pair_limit), keyed_pool, policy
    )
    if not skewed.isEmpty():
        best = best.unionByName(_find_best_by_buckets(skewed, keyed_pool, policy))
    return keyed_records.join(best, "feed_seq_num", "left").fillna(
        0, ["candidates", "tied"]
    )


def _find_best_by_pairs(
    keyed_records: DataFrame, keyed_pool: DataFrame, policy: MatchPolicy
) -> DataFrame:
    pairs = keyed_records.join(
        keyed_pool.select("key", "snap_seq_num", col("facts").alias("theirs")).hint(
            "merge"
        ),
        "key",
    )
    grade = policy.grade(col("skipped"), col("facts"), col("theirs"))
    sorted_candidates = sort_array(
        collect_list(struct(grade.alias("grade"), "snap_seq_num")), asc=False
    )
    ranked = col("ranked")
    return (
        pairs.groupBy("feed_seq_num")
        .agg(sorted_candidates.alias("ranked"))
        .select(
            "feed_seq_num",
            ranked[0]["grade"].alias("grade"),
            size(F.filter(ranked, lambda x: x["grade"] == ranked[0]["grade"]))
            .cast("bigint")
            .alias("tied"),
            ranked[0]["snap_seq_num"].alias("snap_seq_num"),
            get(ranked, 1)["grade"].alias("runner_up"),
        )
    )


def _find_best_by_buckets(
    keyed_records: DataFrame, keyed_pool: DataFrame, policy: MatchPolicy
) -> DataFrame:
    bucket_stats = (
        assign_pool_buckets(semi_join_on(keyed_pool, keyed_records, "key"), policy)
        .groupBy("bucket")
        .agg(count("*").alias("size"), F.max("snap_seq_num").alias("highest"))
    )
    return (
        lookup(wishes(keyed_records, policy), bucket_stats, ["bucket"], "inner")
        .groupBy("feed_seq_num")
        .agg(
            F.max("grade").alias("grade"),
            max_by("size", "grade").alias("tied"),
            max_by("highest", "grade").alias("snap_seq_num"),
            F.max(when(col("size") > 1, col("grade"))).alias("runner_up"),
        )
    )


def _classify_outcome(match_count: Column) -> Column:
    return (
        when(match_count == 0, "NONE")
        .when(match_count == 1, "EXACT")
        .otherwise("MULTI")
        .alias("outcome")
    )


def narrow_leniently(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    pair_limit: int = MAX_PAIRWISE_CANDIDATES,
) -> DataFrame:
    """Return each valid pending record's candidate counts before and after lenient narrowing, and its latest match."""
    best = with_best_candidates(
        LENIENT.records(feed, month),
        prepare_match_pool(snapshot, month),
        LENIENT,
        pair_limit,
    )
    return best.select(
        "feed_seq_num",
        "candidates",
        col("tied").alias("survivors"),
        _classify_outcome(col("tied")),
        "snap_seq_num",
    )


def narrow_strictly(
    feed: DataFrame,
    snapshot: DataFrame,
    month: Month,
    pair_limit: int = MAX_PAIRWISE_CANDIDATES,
) -> DataFrame:
    """Return each valid pending record's outcome under the strict policy, and the stage that decided it."""
    best = with_best_candidates(
        STRICT.records(feed, month),
        prepare_match_pool(snapshot, month),
        STRICT,
        pair_limit,
    )
    grade = coalesce("grade", "skipped")
    is_accepted = STRICT.accepts(grade, col("tied") == 1, col("enough"))
    match_count = when(is_accepted, col("tied")).otherwise(0)
    # The number of set bits in a grade is the index of the first failed stage.
    accepted_stage = least(
        greatest(bit_count("runner_up"), bit_count("enough") - 1), lit(STAGE_COUNT - 1)
    )
    stage = when(is_accepted, accepted_stage).otherwise(bit_count(grade))
    return best.select(
        "feed_seq_num",
        _classify_outcome(match_count),
        get(lit(list(STAGES)), stage).alias("stage"),
        match_count.alias("survivors"),
        when(is_accepted, col("snap_seq_num")).alias("snap_seq_num"),
    )
