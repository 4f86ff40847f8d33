"""Matching on skewed keys, such as a placeholder SSN, that have too many rows for pairwise comparison.

A *bucket* is the set of pool rows with a given lookup key and given values for a subset of the stages. A record's best
candidates are always the remaining rows of a single bucket: its first non-empty bucket, ordered by tier and grade.
Each row belongs to a fixed number of buckets, so the cost is linear regardless of key skew.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollcall.operators.joins import lookup, semi_join_on
from rollcall.operators.ranking import first_per_key
from rollcall.plans.matching.policies import STAGE_COUNT, MatchPolicy, stage_bit
from rollcall.plans.matching.sweeps import Sweeper, get_earliest_per_key
from rollcall.scratch import materialize, materialize_all

log = logging.getLogger(__name__)

_NEVER = 2**63 - 1
_PLAIN_PASSES = 3


def _name(hash_fn: Callable[[Column], Column]) -> Column:
    """Build a bucket id from two independent 64-bit hashes, which makes the collision risk negligible."""
    return struct(hash_fn(lit(0)).alias("high"), hash_fn(lit(1)).alias("low"))


def _bucket_id(stage_mask: Column) -> Column:
    values = [
        when(stage_mask.bitwiseAND(stage_bit(stage)) != 0, col("facts")[stage])
        for stage in range(STAGE_COUNT)
    ]
    return _name(lambda seed: xxhash64(seed, stage_mask, "key", *values)).alias(
        "bucket"
    )


def wishes(keyed_records: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Return bucket preferences: for each record, tier and grade, the bucket of candidates that reach that grade."""
    grade, skipped = col("grade"), col("skipped")
    return (
        keyed_records.withColumn("grade", explode(lit(list(policy.grades))))
        .filter(grade.bitwiseAND(skipped) == skipped)
        .select("feed_seq_num", "enough", "tier", "grade", _bucket_id(grade - skipped))
    )


def assign_pool_buckets(keyed_pool: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Explode each pool row to one row per bucket it belongs to."""
    stage_masks = sorted(
        {
            grade - skip
            for grade in policy.grades
            for skip in policy.skips
            if grade & skip == skip
        }
    )
    return keyed_pool.withColumn("tested", explode(lit(stage_masks))).select(
        "snap_seq_num", _bucket_id(col("tested"))
    )


def reserve_in_buckets(
    keyed_records: DataFrame, keyed_pool: DataFrame, policy: MatchPolicy
) -> DataFrame:
    """Return the record and tier that reserve each snapshot row, as if records were processed in feed_seq_num order.

    In each pass, all records choose in parallel among the rows that no earlier record reserved in the previous pass.
    The first record is correct after the first pass, and every other record one pass after those it depends on. The
    fixed point therefore equals the sequential result.

    A chain of records that displace one another would need one pass per link. If the first few passes do not
    converge, each is therefore followed by a ``sweep``, which resolves thousands of links at a time.
    """
    preferences = wishes(semi_join_on(keyed_records, keyed_pool, "key"), policy)
    pool_buckets = materialize(
        semi_join_on(
            assign_pool_buckets(semi_join_on(keyed_pool, keyed_records, "key"), policy),
            preferences,
            "bucket",
        )
    )
    preferences, pool_buckets = _deduplicate_buckets(preferences, pool_buckets)
    reservations = pool_buckets.select(
        "snap_seq_num", lit(_NEVER).alias("feed_seq_num"), lit(0).alias("tier")
    ).limit(0)
    sweeper = None
    for pass_number in count(1):
        available = _filter_available_buckets(preferences, pool_buckets, reservations)
        previous = reservations
        reservations = materialize(_choose_at_once(available, pool_buckets, policy))
        change_count = (
            previous.unionByName(reservations)
            .groupBy(*reservations.columns)
            .count()
            .filter("count = 1")
            .count()
        )
        log.info(
            "a pass over the crowded groups made or withdrew %d takings", change_count
        )
        if not change_count:
            break
        if pass_number >= _PLAIN_PASSES:
            sweeper = sweeper or Sweeper.of(preferences, pool_buckets, policy)
            reservations = materialize(sweeper.sweep(available, reservations))
    return reservations


def _deduplicate_buckets(
    preferences: DataFrame, pool_buckets: DataFrame
) -> list[DataFrame]:
    """Merge buckets that contain identical rows, as most buckets for a single person do.

    Such buckets are exhausted at the same time, so only a record's top preference among them matters.
    """
    content_hash = _name(lambda seed: bit_xor(xxhash64(seed, "snap_seq_num")))
    bucket_hashes = materialize(
        pool_buckets.groupBy("bucket").agg(content_hash.alias("rows"))
    )
    preferences, pool_buckets = (
        lookup(side, bucket_hashes, ["bucket"], "inner")
        .drop("bucket")
        .withColumnRenamed("rows", "bucket")
        for side in (preferences.hint("merge"), pool_buckets)
    )
    best = first_per_key(
        preferences, ["feed_seq_num", "bucket"], ["tier", desc("grade")]
    )
    return materialize_all(best, pool_buckets.distinct())


def _filter_available_buckets(
    preferences: DataFrame, pool_buckets: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Keep preferences whose bucket has a row not reserved by an earlier record, setting ``lone`` if it has only one."""
    feed_seq_num = col("feed_seq_num")
    expiry_rank = row_number().over(Window.partitionBy("bucket").orderBy(desc("until")))
    # A bucket is non-empty until its last row is reserved, and has multiple rows until its second-to-last is reserved.
    cutoffs = (
        pool_buckets.join(reservations, "snap_seq_num", "left")
        .select("bucket", coalesce(feed_seq_num, lit(_NEVER)).alias("until"))
        .withColumn("place", expiry_rank)
        .filter("place <= 2")
        .groupBy("bucket")
        .agg(
            F.max("until").alias("any_until"),
            when(F.count("*") == 2, F.min("until")).alias("several_until"),
        )
    )
    is_unique = col("several_until").isNull() | (feed_seq_num > col("several_until"))
    return (
        lookup(preferences, cutoffs, ["bucket"], "inner")
        .filter(feed_seq_num <= col("any_until"))
        .withColumn("lone", is_unique)
    )


def _choose_at_once(
    available: DataFrame, pool_buckets: DataFrame, policy: MatchPolicy
) -> DataFrame:
    """Run one pass: each record requests its best ``available`` bucket, and each row goes to the earliest request."""
    best = first_per_key(available, ["feed_seq_num"], ["tier", desc("grade")])
    requests = get_earliest_per_key(
        best.filter(policy.accepts(col("grade"), col("lone"), col("enough"))), "bucket"
    )
    return get_earliest_per_key(
        lookup(pool_buckets, requests, ["bucket"], "inner"), "snap_seq_num"
    )
