"""Tests that the Bloom filters used to reduce shuffling never change results."""

from __future__ import annotations

from rollcall.operators.joins import lookup
from rollcall.operators.screens import BloomFilterTable, sparse_lookup
from tests.support import to_multiset


def test_sparse_lookup_matches_plain_lookup(spark):
    df = spark.range(300).selectExpr(
        "int(nullif(id % 200, 7)) AS key", "id % 100 AS ours"
    )
    entries_df = spark.range(30).selectExpr(
        "nullif(id % 20 * 7, 14) AS key", "id AS theirs"
    )
    for lookup_df in (entries_df, entries_df.limit(0)):
        assert to_multiset(sparse_lookup(df, lookup_df, ["key"])) == to_multiset(
            lookup(df, lookup_df, ["key"])
        )


def test_saturated_bloom_filter_has_bounded_size_and_no_false_negatives(spark):
    bloom_filter = BloomFilterTable.of(spark.range(300), max_blocks=2)
    unmatched_df, candidates_df = bloom_filter.split(spark.range(600))
    assert bloom_filter.blocks.count() == 2
    assert to_multiset(unmatched_df) + to_multiset(candidates_df) == to_multiset(
        spark.range(600)
    )
    assert unmatched_df.filter("id < 300").isEmpty()
