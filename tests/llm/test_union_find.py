from __future__ import annotations

import random

from pyspark.sql.functions import col, collect_list

from rollcall.llm import union_find
from rollcall.llm.union_find import find_roots, union_components
from tests.llm.corpus import connected_components


def collect_components(roots_df) -> set[frozenset]:
    return {
        frozenset(row.nodes)
        for row in roots_df.groupBy("root")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    }


def test_incremental_union_matches_reference_components(spark, spread_out):
    rng = random.Random(1)
    edges = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(45)] + [
        (7, 7),
        (100, 100),
    ]
    expected = {
        frozenset(component)
        for component in connected_components(range(-60, 101), edges).values()
        if len(component) > 1
    }
    initial_edges_df, new_edges_df = (
        spark.createDataFrame(batch, "left long, right long")
        for batch in (edges[:30], edges[30:])
    )
    roots_df = union_components(find_roots(initial_edges_df), new_edges_df)
    assert collect_components(roots_df) == expected
    assert roots_df.count() == sum(map(len, expected))


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    stored_dfs = []
    original_stored = union_find.stored
    monkeypatch.setattr(
        union_find, "stored", lambda df: stored_dfs.append(df) or original_stored(df)
    )
    chain_df = spark.range(500).select(
        col("id").alias("left"), (col("id") + 1).alias("right")
    )
    assert collect_components(find_roots(chain_df)) == {frozenset(range(501))}
    assert len(stored_dfs) // 2 <= 12
