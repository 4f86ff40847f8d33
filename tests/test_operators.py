"""Tests the generic operators against brute-force results, using a hot key and multi-partition data."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rollcall.operators import graphs
from rollcall.operators.joins import lookup
from rollcall.operators.ordering import (
    GREATEST,
    aggregate_preceding,
    add_global_row_number,
    add_row_number_per_key,
)
from rollcall.operators.profiling import collect_distinct_bounded
from rollcall.operators.updates import (
    UPDATED_FLAG,
    get_rows_to_insert,
    classify_inserts,
    update_by_key,
)
from tests.support import to_multiset, index_by_key


@pytest.fixture
def skewed(spark):
    rng = Random(1)
    rows = [
        (
            n * n,
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            rng.choice([None, rng.randrange(999)]),
        )
        for n in range(1500)
    ]
    return rows, spark.createDataFrame(
        rng.sample(rows, len(rows)), "id bigint, key string, value bigint"
    )


def test_global_row_numbers_are_ordered_and_contiguous(skewed, spread_out):
    rows, df = skewed
    expected = {row[0]: 2**40 + i for i, row in enumerate(rows)}
    assert (
        index_by_key(add_global_row_number(df, ["id"], "n", 2**40), "id", "n")
        == expected
    )
    assert add_global_row_number(df.limit(0), ["id"], "n").count() == 0


def test_row_numbers_and_running_aggregates_continue_across_partitions(
    skewed, spread_out
):
    rows, df = skewed
    row_numbers = {}
    running_max = {}
    values_by_key = {}
    for row_id, key, value in rows:
        preceding_values = values_by_key.setdefault(key, [])
        row_numbers[row_id] = len(preceding_values) + 1
        running_max[row_id] = max(
            (value for value in preceding_values if value is not None), default=None
        )
        preceding_values.append(value)
    assert (
        index_by_key(add_row_number_per_key(df, ["key"], ["id"], "n"), "id", "n")
        == row_numbers
    )
    assert (
        index_by_key(
            aggregate_preceding(df, ["key"], ["id"], col("value"), GREATEST, "top"),
            "id",
            "top",
        )
        == running_max
    )


def test_lookup_triggers_aqe_skew_join_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, -1).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=8).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        total_df = joined_df.agg(F.sum(col("id") + col("count")))
        total_df.collect()
        return "skew=true" in total_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup(df, counts_df, ["key"]))
    assert not uses_skew_join(df.join(counts_df, "key", "left"))


def test_lookup_is_null_safe_only_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (2, 0)], "id int, key int")
    lookup_df = spark.createDataFrame(
        [(None, "null"), (0, "zero")], "key int, name string"
    )
    assert index_by_key(lookup(df, lookup_df, ["key"]), "id", "name") == {
        1: None,
        2: "zero",
    }
    assert index_by_key(
        lookup(df, lookup_df, ["key"], nulls_equal=True), "id", "name"
    ) == {1: "null", 2: "zero"}
    assert to_multiset(lookup(df, lookup_df, ["key"], "anti")) == Counter([(1, None)])


def test_update_by_key_writes_nulls_except_in_null_keeps_columns(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "b", "old"), (2, "a", "b", "old")],
        "id int, x string, y string, by string",
    )
    changes_df = spark.createDataFrame(
        [(1, None, None, 7)], "id int, x string, y string, extra int"
    )
    updated_df = update_by_key(
        target_df, changes_df, ["id"], null_keeps=["y"], stamp={"by": lit("new")}
    )
    expected = {1: (None, "b", "new", 7, True), 2: ("a", "b", "old", None, False)}
    assert (
        index_by_key(updated_df, "id", "x", "y", "by", "extra", UPDATED_FLAG)
        == expected
    )


def test_inserts_only_first_row_per_new_key(spark):
    incoming_df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, None)], "id int, key string"
    )
    existing_df = spark.createDataFrame([("b",), (None,)], "key string")
    expected_outcomes = {
        1: "INSERTED",
        2: "REPEAT",
        3: "STORED",
        4: "INSERTED",
        5: "REPEAT",
    }
    assert (
        index_by_key(
            classify_inserts(incoming_df, existing_df, ["key"], "id"), "id", "outcome"
        )
        == expected_outcomes
    )
    assert index_by_key(
        get_rows_to_insert(incoming_df, existing_df, ["key"], ["id"]), "id", "key"
    ) == {1: "a", 4: None}


def test_collect_distinct_bounded_returns_none_over_limit(spark):
    assert collect_distinct_bounded(spark.range(100), col("id") % 3, limit=3) == [
        0,
        1,
        2,
    ]
    assert collect_distinct_bounded(spark.range(100), "id", limit=99) is None


@pytest.mark.parametrize("fold_limit", [0, graphs.FOLDED_LINKS_LIMIT])
def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch, fold_limit
):
    chain = [
        (node + offset, f"chain{node}") for node in range(999) for offset in (0, 1)
    ]
    star = [(node, "star") for node in range(1000, 4000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (4000, "alone")], "node bigint, tie string"
    )
    calls = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(df) or original_materialize(df)
    )
    components_df = graphs.with_components(
        spark.range(4002).toDF("node"), edges_df, fold_limit=fold_limit
    )
    labels = index_by_key(components_df, "node", "component")
    nodes_by_component = {}
    for node in sorted(labels):
        nodes_by_component.setdefault(labels[node], []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(1000)),
        list(range(1000, 4000)),
        [4000],
        [4001],
    ]
    assert len(calls) <= 12


@pytest.mark.parametrize("fold_limit", [1000, 20], ids=["sweep", "jump"])
def test_find_min_reachable_traverses_every_branch(spark, fold_limit):
    rng = Random(2)
    edges = {("chain", node + 1, node) for node in range(150)} | {
        ("trap", 9, 3),
        ("trap", 9, 5),
        ("trap", 5, 1),
    }
    edges |= {
        ("web", origin, origin - rng.randint(1, 9))
        for origin in rng.choices(range(200), k=180)
    }
    expected = {}
    for key, origin, target in sorted(edges):
        expected[key, origin] = min(
            expected.get((key, origin), origin), expected.get((key, target), target)
        )
    edges_df = spark.createDataFrame(list(edges), "key string, origin int, target int")
    assert to_multiset(
        graphs.find_min_reachable(edges_df, ["key"], fold_limit)
    ) == Counter((*k, v) for k, v in expected.items())
