"""Connected components and reachability via iterative joins.

Each iteration is materialized, so losing an executor costs only one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from rollcall.operators.joins import lookup, split_skewed_keys
from rollcall.scratch import materialize

FOLDED_LINKS_LIMIT = 1000
FOLDED_STEPS_LIMIT = 500


def with_components(
    rows: DataFrame,
    links: DataFrame,
    hyperedge_filter: Column | None = None,
    fold_limit: int = FOLDED_LINKS_LIMIT,
) -> DataFrame:
    """Add a connected component label, ``component``, to rows with a bigint ``node`` column.

    ``links`` has the columns ``node`` and ``tie``. Each ``tie`` value is a hyperedge that connects all of its nodes,
    so n nodes need n rows instead of n * n edges. ``hyperedge_filter`` is an aggregate condition on a hyperedge's
    links; hyperedges that fail it are ignored.

    Each iteration contracts every node into a leader among its neighbours and drops single-node hyperedges,
    following Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018). Once at
    most ``fold_limit`` links remain, a single array aggregation replaces the remaining iterations.
    """
    contractions: list[DataFrame] = []

    def select_leader(col_name: str) -> Column:
        # Selecting by a new hash in each iteration, rather than by id, halves a long chain each time.
        return min_by(col_name, xxhash64(col_name, lit(len(contractions))))

    while True:
        is_active = F.min("node") != F.max("node")
        if hyperedge_filter is not None and not contractions:
            is_active &= hyperedge_filter
        hubs = (
            links.groupBy("tie")
            .agg(select_leader("node").alias("hub"), is_active.alias("open"))
            .filter("open")
        )
        links = materialize(
            lookup(links, hubs, ["tie"], "inner")
            .select("node", col("hub").alias("tie"))
            .distinct()
        )
        if links.offset(fold_limit).isEmpty():
            break
        contractions.append(
            links.groupBy("node").agg(select_leader("tie").alias("component"))
        )
        links = lookup(links, contractions[-1], ["node"], "inner").select(
            col("component").alias("node"), "tie"
        )

    labels = _label_components_locally(links)
    for contraction in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        labels = lookup(contraction, final_labels, ["component"]).select(
            "node", coalesce("_final", "component").alias("component")
        )
    return lookup(rows, labels, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _label_components_locally(links: DataFrame) -> DataFrame:
    """Label components by merging hyperedges sequentially in a single task. ``links`` must be small."""

    def merge_hyperedge(acc: Column, hyperedge: Column) -> Column:
        overlapping = F.filter(
            acc, lambda component: arrays_overlap(component, hyperedge)
        )
        disjoint = F.filter(
            acc, lambda component: ~arrays_overlap(component, hyperedge)
        )
        return array_append(disjoint, array_union(flatten(overlapping), hyperedge))

    nodes_per_hyperedge = links.groupBy("tie").agg(collect_list("node").alias("nodes"))
    hyperedges = nodes_per_hyperedge.agg(collect_list("nodes").alias("ties"))
    components = hyperedges.select(
        explode(aggregate("ties", F.slice("ties", 1, 0), merge_hyperedge)).alias(
            "nodes"
        )
    )
    return components.select(
        explode("nodes").alias("node"), array_min("nodes").alias("component")
    )


def find_min_reachable(
    edges: DataFrame, keys: Sequence[str], fold_limit: int = FOLDED_STEPS_LIMIT
) -> DataFrame:
    """Return the minimum reachable node, as ``lowest``, for each key and ``origin``.

    Edges must be distinct, have no nulls and point from ``origin`` to a strictly smaller ``target``. Keys with up to
    ``fold_limit`` edges are resolved in a single array scan. Larger keys use distributed pointer jumping.
    """
    small_df, skewed_df = split_skewed_keys(edges, keys, fold_limit)
    result = _min_reachable_by_scan(small_df, keys)
    return (
        result
        if skewed_df is None
        else result.unionByName(
            _min_reachable_by_pointer_jumping(materialize(skewed_df), keys)
        )
    )


def _min_reachable_by_scan(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scan edges in ascending origin order, so that each edge's target is already resolved."""

    def resolve_edge(acc: Column, edge: Column) -> Column:
        reachable = F.filter(
            acc, lambda resolved_edge: resolved_edge["origin"] == edge["target"]
        )["target"]
        return array_append(
            acc, edge.withField("target", least(edge["target"], array_min(reachable)))
        )

    sorted_edges = edges.groupBy(*keys).agg(
        sort_array(collect_list(struct("origin", "target"))).alias("steps")
    )
    resolved_edges = sorted_edges.select(
        *keys, inline(aggregate("steps", F.slice("steps", 1, 0), resolve_edge))
    )
    return resolved_edges.groupBy(*keys, "origin").agg(F.min("target").alias("lowest"))


def _min_reachable_by_pointer_jumping(
    edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update each origin's minimum from those of its targets and its current minimum node, until convergence."""
    origin_keys = [*keys, "origin"]
    min_reachable = materialize(
        edges.groupBy(*origin_keys).agg(F.min("target").alias("lowest"))
    )
    while True:
        hops = edges.unionByName(
            min_reachable.select(*origin_keys, col("lowest").alias("target"))
        )
        min_by_target = min_reachable.select(
            *keys, col("origin").alias("target"), "lowest"
        )
        min_reachable = materialize(
            lookup(hops, min_by_target, [*keys, "target"])
            .groupBy(*origin_keys)
            .agg(
                F.min(least("target", "lowest")).alias("lowest"),
                F.min("target").alias("_before"),
            )
        )
        if min_reachable.filter(col("lowest") < col("_before")).isEmpty():
            return min_reachable.drop("_before")
