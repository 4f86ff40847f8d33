"""Distributed union-find using iterative joins. No task or process holds an entire connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.steps import stored, stored_result
from rollcall.operators.joins import lookup


@stored_result
def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in an edge list (bigint ``left`` and ``right``), ignoring self-loops.

    Nodes share a root if and only if they are connected, and the root is one of them. Each iteration sets a node's
    parent to the minimum by hash of itself and its neighbours, then contracts the edges. The hash is reseeded each
    time, so cliques merge in one iteration and chains in O(log n). Path compression is applied at the end.
    """
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    directed_edges = array(
        struct(col("left").alias("node"), col("right").alias("other")),
        struct(col("right").alias("node"), col("left").alias("other")),
    )
    parent_maps: list[DataFrame] = []
    while True:
        links = stored(
            links.filter(col("left") != col("right")).select(*endpoints).distinct()
        )
        if links.isEmpty():
            break
        node_hash, other_hash = (
            xxhash64(lit(len(parent_maps)), name) for name in ("node", "other")
        )
        min_neighbours = (
            links.select(inline(directed_edges))
            .groupBy("node")
            .agg(min_by("other", other_hash).alias("other"))
        )
        parent = when(other_hash < node_hash, col("other")).otherwise(col("node"))
        parent_maps.append(stored(min_neighbours.select("node", parent.alias("root"))))
        links = _replace_with_roots(
            _replace_with_roots(links, "left", parent_maps[-1]),
            "right",
            parent_maps[-1],
        )

    roots = parent_maps.pop() if parent_maps else links.toDF("node", "root")
    for parents in reversed(parent_maps):
        roots = _replace_with_roots(parents, "root", roots)
    return roots


def union_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Update ``roots`` with the new edges in ``links``. Only edges between different components are iterated on."""
    new_roots = find_roots(
        _replace_with_roots(_replace_with_roots(links, "left", roots), "right", roots)
    )
    return _replace_with_roots(roots, "root", new_roots).unionByName(
        new_roots.join(roots, "node", "anti")
    )


def _replace_with_roots(rows: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.select(col("node").alias(name), col("root").alias("_above"))
    return (
        lookup(rows, root_lookup, [name])
        .withColumn(name, coalesce("_above", name))
        .drop("_above")
    )


def min_per_component(nodes: DataFrame, roots: DataFrame, value: str) -> DataFrame:
    """Return each ``node`` that has a root, with its ``value`` and its component's minimum as ``smallest``."""
    nodes_with_roots = stored(nodes.select("node", value).join(roots, "node"))
    component_mins = nodes_with_roots.groupBy("root").agg(
        F.min(value).alias("smallest")
    )
    return lookup(nodes_with_roots, component_mins, ["root"], "inner").drop("root")
