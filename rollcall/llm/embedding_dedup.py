"""Near-duplicate detection for embeddings, using binary codes to select candidates for exact cosine similarity.

Identical vectors are deduplicated first, and each distinct vector gets a code and a correction factor (see
``binary_codes``). Vectors are compared in blocks of bounded size: similarities are estimated from the codes, and
computed exactly unless the estimate is below the confidence bound. Each block emits a link count and a local root per
vector rather than the pairs themselves, and union-find merges the roots into connected components.

Groups too large for one block are bucketed by random-hyperplane locality-sensitive hashing (LSH), with enough bands
that similar vectors almost certainly collide in at least one. Oversized buckets are split into tiles. Only the codes
are shuffled for every band. A full vector is sent only to the blocks where it is part of a new candidate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from rollcall.llm.binary_codes import (
    BinaryQuantizer,
    hamming_distances,
    cosine_lower_bounds,
    hamming_upper_bound,
    normalize_rows,
)
from rollcall.llm.steps import stored, stored_result
from rollcall.llm.union_find import find_roots, min_per_component
from rollcall.operators.joins import lookup

_CODED = pa.struct(
    {"code": pa.list_(pa.int8()), "factor": pa.float32(), "cells": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class VectorMatchConfig:
    """Similarity threshold and recall settings for vector matching.

    ``standard_errors`` is the width of the confidence bounds, and ``miss_rate`` is the probability that a pair exactly
    at ``min_cosine`` shares no LSH bucket. Both apply regardless of group size. ``bucket_rows`` is the target bucket
    size, and a block holds two tiles of about ``tile_rows`` vectors each.
    """

    min_cosine: float = 0.98
    standard_errors: float = 6.0
    miss_rate: float = 1e-6
    bucket_rows: int = 512
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("min_cosine must lie between 0 and 1")

    def bands(self, num_planes: int) -> int:
        """Return the number of LSH bands needed to meet ``miss_rate`` with ``num_planes`` hyperplanes per band."""
        collision_prob = (1 - acos(self.min_cosine) / pi) ** num_planes
        return ceil(log(self.miss_rate) / log(1 - collision_prob)) if num_planes else 1


@stored_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    matching: VectorMatchConfig = VectorMatchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

    Two rows are linked if they are in the same group (unless ``group_col`` is None) and their double-precision cosine
    similarity meets the threshold. Each connected component is identified by its smallest id, and that row is kept. A
    row has no links if its group is null, or if its vector is null, empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Null ids sort first, duplicate rows are linked to each
    other and get the same result, and other columns are ignored.
    """
    group = col(group_col) if group_col else lit(0)
    valid_vector = when(
        group.isNotNull() & _is_finite_nonzero(col(vector_col)), col(vector_col)
    )
    df = embeddings.select(struct(col(id_col).alias("id")), group, valid_vector).toDF(
        "row", "group", "vector"
    )
    distinct = df.dropna(subset="vector").groupBy("group", "vector")
    distinct = distinct.agg(count("*").alias("copies"), F.min("row").alias("first"))
    distinct = stored(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "size": F.size("vector")}
        )
    )

    local_roots = _find_local_components(distinct, matching)
    link_counts = local_roots.groupBy("node").agg(F.sum("links").alias("links"))
    components = min_per_component(
        distinct,
        find_roots(local_roots.select("node", "root").toDF("left", "right")),
        "first",
    )
    results = distinct.join(link_counts, "node", "left").join(
        components.drop("first"), "node", "left"
    )

    canonical_row = coalesce("smallest", "first", "row")
    return lookup(df, results, ["group", "vector"]).select(
        col("row.id").alias(id_col),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        canonical_row["id"].alias("component_id"),
        (canonical_row == col("row")).alias("kept"),
    )


@stored_result
def _find_local_components(
    distinct: DataFrame, matching: VectorMatchConfig
) -> DataFrame:
    """Return the link count (including duplicates) and local ``root`` of each linked ``node`` in each block."""
    encoded_df = stored(_encode_vectors(distinct, matching))
    candidates = stored(
        _filter_by_hamming_distance(
            _assign_blocks(encoded_df, matching.tile_rows), matching
        )
    )
    candidates = candidates.join(
        encoded_df.select("node", "code", "factor", "cells"), "node"
    )
    return _compared(
        candidates.join(distinct.select("node", "copies", "vector"), "node"), matching
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _encode_vectors(distinct: DataFrame, matching: VectorMatchConfig) -> DataFrame:
    """Compute each vector's binary ``code``, correction ``factor`` and LSH bucket id per band (``cells``)."""

    def encode_group(
        quantizer: BinaryQuantizer, unit_vectors: np.ndarray, num_planes: int
    ) -> pa.Array:
        codes, factors = quantizer.encode(unit_vectors)
        shape = unit_vectors.shape[1], matching.bands(num_planes), num_planes
        bits = (
            np.tensordot(
                unit_vectors,
                np.random.default_rng([matching.seed, *shape]).standard_normal(shape),
                1,
            )
            > 0
        )
        fields = (
            _to_list_array(codes.view(np.int8)),
            factors,
            _to_list_array(bits @ (1 << np.arange(num_planes))),
        )
        return pa.StructArray.from_arrays(fields, fields=_CODED)

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        quantizer = BinaryQuantizer(matching.seed)
        for vectors, num_planes in batches:
            shapes = np.column_stack([pc.list_value_length(vectors), num_planes])
            unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
            parts = [
                encode_group(
                    quantizer,
                    normalize_rows(_to_matrix(vectors.filter(shape_ids == i))),
                    int(num_planes),
                )
                for i, (_, num_planes) in enumerate(unique_shapes)
            ]
            yield pa.concat_arrays(parts).take(
                np.argsort(np.argsort(shape_ids, kind="stable"))
            )

    plane_count = greatest(F.ceil(log2(count("*") / matching.bucket_rows)), lit(0))
    df = lookup(
        distinct,
        distinct.groupBy("group", "size").agg(plane_count.alias("planes")),
        ["group", "size"],
    )
    encoded = arrow_udf(
        encode_batches,
        "struct<code: array<tinyint>, factor: float, cells: array<long>>",
    )("vector", "planes")
    return df.withColumn("coded", encoded).select("group", "size", "node", "coded.*")


def _assign_blocks(encoded_df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each bucket into tiles and assign a ``block`` to every pair of tiles, including self-pairs.

    Each pair of vectors in a bucket is therefore compared exactly once. Singleton buckets are dropped.
    """
    bucket_keys = ["group", "size", "band", "cell"]
    members = encoded_df.select("*", posexplode("cells").alias("band", "cell"))
    bucket_sizes = members.groupBy(*bucket_keys).count().filter(col("count") > 1)
    num_tiles = F.ceil(col("count") / tile_rows)
    tiled_df = lookup(members, bucket_sizes, bucket_keys, "inner").select(
        "*",
        pmod(xxhash64("node"), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other"),
    )
    block_key = struct(
        *bucket_keys,
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
    )
    side = signum(col("tile") - col("other")).cast("int").alias("side")
    return tiled_df.select(
        block_key.alias("block"), side, "band", "size", "node", "code", "cells"
    )


def _filter_by_hamming_distance(
    blocks: DataFrame, matching: VectorMatchConfig
) -> DataFrame:
    """Keep each block's nodes that have a neighbor within the Hamming bound, ignoring pairs from earlier bands."""
    schema = blocks.select("block", "side", "band", "node").schema

    def filter_block(block: pa.Table) -> pa.Table:
        codes, (left_tile, right_tile) = _to_matrix(block["code"]).view(
            np.uint8
        ), _tile_indices(block)
        max_distance = hamming_upper_bound(
            block["size"][0].as_py(), matching.min_cosine, matching.standard_errors
        )
        pairs = _new_candidate_pairs(
            block,
            hamming_distances(codes[left_tile], codes[right_tile]) <= max_distance,
        )
        return block.select(schema.names).filter(
            np.bincount(np.concatenate(pairs), minlength=len(block)) > 0
        )

    return blocks.groupBy("block").applyInArrow(filter_block, schema)


def _compared(blocks: DataFrame, matching: VectorMatchConfig) -> DataFrame:
    quantizer = BinaryQuantizer(matching.seed)

    def compare_block(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        row_counts = block["copies"].to_numpy()
        left, right = _find_block_edges(block, quantizer, matching)
        degrees = np.bincount(left, row_counts[right], len(nodes)) + np.bincount(
            right, row_counts[left], len(nodes)
        )
        roots = nodes[_find_local_roots(len(nodes), left, right)]
        return pa.table(
            {"node": nodes, "root": roots, "links": degrees.astype(np.int64)}
        ).filter(degrees > 0)

    return blocks.groupBy("block").applyInArrow(
        compare_block, "node long, root long, links long"
    )


def _tile_indices(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a block's two tiles, which are identical when a tile is paired with itself."""
    sides = block["side"].to_numpy()
    return np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)


def _new_candidate_pairs(
    block: pa.Table, candidate_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in ``candidate_mask``, excluding those that collided in an earlier band."""
    left_tile, right_tile = _tile_indices(block)
    rows, columns = np.nonzero(
        candidate_mask if block["side"].to_numpy().any() else np.triu(candidate_mask, 1)
    )
    left, right = left_tile[rows], right_tile[columns]
    for bucket_ids in _to_matrix(block["cells"]).T[: block["band"][0].as_py()]:
        is_new = bucket_ids[left] != bucket_ids[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _find_block_edges(
    block: pa.Table, quantizer: BinaryQuantizer, matching: VectorMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that first collide in this block and meet the similarity threshold."""
    vectors, factors, (left_tile, right_tile) = (
        normalize_rows(_to_matrix(block["vector"])),
        block["factor"].to_numpy(),
        _tile_indices(block),
    )
    estimates = quantizer.estimates(
        _to_matrix(block["code"]).view(np.uint8)[left_tile],
        factors[left_tile],
        vectors[right_tile],
    )
    bounds = cosine_lower_bounds(
        factors[left_tile],
        vectors.shape[1],
        matching.min_cosine,
        matching.standard_errors,
    )
    left, right = _new_candidate_pairs(block, estimates >= bounds[:, None])
    batches = (
        slice(start, start + len(vectors))
        for start in range(0, len(left) + 1, len(vectors))
    )
    cosines = np.concatenate(
        [
            np.einsum("ij,ij->i", vectors[left[batch]], vectors[right[batch]])
            for batch in batches
        ]
    )
    return left[cosines >= matching.min_cosine], right[cosines >= matching.min_cosine]


def _find_local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
