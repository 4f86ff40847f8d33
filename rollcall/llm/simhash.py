"""Near-duplicate document detection using SimHash and pivot-based filtering.

Each distinct fingerprint is indexed by its Hamming distances to 64 reference fingerprints (pivots). By the triangle
inequality, if two fingerprints' distances to any pivot differ by more than the threshold, the distance between them
also exceeds the threshold. Such pairs are pruned, and only the remaining candidates are compared exactly.

The pivot distances also provide the blocking keys. Each *near* pivot differs from the *origin* pivot in its own pair
of bits, so flipping a bit changes the distance to exactly one near pivot, relative to the distance to the origin. With
the near pivots split into groups, flipping k bits therefore affects at most k groups. Rows are joined on cells of
equal relative distances, once per combination of groups, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, islice, repeat
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    transform,
    xxhash64,
    zip_with,
)

from rollcall.llm.steps import stored, stored_result
from rollcall.llm.texts import (
    document_key,
    deduplicate_by_document_key,
    split_lowercase_words,
    map_texts,
)
from rollcall.llm.union_find import find_roots, min_per_component
from rollcall.operators.joins import lookup, salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_ORIGIN = 0
_NEAR_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
# Rows of a Hadamard matrix, with a pairwise Hamming distance of 32.
_FAR_PIVOTS = [
    sum((row & bit).bit_count() % 2 << bit for bit in range(64))
    for row in range(33, 64)
]
_PIVOTS = (
    np.array([_ORIGIN, *_NEAR_PIVOTS, *_FAR_PIVOTS], np.uint64).view(np.int64).tolist()
)
# Two random fingerprints have the same distance to a near pivot, relative to the origin, with probability 3/8.
_BITS_PER_NEAR_PIVOT = -log2(3 / 8)
_MAX_MATCHING_GROUPS = 6


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; every occurrence counts. A text with fewer
    than ``shingle_words`` words is a single shingle. Nulls and texts without words have fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = split_lowercase_words(text)
        ngrams = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, ngrams), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def compute_simhash_batch(texts: Sequence[bytes]) -> pa.Array:
        return pa.array([compute_simhash(text) for text in texts], pa.int64())

    return map_texts(compute_simhash_batch, text, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Texts without words all have
    fingerprint 0 and are clustered like any other. Null ids sort first. Duplicate rows are preserved, and other
    columns are ignored.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    return clusters.select(
        col("document.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster: the one with the smallest id, with all its columns."""
    clusters = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    canonical = clusters.filter(col("document") == col("first"))
    return (
        deduplicate_by_document_key(docs, document_key(id_col, text_col))
        .join(canonical, "document", "semi")
        .select("row.*")
    )


@stored_result
def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and its cluster's canonical document as ``first``."""
    fingerprints = docs.select(
        document_key(id_col, text_col), fingerprint(text_col, shingle_words)
    )
    fingerprints = stored(fingerprints.toDF("document", "node"))
    nodes = stored(fingerprints.groupBy("node").agg(F.min("document").alias("first")))
    roots = find_roots(find_hamming_pairs(nodes.select("node"), max_distance))
    min_docs = min_per_component(nodes, roots, "first").select("node", "smallest")
    canonical = nodes.join(min_docs, "node", "left").select(
        "node", coalesce("smallest", "first").alias("first")
    )
    return lookup(fingerprints, canonical, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Find all pairs ``left`` < ``right`` within ``max_distance`` bits in a single column of distinct fingerprints."""
    if not 0 <= max_distance <= len(_NEAR_PIVOTS) - _MAX_MATCHING_GROUPS:
        raise ValueError(
            f"pivot cells cannot separate fingerprints at a distance of {max_distance}"
        )
    pivots = expr(f"array({', '.join(f'{pivot}L' for pivot in _PIVOTS)})")
    distances = transform(
        pivots, lambda pivot: bit_count(pivot.bitwiseXOR(col("node"))).cast("tinyint")
    )
    indexed = stored(fingerprints.toDF("node").withColumn("distances", distances))

    cells = indexed.select(
        "*",
        explode(
            _assign_pivot_cells(col("distances"), max_distance, indexed.count())
        ).alias("cell"),
    )
    left, right = (
        cells.toDF(side, f"{side}_distances", "cell") for side in ("left", "right")
    )
    lower_bound = array_max(
        zip_with("left_distances", "right_distances", lambda x, y: F.abs(x - y))
    )
    candidates = salted_join(
        left,
        right,
        ["cell"],
        (col("left") < col("right")) & (lower_bound <= max_distance),
    )
    hamming_distance = bit_count(col("left").bitwiseXOR(col("right")))
    return candidates.filter(hamming_distance <= max_distance).select("left", "right")


def _assign_pivot_cells(distances: Column, max_distance: int, row_count: int) -> Column:
    """Compute a row's cells (blocking keys) from its pivot distances. A higher ``row_count`` gives more, finer cells."""
    num_pivots, matching_groups = len(_NEAR_PIVOTS), 1
    while matching_groups < _MAX_MATCHING_GROUPS and row_count > 2 ** (
        _BITS_PER_NEAR_PIVOT
        * num_pivots
        * matching_groups
        / (matching_groups + max_distance)
    ):
        matching_groups += 1
    groups = [
        transform(
            F.slice(distances, int(group[0]) + 2, len(group)),
            lambda distance: distance - distances[0],
        )
        for group in np.array_split(
            np.arange(num_pivots), matching_groups + max_distance
        )
    ]
    return array(
        *(
            xxhash64(lit(n), *subset)
            for n, subset in enumerate(combinations(groups, matching_groups))
        )
    )
