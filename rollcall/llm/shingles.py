"""Character shingling with native Spark expressions: MinHash signatures, bitmap sketches and exact Jaccard similarity.

A shingle is a sequence of ``size`` code points. A shorter line is treated as a single shingle. Spark scans a string
from the start to find a substring, so shingles are sliced from a fixed-width encoding instead, in constant time each.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    encode,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollcall.functions.conditions import all_of

# Shingles per input row of the MinHash aggregation. Each chunk updates the running minima only once.
# Must be a power of two.
_PIECE_SHINGLES = 32
# Leading bits that two masks must share for one's result to seed the other's search for the minimum.
_GUIDE_BITS = 2
# Shingles per row when collecting a shingle set. Much higher values generate a method too large to JIT-compile.
_SET_PIECE_SHINGLES = 48
BITMAP_WORDS = 32


def _last_shingle_start(encoded: Column | str, width: int) -> Column:
    return greatest(length(encoded) - (width - 1), lit(1))


def _hash_shingles(
    rows: DataFrame, keys: Sequence[str], cols: Sequence[str], size: int, narrow: Column
) -> DataFrame:
    """Explode one or two line columns into chunks of shingle ``hashes``. Each hash's lowest bit is its line index.

    Where ``narrow`` is true, the lines must be ASCII. Characters then use one byte instead of four, so hashes differ.
    """
    shift = when(narrow, 0).otherwise(2)
    rows = rows.withColumn("shift", shift).select(
        *keys, "shift", posexplode(array(*cols)).alias("side", "line")
    )
    encoded = when(col("shift") == 0, col("line").cast("binary")).otherwise(
        encode("line", "UTF-32")
    )
    rows = rows.withColumn("units", coalesce(encoded, lit(b"")))
    rows = rows.withColumn(
        "last", expr(f"greatest(shiftright(length(units), shift) - {size}, 0)")
    )
    rows = rows.withColumn(
        "start", explode(sequence(lit(0), "last", lit(_SET_PIECE_SHINGLES)))
    )
    chunk_sql = f"substring(units, shiftleft(start, shift) + 1, shiftleft({_SET_PIECE_SHINGLES + size - 1}, shift))"
    rows = rows.withColumns(
        {"piece": expr(chunk_sql), "width": expr(f"shiftleft({size}, shift)")}
    )
    # Indexing from the end of the chunk makes each shingle's offset an exact multiple of the bytes per character.
    shingles = (
        f"substring(piece, shiftleft({-size - n}, shift), width)"
        for n in range(_SET_PIECE_SHINGLES)
    )
    hashes_sql = ", ".join(
        f"shiftleft(xxhash64({shingle}), 1) | side" for shingle in shingles
    )
    return rows.select(
        *keys, expr(f"slice(array({hashes_sql}), 1, last - start + 1)").alias("hashes")
    )


def _distinct_shingles(
    rows: DataFrame, keys: Sequence[str], cols: Sequence[str], size: int, narrow: Column
) -> DataFrame:
    """Deduplicate ``_hash_shingles`` output per key, returning each ``shingle`` and the ``previous`` one in sort order.

    Spark interprets array lambdas. Hashing in generated code and sorting is faster than using lambdas and hash sets.
    """
    # Repartition the lines first to avoid shuffling their much larger hashes during the aggregation.
    chunks = _hash_shingles(rows.repartition(*keys), keys, cols, size, narrow)
    sorted_hashes = chunks.groupBy(*keys).agg(
        sort_array(flatten(collect_list("hashes"))).alias("run")
    )
    # The arrays are never empty; a non-outer explode would sort each one again just to check that.
    exploded = sorted_hashes.select(
        "*", posexplode_outer("run").alias("place", "shingle")
    )
    exploded = exploded.select(
        *keys,
        "shingle",
        expr("if(place = 0, NULL, element_at(run, place))").alias("previous"),
    )
    return exploded.filter(~col("shingle").eqNullSafe(col("previous")))


def similarities(pairs: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Compute the Jaccard ``similarity`` of ``left_line`` and ``right_line`` for each row identified by ``keys``."""
    line_cols = ("left_line", "right_line")
    is_ascii = all_of(
        octet_length(line_col) == length(line_col) for line_col in line_cols
    )
    shingles = _distinct_shingles(pairs, keys, line_cols, size, is_ascii)
    intersection_size = count_if(col("shingle").bitwiseXOR(col("previous")) == 1)
    return shingles.groupBy(*keys).agg(
        (intersection_size / (count("*") - intersection_size)).alias("similarity")
    )


def band_buckets(
    lines: DataFrame, keys: Sequence[str], size: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Compute LSH ``buckets``, one hash per MinHash signature band, for each ``line`` identified by ``keys``.

    Runs entirely in generated code and avoids a shuffle if the input is already partitioned by a subset of the keys.
    Here a shingle is ``size`` UTF-16 code units, so it has fewer characters when it contains surrogate pairs.
    """
    width = 2 * size
    encoded = lines.select(*keys, encode("line", "UTF-16LE").alias("units"))
    chunks = encoded.withColumn("last", _last_shingle_start("units", width))
    chunks = chunks.withColumn(
        "offset", explode(sequence(lit(0), col("last"), lit(2 * _PIECE_SHINGLES)))
    )
    # The offset's low bits are zero, so bitwise OR acts as addition without an overflow check.
    starts = (f"least(`offset` | {2 * n + 1}, last)" for n in range(_PIECE_SHINGLES))
    hashes = [f"bigint(hash(substring(units, {start}, {width})))" for start in starts]
    # Pack two hashes per column to halve the number of inputs to each aggregate.
    packed_cols = {
        f"hashes_{n}": expr(f"({hashes[n]} << 32) | ({hashes[n + 1]} & {2**32 - 1})")
        for n in range(0, _PIECE_SHINGLES, 2)
    }
    # Each random mask defines a permutation of the hashes in which every shingle is equally likely to be the minimum.
    masks = random.Random(0).sample(range(-(2**31), 2**31), bands * rows_per_band)
    signature = _minhash_aggregates(list(packed_cols), masks)
    buckets = (xxhash64(lit(band), *signature[band::bands]) for band in range(bands))
    return (
        chunks.withColumns(packed_cols)
        .groupBy(*keys)
        .agg(array(*buckets).alias("buckets"))
    )


def _minhash_aggregates(
    packed_cols: Sequence[str], masks: Sequence[int]
) -> list[Column]:
    """Build one aggregate per mask: the minimum of ``hash ^ mask`` over the 32-bit hashes in ``packed_cols``.

    The search is slow when the running minimum changes often. Masks with a common bit prefix tend to select the same
    hash, so each search is seeded with the hash selected by the most similar earlier mask.
    """
    min_exprs: dict[int, str] = {}
    for mask in masks:
        candidates = [
            f"{name} ^ {mask << 32}L, ({name} ^ {mask}L) << 32" for name in packed_cols
        ]
        similar_masks = [
            other for other in min_exprs if (other ^ mask) >> (32 - _GUIDE_BITS) == 0
        ]
        if similar_masks:
            mask_diff = min(other ^ mask for other in similar_masks)
            candidates.insert(0, f"{min_exprs[mask ^ mask_diff]} ^ {mask_diff << 32}L")
        min_exprs[mask] = f"least({', '.join(candidates)})"
    return [expr(f"int(min({min_exprs[mask]}) >> 32)") for mask in masks]


def sketches(lines: DataFrame, key: str, size: int) -> DataFrame:
    """Build a ``sketch`` of the ``line`` for each ``key``, containing its distinct shingle count and a bitmap.

    Each distinct shingle flips one bit, so shingles shared by two lines cancel out under XOR without masking the rest.
    """
    # Any two sketches may be compared, so all lines must be hashed with the same encoding.
    shingles = _distinct_shingles(lines, [key], ["line"], size, narrow=lit(False))
    word_index = expr(f"(shingle >>> 58) % {BITMAP_WORDS}")
    bit_mask = expr("1L << int((shingle >> 1) & 63)")
    bits = shingles.select(key, word_index.alias("word"), bit_mask.alias("bit"))
    # Aggregate by bitmap word before pivoting to columns, so each shingle updates one word instead of all of them.
    word_aggs = bits.groupBy(key, "word").agg(
        bit_xor("bit").alias("bits"), count("*").alias("shingles")
    )
    word_cols = (
        expr(f"bit_xor(if(word = {word}, bits, 0L))").alias(f"bits_{word}")
        for word in range(BITMAP_WORDS)
    )
    return word_aggs.groupBy(key).agg(
        struct(F.sum("shingles").alias("shingles"), *word_cols).alias("sketch")
    )


def as_non_nullable(sketch_col: str) -> Column:
    """Return the sketch with non-nullable fields, so ``jaccard_upper_bound`` can skip the per-field null checks."""
    fields = ["shingles", *(f"bits_{word}" for word in range(BITMAP_WORDS))]
    return struct(
        *(coalesce(f"{sketch_col}.{name}", lit(0)).alias(name) for name in fields)
    )


def jaccard_upper_bound(left: str, right: str) -> Column:
    """Return an upper bound on two sketches' Jaccard similarity. Each differing bit implies an unshared shingle."""
    hamming_distance = expr(
        " + ".join(
            f"bit_count({left}.bits_{w} ^ {right}.bits_{w})"
            for w in range(BITMAP_WORDS)
        )
    )
    total_shingles = col(f"{left}.shingles") + col(f"{right}.shingles")
    return 2 * total_shingles / (total_shingles + hamming_distance) - 1 + 1e-12
