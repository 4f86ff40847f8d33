"""Vectorized NumPy implementation of ``shingles`` for batches of lines. Only the hash functions differ."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from rollcall.llm.shingles import BITMAP_WORDS
from rollcall.llm.texts import extend_hash, map_texts

_BASE = 0x9E3779B97F4A7C15


def band_buckets(
    lines: DataFrame, keys: Sequence[str], size: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Return the ``keys`` and LSH ``buckets`` of each ``line``, with one hash per MinHash signature band."""
    multipliers = (
        np.random.default_rng(0).integers(0, 2**32, (rows_per_band, bands), np.uint32)
        | 1
    )

    def compute_buckets(texts: Sequence[bytes]) -> pa.Array:
        hashes, offsets = _hash_shingles(texts, size)
        hashes, buckets = hashes.astype(np.uint32), np.arange(bands, dtype=np.uint64)
        for row in multipliers:
            minhashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in row
                ]
            )
            buckets = extend_hash(buckets, minhashes)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * bands, buckets.view(np.int64).ravel()
        )

    return lines.select(
        *keys, map_texts(compute_buckets, "line", "array<long>").alias("buckets")
    )


def similarities(pairs: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return each row's ``keys`` and the Jaccard ``similarity`` of its ``left_line`` and ``right_line``."""

    def compute_jaccard(texts: Sequence[bytes]) -> pa.Array:
        hashes, offsets = _hash_shingles(b"\n".join(texts).split(b"\n"), size)
        set_sizes = _distinct_counts(hashes, offsets)
        union_sizes = _distinct_counts(hashes, offsets[::2])
        return pa.array((set_sizes[::2] + set_sizes[1::2] - union_sizes) / union_sizes)

    line_pair = concat_ws("\n", "left_line", "right_line")
    return pairs.select(
        *keys, map_texts(compute_jaccard, line_pair, "double").alias("similarity")
    )


def sketches(lines: DataFrame, key: str, size: int) -> DataFrame:
    """Build a ``sketch`` of each ``key``'s ``line``: a count of distinct shingles and a bitmap where each flips a bit."""
    fields = ["shingles", *(f"bits_{word}" for word in range(BITMAP_WORDS))]

    def compute_sketches(texts: Sequence[bytes]) -> pa.Array:
        hashes, offsets = _hash_shingles(texts, size)
        bitmaps = np.zeros((len(texts), 64 * BITMAP_WORDS), bool)
        for bitmap, line_hashes in zip(
            bitmaps, np.split(hashes, offsets[1:]), strict=True
        ):
            np.logical_xor.at(bitmap, np.unique(line_hashes) % len(bitmap), True)
        words = np.packbits(bitmaps, axis=1).view(np.int64).T
        return pa.StructArray.from_arrays(
            [_distinct_counts(hashes, offsets), *words], fields
        )

    return lines.select(
        key,
        map_texts(
            compute_sketches, "line", ", ".join(f"{name} long" for name in fields)
        ).alias("sketch"),
    )


def _hash_shingles(lines: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the 64-bit shingle hashes of all lines, and each line's start offset in it."""
    padded = [line.decode(errors="replace").ljust(size, "\n") for line in lines]
    lengths = np.array([len(line) for line in padded])
    window_hashes = _rolling_hashes(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), size
    )
    is_within_line = np.ones(len(window_hashes), bool)
    is_within_line[np.cumsum(lengths)[:-1, None] - np.arange(1, size)] = False
    counts = lengths - (size - 1)
    return (
        extend_hash(window_hashes[is_within_line], np.uint64(0)),
        np.cumsum(counts) - counts,
    )


def _rolling_hashes(code_points: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``size`` code points by combining half-window hashes."""
    if size == 1:
        return code_points.astype(np.uint64)
    half_size = size // 2
    half_hashes = _rolling_hashes(code_points, half_size)
    hashes = (
        half_hashes[:-half_size] * np.uint64(pow(_BASE, half_size, 2**64))
        + half_hashes[half_size:]
    )
    return (
        hashes[:-1] * np.uint64(_BASE) + code_points[size - 1 :] if size % 2 else hashes
    )


def _distinct_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_segments = map(np.sort, np.split(hashes, offsets[1:]))
    return np.array(
        [
            1 + np.count_nonzero(segment[1:] != segment[:-1])
            for segment in sorted_segments
        ]
    )
