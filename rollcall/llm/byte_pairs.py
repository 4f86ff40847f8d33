"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks that are pre-tokenized in parallel. A scan that starts mid-text
may be misaligned at first, but once it shares a boundary with the full-text scan, the two agree from that point on.
Chunks are merged at these boundaries, and each resulting piece (pre-token) is encoded independently. Texts that fit
in a single chunk need no merging and are encoded without a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from rollcall.llm.texts import map_texts

# Matches contractions, runs of letters, digits or symbols with an optional leading space, and runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

# Boundaries this close to the end of a chunk are unstable because they can depend on the text that follows.
_LOOKAHEAD_CHARS = 4
_PIECE_CACHE_SIZE = 250_000
_CHUNKS_SCHEMA = "array<struct<number: int, own: binary, lengths: array<int>>>"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern.

    The pattern must match at every position, must not use lookbehind, and may look at most four characters past its
    match.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file from ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver needs access."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    def tokens(self) -> pa.Array:
        """Return token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full text. Chunk sizes do not affect the result.

    Null and empty texts produce no tokens. Special tokens are treated as plain text, and invalid UTF-8 is replaced
    with U+FFFD. All rows are preserved, including those with null or duplicate ids. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    fits_in_chunk = octet_length("text") <= chunk_chars
    chunk = struct(
        lit(0).alias("number"),
        col("text").cast("binary").alias("own"),
        array().alias("lengths"),
    )
    short_df = texts.filter(fits_in_chunk).select(
        "id", array(chunk).cast(_CHUNKS_SCHEMA).alias("chunks")
    )
    long_df = _pretokenize_chunks(
        texts.filter(~fits_in_chunk), vocabulary.pattern, chunk_chars, overlap_chars
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = regex.compile(vocabulary.pattern)
        id_cache = _PieceIdCache(vocabulary.ranks)
        for batch in batches:
            packed = [
                b"".join(map(id_cache.__getitem__, _pieces(chunks.values, splitter)))
                for chunks in batch
            ]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), "<i4")
            )

    token_ids = arrow_udf(encode_batches, "array<int>")("chunks")
    return short_df.unionByName(long_df).select(
        col("id").alias(id_col), token_ids.alias("token_ids")
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the list is null or contains a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.tokens()
        return (_decode_batch(id_lists, tokens) for id_lists in batches)

    return arrow_udf(decode_batches, "binary")(token_ids)


def with_round_trip(
    encoded: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Decode the output of ``encode`` and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` matches the hash of the original
    text if the round trip is lossless. Spark runs this in the same Python worker as the encoding, so the ids only
    leave that process when ``keep_ids`` is true.
    """

    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.tokens()
        for id_lists in batches:
            fields = {
                "n_tokens": pc.list_value_length(id_lists).cast(pa.int64()),
                "ids_sha256": [
                    sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in id_lists
                ],
                "decoded_sha256": [
                    sha256(text.as_py()).hexdigest()
                    for text in _decode_batch(id_lists, tokens)
                ],
            }
            yield pa.record_batch(
                {**fields, "token_ids": id_lists} if keep_ids else fields
            ).to_struct_array()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", token_ids array<int>" if keep_ids else ""
    )
    summary_df = encoded.withColumn(
        "token_ids", arrow_udf(summarize_batches, schema)("token_ids")
    )
    return summary_df.select(encoded.columns[0], "token_ids.*")


def _decode_batch(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode a batch of id lists using the lookup array from ``Vocabulary.tokens``."""
    ids = id_lists.values
    valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            id_lists.offsets, tokens.take(pc.if_else(valid, ids, None))
        ),
        b"",
    )
    return pc.if_else(id_lists.is_valid(), joined, None)


def _pretokenize_chunks(
    texts: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each text into overlapping chunks, pre-tokenize them and return them in order as ``chunks``.

    Each chunk holds its text without the overlap (``own``) and its piece ``lengths``, which extend into the overlap.

    Rows with the same id and text are counted per input partition before the shuffle. Each group therefore holds the
    chunks of a single text, and heavily duplicated rows stay distributed across tasks to avoid skew.
    """

    def scan_chunks(chunks: Sequence[bytes]) -> pa.Array:
        splitter = regex.compile(pattern)
        return pa.array(
            [_stable_piece_lengths(chunk.decode(), splitter) for chunk in chunks],
            pa.list_(pa.int32()),
        )

    chunk_pattern = (
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    slices = regexp_extract_all("text", lit(chunk_pattern), 1)
    # Wrap the digest in a generator (explode) so Spark computes it once per text instead of once per chunk.
    chunks = texts.select(
        "id", "text", explode(array(sha2("text", 256))).alias("digest")
    )
    keys = ["id", "digest", "partition"]
    chunks = chunks.withColumn("partition", spark_partition_id())
    chunks = (
        chunks.select(*keys, posexplode(slices).alias("number", "chunk"))
        .groupBy(*keys, "number", "chunk")
        .count()
    )
    body = substring("chunk", 1, chunk_chars).cast("binary").alias("own")
    scanned = chunks.select(
        *keys,
        "count",
        "number",
        body,
        map_texts(scan_chunks, "chunk", "array<int>").alias("lengths"),
    )
    grouped = scanned.groupBy(*keys).agg(
        sort_array(collect_list(struct("number", "own", "lengths"))).alias("chunks"),
        F.max("count").cast("int").alias("rows"),
    )
    return grouped.select("id", explode(array_repeat("chunks", "rows")).alias("chunks"))


def _stable_piece_lengths(chunk: str, splitter: regex.Pattern) -> np.ndarray:
    lengths = np.fromiter(map(len, splitter.findall(chunk)), np.int32)
    return lengths[np.cumsum(lengths) <= len(chunk) - _LOOKAHEAD_CHARS]


def _pieces(chunks: pa.StructArray, splitter: regex.Pattern) -> Iterable[str]:
    parts = [body.decode(errors="replace") for body in chunks.field("own").to_pylist()]
    if len(parts) == 1:
        return splitter.findall(parts[0])
    starts = np.cumsum([0, *map(len, parts)])
    scans = (
        np.cumsum(np.append(start, lengths.values))
        for start, lengths in zip(starts, chunks.field("lengths"))
    )
    return merge_chunk_scans("".join(parts), scans, splitter)


def merge_chunk_scans(
    text: str, scans: Iterable[np.ndarray], splitter: regex.Pattern
) -> Iterator[str]:
    """Yield the pieces of ``text`` from each chunk's boundary offsets, which include the chunk's start offset.

    Each scan is used from the first boundary it shares with the previous scan. If there is none, for example when a
    piece is longer than the overlap, the gap is rescanned until the boundaries align.
    """
    position = 0
    for boundaries in scans:
        while position < boundaries[-1]:
            next_boundaries = boundaries[np.searchsorted(boundaries, position) :]
            if next_boundaries[0] != position:
                next_boundaries = np.array(splitter.match(text, position).span())
            yield from [
                text[start:end] for start, end in pairwise(next_boundaries.tolist())
            ]
            position = int(next_boundaries[-1])
    yield from splitter.findall(text, position)


class _PieceIdCache(dict):
    """Bounded cache of token ids per piece, packed as little-endian 32-bit integers. Avoids repeating BPE merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._merger = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        ids = self._merger.encode_ordinary(piece)
        packed = self[piece] = pack(f"<{len(ids)}i", *ids)
        return packed
