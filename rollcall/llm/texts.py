"""Shared document utilities: document keys, tokenization, and batching text for Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    named_struct,
    regexp_count,
    struct,
    try_add,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

# Approximate amount of text processed in Python at a time, sized to keep the arrays in the CPU cache.
SLICE_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 64


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Split text into ASCII-lowercased words. ``bytes`` methods are ASCII-only, consistent with ``WORD_PATTERN``."""
    return text.lower().split()


def document_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a non-null key that sorts by ``id`` and uses a content hash to disambiguate null or duplicate ids."""
    # Keep the hash nullable to match stored keys. Otherwise joining the two would add a cast and a second shuffle.
    digest = try_add(xxhash64(*content_cols), lit(0))
    return named_struct(lit("id"), col(id_col), lit("content"), digest)


def deduplicate_by_document_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``document`` key. Input columns are nested in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("document"), struct("*").alias("row")).dropDuplicates(
        ["document"]
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed ``max_bytes`` by less than its first text's size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[Sequence[bytes]], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a batch of UTF-8 texts (nulls as empty) and returns a value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice].to_pylist())
                for text_slice in slice_by_bytes(texts)
            ]
        )

    return arrow_udf(process_batch, return_type)(encode_utf8(text))


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one symbol to each sequence."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed
