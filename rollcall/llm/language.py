"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are bit-sliced,
with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain it.
A text's hits are counted per language and corrected for the expected false positives, and the highest-scoring
language is predicted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from rollcall.llm.steps import stored
from rollcall.llm.texts import extend_hash, map_texts, slice_by_bytes, encode_utf8
from rollcall.operators.joins import lookup
from rollcall.scratch import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MAX_NGRAM_LENGTH = 4

_NUM_PROBES = 3
_SLOTS_PER_NGRAM = 12
_WORD_BOUNDARY = 1
_TRAINING_SLICE_BYTES = 1 << 20
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters for ``languages`` (most common first). Each row of ``planes`` covers eight languages."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls,
        ngram_hashes: dict[str, np.ndarray],
        slots_per_gram: float = _SLOTS_PER_NGRAM,
    ) -> LanguageFilters:
        """Build the filters from the hashes of each language's n-grams."""
        max_ngrams = max(map(len, ngram_hashes.values()), default=0)
        num_slots = 1 << max(6, int(max_ngrams * slots_per_gram).bit_length())
        planes = np.zeros((-(-len(ngram_hashes) // 8), num_slots), np.uint8)
        fill_ratios = []
        for language_id, hashes in enumerate(ngram_hashes.values()):
            occupied_slots = np.unique(
                np.concatenate(list(_probe_slots(hashes, num_slots)))
            )
            planes[language_id // 8, occupied_slots] |= 1 << language_id % 8
            fill_ratios.append(len(occupied_slots) / num_slots)
        return cls(tuple(ngram_hashes), planes, np.array(fill_ratios) ** _NUM_PROBES)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, its ``score`` and its ``margin`` over the runner-up.

        The score, from 0 to 1, is the fraction of the text's n-grams that are characteristic of the language. Ties go
        to the more common language. Null texts and texts without letters return ``und`` with score 0, as do all texts
        if the model is empty.
        """
        return map_texts(
            self._identify,
            text,
            "struct<language: string, score: double, margin: double>",
        )

    def _identify(self, texts: Sequence[bytes]) -> pa.Array:
        symbols, text_ids, has_letter = _normalize_texts(texts)
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        for hashes, ngram_text_ids in _hash_ngrams(symbols, text_ids):
            slots = list(_probe_slots(hashes, self.planes.shape[1]))
            for plane, plane_counts in zip(self.planes, mask_counts, strict=True):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                plane_counts += np.bincount(
                    ngram_text_ids * 256 + masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256).swapaxes(
            0, 1
        )
        hit_rates = (
            mask_counts
            @ _BITS_OF_MASK
            / np.maximum(mask_counts.sum(axis=2, keepdims=True), 1)
        )
        hit_rates = hit_rates.reshape(len(texts), 8 * len(self.planes))[
            :, : len(self.languages)
        ]
        scores = np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

        # Pad with two zero columns: one for "und" and one for the runner-up in a single-language model.
        scores = np.pad(scores * has_letter[:, None], ((0, 0), (0, 2)))
        predictions = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        second_best, best = np.sort(scores)[:, -2:].T
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, best, best - second_best], ["language", "score", "margin"]
        )


@scratch_scope()
def fit_language_filters(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    texts_per_language: int = 20_000,
    min_frequency: float = 2e-6,
    max_ratio: float = 8.0,
) -> LanguageFilters:
    """Fit the filters on a hash-based sample of about ``texts_per_language`` full texts per language.

    An n-gram is characteristic of a language if its relative frequency is at least ``min_frequency``, which also bounds
    the filter size, and it is at most ``max_ratio`` times as frequent in any other language. The second condition
    excludes quotations and boilerplate. Rows with a null text or language are ignored.
    """
    labeled = docs.select(
        col(text_col).alias("text"), col(language_col).alias("name")
    ).dropna(subset="name")
    label_counts = (
        labeled.groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} holds more than {MAX_LANGUAGES} languages")
    if not label_counts:
        return LanguageFilters.of({})
    labels, counts = map(list, zip(*label_counts, strict=True))
    language_id = (array_position(lit(labels), col("name")) - 1).cast("int")
    is_sampled = (
        pmod(xxhash64("text"), get(lit(counts), language_id)) < texts_per_language
    )
    sample = labeled.filter(is_sampled).select(
        language_id.alias("language"), encode_utf8("text").alias("text")
    )

    partial_counts = sample.mapInArrow(
        _count_ngrams, "language int, gram long, count long"
    )
    ngram_counts = stored(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    frequencies = lookup(ngram_counts, totals, ["language"]).withColumn(
        "share", col("count") / col("total")
    )
    frequent_ngrams = frequencies.filter(col("share") >= min_frequency)
    max_frequencies = frequent_ngrams.groupBy("gram").agg(
        F.max("share").alias("highest")
    )
    profiles = lookup(frequent_ngrams, max_frequencies, ["gram"]).filter(
        col("share") * max_ratio >= col("highest")
    )
    language_ids, hashes = (
        column.to_numpy() for column in profiles.select("language", "gram").toArrow()
    )
    return LanguageFilters.of(
        {
            label: hashes[language_ids == i].view(np.uint64)
            for i, label in enumerate(labels)
        }
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(
                batch["language"].to_numpy() == language.as_py()
            )
            for text_slice in slice_by_bytes(texts, _TRAINING_SLICE_BYTES):
                symbols, text_ids, _ = _normalize_texts(texts[text_slice].to_pylist())
                for hashes, _ in _hash_ngrams(symbols, text_ids):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )


def _normalize_texts(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts, each symbol's text index, and a mask of texts containing a letter.

    Letters and combining marks are lowercased. All other characters become word boundaries.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    char_counts = np.bincount(codepoints)
    symbol_map = np.full(len(char_counts), _WORD_BOUNDARY, np.uint64)
    is_letter = np.zeros(len(char_counts), bool)
    for codepoint in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(codepoint))[0]
        if category in "LM":
            symbol_map[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    return (
        symbol_map[codepoints],
        text_ids,
        np.bincount(text_ids[is_letter[codepoints]], minlength=len(texts)) > 0,
    )


def _hash_ngrams(
    symbols: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes and text indices of within-word n-grams, including word boundaries."""
    in_word = symbols != _WORD_BOUNDARY
    hashes, is_valid = extend_hash(np.zeros_like(symbols), symbols), in_word
    yield hashes[is_valid], text_ids[is_valid]
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = extend_hash(hashes[:-1], symbols[length - 1 :])
        interior_masks = [
            in_word[offset : offset + len(hashes)] for offset in range(1, length - 1)
        ]
        is_valid = (
            np.logical_and.reduce(interior_masks)
            if interior_masks
            else in_word[:-1] | in_word[1:]
        )
        yield hashes[is_valid], text_ids[: len(hashes)][is_valid]


def _probe_slots(hashes: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Return the slot indices for each Bloom filter probe, using double hashing."""
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    return ((low + probe * high) & (num_slots - 1) for probe in range(_NUM_PROBES))
