"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's *advantage* is the number of bytes that the
good dictionary saves over the bad one, per byte of text. Isotonic regression, fitted on out-of-fold texts, calibrates
the advantage into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from rollcall.llm.steps import stored
from rollcall.llm.texts import map_texts, encode_utf8
from rollcall.operators.joins import union_by_name
from rollcall.scratch import scratch_scope

BAD, GOOD = 0, 1

# Texts are compressed in passages of this size. In longer inputs, the preceding text would outweigh any dictionary.
PASSAGE_BYTES = 2048

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 5
# The calibration curve has flat regions. This fraction of the score comes from the raw advantage to break ties there.
_TIE_BREAK_SHARE = 0.02


@dataclass(frozen=True)
class CompressionDictionaries:
    """One Zstandard dictionary per label."""

    bad: bytes
    good: bytes

    @classmethod
    def train(
        cls, passages: Sequence[tuple[int, bytes]], max_bytes: int
    ) -> CompressionDictionaries:
        """Train both dictionaries on labeled passages, using the same size to avoid biasing toward either label."""
        by_label = [
            [passage for label, passage in passages if label == target and passage]
            for target in (BAD, GOOD)
        ]
        size = min(max_bytes, *(sum(map(len, samples)) // 2 for samples in by_label))
        return cls(*(_train_dictionary(samples, size) for samples in by_label))

    def advantages(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the compression advantage of each full text, or 0 for an empty text."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            ).compress
            for data in (self.bad, self.good)
        )

        def compute_advantage(text: bytes) -> float:
            passages = (
                text[start : start + PASSAGE_BYTES]
                for start in range(0, len(text), PASSAGE_BYTES)
            )
            return sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in passages
            ) / max(len(text), 1)

        return pa.array([compute_advantage(text) for text in texts], pa.float64())


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using the bytes as a raw content dictionary.
        return b"".join(samples)[:size]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained dictionaries and the calibration curve that maps ``advantages`` to ``probabilities``."""

    dictionaries: CompressionDictionaries
    advantages: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. Null is scored as an empty text, with an advantage of 0."""
        return map_texts(self._scores, text, "double")

    def _scores(self, texts: Sequence[bytes]) -> pa.Array:
        advantages = self.dictionaries.advantages(texts).to_numpy()
        calibrated = np.interp(advantages, self.advantages, self.probabilities)
        return pa.array(
            (1 - _TIE_BREAK_SHARE) * calibrated
            + _TIE_BREAK_SHARE * (1 + np.tanh(advantages)) / 2
        )


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts_per_label: int = 2000,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Fit a model on at most ``texts_per_label`` documents per label (1 for good, 0 for bad), sampled by id hash.

    One passage per document is used for dictionary training, and the full text for calibration, where classes are
    weighted by their frequency in ``labels``. Other label values, null ids and ids without a document are ignored. For
    duplicate ids, the text that sorts first is used. Without examples of both labels, scores are nearly constant.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    ).dropna()
    label_counts = dict(
        labels_df.filter(col("label").isin(BAD, GOOD))
        .groupBy("label")
        .count()
        .collect()
    )
    sampled_labels = union_by_name(
        labels_df.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(texts_per_label)
        for label in (BAD, GOOD)
    )
    texts = docs.select(
        col(id_col).alias("id"), encode_utf8(text_col).alias("text")
    ).join(broadcast(sampled_labels), "id")
    sample = texts.groupBy("id", "label").agg(F.min("text").alias("text"))
    sample = stored(sample.withColumn("fold", pmod(F.hash("id"), lit(_NUM_FOLDS))))

    start = (
        pmod(
            xxhash64("text"), greatest(length("text") - PASSAGE_BYTES, lit(0)) + 1
        ).cast("int")
        + 1
    )
    passages = sorted(
        sample.select(
            "id", "fold", "label", substring("text", start, PASSAGE_BYTES)
        ).collect()
    )

    def train_excluding_fold(held_out_fold: int | None) -> CompressionDictionaries:
        train_passages = [
            (label, bytes(passage))
            for _, fold, label, passage in passages
            if fold != held_out_fold
        ]
        return CompressionDictionaries.train(train_passages, dictionary_bytes)

    def score_fold(fold: int) -> DataFrame:
        advantage = map_texts(train_excluding_fold(fold).advantages, "text", "double")
        return sample.filter(col("fold") == fold).select(
            advantage.alias("advantage"), "label"
        )

    advantages, outcomes = (
        column.to_numpy()
        for column in union_by_name(map(score_fold, range(_NUM_FOLDS))).toArrow()
    )
    class_weights = np.array(
        [label_counts.get(label, 0) for label in (BAD, GOOD)]
    ) / np.bincount(outcomes, minlength=2).clip(1)
    return QualityModel(
        train_excluding_fold(None),
        *fit_isotonic_regression(advantages, outcomes, class_weights[outcomes]),
    )


def fit_isotonic_regression(
    values: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators and return its knots. Empty input predicts 0.5."""
    if not len(values):
        return np.zeros(1), np.full(1, 0.5)
    unique_values, inverse = np.unique(values, return_inverse=True)
    blocks: list[tuple[float, float, float, float]] = []
    for value, weighted_sum, weight in zip(
        unique_values,
        np.bincount(inverse, weights * outcomes),
        np.bincount(inverse, weights),
    ):
        lower = value
        while blocks and blocks[-1][2] / blocks[-1][3] >= weighted_sum / weight:
            lower, _, prev_weighted_sum, prev_weight = blocks.pop()
            weighted_sum, weight = (
                weighted_sum + prev_weighted_sum,
                weight + prev_weight,
            )
        blocks.append((lower, value, weighted_sum, weight))
    knots = {
        bound: weighted_sum / weight
        for lower, upper, weighted_sum, weight in blocks
        for bound in (lower, upper)
    }
    return np.array(list(knots)), np.array(list(knots.values()))
