from __future__ import annotations

import numpy as np
import pytest

from rollcall.llm.quality import fit_quality_model, fit_isotonic_regression
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_corrupted_text(seed: int, num_words: int = 150) -> str:
    """Generate low-quality text using one of two corruption patterns, chosen by seed parity."""
    return (
        generate_text(seed, num_words).upper().replace(" ", "!! ")
        if seed % 2
        else generate_text(seed, num_words).replace(" ", "### | ")
    )


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def score_texts(spark, model, texts) -> list[float]:
    docs = documents(spark, enumerate(texts))
    return [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_corrupted_text(n) if n < 60 else generate_text(n, 150))
        for n in range(240)
    ]
    labels = [(n, int(n >= 60)) for n in range(240)] + [
        (None, 1),
        (9001, None),
        (9007, 1),
        (9007, 1),
        (777, 0),
        (9, 5),
    ]
    return fit_quality_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
        texts_per_label=100,
    )


def test_separates_unseen_clean_and_corrupted_texts(spark, model):
    scores = score_texts(
        spark,
        model,
        [generate_corrupted_text(n) for n in range(500, 520)]
        + [generate_text(n, 150) for n in range(520, 540)],
    )
    assert max(scores[:20]) < 0.2 and min(scores[20:]) > 0.8


def test_long_texts_are_scored_without_truncation(spark, model):
    clean_score, corrupted_score = score_texts(
        spark,
        model,
        [LONG_TEXT, generate_text(1, 1000) + generate_corrupted_text(1, 30_000)],
    )
    assert corrupted_score < 0.5 < clean_score


def test_edge_case_scores_are_probabilities_and_null_scores_as_empty(spark, model):
    scores = score_texts(spark, model, [row[1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(9005, 1), (9002, 1)], 0.99)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS if labels else []),
        create_labels_df(spark, labels),
    )
    assert score_texts(
        spark, model, [generate_corrupted_text(1), generate_text(1, 50), None]
    ) == pytest.approx([expected] * 3, abs=0.01)


def test_isotonic_regression_pools_adjacent_violators_with_weights_and_ties():
    knots = fit_isotonic_regression(
        np.array([1.0, 2, 3, 4, 4]),
        np.array([0, 1, 0, 1, 1]),
        np.array([1.0, 1, 3, 1, 1]),
    )
    assert [list(axis) for axis in knots] == [[1, 2, 3, 4], [0, 0.25, 0.25, 1]]
