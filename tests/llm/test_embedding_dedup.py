from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from rollcall.llm import embedding_dedup
from rollcall.llm.binary_codes import (
    BinaryQuantizer,
    hamming_distances,
    cosine_lower_bounds,
    hamming_upper_bound,
    normalize_rows,
)
from rollcall.llm.embedding_dedup import VectorMatchConfig, near_duplicate_vectors
from tests.llm.corpus import connected_components, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )


@pytest.mark.parametrize(
    "matching", [VectorMatchConfig(), VectorMatchConfig(bucket_rows=60, tile_rows=40)]
)
def test_edges_and_components_match_brute_force_with_one_or_many_blocks(
    spark, matching
):
    rng = np.random.default_rng(3)
    # Generate clusters (one large) with similarities on both sides of the threshold, plus some exact duplicates.
    centroids = rng.standard_normal((40, 48))[[0] * 120 + list(range(40)) * 5]
    vectors = (centroids + 0.15 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors = np.concatenate([vectors, vectors[:30], vectors[:5] * 2])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    actual = sorted(near_duplicate_vectors(table(spark, rows), matching).collect())
    assert 1000 < adjacency.sum() < 15_000
    assert actual == [
        (n, adjacency[n].sum(), min(components[n]), n == min(components[n]))
        for n in range(len(unit_vectors))
    ]


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [3e38, 0.0], 1),
        (31, [1e-40, 0.0], 1),
        (31, [1e-40, 0.0], 1),
        (32, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(None, [2.0], 2), (40, [5.0], 2), (41, [-5.0], 2)]
    expected_valid = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (32, 0, 32, True),
    ]
    expected_valid += [(None, 1, None, True), (40, 1, None, False), (41, 0, 41, True)]
    assert Counter(
        map(tuple, near_duplicate_vectors(table(spark, rows)).collect())
    ) == Counter(expected_invalid + expected_valid)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, []), group_col=None).collect() == []


def test_cosine_estimates_are_unbiased_and_lower_bound_prunes_only_distant_pairs():
    unit_vectors = np.zeros((3, 64))
    unit_vectors[:, 0], unit_vectors[:, 1] = [1, 0.98, 0.3], np.sqrt(
        1 - np.square([1, 0.98, 0.3])
    )
    estimates, bounds = [], []
    for quantizer in map(BinaryQuantizer, range(400)):
        codes, factors = quantizer.encode(unit_vectors[:1])
        estimates.append(quantizer.estimates(codes, factors, unit_vectors)[0])
        bounds.append(cosine_lower_bounds(factors, 64, 0.98, standard_errors=6))
    assert np.mean(estimates, axis=0) == pytest.approx([1, 0.98, 0.3], abs=0.015)
    assert (np.array(estimates) >= bounds).mean(axis=0).tolist() == [1, 1, 0]


@pytest.mark.parametrize("size", [2, 48, 300])
def test_hamming_bound_accepts_pairs_at_threshold_and_rejects_distant_pairs(size):
    rng = np.random.default_rng(size)
    unit_vectors, directions = (
        normalize_rows(rng.standard_normal((2000, size))) for _ in range(2)
    )
    orthogonal_vectors = normalize_rows(
        directions
        - unit_vectors * np.einsum("ij,ij->i", unit_vectors, directions)[:, None]
    )
    quantizer = BinaryQuantizer(0)
    bound = hamming_upper_bound(size, 0.98, standard_errors=6)

    def compute_distances(cosine: float) -> np.ndarray:
        rotated_vectors = (
            cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal_vectors
        )
        return np.diag(
            hamming_distances(
                quantizer.encode(unit_vectors)[0], quantizer.encode(rotated_vectors)[0]
            )
        )

    assert compute_distances(0.98).max() <= bound < compute_distances(0.3).min()


def test_prefilter_sends_only_vectors_with_similar_codes_to_blocks(spark, monkeypatch):
    candidate_counts = []
    original_compare = embedding_dedup._compared

    def spy_on_compare(blocks_df, matching):
        candidate_counts.append(blocks_df.count())
        return original_compare(blocks_df, matching)

    monkeypatch.setattr(embedding_dedup, "_compared", spy_on_compare)
    vectors = np.random.default_rng(5).standard_normal((600, 48))
    rows = [
        (n, vector.tolist(), 1)
        for n, vector in enumerate([*vectors, *(vectors[:10] + 0.05)])
    ]
    result_df = near_duplicate_vectors(
        table(spark, rows), VectorMatchConfig(bucket_rows=60)
    )
    assert sorted(result_df.filter("NOT kept").collect()) == [
        (600 + n, 1, n, False) for n in range(10)
    ]
    assert candidate_counts == [20]
