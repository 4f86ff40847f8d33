"""Binary quantization of randomly rotated vectors, with per-vector correction factors (RaBitQ; Gao and Long, 2024).

A unit vector is quantized to the nearest vertex of a randomly rotated hypercube, and its correction factor is the inner
product of the original and quantized vectors. The quantized vector's inner product with any other unit vector, divided
by the factor, is an unbiased estimate of their cosine similarity. The factor also determines the error bound.

Two codes can also be compared by Hamming distance: each bit differs with probability angle / pi. To keep this
informative in low dimensions, short codes are extended with bits from additional random rotations.
"""

from __future__ import annotations

from math import acos, ceil, erfc, log, pi

import numpy as np

# Tolerance for rounding error in the estimates, which are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4
_MIN_CODE_BITS = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def code_bits(dim: int) -> int:
    """Return the code length in bits for a vector of dimension ``dim``."""
    return ceil(_MIN_CODE_BITS / dim) * dim


class BinaryQuantizer:
    """Quantizes vectors of any dimension and estimates cosine similarities. Rotations are deterministic per seed."""

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def _axes(self, dim: int) -> np.ndarray:
        """Return the cached random rotation matrices for ``dim``, stacked horizontally."""
        if dim not in self._rotations:
            shape = code_bits(dim) // dim, dim, dim
            q, r = np.linalg.qr(
                np.random.default_rng([self._seed, dim]).standard_normal(shape)
            )
            signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
            self._rotations[dim] = np.hstack(q * signs[:, None]).astype(np.float32)
        return self._rotations[dim]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed code and the correction factor of each unit vector."""
        dim = unit_vectors.shape[1]
        rotated = unit_vectors.astype(np.float32) @ self._axes(dim)
        return np.packbits(rotated > 0, axis=1), np.minimum(
            np.abs(rotated[:, :dim]).sum(axis=1) / dim**0.5, 1
        )

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate pairwise cosine similarities between encoded vectors (rows) and unit vectors (columns)."""
        dim = unit_vectors.shape[1]
        quantized = (
            np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
        ) / dim**0.5
        return (
            quantized
            / factors[:, None]
            @ (unit_vectors.astype(np.float32) @ self._axes(dim)[:, :dim]).T
        )


def cosine_lower_bounds(
    factors: np.ndarray, dim: int, min_cosine: float, standard_errors: float
) -> np.ndarray:
    """Return each code's lower confidence bound on the estimate, given a true similarity of at least ``min_cosine``.

    The error is the inner product of the components of the quantized and query vectors orthogonal to the original
    vector. Their directions are random in the remaining dimensions, so their cosine has standard error
    1 / sqrt(dim - 1).
    """
    alignment = min(1.0, standard_errors / max(dim - 1, 1) ** 0.5)
    return (
        min_cosine
        - np.sqrt(1 - factors**2) / factors * (1 - min_cosine**2) ** 0.5 * alignment
        - _ROUNDING_TOLERANCE
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances between the ``left`` codes (rows) and the ``right`` codes (columns)."""
    left, right = (
        np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        for codes in (left, right)
    )
    return (left.shape[1] - left @ right.T) / 2


def hamming_upper_bound(dim: int, min_cosine: float, standard_errors: float) -> int:
    """Return the upper confidence bound on ``hamming_distances``, given a similarity of at least ``min_cosine``.

    The distribution is skewed, so the bound is set where the binomial tail probability matches the normal tail
    probability at ``standard_errors``.
    """
    num_bits = code_bits(dim)
    flip_prob = acos(min_cosine) / pi
    distances = np.arange(1, num_bits + 1)
    log_pmf_ratios = np.log(
        (num_bits - distances + 1) / distances * flip_prob / (1 - flip_prob)
    )
    tail_probs = np.cumsum(
        np.exp(num_bits * log(1 - flip_prob) + np.cumsum(log_pmf_ratios))[::-1]
    )
    return int(np.count_nonzero(tail_probs > erfc(standard_errors / 2**0.5) / 2))
