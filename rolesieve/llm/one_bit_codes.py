"""One-bit quantisation with lower and upper inner product bounds (based on Gao and Long, 2024).

Each vector is rotated and encoded as its signs, interpreted as a unit vector. The inner product of
the rotated vector and its code, called the alignment, is stored with the code. Queries are scored
against codes using popcounts, and the Cauchy-Schwarz inequality bounds the residual's contribution.
The bounds are deterministic rather than probabilistic.

A single code leaves a residual of about 60% of the vector's norm, which prunes few rows unless the
vectors are well clustered. The residual is therefore rotated and quantised again at each level.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rolesieve.llm.hashing import mix_bits

QUERY_BITS = 6

# Upper bound on floating-point error, relative to the product of the two vector norms.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedQuery(NamedTuple):
    """A rotated query, approximated per level as ``lowest + step * quantised``.

    ``errors`` holds the norm of the quantisation error at each level.
    """

    planes: np.ndarray
    lowest: np.ndarray
    steps: np.ndarray
    errors: np.ndarray
    length: float


class Codes(NamedTuple):
    """Packed sign bits and alignments per level and vector, plus the final residual norms."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, levels: int) -> "Codes":
        """Encode the rows of a matrix that is already padded to ``padded_width``."""
        residuals = vectors.astype(np.float64)
        signs = []
        alignments = []
        for level in range(levels):
            residuals = rotate(residuals, level)
            code = np.where(residuals > 0, 1, -1) / math.sqrt(residuals.shape[1])
            signs.append(_pack_bits(residuals > 0))
            alignments.append((residuals * code).sum(axis=1))
            residuals -= alignments[-1][:, None] * code
        return cls(
            np.stack(signs), np.stack(alignments), np.linalg.norm(residuals, axis=1)
        )

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(
            self.signs.take(indices, 1),
            self.alignments.take(indices, 1),
            self.residuals[indices],
        )

    def intervals(self, query: QuantisedQuery) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's inner product with the query."""
        scale = 1 / math.sqrt(64 * self.signs.shape[2])
        estimates = np.zeros(len(self.residuals))
        for level, (signs, planes) in enumerate(
            zip(self.signs, query.planes, strict=True)
        ):
            positive_sum = sum(
                _popcount(signs & plane) << bit for bit, plane in enumerate(planes)
            )
            total_sum = _popcount(planes) @ (1 << np.arange(len(planes)))
            dot_products = query.steps[level] * (2 * positive_sum - total_sum)
            dot_products += query.lowest[level] * (
                2 * _popcount(signs) - 64 * signs.shape[1]
            )
            estimates += self.alignments[level] * scale * dot_products
        level_errors = query.errors + _ROUNDING_TOLERANCE * query.length
        margin = (
            level_errors @ self.alignments
            + (1 + _ROUNDING_TOLERANCE) * query.length * self.residuals
        )
        return estimates - margin, estimates + margin


def padded_width(n_dimensions: int) -> int:
    """Round the dimension up to a power of two that fills whole 64-bit words."""
    return max(1 << (n_dimensions - 1).bit_length(), 64)


def quantise_queries(queries: np.ndarray, levels: int) -> Iterator[QuantisedQuery]:
    """Quantise each query row into bit planes, using the same rotations as ``Codes``."""
    rotated = queries.astype(np.float64)
    per_level = []
    norms = np.linalg.norm(rotated, axis=1)
    for level in range(levels):
        rotated = rotate(rotated, level)
        row_min = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / ((1 << QUERY_BITS) - 1)
        quantised = np.rint((rotated - row_min) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )
        planes = np.stack(
            [_pack_bits(quantised >> bit & 1) for bit in range(QUERY_BITS)], axis=1
        )
        errors = np.linalg.norm(row_min + step * quantised - rotated, axis=1)
        per_level.append((planes, row_min[:, 0], step[:, 0], errors))
    return map(
        QuantisedQuery, *(np.stack(arrays, axis=1) for arrays in zip(*per_level)), norms
    )


def rotate(vectors: np.ndarray, level: int) -> np.ndarray:
    """Apply fixed sign flips and a Hadamard transform to each row, preserving inner products."""
    width = vectors.shape[1]
    hashes = mix_bits(
        np.arange(level * width + 1, (level + 1) * width + 1, dtype=np.uint64)
    )
    rotated = vectors * np.where(hashes & np.uint64(1), 1, -1) / math.sqrt(width)
    for _ in range(width.bit_length() - 1):
        even, odd = rotated[:, ::2], rotated[:, 1::2]
        rotated = np.hstack([even + odd, even - odd])
    return rotated


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int32)
