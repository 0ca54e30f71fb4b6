"""Binary quantization of unit vectors with unbiased inner-product estimates (Gao and Long, "RaBitQ", 2024).

A code stores the sign bits of a randomly rotated vector, and its correction factor is the cosine similarity between
the sign vector and the rotated vector. Dividing the decoded signs by that factor gives the original vector plus an
error of known norm in a uniformly random direction. Each vector is encoded under two independent rotations, so one
vector's first code and another's second give an unbiased estimate with known variance, without either original vector.
"""

from __future__ import annotations

import numpy as np

MIN_CODE_BITS = 256


class BinaryCoder:
    """Two-rotation binary quantizer for a fixed dimension. Short vectors are zero-padded to improve accuracy."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(MIN_CODE_BITS, -(-dimension // 8) * 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(2, self.bits, dimension))
        )
        self._rotations = (
            q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]
        ).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bits of both codes and the two correction factors for each unit vector."""
        rotated = unit_vectors.astype(np.float32) @ self._rotations.transpose(0, 2, 1)
        return (
            np.hstack(rotated > 0),
            (np.abs(rotated).sum(axis=2) / np.float32(np.sqrt(self.bits))).T,
        )

    def decode(
        self, bits: np.ndarray, corrections: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Return unbiased estimates of the unit vectors from their first (0) or second (1) code."""
        signs = (
            bits[:, code_index * self.bits : (code_index + 1) * self.bits].astype(
                np.float32
            )
            * 2
            - 1
        )
        return (
            signs
            @ self._rotations[code_index]
            / (np.float32(np.sqrt(self.bits)) * corrections[:, [code_index]])
        )

    def standard_error(
        self, cosine: float, left_factors: np.ndarray, right_factors: np.ndarray
    ) -> np.ndarray:
        """Return the standard error of an estimate, given the true ``cosine`` and both codes' correction factors."""
        left, right = (
            np.maximum(1 / factor**2 - 1, 0) / (self.bits - 1)
            for factor in (left_factors, right_factors)
        )
        return np.sqrt((left + right) * (1 - cosine**2) + left * right * self.dimension)
