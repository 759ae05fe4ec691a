"""Binary quantization of vectors for estimating inner products with known error bounds.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound
for approximate nearest neighbor search" (2024). Each vector's residual from a centroid is randomly
rotated, and only the sign bits are kept. Three scalars per vector make the estimate unbiased and
quantify its error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.common.arrays import unflatten_bytes, flatten_to_bytes

CODE_SCHEMA = "code binary, scale float, shift float, spread float"


@dataclass(frozen=True)
class Rotation:
    """A random rotation of vectors zero-padded to the code length."""

    matrix: np.ndarray

    @staticmethod
    def drawn(dimensions: int, min_bits: int) -> Rotation:
        bits = -(-max(dimensions, min_bits) // 64) * 64
        orthonormal, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(bits, dimensions))
        )
        return Rotation(orthonormal.T.astype(np.float32))

    @property
    def bits(self) -> int:
        return self.matrix.shape[1]

    def encode(self, points: np.ndarray, centroids: np.ndarray) -> dict[str, pa.Array]:
        """Quantize points into the `CODE_SCHEMA` columns, given one row of `centroids` per point."""
        residuals = points - centroids
        rotated = residuals @ self.matrix
        squared_norms = (rotated.astype(np.float64) ** 2).sum(axis=1)
        # Scale the sign vector so its inner product with the rotated residual is the squared norm.
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(np.float32).tiny
        )
        spread = np.sqrt(
            np.maximum(scale**2 * self.bits - squared_norms, 0) / (self.bits - 1)
        )
        packed = np.packbits(rotated > 0, axis=1)
        return {
            "code": unflatten_bytes(
                packed, np.arange(len(packed) + 1) * packed.shape[1]
            ).cast("binary"),
            "scale": pa.array(scale.astype(np.float32)),
            "shift": pa.array((residuals * centroids).sum(axis=1)),
            "spread": pa.array(spread.astype(np.float32)),
        }


class CodeBlock:
    """Binary codes for a block of points that share a centroid."""

    def __init__(self, rows: pa.Table, rotation: Rotation, centroid: np.ndarray):
        packed, _ = flatten_to_bytes(rows["code"].combine_chunks())
        signs = np.unpackbits(packed).reshape(len(rows), -1).astype(np.float32) * 2 - 1
        self._scaled_signs = signs * rows["scale"].to_numpy()[:, None]
        self._shift = rows["shift"].to_numpy()
        self._spread = rows["spread"].to_numpy()
        self._rotation, self._centre = rotation, centroid

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard error for each query-point pair."""
        residuals = queries - self._centre
        estimates = residuals @ self._rotation.matrix @ self._scaled_signs.T
        estimates += (queries @ self._centre)[:, None] + self._shift
        return estimates, np.outer(np.linalg.norm(residuals, axis=1), self._spread)
