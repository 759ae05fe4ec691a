"""Loading, sampling and exact cosine similarity for embedding tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import is_finite
from millrace.llm.common.arrays import (
    unflatten_bytes,
    flatten_to_bytes,
    slices_by_count,
)
from millrace.llm.common.frames import hash_bucket

_ELEMENTS_PER_BATCH = 1 << 18
# Well above the floating-point error that summation order can introduce in a cosine.
_TOLERANCE = 1e-10


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dimensions: int | None = None
) -> DataFrame:
    """Return the `id` and `vector` of the rows whose vectors can be normalized.

    Drops null ids and vectors that are null, are all zeros, contain a null or non-finite element,
    or whose length differs from `dimensions`, which defaults to the most common length.
    """
    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    vectors_df = vectors_df.filter(
        F.isnotnull("id")
        & F.forall("vector", lambda x: is_finite(x))
        & F.exists("vector", lambda x: x != 0)
    )
    if dimensions is None:
        dimensions = vectors_df.agg(
            F.mode(F.size("vector"), deterministic=True)
        ).first()[0]
    return vectors_df.filter(F.size("vector") == F.lit(dimensions))


def pack_floats(vectors: pa.Array) -> pa.Array:
    """Pack float32 vectors as binary, which Spark copies in bulk rather than per element."""
    offsets = vectors.offsets.to_numpy()
    return unflatten_bytes(vectors.flatten().to_numpy(), offsets - offsets[0]).cast(
        "binary"
    )


@dataclass(frozen=True)
class Points:
    """An in-memory batch of rows from `filter_valid_vectors`, in double precision."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @staticmethod
    def of(batch: pa.Table | pa.RecordBatch) -> Points:
        """Build from Arrow data whose vectors are numeric arrays or `pack_floats` output."""
        column = pa.chunked_array(batch["vector"])
        if column.type in (pa.binary(), pa.large_binary()):
            raw_bytes, _ = flatten_to_bytes(column.combine_chunks())
            vectors = (
                raw_bytes.view(np.float32).astype(np.float64).reshape(len(batch), -1)
            )
        else:
            vectors = (
                pc.list_flatten(column)
                .cast(pa.float64())
                .to_numpy()
                .reshape(len(batch), -1)
            )
            # Scaling by a power of two preserves cosines and prevents overflow when squaring.
            vectors = np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )
        return Points(
            batch["id"].to_numpy(), vectors, np.sqrt((vectors * vectors).sum(axis=1))
        )

    @staticmethod
    def sampled(
        vectors_df: DataFrame, num_rows: int, limit: int, seed: int = 0
    ) -> Points:
        """Sample at most `limit` of the table's `num_rows` vectors by hashing their ids."""
        id_hash = F.xxhash64("id", F.lit(seed))
        prefiltered_df = vectors_df.filter(
            hash_bucket(max(num_rows // (2 * limit + 32), 1), id_hash) == 0
        )
        sample = prefiltered_df.orderBy(id_hash).limit(limit).toArrow()
        # The prefilter can drop every row when many rows share a few ids.
        return Points.of(
            sample if len(sample) else vectors_df.orderBy(id_hash).limit(1).toArrow()
        )

    def __len__(self) -> int:
        return len(self.ids)

    def directions(self) -> np.ndarray:
        """Return the L2-normalized vectors as float32, which is enough for approximate search."""
        return (self.vectors / self.norms[:, None]).astype(np.float32)

    def cosines(
        self, indices: np.ndarray, other: Points, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each row pair, bit-identical wherever it is computed."""
        dot_products = np.empty(len(indices))
        for batch in slices_by_count(
            len(indices), _ELEMENTS_PER_BATCH // self.vectors.shape[1] + 1
        ):
            dot_products[batch] = (
                self.vectors[indices[batch]] * other.vectors[other_indices[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[indices] * other.norms[other_indices])

    def are_near(
        self,
        indices: np.ndarray,
        other: Points,
        other_indices: np.ndarray,
        least: float,
    ) -> np.ndarray:
        """Return an `indices` by `other_indices` mask of the pairs where `cosines` >= `least`."""
        unit_vectors = self.vectors[indices] / self.norms[indices, None]
        cosines = (
            unit_vectors
            @ (other.vectors[other_indices] / other.norms[other_indices, None]).T
        )
        is_near = cosines >= least + _TOLERANCE
        borderline = np.flatnonzero(is_near != (cosines >= least - _TOLERANCE))
        rows, columns = np.unravel_index(borderline, is_near.shape)
        is_near[rows, columns] = (
            self.cosines(indices[rows], other, other_indices[columns]) >= least
        )
        return is_near

    def all_cosines(self, other: Points) -> np.ndarray:
        """Return the full cosine similarity matrix against `other`, for brute-force audits."""
        return self.vectors @ other.vectors.T / np.outer(self.norms, other.norms)
