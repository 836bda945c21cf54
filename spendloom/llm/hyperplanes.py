"""Locality-sensitive hashing (LSH) of vectors with random hyperplanes (Charikar, 2002).

Two vectors at angle theta fall on the same side of a random hyperplane with probability
1 - theta/pi, regardless of the data distribution. Each hash table uses keys of ``bits`` bits, and
the number of ``tables`` is chosen so that a similar pair collides in at least one table with the
target probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spendloom.session import materialize

_MAX_BITS = 31


@dataclass(frozen=True)
class Index:
    """An LSH index. With zero bits, there is one bucket per dimension and all its pairs are compared."""

    bits: int = 0
    tables: int = 1

    @classmethod
    def cheapest(
        cls,
        sample: pa.Array,
        count: int,
        threshold: float,
        recall: float,
        copy_cost: float,
    ) -> "Index":
        """Return the lowest-cost index that achieves ``recall`` on ``count`` vectors like ``sample``.

        In each table, a vector is shuffled once, at a cost equivalent to ``copy_cost`` dot products,
        and compared with every other vector in its bucket.
        """
        collision_prob = 1 - acos(threshold) / pi
        if recall == 1 or collision_prob == 0 or len(sample) < 2:
            return cls()
        sample_probs = np.concatenate(
            [
                _collision_probabilities(matrix)
                for _, matrix in _group_by_dimension(sample)
            ]
        )
        num_pairs = len(sample) * (len(sample) - 1) / 2

        def estimate_cost(index: Index) -> float:
            return index.tables * (
                copy_cost + count * (sample_probs**index.bits).sum() / num_pairs
            )

        def build_index(bits: int) -> Index:
            return cls(
                bits, ceil(log1p(-recall) / log1p(-min(collision_prob**bits, recall)))
            )

        return min(map(build_index, range(_MAX_BITS + 1)), key=estimate_cost)

    def place(self, vectors: DataFrame) -> DataFrame:
        """Replicate each row per hash table, adding its ``bucket`` and its keys in ``earlier`` tables."""

        @arrow_udf("array<int>")
        def compute_keys(embedding: pa.Array) -> pa.Array:
            hash_keys = self.keys(embedding)
            offsets = np.arange(0, hash_keys.size + 1, self.tables, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, hash_keys.ravel())

        keyed = materialize(vectors.withColumn("keys", compute_keys("embedding")))
        return keyed.selectExpr("*", "posexplode(keys) AS (number, key)").selectExpr(
            *vectors.columns,
            "concat_ws(':', size(embedding), number, key) AS bucket",
            "slice(keys, 1, number) AS earlier",
        )

    def keys(self, vectors: pa.Array) -> np.ndarray:
        """Compute each vector's hash key for each table."""
        keys = np.zeros((len(vectors), self.tables), np.int32)
        for row_indices, matrix in _group_by_dimension(vectors):
            for bit in range(self.bits):
                normals = np.random.default_rng(bit).normal(
                    size=(matrix.shape[1], self.tables)
                )
                keys[row_indices] |= (matrix @ normals > 0).astype(np.int32) << bit
        return keys


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row's largest magnitude to near 1.

    Scaling by a power of two is exact and prevents overflow and underflow with extreme values.
    """
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield row_indices, to_scaled_matrix(vectors.take(row_indices))


def _collision_probabilities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
    return 1 - np.arccos(cosines.clip(-1, 1)) / pi
