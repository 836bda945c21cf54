"""Near-duplicate detection for embeddings, using tiled matrix products of int8-quantised vectors.

Each unit vector is approximated as ``scale * codes``, with a quantisation error of known norm e.
The dot product of two approximations is within ``e1 + e2 + e1 * e2`` of the true cosine similarity,
so pairs that fall below the threshold by more than this bound can be safely pruned. Only the
remaining candidates are recomputed in double precision.

By default all pairs of tiles are compared, so no match is missed. With a lower recall, tiles are
built within the LSH buckets from ``hyperplanes``, so dissimilar vectors are rarely compared. Each
task holds two tiles and emits one row per matched vector, regardless of how many pairs it finds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    when,
    xxhash64,
)

from spendloom.llm.grouping import UnionFind, replicate_to_tile_pairs, with_component_id
from spendloom.llm.hyperplanes import Index, to_scaled_matrix
from spendloom.operators.skew import HotKeys
from spendloom.session import materialize, get_target_parallelism

_CELLS_AT_ONCE = 2**20
_MAX_BROADCAST_BUCKETS = 1_000_000
# Allows for rounding error in the scaled dot products, which are stored in single precision.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantised:
    """Unit vectors quantised to int8 ``codes``, each with a ``scale`` and an ``error`` norm."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        scale = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            codes, scale, np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        )

    def possible_pairs(
        self, left_rows: np.ndarray, right_rows: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs (left < right) whose cosine similarity may reach the threshold."""
        # NumPy matmul is only fast for floats. Pick a dtype that holds int8 dot products exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        right_codes = self.codes[right_rows].T.astype(dtype)
        right_scale = self.scale[right_rows].astype(dtype)
        max_error = self.error[right_rows].max()
        for chunk in np.array_split(
            left_rows, ceil(len(left_rows) * len(right_rows) / _CELLS_AT_ONCE)
        ):
            products = self.codes[chunk].astype(dtype) @ right_codes
            products *= right_scale
            cutoff = (
                threshold - self._slack(self.error[chunk], max_error)
            ) / self.scale[chunk]
            flat_indices = np.flatnonzero(products >= cutoff.astype(dtype)[:, None])
            left = chunk[flat_indices // len(right_rows)]
            right = right_rows[flat_indices % len(right_rows)]
            estimate = products.ravel()[flat_indices] * self.scale[left]
            upper_bound = estimate + self._slack(self.error[left], self.error[right])
            is_candidate = (upper_bound >= threshold) & (left < right)
            yield left[is_candidate], right[is_candidate]

    @staticmethod
    def _slack(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first + second + first * second + _ROUNDING_TOLERANCE


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 1.0,
    tile_rows: int = 8_192,
    sample_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows match if the cosine similarity of their ``embedding`` is at least ``threshold``. Each
    connected component is identified by its smallest vec_id, and that row is kept. Vectors that are
    null, empty or zero, or contain a null or non-finite element, never match, and neither do vectors
    of different dimensions. Duplicate rows match each other. Rows with a null ID are counted and
    matched but never kept. Other columns are ignored, and empty input gives an empty result.

    By default all pairs are compared regardless of input size, at quadratic cost. With ``recall``
    below 1, an LSH index finds a pair at the threshold with at least that probability, and more
    similar pairs with higher probability; which pairs are missed depends on the dataset. The index
    is tuned on ``sample_rows`` vectors but contains all of them. Reduce ``tile_rows`` for very
    high-dimensional vectors.
    """
    if not -1 <= threshold <= 1 or not 0 < recall <= 1:
        raise ValueError(
            "a cosine threshold lies between -1 and 1, and a recall between 0 and 1"
        )
    vector = F.col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    vector_hash = concat_ws(
        ":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector))
    )
    node = when(is_finite & exists(vector, lambda x: x != 0), vector_hash).alias("node")
    vectors = materialize(embeddings.select("vec_id", "embedding", node))
    distinct_vectors = materialize(
        vectors.dropna(subset="node")
        .groupBy("node", "embedding")
        .agg(count("*").alias("copies"))
    )

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    num_vectors = distinct_vectors.count()
    num_tasks = get_target_parallelism(embeddings.sparkSession)
    sample = (
        distinct_vectors.orderBy("node")
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    index = Index.cheapest(
        sample, num_vectors, threshold, recall, copy_cost=tile_rows / 4
    )
    # Size the tiles so that every task gets a tile pair, even with a single bucket.
    tile_size = max(1, min(tile_rows, ceil(num_vectors / isqrt(2 * num_tasks))))
    matches = materialize(
        _build_tile_pairs(index.place(distinct_vectors), tile_size)
        .repartition(num_tasks, "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare, "node string, root string, links bigint")
    )
    degrees = materialize(
        matches.select("node", "links")
        .union(distinct_vectors.where("copies > 1").selectExpr("node", "copies - 1"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    edges = matches.selectExpr("root AS a", "node AS b")
    clustered = with_component_id(vectors.drop("embedding"), edges, "vec_id")
    return (
        HotKeys.find(vectors, "node")
        .join(clustered, degrees, ["vec_id"])
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "component_id",
            "coalesce(vec_id = component_id, false) AS kept",
        )
    )


def _build_tile_pairs(bucketed_vectors: DataFrame, tile_size: int) -> DataFrame:
    """Split oversized buckets into tiles and pair them up. Other buckets form a single tile."""
    buckets = bucketed_vectors.select("bucket")
    oversized_buckets = materialize(
        buckets.groupBy("bucket")
        .agg(F.ceil(count("*") / tile_size).cast("int").alias("tiles"))
        .where("tiles > 1")
    )
    if oversized_buckets.count() <= _MAX_BROADCAST_BUCKETS:
        with_tile_counts = bucketed_vectors.join(
            broadcast(oversized_buckets), "bucket", "left"
        )
    else:
        with_tile_counts = HotKeys.find(buckets, "bucket").join(
            bucketed_vectors, oversized_buckets, ["node"]
        )
    return replicate_to_tile_pairs(with_tile_counts, coalesce("tiles", lit(1)))


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the matching row count and union-find root for each matched vector in a tile pair."""
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("node", "ascending")])
    tile_ids = tile_pair["tile"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(tile_ids == tile_pair[col][0].as_py()) for col in ("low", "high")
    )
    vectors = to_scaled_matrix(tile_pair["embedding"].combine_chunks())
    earlier_keys = (
        tile_pair["earlier"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile_pair), -1)
        .T.copy()
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = Quantised.of(vectors / norms[:, None])

    union_find = UnionFind(len(tile_pair))
    degrees = np.zeros(len(tile_pair), np.int64)
    batch_size = max(1, _CELLS_AT_ONCE // vectors.shape[1])
    candidate_chunks = (
        quantised.possible_pairs(left_rows, right_rows, threshold)
        if left_rows.size and right_rows.size
        else ()
    )
    for candidates in candidate_chunks:
        # Deduplicate across hash tables: count a pair only in the first table where it collides.
        for keys in earlier_keys:
            is_new = keys[candidates[0]] != keys[candidates[1]]
            candidates = [side[is_new] for side in candidates]
        for start in range(0, len(candidates[0]), batch_size):
            left, right = (side[start : start + batch_size] for side in candidates)
            products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = products / (norms[left] * norms[right]) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_find.link(left, right)
    roots = tile_pair["node"].take(union_find.root)
    return pa.table(
        {"node": tile_pair["node"], "root": roots, "links": degrees}
    ).filter(degrees > 0)
