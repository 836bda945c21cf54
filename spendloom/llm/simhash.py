"""Detect near-duplicate documents using SimHash fingerprints and pivot distance tables.

Every fingerprint gets a row of Hamming distances to fixed reference fingerprints, the pivots. By
the triangle inequality, two fingerprints differ in at least as many bits as their rows differ in
any coordinate. This prunes nearly all pairs, and the rest are verified by exact Hamming distance.

Pivots filter pairs but provide no partition key. For that the bits are split into blocks, some of
which two near-duplicate fingerprints must share (Manku, Jain and Das Sarma, 2007), so no link is
missed. Identical fingerprints are deduplicated first, oversized buckets are split into tiles, and
each task emits a spanning forest rather than all its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from spendloom.llm.grouping import (
    UnionFind,
    replicate_to_tile_pairs,
    with_component_label,
    with_component_id,
)
from spendloom.llm.texts import map_texts
from spendloom.operators.skew import HotKeys
from spendloom.session import materialize, get_target_parallelism

_HASH_SEED = 42
_PIVOTS = np.random.default_rng(0).integers(0, 2**64, 32, np.uint64)
_BUCKET_ROWS, _TILE_ROWS = 128, 1_024


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text, as a signed long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, repeats included, so a tie gives 0. A text shorter than
    a shingle counts as one shingle, and a null text or one without words has fingerprint zero.
    """
    return map_texts(
        lambda: partial(_compute_fingerprint, shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints, including zero, are linked if they differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest doc_id. Rows with a null or duplicate doc_id
    are treated like any other, and a component with only null ids has a null ``component_id``.
    Empty input gives an empty result.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash(col("text"), shingle_words).alias("node"))
    )
    grouped = with_component_id(
        fingerprints, find_near_duplicate_links(fingerprints, max_distance), "doc_id"
    )
    return grouped.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component of ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest doc_id is kept, with null ids sorted last. Ties are broken by the hash
    of the text, and any remaining ties are broken arbitrarily.
    """
    row_key = struct(isnull("doc_id"), "doc_id", xxhash64("text")).alias("identity")
    fingerprints = materialize(
        documents.select(row_key, simhash(col("text"), shingle_words).alias("node"))
    )
    retained_keys = (
        with_component_label(
            fingerprints,
            find_near_duplicate_links(fingerprints, max_distance),
            "identity",
        )
        .groupBy("component")
        .agg(F.min("identity").alias("identity"))
    )
    rows = documents.select(row_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return rows.join(retained_keys, "identity", "left_semi").select("row.*")


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Return links (a, b) between the fingerprints in ``node``.

    The links form the same connected components as the full set of near-duplicate pairs.
    """
    nodes = materialize(fingerprints.select("node").distinct())
    masks = _build_block_masks(nodes.count(), max_distance)
    bucket_keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    entries = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    oversized_buckets = (
        entries.groupBy("bucket").count().where(col("count") > tile_rows)
    )
    entries_with_counts = HotKeys.find(entries, "bucket").join(
        entries, oversized_buckets, ["node"]
    )
    num_tiles = coalesce(ceil(col("count") / tile_rows), lit(1))
    return (
        replicate_to_tile_pairs(entries_with_counts, num_tiles)
        .selectExpr(
            "xxhash64(bucket, low, high) AS cell", "node", "tile", "low = high AS alone"
        )
        .repartition(get_target_parallelism(fingerprints.sparkSession), "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_find_links_in_cells, max_distance), "a bigint, b bigint")
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two near-duplicate fingerprints match under at least one.

    With ``max_distance + n`` blocks, at least n are identical. A larger corpus uses a larger n,
    which means more masks but keeps the buckets small. The links are the same for every n.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    num_shared = next(
        n
        for n in count(1)
        if num_fingerprints <= _BUCKET_ROWS * 2 ** (64 * n // (max_distance + n))
    )
    num_blocks = max_distance + num_shared
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(blocks, num_shared)
    ]


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``cell`` so that no cell spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield rows.slice(0, last_cell_start)
        pending = [rows.slice(last_cell_start)]
    yield from pending


def _find_links_in_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_cell(batches):
        cell, fingerprints, tile, is_single_tile = (
            column.to_numpy(zero_copy_only=False) for column in rows.columns
        )
        unique_fingerprints, node = np.unique(fingerprints, return_inverse=True)
        bits = unique_fingerprints.view(np.uint64)
        pivot_distances = np.bitwise_count(bits[:, None] ^ _PIVOTS).astype(np.int8)
        order = np.lexsort((pivot_distances[node, 0], cell))
        cell = cell[order]
        node = node[order]
        tile = tile[order]
        is_single_tile = is_single_tile[order]
        first_pivot_distance = pivot_distances[node, 0]
        forest = UnionFind(len(unique_fingerprints))
        active = np.arange(len(rows))

        # Compare each row with later rows until its cell ends or the first pivot rules out the rest.
        for offset in count(1):
            active = active[active + offset < len(rows)]
            in_range = (
                first_pivot_distance[active + offset] - first_pivot_distance[active]
                <= max_distance
            )
            active = active[in_range & (cell[active + offset] == cell[active])]
            if not active.size:
                break
            candidates = active[
                is_single_tile[active] | (tile[active] != tile[active + offset])
            ]
            candidates = candidates[
                forest.apart(node[candidates], node[candidates + offset])
            ]
            left = node[candidates]
            right = node[candidates + offset]
            passes_filter = (
                np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
                <= max_distance
            )
            left = left[passes_filter]
            right = right[passes_filter]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            forest.link(left[is_match], right[is_match])

        is_non_root = unique_fingerprints != unique_fingerprints[forest.root]
        yield pa.record_batch(
            {
                "a": unique_fingerprints[forest.root][is_non_root],
                "b": unique_fingerprints[is_non_root],
            }
        )
