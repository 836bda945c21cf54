"""Near-duplicate clustering of a training sample using MinHash LSH.

Two texts are near-duplicates if the Jaccard similarity of their word trigrams is about 0.5 or more.
This catches duplicates with several edits per hundred words, whose SimHash fingerprints are already
far apart.
"""

from collections import Counter

import numpy as np
import xxhash

from spendloom.llm.grouping import UnionFind
from spendloom.llm.texts import find_equal_runs

_SHINGLE_WORDS, _MIN_SIMILARITY = 3, 0.5
# A pair at the similarity threshold collides in at least one band with probability 0.996.
_BANDS, _BAND_ROWS = 42, 3
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 2**64, (_BANDS * _BAND_ROWS, 1), np.uint64) | 1
)
_SHINGLES_PER_BLOCK = 1_024


def compute_signature(words: list[str]) -> bytes:
    """Compute a text's MinHash signature. A text shorter than a shingle counts as one shingle.

    Each occurrence of a shingle is hashed with a different seed. Otherwise a handful of edits would
    outweigh the few distinct shingles in a long, repetitive text.
    """
    shingles = zip(*(words[i:] for i in range(min(_SHINGLE_WORDS, len(words)))))
    counts = Counter(map(str.encode, map(" ".join, shingles))) or {b"": 1}
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle, seed)
            for shingle, n in counts.items()
            for seed in range(n)
        ],
        np.uint64,
    )
    block_minhashes = [
        (_HASH_MULTIPLIERS * hashes[start : start + _SHINGLES_PER_BLOCK]).min(axis=1)
        for start in range(0, len(hashes), _SHINGLES_PER_BLOCK)
    ]
    return np.min(block_minhashes, axis=0).astype(np.uint32).tobytes()


def to_signature_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(
        -1, len(_HASH_MULTIPLIERS)
    )


def near_duplicate_mask(matrix: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in ``matrix`` that are near-duplicates of ``signature``."""
    return (matrix == signature).mean(axis=1) >= _MIN_SIMILARITY


def consensus_signature(matrix: np.ndarray) -> np.ndarray:
    """Return the column-wise median signature, which is the majority value wherever one exists."""
    return np.sort(matrix, axis=0)[len(matrix) // 2]


def cluster_near_duplicates(signatures: list[bytes]) -> np.ndarray:
    """Label each signature with the lowest index in its connected component of near-duplicates."""
    matrix = to_signature_matrix(signatures)
    union_find = UnionFind(len(matrix))
    for band in np.split(matrix.T, _BANDS):
        order = np.lexsort(band)
        starts, sizes = find_equal_runs(*band[:, order])
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1], strict=True):
            _union_bucket_matches(matrix, order[start : start + size], union_find)
    return union_find.root


def _union_bucket_matches(
    matrix: np.ndarray, bucket: np.ndarray, union_find: UnionFind
) -> None:
    for i, member in enumerate(bucket):
        remaining = bucket[i + 1 :]
        candidates = remaining[union_find.apart(remaining, member)]
        if not candidates.size:
            return
        matches = candidates[near_duplicate_mask(matrix[candidates], matrix[member])]
        union_find.link(matches, np.full_like(matches, member))
