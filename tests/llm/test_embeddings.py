from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import embeddings, queries
from spendloom.llm.hyperplanes import Index
from tests.llm.corpus import find_connected_components, sample, table
from tests.support import collect_multiset, collect_by_key


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def brute_force(rows):
    valid_vectors = {
        n: np.array(vector, float)
        for n, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    norms = {n: np.linalg.norm(vector) for n, vector in valid_vectors.items()}
    edges = [
        (m, n)
        for (m, x), (n, y) in combinations(valid_vectors.items(), 2)
        if len(x) == len(y) and x @ y / (norms[m] * norms[n]) >= 0.95
    ]
    degrees = Counter(n for edge in edges for n in edge)
    expected = Counter()
    for group in find_connected_components(range(len(rows)), edges):
        group_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        expected.update(
            (
                rows[n][0],
                degrees[n],
                group_id,
                group_id is not None and rows[n][0] == group_id,
            )
            for n in group
        )
    return expected


@pytest.mark.parametrize("index", [Index(), Index(bits=3, tables=12)], ids=str)
def test_pairs_near_threshold_match_brute_force(cramped_spark, monkeypatch, index):
    monkeypatch.setattr(embeddings, "Index", Mock(**{"cheapest.return_value": index}))
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(12, 24)), 25, axis=0) + rng.normal(
        0, 0.25, (300, 24)
    )
    vectors = vectors.astype(np.float32).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [1.0, None],
        [np.nan, 1],
        [np.inf, 1],
    ]
    rows = [
        *enumerate(
            [*vectors, *[vectors[0]] * 100, *invalid_vectors, [1.0], [2.0], [1.0, 0.0]]
        ),
        (7, vectors[7]),
        (8, vectors[200]),
        (None, vectors[30]),
        (None, None),
    ]
    result_df = embeddings.find_near_duplicate_vectors(
        make_embeddings_df(cramped_spark, rows), tile_rows=70
    )
    assert collect_multiset(result_df) == brute_force(rows)


@pytest.mark.parametrize(
    ("count", "most_tables"), [(10**3, 1), (10**6, 30), (10**10, 200)]
)
def test_index_maintains_recall_with_few_hash_tables_at_any_scale(count, most_tables):
    def normalise(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    base, noise = map(normalise, np.random.default_rng(2).normal(size=(2, 20_000, 64)))
    orthogonal = normalise(noise - base * (noise * base).sum(axis=1, keepdims=True))
    at_threshold = 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal
    sample_vectors = pa.array(list(base[:512]))
    options = {"threshold": 0.95, "copy_cost": 2_048}
    index = Index.cheapest(sample_vectors, count, recall=0.9999, **options)
    keys, neighbour_keys = (
        index.keys(pa.array(list(side))) for side in (base, at_threshold)
    )
    assert index.tables <= most_tables and count / 2**index.bits < 2_048
    assert (keys == neighbour_keys).any(axis=1).mean() > 0.9995
    assert Index.cheapest(sample_vectors, count, recall=1, **options) == Index()


def test_large_tables_use_exhaustive_search_by_default(spark, monkeypatch):
    original_cheapest = Index.cheapest
    selected_indexes = []

    def cheapest_with_large_count(sample, _count, *args, **kwargs):
        selected_indexes.append(original_cheapest(sample, 10**9, *args, **kwargs))
        return Index()

    monkeypatch.setattr(Index, "cheapest", cheapest_with_large_count)
    rows = list(
        enumerate(np.random.default_rng(3).normal(size=(60, 8)).astype("f").tolist())
    )
    assert collect_multiset(
        embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == brute_force(rows)
    assert selected_indexes == [Index()]


def test_cosine_threshold_is_inclusive_at_extreme_magnitudes(spark):
    rows = [(1, [2.0**600, 0, 0, 0, 0]), (2, [n * 2.0**-600 for n in (19, 5, 3, 2, 1)])]
    result_df = embeddings.find_near_duplicate_vectors(
        make_embeddings_df(spark, rows, pa.float64())
    )
    assert collect_by_key(result_df, "vec_id", "n_links", "kept") == {
        1: (1, True),
        2: (1, False),
    }


@pytest.mark.parametrize("width", [16, 1_500])
def test_quantisation_error_bound_keeps_all_true_pairs_with_few_false_positives(width):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_cauchy((10, width)), 40, axis=0)
    vectors *= rng.normal(1, 0.3, vectors.shape)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(400)
    batches = embeddings.Quantised.of(unit_vectors).possible_pairs(
        indices, indices, 0.95
    )
    candidate_pairs = {
        pair for left, right in batches for pair in zip(left, right, strict=True)
    }
    true_pairs = set(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)), strict=True)
    )
    assert true_pairs and true_pairs <= candidate_pairs
    assert len(candidate_pairs) < 0.15 * 400 * 399 / 2


def test_empty_input_returns_no_groups(spark):
    assert (
        embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, [])).count()
        == 0
    )


def test_embedding_groups_matches_brute_force_on_sample_data(spark, small_dir):
    rows = list(sample(small_dir, "embeddings", "vec_id", "embedding").items())
    assert collect_multiset(queries.embedding_groups(spark, small_dir)) == brute_force(
        rows
    )
