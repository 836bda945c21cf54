from collections import Counter
from itertools import combinations
from math import exp, floor, log
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendloom.llm.fingerprints import (
    estimate_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import collect_by_key, get_final_plan

# Pairs of word-count vectors, keyed by their generalised Jaccard similarity.
WEIGHTS_BY_SIMILARITY = {
    1 / 2: ([1], [2]),
    3 / 10: ([30], [100]),
    1 / 3: ([1] * 40 + [0] * 20, [0] * 20 + [1] * 40),
    1 / 9: ([9, 1] * 10, [1, 9] * 10),
    4 / 5: ([80] + [1] * 10 + [0] * 10, [80] + [0] * 10 + [1] * 10),
    0: ([3, 0], [0, 3]),
}


def reference_weighted_sample(text, sample_index):
    """Draw one sample with the published consistent weighted sampling algorithm, unpruned."""

    def score_word(word, weight):
        term_hash = xxh64_intdigest(word.encode(), 42).to_bytes(8, "little")
        index_bytes = sample_index.to_bytes(4, "little")
        bits = xxh64_intdigest(index_bytes, xxh64_intdigest(term_hash, 42))
        u1, u2, u3, u4 = (
            ((bits >> shift & 65535) + 0.5) / 2**16 for shift in (0, 16, 32, 48)
        )
        r, c = -log(u1 * u2), -log(u3 * u4)
        beta = (
            xxh64_intdigest(term_hash, xxh64_intdigest(index_bytes, 42)) >> 11
        ) / 2**53
        step = floor(log(weight) / r + beta)
        return c / exp(r * (step - beta + 1)), word, step

    return min(score_word(*item) for item in Counter(text.split()).items())[1:]


def test_sample_collisions_match_reference_implementation(spark):
    texts = [
        f"{generate_text(0, 150)} {generate_text(n, 5 * n)} {'ka ' * n}"
        for n in range(20)
    ] + ["ka", "ka ka"]
    fingerprints_df = compute_weighted_fingerprints(
        make_documents_df(spark, list(enumerate(texts)))
    )
    fingerprints = collect_by_key(fingerprints_df, "doc_id", "fingerprint")
    for sample_index in range(64):
        expected = [reference_weighted_sample(text, sample_index) for text in texts]
        actual = [
            fingerprints[n][8 * sample_index : 8 * sample_index + 8]
            for n in range(len(texts))
        ]
        for m, n in combinations(range(len(texts)), 2):
            assert (actual[m] == actual[n]) == (expected[m] == expected[n])


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rows = [
        (
            1000 * case + trial,
            " ".join(f"t{trial}w{n} " * count for n, count in enumerate(counts)),
        )
        for case, pair in enumerate(WEIGHTS_BY_SIMILARITY.values())
        for trial in range(200)
        for counts in pair
    ]
    pairs = compute_weighted_fingerprints(make_documents_df(spark, rows)).groupBy(
        "doc_id"
    )
    similarity_df = pairs.agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint")).alias(
            "likeness"
        )
    )
    similarities = collect_by_key(similarity_df, "doc_id", "likeness")
    rates = [
        mean(similarities[1000 * case + trial] for trial in range(200))
        for case in range(len(WEIGHTS_BY_SIMILARITY))
    ]
    assert rates == pytest.approx(list(WEIGHTS_BY_SIMILARITY), abs=0.015)


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, " ".join(reversed(long_text.upper().split()))),
        (3, f"{long_text} {'x ' * 30_000}"),
    ]
    actual = collect_records(
        compute_weighted_fingerprints(make_documents_df(spark, rows))
    )
    fingerprints = {row["doc_id"]: row["fingerprint"] for row in actual}
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    assert {len(row["fingerprint"]) for row in actual} == {512}
    assert (
        fingerprints[900] == fingerprints[901] == fingerprints[902] != fingerprints[903]
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        compute_weighted_fingerprints(make_documents_df(spark, []), samples=4).count()
        == 0
    )


def test_plan_has_no_python_udfs_and_shuffles_only_partial_aggregates(spark, small_dir):
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_final_plan(compute_weighted_fingerprints(documents_df, samples=4))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min"
    )
