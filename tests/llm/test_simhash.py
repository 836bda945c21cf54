import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spendloom.llm import queries, simhash
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    find_connected_components,
    generate_text,
    collect_records,
    sample,
    table,
)
from tests.support import collect_multiset


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= 4).tolist()


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    for component in find_connected_components(
        range(len(rows)), find_near_duplicate_pairs(fingerprints)
    ):
        component_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield from ((rows[n][0], fingerprints[n], component_id) for n in component)


@pytest.fixture(scope="module")
def rows():
    """Return chains of near-duplicates, many exact duplicates, a very long text and edge cases."""
    texts = [generate_text(50, 40)] * 60 + [generate_text(51, 20_000)]
    for chain in range(4):
        words = generate_text(chain, 500).split()
        for edit in range(15):
            words[30 * edit] = "CHANGED"
            texts.append(" ".join(words))
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_groups_match_brute_force(cramped_spark, rows):
    actual = collect_records(
        simhash.find_near_duplicate_groups(make_documents_df(cramped_spark, rows))
    )
    assert Counter(
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in actual
    ) == Counter(expected_groups(rows))


def test_deduplication_keeps_one_row_per_group_with_all_columns(cramped_spark, rows):
    deduplicated = collect_records(
        simhash.drop_near_duplicates(make_documents_df(cramped_spark, rows))
    )
    assert Counter(
        (row["doc_id"], reference_simhash(row["text"])) for row in deduplicated
    ) == Counter(
        {
            (doc_id, fingerprint)
            for doc_id, fingerprint, component_id in expected_groups(rows)
            if doc_id == component_id
        }
    )
    assert all(
        row[column] == column
        for row in deduplicated
        for column in COLLIDING_COLUMN_NAMES
    )


def test_tiling_dense_cluster_preserves_connected_components(cramped_spark):
    rng = random.Random(2)
    base_fingerprint = 0xF0F0_1234_ABCD_9876
    bit_flips = (rng.sample(range(64), rng.randint(1, 7)) for _ in range(900))
    fingerprints = list(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = table(cramped_spark, [(node,) for node in node_ids], bits=pa.int64())
    edges = list(
        collect_multiset(
            simhash.find_near_duplicate_links(
                nodes_df.selectExpr("bits AS node"), 4, tile_rows=64
            )
        )
    )
    assert find_connected_components(node_ids, edges) == find_connected_components(
        node_ids,
        [
            (node_ids[a], node_ids[b])
            for a, b in find_near_duplicate_pairs(fingerprints)
        ],
    )


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**10])
def test_similar_fingerprints_share_a_block_mask_at_any_corpus_size(fingerprints):
    masks = simhash._build_block_masks(fingerprints, 4)
    rng = random.Random(3)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5_000)
    )
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_report_on_sample_data_matches_brute_force(spark, small_dir):
    expected = expected_groups(list(sample(small_dir).items()))
    assert collect_multiset(queries.simhash_groups(spark, small_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
