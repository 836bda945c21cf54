import random
import re
from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries, routing, substrings
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
    sample,
)
from tests.support import collect_multiset, collect_by_key


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(rows, k):
    """Yield (doc_id, word count, removed word count, deduplicated text) for each row."""

    def enumerate_ngrams(words):
        return enumerate(tuple(words[n : n + k]) for n in range(len(words) - k + 1))

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + k))
        deduplicated_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduplicated_text


def collect_dedup_results(spark, rows, k):
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in collect_records(
            substrings.find_repeated_passages(make_documents_df(spark, rows), k)
        )
    )


@pytest.mark.parametrize("fan_out", [512, 2], ids=["one hop", "several hops"])
def test_shared_passages_and_edge_cases_match_brute_force(
    cramped_spark, monkeypatch, fan_out
):
    monkeypatch.setattr(routing, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(routing, "_CROWD", 2)
    monkeypatch.setattr(substrings, "_WALKS_PER_COLOUR", 5)
    hot_passage = generate_text(1, 30)
    long_text = generate_text(2, 40_000)
    texts = [
        f"{generate_text(n, 20)} {hot_passage}\n{generate_text(-n, n % 15)}"
        for n in range(10, 130)
    ]
    texts += [
        long_text,
        f"{generate_text(3, 50)} {long_text}",
        "la " * 40,
        "la " * 13,
        "la " * 12,
        hot_passage.upper(),
    ]
    random.Random(0).shuffle(texts)
    duplicate_and_null_id_rows = [
        (500, generate_text(4, 20)),
        (500, f"{generate_text(4, 20)} {hot_passage}"),
        (501, hot_passage),
        (501, hot_passage),
        (None, hot_passage),
    ]
    rows = [
        *enumerate(texts),
        *duplicate_and_null_id_rows,
        *EDGE_CASE_ROWS,
        (2**63 - 1, hot_passage),
        (-(2**63), generate_text(10, 13)),
    ]
    assert collect_dedup_results(cramped_spark, rows, 13) == Counter(
        brute_force(rows, 13)
    )


@pytest.mark.parametrize("k", [1, 6])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, k):
    rng = random.Random(k)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(80)
    ]
    assert collect_dedup_results(spark, rows, k) == Counter(brute_force(rows, k))


def test_long_repeat_is_removed_as_one_span_preserving_whitespace(spark):
    passage = generate_text(5, 300)
    docs_df = make_documents_df(
        spark, [(1, f" a b  {passage} "), (2, f"x\ny {passage} z\n\nend")]
    )
    actual = collect_by_key(
        substrings.find_repeated_passages(docs_df), "doc_id", "text", "spans"
    )
    span = {"start": 2, "stop": 302, "source_id": 1, "source_start": 2}
    assert actual == {1: (f" a b  {passage} ", []), 2: ("x\ny z\n\nend", [span])}


def test_shared_path_is_compacted_once_for_all_documents(spark, monkeypatch):
    def spy_compact(edges_df):
        paths.extend(collect_records(compacted_df := original_compact(edges_df)))
        return compacted_df

    paths, original_compact = [], substrings._compact
    monkeypatch.setattr(substrings, "_compact", spy_compact)
    # Fifty documents repeat the first one's passage in full; one more diverges after four words.
    rows = [*((n, f"{n} a b c d e f") for n in range(51)), (51, "a b c d x")]
    spans_by_doc_id = collect_by_key(
        substrings.find_repeated_passages(make_documents_df(spark, rows), 3),
        "doc_id",
        "spans",
    )
    path_summaries = sorted(
        (path["start"], path["stop"], len(path["doc_id"])) for path in paths
    )
    assert path_summaries == [(1, 3, 51), (3, 5, 50)]
    assert spans_by_doc_id[7] == [
        {"start": 1, "stop": 7, "source_id": 0, "source_start": 1}
    ]


def test_mean_packet_size_is_constant_across_hops():
    def make_batch(doc_id):
        text = generate_text(doc_id, 4_000).encode()
        return pa.record_batch({"doc_id": [doc_id], "variant": [0], "text": [text]})

    def mean_size(packets):
        return np.mean([len(edges) for edges in packets["edges"].to_pylist()])

    routed_batches = routing._route_first_hop(
        partial(substrings._extract_edges, 13), 16, 2, map(make_batch, range(32))
    )
    first_hop = pa.Table.from_batches(routed_batches).sort_by("bucket")
    second_hop = pa.Table.from_batches(
        routing._route_next_hop(16, 1, first_hop.to_batches())
    )
    assert len(second_hop["bucket"].unique()) == 256 and mean_size(
        second_hop
    ) == mean_size(first_hop)


def test_edge_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_window_hashes = substrings._window_hashes
    edge_seed = substrings._EDGE_SEED
    monkeypatch.setattr(
        substrings,
        "_window_hashes",
        lambda text, k, seed: original_window_hashes(text, k, seed)
        * (seed != edge_seed),
    )
    rows = [(n, generate_text(n, 13 + n)) for n in range(4)]
    assert collect_dedup_results(spark, rows, 13) == Counter(brute_force(rows, 13))


def test_hot_passage_does_not_skew_buckets():
    def make_batch(first_id):
        ids = np.arange(first_id, first_id + 100)
        return pa.record_batch(
            {"doc_id": ids, "variant": ids, "text": [b"one hot window"] * 100}
        )

    bucket_sizes = Counter()
    batches = map(make_batch, range(0, 4_000, 100))
    for packets in routing._route_first_hop(
        partial(substrings._extract_edges, 3), 64, 1, batches
    ):
        bucket_sizes.update(
            {packet["bucket"]: len(packet["edges"]) for packet in packets.to_pylist()}
        )
    assert max(bucket_sizes.values()) < 0.15 * bucket_sizes.total()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_rows_without_repeats_are_unchanged(spark, rows):
    result_df = substrings.drop_repeated_passages(make_documents_df(spark, rows))
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert collect_multiset(result_df) == collect_multiset(
        make_documents_df(spark, rows)
    )


def test_report_on_sample_data_matches_brute_force(spark, medium_dir):
    assert collect_multiset(queries.repeated_words(spark, medium_dir)) == Counter(
        (*id_and_counts, sha256(deduplicated_text.encode()).hexdigest())
        for *id_and_counts, deduplicated_text in brute_force(
            list(sample(medium_dir).items()), 13
        )
    )
