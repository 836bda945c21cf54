import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendloom.llm import packing, queries, tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
    sample,
)
from tests.support import collect_multiset


def expected_token_ids(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(tokenizer_file)))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 1], "<u4")


def validate_sequence_lengths(pieces):
    """Assert that no sequence has gaps or overlaps, and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def pack(spark, rows, tokenizer_file=queries.PACKING_TOKENIZER_FILE, **options):
    return packing.pack_documents(
        make_documents_df(spark, rows),
        queries.resolve_tokenizer_path(tokenizer_file),
        1,
        **options,
    )


def test_balance_matches_hand_computed_loads():
    assert sorted(load for load, _ in packing.balance([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in packing.balance([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("windows", [2, 3, 7, 40])
def test_balance_matches_reference_karmarkar_karp(windows):
    # Sample from a wide range to avoid ties, which the implementations could break differently.
    lengths = random.Random(windows).sample(range(10**12), 60)
    partitions = [[0] * (windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(first, reversed(second), strict=True))))
    assert (
        sorted(load for load, _ in packing.balance(lengths, windows)) == partitions[0]
    )


def test_duplicate_rows_do_not_skew_groups(spark):
    pieces = collect_records(
        pack(spark, [(None, None), (7, "again")] * 2_000, pieces_per_group=200)
    )
    group_sizes = Counter(piece["sequence_id"] >> 32 for piece in pieces)
    assert len(pieces) == 4_000 and max(group_sizes.values()) < 300


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 15)) == 3


@given(st.lists(st.integers(1, 50), max_size=60))
def test_each_item_is_assigned_to_one_window_within_capacity(lengths):
    windows = packing.pack_windows(lengths, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 50 for window in windows)


def test_trim_overflow_reduces_window_count():
    parts = packing.trim_overflow([6, 6, 6], capacity=10, trims=1)
    assert sorted(part.length for part in parts) == [2, 4, 6, 6]
    assert len(packing.pack_windows([part.length for part in parts], 10)) == 2


@pytest.mark.parametrize("file", [queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_each_token_appears_in_exactly_one_piece(cramped_spark, file):
    rows = [
        *((n, generate_text(n, n % 70)) for n in range(200)),
        (200, generate_text(0, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    pieces = collect_records(
        pack(cramped_spark, rows, file, capacity=128, pieces_per_group=200)
    )
    assert Counter(
        (piece["doc_id"], piece["doc_tokens"], *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece["ids"], "<u4"), piece["start"])
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected_token_ids(rows, file)
        for token in enumerate(ids)
    )
    assert max(validate_sequence_lengths(pieces)) == 128


def test_zero_trims_splits_only_documents_over_capacity(spark):
    pieces = collect_records(
        pack(spark, [(n, generate_text(n, n)) for n in range(40)], capacity=64, trims=0)
    )
    assert all(piece["start"] % 64 == 0 for piece in pieces)


def test_packing_is_independent_of_input_order(spark):
    rows = [(n, generate_text(n, n % 9)) for n in range(100)]
    assert collect_multiset(pack(spark, rows, capacity=32)) == collect_multiset(
        pack(spark, rows[::-1], capacity=32)
    )
    assert pack(spark, []).count() == 0


@pytest.mark.parametrize(
    ("empty_texts", "ids"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, empty_texts, ids):
    pieces_df = pack(spark, [(n, "") for n in range(empty_texts)], capacity=8)
    (sequence,) = collect_records(
        packing.build_padded_sequences(pieces_df, pad_id=9, capacity=8)
    )
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == ids
    assert sequence["offsets"] == list(range(empty_texts))


def test_sample_data_is_packed_with_little_padding(spark, medium_dir):
    pieces = collect_records(queries.packing_plan(spark, medium_dir))
    remaining_ids = dict(
        expected_token_ids(sample(medium_dir).items(), queries.PACKING_TOKENIZER_FILE)
    )
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = remaining_ids[piece["doc_id"]]
        assert piece["start"] + len(ids) == piece["doc_tokens"]
        assert piece["ids_crc32"] == zlib.crc32(ids[: piece["length"]])
        remaining_ids[piece["doc_id"]] = ids[piece["length"] :]
    assert not any(map(len, remaining_ids.values()))
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.985 * 2048 * len(lengths)


def test_word_cache_stays_compact_and_returns_correct_ids_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    cache, cache_misses = {}, []

    def fake_encode(word):
        cache_misses.append(word)
        return word[::-1]

    for start, stop in ((0, 30), (20, 80), (0, 0), (0, 100)):
        words = [b"w%d" % n for n in range(start, stop)]
        cache_misses.clear()
        ids = tokens._encode_by_word(
            fake_encode, cache, pa.array([b" ".join(words), b""])
        )
        assert ids == [b"".join(word[::-1] for word in words), b""]
    assert cache_misses == words[50:]
    assert sum(column.nbytes for column in cache.values()) < 20 * 50
