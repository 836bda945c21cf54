import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import queries, suffixes
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
    sample,
)


def brute_force(rows, min_length):
    """Yield (doc_id, byte count, removed byte count, spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                removed_mask[i : i + min_length] = b"\x01" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removed_mask))
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), spans, remaining_bytes


def collect_dedup_results(spark, rows, min_length, **options):
    result = collect_records(
        suffixes.find_repeated_bytes(
            make_documents_df(spark, rows), min_length, **options
        )
    )
    for row in result:
        row["spans"] = tuple((span["start"], span["stop"]) for span in row["spans"])
    return Counter(tuple(row.values()) for row in result)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 3, 255]), min_size=1, max_size=60),
    st.integers(1, 70),
)
def test_two_stage_suffix_sort_matches_naive_sort(values, depth):
    text = bytes(values)
    suffix_array = suffixes.build_suffix_array(
        np.frombuffer(text, np.uint8), depth
    ).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert [text[i : i + depth] for i in suffix_array] == sorted(
        text[i : i + depth] for i in suffix_array
    )


def test_suffix_and_lcp_arrays_for_banana():
    text = np.frombuffer(b"banana", np.uint8)
    assert suffixes.build_suffix_array(text, 6).tolist() == [5, 3, 1, 0, 4, 2]
    assert suffixes.build_lcp_array(text, np.array([3, 1, 0, 2]), 3).tolist() == [
        3,
        0,
        0,
    ]


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    rows = [
        (1, "xxABCDEyy"),
        (2, "ABCDE-ABCD"),
        (3, "qrs"),
        (4, "tu"),
        (5, "qrstu"),
        (6, "z" * 6),
    ]
    assert collect_dedup_results(spark, rows, 5) == Counter(
        [
            (1, 9, 5, ((2, 7),), b"xxyy"),
            (2, 10, 5, ((0, 5),), b"-ABCD"),
            (3, 3, 0, (), b"qrs"),
            (4, 2, 0, (), b"tu"),
            (5, 5, 0, (), b"qrstu"),
            (6, 6, 6, ((0, 6),), b""),
        ]
    )


@pytest.mark.parametrize("size", [1, 12])
def test_edge_cases_and_split_multibyte_characters_match_brute_force(spark, size):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "aé漢字漢字漢字é"),
        (2, "bè漢字漢字漢字è"),
        (3, "\x01\x00" * 9),
    ]
    assert collect_dedup_results(spark, rows, size) == Counter(brute_force(rows, size))


def test_skewed_anchors_are_split_without_missing_repeats(cramped_spark):
    rng = random.Random(1)
    passage = generate_text(0, 14)
    rows = [
        (n, f"{generate_text(n, rng.randint(0, 9))} {passage} {generate_text(-n, 6)}")
        for n in range(1, 200)
    ]
    rows += [(n, "".join(rng.choices("ab", [9, 1], k=300))) for n in range(200, 220)]
    rows += [(None, passage)] * 40 + [
        (300, "a" * 40_000),
        (301, generate_text(7_000, 30_000)),
    ]
    rows += [(302, generate_text(7_000, 30_000)[90_000:99_000])]
    assert collect_dedup_results(cramped_spark, rows, 48, shard_bytes=2_000) == Counter(
        brute_force(rows, 48)
    )


def test_finds_repeats_in_large_texts_differing_every_thousandth_byte(spark):
    hex_digits = random.Random(2).randbytes(2_000_000).hex()
    shared_chunks = [
        hex_digits[start : start + 999] for start in range(0, len(hex_digits), 1_000)
    ]
    spans = tuple((start, start + 999) for start in range(0, len(hex_digits), 1_000))
    assert collect_dedup_results(
        spark, [(1, "x".join(shared_chunks)), (2, "y".join(shared_chunks))], 400
    ) == Counter(
        (doc_id, 3_999_999, 3_996_000, spans, separator * 3_999)
        for doc_id, separator in ((1, b"x"), (2, b"y"))
    )


def test_drop_repeated_bytes_preserves_columns_and_valid_utf8(spark):
    # The characters around each repeat differ but share the adjacent UTF-8 bytes, so spans split them.
    rows = [*EDGE_CASE_ROWS, (1, "aé shared passage 🙂1"), (2, "bĩ shared passage 🙃2")]
    rows += [(3, "ü another common one漢\n"), (4, "ñ another common one漣é")]
    expected = Counter()
    for (doc_id, text), (*_, spans, _) in zip(rows, brute_force(rows, 12), strict=True):
        boundaries = [0, *(offset for span in spans for offset in span), None]
        gaps = (
            slice(start, stop)
            for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        remaining_text = text and "".join(
            text.encode()[gap].decode(errors="ignore") for gap in gaps
        )
        expected[doc_id, remaining_text, *COLLIDING_COLUMN_NAMES] += 1
    actual = collect_records(
        suffixes.drop_repeated_bytes(make_documents_df(spark, rows), 12)
    )
    assert Counter(tuple(row.values()) for row in actual) == expected
    assert {"a1", "b2", "ü\n", "ñé"} < {row["text"] for row in actual}


def test_empty_input_returns_no_rows(spark):
    assert not collect_dedup_results(spark, [], 400)
    assert not collect_records(
        suffixes.drop_repeated_bytes(make_documents_df(spark, []))
    )


def test_report_on_sample_data_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, remaining_bytes in brute_force(
            list(sample(small_dir).items()), 400
        )
    ]
    actual = [
        tuple(row.values())
        for row in collect_records(queries.repeated_strings(spark, small_dir))
    ]
    assert sorted(actual) == sorted(expected)
    assert any(n_removed for _, _, n_removed, *_ in actual)
