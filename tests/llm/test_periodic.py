import hashlib
from collections import Counter
from itertools import count, groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendloom.llm import periodic, queries
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
)


def brute_force_runs(words, min_words=6, min_periods=4):
    """Find runs by trying periods in ascending order, so each run gets its smallest period."""
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = sum(1 for _ in group)
            if is_match and length + period >= max(min_words, min_periods * period):
                periods.setdefault((start, length + period), period)
            start += length
    return sorted(
        ((*run, period) for run, period in periods.items()), key=lambda r: (r[0], r[2])
    )


def expected_report_row(doc_id, words):
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(hashlib.sha256(b).hexdigest() for b in (serialized_runs, collapsed_text)),
    )


def find_sorted_runs(words, *thresholds):
    return sorted(
        periodic.iter_periodic_runs(words, *thresholds),
        key=lambda run: (run.start, run.period),
    )


NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=4),
    lambda part: st.builds(
        lambda a, b, n, c: a + b * n + c, part, part, st.integers(2, 5), part
    ),
    max_leaves=9,
)


@settings(deadline=None, max_examples=400)
@given(NESTED_REPEATS, st.integers(1, 8), st.integers(3, 6))
def test_nested_repeats_match_brute_force(letters, min_words, min_periods):
    words = letters[:400]
    assert find_sorted_runs(words, min_words, min_periods) == brute_force_runs(
        words, min_words, min_periods
    )


def test_all_short_binary_texts_match_brute_force():
    for words in product("ab", repeat=13):
        assert find_sorted_runs(words, 1, 3) == brute_force_runs(words, 1, 3)


@pytest.mark.parametrize("min_periods", [3, 4, 5, 8])
def test_detects_shortest_run_of_each_period_at_every_offset(min_periods):
    for period, offset in product(range(1, 20), range(70)):
        words = [*range(-offset, 0), *list(range(period)) * min_periods]
        assert find_sorted_runs(words, 1, min_periods) == [
            (offset, min_periods * period, period)
        ]


def test_run_is_yielded_at_first_mismatching_word():
    numbers = count()
    words = (n % 3 if n < 14 else n for n in numbers)
    assert next(periodic.iter_periodic_runs(words)) == (0, 14, 3)
    assert next(numbers) == 15


def test_finds_runs_in_very_long_texts(spark):
    rows = [
        (1, "a " * 40_000 + "b " + "a " * 40_000),
        (2, "start" + f" {generate_text(1, 5_000)} x" * 4),
    ]
    first, second = collect_records(
        periodic.find_periodic_runs(make_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert (first["collapsed"], first["n_dropped"]) == ("a b a", 79_998)
    assert second["runs"] == [{"start": 1, "length": 20_004, "period": 5_001}]
    assert second["collapsed"] == f"start {generate_text(1, 5_000)} x"


def test_report_handles_edge_cases_ties_and_overlaps(cramped_spark):
    periodic_texts = [
        "x x x x x x y y y y y y",
        "a b a b a b a b b b b b b",
        "é\té\né\x0bé\ré  é",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*periodic_texts, "q q q q q q r " * 4, "a a " * 5]),
    ]
    actual = collect_records(
        queries.periodic_run_report(make_documents_df(cramped_spark, rows))
    )
    expected = [
        expected_report_row(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_collapse_preserves_whitespace_and_other_rows_and_columns(spark):
    collapsed_by_text = {
        " Title\n\n"
        + "buy  né\n" * 5
        + "\n\tThe end. \n": " Title\n\nbuy  né\n\n\tThe end. \n",
        "a b a b a b a b b b b b b c": "a b c",
        "la " * 40_000 + " " * 100_000: "la " + " " * 100_000,
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(collapsed_by_text)]
    actual = collect_records(
        periodic.collapse_periodic_runs(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, collapsed_by_text.get(text, text), *COLLIDING_COLUMN_NAMES)
        for doc_id, text in rows
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_min_periods(spark):
    assert not collect_records(
        periodic.collapse_periodic_runs(make_documents_df(spark, []))
    )
    assert not collect_records(
        periodic.find_periodic_runs(make_documents_df(spark, []))
    )
    with pytest.raises(ValueError, match="at least 3"):
        periodic.find_periodic_runs(make_documents_df(spark, []), min_periods=2)
