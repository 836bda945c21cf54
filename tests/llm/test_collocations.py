import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from spendloom.llm import collocations, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_records,
    sample,
    table,
)


def brute_force_collocations(
    rows, min_count=100, max_words=5, top=2_000, absorbing_percent=100
):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = (
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts_by_lang.items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            p for p, count in freq.items() if len(p) > 1 and count >= min_count
        }
        subphrases = (
            (p, p[i:j]) for p in candidates for j in range(len(p) + 1) for i in range(j)
        )
        subsumed = {
            q
            for p, q in subphrases
            if q != p and 100 * freq[p] >= absorbing_percent * freq[q]
        }
        scored = []
        for p in candidates - subsumed:
            score, k = min(
                (1000 * freq[p] * total_words // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, left, right, total_words, -score


def make_texts_df(spark, rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def collect_sorted_tuples(df):
    return sorted(tuple(row.values()) for row in collect_records(df))


def generate_varied_rows():
    rng = random.Random(3)
    words = ["New", "york", "of", "the", "É", "é", "a b", "😀", "", "x\x00", "\x1f"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    rows = [
        (
            lang,
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(90))
            ),
        )
        for lang in rng.choices(["en", "de", None, "und", ""], k=150)
    ]
    rows += [("en", text) for _, text in EDGE_CASE_ROWS] * 4
    return [
        *rows,
        ("fr", "la " * 5_000),
        ("fr", generate_text(1, 30_000)),
        ("xx", "alone"),
    ]


def test_finds_expected_collocations_in_small_example(spark):
    rows = [("en", "New York is new. York is big, new york"), ("en", "big is big")]
    assert collect_sorted_tuples(
        collocations.find_collocations(make_texts_df(spark, rows), min_count=2)
    ) == [
        ("en", 1, "is big", 2, 3, 3, 12, 2666),
        ("en", 2, "new york", 2, 3, 3, 12, 2666),
        ("en", 3, "york is", 2, 3, 3, 12, 2666),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_count": 3},
        {"min_count": 2, "max_words": 3, "top": 25, "absorbing_percent": 60},
    ],
)
def test_edge_case_rows_match_brute_force(cramped_spark, options):
    rows = generate_varied_rows()
    result_df = collocations.find_collocations(
        make_texts_df(cramped_spark, rows), **options
    )
    assert collect_sorted_tuples(result_df) == sorted(
        brute_force_collocations(rows, **options)
    )


def test_phrase_counts_are_unchanged_without_pruning(spark, monkeypatch):
    texts_df = make_texts_df(spark, generate_varied_rows())
    pruned = collect_sorted_tuples(collocations.phrase_counts(texts_df, min_count=3))
    monkeypatch.setattr(collocations, "_MAX_CELLS", 1)
    assert (
        collect_sorted_tuples(collocations.phrase_counts(texts_df, min_count=3))
        == pruned
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 10**15 + 7
    phrase_count = 10**13 + 1
    left = 3 * 10**13 + 1
    right = 10**14 + 3
    counts = [
        ("", 0, total_words),
        ("a", 1, left),
        ("b", 1, right),
        ("a b", 2, phrase_count),
    ]
    types = {
        "lang": pa.string(),
        "phrase": pa.string(),
        "n_words": pa.int32(),
        "count": pa.int64(),
    }
    counts_df = table(spark, [("en", *row) for row in counts], **types).select(*types)
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts_df)
    score = 1000 * phrase_count * total_words // (left * right)
    assert collect_sorted_tuples(collocations.find_collocations(counts_df)) == [
        ("en", 1, "a b", phrase_count, left, right, total_words, score)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .\t")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert not collect_records(
        collocations.find_collocations(make_texts_df(spark, rows))
    )


def test_top_collocations_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = zip(
        sample(medium_dir, column="lang").values(),
        sample(medium_dir).values(),
        strict=True,
    )
    expected = sorted(brute_force_collocations(rows))
    assert (
        expected
        and collect_sorted_tuples(queries.top_collocations(spark, medium_dir))
        == expected
    )


def test_top_collocations_matches_reference_sql(spark, tmp_path):
    texts_df = make_texts_df(spark, generate_varied_rows() * 20).select("lang", "text")
    texts_df.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as conn:
        conn.register("documents", texts_df.toArrow())
        expected = sorted(conn.sql(queries.TOP_COLLOCATIONS_SQL).fetchall())
    assert (
        expected
        and collect_sorted_tuples(queries.top_collocations(spark, str(tmp_path)))
        == expected
    )
