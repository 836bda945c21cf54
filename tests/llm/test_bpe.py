import random
import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from spendloom.llm import bpe, queries, splitting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_records,
    sample,
)
from tests.support import collect_by_key, get_final_plan


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(queries.resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(cramped_spark, vocabulary):
    rng = random.Random(0)
    texts = [
        *("a" * length for length in (2, 3, 7, 128, 129, 131, 50_001)),
        *("".join(rng.choices("aab=", k=600)) for _ in range(5)),
        *("".join(rng.choices("ethanois", k=length)) for length in (127, 130, 2_000)),
        *("".join(rng.choices(" \n\t'sdé漢🙂1.", k=80)) for _ in range(60)),
        *("".join(rng.choices("  a\u00a0\u2003", k=6)) for _ in range(200)),
        "ha" * 400 + " " * 300 + "-" * 333 + "\n" * 201,
        generate_text(1, 60_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    encoded_df = bpe.encode(make_documents_df(cramped_spark, rows), vocabulary)
    actual = collect_records(
        encoded_df.withColumn("text", bpe.decode(col("ids"), vocabulary))
    )
    assert Counter(
        (r["doc_id"], tuple(r["ids"]), r["text"].decode()) for r in actual
    ) == Counter(
        (doc_id, tuple(tiktoken_encode(text or "")), text or "")
        for doc_id, text in rows
    )


def test_splitting_matches_tiktoken_for_newer_unicode_characters(spark, vocabulary):
    chars = "\u088f\ufdd0\U00011de0\U000323b0" + splitting.newer_characters()[::97]
    rows = list(
        enumerate(f"a{char}'s 1{char}2 {char}{char}'ll é{char}." for char in chars)
    )
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert collect_by_key(encoded_df, "doc_id", "ids") == {
        doc_id: tiktoken_encode(text) for doc_id, text in rows
    }


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    )
    matched = make_tiktoken_encoder(
        bpe.Vocabulary(tuple(bytes([n]) for n in range(256)), kind)
    )(all_chars)
    assert not set(splitting.WordSplitter(kind).split(all_chars)) ^ set(
        bytes(matched).decode()
    )


def test_equal_rank_merges_apply_leftmost_first(spark):
    small_vocab = bpe.Vocabulary((*(bytes([byte]) for byte in range(256)), b"aa"))
    encoded_df = bpe.encode(make_documents_df(spark, [(1, "aaa")]), small_vocab)
    assert collect_by_key(encoded_df, "doc_id", "ids") == {1: [256, ord("a")]}
    assert bpe.encode(make_documents_df(spark, []), small_vocab).count() == 0
    assert (
        bpe.encode(make_documents_df(spark, [(1, None)]), small_vocab).first().ids == []
    )


def test_merges_raises_on_unreachable_token():
    with pytest.raises(ValueError, match="token 256"):
        bpe.Vocabulary((*(bytes([byte]) for byte in range(256)), b"abc")).merges()


def test_decoding_keeps_partial_characters_and_skips_unknown_ids(spark):
    byte_vocab = bpe.Vocabulary(tuple(bytes([byte]) for byte in range(256)))
    decoded = bpe.decode(lit([0xC3, 999, 0x00]), byte_vocab)
    assert spark.range(1).select(decoded).first()[0] == b"\xc3\x00"


def test_token_round_trip_hashes_every_document_without_shuffle(
    spark, small_dir, vocabulary
):
    def compute_digests(text):
        ids = np.array(encode(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(vocabulary)
    report_df = queries.token_round_trip(spark, small_dir)
    assert collect_by_key(report_df, *report_df.columns) == {
        n: compute_digests(t) for n, t in sample(small_dir).items()
    }
    assert "Exchange hash" not in get_final_plan(report_df)
