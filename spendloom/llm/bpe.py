"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

Spark applies the merges in rank order to the bytes of each distinct word, looking up each merge in
a literal table, and then reassembles the documents from the encoded words. A merge can apply only
to a word that contains its bytes, so each word is aggregated over just those candidate ranks.

The most frequent words in the corpus are encoded once and broadcast; rare words are encoded once
per block of texts. This avoids shuffling the texts, whereas joining a global word dictionary back
to every occurrence would shuffle several times the size of the corpus.
"""

import base64
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    desc,
    from_json,
    get,
    inline,
    lit,
    replace,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from spendloom.llm.splitting import WordSplitter
from spendloom.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    find_equal_runs,
    slice_batches,
    to_utf8_bytes,
)

# Splits contractions, words, numbers, punctuation and whitespace. Merges never cross these splits.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES, _WORDS_AT_ONCE = 6 << 20, 8_192
# These limits keep the broadcast under 100 MB. They affect only performance.
_COMMON_CHUNKS, _COMMON_CHUNK_BYTES = 500_000, 32
# Word separator. Bytes are searched as Latin-1 characters, so 256 cannot occur within a word.
_END_OF_WORD = 256


@dataclass(frozen=True)
class Vocabulary:
    """A trained BPE vocabulary of byte strings ordered by rank. A token's id is its rank."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(tokens.get(rank, b"") for rank in range(max(tokens) + 1)), pattern
        )

    def merges(self) -> dict[int, tuple[int, int]]:
        """Map each merge rank to its id pair, found by applying earlier merges to its bytes."""
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        merges = {}
        for token, rank in ranks.items():
            pieces = [bytes([byte]) for byte in token]
            while len(pieces) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank) for left, right in pairwise(pieces)
                ]
                if min(pair_ranks) >= rank:
                    raise ValueError(
                        f"token {rank} is not the merge of two earlier ones"
                    )
                idx = pair_ranks.index(min(pair_ranks))
                pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
            if len(pieces) == 2:
                merges[rank] = ranks[pieces[0]], ranks[pieces[1]]
        return merges


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full ``text`` of each row and return ``doc_id`` and the token ``ids``.

    A null or empty text produces no ids. Rows are encoded independently, so null and duplicate
    doc_ids are preserved, and empty input gives an empty result. Ties between merges are broken
    leftmost first. There are no special tokens and no limit on text or word length. Characters
    missing from tiktoken's Unicode tables are treated as neither letters nor digits.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long").alias("key"), to_utf8_bytes().alias("text")
    )
    merges = _build_merge_table(vocabulary)
    frequent_chunks_df = (
        texts_df.mapInArrow(
            partial(_count_repeated_chunks, vocabulary.pattern),
            "text binary, hits bigint",
        )
        .groupBy("text")
        .agg(F.sum("hits").alias("hits"))
        .orderBy(desc("hits"), "text")
        .limit(_COMMON_CHUNKS)
        .repartition(documents_df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr("text AS key", "text")
    )
    empty_cache = pa.schema(
        {"key": pa.binary(), "ids": pa.list_(pa.int32())}
    ).empty_table()
    cache = (
        _encode_texts(frequent_chunks_df, vocabulary, merges, empty_cache)
        .toArrow()
        .cast(empty_cache.schema)
    )
    return _encode_texts(texts_df, vocabulary, merges, cache).withColumnRenamed(
        "key", "doc_id"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids."""
    return concat_pieces(ids, vocabulary.tokens)


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the binary ``pieces`` indexed by an array of ids; null for a null array."""
    pieces_json = json.dumps([base64.b64encode(piece).decode() for piece in pieces])
    # Only strings concatenate in linear time in Spark. String/binary casts preserve the bytes.
    lookup = from_json(lit(pieces_json), "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda idx: get(lookup, idx)), "").cast("binary")


def _encode_texts(
    texts_df: DataFrame, vocabulary: Vocabulary, merges: Column, known: pa.Table
) -> DataFrame:
    """Return ``key`` and ``ids`` for each ``text``, using ``known`` as a cache of encoded chunks."""

    def encode_word(word: Column, table: Column) -> Column:
        merged_ids = _apply_merges(word["ids"], word["ranks"], table)
        return when(size(word["ranks"]) > 0, merged_ids).otherwise(word["ids"])

    def assemble_texts(words: Column) -> Column:
        return transform(
            "texts",
            lambda text: struct(
                text["key"].alias("key"),
                transform(text["words"], lambda idx: words[idx]).alias("words"),
            ),
        )

    block_schema = (
        "words array<struct<ids: array<int>, ranks: array<int>>>,"
        f" texts array<struct<key: {dict(texts_df.dtypes)['key']}, words: array<int>>>"
    )
    cache_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        known.combine_chunks()
    )
    words = _evaluate_once(
        merges, lambda table: transform("words", lambda word: encode_word(word, table))
    )
    split = WordSplitter(vocabulary.pattern).split
    blocks_df = texts_df.mapInArrow(
        partial(_pretokenize_blocks, vocabulary, split, cache_broadcast), block_schema
    )
    # Keep ``flatten`` outside the lambdas so it uses codegen; inside, it would box every id in a block.
    return blocks_df.select(inline(_evaluate_once(words, assemble_texts))).selectExpr(
        "key", "flatten(words) AS ids"
    )


def _apply_merges(byte_ids: Column, ranks: Column, merges: Column) -> Column:
    """Apply the merges for the ascending ``ranks`` to a word and return its token ids.

    The ids are serialized to a string such as `` 71, 68,`` while merging. Each merge is then a
    single ``replace`` of all occurrences from left to right, which is much cheaper than slicing
    an array.
    """

    def apply_merge(acc: Column, rank: Column) -> Column:
        return replace(acc, merges["pairs"][rank], merges["results"][rank])

    def parse_ids(acc: Column) -> Column:
        return F.split(rtrim(acc, lit(",")), ",").cast("array<int>")

    serialized = concat(
        lit(" "), array_join(byte_ids.cast("array<string>"), ", "), lit(",")
    )
    return aggregate(ranks, serialized, apply_merge, parse_ids)


def _build_merge_table(vocabulary: Vocabulary) -> Column:
    """Build literal arrays of merge pairs and results by rank, as Spark map lookups are O(n)."""
    ranks = range(len(vocabulary.tokens))
    merges = vocabulary.merges()
    table = {
        "pairs": [
            "".join(f" {token_id}," for token_id in merges.get(rank, ()))
            for rank in ranks
        ],
        "results": [f" {rank}," for rank in ranks],
    }
    return from_json(
        lit(json.dumps(table)), "pairs array<string>, results array<string>"
    )


def _pretokenize_blocks(
    vocabulary: Vocabulary,
    split: Callable[[str], list[str]],
    known: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its distinct words and its texts as indices into those words.

    A chunk cached in ``known`` is treated as a single word that needs no further merges.
    """
    analyze_words = _make_word_analyzer(vocabulary)
    for block in slice_batches(batches, _BLOCK_BYTES):
        chunks, text_offsets = _split_into_chunks(block["text"], vocabulary.pattern)
        chunk_dict = chunks.dictionary_encode()
        cache_indices = pc.index_in(chunk_dict.dictionary, known.value["key"])
        cached_ids = known.value["ids"].take(cache_indices.drop_null()).combine_chunks()
        is_new = cache_indices.is_null().to_numpy(zero_copy_only=False)

        new_indices, new_words = _dictionary_encode_words(
            chunk_dict.dictionary.filter(is_new), split
        )
        cached_then_new = pa.concat_arrays(
            [
                _build_list_array(
                    np.ones(len(cached_ids), int),
                    np.arange(len(cached_ids), dtype=np.int32),
                ),
                _build_list_array(
                    new_indices.value_lengths(),
                    new_indices.values.to_numpy() + len(cached_ids),
                ),
            ]
        )
        by_chunk = cached_then_new.take(is_new.argsort(stable=True).argsort()).take(
            chunk_dict.indices
        )
        by_text = pa.ListArray.from_arrays(
            by_chunk.offsets.take(text_offsets), by_chunk.values
        )
        texts = pa.StructArray.from_arrays([block["key"], by_text], ["key", "words"])
        cached_words = pa.StructArray.from_arrays(
            [cached_ids, pa.nulls(len(cached_ids), cached_ids.type)], ["ids", "ranks"]
        )
        starts = range(0, len(new_words), _WORDS_AT_ONCE)
        analyzed_words = (
            analyze_words(new_words.slice(start, _WORDS_AT_ONCE)) for start in starts
        )
        words = pa.concat_arrays([cached_words, *analyzed_words])
        yield pa.record_batch(
            {
                "words": _build_list_array([len(words)], words),
                "texts": _build_list_array([len(texts)], texts),
            }
        )


def _dictionary_encode_words(
    chunks: pa.Array, split: Callable[[str], list[str]]
) -> tuple[pa.ListArray, pa.Array]:
    """Split chunks into words and return each chunk's word indices and the word dictionary."""
    words, offsets = [], [0]
    for chunk in chunks.to_numpy(zero_copy_only=False):
        words += split(chunk.decode("utf-8", "replace"))
        offsets.append(len(words))
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    return pa.ListArray.from_arrays(offsets, encoded.indices), encoded.dictionary


def _count_repeated_chunks(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the short chunks that occur more than once within a block, with their counts."""
    for block in slice_batches(batches, _BLOCK_BYTES):
        chunks, counts = (
            _split_into_chunks(block["text"], pattern)[0].value_counts().flatten()
        )
        is_short = pc.binary_length(chunks).to_numpy() <= _COMMON_CHUNK_BYTES
        yield pa.record_batch({"text": chunks, "hits": counts}).filter(
            is_short & (counts.to_numpy() > 1)
        )


def _split_into_chunks(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return chunks that can be pre-tokenised independently, and each text's first chunk index.

    The default pattern always starts a word at a space adjacent to a visible character, so most
    chunks are a single word plus any punctuation. With any other pattern, each text is one chunk.
    """
    data, offsets = flatten_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        is_visible = (data > ord(" ")) & (data <= ord("~"))
        next_is_visible = np.roll(is_visible, -1)
        next_is_visible[offsets[offsets > 0] - 1] = False
        is_boundary[:-1] = (data == ord(" ")) & (
            np.roll(is_visible, 1) | next_is_visible
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), boundaries.searchsorted(offsets)


def _make_word_analyzer(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.StructArray]:
    """Build a function that returns each word's byte ids and the ranks of the tokens it contains.

    Most matches are two-byte tokens, which use a lookup table. Longer tokens are found with an
    Aho-Corasick automaton.
    """
    byte_ids = np.array(
        [vocabulary.tokens.index(bytes([byte])) for byte in range(256)], np.int32
    )
    automaton = ahocorasick.Automaton()
    pair_ranks = np.full((_END_OF_WORD + 1,) * 2, -1)
    for rank, token in enumerate(vocabulary.tokens):
        if len(token) == 2:
            pair_ranks[*token] = rank
        elif len(token) > 2:
            automaton.add_word(token.decode("latin-1"), rank)
    automaton.make_automaton()

    def analyze_words(words: pa.Array) -> pa.StructArray:
        data, offsets = flatten_binary_array(words)
        lengths = np.diff(offsets)
        haystack = np.insert(data.astype("<u2"), offsets[1:], _END_OF_WORD)
        word_keys = np.repeat(np.arange(len(words)), lengths + 1) << 32
        matches = (
            automaton.iter(haystack.tobytes().decode("utf-16-le"))
            if len(automaton)
            else ()
        )
        positions, ranks = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        pairs = pair_ranks[haystack[:-1], haystack[1:]]
        packed = np.sort(
            np.concatenate(
                (word_keys[positions] | ranks, (word_keys[1:] | pairs)[pairs >= 0])
            )
        )
        packed = packed[find_equal_runs(packed)[0]]
        columns = {
            "ids": _build_list_array(lengths, byte_ids[data]),
            "ranks": _build_list_array(
                np.bincount(packed >> 32, minlength=len(words)), packed.astype(np.int32)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return analyze_words


def _build_list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]
