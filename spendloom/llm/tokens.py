"""Run a ``tokenizers`` tokenizer on executors, caching token IDs per word."""

import os
import string
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendloom.llm.texts import build_binary_array, flatten_binary_array

ID_TYPE, ID_BYTES = "<u4", 4

# About 12 MB per worker. The cache size only affects performance.
_CACHED_WORDS = 400_000
# ASCII letters and accented Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = (
    " It's one  word,\tthen 23 more...\r\n\nÉtude ΟΔΟΣ \v e\f\u0301 e.g.,'s Last.one"
)


class BroadcastTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need access to its file."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        # Python workers keep their copy of a broadcast variable, so this cache persists across tasks.
        self._cache = spark.sparkContext.broadcast({})

    def encoder(self) -> Callable[[pa.Array], list[bytes]]:
        """Return a function that encodes UTF-8 texts as packed token IDs, without special tokens.

        A tokenizer that ignores whitespace and case encodes a word the same way in any context, so
        its words are encoded once and cached. If word-level encoding gives a different result on a
        probe text, this falls back to encoding full texts.
        """
        # Each task has one core, and every extra thread would retain its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            added_tokens = " ".join(
                map(str, tokenizer.get_added_tokens_decoder().values())
            )
            probe = [
                f"{_PROBE_TEXT} {_LETTERS} {added_tokens} {added_tokens.title()}".encode()
            ]
            encode_with_cache = partial(_encode_by_word, _make_word_encoder(tokenizer))
            if encode_with_cache({}, pa.array(probe)) == _encode_texts(
                tokenizer, probe
            ):
                return partial(encode_with_cache, self._cache.value)
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    decoded = [text.decode(errors="replace") for text in texts]
    encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Build a function that encodes a single word.

    Words containing only ``_LETTERS`` are normalized with a translation table, which skips the
    expensive pre-tokenization step.
    """

    def normalize_letter(letter: str) -> str:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    translation_table = {ord(letter): normalize_letter(letter) for letter in _LETTERS}
    model = tokenizer.model

    def encode(word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.strip(_LETTERS):
            return _encode_texts(tokenizer, [word])[0]
        tokens = model.tokenize(text.translate(translation_table))
        return b"".join([token.id.to_bytes(ID_BYTES, "little") for token in tokens])

    return encode


def _encode_by_word(
    encode: Callable[[bytes], bytes], known: dict, texts: pa.Array
) -> list[bytes]:
    words, word_offsets = _split_words(texts)
    dictionary_array = words.dictionary_encode()
    encoded = _encode_distinct_words(encode, known, dictionary_array.dictionary)
    ids, byte_offsets = flatten_binary_array(encoded.take(dictionary_array.indices))
    return build_binary_array(ids, byte_offsets[word_offsets]).to_pylist()


def _encode_distinct_words(
    encode: Callable[[bytes], bytes], known: dict, distinct_words: pa.Array
) -> pa.Array:
    """Return the token IDs of each word. ``known`` caches words and IDs as two Arrow arrays.

    Python objects would use several times as much memory, which workers rarely release.
    """
    cached_words, ids = (
        known.get(name, distinct_words[:0]) for name in ("words", "ids")
    )
    match_indices = pc.index_in(cached_words, distinct_words)
    id_indices = np.full(len(distinct_words), -1)
    id_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        match_indices.is_valid()
    ).to_numpy()
    new_words = distinct_words.filter(id_indices < 0)
    id_indices[id_indices < 0] = len(cached_words) + np.arange(len(new_words))
    new_ids = pa.array(map(encode, new_words.to_pylist()), pa.binary())
    ids = pa.concat_arrays([ids, new_ids])
    # The most frequent words tend to appear first, so a full cache never evicts entries.
    if (free_slots := _CACHED_WORDS - len(cached_words)) > 0:
        known.update(
            words=pa.concat_arrays([cached_words, new_words[:free_slots]]),
            ids=ids[:_CACHED_WORDS],
        )
    return ids.take(id_indices)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and each text's offset into it.

    To improve the cache hit rate, capitalized words have their first letter lowercased, and a comma
    or period after a lowercase letter starts a new word.
    """
    data, text_offsets = flatten_binary_array(texts)
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-1] = np.roll(is_space, 1) | np.roll(is_lower, 1) & (
        (data == ord(",")) | (data == ord("."))
    )
    is_word_start[text_offsets] = True
    is_initial_capital = (
        is_word_start[:-1]
        & (data >= ord("A"))
        & (data <= ord("Z"))
        & np.roll(is_lower, -1)
    )
    word_bytes = np.where(is_initial_capital, data | 0x20, data)[~is_space]
    byte_offsets = np.flatnonzero(np.append(is_word_start[:-1][~is_space], True))
    word_offsets = np.flatnonzero(is_word_start[:-1] & ~is_space).searchsorted(
        text_offsets
    )
    return build_binary_array(word_bytes, byte_offsets), word_offsets
