"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

N-grams of all lengths are counted at once by marginalising over the longest. ``lead`` builds a
window of the following words for each word, padded where there are too few. Only those windows are
counted, and a ``ROLLUP`` over their columns aggregates the counts of each shorter prefix, down to
the total word count.

Most windows are unique because of a suffix that cannot be part of any frequent phrase. A first pass
therefore counts bigrams and trigrams in hash buckets, as in the Park-Chen-Yu (PCY) algorithm for
frequent itemsets. If a bucket's count is below the threshold, all its n-grams are infrequent, and
windows are padded from that point on. The truncated windows contain many duplicates, which are
pre-aggregated before the shuffle. Buckets only prune infrequent n-grams, so all counts are exact.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    concat,
    desc,
    expr,
    lead,
    length,
    lit,
    pmod,
    xxhash64,
)

from spendloom.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    positions_within_runs,
    find_equal_runs,
    slice_batches,
    to_utf8_bytes,
)
from spendloom.operators.ordering import top_n_per_group
from spendloom.operators.skew import HotKeys
from spendloom.session import checkpoint, materialize, get_target_parallelism

UNKNOWN_LANGUAGE = "und"

# Segment delimiters and word delimiters, respectively.
_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    _BREAKS + _SPACES, b"." * len(_BREAKS) + b" " * len(_SPACES)
).lower()
_PADDING = ""

_SLICE_BYTES = 2 << 20
_FRAGMENT_WINDOWS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of bucket ranges to count separately, and a bucket limit that caps the bitmap at 64 MiB.
_RANGES, _MAX_CELLS = 256, 1 << 29
# Prose has about one bigram or trigram per three bytes. Target a mean bucket count of min_count / 8.
_BYTES_PER_ENTRY, _HEADROOM = 3, 8


class _TokenizedTexts(NamedTuple):
    """Flattened tokens of a batch, with the hash buckets of the bigram and trigram starting at each."""

    text: pa.Array
    row: np.ndarray
    pair_cell: np.ndarray  # -1 if the n-gram would cross a segment boundary
    triple_cell: np.ndarray


def find_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2_000,
    absorbing_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    Candidates are phrases of 2 to ``max_words`` words that occur at least ``min_count`` times. A
    phrase that occurs ``a`` times among ``n`` words, split into parts that occur ``l`` and ``r``
    times, scores ``floor(1000 * a * n / (l * r))``, computed exactly. The lowest-scoring split is
    used, with ties going to the first. A phrase is excluded if a longer candidate containing it has
    at least ``absorbing_percent`` percent of its count. ``rank`` is ordered by score, then count,
    then the phrase's bytes.

    See ``phrase_counts`` for tokenization, null handling and other edge cases. Languages with no
    candidates produce no rows.
    """
    counts = materialize(phrase_counts(documents, min_count, max_words))
    candidates = counts.where("n_words > 1").withColumnRenamed("count", "a")
    # Counts never increase with phrase length, so checking one-word extensions is sufficient.
    subphrases_sql = "transform(array(n_words - 1, 1 - n_words), k -> substring_index(phrase, ' ', k))"
    extension_counts = (
        candidates.where("n_words > 2")
        .selectExpr("lang", f"explode({subphrases_sql}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .where(f"longer IS NULL OR 100 * longer < {absorbing_percent} * a")
        .selectExpr(
            "lang", "phrase", "n_words", "a", "explode(sequence(1, n_words - 1)) AS k"
        )
    )
    totals = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    split_parts = splits.selectExpr(
        "*",
        """stack(2, true, substring_index(phrase, ' ', k),
                    false, substring_index(phrase, ' ', k - n_words)) AS (is_left, part)""",
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    split_counts = (
        HotKeys.find(split_parts, "part")
        .join(split_parts, part_counts, ["phrase"], "inner", also_on=["lang"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(
            expr("max(if(is_left, count, 0)) AS l"),
            expr("max(if(is_left, 0, count)) AS r"),
        )
    )
    score_sql = (
        "(CAST(a AS decimal(38,0)) * n * 1000) div (CAST(l AS decimal(38,0)) * r)"
    )
    scored = (
        HotKeys.find(splits, "lang")
        .join(split_counts, totals, ["phrase"], "inner")
        .groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({score_sql} AS score, k, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
    # Take the top N per (language, salt) first, so no single task ranks an entire language.
    order = [desc("score"), desc("a"), "phrase"]
    salt = pmod(F.hash("phrase"), lit(get_target_parallelism(documents.sparkSession)))
    top_per_salt = top_n_per_group(scored, ["lang", salt], order, top, "rank")
    return top_n_per_group(top_per_salt, ["lang"], order, top, "rank").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_counts(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in each language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. ASCII letters are lowercased. Texts are
    split into segments on ``.,;:!?`` and line breaks, and segments into words on spaces and tabs. A
    phrase is up to ``max_words`` consecutive words within a segment, and overlapping occurrences are
    all counted. The row for the empty phrase holds the language's total word count.

    A null ``lang`` is treated as ``und`` and a null text as empty. Duplicate rows are each counted.
    Very long texts and segments are processed in overlapping fragments, without truncation. Other
    columns are ignored, and empty input gives an empty result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    lang = coalesce("lang", lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        lang.alias("lang"),
        xxhash64(lang).alias("seed"),
        concat(to_utf8_bytes(), lit(b".")).alias("text"),
    )
    count_fragments = partial(
        _count_fragments, _build_frequent_ngram_bitmap(texts, min_count), max_words
    )
    fragment_keys = ["lang", "fragment", "windows"]
    words = (
        texts.mapInArrow(
            count_fragments, "lang string, fragment binary, windows int, copies bigint"
        )
        .groupBy(fragment_keys)
        .agg(F.sum("copies").alias("copies"))
        .selectExpr("*", "posexplode(split(string(fragment), ' ')) AS (place, word)")
    )
    # The data is already partitioned by these keys, so the window needs no extra shuffle.
    window_spec = Window.partitionBy(fragment_keys).orderBy("place")
    word_cols = [f"w{n}" for n in range(max_words)]
    window_counts = (
        words.withColumns(
            {
                w: lead("word", n, _PADDING).over(window_spec)
                for n, w in enumerate(word_cols)
            }
        )
        .where("place < windows")
        .groupBy("lang", *word_cols)
        .agg(F.sum("copies").alias("count"))
    )
    return (
        window_counts.rollup("lang", *word_cols)
        .agg(F.sum("count").alias("count"))
        .where(f"lang IS NOT NULL AND (count >= {min_count} OR w0 IS NULL)")
        .withColumn("words", array_compact(array(*word_cols)))
        .where(~array_contains("words", _PADDING))
        .selectExpr(
            "lang",
            "array_join(words, ' ') AS phrase",
            "size(words) AS n_words",
            "count",
        )
    )


def _build_frequent_ngram_bitmap(texts: DataFrame, min_count: int) -> Broadcast:
    """Broadcast a compressed bitmap of the buckets with at least ``min_count`` bigrams and trigrams.

    If even the largest bitmap would saturate, skip counting and mark every bucket as frequent.
    """
    spark = texts.sparkSession
    estimated_ngrams = (
        texts.agg(F.sum(length("text"))).first()[0] or 0
    ) / _BYTES_PER_ENTRY
    if not 0 < estimated_ngrams < min_count * _MAX_CELLS:
        return spark.sparkContext.broadcast(zlib.compress(b"\xff"))
    num_buckets = min(_HEADROOM * estimated_ngrams / min_count, _MAX_CELLS)
    bitmap = np.zeros((_RANGES, ceil(num_buckets / _RANGES / 8)), np.uint8)
    width = 8 * bitmap.shape[1]
    bitmap_segments = checkpoint(
        texts.mapInArrow(
            partial(_encode_bucket_hits, width), "range int, size int, gaps binary"
        )
        .repartitionById(min(get_target_parallelism(spark), _RANGES), "range")
        .sortWithinPartitions("range")
        .mapInArrow(
            partial(_build_bitmap_segments, width, min_count), "range int, bits binary"
        )
    )
    for range_id, bits in bitmap_segments.collect():
        bitmap[range_id] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes()))


def _tokenize_slice(part: pa.RecordBatch, num_buckets: int) -> _TokenizedTexts:
    raw, offsets = flatten_binary_array(part["text"])
    data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_break = data == ord(".")
    in_word = ~is_break & (data != ord(" "))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    tokens = build_binary_array(data[in_word], lengths_to_offsets(stops - starts))
    row_indices = np.repeat(
        np.arange(len(part)), np.diff(np.searchsorted(starts, offsets))
    )
    is_segment_start = np.zeros(len(starts) + 2, bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(is_break))] = True

    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = (
        vocab_hashes[encoded.indices.to_numpy()]
        ^ part["seed"].to_numpy().view(np.uint64)[row_indices]
    )
    bigram_hashes = (
        word_hashes * _HASH_MULTIPLIER + np.roll(word_hashes, -1)
    ) * _HASH_MULTIPLIER
    trigram_hashes = (bigram_hashes + np.roll(word_hashes, -2)) * _HASH_MULTIPLIER

    def to_bucket(hashes: np.ndarray, crosses_boundary: np.ndarray) -> np.ndarray:
        return np.where(
            crosses_boundary, -1, ((hashes >> 32) * num_buckets >> 32).astype(np.int32)
        )

    is_last = is_segment_start[1:-1]
    return _TokenizedTexts(
        tokens,
        row_indices,
        to_bucket(bigram_hashes, is_last),
        to_bucket(trigram_hashes, is_last | is_segment_start[2:]),
    )


def _encode_bucket_hits(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Delta-encode and compress the n-gram bucket IDs for each input slice and bucket range."""
    for part in slice_batches(batches, _SLICE_BYTES):
        tokens = _tokenize_slice(part, _RANGES * width)
        bucket_ids = np.sort(np.concatenate((tokens.pair_cell, tokens.triple_cell)))
        ids_by_range = np.split(
            bucket_ids,
            np.searchsorted(bucket_ids, np.arange(_RANGES, dtype=np.int32) * width),
        )[1:]
        deltas_by_range = [
            np.diff(ids, prepend=np.int32(n * width))
            for n, ids in enumerate(ids_by_range)
        ]
        yield pa.record_batch(
            {
                "range": pa.array(range(_RANGES), pa.int32()),
                "size": pa.array(
                    [deltas.nbytes for deltas in deltas_by_range], pa.int32()
                ),
                "gaps": [
                    pa.compress(deltas.tobytes(), "zstd", asbytes=True)
                    for deltas in deltas_by_range
                ],
            }
        )


def _build_bitmap_segments(
    width: int, min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the bucket hits one range at a time and yield each range's bitmap segment."""
    records = (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    )
    for range_id, range_records in groupby(records, lambda record: record["range"]):
        bucket_counts = np.zeros(width, np.int64)
        for record in range_records:
            deltas = np.frombuffer(
                pa.decompress(record["gaps"], record["size"], "zstd"), np.int32
            )
            np.add.at(bucket_counts, np.cumsum(deltas), 1)
        bits = zlib.compress(
            np.packbits(bucket_counts >= min_count, bitorder="little").tobytes()
        )
        yield pa.record_batch(
            {"range": pa.array([range_id], pa.int32()), "bits": [bits]}
        )


def _count_fragments(
    frequent: Broadcast, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts at infrequent n-grams and count identical fragments within each slice.

    Each word starts a window in exactly one fragment. Only the first ``windows`` words of a fragment
    start windows; the rest are included as lookahead.
    """
    bitmap = np.frombuffer(zlib.decompress(frequent.value), np.uint8)

    def is_rare(bucket_ids: np.ndarray) -> np.ndarray:
        return (bucket_ids < 0) | (bitmap[bucket_ids >> 3] >> (bucket_ids & 7) & 1 == 0)

    for part in slice_batches(batches, _SLICE_BYTES):
        tokens = _tokenize_slice(part, 8 * len(bitmap))
        positions = np.arange(len(tokens.text))
        rare_masks = [is_rare(tokens.pair_cell), is_rare(tokens.triple_cell)]
        max_lengths = np.select(rare_masks, [1, 2], len(positions))
        stops = np.minimum.accumulate((positions + max_lengths)[::-1])[::-1]
        starts = np.flatnonzero(
            positions_within_runs(find_equal_runs(stops)[1]) % _FRAGMENT_WINDOWS == 0
        )
        num_windows = np.diff(starts, append=len(positions))
        sizes = np.minimum(stops[starts] - starts, num_windows + max_words - 1)

        fragment_words = tokens.text.take(
            np.repeat(starts, sizes) + positions_within_runs(sizes)
        )
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), fragment_words
        )
        fragments = {
            "lang": part["lang"].take(tokens.row[starts]),
            "fragment": pc.binary_join(word_lists, b" "),
            "windows": num_windows.astype(np.int32),
        }
        grouped = pa.table(fragments).group_by(list(fragments), use_threads=False)
        fragment_counts = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "copies"}
        )
        yield from fragment_counts.combine_chunks().to_batches()
