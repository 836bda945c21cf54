"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so the corpus is partitioned into
small shards such that identical strings always end up in the same shard.

1. The *anchor* (minimizer) of a window is the minimum hash of its fixed-length substrings, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*. A segment
   whose anchor is unique cannot contain a duplicate, so its bytes are never fetched.
2. Segments are deduplicated and sent to their anchor's shard along with their copy count.
3. Each shard's suffix array is built with the Itoh-Tanaka two-stage algorithm: suffixes smaller
   than their successors are sorted directly, and the rest are induced by scanning the buckets.
   The longest common prefix (LCP) of adjacent suffixes then identifies the duplicate windows.

A skewed anchor with too many distinct segments for one shard, such as at the edge of a frequently
quoted passage, is split: its segments are processed recursively with longer anchors, up to the
full window length.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    format_string,
    length,
    lit,
    md5,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from spendloom.llm.texts import (
    flatten_binary_array,
    lengths_to_offsets,
    positions_within_runs,
    find_equal_runs,
    to_utf8_bytes,
)
from spendloom.operators.skew import HotKeys
from spendloom.session import checkpoint, materialize, get_target_parallelism

_BLOCK_WINDOWS = 1 << 15
_COMPARED_AT_ONCE = 1 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Two different bytes, so that a run of equal bytes cannot cross a segment boundary.
_SEPARATOR = b"\x01\x00"
# Matches a truncated UTF-8 character at the start or end of a byte string.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"

_SEGMENT_SCHEMA = "key binary, start int, size int, anchor long, digest binary, copies long, recurs boolean"
_COVERED_RANGE_SCHEMA = "digest binary, low int, high int"


def find_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs at another position in any document. All occurrences are removed, including the first.
    Substrings may overlap, never cross documents, and are matched against the original input. Spans
    are maximal half-open ranges from ``start`` to ``stop``. They can split a character, which is
    why ``kept`` is binary. ``shard_bytes`` is the target suffix array size and does not affect the
    result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. A very long
    text is distributed across many shards. Each row is a separate document, even if its doc_id is
    null or duplicated, so duplicate rows match each other and are all returned. Other columns are
    ignored, and an empty input produces an empty result.
    """
    return _with_repeated_spans(
        documents, col("doc_id"), min_bytes, shard_bytes
    ).selectExpr(
        "carried AS doc_id",
        "bigint(length(text)) AS n_bytes",
        "aggregate(zip_with(starts, stops, (a, b) -> b - a), 0L, (a, b) -> a + b) AS n_removed",
        "zip_with(starts, stops, (a, b) -> named_struct('start', a, 'stop', b)) AS spans",
        "binary(array_join(gaps, '')) AS kept",
    )


def drop_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove the spans found by ``find_repeated_bytes`` from each text, keeping all rows and columns.

    A character is removed if any of its bytes is, so texts remain valid UTF-8. Null texts stay
    null, and fully duplicated texts become empty. See ``find_repeated_bytes`` for other edge cases.
    """
    row_with_empty_text = struct("*").withField("text", substring("text", 1, 0))
    latin1_expr = "decode(binary(gap), 'ISO-8859-1')"
    trimmed_expr = f"encode(regexp_replace({latin1_expr}, r'{_PARTIAL_UTF8_PATTERN}', ''), 'ISO-8859-1')"
    gaps_expr = (
        f"if(size(starts) = 0, gaps, transform(gaps, gap -> string({trimmed_expr})))"
    )
    row = col("carried").withField(
        "text", expr(f"carried.text || array_join({gaps_expr}, '')")
    )
    spans_df = _with_repeated_spans(
        documents, row_with_empty_text, min_bytes, shard_bytes
    )
    return spans_df.select(row.alias("row")).select("row.*")


def _with_repeated_spans(
    documents: DataFrame, passthrough: Column, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return ``passthrough`` as ``carried``, ``text`` and the ``_with_spans_and_gaps`` columns."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    # Salt the key with doc_id so that many copies of one text do not share a key.
    salted_text = concat(
        format_string("%d:", xxhash64("doc_id")).cast("binary"), to_utf8_bytes()
    )
    key = unhex(md5(salted_text)).alias("key")
    keyed_df = documents.select(
        passthrough.alias("carried"), key, to_utf8_bytes().alias("text")
    )
    texts_df = keyed_df.where(length("text") >= min_bytes).selectExpr(
        "key", "text", "1L AS copies"
    )
    anchor_lengths = sorted(
        {ceil(min_bytes / 4), min_bytes - min_bytes // 12, min_bytes}
    )
    ranges_df = (
        _find_covered_ranges(texts_df, min_bytes, anchor_lengths, shard_bytes)
        .groupBy("key")
        .agg(expr("sort_array(collect_set(struct(low, high))) AS covers"))
    )
    hot_keys = HotKeys.find(keyed_df, "key")
    with_origin_df = keyed_df.withColumn("origin", spark_partition_id())
    return _with_spans_and_gaps(
        hot_keys.join(with_origin_df, checkpoint(ranges_df), ["origin"])
    )


def _with_spans_and_gaps(df: DataFrame) -> DataFrame:
    """Merge sorted ``covers`` into span ``starts`` and ``stops``, and extract the text ``gaps``."""
    starts_expr = (
        "filter(covers, (cover, i) -> i = 0 OR cover.low > covers[i - 1].high).low"
    )
    stops_expr = "filter(covers, (cover, i) -> (get(covers, i + 1).low > cover.high) IS NOT FALSE).high"
    gaps_expr = """zip_with(array_prepend(stops, 0), array_append(starts, length(text)),
                       (low, high) -> string(substring(whole, low + 1, high - low)))"""
    return (
        df.selectExpr("carried", "text", "coalesce(covers, array()) AS covers")
        .selectExpr(
            "carried", "text", f"{starts_expr} AS starts", f"{stops_expr} AS stops"
        )
        .withColumn("gaps", expr(_bind_text_once(gaps_expr)))
    )


def _bind_text_once(expression: str) -> str:
    """Wrap a SQL expression so that it can reference ``text`` as the lambda variable ``whole``.

    Spark copies a binary column each time a lambda references it, so slicing a text into many
    pieces would be quadratic in its length. Lambda variables are not copied.
    """
    return f"transform(array(text), whole -> {expression})[0]"


def _find_covered_ranges(
    texts_df: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return the text ``key`` and byte range (``low``, ``high``) of each segment's duplicates.

    A segment has at most ``window`` windows, so its duplicate windows form one contiguous range.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    segments_df = materialize(
        texts_df.mapInArrow(
            partial(_split_into_segments, window, anchor_length), _SEGMENT_SCHEMA
        )
    )
    hot_anchors = HotKeys.find(segments_df, "anchor")
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) AS total")
    )
    repeated_anchors_df = anchor_counts_df.where("total > 1").select("anchor")
    candidates_df = checkpoint(
        hot_anchors.join(segments_df, repeated_anchors_df, ["key", "start"], "inner")
    )

    distinct_df = materialize(
        candidates_df.groupBy("anchor", "digest")
        .agg(
            expr("sum(copies) AS copies"),
            expr("min(struct(key, start, size)) AS first"),
        )
        .select("anchor", "digest", "copies", "first.*")
    )
    anchor_sizes_df = materialize(
        distinct_df.groupBy("anchor").agg(F.sum("size").alias("load"))
    )
    is_skewed = lit(bool(remaining_lengths)) & (col("load") > shard_bytes)
    bytes_by_skew = dict(anchor_sizes_df.groupBy(is_skewed).sum("load").collect())
    segment_bytes_df = checkpoint(
        _fetch_segment_bytes(
            texts_df,
            hot_anchors.join(distinct_df, anchor_sizes_df, ["digest"], "inner"),
        )
    )

    num_shards = max(1, ceil(bytes_by_skew.get(False, 0) / shard_bytes))
    ranges_df = (
        segment_bytes_df.where(~is_skewed)
        .selectExpr(
            f"pmod(xxhash64(anchor), {num_shards}) AS shard", "digest", "copies", "text"
        )
        .repartition(get_target_parallelism(texts_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_covered_ranges(shard, window),
            _COVERED_RANGE_SCHEMA,
        )
    )
    if True in bytes_by_skew:
        skewed_df = segment_bytes_df.where(is_skewed).selectExpr(
            "digest AS key", "text", "copies"
        )
        ranges_df = ranges_df.unionByName(
            _find_covered_ranges(skewed_df, window, remaining_lengths, shard_bytes)
            .groupBy(col("key").alias("digest"))
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        )
    return (
        HotKeys.find(candidates_df, "digest")
        .join(candidates_df, materialize(ranges_df), ["key", "start"], "inner")
        .selectExpr("key", "start + low AS low", "start + high AS high")
    )


def _fetch_segment_bytes(texts_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return the segments with their bytes as ``text``. Each text is copied once, not per segment."""
    requests_df = segments_df.groupBy("key").agg(
        collect_list(struct("*")).alias("requests")
    )
    segment_expr = """named_struct('anchor', r.anchor, 'load', r.load, 'digest', r.digest,
                              'copies', r.copies, 'text', substring(whole, r.start + 1, r.size))"""
    segment_array_expr = _bind_text_once(f"transform(requests, r -> {segment_expr})")
    return (
        texts_df.select("key", "text")
        .dropDuplicates(["key"])
        .join(requests_df.hint("merge"), "key")
        .selectExpr(f"inline({segment_array_expr})")
    )


def _split_into_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments, assigning each window to exactly one segment."""
    for batch in filter(len, batches):
        data, offsets = flatten_binary_array(batch["text"])
        blocks = [
            _find_block_segments(data, offsets, block_start, window, anchor_length)
            for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS)
        ]
        row_indices, starts, stops, anchors, is_repeated = map(
            np.concatenate, zip(*blocks, strict=True)
        )
        view, byte_ranges = memoryview(data), zip(
            starts.tolist(), stops.tolist(), strict=True
        )
        digests = [
            xxhash.xxh3_128_digest(view[start:stop]) for start, stop in byte_ranges
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "copies": batch["copies"].take(row_indices),
                "recurs": is_repeated,
            }
        )


def _find_block_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and anchor of each segment in one block of windows.

    A fifth array flags anchors that occur more than once in the block, which is the case when a
    segment contains an internal repeat.
    """
    hashes_per_window = window - anchor_length + 1
    block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1].astype(
        np.uint64
    )
    hashes = _sliding_reduce(block, anchor_length, _hash_pair) * _HASH_MULTIPLIER
    anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)

    text_starts = (
        offsets[
            slice(*np.searchsorted(offsets, [block_start, block_start + len(anchors)]))
        ]
        - block_start
    )
    run_starts = np.union1d(find_equal_runs(anchors)[0], text_starts)
    # The anchor never changes in periodic text, so long runs are split as well.
    segments_per_run = -(-np.diff(run_starts, append=len(anchors)) // hashes_per_window)
    run_starts = np.repeat(
        run_starts, segments_per_run
    ) + hashes_per_window * positions_within_runs(segments_per_run)

    starts = block_start + run_starts
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        starts + np.diff(run_starts, append=len(anchors)) + window - 1,
        offsets[row_indices + 1],
    )
    has_full_window = stops - starts >= window
    segment_anchors = anchors[run_starts[has_full_window]]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        np.searchsorted(sorted_hashes, segment_anchors, "right")
        - np.searchsorted(sorted_hashes, segment_anchors)
        > 1
    )
    return (
        row_indices[has_full_window],
        starts[has_full_window],
        stops[has_full_window],
        segment_anchors,
        is_repeated,
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling spans, which may overlap."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _find_shard_covered_ranges(shard: pa.Table, window: int) -> pa.Table:
    """Return the byte range covered by duplicate windows in each segment of a shard."""
    segments = shard["text"].to_pylist()
    text = np.frombuffer(_SEPARATOR.join([*segments, b""]), np.uint8)
    offsets = lengths_to_offsets(
        [len(segment) + len(_SEPARATOR) for segment in segments]
    )
    segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets))

    suffix_array = build_suffix_array(text, window)
    suffix_array = suffix_array[
        suffix_array + window + len(_SEPARATOR)
        <= offsets[1:][segment_ids[suffix_array]]
    ]
    matches_next = build_lcp_array(text, suffix_array, window) == window
    is_duplicate = shard["copies"].to_numpy()[segment_ids[suffix_array]] > 1
    is_duplicate[:-1] |= matches_next
    is_duplicate[1:] |= matches_next

    window_starts = np.sort(suffix_array[is_duplicate])
    run_starts, run_lengths = find_equal_runs(segment_ids[window_starts])
    row_indices = segment_ids[window_starts[run_starts]]
    return pa.table(
        {
            "digest": shard["digest"].take(row_indices),
            "low": (window_starts[run_starts] - offsets[row_indices]).astype(np.int32),
            "high": (
                window_starts[run_starts + run_lengths - 1]
                + window
                - offsets[row_indices]
            ).astype(np.int32),
        }
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes."""
    # A suffix is S-type if it is smaller than its successor, and L-type otherwise. Within a run of
    # equal bytes, the next different byte determines the type.
    deltas = np.diff(text.astype(np.int16), append=-1)
    run_ends = np.flatnonzero(deltas)
    is_s_type = np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    suffix_array = np.empty(len(text), np.int64)

    # Stage 1: sort the S-type suffixes by comparison into the tail of their first byte's bucket.
    prefixes = sliding_window_view(np.pad(text, (0, depth)), depth)
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[np.argsort(text[s_suffixes], kind="stable")]
    for start, count in zip(*find_equal_runs(text[s_suffixes]), strict=True):
        bucket = s_suffixes[start : start + count]
        buffers = [None, pa.py_buffer(prefixes[bucket])]
        sort_keys = pa.Array.from_buffers(pa.binary(depth), count, buffers)
        bucket_end = bucket_offsets[int(text[bucket[0]]) + 1]
        suffix_array[bucket_end - count : bucket_end] = bucket[
            pc.sort_indices(sort_keys).to_numpy()
        ]

    # Stage 2: each L-type suffix sorts after its successor, so a forward scan induces their order.
    follows_l_type = np.concatenate(([False], ~is_s_type))
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        if len(l_suffixes):
            l_suffixes = l_suffixes[np.argsort(text[l_suffixes], kind="stable")]
            counts = np.bincount(text[l_suffixes], minlength=256)
            suffix_array[
                np.repeat(bucket_heads, counts) + positions_within_runs(counts)
            ] = l_suffixes
            bucket_heads[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while (head := bucket_heads[byte]) > cursor:
            induce(suffix_array[cursor:head])
            cursor = head
        induce(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each adjacent suffix pair, capped at ``depth``."""
    prefixes = sliding_window_view(text, depth)
    lcp = np.empty(len(suffix_array) - 1, np.int64)
    for start in range(0, len(lcp), _COMPARED_AT_ONCE):
        block = prefixes[suffix_array[start : start + _COMPARED_AT_ONCE + 1]]
        mismatches = block[1:] != block[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lcp[start : start + len(first_mismatch)] = np.where(
            has_mismatch, first_mismatch, depth
        )
    return lcp
