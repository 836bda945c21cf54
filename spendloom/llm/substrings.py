"""Remove repeated passages by compacting the corpus's de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk through the graph.

1. Equal edges are grouped, and each edge shared by several documents becomes one row. Its first
   occurrence is its source coordinate, and its *colour* is a hash of the set of later walks on it.
2. Joining each node's incoming edges to its outgoing edges gives the node's degrees per colour.
   Where both are 1, no walks merge or diverge. The other nodes are the endpoints of nonbranching
   paths, and joining heads to tails compacts each path into one row for all its walks.
3. A checksum of each path's words is computed from its source document. Only then are paths
   exploded to their documents, and each removes a path only if its own words match the checksum.

The checksum is independent of the edge hashes, so an edge hash collision cannot remove any text.
"""

import re
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spendloom.llm.routing import Occurrences, aggregate_repeated_edges
from spendloom.llm.texts import (
    lengths_to_offsets,
    positions_within_runs,
    find_equal_runs,
    to_utf8_bytes,
)
from spendloom.session import checkpoint, materialize

_EDGE_SEED, _CHECKSUM_SEED = 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An edge with more walks than this is split into several colours, which bounds the row size.
_WALKS_PER_COLOUR = 1_024
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")

# ``node`` is the edge's start position in its source. ``shift`` is each walk's word offset from it.
_EDGE_SCHEMA = (
    "source_id bigint, source_variant bigint, colour bigint, node int,"
    " doc_id array<bigint>, variant array<bigint>, shift array<int>"
)
_SOURCE_COLUMNS = ["source_id", "source_variant"]
_WALK_COLUMNS = ["doc_id", "variant", "shift"]
_RESULT_SCHEMA = (
    "struct<text: string, n_words: bigint, n_removed: bigint,"
    " spans: array<struct<start: int, stop: int, source_id: bigint, source_start: int>>>"
)


def find_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    Words are split on ASCII whitespace. A word is removed if it is in a window of ``window_words``
    words that also occurs in a document with a smaller doc_id. Windows are matched against the
    original input, not the remaining text. Each span gives its start word, its exclusive stop, and
    where an earlier copy starts. The remaining words keep their trailing whitespace, and a text
    with no removals is returned unchanged.

    Nothing is removed from null or empty texts, or those shorter than a window. Repeats within a
    document, or between rows with the same doc_id, are ignored, and every such row is returned.
    A row with a null doc_id is never matched against other rows. A very long text is read whole,
    and its edges are distributed like any others. Other columns are ignored, and empty input gives
    an empty result.
    """
    results = _deduplicate_passages(documents.select("doc_id", "text"), window_words)
    return results.select(
        "row.doc_id",
        coalesce("outcome.text", "row.text").alias("text"),
        "outcome.n_words",
        "outcome.n_removed",
        "outcome.spans",
    )


def drop_repeated_passages(documents: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove the spans that ``find_repeated_passages`` reports from ``text``.

    All rows and columns are kept, even if a text becomes empty.
    """
    row = col("row").withField("text", coalesce("outcome.text", "row.text"))
    return (
        _deduplicate_passages(documents, window_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_passages(documents: DataFrame, k: int) -> DataFrame:
    """Return each input ``row`` and its ``outcome``, whose text is null if nothing was removed."""
    total_bytes, ids_are_unique = documents.agg(
        F.sum(length(to_utf8_bytes())), count("*") == count_distinct("doc_id")
    ).first()
    # If doc_id is already unique, use a constant variant, which compresses to almost nothing.
    variant = lit(0).cast("long") if ids_are_unique else xxhash64("text")
    key_columns = col("doc_id").cast("long"), variant.alias("variant")
    rows = documents.select(*key_columns, struct("*").alias("row"))
    texts = documents.select(*key_columns, to_utf8_bytes().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    if not ids_are_unique:
        texts = texts.dropDuplicates(["doc_id", "variant"])

    # Each checkpoint frees the upstream shuffle files, so they are never all on disk at once.
    edges = checkpoint(
        aggregate_repeated_edges(
            texts,
            total_bytes or 0,
            partial(_extract_edges, k),
            _build_colored_edges,
            _EDGE_SCHEMA,
        )
    )
    paths = checkpoint(
        _group_paths_by_document(
            _with_checksums(materialize(_compact(edges)), texts, k)
        )
    )
    result_type = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def remove_passages(text: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(text, paths, strict=True)
        return pa.array(
            [_remove_covered_words(t.as_py(), p.values, k) for t, p in pairs],
            arrow_type,
        )

    return rows.join(paths, ["doc_id", "variant"], "left").select(
        "row", remove_passages(to_utf8_bytes("row.text"), "paths").alias("outcome")
    )


def _compact(edges: DataFrame) -> DataFrame:
    """Return one row per nonbranching path, covering its source's edges from ``start`` to ``stop``."""
    colour_keys = [*_SOURCE_COLUMNS, "colour"]
    outgoing = edges.withColumn("out_degree", lit(1))
    incoming = edges.selectExpr(*colour_keys, "node + 1 AS node", "1 AS in_degree")
    # A colour's heads and tails alternate along a source, so a running count of heads pairs them.
    running_head_count = count("out_degree").over(
        Window.partitionBy(colour_keys).orderBy("node")
    )
    endpoints = checkpoint(
        outgoing.join(incoming, [*colour_keys, "node"], "full")
        .where("in_degree IS DISTINCT FROM out_degree")
        .withColumn("path", running_head_count)
    )
    heads = endpoints.where("out_degree = 1").selectExpr(
        *colour_keys, "path", "node AS start", *_WALK_COLUMNS
    )
    tails = endpoints.where("in_degree = 1").selectExpr(
        *colour_keys, "path", "node AS stop"
    )
    return heads.join(tails, [*colour_keys, "path"]).drop("colour", "path")


def _with_checksums(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Add the ``checksum`` of each path's words. Each source is read once for all its paths."""

    @arrow_udf("array<bigint>")
    def compute_checksums(sources: pa.Array, spans: pa.Array) -> pa.Array:
        checksums = []
        for text, text_spans in zip(sources, spans, strict=True):
            prefix_sums = _compute_prefix_checksums(text.as_py(), k)
            start, stop = (bounds.to_numpy() for bounds in text_spans.values.flatten())
            checksums.append(prefix_sums[stop] - prefix_sums[start])
        return pa.array(checksums, pa.list_(pa.int64()))

    spans_by_source = paths.groupBy(_SOURCE_COLUMNS).agg(
        expr("collect_set(struct(start, stop)) AS span")
    )
    span_checksums = (
        texts.toDF(*_SOURCE_COLUMNS, "text")
        .join(spans_by_source, _SOURCE_COLUMNS)
        .withColumn("checksum", compute_checksums("text", "span"))
        .select(*_SOURCE_COLUMNS, inline(arrays_zip("span", "checksum")))
        .select(*_SOURCE_COLUMNS, "span.*", "checksum")
    )
    return paths.join(span_checksums, [*_SOURCE_COLUMNS, "start", "stop"])


def _group_paths_by_document(paths: DataFrame) -> DataFrame:
    """Collect each document's ``paths`` into an array, whose size is bounded by its word count."""
    path_columns = ["source_id", "start", "stop", "checksum"]
    return (
        paths.select(*path_columns, inline(arrays_zip(*_WALK_COLUMNS)))
        .repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(collect_list(struct(*path_columns, "shift")).alias("paths"))
    )


def _window_hashes(text: bytes, k: int, seed: int) -> np.ndarray:
    """Return two independent 64-bit hashes for every window of ``k`` words in the text."""
    digests = b"".join(map(xxhash.xxh3_128_digest, text.split(), repeat(seed)))
    word_hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    hashes = np.zeros((max(len(word_hashes) - k + 1, 0), 2), np.uint64)
    for offset in range(k):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _compute_prefix_checksums(text: bytes, k: int) -> np.ndarray:
    """Return the sum of the hashes of all preceding edges at each node of the text's walk."""
    return lengths_to_offsets(_window_hashes(text, k, _CHECKSUM_SEED)[:, 0])


def _extract_edges(k: int, texts: pa.RecordBatch) -> Occurrences:
    hashes = [_window_hashes(text, k, _EDGE_SEED) for text in texts["text"].to_pylist()]
    window_counts = np.array([len(windows) for windows in hashes])
    doc_keys = (
        np.repeat(texts[name].to_numpy(), window_counts)
        for name in ("doc_id", "variant")
    )
    return Occurrences(
        *np.concatenate(hashes).T, *doc_keys, positions_within_runs(window_counts)
    )


def _build_colored_edges(found: Occurrences) -> pa.RecordBatch:
    """Build a row per colour of each edge that a later document repeats, at its first occurrence."""
    order = np.lexsort((found.position, found.variant, found.doc_id, found.edge))
    source_indices = order[np.repeat(*find_equal_runs(found.edge[order]))]
    is_later = found.doc_id[order] > found.doc_id[source_indices]
    repeat_indices = order[is_later]
    source_indices = source_indices[is_later]
    shift = (found.position[repeat_indices] - found.position[source_indices]).astype(
        np.int32
    )
    walks = dict(
        zip(
            _WALK_COLUMNS,
            (found.doc_id[repeat_indices], found.variant[repeat_indices], shift),
            strict=True,
        )
    )

    hashes = np.ones(len(repeat_indices), np.uint64)
    for column in walks.values():
        hashes += column.astype(np.uint64)
        for _ in range(2):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
    colour_starts = np.flatnonzero(
        positions_within_runs(find_equal_runs(source_indices)[1]) % _WALKS_PER_COLOUR
        == 0
    )
    offsets = np.append(colour_starts, len(repeat_indices)).astype(np.int32)
    sources = found.take(source_indices[colour_starts])
    return pa.record_batch(
        {
            "source_id": sources.doc_id,
            "source_variant": sources.variant,
            # Force each walk's hash to be odd, since a zero hash would leave the sum unchanged.
            "colour": np.add.reduceat(hashes | np.uint64(1), colour_starts).view(
                np.int64
            ),
            "node": sources.position.astype(np.int32),
            **{
                name: pa.ListArray.from_arrays(offsets, column)
                for name, column in walks.items()
            },
        }
    )


def _remove_covered_words(text: bytes, paths: pa.StructArray | None, k: int) -> tuple:
    """Verify a document's paths against its own words, and remove the words that they cover."""
    spans = (
        _merge_verified_spans(_compute_prefix_checksums(text, k), paths, k)
        if paths
        else []
    )
    if not spans:
        return None, len(text.split()), 0, []
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for start, stop, *_ in spans:
        keep_mask[start:stop] = False
    remaining = (
        b"".join(compress(words, keep_mask.tolist())).rstrip().decode(errors="replace")
    )
    return remaining, len(words), int((~keep_mask).sum()), spans


def _merge_verified_spans(
    prefix_sums: np.ndarray, paths: pa.StructArray, k: int
) -> list[tuple]:
    """Return spans for the paths whose checksum matches, merging those that continue one another."""
    source_id, start, stop, checksum, shift = (
        column.to_numpy() for column in paths.flatten()
    )
    doc_start, doc_stop = start + shift, stop + shift
    verified = np.flatnonzero(
        prefix_sums[doc_stop] - prefix_sums[doc_start] == checksum
    )
    verified = verified[np.argsort(doc_start[verified])]
    source_id = source_id[verified]
    doc_start = doc_start[verified]
    doc_stop = doc_stop[verified]
    shift = shift[verified]
    cumulative_gap = doc_start - lengths_to_offsets(doc_stop - doc_start)[:-1]
    run_starts, run_lengths = find_equal_runs(source_id, shift, cumulative_gap)
    span_stops = doc_stop[run_starts + run_lengths - 1] + k - 1
    columns = (
        doc_start[run_starts],
        span_stops,
        source_id[run_starts],
        doc_start[run_starts] - shift[run_starts],
    )
    return list(zip(*(column.tolist() for column in columns), strict=True))
