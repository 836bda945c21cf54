"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Documents are split into pieces no longer than a sequence, and the pieces are hash-partitioned into
groups of a few thousand. This mixes sources and keeps tasks small regardless of corpus size. Within
each group, multiway differencing balances the pieces across sequences (bins). A few trimming passes
split off overflow to fill gaps, then the number of sequences is increased until none exceeds
capacity.
"""

import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import cache, partial
from itertools import count
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from spendloom.llm.texts import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    release_memory,
    slice_batches,
    to_utf8_bytes,
)
from spendloom.llm.tokens import ID_BYTES, ID_TYPE, BroadcastTokenizer
from spendloom.operators.skew import HotKeys

_SLICE_BYTES = 2 << 20
_TEXT_BYTES_PER_TOKEN = 4
_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("copy", pa.int64()),
    ]
)


class Segment(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at token offset ``skipped``."""

    item: int
    skipped: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 2048,
    trims: int = 3,
    pieces_per_group: int = 4_096,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each ``text`` is tokenised in full and terminated with ``end_id``, giving ``doc_tokens`` tokens.
    A piece holds ``length`` of those tokens from ``start``, stored in ``ids`` as little-endian
    uint32, and is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not
    consecutive. More ``trims`` reduce padding at the cost of more splits; with zero, only documents
    longer than ``capacity`` are split.

    A null or empty text yields only ``end_id``. Rows with null or duplicate doc_ids are packed too,
    and duplicate rows are salted to spread them across groups. Length ties are broken by doc_id, so
    with unique ids the result is independent of input order and partitioning. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    n_rows, total_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    expected_pieces = n_rows + (total_bytes or 0) / (_TEXT_BYTES_PER_TOKEN * capacity)
    n_groups = max(1, ceil(expected_pieces / pieces_per_group))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, trims)

    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)
    piece_ddl = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    hot_keys = HotKeys.find(texts.select("doc_id"), "doc_id")
    split_documents = partial(
        _split_into_pieces, tokenizer, end_id, capacity, {None, *hot_keys.values}
    )
    return (
        texts.mapInArrow(split_documents, f"{piece_ddl}, copy bigint")
        .withColumn(
            "group", pmod(xxhash64("doc_id", "start", "ids", "copy"), lit(n_groups))
        )
        .drop("copy")
        .groupBy("group")
        .applyInArrow(pack, f"{piece_ddl}, sequence_id bigint, offset bigint")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble pieces into training sequences.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and the binary token ``ids``.
    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_pieces = sort_array(collect_list(expr("struct(offset, string(ids) AS ids)")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = array_join("pieces.ids", "").cast("binary")
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def balance(lengths: Sequence[int], windows: int) -> list[tuple[int, list[int]]]:
    """Balance items across at most ``windows`` bins and return each bin's load and item indices.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the heaviest bins of one with the lightest
    of the other, until one remains. A partition is stored as a heap of its non-empty bins, so the
    cost of a merge scales with the smaller side.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        top_two = heapq.heappop(partitions), heapq.heappop(partitions)
        (*_, smaller), (_, tiebreaker, max_load, larger) = sorted(
            top_two, key=lambda entry: len(entry[3])
        )
        n_empty = min(windows - len(larger), len(smaller))
        lightest = [(0, []) for _ in range(n_empty)]
        lightest += [heapq.heappop(larger) for _ in range(len(smaller) - n_empty)]
        for (load, items), (other_load, other_items) in zip(
            lightest, sorted(smaller, reverse=True)
        ):
            heapq.heappush(larger, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        min_load = larger[0][0] if len(larger) == windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, larger))
    return partitions[0][3] if partitions else []


def trim_overflow(lengths: Sequence[int], capacity: int, trims: int) -> list[Segment]:
    """Split items so they come closer to fitting in the minimum number of bins.

    On each pass, the overflow of every overfull bin is split off its longest item as a new item.
    """
    segments = [Segment(item, 0, length) for item, length in enumerate(lengths)]
    for _ in range(trims):
        sizes = [segment.length for segment in segments]
        for load, members in balance(sizes, ceil(sum(sizes) / capacity)):
            longest = max(members, key=sizes.__getitem__)
            overflow = load - capacity
            item, offset, length = segments[longest]
            if 0 < overflow < length:
                segments[longest] = Segment(item, offset, length - overflow)
                segments.append(Segment(item, offset + length - overflow, overflow))
    return sorted(segments)


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's items, using the fewest bins found for which ``balance`` fits ``capacity``.

    The bin count is found by exponential search from its lower bound, followed by binary search.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    cached_balance = cache(partial(balance, lengths))

    def fits(windows: int) -> bool:
        return all(load <= capacity for load, _ in cached_balance(windows))

    max_infeasible = ceil(sum(lengths) / capacity) - 1
    step = next(2**n for n in count() if fits(max_infeasible + 2**n))
    search_range = range(max_infeasible + step // 2 + 1, max_infeasible + step + 1)
    min_bins = search_range[bisect_left(search_range, True, key=fits)]
    return [items for _, items in cached_balance(min_bins)]


def _split_into_pieces(
    tokenizer: BroadcastTokenizer,
    end_id: int,
    capacity: int,
    hot_ids: Collection[int | None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    ``copy`` is a salt that distinguishes duplicate rows. It is 0 for a row's first occurrence in a
    task, unless its doc_id is a hot key.
    """
    encode = tokenizer.encoder()
    end_token = np.array(end_id, ID_TYPE).tobytes()
    partition_id = TaskContext.get().partitionId()
    row_counts = Counter()
    for batch in slice_batches(batches, _SLICE_BYTES):
        pieces = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
            ids += end_token
            n_tokens = len(ids) // ID_BYTES
            row_hash = xxhash.xxh3_64_intdigest(ids, doc_id or 0)
            row_counts[row_hash] += 1
            salt = (
                (partition_id << 32) + row_counts[row_hash]
                if row_counts[row_hash] > 1 or doc_id in hot_ids
                else 0
            )
            for start in range(0, n_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                pieces.append(
                    (doc_id, start, len(piece) // ID_BYTES, n_tokens, piece, salt)
                )
        yield pa.record_batch(list(zip(*pieces, strict=True)), schema=_PIECE_SCHEMA)


def _pack_group(group: pa.Table, capacity: int, trims: int) -> pa.Table:
    release_memory()
    pieces = group.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    piece_indices, piece_offsets, lengths = np.array(
        trim_overflow(pieces["length"].to_pylist(), capacity, trims)
    ).T
    seq_indices, seq_offsets = np.empty((2, len(piece_indices)), np.int64)
    for seq_idx, members in enumerate(pack_windows(lengths.tolist(), capacity)):
        seq_indices[members], seq_offsets[members] = (
            seq_idx,
            lengths_to_offsets(lengths[members])[:-1],
        )
    # Segments are sorted in piece order, so the token buffer can be reused with new offsets.
    token_buffer, _ = flatten_binary_array(pieces["ids"].combine_chunks())
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices] + piece_offsets,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
            "ids": build_binary_array(
                token_buffer, lengths_to_offsets(lengths * ID_BYTES)
            ),
            "sequence_id": (pieces["group"][0].as_py() << 32) + seq_indices,
            "offset": seq_offsets,
        }
    )
