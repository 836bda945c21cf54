"""Shuffle equal edges of a corpus into the same bucket, at about 12 bytes rather than one row each.

Each input slice packs its edges into packets, one per destination. If it wrote to every bucket
directly, packets would shrink to single edges as the corpus grows. The shuffle therefore runs in
hops with a bounded fan-out, and each later hop merges as many packets as it emits. This keeps the
packet size stable: one hop handles 6 GB of text, two handle 3 TB, and three over a petabyte.

Every hop also salts its hot edges, which bounds the occurrences of an edge that reach one bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, count, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spendloom.llm.texts import lengths_to_offsets, find_equal_runs, slice_batches
from spendloom.session import get_target_parallelism

_SLICE_BYTES, _BUCKET_BYTES = 2 << 20, 12 << 20
_MAX_FAN_OUT = 512
# An edge is hot if it occurs more often than this among the edges that are partitioned together.
_CROWD = 64

_PACKET_SCHEMA = "bucket bigint, documents bigint, places binary, edges binary"

BatchIterator = Iterator[pa.RecordBatch]


class Occurrences(NamedTuple):
    """Edge hashes and their locations, as int64 arrays. Equal edges share the same ``route`` hash.

    ``variant`` distinguishes different texts that have the same doc_id.
    """

    edge: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    position: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Occurrences"]) -> "Occurrences":
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, rows: np.ndarray | slice) -> "Occurrences":
        return Occurrences(*(column[rows] for column in self))


def aggregate_repeated_edges(
    texts: DataFrame,
    size: int,
    find_edges: Callable[[pa.RecordBatch], Occurrences],
    aggregate: Callable[[Occurrences], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``aggregate`` to each bucket's repeated edges. ``size`` is the total text size in bytes.

    A hot edge is salted into several edges. Each of them shares its first document with another, so
    every occurrence is still grouped with an earlier document if one exists.
    """
    num_partitions = get_target_parallelism(texts.sparkSession)
    num_buckets = max(num_partitions, ceil(size / _BUCKET_BYTES))
    hops = next(n for n in count(1) if _MAX_FAN_OUT**n >= num_buckets)
    fan_out = next(n for n in count(1) if n**hops >= num_buckets)

    # Sort so that a retried task reads its input in the same order and finds the same hot edges.
    packets = texts.sortWithinPartitions("doc_id", "variant").mapInArrow(
        partial(_route_first_hop, find_edges, fan_out, hops), _PACKET_SCHEMA
    )
    for hops_done in range(1, hops):
        splits_per_bucket = ceil(num_partitions / fan_out**hops_done)
        partition_id = col("bucket") * splits_per_bucket + pmod(
            F.hash("places"), lit(splits_per_bucket)
        )
        packets = (
            packets.repartitionById(num_partitions, partition_id.cast("int"))
            .sortWithinPartitions(packets.columns)
            .mapInArrow(
                partial(_route_next_hop, fan_out, hops - hops_done), _PACKET_SCHEMA
            )
        )

    def aggregate_buckets(batches: BatchIterator) -> BatchIterator:
        for _, bucket_packets in _group_by_bucket(batches):
            yield aggregate(_filter_repeated_edges(list(bucket_packets)))

    return (
        packets.repartitionById(num_partitions, col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(aggregate_buckets, schema)
    )


def _route_first_hop(
    find_edges: Callable, fan_out: int, hops: int, batches: BatchIterator
) -> BatchIterator:
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield from _partition_edges(find_edges(batch), 0, fan_out, hops)


def _route_next_hop(fan_out: int, hops: int, batches: BatchIterator) -> BatchIterator:
    for bucket, bucket_packets in _group_by_bucket(batches):
        for chunk in batched(bucket_packets, fan_out):
            yield from _partition_edges(
                Occurrences.joined(map(_deserialize_occurrences, chunk)),
                bucket,
                fan_out,
                hops,
            )


def _group_by_bucket(batches: BatchIterator) -> Iterator[tuple[int, Iterator[dict]]]:
    packets = (
        packet.as_py() for batch in batches for packet in batch.to_struct_array()
    )
    return groupby(packets, lambda packet: packet["bucket"])


def _partition_edges(
    occurrences: Occurrences, bucket: int, fan_out: int, hops: int
) -> BatchIterator:
    """Partition a bucket's edges by the next digit of their route, which has ``hops`` digits left."""
    if not len(occurrences.edge):
        return
    unsalted, salted = _split_hot_edges(occurrences)
    indices = np.concatenate((unsalted, salted))
    salt = np.repeat(
        [0, xxhash.xxh3_64_intdigest(occurrences.doc_id) >> 1],
        [len(unsalted), len(salted)],
    )
    route, digit = np.divmod(
        (occurrences.route[indices] + salt) % fan_out**hops, fan_out
    )
    order = np.argsort(digit.astype(np.uint16), kind="stable")
    packets = []
    for start, size in zip(*find_equal_runs(digit[order]), strict=True):
        members = order[start : start + size]
        part = occurrences.take(indices[members])
        packet = _serialize_occurrences(
            part._replace(edge=part.edge + salt[members], route=route[members])
        )
        packets.append({"bucket": bucket * fan_out + digit[members[0]], **packet})
    yield pa.RecordBatch.from_pylist(packets)


def _split_hot_edges(occurrences: Occurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the occurrences to emit unsalted, and of those to emit salted.

    All occurrences of a hot edge are salted, and only its first document also emits it unsalted.
    This avoids task skew even if a passage appears in a third of all documents.
    """
    order = np.argsort(occurrences.edge)
    starts, sizes = find_equal_runs(occurrences.edge[order])
    doc_id = occurrences.doc_id[order]
    is_hot, is_later = np.empty((2, len(order)), bool)
    is_hot[order] = np.repeat(sizes > _CROWD, sizes)
    is_later[order] = doc_id > np.repeat(np.minimum.reduceat(doc_id, starts), sizes)
    return np.flatnonzero(~(is_hot & is_later)), np.flatnonzero(is_hot)


def _serialize_occurrences(occurrences: Occurrences) -> dict:
    """Build a packet, run-length encoding documents and delta encoding ids and positions.

    Deltas compress well. Before compression the values are byte-shuffled: all first bytes, then all
    second bytes, and so on.
    """
    starts, sizes = find_equal_runs(occurrences.doc_id, occurrences.variant)
    position_deltas = np.diff(occurrences.position, prepend=0)
    position_deltas[starts] = occurrences.position[starts]
    doc_id_deltas = np.diff(occurrences.doc_id[starts], prepend=0)
    values = np.concatenate(
        (
            doc_id_deltas,
            occurrences.variant[starts],
            sizes,
            position_deltas,
            occurrences.route,
        )
    )
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return {
        "documents": len(starts),
        "places": pa.compress(byte_planes, "zstd", asbytes=True),
        "edges": occurrences.edge.tobytes(),
    }


def _deserialize_occurrences(packet: dict) -> Occurrences:
    edges = np.frombuffer(packet["edges"], np.int64)
    num_doc_values = 3 * packet["documents"]
    byte_planes = pa.decompress(
        packet["places"], 8 * (num_doc_values + 2 * len(edges)), "zstd"
    )
    values = (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(np.int64)
    )
    doc_id_deltas, variants, sizes = values[:num_doc_values].reshape(3, -1)
    position_deltas, routes = values[num_doc_values:].reshape(2, -1)
    prefix_sums = lengths_to_offsets(position_deltas)
    positions = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    doc_ids = np.repeat(np.cumsum(doc_id_deltas), sizes)
    return Occurrences(edges, routes, doc_ids, np.repeat(variants, sizes), positions)


def _filter_repeated_edges(packets: list[dict]) -> Occurrences:
    """The edges that occur more than once. Most do not, and their coordinates are never held."""
    edges = [np.frombuffer(packet["edges"], np.int64) for packet in packets]
    all_edges = np.concatenate(edges)
    order = np.argsort(all_edges)
    duplicate_indices = np.flatnonzero(np.diff(all_edges[order]) == 0)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    masks = np.split(
        is_repeated,
        np.cumsum([len(packet_edges) for packet_edges in edges[:-1]], dtype=np.int64),
    )
    pairs = zip(packets, masks, strict=True)
    return Occurrences.joined(
        _deserialize_occurrences(packet).take(mask) for packet, mask in pairs
    )
