"""Sample training texts without letting duplicates dominate the sample.

Texts are sampled by hash, so exact duplicates share one sample key, while near duplicates each have
their own. If a few near-duplicate clusters make up much of a sample, all but one text of each are
excluded across the whole corpus, and the corpus is resampled. Each round removes about a quarter of
a label's keys or more, so the number of extra rounds is logarithmic, and usually zero.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, create_map, explode, lit, xxhash64

from spendloom.llm import minhash
from spendloom.llm.texts import map_texts, to_utf8_bytes
from spendloom.operators.columns import create_literal_df
from spendloom.operators.ordering import top_n_per_group
from spendloom.session import materialize

# Sample fraction above which a cluster is large, and the limit for all large clusters combined.
_CROWD_SHARE, _TOLERATED_SHARE = 0.01, 0.25
_SAMPLE_KEY_COLUMNS = ["label", "draw"]


class _DuplicateCluster(NamedTuple):
    """A ``label``'s texts near the ``centre`` signature. ``leader`` is the retained text's hash."""

    label: object
    leader: int
    centre: np.ndarray
    size: int


def sampling_hash() -> Column:
    """Return the hash of ``text`` used for sampling, as ``draw``. Null text is treated as empty."""
    return xxhash64(to_utf8_bytes()).alias("draw")


def sample_diverse_texts(
    documents: DataFrame,
    sample_keys: DataFrame,
    sample_size: int,
    tokenize: Callable[[str], list[str]] = str.split,
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per label: ``label``, ``draw`` and binary ``text``.

    ``sample_keys`` is a materialized table of distinct (``label``, ``draw``) pairs, where ``draw``
    is the ``sampling_hash`` of a text in ``documents``. It must not be empty, and the caller must
    bound the number of labels. Each row also has its near-duplicate ``group`` within its label's
    sample, and the size of that group as ``copies``.
    """

    def compute_signature(text: bytes) -> bytes:
        return minhash.compute_signature(tokenize(text.decode(errors="replace")))

    texts = documents.select(sampling_hash(), to_utf8_bytes().alias("text"))
    while True:
        sample = materialize(
            texts.join(
                broadcast(_select_lowest_hashes(sample_keys, sample_size)), "draw"
            )
            .dropDuplicates(_SAMPLE_KEY_COLUMNS)
            .withColumn(
                "signature", map_texts(lambda: compute_signature, "binary", col("text"))
            )
        )
        signatures = sample.drop("text").toArrow().sort_by("draw")
        labels = signatures["label"].unique()
        label_samples = [
            _with_duplicate_groups(signatures.filter(pc.field("label") == label))
            for label in labels
        ]
        # A sample below the target size already has every text of its label, so needs no resampling.
        clusters = [
            cluster
            for table in label_samples
            if len(table) == sample_size
            for cluster in _find_large_clusters(table)
        ]
        if not clusters:
            break
        sample_keys = materialize(
            sample_keys.join(
                _find_redundant_sample_keys(texts, clusters, compute_signature),
                _SAMPLE_KEY_COLUMNS,
                "left_anti",
            )
        )
    memberships = (
        pa.concat_tables(label_samples).drop_columns("signature").combine_chunks()
    )
    memberships_df = broadcast(documents.sparkSession.createDataFrame(memberships))
    return sample.drop("signature").join(memberships_df, _SAMPLE_KEY_COLUMNS)


def _select_lowest_hashes(sample_keys: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` keys with the lowest hashes for each label.

    Hashes are uniform, so a prefilter leaves only a small multiple of ``sample_size`` to rank.
    """
    counts = sample_keys.groupBy("label").count().collect()
    fractions = create_map(
        *(
            lit(value)
            for label, count in counts
            for value in (label, (2 * sample_size + 64) / count)
        )
    )
    candidates = sample_keys.where(
        col("draw") / 2.0**64 + 0.5 <= fractions[col("label")]
    )
    return top_n_per_group(candidates, ["label"], ["draw"], sample_size, "rank").drop(
        "rank"
    )


def _with_duplicate_groups(label_sample: pa.Table) -> pa.Table:
    groups = minhash.cluster_near_duplicates(label_sample["signature"].to_pylist())
    group_sizes = np.bincount(groups)[groups]
    return label_sample.append_column("group", [groups]).append_column(
        "copies", [group_sizes]
    )


def _find_large_clusters(label_sample: pa.Table) -> list[_DuplicateCluster]:
    """Return the large clusters in one label's sample, or none if together they are within the limit."""
    signatures = minhash.to_signature_matrix(label_sample["signature"].to_pylist())
    groups = label_sample["group"].to_numpy()
    clusters = []
    for group in np.flatnonzero(
        np.bincount(groups) > _CROWD_SHARE * len(label_sample)
    ).tolist():
        members = signatures[groups == group]
        centre = minhash.consensus_signature(members)
        size = int(minhash.near_duplicate_mask(members, centre).sum())
        clusters.append(
            _DuplicateCluster(
                *(label_sample[name][group].as_py() for name in _SAMPLE_KEY_COLUMNS),
                centre,
                size
            )
        )
    num_redundant = sum(cluster.size - 1 for cluster in clusters)
    return clusters if num_redundant > _TOLERATED_SHARE * len(label_sample) else []


def _find_redundant_sample_keys(
    texts: DataFrame,
    clusters: list[_DuplicateCluster],
    compute_signature: Callable[[bytes], bytes],
) -> DataFrame:
    """Return the sample keys of all corpus texts that match a cluster, except for its ``leader``."""
    centres = np.stack([cluster.centre for cluster in clusters])

    def find_matching_clusters(text: bytes) -> list[int]:
        return np.flatnonzero(
            minhash.near_duplicate_mask(
                centres, minhash.to_signature_matrix([compute_signature(text)])
            )
        ).tolist()

    cluster_rows = (
        (cluster_id, cluster.label, cluster.leader)
        for cluster_id, cluster in enumerate(clusters)
    )
    clusters_df = create_literal_df(
        texts.sparkSession, ["crowd", "label", "leader"], cluster_rows
    )
    cluster_ids = map_texts(
        lambda: find_matching_clusters, "array<bigint>", col("text")
    )
    return (
        texts.select("draw", explode(cluster_ids).alias("crowd"))
        .join(broadcast(clusters_df), "crowd")
        .where("draw != leader")
        .select(_SAMPLE_KEY_COLUMNS)
        .distinct()
    )
