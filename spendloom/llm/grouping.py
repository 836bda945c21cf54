"""Cluster similar pairs into connected components without materializing all pairs in a cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from spendloom.operators.components import connected_components
from spendloom.operators.skew import HotKeys
from spendloom.session import materialize


class UnionFind:
    """Union-find over the rows of a tile. Reduces any number of edges to one per row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.root[left] != self.root[right]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.apart(left, right)).any():
            left = self.root[left[is_disjoint]]
            right = self.root[right[is_disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


def replicate_to_tile_pairs(df: DataFrame, num_tiles: Column) -> DataFrame:
    """Hash-partition rows into tiles by ``node`` and replicate each to every pair with its tile.

    Adds ``tile``, ``low`` and ``high`` columns. Rows from different tiles appear together in exactly
    one tile pair, and rows from the same tile are compared when that tile is paired with itself.
    """
    tiled = df.withColumn("tile", pmod(F.hash("node"), num_tiles).cast("int"))
    paired = tiled.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    return paired.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    ).drop("other")


def with_component_label(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add a ``component`` label shared by rows whose ``node`` is equal or connected by (a, b) edges."""
    labelled = HotKeys.find(df, "node").join(
        df, connected_components(edges), [id_column]
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum ID in each component. Rows with a null node are singletons."""
    members = materialize(with_component_label(df, edges, id_column))
    # Materialize because Spark cannot split a skewed join that directly follows an aggregation.
    min_ids = materialize(
        members.groupBy("component")
        .agg(F.min(id_column).alias("component_id"), count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    return (
        HotKeys.find(members, "component")
        .join(members, min_ids, [id_column])
        .withColumn("component_id", coalesce("component_id", id_column))
        .drop("component")
    )
