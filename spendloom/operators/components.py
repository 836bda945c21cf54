"""Connected components, and the vendor families and order groups built on them.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node is merged into the lowest-hash node among itself and its neighbours.
Each iteration removes a constant fraction of the nodes regardless of graph shape, so even long
chains converge in a logarithmic number of iterations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from spendloom.functions.money import total
from spendloom.operators.skew import HotKeys, get_hot_key_threshold
from spendloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another in ``edges`` (columns a, b).

    The label is the ID of an arbitrary node in the component. Contraction repeats until no edges
    remain.
    """
    graph, iterations = _Links.of(edges), []
    while graph.count:
        leaders = materialize(graph.leaders(seed=len(iterations)))
        iterations.append((leaders, graph.count))
        graph = graph.between(leaders)

    labels = graph.rows.selectExpr("node", "neighbour AS component").where("false")
    for leaders, edge_count in reversed(iterations):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labelled = _find_hot_nodes(leaders, "leader", edge_count).join(
            leaders, leader_labels, ["node"]
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return materialize(labels)


def build_vendor_families(raw_lines: DataFrame) -> DataFrame:
    """Return each vendor's family with its size and spend, treating ownership as undirected edges."""
    edges = materialize(
        raw_lines.groupBy(expr("vendor_id AS a"), expr("ultimate_vendor_id AS b")).agg(
            expr("sum(po_value_usd) AS value")
        )
    )
    vendors = (
        edges.selectExpr("stack(2, a, value, b, NULL) AS (node, value)")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("sum(value) AS value"))
    )
    members = vendors.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    families = members.groupBy("component").agg(
        expr("min(node) AS family_id"),
        expr("count(*) AS family_size"),
        total("value").alias("family_value"),
    )
    return (
        HotKeys.find(members, "component")
        .join(members, families, ["node"], "inner")
        .selectExpr("node AS vendor_id", "family_id", "family_size", "family_value")
    )


def build_order_groups(lines: DataFrame) -> DataFrame:
    """Group orders connected by shared requisitions, adding each group's size and value.

    The graph is bipartite, so a requisition spanning many orders adds one edge per order rather
    than one per pair of orders.
    """
    edges = materialize(
        lines.where("pr_number != ''")
        .groupBy(expr("'o' || po_number AS a"), expr("'r' || pr_number AS b"))
        .agg(expr("sum(po_value_usd) AS value"))
    )
    labels = connected_components(edges)
    order_values = edges.groupBy(expr("a AS node")).agg(expr("sum(value) AS value"))
    members = labels.selectExpr(
        "*", "if(node LIKE 'o%', substr(node, 2), NULL) AS po_number"
    )
    groups = (
        members.join(order_values, "node", "left")
        .groupBy("component")
        .agg(
            expr("min(po_number) AS group_id"),
            expr("count(po_number) AS group_orders"),
            expr("count_if(po_number IS NULL) AS group_requisitions"),
            total("value").alias("group_value"),
        )
    )
    return (
        HotKeys.find(labels, "component")
        .join(members.where("po_number IS NOT NULL"), groups, ["node"], "inner")
        .select(
            "po_number", "group_id", "group_orders", "group_requisitions", "group_value"
        )
    )


@dataclass(frozen=True)
class _Links:
    """A materialized, deduplicated list of undirected edges, with ``node`` < ``neighbour``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, edges: DataFrame) -> "_Links":
        normalized = edges.where("a != b").selectExpr(
            "least(a, b) node", "greatest(a, b) neighbour"
        )
        distinct_edges = materialize(normalized.distinct())
        return cls(distinct_edges, distinct_edges.count())

    def leaders(self, seed: int) -> DataFrame:
        """Map each node to its ``leader``, the lowest-hash node among itself and its neighbours."""
        min_hash_node = (
            f"if(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour)"
        )
        return (
            self.rows.selectExpr(
                f"{min_hash_node} AS leader", "array(node, neighbour) AS ends"
            )
            .selectExpr("explode(ends) AS node", "leader")
            .groupBy("node")
            .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
        )

    def between(self, leaders: DataFrame) -> "_Links":
        """Contract the graph by replacing each endpoint with its leader and dropping self-loops."""
        edges = self.rows
        for endpoint, alias in (("node", "a"), ("neighbour", "b")):
            leader_lookup = leaders.selectExpr(
                f"node AS {endpoint}", f"leader AS {alias}"
            )
            hot_nodes = _find_hot_nodes(self.rows, endpoint, self.count)
            edges = hot_nodes.join(edges, leader_lookup, ["node", "neighbour"], "inner")
        return _Links.of(edges)


def _find_hot_nodes(df: DataFrame, column: str, edge_count: int) -> HotKeys:
    """Find the hot keys in ``column``, skipping the scan if the graph is too small to have any."""
    is_small = edge_count <= get_hot_key_threshold(df.sparkSession)
    return HotKeys(column) if is_small else HotKeys.find(df, column)
