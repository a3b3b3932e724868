"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.joins import null_safe_join
from ratehouse.session import materialize_to_parquet


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (``node``, ``parent``) connecting all nodes with the same non-null ``value_col``.

    Each node links to the minimum node with its value, so n nodes give n - 1 edges, not all pairs.
    """
    node_values = (
        df.select(F.col(node_col).alias("node"), F.col(value_col).alias("value"))
        .dropna()
        .distinct()
    )
    min_nodes = node_values.groupBy("value").agg(F.min("node").alias("parent"))
    return _distinct_edges(null_safe_join(node_values, min_nodes, ["value"]))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its component."""
    oriented_edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    forest = materialize_to_parquet(_distinct_edges(oriented_edges))
    while not _is_star_forest(forest):
        forest = materialize_to_parquet(_small_star(_large_star(forest)))
    return forest.withColumnRenamed("parent", "root")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("node") != F.col("parent"))
        .select("node", "parent")
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    relinked = null_safe_join(edges, min_parents, ["parent"])
    return relinked.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    parent = F.col("parent")
    min_parent = F.col("lowest")
    relinked = null_safe_join(edges, _min_parents(edges), ["node"]).select(
        F.when(parent == min_parent, F.col("node")).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == 0).alias("has_parent")
    )
    return degrees.filter(F.col("has_parent") & (F.col("degree") > 1)).isEmpty()
