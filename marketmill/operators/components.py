"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration roughly halves a
path, so a million-edge path takes about twenty iterations, versus a million for label propagation. A step needs
only each node's minimum neighbor, so no task ever holds the adjacency list of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.grouping import alias_columns, summarize
from marketmill.operators.joins import splittable_join
from marketmill.session import checkpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component."""
    oriented_edges = edges.select(
        *alias_columns(
            node=F.greatest(src_col, dst_col), root=F.least(src_col, dst_col)
        )
    )
    current_edges = checkpoint(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if that is smaller still."""
    min_neighbors = summarize(edges, F.col("node").alias("root"), lowest=F.min("root"))
    return splittable_join(edges, min_neighbors, "root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the minimum among them."""
    min_neighbors = summarize(edges, "node", lowest=F.min("root"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        splittable_join(edges, min_neighbors, "node")
        .select(*alias_columns(node=new_node, root=F.col("lowest")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_higher_end", "end")
    )
    degrees = summarize(
        endpoints, "end", links=F.count("*"), lower_neighbors=F.sum("is_higher_end")
    )
    return degrees.where(
        (F.col("lower_neighbors") > 0) & (F.col("links") > 1)
    ).isEmpty()
