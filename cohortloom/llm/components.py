"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from cohortloom.operators.joins import join_on
from cohortloom.sources.workspace import materialize_with_metrics


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, is_moved: Column
) -> tuple[DataFrame, int]:
    """Return deduplicated edges, oriented from larger to smaller node ID, and the number moved."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    distinct_edges = (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(is_moved).alias("moved"))
    )
    oriented_edges, metrics = materialize_with_metrics(
        distinct_edges, moved=count_if("moved")
    )
    return oriented_edges.drop("moved"), metrics["moved"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is its component's minimum ID.

    ``edges`` must have two integer columns. Each iteration applies pointer jumping: a node's edge
    to its smallest neighbour (its parent) advances to that neighbour's parent, and its remaining
    edges are reassigned to its parent. Path lengths halve on each iteration, the edge count never
    grows, and no step collects the neighbours of a high-degree node.
    """
    oriented_edges, n_moved = _orient_edges(
        edges.toDF("one", "other"), col("one"), col("other"), lit(True)
    )
    while n_moved:
        parents = oriented_edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.toDF("root", "above")
        joined_edges = join_on(
            oriented_edges.join(parents, "node"), root_parents, ["root"], "left"
        )
        root = col("root")
        parent = col("parent")
        new_dst = coalesce("above", "root")
        new_src = when(root == parent, col("node")).otherwise(parent)
        oriented_edges, n_moved = _orient_edges(
            joined_edges, new_src, new_dst, (root != parent) | (root != new_dst)
        )
    return oriented_edges


def update_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge ``new_edges`` into ``components``, iterating only over edges between components."""
    edges_with_roots = (
        new_edges.toDF("one", "other")
        .join(components.toDF("one", "one_root"), "one", "left")
        .join(components.toDF("other", "other_root"), "other", "left")
    )
    merged_roots = connected_components(
        edges_with_roots.selectExpr("nvl(one_root, one)", "nvl(other_root, other)")
    )
    members = components.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return merged_roots.union(members.selectExpr("node", "nvl(new_root, root)"))
