"""Reachability in directed graphs stored as edge tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cohortloom.operators.joins import broadcast_if_small
from cohortloom.sources.workspace import materialize

# The stride grows only while an iteration averages fewer paths per new pair than this.
_PATHS_PER_PAIR = 4


def shortest_hops(
    edges: DataFrame, graph_keys: Sequence[str], source: str, target: str
) -> DataFrame:
    """Return the shortest path length, in ``hops``, for every reachable pair of distinct nodes.

    ``graph_keys`` names the columns that identify each graph. Cycles are supported and there is
    no depth limit.

    Once all pairs up to some depth are known, every longer shortest path is a path of exactly that
    depth followed by another shortest path. Each iteration extends the frontier by known paths of
    up to ``stride`` hops. Doubling the stride traverses a chain of n edges in log n iterations. In
    dense graphs, where many paths yield the same pair, the stride shrinks towards breadth-first
    search.
    """
    pair_keys = [*graph_keys, source, target]
    endpoints_differ = col(source) != col(target)
    layers = [
        materialize(
            edges.filter(endpoints_differ)
            .select(*pair_keys, lit(1).alias("hops"))
            .distinct()
        )
    ]
    depth = stride = 1
    while True:
        known_pairs_df = reduce(DataFrame.union, layers)
        frontier_df = layers[-1].filter(col("hops") == depth)
        frontier_df = frontier_df.select(*graph_keys, source, col(target).alias("_via"))
        extensions_df = known_pairs_df.filter(col("hops") <= stride).withColumnRenamed(
            source, "_via"
        )
        paths_df = frontier_df.join(extensions_df, [*graph_keys, "_via"]).filter(
            endpoints_differ
        )
        paths_df = paths_df.select(*pair_keys, (col("hops") + depth).alias("hops"))

        # Taking the minimum over candidate paths and known pairs also identifies the new pairs.
        # Only sources that are still in the frontier can produce any.
        active_sources_df = broadcast_if_small(
            frontier_df.select(*graph_keys, source).distinct()
        )
        active_pairs_df = known_pairs_df.join(
            active_sources_df, [*graph_keys, source], "semi"
        )
        is_new = col("hops") > depth
        observation = Observation()
        new_pairs_df = materialize(
            paths_df.union(active_pairs_df)
            .groupBy(*pair_keys)
            .agg(F.min("hops").alias("hops"), count_if(is_new).alias("_ways"))
            .observe(
                observation,
                count_if(is_new).alias("pairs"),
                F.sum("_ways").alias("ways"),
                F.max("hops").alias("deepest"),
            )
            .filter(is_new)
            .drop("_ways")
        )
        layers.append(new_pairs_df)
        metrics = observation.get
        depth += stride
        if metrics["deepest"] != depth:
            return known_pairs_df.union(new_pairs_df)
        is_sparse = metrics["ways"] < _PATHS_PER_PAIR * metrics["pairs"]
        stride = min(2 * stride, depth) if is_sparse else max(stride // 2, 1)
