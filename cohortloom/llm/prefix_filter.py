"""Generate candidate groups from each set's rarest items, so every similar pair shares a group.

This is the prefix filter with the positional and length filters of PPJoin (Xiao, Wang, Lin and Yu,
WWW 2008), applied to whole groups to avoid enumerating pairs. With items in a global order, rarest
first, the overlap of two sets is bounded by the length of either suffix starting at their first
common item. Each item of a set therefore bounds the size of a similar set first matched on it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from cohortloom.operators.joins import join_on
from cohortloom.sources.workspace import materialize_with_metrics

# Relative tolerance on the bounds, so rounding cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-9


def _extract_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix items, with the ``largest`` set size that can first match on each."""
    items = sets.select(
        "node", "root", F.size("items").alias("size"), explode("items").alias("item")
    )
    cross_component_items = (
        items.groupBy("item")
        .agg(
            count("*").alias("holders"),
            (F.min("root") < F.max("root")).alias("crosses"),
        )
        .filter("crosses")
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "item")
    )
    return (
        join_on(items, cross_component_items, ["item"], "inner")
        .withColumn(
            "largest",
            suffix_length * (1 + 1 / threshold) * (1 + _EPSILON) - col("size"),
        )
        .filter(col("largest") >= threshold * col("size"))
        .select("item", "node", "root", "size", "largest")
    )


def find_candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(leader, node)`` rows where similar sets in different components share a leader.

    ``sets`` has a unique ``node``, the ``root`` of its component, and an array of distinct
    ``items``. Two sets are similar if their Jaccard similarity is at least ``threshold``. Pages
    sharing a template are grouped by their variable content, so rarer content gives smaller groups.
    """
    prefixes, _ = materialize_with_metrics(_extract_prefixes(sets, threshold))
    size = col("size")
    max_match_size = col("largest")
    # The smaller set of a pair is always within its own size bound, so only such sets seed a group.
    groups = (
        prefixes.filter(size <= max_match_size)
        .groupBy("item")
        .agg(
            F.min("node").alias("leader"),
            F.min(size).alias("low"),
            F.max(max_match_size).alias("high"),
        )
    )
    within_size_bounds = (col("low") <= max_match_size) & (size <= col("high"))
    members = join_on(prefixes, groups, ["item"], "inner").filter(within_size_bounds)
    group_flags = members.groupBy("item").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    members = join_on(members, group_flags.filter("mixed"), ["item"], "left_semi")
    return members.select("leader", "node").distinct()
