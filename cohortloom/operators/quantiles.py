"""Exact quantiles for arbitrarily large groups.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module
counts and ranks the values across the cluster, then looks up each quantile by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    try_divide,
    when,
)

from cohortloom.operators.reshape import to_long
from cohortloom.operators.sequences import OrderedGroups

# Outliers must exceed an IQR fence by more than this, to avoid false positives from rounding.
FENCE_TOLERANCE = 1e-9


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count and rank the distinct values of ``value_col`` per group, keeping a row for null.

    ``occurrences`` is the value's row count, ``last_rank`` is the ascending rank of its last
    occurrence, and ``ranked`` is the group's non-null count.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("occurrences"))
    non_null_n = when(col(value_col).isNotNull(), col("occurrences"))
    ordered = OrderedGroups.by_value(counts, group_cols, value_col)
    return ordered.with_running_sum(non_null_n, "last_rank", total="ranked")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a group of :func:`rank_values` output to the value at the 1-based ``rank``."""
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a group of :func:`rank_values` output to the mean of its middle value(s)."""
    lower_rank = expr("(ranked + 1) DIV 2")
    upper_rank = expr("ranked DIV 2 + 1")
    return (
        value_at_rank(value_col, lower_rank) + value_at_rank(value_col, upper_rank)
    ) / 2


def group_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute n, n_missing, mean, exact median, minimum and maximum of ``value_col`` per group."""
    n = F.max("ranked")
    return (
        rank_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            (F.sum("occurrences") - n).alias("n_missing"),
            try_divide(F.sum(col(value_col) * col("occurrences")), n).alias("mean"),
            median(value_col).alias("median"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
        )
    )


def find_iqr_outliers(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Find values more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Returns ``id_cols``, ``variable``, ``observed``, ``low_fence`` and ``high_fence``.
    """
    long_df = to_long(df, id_cols, "variable", "observed", cols).filter(
        "observed IS NOT NULL"
    )
    q1 = value_at_rank("observed", expr("(ranked + 3) DIV 4"))
    q3 = value_at_rank("observed", expr("(3 * ranked + 3) DIV 4"))
    margin = iqr_multiplier * (q3 - q1)
    fences = (
        rank_values(long_df, ["variable"], "observed")
        .groupBy("variable")
        .agg((q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence"))
    )
    observed = col("observed")
    excess = greatest(col("low_fence") - observed, observed - col("high_fence"))
    # Safe to broadcast: one row per selected column, regardless of input size.
    return (
        long_df.join(broadcast(fences), "variable")
        .filter(excess > FENCE_TOLERANCE)
        .select(*id_cols, "variable", "observed", "low_fence", "high_fence")
    )
