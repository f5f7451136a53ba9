"""Pairwise column statistics.

Each task aggregates its partition into one NumPy matrix and emits a partial result per pair,
which Spark then merges. This avoids exploding the data to one row per input row and pair.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt, try_divide

from cohortloom.functions.names import column, string_array_literal
from cohortloom.sources.workspace import materialize

_MOMENTS = ("n", "mean_a", "mean_b", "scatter_a", "scatter_b", "scatter_ab")


def _compute_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``_MOMENTS`` over the positions where neither array is NaN."""
    valid_mask = ~(np.isnan(a) | np.isnan(b))
    if not valid_mask.any():
        return np.zeros(len(_MOMENTS))
    a, b = a[valid_mask], b[valid_mask]
    # Shift by the first value so that a constant column has a scatter of exactly 0.
    mean_a = a[0] + (a - a[0]).mean()
    mean_b = b[0] + (b - b[0]).mean()
    a, b = a - mean_a, b - mean_b
    return np.array([len(a), mean_a, mean_b, a @ a, b @ b, a @ b])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two matrices of ``_MOMENTS``, one column per pair (Chan, Golub and LeVeque, 1979)."""
    n = left[0] + right[0]
    weight = right[0] / np.maximum(n, 1)
    diff_a, diff_b = right[1:3] - left[1:3]
    correction = (
        left[0] * weight * np.array([diff_a * diff_a, diff_b * diff_b, diff_a * diff_b])
    )
    means = left[1:3] + weight * np.array([diff_a, diff_b])
    return np.vstack([n, means, left[3:] + right[3:] + correction])


def _pearson(moments: DataFrame) -> DataFrame:
    """Compute ``n`` and ``r`` per ``pair`` from one row of ``_MOMENTS`` per pair and partition."""
    pair_window = Window.partitionBy("pair")
    offsets = {
        f"offset_{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    n, (a, b) = col("n"), map(col, offsets)

    def merge_scatter(scatter_col: str, x: Column, y: Column) -> Column:
        return F.sum(col(scatter_col) + n * x * y) - F.sum(n * x) * F.sum(
            n * y
        ) / F.sum(n)

    denom = sqrt(merge_scatter("scatter_a", a, a)) * sqrt(
        merge_scatter("scatter_b", b, b)
    )
    return (
        moments.withColumns(offsets)
        .groupBy("pair")
        .agg(
            coalesce(F.sum(n), lit(0)).cast("bigint").alias("n"),
            try_divide(merge_scatter("scatter_ab", a, b), denom).alias("r"),
        )
    )


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of ``cols`` over its ``n`` pairwise-complete rows.

    ``variable_a`` sorts before ``variable_b``. ``r`` is null if either column is constant.
    """
    cols = sorted(cols)
    pairs = list(combinations(range(len(cols)), 2))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(_MOMENTS), len(pairs)))
        for batch in batches:
            values = [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            moments = np.column_stack(
                [_compute_moments(values[a], values[b]) for a, b in pairs]
            )
            totals = _merge_moments(totals, moments)
        yield pa.record_batch([np.arange(len(pairs)), *totals], ["pair", *_MOMENTS])

    numeric_df = df.select(*(column(name).cast("double") for name in cols))
    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)])
    # An empty input runs no tasks, but every pair must still appear in the output.
    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).toDF("pair")
    partial_moments = numeric_df.mapInArrow(aggregate_partition, schema).filter("n > 0")
    partial_moments = partial_moments.unionByName(all_pairs, allowMissingColumns=True)

    pair_index = col("pair").cast("int")
    return _pearson(partial_moments).select(
        string_array_literal(cols[a] for a, _ in pairs)[pair_index].alias("variable_a"),
        string_array_literal(cols[b] for _, b in pairs)[pair_index].alias("variable_b"),
        "n",
        "r",
    )


def co_occurrences(df: DataFrame, basket_col: str, items: Sequence[str]) -> DataFrame:
    """Count how often each pair of ``items`` occurs together in the array column ``basket_col``.

    Returns one row per observed pair, with ``item_a`` sorting before ``item_b``: ``n_both``,
    ``n_a``, ``n_b`` and ``lift``, the ratio of ``n_both`` to the count expected under independence.
    """
    items = sorted(items)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(items, pa.string())
        count_matrix = np.zeros((len(items), len(items)), dtype=np.int64)
        n_rows = 0
        for batch in batches:
            baskets = batch.column(0)
            item_indices = pc.index_in(pc.list_flatten(baskets), vocabulary)
            row_indices = pc.list_parent_indices(baskets).filter(
                item_indices.is_valid()
            )
            indicators = np.zeros((len(batch), len(items)))
            indicators[row_indices.to_numpy(), item_indices.drop_null().to_numpy()] = 1
            count_matrix += (indicators.T @ indicators).astype(np.int64)
            n_rows += len(batch)
        # The diagonal holds per-item counts. Append one more diagonal entry for the row count.
        count_matrix = np.pad(count_matrix, (0, 1))
        count_matrix[-1, -1] = n_rows
        a, b = np.nonzero(np.triu(count_matrix))
        yield pa.record_batch([a, b, count_matrix[a, b]], ["a", "b", "n_both"])

    counts = df.select(basket_col).mapInArrow(
        aggregate_partition, "a bigint, b bigint, n_both bigint"
    )
    counts = materialize(counts.groupBy("a", "b").agg(F.sum("n_both").alias("n_both")))
    diagonal = dict(counts.filter("a = b").select("a", "n_both").collect())
    *item_counts, n_rows = (diagonal.get(i, 0) for i in range(len(items) + 1))
    totals = expr(f"CAST(array({', '.join(map(str, item_counts))}) AS ARRAY<BIGINT>)")
    a = col("a").cast("int")
    b = col("b").cast("int")
    return counts.filter(a < b).select(
        string_array_literal(items)[a].alias("item_a"),
        string_array_literal(items)[b].alias("item_b"),
        "n_both",
        totals[a].alias("n_a"),
        totals[b].alias("n_b"),
        (col("n_both") * float(n_rows) / (totals[a].cast("double") * totals[b])).alias(
            "lift"
        ),
    )
