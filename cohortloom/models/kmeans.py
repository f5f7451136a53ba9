"""Reproducible k-means on standardized columns.

Spark ML uses a single initialization that depends on partitioning. This module runs multiple
initializations over all rows, sharing one aggregation per iteration and collecting only the
centres. Initial centres are sampled by hash, so they are independent of partitioning.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, max_by, sqrt

from cohortloom.functions.names import quoted
from cohortloom.models.newton import ConvergenceError
from cohortloom.models.scaling import Scale, number
from cohortloom.sources.workspace import cached, materialize

NUM_INITS = 16
# A run has converged when at most this fraction of the rows would change cluster.
CONVERGENCE_TOLERANCE = 0.003
MAX_PASSES = 500


class Clustering(NamedTuple):
    """The centres used for assignment, the resulting cluster means and the sum of squared errors."""

    assigning: np.ndarray
    means: np.ndarray
    cost: float


def _centres_sql(centres: np.ndarray) -> str:
    """Build a flat SQL array of the coordinates of all centres."""
    return f"CAST(split('{' '.join(map(repr, centres.ravel().tolist()))}', ' ') AS ARRAY<DOUBLE>)"


def _distance_sql(axes: Sequence[str], centres: str, place: int | str) -> str:
    diffs = (
        f"({axis} - {centres}[{place} * {len(axes)} + {i}])"
        for i, axis in enumerate(axes)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _distances_sql(axes: Sequence[str], centres: str, k: int) -> str:
    return f"array({', '.join(_distance_sql(axes, centres, i) for i in range(k))})"


def _argmin_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _replicate_per_init(
    points: DataFrame, **centres: Mapping[int, np.ndarray]
) -> DataFrame:
    """Replicate each point per initialization (``start``), adding a centres column per keyword."""
    init_fields = (
        ", ".join(
            f"{_centres_sql(by_init[init_id])} AS {name}"
            for name, by_init in centres.items()
        )
        + f", {init_id} AS start"
        for init_id in centres["now"]
    )
    return points.selectExpr(
        "*", f"inline(array({', '.join(map('struct({})'.format, init_fields))}))"
    )


def init_centres(
    points: DataFrame, axes: Sequence[str], k: int
) -> dict[int, np.ndarray]:
    """Choose the centres for each initialization using k-means++.

    Points are weighted by squared distance to the nearest chosen centre. Weighted sampling picks
    the point with the highest ratio of weight to an independent exponential variate.
    """
    centres = {init_id: np.empty((0, len(axes))) for init_id in range(NUM_INITS)}
    for n_chosen in range(k):
        weight = "1"
        candidates = points.selectExpr(
            "*", f"explode(sequence(0, {NUM_INITS - 1})) AS start"
        )
        if n_chosen:
            weight = f"array_min({_distances_sql(axes, 'now', n_chosen)})"
            candidates = _replicate_per_init(points, now=centres)
        uniform = f"(shiftrightunsigned(xxhash64(seed, start, {n_chosen}), 12) + 0.5D) / {number(2**52)}"
        sampled_point = max_by(
            array(*axes), expr(f"copies * {weight} / -ln({uniform})")
        )
        for init_id, point in candidates.groupBy("start").agg(sampled_point).collect():
            centres[init_id] = np.vstack([centres[init_id], point])
    return centres


def refine_centres(
    points: DataFrame, axes: Sequence[str], initial_centres: Mapping[int, np.ndarray]
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm for all initializations at once, weighting points by ``copies``."""
    k = len(initial_centres[0])
    current = dict(initial_centres)
    previous = dict(initial_centres)
    converged, inits_at_means = {}, set()
    for _ in range(MAX_PASSES):
        clusters = (
            _replicate_per_init(points, now=current, before=previous)
            .selectExpr("*", f"{_distances_sql(axes, 'now', k)} AS to_now")
            .selectExpr("*", f"{_distances_sql(axes, 'before', k)} AS to_old")
            .selectExpr(
                "*",
                f"{_argmin_sql('to_now')} AS place",
                f"{_argmin_sql('to_old')} AS was",
            )
            .groupBy("start", "place")
            .agg(
                expr(
                    f"array({', '.join(f'sum(copies * {axis})' for axis in axes)}) AS sums"
                ),
                expr("sum(copies) AS n"),
                expr("sum(if(place = was, 0, copies)) AS moved"),
                expr("sum(copies * to_now[was]) AS cost"),
            )
            .collect()
        )
        for init_id, centres in list(current.items()):
            init_clusters = [
                cluster for cluster in clusters if cluster.start == init_id
            ]
            n, n_reassigned, cost = np.sum(
                [(c.n, c.moved, c.cost) for c in init_clusters], axis=0
            )
            if init_id in inits_at_means and n_reassigned <= CONVERGENCE_TOLERANCE * n:
                converged[init_id] = Clustering(
                    previous[init_id], current.pop(init_id), cost
                )
                continue
            previous[init_id], current[init_id] = centres, centres.copy()
            for cluster in init_clusters:
                current[init_id][cluster.place] = np.divide(cluster.sums, cluster.n)
            inits_at_means.add(init_id)
            if empty_ids := set(range(k)) - {
                cluster.place for cluster in init_clusters
            }:
                current[init_id][min(empty_ids)] = _find_farthest_point(
                    points, axes, current[init_id]
                )
                inits_at_means.remove(init_id)
        if not current:
            return converged
    raise ConvergenceError(f"k-means has not settled after {MAX_PASSES} passes")


def _find_farthest_point(
    points: DataFrame, axes: Sequence[str], centres: np.ndarray
) -> Sequence[float]:
    """Return the point farthest from its nearest centre, used to reinitialize an empty cluster."""
    min_distance = expr(
        f"array_min({_distances_sql(axes, _centres_sql(centres), len(centres))})"
    )
    return points.orderBy(min_distance.desc(), *axes).select(*axes).first()


def cluster_rows(
    df: DataFrame, ids: Sequence[str], feature_cols: Sequence[str], k: int
) -> DataFrame:
    """Assign the rows with no missing features to ``k`` clusters.

    Returns ``ids``, a zero-based ``cluster_id`` ordered by ascending mean of the first feature,
    and the ``distance`` to the cluster mean in standard deviations. There are fewer than ``k``
    clusters only if there are fewer than ``k`` distinct points.
    """
    complete_df = materialize(
        df.select(*ids, *feature_cols).dropna(subset=list(feature_cols))
    )
    scale = Scale.of(complete_df, feature_cols)
    if scale.n == 0:
        return complete_df.selectExpr(*ids, "0 AS cluster_id", "0D AS distance")

    # Hash the raw values, since the low-order bits of a z-score depend on summation order.
    axes = scale.axes()
    seed = f"xxhash64({', '.join(map(quoted, feature_cols))}) AS seed"
    distinct_df = complete_df.groupBy(*feature_cols).agg(count("*").alias("_copies"))
    points = materialize(
        distinct_df.selectExpr(*scale.scores(), "_copies AS copies", seed)
    )
    with cached(points):
        k = min(k, points.count())
        results = refine_centres(points, axes, init_centres(points, axes, k))
    best = results[
        min(sorted(results), key=lambda init_id: float(f"{results[init_id].cost:.9g}"))
    ]

    cluster_ids = np.argsort(np.lexsort(best.means.T[::-1]))
    squared_distance = expr(_distance_sql(axes, _centres_sql(best.means), "_place"))
    return (
        complete_df.selectExpr(*ids, *scale.scores())
        .withColumn(
            "_distances", expr(_distances_sql(axes, _centres_sql(best.assigning), k))
        )
        .withColumn("_place", expr(_argmin_sql("_distances")))
        .select(
            *ids,
            lit(cluster_ids.tolist())[col("_place")].alias("cluster_id"),
            sqrt(squared_distance).alias("distance"),
        )
    )
