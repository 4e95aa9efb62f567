"""Weighted 2D k-means that needs few passes over the data.

Initial centres are fitted to a grid aggregate whose size is bounded regardless of the point count.
Lloyd's algorithm then refines them on the full dataset, usually in one or two iterations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asinh,
    col,
    floor,
    from_json,
    lit,
    struct,
    transform,
)

# Cells grow with distance from the median, so outliers do not reduce resolution for most points.
# The grid has at most 2 * 12 * asinh(1e4) + 2 < 240 cells per axis.
_CELLS_PER_SPREAD = 12
_MAX_RANGE_IN_SPREADS = 1e4
_NUM_RESTARTS = 8


def fit_weighted_kmeans(
    points: DataFrame, k: int, tolerance: float = 0.002
) -> np.ndarray:
    """Fit up to ``k`` centres to the distinct ``points(x, y, weight)``, one per array row.

    Converges when another centroid update would reduce the cost (the sum of weighted squared
    distances) by a fraction of at most ``tolerance``. Scans ``points`` multiple times.
    """
    sample = points.select("x", "y").limit(k + 1).collect()
    if len(sample) <= k:
        return np.array(sorted(sample), dtype=float).reshape(-1, 2)

    centres = _fit_grid_kmeans(_aggregate_to_grid(points), k)
    while True:
        means, cost_reduction, cost = _lloyd_step(points, centres)
        if len(means) < k:
            centres = np.vstack([means, _find_highest_cost_point(points, means)])
        elif cost_reduction > tolerance * cost:
            centres = means
        else:
            return centres[np.lexsort(centres.T)]


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the centre nearest to the ``x`` and ``y`` columns as a struct.

    Its fields are ``cost`` (squared distance), ``number`` (cluster index), ``x`` and ``y``.
    """
    candidates = from_json(lit(str(centres.tolist())), "array<array<double>>")

    def score_centre(centre: Column, cluster_id: Column) -> Column:
        dx = col("x") - centre[0]
        dy = col("y") - centre[1]
        return struct(
            (dx * dx + dy * dy).alias("cost"),
            cluster_id.alias("number"),
            centre[0].alias("x"),
            centre[1].alias("y"),
        )

    return array_min(transform(candidates, score_centre))


def _weighted_mean() -> list[Column]:
    total = F.sum("weight")
    means = [
        (F.sum(col(axis) * col("weight")) / total).alias(axis) for axis in ("x", "y")
    ]
    return [*means, total.alias("weight")]


def _lloyd_step(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the means of non-empty clusters, the resulting cost reduction and the current cost."""
    cost = F.sum(col("centre.cost") * col("weight"))
    assigned_df = points.withColumn("centre", nearest_centre(centres))
    cluster_stats_df = assigned_df.groupBy("centre.number").agg(*_weighted_mean(), cost)
    stats = np.array(sorted(cluster_stats_df.collect()), dtype=float)
    cluster_ids = stats[:, 0].astype(int)
    means = stats[:, 1:3]
    weights = stats[:, 3]
    return (
        means,
        weights @ ((means - centres[cluster_ids]) ** 2).sum(axis=1),
        stats[:, 4].sum(),
    )


def _find_highest_cost_point(
    points: DataFrame, centres: np.ndarray
) -> tuple[float, float]:
    cost = nearest_centre(centres)["cost"] * col("weight")
    return tuple(points.orderBy(cost.desc(), "x", "y").select("x", "y").first())


def _aggregate_to_grid(points: DataFrame) -> np.ndarray:
    """Return the weighted centroid and total weight of each non-empty grid cell."""
    quantiles = points.approxQuantile(["x", "y"], [0.0, 0.25, 0.5, 0.75, 1.0], 0.001)
    spread = max(
        max((q3 - q1) / 2, (max_value - min_value) / _MAX_RANGE_IN_SPREADS)
        for min_value, q1, _, q3, max_value in quantiles
    )
    cell_keys = [
        floor(asinh((col(axis) - median) / spread) * _CELLS_PER_SPREAD)
        for axis, (_, _, median, _, _) in zip(("x", "y"), quantiles, strict=True)
    ]
    cells = points.groupBy(*cell_keys).agg(*_weighted_mean()).select("x", "y", "weight")
    return np.array(sorted(cells.collect()), dtype=float)


def _fit_grid_kmeans(cells: np.ndarray, k: int) -> np.ndarray:
    """Run k-means++ on the grid cells several times and return the lowest-cost centres."""
    positions, weights = cells[:, :2], cells[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centres[:, 0]) ** 2 + (
            positions[:, 1:] - centres[:, 1]
        ) ** 2

    def fit() -> tuple[float, np.ndarray]:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(positions, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        prev_cost = np.inf
        while True:
            distances = squared_distances(centres)
            cost = weights @ distances.min(axis=1)
            if cost >= 0.9999 * prev_cost:
                return cost, centres
            membership = np.eye(len(centres))[distances.argmin(axis=1)].T * weights
            membership = membership[membership.any(axis=1)]
            centres = membership @ positions / membership.sum(axis=1, keepdims=True)
            prev_cost = cost

    return min((fit() for _ in range(_NUM_RESTARTS)), key=lambda result: result[0])[1]
