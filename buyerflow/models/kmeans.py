"""k-means clustering that converges in a few passes over the data.

Random restarts on the full table would take hundreds of passes. Instead, one pass aggregates it
into a coarse grid, the restarts run on that grid, and the best result initializes Lloyd's algorithm
on Spark. (MLlib's estimator does not accept initial centres.)
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerflow.functions.aggregates import count_where

log = logging.getLogger(__name__)

Centres = list[list[float]]

STARTS = 20
# Lloyd's algorithm always converges, quickly if well initialized. Hitting this limit is an error.
MAX_PASSES = 500
# Converged once at most this fraction of rows would be reassigned to another cluster.
MAX_REASSIGNED_FRACTION = 0.005

# Bins are a third of a standard deviation wide at the mean and widen away from it. Z-scores are
# bounded by the square root of the row count, so a trillion rows give under 170 bins per feature.
_GRID_CELL = "floor(6 * asinh({} / 2))"


def standardize(df: DataFrame, features: dict[str, str]) -> DataFrame:
    """Add each SQL expression under its name, scaled to mean 0 and variance 1; 0 if constant."""
    moments_sql = "array(avg({0}), if(min({0}) < max({0}), stddev_pop({0}), 0))".format
    moments = df.selectExpr(*map(moments_sql, features.values())).first()
    scaled_exprs = (
        f"({feature} - {mean}D) / {stddev}D AS {name}" if stddev else f"0D AS {name}"
        for (name, feature), (mean, stddev) in zip(features.items(), moments)
    )
    return df.selectExpr("*", *scaled_exprs)


def with_clusters(points: DataFrame, features: list[str], k: int) -> DataFrame:
    """Add a `cluster` id from 0 to `k` - 1, using a small set of standardized feature columns."""
    centres = _init_centres(points, features, k)
    prev_centres = None
    for iteration in range(1, MAX_PASSES + 1):
        means, reassigned_fraction = _run_lloyd_iteration(
            points, features, centres, prev_centres
        )
        if len(means) < k and (outlier := _farthest_point(points, features, means)):
            centres, prev_centres = [*means, outlier], None
        elif (
            prev_centres is not None and reassigned_fraction <= MAX_REASSIGNED_FRACTION
        ):
            log.info("k-means converged in %d passes", iteration)
            return points.withColumn(
                "cluster", F.expr(_nearest_centre_sql(features, prev_centres))
            )
        else:
            centres, prev_centres = means, (
                centres if len(means) == len(centres) else None
            )
    raise RuntimeError(f"k-means has not converged after {MAX_PASSES} passes")


def _squared_distances_sql(features: list[str], centres: Centres) -> str:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"({f} - {c}D) * ({f} - {c}D)" for f, c in zip(features, centre)
        )

    return f"array({', '.join(map(squared_distance_sql, centres)) or '0D'})"


def _nearest_centre_sql(features: list[str], centres: Centres) -> str:
    distances = _squared_distances_sql(features, centres)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _mean_point(features: list[str]) -> Column:
    return F.array(*map(F.avg, features)).alias("mean")


def _run_lloyd_iteration(
    points: DataFrame,
    features: list[str],
    centres: Centres,
    prev_centres: Centres | None,
) -> tuple[Centres, float]:
    """Return non-empty cluster means and the fraction of rows reassigned since `prev_centres`."""
    reassigned = (
        f"cluster <> {_nearest_centre_sql(features, prev_centres)}"
        if prev_centres
        else "false"
    )
    clusters = sorted(
        points.withColumn("cluster", F.expr(_nearest_centre_sql(features, centres)))
        .groupBy("cluster")
        .agg(
            _mean_point(features),
            F.count("*").alias("size"),
            count_where(reassigned, "moved"),
        )
        .collect()
    )
    n_rows = max(sum(cluster.size for cluster in clusters), 1)
    return [cluster.mean for cluster in clusters], sum(
        c.moved for c in clusters
    ) / n_rows


def _farthest_point(
    points: DataFrame, features: list[str], centres: Centres
) -> list[float] | None:
    """Return the farthest point to seed a new cluster, or None if every point is on a centre."""
    distance = F.expr(f"array_min({_squared_distances_sql(features, centres)})")
    return (
        points.filter(distance > 1e-24)
        .agg(F.max_by(F.array(*features), distance))
        .first()[0]
    )


def _init_centres(points: DataFrame, features: list[str], k: int) -> Centres:
    grid = points.groupBy(*(F.expr(_GRID_CELL.format(feature)) for feature in features))
    cells = sorted(
        grid.agg(_mean_point(features), F.count("*").alias("size")).collect()
    )
    if len(cells) <= k:
        return [cell.mean for cell in cells]
    cell_means = np.array([cell.mean for cell in cells])
    weights = np.array([cell.size for cell in cells], dtype=float)
    rng = np.random.default_rng(0)
    runs = (_weighted_kmeans(cell_means, weights, k, rng) for _ in range(STARTS))
    return min(runs, key=lambda run: run[0])[1].tolist()


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization, and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    centres, seed_weights = np.empty((0, points.shape[1])), weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(MAX_PASSES):
        membership = np.eye(k)[squared_distances(centres).argmin(axis=1)].T * weights
        sizes = membership.sum(axis=1, keepdims=True)
        means = np.divide(
            membership @ points, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return float(weights @ squared_distances(centres).min(axis=1)), centres
