"""Cluster places by rating and exposure with k-means to validate the category thresholds."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.scoring.staging import read_staged_places
from platerank.sources.scratch import materialize
from platerank.sources.store import publish

NUM_SEGMENTS = 6

_FEATURE_COLUMNS = ("rating_z", "exposure_z")

# Stop iterating once at most this fraction of places would be reassigned. Every iteration until
# then reduces the within-cluster sum of squares, so convergence is guaranteed.
_CONVERGENCE_FRACTION = 0.005

# Centroids are initialized on a histogram with this many bins per standard deviation, clipped to
# this distance from the mean. It has at most 257 * 257 cells regardless of the number of places.
_BINS_PER_UNIT = 16
_HISTOGRAM_LIMIT = 8
_NUM_RESTARTS = 8
_ITERATIONS_PER_RESTART = 30


def standardize(places: DataFrame) -> DataFrame:
    """Return z-scores of rating and log review count for each place that has both."""
    features = places.filter("rating IS NOT NULL AND review_count >= 0").selectExpr(
        "place_id", "rating", "log10(review_count + 1D) AS exposure"
    )
    columns = ("rating", "exposure")
    # Use decimal sums because floating-point sums depend on row order.
    moments_sql = """struct(min({0}) < max({0}), count(*), sum(CAST({0} AS decimal(24, 20))),
                     sum(CAST({0} * {0} AS decimal(24, 20))))"""
    moments = features.selectExpr(*map(moments_sql.format, columns)).first()
    return features.selectExpr(
        "place_id", *(_z_score_sql(column, *m) for column, m in zip(columns, moments))
    )


def _z_score_sql(
    column: str, has_variance: bool, count: int, total: Decimal, sum_squares: Decimal
) -> str:
    variance = sum_squares / count - (total / count) ** 2 if has_variance else 0
    if variance <= 0:
        return f"0D AS {column}_z"
    return f"({column} - {float(total / count)}D) / {float(variance.sqrt())}D AS {column}_z"


def segment_places(places: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return z-scores and a ``segment`` for each place that has a rating and a review count.

    Segments are numbered by ascending rating.
    """
    points = standardize(places)
    weighted_points = materialize(points.groupBy(*_FEATURE_COLUMNS).count())
    centroids = _init_centroids(weighted_points, num_segments)
    while True:
        assignments = weighted_points.selectExpr(
            "*", f"{_nearest_centroid_sql(centroids)} AS segment"
        )
        new_centroids = centroids.copy()
        for row in segment_means(assignments, weight="count").collect():
            new_centroids[row.segment] = row.rating_z, row.exposure_z
        reassigned_fraction = f"sum(if(segment <> {_nearest_centroid_sql(new_centroids)}, count, 0)) / sum(count)"
        if (
            assignments.selectExpr(f"coalesce({reassigned_fraction}, 0)").first()[0]
            <= _CONVERGENCE_FRACTION
        ):
            break
        centroids = new_centroids
    return points.selectExpr("*", f"{_nearest_centroid_sql(centroids)} AS segment")


def segment_means(points: DataFrame, weight: str = "1") -> DataFrame:
    """Return each segment's centroid and place count."""
    return points.groupBy("segment").agg(
        *(
            expr(f"sum({z} * {weight}) / sum({weight}) AS {z}")
            for z in _FEATURE_COLUMNS
        ),
        expr(f"sum({weight}) AS places"),
    )


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    candidates = ", ".join(
        f"struct(pow(rating_z - {x:.9f}D, 2) + pow(exposure_z - {y:.9f}D, 2), {i} AS segment)"
        for i, (x, y) in enumerate(centroids)
    )
    return f"array_min(array({candidates})).segment"


def _init_centroids(weighted_points: DataFrame, num_segments: int) -> np.ndarray:
    """Return the best of several k-means++ runs on a histogram, to reduce Spark iterations."""
    clamped = (
        f"least(greatest({z}, -{_HISTOGRAM_LIMIT}), {_HISTOGRAM_LIMIT})"
        for z in _FEATURE_COLUMNS
    )
    bins = (expr(f"floor({z} * {_BINS_PER_UNIT})") for z in clamped)
    histogram = np.array(
        sorted(weighted_points.groupBy(*bins).sum("count").collect()), dtype=float
    )
    if not len(histogram):
        return np.zeros((1, 2))
    bin_centers = (histogram[:, :2] + 0.5) / _BINS_PER_UNIT
    weights = histogram[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bin_centers[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(bin_centers, 1, p=weights / weights.sum())
        while len(centroids) < min(num_segments, len(bin_centers)):
            costs = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(bin_centers, p=costs / costs.sum())]
            )
        for _ in range(_ITERATIONS_PER_RESTART):
            nearest = squared_distances(centroids).argmin(axis=1)
            for i in np.unique(nearest):
                centroids[i] = np.average(
                    bin_centers[nearest == i], axis=0, weights=weights[nearest == i]
                )
        return centroids

    best = min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
    return best[best[:, 0].argsort(kind="stable")]


@job
def place_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster rated places into six segments, and publish each segment's centroid and size."""
    segmented = segment_places(read_staged_places(spark, data_dir))
    publish(segment_means(segmented), out_dir, "segment_means")
    return segmented
