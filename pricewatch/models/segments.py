"""K-means segmentation of products by price level and rating."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    when,
)

from pricewatch.errors import PricewatchError
from pricewatch.operators.tallies import mean_price, mean_rating, aggregate_measures
from pricewatch.runtime.scratch import materialize

# Initial centroids are fitted on a histogram of at most (2 * _HISTOGRAM_BOUND / _BIN_WIDTH + 1) ** 2 bins.
_BIN_WIDTH = 0.1
_HISTOGRAM_BOUND = 8.0
_NUM_INITS = 8

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


class _GroupStats(NamedTuple):
    """The key, point count and mean feature vector of each group, sorted by key."""

    keys: list
    sizes: np.ndarray
    means: np.ndarray


def product_segments(listings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a ``segment`` to each priced and rated product, numbered from 1 by ascending price level.

    The features are the standardised log mean price and mean rating. Centroids are initialised from a histogram
    of bounded size, then Lloyd's algorithm runs over all products until almost none would be reassigned.
    """
    cleaned = listings.withColumn("price", when(col("price") > 0, col("price")))
    means = aggregate_measures(cleaned, "id_product").select(
        "id_product",
        mean_price().alias("mean_price"),
        mean_rating().alias("mean_rating"),
    )
    products = materialize(means.dropna())
    features = _standardise_features(products, log("mean_price"), col("mean_rating"))

    bin_key = array(
        *[
            floor(
                greatest(lit(-_HISTOGRAM_BOUND), least(lit(_HISTOGRAM_BOUND), feature))
                / _BIN_WIDTH
            )
            for feature in features
        ]
    )
    histogram = _collect_group_stats(products, bin_key, features)
    if not histogram.keys:
        return products.withColumn("segment", lit(1))

    centroids = _init_centroids(histogram.means, histogram.sizes, num_segments)
    for _ in range(_MAX_ITERATIONS):
        clusters = _collect_group_stats(
            products, _nearest_centroid_index(features, centroids), features
        )
        # Dropping the centroids of empty clusters does not reassign any product.
        cluster_index = _nearest_centroid_index(features, centroids[clusters.keys])
        centroids = clusters.means
        is_reassigned = (
            cluster_index != _nearest_centroid_index(features, centroids)
        ).cast("int")
        if products.agg(avg(is_reassigned)).first()[0] <= _CONVERGENCE_TOLERANCE:
            price_ranks = np.lexsort(clusters.means.T[::-1]).argsort() + 1
            return products.withColumn(
                "segment", lit(price_ranks.tolist())[cluster_index]
            )
    raise PricewatchError(
        f"The segments did not settle within {_MAX_ITERATIONS} passes"
    )


def _standardise_features(df: DataFrame, *features: Column) -> list[Column]:
    moments = df.agg(
        *[
            array(_round_aggregate(avg(feature)), _round_aggregate(stddev_pop(feature)))
            for feature in features
        ]
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _collect_group_stats(
    df: DataFrame, key: Column, features: list[Column]
) -> _GroupStats:
    feature_means = array(*[_round_aggregate(avg(feature)) for feature in features])
    rows = sorted(df.groupBy(key.alias("key")).agg(count("*"), feature_means).collect())
    return _GroupStats(
        [row[0] for row in rows],
        np.array([row[1] for row in rows]),
        np.array([row[2] for row in rows]),
    )


def _round_aggregate(aggregate: Column) -> Column:
    """Round off floating-point noise, which depends on summation order and could move a point across a boundary."""
    return F.round(aggregate, 10)


def _nearest_centroid_index(features: list[Column], centroids: np.ndarray) -> Column:
    x, y = features
    distances = [
        (x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centroids.tolist()
    ]
    return (array_position(array(*distances), array_min(array(*distances))) - 1).cast(
        "int"
    )


def _init_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs on the histogram, using a fixed seed."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def fit_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            labels, previous_centroids = (
                squared_distances(centroids).argmin(axis=1),
                centroids,
            )
            cluster_masks = [labels == label for label in np.unique(labels)]
            centroids = np.array(
                [
                    np.average(points[mask], axis=0, weights=weights[mask])
                    for mask in cluster_masks
                ]
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    return min(
        (fit_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
