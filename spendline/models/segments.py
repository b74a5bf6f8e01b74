"""Vendor segmentation by goods receipt rate and lead time."""

from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from spendline.functions.columns import all_not_null, percent, ratio
from spendline.operators.flow import order_lead_times
from spendline.sources.scratch import materialize

_FEATURES = ("gr_rate", "avg_lead_time")
_CELLS_PER_UNIT = 24
_NUM_RESTARTS = 30
_MAX_ITERATIONS = 50
_CENTRE_DECIMALS = 9
_CONVERGENCE_TOLERANCE = 1e-4
_COST_EPSILON = 1e-12


def vendor_segments(
    ekko: DataFrame, mseg: DataFrame, n_segments: int = 4, min_orders: int = 10
) -> DataFrame:
    """Cluster vendors by k-means on standardised receipt rate and lead time.

    Segment 0 has the shortest lead time. MLlib's k-means initialises from a sample that depends on
    the partitioning, so a new file layout would move vendors between segments. Instead, the initial
    centres come from a coarse density grid and are then refined in Spark over all vendors.
    """
    vendors = materialize(
        order_lead_times(ekko.filter(all_not_null("lifnr")), mseg)
        .groupBy("lifnr")
        .agg(
            count("*").alias("n_orders"),
            percent(count_if("has_gr"), count("*")).alias("gr_rate"),
            avg("lead_days").alias("avg_lead_time"),
        )
        .filter((col("n_orders") >= min_orders) & all_not_null("avg_lead_time"))
    )
    features = _standardise_features(vendors)
    centres = _refine_centres(
        vendors, features, _initial_centres(vendors, features, n_segments), n_segments
    )
    sorted_centres = centres[np.lexsort(centres.T)]
    return vendors.withColumn(
        "segment", _nearest_centre(features, sorted_centres)["segment"]
    )


def _standardise_features(vendors: DataFrame) -> list[Column]:
    stats = vendors.agg(
        *(
            struct(F.round(avg(name), 6), F.round(stddev_pop(name), 6))
            for name in _FEATURES
        )
    ).first()
    return [
        zeroifnull(ratio(col(name) - mean, lit(stddev)))
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]


def _nearest_centre(features: list[Column], centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its ``segment``."""

    def distance_to(segment: int, centre: list[float]) -> Column:
        distance = sum(
            (feature - coord) ** 2 for feature, coord in zip(features, centre)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(array(*starmap(distance_to, enumerate(centres.tolist()))))


def _refine_centres(
    vendors: DataFrame, features: list[Column], centres: np.ndarray, n_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all vendors, reseeding empty clusters from the farthest point."""
    prev_cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            vendors.withColumn("nearest", _nearest_centre(features, centres))
            .groupBy("nearest.segment")
            .agg(
                array(*map(avg, features)).alias("mean"),
                F.sum("nearest.distance").alias("cost"),
                F.max(array("nearest.distance", *features)).alias("worst"),
            )
            .collect()
        )
        cost = sum(cluster.cost for cluster in clusters)
        has_all_clusters = len(clusters) == n_segments
        if cost < _COST_EPSILON or (
            has_all_clusters and cost > prev_cost * (1 - _CONVERGENCE_TOLERANCE)
        ):
            break
        means = sorted(cluster.mean for cluster in clusters)
        if not has_all_clusters:
            means.append(max(cluster.worst for cluster in clusters)[1:])
        centres = np.round(means, _CENTRE_DECIMALS)
        prev_cost = cost
    return centres


def _initial_centres(
    vendors: DataFrame, features: list[Column], n_segments: int
) -> np.ndarray:
    """Return the best centres from several k-means fits on grid cells weighted by vendor count.

    Cells widen away from the mean, so even a trillion vendors span under 700 cells per axis.
    """
    cell_index = [floor(asinh(feature) * _CELLS_PER_UNIT) for feature in features]
    cell_stats = (
        vendors.groupBy(*cell_index).agg(count("*"), *map(avg, features)).collect()
    )
    if not cell_stats:
        return np.zeros((1, len(features)))
    grid = np.array(sorted(cell_stats))[:, len(cell_index) :].round(_CENTRE_DECIMALS)
    weights, points = grid[:, 0], grid[:, 1:]
    rng = np.random.default_rng(0)
    initialisations = (
        rng.permutation(points)[:n_segments] for _ in range(_NUM_RESTARTS)
    )
    fits = [
        _fit_weighted_kmeans(points, weights, centres) for centres in initialisations
    ]
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    cost = np.inf
    for _ in range(_MAX_ITERATIONS):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        prev_cost = cost
        cost = weights @ distances.min(axis=1)
        if cost >= prev_cost:
            break
        labels = distances.argmin(axis=1)
        for segment in np.unique(labels):
            mask = labels == segment
            centres[segment] = np.average(points[mask], axis=0, weights=weights[mask])
    return cost, centres
