"""Demand-weighted clustering of delivery hubs. Distances are Euclidean, in degrees."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, lit, struct, when

from cartlens.operators.cleaning import merge_by_key
from cartlens.plans.insights.geography import zip_centroids
from cartlens.session import map_concurrently
from cartlens.sources.scratch import snapshot

Position = tuple[float, float]

# K-means has converged once every hub is within this distance of its demand-weighted centroid.
_CONVERGENCE_TOLERANCE_DEGREES = 0.02
_KMEANS_RUNS = 3
_COORDINATE_COLUMNS = ("latitude", "longitude")


def build_demand_points(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return each geolocated zip prefix with its coordinates and customer id count (`demand`)."""
    unique_customers = merge_by_key(customers, "customer_id")
    demand = (
        unique_customers.groupBy("customer_zip_code_prefix")
        .count()
        .toDF("zip_code_prefix", "demand")
    )
    return demand.join(zip_centroids(geolocation), "zip_code_prefix").drop(
        "point_count"
    )


def _assign_nearest_hub(points: DataFrame, hubs: list[Position]) -> DataFrame:
    """Add each point's nearest hub, and the squared distance to it as `gap`."""
    candidates = [
        struct(
            ((col("latitude") - lat) ** 2 + (col("longitude") - lon) ** 2).alias("gap"),
            lit(hub_id).alias("hub_id"),
            lit(lat).alias("hub_latitude"),
            lit(lon).alias("hub_longitude"),
        )
        for hub_id, (lat, lon) in enumerate(sorted(hubs), start=1)
    ]
    return points.withColumn("nearest", array_min(array(*candidates))).select(
        *points.columns, "nearest.*"
    )


def _refine_centroids(
    points: DataFrame, hubs: list[Position], num_hubs: int
) -> list[Position]:
    """Continue k-means until no cluster is empty and the centroids have converged.

    MLlib may stop early or leave a cluster empty. An empty cluster is reseeded at the highest-cost
    point. Every iteration lowers the total cost, so the loop terminates, usually after one pass.
    """
    centroid = [
        F.sum(col(axis) * col("demand")) / F.sum("demand")
        for axis in _COORDINATE_COLUMNS
    ]
    position = struct(*_COORDINATE_COLUMNS)
    max_cost_point = F.max(struct(col("gap") * col("demand"), *_COORDINATE_COLUMNS))
    while True:
        clusters = (
            _assign_nearest_hub(points, hubs)
            .groupBy(struct("hub_latitude", "hub_longitude").alias("hub"))
            .agg(
                array(*centroid).alias("centre"),
                when(F.min(position) < F.max(position), max_cost_point).alias("worst"),
            )
            .collect()
        )
        candidates = sorted(
            (cluster.worst for cluster in clusters if cluster.worst), reverse=True
        )
        new_hubs = [
            (point.latitude, point.longitude)
            for point in candidates[: num_hubs - len(clusters)]
        ]
        if not new_hubs and all(
            math.dist(c.hub, c.centre) <= _CONVERGENCE_TOLERANCE_DEGREES
            for c in clusters
        ):
            return [tuple(cluster.hub) for cluster in clusters]
        hubs = [tuple(cluster.centre) for cluster in clusters] + new_hubs


def _fit_kmeans(points: DataFrame, num_hubs: int) -> list[Position]:
    """Return the lowest-cost centroids of several runs, as one may end in a poor local optimum."""
    vectors = points.withColumn(
        "features", array_to_vector(array(*_COORDINATE_COLUMNS))
    )

    def fit_with_seed(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_hubs,
            weightCol="demand",
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE_DEGREES / 2,
        )
        return estimator.setSeed(seed).fit(vectors)

    models = map_concurrently(points.sparkSession, fit_with_seed, range(_KMEANS_RUNS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [(float(lat), float(lon)) for lat, lon in best_model.clusterCenters()]


def delivery_hub_clusters(points: DataFrame, num_hubs: int = 12) -> DataFrame:
    """Assign each demand point to one of `num_hubs` hubs using demand-weighted k-means.

    `points` comes from `build_demand_points`. If there are fewer distinct positions than hubs,
    each position gets its own hub.
    """
    points = snapshot(points)
    hubs = [(0.0, 0.0)]
    if not points.isEmpty():
        hubs = _refine_centroids(
            points, _fit_kmeans(points, num_hubs) if num_hubs > 1 else hubs, num_hubs
        )
    return _assign_nearest_hub(points, hubs).drop(*_COORDINATE_COLUMNS, "gap")
