"""Cluster users by browsing, cart and purchase activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    collect_set,
    count_distinct,
    lit,
    log1p,
    struct,
)

from shoptrail import scratch
from shoptrail.functions.events import all_not_null, stage_counts
from shoptrail.operators.counting import count_by

COUNT_COLUMNS = ("view_count", "cart_count", "purchase_count", "session_count")

Centroid = list[float]


def segment_users(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's activity counts and ``segment``, numbered from 0 (least active).

    Runs k-means on log-transformed counts. The model is fitted on distinct points weighted by user
    count, since the number of distinct points grows much more slowly than the number of users.
    """
    users = scratch.materialize(
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*stage_counts(), count_distinct("user_session").alias("session_count")),
        "user-counts",
    )
    with scratch.materialized(
        count_by(users, *COUNT_COLUMNS, name="users"), "points"
    ) as points:
        centroids = sorted(_fit_centroids(points, num_segments), key=sum)
    segment = _find_nearest_centroid(centroids)["segment"] if centroids else lit(0)
    return users.withColumn("segment", segment)


def _feature_vector() -> Column:
    return array(*(log1p(column) for column in COUNT_COLUMNS))


def _find_nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = sum(
            (log1p(column) - coord) ** 2
            for column, coord in zip(COUNT_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("segment"))
        )
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Centroid]:
    sample_rows = points.select(_feature_vector()).take(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return [point for (point,) in sample_rows]
    vectors = points.select(
        array_to_vector(_feature_vector()).alias("features"), "users"
    )
    model = KMeans(k=num_segments, weightCol="users", seed=0).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return _reseed_empty_clusters(points, centroids, num_segments)


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    while True:
        assignments = points.select(
            _find_nearest_centroid(centroids).alias("nearest"),
            _feature_vector().alias("point"),
        )
        nonempty_clusters, farthest_point = assignments.agg(
            collect_set("nearest.segment"),
            F.max(struct("nearest.distance", "point"))["point"],
        ).first()
        if len(nonempty_clusters) == num_segments:
            return centroids
        centroids = [
            *(centroids[index] for index in sorted(nonempty_clusters)),
            farthest_point,
        ]
