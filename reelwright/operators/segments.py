"""User segmentation by k-means clustering of user feature vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, desc

from reelwright.distribution.partitioning import (
    broadcast_if_small,
    repartition_if_small,
)
from reelwright.functions.vectors import squared_distance, to_matrix
from reelwright.operators.ratings import SEED
from reelwright.sources.folders import checkpoint

_KMEANS_ITERATIONS = 8


def cluster_users(
    users: DataFrame,
    num_segments: int = 10,
    tolerance: float = 0.04,
    seed: int = SEED,
    max_refinements: int = 1000,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``segment`` and squared ``distance`` to its mean, and the segment means.

    MLlib's k-means provides the initial centroids. It may leave a segment empty or stop early, so
    its result is refined until no segment is empty, if the vectors allow that, and the fraction of
    users closer to another segment's mean than to their own is at most ``tolerance``. Raises
    ``RuntimeError`` if this does not converge within ``max_refinements`` iterations.
    """
    users = checkpoint(repartition_if_small(users.select("user_id", "features")))
    num_users = users.count()
    if not num_users:
        assignments, means = _assign_segments(users, np.zeros((1, 1)))
        return assignments.drop("features"), means
    points = users.select(array_to_vector("features").alias("features"))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=_KMEANS_ITERATIONS)
    centroids = np.array(kmeans.fit(points).clusterCenters())
    for _ in range(max_refinements):
        assignments, means = _assign_segments(users, centroids)
        centroids = np.array([segment.mean for segment in sorted(means.collect())])
        if len(centroids) < num_segments:
            outlier = assignments.orderBy(desc("distance"), "user_id").first()
            if outlier.distance == 0:
                break
            centroids = np.vstack([centroids, outlier.features])
            continue
        misassigned = assignments.filter(_nearest_centroid(centroids) != col("segment"))
        if misassigned.count() <= tolerance * num_users:
            break
    else:
        raise RuntimeError(
            f"The segments have not settled after {max_refinements} refinements"
        )
    return assignments.drop("features"), means


def _assign_segments(
    users: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Assign users to the nearest centroid, then compute segment means and squared distances."""
    assigned = checkpoint(users.withColumn("segment", _nearest_centroid(centroids)))
    mean = vector_to_array(Summarizer.mean(array_to_vector("features"))).alias("mean")
    means = checkpoint(
        assigned.groupBy("segment").agg(count("*").alias("num_users"), mean)
    )
    with_means = assigned.join(
        broadcast_if_small(means, 2 * centroids.nbytes), "segment"
    )
    distance = squared_distance("features", "mean").alias("distance")
    return with_means.select(*assigned.columns, distance), means


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to ``features``."""

    @arrow_udf("int")
    def find_nearest(features: pa.Array) -> pa.Array:
        points = to_matrix(features)
        distances = [np.square(points - centroid).sum(axis=1) for centroid in centroids]
        return pa.array(np.argmin(distances, axis=0), pa.int32())

    return find_nearest("features")
