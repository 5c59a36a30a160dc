"""Group documents into topics by k-means clustering of their L2-normalized embeddings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    zip_with,
)

from threshmill.functions.vectors import (
    squared_centroid_distances,
    rowwise_dot,
    to_unit_matrix,
    unit_vector,
)
from threshmill.operators.components import ConvergenceError
from threshmill.operators.joins import lookup
from threshmill.scratch import Measured, checkpoint, measure

_MAX_DISTANCES_PER_BATCH = 1 << 22


class TopicClusters(NamedTuple):
    """`members` has ``doc_id``, ``cluster`` and ``distance``; `centres` has one row per cluster."""

    members: DataFrame
    centres: DataFrame


def with_clusters(vectors: Measured, k: int, **kmeans_params) -> DataFrame:
    """Add the normalized ``embedding`` as ``unit`` and ``features``, and assign a ``cluster``.

    `kmeans_params` are passed to MLlib's ``KMeans``.
    """
    points = vectors.rows.withColumn("unit", unit_vector(col("embedding")))
    points = points.withColumn("features", array_to_vector(col("unit")))
    if k < 2 or vectors.n_rows == 0:
        return points.withColumn("cluster", lit(0))
    # The default block solver fails if it finds fewer distinct initial centroids than clusters.
    kmeans = KMeans(
        k=k, solver="row", tol=0.001, seed=0, predictionCol="cluster", **kmeans_params
    )
    return kmeans.fit(points).transform(points)


def compute_centroids(points: DataFrame) -> DataFrame:
    """Return ``n_docs`` and the centroid (``centre``) of each ``cluster`` from `with_clusters`."""
    centroid = vector_to_array(Summarizer.mean(col("features")))
    return points.groupBy("cluster").agg(
        count("*").alias("n_docs"), centroid.alias("centre")
    )


def nearest_centroid(embedding: Column, centroids: np.ndarray) -> Column:
    """Return the index (``centre_no``) of the nearest centroid and the squared ``distance`` to it.

    `centroids` is expected to be small.
    """

    def find_nearest(embeddings: pa.Array) -> pa.Array:
        matrix = to_unit_matrix(embeddings)
        chunks = np.array_split(
            matrix, 1 + len(matrix) * len(centroids) // _MAX_DISTANCES_PER_BATCH
        )
        nearest = np.concatenate(
            [
                squared_centroid_distances(centroids, chunk).argmin(axis=1)
                for chunk in chunks
            ]
        )
        residuals = matrix - centroids[nearest]
        columns = [nearest, rowwise_dot(residuals, residuals)]
        return pa.StructArray.from_arrays(columns, ["centre_no", "distance"])

    return arrow_udf(find_nearest, "centre_no bigint, distance double")(embedding)


def find_topics(
    vectors: DataFrame,
    k: int = 16,
    max_passes: int = 100,
    min_stable_fraction: float = 0.95,
) -> TopicClusters:
    """Cluster valid vectors. ``distance`` is the squared distance to the cluster's centroid.

    Raises `ConvergenceError` unless at least `min_stable_fraction` of the vectors are assigned to
    their nearest centroid.
    """
    points = with_clusters(
        measure(vectors.select("doc_id", "embedding")), k, maxIter=max_passes
    )
    centroids = measure(compute_centroids(points))
    residuals = zip_with("unit", "centre", lambda x, y: x - y)
    distance = aggregate(residuals, lit(0.0), lambda acc, x: acc + x * x)
    members = lookup(points.drop("features"), centroids, ["cluster"]).withColumn(
        "distance", distance
    )
    centroid_matrix = np.array(centroids.rows.toArrow()["centre"].to_pylist())
    is_stable = (
        col("distance")
        <= nearest_centroid(col("embedding"), centroid_matrix).distance + 1e-9
    )
    members = checkpoint(
        members.select("doc_id", "cluster", "distance", is_stable.alias("stays"))
    )
    n_stable, n_total = members.agg(count_if("stays"), count("*")).first()
    if n_stable < min_stable_fraction * n_total:
        raise ConvergenceError(
            f"Only {n_stable} of {n_total} had settled after {max_passes} passes."
        )
    return TopicClusters(members.drop("stays"), centroids.rows)
