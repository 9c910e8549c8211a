"""Nearest-centroid assignment."""

import numpy as np
from pyspark.sql import Column

from tiedmix.geometry import nearest_centre
from tiedmix.plans.arrow import vector_udf


def closest_centroid(vector: str | Column, centroids: np.ndarray) -> Column:
    """Return ``struct<cluster_id, squared_distance>`` for the nearest row of ``centroids``.

    Distances are Euclidean and ties are broken by the lowest index. The struct is null unless the
    vector has the same dimension as the centroids and contains only finite values.
    """
    centroids = np.asarray(centroids, float)

    def assign_clusters(points):
        labels = nearest_centre(points, centroids)
        distances = sum(np.square(points - centroids.T.take(labels, axis=1)))
        return {"cluster_id": labels.astype(np.int32), "squared_distance": distances}

    result_type = "struct<cluster_id: int, squared_distance: double>"
    return vector_udf(assign_clusters, centroids.shape[1], result_type)(vector)
