"""Dimensionality reduction onto Fisher's discriminants, the axes that separate the components."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, when

from tiedmix.functions.vectors import is_valid_vector
from tiedmix.mixture import Mixture
from tiedmix.plans.arrow import vector_udf


class Projection(NamedTuple):
    """A mixture's mean, discriminant axes (one per row) and between-component variance per axis.

    In these coordinates the shared covariance is the identity, and the posteriors are unchanged.
    """

    centre: np.ndarray
    axes: np.ndarray
    separations: np.ndarray

    @classmethod
    def of(cls, model: Mixture) -> "Projection":
        """Compute ``min(k - 1, d)`` axes, ordered by decreasing separation.

        Each axis is oriented so that its largest element by magnitude is positive.
        """
        centre = model.weights @ model.means
        n_axes = min(model.k - 1, model.d)
        offsets = (
            (model.means - centre) @ model.whitener.T * np.sqrt(model.weights)[:, None]
        )
        _, singular_values, directions = np.linalg.svd(offsets, full_matrices=False)
        axes = directions[:n_axes] @ model.whitener
        largest_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(
            centre, axes * np.sign(largest_loadings), singular_values[:n_axes] ** 2
        )

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Project a ``d x n`` batch."""
        return self.axes @ (points - self.centre[:, None])


def with_coordinates(
    df: DataFrame, column: str | Column, projection: Projection
) -> DataFrame:
    """Add the projected vector as a ``coordinates`` column, which is null for invalid vectors."""
    n_axes, d = projection.axes.shape
    if not n_axes:
        coordinates = when(is_valid_vector(column, d), array().cast("array<double>"))
    else:
        coordinates = vector_udf(projection.coordinates, d, "array<double>")(column)
    return df.withColumn("coordinates", coordinates)
