"""Builders for small synthetic test inputs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.brute_force import Model
from tiedmix import Mixture
from tiedmix.plans.frames import create_local_dataframe

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [NAN, 1.0],
    [1.0, INF],
    [-INF, 1.0],
]
"""Every kind of invalid value for a vector that should contain two finite numbers."""

SIX_POINTS = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 2.0], [3.0, 3.0], [4.0, 3.0]]
# Unequal weights and a correlated covariance make all differences between the formulas visible.
TWO_COMPONENT_MODEL = Mixture([0.7, 0.3], [[0, 0], [3, 3]], [[2, 0.5], [0.5, 1]])


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, (dict(zip(columns, row)) for row in rows), schema
    )


def make_points_df(spark: SparkSession, vectors) -> DataFrame:
    return frame(spark, enumerate(vectors), "pid bigint, points array<double>")


def to_reference_model(model: Mixture) -> Model:
    return Model(model.weights, model.means, model.covariance)


def sample_points(model: Mixture, n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    noise = rng.multivariate_normal(np.zeros(model.d), model.covariance, n)
    return model.means[rng.choice(model.k, n, p=model.weights)] + noise


def to_reference_run(fit) -> tuple:
    """Convert a library fit result to a tuple with the layout of the reference ``Run``."""
    return to_reference_model(fit.model), fit.log_likelihood, fit.num_iterations
