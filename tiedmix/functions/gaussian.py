"""Column functions that score vectors with a Gaussian mixture.

These are Arrow UDFs because Spark has no built-in expressions for dense linear algebra:
higher-order functions are interpreted, and unrolled sums exceed the JVM's method size limit for
compilation. Each function returns null unless the vector has exactly ``model.d`` finite values.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column

from tiedmix.mixture import Formulas, Mixture, normalize_log_scores
from tiedmix.plans.arrow import vector_udf

SCORE_TYPES = {
    "component": "int",
    "probability": "double",
    "log_density": "double",
    "memberships": "array<double>",
    "log_joint": "array<double>",
    "distance": "double",
    "nearest_distance": "double",
}
DEFAULT_SCORES = ("component", "probability", "log_density")
# Smaller probabilities lose most or all of their precision to underflow and are reported as 0.
MIN_PROBABILITY = 1e-300


def zero_small_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Replace probabilities below `MIN_PROBABILITY` with 0."""
    return np.where(probabilities < MIN_PROBABILITY, 0.0, probabilities)


def mahalanobis(vector: str | Column, model: Mixture) -> Column:
    """Return the squared Mahalanobis distance to each component, as an array."""
    return vector_udf(model.distances, model.d, "array<double>")(vector)


def log_joint(
    vector: str | Column, model: Mixture, formulas: Formulas = Formulas.STANDARD
) -> Column:
    """Return ``ln(weight * density)`` for each component, as an array."""

    def weighted_log_density(points):
        return model.log_joint(model.distances(points), formulas)

    return vector_udf(weighted_log_density, model.d, "array<double>")(vector)


def memberships_udf(model: Mixture, formulas: Formulas = Formulas.STANDARD) -> Callable:
    """Return the UDF used by `memberships`, which can also be registered as a SQL function."""

    def compute_memberships(points):
        return zero_small_probabilities(
            model.memberships(model.distances(points), formulas)
        )

    return vector_udf(compute_memberships, model.d, "array<double>")


def memberships(
    vector: str | Column, model: Mixture, formulas: Formulas = Formulas.STANDARD
) -> Column:
    """Return the posterior probability of each component, as an array that sums to 1."""
    return memberships_udf(model, formulas)(vector)


def score_points(points: np.ndarray, model: Mixture, fields: Sequence[str]) -> dict:
    """Compute the requested `score` fields for a ``d x n`` batch."""
    distances = model.distances(points)
    log_joint_probs = model.log_joint(distances)
    posteriors, log_density = normalize_log_scores(log_joint_probs)
    component = log_joint_probs.argmax(axis=0)
    field_builders = {
        "component": lambda: component.astype(np.int32),
        "probability": lambda: posteriors.max(axis=0),
        "log_density": lambda: log_density,
        "memberships": lambda: zero_small_probabilities(posteriors),
        "log_joint": lambda: log_joint_probs,
        "distance": lambda: distances[component, np.arange(len(component))],
        "nearest_distance": lambda: distances.min(axis=0),
    }
    return {field: field_builders[field]() for field in fields}


def score_type(fields: Sequence[str]) -> str:
    """Return the DDL type string of a `score` struct with the given fields."""
    return (
        "struct<"
        + ", ".join(f"{field}: {SCORE_TYPES[field]}" for field in fields)
        + ">"
    )


def score_udf(model: Mixture, fields: Sequence[str] = DEFAULT_SCORES) -> Callable:
    """Return the UDF used by `score`, which can also be registered as a SQL function."""

    def mixture_scores(points):
        return score_points(points, model, fields)

    return vector_udf(mixture_scores, model.d, score_type(fields))


def score(
    vector: str | Column, model: Mixture, fields: Sequence[str] = DEFAULT_SCORES
) -> Column:
    """Return a struct of scores. Only the requested ``fields`` are serialized back to the JVM.

    * ``component``: the most probable component, with ties broken by the lowest index
    * ``probability``: that component's posterior probability
    * ``log_density``: the natural log of the mixture density
    * ``memberships``: the posterior probability of each component
    * ``log_joint``: ``ln(weight * density)`` for each component
    * ``distance``: the squared Mahalanobis distance to the most probable component
    * ``nearest_distance``: the smallest squared Mahalanobis distance to any component
    """
    return score_udf(model, fields)(vector)
