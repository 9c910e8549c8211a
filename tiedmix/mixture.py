"""A validated Gaussian mixture whose components share one covariance matrix."""

import hashlib
from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

import numpy as np

from tiedmix.errors import InvalidModelError
from tiedmix.geometry import exact_squared_distances, local_origin, squared_norms

MODEL_COLUMNS = ("weight_vector", "mean_matrix", "covariance_matrix")
MODEL_SCHEMA = (
    "weight_vector array<double>, mean_matrix array<array<double>>, "
    "covariance_matrix array<array<double>>"
)

WEIGHT_SUM_TOLERANCE = 1e-9
SYMMETRY_TOLERANCE = 1e-9
# A dimension is treated as collinear if its variance conditional on the preceding dimensions is
# less than this fraction of its marginal variance.
MIN_VARIANCE_RATIO = 1e-12
# Computing |y - m|^2 as a matrix product is accurate to ten decimals if every |m|^2 is below this.
_MAX_EXPANDED_NORM = 1e5


class Formulas(str, Enum):
    """The variant of the EM formulas to use.

    `STANDARD` is textbook EM. `LITERAL` is a compatibility mode with three differences: a weight
    scales the exponent instead of the density, every component counts equally in the covariance,
    and the normalizing constant is ``-(d/2) ln(2 pi det S)``.
    """

    STANDARD = "standard"
    LITERAL = "literal"


class Posterior(NamedTuple):
    """Memberships (``k x n``, each column summing to 1) and log mixture densities (``n``)."""

    memberships: np.ndarray
    log_density: np.ndarray


def diagnose_model(
    weights: Sequence | None, means: Sequence | None, covariance: Sequence | None
) -> str:
    """Validate the model parameters and return the first error code, or ``'ok'``.

    Checks run in this order: ``missing_value``, ``bad_shape``, ``bad_weights``, ``asymmetric`` and
    ``not_positive_definite``.
    """
    if error_code := _find_parameter_error(weights, means, covariance):
        return error_code
    is_singular = _correlation_cholesky(np.asarray(covariance, float)) is None
    return "not_positive_definite" if is_singular else "ok"


def _find_parameter_error(
    weights: Sequence | None, means: Sequence | None, covariance: Sequence | None
) -> str:
    """Run the `diagnose_model` checks that need no factorization; return an error code or ``''``."""
    if means is None or covariance is None:
        return "missing_value"
    vectors = [weights, *means, *covariance]
    if any(vector is None for vector in vectors):
        return "missing_value"
    if not np.isfinite(
        np.concatenate([np.asarray(vector, float) for vector in vectors])
    ).all():
        return "missing_value"
    k, d = len(weights), len(covariance)
    if min(k, d) < 1 or len(means) != k or any(len(row) != d for row in vectors[1:]):
        return "bad_shape"
    if min(weights) <= 0 or abs(sum(weights) - 1) > WEIGHT_SUM_TOLERANCE:
        return "bad_weights"
    matrix = np.asarray(covariance, float)
    is_asymmetric = (
        np.abs(matrix - matrix.T).max() > SYMMETRY_TOLERANCE * np.abs(matrix).max()
    )
    return "asymmetric" if is_asymmetric else ""


def _correlation_cholesky(covariance: np.ndarray) -> np.ndarray | None:
    """Return the Cholesky factor of the correlation matrix, or None if the matrix is singular.

    Cholesky often succeeds on a singular matrix because of floating-point error, so the pivots are
    checked too. Each squared pivot is a dimension's ratio of conditional to marginal variance.
    """
    if (covariance.diagonal() <= 0).any():
        return None
    std_devs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(std_devs, std_devs)
    try:
        factor = np.linalg.cholesky((correlation + correlation.T) / 2)
    except np.linalg.LinAlgError:
        return None
    return factor if (factor.diagonal() ** 2 >= MIN_VARIANCE_RATIO).all() else None


def normalize_log_scores(log_scores: np.ndarray) -> Posterior:
    """Return the column-wise softmax and log-sum-exp of ``k x n`` log scores, avoiding underflow."""
    max_scores = log_scores.max(axis=0)
    probs = log_scores - max_scores
    total = sum(np.exp(probs, out=probs))
    probs /= total
    return Posterior(probs, max_scores + np.log(total))


class Mixture:
    """``k`` weights, ``k x d`` means and one ``d x d`` covariance, factored once for all rows.

    Its size depends only on ``k`` and ``d``, so it is serialized to the executors in task closures.
    Methods take batches with one point per column.
    """

    def __init__(self, weights: Sequence, means: Sequence, covariance: Sequence):
        if error_code := _find_parameter_error(weights, means, covariance):
            raise InvalidModelError(f"invalid model: {error_code}")
        self.weights = np.array(weights, float)
        self.means = np.array(means, float)
        self.covariance = np.array(covariance, float)
        self.k, self.d = self.means.shape

        if (factor := _correlation_cholesky(self.covariance)) is None:
            raise InvalidModelError("invalid model: not_positive_definite")
        std_devs = np.sqrt(self.covariance.diagonal())
        self.log_det = 2 * float(np.log(factor.diagonal() * std_devs).sum())
        self.whitener = np.tril(np.linalg.inv(factor)) / std_devs
        self.precision = self.whitener.T @ self.whitener
        self._origin = local_origin(self.means)[:, None]

    @classmethod
    def around(cls, means: Sequence) -> "Mixture":
        """Build an initial model from the given means, with equal weights and identity covariance."""
        k, d = np.shape(means)
        return cls(np.full(k, 1 / k), means, np.eye(d))

    @classmethod
    def rescaled(
        cls, weights: Sequence, means: Sequence, covariance: Sequence
    ) -> "Mixture":
        """Build a model from positive weights, normalizing them to sum to 1."""
        return cls(np.divide(weights, np.abs(weights).sum()), means, covariance)

    @classmethod
    def from_row(cls, row) -> "Mixture":
        """Build a model from a Row or dict that has the columns of a model table."""
        return cls(*(row[name] for name in MODEL_COLUMNS))

    def as_row(self) -> dict:
        """Return the model as a dict keyed by model table column."""
        parameters = (self.weights, self.means, self.covariance)
        return {
            name: values.tolist() for name, values in zip(MODEL_COLUMNS, parameters)
        }

    @property
    def digest(self) -> str:
        """A SHA-256 hash of the parameters, equal only for models with identical values."""
        return hashlib.sha256(repr(self.as_row()).encode()).hexdigest()

    @property
    def free_parameters(self) -> int:
        """The number of free parameters in the model."""
        return self.k - 1 + self.k * self.d + self.d * (self.d + 1) // 2

    def log_constant(self, formulas: Formulas = Formulas.STANDARD) -> float:
        """Return the log of the normal density's normalizing constant."""
        det_power = self.d if Formulas(formulas) is Formulas.LITERAL else 1
        return -(self.d * np.log(2 * np.pi) + det_power * self.log_det) / 2

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the ``k x n`` squared Mahalanobis distances, bitwise identical for equal points."""
        return exact_squared_distances(
            self._whiten(points), self._whiten(self.means.T).T
        )

    def fast_distances(self, points: np.ndarray) -> np.ndarray:
        """Compute `distances` with matrix products, for aggregates that tolerate rounding error."""
        means = self.whitener @ (self.means.T - self._origin)
        whitened = self.whitener @ (points - self._origin)
        mean_norms = squared_norms(means)
        point_norms = squared_norms(whitened)
        if mean_norms.max() > _MAX_EXPANDED_NORM or not np.isfinite(point_norms).all():
            return exact_squared_distances(whitened, means.T)
        distances = (-2 * means.T) @ whitened
        distances += point_norms
        distances += mean_norms[:, None]
        return distances

    def log_joint(
        self, distances: np.ndarray, formulas: Formulas = Formulas.STANDARD
    ) -> np.ndarray:
        """Return ``ln(weight * density)`` of each component at the given squared distances."""
        return (np.log(self.weights) + self.log_constant(formulas))[
            :, None
        ] - 0.5 * distances

    def posterior(self, distances: np.ndarray) -> Posterior:
        """Return the memberships and log mixture densities at the given squared distances."""
        return normalize_log_scores(self.log_joint(distances))

    def memberships(
        self, distances: np.ndarray, formulas: Formulas = Formulas.STANDARD
    ) -> np.ndarray:
        """Return the ``k x n`` memberships at the given squared distances, using ``formulas``."""
        if Formulas(formulas) is Formulas.LITERAL:
            return normalize_log_scores(
                -0.5 * self.weights[:, None] * distances
            ).memberships
        return self.posterior(distances).memberships

    def _whiten(self, points: np.ndarray) -> np.ndarray:
        whitened = np.zeros(points.shape)
        with np.errstate(over="ignore", invalid="ignore"):
            for dim, coordinates in enumerate(points - self._origin):
                whitened[dim:] += self.whitener[dim:, dim, None] * coordinates
        return whitened
