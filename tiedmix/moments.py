"""Sufficient statistics of a mixture: per-task partial sums and the parameters derived from them.

Tasks sum deviations from *anchors*, one reference point per component, normally the current means.
These sums are additive, so Spark can combine them, and they avoid the catastrophic cancellation of
raw second moments. With ``r = x - anchor`` and membership ``z`` they are:

* ``n_rows``: the number of points
* ``mass``: the sum of ``z`` per component
* ``shift``: the sum of ``z r`` per component
* ``spread``: the sum of ``z r r'``, per component or pooled over the components
"""

from dataclasses import dataclass

import numpy as np

from tiedmix.errors import ArgumentError, InvalidModelError, TrainingError
from tiedmix.geometry import local_origin
from tiedmix.mixture import Formulas, Mixture

Sums = dict[str, np.ndarray]

# A variance below this fraction of the spread it was computed from is floating-point noise.
_RELATIVE_NOISE_TOLERANCE = 1e-12


def add_sums(acc: Sums | None, sums: Sums) -> Sums:
    """Add ``sums`` to the accumulator key by key, treating None as an empty accumulator."""
    return sums if acc is None else {name: acc[name] + sums[name] for name in sums}


def compute_component_sums(
    points: np.ndarray, memberships: np.ndarray, anchors: np.ndarray
) -> Sums:
    """Compute a batch's sums with one spread matrix per component. Memberships are unconstrained."""
    shift, spread = [], []
    for anchor, point_weights in zip(anchors, memberships):
        residuals = points - anchor[:, None]
        shift.append(residuals @ point_weights)
        spread.append((residuals * point_weights) @ residuals.T)
    spread = np.array(spread)
    return {
        "n_rows": np.float64(points.shape[1]),
        "mass": memberships.sum(axis=1),
        "shift": np.array(shift),
        "spread": (spread + spread.transpose(0, 2, 1)) / 2,
    }


def compute_pooled_sums(
    points: np.ndarray, memberships: np.ndarray, anchors: np.ndarray
) -> Sums:
    """Compute a batch's sums with one pooled spread matrix. Each point's memberships must sum to 1.

    A point's spread about all anchors decomposes into its spread about their membership-weighted
    average plus the between-anchor spread. This needs one ``d x d`` product instead of ``k``.
    """
    origin = local_origin(anchors)
    anchors = anchors - origin
    residuals = points - origin[:, None]
    residuals -= anchors.T @ memberships
    shift = memberships @ residuals.T
    spread = residuals @ residuals.T
    for component, pairwise_mass in enumerate(memberships @ memberships.T):
        anchor_diffs = anchors - anchors[component]
        shift[component] += pairwise_mass @ anchor_diffs
        spread += (anchor_diffs.T * (pairwise_mass / 2)) @ anchor_diffs
    return {
        "n_rows": np.float64(points.shape[1]),
        "mass": memberships.sum(axis=1),
        "shift": shift,
        "spread": spread,
    }


@dataclass(frozen=True)
class AnchoredSums:
    """Per-component sums stored with their anchors, so they need no model and can be recentered."""

    anchors: np.ndarray
    n_rows: float
    mass: np.ndarray
    shift: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, memberships: np.ndarray) -> "AnchoredSums":
        """Compute a batch's sums about anchors close to its own component means."""
        weights = np.abs(memberships)
        anchors = (
            weights
            @ points.T
            / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)[:, None]
        )
        return cls(anchors, **compute_component_sums(points, memberships, anchors))

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "AnchoredSums":
        """Deserialize a vector produced by `flat`."""
        k, d = values[:2].astype(int)
        mass, anchors, shift, spread = np.split(
            values[3:], np.cumsum([k, k * d, k * d])
        )
        return cls(
            anchors.reshape(k, d),
            values[2],
            mass,
            shift.reshape(k, d),
            spread.reshape(k, d, d),
        )

    def flat(self) -> np.ndarray:
        """Serialize the shape, anchors and sums into one vector."""
        parts = (
            self.anchors.shape,
            self.n_rows,
            self.mass,
            self.anchors,
            self.shift,
            self.spread,
        )
        return np.concatenate([np.ravel(part) for part in parts])

    def moved_to(self, anchors: np.ndarray) -> "AnchoredSums":
        """Return the sums recentered on the given anchors."""
        if anchors.shape != self.anchors.shape:
            raise ArgumentError(f"the means should have the shape {self.anchors.shape}")
        offset = self.anchors - anchors
        shift = self.shift + self.mass[:, None] * offset
        spread = self.spread + shift[:, :, None] * offset[:, None]
        spread += offset[:, :, None] * self.shift[:, None]
        return AnchoredSums(anchors, self.n_rows, self.mass, shift, spread)

    def merged(self, other: "AnchoredSums") -> "AnchoredSums":
        """Merge two sets of sums, using each component's anchor with the larger absolute mass."""
        has_larger_mass = np.abs(self.mass) >= np.abs(other.mass)
        anchors = np.where(has_larger_mass[:, None], self.anchors, other.anchors)
        a = self.moved_to(anchors)
        b = other.moved_to(anchors)
        sums = (
            a.n_rows + b.n_rows,
            a.mass + b.mass,
            a.shift + b.shift,
            a.spread + b.spread,
        )
        return AnchoredSums(anchors, *sums)

    def weights_and_means(self) -> dict:
        """Return ``n_rows``, ``weight_vector`` and ``mean_matrix``; a mean is None at zero mass."""
        components = zip(self.anchors, self.shift, self.mass)
        return {
            "n_rows": int(self.n_rows),
            "weight_vector": (self.mass / self.n_rows).tolist(),
            "mean_matrix": [
                (anchor + shift / mass).tolist() if mass else None
                for anchor, shift, mass in components
            ],
        }

    def covariance(self, weights: np.ndarray, formulas: Formulas) -> np.ndarray:
        """Return the shared covariance about the anchors. Only `LITERAL` mode uses the weights."""
        is_literal = Formulas(formulas) is Formulas.LITERAL
        divisors = len(weights) * weights[:, None, None] if is_literal else 1.0
        covariance = (self.spread / divisors).sum(axis=0) / self.n_rows
        return (covariance + covariance.T) / 2

    def log_likelihood(
        self, weights: np.ndarray, model: Mixture, formulas: Formulas
    ) -> float:
        """Return the sum of ``z ln(weight * density)`` under a model centered on the anchors."""
        log_scales = np.log(weights) + model.log_constant(formulas)
        return float(self.mass @ log_scales - (self.spread * model.precision).sum() / 2)


def _diagonal(matrices: np.ndarray) -> np.ndarray:
    return matrices.diagonal(axis1=-2, axis2=-1)


@dataclass(frozen=True)
class Moments:
    """Each component's mass and mean, and the scatter about the means (pooled or per component)."""

    mass: np.ndarray
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_sums(cls, sums: Sums, anchors: np.ndarray) -> "Moments":
        """Recenter sums on the component means. A zero-mass component uses its anchor as its mean."""
        mass = sums["mass"]
        shift = sums["shift"]
        spread = sums["spread"]
        if not np.isfinite(spread).all():
            raise TrainingError(
                "overflow: some values are too large to be squared; rescale them"
            )
        offsets = shift / np.where(mass == 0, 1, mass)[:, None]
        subscripts = "ka,kb->kab" if spread.ndim == 3 else "ka,kb->ab"
        scatter = spread - np.einsum(subscripts, shift, offsets)
        has_variance = _diagonal(scatter) > _RELATIVE_NOISE_TOLERANCE * _diagonal(
            spread
        )
        return cls(
            mass,
            anchors + offsets,
            scatter * has_variance[..., None] * has_variance[..., None, :],
        )

    @classmethod
    def expected(cls, model: Mixture, n_rows: float) -> "Moments":
        """Return the expected moments of ``n_rows`` points sampled from a model."""
        return cls(n_rows * model.weights, model.means, n_rows * model.covariance)

    @property
    def pooled_scatter(self) -> np.ndarray:
        """The scatter matrix summed over all components."""
        return self.scatter.sum(axis=0) if self.scatter.ndim == 3 else self.scatter

    def overall(self) -> "Moments":
        """Return the moments of all points treated as a single component."""
        n_rows = self.mass.sum(keepdims=True)
        mean = self.mass @ self.means / n_rows
        deltas = self.means - mean
        return Moments(
            n_rows, mean[None], self.pooled_scatter + (deltas.T * self.mass) @ deltas
        )

    def lost_precision(self, sums: Sums, ridge: float) -> bool:
        """Return whether recentering ``sums`` on the means lost over four digits to cancellation."""
        regularized_scatter = _diagonal(self.scatter) + ridge * self.mass.sum()
        return bool((_diagonal(sums["spread"]) > 1e4 * regularized_scatter).any())

    def merged(self, other: "Moments") -> "Moments":
        """Return the pooled moments of both sets of points (Chan, Golub and LeVeque, 1979)."""
        mass = self.mass + other.mass
        other_fraction = other.mass / np.where(mass == 0, 1, mass)
        deltas = other.means - self.means
        between_scatter = (deltas.T * (self.mass * other_fraction)) @ deltas
        scatter = self.pooled_scatter + other.pooled_scatter + between_scatter
        return Moments(mass, self.means + other_fraction[:, None] * deltas, scatter)

    def parameters(
        self, formulas: Formulas = Formulas.STANDARD, ridge: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weights, means and shared covariance, with ``ridge`` added to its diagonal."""
        weights = self.mass / self.mass.sum()
        if not (weights > 0).all():
            raise TrainingError(
                f"empty component: no row belongs to component {weights.argmin()}"
            )
        if Formulas(formulas) is Formulas.LITERAL:
            covariance = (self.scatter / self.mass[:, None, None]).mean(axis=0)
        else:
            covariance = self.pooled_scatter / self.mass.sum()
        covariance = (covariance + covariance.T) / 2 + ridge * np.eye(len(covariance))
        return weights, self.means, covariance

    def to_mixture(
        self, formulas: Formulas = Formulas.STANDARD, ridge: float = 0.0
    ) -> Mixture:
        """Estimate a mixture from these moments (the M-step)."""
        try:
            return Mixture(*self.parameters(formulas, ridge))
        except InvalidModelError as error:
            raise TrainingError(
                "singular covariance: drop constant or duplicated dimensions, or set a ridge"
            ) from error

    def expected_log_likelihood(
        self, model: Mixture, formulas: Formulas = Formulas.STANDARD
    ) -> float:
        """Return the sum of ``z ln(weight * density)`` under a model that has these means."""
        log_scales = np.log(model.weights) + model.log_constant(formulas)
        return float(
            self.mass @ log_scales - (model.precision * self.pooled_scatter).sum() / 2
        )
