"""NumPy reference implementations, with one point per row and no code shared with the library."""

from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Model(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariance: np.ndarray


class Run(NamedTuple):
    model: Model
    log_likelihood: float
    iterations: int


class DegenerateFitError(Exception):
    """A fit met an empty component or a singular covariance."""


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_valid_vector(vector, d: int = 13) -> bool:
    return (
        vector is not None
        and len(vector) == d
        and np.isfinite(np.array(vector, float)).all()
    )


def load_valid_rows(
    data_dir: str, table: str = "samples", column: str = "points", d: int = 13
):
    """Return a table's valid rows, and their vectors as a matrix."""
    rows = [row for row in read(data_dir, table) if is_valid_vector(row[column], d)]
    return rows, np.array([row[column] for row in rows]).reshape(-1, d)


def row_to_model(row) -> Model:
    names = ("weight_vector", "mean_matrix", "covariance_matrix")
    return Model(*(np.array(row[name], float) for name in names))


def is_nonsingular(covariance: np.ndarray) -> bool:
    try:
        pivots = np.linalg.cholesky(covariance).diagonal() ** 2
    except np.linalg.LinAlgError:
        return False
    return bool((pivots >= 1e-12 * covariance.diagonal()).all())


def catalog(data_dir: str, group: str | None = None) -> dict[str, Model]:
    """Return the valid models by name, optionally filtered to one group."""
    models = {}
    for row in read(data_dir, "mixture_models"):
        try:
            weights, means, covariance = model = row_to_model(row)
            k, d = means.shape
        except ValueError:
            continue
        if (
            group in (None, row["model_group"])
            and (weights.shape, covariance.shape) == ((k,), (d, d))
            and all(np.isfinite(param).all() for param in model)
            and weights.min() > 0
            and abs(weights.sum() - 1) <= 1e-9
            and np.abs(covariance - covariance.T).max()
            <= 1e-9 * np.abs(covariance).max()
            and is_nonsingular(covariance)
        ):
            models[row["model_name"]] = model
    return models


def mahalanobis(x: np.ndarray, model: Model) -> np.ndarray:
    inverse = np.linalg.inv(model.covariance)
    return np.stack(
        [((x - mean) @ inverse * (x - mean)).sum(axis=1) for mean in model.means], 1
    )


def log_joint(x: np.ndarray, model: Model, literal: bool = False) -> np.ndarray:
    d = x.shape[1]
    log_det = np.linalg.slogdet(model.covariance)[1]
    constant = -d / 2 * np.log(2 * np.pi) - (d if literal else 1) * log_det / 2
    return np.log(model.weights) - mahalanobis(x, model) / 2 + constant


def log_density(x: np.ndarray, model: Model) -> np.ndarray:
    return np.logaddexp.reduce(log_joint(x, model), axis=1)


def memberships(x: np.ndarray, model: Model, literal: bool = False) -> np.ndarray:
    scores = (
        -mahalanobis(x, model) * model.weights / 2 if literal else log_joint(x, model)
    )
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))


def run_m_step(
    x: np.ndarray, z: np.ndarray, literal: bool = False, ridge: float = 0.0
) -> Model:
    mass = z.sum(axis=0)
    if not (mass > 0).all():
        raise DegenerateFitError
    means = z.T @ x / mass[:, None]
    scatters = np.array(
        [((x - mean).T * z_k) @ (x - mean) for mean, z_k in zip(means, z.T)]
    )
    pooled = (
        (scatters / mass[:, None, None]).mean(axis=0)
        if literal
        else scatters.sum(0) / len(x)
    )
    covariance = pooled + ridge * np.eye(x.shape[1])
    if not is_nonsingular(covariance):
        raise DegenerateFitError
    return Model(mass / len(x), means, covariance)


def iterate_until_converged(
    step, model: Model, cap: int = 20, tolerance: float = 0.01, prev_objective=np.inf
) -> Run:
    """Repeat ``model, objective = step(model)`` until convergence, at most ``cap`` times."""
    for iteration in range(1, cap + 1):
        model, objective = step(model)
        if abs(objective - prev_objective) < tolerance:
            break
        prev_objective = objective
    return Run(model, objective, iteration)


def train(x, start: Model, cap=20, tolerance=0.01, literal=False, ridge=0.0) -> Run:
    def em_step(model):
        z = memberships(x, model, literal)
        model = run_m_step(x, z, literal, ridge)
        return (
            model,
            (z * log_joint(x, model, True) if literal else log_density(x, model)).sum(),
        )

    return iterate_until_converged(
        em_step, start, cap, tolerance, 0.0 if literal else np.inf
    )


def run_e_step_with_missing(x: np.ndarray, model: Model):
    """Run the E-step on points with missing values.

    Return the memberships, the imputed points for each component, the summed conditional
    covariance of the missing values, and the log-likelihood.
    """
    is_observed = np.isfinite(x)
    z = np.empty((len(x), len(model.means)))
    imputed = np.repeat(x[None], len(model.means), axis=0)
    conditional_cov_sum = np.zeros_like(model.covariance)
    log_likelihood = 0.0
    for pattern in np.unique(is_observed, axis=0):
        rows = np.flatnonzero((is_observed == pattern).all(axis=1))
        o = np.flatnonzero(pattern)
        m = np.flatnonzero(~pattern)
        observed = x[np.ix_(rows, o)]
        cross_cov = model.covariance[np.ix_(o, m)]
        marginal = Model(
            model.weights, model.means[:, o], model.covariance[np.ix_(o, o)]
        )
        coefficients = np.linalg.solve(marginal.covariance, cross_cov)
        z[rows] = memberships(observed, marginal)
        log_likelihood += log_density(observed, marginal).sum()
        conditional_cov = model.covariance[np.ix_(m, m)] - cross_cov.T @ coefficients
        conditional_cov_sum[np.ix_(m, m)] += len(rows) * conditional_cov
        for imputed_k, mean in zip(imputed, model.means):
            imputed_k[np.ix_(rows, m)] = mean[m] + (observed - mean[o]) @ coefficients
    return z, imputed, conditional_cov_sum, log_likelihood


def train_with_missing(x: np.ndarray, start: Model, cap: int = 20) -> Run:
    def em_step(model):
        z, imputed, scatter, _ = run_e_step_with_missing(x, model)
        means = np.einsum("nk,kna->ka", z, imputed) / z.sum(axis=0)[:, None]
        for imputed_k, mean, z_k in zip(imputed, means, z.T):
            scatter += ((imputed_k - mean).T * z_k) @ (imputed_k - mean)
        model = Model(z.mean(axis=0), means, scatter / len(x))
        return model, run_e_step_with_missing(x, model)[3]

    return iterate_until_converged(em_step, start, cap)


def fit_mixing_weights(x: np.ndarray, model: Model, iterations: int = 20) -> np.ndarray:
    densities = memberships(x, model) / model.weights
    weights = model.weights
    for _ in range(iterations):
        weights = (densities * weights / (densities @ weights)[:, None]).mean(axis=0)
    return weights


def squared_euclidean(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((x - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def run_lloyd(
    x: np.ndarray, seeds, cap: int = 20, min_reassigned_fraction: float = 0.001
):
    """Run Lloyd's k-means algorithm and return the final centroids and the iteration count."""
    centroids = np.array(seeds, float)
    prev_labels = None
    for iteration in range(1, cap + 1):
        labels = squared_euclidean(x, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = x[labels == cluster].mean(axis=0)
        if (
            prev_labels is not None
            and (labels != prev_labels).mean() < min_reassigned_fraction
        ):
            break
        prev_labels = labels
    return centroids, iteration


def cluster_sizes_and_sse(x: np.ndarray, centroids: np.ndarray):
    distances = squared_euclidean(x, centroids)
    k = len(centroids)
    labels = distances.argmin(axis=1)
    return np.bincount(labels, minlength=k), np.bincount(
        labels, distances.min(axis=1), k
    )


def init_model_from_seeds(x: np.ndarray, seeds) -> Model:
    labels = squared_euclidean(x, run_lloyd(x, seeds)[0]).argmin(axis=1)
    k = len(seeds)
    means = np.array([x[labels == cluster].mean(axis=0) for cluster in range(k)])
    return Model(np.full(k, 1 / k), means, np.eye(x.shape[1]))


def silhouettes(x: np.ndarray, centroids: np.ndarray) -> list[tuple]:
    labels = squared_euclidean(x, centroids).argmin(axis=1)
    sizes = np.bincount(labels)
    scores = np.zeros(len(x))
    for row, label in enumerate(labels):
        distance_sums = np.bincount(labels, ((x - x[row]) ** 2).sum(axis=1))
        inter_distances = [
            distance_sums[c] / sizes[c] for c in np.flatnonzero(sizes) if c != label
        ]
        if inter_distances and sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = min(inter_distances)
            scores[row] = (b - a) / max(a, b)
    return [(c, sizes[c], scores[labels == c].mean()) for c in np.flatnonzero(sizes)]


def adjusted_rand(labels_a, labels_b) -> float:
    counts = np.zeros((max(labels_a) + 1, max(labels_b) + 1))
    np.add.at(counts, (labels_a, labels_b), 1)
    joint_pairs, row_pairs, column_pairs, total_pairs = (
        (n * (n - 1)).sum()
        for n in (counts, counts.sum(1), counts.sum(0), counts.sum())
    )
    expected_pairs = row_pairs * column_pairs / total_pairs
    return (joint_pairs - expected_pairs) / (
        (row_pairs + column_pairs) / 2 - expected_pairs
    )


def model_to_cells(model: Model, *extra_values) -> list[tuple]:
    """Flatten a model into ``(param, i, j, val, *extra_values)`` rows."""
    weights, means, covariance = model
    matrices = {"weight": weights[:, None], "mean": means, "covariance": covariance}
    return [
        (param, i, j, value, *extra_values)
        for param, matrix in matrices.items()
        for (i, j), value in np.ndenumerate(matrix)
    ]


def summarize_run(run: Run, names=None) -> list[tuple]:
    """Return ``(component, dim, weight, mean, variance, log_likelihood, iterations)`` rows."""
    weights, means, covariance = run.model
    return [
        (
            c if names is None else names[c],
            dim,
            weights[c],
            mean,
            covariance[dim, dim],
            *run[1:],
        )
        for (c, dim), mean in np.ndenumerate(means)
    ]
